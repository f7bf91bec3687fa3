"""The whole corpus pipeline on small made-up documents."""

import tempfile

import corpus_pipeline
from tests.llm.rows import documents, odd_documents, prose, words


def _run(spark, docs, labels, benchmark):
    folder = tempfile.mkdtemp(prefix="run-")
    for name, table in (("documents", docs), ("labels", labels), ("benchmark", benchmark)):
        table.write.parquet(f"{folder}/{name}.parquet")
    return corpus_pipeline.run(spark, folder)


def test_each_stage_takes_effect_and_clean_documents_stay(spark):
    notice, passage = " ".join(words(900, 30)), " ".join(words(901, 30))
    good = [(i, prose(300 + i, 60), None, None, None) for i in range(40)]
    bad = [(100 + i, " | ".join(words(i, 40)).upper(), None, None, None) for i in range(40)]
    planted = [(200, good[0][1], None, None, None),
               (201, prose(401, 60) + "\n" + notice, None, None, None),
               (202, prose(402, 60) + "\n" + notice, None, None, None),
               (203, prose(403, 60) + " " + passage, None, None, None)]
    labels = spark.createDataFrame([(r[0], int(r[0] < 100)) for r in good + bad], "doc_id long, quality int")
    benchmark = spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string")
    got = {r.doc_id: r for r in _run(spark, documents(spark, good + bad + planted), labels, benchmark).collect()}
    assert sorted(got) == [*range(40), 201, 202]
    assert sorted(notice in got[i].decoded for i in (201, 202)) == [False, True]
    assert all(got[i].decoded == text and len(got[i].token_ids) > 0 for i, text, *_ in good)


def test_odd_and_empty_tables_pass_through(spark):
    labels = spark.createDataFrame([(None, 1), (4, None)], "doc_id long, quality int")
    benchmark = spark.createDataFrame([(None, None)], "item_id long, text string")
    got = _run(spark, documents(spark), labels, benchmark).collect()
    assert 0 < len(got) < len(odd_documents()) and sum(r.decoded == "" for r in got) <= 1
    assert _run(spark, documents(spark, []), labels.where("false"), benchmark.where("false")).count() == 0
