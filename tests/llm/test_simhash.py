from collections import Counter

import xxhash

from tests.llm.rows import documents, odd_documents
from tillwise.llm.components import connected_components
from tillwise.llm.simhash import drop_near_duplicates, near_duplicates


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    counts = Counter(b for s in shingles for b in range(64) if xxhash.xxh64_intdigest(s, 42) >> b & 1)
    return sum(1 << b for b, n in counts.items() if 2 * n > len(shingles))


def test_components_equal_brute_force(spark):
    rows = odd_documents()
    prints = [(r[0], plain_fingerprint(r[1])) for r in rows]
    expected = {}
    for doc, own in prints:
        reached, grown = {own}, True
        while grown:
            more = {p for _, p in prints if any((p ^ q).bit_count() <= 4 for q in reached)}
            grown, reached = more != reached, more
        expected[doc, own] = min(d for d, p in prints if p in reached and d is not None) if any(
            d is not None and p in reached for d, p in prints) else None
    got = near_duplicates(documents(spark)).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.fingerprint % (1 << 64)): r.component_id for r in got} == expected


def test_long_chain_is_one_component(spark):
    chain = spark.range(40).selectExpr("id AS a", "id + 1 AS b")
    roots = connected_components(chain).collect()
    assert len(roots) == 41 and {r.root for r in roots} == {0}


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark)
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    ids = [r.doc_id for r in left.collect()]
    assert {0, 4} <= set(ids) and 2 not in ids and 5 not in ids and None in ids


def test_no_documents(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
