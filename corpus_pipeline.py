"""From raw documents to training tokens: five stages, each over all that the stage before kept.

Low-quality documents go first, then boilerplate lines, near-duplicates and
documents that hold benchmark passages; what remains is encoded.

Every stage takes null and empty texts, rows without an id, repeated rows and
empty tables.  Null and empty texts are scored by the classifier's bias alone,
hold no lines and no passages, and are near-duplicates of each other, so at
most one of them stays; it is encoded as no tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.bpe import encode_corpus
from tillwise.llm.common import documents, stored
from tillwise.llm.decontamination import without_contaminated
from tillwise.llm.line_templates import without_recurring_lines
from tillwise.llm.quality import keep_good_documents
from tillwise.llm.simhash import drop_near_duplicates


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier accepts; it learns from the ``labels`` table and raw documents."""
    return keep_good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without recurring lines; ``n_chars`` follows the new text."""
    return without_recurring_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the ``benchmark`` table."""
    return without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, token_ids, decoded): the training tokens, and the text they decode to."""
    return encode_corpus(docs)


STAGES = [
    ("quality classifier", quality_classifier),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", simhash_near_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("BPE encoding and decoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written and read back."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-stage")
    return docs
