"""Steps that several text operators share: stored tables and per-document functions."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise.session import work_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to the cluster's shared folder and read it back.

    This cuts the lineage: lost executors cost no recomputation of what came
    before, and later joins see the true size.
    """
    spark = frame.sparkSession
    path = f"{work_dir(spark)}/{label}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a text column; null counts as empty."""
    wide = pa.types.is_large_string(column.type)
    return [t or b"" for t in column.cast(pa.large_binary() if wide else pa.binary()).to_pylist()]


def in_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """The documents dealt into blocks of about ``block_bytes`` of text, and how many blocks.

    Id and text decide the block together, so rows with a missing or repeated
    id spread over all blocks.
    Rows of one block lie in one partition, so grouping by ``block`` needs no
    further shuffle.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + size // block_bytes
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text", F.lit(1)), F.lit(n_blocks))).repartition(
        max(n_blocks, tasks), "block"), n_blocks


def per_document(docs: DataFrame, fields: list[T.StructField],
                 start: Callable[[], Callable[[bytes], tuple]]) -> DataFrame:
    """``doc_id`` and the named fields, computed from each whole text.

    ``start`` runs once per task and returns the function of one text, so a
    task can keep tables or caches between documents.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), *fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            rows = [function(t) for t in text_bytes(batch.column(1))]
            columns = list(zip(*rows)) if rows else [()] * len(fields)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(arrow.field(0).type),
                 *(pa.array(c, f.type) for c, f in zip(columns, list(arrow)[1:]))], schema=arrow)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
