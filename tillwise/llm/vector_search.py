"""Exact top-k search by inner product with a three-phase uniform threshold.

The dimensions are cut into groups, and a vector's score is the sum of its
local scores, one for each group.

1. Each block of rows gathers, for every query and group, the rows with the
   highest local scores, and reports the best of their totals.  The k-th best
   of all blocks' reports is a safe cutoff: no lower total can be among the k.
2. The cutoff goes to all blocks with the queries.  A total that reaches it
   has a local score of at least the cutoff divided by the number of groups,
   so only such entries are collected.  A group without an entry can add less
   than that share; rows that stay below the cutoff even so are left out.
3. The missing local scores of the remaining rows are added exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.llm.common import stored
from tillwise.llm.vectors import Block, best, scan_blocks, usable_vectors

SCALE = 256
NEIGHBOURS = 5
GROUPS = 4
_QUERIES_AT_ONCE = 16


def _local_scores(block: Block, asked: np.ndarray, groups: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each query its number and a table of local scores: one row per group, one column per vector."""
    parts = np.array_split(np.arange(len(block.columns)), groups)
    for at in range(0, len(asked), _QUERIES_AT_ONCE):
        some = asked[at:at + _QUERIES_AT_ONCE]
        scores = np.stack([some[:, p] @ block.columns[p] for p in parts], axis=1)
        yield from enumerate(scores, at)


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int = NEIGHBOURS, groups: int = GROUPS,
                    scale: int = SCALE) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` other rows with the highest inner product, for each query.

    ``embeddings`` has the columns vec_id and embedding; ``is_query`` is a
    condition on vec_id.  Components count as floor(scale * x).  Ties go to
    the smaller vec_id.  A table with fewer rows gives all of them, an empty
    one no row.  ``usable_vectors`` tells which rows take part and how it
    treats repeated ids; other columns are ignored.
    """
    vectors = usable_vectors(embeddings.select("vec_id", F.lit(0).alias("label"), "embedding"))
    queries = vectors.rows.where(is_query)
    id_type = embeddings.schema["vec_id"].dataType
    schema = T.StructType([T.StructField("query_id", id_type), T.StructField("vec_id", id_type),
                           T.StructField("score", T.LongType())])

    def reported(query: int, block: Block, places: np.ndarray, totals: np.ndarray) -> Iterator[tuple]:
        for i in best(totals, block.ids[places], k):
            yield query, int(block.ids[places[i]]), int(totals[i])

    def gather(block: Block, asked: np.ndarray, rows: pa.RecordBatch) -> Iterator[tuple]:
        ids = rows.column("vec_id").to_pylist()
        for number, scores in _local_scores(block, asked, groups):
            others = np.flatnonzero(block.ids != ids[number])
            if len(others) > k:
                lists = np.argpartition(scores[:, others], len(others) - k, axis=1)[:, -k:]
                others = others[np.unique(lists)]
            yield from reported(ids[number], block, others, scores[:, others].sum(axis=0))

    def collect(block: Block, asked: np.ndarray, rows: pa.RecordBatch) -> Iterator[tuple]:
        ids, cutoffs = rows.column("vec_id").to_pylist(), rows.column("cutoff").to_pylist()
        for number, scores in _local_scores(block, asked, groups):
            cutoff = -np.inf if cutoffs[number] is None else cutoffs[number]
            entries = scores >= cutoff / groups
            places = np.flatnonzero(entries.any(axis=0) & (block.ids != ids[number]))
            known = np.where(entries[:, places], scores[:, places], cutoff / groups).sum(axis=0)
            places = places[known >= cutoff]
            totals = scores[:, places].sum(axis=0)
            sufficient = totals >= cutoff
            yield from reported(ids[number], block, places[sufficient], totals[sufficient])

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    cutoffs = (scan_blocks(vectors, queries, scale, schema, gather)
               .withColumn("rank", rank).where(F.col("rank") <= k)
               .groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("cutoff")))
    with_cutoff = stored(queries.join(cutoffs, queries["vec_id"] == cutoffs["query_id"])
                         .select(*queries.columns, "cutoff"), "queries")
    return (scan_blocks(vectors, with_cutoff, scale, schema, collect)
            .withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth row of the ``embeddings`` table."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
