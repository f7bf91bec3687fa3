"""Vectors dealt into blocks of bounded size, and a scan that shows every block each query vector.

A block holds whole rows as a numpy table with one row per dimension.  Every
query travels to every block, so no block or query list must fit the driver,
and no task holds more than one block and one batch of queries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.llm.common import stored

#: Components in one block: 32 MB as double-precision numbers.
BLOCK_VALUES = 1 << 22


class Block(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    columns: np.ndarray
    """One row per dimension, one column per vector."""


class Vectors(NamedTuple):
    """Stored rows (vec_id, label, embedding) of equal dimension, and how many blocks they need."""

    rows: DataFrame
    n_blocks: int


def usable_vectors(frame: DataFrame) -> Vectors:
    """The rows of ``frame`` that can be compared, one for each ``vec_id``.

    Rows without an id, and vectors that are null or hold a null or non-finite
    component, take no part.  Of rows that share an id the one with the
    smallest vector stays.  Shorter vectors are filled up with zeros.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(frame.where(F.col("vec_id").isNotNull() & finite)
                  .groupBy("vec_id").agg(F.min(F.struct("embedding", "label")).alias("row"))
                  .select("vec_id", "row.label", "row.embedding"), "vectors")
    n_rows, size = rows.agg(F.count("*"), F.max(F.size("embedding"))).first()
    size = max(size or 0, 1)
    zeros = F.array_repeat(F.lit(0).cast(frame.schema["embedding"].dataType.elementType),
                           F.lit(size) - F.size("embedding"))
    tasks = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return Vectors(rows.withColumn("embedding", F.concat("embedding", zeros)),
                   max(tasks, -(-n_rows * size // BLOCK_VALUES)))


def whole_numbers(embeddings: pa.Array, scale: int) -> np.ndarray:
    """Each component x as floor(scale * x); one row per vector.

    Inner products of such vectors are exact below 2**53, so scores don't
    depend on the order in which a machine adds them up.
    """
    values = embeddings.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * scale).reshape(len(embeddings), -1)


def _block(batches: list[pa.RecordBatch], scale: int) -> Block:
    column = lambda name: np.concatenate([b.column(name).to_numpy(zero_copy_only=False) for b in batches])
    table = np.concatenate([whole_numbers(b.column("embedding"), scale) for b in batches])
    return Block(column("vec_id"), column("label"), np.ascontiguousarray(table.T))


def scan_blocks(vectors: Vectors, queries: DataFrame, scale: int, schema: StructType,
                answer: Callable[[Block, np.ndarray, pa.RecordBatch], Iterable[tuple]]) -> DataFrame:
    """The rows that ``answer(block, query vectors, query rows)`` gives for every block and all queries.

    ``queries`` has the columns of the stored rows and may have more.
    """
    arrow, n_blocks = to_arrow_schema(schema), vectors.n_blocks
    own_block: Column = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    dealt = (vectors.rows.withColumns({"block": own_block, "is_query": F.lit(False)})
             .unionByName(queries.withColumns({"block": everywhere, "is_query": F.lit(True)}),
                          allowMissingColumns=True)
             .repartitionById(n_blocks, F.col("block")).sortWithinPartitions("is_query"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, block = [], None
        for batch in batches:
            n_rows = batch.num_rows - (batch.column("is_query").true_count if batch.num_rows else 0)
            if n_rows:
                waiting.append(batch.slice(0, n_rows))
            asked = batch.slice(n_rows)
            if asked.num_rows and (waiting or block):
                if waiting:
                    block, waiting = _block(waiting, scale), []
                found = list(answer(block, whole_numbers(asked.column("embedding"), scale), asked))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*found), arrow)] if found
                    else [pa.array([], f.type) for f in arrow], schema=arrow)

    return dealt.mapInArrow(run, schema)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first, ties by smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]
