"""Hard negatives for embedding training, found with a vertical scan (BOND).

For an anchor, a block's dimensions are read in the order of the anchor's
largest components.  After every few dimensions, the least and most that the
remaining ones can add bound each candidate's score; candidates that can no
longer matter leave the bitmap.  What remains has exact scores.

The first scan finds each anchor's positives, the second the negatives within
a window of each positive's score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.llm.common import stored
from tillwise.llm.vectors import Block, best, scan_blocks, usable_vectors

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: A negative's score lies between these percentages of the positive's.
LOW_PERCENT = 30
HIGH_PERCENT = 90
_DIMENSIONS_AT_ONCE = 8

Bounds = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _kth(values: np.ndarray, k: int) -> float:
    """The ``k``-th highest value, or minus infinity if there are fewer."""
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else -np.inf


def vertical_scan(block: Block, reach: tuple[np.ndarray, np.ndarray], anchor: np.ndarray,
                  bitmap: np.ndarray, needed: Bounds) -> tuple[np.ndarray, np.ndarray]:
    """Places and exact scores of the candidates in ``bitmap`` that ``needed`` keeps to the end.

    ``reach`` holds the block's smallest and largest value of each dimension;
    ``needed(lowest, highest)`` tells from score bounds which candidates stay.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = anchor * reach[0], anchor * reach[1]
    least = np.append(np.cumsum(np.minimum(*ends)[order][::-1])[::-1], 0)
    most = np.append(np.cumsum(np.maximum(*ends)[order][::-1])[::-1], 0)
    places = np.flatnonzero(bitmap)
    scores = np.zeros(len(places))
    for at in range(0, len(order), _DIMENSIONS_AT_ONCE):
        for d in order[at:at + _DIMENSIONS_AT_ONCE]:
            scores += anchor[d] * block.columns[d][places]
        rest = min(at + _DIMENSIONS_AT_ONCE, len(order))
        stays = needed(scores + least[rest], scores + most[rest])
        if not stays.all():
            places, scores = places[stays], scores[stays]
    return places, scores


def _highest(k: int) -> Bounds:
    return lambda lowest, highest: highest >= _kth(lowest, k)


def _highest_within(windows: list[tuple[int, int]], k: int) -> Bounds:
    def needed(lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
        stays = np.zeros(len(lowest), bool)
        for low, high in windows:
            certain = lowest[(lowest >= low) & (highest <= high)]
            stays |= (highest >= max(low, _kth(certain, k))) & (lowest <= high)
        return stays
    return needed


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = POSITIVES,
                   negatives: int = NEGATIVES, low_percent: int = LOW_PERCENT,
                   high_percent: int = HIGH_PERCENT, scale: int = SCALE) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``embeddings`` has the columns vec_id, embedding and label; ``is_anchor``
    is a condition on vec_id.  Scores are inner products of the components as
    floor(scale * x).  An anchor's positives are the other rows of its label
    with the highest scores; each has the highest-scoring rows of other labels
    whose score is ``low_percent`` to ``high_percent`` of the positive's.  Ties
    go to the smaller vec_id.

    Rows without a label take no part, nor do rows that ``usable_vectors``
    leaves out; it also treats repeated ids.  A positive without negatives, or
    with a negative score, gives no row, an empty table an empty result.  Other
    columns are ignored.
    """
    vectors = usable_vectors(embeddings.where("label IS NOT NULL").select("vec_id", "label", "embedding"))
    anchors = vectors.rows.where(is_anchor)
    id_type = embeddings.schema["vec_id"].dataType

    def per_anchor(block: Block, asked: np.ndarray, rows: pa.RecordBatch) -> Iterator[tuple]:
        reach = block.columns.min(axis=1), block.columns.max(axis=1)
        for vector, anchor, label in zip(asked, rows.column("vec_id").to_pylist(), rows.column("label").to_pylist()):
            yield reach, vector, anchor, block.labels == label

    def same_label(block: Block, asked: np.ndarray, rows: pa.RecordBatch) -> Iterator[tuple]:
        for reach, vector, anchor, same in per_anchor(block, asked, rows):
            places, scores = vertical_scan(block, reach, vector, same & (block.ids != anchor), _highest(positives))
            for i in best(scores, block.ids[places], positives):
                yield anchor, int(block.ids[places[i]]), int(scores[i])

    def other_labels(block: Block, asked: np.ndarray, rows: pa.RecordBatch) -> Iterator[tuple]:
        for (reach, vector, anchor, same), found in zip(per_anchor(block, asked, rows),
                                                        rows.column("positives").to_pylist()):
            windows = [(-(-low_percent * p["score"] // 100), high_percent * p["score"] // 100) for p in found]
            places, scores = vertical_scan(block, reach, vector, ~same, _highest_within(windows, negatives))
            for p, (low, high) in zip(found, windows):
                inside = np.flatnonzero((scores >= low) & (scores <= high))
                for i in inside[best(scores[inside], block.ids[places[inside]], negatives)]:
                    yield anchor, p["vec_id"], p["score"], int(block.ids[places[i]]), int(scores[i])

    def fields(*names: str) -> T.StructType:
        return T.StructType([T.StructField(n, T.LongType() if n.endswith("score") else id_type) for n in names])

    def place(by: list[str], score: str, other: str) -> Column:
        return F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), other))

    nearest = (scan_blocks(vectors, anchors, scale, fields("anchor_id", "vec_id", "score"), same_label)
               .withColumn("rank", place(["anchor_id"], "score", "vec_id")).where(F.col("rank") <= positives)
               .groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives")))
    with_positives = stored(anchors.join(nearest, anchors["vec_id"] == nearest["anchor_id"])
                            .select(*anchors.columns, "positives"), "anchors")
    found = scan_blocks(vectors, with_positives, scale,
                        fields("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"),
                        other_labels)
    return (found.withColumn("rank", place(["anchor_id", "positive_id"], "negative_score", "negative_id"))
            .where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
