"""Benchmark passages in documents, found by the q-gram lemma and banded alignment.

A copy of an n-character passage with at most e edits shares at least
n + 1 - q(e + 1) of its q-grams, all close to one diagonal of the alignment
matrix.  Counting shared q-grams in overlapping diagonal bands leaves few
regions, and those are aligned within their band.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise.llm.common import documents, stored, text_bytes

Q = 8
#: Edits allowed per character of a passage.
EDIT_RATE = 0.08
#: Benchmark text searched for in one pass over the documents.
BLOCK_BYTES = 8 << 20
#: Longer texts are searched in slices that overlap by the longest copy.
SLICE_BYTES = 1 << 18
_FILTER_BITS = 22
_MIX = np.uint64(0x9E3779B97F4A7C15)


def normalized(text: bytes) -> bytes:
    """Letters of every alphabet without case, white space as single spaces."""
    return " ".join(text.decode("utf-8", "replace").casefold().split()).encode("utf-8")


def _grams(text: bytes) -> np.ndarray:
    """The q-gram at each place as one number; ``Q`` bytes fill it exactly."""
    return np.ndarray((max(0, len(text) - Q + 1),), "<u8", text, strides=(1,)).copy() if len(text) >= Q \
        else np.zeros(0, np.uint64)


def edit_budget(length: int) -> int:
    """Edits allowed in a passage, few enough that the lemma still asks for a shared q-gram."""
    return max(0, min(int(EDIT_RATE * length), length // Q - 1))


def aligned(passage: bytes, region: bytes, low: int, high: int) -> tuple[int, int]:
    """(edits, end): the best copy of ``passage`` in ``region``, starting and ending anywhere.

    Only diagonals (place in region minus place in passage) from ``low`` to
    ``high`` are looked at.
    """
    width = high - low + 1
    step = np.arange(width)
    far = len(passage) + len(region)
    target = np.frombuffer(region, np.uint8)
    costs = np.where((step + low >= 0) & (step + low <= len(target)), 0, far)
    for i, byte in enumerate(passage):
        at = i + low + step  # the region's byte that ends on each diagonal
        inside = (at >= 0) & (at < len(target))
        differs = np.ones(width, np.int64)
        differs[inside] = target[at[inside]] != byte
        best = np.where(inside, costs + differs, far)
        best[:-1] = np.minimum(best[:-1], costs[1:] + 1)
        best = np.where((at >= -1) & (at < len(target)), best, far)
        # A byte more in the region moves one diagonal up at the cost of one.
        costs = np.minimum.accumulate(best - step) + step
    place = int(np.argmin(costs))
    return int(costs[place]), min(len(target), len(passage) + low + place)


class Passages:
    """A block of benchmark passages with an index of their q-grams."""

    def __init__(self, items: list[tuple[object, bytes]]):
        # Passages without a whole q-gram stand last and are searched for as they are.
        items = sorted(items, key=lambda item: len(item[1]) < Q)
        self.ids = [i for i, _ in items]
        self.short = {p: b" " + t + b" " for p, (_, t) in enumerate(items) if len(t) < Q}
        self.texts = [t for _, t in items if len(t) >= Q]
        if not self.texts:
            return
        lengths = np.array([len(t) for t in self.texts])
        self.budget = np.array([edit_budget(n) for n in lengths])
        self.needed = lengths + 1 - Q * (self.budget + 1)
        grams = [_grams(t) for t in self.texts]
        every = np.concatenate(grams)
        order = np.argsort(every, kind="stable")
        self.owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.keys, self.first, self.count = np.unique(every[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self._slot(self.keys)] = True
        # Bands as wide as the largest budget of the block's passages, at least a few words.
        self.band = max(32, int(self.budget.max()))
        self.longest_copy = int((lengths + self.budget).max()) + self.band

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * _MIX) >> np.uint64(64 - _FILTER_BITS)

    def _bands(self, text: bytes) -> Iterator[tuple[int, int]]:
        """(passage, band) pairs that share enough q-grams with the text."""
        grams = _grams(text)
        at = np.flatnonzero(self.seen[self._slot(grams)])
        key = np.minimum(np.searchsorted(self.keys, grams[at]), len(self.keys) - 1)
        known = self.keys[key] == grams[at]
        at, key = at[known], key[known]
        if not len(at):
            return
        # One row for each place of a shared q-gram in a passage.
        times = self.count[key]
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        entry = np.repeat(self.first[key], times) + within
        owner = self.owner[entry]
        diagonal = np.repeat(at, times) - self.place[entry] + (1 << 24)
        low = diagonal // self.band
        # Bands overlap by the budget: what lies just above a border also counts below it.
        both = diagonal % self.band < self.budget[owner]
        code = np.concatenate([(owner << 40) + low, (owner[both] << 40) + low[both] - 1])
        place = np.concatenate([self.place[entry], self.place[entry[both]]])
        codes, shared = np.unique(code, return_counts=True)
        passage = codes >> 40
        enough = shared >= self.needed[passage]
        offset = (1 << 24) // self.band
        shift = (1 << 24) % self.band
        for c, p in zip(codes[enough].tolist(), passage[enough].tolist()):
            # A text that repeats itself meets one place many times; the lemma counts places.
            if len(np.unique(place[code == c])) >= self.needed[p]:
                yield p, ((c & ((1 << 40) - 1)) - offset) * self.band - shift

    def find(self, text: bytes) -> dict[int, tuple[int, int]]:
        """passage: (edits, end) of its best copy in a normalised text, within the budget."""
        found: dict[int, tuple[int, int]] = {}
        for p, words in self.short.items():
            if (at := b" ".join((b"", text, b"")).find(words)) >= 0:
                found[p] = 0, at + len(words) - 2
        for start in range(0, len(text), SLICE_BYTES) if self.texts else ():
            for p, (edits, end) in self._find(text[start:start + SLICE_BYTES + self.longest_copy]).items():
                found[p] = min(found.get(p, (edits, start + end)), (edits, start + end))
        return found

    def _find(self, text: bytes) -> dict[int, tuple[int, int]]:
        found: dict[int, tuple[int, int]] = {}
        for p, diagonal in self._bands(text):
            if p in found and found[p][0] == 0:
                continue
            budget = int(self.budget[p])
            start = max(0, diagonal - budget)
            region = text[start:diagonal + self.band + 2 * budget + len(self.texts[p])]
            same = region.find(self.texts[p])
            edits, end = (0, same + len(self.texts[p])) if same >= 0 else aligned(
                self.texts[p], region, diagonal - budget - start, diagonal + self.band + 2 * budget - start)
            if edits <= budget and (p not in found or (edits, start + end) < found[p]):
                found[p] = edits, start + end
        return found


def _stored_blocks(benchmark: DataFrame) -> list[str]:
    """The benchmark's texts written by Spark as files of about ``BLOCK_BYTES``; returns their paths."""
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return stored(items.repartition(1 + size // BLOCK_BYTES), "benchmark").inputFiles()


@lru_cache(maxsize=1)
def _passages(file_name: str) -> Passages:
    """The indexed passages of one block, built once in each Python worker."""
    items = pq.read_table(SparkFiles.get(file_name), columns=["item_id", "text"])
    texts = map(normalized, text_bytes(items.column("text").combine_chunks()))
    return Passages([(i, t) for i, t in zip(items.column("item_id").to_pylist(), texts) if t])


def contaminated_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits, found_end): benchmark passages that whole documents contain.

    Texts are compared without case and with single spaces; ``found_end`` is the
    place in the normalised text, in bytes, where the best copy ends.  The
    documents are read once for each block of the benchmark; executors fetch
    the blocks from the shared folder, Spark's driver knows only their names.
    Null texts match nothing, passages of fewer than ``Q`` bytes only their own
    whole words, and repeated rows give repeated results.  Other columns are
    ignored.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("item_id", benchmark.schema["item_id"].dataType),
                           T.StructField("edits", T.IntegerType()), T.StructField("found_end", T.LongType())])
    arrow = to_arrow_schema(schema)
    spark = docs.sparkSession
    found = spark.createDataFrame([], schema)
    for path in _stored_blocks(benchmark):
        spark.sparkContext.addFile(path)

        def run(batches: Iterator[pa.RecordBatch], name=path.rpartition("/")[2]) -> Iterator[pa.RecordBatch]:
            passages = _passages(name)
            for batch in batches:
                rows = [(i, passages.ids[p], edits, end)
                        for i, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)))
                        for p, (edits, end) in passages.find(normalized(text)).items()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [()] * 4, arrow)], schema=arrow)

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(run, schema))
    return found


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark passage; columns stay as they are.

    Rows without a ``doc_id`` cannot be named by a match and stay.
    """
    leaks = contaminated_passages(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in a document, with its number of edits."""
    return contaminated_passages(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
