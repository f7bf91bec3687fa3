"""SimHash near-duplicates found by meeting in the middle of two Hamming balls.

Two fingerprints at most ``max_bits`` apart share a value within half that
distance of both.  Each fingerprint therefore emits every variant within half
the radius; equal variants meet in a shuffle, and their owners are linked.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.llm.common import documents, per_document, stored
from tillwise.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
_SLICE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64 majority bits of the text's shingle hashes, as a signed number; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[shingle_words - 1:].tolist() or [len(joined)]
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), _SLICE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
                           for a, b in zip(first[at:at + _SLICE], last[at:at + _SLICE])], ">u8")
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(last)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every whole text; null texts count as empty."""
    return per_document(docs, [T.StructField("fingerprint", T.LongType())],
                        lambda: lambda text: (fingerprint(text, shingle_words),))


def _ball(radius: int, low_bit: int, bits: int) -> str:
    """SQL array of the masks that flip up to ``radius`` of ``bits`` bits from ``low_bit`` on."""
    masks = [sum(1 << b for b in flipped) for r in range(radius + 1)
             for flipped in combinations(range(low_bit, low_bit + bits), r)]
    signed = (m - (1 << 64) if m >> 63 else m for m in masks)
    return "array(" + ",".join("shiftleft(1L, 63)" if m == -1 << 63 else f"{m}L"
                               for m in signed) + ")"


def _with_close_half(points: DataFrame, max_bits: int) -> DataFrame:
    """The fingerprints that may have a partner, found on 32-bit halves.

    If two fingerprints differ in at most ``max_bits`` bits, one of their
    halves differs in at most half as many.  Each half emits its own small
    ball; whoever meets nobody there has no partner and needs no full ball.
    """
    radius = (max_bits // 2 + 1) // 2

    def variants(half: int, own_bits: int) -> DataFrame:
        return points.select(
            "fingerprint", F.lit(half).alias("half"),
            F.explode(F.expr(_ball(radius, 32 * half, 32))).alias("mask"),
            F.col("fingerprint").bitwiseAND(F.lit(own_bits)).alias("own"))

    beside = Window.partitionBy("half", "variant").orderBy("fingerprint")
    near = lambda other: F.bit_count(F.col("fingerprint").bitwiseXOR(F.col(other))) <= max_bits
    met = (variants(0, 0xFFFFFFFF).unionByName(variants(1, -(1 << 32))).select("fingerprint", "half",
                            F.col("own").bitwiseXOR(F.col("mask")).alias("variant"))
           .select("fingerprint", F.lag("fingerprint").over(beside).alias("before"),
                   F.lead("fingerprint").over(beside).alias("after"),
                   F.lag("fingerprint", 2).over(beside).alias("before2"),
                   F.lead("fingerprint", 2).over(beside).alias("after2")))
    # In a meeting of three or more, the partner need not be the neighbour.
    crowd = (F.col("before2").isNotNull() | F.col("after2").isNotNull()
             | (F.col("before").isNotNull() & F.col("after").isNotNull()))
    return met.where(crowd | near("before") | near("after")).select("fingerprint").distinct()


def links(points: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``max_bits`` apart.

    All owners of one variant lie within ``max_bits`` of each other when that
    is even, so linking each to the next keeps them connected with one row per
    owner, never one per pair.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even, so that the two balls meet in the middle")
    searched = stored(_with_close_half(points, max_bits), "simhash-candidates")
    beside = Window.partitionBy("variant").orderBy("fingerprint")
    return (searched.select("fingerprint", F.explode(F.expr(_ball(max_bits // 2, 0, 64))).alias("mask"))
            .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))
            .select(F.lag("fingerprint").over(beside).alias("a"), F.col("fingerprint").alias("b"))
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
            .distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at
    most ``max_bits`` differing bits, the document itself included.  Equal
    texts share a fingerprint and so a component.  Texts without words have
    fingerprint zero and are linked like any other.  Rows without a
    ``doc_id`` keep their place but never name a component.  An empty table
    gives an empty result; other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash")
    points = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")),
                    "simhash-distinct")
    roots = connected_components(links(points.select("fingerprint"), max_bits))
    members = points.join(roots, points["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root"))
    smallest = members.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = stored(members.join(smallest, "root").select("fingerprint", "component_id"),
                   "simhash-components")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint as 16 hex digits."""
    found = near_duplicates(documents(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without those whose near-duplicate group has a smaller ``doc_id``.

    Columns stay as they are.  Rows that share a ``doc_id`` are one document;
    rows without one stay.
    """
    repeated = near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)
