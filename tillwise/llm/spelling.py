"""Spelling variants: words one edit apart, found on PartEnum signatures of their letters.

A word's letters, with repeats, are a binary vector: one bit for each letter
and occurrence.  One inserted or deleted letter changes one bit, a replaced
one two.  PartEnum cuts the bits into parts and enumerates signatures that
leave out as many parts as may differ.  With one part for each letter, leaving
out letters that a word lacks changes nothing, so few signatures are distinct:
the whole multiset, and the multiset without one of its letters.  Words one
edit apart share exactly one of them.  They meet in an equi-join, which
verifies the edit itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.common import stored

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LETTERS = 7
MIN_OCCURRENCES = 2
#: A form occurs at least so many times as often as its variant.
MORE_FREQUENT = 10


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS,
                min_occurrences: int = MIN_OCCURRENCES) -> DataFrame:
    """(word, n): the words of all texts, A-Z in lower case, with their occurrences."""
    words = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))
    lower = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (docs.select(F.explode(words).alias("run")).groupBy(lower.alias("word"))
            .agg(F.count("*").alias("n")).where(F.col("n") >= min_occurrences))


def _letter_keys(letters: np.ndarray) -> np.ndarray:
    """A 64-bit number for each code point, well mixed, so that their sums identify multisets."""
    key = (letters.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    key = (key ^ (key >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    key = (key ^ (key >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return key ^ (key >> np.uint64(31))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(signature, left_out, word, n): one row for the whole word and one for each distinct letter left out."""
    for batch in batches:
        words = batch.column("word").to_pylist()
        if not words:
            continue
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        whole = np.add.reduceat(_letter_keys(letters), np.cumsum(lengths) - lengths)
        each = np.unique(np.repeat(np.arange(len(words)), lengths) << 32 | letters)
        owner = np.concatenate([np.arange(len(words)), each >> 32])
        letter = (each & 0xFFFFFFFF).astype(np.uint32)
        signature = np.concatenate([whole, whole[each >> 32] - _letter_keys(letter)])
        left_out = np.concatenate([np.zeros(len(words), np.int32), letter.astype(np.int32)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(signature.view(np.int64)), pa.array(left_out),
             batch.column("word").take(pa.array(owner)).cast(pa.string()), batch.column("n").take(pa.array(owner))],
            names=["signature", "left_out", "word", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n): all pairs of ``words`` one edit apart, each in both directions."""
    signed = stored(words.mapInArrow(_signatures, "signature long, left_out int, word string, n long"),
                    "letter-signatures")
    other = signed.select("signature", F.col("left_out").alias("other_left_out"), F.col("word").alias("other"),
                          F.col("n").alias("other_n"))
    # Two letters left out: one replaces the other.  One left out: it was inserted.
    replaced = (F.col("left_out") < F.col("other_left_out")) & (F.col("left_out") > 0)
    inserted = (F.col("left_out") == 0) & (F.col("other_left_out") > 0)
    pairs = stored(signed.join(other, "signature").where(replaced | inserted)
                   .where(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n"),
                   "near-words")
    return pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"),
                                          F.col("word").alias("other"), F.col("n").alias("other_n")))


def with_roots(words: DataFrame, more_frequent: int = MORE_FREQUENT) -> DataFrame:
    """``words`` (word, n, form) with ``root``: the last word reached from one form to the next.

    Each form occurs at least ``more_frequent`` times as often as the word
    before, so the number of steps is bounded by the largest count.  Every
    round doubles the steps taken.
    """
    most, least = words.agg(F.max("n"), F.min("n")).first()
    steps = int(math.log((most or 1) / (least or 1), more_frequent) + 1e-9)
    roots = words.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(max(steps - 1, 0).bit_length()):
        roots = stored(roots, "word-roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return words.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_occurrences: int = MIN_OCCURRENCES,
                      more_frequent: int = MORE_FREQUENT) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``docs`` (column ``text``).

    Words are runs of letters that are long and frequent enough, A-Z in lower
    case.  ``n_near`` counts the words one inserted, deleted or replaced letter
    away.  The most frequent of them (ties: the first in code-point order) is
    the word's form if it occurs ``more_frequent`` times as often; ``root``
    follows forms to the last, and is the word itself without a form.

    Null and empty texts hold no words, repeated rows count each time, and an
    empty table gives an empty result.  Other columns are ignored.
    """
    words = stored(word_counts(docs, min_letters, min_occurrences), "words")
    closest = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form")))
    near = (near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), closest.alias("closest")))
    form_n = -F.col("closest.rank")
    is_form = form_n >= more_frequent * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("closest.form")).alias("form"), F.when(is_form, form_n).alias("form_n")), "word-forms")
    return with_roots(found, more_frequent).select("word", "form", "root", "n", "n_near", "form_n")
