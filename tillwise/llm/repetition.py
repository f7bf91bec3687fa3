"""Repetition rules: how much of a text lies inside n-grams and lines it has said before."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.llm.common import documents, per_document

SYMBOLS = b"#*$%&|<>"
# Largest share of word characters inside duplicated n-grams, by n-gram length.
MAX_NGRAM_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
MAX_LINE_CHAR_SHARE = 0.20
MAX_SYMBOLS_PER_WORD = 0.10
_STEP = np.int64(-7046029254386353131)  # odd, so that rolling keeps all 64 bits

FIELDS = [T.StructField(name, T.LongType()) for name in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "dup_line_chars",
    "n_repeat_words")] + [T.StructField("ngram_chars", T.ArrayType(T.LongType()))]


def _repeated(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur at least twice, and which of those occurred before."""
    order = np.argsort(hashes, kind="stable")
    same = np.diff(hashes[order]) == 0
    later = np.zeros(len(hashes), bool)
    later[order[1:][same]] = True
    twice = later.copy()
    twice[order[:-1][same]] = True
    return twice, later


def _covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``length`` words from one of ``starts``."""
    edge = np.bincount(starts, minlength=n + 1) - np.bincount(starts + length, minlength=n + 1)
    return np.cumsum(edge[:n]) > 0


def measure(text: bytes, lengths: tuple[int, ...] = tuple(MAX_NGRAM_SHARE)) -> tuple:
    """The counts of ``FIELDS`` for one text; ``lengths`` are ascending, the shortest first.

    An n-gram can only be repeated where the shorter one starting there is, so
    longer n-grams are compared at those places alone.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    seen, dup_lines, dup_chars = set(), 0, 0
    for line in lines:
        if line in seen:
            dup_lines += 1
            dup_chars += sum(map(len, line.decode("utf-8", "replace").split()))
        seen.add(line)
    n = len(words)
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    joined = b"".join(words)
    chars = len(joined.decode("utf-8", "replace"))
    repeat_words, covered_chars = 0, [0] * len(lengths)
    if n >= lengths[0]:
        ids = np.fromiter(map(hash, words), np.int64, n)
        starts = np.cumsum([0, *map(len, words[:-1])])
        sizes = np.add.reduceat((np.frombuffer(joined, np.uint8) & 0xC0) != 0x80, starts, dtype=np.int64)
        rolled, size = ids, 1
        places = np.arange(n)
        for k, length in enumerate(lengths):
            with np.errstate(over="ignore"):
                while size < length:
                    rolled = rolled[:-1] * _STEP + ids[size:]
                    size += 1
            places = places[places < len(rolled)]
            twice, later = _repeated(rolled[places])
            covered_chars[k] = int(sizes[_covered(places[later], length, n)].sum())
            places = places[twice]
            if not len(places):
                break
            if k == 0:
                repeat_words = int(_covered(places, length, n).sum())
    return n, chars, symbols, dup_lines, dup_chars, repeat_words, covered_chars


def repetition_measures(docs: DataFrame) -> DataFrame:
    """One row of counts per document, over its whole text.

    ``ngram_chars`` holds, for each length in ``MAX_NGRAM_SHARE``, the
    characters of words inside n-grams that the text has said before; the
    first occurrence does not count there, but does in ``n_repeat_words``.
    Null and empty texts give zeros.  Rows are independent: repeated ids give
    repeated rows, and other columns are ignored.
    """
    return per_document(docs, FIELDS, lambda: measure)


def too_repetitive() -> F.Column:
    """Whether a row of ``repetition_measures`` breaks a rule."""
    rules = [F.col("ngram_chars")[k] > limit * F.col("word_chars")
             for k, limit in enumerate(MAX_NGRAM_SHARE.values())]
    rules += [F.col("dup_line_chars") > MAX_LINE_CHAR_SHARE * F.col("word_chars"),
              F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words")]
    broken = rules[0]
    for rule in rules[1:]:
        broken = broken | rule
    return broken


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's repetition counts and whether it is worth keeping.

    ``base_failed`` marks texts under ten words or with over a fifth of their
    words in repeated five-word windows; ``kept`` also asks for the rules.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return repetition_measures(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~too_repetitive()).alias("kept"),
        "dup_line_chars", "ngram_chars")
