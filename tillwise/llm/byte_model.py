"""Prediction by partial matching: how well a corpus's byte contexts predict each text.

A trie of contexts of up to five bytes is counted over the training texts.  A
byte unseen in a context escapes to the next shorter one, where the bytes that
the longer context has seen are excluded.  Because a shorter context has seen
all that a longer one has, escape and exclusion fold into one weight for each
context, and a byte's probability is a product along its chain of contexts.

The trie is never held in one place.  Documents are dealt into blocks; each
block asks for the words and byte strings it contains, their counts meet in a
shuffle by key, and the answers return to the block that asked.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.common import documents, in_blocks, stored, text_bytes

ORDER = 5
#: Longest contexts that every task shares; there are at most 2**24 strings of this many bytes and one more.
SHARED_ORDER = 2
#: Documents whose crc32(doc_id) leaves 0 by this number are scored but not learned from.
HELD_OUT_ONE_IN = 10
BLOCK_BYTES = 16 << 20
_CHUNK_BYTES = 1 << 19
_END = b"\n"


def words_of(text: bytes) -> list[bytes]:
    return text.lower().split()


def strings_of(texts: list[bytes], order: int) -> np.ndarray:
    """Each byte of the word streams with the ``order`` bytes before it, the newest lowest.

    A stream is a text's words with single spaces and an end byte, which also
    stands for what precedes the text.
    """
    pad = _END * order
    streams = [b" ".join(words_of(t)) + _END for t in texts]
    joined = np.frombuffer(pad + pad.join(streams), np.uint8).astype(np.int64)
    code = joined[order:].copy()
    for back in range(1, order + 1):
        code |= joined[order - back:len(joined) - back] << (8 * back)
    wanted = np.ones(len(code), bool)
    at = 0
    for stream in streams[:-1]:
        at += len(stream)
        wanted[at:at + order] = False
        at += order
    return code[wanted]


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique, place = np.unique(keys, return_inverse=True)
    return unique, np.bincount(place, counts, len(unique))


class ByteTrie:
    """Probabilities of bytes after contexts, from the shortest contexts up."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, ...]] = []

    def extended(self, strings: np.ndarray, counts: np.ndarray, order: int) -> ByteTrie:
        """This trie with the levels up to ``order`` added, from counts of strings of that order."""
        trie = ByteTrie()
        trie.levels = list(self.levels)
        seen = counts > 0
        for k in range(len(self.levels), order + 1):
            keys, n = _summed(strings[seen] & ((1 << 8 * (k + 1)) - 1), counts[seen])
            contexts, place = np.unique(keys >> 8, return_inverse=True)
            total = np.bincount(place, n, len(contexts))
            kinds = np.bincount(place, minlength=len(contexts))
            # Half a count of every byte seen is put aside for those not seen.
            excluded = np.bincount(place, trie.chance(keys & ((1 << 8 * k) - 1), k - 1), len(contexts))
            escape = 0.5 * kinds / total / np.maximum(1 - excluded, 1e-9)
            trie.levels.append((keys, (n - 0.5) / total[place], contexts, escape))
        return trie

    def chance(self, strings: np.ndarray, order: int) -> np.ndarray:
        """Probability of each string's newest byte after the ``order`` bytes before it."""
        if order < 0:
            return np.full(len(strings), 1 / 256)
        keys, chances, contexts, escape = self.levels[order]
        if not len(keys):
            return self.chance(strings & ((1 << 8 * order) - 1), order - 1)
        place = np.minimum(np.searchsorted(keys, strings), len(keys) - 1)
        out = chances[place]
        unseen = np.flatnonzero(keys[place] != strings)
        if len(unseen):
            rest = strings[unseen]
            at = np.minimum(np.searchsorted(contexts, rest >> 8), len(contexts) - 1)
            weight = np.where(contexts[at] == rest >> 8, escape[at], 1.0)
            out[unseen] = weight * self.chance(rest & ((1 << 8 * order) - 1), order - 1)
        return out


def _word_key(word: bytes) -> int:
    """A negative number, so that words never meet byte strings; the empty word is a text's end."""
    return xxhash.xxh64_intdigest(word) // 2 - (1 << 63)


def _chunks(texts: list[bytes]) -> Iterator[slice]:
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= _CHUNK_BYTES:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


class _Lookup:
    """Values by key, found through a sparse table of slots, else by bisection."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.shift = 64 - max(4, int(len(keys)).bit_length() + 2)
        self.table = np.zeros(1 << (64 - self.shift), np.int32)
        self.table[self._slot(self.keys)] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(self.shift)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        place = self.table[self._slot(keys)]
        missed = np.flatnonzero(self.keys[place] != keys)
        place[missed] = np.searchsorted(self.keys, keys[missed])
        return self.values[place]


def _shared_trie(learned: DataFrame) -> ByteTrie:
    """The trie's shortest contexts, counted over all training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            texts = text_bytes(batch.column(0))
            for chunk in _chunks(texts):
                keys, n = np.unique(strings_of(texts[chunk], SHARED_ORDER), return_counts=True)
                total.update(dict(zip(keys.tolist(), n.tolist())))
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int64()),
                                          pa.array(total.values(), pa.int64())], ["key", "n"])

    rows = learned.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    return ByteTrie().extended(rows["key"].to_numpy(), rows["n"].to_numpy().astype(float), SHARED_ORDER)


def _ask(block: pa.Table) -> pa.Table:
    """The distinct words and byte strings of a block, with their counts in its training texts."""
    texts, held = text_bytes(block["text"].combine_chunks()), block["held_out"].to_numpy()
    keys, counts = [], []
    words: Counter = Counter()
    others: set[bytes] = set()
    for chunk in _chunks(texts):
        for out in (False, True):
            part = [t for t, h in zip(texts[chunk], held[chunk]) if h == out]
            if not part:
                continue
            unique, n = np.unique(strings_of(part, ORDER), return_counts=True)
            keys.append(unique)
            counts.append(np.zeros(len(n)) if out else n.astype(float))
            for text in part:
                (others if out else words).update(words_of(text))
            if not out:
                words[b""] += len(part)
    others.add(b"")
    for word in others - words.keys():
        words[word] = 0
    strings, n = _summed(np.concatenate(keys), np.concatenate(counts))
    del keys, counts
    # Idle Python workers would keep what Arrow has freed.
    pa.default_memory_pool().release_unused()
    hashes = np.fromiter(map(_word_key, words), np.int64, len(words))
    return pa.table({"block": pa.repeat(block["block"][0], len(strings) + len(hashes)),
                     "key": np.concatenate([strings, hashes]),
                     "n": np.concatenate([n, np.fromiter(words.values(), float, len(words))]).astype(np.int64)})


def _answer(block: pa.Table, answers: pa.Table) -> pa.Table:
    """Sums over each document of its block from the answers to the block's questions."""
    if not block.num_rows:
        return pa.table({"doc_id": block["doc_id"], "held_out": pa.array([], pa.bool_())} | {
            c: pa.array([], t) for c, t in (("n_tokens", pa.int64()), ("n_known", pa.int64()), ("new_words", pa.int64()),
                                            ("word_logs", pa.float64()), ("score", pa.float64()))})
    key, value = answers["key"].to_numpy(), answers["value"].to_numpy()
    strings = _Lookup(key[key >= 0], np.log10(value[key >= 0]))
    counts = _Lookup(key[key < 0], value[key < 0])
    texts = text_bytes(block["text"].combine_chunks())
    n_tokens, n_known, logs, scores = [], [], [], []
    for chunk in _chunks(texts):
        split = [[*words_of(t), b""] for t in texts[chunk]]
        distinct = list({w for words in split for w in words})
        found = counts(np.fromiter(map(_word_key, distinct), np.int64, len(distinct)))
        count_of = dict(zip(distinct, found.tolist()))
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        c = np.fromiter((count_of[w] for words in split for w in words), float, int(sizes.sum()))
        starts = np.cumsum(sizes) - sizes
        n_tokens += sizes.tolist()
        n_known += np.add.reduceat(c > 0, starts, dtype=np.int64).tolist()
        logs += np.add.reduceat(np.log10(c + 0.1), starts).tolist()
        lengths = np.fromiter((max(1, sum(map(len, w)) + len(w) - 1) for w in split), np.int64, len(split))
        scores += np.add.reduceat(strings(strings_of(texts[chunk], ORDER)), np.cumsum(lengths) - lengths).tolist()
    pa.default_memory_pool().release_unused()
    new = np.zeros(len(texts), np.int64)
    new[0] = pc.sum(answers["is_new"]).as_py() or 0
    return pa.table({"doc_id": block["doc_id"], "held_out": block["held_out"], "n_tokens": n_tokens,
                     "n_known": n_known, "new_words": new, "word_logs": logs, "score": scores})


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every whole text under the byte model, next to a word-frequency base.

    Both learn from the documents outside the held-out fold and read the same
    stream: words in lower case, single spaces and an end.  Returns doc_id,
    held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score and score.  Null and empty texts are an end alone.  Rows
    without an id are learned from.  An empty table gives an empty result;
    repeated rows count, and other columns are ignored.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_ONE_IN == 0, F.lit(False))
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    blocks, n_blocks = in_blocks(docs, BLOCK_BYTES)
    shared = docs.sparkSession.sparkContext.broadcast(_shared_trie(docs.where("NOT held_out").select("text")))
    asked = blocks.groupBy("block").applyInArrow(_ask, "block long, key long NOT NULL, n long").repartition("key")
    # Filters on an aggregate's output stay above the shuffle, so both kinds of key share it.
    totals = asked.groupBy("key").agg(
        F.sum("n").alias("n"), F.min(F.when(F.col("n") > 0, F.col("block"))).alias("first"),
        F.max("key").alias("kind"))

    def chances(strings: pa.Table) -> pa.Table:
        keys = strings["key"].to_numpy()
        trie = shared.value.extended(keys, strings["n"].to_numpy().astype(float), ORDER)
        return pa.table({"key": keys, "value": trie.chance(keys, ORDER)})

    # All strings that end in the same three context bytes meet, at most 2**24 of them.
    context = F.shiftright("key", 8).bitwiseAND(F.lit(0xFFFFFF))
    strings = (totals.where("kind >= 0").groupBy(F.pmod(F.xxhash64(context), F.lit(8 * n_blocks)).alias("part"))
               .applyInArrow(chances, "key long, value double"))
    values = strings.withColumn("first", F.lit(None).cast("long")).unionByName(
        totals.where("kind < 0").select("key", F.col("n").cast("double").alias("value"), "first"))
    answers = asked.join(values, "key").select(
        "block", "key", "value",
        F.coalesce((F.col("n") > 0) & (F.col("block") == F.col("first")), F.lit(False)).cast("int").alias("is_new"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    sums = stored(blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _answer, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, new_words long, "
                 "word_logs double, score double"), "byte-model")
    tokens, words = sums.agg(F.sum(F.when(~F.col("held_out"), F.col("n_tokens"))), F.sum("new_words")).first()
    tokens, words = tokens or 0, words or 0
    return sums.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("word_logs") - F.col("n_tokens") * float(np.log10(tokens + 0.1 * (words + 1)))).alias("base_score"),
        "score")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under the byte model and under word frequencies."""
    return score_texts(documents(spark, folder))
