"""Byte-level BPE by speculation: longest matches first, exact merging only where they fail.

Greedy longest match proposes the tokens of a word.  A sequence of tokens is
the BPE encoding exactly when every neighbouring pair would stay apart, which
one vectorised test decides for all pairs at once.  Only words with a failing
pair go through the merge list.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import pre_tokenizers

from tillwise.llm.common import documents, text_bytes

VOCABULARY_FILE = "byte_bpe_50k.json"
_NEVER = np.iinfo(np.int64).max
_CHUNK_BYTES = 1 << 20
_CACHED_WORDS = 250_000
_SHORT_WORD = 256
# Splits like the tokenizer's own pattern wherever the text has only characters that both classify alike.
_PIECES = re.compile(r" ?[^\W\d_]+|'(?:[stmd]|re|ve|ll)| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_UNSURE = re.compile("[^\0-\x1b\x20-\x84\x86-\xb1\xb4-\xb8\xba\xbb\xbf-ɏ‐-‧€]")


@dataclass
class Vocabulary:
    """Tokens as bytes by id, merges as rows (left, right, result) in rank order, and added tokens."""

    tokens: list[bytes]
    merges: np.ndarray
    added: dict[str, int]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE file of the tokenizers library (on Spark's driver; it has a fixed size)."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    # The format writes printable bytes as themselves and the others as characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ids = content["model"]["vocab"]
    added = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
    tokens = [b""] * (1 + max([*ids.values(), *added.values()]))
    for token, i in ids.items():
        tokens[i] = bytes(map(byte_of.__getitem__, token)) if token not in added else token.encode()
    for token, i in added.items():
        tokens[i] = token.encode()
    pairs = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
    merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64).reshape(-1, 3)
    return Vocabulary(tokens, merges, added)


class Encoder:
    """Encodes texts with one vocabulary; keeps the words it has seen, up to a bounded number."""

    def __init__(self, vocabulary: Vocabulary):
        self.tokens = vocabulary.tokens
        self.size = len(self.tokens)
        merges = vocabulary.merges
        self.rank_of = {(a, b): rank for rank, (a, b, _) in enumerate(merges.tolist())}
        self.results = merges[:, 2].tolist()
        keys = merges[:, 0] * self.size + merges[:, 1]
        self.rank_order = np.argsort(keys)
        self.pair_keys = keys[self.rank_order]
        # The two halves of each token and the rank that joins them.
        self.halves = np.full((self.size, 2), -1, np.int64)
        self.born = np.full(self.size, -1, np.int64)
        self.halves[merges[:, 2]] = merges[:, :2]
        self.born[merges[:, 2]] = np.arange(len(merges))
        added = set(vocabulary.added.values())
        self.byte_ids = [0] * 256
        for i, token in enumerate(self.tokens):
            if len(token) == 1 and i not in added:
                self.byte_ids[token[0]] = i
        self.id_of = {t: i for i, t in enumerate(self.tokens)
                      if t and i not in added and (len(t) == 1 or self.merged(t) == [i])}
        # The longest token that starts with each two bytes, so that matching starts no higher.
        self.reach: dict[bytes, int] = {}
        for token in self.id_of:
            self.reach[token[:2]] = max(len(token), self.reach.get(token[:2], 1))
        self.added = vocabulary.added
        self.split_added = re.compile("|".join(
            re.escape(t) for t in sorted(self.added, key=len, reverse=True))) if self.added else None
        self.library_split = pre_tokenizers.ByteLevel(add_prefix_space=False)
        # Words of late and words from before; whoever is met again moves back up.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.fitting: dict[int, bool] = {}

    def merged(self, word: bytes) -> list[int]:
        """Exact merging: always the leftmost pair of the lowest rank."""
        ids = [self.byte_ids[b] for b in word]
        rank_of, results = self.rank_of.get, self.results
        if len(ids) > _SHORT_WORD:
            return self._merged_long(ids)
        none = len(results)
        ranks = [rank_of(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) < none:
            i = ranks.index(rank)
            ids[i:i + 2] = [results[rank]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((ids[i - 1], ids[i]), none)
            if i < len(ranks):
                ranks[i] = rank_of((ids[i], ids[i + 1]), none)
        return ids

    def _merged_long(self, ids: list[int]) -> list[int]:
        """The same with a heap of pairs, so that a very long word takes little more than linear time."""
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))
        rank_of = self.rank_of
        heap = [(rank_of[p], i, *p) for i, p in enumerate(zip(ids, ids[1:])) if p in rank_of]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j] = self.results[rank], -1
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(ids) and (p := (ids[k], ids[after[k]])) in rank_of:
                    heapq.heappush(heap, (rank_of[p], k, *p))
        return [i for i in ids if i >= 0]

    def _longest_matches(self, word: bytes) -> list[int]:
        found, at, end = [], 0, len(word)
        id_of, reach = self.id_of.get, self.reach.get
        while at < end:
            stop = min(end, at + reach(word[at:at + 2], 1))
            while (token := id_of(word[at:stop])) is None:
                stop -= 1
            found.append(token)
            at = stop
        return found

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether BPE leaves each token pair as it is.

        While the left token is built, the piece at the boundary is one of its
        right-hand descendants until the merge that absorbs it; likewise on the
        right.  The pair breaks if two such pieces can merge with each other
        before either is absorbed; of equal ranks, the leftmost goes first.
        """
        apart = np.ones(len(left), bool)
        a, a_gone = left, np.full(len(left), _NEVER)
        while (live := a >= 0).any():
            b, b_gone = right, np.full(len(right), _NEVER)
            while (both := live & (b >= 0)).any():
                key = a * self.size + b
                place = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
                rank = np.where(both & (self.pair_keys[place] == key), self.rank_order[place], _NEVER)
                apart &= ~((rank < a_gone) & (rank <= b_gone) & (rank < _NEVER))
                b_gone = np.where(both, self.born[b], -1)
                b = np.where(both, self.halves[b, 0], -1)
            a_gone = np.where(live, self.born[a], -1)
            a = np.where(live, self.halves[a, 1], -1)
        return apart

    def learn(self, words: set[str]) -> None:
        """Encode new words: propose, test all neighbouring pairs together, merge the failures."""
        if len(self.fitting) > _CACHED_WORDS:
            self.fitting.clear()
        names = list(words)
        proposed = [self._longest_matches(w.encode("utf-8")) for w in names]
        lengths = np.fromiter(map(len, proposed), np.int64, len(proposed))
        ids = np.fromiter((i for p in proposed for i in p), np.int64, int(lengths.sum()))
        owner = np.repeat(np.arange(len(proposed)), lengths)
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        keys, place = np.unique(ids[inner] * self.size + ids[inner + 1], return_inverse=True)
        new = np.array([k for k in keys.tolist() if k not in self.fitting], np.int64)
        if len(new) and len(self.pair_keys):
            self.fitting.update(zip(new.tolist(), self.stay_apart(*np.divmod(new, self.size)).tolist()))
        fits = np.array([self.fitting.get(k, True) for k in keys.tolist()], bool)
        failed = set(owner[inner[~fits[place]]].tolist()) if len(keys) else ()
        for n, (name, tokens) in enumerate(zip(names, proposed)):
            if n in failed:
                tokens = self.merged(name.encode("utf-8"))
            self.known[name] = array("i", tokens).tobytes()

    def _pieces(self, text: str) -> list[str]:
        if _UNSURE.search(text) is None:
            return _PIECES.findall(text)
        return [text[a:b] for _, (a, b) in self.library_split.pre_tokenize_str(text)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; added tokens found in a text keep their own id."""
        split = []
        for text in texts:
            parts, at = [], 0
            for special in self.split_added.finditer(text) if self.split_added else ():
                parts += [self._pieces(text[at:special.start()]), self.added[special[0]]]
                at = special.end()
            split.append([*parts, self._pieces(text[at:])])
        words = {w for parts in split for p in parts if isinstance(p, list) for w in p}
        if len(self.known) > _CACHED_WORDS:
            self.known, self.older = {}, self.known
        new = words - self.known.keys()
        again = new & self.older.keys()
        self.known.update((w, self.older[w]) for w in again)
        if new := new - again:
            self.learn(new)
        return [np.frombuffer(b"".join(
            b"".join(map(self.known.__getitem__, p)) if isinstance(p, list) else np.int32(p).tobytes()
            for p in parts), "<i4") for parts in split]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, token_ids, decoded) of every whole text.

    Null and empty texts have no tokens and decode to an empty text.  Rows are
    independent, so repeated ids give repeated rows; other columns are ignored.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("token_ids", T.ArrayType(T.IntegerType(), False)),
                           T.StructField("decoded", T.StringType())])
    arrow = to_arrow_schema(schema)
    # As large as the vocabulary, whatever the corpus; workers keep it, and their known words, between tasks.
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                # Short texts go together; a text longer than a chunk goes alone.
                stop, size = at, 0
                texts = []
                while stop < batch.num_rows and (not texts or size < _CHUNK_BYTES):
                    texts += [t.decode("utf-8", "replace") for t in text_bytes(batch.column(1)[stop:stop + 1])]
                    size += len(texts[-1])
                    stop += 1
                ids = encoder.encode(texts)
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[at:stop].cast(arrow.field(0).type),
                    pa.ListArray.from_arrays(ends, np.concatenate(ids)).cast(arrow.field(1).type),
                    pa.array(map(encoder.decode, ids), pa.string()).cast(arrow.field(2).type)], schema=arrow)
                at = stop

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def encode_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, token_ids, decoded) with the vocabulary file in ``tokenizer_dir``.

    By default that is the folder named by the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_and_decode(docs, read_vocabulary(os.path.join(folder, VOCABULARY_FILE)))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count and digests of its token ids and of their decoding."""
    return encode_corpus(documents(spark, folder)).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
