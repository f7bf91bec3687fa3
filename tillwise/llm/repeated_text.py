"""Exact repeats of 50 bytes across documents, read off merged Burrows-Wheeler transforms.

Text that may repeat is cut at content-defined anchors, so that equal 50-byte
strings always lie in pieces with the same anchor.  Pieces meet by anchor; each
shard of them gets its own Burrows-Wheeler transform.  The transforms are
merged by refining their interleaving one symbol at a time.  A border between
neighbours that appears at step k means k - 1 symbols in common, so after 50
steps equal strings form intervals.  The merge reads the transforms in their
own order and never sorts suffixes again.

A passage with ever new surroundings gives its anchor a new piece each time.
Pieces of such crowded anchors are cut further into single 50-byte windows,
which meet by their own hash, so no anchor has to fit one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.common import documents, in_blocks, text_bytes

LENGTH = 50
BLOCK_BYTES = 16 << 20
_ANCHOR = 24
_WINDOWS = LENGTH - _ANCHOR + 1
_CHUNK_BYTES = 1 << 19
_SHARD_BYTES = 1 << 20
#: Pieces that may meet at one anchor, about one shard; with more, their windows meet one by one.
CROWDED = 1 << 14
_KEY_ANCHOR = (1 << 24) - 1
#: A window's place in its piece; the bits above it hold the piece's check.
_START_BITS = 8
_BASE = 0x9E3779B97F4A7C15


def _hashes(text: np.ndarray) -> np.ndarray:
    """A mixed hash of the ``_ANCHOR`` bytes from each place on, built from hashes of 8 and 16 bytes."""
    def joined(left: np.ndarray, size: int, right: np.ndarray, right_size: int) -> np.ndarray:
        out = left * np.uint64(pow(_BASE, right_size, 1 << 64))
        out[:len(text) - size] += right[size:]
        return out

    eight = text.astype(np.uint64) + np.uint64(1)
    for size in (1, 2, 4):
        eight = joined(eight, size, eight, size)
    whole = eight
    for size in range(8, _ANCHOR, 8):
        whole = joined(whole, size, eight, 8)
    whole = (whole ^ (whole >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return whole ^ (whole >> np.uint64(29))


def pieces(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """(text, start, windows, anchor): runs of 50-byte windows that share their smallest hash.

    ``start`` counts in the joined texts.  A run has at most ``_WINDOWS``
    windows, so a piece never exceeds ``LENGTH + _WINDOWS - 1`` bytes.
    """
    joined = np.frombuffer(b"".join(texts), np.uint8)
    n = len(joined)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    if n < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    least, span = _hashes(joined), 1
    while span < _WINDOWS:
        step = min(span, _WINDOWS - span)
        least[:n - step] = np.minimum(least[:n - step], least[step:])
        span += step
    counts = np.maximum(0, sizes - LENGTH + 1)
    text = np.repeat(np.arange(len(texts)), counts)
    begins = np.cumsum(sizes) - sizes
    at = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + begins[text]
    # 48 bits tell anchors apart well enough, as pieces are compared anyway, and take less to send.
    anchor = (least[at] >> np.uint64(16)).view(np.int64)
    new = np.ones(len(at), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    runs = np.flatnonzero(new)
    lengths = np.diff(np.append(runs, len(at)))
    if len(runs) and lengths.max() > _WINDOWS:
        parts = -(-lengths // _WINDOWS)
        order = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        runs, lengths = np.repeat(runs, parts) + order * _WINDOWS, np.repeat(lengths, parts) - order * _WINDOWS
        lengths = np.minimum(lengths, _WINDOWS)
    return text[runs], at[runs], lengths, anchor[runs]


def _transform(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(places, transform): the joined strings' suffixes in order, and the symbol before each.

    Symbol 0 ends each string.
    """
    symbols = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.int64) + 1
    ends = np.cumsum([len(s) + 1 for s in strings]) - 1
    symbols[ends] = 0
    n = len(symbols)
    left = np.repeat(ends, np.diff(np.append(-1, ends))) - np.arange(n)

    def joined(values: np.ndarray, size: int, times: int, bits: int) -> np.ndarray:
        """The ranks of ``times`` values in a row, ``size`` apart."""
        code = values.copy()
        for k in range(size, min(size * times, n), size):
            code <<= bits
            code[:n - k] |= np.where(left[:n - k] >= k, values[k:], 0)
        return np.unique(code, return_inverse=True)[1]

    rank, size = joined(symbols, 1, 7, 9), 7
    # Three ranks fit one number as long as a shard has less than two million symbols.
    times, bits = (3, 21) if n < 1 << 21 else (2, 31)
    while size <= left.max():
        rank = joined(rank + 1, size, times, bits)
        size *= times
    places = np.argsort(rank, kind="stable")
    return places, symbols[places - 1]


def _longer(transform: np.ndarray) -> np.ndarray:
    """For each suffix of a transform the rank of the suffix one symbol longer.

    Suffixes with the same symbol before them keep their order when it is put
    in front, so the order of the transform alone tells the ranks.
    """
    ranks = np.empty(len(transform), np.int64)
    ranks[np.argsort(transform.astype(np.uint16), kind="stable")] = np.arange(len(transform))
    return ranks


def equal_strings(shards: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """(place, interval): where a 50-byte string starts that the joined shards hold twice or more.

    Equal strings have the same interval.  The interleaving starts with one
    shard after the other.  Each step moves every suffix to where the suffix
    one symbol longer belongs, and splits the intervals whose suffixes no
    longer agree.  A suffix alone in its interval stays alone, so it is left
    out from then on, as are suffixes with fewer than 50 symbols before them.
    """
    made = [_transform(s) for s in shards]
    offsets = np.cumsum([0, *(len(m[0]) for m in made)])
    places = np.concatenate([m[0] + o for m, o in zip(made, offsets)])
    # The previous symbol and the longer suffix lie in one number, so that a step looks up once.
    before = np.concatenate([(_longer(m[1]) + o) << 9 | m[1] for m, o in zip(made, offsets)])
    lengths = np.fromiter((len(s) + 1 for strings in shards for s in strings), np.int64)
    inside = np.arange(len(places)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    suffix = np.flatnonzero(inside[places] >= LENGTH)
    interval = np.zeros(len(suffix), np.int32)
    for _ in range(LENGTH):
        longer = before[suffix]
        symbol = (longer & 511).astype(np.uint16)
        order = np.argsort(symbol, kind="stable")
        symbol, interval = symbol[order], interval[order]
        new = np.ones(len(order) + 1, bool)
        new[1:-1] = (symbol[1:] != symbol[:-1]) | (interval[1:] != interval[:-1])
        met = ~(new[:-1] & new[1:])
        suffix = (longer >> 9)[order[met]]
        interval = np.cumsum(new[:-1], dtype=np.int32)[met]
    return places[suffix], interval


def _first_owners(group: pa.Table) -> pa.Table:
    """For the pieces of some anchors: the smallest document that has each 50-byte window, in runs."""
    found: dict[bytes, int] = {}
    place = np.fromiter((found.setdefault(p, len(found)) for p in group["piece"].to_pylist()), np.int64, group.num_rows)
    distinct = list(found)
    owner = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(owner, place, group["doc"].to_numpy())
    anchor = np.zeros(len(distinct), np.int64)
    anchor[place] = group["anchor"].to_numpy()
    single = np.zeros(len(distinct), bool)
    single[place] = group["single"].to_numpy()
    # A piece that is alone with its anchor shares no window with another piece, nor does a single window.
    _, kind, times = np.unique(anchor, return_inverse=True, return_counts=True)
    windows = np.fromiter(map(len, distinct), np.int64, len(distinct)) - LENGTH + 1
    alone = (times[kind] == 1) | single
    compared = np.flatnonzero(~alone)
    runs = [(np.flatnonzero(alone), 0, windows[alone], owner[alone])]
    if len(compared):
        shards, size = [[]], 0
        for i in compared.tolist():
            if size > _SHARD_BYTES:
                shards.append([])
                size = 0
            shards[-1].append(distinct[i])
            size += len(distinct[i]) + 1
        string, interval = equal_strings(shards)
        lengths = windows[compared] + LENGTH
        piece = np.repeat(np.arange(len(compared)), lengths)
        at = np.arange(len(piece)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        first = owner[compared][piece]
        if len(string):
            starts = np.flatnonzero(np.append(True, interval[1:] != interval[:-1]))
            least = np.minimum.reduceat(first[string], starts)
            first[string] = np.repeat(least, np.diff(np.append(starts, len(string))))
        real = np.flatnonzero(at < windows[compared][piece])
        new = np.append(True, (np.diff(piece[real]) != 0) | (np.diff(first[real]) != 0))
        begin = np.flatnonzero(new)
        runs.append((compared[piece[real[begin]]], at[real[begin]], np.diff(np.append(begin, len(real))), first[real[begin]]))
    of = np.concatenate([r[0] for r in runs])
    start, count, least = (np.concatenate([np.broadcast_to(r[k], r[0].shape) for r in runs]) for k in (1, 2, 3))
    order = np.argsort(of, kind="stable")
    per = np.bincount(of, minlength=len(distinct))
    begin = np.cumsum(per) - per
    times = per[place]
    rows = order[np.repeat(begin[place], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)]
    asked = np.repeat(np.arange(len(place)), times)
    # A document that is the first itself, with no other in its block, has nothing to remove.
    matters = (least[rows] < group["doc"].to_numpy()[asked]) | ~group["alone"].to_numpy()[asked]
    rows, asked = rows[matters], asked[matters]
    keys, checks = _piece_keys(distinct, anchor)
    return pa.table({"block": group["block"].to_numpy()[asked], "piece": keys[place[asked]],
                     "start": start[rows] | checks[place[asked]] << _START_BITS, "windows": count[rows], "least": least[rows],
                     "single": single[place[asked]]})


def _piece_keys(found: list[bytes], anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(key, check) of each piece: its 64-bit hash, the lower bits in ``check``.

    The key ends in bits of the anchor instead, by which most other pieces are ruled out.
    """
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found)).view(np.int64)
    return hashes & ~_KEY_ANCHOR | anchor & _KEY_ANCHOR, hashes & _KEY_ANCHOR


def _chunks(table: pa.Table):
    """(document numbers, texts) of a block, a few megabytes of text at a time."""
    texts, docs = text_bytes(table["text"].combine_chunks()), table["doc"].to_numpy()
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= _CHUNK_BYTES or i + 1 == len(texts):
            yield docs[start:i + 1], texts[start:i + 1]
            start, size = i + 1, 0


def _packed(numbers: np.ndarray) -> bytes:
    """Ascending numbers as differences, byte by byte, so that the leading zeros compress away in a shuffle."""
    return np.diff(numbers, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel())


def _single_windows(text: np.ndarray, start: np.ndarray, windows: np.ndarray, anchor: np.ndarray,
                    chosen: np.ndarray) -> tuple[np.ndarray, ...]:
    """The chosen pieces as one piece for each window."""
    times = windows[chosen]
    inside = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    return (np.repeat(text[chosen], times), np.repeat(start[chosen], times) + inside, np.ones(len(inside), np.int64),
            np.repeat(anchor[chosen], times))


def _anchors(block: pa.Table, parts: int) -> pa.Table:
    """The anchors of a block by part: those of one document, and those that several of its documents have.

    ``pieces`` holds how many different pieces each of them has, first for
    ``single`` and then for ``several``, in two bytes that stop at the largest number.
    """
    found = []
    for docs, texts in _chunks(block):
        text, start, windows, anchor = pieces(texts)
        if len(anchor):
            # Both ends tell most pieces of an anchor apart, which is enough to count them.
            ends = _hashes(np.frombuffer(b"".join(texts), np.uint8))
            ends = ends[start] * np.uint64(_BASE) + ends[start + windows + LENGTH - 1 - _ANCHOR]
            found.append((anchor, docs[text], ends))
    if not found:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    anchor, doc, ends = (np.concatenate([f[k] for f in found]) for k in (0, 1, 2))
    del found
    order = np.lexsort((ends, anchor))
    anchor, doc, ends = anchor[order], doc[order], ends[order]
    starts = np.flatnonzero(np.diff(anchor, prepend=-1))
    differs = np.append(True, (ends[1:] != ends[:-1]) | (anchor[1:] != anchor[:-1]))[:len(ends)]
    n = np.minimum(np.add.reduceat(differs, starts, dtype=np.int64), 65535).astype("<u2") if len(starts) else starts.astype("<u2")
    several = np.minimum.reduceat(doc, starts) != np.maximum.reduceat(doc, starts) if len(starts) else starts > 0
    anchor = anchor[starts]
    part = anchor % parts
    order = np.argsort(part, kind="stable")
    part, anchor, several, n = part[order], anchor[order], several[order], n[order]
    borders = np.flatnonzero(np.diff(part, prepend=-1))
    rows = [(int(part[a]), _packed(anchor[a:b][~several[a:b]]), _packed(anchor[a:b][several[a:b]]),
             n[a:b][~several[a:b]].tobytes() + n[a:b][several[a:b]].tobytes())
            for a, b in zip(borders.tolist(), [*borders[1:].tolist(), len(part)])]
    part, single, several, n = zip(*rows) if rows else ((), (), (), ())
    return pa.table({"block": pa.array([block["block"][0].as_py()] * len(rows), pa.int64()),
                     "part": pa.array(part, pa.int64()), "single": pa.array(single, pa.binary()),
                     "several": pa.array(several, pa.binary()), "pieces": pa.array(n, pa.binary())})


def _shared_anchors(part: pa.Table, most: int) -> pa.Table:
    """For each block, its anchors of this part that two or more documents have, and which of them are crowded.

    An anchor in two blocks counts as shared.  If both hold rows of one document,
    the comparison of owners finds nothing to remove.
    """
    single, several = ([_unpacked(p) for p in part[c].to_pylist()] for c in ("single", "several"))
    anchor, blocks = np.unique(np.concatenate(single + several), return_counts=True)
    shared = np.union1d(anchor[blocks > 1], np.concatenate(several))
    n = np.zeros(len(anchor), np.int64)
    for a, b, counts in zip(single, several, part["pieces"].to_pylist()):
        n[np.searchsorted(anchor, np.concatenate([a, b]))] += np.frombuffer(counts, "<u2")
    crowded = np.intersect1d(anchor[n > most], shared)
    found = [np.union1d(b, a[np.isin(a, shared, assume_unique=True)]) for a, b in zip(single, several)]
    return pa.table({"block": part["block"], "anchors": pa.array(map(_packed, found), pa.binary()), "crowded": pa.array(
        [_packed(np.intersect1d(f, crowded, assume_unique=True)) for f in found], pa.binary())})


def _shared_pieces(texts: list[bytes], shared: np.ndarray, crowded: np.ndarray):
    """The pieces whose anchor is in ``shared`` (sorted), and their bytes; single windows if it is in ``crowded``."""
    text, start, windows, anchor = pieces(texts)
    if not len(shared) or not len(anchor):
        return text[:0], start[:0], anchor[:0], []
    known = shared[np.minimum(np.searchsorted(shared, anchor), len(shared) - 1)] == anchor
    joined = b"".join(texts)
    found = text[known], start[known], windows[known], anchor[known]
    if len(crowded):
        cut = np.isin(found[3], crowded)
        found = tuple(map(np.concatenate, zip([f[~cut] for f in found], _single_windows(*found, cut))))
    text, start, windows, anchor = found
    return text, start, anchor, [joined[a:b] for a, b in zip(start.tolist(), (start + windows + LENGTH - 1).tolist())]


def _cut(block: pa.Table, answers: pa.Table) -> pa.Table:
    """The pieces of a block that have a shared anchor, each once with its smallest document.

    ``alone`` says that no other document of the block has the piece, and
    ``single`` that it is a single window of a crowded anchor.
    """
    least: dict[tuple[int, bytes], int] = {}
    more: set[tuple[int, bytes]] = set()
    shared, crowded = (np.sort(np.concatenate([np.zeros(0, np.int64), *map(_unpacked, answers[c].to_pylist())]))
                       for c in ("anchors", "crowded"))
    for docs, texts in _chunks(block) if len(shared) else ():
        text, _, anchor, found = _shared_pieces(texts, shared, crowded)
        for key, doc in zip(zip(anchor.tolist(), found), docs[text].tolist()):
            if (known := least.setdefault(key, doc)) != doc:
                more.add(key)
                least[key] = min(known, doc)
    return pa.table({"block": pa.array([block["block"][0].as_py()] * len(least) if least else [], pa.int64()),
                     # Half of an anchor brings pieces together as well, and takes less to send.
                     "anchor": pa.array([a & 0xFFFFFFFF for a, _ in least], pa.int64()),
                     "piece": pa.array([p for _, p in least], pa.binary()), "doc": pa.array(least.values(), pa.int64()),
                     "alone": pa.array([k not in more for k in least], pa.bool_()),
                     "single": pa.array(np.isin(np.fromiter((a for a, _ in least), np.int64, len(least)), crowded))})


def _remove(block: pa.Table, runs: pa.Table) -> pa.Table:
    """Each document of a block without the bytes that a smaller document has."""
    key = runs["piece"].to_numpy()
    order = np.argsort(key, kind="stable")
    keys, first, count = np.unique(key[order], return_index=True, return_counts=True)
    at, windows, least = (runs[c].to_numpy()[order] for c in ("start", "windows", "least"))
    answered = np.zeros(_KEY_ANCHOR + 1, bool)
    answered[keys & _KEY_ANCHOR] = True
    crowded = np.zeros(_KEY_ANCHOR + 1, bool)
    crowded[key[runs["single"].to_numpy()] & _KEY_ANCHOR] = True
    out = []
    for docs, texts in _chunks(block) if block.num_rows else ():
        text, start, size, anchor = pieces(texts)
        joined = b"".join(texts)
        edge = np.zeros(len(joined) + 1, np.int64)
        known = answered[anchor & _KEY_ANCHOR]
        found = text[known], start[known], size[known], anchor[known]
        # Another anchor may end in the same bits, so the whole pieces are looked up as well.
        cut = crowded[found[3] & _KEY_ANCHOR]
        text, start, size, anchor = map(np.concatenate, zip(found, _single_windows(*found, cut))) if cut.any() else found
        if len(text):
            own, check = _piece_keys([joined[a:b] for a, b in zip(
                start.tolist(), (start + size + LENGTH - 1).tolist())], anchor)
            place = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            hit = np.flatnonzero(keys[place] == own)
            times = count[place[hit]]
            row = np.repeat(first[place[hit]], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            piece = np.repeat(hit, times)
            smaller = (least[row] < docs[text[piece]]) & (at[row] >> _START_BITS == check[piece])
            begin = start[piece[smaller]] + (at[row[smaller]] & (1 << _START_BITS) - 1)
            edge += np.bincount(begin, minlength=len(edge))
            edge -= np.bincount(begin + windows[row[smaller]] + LENGTH - 1, minlength=len(edge))
        gone = np.cumsum(edge[:-1]) > 0
        data, begin = np.frombuffer(joined, np.uint8), 0
        for body in texts:
            removed = gone[begin:begin + len(body)]
            kept = body if not removed.any() else data[begin:begin + len(body)][~removed].tobytes()
            spans = int(np.count_nonzero(removed[1:] & ~removed[:-1]) + (len(removed) > 0 and removed[0]))
            out.append((len(body), len(body) - len(kept), spans, kept))
            begin += len(body)
    columns = list(zip(*out)) or [()] * 4
    return pa.table({"doc_id": block["doc_id"]} | {
        name: pa.array(c, kind) for name, c, kind in zip(("n_bytes", "n_removed", "n_spans", "kept"), columns,
                                                         (pa.int64(), pa.int64(), pa.int64(), pa.binary()))})


# Each column of a shuffled row costs some bytes even if it hardly varies, so small numbers travel in one.
_PIECE_BITS = (("anchor", 32), ("single", 1), ("alone", 1), ("block", 29))
_RUN_BITS = (("start", 32), ("windows", 6), ("single", 1))


def _in_one(table: pa.Table, bits: tuple[tuple[str, int], ...]) -> pa.Table:
    """The table with the named columns as the bits of one, ``small``, the first one lowest."""
    small, shift = np.zeros(table.num_rows, np.int64), 0
    for name, size in bits:
        small |= table[name].to_numpy().astype(np.int64) << shift
        shift += size
    return table.drop_columns([name for name, _ in bits]).add_column(0, "small", pa.array(small))


def _apart(table: pa.Table, bits: tuple[tuple[str, int], ...]) -> pa.Table:
    small = table["small"].to_numpy()
    for name, size in bits:
        values = small & (1 << size) - 1
        table = table.append_column(name, pa.array(values.astype(bool) if size == 1 else values))
        small = small >> size
    return table


def without_repeats(docs: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): whole texts without what a smaller document has.

    A byte goes if some 50-byte string over it also starts in a document with
    a smaller ``doc_id`` (an integer; a missing one counts as the largest).
    Strings are judged on the input, and never reach across documents.
    ``kept`` holds the remaining bytes.  Null texts count as empty, and texts
    under 50 bytes stay whole.  Rows with the same id do not remove each
    other's text.  Other columns are ignored.  Anchors with more than
    ``crowded`` pieces are split; the result is the same for any number.
    """
    blocks, n_blocks = in_blocks(docs.select(
        "doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc")), BLOCK_BYTES)
    grouped = blocks.groupBy("block")
    answers = (grouped.applyInArrow(lambda block: _anchors(block, n_blocks),
                                    "block long, part long, single binary, several binary, pieces binary")
               .groupBy("part").applyInArrow(lambda part: _shared_anchors(part, crowded),
                                             "block long, anchors binary, crowded binary"))
    met = grouped.cogroup(answers.groupBy("block")).applyInArrow(
        lambda block, own: _in_one(_cut(block, own), _PIECE_BITS), "small long, piece binary, doc long")
    single = F.col("small").bitwiseAND(F.lit(1 << 32)) != 0
    meeting = F.when(single, F.xxhash64("piece")).otherwise(
        F.xxhash64(F.col("small").bitwiseAND(F.lit((1 << 32) - 1))))
    runs = met.groupBy(F.pmod(meeting, F.lit(8 * n_blocks)).alias("part")).applyInArrow(
        lambda part: _in_one(_first_owners(_apart(part, _PIECE_BITS)), _RUN_BITS),
        "small long, block long, piece long, least long")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return grouped.cogroup(runs.groupBy("block")).applyInArrow(
        lambda block, own: _remove(block, _apart(own, _RUN_BITS)), f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats a smaller one, with a digest of what remains."""
    return without_repeats(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
