from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm.rows import documents, odd_documents, prose
from tillwise.llm import repeated_text
from tillwise.llm.common import in_blocks
from tillwise.llm.repeated_text import LENGTH, _anchors, _cut, _shared_anchors, equal_strings, without_repeats


def brute_force(rows):
    """Remaining bytes and spans by comparing every 50-byte string."""
    big = 1 << 63
    first = {}
    for i, text, *_ in rows:
        body = (text or "").encode()
        for k in range(len(body) - LENGTH + 1):
            s = body[k:k + LENGTH]
            first[s] = min(first.get(s, big), big - 1 if i is None else i)
    out = []
    for i, text, *_ in rows:
        body = (text or "").encode()
        gone = np.zeros(len(body) + 1, bool)
        for k in range(len(body) - LENGTH + 1):
            if first[body[k:k + LENGTH]] < (big - 1 if i is None else i):
                gone[k:k + LENGTH] = True
        spans = sum(bool(b) and not a for a, b in zip([False, *gone], gone))
        out.append((i, len(body), int(gone.sum()), spans, bytes(b for b, g in zip(body, gone) if not g)))
    return out


def test_equals_brute_force(spark):
    rows = [*odd_documents(), (40, "x" + "go " * 60, None, None, None),
            (41, prose(2)[100:300] + prose(6)[50:99], None, None, None)]
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in without_repeats(documents(spark, rows)).collect()]
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(got, key=key) == sorted(brute_force(rows), key=key)


def test_crowded_anchors_are_split(spark):
    passage = prose(9)[:53]
    rows = [(i, prose(100 + i, 12) + passage + prose(200 + i, 12), None, None, None) for i in range(40)]
    rows += odd_documents()[:4]
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in without_repeats(documents(spark, rows), crowded=3).collect()]
    assert sorted(got) == sorted(brute_force(rows))


def test_rows_of_one_id_spread_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", 2000)
    shared = prose(9, 20)
    rows = [(i, shared + prose(300 + k, 30), None, None, None) for k, i in enumerate([None, 7] * 10 + [8])]
    blocks, n_blocks = in_blocks(documents(spark, rows), 2000)
    assert n_blocks > 2 and blocks.where("doc_id IS NULL").select("block").distinct().count() > 2
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in without_repeats(documents(spark, rows)).collect()]
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted(got, key=key) == sorted(brute_force(rows), key=key)


def test_windows_of_a_crowded_anchor_meet_apart():
    passage = prose(9)[:53]
    texts = [prose(100 + i, 12) + passage + prose(200 + i, 12) for i in range(40)]
    block = pa.table({"block": [0] * 40, "doc_id": range(40), "text": texts, "doc": range(40)})
    anchors = _anchors(block, 1)
    whole, split = (_cut(block, _shared_anchors(anchors, most)).to_pylist() for most in (1000, 3))
    assert not any(r["single"] for r in whole) and len(whole) >= 40
    together = [max(Counter(r["anchor"] for r in rows if not r["single"]).values(), default=0) for rows in (whole, split)]
    assert together[0] > 3 >= together[1]
    assert all(len(r["piece"]) == LENGTH for r in split if r["single"])
    # The windows inside the passage, each once for all documents.
    inside = [r["alone"] for r in split if r["piece"] in passage.encode()]
    assert inside == [False] * (len(passage.encode()) - LENGTH + 1)


def grouped(shards):
    place, interval = equal_strings(shards)
    groups = {}
    for at, group in zip(place.tolist(), interval.tolist()):
        groups.setdefault(group, []).append(at)
    return sorted(map(sorted, groups.values()))


def test_merge_reads_the_transforms_in_their_order(monkeypatch):
    shards = [[prose(1).encode()[:300]], [prose(1).encode()[100:400], prose(2).encode()[:80]]]
    right, sorted_transform = grouped(shards), repeated_text._transform

    def in_text_order(strings):
        places, transform = sorted_transform(strings)
        back = np.argsort(places)
        return places[back], transform[back]

    monkeypatch.setattr(repeated_text, "_transform", in_text_order)
    assert len(right) == 151 and grouped(shards) != right


def test_merged_shards_group_equal_strings():
    shards = [[prose(1).encode()[:90], prose(2).encode()[:80]], [prose(1).encode()[20:95]], [b"a" * 70, b"ba" * 40]]
    joined = b"".join(s + b"\xff" for shard in shards for s in shard)
    strings = {}
    for at in range(len(joined) - LENGTH + 1):
        if b"\xff" not in joined[at:at + LENGTH]:
            strings.setdefault(joined[at:at + LENGTH], []).append(at)
    assert grouped(shards) == sorted(p for p in strings.values() if len(p) > 1)


def test_no_documents(spark):
    assert without_repeats(documents(spark, [])).count() == 0
