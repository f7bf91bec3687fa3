import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.rows import documents, odd_documents
from tillwise.llm.byte_model import ORDER, ByteTrie, score_texts, strings_of


def plain_ppm(train, text, order=ORDER):
    """Escape and exclusion followed symbol by symbol, with counts kept in dictionaries."""
    stream = lambda t: b"\n" * order + b" ".join((t or "").encode().lower().split()) + b"\n"
    counts = defaultdict(Counter)
    for t in train:
        s = stream(t)
        for i in range(order, len(s)):
            for k in range(order + 1):
                counts[s[i - k:i]][s[i]] += 1
    total, s = 0.0, stream(text)
    for i in range(order, len(s)):
        excluded, chance = set(), 1.0
        for k in range(order, -1, -1):
            seen = counts.get(s[i - k:i])
            if not seen:
                continue
            # Chances of this context alone, then scaled to the symbols still possible.
            left = 1 - sum(full_chance(counts, s[i - k:i], x) for x in excluded)
            if s[i] in seen:
                chance *= (seen[s[i]] - 0.5) / sum(seen.values()) / left
                break
            chance *= 0.5 * len(seen) / sum(seen.values()) / left
            excluded = set(seen)
        else:
            chance /= 256 - len(excluded)
        total += math.log10(chance)
    return total


def full_chance(counts, context, symbol):
    seen = counts[context]
    return (seen[symbol] - 0.5) / sum(seen.values())


def test_scores_equal_direct_computation(spark):
    rows = [(i, t[:400] if t else t, *r) for i, t, *r in odd_documents() if i is not None]
    train = [r[1] for r in rows if zlib.crc32(str(r[0]).encode()) % 10]
    tokens = Counter(w for t in train for w in [*(t or "").encode().lower().split(), None])
    total, kinds = sum(tokens.values()), len(tokens)
    got = {r.doc_id: r for r in score_texts(documents(spark, rows)).collect()}
    for i, text, *_ in rows:
        own = [*(text or "").encode().lower().split(), None]
        base = sum(math.log10((tokens[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in own)
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in tokens for w in own), total)
        assert r.held_out == (zlib.crc32(str(i).encode()) % 10 == 0)
        assert r.base_score == pytest.approx(base)
        assert r.score == pytest.approx(plain_ppm(train, text), rel=1e-6)


def test_chances_of_all_bytes_sum_to_one():
    codes, n = np.unique(strings_of([b"abracadabra alakazam", b"abba"], ORDER), return_counts=True)
    trie = ByteTrie().extended(codes, n.astype(float), ORDER)
    for context in (b"abrac", b"zzzzz", b"\n\n\nab"):
        code = int.from_bytes(context, "big") << 8
        assert trie.chance(code + np.arange(256), ORDER).sum() == pytest.approx(1)


def test_no_documents(spark):
    assert score_texts(documents(spark, [])).count() == 0
