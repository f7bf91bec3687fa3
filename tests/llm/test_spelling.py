"""Spelling variants against brute force, on words made up for the test."""

import random
import re
from collections import Counter

from tests.llm.rows import documents
from tillwise.llm.spelling import spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]{7,}", t))
    counts = {w: n for w, n in counts.items() if n >= 2}
    rows = {}
    for w, n in counts.items():
        near = sorted((-counts[o], o) for o in counts if one_edit(w, o))
        form = near[0] if near and -near[0][0] >= 10 * n else None
        rows[w] = [form and form[1], n, len(near), form and -form[0]]
    result = set()
    for w, (form, *numbers) in rows.items():
        root = w
        while rows[root][0]:
            root = rows[root][0]
        result.add((w, form, root, *numbers))
    return result


def test_variants_equal_brute_force(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abenoéÉ×") for _ in range(rng.randint(6, 9))) for _ in range(40)]
    # Chains of ever rarer variants, ties, anagrams, doubled letters and a very long run.
    words += ["restaurant"] * 3 + ["Restaurant", "listens", "silents", "aaaaaaa", "aaaaaaaa", "baaaaaaa", "x" * 5000,
                                   "x" * 5001]
    texts = []
    for w in words:
        for other in {w, w[1:], w[:3] + w[4:], w[:2] + "z" + w[3:], w + "e"}:
            texts.append(f"{other}, " * rng.choice([1, 2, 3, 25, 40, 300]))
    chain = ["chain" + "x" * i + "abcd" for i in range(5)]
    texts += [f"{w} " * 10 ** i for i, w in enumerate(chain) for _ in range(2)]
    texts += [None, "", "short words", texts[0]]
    docs = documents(spark, [(i, t, None, "clash", 1) for i, t in enumerate(texts)])
    got = spelling_variants(docs).collect()
    expected = plain_variants(texts)
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert {r.root for r in got if r.word == chain[0]} == {chain[4]}


def test_no_documents(spark):
    assert spelling_variants(documents(spark, [])).count() == 0
