"""Small documents for the text tests, odd ones included.  All text is made up for the tests."""

import random

from pyspark.sql import Row

SCHEMA = "doc_id long, text string, source string, fingerprint string, n_chars long"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghilmnorstuéü") for _ in range(rng.randint(2, 9))) for _ in range(n)]


def prose(seed: int, n: int = 120) -> str:
    return "\n".join(" ".join(words(seed, n)[i:i + 14]) for i in range(0, n, 14))


def odd_documents() -> list[Row]:
    """Copies, near copies, repeated rows, ties, a very long text, nulls and texts without words."""
    passage = " ".join(words(99, 30))
    near = prose(1).split(" ")
    near[60] = "changed"
    texts = [prose(1), prose(2), prose(1), " ".join(near), None, "", " \n\t", "one", "Ünï <|endoftext|> 'tis x²",
             "go " * 50_000, "a" * 3000, "\0nul\0 inside", prose(3) + "\n" + passage, passage + "\n" + prose(4),
             prose(5, 40) + "\n" + passage, prose(6)]
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "clash", None) for i, t in enumerate(texts)]
    return rows + [rows[1], (None, prose(7), None, None, 5)]


def documents(spark, rows=None):
    return spark.createDataFrame(odd_documents() if rows is None else rows, SCHEMA)
