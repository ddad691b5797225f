"""Small document tables for the text jobs, with the odd rows that real tables hold."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int, vocabulary: int = 400) -> str:
    """Invented words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):x}{'é' * rng.randrange(2)}" for _ in range(n))


def odd_rows() -> list[tuple]:
    """Made-up documents: copies, near copies, NULLs, empty, white-space-only and very long texts."""
    base = [prose(i, 30 + 7 * i) for i in range(30)]
    near = [" ".join([*t.split()[:-1], "changed"]) for t in base[10:16]]
    shared = prose(999, 80)
    texts = [
        *base, *base[:5], *near, None, None, "", "", " \t\n\r ", "one", "one two", "a b c", "A B c",
        f"{prose(70, 60)} {shared} {prose(71, 40)}", f"{prose(72, 20)}\n{shared}\n{prose(73, 90)}",
        "same line here\n" * 40, "x" * 5000, "Ünder THE mit license. cc by-nc cc by nc, Apache License, Version 2",
        "<|endoftext|> It's 2024!! <|startoftext|>don't K É́ \U0001f600 #*$%", prose(5, 20000, 9000),
        "price $5 | $6 & 7% <b> #tag " * 12, "LOUD WORDS " * 30,
    ]
    rows = [(i, t, "en", f"s{i % 4}" if i % 7 else None, None if t is None else len(t)) for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[3], (None, base[7], None, None, None), (7, "another text under a used id", "en", "s0", 1)]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return [(r[0], r[1], r[3]) for r in odd_rows()]


@pytest.fixture(scope="session")
def docs(spark):
    """The odd rows, with further columns whose names the jobs might use themselves."""
    clashing = ["size", "row", "chunk", "words", "key", "node", "bytes", "label", "at", "count", "value", "part"]
    table = spark.createDataFrame(odd_rows(), SCHEMA)
    return table.selectExpr("*", *[f"'x' as `{name}`" for name in clashing]).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
