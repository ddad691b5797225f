"""Removed passages against looking up every string of the given length."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from heliodesk.llm import suffix_dedup
from heliodesk.llm.suffix_dedup import remove_repeats
from tests.llm.conftest import prose


def direct(rows, length, keep_first):
    places = defaultdict(list)
    texts = [(t or "").encode() for _, t in rows]
    for d, t in enumerate(texts):
        for i in range(len(t) - length + 1):
            places[t[i : i + length]].append((d, i))
    gone = defaultdict(set)
    for found in places.values():
        if len(found) > 1:
            for d, i in found[1:] if keep_first else found:
                gone[d].update(range(i, i + length))
    out = Counter()
    for d, (doc_id, _) in enumerate(rows):
        kept = bytes(b for i, b in enumerate(texts[d]) if i not in gone[d])
        spans = sum(i - 1 not in gone[d] for i in gone[d])
        out[doc_id, kept, len(texts[d]), len(gone[d]), spans] += 1
    return out


def result(docs, length, keep_first):
    got = remove_repeats(docs, length, keep_first).collect()
    return Counter((r.doc_id, bytes(r.kept_bytes), r.n_bytes, r.n_removed, r.n_spans) for r in got)


@pytest.mark.parametrize("letters, n", [("ab", 60), ("a", 40), ("abcdefgh", 300), ("a", 1), ("ab", 2)])
def test_previous_factors_of_all_suffixes(letters, n):
    text = "".join(random.Random(n).choices(letters, k=n)).encode()
    suffixes = [text[i : i + 24].ljust(24, b"\0") for i in range(n)]
    windows = np.frombuffer(b"".join(suffixes), np.uint8).reshape(n, 24)
    order = np.array(sorted(range(n), key=lambda i: (suffixes[i], -i)))  # ties may stand in any order
    shared = lambda i, j: len(os.path.commonprefix([suffixes[i], suffixes[j]]))
    want = [max((shared(i, j) for j in range(i)), default=0) for i in range(n)]
    assert suffix_dedup.previous_factors(order, suffix_dedup._common(windows, order)).tolist() == want


def test_different_segments_with_equal_polynomial_hashes(spark):
    """Two made-up texts that hashes by powers modulo 2**64 can't tell apart."""
    bits = [bin(i).count("1") % 2 for i in range(1024)]
    rows = [(i, "".join("ab"[b ^ i] for b in bits)) for i in (0, 1)]
    assert result(spark.createDataFrame(rows, "doc_id long, text string"), 200, True) == direct(rows, 200, True)


def test_odd_rows_without_any_occurrence(docs, rows):
    short = docs.where("length(text) < 20000 or text is null")
    assert result(short, 200, False) == direct([r[:2] for r in rows if len(r[1] or "") < 20000], 200, False)


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("crowd, suffixes, together", [(1000, 1_000_000, 200_000), (2, 1_000_000, 300), (1000, 200, 300)])
def test_shared_passages_between_different_neighbours(spark, monkeypatch, keep_first, crowd, suffixes, together):
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
    monkeypatch.setattr(suffix_dedup, "CROWDED_SUFFIXES", suffixes)
    monkeypatch.setattr(suffix_dedup, "TOGETHER", together)
    rng, passages = random.Random(4), [prose(900 + i, 40) for i in range(4)]
    rows = [(0, "ab" * 400), (1, "x" * 300 + "ab" * 200)]
    for i in range(2, 40):
        parts = [prose(i, rng.randrange(30)), rng.choice(passages)[rng.randrange(60) :], prose(100 + i, 9), rng.choice(passages), rng.choice("abc")]
        rows.append((i, " ".join(parts)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(docs, 120, keep_first) == direct(rows, 120, keep_first)


def test_empty_table(no_docs):
    assert remove_repeats(no_docs).collect() == []
