"""Weights and ranks against a direct computation over small tables."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from heliodesk.llm import resampling
from tests.llm.conftest import prose


def direct(rows, target, percent):
    def of(text):
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        return len(words), [zlib.crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]

    found = [of(text) for _, text in rows]
    s, t = Counter(b for _, f in found for b in f), Counter(b for text in target for b in of(text)[1])
    S, T = s.total(), t.total()
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000)))) for b in s}
    out = []
    for (doc_id, _), (n_words, features) in zip(rows, found):
        weight = sum(gain[b] for b in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(features), weight, score, None, n_words])
    able = sorted((r for r in out if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, r in enumerate(able[: percent * len(able) // 100], 1):
        r[4] = rank
    return Counter(tuple(r[:5]) for r in out)


@pytest.fixture(scope="module")
def target(spark):
    texts = [prose(3, 50), prose(12, 30).upper(), None, "", "price 5 tag"]
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "item_id long, text string, row string")


@pytest.mark.parametrize("percent", [25, 100, 0])
def test_odd_rows(docs, rows, target, percent):
    found = resampling.drawn(resampling.weighted(docs, target), percent)
    got = Counter(tuple(r) for r in found.select("doc_id", "n_features", "weight", "score", "rank").collect())
    assert got == direct([r[:2] for r in rows], [r.text for r in target.collect()], percent)


def test_drawn_documents_keep_their_columns(docs, target):
    ranks = resampling.drawn(resampling.weighted(docs, target), 50).where("rank is not null")
    taken = resampling.resampled(docs, target, 50)
    assert taken.columns == docs.columns
    assert Counter(r.doc_id for r in taken.collect()) == Counter(r.doc_id for r in ranks.collect())


def test_empty_tables(no_docs, docs, target):
    assert resampling.drawn(resampling.weighted(no_docs, target)).collect() == []
    assert resampling.resampled(docs.limit(3), target.limit(0)).count() <= 3
