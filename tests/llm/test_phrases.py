"""Collocations against a direct count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from heliodesk.llm import phrases


def direct(rows, least, shown):
    sizes, counts = Counter(), defaultdict(Counter)
    for text, lang in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for m in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + m]) for i in range(len(words) - m + 1))
    out = []
    for lang, f in counts.items():
        found, n = [], sizes[lang]
        able = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in able.items() for m in range(2, len(p)) for i in range(len(p) - m + 1) if f[q := p[i : i + m]] == a}
        for p, a in able.items():
            if p not in inside:
                score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, n, -score) for rank, (score, a, p, l, r) in enumerate(sorted(found)[:shown], 1)]
    return sorted(out)


def texts(n):
    """Invented texts with a few set phrases, odd spaces and marks."""
    rng, fixed = random.Random(4), ["as a matter of fact", "New York", "of course", "été à Paris", "a b a b a b"]
    rows = []
    for i in range(n):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else f"w{int(rng.paretovariate(0.7)) % 40}" for _ in range(rng.randrange(60))]
        rows.append((rng.choice([" ", "  ", " \t"]).join(parts).replace("w7", "w7,").replace("w9 ", "w9\n"), rng.choice(["en", "fr", None])))
    return [*rows, (None, "en"), ("", "xx"), (" \t. ", None), ("x " * 3000, "en")]


@pytest.mark.parametrize("crowded, distinct, shown", [(1 << 16, 300_000, 2000), (20, 60, 15)])
def test_phrases_match_a_direct_count(spark, monkeypatch, crowded, distinct, shown):
    monkeypatch.setattr(phrases, "CROWDED", crowded)
    monkeypatch.setattr(phrases, "DISTINCT", distinct)
    rows = texts(300)
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, phrase string, n long").repartition(3)
    got = phrases.collocations(table, least=8, shown=shown).collect()
    assert sorted(map(tuple, got)) == direct(rows, 8, shown)


def test_tiles_and_sorted_pairs_count_alike(monkeypatch):
    monkeypatch.setattr(phrases, "TILE", 8)
    monkeypatch.setattr(phrases, "CROWDED", 30)
    rng = np.random.default_rng(1)
    first, second = (np.minimum(rng.pareto(0.5, 2000).astype(int), 50) for _ in range(2))
    number, left, right, counts = phrases.tiled_counts(first, second)
    assert (left[number] == first).all() and (right[number] == second).all()
    assert counts.tolist() == np.bincount(number).tolist()
    assert dict(zip(zip(left.tolist(), right.tolist()), counts.tolist())) == Counter(zip(first.tolist(), second.tolist()))


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, l, r = 9 * 10**14, 10**15 - 1, 10**15 - 3, 10**15 - 7
    table = spark.createDataFrame([(a, n, [l, a], [r, a])], "a long, n long, heads array<long>, tails array<long>")
    assert table.select(phrases._weakest_cut().alias("c")).first().c.score == 1000 * a * n // (l * r)


def test_tables_without_phrases(no_docs, docs):
    assert phrases.collocations(no_docs).collect() == []
    assert phrases.collocations(docs.limit(2)).collect() == []


def test_frequent_pairs_get_their_ids_without_a_join(spark, capsys):
    rows = [(chunk, number, number % 3, 5, 40) for chunk in range(4) for number in range(6)]
    members = spark.createDataFrame([*rows, (0, 6, 7, 7, 99)], "chunk long, number int, left long, right long, counts long")
    frequent, places = phrases._frequent(members, ["left", "right"], 100)
    places.explain()
    assert "Join" not in capsys.readouterr().out
    ids = {row.id: row.left for row in frequent.collect()}
    assert sorted(ids.values()) == [0, 1, 2]
    assert sorted((r.chunk, r.numbers, ids[r.ids], 5, r.times // 8) for r in places.collect()) == sorted(rows)


def test_pairs_are_counted_in_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BUCKET", 400)
    monkeypatch.setattr(phrases, "DISTINCT", 60)
    monkeypatch.setattr(phrases, "PLACES", 50)
    rows = texts(200)
    got = phrases.collocations(spark.createDataFrame(rows, "text string, lang string").repartition(3), least=8, shown=50).collect()
    assert sorted(map(tuple, got)) == direct(rows, 8, 50)


def test_sorted_pairs_take_few_bytes():
    rng = np.random.default_rng(2)
    left, right, counts = np.sort(rng.integers(0, 50_000, 100_000)), rng.integers(0, 50_000, 100_000), np.ones(100_000, int)
    data = phrases.packed(np.diff(left, prepend=0), right, counts)
    assert len(data) < 4 * len(left)
    again = phrases.unpacked(data, 3)
    assert (again[0].cumsum() == left).all() and (again[1] == right).all() and (again[2] == 1).all()
