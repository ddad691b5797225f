"""Near-duplicate components against comparing all pairs."""

import random
from collections import Counter

import numpy as np
import pytest

from heliodesk.llm import lsh_forest
from heliodesk.llm.components import connected
from heliodesk.llm.lsh_forest import near_duplicates, parities
from tests.llm.conftest import prose


def direct(rows, k, percent):
    def of(text):
        w = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        return {tuple(w[i : i + k]) for i in range(max(1, len(w) - k + 1))} if w else set()

    sets = [of(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= percent * len(x | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return Counter((r[0], len(s), least[g], r[0] == least[g]) for r, s, g in zip(rows, sets, group))


@pytest.mark.parametrize("k, percent", [(3, 85), (5, 80)])
def test_odd_rows(docs, rows, k, percent):
    assert Counter(map(tuple, near_duplicates(docs, k, percent).drop("row").collect())) == direct([r[:2] for r in rows], k, percent)


def test_one_text_with_many_small_changes_is_one_component(spark, monkeypatch):
    monkeypatch.setattr(lsh_forest, "PAIRS_AT_ONCE", 20)
    rng, first = random.Random(1), prose(1, 200).split()
    rows = [(500 + i, prose(i + 7, 60)) for i in range(50)]
    for i in range(150):
        changed = list(first)
        changed[rng.randrange(200)] = f"new{i}"
        rows.append((i, " ".join(changed)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(map(tuple, near_duplicates(table, 3, 85).drop("row").collect())) == direct(rows, 3, 85)


def template_group():
    """Made-up texts of one template: 100 at 83% of each other, and 30 pairs at 86%."""
    rng, first = random.Random(3), prose(2, 200, 9000).split()

    def changed(words, n, name):
        words = list(words)
        for i in range(n):
            # Four words apart, so that each change alters three shingles of its own.
            at = rng.choice([p for p in range(4, 196, 4) if words[p] == first[p]])
            words[at] = f"{name}n{i}"
        return words

    texts = [changed(first, 3, f"single{i}") for i in range(100)]
    for i in range(30):
        both = changed(first, 1, f"both{i}")
        texts += [changed(both, 2, f"left{i}"), changed(both, 3, f"right{i}")]
    return [(i, " ".join(t)) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def template():
    rows = template_group()
    want = direct(rows, 3, 85)
    assert sum(not kept for *_, kept in want.elements()) >= 30
    return rows, want


def test_links_among_many_texts_just_below_the_threshold(spark, monkeypatch, template):
    monkeypatch.setattr(lsh_forest, "DEPTH", 0)  # one large region in every tree
    monkeypatch.setattr(lsh_forest, "CLOSEST", (1, 4, 1000))
    rows, want = template
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(map(tuple, near_duplicates(table, 3, 85).drop("row").collect())) == want


def test_crowded_regions_are_divided_by_further_hashes(spark, template):
    rows, want = template
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(map(tuple, near_duplicates(table, 3, 85, crowd=60).drop("row").collect())) == want


def test_parities_never_count_more_differences_than_there_are():
    rng = np.random.default_rng(5)
    for n in (1, 30, 3000):
        x, y = (np.unique(rng.integers(0, 4 * n, n)).astype(np.uint64) for _ in range(2))
        bits = np.unpackbits(parities(x) ^ parities(y)).sum()
        assert bits <= len(np.setxor1d(x, y))


def test_long_chains_and_stars_are_joined(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(i, 7) for i in range(200, 230)] + [(7, 7), (1, 2), (2, 1)]
    got = {r.node: r.root for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 230)} | {2: 1}


def test_empty_table(no_docs):
    assert near_duplicates(no_docs).collect() == []
