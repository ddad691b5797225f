"""Sources reach their targets, and no document is taken more than twice."""

from collections import Counter, defaultdict

import pytest

from heliodesk.llm import fair_mix
from tests.llm.conftest import prose


def targets(sizes: dict) -> dict:
    """Sharing by weight, step by step: whoever is over its limit is fixed there."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, free, out = 1.5 * sum(sizes.values()), set(sizes), {}
    while free:
        each = left / sum(weight[s] for s in free)
        over = {s for s in free if each * weight[s] > 2 * sizes[s] + 1e-9}
        if not over:
            return out | {s: each * weight[s] for s in free}
        out |= {s: 2 * sizes[s] for s in over}
        left -= sum(out[s] for s in over)
        free -= over
    return out


@pytest.fixture(scope="module")
def plan(docs):
    return fair_mix.schedule(docs.where("length(text) < 3000 or text is null")).collect()


def test_targets_are_shared_by_weight_up_to_twice_a_source(plan, rows):
    sizes = defaultdict(int)
    for _, text, source in rows:
        if len(text or "") < 3000:
            sizes[source] += len((text or "").split())
    want = {(sizes[s], round(t, 6)) for s, t in targets(sizes).items()}
    assert {(r.source_size, round(r.target, 6)) for r in plan} == want


def test_taken_words_come_near_the_targets(spark):
    rows = [(i, prose(i, 20 + i % 60), "hot" if i % 3 else f"s{i % 5}") for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken, target = Counter(), {}
    first = fair_mix.schedule(table).collect()
    for r in first:
        assert r.times in (0, 1, 2)
        taken[r.source_size] += r["size"] * r.times
        target[r.source_size] = r.target
    assert all(abs(taken[s] - target[s]) <= 80 for s in target)
    again = fair_mix.schedule(table.repartition(5)).collect()
    assert {(r.doc_id, r.times) for r in again} == {(r.doc_id, r.times) for r in first}


def test_small_chunks_give_the_same_mix(docs, monkeypatch):
    key = lambda r: (r.doc_id, r.turn, r.times)
    docs = docs.dropDuplicates(["doc_id", "text"])
    whole = sorted(map(key, fair_mix.schedule(docs).collect()), key=str)
    monkeypatch.setattr(fair_mix, "ROWS_PER_CHUNK", 5)
    assert sorted(map(key, fair_mix.schedule(docs).collect()), key=str) == whole


def test_mixed_documents_keep_their_columns_and_repeat(docs):
    plan = Counter()
    for r in fair_mix.schedule(docs).collect():
        plan[r.doc_id] += r.times
    mixed = fair_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == +plan


def test_empty_table(no_docs):
    assert fair_mix.schedule(no_docs).collect() == []
    assert fair_mix.mixed_documents(no_docs).collect() == []


def test_a_source_without_words_gets_nothing_and_its_share_goes_to_the_others(spark):
    rows = [(1, "one two three four", "a"), (2, "", "b"), (3, None, "b"), (4, "five six", "c"), (5, "seven", "c")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = {r.doc_id: r for r in fair_mix.schedule(table).collect()}
    assert {i: r.target for i, r in plan.items()} == pytest.approx({1: 6.3, 2: 0, 3: 0, 4: 4.2, 5: 4.2})
    assert plan[2].times == plan[3].times == 0
    assert {r.doc_id for r in fair_mix.mixed_documents(table).collect()} <= {1, 4, 5}
    assert [r.times for r in fair_mix.schedule(table.where("source = 'b'")).collect()] == [0, 0]


def test_the_mix_is_the_earliest_finish_times_up_to_the_budget(plan):
    sources = defaultdict(list)
    for r in plan:
        if r["size"]:
            sources[r.source_size, r.target].append(r)
    finish = []
    for (total, target), found in sources.items():
        so_far = 0
        for r in sorted(found, key=lambda r: ((r.turn % 2**64) >> 1, r.turn, r.doc_id is not None, r.doc_id or 0)):
            so_far += r["size"]
            finish += [(so_far / target + total / target * i, r.turn, r["size"]) for i in (0, 1)]
    budget, running, want = sum(target for _, target in sources), 0, Counter()
    for _, turn, size in sorted(finish):
        running += size
        if running - size / 2 > budget:
            break
        want[turn] += 1
    got = Counter()
    for r in plan:
        got[r.turn] += r.times
    assert +got == want
