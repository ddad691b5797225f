"""Suggested categories on small made-up notes whose right category is known."""

from __future__ import annotations

import pytest

from heliodesk.operators.suggestions import suggest_missing_categories
from heliodesk.schemas import TABLE_SCHEMAS

CATEGORIES = [(1, "Grid"), (2, "Inverter"), (3, "Tracker"), (4, "Inverter")]
KNOWN = [
    ("Grid outage by operator", "", 1), ("voltage out of range", "", 1), ("Fan failure", "INV 1", 2),
    ("fan failure", "INV 2", 4), ("fan replaced after failure", "INV 3", 2), ("Tracker stuck", "", 3),
    ("tracker motor stuck in wind", "", 3), ("checked", "INV 4", 2), ("checked", "", 1), ("checked", "", 1),
    ("", "TR-1", 3), (None, "TR-2", 3), ("", "INV 9", 2), ("", "INV 9", 2), ("", "INV 8", 2),
]


@pytest.fixture(scope="module")
def suggest(spark):
    def run(open_notes, known=KNOWN, copies=1):
        rows = [(reason, part, category) for reason, part, category in known] + [(r, p, c) for (r, p), c in open_notes.items()]
        table = spark.createDataFrame(
            [(i, r, i, p, c) for i, (r, p, c) in enumerate(rows)] * copies,
            "id long, reason string, solarplant_id long, invertername string, monitorsubcategory_id long",
        )
        missing = [f for f in TABLE_SCHEMAS["monitorcomment"] if f.name not in table.columns]
        table = table.selectExpr("*", *[f"cast(null as {f.dataType.simpleString()}) as {f.name}" for f in missing])
        found = suggest_missing_categories(table, spark.createDataFrame(CATEGORIES, "id long, name string"))
        assert found.columns == ["reason", "invertername", "suggested_category", "confidence"]
        rows = found.collect()
        assert len(rows) == len({(r.reason, r.invertername) for r in rows})
        return {(r.reason, r.invertername): (r.suggested_category, r.confidence) for r in rows}

    return run


OPEN = {
    (" FAN failure\n", "x"): None, ("fan failure", "x"): 99, ("stuck again", None): None, ("operator called", "INV 7"): None,
    ("", "tr 5"): None, (None, None): None, ("qqq", "INV 1"): None, ("---", "?"): None, ("checked", "INV 4"): None,
    ("tracker " * 5000 + "log", ""): None,
}


def test_wordings_then_words_then_components_decide(suggest):
    found = suggest(OPEN)
    assert found.keys() == OPEN.keys()
    assert found[(" FAN failure\n", "x")] == found[("fan failure", "x")]
    names = {key: name for key, (name, _) in found.items()}
    assert names[("fan failure", "x")] == "Inverter"
    assert names[("stuck again", None)] == "Tracker"
    assert names[("operator called", "INV 7")] == "Grid"  # a word counts more than the component
    assert names[("", "tr 5")] == "Tracker"
    assert names[("qqq", "INV 1")] == "Inverter"
    assert names[("checked", "INV 4")] == "Grid"  # two of three
    assert names[("tracker " * 5000 + "log", "")] == "Tracker"
    assert all(0 <= confidence <= 1 for _, confidence in found.values())


def test_confidence_of_a_wording_is_its_share(suggest):
    # Two of the three "checked" notes are "Grid", which has 4 of all 15 notes.
    assert suggest(OPEN)[("checked", "INV 4")][1] == pytest.approx((2 + 4 / 15) / (3 + 1))


def test_repeated_rows_change_nothing(suggest):
    assert suggest(OPEN) == suggest(OPEN, copies=3)


def test_no_suggestions_without_categorised_notes(suggest):
    assert suggest(OPEN, known=[("fan failure", "INV 1", None)]) == {}
    assert suggest({}) == {}
