"""The report's rules on a hand-made fleet: picks, sums, joins, labels and containment."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from heliodesk.plans.report import report
from heliodesk.plans.reports import report_date_range
from heliodesk.schemas import REPORT_SCHEMA
from tests.edge_tables import EXPECTED_REPORT, edge_tables, t


def naive(value):
    """Spark hands timestamps to Python as naive datetimes in the process zone (UTC here)."""
    return None if value is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)


@pytest.fixture(scope="module")
def tables(spark):
    return edge_tables(spark)


def test_range_report_matches_hand_derived_rows(tables):
    rows = report_date_range(tables, "2021-03-01", "2021-03-05").collect()
    got = Counter(
        (
            r.description, r.plant, r.group, r.assignee_name, r.inverter_name, r.reason_code,
            r.creation_date, r.irradiation_validated, r.capacity_operational, r.pr_operational,
            r.energy_validated,
        )
        for r in rows
    )
    want = Counter(
        (d, p, g, a, i, c, naive(t(created)), irr, cap, pr, e)
        for d, p, g, a, i, c, created, irr, cap, pr, e in EXPECTED_REPORT
    )
    assert got == want


def test_copied_and_constant_columns(tables):
    rows = report_date_range(tables, "2021-03-01", "2021-03-05").collect()
    for r in rows:
        assert r.planned_date == r.epoch
        assert r.planned_to == r.closind_date
        assert r.comment == ""


def test_schema_is_the_seventeen_columns_even_when_empty(tables):
    empty = report_date_range(tables, "2030-01-01", "2030-01-02")
    assert [(f.name, f.dataType) for f in empty.schema.fields] == [
        (f.name, f.dataType) for f in REPORT_SCHEMA.fields
    ]
    assert empty.count() == 0


def test_one_day_range_keeps_nothing(tables):
    assert report_date_range(tables, "2021-03-02", "2021-03-02").count() == 0


def test_repeated_inputs_change_nothing(tables, spark):
    base = Counter(report_date_range(tables, "2021-03-01", "2021-03-05").collect())
    doubled = tables.replace(
        monitorcomment=tables.monitorcomment.unionByName(tables.monitorcomment),
        api1_monitor=tables.api1_monitor.unionByName(tables.api1_monitor),
        sitegroup_link=tables.sitegroup_link.unionByName(tables.sitegroup_link),
    )
    assert Counter(report_date_range(doubled, "2021-03-01", "2021-03-05").collect()) == base


def test_repartitioning_changes_nothing(tables):
    base = Counter(report_date_range(tables, "2021-03-01", "2021-03-05").collect())
    shuffled = tables.replace(
        monitorcomment=tables.monitorcomment.repartition(5),
        api1_monitor=tables.api1_monitor.repartition(3, "energy_validated"),
    )
    assert Counter(report_date_range(shuffled, "2021-03-01", "2021-03-05").collect()) == base


def test_widening_the_range_never_removes_rows(tables):
    narrow = Counter(report_date_range(tables, "2021-03-02", "2021-03-04").collect())
    wide = Counter(report_date_range(tables, "2021-03-01", "2021-03-05").collect())
    assert not (narrow - wide)


def test_pick_prefers_earliest_time_then_smaller_value(spark):
    # Made-up readings: plant 2 re-sends 07:00 with two irradiation values; the 06:00 reading
    # has none, so the pick is the smaller value at 07:00.
    tables = edge_tables(spark)
    rows = report_date_range(tables, "2021-03-01", "2021-03-05").filter(
        F.col("description") == "two-groups"
    )
    assert {r.irradiation_validated for r in rows.collect()} == {4.0}


def test_report_without_predicate_covers_open_interventions(tables):
    everything = report(tables).filter(F.col("description") == "still-open").collect()
    assert len(everything) == 1 and everything[0].closind_date is None


def test_legacy_picks_cover_the_same_rows_with_values_of_the_day(tables):
    from heliodesk.operators import filters
    from heliodesk.plans.legacy import legacy_any_pick_report

    where = filters.contained_in("2021-03-01", "2021-03-05")
    keys = ["epoch", "plant", "group", "assignee_name", "inverter_name", "reason_code", "description"]
    legacy = legacy_any_pick_report(tables, where)
    exact = report_date_range(tables, "2021-03-01", "2021-03-05")
    assert Counter(legacy.select(*keys).collect()) == Counter(exact.select(*keys).collect())
    two_groups = legacy.filter(F.col("description") == "two-groups").collect()
    # Plant 2 read 7.0 and 4.0 at 07:00 and nothing at 06:00: any first-met value is one of them.
    assert {r.irradiation_validated for r in two_groups} <= {4.0, 7.0}
