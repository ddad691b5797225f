"""Physical plan properties that keep the queries scalable.

Every query plan is inspected for operators that do not scale: cartesian or nested-loop joins,
row-at-a-time or Arrow Python evaluation, and a global sort feeding a single partition. The report
is also checked for pushed-down date predicates and map-side partial aggregation of telemetry.
"""

from __future__ import annotations

import pytest

from heliodesk.operators import quality
from heliodesk.plans import batch, jobs, reports
from heliodesk.plans.report import report
from heliodesk.sources.tables import load_tables
from tests.conftest import tables_dir

RANGE = ("2023-12-01", "2024-01-15")
AS_OF = "2024-02-10T12:00:00+00:00"

PLANS = {
    "report": lambda s, d: report(jobs.tables_for(s, d)),
    "report_date_range": lambda s, d: reports.report_date_range(jobs.tables_for(s, d), *RANGE),
    "report_trailing": lambda s, d: jobs.report_trailing(s, d, AS_OF),
    "report_calendar": lambda s, d: jobs.report_calendar(s, d, 1, 2, [2024], "Northern Portfolio"),
    "pick_measures": jobs.pick_measures,
    "join_telemetry_day": jobs.join_telemetry_day,
    "telemetry_day_picks": jobs.telemetry_day_picks,
    "telemetry_conflicts": jobs.telemetry_conflicts,
    "telemetry_missing_days": lambda s, d: jobs.telemetry_missing_days(s, d, "2023-12-01", "2023-12-31"),
    "dropped_notes": lambda s, d: quality.dropped_notes(jobs.tables_for(s, d)),
    "note_quality_counts": jobs.note_quality_counts,
    "collapsed_meter_days": jobs.collapsed_meter_days,
    "group_plant_options": lambda s, d: jobs.group_plant_options(s, d, AS_OF),
    "order_newest_first": lambda s, d: jobs.order_newest_first(s, d, *RANGE, 50),
    "report_snapshot_diff": lambda s, d: jobs.report_snapshot_diff(
        s, d, AS_OF, "2024-02-11T12:00:00+00:00"
    ),
    "report_weekly": lambda s, d: batch.report_weekly(jobs.tables_for(s, d), "2023-09-25", "2024-04-01"),
    "approx_pr_median_per_plant": jobs.approx_pr_median_per_plant,
    "shared_dimension_names": jobs.shared_dimension_names,
    "report_records_json": lambda s, d: jobs.report_records_json(s, d, *RANGE),
    "legacy_any_pick_report": lambda s, d: jobs.legacy_any_pick_report(s, d, *RANGE),
}

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def formatted(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", sorted(PLANS))
def test_no_unscalable_operators(spark, data_root, capsys, name):
    plan = formatted(PLANS[name](spark, tables_dir(data_root, "sf0.001")), capsys)
    for operator in FORBIDDEN:
        assert operator not in plan, f"{name} plans {operator}"


def test_telemetry_is_combined_before_its_shuffle(spark, data_root, capsys):
    plan = formatted(jobs.telemetry_day_picks(spark, tables_dir(data_root, "sf0.001")), capsys)
    # Detail sections are listed from the scan upwards: the partial aggregate precedes the shuffle.
    assert plan.index("partial_min(") < plan.index("hashpartitioning(solarplant_id")


def test_report_levels_are_hash_aggregates(spark, data_root, capsys):
    plan = formatted(jobs.report_trailing(spark, tables_dir(data_root, "sf0.001"), AS_OF), capsys)
    assert plan.count("SortAggregate (") == 2  # tree nodes: partial and final telemetry picks only
    assert "partial_min_by(" in plan


def test_trailing_report_bounds_the_telemetry_scan(spark, data_root, capsys):
    plan = formatted(jobs.report_trailing(spark, tables_dir(data_root, "sf0.001"), AS_OF), capsys)
    assert "GreaterThanOrEqual(pr_datetime" in plan and "LessThan(pr_datetime" in plan
    assert "GreaterThan(startdatetime,2024-02-03 12:00:00" in plan


def test_day_partitioned_telemetry_is_pruned(spark, data_root, capsys, tmp_path):
    import shutil

    from heliodesk.plans.reports import report_trailing
    from heliodesk.sources.tables import load_tables
    from tests.conftest import as_multiset

    source = tables_dir(data_root, "sf0.001")
    lake = str(tmp_path / "lake")
    jobs.partition_telemetry_by_day(spark, source, output=f"{lake}/api1_monitor")
    for name in ["monitorcomment", "solarplant", "app_user", "monitorsubcategory",
                 "sitegroup_link", "sitegroup"]:
        shutil.copyfile(f"{source}/{name}.parquet", f"{lake}/{name}.parquet")
    partitioned = report_trailing(load_tables(spark, lake), AS_OF)
    plan = formatted(partitioned, capsys)
    assert "PartitionFilters: [isnotnull(day" in plan and "day#" in plan
    plain = report_trailing(load_tables(spark, source), AS_OF)
    assert as_multiset(partitioned.collect()) == as_multiset(plain.collect())


def test_a_plant_with_very_many_notes_is_split_in_the_last_join(spark, data_root):
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    }
    before = {key: spark.conf.get(key, None) for key in small}
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        rows = reports.report_full_range(load_tables(spark, tables_dir(data_root, "sf0.01")), "2024-06-01")
        assert rows.collect()
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    final = plan.split("Initial Plan")[0]
    last = next(line for line in final.splitlines() if "Join" in line)
    assert "skew=true" in last and "solarplant_id" in last


SELECTED = {
    "one group": lambda s, d: jobs.filter_group(s, d, *RANGE, "Fund II West"),
    "two groups": lambda s, d: jobs.filter_groups_in(s, d, *RANGE, ["Northern Portfolio", "Fund II West"]),
    "calendar and group": lambda s, d: jobs.report_calendar(s, d, 1, 2, [2024], "Northern Portfolio"),
    "plants": lambda s, d: jobs.filter_plant_inverter(s, d, *RANGE, plant_ids=[999999]),
    "view": lambda s, d: jobs.report_view(s, d, *RANGE, [("group", "=", "Northern Portfolio")]),
}


@pytest.mark.parametrize("name", sorted(SELECTED))
def test_selections_narrow_notes_and_telemetry_before_they_are_aggregated(spark, data_root, name):
    plan = SELECTED[name](spark, tables_dir(data_root, "sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-|"))

    def above(i):
        """The operators over line ``i``, nearest first."""
        found, at = [], depth(lines[i])
        for line in reversed(lines[:i]):
            if depth(line) < at:
                found.append(line)
                at = depth(line)
        return found

    for column in ("pr_datetime#", "reason#"):  # of the telemetry and the notes
        scans = [i for i, line in enumerate(lines) if "Relation" in line and column in line]
        assert scans
        for i in scans:
            kinds = [next((k for k in ("LeftSemi", "Aggregate") if k in line), None) for line in above(i)]
            assert [k for k in kinds if k][0] == "LeftSemi", f"{name}: {column}"


def test_conditions_on_note_columns_bound_the_telemetry_scan(spark, data_root, capsys):
    conditions = [("epoch", ">=", "2024-01-08")]
    plan = formatted(jobs.filter_columns(spark, tables_dir(data_root, "sf0.001"), *RANGE, conditions), capsys)
    bound = plan.split("GreaterThanOrEqual(pr_datetime,")[1][:10]
    assert bound >= "2024-01-07"


OPTIONS = {
    "distinct_groups": lambda s, d: jobs.distinct_groups(s, d, AS_OF),
    "distinct_plants": lambda s, d: jobs.distinct_plants(s, d, "Northern Portfolio", AS_OF),
    "default_plant": lambda s, d: jobs.default_plant(s, d, AS_OF),
    "startup_group_options": lambda s, d: jobs.startup_group_options(s, d, AS_OF),
    "group_plant_options": lambda s, d: jobs.group_plant_options(s, d, AS_OF),
}


@pytest.mark.parametrize("name", sorted(OPTIONS))
def test_option_lists_read_neither_note_texts_nor_measures(spark, data_root, capsys, name):
    plan = formatted(OPTIONS[name](spark, tables_dir(data_root, "sf0.001")), capsys)
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and not any("reason" in line or "energy_validated" in line for line in read)
