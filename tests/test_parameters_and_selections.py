"""Parameter validation, selections, views, dropdown options and table reading."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from heliodesk.functions.expressions import default_date_range, parse_day, parse_instant
from heliodesk.operators import filters, options, view
from heliodesk.plans import jobs
from heliodesk.plans.reports import report_date_range, report_default_range
from heliodesk.sources.tables import MissingColumnError, conform, scan_tables
from tests.edge_tables import edge_tables


@pytest.fixture(scope="module")
def tables(spark):
    return edge_tables(spark)


@pytest.fixture(scope="module")
def rows(tables):
    return report_date_range(tables, "2021-03-01", "2021-03-05").cache()


@pytest.mark.parametrize(
    "bad", ["2021-13-01", "2021-3-1", "yesterday", "2021-03-01' OR '1'='1", 20210301,
            dt.datetime(2021, 3, 1)]
)
def test_bounds_accept_only_real_dates(bad):
    with pytest.raises(ValueError):
        parse_day(bad)


def test_bounds_accept_dates_and_iso_text():
    assert parse_day("2021-03-01") == dt.date(2021, 3, 1)
    assert parse_day(dt.date(2021, 3, 1)) == dt.date(2021, 3, 1)
    assert parse_day(None) is None


def test_instants_are_utc():
    assert parse_instant("2024-02-10T12:00:00+01:00") == dt.datetime(
        2024, 2, 10, 11, tzinfo=dt.timezone.utc
    )
    assert parse_instant("2024-02-10 12:00:00").tzinfo == dt.timezone.utc


def test_default_range_is_a_week_ending_yesterday():
    assert default_date_range("2024-02-10") == (dt.date(2024, 2, 3), dt.date(2024, 2, 9))


def test_missing_bound_takes_the_default(tables):
    defaulted = report_date_range(tables, None, None, today="2021-03-06").collect()
    assert Counter(defaulted) == Counter(report_default_range(tables, "2021-03-06").collect())
    # 2021-02-27 to 2021-03-05 also contains the notes starting on 02-27 and at 03-01 00:00.
    assert len(defaulted) == 10


def test_group_selection_none_empty_and_single(rows):
    total = rows.count()
    assert filters.filter_groups(rows, None).count() == total
    assert filters.filter_groups(rows, []).count() == 0
    assert filters.filter_groups(rows, "South").count() == 1
    assert filters.filter_groups(rows, ["South", "North"]).count() == total
    assert filters.filter_groups(rows, "south").count() == 0


def test_plant_and_component_drill_down(rows, spark):
    assert filters.filter_plant_inverter(rows, ["Alder"], "Plant").count() == 2
    assert filters.filter_plant_inverter(rows, [], None).count() == 0
    names = spark.createDataFrame([("Birch",)], "name string")
    kept = filters.filter_plant_inverter(rows, names, None)
    assert kept.columns == rows.columns and kept.count() == 2


def test_year_selection_empty_keeps_nothing(tables):
    assert filters.filter_year_in(tables.monitorcomment, []).count() == 0
    assert filters.filter_year_in(tables.monitorcomment, [2021]).count() == 17
    assert filters.filter_year_in(tables.monitorcomment, 2021).count() == 17


def formatted_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_year_selection_reaches_the_scan(spark, data_root, capsys):
    from heliodesk.sources.tables import load_tables

    notes = load_tables(spark, f"{data_root}/sf0.001").monitorcomment
    plan = formatted_plan(filters.filter_year_in(notes, [2024]), capsys)
    assert "GreaterThanOrEqual(startdatetime,2024-01-01" in plan
    assert "LessThan(startdatetime,2025-01-01" in plan


def test_options_and_default_plant(rows):
    opts = {r.group: r for r in options.group_plant_options(rows).collect()}
    assert [o.value for o in opts["North"].plant_options] == ["Alder", "Birch"]
    assert opts["North"].default_plant == "Alder"
    assert {r.group: r.plant for r in options.default_plant(rows).collect()} == {
        "North": "Alder", "South": "Birch"
    }
    assert {r.label for r in options.startup_group_options(rows).collect()} == {"North", "South"}


def test_group_without_plant_names_gets_empty_options(spark):
    rows = spark.createDataFrame([("G", None)], "group string, plant string")
    (only,) = options.group_plant_options(rows).collect()
    assert only.plant_options == [] and only.default_plant is None


def test_pages_concatenate_to_the_sorted_report(rows):
    ordered = view.sort_by_column(rows, "energy_validated", ascending=False)
    pages = [view.paginate(ordered, p, 3).collect() for p in range(4)]
    assert [r for page in pages for r in page] == ordered.collect()


def test_newest_first_ranks(rows):
    top = view.order_newest_first(rows, 3).collect()
    assert [r["rank"] for r in top] == [1, 2, 3]


def test_column_filters(rows):
    assert view.filter_columns(rows, [("plant", "=", "Birch")]).count() == 2
    assert view.filter_columns(rows, [("description", "contains", "group")]).count() == 2
    assert view.filter_columns(rows, [("assignee_name", "is blank")]).count() == 1
    assert view.filter_columns(rows, [("epoch", "datestartswith", "2021-03-02")]).count() == 8
    page = view.report_view(rows, [("group", "=", "North")], ("energy_validated", True), 0, 10)
    assert page.count() == 7


def test_missing_column_names_table_and_column(spark):
    df = spark.createDataFrame([(1,)], "id bigint")
    with pytest.raises(MissingColumnError, match="sitegroup.*name"):
        conform(df, "sitegroup")


def test_scan_counts_every_row(tables):
    counts = {r.table_name: (r.row_count, r.columns) for r in scan_tables(tables).collect()}
    assert counts["monitorcomment"] == (17, 9)
    assert counts["sitegroup_link"] == (5, 2)
    assert counts["api1_monitor"] == (8, 6)


def test_extra_source_columns_are_ignored(spark):
    df = spark.createDataFrame([(1, "a", "x")], "id bigint, name string, extra string")
    assert conform(df, "sitegroup").columns == ["id", "name"]


def test_report_filter_reaches_the_scan(spark, data_root, capsys):
    from heliodesk.sources.tables import load_tables

    tables = load_tables(spark, f"{data_root}/sf0.001")
    text = formatted_plan(report_date_range(tables, "2023-12-01", "2024-01-15"), capsys)
    assert "GreaterThan(startdatetime,2023-12-01" in text
    assert "LessThan(enddatetime,2024-01-15" in text


def test_note_quality_counts_weight_copies(spark, tables):
    from heliodesk.operators.quality import note_quality_counts

    doubled = tables.monitorcomment.unionByName(tables.monitorcomment)
    counts = {r.rule: r.violating_rows for r in note_quality_counts(doubled).collect()}
    assert counts["replayed"] == 17
    assert counts["open"] == 2
    assert counts["no_create_at"] == 2
    assert counts["no_plant"] == 0
    assert counts["meter_not_midnight"] == 0


def test_dropped_notes_name_the_first_missing_link(tables):
    from heliodesk.operators.quality import dropped_notes

    reasons = {r.id: r.drop_reason for r in dropped_notes(tables).collect()}
    assert reasons == {14: "no telemetry", 15: "no user", 16: "no plant", 17: "no group"}


def test_month_of_start_and_end(tables):
    kept = filters.filter_month_between(tables.monitorcomment, 3, 3).select("reason").collect()
    assert "overlaps" not in {r.reason for r in kept}


def test_rewritten_table_is_checked_again(spark):
    import os
    import tempfile

    from heliodesk.sources.tables import read_table

    folder = tempfile.mkdtemp(prefix="heliodesk-tables-")
    path = os.path.join(folder, "sitegroup.parquet")
    spark.createDataFrame([(1, "North")], "id bigint, name string").write.parquet(path)
    assert read_table(spark, folder, "sitegroup").count() == 1
    assert read_table(spark, folder, "sitegroup").columns == ["id", "name"]
    spark.createDataFrame([(1,)], "id bigint").write.mode("overwrite").parquet(path)
    with pytest.raises(MissingColumnError, match="sitegroup.*name"):
        read_table(spark, folder, "sitegroup")


@pytest.mark.parametrize("months", [(0, 2), (1, 13), ("1", 2)])
def test_months_must_be_month_numbers(months):
    with pytest.raises(ValueError):
        filters.months_between(*months)


def test_trailing_window_must_not_be_negative():
    with pytest.raises(ValueError):
        filters.trailing("2024-02-10T12:00:00+00:00", -1)


def test_default_range_offsets_are_parameters(tables):
    wide = report_default_range(tables, "2021-03-06", start_offset=30, end_offset=0)
    explicit = report_date_range(tables, "2021-02-04", "2021-03-06")
    assert Counter(wide.collect()) == Counter(explicit.collect())


@pytest.mark.parametrize("conditions", [
    [("group", "=", "Northern Portfolio")],
    [("group", "!=", "Northern Portfolio"), ("plant", "contains", "a")],
    [("plant", "is blank")],
    [("inverter_name", "=", "Plant"), ("energy_validated", ">", 100.0)],
    [("description", "is blank"), ("planned_to", "datestartswith", "2024-01")],
    [("fk_id_plant", "in", [999999, 3]), ("assignee_name", "contains", "a"), ("reason_code", "=", "")],
    [("group", "in", [])],
])
def test_a_selected_report_is_the_filtered_report(spark, data_root, conditions):
    from heliodesk.operators.view import filter_columns
    from heliodesk.plans.report import report
    from heliodesk.plans.selections import reported_plants, selected_report
    from heliodesk.sources.tables import load_tables
    from tests.conftest import as_multiset

    tables = load_tables(spark, f"{data_root}/odd")
    where = filters.contained_in("2023-10-01", "2024-03-31")
    want = filter_columns(report(tables, where), conditions).collect()
    assert as_multiset(selected_report(tables, where, conditions).collect()) == as_multiset(want)
    if {c[0] for c in conditions} <= {"group", "plant", "fk_id_plant", "description", "planned_to"}:
        names = {(r["group"], r["plant"]) for r in reported_plants(tables, where, conditions).collect()}
        assert names == {(r["group"], r["plant"]) for r in want}


def test_energy_loss_does_not_depend_on_the_ansi_setting(spark, data_root):
    found = []
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            found.append(sorted(map(tuple, jobs.energy_loss_by_category(spark, f"{data_root}/sf0.001").collect()), key=str))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert found[0] and found[0] == found[1]
