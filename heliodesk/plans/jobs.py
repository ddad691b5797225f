"""Runnable jobs: each reads the seven tables from a Parquet folder (or ``catalog:<db>``),
runs one query and returns its rows as a DataFrame.

Jobs that store results write under ``output`` when given, else under the cluster's shared
folder (``spark.checkpoint.dir``), in a subfolder named for the job and the input. Every job
sets the session time zone to UTC, because the report's days, months and years are UTC ones.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliodesk.functions.expressions import day_of, today_utc
from heliodesk.operators import filters, followup, impact, joins, notes, options, quality, rollups, suggestions, telemetry, view
from heliodesk.plans import batch, dashboard, incremental, legacy, reports, snapshots
from heliodesk.plans.report import pick_measures as level_one_with_names
from heliodesk.plans.report import report
from heliodesk.plans.selections import one_of, reported_plants, selected_report
from heliodesk.plans.selections import report_energy_audit as energy_audit
from heliodesk.schemas import REPORT_SCHEMA
from heliodesk.session import job_dir, run_id, use_utc
from heliodesk.sinks import publish_and_read, to_records
from heliodesk.sources import tables as source_tables
from heliodesk.sources.tables import Tables, load_tables


def tables_for(spark: SparkSession, tables_dir: str) -> Tables:
    """The seven tables under ``tables_dir``, with the session set to UTC days."""
    use_utc(spark)
    return load_tables(spark, tables_dir)


def output_dir(spark: SparkSession, job: str, tables_dir: str, output: str | None) -> str:
    """``output`` if given, else a folder for ``job`` and this input under the shared folder."""
    if output:
        return output
    local = "://" not in tables_dir and not tables_dir.startswith("catalog:")
    tag = hashlib.sha1((os.path.abspath(tables_dir) if local else tables_dir).encode()).hexdigest()[:12]
    return job_dir(spark, job, tag)


# --- note filters ---------------------------------------------------------------------------

def filter_date_range(spark, tables_dir, start_date, end_date) -> DataFrame:
    """Note rows strictly between the midnights of two dates, repeats kept."""
    notes_ = tables_for(spark, tables_dir).monitorcomment
    return filters.filter_date_range(notes_, start_date, end_date)


def filter_trailing_days(spark, tables_dir, as_of=None, days: int = 7) -> DataFrame:
    """Note rows strictly inside the ``days`` before ``as_of``, repeats kept."""
    return filters.filter_trailing_days(tables_for(spark, tables_dir).monitorcomment, as_of, days)


def filter_month_between(spark, tables_dir, first_month: int, last_month: int) -> DataFrame:
    """Note rows whose start and end months both lie in a month range."""
    notes_ = tables_for(spark, tables_dir).monitorcomment
    return filters.filter_month_between(notes_, first_month, last_month)


def filter_year_in(spark, tables_dir, years) -> DataFrame:
    """Note rows whose intervention started in one of ``years``."""
    return filters.filter_year_in(tables_for(spark, tables_dir).monitorcomment, years)


# --- reports --------------------------------------------------------------------------------

def report_date_range(spark, tables_dir, start_date, end_date, output: str | None = None) -> DataFrame:
    """The range report, stored as a new version of a report table and read back."""
    rows = reports.report_date_range(tables_for(spark, tables_dir), start_date, end_date)
    target = output_dir(spark, "report_date_range", tables_dir, output)
    return publish_and_read(rows, target)


def report_default_range(spark, tables_dir, today=None, start_offset=7, end_offset=1) -> DataFrame:
    """The report for the default range: a week before ``today`` up to yesterday."""
    return reports.report_default_range(
        tables_for(spark, tables_dir), today, start_offset, end_offset
    )


def report_trailing(spark, tables_dir, as_of=None, days: int = 7) -> DataFrame:
    """The start-up snapshot: the report for the ``days`` before ``as_of``."""
    return reports.report_trailing(tables_for(spark, tables_dir), as_of, days)


def report_calendar(spark, tables_dir, first_month, last_month, years, group) -> DataFrame:
    """The report for a month range and set of start years, for one group."""
    return reports.report_calendar(
        tables_for(spark, tables_dir), first_month, last_month, years, group
    )


def report_full_range(spark, tables_dir, today=None, output: str | None = None) -> DataFrame:
    """Full refresh, committed atomically as a new version of the full report."""
    rows = reports.report_full_range(tables_for(spark, tables_dir), today)
    target = output_dir(spark, "report_full_range", tables_dir, output)
    return publish_and_read(rows, target)


def report_weekly_batch(spark, tables_dir, first_monday, last_monday, output=None) -> DataFrame:
    """Backfill of the range report for every Monday-to-Monday week, partitioned by week.

    The stored table keeps the weeks of earlier runs that this one doesn't cover
    (:func:`heliodesk.sinks.read_parts` reads them all).
    """
    rows = batch.report_weekly(tables_for(spark, tables_dir), first_monday, last_monday)
    target = output_dir(spark, "report_weekly_batch", tables_dir, output)
    return publish_and_read(rows, target, ("week_start",), batch.mondays(first_monday, last_monday))


def report_monthly_batch(spark, tables_dir, output=None) -> DataFrame:
    """The calendar report of every month, all groups, partitioned by year and month."""
    rows = batch.report_monthly(tables_for(spark, tables_dir))
    target = output_dir(spark, "report_monthly_batch", tables_dir, output)
    return publish_and_read(rows, target, ("report_year", "report_month"))


def legacy_any_pick_report(spark, tables_dir, start_date, end_date) -> DataFrame:
    """The range report with the old first-met value picks, for comparing with old exports."""
    return legacy.legacy_any_pick_report(
        tables_for(spark, tables_dir), filters.contained_in(start_date, end_date)
    )


def pick_measures(spark, tables_dir) -> DataFrame:
    """Level one of the report over all notes: one pick per measure per note version and group."""
    return level_one_with_names(tables_for(spark, tables_dir))


def report_records_json(spark, tables_dir, start_date, end_date) -> DataFrame:
    """The labelled range report as one JSON record per row."""
    rows = reports.report_date_range(tables_for(spark, tables_dir), start_date, end_date)
    return to_records(reports.report_labeled(rows))


def describe_report(spark, tables_dir) -> DataFrame:
    """The report's output columns and types, from its analysed plan; no row is read.

    The plan is built without a note predicate, so nothing is fetched to bound telemetry;
    the columns are the same for every selection.
    """
    rows = report(tables_for(spark, tables_dir))
    described = [
        (i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(rows.schema.fields)
    ]
    return spark.createDataFrame(described, "position int, col_name string, data_type string")


# --- report selections and views ------------------------------------------------------------

def filter_group(spark, tables_dir, start_date, end_date, group) -> DataFrame:
    """The range report's rows of one group (exact name); ``None`` keeps all."""
    where = filters.contained_in(start_date, end_date)
    return selected_report(tables_for(spark, tables_dir), where, one_of("group", group))


def filter_groups_in(spark, tables_dir, start_date, end_date, groups) -> DataFrame:
    """The range report's rows of any of the selected groups."""
    where = filters.contained_in(start_date, end_date)
    return selected_report(tables_for(spark, tables_dir), where, one_of("group", groups))


def filter_plant_inverter(
    spark, tables_dir, start_date, end_date, plants=None, inverter=None, plant_ids=None
) -> DataFrame:
    """Drill down by plant names, or by the names of the plants with ``plant_ids``."""
    tables = tables_for(spark, tables_dir)
    if plant_ids is not None:
        plants = tables.solarplant.filter(F.col("id").isin(list(plant_ids))).select("name")
    names = plants if isinstance(plants, DataFrame) else None
    conditions = [*one_of("plant", None if names is not None else plants), *one_of("inverter_name", inverter)]
    return selected_report(tables, filters.contained_in(start_date, end_date), conditions, names)


def order_newest_first(spark, tables_dir, start_date, end_date, n: int) -> DataFrame:
    """The ``n`` newest rows of the range report, ranked."""
    rows = reports.report_date_range(tables_for(spark, tables_dir), start_date, end_date)
    return view.order_newest_first(rows, n)


# --- options --------------------------------------------------------------------------------

def group_lookup(spark, tables_dir) -> DataFrame:
    """Every plant group as a label-value option."""
    return options.group_lookup(tables_for(spark, tables_dir).sitegroup)


def distinct_groups(spark, tables_dir, as_of=None) -> DataFrame:
    """The groups present in the start-up snapshot."""
    return options.distinct_groups(reported_plants(tables_for(spark, tables_dir), filters.trailing(as_of)))


def startup_group_options(spark, tables_dir, as_of=None) -> DataFrame:
    """The group dropdown's options from the start-up snapshot."""
    return options.startup_group_options(reported_plants(tables_for(spark, tables_dir), filters.trailing(as_of)))


def distinct_plants(spark, tables_dir, group, as_of=None) -> DataFrame:
    """The plant names of one group in the start-up snapshot."""
    found = reported_plants(tables_for(spark, tables_dir), filters.trailing(as_of), one_of("group", group))
    return options.distinct_plants(found, group)


def default_plant(spark, tables_dir, as_of=None) -> DataFrame:
    """Each group's default plant in the start-up snapshot: its least plant name."""
    return options.default_plant(reported_plants(tables_for(spark, tables_dir), filters.trailing(as_of)))


def group_plant_options(spark, tables_dir, as_of=None) -> DataFrame:
    """Each group's sorted plant options and default plant in the start-up snapshot."""
    return options.group_plant_options(reported_plants(tables_for(spark, tables_dir), filters.trailing(as_of)))


# --- joins and per-row derivations ----------------------------------------------------------

def join_plant(spark, tables_dir) -> DataFrame:
    """Every note row with its plant's name; notes of unknown plants drop out."""
    t = tables_for(spark, tables_dir)
    return joins.join_plant(t.monitorcomment, t.solarplant)


def join_user(spark, tables_dir) -> DataFrame:
    """Every note row with its author's full name; notes of unknown authors drop out."""
    t = tables_for(spark, tables_dir)
    return joins.join_user(t.monitorcomment, t.app_user)


def left_join_category(spark, tables_dir) -> DataFrame:
    """Every note row with its category name, ``''`` when there is none."""
    t = tables_for(spark, tables_dir)
    return joins.left_join_category(t.monitorcomment, t.monitorsubcategory)


def join_telemetry_day(spark, tables_dir) -> DataFrame:
    """Every note row with its plant's picked telemetry of the meter day."""
    t = tables_for(spark, tables_dir)
    return joins.join_telemetry_day(t.monitorcomment, t.api1_monitor)


def plant_groups(spark, tables_dir) -> DataFrame:
    """The named plant-to-group memberships."""
    t = tables_for(spark, tables_dir)
    return joins.plant_groups(t.solarplant, t.sitegroup_link, t.sitegroup)


def note_calendar_keys(spark, tables_dir) -> DataFrame:
    """Meter day, start and end month and start year of every note row."""
    return notes.note_calendar_keys(tables_for(spark, tables_dir).monitorcomment)


def full_name(spark, tables_dir) -> DataFrame:
    """Every analyst's display name."""
    return notes.analyst_names(tables_for(spark, tables_dir).app_user)


def component_label(spark, tables_dir) -> DataFrame:
    """Every raw inverter name with its display label."""
    return notes.component_labels(tables_for(spark, tables_dir).monitorcomment)


# --- roll-ups -------------------------------------------------------------------------------

def group_energy_totals(spark, tables_dir, start_date, end_date) -> DataFrame:
    """Rows, validated energy and irradiation per group of the range report."""
    rows = reports.report_date_range(tables_for(spark, tables_dir), start_date, end_date)
    return rollups.group_energy_totals(rows)


def plant_intervention_summary(spark, tables_dir, start_date, end_date) -> DataFrame:
    """Interventions and validated energy per plant of the range report."""
    rows = reports.report_date_range(tables_for(spark, tables_dir), start_date, end_date)
    return rollups.plant_intervention_summary(rows)


def analyst_workload(spark, tables_dir, start_date, end_date) -> DataFrame:
    """Rows and distinct plants per analyst name of the range report."""
    rows = reports.report_date_range(tables_for(spark, tables_dir), start_date, end_date)
    return rollups.analyst_workload(rows)


def category_breakdown(spark, tables_dir, start_date, end_date) -> DataFrame:
    """Rows and validated energy per category of the range report."""
    rows = reports.report_date_range(tables_for(spark, tables_dir), start_date, end_date)
    return rollups.category_breakdown(rows)


def monthly_group_energy(spark, tables_dir) -> DataFrame:
    """Rows, validated energy and irradiation per month and group of the monthly report."""
    return rollups.monthly_group_energy(batch.report_monthly(tables_for(spark, tables_dir)))


# --- effects of the work --------------------------------------------------------------------

def intervention_hours_by_month(spark, tables_dir, today=None) -> DataFrame:
    """Hours per plant and month with at least one intervention under way."""
    notes_ = tables_for(spark, tables_dir).monitorcomment
    return impact.intervention_hours_by_month(notes_, reports.FIRST_PICKABLE_DAY, today or today_utc())


def intervention_effect(spark, tables_dir, days: int = 7) -> DataFrame:
    """Finished interventions with their plant's mean performance ratio before and after."""
    t = tables_for(spark, tables_dir)
    return impact.intervention_effect(t.monitorcomment, t.api1_monitor, days)


def energy_loss_by_category(spark, tables_dir) -> DataFrame:
    """Monthly energy each plant lost against its own normal, by intervention category."""
    t = tables_for(spark, tables_dir)
    return impact.energy_loss_by_category(t.api1_monitor, t.monitorcomment, t.monitorsubcategory)


def intervention_backlog(spark, tables_dir, first_day, last_day) -> DataFrame:
    """Interventions started, finished and under way per group and day."""
    t = tables_for(spark, tables_dir)
    memberships = joins.plant_groups(t.solarplant, t.sitegroup_link, t.sitegroup)
    return followup.intervention_backlog(t.monitorcomment, memberships, t.sitegroup, first_day, last_day)


def recurring_faults(spark, tables_dir, as_of, days: int = 30) -> DataFrame:
    """Finished interventions per category, and how many were needed again within ``days``."""
    t = tables_for(spark, tables_dir)
    return followup.recurring_faults(t.monitorcomment, t.monitorsubcategory, as_of, days)


def suggest_missing_categories(spark, tables_dir) -> DataFrame:
    """A category, with its chance to be right, for every wording and component that lacks one."""
    t = tables_for(spark, tables_dir)
    return suggestions.suggest_missing_categories(t.monitorcomment, t.monitorsubcategory)


def unnoted_underperformance(spark, tables_dir, share: float = 0.9) -> DataFrame:
    """Runs of days on which a plant clearly missed its normal energy and nobody wrote a note."""
    t = tables_for(spark, tables_dir)
    return followup.unnoted_underperformance(t.api1_monitor, t.monitorcomment, share)


def report_energy_audit(spark, tables_dir, today=None) -> DataFrame:
    """The full report's energy per group and plant, next to what was metered on the same days."""
    where = filters.contained_in(reports.FIRST_PICKABLE_DAY, today or today_utc())
    return energy_audit(tables_for(spark, tables_dir), where)


def dashboard_refresh(spark, tables_dir, as_of=None, output: str | None = None) -> DataFrame:
    """Publish report, options and missed notes together; note rows per outcome."""
    target = output_dir(spark, "dashboard", tables_dir, output)
    return dashboard.refresh(tables_for(spark, tables_dir), target, as_of)


# --- checks ---------------------------------------------------------------------------------

def collapsed_meter_days(spark, tables_dir) -> DataFrame:
    """Interventions whose meter days share entry times, so the report counts fewer days."""
    return quality.collapsed_meter_days(tables_for(spark, tables_dir).monitorcomment)


def open_interventions(spark, tables_dir) -> DataFrame:
    """Interventions without an end, which no date-range report shows."""
    t = tables_for(spark, tables_dir)
    return quality.open_interventions(t.monitorcomment, t.solarplant)


def dropped_notes(spark, tables_dir, output: str | None = None) -> DataFrame:
    """Quarantine: the unreportable note rows, stored as a new version and read back."""
    rows = quality.dropped_notes(tables_for(spark, tables_dir))
    target = output_dir(spark, "dropped_notes", tables_dir, output)
    return publish_and_read(rows, target)


def note_quality_counts(spark, tables_dir) -> DataFrame:
    """Note rows breaking each basic rule, one row per rule."""
    return quality.note_quality_counts(tables_for(spark, tables_dir).monitorcomment)


def shared_dimension_names(spark, tables_dir) -> DataFrame:
    """Display names held by several ids, which the report merges."""
    return quality.shared_dimension_names(tables_for(spark, tables_dir))


def telemetry_conflicts(spark, tables_dir) -> DataFrame:
    """Plant instants re-sent with differing readings."""
    return telemetry.telemetry_conflicts(tables_for(spark, tables_dir).api1_monitor)


def telemetry_missing_days(spark, tables_dir, first_day, last_day) -> DataFrame:
    """Plant days of a range without any telemetry."""
    t = tables_for(spark, tables_dir)
    return telemetry.telemetry_missing_days(t.solarplant, t.api1_monitor, first_day, last_day)


def telemetry_day_picks(spark, tables_dir) -> DataFrame:
    """One pick per measure per plant and day, with the day's reading count."""
    return telemetry.telemetry_day_picks(tables_for(spark, tables_dir).api1_monitor)


def approx_active_plants_per_day(spark, tables_dir) -> DataFrame:
    """Approximate distinct plants reporting each day."""
    return telemetry.approx_active_plants_per_day(tables_for(spark, tables_dir).api1_monitor)


def approx_pr_median_per_plant(spark, tables_dir) -> DataFrame:
    """Approximate median and 5th percentile of each plant's PR readings."""
    return telemetry.approx_pr_median_per_plant(tables_for(spark, tables_dir).api1_monitor)


def scan_tables(spark, tables_dir) -> DataFrame:
    """Row count of every source table and how many of its columns the report reads."""
    return source_tables.scan_tables(tables_for(spark, tables_dir))


# --- stored tables and snapshots ------------------------------------------------------------

def partition_telemetry_by_day(spark, tables_dir, output: str | None = None) -> DataFrame:
    """Telemetry rewritten partitioned by reading day, for scans that skip unneeded days.

    Each run writes a new version, which readers of the table get from then on.
    """
    readings = tables_for(spark, tables_dir).api1_monitor.withColumn("day", F.to_date("pr_datetime"))
    return publish_and_read(readings, output_dir(spark, "telemetry_by_day", tables_dir, output), ("day",))


def trailing_snapshot_job(spark, tables_dir, as_of, days: int = 7, output=None) -> DataFrame:
    """Store the start-up snapshot for ``as_of`` as that run's partition; rerun-safe."""
    target = output_dir(spark, "trailing_snapshots", tables_dir, output)
    return snapshots.store_trailing_snapshot(tables_for(spark, tables_dir), target, as_of, days)


def report_snapshot_diff(spark, tables_dir, old_as_of, new_as_of, days: int = 7) -> DataFrame:
    """Report rows added and removed between the start-up snapshots of two instants."""
    return snapshots.report_snapshot_diff(tables_for(spark, tables_dir), old_as_of, new_as_of, days)


def merge_batch(stored_path: str, arrived: Tables, new_notes, new_readings, today) -> DataFrame:
    """Merge one arrived batch into the stored full report (partitioned by start month).

    Only the months of the touched interventions are rewritten; returns the stored report.
    """
    spark = arrived.monitorcomment.sparkSession
    use_utc(spark)
    where = filters.contained_in(reports.FIRST_PICKABLE_DAY, today)
    touched = incremental.touched_interventions(arrived.monitorcomment, new_notes, new_readings)
    touched = touched.cache()
    notes_ = incremental.notes_of(arrived.monitorcomment, touched).cache()
    readings = incremental.on_meter_days(arrived.api1_monitor, notes_, day_of("pr_datetime"))
    fresh = report(arrived.replace(monitorcomment=notes_, api1_monitor=readings), where)
    incremental.merge_into_months(spark, stored_path, touched, fresh)
    notes_.unpersist()
    touched.unpersist()
    return incremental.read_report_months(spark, stored_path)


def snapshot_source_tables(spark, tables_dir, output: str | None = None) -> DataFrame:
    """Copy the seven source tables (here from a Parquet folder) into lake tables."""
    from heliodesk.sources import database
    from heliodesk.sources.tables import read_table

    use_utc(spark)
    target = output_dir(spark, "source_snapshots", tables_dir, output)
    return database.snapshot_source_tables(
        spark, lambda table: read_table(spark, tables_dir, table), target
    )


def report_labeled(spark, tables_dir, start_date, end_date) -> DataFrame:
    """The range report with the dashboard's labels, in display order."""
    rows = reports.report_date_range(tables_for(spark, tables_dir), start_date, end_date)
    return reports.report_labeled(rows)


def report_view(
    spark, tables_dir, start_date, end_date, conditions=(), sort=None, page=0, page_size=10
) -> DataFrame:
    """One page of the range report after column filters and a sort, as the table shows it."""
    rows = filter_columns(spark, tables_dir, start_date, end_date, conditions)
    return view.report_view(rows, (), sort, page, page_size)


def export_report(spark, tables_dir, start_date, end_date, output: str | None = None) -> DataFrame:
    """Export the range report as CSV for spreadsheets and return the rows read back."""
    from heliodesk.sinks import export_csv, read_csv_export

    rows = reports.report_date_range(tables_for(spark, tables_dir), start_date, end_date)
    target = os.path.join(output_dir(spark, "report_export", tables_dir, output), run_id())
    export_csv(rows, target)
    return read_csv_export(spark, target, REPORT_SCHEMA)


def sort_by_column(spark, tables_dir, start_date, end_date, column, ascending=True, n=20):
    """The first ``n`` rows of the range report sorted on one chosen column."""
    rows = reports.report_date_range(tables_for(spark, tables_dir), start_date, end_date)
    return view.sort_by_column(rows, column, ascending).limit(n)


def paginate(spark, tables_dir, start_date, end_date, page=0, page_size=10):
    """A page of the range report in its default order, newest first."""
    rows = reports.report_date_range(tables_for(spark, tables_dir), start_date, end_date)
    return view.paginate(view.sort_by_column(rows, "epoch", ascending=False), page, page_size)


def filter_columns(spark, tables_dir, start_date, end_date, conditions):
    """The range report after table-widget column filters joined by AND."""
    where = filters.contained_in(start_date, end_date)
    return selected_report(tables_for(spark, tables_dir), where, conditions)
