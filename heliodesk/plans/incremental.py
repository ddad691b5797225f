"""Keeping a stored full-history report current as notes and telemetry arrive.

An intervention's report rows depend only on its own notes and on the telemetry of its plant on
its meter days. A batch of new notes and readings therefore touches a known set of
interventions, named by (plant, start, end): those with a new note, and those with a note on a
plant-day that received a new reading. Only those are recomputed, over everything that has
arrived, and they replace their previous rows; every other stored row is kept. Recomputing the
same batch gives the same rows, so merging a batch twice changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliodesk.functions.expressions import UTC, day_of
from heliodesk.plans.report import report
from heliodesk.schemas import REPORT_COLUMNS, REPORT_SCHEMA
from heliodesk.sinks import publish, read_parts
from heliodesk.sources.tables import Tables

INTERVENTION = ["solarplant_id", "startdatetime", "enddatetime"]


def touched_interventions(
    all_notes: DataFrame, new_notes: DataFrame, new_readings: DataFrame, day: Column | None = None
) -> DataFrame:
    """(plant, start, end) of interventions a batch can change.

    Only notes whose meter day lies in the new readings' day span can be touched by them, so
    the scan of all notes is bounded by that span (fetched as two values) before the join.
    ``new_readings`` may also be day picks of the new readings, with their ``day``.
    """
    new_days = new_readings.select("solarplant_id", (day_of("pr_datetime") if day is None else day).alias("day"))
    span = new_days.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if span["lo"] is None:
        return new_notes.select(*INTERVENTION).distinct()
    first = dt.datetime(span["lo"].year, span["lo"].month, span["lo"].day, tzinfo=UTC)
    after = dt.datetime(span["hi"].year, span["hi"].month, span["hi"].day, tzinfo=UTC) + dt.timedelta(days=1)
    candidates = all_notes.filter(
        (F.col("meterdate") >= F.lit(first)) & (F.col("meterdate") < F.lit(after))
    )
    by_reading = (
        candidates.select(*INTERVENTION, day_of("meterdate").alias("day"))
        .join(new_days.distinct(), ["solarplant_id", "day"], "left_semi")
        .select(*INTERVENTION)
    )
    return new_notes.select(*INTERVENTION).unionByName(by_reading).distinct()


def notes_of(all_notes: DataFrame, touched: DataFrame) -> DataFrame:
    """All note rows of the touched interventions.

    Their starts lie in the touched starts' span (fetched as two values), which bounds the scan
    of all notes before the semi-join.
    """
    span = touched.agg(
        F.min("startdatetime").alias("lo"), F.max("startdatetime").alias("hi")
    ).first()
    if span["lo"] is None:
        return all_notes.filter(F.lit(False))
    bounded = all_notes.filter(
        (F.col("startdatetime") >= F.lit(span["lo"])) & (F.col("startdatetime") <= F.lit(span["hi"]))
    )
    return bounded.join(touched, INTERVENTION, "left_semi")


def on_meter_days(telemetry: DataFrame, notes: DataFrame, day: Column) -> DataFrame:
    """The rows of ``telemetry`` that ``notes`` can meet: of their plants, on their meter days.

    ``day`` is the day of a telemetry row. A batch touches few of all plant-days, so the others are
    left out before anything is picked from them. Each task looks its rows up in its share of the
    plant-days, so the telemetry is never sorted as a whole.
    """
    needed = notes.select("solarplant_id", day_of("meterdate").alias("_day")).distinct().hint("shuffle_hash")
    rows = telemetry.withColumn("_day", day).join(needed, ["solarplant_id", "_day"], "left_semi")
    return rows.select(*telemetry.columns)


def merge_report_updates(
    stored: DataFrame | None,
    arrived: Tables,
    new_notes: DataFrame,
    new_readings: DataFrame,
    where: Column | None = None,
) -> DataFrame:
    """The stored report with the interventions touched by a batch recomputed.

    ``arrived`` holds everything arrived so far, the batch included; ``where`` is the report's
    note predicate. ``stored`` is the previous report (``None`` for the first load).
    """
    touched = touched_interventions(arrived.monitorcomment, new_notes, new_readings)
    notes = notes_of(arrived.monitorcomment, touched)
    readings = on_meter_days(arrived.api1_monitor, notes, day_of("pr_datetime"))
    fresh = report(arrived.replace(monitorcomment=notes, api1_monitor=readings), where)
    if stored is None:
        return fresh
    keys = touched.select(
        F.col("solarplant_id").alias("fk_id_plant"),
        F.col("startdatetime").alias("epoch"),
        F.col("enddatetime").alias("closind_date"),
    )
    kept = stored.join(keys, ["fk_id_plant", "epoch", "closind_date"], "left_anti")
    return kept.select(*stored.columns).unionByName(fresh)


# Stored full reports are partitioned by the month of the intervention start: an intervention's
# rows always stay in that month, so a batch rewrites only the months it touches.
MONTH = "epoch_month"


def month_of(column: str) -> Column:
    """The ``yyyy-MM`` month of a timestamp column."""
    return F.date_format(F.col(column), "yyyy-MM")


MONTHLY_REPORT = T.StructType([*REPORT_SCHEMA.fields, T.StructField(MONTH, T.StringType())])


def write_report_months(rows: DataFrame, table_path: str) -> None:
    """Store a whole report so that later merges can replace single months."""
    publish(rows.withColumn(MONTH, month_of("epoch")), table_path, (MONTH,))


def read_report_months(spark, table_path: str, months: list[str] | None = None) -> DataFrame | None:
    """The stored report (optionally only some months), without the partition column."""
    stored = read_parts(spark, table_path, MONTHLY_REPORT, MONTH, months)
    return None if stored is None else stored.select(*REPORT_COLUMNS)


def merge_into_months(spark, table_path: str, touched: DataFrame, fresh: DataFrame) -> None:
    """Replace the touched interventions' rows in a stored report that is replaced by start month.

    Only the touched months are read and rewritten (their names are fetched, a short list). They
    become visible together, in one commit: a run that stops earlier changes nothing, and repeating
    it gives the same report.
    """
    months = sorted(r[0] for r in touched.select(month_of("startdatetime")).distinct().collect())
    if not months:
        return
    keys = touched.select(
        F.col("solarplant_id").alias("fk_id_plant"),
        F.col("startdatetime").alias("epoch"),
        F.col("enddatetime").alias("closind_date"),
    )
    stored = read_report_months(spark, table_path, months)
    merged = fresh
    if stored is not None:
        kept = stored.join(keys, ["fk_id_plant", "epoch", "closind_date"], "left_anti")
        merged = kept.select(*stored.columns).unionByName(fresh)
    publish(merged.withColumn(MONTH, month_of("epoch")), table_path, (MONTH,), months)
