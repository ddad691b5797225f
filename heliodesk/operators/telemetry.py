"""Telemetry operators: per plant-day picks, re-sent readings, gaps and approximate statistics.

Telemetry is the largest table, and one plant can hold a large share of it. Every operator here
groups on keys that include the day or the reading instant, so a busy plant spreads over many
groups, and every aggregate is partial (combined on the map side before the shuffle).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliodesk.functions.expressions import UTC, day_of, earliest_pick, parse_day, picked
from heliodesk.schemas import MEASURES


def day_pick_structs(readings: DataFrame) -> DataFrame:
    """One row per plant and day with a mergeable pick per measure.

    Columns: ``solarplant_id``, ``day``, one ``struct<o: pr_datetime, v: value>`` per measure
    (the earliest non-NULL value, ties to the smaller) and ``readings`` (rows that day).
    Because a pick is a minimum, picks of several days or several batches combine by taking
    the minimum again; the report relies on this to join notes with one row per plant-day
    instead of every reading.
    """
    return readings.groupBy("solarplant_id", day_of("pr_datetime").alias("day")).agg(
        *[earliest_pick(m, "pr_datetime").alias(m) for m in MEASURES],
        F.count(F.lit(1)).alias("readings"),
    )


def meter_day_span(notes: DataFrame) -> tuple[dt.date, dt.date] | None:
    """First and last UTC meter day among ``notes``, or ``None`` when there are none.

    One small aggregate (two values) is fetched, so that the telemetry read can be bounded by
    literal times that reach the Parquet scan.
    """
    (row,) = notes.agg(
        F.min(day_of("meterdate")).alias("lo"), F.max(day_of("meterdate")).alias("hi")
    ).collect()
    if row["lo"] is None:
        return None
    return row["lo"], row["hi"]


def readings_in_days(readings: DataFrame, span: tuple[dt.date, dt.date] | None) -> DataFrame:
    """Readings whose UTC day lies in ``span`` (inclusive); none when ``span`` is ``None``.

    The bound on ``pr_datetime`` reaches the Parquet scan. Telemetry stored partitioned by
    ``day`` is also bounded on that column, one day wider on each side so that a day written
    in another time zone is never cut off, which prunes whole partitions.
    """
    if span is None:
        return readings.filter(F.lit(False))
    lo, hi = span
    first = dt.datetime(lo.year, lo.month, lo.day, tzinfo=UTC)
    after = dt.datetime(hi.year, hi.month, hi.day, tzinfo=UTC) + dt.timedelta(days=1)
    bounded = readings.filter(
        (F.col("pr_datetime") >= F.lit(first)) & (F.col("pr_datetime") < F.lit(after))
    )
    if "day" in readings.columns:
        margin = dt.timedelta(days=1)
        bounded = bounded.filter(F.col("day").between(F.lit(lo - margin), F.lit(hi + margin)))
    return bounded


def unwrap_day_picks(picks: DataFrame) -> DataFrame:
    """Plant-day picks with each measure's value in place of its pick struct."""
    return picks.select(
        "solarplant_id",
        "day",
        *[picked(m).alias(m) for m in MEASURES],
        "readings",
    )


def telemetry_day_picks(readings: DataFrame) -> DataFrame:
    """One reading per plant and UTC day: each measure's earliest non-NULL value.

    Measures are picked independently, so a row may mix readings. ``readings`` counts every
    input row of that plant and day, repeats included.
    """
    return unwrap_day_picks(day_pick_structs(readings))


def telemetry_conflicts(readings: DataFrame) -> DataFrame:
    """Plant instants re-sent with differing values.

    Exact repeats are one version. The first aggregation collapses identical rows (spread over
    all columns, so a busy instant does not land in one task); the second counts versions.
    """
    cols = ["solarplant_id", "pr_datetime", *MEASURES]
    versions = readings.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return (
        versions.groupBy("solarplant_id", "pr_datetime")
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            (F.max("energy_validated") - F.min("energy_validated")).alias("energy_spread"),
        )
        .filter(F.col("versions") >= 2)
    )


def telemetry_missing_days(
    plants: DataFrame, readings: DataFrame, first_day: dt.date | str, last_day: dt.date | str
) -> DataFrame:
    """Plant days in ``[first_day, last_day]`` with no telemetry row at all.

    Every plant's calendar is generated per plant row (a generator, not a cross join), and the
    days present are found from the readings of that range only, which the scan filters.
    """
    lo, hi = parse_day(first_day, "first_day"), parse_day(last_day, "last_day")
    calendar = plants.select(
        F.col("id").alias("solarplant_id"),
        F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("day"),
    )
    present = (
        readings.filter(
            (F.col("pr_datetime") >= F.lit(dt.datetime(lo.year, lo.month, lo.day, tzinfo=UTC)))
            & (
                F.col("pr_datetime")
                < F.lit(dt.datetime(hi.year, hi.month, hi.day, tzinfo=UTC) + dt.timedelta(days=1))
            )
        )
        .select("solarplant_id", day_of("pr_datetime").alias("day"))
        .distinct()
    )
    return calendar.join(present, ["solarplant_id", "day"], "left_anti")


def approx_active_plants_per_day(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct plants reporting each UTC day (HyperLogLog++, relative error rsd)."""
    return readings.groupBy(day_of("pr_datetime").alias("day")).agg(
        F.approx_count_distinct("solarplant_id", rsd=rsd).alias("active_plants")
    )


def approx_pr_median_per_plant(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 5th percentile of each plant's performance ratio readings.

    ``percentile_approx`` keeps a mergeable summary per plant, so a plant with a large share of
    the readings is summarised on every map task and merged, never gathered in one place. Its
    rank error is at most ``1/accuracy`` of the plant's readings.
    """
    return (
        readings.filter(F.col("pr_acquisition").isNotNull())
        .groupBy("solarplant_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.percentile_approx("pr_acquisition", [0.5, 0.05], accuracy).alias("q"),
        )
        .select(
            "solarplant_id",
            "readings",
            F.col("q")[0].alias("pr_p50"),
            F.col("q")[1].alias("pr_p05"),
        )
    )
