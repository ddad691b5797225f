"""What interventions did to their plants: hours under way, effect on performance, energy lost.

One plant can hold a large share of notes and readings. Each operator therefore works within a
plant's days or months first, and only per-day results meet per plant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliodesk.functions.expressions import day_of
from heliodesk.operators.filters import contained_in

INTERVENTION = ["solarplant_id", "startdatetime", "enddatetime", "invertername"]


def _merged(spans: DataFrame, *keys: str) -> DataFrame:
    """Spans ``begin`` to ``finish`` that overlap or touch, merged within ``keys``."""
    ordered = Window.partitionBy(*keys).orderBy("begin", "finish")
    reached = F.max("finish").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = spans.withColumn("opens", F.when(F.col("begin") <= reached, 0).otherwise(1))
    numbered = opens.withColumn("period", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "period").agg(F.min("begin").alias("begin"), F.max("finish").alias("finish")).drop("period")


def intervention_hours_by_month(notes: DataFrame, first_day, today) -> DataFrame:
    """Hours per plant and UTC month with at least one intervention under way, and the periods.

    Interventions of a plant that overlap or touch are one period, counted in every month in
    which it has time. Spans are cut at month ends before they are merged: parts of one period
    still meet within each month. Those starting on one day merge first.
    """
    spans = (
        notes.filter(F.col("solarplant_id").isNotNull() & contained_in(first_day, today))
        .filter(F.col("enddatetime") > F.col("startdatetime"))
        .groupBy("solarplant_id", "startdatetime")
        .agg(F.max("enddatetime").alias("enddatetime"))
    )
    months = F.sequence(F.trunc("startdatetime", "month"), F.trunc("enddatetime", "month"), F.expr("INTERVAL 1 MONTH"))
    parts = (
        spans.withColumn("month", F.explode(months))
        .withColumn("begin", F.greatest("startdatetime", F.col("month").cast("timestamp")))
        .withColumn("finish", F.least("enddatetime", F.add_months("month", 1).cast("timestamp")))
        .filter(F.col("finish") > F.col("begin"))
        .select("solarplant_id", "month", day_of("begin").alias("day"), "begin", "finish")
    )
    periods = _merged(_merged(parts, "solarplant_id", "month", "day"), "solarplant_id", "month")
    microseconds = F.unix_micros("finish") - F.unix_micros("begin")
    return periods.groupBy("solarplant_id", "month").agg(
        (F.sum(microseconds) / F.lit(3.6e9)).alias("hours"), F.count(F.lit(1)).alias("periods")
    )


def intervention_effect(notes: DataFrame, readings: DataFrame, days: int = 7) -> DataFrame:
    """Each finished intervention with its plant's mean performance ratio before and after.

    The windows are the ``days`` before the start and after the end, bounds excluded. Readings
    of one instant count once, at their smallest value; values that aren't finite are missing.

    Sums over a window are differences of running sums at its bounds. These run within a plant's
    day, and the sums of earlier days are added, so no note is paired with the readings near it.
    Decimal sums keep the differences exact.
    """
    if days < 1:
        raise ValueError(f"days must be at least 1, got {days!r}")
    width = F.make_dt_interval(F.lit(days))
    start, end = F.col("startdatetime"), F.col("enddatetime")
    # Readings have place 1 at their instant; a bound comes before (0) or after (2) them.
    bounds = {"a": (start - width, 2), "b": (start, 0), "c": (end, 2), "d": (end + width, 0)}
    work = notes.filter(F.col("solarplant_id").isNotNull() & (end >= start)).select(*INTERVENTION).distinct()
    marks = work.select(
        *INTERVENTION,
        F.inline(F.array(*[
            F.struct(F.lit(name).alias("bound"), at.alias("at"), F.lit(place).alias("place"))
            for name, (at, place) in bounds.items()
        ])),
    ).withColumn("day", day_of("at"))
    values = readings.select(
        "solarplant_id", F.col("pr_datetime").alias("at"), F.lit(1).alias("place"), "pr_acquisition", day_of("pr_datetime").alias("day")
    ).filter(F.col("solarplant_id").isNotNull() & F.col("day").isNotNull())
    # Both are dealt out by plant and day once; what is done within a day needs no further exchange.
    events = marks.repartition("solarplant_id", "day").unionByName(
        values.repartition("solarplant_id", "day"), allowMissingColumns=True
    )
    # An instant's smallest value comes first and counts; the readings after it are repeated.
    in_day = Window.partitionBy("solarplant_id", "day").orderBy("at", "place", F.asc_nulls_last("pr_acquisition"))
    repeated = (F.lag("at").over(in_day) == F.col("at")) & (F.lag("place").over(in_day) == F.col("place"))
    events = events.withColumn("value", F.when(repeated, None).otherwise(F.col("pr_acquisition").try_cast("decimal(28,17)")))

    total, n = F.coalesce(F.sum("value"), F.lit(0)), F.count("value")
    earlier = Window.partitionBy("solarplant_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    by_day = events.groupBy("solarplant_id", "day").agg(total.alias("total"), n.alias("n"))
    before = by_day.select(
        "solarplant_id", "day",
        F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("total_before"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
    )
    so_far = in_day.rowsBetween(Window.unboundedPreceding, 0)
    running = events.withColumn("total", F.coalesce(F.sum("value").over(so_far), F.lit(0))).withColumn("n", F.count("value").over(so_far))
    at_bounds = running.filter(F.col("bound").isNotNull()).join(before, ["solarplant_id", "day"])

    def reached(column, bound):
        return F.max(F.when(F.col("bound") == bound, F.col(column) + F.col(f"{column}_before")))

    sums = at_bounds.groupBy(*INTERVENTION).agg(
        (reached("total", "b") - reached("total", "a")).cast("double").alias("sum_before"),
        (reached("total", "d") - reached("total", "c")).cast("double").alias("sum_after"),
        (reached("n", "b") - reached("n", "a")).alias("readings_before"),
        (reached("n", "d") - reached("n", "c")).alias("readings_after"),
    )
    return sums.select(
        *INTERVENTION,
        F.try_divide("sum_before", "readings_before").alias("pr_before"),
        F.try_divide("sum_after", "readings_after").alias("pr_after"),
        "readings_before",
        "readings_after",
    )


def energy_against_normal(readings: DataFrame) -> DataFrame:
    """``energy``, ``potential`` and the plant's ``normal`` for every plant and day with usable readings.

    The potential is irradiation times capacity; a plant's normal is the median over its days of
    energy per potential. Readings of one instant count once, at their smallest values.
    """
    measures = ["irradiation_value", "capacity_operational", "energy_validated"]
    once = readings.groupBy("solarplant_id", "pr_datetime").agg(*[F.min(m).alias(m) for m in measures])
    by_day = (
        once.filter("irradiation_value > 0 AND capacity_operational > 0 AND energy_validated IS NOT NULL")
        .groupBy("solarplant_id", day_of("pr_datetime").alias("day"))
        .agg(
            F.sum("energy_validated").alias("energy"),
            F.sum(F.col("irradiation_value") * F.col("capacity_operational")).alias("potential"),
        )
    )
    normal = F.median(F.col("energy") / F.col("potential")).over(Window.partitionBy("solarplant_id"))
    return by_day.withColumn("normal", normal)


def energy_loss_by_category(readings: DataFrame, notes: DataFrame, categories: DataFrame) -> DataFrame:
    """Energy each plant lost per month against its own normal, by category of that day's notes.

    A plant's normal is the median over its days of energy per potential (irradiation times
    capacity). What a day lacks is split equally among the category names of its notes (``''``
    for none or an unknown one); on days without notes the category is NULL.
    """
    lost = energy_against_normal(readings).select(
        "solarplant_id", "day",
        F.greatest(F.col("normal") * F.col("potential") - F.col("energy"), F.lit(0.0)).alias("loss"),
    )
    names = categories.select(F.col("id").alias("monitorsubcategory_id"), "name")
    # At most one entry per category name, of which there are few.
    noted = (
        notes.join(names, "monitorsubcategory_id", "left")
        .groupBy("solarplant_id", day_of("meterdate").alias("day"))
        .agg(F.collect_set(F.coalesce("name", F.lit(""))).alias("names"))
    )
    shares = lost.join(noted, ["solarplant_id", "day"], "left").select(
        "solarplant_id",
        F.trunc("day", "month").alias("month"),
        F.explode_outer("names").alias("category"),
        (F.col("loss") / F.when(F.col("names").isNull(), 1).otherwise(F.size("names"))).alias("share"),
    )
    return shares.groupBy("solarplant_id", "month", "category").agg(
        F.count(F.lit(1)).alias("days"), F.round(F.sum("share"), 3).alias("lost_energy")
    )
