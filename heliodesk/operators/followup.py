"""What is left to do: work piling up, faults that come back, and losses nobody wrote down."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliodesk.functions.expressions import component_label, day_of, instant, parse_day, parse_instant
from heliodesk.operators.impact import INTERVENTION, energy_against_normal


def intervention_backlog(notes: DataFrame, memberships: DataFrame, groups: DataFrame, first_day, last_day) -> DataFrame:
    """Interventions started, finished and still under way, per group and day from first to last.

    ``memberships`` holds ``solarplant_id`` and ``group``. Every group has a row for every day. Open
    interventions are under way from their start on; those that end before they start don't count.
    Work begun before ``first_day`` is summed into the day before it, so a group never needs more
    rows than there are days.
    """
    first, last = parse_day(first_day, "first_day"), parse_day(last_day, "last_day")
    eve = F.lit(first - dt.timedelta(days=1))
    work = notes.filter(F.col("enddatetime").isNull() | (F.col("enddatetime") >= F.col("startdatetime"))).select(*INTERVENTION).distinct()
    marks = F.array(
        F.struct(day_of("startdatetime").alias("day"), F.lit(1).alias("start"), F.lit(0).alias("end")),
        F.struct(day_of("enddatetime").alias("day"), F.lit(0).alias("start"), F.lit(1).alias("end")),
    )
    by_plant = work.select("solarplant_id", F.inline(marks)).filter(F.col("day") <= F.lit(last))
    by_plant = by_plant.groupBy("solarplant_id", F.greatest("day", eve).alias("day")).agg(F.sum("start").alias("start"), F.sum("end").alias("end"))
    known = memberships.select("solarplant_id", "group").distinct()
    by_group = by_plant.join(known, "solarplant_id").groupBy("group", "day").agg(F.sum("start").alias("start"), F.sum("end").alias("end"))
    calendar = groups.select(F.col("name").alias("group")).distinct().withColumn("day", F.explode(F.sequence(eve, F.lit(last))))
    every = calendar.join(by_group, ["group", "day"], "left").na.fill(0, ["start", "end"])
    so_far = Window.partitionBy("group").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    under_way = F.sum(F.col("start") - F.col("end")).over(so_far)
    return every.select("group", "day", F.col("start").alias("started"), F.col("end").alias("finished"), under_way.alias("under_way")).filter(F.col("day") > eve)


def recurring_faults(notes: DataFrame, categories: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per category, the finished interventions and how many of them were needed again.

    An intervention recurs if another of the same plant, component and category name starts within
    ``days`` after its end. Only those that ended at least ``days`` before ``as_of`` are counted, so
    that each had the same time to recur. Starts and ends are sorted together, and each end looks up
    the next start, so interventions of one plant are never paired with each other.
    """
    window = dt.timedelta(days=days)
    names = categories.select(F.col("id").alias("monitorsubcategory_id"), F.col("name").alias("category"))
    work = (
        notes.filter(F.col("solarplant_id").isNotNull() & F.col("invertername").isNotNull())
        .join(names, "monitorsubcategory_id")
        .select("solarplant_id", component_label("invertername").alias("component"), "category", "startdatetime", "enddatetime")
        .distinct()
    )
    kind = ["solarplant_id", "component", "category"]
    # At one instant starts come before ends: a start at the very end is no recurrence.
    events = F.array(
        F.struct(F.col("startdatetime").alias("at"), F.lit(False).alias("ends")),
        F.struct(F.when(F.col("enddatetime") >= F.col("startdatetime"), F.col("enddatetime")).alias("at"), F.lit(True).alias("ends")),
    )
    later = Window.partitionBy(*kind).orderBy(F.desc("at"), F.desc("ends")).rowsBetween(Window.unboundedPreceding, -1)
    marked = work.select(*kind, F.inline(events)).filter(F.col("at").isNotNull())
    marked = marked.withColumn("next", F.min(F.when(~F.col("ends"), F.col("at"))).over(later))
    finished = marked.filter(F.col("ends") & (F.col("at") <= instant(parse_instant(as_of) - window)))
    wait = F.when(F.col("next") <= F.col("at") + F.lit(window), F.unix_micros("next") - F.unix_micros("at"))
    return finished.groupBy("category").agg(
        F.count(F.lit(1)).alias("finished"),
        F.count(wait).alias("recurred"),
        F.try_divide(F.sum(wait) / F.lit(3.6e9), F.count(wait)).alias("mean_hours"),
    )


def unnoted_underperformance(readings: DataFrame, notes: DataFrame, share: float = 0.9) -> DataFrame:
    """Runs of days on which a plant gave less than ``share`` of its normal energy without any note.

    Runs are found among a plant's missed days only, of which there are at most as many as days.
    """
    noted = notes.select("solarplant_id", day_of("meterdate").alias("day")).distinct()
    expected = F.col("normal") * F.col("potential")
    missed = (
        energy_against_normal(readings)
        .filter((F.col("normal") > 0) & (F.col("energy") < F.lit(share) * expected))
        .join(noted, ["solarplant_id", "day"], "left_anti")
        .select("solarplant_id", "day", (expected - F.col("energy")).alias("lost"))
    )
    number = F.row_number().over(Window.partitionBy("solarplant_id").orderBy("day"))
    return (
        missed.withColumn("run", F.date_sub("day", number))
        .groupBy("solarplant_id", "run")
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("days"), F.sum("lost").alias("lost_energy"))
        .drop("run")
    )
