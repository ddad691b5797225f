"""Data-quality checks on the notes and dimensions, and the quarantine of unreportable notes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliodesk.functions.expressions import day_of, full_name
from heliodesk.sources.tables import Tables

NOTE_RULES = (
    "replayed",
    "end_before_start",
    "open",
    "meter_not_midnight",
    "no_create_at",
    "no_plant",
)
MISSING_LINKS = ("no plant", "no user", "no telemetry", "no group")
SLICES = 16  # tasks that share one plant's notes in the group check


def note_quality_counts(notes: DataFrame) -> DataFrame:
    """Rows breaking each basic rule of the note table, one row per rule.

    Identical rows are first collapsed with their copy count (combined on the map side, so a
    heavily replayed note costs no more than one row after the first stage); every rule is a
    row-level test weighted by that count, and one global aggregate totals them.
    """
    copies = notes.groupBy(*notes.columns).agg(F.count(F.lit(1)).alias("copies"))
    n = F.col("copies")

    def weighted(test):
        return F.sum(F.when(test, n).otherwise(F.lit(0)))

    totals = copies.agg(
        F.sum(n - 1).alias("replayed"),
        weighted(F.col("enddatetime") < F.col("startdatetime")).alias("end_before_start"),
        weighted(F.col("enddatetime").isNull()).alias("open"),
        weighted(F.col("meterdate") != F.date_trunc("day", "meterdate")).alias(
            "meter_not_midnight"
        ),
        weighted(F.col("create_at").isNull()).alias("no_create_at"),
        weighted(F.col("solarplant_id").isNull()).alias("no_plant"),
    )
    stacked = ", ".join(f"'{rule}', coalesce(`{rule}`, 0L)" for rule in NOTE_RULES)
    return totals.selectExpr(f"stack({len(NOTE_RULES)}, {stacked}) AS (rule, violating_rows)")


def collapsed_meter_days(notes: DataFrame) -> DataFrame:
    """Interventions with more meter days than distinct entry times.

    The report picks telemetry once per entry time, so such interventions count fewer days
    than were recorded.
    """
    keys = [
        "solarplant_id",
        "createdby_user_id",
        "monitorsubcategory_id",
        "invertername",
        "reason",
        "startdatetime",
        "enddatetime",
    ]
    counted = notes.groupBy(*keys).agg(
        F.countDistinct(day_of("meterdate")).alias("meter_days"),
        F.countDistinct("create_at").alias("entry_times"),
    )
    return counted.filter(F.col("meter_days") > F.col("entry_times"))


def open_interventions(notes: DataFrame, plants: DataFrame) -> DataFrame:
    """Interventions with no end yet, which every date-range report leaves out."""
    keys = ["solarplant_id", "startdatetime", "invertername", "reason"]
    grouped = (
        notes.filter(F.col("enddatetime").isNull())
        .groupBy(*keys)
        .agg(
            F.countDistinct("meterdate").alias("meter_days"),
            F.min("create_at").alias("first_created"),
        )
    )
    names = plants.select(F.col("id").alias("solarplant_id"), F.col("name").alias("plant"))
    return grouped.join(names, "solarplant_id", "left").select(
        *keys, "plant", "meter_days", "first_created"
    )


def with_missing_link(notes: DataFrame, tables: Tables) -> DataFrame:
    """Note rows with ``drop_reason``, the first link that keeps them out of every report.

    Checks, in order: ``no plant``, ``no user``, ``no telemetry`` (no reading of the plant on
    the meter day) and ``no group`` (no link to an existing group); NULL if all exist. Each check
    is a left join against unique keys, so every note row keeps exactly one row. A busy plant's
    notes are spread over several tasks for the group check.
    """
    plant_ids = tables.solarplant.select(F.col("id").alias("solarplant_id"))
    user_ids = tables.app_user.select(F.col("id").alias("createdby_user_id"))
    reading_days = tables.api1_monitor.select(
        "solarplant_id", day_of("pr_datetime").alias("_day")
    ).distinct()
    grouped_plants = (
        tables.sitegroup_link.join(
            tables.sitegroup.select(F.col("id").alias("sitegroup_id")), "sitegroup_id"
        )
        .select("solarplant_id")
        .distinct()
        .withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
    )
    checked = (
        notes.withColumn("_day", day_of("meterdate"))
        .withColumn("_slice", F.pmod(F.xxhash64("id", "meterdate"), F.lit(SLICES)).cast("int"))
        .join(plant_ids.withColumn("_plant", F.lit(True)), "solarplant_id", "left")
        .join(user_ids.withColumn("_user", F.lit(True)), "createdby_user_id", "left")
        .join(reading_days.withColumn("_telemetry", F.lit(True)), ["solarplant_id", "_day"], "left")
        .join(grouped_plants.withColumn("_group", F.lit(True)), ["solarplant_id", "_slice"], "left")
    )
    found = ("_plant", "_user", "_telemetry", "_group")
    reason = F.coalesce(*[F.when(F.col(c).isNull(), r) for c, r in zip(found, MISSING_LINKS)])
    return checked.select(*[F.col(f"`{c}`") for c in notes.columns], reason.alias("drop_reason"))


def dropped_notes(tables: Tables) -> DataFrame:
    """Note rows no report can show, with the first missing link."""
    notes = tables.monitorcomment.select("id", "solarplant_id", "createdby_user_id", "meterdate")
    return (
        with_missing_link(notes, tables)
        .filter(F.col("drop_reason").isNotNull())
        .select("id", "solarplant_id", "meterdate", "drop_reason")
    )


def shared_dimension_names(tables: Tables) -> DataFrame:
    """Display names held by several ids, which the report merges into one."""
    named = [
        tables.solarplant.select(F.lit("plant").alias("dimension"), "name", "id"),
        tables.app_user.select(
            F.lit("analyst").alias("dimension"), full_name().alias("name"), "id"
        ),
        tables.monitorsubcategory.select(F.lit("category").alias("dimension"), "name", "id"),
        tables.sitegroup.select(F.lit("group").alias("dimension"), "name", "id"),
    ]
    union = named[0]
    for more in named[1:]:
        union = union.unionByName(more)
    return (
        union.filter(F.col("name").isNotNull())
        .groupBy("dimension", "name")
        .agg(F.countDistinct("id").alias("ids"))
        .filter(F.col("ids") >= 2)
    )
