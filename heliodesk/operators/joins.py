"""The report's joins, each usable on its own.

Dimension tables are joined without hints: Spark broadcasts a side only when its estimated size
is under ``spark.sql.autoBroadcastJoinThreshold`` (and adaptive execution may switch to a
broadcast once the real size is known); bigger sides use a sort-merge join. Plants, analysts and
links grow with the fleet, so their size is left for Spark to check on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliodesk.functions.expressions import day_of, full_name
from heliodesk.operators.telemetry import day_pick_structs, unwrap_day_picks
from heliodesk.schemas import MEASURES


def join_plant(notes: DataFrame, plants: DataFrame) -> DataFrame:
    """Attach the plant name; notes with a NULL or unknown plant drop out."""
    named = plants.select(F.col("id").alias("solarplant_id"), F.col("name").alias("plant"))
    return notes.join(named, "solarplant_id").select(*notes.columns, "plant")


def join_user(notes: DataFrame, users: DataFrame) -> DataFrame:
    """Attach the author's full name; notes with a NULL or unknown author drop out."""
    named = users.select(
        F.col("id").alias("createdby_user_id"), full_name().alias("assignee_name")
    )
    return notes.join(named, "createdby_user_id").select(*notes.columns, "assignee_name")


def left_join_category(notes: DataFrame, categories: DataFrame) -> DataFrame:
    """Attach the category name; ``''`` (never NULL) when there is no matching category."""
    named = categories.select(
        F.col("id").alias("monitorsubcategory_id"), F.col("name").alias("category_name")
    )
    return (
        notes.join(named, "monitorsubcategory_id", "left")
        .withColumn("reason_code", F.coalesce(F.col("category_name"), F.lit("")))
        .select(*notes.columns, "reason_code")
    )


def join_telemetry_day(notes: DataFrame, readings: DataFrame) -> DataFrame:
    """Each note row with its plant's telemetry of the same meter day, one value per measure.

    Telemetry is first reduced to one row per plant-day (see
    :func:`heliodesk.operators.telemetry.day_pick_structs`), so the join is many-to-one and a
    plant with many readings adds no rows. Note rows without a reading that day drop out.
    """
    picks = unwrap_day_picks(day_pick_structs(readings))
    keyed = notes.select("id", "solarplant_id", "meterdate", day_of("meterdate").alias("day"))
    return keyed.join(picks, ["solarplant_id", "day"]).select(
        "id",
        "solarplant_id",
        "meterdate",
        F.col("readings").alias("matched_readings"),
        *MEASURES,
    )


def plant_groups(plants: DataFrame, links: DataFrame, groups: DataFrame) -> DataFrame:
    """Named plant-to-group memberships: one row per distinct existing link.

    Names are functions of the ids, so one ``distinct`` after the joins removes repeated links.
    """
    plant_names = plants.select(F.col("id").alias("solarplant_id"), F.col("name").alias("plant"))
    group_names = groups.select(F.col("id").alias("sitegroup_id"), F.col("name").alias("group"))
    return (
        links.select("solarplant_id", "sitegroup_id")
        .join(group_names, "sitegroup_id")
        .join(plant_names, "solarplant_id")
        .select("solarplant_id", "plant", "sitegroup_id", "group")
        .distinct()
    )


def plant_group_names(links: DataFrame, groups: DataFrame) -> DataFrame:
    """Distinct (plant id, group name): the fan-out the report applies last.

    Groups that share a name are one report group, and repeated links add nothing.
    """
    group_names = groups.select(F.col("id").alias("sitegroup_id"), F.col("name").alias("group"))
    return links.join(group_names, "sitegroup_id").select("solarplant_id", "group").distinct()
