"""The report as the old dashboard's database computed it, arbitrary picks included.

The old query took, at both levels, whichever non-NULL value the database met first. That is
not a function of the data: two runs may differ. This plan keeps that behaviour for side-by-side
comparison with old exports, using Spark's ``any_value`` (first non-NULL value met). Use
:func:`heliodesk.plans.report.report` for reproducible numbers.

The old query joined every reading of the meter day to every note row, which pairs all notes
with all readings of a plant-day. Here each plant-day first keeps one first-met value per
measure, which is still a first-met value of that day, so the join is many-to-one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliodesk.functions.expressions import component_label, day_of, full_name
from heliodesk.operators.telemetry import meter_day_span, readings_in_days
from heliodesk.schemas import MEASURES
from heliodesk.sources.tables import Tables


def legacy_any_pick_report(tables: Tables, where: Column | None = None) -> DataFrame:
    """Every reading of the meter day joined, then first-met picks and sums, as of old."""
    mc, telemetry = tables.monitorcomment, tables.api1_monitor
    if where is not None:
        mc = mc.filter(where)
        telemetry = readings_in_days(telemetry, meter_day_span(mc))
    plants = tables.solarplant.select(F.col("id").alias("solarplant_id"), F.col("name").alias("plant"))
    users = tables.app_user.select(
        F.col("id").alias("createdby_user_id"), full_name().alias("assignee_name")
    )
    categories = tables.monitorsubcategory.select(
        F.col("id").alias("monitorsubcategory_id"), F.col("name").alias("category_name")
    )
    readings = telemetry.groupBy("solarplant_id", day_of("pr_datetime").alias("day")).agg(
        *[F.any_value(m, True).alias(m) for m in MEASURES]
    )
    groups = tables.sitegroup_link.join(
        tables.sitegroup.select(F.col("id").alias("sitegroup_id"), F.col("name").alias("group")),
        "sitegroup_id",
    ).select("solarplant_id", "group")
    joined = (
        mc.withColumn("day", day_of("meterdate"))
        .join(plants, "solarplant_id")
        .join(users, "createdby_user_id")
        .join(categories, "monitorsubcategory_id", "left")
        .withColumn("reason_code", F.coalesce("category_name", F.lit("")))
        .join(readings, ["solarplant_id", "day"])
        .join(groups, "solarplant_id")
    )
    keys = ["startdatetime", "enddatetime", "solarplant_id", "plant", "group", "assignee_name",
            "reason_code", "reason", "invertername"]
    first = joined.groupBy(*keys, "create_at").agg(
        F.any_value("irradiation_value", True).alias("irr"),
        F.any_value("capacity_operational", True).alias("cap"),
        F.any_value("pr_acquisition", True).alias("pr"),
        F.any_value("energy_validated", True).alias("energy"),
    )
    second = first.groupBy(*keys).agg(
        F.any_value("create_at", True).alias("creation_date"),
        F.sum("irr").alias("irradiation_validated"),
        F.sum("cap").alias("capacity_operational"),
        F.any_value("pr", True).alias("pr_operational"),
        F.sum("energy").alias("energy_validated"),
    )
    return second.select(
        F.col("startdatetime").alias("epoch"),
        "plant",
        "group",
        F.col("solarplant_id").alias("fk_id_plant"),
        "assignee_name",
        "creation_date",
        F.col("enddatetime").alias("closind_date"),
        F.col("startdatetime").alias("planned_date"),
        F.col("enddatetime").alias("planned_to"),
        component_label("invertername").alias("inverter_name"),
        F.lit("").alias("comment"),
        "reason_code",
        F.col("reason").alias("description"),
        "irradiation_validated",
        "capacity_operational",
        "pr_operational",
        "energy_validated",
    )
