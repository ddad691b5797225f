"""Roll-ups of the report: per group, plant, analyst, category and month.

Each is one grouped aggregation with partial aggregation before the shuffle. Sums ignore NULLs
and are NULL only when every value is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_energy_totals(report: DataFrame) -> DataFrame:
    """Rows, validated energy and irradiation per group (a plant in two groups counts twice)."""
    return report.groupBy("group").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.sum("energy_validated").alias("energy_validated"),
        F.sum("irradiation_validated").alias("irradiation_validated"),
    )


def plant_intervention_summary(report: DataFrame) -> DataFrame:
    """Interventions and validated energy per plant, each intervention counted once.

    Rows that differ only in their group are one intervention, so the group is dropped and the
    remaining rows made distinct before counting.
    """
    interventions = report.drop("group").distinct()
    return interventions.groupBy("fk_id_plant").agg(
        F.min("plant").alias("plant"),
        F.count(F.lit(1)).alias("interventions"),
        F.sum("energy_validated").alias("energy_validated"),
    )


def analyst_workload(report: DataFrame) -> DataFrame:
    """Report rows and distinct plants per analyst name (shared names are merged)."""
    return report.groupBy("assignee_name").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.countDistinct("fk_id_plant").alias("plants"),
    )


def category_breakdown(report: DataFrame) -> DataFrame:
    """Report rows and validated energy per category name, ``''`` being no category."""
    return report.groupBy("reason_code").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.sum("energy_validated").alias("energy_validated"),
    )


def monthly_group_energy(monthly_report: DataFrame) -> DataFrame:
    """Per report month and group: reported interventions, validated energy and irradiation."""
    return monthly_report.groupBy("report_year", "report_month", "group").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.sum("energy_validated").alias("energy_validated"),
        F.sum("irradiation_validated").alias("irradiation_validated"),
    )
