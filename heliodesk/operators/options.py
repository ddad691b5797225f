"""Dropdown options derived from the report: groups, plants per group and default plants.

Options are computed from the report on every call. Names are compared exactly as stored (case
and trailing spaces distinguish them) and sorted in binary (code point) order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliodesk.functions.expressions import as_list


def group_lookup(groups: DataFrame) -> DataFrame:
    """Every plant group as an option: its name as ``label`` and its id as ``value``."""
    return groups.select(F.col("name").alias("label"), F.col("id").alias("value"))


def distinct_groups(report: DataFrame) -> DataFrame:
    """The groups that occur in the report."""
    return report.select("group").distinct()


def startup_group_options(report: DataFrame) -> DataFrame:
    """Groups present in the report as label-value pairs (label and value both the name)."""
    return distinct_groups(report).select(
        F.col("group").alias("label"), F.col("group").alias("value")
    )


def distinct_plants(report: DataFrame, groups) -> DataFrame:
    """Distinct non-NULL plant names among the report rows of the selected group(s)."""
    selected = as_list(groups)
    rows = report if selected is None else report.filter(F.col("group").isin(selected))
    return rows.filter(F.col("plant").isNotNull()).select("plant").distinct()


def default_plant(report: DataFrame) -> DataFrame:
    """Per group, the least non-NULL plant name: the first entry of its plant options."""
    return (
        report.filter(F.col("plant").isNotNull())
        .groupBy("group")
        .agg(F.min("plant").alias("plant"))
    )


def group_plant_options(report: DataFrame) -> DataFrame:
    """Per group, its sorted plant options as label-value pairs and the default plant.

    Rows are reduced to distinct (group, plant) pairs first, so each group's task gathers only
    its distinct names, which is the option list itself.
    """
    pairs = report.select("group", "plant").distinct()
    options = pairs.groupBy("group").agg(
        F.sort_array(
            F.collect_list(
                F.when(
                    F.col("plant").isNotNull(),
                    F.struct(F.col("plant").alias("label"), F.col("plant").alias("value")),
                )
            )
        ).alias("plant_options")
    )
    return options.select(
        "group",
        "plant_options",
        F.try_element_at("plant_options", F.lit(1)).getField("value").alias("default_plant"),
    )
