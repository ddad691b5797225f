"""The intervention report: notes, their plant's daily telemetry, names and groups.

Semantics, for the notes a predicate selects:

* a note needs its plant, its author, a group link and at least one telemetry reading of its
  plant on its meter day (inner joins); its category is optional and reads ``''`` when missing;
* level one groups the joined rows by start, end, plant, group, author name, category name,
  reason, raw component and entry time; each measure takes its non-NULL value with the
  earliest reading time, ties to the smaller value;
* level two drops the entry time: irradiation, capacity and energy are summed, the creation
  time is the least entry time, and the PR is the non-NULL level-one PR with the earliest entry
  time (NULL first), ties to the smaller;
* a plant in k groups yields k rows; names shared by several ids are merged.

Plan shape. Telemetry is reduced to one mergeable pick per plant-day before it meets the notes,
so the join is many-to-one and a plant with many feeds cannot blow it up. The plant name and the
group fan-out depend only on the plant id, so they are joined after both aggregation levels:
the aggregations run once per intervention instead of once per group, and the result is the
same because picks and sums are identical for every group of a plant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliodesk.functions.expressions import component_label, day_of, picked
from heliodesk.operators.joins import join_user, left_join_category, plant_group_names
from heliodesk.operators.telemetry import day_pick_structs, meter_day_span, readings_in_days
from heliodesk.schemas import MEASURES
from heliodesk.sources.tables import Tables

# Ordering key of a NULL entry time: below the microseconds of any real timestamp.
NULL_ENTRY_ORDER = -(2**63)

# Level-two grouping keys; level one adds the entry time. The plant name and the group
# name are functions of the plant id here and are attached after aggregation.
INTERVENTION_KEYS = (
    "startdatetime",
    "enddatetime",
    "solarplant_id",
    "plant",
    "assignee_name",
    "reason_code",
    "reason",
    "invertername",
)


def selected_notes(tables: Tables, where: Column | None = None) -> DataFrame:
    """Notes passing ``where``, with the author's name and the category name attached."""
    notes = tables.monitorcomment
    if where is not None:
        notes = notes.filter(where)
    notes = notes.select(
        "startdatetime",
        "enddatetime",
        "solarplant_id",
        "createdby_user_id",
        "monitorsubcategory_id",
        "reason",
        "invertername",
        "create_at",
        "meterdate",
    )
    # The plant name goes with the notes: the last join then only adds groups, straight from a
    # shuffle on both sides, which lets Spark split a plant with very many notes.
    names = tables.solarplant.select(F.col("id").alias("solarplant_id"), F.col("name").alias("plant"))
    notes = notes.join(names, "solarplant_id")
    notes = join_user(notes, tables.app_user)
    notes = left_join_category(notes, tables.monitorsubcategory)
    return notes.select(*INTERVENTION_KEYS, "create_at", day_of("meterdate").alias("day"))


def level_one(
    tables: Tables, where: Column | None = None, day_picks: DataFrame | None = None
) -> DataFrame:
    """One row per note version (intervention keys and entry time) with a pick per measure.

    ``day_picks`` may be a stored result of :func:`heliodesk.operators.telemetry.day_pick_structs`
    holding one row per plant and day (partial picks must be merged first, for example with
    :func:`heliodesk.streaming.telemetry.merge_day_picks`); by default it is computed from the
    telemetry table. When a predicate selects the notes,
    only telemetry of the selected notes' meter-day span is read: the span is fetched first
    (two values) and bounds the telemetry scan with literal times, so a one-week report does
    not aggregate years of readings.
    """
    if day_picks is not None:
        picks = day_picks
    elif where is None:
        picks = day_pick_structs(tables.api1_monitor)
    else:
        notes = tables.monitorcomment.filter(where)
        picks = day_pick_structs(readings_in_days(tables.api1_monitor, meter_day_span(notes)))
    joined = selected_notes(tables, where).join(
        picks.select("solarplant_id", "day", *MEASURES), ["solarplant_id", "day"]
    )
    # Within one note version, distinct day picks come from distinct days, so their reading
    # times never tie: the value at the least time is exact, and min_by runs as a hash
    # aggregation (a struct minimum would need a sort-based one).
    return joined.groupBy(*INTERVENTION_KEYS, "create_at").agg(
        *[F.min_by(picked(m), F.col(m).getField("o")).alias(m) for m in MEASURES]
    )


def level_two(versions: DataFrame) -> DataFrame:
    """One row per intervention: summed measures, first entry time and the earliest PR.

    The versions of one intervention have distinct entry times (at most one is NULL), so the
    PR of the earliest entry is unique; NULL sorts first through a key below every real time.
    """
    entry_order = F.when(F.col("create_at").isNull(), F.lit(NULL_ENTRY_ORDER)).otherwise(
        F.unix_micros("create_at")
    )
    return versions.groupBy(*INTERVENTION_KEYS).agg(
        F.sum("irradiation_value").alias("irradiation_validated"),
        F.sum("capacity_operational").alias("capacity_operational"),
        F.min_by(
            "pr_acquisition", F.when(F.col("pr_acquisition").isNotNull(), entry_order)
        ).alias("pr_operational"),
        F.sum("energy_validated").alias("energy_validated"),
        F.min("create_at").alias("creation_date"),
    )


def report(
    tables: Tables, where: Column | None = None, day_picks: DataFrame | None = None
) -> DataFrame:
    """The 17-column report for the notes selected by ``where`` (all notes when ``None``)."""
    tables.preload()
    interventions = level_two(level_one(tables, where, day_picks))
    memberships = plant_group_names(tables.sitegroup_link, tables.sitegroup)
    return to_report_columns(interventions.join(memberships, "solarplant_id"))


def to_report_columns(rows: DataFrame) -> DataFrame:
    """The 17 report columns, in query order, from aggregated interventions with names."""
    return rows.select(
        F.col("startdatetime").alias("epoch"),
        F.col("plant"),
        F.col("group"),
        F.col("solarplant_id").alias("fk_id_plant"),
        F.col("assignee_name"),
        F.col("creation_date"),
        F.col("enddatetime").alias("closind_date"),
        F.col("startdatetime").alias("planned_date"),
        F.col("enddatetime").alias("planned_to"),
        component_label("invertername").alias("inverter_name"),
        F.lit("").alias("comment"),
        F.col("reason_code"),
        F.col("reason").alias("description"),
        F.col("irradiation_validated"),
        F.col("capacity_operational"),
        F.col("pr_operational"),
        F.col("energy_validated"),
    )


def pick_measures(tables: Tables, where: Column | None = None) -> DataFrame:
    """Level one of the report with its names: one row per note version and group."""
    memberships = plant_group_names(tables.sitegroup_link, tables.sitegroup)
    versions = level_one(tables, where).join(memberships, "solarplant_id")
    return versions.select(
        F.col("startdatetime").alias("epoch"),
        F.col("enddatetime").alias("closind_date"),
        F.col("solarplant_id").alias("fk_id_plant"),
        "plant",
        "group",
        "assignee_name",
        "reason_code",
        F.col("reason").alias("description"),
        "invertername",
        F.col("create_at").alias("creation_date"),
        F.col("irradiation_value").alias("irradiation_validated"),
        F.col("capacity_operational").alias("capacity_operational"),
        F.col("pr_acquisition").alias("pr_operational"),
        F.col("energy_validated").alias("energy_validated"),
    )

