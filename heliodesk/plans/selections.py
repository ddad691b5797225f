"""Reports for a selection of groups, plants or note columns, computed from the selected rows only.

Most report columns are properties of a plant or of an intervention, so a condition on one of them
can be tested before anything is aggregated: on the notes themselves, or on the plants, whose notes
and readings then are the only ones read further. The result is that of filtering the whole report.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliodesk.functions.expressions import as_list, component_label, day_of
from heliodesk.operators.joins import plant_group_names
from heliodesk.operators.telemetry import meter_day_span, readings_in_days
from heliodesk.operators.view import column_filter, filter_columns
from heliodesk.plans.report import report
from heliodesk.sources.tables import Tables

# Report columns that are one value per intervention, and where a note holds them.
NOTE_COLUMNS: dict[str, Callable[[], Column]] = {
    "epoch": lambda: F.col("startdatetime"),
    "planned_date": lambda: F.col("startdatetime"),
    "closind_date": lambda: F.col("enddatetime"),
    "planned_to": lambda: F.col("enddatetime"),
    "fk_id_plant": lambda: F.col("solarplant_id"),
    "description": lambda: F.col("reason"),
    "inverter_name": lambda: component_label("invertername"),
}


def one_of(column: str, names: str | Iterable[str] | None) -> list[tuple]:
    """A selection from a dropdown as conditions; ``None`` selects everything."""
    selected = as_list(names)
    return [] if selected is None else [(column, "in", selected)]


def narrowed(
    tables: Tables, where: Column, conditions: Iterable[Sequence] = (), plant_names: DataFrame | None = None
) -> tuple[Tables, Column]:
    """``tables`` and the note test ``where``, reduced to what can pass ``conditions``.

    ``plant_names`` (one column) also selects plants, by name. Conditions on the author, the category
    and the measures are left to the finished report.
    """
    plants, groups = tables.solarplant, tables.sitegroup
    by_plant = by_group = False
    for column, op, *value in conditions:
        if column in NOTE_COLUMNS:
            where = where & column_filter(NOTE_COLUMNS[column](), op, *value)
        elif column == "plant":
            plants, by_plant = plants.filter(column_filter(F.col("name"), op, *value)), True
        elif column == "group":
            groups, by_group = groups.filter(column_filter(F.col("name"), op, *value)), True
    if plant_names is not None:
        names = plant_names.select(F.col(plant_names.columns[0]).alias("name"))
        plants, by_plant = plants.join(names, "name", "left_semi").select("id", "name"), True
    if not (by_plant or by_group):
        return tables, where
    selected = plants.select(F.col("id").alias("solarplant_id"))
    if by_group:
        selected = selected.join(plant_group_names(tables.sitegroup_link, groups), "solarplant_id", "left_semi")
    only = lambda rows: rows.join(selected, "solarplant_id", "left_semi").select(*rows.columns)
    facts = {"monitorcomment": only(tables.monitorcomment), "api1_monitor": only(tables.api1_monitor)}
    return tables.replace(solarplant=plants, sitegroup=groups, **facts), where


def selected_report(
    tables: Tables, where: Column, conditions: Iterable[Sequence] = (), plant_names: DataFrame | None = None
) -> DataFrame:
    """The report rows of the notes passing ``where`` that meet all ``conditions`` (``(column, op, value)``)."""
    conditions = [tuple(c) for c in conditions]
    return filter_columns(report(*narrowed(tables, where, conditions, plant_names)), conditions)


def noted_days(tables: Tables, where: Column) -> DataFrame:
    """The distinct ``solarplant_id`` and meter ``day`` of the notes passing ``where`` whose author is known."""
    authors = tables.app_user.select(F.col("id").alias("createdby_user_id"))
    notes = tables.monitorcomment.filter(where).select("solarplant_id", "createdby_user_id", day_of("meterdate").alias("day"))
    return notes.join(authors, "createdby_user_id", "left_semi").select("solarplant_id", "day").distinct()


def report_energy_audit(tables: Tables, where: Column) -> DataFrame:
    """Per group and plant of the report, its energy next to what the plant metered on the same days.

    The report adds a day once per note version; ``metered_energy`` adds every reading of the day, and
    each day once. Readings of one instant count once, at their smallest value.
    """
    rows = report(tables, where).groupBy("group", "fk_id_plant").agg(F.sum("energy_validated").alias("reported_energy"))
    readings = readings_in_days(tables.api1_monitor, meter_day_span(tables.monitorcomment.filter(where)))
    metered = (
        readings.groupBy("solarplant_id", "pr_datetime").agg(F.min("energy_validated").alias("energy"))
        .groupBy("solarplant_id", day_of("pr_datetime").alias("day")).agg(F.sum("energy").alias("energy"))
        .join(noted_days(tables, where), ["solarplant_id", "day"])
        .groupBy(F.col("solarplant_id").alias("fk_id_plant"))
        .agg(F.count(F.lit(1)).alias("note_days"), F.sum("energy").alias("metered_energy"))
    )
    return rows.join(metered, "fk_id_plant").select("group", "fk_id_plant", "note_days", "reported_energy", "metered_energy")


def reported_plants(tables: Tables, where: Column, conditions: Iterable[Sequence] = ()) -> DataFrame:
    """The distinct ``group`` and ``plant`` names of :func:`selected_report`, without computing it.

    A plant is in the report if one of its notes has a known author and a reading on its meter day.
    Only ids and days meet the telemetry.
    """
    tables, where = narrowed(tables.preload(), where, conditions)
    readings = readings_in_days(tables.api1_monitor, meter_day_span(tables.monitorcomment.filter(where)))
    days = noted_days(tables, where)
    seen = readings.select("solarplant_id", day_of("pr_datetime").alias("day")).join(days, ["solarplant_id", "day"], "left_semi")
    names = tables.solarplant.select(F.col("id").alias("solarplant_id"), F.col("name").alias("plant"))
    memberships = plant_group_names(tables.sitegroup_link, tables.sitegroup)
    plants = seen.select("solarplant_id").distinct()
    return plants.join(names, "solarplant_id").join(memberships, "solarplant_id").select("group", "plant").distinct()
