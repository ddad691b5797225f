"""Per-row derivations on notes and analysts: calendar keys, display names, component labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliodesk.functions.expressions import component_label, day_of, full_name


def note_calendar_keys(notes: DataFrame) -> DataFrame:
    """Meter day, start and end month and start year of each note row (session time zone)."""
    return notes.select(
        "id",
        day_of("meterdate").alias("meter_day"),
        F.month("startdatetime").alias("start_month"),
        F.month("enddatetime").alias("end_month"),
        F.year("startdatetime").alias("start_year"),
    )


def analyst_names(users: DataFrame) -> DataFrame:
    """Each analyst's display name: first name, a space, last name; NULL if either is NULL."""
    return users.select("id", full_name().alias("assignee_name"))


def component_labels(notes: DataFrame) -> DataFrame:
    """Each distinct raw inverter name with its display label (NULL included as one row)."""
    return (
        notes.select("invertername")
        .distinct()
        .select("invertername", component_label("invertername").alias("inverter_name"))
    )
