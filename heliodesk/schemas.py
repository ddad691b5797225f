"""Declared schemas of the seven source tables and the shape of the intervention report.

Every source table is read through these schemas: ids become ``bigint``, measures ``double``
and times ``timestamp``. Columns not listed here are ignored, and a listed column that the
source lacks is an error.
"""

from __future__ import annotations

from pyspark.sql import types as T

TABLE_SCHEMAS: dict[str, T.StructType] = {
    # Intervention notes, one row per intervention and meter day.
    "monitorcomment": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("reason", T.StringType()),
            T.StructField("solarplant_id", T.LongType()),
            T.StructField("createdby_user_id", T.LongType()),
            T.StructField("monitorsubcategory_id", T.LongType()),
            T.StructField("invertername", T.StringType()),
            T.StructField("startdatetime", T.TimestampType()),
            T.StructField("enddatetime", T.TimestampType()),
            T.StructField("meterdate", T.TimestampType()),
            T.StructField("create_at", T.TimestampType()),
        ]
    ),
    # Plant telemetry readings, the largest table.
    "api1_monitor": T.StructType(
        [
            T.StructField("solarplant_id", T.LongType()),
            T.StructField("pr_datetime", T.TimestampType()),
            T.StructField("irradiation_value", T.DoubleType()),
            T.StructField("capacity_operational", T.DoubleType()),
            T.StructField("pr_acquisition", T.DoubleType()),
            T.StructField("energy_validated", T.DoubleType()),
        ]
    ),
    "solarplant": T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]
    ),
    "app_user": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("first_name", T.StringType()),
            T.StructField("last_name", T.StringType()),
        ]
    ),
    "monitorsubcategory": T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]
    ),
    "sitegroup_link": T.StructType(
        [
            T.StructField("solarplant_id", T.LongType()),
            T.StructField("sitegroup_id", T.LongType()),
        ]
    ),
    "sitegroup": T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_SCHEMAS)

# How many columns of each table the report itself reads (the note id is used only by
# the note-level operators, not by the report).
REPORT_READ_COLUMNS: dict[str, int] = {
    "monitorcomment": 9,
    "api1_monitor": 6,
    "solarplant": 2,
    "app_user": 3,
    "monitorsubcategory": 2,
    "sitegroup_link": 2,
    "sitegroup": 2,
}

MEASURES: tuple[str, ...] = (
    "irradiation_value",
    "capacity_operational",
    "pr_acquisition",
    "energy_validated",
)

# The report's 17 columns in query order; "closind_date" keeps the source's spelling.
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("epoch", T.TimestampType()),
        T.StructField("plant", T.StringType()),
        T.StructField("group", T.StringType()),
        T.StructField("fk_id_plant", T.LongType()),
        T.StructField("assignee_name", T.StringType()),
        T.StructField("creation_date", T.TimestampType()),
        T.StructField("closind_date", T.TimestampType()),
        T.StructField("planned_date", T.TimestampType()),
        T.StructField("planned_to", T.TimestampType()),
        T.StructField("inverter_name", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("reason_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("irradiation_validated", T.DoubleType()),
        T.StructField("capacity_operational", T.DoubleType()),
        T.StructField("pr_operational", T.DoubleType()),
        T.StructField("energy_validated", T.DoubleType()),
    ]
)
REPORT_COLUMNS: tuple[str, ...] = tuple(REPORT_SCHEMA.fieldNames())

# Business labels of the report columns, by column name, as the dashboard shows them.
REPORT_LABELS: dict[str, str] = {
    "epoch": "Intervention Start",
    "plant": "Project Name",
    "group": "Group Name",
    "fk_id_plant": "Plant ID",
    "assignee_name": "Technical Analyst",
    "creation_date": "Intervention Creation",
    "closind_date": "Intervention End",
    "planned_date": "Intervention Planned Start",
    "planned_to": "Intervention Planned End",
    "inverter_name": "Component",
    "comment": "Intervention Notes",
    "reason_code": "Intervention Category",
    "description": "Intervention Description",
    "irradiation_validated": "Validated Irradiation",
    "capacity_operational": "Capacity",
    "pr_operational": "PR",
    "energy_validated": "Validated Energy",
}

# Order in which the dashboard's table shows the labelled columns.
DISPLAY_ORDER: tuple[str, ...] = (
    "Project Name",
    "Plant ID",
    "Technical Analyst",
    "Group Name",
    "Intervention Creation",
    "Intervention Start",
    "Intervention End",
    "Intervention Planned Start",
    "Intervention Planned End",
    "Component",
    "Capacity",
    "Intervention Category",
    "Intervention Description",
    "Intervention Notes",
    "Validated Irradiation",
    "Validated Energy",
    "PR",
)
