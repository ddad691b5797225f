"""A small hand-made fleet whose notes each pin down one rule of the report.

All names, ids and values are made up for the tests. ``reason`` names the case a note covers.
"""

from __future__ import annotations

import datetime as dt

from heliodesk.sources.tables import tables_from_frames

UTC = dt.timezone.utc


def t(text: str | None):
    if text is None:
        return None
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


PLANTS = [(1, "Alder"), (2, "Birch"), (3, "Cedar")]
USERS = [(1, "Ada", "Lane"), (2, "Bo", None)]
CATEGORIES = [(1, "Fault")]
GROUPS = [(1, "North"), (2, "South")]
LINKS = [(1, 1), (1, 1), (2, 1), (2, 2), (99, 1)]
READINGS = [
    (1, "2021-03-02 06:00", 1.0, 100.0, 0.8, 10.0),
    (1, "2021-03-02 18:00", 9.0, 900.0, 0.1, 90.0),
    (1, "2021-03-03 06:00", 2.0, 100.0, 0.7, 20.0),
    (2, "2021-03-02 06:00", None, 50.0, 0.9, 5.0),
    (2, "2021-03-02 07:00", 7.0, 60.0, 0.6, 6.0),
    (2, "2021-03-02 07:00", 4.0, 60.0, 0.6, 6.0),
    (3, "2021-03-02 06:00", 3.0, 30.0, 0.5, 3.0),
    (99, "2021-03-02 06:00", 3.0, 30.0, 0.5, 3.0),
]
# reason, plant, user, category, inverter, start, end, meter day, created
NOTES = [
    ("summed", 1, 1, 1, "INV-1", "2021-03-02 08:00", "2021-03-03 17:00", "2021-03-02", "2021-03-02 09:00"),
    ("summed", 1, 1, 1, "INV-1", "2021-03-02 08:00", "2021-03-03 17:00", "2021-03-03", "2021-03-03 09:00"),
    ("collapsed", 1, 1, 1, "INV-1", "2021-03-02 08:00", "2021-03-03 17:00", "2021-03-02", "2021-03-02 09:00"),
    ("collapsed", 1, 1, 1, "INV-1", "2021-03-02 08:00", "2021-03-03 17:00", "2021-03-03", "2021-03-02 09:00"),
    ("two-groups", 2, 1, 1, "INV-1", "2021-03-02 08:00", "2021-03-02 17:00", "2021-03-02", "2021-03-02 09:00"),
    ("no-category", 1, 1, 99, "INV-1", "2021-03-02 08:00", "2021-03-02 17:00", "2021-03-02", "2021-03-02 09:00"),
    ("label", 1, 1, 1, "", "2021-03-02 08:00", "2021-03-02 17:00", "2021-03-02", "2021-03-02 09:00"),
    ("label", 1, 1, 1, "Plant", "2021-03-02 08:00", "2021-03-02 17:00", "2021-03-02", "2021-03-02 09:00"),
    ("nulls", 1, 2, None, None, "2021-03-02 08:00", "2021-03-02 17:00", "2021-03-02", None),
    ("on-start", 1, 1, 1, "INV-1", "2021-03-01 00:00", "2021-03-02 17:00", "2021-03-02", "2021-03-02 09:00"),
    ("on-end", 1, 1, 1, "INV-1", "2021-03-02 08:00", "2021-03-05 00:00", "2021-03-02", "2021-03-02 09:00"),
    ("overlaps", 1, 1, 1, "INV-1", "2021-02-27 08:00", "2021-03-02 17:00", "2021-03-02", "2021-03-02 09:00"),
    ("still-open", 1, 1, 1, "INV-1", "2021-03-02 08:00", None, "2021-03-02", "2021-03-02 09:00"),
    ("no-telemetry", 1, 1, 1, "INV-1", "2021-03-04 08:00", "2021-03-04 17:00", "2021-03-04", "2021-03-04 09:00"),
    ("no-user", 1, 99, 1, "INV-1", "2021-03-02 08:00", "2021-03-02 17:00", "2021-03-02", "2021-03-02 09:00"),
    ("no-plant", 99, 1, 1, "INV-1", "2021-03-02 08:00", "2021-03-02 17:00", "2021-03-02", "2021-03-02 09:00"),
    ("no-group", 3, 1, 1, "INV-1", "2021-03-02 08:00", "2021-03-02 17:00", "2021-03-02", "2021-03-02 09:00"),
]

# description, plant, group, assignee, inverter label, category, created, irr, cap, pr, energy
EXPECTED_REPORT = [
    ("summed", "Alder", "North", "Ada Lane", "INV-1", "Fault", "2021-03-02 09:00", 3.0, 200.0, 0.8, 30.0),
    ("collapsed", "Alder", "North", "Ada Lane", "INV-1", "Fault", "2021-03-02 09:00", 1.0, 100.0, 0.8, 10.0),
    ("two-groups", "Birch", "North", "Ada Lane", "INV-1", "Fault", "2021-03-02 09:00", 4.0, 50.0, 0.9, 5.0),
    ("two-groups", "Birch", "South", "Ada Lane", "INV-1", "Fault", "2021-03-02 09:00", 4.0, 50.0, 0.9, 5.0),
    ("no-category", "Alder", "North", "Ada Lane", "INV-1", "", "2021-03-02 09:00", 1.0, 100.0, 0.8, 10.0),
    ("label", "Alder", "North", "Ada Lane", "Plant", "Fault", "2021-03-02 09:00", 1.0, 100.0, 0.8, 10.0),
    ("label", "Alder", "North", "Ada Lane", "Plant", "Fault", "2021-03-02 09:00", 1.0, 100.0, 0.8, 10.0),
    ("nulls", "Alder", "North", None, None, "", None, 1.0, 100.0, 0.8, 10.0),
]


def note_rows():
    rows = []
    for i, (reason, plant, user, cat, inv, start, end, meter, created) in enumerate(NOTES, 1):
        rows.append((i, reason, plant, user, cat, inv, t(start), t(end), t(meter), t(created)))
    return rows


def edge_tables(spark, notes=None, readings=None):
    from heliodesk.schemas import TABLE_SCHEMAS

    frames = {
        "monitorcomment": spark.createDataFrame(notes or note_rows(), TABLE_SCHEMAS["monitorcomment"]),
        "api1_monitor": spark.createDataFrame(
            readings or [(p, t(ts), *rest) for p, ts, *rest in READINGS], TABLE_SCHEMAS["api1_monitor"]
        ),
        "solarplant": spark.createDataFrame(PLANTS, TABLE_SCHEMAS["solarplant"]),
        "app_user": spark.createDataFrame(USERS, TABLE_SCHEMAS["app_user"]),
        "monitorsubcategory": spark.createDataFrame(CATEGORIES, TABLE_SCHEMAS["monitorsubcategory"]),
        "sitegroup_link": spark.createDataFrame(LINKS, TABLE_SCHEMAS["sitegroup_link"]),
        "sitegroup": spark.createDataFrame(GROUPS, TABLE_SCHEMAS["sitegroup"]),
    }
    return tables_from_frames(**frames)
