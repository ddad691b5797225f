"""Randomly generated small fleets full of ties, NULLs and copies, checked against the SQL.

All rows are made up for the test. Each seed builds a fleet where readings are re-sent at the
same instant with other values, measures are NULL, notes are replayed, meter days fall at 23:00,
entry times are shared or NULL, and plants sit in several groups.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest

from heliodesk import sqlref
from heliodesk.operators.telemetry import telemetry_day_picks
from heliodesk.plans.report import pick_measures
from heliodesk.plans.reports import report_date_range
from heliodesk.schemas import TABLE_SCHEMAS
from heliodesk.sources.tables import load_tables
from tests.conftest import as_multiset, duck_over

UTC = dt.timezone.utc
DAY0 = dt.datetime(2022, 5, 1, tzinfo=UTC)


def maybe(rng, value, p_null=0.15):
    return None if rng.random() < p_null else value


def fleet(seed: int):
    rng = random.Random(seed)
    plants = [(p, rng.choice(["Oak", "Elm", "elm", "Elm ", None])) for p in range(1, 7)]
    users = [(1, "Ann", "Lee"), (2, "ann", None), (3, "Ann", "Lee"), (4, "Bo", "")]
    categories = [(1, "Fault"), (2, "Fault"), (3, "Grid")]
    groups = [(1, "East"), (2, "West"), (3, "East")]
    links = [(p, rng.choice([1, 2, 3])) for p in range(1, 7) for _ in range(rng.randint(0, 2))]
    readings = []
    for _ in range(400):
        plant = rng.randint(1, 7)
        moment = DAY0 + dt.timedelta(hours=rng.randint(0, 24 * 8 - 1), minutes=rng.choice([0, 30]))
        copies = rng.choice([1, 1, 2, 3])
        for _ in range(copies):
            readings.append((
                plant, moment,
                maybe(rng, float(rng.randint(-1, 9))),
                maybe(rng, float(rng.choice([100, 90, 100]))),
                maybe(rng, rng.choice([0.5, 0.75, 1.25])),
                maybe(rng, float(rng.randint(0, 20))),
            ))
    notes = []
    note_id = 0
    for _ in range(60):
        note_id += 1
        plant = rng.randint(0, 7)
        start = DAY0 + dt.timedelta(hours=rng.randint(0, 24 * 6))
        end = maybe(rng, start + dt.timedelta(hours=rng.randint(-5, 60)), 0.1)
        shared_entry = maybe(rng, start + dt.timedelta(hours=1), 0.2)
        for d in range(rng.randint(1, 3)):
            meter = (start + dt.timedelta(days=d)).replace(hour=0, minute=0, second=0)
            if rng.random() < 0.2:
                meter -= dt.timedelta(hours=1)
            entry = shared_entry if rng.random() < 0.6 else maybe(rng, meter + dt.timedelta(hours=9), 0.2)
            row = (note_id, rng.choice(["Trip", "Trip", "Fan", None]), maybe(rng, plant, 0.05),
                   rng.choice([1, 2, 3, 4, 9]), maybe(rng, rng.choice([1, 2, 3, 7])),
                   rng.choice(["", "Plant", "INV-1", None]), start, end, meter, entry)
            notes.extend([row] * rng.choice([1, 1, 2]))
    return {
        "monitorcomment": notes, "api1_monitor": readings, "solarplant": plants,
        "app_user": users, "monitorsubcategory": categories, "sitegroup_link": links,
        "sitegroup": groups,
    }


@pytest.mark.parametrize("seed", range(4))
def test_random_fleet_matches_sql(spark, seed):
    folder = tempfile.mkdtemp(prefix=f"heliodesk-fleet{seed}-")
    for name, rows in fleet(seed).items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).repartition(3).write.parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    tables = load_tables(spark, folder)
    con = duck_over(folder)
    got = report_date_range(tables, "2022-04-30", "2022-05-12").collect()
    want = con.execute(sqlref.report_sql(sqlref.range_filter("2022-04-30", "2022-05-12"))).fetchall()
    assert as_multiset(got) == as_multiset(want)
    assert as_multiset(pick_measures(tables).collect()) == as_multiset(
        con.execute(sqlref.pick_measures_sql()).fetchall()
    )
    assert as_multiset(telemetry_day_picks(tables.api1_monitor).collect()) == as_multiset(
        con.execute(sqlref.operator_sql("telemetry_day_picks")).fetchall()
    )


@pytest.mark.parametrize("seed", [5, 6])
def test_random_fleet_weekly_backfill_matches_per_week_sql(spark, seed):
    from heliodesk.plans.batch import report_weekly

    folder = tempfile.mkdtemp(prefix=f"heliodesk-weeks{seed}-")
    for name, rows in fleet(seed).items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    tables = load_tables(spark, folder)
    got = report_weekly(tables, "2022-04-25", "2022-05-16").collect()
    want = duck_over(folder).execute(sqlref.weekly_report_sql("2022-04-25", "2022-05-16")).fetchall()
    assert as_multiset(got) == as_multiset(want)
    assert got
