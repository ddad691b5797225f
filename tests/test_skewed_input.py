"""Skewed input: one plant with most readings and one note replayed thousands of times.

The rows are made up for the test. The report must equal the directly stated SQL on the same
rows, and copies must not change it.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from heliodesk import sqlref
from heliodesk.plans.reports import report_date_range
from heliodesk.sources.tables import load_tables
from tests.conftest import as_multiset, duck_over
from tests.edge_tables import edge_tables, note_rows, t


def skewed_rows():
    readings = []
    start = dt.datetime(2021, 3, 2, tzinfo=dt.timezone.utc)
    for i in range(6000):
        moment = start + dt.timedelta(seconds=7 * i)
        # Many feeds of plant 1 re-send the same instants with other values.
        for feed in range(2):
            value = None if (i + feed) % 11 == 0 else float((i * 7 + feed * 3) % 97)
            readings.append((1, moment, value, 100.0 + feed, 0.5 + (i % 5) / 10, value))
    readings += [(2, t("2021-03-02 06:00"), 4.0, 50.0, 0.9, 5.0), (3, t("2021-03-02 06:00"), 3.0, 30.0, 0.5, 3.0)]
    notes = note_rows()
    hot = notes[0]
    notes += [hot] * 3000
    return notes, readings


def test_skewed_report_matches_direct_sql(spark):
    notes, readings = skewed_rows()
    base = edge_tables(spark, notes=notes, readings=readings)
    folder = tempfile.mkdtemp(prefix="heliodesk-skew-")
    for name, df in base.items():
        df.repartition(6).write.parquet(os.path.join(folder, f"{name}.parquet"))
    tables = load_tables(spark, folder)
    got = report_date_range(tables, "2021-03-01", "2021-03-05").collect()
    want = duck_over(folder).execute(
        sqlref.report_sql(sqlref.range_filter("2021-03-01", "2021-03-05"))
    ).fetchall()
    assert as_multiset(got) == as_multiset(want)
    single = edge_tables(spark, notes=note_rows(), readings=readings)
    assert as_multiset(got) == as_multiset(
        report_date_range(single, "2021-03-01", "2021-03-05").collect()
    )
