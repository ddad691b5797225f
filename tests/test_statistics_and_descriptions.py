"""Approximate statistics within their error bounds, the report's description and its records."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from heliodesk.plans import jobs
from heliodesk.schemas import DISPLAY_ORDER, REPORT_COLUMNS
from tests.conftest import duck_over, tables_dir


def test_active_plants_within_five_percent(spark, data_root):
    folder = tables_dir(data_root, "odd")
    got = {r.day: r.active_plants for r in jobs.approx_active_plants_per_day(spark, folder).collect()}
    exact = dict(
        duck_over(folder)
        .execute(open_sql("heliodesk.operators", "active_plants_per_day_exact"))
        .fetchall()
    )
    assert set(got) == set(exact)
    for day, count in exact.items():
        assert abs(got[day] - count) <= 0.05 * count


def open_sql(package, name):
    from heliodesk.sqlref import statement

    return statement(package, name)


def test_pr_percentiles_within_one_percent_of_rank(spark, data_root):
    folder = tables_dir(data_root, "odd")
    got = jobs.approx_pr_median_per_plant(spark, folder).collect()
    con = duck_over(folder)
    values = {}
    for plant, pr in con.execute(
        "SELECT solarplant_id, pr_acquisition FROM api1_monitor WHERE pr_acquisition IS NOT NULL"
    ).fetchall():
        values.setdefault(plant, []).append(pr)
    assert {r.solarplant_id for r in got} == set(values)
    for row in got:
        ordered = sorted(values[row.solarplant_id])
        n = len(ordered)
        assert row.readings == n
        for q, picked in ((0.5, row.pr_p50), (0.05, row.pr_p05)):
            ranks = [i + 1 for i, v in enumerate(ordered) if v == picked]
            assert ranks, "the percentile must be one of the readings"
            target = q * n
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_description_lists_the_seventeen_columns(spark, data_root):
    rows = jobs.describe_report(spark, tables_dir(data_root, "sf0.001")).orderBy("position").collect()
    assert [r.col_name for r in rows] == list(REPORT_COLUMNS)
    assert [r.data_type for r in rows][:6] == [
        "timestamp", "string", "string", "bigint", "string", "timestamp"
    ]
    assert [r.position for r in rows] == list(range(1, 18))


def test_records_parse_back_to_the_labelled_report(spark, data_root):
    folder = tables_dir(data_root, "odd")
    records = jobs.report_records_json(spark, folder, "2023-12-01", "2024-01-15")
    labelled = jobs.report_labeled(spark, folder, "2023-12-01", "2024-01-15")
    assert records.count() == labelled.count()
    first = json.loads(records.first().record)
    assert list(first) == list(DISPLAY_ORDER)
    parsed = records.select(
        F.from_json("record", labelled.schema,
                    {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("r")
    ).select("r.*")
    assert parsed.exceptAll(labelled).count() == 0 and labelled.exceptAll(parsed).count() == 0
