"""Streaming maintenance and incremental merges converge to the batch results."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from heliodesk.operators.telemetry import telemetry_day_picks
from heliodesk.plans import incremental
from heliodesk.plans.reports import report_full_range
from heliodesk.operators import filters
from heliodesk.plans.reports import FIRST_PICKABLE_DAY
from heliodesk.schemas import TABLE_SCHEMAS
from heliodesk.streaming.notes import latest_per_id, read_current_notes, run_note_upsert
from heliodesk.streaming.report import run_streaming_report
from heliodesk.streaming.telemetry import read_telemetry_day_picks, run_telemetry_day_picks
from tests.edge_tables import edge_tables, note_rows, t

TODAY = "2021-06-01"


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="heliodesk-stream-")


def drop_files(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_late_readings_update_their_day_and_restarts_do_not_double_count(spark):
    root = fresh_dir()
    source, table, checkpoint = (os.path.join(root, p) for p in ("in", "picks", "ckpt"))
    schema = TABLE_SCHEMAS["api1_monitor"]
    early = [(1, t("2021-03-02 06:00"), 1.0, 10.0, 0.5, 2.0), (1, t("2021-03-03 06:00"), 2.0, 10.0, 0.5, 2.0)]
    # A reading for 2021-03-02 arriving after later days, earlier in that day than the first.
    late = [(1, t("2021-03-02 05:00"), None, 11.0, 0.4, 3.0), (2, t("2021-03-09 06:00"), 5.0, 1.0, 1.0, 1.0)]
    drop_files(spark, early, schema, source, "a")
    run_telemetry_day_picks(spark, source + "/*", table, checkpoint)
    run_telemetry_day_picks(spark, source + "/*", table, checkpoint)
    drop_files(spark, late, schema, source, "b")
    run_telemetry_day_picks(spark, source + "/*", table, checkpoint)
    got = read_telemetry_day_picks(spark, table)
    want = telemetry_day_picks(spark.createDataFrame(early + late, schema))
    assert Counter(got.collect()) == Counter(want.collect())
    day = got.filter((F.col("solarplant_id") == 1) & (F.col("day") == dt.date(2021, 3, 2))).first()
    assert (day.irradiation_value, day.capacity_operational, day.readings) == (1.0, 11.0, 2)


def test_note_upsert_absorbs_replays_and_keeps_the_latest(spark):
    root = fresh_dir()
    source, table, checkpoint = (os.path.join(root, p) for p in ("in", "notes", "ckpt"))
    schema = TABLE_SCHEMAS["monitorcomment"]
    rows = note_rows()
    drop_files(spark, rows[:9], schema, source, "a")
    run_note_upsert(spark, source + "/*", table, checkpoint)
    replayed = rows[5:] + [rows[0][:9] + (t("2021-04-01 00:00"),)] + [(None,) + rows[1][1:]]
    drop_files(spark, replayed, schema, source, "b")
    run_note_upsert(spark, source + "/*", table, checkpoint)
    got = read_current_notes(spark, table)
    want = latest_per_id(spark.createDataFrame(rows + replayed, schema))
    assert Counter(got.collect()) == Counter(want.collect())
    assert got.count() == len(rows)
    assert got.filter(F.col("id") == 1).first().create_at == dt.datetime(2021, 4, 1)


def test_streamed_report_equals_the_batch_report(spark):
    tables = edge_tables(spark)
    root = fresh_dir()
    notes_in, readings_in = os.path.join(root, "notes_in"), os.path.join(root, "readings_in")
    notes = tables.monitorcomment.collect()
    readings = tables.api1_monitor.collect()
    steps = [(notes[:6], readings[:2]), (notes[6:], []), ([], readings[2:])]
    current = None
    for i, (note_part, reading_part) in enumerate(steps):
        if note_part:
            drop_files(spark, note_part, TABLE_SCHEMAS["monitorcomment"], notes_in, f"n{i}")
        if reading_part:
            drop_files(spark, reading_part, TABLE_SCHEMAS["api1_monitor"], readings_in, f"r{i}")
        current = run_streaming_report(
            spark, notes_in + "/*", readings_in + "/*", tables, os.path.join(root, "out"),
            os.path.join(root, "ckpt"), today=TODAY,
        )
    want = report_full_range(tables, TODAY)
    assert Counter(current.collect()) == Counter(want.collect())


def test_merging_batches_equals_recomputing_and_is_idempotent(spark):
    tables = edge_tables(spark)
    notes, readings = tables.monitorcomment, tables.api1_monitor
    first = tables.replace(monitorcomment=notes.filter("id <= 8"), api1_monitor=readings.limit(0))
    where = filters.contained_in(FIRST_PICKABLE_DAY, TODAY)
    stored = report_full_range(first, TODAY)
    new_notes, new_readings = notes.filter("id > 8"), readings
    merged = incremental.merge_report_updates(stored, tables, new_notes, new_readings, where)
    want = Counter(report_full_range(tables, TODAY).collect())
    assert Counter(merged.collect()) == want
    again = incremental.merge_report_updates(merged, tables, new_notes, new_readings, where)
    assert Counter(again.collect()) == want


def test_batches_pick_from_the_meter_days_of_touched_notes_only(spark):
    from heliodesk.functions.expressions import day_of

    notes = spark.createDataFrame(
        [(1, t("2021-01-02 08:00")), (1, t("2021-01-02 09:00")), (2, t("2021-01-03 00:00")), (None, t("2021-01-02 00:00"))],
        "solarplant_id long, meterdate timestamp",
    )
    times = ["2021-01-02 00:00", "2021-01-02 23:59", "2021-01-03 00:00"]
    readings = spark.createDataFrame(
        [(plant, t(at)) for plant in (1, 2, None) for at in times], "solarplant_id long, pr_datetime timestamp"
    )
    got = incremental.on_meter_days(readings, notes, day_of("pr_datetime"))
    assert got.columns == readings.columns
    assert Counter(map(tuple, got.collect())) == Counter(
        map(tuple, readings.where("solarplant_id = 1 and pr_datetime < '2021-01-03' or solarplant_id = 2 and pr_datetime >= '2021-01-03'").collect())
    )


def test_a_stored_batch_stands_for_its_rows(spark):
    from heliodesk.streaming.batches import write_batch

    folder = fresh_dir()
    for rows in (spark.range(3), spark.range(2), spark.range(0)):  # a replay replaces the batch
        assert Counter(write_batch(rows, folder, 7).collect()) == Counter(rows.collect())
    write_batch(spark.range(5), folder, 8)
    assert spark.read.parquet(folder).count() == 5


def test_month_store_rewrites_only_touched_months_and_is_idempotent(spark):
    from heliodesk.plans.incremental import (
        merge_into_months,
        read_report_months,
        touched_interventions,
        write_report_months,
    )
    from heliodesk.plans.report import report

    tables = edge_tables(spark)
    notes, readings = tables.monitorcomment, tables.api1_monitor
    stored = fresh_dir()
    where = filters.contained_in(FIRST_PICKABLE_DAY, TODAY)
    first = tables.replace(monitorcomment=notes.filter("id <= 8"))
    write_report_months(report_full_range(first, TODAY), stored)
    new_notes = notes.filter("id > 8")
    touched = touched_interventions(notes, new_notes, readings.limit(0))
    fresh = report(tables.replace(monitorcomment=notes.join(touched, incremental.INTERVENTION, "left_semi")), where)
    before = Counter(read_report_months(spark, stored).collect())
    stopping = fresh.withColumn("comment", F.raise_error(F.lit("stop")).cast("string"))
    with pytest.raises(Exception, match="stop"):
        merge_into_months(spark, stored, touched, stopping)
    assert Counter(read_report_months(spark, stored).collect()) == before
    for _ in range(2):
        merge_into_months(spark, stored, touched, fresh)
        got = Counter(read_report_months(spark, stored).collect())
        assert got == Counter(report_full_range(tables, TODAY).collect())
    months = {r[0] for r in touched.select(incremental.month_of("startdatetime")).collect()}
    parts = spark.read.parquet(f"{stored}/commits").where("part is not null").select("part").distinct()
    assert {r.part for r in parts.collect()} == months


def test_compaction_keeps_results_and_later_batches(spark):
    from heliodesk.streaming.notes import compact_current_notes
    from heliodesk.streaming.telemetry import compact_telemetry_day_picks

    root = fresh_dir()
    source, table, checkpoint = (os.path.join(root, p) for p in ("in", "picks", "ckpt"))
    schema = TABLE_SCHEMAS["api1_monitor"]
    first = [(1, t("2021-03-02 06:00"), 1.0, 10.0, 0.5, 2.0), (1, t("2021-03-02 06:00"), 0.5, 10.0, 0.5, 2.0)]
    later = [(1, t("2021-03-02 05:00"), None, 11.0, 0.4, 3.0), (2, t("2021-03-09 06:00"), 5.0, 1.0, 1.0, 1.0)]
    drop_files(spark, first, schema, source, "a")
    run_telemetry_day_picks(spark, source + "/*", table, checkpoint)
    assert compact_telemetry_day_picks(spark, table) == 0
    drop_files(spark, later, schema, source, "b")
    run_telemetry_day_picks(spark, source + "/*", table, checkpoint)
    want = Counter(telemetry_day_picks(spark.createDataFrame(first + later, schema)).collect())
    assert Counter(read_telemetry_day_picks(spark, table).collect()) == want
    assert compact_telemetry_day_picks(spark, table) == 1
    assert compact_telemetry_day_picks(spark, table) == 1
    assert Counter(read_telemetry_day_picks(spark, table).collect()) == want

    notes_source, notes_table = os.path.join(root, "notes_in"), os.path.join(root, "notes")
    rows = note_rows()
    drop_files(spark, rows, TABLE_SCHEMAS["monitorcomment"], notes_source, "a")
    run_note_upsert(spark, notes_source + "/*", notes_table, os.path.join(root, "ckpt_notes"))
    before = Counter(read_current_notes(spark, notes_table).collect())
    compact_current_notes(spark, notes_table)
    assert Counter(read_current_notes(spark, notes_table).collect()) == before
