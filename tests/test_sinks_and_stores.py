"""Round trips through JSON records, CSV export, versioned tables and partitioned tables."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from heliodesk.plans import batch, jobs
from heliodesk.plans.reports import report_date_range, report_labeled
from heliodesk.plans.snapshots import store_trailing_snapshot
from heliodesk.schemas import DISPLAY_ORDER, REPORT_SCHEMA, TABLE_SCHEMAS
from heliodesk.sinks import (
    export_csv,
    publish,
    publish_and_read,
    publish_together,
    read_csv_export,
    read_parts,
    read_published,
    read_together,
    to_records,
)
from heliodesk.sources.tables import read_table
from tests.conftest import tables_dir
from tests.edge_tables import edge_tables


@pytest.fixture(scope="module")
def tables(spark):
    return edge_tables(spark)


@pytest.fixture(scope="module")
def rows(tables):
    return report_date_range(tables, "2021-03-01", "2021-03-05").cache()


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="heliodesk-sink-")


def test_labels_in_display_order(rows):
    assert report_labeled(rows).columns == list(DISPLAY_ORDER)


def test_records_keep_nulls_and_parse_back(rows, spark):
    labelled = report_labeled(rows)
    records = to_records(labelled)
    first = json.loads(records.first().record)
    assert list(first) == list(DISPLAY_ORDER)
    texts = [r.record for r in records.collect()]
    assert any('"Technical Analyst":null' in text for text in texts)
    parsed = records.select(
        F.from_json("record", labelled.schema, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("r")
    ).select("r.*")
    assert Counter(parsed.collect()) == Counter(labelled.collect())


def test_records_keep_text_exactly(spark):
    # Made-up text with white space, quotes and non-ASCII letters.
    df = spark.createDataFrame([(" Siân \"Ø\" ",)], "name string")
    (record,) = to_records(df).collect()
    assert json.loads(record.record) == {"name": " Siân \"Ø\" "}


def test_csv_export_round_trip_keeps_empty_and_null_apart(rows, spark):
    path = os.path.join(fresh_dir(), "export")
    export_csv(rows, path)
    back = read_csv_export(spark, path, REPORT_SCHEMA)
    assert Counter(back.collect()) == Counter(rows.collect())
    assert back.filter(F.col("comment") == "").count() == rows.count()


def test_csv_export_keeps_spaces_and_multi_line_text(spark):
    # Made-up note text: padded names and a pasted two-line log.
    df = spark.createDataFrame(
        [(" Co-owned ", "line one\nline \"two\"", ""), (None, "x,y", None)], "a string, b string, c string"
    )
    path = os.path.join(fresh_dir(), "export")
    export_csv(df, path)
    assert Counter(read_csv_export(spark, path, df.schema).collect()) == Counter(df.collect())


def test_versioned_table_keeps_last_committed_version(rows, spark):
    path = os.path.join(fresh_dir(), "report")
    assert read_published(spark, path) is None
    publish(rows.limit(2), path)
    publish(rows, path)
    assert Counter(read_published(spark, path, REPORT_SCHEMA).collect()) == Counter(rows.collect())


def test_each_run_returns_exactly_its_rows(tables, spark):
    path = os.path.join(fresh_dir(), "weekly")
    weekly = batch.report_weekly(tables, "2021-02-22", "2021-03-08")
    first = publish_and_read(weekly, path, ("week_start",))
    narrower = publish_and_read(weekly.filter("week_start > '2021-03-01'"), path, ("week_start",))
    assert narrower.collect() == [] and narrower.columns == weekly.columns
    assert Counter(first.collect()) == Counter(weekly.collect())


def test_many_input_partitions_make_few_files(spark):
    path = os.path.join(fresh_dir(), "days")
    stored = publish_and_read(spark.range(0, 4000, 1, 60).selectExpr("id", "id % 3 as day"), path, ("day",))
    assert stored.count() == 4000 and len(stored.inputFiles()) <= 6


def test_two_ranges_stored_at_once_keep_their_rows(spark, data_root):
    folder, out = tables_dir(data_root, "sf0.001"), fresh_dir()
    ranges = [("2023-12-01", "2024-01-15"), ("2024-01-01", "2024-01-20")]
    want = [jobs.filter_groups_in(spark, folder, *r, None).count() for r in ranges]
    with ThreadPoolExecutor(2) as pool:
        got = list(pool.map(lambda r: jobs.report_date_range(spark, folder, *r, output=out).count(), ranges))
    assert got == want


def test_a_second_export_leaves_the_first_readable(spark, data_root):
    folder, out = tables_dir(data_root, "sf0.001"), fresh_dir()
    first = jobs.export_report(spark, folder, "2023-12-01", "2024-01-15", output=out)
    n = first.count()
    jobs.export_report(spark, folder, "2024-01-01", "2024-01-02", output=out)
    assert first.count() == n > 0


@pytest.mark.parametrize("prefix, suffix", [("", ""), ("file:", ".parquet"), ("file://", "")])
def test_tables_open_by_any_path(spark, prefix, suffix):
    folder = fresh_dir()
    names = spark.createDataFrame([(1, "North")], TABLE_SCHEMAS["sitegroup"])
    names.write.parquet(f"{folder}/sitegroup{suffix}")
    assert read_table(spark, prefix + folder, "sitegroup").collect() == names.collect()
    with pytest.raises(FileNotFoundError):
        read_table(spark, prefix + folder, "solarplant")


def test_weekly_batch_tags_notes_by_their_week(tables):
    weekly = batch.report_weekly(tables, "2021-02-22", "2021-03-08")
    direct = report_date_range(tables, "2021-03-01", "2021-03-08")
    assert Counter(weekly.drop("week_start").collect()) == Counter(direct.collect())


def test_weeks_must_start_on_monday(tables):
    with pytest.raises(ValueError):
        batch.report_weekly(tables, "2021-02-23", "2021-03-08")


def test_snapshot_rerun_replaces_its_rows(tables, spark):
    path = os.path.join(fresh_dir(), "snapshots")
    first = store_trailing_snapshot(tables, path, "2021-03-04T12:00:00+00:00").count()
    store_trailing_snapshot(tables, path, "2021-03-04T12:00:00+00:00")
    store_trailing_snapshot(tables, path, "2021-03-05T12:00:00+00:00")
    again = read_published(spark, f"{path}/as_of=20210304T120000000000+0000")
    assert again.count() == first > 0
    nothing = store_trailing_snapshot(tables, path, "2001-01-01T00:00:00+00:00")
    assert nothing.collect() == []


def test_tables_published_together_are_read_from_one_run(spark):
    path = fresh_dir()
    numbers = lambda n: spark.range(n)
    publish_together({"a": numbers(2), "b": numbers(3)}, path)
    failing = spark.range(1).select(F.raise_error(F.lit("stop")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stop"):
        publish_together({"a": numbers(5), "b": failing}, path)
    schemas = dict.fromkeys("ab", numbers(0).schema)
    counts = lambda tables: {name: df.count() for name, df in tables.items()}
    before = read_together(spark, path, schemas)
    assert counts(before) == {"a": 2, "b": 3}
    publish_together({"a": numbers(1), "b": numbers(0)}, path)
    assert counts(read_together(spark, path, schemas)) == {"a": 1, "b": 0}
    assert counts(before) == {"a": 2, "b": 3}  # a reader keeps its run


def test_rerunning_an_earlier_day_does_not_replace_the_latest(spark):
    path, schemas = fresh_dir(), {"a": "id long"}
    for day, n in [("2024-02-10", 1), ("2024-02-11", 2), ("2024-02-10", 3)]:
        publish_together({"a": spark.range(n)}, path, day)
    assert read_together(spark, path, schemas)["a"].count() == 2
    publish_together({"a": spark.range(4)}, path, "2024-02-11")
    assert read_together(spark, path, schemas)["a"].count() == 4


def test_a_rerun_of_some_weeks_keeps_the_others(spark, data_root):
    folder, path = tables_dir(data_root, "sf0.001"), fresh_dir()
    every = jobs.report_weekly_batch(spark, folder, "2023-09-25", "2024-04-01", path)
    weeks = lambda df: Counter(str(r.week_start) for r in df.collect())
    want = weeks(every)
    again = jobs.report_weekly_batch(spark, folder, "2024-01-01", "2024-01-08", path)
    assert set(weeks(again)) == {"2024-01-01", "2024-01-08"}
    assert weeks(read_parts(spark, path, every.schema, "week_start")) == want
    # A run that finds nothing for its week empties it, and a whole new version replaces all.
    publish(again.limit(0), path, ("week_start",), ["2024-01-08"])
    assert weeks(read_parts(spark, path, every.schema, "week_start")) == want - Counter({"2024-01-08": want["2024-01-08"]})
    publish(again, path, ("week_start",))
    assert weeks(read_parts(spark, path, every.schema, "week_start")) == weeks(again)
    assert weeks(read_parts(spark, path, every.schema, "week_start", ["2024-01-01"])) == Counter({"2024-01-01": want["2024-01-01"]})


def test_telemetry_can_be_partitioned_again_into_the_same_table(spark, data_root):
    folder, lake = tables_dir(data_root, "sf0.001"), fresh_dir()
    first = jobs.partition_telemetry_by_day(spark, folder, f"{lake}/api1_monitor").count()
    jobs.partition_telemetry_by_day(spark, folder, f"{lake}/api1_monitor")
    assert read_table(spark, lake, "api1_monitor").count() == first > 0
