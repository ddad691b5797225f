"""Mean performance before and after interventions: odd readings, and one exchange of the telemetry."""

from __future__ import annotations

from heliodesk.operators.impact import intervention_effect
from heliodesk.schemas import TABLE_SCHEMAS
from tests.edge_tables import t

NAN, INFINITY = float("nan"), float("inf")


def notes_and_readings(spark, works, values):
    notes = spark.createDataFrame(works, "solarplant_id long, startdatetime timestamp, enddatetime timestamp, invertername string")
    rows = [(plant, at and t(at), None, None, value, None) for plant, at, value in values]
    return notes, spark.createDataFrame(rows, TABLE_SCHEMAS["api1_monitor"])


def test_repeated_and_odd_readings_count_as_one_or_none(spark):
    start, end = t("2021-03-02 08:00"), t("2021-03-02 10:00")
    works = [(1, start, end, "A"), (1, start, end, "A"), (1, start, end, None), (2, start, end, ""), (None, start, end, "A"), (1, end, start, "A"), (1, start, None, "A")]
    before = [
        (1, "2021-03-01 06:00", 0.5), (1, "2021-03-01 06:00", 0.25), (1, "2021-03-01 06:00", None),  # the smallest counts
        (1, "2021-03-02 07:00", NAN), (1, "2021-03-02 07:00", 0.75), (1, "2021-03-02 07:00", 0.75),
        (1, "2021-03-02 07:30", -INFINITY), (1, "2021-03-02 07:30", 0.5),  # the smallest isn't finite
        (1, "2021-03-02 07:45", None), (1, "2021-03-02 07:50", NAN),
        (1, "2021-03-02 08:00", 9.0), (1, "2021-02-23 08:00", 9.0),  # on the bounds
    ]
    after = [(1, "2021-03-02 10:00", 9.0), (1, "2021-03-02 10:01", 1.5), (1, "2021-03-09 09:59", 0.5), (1, "2021-03-09 10:00", 9.0)]
    others = [(None, "2021-03-02 07:00", 9.0), (1, None, 9.0), (3, "2021-03-02 07:00", 9.0)]
    got = intervention_effect(*notes_and_readings(spark, works, before + after + others)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, start.replace(tzinfo=None), end.replace(tzinfo=None), name, 0.5, 1.0, 2, 2) for name in ("A", None)]
        + [(2, start.replace(tzinfo=None), end.replace(tzinfo=None), "", None, None, 0, 0)],
        key=str,
    )


def test_telemetry_is_read_and_dealt_out_once(spark, tmp_path):
    works = [(1, t("2021-03-02 08:00"), t("2021-03-02 10:00"), "A")]
    notes, readings = notes_and_readings(spark, works, [(1, "2021-03-02 07:00", 0.5)])
    readings.write.parquet(str(tmp_path / "readings"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then shows which exchanges are used again
    try:
        rows = intervention_effect(notes, spark.read.parquet(str(tmp_path / "readings")))
        lines = rows._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sum("FileScan" in line for line in lines) == 1
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line)
    union = max(i for i, line in enumerate(lines[:scan]) if "Union" in line)
    window = max(i for i, line in enumerate(lines[:union]) if "Window" in line)
    assert not any("Exchange" in line for line in lines[window:union])
