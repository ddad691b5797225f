"""Per plant-day telemetry picks maintained from a stream of readings.

Each micro-batch reduces its readings to partial picks per plant and day (earliest non-NULL
value per measure, and a row count) and stores them under its batch id. A pick is a minimum and
a count is a sum, so the current picks are the merge of all batches' partial picks: a reading
that arrives days late simply lands in a later batch and updates its day when merged. No
watermark is needed and no reading is ever dropped for being late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliodesk.functions.expressions import repick
from heliodesk.operators.telemetry import day_pick_structs, unwrap_day_picks
from heliodesk.schemas import MEASURES
from heliodesk.streaming.batches import read_batches, run_to_end, stream_source, write_batch


def merge_day_picks(partials: DataFrame) -> DataFrame:
    """Merge partial picks (any number per plant-day) into one pick per plant-day."""
    return partials.groupBy("solarplant_id", "day").agg(
        *[repick(m).alias(m) for m in MEASURES], F.sum("readings").alias("readings")
    )


def day_picks_writer(table_path: str):
    """A micro-batch writer storing the batch's partial plant-day picks under its id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(day_pick_structs(batch), table_path, batch_id)

    return write


def run_telemetry_day_picks(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """Process every reading file available in ``source_path``, then stop.

    Run it again (for example on a schedule) to pick up newly arrived files; the checkpoint
    remembers which files were already taken.
    """
    readings = stream_source(spark, source_path, "api1_monitor", max_files_per_trigger)
    return run_to_end(readings.writeStream.foreachBatch(day_picks_writer(table_path)), checkpoint)


def read_telemetry_day_picks(spark: SparkSession, table_path: str) -> DataFrame:
    """The current picks: one row per plant and day with the row count."""
    partials = read_batches(spark, table_path)
    if partials is None:
        raise FileNotFoundError(f"no telemetry picks stored under {table_path!r} yet")
    return unwrap_day_picks(merge_day_picks(partials))


def compact_telemetry_day_picks(spark: SparkSession, table_path: str) -> int | None:
    """Fold all stored partial picks into one base, so reads touch only later batches."""
    from heliodesk.streaming.batches import compact

    return compact(spark, table_path, merge_day_picks)
