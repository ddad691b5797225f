"""The whole-history report maintained while notes and telemetry arrive as streams.

Both fact streams are unioned into one stream of tagged rows, so a single writer handles every
micro-batch in order. For each micro-batch:

1. its note rows are stored under the batch id, and its readings are reduced to partial
   plant-day picks stored under the batch id (see :mod:`heliodesk.streaming.telemetry`);
2. the interventions the batch can change are found: those with a new note row, and those with
   a note on a plant-day that received a reading;
3. only those are recomputed, from all notes arrived so far and the merged picks of the
   plant-days they need, and they replace their rows in the stored report, which is
   partitioned by start month so that only the touched months are rewritten.

A replayed batch rewrites the same folders and recomputes the same interventions, so a restart
at any point converges to the same report. Readings may arrive any number of days late; a late
reading only adds its plant-day to the touched set.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliodesk.functions.expressions import parse_day, today_utc
from heliodesk.operators import filters
from heliodesk.operators.telemetry import day_pick_structs, meter_day_span
from heliodesk.plans.incremental import (
    merge_into_months,
    notes_of,
    on_meter_days,
    read_report_months,
    touched_interventions,
)
from heliodesk.plans.report import report
from heliodesk.plans.reports import FIRST_PICKABLE_DAY
from heliodesk.schemas import REPORT_SCHEMA, TABLE_SCHEMAS
from heliodesk.sources.tables import Tables
from heliodesk.streaming.batches import read_batches, run_to_end, stream_source, write_batch
from heliodesk.streaming.telemetry import merge_day_picks

NOTE_COLUMNS = TABLE_SCHEMAS["monitorcomment"].fieldNames()
READING_COLUMNS = TABLE_SCHEMAS["api1_monitor"].fieldNames()


def tagged_stream(notes: DataFrame, readings: DataFrame) -> DataFrame:
    """Both fact streams as one, each row tagged with its kind."""
    return notes.withColumn("kind", F.lit("note")).unionByName(
        readings.withColumn("kind", F.lit("reading")), allowMissingColumns=True
    )


class StreamingReport:
    """Folders of a streamed report under ``root``: notes, picks and the report versions."""

    def __init__(self, root: str, dimensions: Tables, where: Column):
        self.notes_path = os.path.join(root, "notes")
        self.picks_path = os.path.join(root, "day_picks")
        self.report_path = os.path.join(root, "report")
        self.dimensions = dimensions
        self.where = where

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch of tagged note and reading rows (see the module docs)."""
        spark = batch.sparkSession
        notes_in = batch.filter(F.col("kind") == "note").select(*NOTE_COLUMNS)
        readings_in = batch.filter(F.col("kind") == "reading").select(*READING_COLUMNS)
        # From here on, the stored notes and picks stand for the batch, which is not read again.
        new_notes = write_batch(notes_in, self.notes_path, batch_id)
        new_picks = write_batch(day_pick_structs(readings_in), self.picks_path, batch_id)

        all_notes = read_batches(spark, self.notes_path)
        touched = touched_interventions(all_notes, new_notes, new_picks, F.col("day")).cache()
        notes = notes_of(all_notes, touched).cache()
        span = meter_day_span(notes)
        stored_picks = read_batches(spark, self.picks_path)
        if span is None:
            stored_picks = stored_picks.filter(F.lit(False))
        else:
            stored_picks = stored_picks.filter(F.col("day").between(F.lit(span[0]), F.lit(span[1])))
        picks = merge_day_picks(on_meter_days(stored_picks, notes, F.col("day")))
        fresh = report(self.dimensions.replace(monitorcomment=notes), self.where, day_picks=picks)
        merge_into_months(spark, self.report_path, touched, fresh)
        notes.unpersist()
        touched.unpersist()

    def current(self, spark: SparkSession) -> DataFrame:
        """The stored report as it stands, with the full schema even before the first batch."""
        rows = read_report_months(spark, self.report_path)
        if rows is None:
            return spark.createDataFrame([], REPORT_SCHEMA)
        return rows


def run_streaming_report(
    spark: SparkSession,
    notes_source: str,
    readings_source: str,
    dimensions: Tables,
    root: str,
    checkpoint: str,
    today=None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every note and reading file available now, then return the current report.

    ``dimensions`` supplies the five static tables; its fact tables are not read. The report is
    the full-range report (first pickable day to ``today``).
    """
    where = filters.contained_in(FIRST_PICKABLE_DAY, parse_day(today, "today") or today_utc())
    target = StreamingReport(root, dimensions, where)
    notes = stream_source(spark, notes_source, "monitorcomment", max_files_per_trigger)
    readings = stream_source(spark, readings_source, "api1_monitor", max_files_per_trigger)
    run_to_end(tagged_stream(notes, readings).writeStream.foreachBatch(target.process), checkpoint)
    return target.current(spark)
