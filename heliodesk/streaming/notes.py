"""The current note table, one row per note id, maintained from a stream of note rows.

Rows sharing an id collapse to one: the greatest by entry time, then by the other columns in
table order, NULLs lowest. That choice is a maximum, so each micro-batch stores the maximum of
its own rows per id and readers take the maximum over all batches; replayed rows change
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliodesk.schemas import TABLE_SCHEMAS
from heliodesk.streaming.batches import read_batches, run_to_end, stream_source, write_batch

NOTE_COLUMNS = TABLE_SCHEMAS["monitorcomment"].fieldNames()
# Preference order of a note version: entry time first, then the columns in table order.
PREFERENCE = ["create_at", *[c for c in NOTE_COLUMNS if c not in ("id", "create_at")]]


def latest_per_id(notes: DataFrame) -> DataFrame:
    """One row per non-NULL id: its preferred version (see module docs)."""
    best = (
        notes.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max(F.struct(*PREFERENCE)).alias("best"))
    )
    return best.select("id", *[F.col("best").getField(c).alias(c) for c in NOTE_COLUMNS if c != "id"])


def upsert_writer(table_path: str):
    """A micro-batch writer storing each id's preferred version in the batch under its id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_per_id(batch), table_path, batch_id)

    return write


def run_note_upsert(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """Merge every note file available in ``source_path`` into the table, then stop."""
    notes = stream_source(spark, source_path, "monitorcomment", max_files_per_trigger)
    return run_to_end(notes.writeStream.foreachBatch(upsert_writer(table_path)), checkpoint)


def read_current_notes(spark: SparkSession, table_path: str) -> DataFrame:
    """The current note table, one row per id, columns in table order."""
    partials = read_batches(spark, table_path)
    if partials is None:
        raise FileNotFoundError(f"no notes stored under {table_path!r} yet")
    return latest_per_id(partials).select(*NOTE_COLUMNS)


def compact_current_notes(spark: SparkSession, table_path: str) -> int | None:
    """Fold all stored note versions into one base, so reads touch only later batches."""
    from heliodesk.streaming.batches import compact

    return compact(spark, table_path, lambda rows: latest_per_id(rows).select(*NOTE_COLUMNS))
