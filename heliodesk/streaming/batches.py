"""Tables fed by a stream, one folder per micro-batch.

Every micro-batch writes its output into ``<table>/batch=<id>`` with overwrite. Spark replays a
batch under the same id after a failure, so a replay replaces that batch's folder instead of
adding to it, and a restart from the query's checkpoint resumes without loss or double
counting. The folders hold mergeable partial results (minimum picks, per-key maxima, row
counts) or raw rows; readers merge them with one grouped aggregation.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliodesk.schemas import TABLE_SCHEMAS


def stream_source(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of Parquet files arriving in ``path``, read with ``table``'s declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> DataFrame:
    """Write one micro-batch's output into its own folder, replacing a replayed batch.

    Returns the stored rows, so that later steps need not compute them again.
    """
    folder = os.path.join(table_path, f"batch={batch_id}")
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_batches(spark: SparkSession, table_path: str) -> DataFrame | None:
    """Everything stored for a table, unmerged: the newest compacted base (if any) plus the
    batch folders written after it, or ``None`` before the first batch.

    Batch folders are a partition column (``batch``), so the folders already covered by the
    base are pruned, not read.
    """
    base, upto = _latest_base(spark, table_path)
    try:
        batches = spark.read.parquet(table_path)
    except AnalysisException:
        return base
    if upto is not None:
        batches = batches.filter(F.col("batch") > F.lit(upto))
    batches = batches.drop("batch")
    return batches if base is None else base.unionByName(batches)


def _latest_base(spark: SparkSession, table_path: str):
    """The newest committed base and the last batch id it covers, or ``(None, None)``."""
    try:
        commits = spark.read.parquet(os.path.join(table_path, "_base_commits"))
    except AnalysisException:
        return None, None
    (row,) = commits.agg(F.max("upto").alias("upto")).collect()
    if row["upto"] is None:
        return None, None
    base = spark.read.parquet(os.path.join(table_path, "_base", f"upto={row['upto']}"))
    return base, row["upto"]


def compact(spark: SparkSession, table_path: str, merge) -> int | None:
    """Write the merge of everything stored so far as a new base; returns the last batch id
    it covers, or ``None`` when there is nothing to compact.

    ``merge`` must turn partial rows into merged rows of the same shape (merging is repeatable),
    so a base is itself a valid partial. Readers switch to a base only after it is written in
    full and a commit row naming it is appended; a compaction stopped half-way is invisible and
    is simply run again. Older bases and batch folders stay in place.
    """
    try:
        batch_ids = spark.read.parquet(table_path).agg(F.max("batch").alias("last")).collect()
    except AnalysisException:
        return None
    last = batch_ids[0]["last"]
    _, upto = _latest_base(spark, table_path)
    if last is None or (upto is not None and last <= upto):
        return upto
    stored = read_batches(spark, table_path)
    merged = merge(stored)
    merged.write.mode("overwrite").parquet(os.path.join(table_path, "_base", f"upto={last}"))
    commit = spark.createDataFrame([(int(last),)], "upto int")
    commit.write.mode("append").parquet(os.path.join(table_path, "_base_commits"))
    return last


def run_to_end(writer, checkpoint: str):
    """Start ``writer`` so that it processes everything available now, then stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
