"""Writing results: partitioned tables, versioned tables, JSON records and spreadsheet export.

Without a transactional table format, a table that must be replaced atomically is kept as
versions: each run writes a complete copy into a fresh folder and only then appends one commit
row naming it. Readers take the newest committed version, so a run that stops half-way leaves
the previous version in place, and a rerun simply commits a new one.

A table may also be replaced in parts, such as weeks or months. A commit then names the parts that its
run covers, empty ones included, and readers take each part from the newest run that covers it. A
commit without parts covers all.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliodesk.functions.expressions import UTC
from heliodesk.session import run_id

# Microsecond ISO-8601 text with the zone offset ('Z' in a UTC session).
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


COMMIT = "run string, committed_at timestamp, part string"


def publish(df: DataFrame, table_path: str, partition_by: tuple[str, ...] = (), parts: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``table_path``, commit it and return its id.

    Versions and commit rows have folders of their own, so runs at the same time don't meet.
    Partitioned versions are first gathered by partition, for few and large files. With ``parts``,
    values of the first partition column as text, only these are replaced.
    """
    run = run_id()
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    rows.write.partitionBy(*partition_by).parquet(_version(table_path, run))
    _commit(df.sparkSession, table_path, run, parts)
    return run


def publish_together(tables: dict[str, DataFrame], path: str, edition: str | None = None) -> dict[str, DataFrame]:
    """Publish several named tables in one commit and return this run's rows of each.

    Readers get the greatest ``edition``, for example a date, and its newest run.
    """
    run, stored = run_id(), {}
    for name, df in tables.items():
        folder = os.path.join(_version(path, run), name)
        df.write.parquet(folder)
        stored[name] = df.sparkSession.read.schema(df.schema).parquet(folder)
    _commit(df.sparkSession, path, run, [edition])
    return stored


def _commit(spark: SparkSession, table_path: str, run: str, parts: list[str | None] | None) -> None:
    """All parts of a run are committed by one file, so they become visible together."""
    now = dt.datetime.now(UTC)
    commit = spark.createDataFrame([(run, now, part) for part in ([None] if parts is None else parts)], COMMIT)
    commit.coalesce(1).write.parquet(os.path.join(table_path, "commits", f"commit={run}"))


def _commits(spark: SparkSession, table_path: str) -> DataFrame | None:
    try:
        return spark.read.schema(COMMIT).parquet(os.path.join(table_path, "commits"))
    except AnalysisException:  # nothing committed yet
        return None


def _version(table_path: str, run: str) -> str:
    return os.path.join(table_path, "versions", f"run={run}")


def publish_and_read(
    df: DataFrame, table_path: str, partition_by: tuple[str, ...] = (), parts: list[str] | None = None
) -> DataFrame:
    """Publish ``df`` and return exactly the rows of this run, also when there are none."""
    run = publish(df, table_path, partition_by, parts)
    stored = df.sparkSession.read.schema(df.schema).parquet(_version(table_path, run))
    return stored.select(*[f"`{c}`" for c in df.columns])


def latest_version(spark: SparkSession, table_path: str) -> str | None:
    """The newest committed version of a versioned table, or ``None`` if there is none."""
    commits = _commits(spark, table_path)
    if commits is None:
        return None
    newest = commits.orderBy(F.desc_nulls_last("part"), F.desc("committed_at"), F.desc("run")).select("run").limit(1)
    rows = newest.collect()
    return rows[0]["run"] if rows else None


def read_published(spark: SparkSession, table_path: str, schema=None) -> DataFrame | None:
    """The newest committed version of a versioned table, or ``None``."""
    run = latest_version(spark, table_path)
    if run is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(_version(table_path, run))


def read_together(spark: SparkSession, path: str, schemas: dict) -> dict[str, DataFrame] | None:
    """Tables that were published together, all from one run, or ``None``. ``schemas`` maps their names to schemas."""
    run = latest_version(spark, path)
    if run is None:
        return None
    return {name: spark.read.schema(schema).parquet(os.path.join(_version(path, run), name)) for name, schema in schemas.items()}


def read_parts(spark: SparkSession, table_path: str, schema, column: str, parts: list[str] | None = None) -> DataFrame | None:
    """The current rows of a table that is replaced in parts, or of some ``parts`` of it; ``None`` before the first commit.

    ``column`` is the partition column that tells parts apart. One run per part is fetched to find
    the files; the rows stay distributed.
    """
    commits = _commits(spark, table_path)
    if commits is None:
        return None
    newest = commits.groupBy("part").agg(F.max(F.struct("committed_at", "run")).alias("at")).collect()
    whole = next((row["at"] for row in newest if row["part"] is None), None)
    current = {row["part"]: row["at"]["run"] for row in newest if row["part"] is not None and (whole is None or row["at"] > whole)}

    def rows_of(run: str) -> DataFrame:
        rows = spark.read.schema(schema).parquet(_version(table_path, run)).select(*[f"`{f.name}`" for f in schema])
        return rows if parts is None else rows.filter(part.isin(parts))

    part, found = F.col(column).cast("string"), spark.createDataFrame([], schema)
    if whole is not None:
        found = found.unionByName(rows_of(whole["run"]).filter(part.isNull() | ~part.isin([*current])))
    for run in sorted({run for name, run in current.items() if parts is None or name in parts}):
        own = [name for name, of in current.items() if of == run]
        found = found.unionByName(rows_of(run).filter(part.isin(own)))
    return found


def to_records(labelled: DataFrame) -> DataFrame:
    """One JSON object per row, keyed by the column names in order; NULLs kept as ``null``."""
    return labelled.select(
        F.to_json(
            F.struct(*[F.col(f"`{c}`") for c in labelled.columns]),
            {"ignoreNullFields": "false", "timestampFormat": ISO_TIMESTAMP},
        ).alias("record")
    )


def export_csv(df: DataFrame, path: str) -> None:
    """Export for spreadsheets: CSV with a header row, one folder of part files.

    NULL is written as ``\\N`` so that it stays distinct from the empty text of the notes
    column; leading and trailing spaces are kept (names differ by them), and multi-line text is
    quoted. :func:`read_csv_export` reads it back with the same conventions.
    """
    (
        df.write.mode("overwrite")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "\\N")
        .option("timestampFormat", ISO_TIMESTAMP)
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder written by :func:`export_csv` with the given schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("nullValue", "\\N")
        .option("timestampFormat", ISO_TIMESTAMP)
        .csv(path)
    )


def export_parquet(df: DataFrame, path: str) -> None:
    """A typed copy of a report."""
    df.write.mode("overwrite").parquet(path)


__all__ = [
    "export_csv",
    "export_parquet",
    "latest_version",
    "publish",
    "publish_and_read",
    "publish_together",
    "read_csv_export",
    "read_parts",
    "read_published",
    "read_together",
    "to_records",
]
