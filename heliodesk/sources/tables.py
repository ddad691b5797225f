"""Reading the seven source tables with their declared schemas.

A table source is either a folder holding one Parquet dataset per table (``<folder>/<name>.parquet``
or ``<folder>/<name>``), or a catalog database whose tables carry the same names. Either way the
result is lazy: only the columns a query uses are read, and date predicates reach the scan.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliodesk.schemas import REPORT_READ_COLUMNS, TABLE_SCHEMAS
from heliodesk.sinks import read_published


class MissingColumnError(ValueError):
    """A source table lacks a column the report reads."""


class Tables:
    """The seven source tables, each conformed to its declared schema.

    Tables are read on first use: a query touching two tables never opens the other five.
    Each attribute is a DataFrame named like the table (``tables.monitorcomment``, ...).
    """

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **frames: DataFrame):
        unknown = set(frames) - set(TABLE_SCHEMAS)
        if unknown:
            raise ValueError(f"unknown table(s): {', '.join(sorted(unknown))}")
        missing = set(TABLE_SCHEMAS) - set(frames)
        if missing and loader is None:
            raise ValueError(f"no frame and no loader for: {', '.join(sorted(missing))}")
        self._loader = loader
        self._frames = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables swapped, for example an incremental slice of the facts."""
        return Tables(self._loader, **{**self._frames, **frames})

    def preload(self) -> "Tables":
        """Open every table not opened yet, concurrently (each open reads one file footer)."""
        missing = [name for name in TABLE_SCHEMAS if name not in self._frames]
        if len(missing) > 1:
            with ThreadPoolExecutor(max_workers=len(missing)) as pool:
                for name, frame in zip(missing, pool.map(self._loader, missing)):
                    self._frames[name] = frame
        return self

    def items(self) -> list[tuple[str, DataFrame]]:
        """Every (name, DataFrame) pair, opening the tables not opened yet."""
        return [(name, getattr(self, name)) for name in TABLE_SCHEMAS]


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` from ``df`` and cast them to their types.

    Raises :class:`MissingColumnError` naming the table and the column when one is absent.
    Casts to the same type are removed by the optimizer, so filters still reach the scan.
    Telemetry stored partitioned by reading day keeps its ``day`` date column, so that day
    bounds can prune partitions (see :func:`heliodesk.operators.telemetry.readings_in_days`).
    """
    schema = TABLE_SCHEMAS[table]
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(
            f"table {table!r} lacks column(s) {', '.join(missing)}; found {', '.join(df.columns)}"
        )
    columns = [
        F.col(f"`{present[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in schema.fields
    ]
    if table in DAY_PARTITIONED and "day" in present:
        columns.append(F.col(f"`{present['day']}`").cast("date").alias("day"))
    return df.select(*columns)


# Tables that may be stored partitioned by a ``day`` date column.
DAY_PARTITIONED = {"api1_monitor"}


def _open_parquet(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Open ``<folder>/<table>.parquet`` or ``<folder>/<table>``, wherever Spark finds the folder."""
    for path in (f"{folder}/{table}.parquet", f"{folder}/{table}"):
        if table in DAY_PARTITIONED and (versioned := read_published(spark, path)) is not None:
            return versioned
        try:
            return spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    raise FileNotFoundError(f"no Parquet data for table {table!r} under {folder!r}")


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read one source table from a Parquet folder, or from a catalog as ``catalog:<database>``."""
    if source.startswith("catalog:"):
        database = source[len("catalog:") :]
        name = f"{database}.{table}" if database else table
        return conform(spark.table(name), table)
    return conform(_open_parquet(spark, source, table), table)


def load_tables(spark: SparkSession, source: str) -> Tables:
    """The seven tables of a Parquet folder or ``catalog:<database>``, each read on first use."""
    return Tables(lambda name: read_table(spark, source, name))


def tables_from_frames(**frames: DataFrame) -> Tables:
    """Build :class:`Tables` from in-memory or otherwise prepared DataFrames."""
    return Tables(None, **{name: conform(frames[name], name) for name in TABLE_SCHEMAS})


def scan_tables(tables: Tables) -> DataFrame:
    """One row per source table: its name, its row count and how many columns the report reads.

    Each count is a distributed aggregation over the whole table (Parquet answers it from
    footers); the seven one-row results are unioned.
    """
    counts = [
        df.groupBy()
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(REPORT_READ_COLUMNS[name]).cast("int").alias("columns"),
        )
        for name, df in tables.items()
    ]
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result
