"""Tables that the jobs read, and intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession

from heliodesk.session import run_id, shared_dir

_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)  # folders that go with the result at hand


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """The Parquet table ``table`` of a folder, by any path that Spark can read."""
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def in_small_batches(spark: SparkSession) -> None:
    """Let this session hand texts to Python a thousand rows at a time.

    A batch is held by Spark and by the Python process at once, and documents may be long.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later jobs start from these files instead of recomputing ``df``, so a lost executor costs no
    more than its own tasks. Each call writes a new folder below ``heliodesk/llm``; the folders
    can be removed once the results that read them are saved; :func:`stored_alone` does so.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/heliodesk/llm/{run_id()}"
    if (steps := _steps.get()) is not None:
        steps.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_alone(make: Callable[[], DataFrame]) -> DataFrame:
    """``make()``, stored, without the tables that it stored on the way.

    These are removed as soon as the result is written, so nothing else may read them. Calls may be
    nested: the inner result then goes with the outer one's steps. Remote sessions can't remove
    files and leave them.
    """
    steps: list[str] = []
    outer = _steps.set(steps)
    try:
        df = make()
    finally:
        _steps.reset(outer)
    result = stored(df)
    try:
        sc = df.sparkSession.sparkContext
    except PySparkNotImplementedError:
        return result
    for step in steps:
        folder = sc._jvm.org.apache.hadoop.fs.Path(step)
        folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)
    return result
