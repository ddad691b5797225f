"""Mixing sources to target weights by weighted fair queueing.

Documents of a source queue in a shuffled order, once per pass over the source. A document's
virtual finish time is the number of its source's words up to and including it, divided by the
source's target, so all sources reach their target at time 1. Sorting all sources by finish time
interleaves them at the wanted rates, and the mix ends where the total budget is reached.

Cumulative words are computed in chunks of the shuffled order, so that a source with a large share
of all documents is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliodesk.llm.storage import read, stored
from heliodesk.llm.text import words

WEIGHTS = (3, 1, 2)
ROWS_PER_CHUNK = 200_000  # documents that one task puts in order together
PASSES = 2  # how often a document may be taken


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float) -> DataFrame:
    """The words to take from each source, from rows of ``source`` and ``source_size``.

    Sources in code-point order, NULL last, carry ``weights`` in turn and divide ``share`` times
    all words. No target exceeds :data:`PASSES` times its source; what a source can't give is
    divided among the others by weight. Sorted by how soon they run dry, a source is full exactly
    if its limit is below the level that the words left at its turn would give it.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), turn % len(weights))
    limits = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(PASSES))
    driest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = driest.rowsBetween(Window.unboundedPreceding, -1)
    onwards = driest.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    levels = limits.withColumn("level", left / F.sum("weight").over(onwards)).withColumn(
        "full", F.col("limit") <= F.col("level") * F.col("weight")
    )
    level = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), F.col("level").alias("level"))))
    return levels.withColumn("common", level.over(everything)["level"]).select(
        "source",
        "source_size",
        F.when(F.col("full"), F.col("limit")).otherwise(F.col("common") * F.col("weight")).cast("double").alias("target"),
    )


def _finish_times(rows: DataFrame, targets: DataFrame, chunks: int) -> DataFrame:
    """Add ``finish``, the finish time of each document's first pass, and its source's target."""
    rows = rows.withColumn("chunk", F.floor(F.shiftrightunsigned("turn", 1) / F.lit(2.0**63 / chunks)).cast("int"))
    before = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("source", "chunk")
        .agg(F.sum("size").alias("words"))
        .select("source", "chunk", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select(F.col("source").alias("of"), F.col("chunk").alias("part"), "start", "source_size", "target")
    )
    unsigned = [F.shiftrightunsigned("turn", 1), "turn", "doc_id"]
    so_far = F.sum("size").over(Window.partitionBy("source", "chunk").orderBy(*unsigned).rowsBetween(Window.unboundedPreceding, 0))
    return (
        rows.withColumn("so_far", so_far)
        .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("chunk") == F.col("part")))
        .withColumn("finish", F.when(F.col("size") > 0, (F.col("start") + F.col("so_far")) / F.col("target")))
        .drop("of", "part", "chunk", "so_far", "start")
    )


def _finish(number: int | Column) -> Column:
    """The finish time of a document's pass ``number``, from 0; NULL in a source without words."""
    return F.col("finish") + F.col("source_size") / F.nullif(F.col("target"), F.lit(0.0)) * number


def schedule(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``, ``source``): how often the mix takes it.

    Returns ``doc_id``, ``turn`` (the document's place in the shuffle, a hash of id and text),
    ``size`` in words, ``source_size``, ``target``, ``finish`` and ``times`` (0 to 2). Empty and
    NULL texts have no words and are never taken; a source that holds only such texts has the target
    0, and its share goes to the others. The shuffle depends on the rows alone, so reruns
    agree; equal rows are interchangeable. Other columns are ignored.
    """
    rows = stored(
        docs.select(
            "doc_id",
            "source",
            F.size(words(F.col("text"))).cast("long").alias("size"),
            F.xxhash64("doc_id", "text").alias("turn"),
        )
    )
    n = rows.count()
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    timed = stored(_finish_times(rows, source_targets(sizes, weights, share), n // ROWS_PER_CHUNK + 1))
    every = timed.where("size > 0").select(
        "size",
        "turn",
        F.explode(F.array(*[_finish(i) for i in range(PASSES)])).alias("at"),
    )
    # Find the last document within the budget: first its range of finish times, then the row.
    ranges = n // ROWS_PER_CHUNK * 64 + 1024
    budget = timed.select("source", "target").distinct().agg(F.sum("target")).first()[0] or 0.0
    near = every.where("at <= 2").withColumn("range", F.floor(F.col("at") * ranges))
    in_order = Window.orderBy("range")
    upto = near.groupBy("range").agg(F.sum("size").alias("words")).withColumn("upto", F.sum("words").over(in_order))
    last = upto.where(F.col("upto") >= F.lit(budget)).orderBy("range").first()
    if last is None:  # the budget takes everything
        times = F.when(F.col("size") > 0, PASSES).otherwise(0)
    else:
        running = F.sum("size").over(Window.orderBy("at", "turn")) + F.lit(last.upto - last.words)
        end = (
            near.where(F.col("range") == last.range)
            .withColumn("running", running)
            .where(F.col("running") - F.col("size") / 2 <= F.lit(budget))
            .agg(F.max(F.struct("at", "turn")).alias("end"))
            .first()
            .end
        )
        at, turn = end if end else (last.range / ranges, -(1 << 63))
        taken = lambda time: ((time < at) | ((time == at) & (F.col("turn") <= turn))).cast("int")
        passes = [taken(_finish(i)) for i in range(PASSES)]
        times = F.coalesce(sum(passes[1:], passes[0]), F.lit(0))
    return timed.select("doc_id", "turn", "size", "source_size", "target", "finish", times.alias("times"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5) -> DataFrame:
    """The mix itself: the rows of ``docs`` in order of finish time, some twice, some not at all."""
    plan = schedule(docs, weights, share).where("times > 0")
    passes = F.explode(F.expr("sequence(0, times - 1)"))
    plan = plan.dropDuplicates(["doc_id", "turn"]).select(
        F.col("doc_id").alias("_id"), F.col("turn").alias("_turn"), "source_size", "target", "finish", passes.alias("_pass")
    )
    plan = plan.select("_id", "_turn", _finish(F.col("_pass")).alias("_at"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("doc_id", "text") == F.col("_turn"))
    return docs.join(plan, same).repartitionByRange("_at", "_turn").sortWithinPartitions("_at", "_turn").drop("_id", "_turn", "_at")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return schedule(read(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken")
    )
