"""Shards of near-equal bytes by a k-d tree over document metadata.

Every tree node is split along the metadata dimension in which its documents spread widest, at
the weighted median of their bytes, until each leaf holds its share. A cut is found by repeated
histograms: each pass sums bytes in at most :data:`BUCKETS` ranges per node and narrows the range
in which the median lies. Only one row per node and pass reaches Spark's driver, and no pass sorts
or moves documents. Documents of equal metadata and text lie side by side in every order; a cut
runs through such a group only when the group itself is heavier than a cut may be off.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliodesk.llm.storage import read, stored

BUCKETS = 1024
TOLERANCE = 0.001  # of a leaf's bytes: how far a cut may lie from the weighted median
ROWS_PER_CHUNK = 500_000  # documents numbered together when slots are given out


@dataclass(frozen=True)
class Cut:
    """The search for one node's cut: of ``leaves``, ``left`` go below it."""

    node: int
    leaves: int
    key: str
    want: float  # bytes that should lie below the cut
    lo: int
    hi: int
    below: int = 0  # bytes known to lie below ``lo``
    group: int | None = None  # the key value inside which the search goes on by ``tie``
    done: bool = False


def _schema(rows: DataFrame, keys: list[str]) -> list[F.Column]:
    ranges = [f(k).alias(f"{n}_{k}") for k in keys for n, f in (("lo", F.min), ("hi", F.max))]
    return [F.sum("size").alias("bytes"), *ranges]


def _narrow(rows: DataFrame, cuts: list[Cut], tolerance: float) -> list[Cut]:
    """One histogram pass over all nodes whose cut isn't found yet."""
    spark = rows.sparkSession
    state = spark.createDataFrame(
        [(c.node, c.key, c.lo, c.hi, (c.hi - c.lo) // BUCKETS + 1, c.group, c.below, c.want) for c in cuts if not c.done],
        "node int, key string, lo long, hi long, width long, group long, below long, want double",
    )
    keys = sorted({c.key for c in cuts})
    key = F.coalesce(*[F.when(F.col("key") == k, F.col(k)) for k in keys])
    value = F.when(F.col("group").isNull(), key).when(key == F.col("group"), F.col("tie"))
    sums = (
        rows.join(F.broadcast(state), "node")
        .withColumn("value", value)
        .where("value between lo and hi")
        .groupBy("node", "lo", "hi", "width", "below", "want", F.expr("(value - lo) div width").alias("bucket"))
        .agg(F.sum("size").alias("bytes"))
    )
    order = Window.partitionBy("node").orderBy("bucket")
    found = (
        sums.withColumn("upto", F.col("below") + F.sum("bytes").over(order))
        .where("upto >= want")
        .groupBy("node")
        .agg(F.min(F.struct("bucket", "bytes", "upto")).alias("at"))
        .select("node", "at.*")
    )
    at = {r.node: r for r in found.collect()}  # one row per node
    out = []
    for c in cuts:
        if c.done:
            out.append(c)
            continue
        r, width = at[c.node], (c.hi - c.lo) // BUCKETS + 1
        lo, before = c.lo + r.bucket * width, r.upto - r.bytes
        if r.bytes > tolerance and width > 1:
            out.append(replace(c, lo=lo, hi=min(c.hi, lo + width - 1), below=before))
        elif r.bytes > tolerance and c.group is None:  # one heavy value: go on inside it
            out.append(replace(c, group=lo, lo=0, hi=(1 << 63) - 1, below=before))
        else:  # take the side of this range that lies nearer
            out.append(replace(c, lo=lo + width * (r.upto - c.want < c.want - before), done=True))
    return out


def assign_leaves(rows: DataFrame, dimensions: list[str], leaves: int) -> DataFrame:
    """Add ``leaf`` (0 to ``leaves`` - 1) to ``rows`` of ``size``, ``tie`` and ``dimensions``.

    ``size`` is positive; ``tie`` and the dimensions are non-negative longs, and ``tie`` tells
    documents of one dimension value apart. An empty table gets no leaves and stays empty.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("node", F.lit(0))
    parts = {0: leaves}  # leaves still to be made of each node, by its first leaf
    whole = None
    while max(parts.values()) > 1:
        found = rows.groupBy("node").agg(*_schema(rows, dimensions)).collect()  # one row per node
        if not found:
            break
        whole = whole or found[0]
        span = lambda r, k: (r[f"hi_{k}"] - r[f"lo_{k}"]) / max(1, whole[f"hi_{k}"] - whole[f"lo_{k}"])
        cuts = []
        for r in found:
            if (n := parts.get(r.node, 1)) > 1:
                widest = max(dimensions, key=lambda k: span(r, k))
                cuts.append(Cut(r.node, n, widest, r.bytes * (n // 2) / n, r[f"lo_{widest}"], r[f"hi_{widest}"]))
        while not all(c.done for c in cuts):
            cuts = _narrow(rows, cuts, TOLERANCE * whole.bytes / leaves)
        table = spark.createDataFrame(
            [(c.node, c.key, c.group, c.lo, c.node + c.leaves // 2) for c in cuts],
            "node int, key string, group long, cut long, upper int",
        )
        key = F.coalesce(*[F.when(F.col("key") == k, F.col(k)) for k in dimensions])
        above = F.when(F.col("group").isNull(), key >= F.col("cut")).otherwise(
            (key > F.col("group")) | ((key == F.col("group")) & (F.col("tie") >= F.col("cut")))
        )
        rows = (
            rows.join(F.broadcast(table), "node", "left")  # at most one row per leaf
            .withColumn("node", F.when(above, F.col("upper")).otherwise(F.col("node")))
            .drop("key", "group", "cut", "upper")
        )
        parts = {k: v for n, size in parts.items() for k, v in ((n, size // 2 or 1), (n + size // 2, size - size // 2))}
    return rows.withColumnRenamed("node", "leaf")


def number_within(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in chunks that tasks number alone."""
    chunks = rows.count() // ROWS_PER_CHUNK + 1
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)).cast("int"))
    sizes = rows.groupBy(group, "chunk").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(group).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy(group, "chunk").orderBy(*order))
    return (
        rows.withColumn("within", within)
        .join(starts, [group, "chunk"])
        .withColumn(name, F.col("start") + F.col("within") - 1)
        .drop("chunk", "within", "start")
    )


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Put every row of ``docs`` (``doc_id``, ``text``) into one of ``shards`` of near-equal bytes.

    A document's size is its UTF-8 bytes plus one, so NULL and empty texts count one each. The
    tree's dimensions are the length in characters and the bytes per character, which tells
    scripts and languages apart. ``slot`` numbers a shard's documents from 0. Repeated rows and
    NULL ids are documents like others; further columns are ignored.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    chars = F.coalesce(F.char_length("text"), F.lit(0)).cast("long")
    crc = F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long")
    by_text = lambda dimension: F.shiftleft(dimension.cast("long"), 32) + crc
    rows = stored(
        docs.select(
            "doc_id",
            (size + 1).alias("size"),
            crc.alias("text_crc32"),
            by_text(chars).alias("length"),
            by_text(F.coalesce(F.floor(size * 1000 / F.nullif(chars, F.lit(0))), F.lit(0))).alias("script"),
            F.shiftrightunsigned(F.xxhash64("doc_id"), 1).alias("tie"),
        )
    )
    leaves = assign_leaves(rows, ["length", "script"], shards).withColumnRenamed("leaf", "shard")
    return number_within(leaves, "shard", ["doc_id", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes."""
    return shard_documents(read(spark, tables_dir, "documents"))
