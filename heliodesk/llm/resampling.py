"""Drawing documents that resemble a target collection, by importance resampling.

An untrained regular-expression split of the ``tokenizers`` library returns each text's words with
their offsets. Windows over neighbouring offset pairs are the features: single words and word pairs,
hashed into buckets by a CRC of their bytes. Histograms of the buckets over all documents and over the
target collection give every bucket a gain, the logarithm of how much commoner it is in the target. A
document weighs the mean gain of its features. Random numbers that depend on the document's id alone
turn weights into a sample without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from heliodesk.llm.rolling import LOWER
from heliodesk.llm.storage import read, stored

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 25
SEED = "7"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # everything but digits, lower-case letters and non-ASCII characters
_TABLE = LOWER.tobytes()


def features(text: str | None, split: Split) -> np.ndarray:
    """The bucket of every word of a whole text, then that of every two neighbouring words."""
    data = (text or "").encode().translate(_TABLE)
    offsets = [at for _, at in split.pre_tokenize_str(data.decode())]
    if not offsets:
        return np.zeros(0, np.uint16)
    lower = data.decode()
    words = [lower[start:end].encode() for start, end in offsets]
    single = list(map(crc32, words))
    pairs = map(crc32, words[1:], map(crc32, repeat(b" "), single))  # goes on after the first word and a space
    return np.fromiter([*single, *pairs], np.uint32, 2 * len(words) - 1) % BUCKETS


def _bucketed(texts: DataFrame) -> DataFrame:
    """``texts`` with ``buckets``, the 16-bit numbers of each ``text``'s features, instead of the text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split = Split(Regex(_BETWEEN), "removed")
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch[at : at + 500]
                yield part.assign(buckets=[features(t, split).astype("<u2").tobytes() for t in part.pop("text")])

    kept = [f"{f.name} {f.dataType.simpleString()}" for f in texts.schema if f.name != "text"]
    return texts.mapInPandas(run, ", ".join([*kept, "buckets binary"]))


def histogram(bucketed: DataFrame) -> DataFrame:
    """``bucket`` and ``n``, the number of features in it; at most :data:`BUCKETS` rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["buckets"]), "<u2"), minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": found, "n": total[found]})

    return bucketed.select("buckets").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def _counts(bucketed: DataFrame) -> np.ndarray:
    out = np.zeros(BUCKETS)
    for row in histogram(bucketed).collect():  # at most BUCKETS rows
        out[row.bucket] = row.n
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares, rounded down."""
    ratio = (target + 1) * (source.sum() + BUCKETS) / ((source + 1) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _luck(doc_id: Column, seed: str) -> Column:
    """A thousand times a Gumbel-distributed number that follows from seed and id, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def weighted(docs: DataFrame, target: DataFrame, seed: str = SEED) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``), by its likeness to the texts of ``target``.

    Returns ``doc_id``, ``row`` (a hash of id and text), ``n_words``, ``n_features``, ``weight`` and
    ``score`` (weight plus luck). NULL texts and texts without words have no features and weight 0.
    Rows without an id share their luck; repeated rows have equal scores. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row"), "text")
    bucketed = stored(_bucketed(rows))
    gain = gains(_counts(bucketed), _counts(_bucketed(target.select("text"))))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.frombuffer(b, "<u2") for b in batch.pop("buckets")]
            n = np.array([len(f) for f in found], np.int64)
            weights = [int(gain[f].sum()) // len(f) if len(f) else 0 for f in found]
            yield batch.assign(n_words=(n + 1) // 2, n_features=n, weight=np.array(weights, np.int64))

    weights = bucketed.mapInPandas(weigh, "doc_id long, row long, n_words long, n_features long, weight long")
    return weights.withColumn("score", F.col("weight") + _luck(F.col("doc_id"), seed))


def drawn(scored: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """Add ``rank``: 1 and up for the ``percent`` of documents of highest score, else NULL.

    Only documents of ``least_words`` and more count and are drawn; ties go to the smaller id. Ranks are
    computed score by score, and luck spreads the scores, so no task ranks a large share of all rows.
    """
    enough = F.col("n_words") >= least_words
    higher = Window.orderBy(F.desc("of")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    counts = scored.where(enough).groupBy(F.col("score").alias("of")).agg(F.count(F.lit(1)).alias("n"))
    places = counts.select(
        "of",
        F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"),
        F.floor(F.sum("n").over(everything) * percent / 100).alias("places"),
    ).where("before < places")
    own = F.row_number().over(Window.partitionBy("score", enough).orderBy(F.col("doc_id").asc_nulls_last(), "row"))
    rank = F.col("before") + own
    joined = scored.join(places, enough & (F.col("score") == F.col("of")), "left")
    return joined.withColumn("rank", F.when(rank <= F.col("places"), rank)).drop("of", "before", "places")


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: str = SEED) -> DataFrame:
    """The rows of ``docs`` that are drawn, with all their columns. Rows repeated in full count and are drawn one by one."""
    ranks = drawn(weighted(docs, target, seed), percent).where("rank is not null")
    taken = ranks.groupBy(F.col("row").alias("_row")).agg(F.count(F.lit(1)).alias("_times"))
    alike = Window.partitionBy("_row").orderBy(F.lit(0))
    joined = docs.withColumn("_row", F.xxhash64("doc_id", "text")).join(taken, "_row")
    return joined.withColumn("_number", F.row_number().over(alike)).where("_number <= _times").drop("_row", "_times", "_number")


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank if it is among the quarter drawn."""
    found = drawn(stored(weighted(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
