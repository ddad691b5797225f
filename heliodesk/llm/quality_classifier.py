"""A quality score for documents from statistics of their text, learned from labelled ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliodesk.llm.boosted_trees import Trees, fit
from heliodesk.llm.storage import read

LABELLED = 20_000  # labelled documents to learn from at most, chosen by a hash of their ids
THRESHOLD = 0.3
_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "symbols": b"#*$%&|<>{}[]\\^~@=+_/",
    "stress": b"!?",
    "stops": b".,;:",
    "newlines": b"\n",
}
FEATURES = ["log_words", "word_length", "distinct_words", "distinct_triples", "distinct_lines", "line_words", *_CLASSES, "non_ascii"]
_MEMBERS = np.stack([np.isin(np.arange(256), list(chars)) for chars in _CLASSES.values()] + [np.arange(256) > 127]).astype(float)


def statistics(text: str | None) -> list[float]:
    """The values of :data:`FEATURES` for one whole text; zeros for NULL and empty texts."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, lines = len(words), [line for line in data.split(b"\n") if line.strip()]
    triples = len(set(zip(words, words[1:], words[2:]))) / max(1, n - 2)
    classes = _MEMBERS @ np.bincount(np.frombuffer(data, np.uint8), minlength=256) / len(data)
    # Long texts repeat words anyway, hence the comparison with the square root.
    return [
        np.log(n), sum(map(len, words)) / n, len(set(words)) / n**0.75, triples,
        len(set(lines)) / len(lines), np.log(n / len(lines)), *classes,
    ]


def _features(texts: pd.Series) -> np.ndarray:
    return np.array([statistics(t) for t in texts], float).reshape(len(texts), len(FEATURES))


def train(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> Trees:
    """Learn from ``labels`` (``doc_id``, ``label`` 0 or 1) and the texts of ``docs``.

    At most ``labelled`` labels are used; only the features of those documents reach Spark's
    driver. NULL labels and ids are left out.
    """
    usable = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("double").alias("label"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(labelled)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "x": list(_features(batch["text"]))})

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    table = rows.mapInPandas(measure, "doc_id long, label double, x array<double>").toPandas()
    x = np.array(table["x"].to_list(), float).reshape(len(table), len(FEATURES))
    order = np.lexsort((*x.T, table["label"], table["doc_id"]))  # the same trees on every run
    return fit(x[order], table["label"].to_numpy()[order])


def score(docs: DataFrame, trees: Trees) -> DataFrame:
    """All columns of ``docs`` plus ``score`` (replacing one of that name), from 0 to 1.

    NULL and empty texts are scored like any other, as texts whose statistics are all zero.
    """

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(trees.score(_features(texts)))

    return docs.withColumn("score", of("text"))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from training: a fifth of all, by a checksum of the id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def train_on_tables(spark: SparkSession, tables_dir: str, docs: DataFrame) -> Trees:
    """Learn from the ``quality`` labels of a folder of tables, without the held-out documents."""
    labels = read(spark, tables_dir, "labels").where(~held_out()).withColumnRenamed("quality", "label")
    return train(docs, labels)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return score(docs, train_on_tables(spark, tables_dir, docs)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
