"""Packing documents into training sequences that all mix the sources alike.

Sources are queues served by deficit round-robin. In every round each source earns its share of one
sequence's tokens and sends its next documents as soon as it has earned them; what it can't spend yet
stays its deficit for the next rounds. A document's round follows from the tokens queued up to it, so
no queue has to be walked through: rounds, and then places in the packed stream, are cumulative sums
that many tasks compute in chunks. The stream is cut every ``window`` tokens, so sequences are full and
only the last one needs padding. Documents are cut nowhere else.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heliodesk.llm.storage import read, stored

WINDOW = 2048
END = 1  # the id that closes every document
ROWS_PER_CHUNK = 10_000  # documents that one task puts in order together
# How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _bytes_of_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else a letter from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteEncoder:
    """A byte-level BPE vocabulary file of the ``tokenizers`` library, encoded with the faster ``tiktoken``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        letters, special = _bytes_of_letters(), {t["content"]: t["id"] for t in data["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in data["model"]["vocab"].items() if token not in special}
        self._fast = tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._exact = Tokenizer.from_file(path)
        self._exact.no_truncation()
        self._exact.no_padding()

    def encode(self, text: str | None) -> np.ndarray:
        """The token ids of a whole text; none for NULL."""
        try:
            return self._fast.encode_to_numpy(text or "", allowed_special="all")
        except ValueError:  # more than a million blanks in a row
            return np.array(self._exact.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=1)
def _load(name: str) -> ByteEncoder:
    return ByteEncoder(SparkFiles.get(name))


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``source``, ``ids`` and their number ``n`` for every row of ``docs``.

    ``ids`` holds unsigned 32-bit little-endian numbers; the last one is :data:`END`.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _load(name), np.array([END], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = [encoder.encode(text.as_py()).astype("<u4").tobytes() + end for text in part.column(2)]
                sizes = pa.array([len(i) // 4 for i in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(ids, pa.binary()), sizes], names=["doc_id", "source", "ids", "n"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, source string, ids binary, n long")


def _running(rows: DataFrame, group: list[str], chunk: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``, the sum of ``n`` up to and including each row, in the order of ``chunk``, then ``order``.

    Sums run inside chunks, which start at the sum of the chunks before them.
    """
    within = Window.partitionBy(*group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*group, chunk).agg(F.sum("n").alias("all")).withColumn("before", F.coalesce(F.sum("all").over(before), F.lit(0)))
    starts = sums.select("before", F.struct(*group, chunk).alias("of"))
    joined = rows.withColumn(name, F.sum("n").over(within)).join(starts, F.struct(*group, chunk).eqNullSafe(F.col("of")))
    return joined.withColumn(name, F.col(name) + F.col("before")).drop("of", "before")


def served(rows: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``place``, the tokens packed before each row of ``key``, ``source`` and ``n``.

    A source earns ``window`` times its share of all tokens in every round, so all sources run dry
    together. Within a source the order is that of a hash of ``key``.
    """
    total, count = rows.agg(F.sum("n"), F.count(F.lit(1))).first()
    if not count:
        return rows.withColumn("place", F.lit(0).cast("long"))
    chunks = count // ROWS_PER_CHUNK + 1
    shares = rows.groupBy("source").agg((F.sum("n") * F.lit(window) / F.lit(total)).alias("earns")).withColumnRenamed("source", "of")
    turned = rows.withColumn("turn", F.xxhash64("key")).withColumn("chunk", F.floor(F.shiftrightunsigned("turn", 1) / F.lit(2.0**63 / chunks)))
    queued = _running(turned, ["source"], "chunk", [F.shiftrightunsigned("turn", 1), "key"], "queued").drop("chunk", "turn")
    rounds = queued.join(shares, F.col("source").eqNullSafe(F.col("of"))).withColumn("round", F.ceil(F.col("queued") / F.col("earns"))).drop("of", "earns")
    rounds = stored(rounds.withColumn("chunk", F.floor(F.col("round") * F.lit(window * chunks / total))))
    placed = _running(rounds.withColumn("every", F.lit(0)), ["every"], "chunk", ["round", F.col("source").asc_nulls_last(), "queued"], "place")
    return placed.select("key", "source", "n", (F.col("place") - F.col("n")).alias("place"))


def packed(docs: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """The pieces of all rows of ``docs`` (``doc_id``, ``text``, ``source``) in sequences of ``window`` tokens.

    One row per piece: ``doc_id``, ``source``, ``start`` (tokens of its document before it), ``length``,
    ``ids`` (unsigned 32-bit little-endian), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    NULL and empty texts consist of their end token. Repeated rows and rows without an id are packed like
    any other, NULL is a source of its own, and other columns are ignored. An empty table has no pieces.
    """
    encoded = stored(encode(docs, vocabulary).withColumn("key", F.monotonically_increasing_id()))
    places = served(encoded.select("key", "source", "n"), window).select("key", "place")
    first, last = F.floor(F.col("place") / window), F.floor((F.col("place") + F.col("n") - 1) / window)
    cut = encoded.join(places, "key").withColumn("sequence_id", F.explode(F.sequence(first, last)))
    start = F.greatest(F.col("sequence_id") * window - F.col("place"), F.lit(0))
    end = F.least((F.col("sequence_id") + 1) * window - F.col("place"), F.col("n"))
    pieces = cut.withColumn("start", start).withColumn("length", end - F.col("start"))
    ids = F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))
    return pieces.select(
        "doc_id", "source", "start", "length", ids.alias("ids"), F.col("n").alias("doc_tokens"), "sequence_id",
        (F.col("place") + F.col("start") - F.col("sequence_id") * window).alias("offset"),
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id``, ``ids`` and ``doc_ids`` of whole sequences, from the rows of :func:`packed`."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids", "doc_id")))
    ids = F.aggregate("parts", F.lit(b""), lambda joined, part: F.concat(joined, part["ids"]))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", ids.alias("ids"), F.col("parts.doc_id").alias("doc_ids"))


def packed_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Where every piece of every document stands in the packed sequences, with checksums of its ids."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed(read(spark, tables_dir, "documents"), vocabulary).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
