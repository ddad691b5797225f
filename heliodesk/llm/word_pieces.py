"""Encoding text to token ids with a trained word-level BPE vocabulary, and decoding it.

A word is kept as a contiguous array of part boundaries with the merge rank of every two adjacent
parts. The lowest rank is merged by deleting one boundary and refreshing the two ranks beside it,
until no adjacent parts can merge. Words repeat a lot, so each task remembers the ids of the words
it has met.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from heliodesk.llm.storage import read

NEVER = 1 << 60  # the rank of two parts that don't merge
SHORT = 200  # parts up to which the array is scanned; longer words keep their ranks in a heap
REMEMBERED = 300_000  # words per task
ROWS_AT_ONCE = 500


class WordPieces:
    """One vocabulary file of the ``tokenizers`` library: BPE whose words end in a suffix.

    The file's own rules for cleaning and splitting text are applied by the library, once per
    distinct run of non-white-space characters; merging is done here.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        rules = Tokenizer.from_file(path)
        self._clean, self._split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self._ids: dict[str, int] = data["model"]["vocab"]
        self._end: str = data["model"]["end_of_word_suffix"] or ""
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(data["model"]["merges"])}
        self._special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self._apart = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        every = self._ids | self._special
        self.tokens = [""] * (max(every.values()) + 1)
        for token, i in every.items():
            self.tokens[i] = token
        self._known: dict[bytes, tuple[int, ...]] = {}
        self._words: dict[str, tuple[int, ...]] = {}

    def parts(self, word: str) -> list[str]:
        """The tokens of one word."""
        parts = [*word[:-1], word[-1] + self._end]
        if len(parts) > SHORT:
            return self._parts_of_long(parts)
        rank = self._ranks.get
        ranks = [rank(pair, NEVER) for pair in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < NEVER:
            i = ranks.index(lowest)
            parts[i] += parts.pop(i + 1)  # the boundary between them goes
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), NEVER)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), NEVER)
        return parts

    def _parts_of_long(self, parts: list[str]) -> list[str]:
        """The same merges for a word too long to scan once per merge."""
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        offer = lambda i: (self._ranks.get((parts[i], parts[after[i]]), NEVER), i, parts[i], parts[after[i]])
        heap = [x for i in range(len(parts) - 1) if (x := offer(i))[0] < NEVER]
        heapq.heapify(heap)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if j < 0 or parts[i] != left or parts[j] != right:  # changed since it was offered
                continue
            parts[i], parts[j], after[i] = left + right, "", after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0 and (x := offer(k))[0] < NEVER:
                    heapq.heappush(heap, x)
        return [p for p in parts if p]

    def _run(self, run: bytes) -> list[int]:
        """The ids of a run without white space."""
        text, ids = run.decode(), []
        for piece in self._apart.split(text) if self._apart else [text]:
            if piece in self._special:
                ids.append(self._special[piece])
            elif piece:
                for word, _ in self._split(self._clean(piece)):
                    found = self._words.get(word)  # met in other case or with other punctuation
                    if found is None:
                        found = tuple(self._ids[p] for p in self.parts(word) if p in self._ids)
                        if len(word) <= SHORT:
                            self._words[word] = found
                    ids += found
        if len(self._known) >= REMEMBERED:
            self._known.clear()
        if len(self._words) >= REMEMBERED:
            self._words.clear()
        if len(run) <= SHORT:
            self._known[run] = tuple(ids)
        return ids

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a whole text; none for NULL."""
        known, ids = self._known, []
        for run in (text or "").encode().split():  # at ASCII white space, which no token spans
            found = known.get(run)
            ids += self._run(run) if found is None else found
        return ids

    def forget(self) -> None:
        """Release the remembered words, for a process that stays alive after its task."""
        self._known.clear()
        self._words.clear()


@lru_cache(maxsize=1)
def _load(name: str) -> WordPieces:
    return WordPieces(SparkFiles.get(name))


def _ship(spark: SparkSession, vocabulary: str) -> str:
    """Send the vocabulary file to every executor, and return its name there."""
    spark.sparkContext.addFile(vocabulary)
    return os.path.basename(vocabulary)


def encode(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids``, the token ids of each row's whole text; NULL and empty texts have none.

    Repeated rows and NULL keys give one row each; other columns are ignored.
    """
    name = _ship(docs.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _load(name)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids, ends = [], [0]
                for value in part.column(1):
                    ids += pieces.encode(value.as_py())
                    ends.append(len(ids))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], names=["key", "ids"])
        pieces.forget()

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``text`` to rows with ``ids``: the tokens joined by single spaces, word ends included."""
    name = _ship(encoded.sparkSession, vocabulary)
    schema = StructType([*encoded.schema, StructField("text", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(_load(name).tokens, pa.string())
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids = part.column("ids")
                ends = pa.array(ids.value_lengths().to_numpy(zero_copy_only=False).cumsum(), pa.int32())
                starts = pa.concat_arrays([pa.array([0], pa.int32()), ends])
                words = pa.ListArray.from_arrays(starts, tokens.take(ids.flatten()))
                yield pa.RecordBatch.from_arrays([*part.columns, pc.binary_join(words, " ")], names=schema.names)

    return encoded.mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    both = decode(encode(read(spark, tables_dir, "documents"), vocabulary), vocabulary)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
