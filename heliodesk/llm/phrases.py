"""Phrases whose words occur together more often than apart, from exact counts over all documents.

Texts become chunks of word numbers. Numbers of frequent words are ranked by frequency, so that the
commonest pairs of neighbours share small tiles of a pair table. Crowded tiles are counted in place by a
dense ``bincount``; all other pairs are sorted as coordinates. Frequent pairs then take the place of
words and are ranked and counted again: neighbouring pairs overlap in a word, so they are phrases of
three words, and so on. Each chunk only ever holds the words and pairs that occur in it. Which of them
are frequent in the whole corpus is decided between two such steps: words meet by Spark's aggregations,
and pairs in buckets, to which each chunk sends its sorted pairs as a few compressed bytes each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliodesk.llm.rolling import LOWER, mix
from heliodesk.llm.storage import read, stored

LEAST = 100  # occurrences of a phrase
LONGEST = 5  # words
SHOWN = 2000  # phrases per language
TILE = 1024  # ranks on each side of a tile
CROWDED = 1 << 16  # pairs from which on a tile is counted in place
DISTINCT, WORDS = 300_000, 4_000_000  # of a chunk
BUCKET = 8_000_000  # words of the corpus for each bucket in which pairs are counted; distinct pairs are fewer
PLACES = 1_000_000  # places of frequent words packed together
_TABLE = bytearray(LOWER.tobytes())
_TABLE[9] = 0x20
for _stop in b".,;:!?\x0a\x0b\x0c\x0d":
    _TABLE[_stop] = 0x0A


def packed(*columns: np.ndarray) -> bytes:
    """Equally long columns of whole numbers, compressed; all lowest bytes stand first, then the next ones."""
    table = np.stack(columns)
    planes = np.ascontiguousarray(table.reshape(-1, 1).view(np.uint8).T)
    return table.nbytes.to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes, columns: int, kind: type = np.int64) -> np.ndarray:
    """The columns that :func:`packed` made of numbers of this ``kind``."""
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    planes = np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(columns, -1)


class _Chunk:
    """The texts of one language as numbers of their distinct words; -1 where a piece ends."""

    def __init__(self):
        self.numbers: defaultdict[bytes, int] = defaultdict(count(-2).__next__)
        self.numbers[b""], self.numbers[b"\n"]  # -2 for the gap between two spaces, -1
        self.parts, self.size = [], 0

    def add(self, text: str | None) -> None:
        found = (text or "").encode().translate(_TABLE).replace(b"\n", b" \n ").split(b" ")
        found.append(b"\n")
        part = np.fromiter(map(self.numbers.__getitem__, found), np.int32, len(found))
        self.parts.append(part[part != -2])
        self.size += len(part)

    def row(self, chunk: int, lang: str) -> tuple:
        sequence = np.concatenate(self.parts)
        counts = np.bincount(sequence[sequence >= 0], minlength=len(self.numbers) - 2)
        return chunk, lang, list(self.numbers)[2:], counts, packed(sequence + np.int32(1))


def _chunks(docs: DataFrame) -> DataFrame:
    """``chunk``, ``lang``, its distinct ``words`` with their ``counts``, and the ``sequence`` of word numbers.

    Sequences are packed, with numbers from 1 and breaks as 0.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, open_chunks = count(TaskContext.get().partitionId() << 32), defaultdict(_Chunk)
        rows = lambda: pd.DataFrame([c.row(next(numbers), lang) for lang, c in open_chunks.items()], columns=["chunk", "lang", "words", "counts", "sequence"])
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                open_chunks[lang].add(text)
                if sum(len(c.numbers) for c in open_chunks.values()) > DISTINCT or sum(c.size for c in open_chunks.values()) > WORDS:
                    yield rows()
                    open_chunks.clear()
        yield rows()

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    return texts.mapInPandas(cut, "chunk long, lang string, words array<binary>, counts array<long>, sequence binary")


def tiled_counts(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each pair's number among the distinct ones, and the two ranks and the count of each distinct pair."""
    wide = int(max(first.max(initial=0), second.max(initial=0))) // TILE + 1
    tile = first // TILE * wide + second // TILE
    number, left, right, counts, n = np.empty(len(first), np.int32), [], [], [], 0
    sparse = np.ones(len(first), bool)
    for crowded in np.flatnonzero(np.bincount(tile) >= CROWDED):
        at = np.flatnonzero(tile == crowded)
        sparse[at] = False
        address = first[at] % TILE * TILE + second[at] % TILE
        table = np.bincount(address, minlength=TILE * TILE)
        used = np.flatnonzero(table)
        counts.append(table[used])
        table[used] = np.arange(n, n + len(used))
        number[at], n = table[address], n + len(used)
        left.append(crowded // wide * TILE + used // TILE)
        right.append(crowded % wide * TILE + used % TILE)
    pairs, place, times = np.unique(first[sparse] * (wide * TILE) + second[sparse], return_inverse=True, return_counts=True)
    number[sparse] = n + place
    join = lambda parts, last: np.concatenate([*parts, last])
    return number, join(left, pairs // (wide * TILE)), join(right, pairs % (wide * TILE)), join(counts, times)


def _longer(chunks: DataFrame, places: DataFrame, buckets: int) -> DataFrame:
    """Chunks of pairs of neighbours, from ``chunks`` and the ``places`` of the frequent members of each.

    One row of each chunk holds its ``sequence``, in which pairs are numbered. The others hold its ``pairs``
    of one ``bucket`` each: packed ids and counts, sorted and numbered from ``first``.
    """

    def pair(rows: pd.DataFrame) -> pd.DataFrame:
        out, known = [], [unpacked(p, 3) for p in rows["places"].dropna()]
        if known:
            chunk, (sequence,) = rows["chunk"].iloc[0], unpacked(rows["sequence"].dropna().iloc[0], 1, np.int32) - 1
            numbers, ids, times = np.concatenate(known, axis=1)
            order = np.lexsort((ids, -times))
            rank = np.full(max(numbers.max(), sequence.max()) + 2, -1)
            rank[numbers[order]] = np.arange(len(order))
            ranks = rank[sequence]  # the last place is that of breaks
            both = (ranks[:-1] >= 0) & (ranks[1:] >= 0)
            number, left, right, counts = tiled_counts(ranks[:-1][both], ranks[1:][both])
            left, right = ids[order[left]], ids[order[right]]
            bucket = (mix(mix(left.view(np.uint64)) + right.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
            order = np.lexsort((right, left, bucket))
            place = np.empty(len(order), np.int32)
            place[order] = np.arange(len(order))
            found = np.full(len(both), -1, np.int32)
            found[both] = place[number]
            found = found[both | np.append(True, both[:-1])]  # one break between runs is enough
            left, right, counts, bucket = left[order], right[order], counts[order], bucket[order]
            starts = np.flatnonzero(np.diff(bucket, prepend=-1))
            for start, end in zip(starts, np.append(starts[1:], len(order))):
                pairs = packed(np.diff(left[start:end], prepend=0), right[start:end], counts[start:end])
                out.append((chunk, bucket[start], start, pairs, None))
            if out:
                out.append((chunk, -1, 0, None, packed(found + np.int32(1))))
        return pd.DataFrame(out, columns=["chunk", "bucket", "first", "pairs", "sequence"])

    sequences = chunks.where("sequence is not null").select("chunk", "sequence", F.lit(None).cast("binary").alias("places"))
    rows = sequences.unionByName(places.select("chunk", F.lit(None).cast("binary").alias("sequence"), "places"))
    return rows.groupBy("chunk").applyInPandas(pair, "chunk long, bucket long, first long, pairs binary, sequence binary")


def _frequent_pairs(chunks: DataFrame, buckets: int, least: int) -> tuple[DataFrame, DataFrame]:
    """The pairs with ``least`` occurrences in all chunks, and the packed places where each chunk numbers them.

    All equal pairs are in one bucket, at most one of each chunk, so buckets stay even.
    """

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [unpacked(p, 3) for p in rows["pairs"]]
        for part in parts:
            part[0].cumsum(out=part[0])
        ends = np.cumsum([part.shape[1] for part in parts])
        left, right, counts = np.concatenate(parts, axis=1)
        order = np.lexsort((right, left))
        fresh = (np.diff(left[order], prepend=-1) != 0) | (np.diff(right[order], prepend=-1) != 0)
        a = np.add.reduceat(counts[order], np.flatnonzero(fresh))
        often = a >= least
        ids = np.where(often, (np.cumsum(often) - 1) * buckets + rows["bucket"].iloc[0], -1)
        one = order[fresh][often]  # a place of each frequent pair
        found = [pd.DataFrame({"left": left[one], "right": right[one], "a": a[often], "id": ids[often], "chunk": -1, "places": None})]
        which = np.empty(len(order), np.int64)
        which[order] = np.cumsum(fresh) - 1
        places = []
        for chunk, first, pairs in zip(rows["chunk"], rows["first"], np.split(which, ends[:-1])):
            kept = np.flatnonzero(often[pairs])
            if len(kept):
                places.append((chunk, packed(first + kept, ids[pairs[kept]], a[pairs[kept]])))
        found.append(pd.DataFrame(places, columns=["chunk", "places"]).assign(left=-1, right=-1, a=-1, id=-1))
        return pd.concat([f for f in found if len(f)] or found[:1])

    rows = chunks.where("pairs is not null").select("chunk", "bucket", "first", "pairs")
    met = stored(rows.groupBy("bucket").applyInPandas(meet, "left long, right long, a long, id long, chunk long, places binary"))
    return met.where("chunk < 0").select("left", "right", "a", "id"), met.where("chunk >= 0").select("chunk", "places")


def _packed_places(places: DataFrame) -> DataFrame:
    """``places`` with ``numbers``, ``ids`` and ``times`` of a chunk in few rows."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        together = lambda: pd.DataFrame(
            [(chunk, packed(*(rows[c].to_numpy() for c in ("numbers", "ids", "times")))) for chunk, rows in pd.concat(held).groupby("chunk")],
            columns=["chunk", "places"],
        )
        for batch in batches:
            held.append(batch.astype("int64"))
            size += len(batch)
            if size >= PLACES:
                yield together()
                held, size = [], 0
        if size:
            yield together()

    return places.mapInPandas(pack, "chunk long, places binary")


def _members(chunks: DataFrame) -> DataFrame:
    """One row per distinct word of each chunk, with its ``number`` there."""
    rows = chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("number", "member"))
    return rows.select("chunk", "lang", "number", "member.*")


def _frequent(members: DataFrame, keys: list[str], least: int) -> tuple[DataFrame, DataFrame]:
    """The members with ``least`` occurrences in all chunks, and where each chunk numbers them.

    Members meet once, by ``keys``; a common one has no more rows than there are chunks. The ``id`` of a
    member is the number of its first row there, so it needs no second meeting to be known.
    """
    same = Window.partitionBy(*keys)
    kept = members.withColumn("a", F.sum("counts").over(same)).where(F.col("a") >= least).withColumn("row", F.monotonically_increasing_id())
    kept = stored(kept.withColumn("id", F.min("row").over(same)).select("chunk", "number", *keys, "a", "row", "id"))
    places = kept.select("chunk", F.col("number").alias("numbers"), F.col("id").alias("ids"), F.col("a").alias("times"))
    return kept.where("row = id").select(*keys, "a", "id"), places


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """Every phrase of 2 to ``longest`` words with at least ``least`` occurrences in one language.

    Returns ``lang``, ``phrase``, ``a`` (its occurrences), ``n`` (all words of the language), ``heads`` and
    ``tails`` (occurrences of its first and last 1, 2, ... words) and ``whole``: whether no longer phrase
    stands around all of its occurrences. Words are runs without space and tab inside the pieces between
    punctuation marks and line ends, A-Z in lower case. NULL texts have no words, NULL languages are ``und``,
    repeated rows count every time, and other columns are ignored.
    """
    chunks = stored(_chunks(docs))
    members = _members(chunks).withColumn("words", F.col("words").cast("string"))
    sizes = stored(chunks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda s, c: s + c)).alias("n")))
    buckets = (sizes.agg(F.sum("n")).first()[0] or 0) // BUCKET + 1
    found = []
    level, places = _frequent(members, ["lang", "words"], least)
    places = _packed_places(places)
    level = level.select("id", "lang", F.col("words").alias("phrase"), F.col("words").alias("last"), "a", F.array("a").alias("heads"), F.array("a").alias("tails"))
    for _ in range(longest - 1):
        chunks = stored(_longer(chunks, places, buckets))
        pairs, places = _frequent_pairs(chunks, buckets, least)
        first = level.select(F.col("id").alias("left"), "lang", "phrase", "heads")
        second = level.select(F.col("id").alias("right"), "last", "tails")
        longer = stored(
            pairs.join(first, "left").join(second, "right").select(
                "id", "left", "right", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "a",
                F.concat("heads", F.array("a")).alias("heads"), F.concat("tails", F.array("a")).alias("tails"),
            )
        )
        if found:
            found[-1] = _marked(level, longer)
        found.append(longer.withColumn("whole", F.lit(True)))
        level = longer
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.join(sizes, "lang").select("lang", "phrase", "a", "n", "heads", "tails", "whole")


def _marked(level: DataFrame, longer: DataFrame) -> DataFrame:
    """``level`` with ``whole``: not TRUE for phrases that one of ``longer`` always stands around."""
    around = longer.select(F.explode(F.array("left", "right")).alias("id"), "a").distinct().withColumn("inside", F.lit(True))
    return level.join(around, ["id", "a"], "left").withColumn("whole", F.col("inside").isNull()).drop("inside")


def _weakest_cut() -> Column:
    """The smallest ``score`` of all cuts in two, with ``l`` and ``r``, the occurrences of both parts."""
    return F.expr(
        """array_min(transform(sequence(1, size(heads) - 1), k -> struct(
            1000 * CAST(a AS DECIMAL(19, 0)) * CAST(n AS DECIMAL(16, 0))
                DIV (CAST(heads[k - 1] AS DECIMAL(19, 0)) * CAST(tails[size(tails) - k - 1] AS DECIMAL(19, 0))) AS score,
            k, heads[k - 1] AS l, tails[size(tails) - k - 1] AS r)))"""
    )


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, shown: int = SHOWN) -> DataFrame:
    """The ``shown`` phrases of each language that hold together best.

    A phrase is as strong as its weakest cut: a thousand times its occurrences in relation to what its
    two parts would give by chance. Phrases that always stand in a longer frequent one are left out.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``; see
    :func:`frequent_phrases` for words and odd rows.
    """
    phrases = frequent_phrases(docs, least, longest).where("whole").withColumn("cut", _weakest_cut())
    phrases = phrases.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = phrases.withColumn("rank", rank.cast("long")).where(F.col("rank") <= shown)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language in all documents."""
    return collocations(read(spark, tables_dir, "documents"))
