"""Removing repeated passages with longest-previous-factor arrays over distributed suffix arrays.

A position starts a repeated passage if its longest previous factor (the longest string starting
there that also starts earlier) has at least ``length`` bytes. In a suffix array that string is
shared with the nearest suffix before or after it that starts earlier in the text, its previous or
next smaller position.

No task needs all suffixes: suffixes that agree in ``length`` bytes also agree in the smallest hash
of the short grams inside, their anchor. Runs of positions with one anchor form a segment. Segments
whose anchor occurs once are done. Of equal segments one stands for all, since the factors of the
others reach their ends. The different segments of an anchor meet in a suffix array.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliodesk.llm.rolling import Fingerprints
from heliodesk.llm.storage import read, stored, stored_alone

LENGTH = 200  # bytes
GRAM = 40  # bytes that an anchor's hash covers
AT_ONCE = 1_000_000  # bytes of a text cut into segments together
LONGEST_RUN = 2048  # positions in a segment; only periodic texts have longer ones
TOGETHER = 200_000  # suffixes sorted at a time
CROWD = 1000  # different segments of one anchor that one task compares; larger groups are divided
CROWDED_SUFFIXES = 1_000_000  # the same for their suffixes, of which each takes some 400 bytes


def _minima(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), reach * 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _digest(data: memoryview | bytes, size: int) -> bytes:
    return hashlib.blake2b(data, digest_size=size).digest()


def segments(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Start, positions, anchor and content hash of each segment, and whether its anchor recurs inside."""
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    if len(data) >= AT_ONCE + length:
        parts = [segments(data[at : at + AT_ONCE + length - 1], length) for at in range(0, len(data) - length + 1, AT_ONCE)]
        start = np.concatenate([p[0] + i * AT_ONCE for i, p in enumerate(parts)])
        return start, *(np.concatenate(x) for x in list(zip(*parts))[1:])
    prints, gram = Fingerprints(data), min(GRAM, length)
    at = np.arange(len(data) - gram + 1)
    grams, width = prints.of(at, at + gram), length - gram + 1
    anchors = _minima(grams, width)
    start = np.flatnonzero(np.diff(anchors, prepend=~anchors[:1]))
    runs = np.diff([*start, len(anchors)])
    if (runs > LONGEST_RUN).any():
        start = np.concatenate([np.arange(s, s + n, LONGEST_RUN) for s, n in zip(start, runs)])
        runs = np.diff([*start, len(anchors)])
    view = memoryview(data)
    content = b"".join(_digest(view[a:b], 8) for a, b in zip(start.tolist(), (start + runs - 1 + length).tolist()))
    spans = runs + width - 1  # grams that a segment's positions look at
    first = np.cumsum(spans) - spans
    inside = np.arange(spans.sum()) + np.repeat(start - first, spans)
    recurs = np.add.reduceat(grams[inside] == np.repeat(anchors[start], spans), first, dtype=np.int64) > 1
    return start, runs, anchors[start].view(np.int64), np.frombuffer(content, np.int64), recurs


def _common(windows: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Bytes that each window of a sorted order shares with the one before it, none for the first.

    Windows are rows of bytes, a multiple of eight each.
    """
    words = windows.view(np.uint64)
    out = np.zeros(len(order), np.int32)
    for at in range(1, len(order), 20_000):
        differ = words[order[at : at + 20_000]] ^ words[order[at - 1 : at - 1 + len(order[at : at + 20_000])]]
        first = (differ != 0).argmax(axis=1)
        word = np.take_along_axis(differ, first[:, None], 1)[:, 0]
        same = np.bitwise_count((word & -word) - np.uint64(1)) // 8  # zero bytes below the first that differs
        out[at : at + 20_000] = np.where(word == 0, windows.shape[1], first * 8 + same)
    return out


def _with_smaller_before(order: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Bytes that each suffix of the order shares with the nearest one before it of smaller position.

    Minima over blocks of doubling width are built first; each suffix then skips the largest blocks
    that hold greater positions only.
    """
    order = order.astype(np.int32)
    lows, shared = [order], [common]  # of the 2**level places that end at each place
    while 1 << len(lows) <= len(order):
        half = 1 << (len(lows) - 1)
        low, share = lows[-1].copy(), shared[-1].copy()
        low[half:], share[half:] = np.minimum(low[half:], lows[-1][:-half]), np.minimum(share[half:], shared[-1][:-half])
        lows.append(low)
        shared.append(share)
    at, out = np.arange(len(order)) - 1, common.copy()  # the place looked at, and what is shared with it
    for level in range(len(lows) - 1, -1, -1):
        skip = np.flatnonzero((at >= (1 << level) - 1) & (lows[level][at] > order))
        out[skip] = np.minimum(out[skip], shared[level][at[skip]])
        at[skip] -= 1 << level
    return np.where(at >= 0, out, 0)


def previous_factors(order: np.ndarray, common: np.ndarray) -> np.ndarray:
    """For each suffix, in text order, the longest start that an earlier suffix has too, in bytes.

    ``order`` sorts the suffixes, and each shares ``common`` bytes with the one before it there.
    """
    before = _with_smaller_before(order, common)
    after = _with_smaller_before(order[::-1], np.append(common[1:], 0)[::-1].astype(np.int32))[::-1]
    out = np.empty(len(order), np.int32)
    out[order] = np.maximum(before, after)
    return out


def repeated(windows: np.ndarray, length: int, keep_first: bool) -> np.ndarray:
    """Which of these windows, in text order, agree in ``length`` bytes with an earlier (or any) one."""
    order = windows.view(f"S{windows.shape[1]}").ravel().argsort(kind="stable")
    common = _common(windows, order)
    found = previous_factors(order, common) >= length
    if not keep_first:  # seen from the end of the text, later windows are earlier ones
        found |= previous_factors(len(order) - 1 - order, common)[::-1] >= length
    return found


def _segment_rows(texts: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                parts = [
                    pd.DataFrame(dict(zip(("start", "run", "anchor", "content", "recurs"), found)), copy=False).assign(doc=doc)
                    for doc, text in zip(batch["doc"][at : at + 200], batch["text"][at : at + 200])
                    if len((found := segments(np.frombuffer((text or "").encode(), np.uint8), length))[0])
                ]
                if parts:
                    yield pd.concat(parts)

    return texts.select("doc", "text").mapInPandas(cut, "doc long, start int, run int, anchor long, content long, recurs boolean")


def _compare(open_segments: DataFrame, texts: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Repeated spans inside segments that share an anchor but differ."""
    wanted = open_segments.groupBy("doc").agg(F.collect_list(F.struct("start", "run", "anchor", "crowded")).alias("cuts"))

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, cuts in zip(batch["doc"], batch["text"], batch["cuts"]):
                data = text.encode()
                for c in cuts:
                    start, run = c["start"], c["run"]
                    if c["crowded"]:  # every position by itself, with a digest of all its bytes
                        rows += [(c["anchor"], doc, i, 0, _digest(data[i : i + length], 16)) for i in range(start, start + run)]
                    else:
                        rows.append((c["anchor"], doc, start, run, data[start : start + run - 1 + length]))
                if len(rows) > 20_000:
                    yield pd.DataFrame(rows, columns=["anchor", "doc", "start", "run", "bytes"])
                    rows = []
            yield pd.DataFrame(rows, columns=["anchor", "doc", "start", "run", "bytes"])

    cuts = stored(
        texts.join(wanted, "doc").select("doc", "text", "cuts").mapInPandas(fetch, "anchor long, doc long, start int, run int, bytes binary")
    )

    def sort(rows: pd.DataFrame) -> pd.DataFrame:
        runs = rows["run"].to_numpy()
        data = np.frombuffer(b"".join(rows["bytes"]), np.uint8)
        first = np.cumsum(runs + length - 1) - (runs + length - 1)
        within = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
        windows = np.zeros((len(within), -(-length // 8) * 8), np.uint8)
        windows[:, :length] = np.lib.stride_tricks.sliding_window_view(data, length)[np.repeat(first, runs) + within]
        found = repeated(windows, length, keep_first)
        doc, at = np.repeat(rows["doc"].to_numpy(), runs)[found], (np.repeat(rows["start"].to_numpy(), runs) + within)[found]
        fresh = np.flatnonzero((np.diff(doc, prepend=doc[:1] - 1) != 0) | (np.diff(at, prepend=at[:1] - 1) != 1))
        last = np.append(fresh[1:], len(at))[: len(fresh)] - 1
        return pd.DataFrame({"doc": doc[fresh], "start": at[fresh], "end": at[last] + length})

    def arrays(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            while rows["run"].sum() > TOGETHER:
                anchor = rows["anchor"].to_numpy()
                full = int(np.searchsorted(rows["run"].cumsum(), TOGETHER))
                end = int(np.searchsorted(anchor, anchor[full], side="left")) or int(np.searchsorted(anchor, anchor[full], side="right"))
                if end == len(rows):
                    break  # the anchor may go on in the next batch
                yield sort(rows[:end])
                rows = rows[end:].reset_index(drop=True)
            held = rows
        if held is not None and len(held):
            yield sort(held)

    grouped = cuts.where("run > 0").repartition("anchor").sortWithinPartitions("anchor", "doc", "start")
    spans = grouped.mapInPandas(arrays, "doc long, start int, end int")
    single, same = cuts.where("run = 0").select("anchor", "bytes", "doc", "start"), ["anchor", "bytes"]
    often = single.groupBy(*same).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "start")).alias("first")).where("n > 1")
    crowded = single.join(often, same).where(F.lit(not keep_first) | (F.struct("doc", "start") != F.col("first")))
    return spans.unionByName(crowded.select("doc", "start", (F.col("start") + length).alias("end")))


def _shared_segments(texts: DataFrame, length: int) -> DataFrame:
    """Segments whose anchor occurs more than once, and whether it is ``open``: its segments differ."""
    rows = stored(_segment_rows(texts, length))
    anchors = rows.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("low"), F.max("content").alias("high"), F.max("recurs").alias("inside"))
    anchors = anchors.where("n > 1 or inside").select("anchor", F.expr("low <> high or inside").alias("open"))
    return rows.drop("recurs").join(anchors, "anchor")


def repeated_spans(texts: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """``doc`` and ``spans`` (start and end in bytes, possibly overlapping) of repeated passages."""
    shared = stored_alone(lambda: _shared_segments(texts, length))
    equal = shared.groupBy("anchor", "content", "open").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "start", "run")).alias("first"))
    equal = stored(equal)
    again = equal.where("n > 1").select(F.col("anchor").alias("a"), F.col("content").alias("c"), "first")
    whole = shared.join(again, (F.col("anchor") == F.col("a")) & (F.col("content") == F.col("c"))).where(
        F.lit(not keep_first) | (F.struct("doc", "start", "run") != F.col("first"))
    )
    different = equal.where("open")
    crowds = different.groupBy("anchor").agg(((F.count(F.lit(1)) > CROWD) | (F.sum("first.run") > CROWDED_SUFFIXES)).alias("crowded"))
    spans = _compare(different.join(crowds, "anchor").select("first.*", "anchor", "crowded"), texts, length, keep_first)
    every = spans.unionByName(whole.select("doc", "start", (F.col("start") + F.col("run") - 1 + length).alias("end")))
    return every.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """All columns of ``docs`` (with ``doc_id`` and ``text``) plus what repeated passages leave.

    ``kept_bytes`` is the UTF-8 text without the bytes of repeated passages, ``n_bytes`` the
    original length, ``n_removed`` the bytes and ``n_spans`` the separate stretches removed. With
    ``keep_first`` the first occurrence stays, by ``doc_id`` and place; otherwise all go. NULL and
    empty texts stay empty. Where ids repeat or are NULL, documents are told apart, and ordered, by
    a hash of id and text; rows repeated in full are then copies of each other that stay or go
    together. Columns of ``docs`` named like the new ones are replaced.
    """
    ids = docs.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.col("doc_id").cast("long")).alias("different")).first()
    doc = F.col("doc_id").cast("long") if ids.n == ids.different else F.xxhash64("doc_id", "text")
    new = {"kept_bytes": "binary", "n_bytes": "long", "n_removed": "long", "n_spans": "long"}
    own = docs.drop(*new)
    spans = stored_alone(lambda: repeated_spans(docs.select(doc.alias("doc"), "text"), length, keep_first))
    joined = own.withColumn("_doc", doc).join(spans.select(F.col("doc").alias("_doc"), F.col("spans").alias("_spans")), "_doc", "left")

    @F.pandas_udf("kept_bytes binary, n_bytes long, n_removed long, n_spans long")
    def strip(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, spans):
            data, kept, end, n = (text or "").encode(), [], 0, 0
            for span in sorted((s["start"], s["end"]) for s in found) if found is not None else ():
                if span[0] > end or not n:
                    kept.append(data[end : span[0]])
                    n += 1
                end = max(end, span[1])
            rest = b"".join(kept) + data[end:]
            out.append((rest, len(data), len(data) - len(rest), n))
        return pd.DataFrame(out, columns=list(new))

    return joined.withColumn("_new", strip("text", "_spans")).select(*[f"`{c}`" for c in own.columns], "_new.*")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with later copies of repeated passages cut out of ``text``.

    A character cut in half goes too, and so does a document of which only white space is left.
    ``n_chars``, where the table has it, follows the text.
    """
    own = docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("_own"))
    cut = remove_repeats(own, length)
    rest = F.replace(F.make_valid_utf8(F.col("kept_bytes").cast("string")), F.lit("\ufffd"), F.lit(""))
    cut = cut.withColumn("text", F.when(F.col("n_removed") > 0, rest).otherwise(F.col("text")))
    cut = cut.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^ \t-\r]"))
    columns = {c: F.col("text") if c == "text" else F.col("_own").getField(c) for c in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(columns["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return cut.select(*[column.alias(c) for c, column in columns.items()])


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without any string of 200 bytes that occurs twice."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, keep_first=False).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256")
    )
