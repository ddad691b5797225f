"""Near-duplicate documents by an LSH forest over MinHash signatures.

Each tree sorts all distinct documents by its own sequence of minimum hashes, so documents with a
long common prefix stand side by side. The first search pairs neighbours in a few trees, which joins
most of a large group of copies by a few pairs per document. The second search goes through every
tree's regions, the documents with equal first hashes, but only for links between what are still
different components. A region with too many members is divided by further hashes until its parts
are small enough to compare all their members, so the depth follows how crowded a region is.

Members are compared by two sketches. One estimates the similarity from the minimum hashes. The
other, the parities of a set's hashed members, never exceeds the true number of differences, so what
it excludes can't be a link. Each document is paired with its closest members first; components are
joined before the rest is tried. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliodesk.llm.components import connected
from heliodesk.llm.rolling import LOWER, Fingerprints, mix, words
from heliodesk.llm.storage import read, stored, stored_alone

HASHES = 128
TREES = 24
FIRST_TREES = 4  # trees in which only neighbours are paired, to join large groups by few pairs
DEPTH = 4  # hashes that members of a region share; crowded regions go on in steps of as many
CROWD = 2_000  # members of a region from which on it is divided by further hashes
SMALL = 12  # members of a region up to which all are paired at once
CLOSEST = (8, 64, CROWD)  # members tried by each document in turn, as long as it has further candidates
SKETCH = ["left", "right", "left_too", "right_too"]  # two bits of each hash
PARITIES = 1024  # bits
PAIRS_AT_ONCE = 500  # pairs confirmed in one group
_FACTORS = np.random.Generator(np.random.PCG64(6)).integers(0, 1 << 32, (2, HASHES), dtype=np.uint32) | np.uint32(1)

# The order in which each tree looks at the hashes: first its own, then all others.
_ORDERS = np.array([
    [*own, *np.random.Generator(np.random.PCG64(tree)).permutation(np.setdiff1d(np.arange(HASHES), own))]
    for tree, own in enumerate(np.arange(TREES * DEPTH).reshape(TREES, DEPTH) % HASHES)
])


def shingles(text: str | None, k: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``k`` words, A-Z in lower case.

    A text of fewer words has one shingle, all its words; without words there is none.
    """
    data = LOWER[np.frombuffer((text or "").encode(), np.uint8)]
    start, end = words(data)
    if len(start) == 0:
        return np.zeros(0, np.uint64)
    word, n = Fingerprints(data).of(start, end), len(start)
    width = min(k, n)
    total = np.full(n - width + 1, width, np.uint64)
    for i in range(width):
        total = mix(total + word[i : n - width + 1 + i])
    return np.unique(total)


def signature(members: np.ndarray) -> np.ndarray:
    """:data:`HASHES` minimum hashes of a non-empty set."""
    small, out = (members >> np.uint64(32)).astype(np.uint32), np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(small), 4096):
        out = np.minimum(out, (small[at : at + 4096, None] * _FACTORS[0] + _FACTORS[1]).min(0))
    return out


def parities(members: np.ndarray) -> np.ndarray:
    """For each of :data:`PARITIES` buckets, whether an odd number of members falls into it.

    Two sets differ in at least as many members as their parities differ in bits.
    """
    odd = np.bincount((members % np.uint64(PARITIES)).astype(np.int64), minlength=PARITIES) & 1
    return np.packbits(odd.astype(np.uint8))


def _signed(docs: DataFrame, k: int) -> DataFrame:
    """``row`` (a hash of id and text), ``doc_id``, the ``content`` of its set, its size and signature.

    The parities follow the minimum hashes in ``signature``.
    """

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t, k) for t in batch.pop("text")]
            # Equal sets have equal sums of their members' hashes.
            batch["content"] = np.array([mix(s + np.uint64(7)).sum(dtype=np.uint64) if len(s) else 0 for s in sets], np.uint64).astype(np.int64)
            batch["n_shingles"] = [len(s) for s in sets]
            batch["signature"] = [signature(s).tobytes() + parities(s).tobytes() if len(s) else None for s in sets]
            yield batch

    rows = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInPandas(sign, "row long, doc_id long, content long, n_shingles long, signature binary")


def _hashes(signatures: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The minimum hashes and the parities in a column of signatures, one row each."""
    both = np.frombuffer(b"".join(signatures), np.uint8).reshape(len(signatures), 4 * HASHES + PARITIES // 8)
    return np.ascontiguousarray(both[:, : 4 * HASHES]).view(np.uint32), both[:, 4 * HASHES :]


def _planted(distinct: DataFrame) -> DataFrame:
    """``distinct`` sets with their ``regions`` in all trees and their sketches.

    ``deeper`` holds further hashes for the trees in which neighbours are paired.
    """

    def plant(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes, odd = _hashes(batch["signature"])
            regions, deeper = np.empty((len(batch), TREES), np.uint64), np.empty((len(batch), FIRST_TREES), np.int64)
            for tree, order in enumerate(_ORDERS):
                regions[:, tree] = tree
                for i in order[:DEPTH]:
                    regions[:, tree] = mix(regions[:, tree] + hashes[:, i])
                if tree < FIRST_TREES:
                    deeper[:, tree] = hashes[:, order[DEPTH]].astype(np.int64) << 31 | (hashes[:, order[DEPTH + 1]] >> np.uint32(1))
            for name, (bit, half) in zip(SKETCH, [(7, 0), (7, 1), (8, 0), (8, 1)]):
                batch[name] = np.packbits((hashes >> np.uint32(bit)) & np.uint32(1), axis=1).view(np.int64)[:, half]
            yield batch.assign(regions=list(regions.view(np.int64)), deeper=list(deeper), odd=[o.tobytes() for o in odd])

    schema = "content long, row long, n_shingles long, signature binary, " + ", ".join(f"{c} long" for c in SKETCH)
    return distinct.select("content", "row", "n_shingles", "signature").mapInPandas(plant, schema + ", regions array<long>, deeper array<long>, odd binary")


def _most_bits(similarity: float) -> float:
    """Hashes whose sketches differ in two sets of this similarity at most, but for one in 30,000."""
    differ = (1 - similarity) * 3 / 4
    return HASHES * differ + 4 * (HASHES * differ * (1 - differ)) ** 0.5


def _sketches(rows: pd.DataFrame) -> np.ndarray:
    return rows[SKETCH].to_numpy().view(np.uint64)


def _apart(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """In how many hashes sketches differ."""
    bits = x ^ y
    return np.bitwise_count(bits[:, :2] | bits[:, 2:]).sum(axis=1, dtype=np.int64)


def _near(rows: pd.DataFrame, step: int, most: float) -> np.ndarray:
    """Pairs of a row and the one ``step`` before it, of one region and different roots, whose
    sketches may belong to similar sets."""
    region, root, content = (rows[c].to_numpy() for c in ("region", "root", "content"))
    sketches = _sketches(rows)
    late = np.arange(step, len(rows))
    late = late[(region[late] == region[late - step]) & (root[late] != root[late - step])]
    late = late[_apart(sketches[late], sketches[late - step]) <= most]
    return np.sort(np.stack([content[late], content[late - step]], 1), axis=1)


def _neighbours(sets: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` of sets that follow each other in a region of the first trees.

    Ranges of the order are the partitions, so a region with very many members is spread over several.
    """
    most = _most_bits(similarity)
    trees = F.array(*[F.struct(F.get("regions", F.lit(t)).alias("region"), F.get("deeper", F.lit(t)).alias("deeper")) for t in range(FIRST_TREES)])
    order = ["region", "deeper", "content"]
    rows = sets.select(F.explode(trees).alias("tree"), "content", *SKETCH).select("tree.*", "content", F.col("content").alias("root"), *SKETCH)

    def pair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            yield pd.DataFrame(_near(batch if held is None else pd.concat([held, batch]), 1, most), columns=["a", "b"])
            held = batch.tail(1)

    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(pair, "a long, b long").distinct()


def _rooted(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """``rows`` with the ``root`` of their ``content``, which is its own root if ``roots`` lacks it."""
    return rows.join(roots, F.col("content") == F.col("node"), "left").drop("node").withColumn("root", F.coalesce("root", "content"))


def _divided(rows: DataFrame, sets: DataFrame, depth: int) -> DataFrame:
    """``rows`` of regions of this ``depth``, with the regions that :data:`DEPTH` further hashes make."""

    def divide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes, _ = _hashes(batch.pop("signature"))
            region, order = batch["region"].to_numpy().view(np.uint64), _ORDERS[batch["tree"].to_numpy()]
            for i in range(depth, min(depth + DEPTH, HASHES)):
                region = mix(region + hashes[np.arange(len(batch)), order[:, i]])
            yield batch.assign(region=region.view(np.int64))

    signed = rows.join(sets.select("content", "signature"), "content").select("tree", "region", "content", "root", "signature")
    return signed.mapInPandas(divide, "tree int, region long, content long, root long")


def _mixed_regions(sets: DataFrame, roots: DataFrame, crowd: int) -> DataFrame:
    """``region`` and ``content`` of the members of all regions that hold several components.

    Regions above ``crowd`` members are divided by further hashes, until they are small enough or
    their members agree in all hashes. Parts that hold a single component drop out on the way.
    """
    rows = sets.select("content", F.posexplode("regions").alias("tree", "region"))
    rows = stored(_rooted(rows, roots).select("tree", "region", "content", "root"))
    found, depth = None, DEPTH
    while True:
        regions = rows.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
        regions = regions.where("low < high").select("region", (F.col("n") > (crowd if depth < HASHES else 1 << 62)).alias("crowded"))
        rows = stored(rows.join(regions, "region"))
        fine = rows.where("not crowded").select("region", "content")
        found = fine if found is None else found.unionByName(fine)
        rows = rows.where("crowded").drop("crowded")
        if rows.isEmpty():
            return found
        rows, depth = stored(_divided(rows, sets, depth)), depth + DEPTH


def _whole_regions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by region, in pieces that end where a region ends."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if rows.empty:
            continue
        region = rows["region"].to_numpy()
        last = int(np.searchsorted(region, region[-1]))
        held = rows[last:]
        if last:
            yield rows[:last]
    if held is not None:
        yield held


def _between_components(mixed: DataFrame, sets: DataFrame, roots: DataFrame, percent: int, closest: int) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` of a region's members whose ``root`` differs and that may be linked.

    Regions of up to :data:`SMALL` members give all such pairs. In larger ones, the members outside
    the commonest component get their ``closest`` partners; those that have more are also returned
    as pairs with themselves.
    """
    most = _most_bits(percent / 100)

    def pair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_regions(batches):
            region, root, content, size = (rows[c].to_numpy() for c in ("region", "root", "content", "n_shingles"))
            sketches, odd = _sketches(rows), np.frombuffer(b"".join(rows["odd"]), np.uint64).reshape(len(rows), -1)

            def partners(x: np.ndarray | int, y: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
                """Whether rows ``x`` and ``y`` may be linked, and in how many parities they differ."""
                differ = np.bitwise_count(odd[x] ^ odd[y]).sum(axis=1, dtype=np.int64)
                similar = (100 + percent) * differ <= (100 - percent) * (size[x] + size[y])
                return similar & (root[x] != root[y]) & (_apart(sketches[x], sketches[y]) <= most), differ

            cuts = np.flatnonzero(np.diff(region, prepend=~region[:1], append=~region[-1:]))
            members = np.diff(cuts)
            few, found = np.repeat(members <= SMALL, members), []
            for step in range(1, SMALL):
                late = np.flatnonzero(few[step:] & (region[step:] == region[:-step])) + step
                late = late[partners(late, late - step)[0]]
                found.append(np.stack([content[late], content[late - step]], 1))
            for start, end in zip(cuts[:-1][members > SMALL], cuts[1:][members > SMALL]):
                _, component, count = np.unique(root[start:end], return_inverse=True, return_counts=True)
                for i in np.flatnonzero(component != count.argmax()) + start:
                    may, differ = partners(i, slice(start, end))
                    near = np.flatnonzero(may)
                    if len(near) > closest:
                        near = near[differ[near].argsort(kind="stable")[:closest]]
                        found.append(np.full((1, 2), content[i]))
                    found.append(np.stack([np.full(len(near), content[i]), content[start + near]], 1))
            yield pd.DataFrame(np.unique(np.sort(np.concatenate(found), axis=1), axis=0), columns=["a", "b"])

    rows = _rooted(mixed.join(sets.select("content", "n_shingles", "odd", *SKETCH), "content"), roots)
    return rows.repartition("region").sortWithinPartitions("region", "content").mapInPandas(pair, "a long, b long").distinct()


def _texts(docs: DataFrame, sets: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with a ``text`` that has the set ``content``."""
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), "text")
    return rows.join(sets.select("content", "row"), "content").join(texts, "row").drop("row")


def _confirmed(docs: DataFrame, sets: DataFrame, pairs: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` of their union.

    Pairs around one document are confirmed together, in groups of bounded size, so that a text
    travels once per group instead of once per pair.
    """
    ends = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    hubs = ends.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("hub"))
    near = lambda end: hubs.select(F.col("a").alias(end), F.col("hub").alias(f"hub_{end}"))
    grouped = pairs.join(near("a"), "a").join(near("b"), "b").select("a", "b", F.least("hub_a", "hub_b").alias("hub"))
    grouped = stored(grouped)
    large = stored(grouped.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / PAIRS_AT_ONCE).alias("parts")).where("parts > 1"))
    part = F.pmod(F.xxhash64("a", "b"), F.coalesce("parts", F.lit(1)))
    grouped = grouped.join(large, "hub", "left").withColumn("part", part)
    first = grouped.select("hub", "part", F.col("a").alias("content"), F.col("b").alias("other"))
    second = grouped.select("hub", "part", F.col("b").alias("content"), F.lit(None).cast("long").alias("other")).distinct()
    members = first.unionByName(second).groupBy("hub", "part", "content").agg(F.collect_list("other").alias("others"))
    rows = _texts(docs, sets, members)

    def confirm(group: pd.DataFrame) -> pd.DataFrame:
        known = {c: shingles(t, k) for c, t in zip(group["content"], group["text"])}
        links = []
        for a, others in dict(zip(group["content"], group["others"])).items():
            for b in others:
                x, y = known[a], known[b]
                both = len(np.intersect1d(x, y, assume_unique=True)) if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)) else 0
                if 100 * both >= percent * (len(x) + len(y) - both):
                    links.append((a, b))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return rows.groupBy("hub", "part").applyInPandas(confirm, "a long, b long")


def _joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` after further links."""
    return connected(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(links))


def _all_roots(docs: DataFrame, sets: DataFrame, k: int, percent: int, crowd: int) -> DataFrame:
    """``node`` and ``root`` of all sets linked with others, directly or not."""
    tried = stored(_neighbours(sets, percent / 100))
    roots = connected(_confirmed(docs, sets, tried, k, percent))
    mixed = stored_alone(lambda: _mixed_regions(sets, roots, crowd))
    for closest in CLOSEST:
        offers = stored(_between_components(mixed, sets, roots, percent, closest))
        untried = stored(offers.where("a < b").join(tried, ["a", "b"], "left_anti"))
        if not untried.isEmpty():
            roots, tried = _joined(roots, _confirmed(docs, sets, untried, k, percent)), tried.unionByName(untried)
        if offers.where("a = b").isEmpty():
            break
    return roots


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80, crowd: int = CROWD) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row`` for every row of ``docs``.

    ``row`` is a hash of id and text by which results can be joined to their documents.

    Documents are linked if their sets of ``k``-word shingles share ``percent`` of their union;
    ``component_id`` is the smallest id linked directly or through others. Documents without
    words (NULL, empty or white space) are linked with nothing. Repeated rows have equal sets and
    one component, NULL ids give way to any other id; other columns of ``docs`` are ignored.
    """
    signed = stored(_signed(docs, k))
    sets = signed.where("n_shingles > 0").groupBy("content").agg(F.min("row").alias("row"), F.max("n_shingles").alias("n_shingles"), F.max("signature").alias("signature"))
    sets = stored(_planted(sets))
    roots = _all_roots(docs, sets, k, percent, crowd)
    rows = stored(_rooted(signed.drop("signature"), roots).select("doc_id", "n_shingles", "root", "row"))
    least = rows.where("n_shingles > 0").groupBy(F.col("root").alias("of")).agg(F.min("doc_id").alias("least"))
    component = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id"))
    return (
        rows.join(least, F.col("root") == F.col("of"), "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), "row")
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "row")
    )


def without_near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one document left of each component, the one of smallest id.

    Of rows repeated in full one stays. Documents without an id go if they are linked with one
    that has an id, and stay otherwise.
    """
    found = stored_alone(lambda: near_duplicates(docs, k, percent))
    facts = found.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("row").alias("different")).first()
    gone = found.where("not kept").select(F.col("row").alias("_row"))
    rest = docs.withColumn("_row", F.xxhash64("doc_id", "text")).join(gone, "_row", "left_anti")
    return (rest if facts.n == facts.different else rest.dropDuplicates(["_row"])).drop("_row")


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, on three-word shingles at 85%."""
    return near_duplicates(read(spark, tables_dir, "documents"), k=3, percent=85).drop("row")
