"""Exact top-k search by inner product with a pivot-distance index.

Vectors get one more component that makes all their lengths equal; then the largest inner product
is the smallest distance, and the triangle inequality holds. The index keys every vector by its
nearest pivot and its distance to it, and sorts by both, so that a run of rows is a ring around a
pivot. A query visits rings by their least possible distance and stops when that exceeds the
distance of its k-th best vector so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliodesk.llm.storage import read, stored

PIVOTS = 64
SAMPLE = 4096  # vectors from which pivots and first bounds are taken; all vectors are indexed
QUERIES_AT_ONCE = 4096  # queries sent to every task together
ROWS_PER_TASK = 32_768
RING = 256  # rows
SLACK = 1e-6  # relative: rounding of distances must not hide a tie


def whole_vectors(table: DataFrame, id_column: str, vector_column: str, scale: int = 256) -> DataFrame:
    """``id`` and ``vector`` with every component x as the integer floor(``scale`` * x).

    Vectors that are NULL or hold a NULL or non-finite component are left out. Shorter vectors
    count as if filled up with zeros. Of rows that share an id, the smallest vector stands.
    """
    x = F.col(vector_column)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    scaled = F.transform(x, lambda v: F.floor(F.lit(scale) * v.cast("double")).cast("long"))
    vectors = table.where(x.isNotNull() & finite & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), scaled.alias("vector")
    )
    return vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _matrix(vectors, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out




class _Pivots:
    """Pivots and the distances to them, for vectors of at most ``longest`` length."""

    def __init__(self, vectors: np.ndarray, longest: float):
        self.vectors, self.square = vectors, longest
        self.extra = np.sqrt(np.maximum(0, longest - (vectors**2).sum(1)))

    def to_rows(self, x: np.ndarray) -> np.ndarray:
        extra = np.sqrt(np.maximum(0, self.square - (x**2).sum(1)))
        return np.sqrt(np.maximum(0, 2 * (self.square - x @ self.vectors.T - extra[:, None] * self.extra)))

    def to_queries(self, q: np.ndarray) -> np.ndarray:
        return self.distance(q, q @ self.vectors.T)

    def distance(self, q: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Distance of each query to a vector of the given score."""
        return np.sqrt(np.maximum(0, (q**2).sum(1)[:, None] + self.square - 2 * scores))


def _build(vectors: DataFrame, pivots: _Pivots, width: int, rows: int) -> DataFrame:
    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            away = pivots.to_rows(_matrix(batch["vector"], width))
            yield batch.assign(pivot=away.argmin(1).astype("int32"), away=away.min(1) if len(away) else [])

    index = vectors.mapInPandas(keyed, "id long, vector array<long>, pivot int, away double")
    return stored(index.repartitionByRange(rows // ROWS_PER_TASK + 1, "pivot", "away", "id").sortWithinPartitions("pivot", "away"))


def _search(index: DataFrame, queries: pd.DataFrame, start: np.ndarray, pivots: _Pivots, width: int, k: int) -> DataFrame:
    """The ``k`` best rows of each index partition for each query, if they can be among the best."""
    query_ids, q = queries["id"].to_numpy(), _matrix(queries["vector"], width)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = pd.concat(list(batches) or [pd.DataFrame({"id": [], "vector": [], "pivot": [], "away": []})])
        ids, x = table["id"].to_numpy(np.int64), _matrix(table["vector"], width)
        of, away = table["pivot"].to_numpy(int), table["away"].to_numpy(float)
        cuts = np.unique(np.concatenate([np.arange(0, len(x), RING), np.flatnonzero(np.diff(of)) + 1, [len(x)]])).astype(int)
        rings = list(zip(cuts[:-1], cuts[1:]))
        if not rings:
            return
        to_pivot = pivots.to_queries(q)
        least = np.stack([np.maximum(to_pivot[:, of[a]] - away[a:b].max(), away[a:b].min() - to_pivot[:, of[a]]) for a, b in rings])
        top_scores = np.repeat(start[:, None], k, 1)
        top_ids = np.full((len(q), k), np.iinfo(np.int64).max)  # places that still only hold the bound
        reach = pivots.distance(q, top_scores)[:, -1]
        for ring in least.min(1).argsort():
            a, b = rings[ring]
            near = np.flatnonzero(least[ring] <= reach * (1 + SLACK) + SLACK)
            if len(near) == 0:
                continue
            scores = q[near] @ x[a:b].T
            scores[query_ids[near][:, None] == ids[a:b]] = -np.inf
            scores = np.hstack([top_scores[near], scores])
            among = np.hstack([top_ids[near], np.broadcast_to(ids[a:b], (len(near), b - a))])
            best = np.lexsort((among, -scores), axis=1)[:, :k]
            top_scores[near], top_ids[near] = np.take_along_axis(scores, best, 1), np.take_along_axis(among, best, 1)
            reach[near] = pivots.distance(q[near], top_scores[near])[:, -1]
        found = (top_ids != np.iinfo(np.int64).max) & np.isfinite(top_scores)
        yield pd.DataFrame({"query_id": np.repeat(query_ids, k)[found.ravel()], "id": top_ids[found], "score": top_scores[found].astype(np.int64)})

    return index.mapInPandas(visit, "query_id long, id long, score long")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each row of ``queries``, the ``k`` rows of ``vectors`` of highest inner product.

    Both hold ``id`` and an integer ``vector``; a query's own id is no candidate, and ties go to the
    smaller id. Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``. Scores are exact below
    2**53. Queries go to the tasks in slices of about :data:`QUERIES_AT_ONCE`.
    """
    spark = vectors.sparkSession
    square = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v.cast("double") * v)
    facts = vectors.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("width"), F.max(square).alias("longest")).first()
    if not facts.n:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    sample = vectors.orderBy(F.xxhash64("id")).limit(SAMPLE).toPandas()
    known = _matrix(sample["vector"], facts.width)
    pivots = _Pivots(known[:PIVOTS], facts.longest)
    index = _build(vectors, pivots, facts.width, facts.n)
    slices, found = queries.count() // QUERIES_AT_ONCE + 1, None
    for i in range(slices):
        part = queries.where(F.pmod(F.xxhash64("id"), F.lit(slices)) == i).toPandas()
        scores = _matrix(part["vector"], facts.width) @ known.T
        scores[part["id"].to_numpy()[:, None] == sample["id"].to_numpy()] = -np.inf
        # The k-th best of the sample bounds the search; only better or equal rows are returned.
        start = np.sort(scores, 1)[:, -k] - 0.5 if len(sample) > k else np.full(len(part), -np.inf)
        more = _search(index, part, start, pivots, facts.width, k)
        found = more if found is None else found.unionByName(more)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth vector."""
    vectors = stored(whole_vectors(read(spark, tables_dir, "embeddings"), "vec_id", "embedding"))
    return nearest(vectors, vectors.where("id % 50 = 0"), 5).withColumnRenamed("id", "vec_id")
