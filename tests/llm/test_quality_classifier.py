"""Held-out accuracy, and scores for rows without usable text or labels."""

import numpy as np

from heliodesk.llm.boosted_trees import fit
from heliodesk.llm.quality_classifier import held_out, score, scored_documents, train
from tests.llm.conftest import prose


def test_trees_learn_a_rule_of_two_features():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(4000, 5))
    y = ((x[:, 1] > 0.3) ^ (x[:, 3] > -0.2)).astype(float)
    trees = fit(x[:3000], y[:3000])
    assert ((trees.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97


def test_held_out_documents_are_told_apart(spark, data_root):
    tables = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    held = scored_documents(spark, tables).where("held_out").join(labels, "doc_id").toPandas()
    assert len(held) > 40
    good, bad = held[held.quality == 1].score.to_numpy(), held[held.quality == 0].score.to_numpy()
    assert (good[:, None] > bad).mean() > 0.95
    assert (held[held.quality == 1].predicted == 1).mean() > 0.97


def test_odd_rows_are_scored(docs, no_docs, spark):
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(None, 1), (3, None), (4, 7)], "doc_id long, label int")
    trees = train(docs, labels)
    scores = [r.score for r in score(docs, trees).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert score(no_docs, train(no_docs, labels)).collect() == []
    assert score(docs, train(docs, labels.where("label = 9"))).first().score == 0.5


def test_held_out_is_a_fifth_by_id(spark):
    import zlib

    rows = spark.range(200).select("id", held_out("id").alias("held")).collect()
    assert all(r.held == (zlib.crc32(str(r.id).encode()) % 5 == 0) for r in rows)
