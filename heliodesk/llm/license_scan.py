"""License texts and mentions found by diagonal voting.

All rolling hashes of :data:`K` consecutive words are joined with the positions of the same hashes
in a short list of license phrases. Hits of one phrase at a constant offset (a diagonal) belong to
one occurrence; neighbouring diagonals, where a word was added or left out, are merged. A hit counts only
if its words are the phrase's own, and a span only if such hits cover enough of the phrase's words
and those that tell similar licenses apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliodesk.llm.storage import read
from heliodesk.llm.text import grams

K = 3
ENOUGH = 0.8  # share of a phrase's words that must stand in a span, in runs of at least K
DRIFT = 2  # words by which neighbouring diagonals may differ

# Phrases that must be found word for word, with their labels.
EXACT_PHRASES = [
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
]
PUBLISHED = "as published by the free software foundation"
# Longer passages, found also with small changes, and the runs of K words that must stand in them.
PASSAGES = [
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit", []),
    ("unless required by applicable law or agreed to in writing software distributed under the license", "apache-2", []),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd", []),
    ("permission to use copy modify and or distribute this software for any purpose", "isc", []),
    ("under the gnu general public license version 3", "gpl-3", ["gnu general public", "license version 3"]),
    ("under the gnu general public license version 2", "gpl-2", ["gnu general public", "license version 2"]),
    (f"gnu general public license {PUBLISHED} either version 3 of the license", "gpl-3", ["gnu general public", "either version 3"]),
    (f"gnu general public license {PUBLISHED} either version 2 of the license", "gpl-2", ["gnu general public", "either version 2"]),
    ("under the gnu lesser general public license", "lgpl", ["gnu lesser general"]),
    (f"gnu lesser general public license {PUBLISHED}", "lgpl", ["gnu lesser general"]),
    ("subject to the terms of the mozilla public license", "mpl", ["the mozilla public"]),
]


def _words(text: Column) -> Column:
    """Lower-case runs of digits, letters and non-ASCII characters; none for NULL."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    apart = F.trim(F.regexp_replace(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    return F.when(apart != "", F.split(apart, " ")).otherwise(F.array().cast("array<string>"))


def _runs(words: Column) -> Column:
    """Every run of :data:`K` words with its hash."""
    return F.transform(grams(words, K), lambda gram, i: F.struct(gram.alias("gram"), F.slice(words, i + 1, K).alias("run")))


def phrase_positions(spark: SparkSession) -> DataFrame:
    """Every run of every phrase: ``phrase``, ``at``, ``gram``, ``run``, and the phrase's ``length``,
    ``label``, ``exact`` and ``needed`` runs."""
    phrases = [(i, p, label, True, []) for i, (p, label) in enumerate(EXACT_PHRASES)]
    phrases += [(len(EXACT_PHRASES) + i, p, label, False, needed) for i, (p, label, needed) in enumerate(PASSAGES)]
    table = spark.createDataFrame(phrases, "phrase int, text string, label string, exact boolean, needed array<string>")
    words = table.withColumn("words", _words(F.col("text")))
    runs = words.select("phrase", "label", "exact", "needed", F.size("words").alias("length"), F.posexplode(_runs(F.col("words"))).alias("at", "own"))
    return runs.select("phrase", "label", "exact", "needed", "length", "at", F.col("own.gram").alias("gram"), F.col("own.run").alias("own"))


def license_spans(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with the license spans found in it.

    ``spans`` holds structs of ``start`` (word number from 0), ``label``, ``share`` of the phrase
    found, and ``exact`` for phrases found word for word that must be. Empty and NULL texts have no
    words and no spans. Repeated rows and NULL ids give one row each; other columns are ignored.
    """
    split = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), _words(F.col("text")).alias("words"))
    # Each document also sends a row of its own (position -1), so that one pass also returns
    # documents without a hit.
    itself = F.array(F.struct(F.lit(0).cast("long").alias("gram"), F.array().cast("array<string>").alias("run")))
    hashes = split.select("doc_id", "row", F.size("words").cast("long").alias("n_words"), F.posexplode(F.concat(itself, _runs(F.col("words")))).alias("place", "found"))
    hashes = hashes.select("doc_id", "row", "n_words", "place", "found.gram", "found.run")
    own = docs.sparkSession.range(1).selectExpr(
        "-1 phrase", "'' label", "false exact", "cast(array() as array<string>) needed", "0 length", "0 at", "0L gram", "cast(array() as array<string>) own"
    )
    phrases = F.broadcast(phrase_positions(docs.sparkSession).unionByName(own))  # a few hundred rows
    hits = hashes.join(phrases, "gram").where("run = own and (phrase = -1) = (place = 0)")
    phrase = ["row", "doc_id", "n_words", "phrase", "label", "exact", "needed", "length"]
    diagonals = hits.groupBy(*phrase, (F.col("place") - 1 - F.col("at")).alias("start")).agg(
        F.collect_set("at").alias("places"), F.collect_set(F.array_join("run", " ")).alias("runs")
    )
    order = Window.partitionBy("row", "phrase").orderBy("start")
    drift = F.when(F.col("exact"), 0).otherwise(DRIFT)
    fresh = F.coalesce(F.col("start") - F.lag("start").over(order) > drift, F.lit(True))
    spans = (
        diagonals.withColumn("fresh", fresh.cast("int"))
        .withColumn("span", F.sum("fresh").over(order))
        .groupBy(*phrase, "span")
        .agg(F.min("start").cast("long").alias("start"), F.flatten(F.collect_list("places")).alias("places"), F.flatten(F.collect_list("runs")).alias("runs"))
    )
    covered = F.size(F.array_distinct(F.flatten(F.transform("places", lambda at: F.sequence(at, at + K - 1)))))
    spans = spans.withColumn("share", F.when(F.col("length") > 0, covered / F.col("length")))
    good = (F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(ENOUGH)) & (F.size(F.array_except("needed", "runs")) == 0)
    return spans.groupBy("row", "doc_id", "n_words").agg(
        F.sort_array(F.collect_list(F.when(good, F.struct(F.greatest("start", F.lit(0)).alias("start"), "label", "share", "exact")))).alias("spans")
    ).drop("row")


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's license labels and where the exact phrases stand."""
    found = license_spans(read(spark, tables_dir, "documents"))
    exact = F.filter("spans", lambda s: s["exact"])
    joined = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(exact, lambda s: s["start"])
    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(exact).alias("base_labels"), joined(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )
