"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents the next one works on;
the last returns their token ids. :func:`run` applies all stages to the ``documents`` table.

All stages take NULL texts for empty ones and keep further columns as they are, whatever their
names. An empty table gives an empty one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliodesk.llm import fair_mix, lsh_forest, quality_classifier, suffix_dedup, word_pieces
from heliodesk.llm.storage import in_small_batches, read, stored_alone


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, doesn't reject.

    Empty texts are judged like any other, and repeated rows alike.
    """
    in_small_batches(spark)
    trees = quality_classifier.train_on_tables(spark, tables_dir, read(spark, tables_dir, "documents"))
    own = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("own"))
    return quality_classifier.score(own, trees).where(F.col("score") >= quality_classifier.THRESHOLD).select("own.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group, on five-word shingles at 80%.

    Of repeated rows one stays. Texts without words are no one's duplicates.
    """
    in_small_batches(spark)
    return lsh_forest.without_near_duplicates(docs, k=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the later copies of passages of 200 bytes and more.

    Documents of which nothing is left go; those that were empty before stay.
    """
    in_small_batches(spark)
    return suffix_dedup.without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """As many words as there are, with sources at their target weights and in mixed order.

    Texts without words are left out. Repeated rows are taken alike.
    """
    return fair_mix.mixed_documents(docs, share=1.0)


def encode_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id`` and token ids, once for every time that the mix takes a document.

    Empty texts have no ids.
    """
    in_small_batches(spark)
    return word_pieces.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mix", mix_sources),
    ("encode", encode_text),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each one's result written before the next reads it.

    What a stage read and stored on its way is removed once its result is written.
    """

    def after(number: int) -> DataFrame:
        stage = STAGES[number - 1][1]
        docs = stored_alone(lambda: after(number - 1)) if number > 1 else read(spark, tables_dir, "documents")
        return stage(spark, docs, tables_dir)

    return after(len(STAGES))
