"""Quality rules as a bitmask ledger: every rule is evaluated once, policies are applied later.

The ledger keeps, for each document, the measurements and one bit per failed rule. A policy is a
versioned set of rules; whether a document passes it is one bitwise AND, so new policies and the
effect of leaving a rule out are computed from the ledger without reading texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliodesk.llm.storage import read
from heliodesk.llm.text import grams, words

# A document fails a rule when its condition holds. A rule's position is its bit; append only.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "mostly_capitals": "2 * n_capitals > word_chars",
}


@dataclass(frozen=True)
class Policy:
    """A named version of the rules that decide."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE_POLICY = Policy("base-1", ("few_words", "repeated_phrases"))
FULL_POLICY = Policy("full-1", tuple(RULES))


def _repeated_words(sorted_triples: Column) -> Column:
    """Words covered by triples that occur more than once, from (hash ``h``, place ``i``) in order."""
    same = lambda x, other: x["h"].eqNullSafe(F.get(sorted_triples, other)["h"])
    twice = F.filter(sorted_triples, lambda x, i: same(x, i - 1) | same(x, i + 1))
    return F.aggregate(
        F.sort_array(F.transform(twice, lambda x: x["i"])),
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda total, at: F.struct(
            (total["n"] + F.least(F.lit(3), at - total["last"])).alias("n"), at.alias("last")
        ),
        lambda total: total["n"],
    )


def measure(docs: DataFrame) -> DataFrame:
    """The measurements of every row of ``docs`` (``doc_id``, ``text``); other columns are ignored.

    A NULL or empty text has no words, lines or symbols: all its measurements are 0.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "doc_id",
        text.alias("text"),
        words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"),
    )
    # Each array is a column of its own before functions look into it, so that it is built once.
    in_order = F.sort_array(F.transform("triples", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    all_differ = F.size(F.array_distinct("triples")) == F.size("triples")
    triples = split.withColumn("triples", grams(F.col("words"), 3)).withColumn(
        "sorted", F.when(~all_differ, in_order)
    )
    n = lambda column: column.cast("long")
    return triples.select(
        "doc_id",
        n(F.size("words")).alias("n_words"),
        n(F.char_length(F.array_join("words", ""))).alias("word_chars"),
        n(F.regexp_count("text", F.lit(r"[#*$%&|<>]"))).alias("n_symbols"),
        n(F.size("lines")).alias("n_lines"),
        n(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        n(F.coalesce(_repeated_words(F.col("sorted")), F.lit(0))).alias("n_repeat_words"),
        n(F.regexp_count("text", F.lit("[A-Z]"))).alias("n_capitals"),
    )


def ledger(docs: DataFrame) -> DataFrame:
    """Measurements plus ``failures``: bit i is set when the document fails rule i."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measure(docs).withColumn("failures", failures.cast("long"))


def fails(policy: Policy) -> Column:
    """Whether a ledger row fails any rule of ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) != 0


def ablation(entries: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of ``policy`` does: documents failing it, and documents it alone rejects.

    One row per rule: ``version``, ``rule``, ``failing`` and ``only_this`` (documents that would be
    kept without the rule). Documents are first counted per failure mask.
    """
    masks = entries.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("mask")).count()
    rules = F.explode(
        F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(Policy("", (r,)).mask).alias("bit")) for r in policy.rules])
    )
    counted = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
    return (
        masks.select("mask", "count", rules.alias("r"))
        .groupBy(F.lit(policy.version).alias("version"), F.col("r.rule").alias("rule"))
        .agg(
            counted(F.col("mask").bitwiseAND(F.col("r.bit")) != 0).alias("failing"),
            counted(F.col("mask") == F.col("r.bit")).alias("only_this"),
        )
    )


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measurements and whether it passes the base and the full policy."""
    return ledger(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails(BASE_POLICY).alias("base_failed"), (~fails(FULL_POLICY)).alias("kept"), "failures",
    )
