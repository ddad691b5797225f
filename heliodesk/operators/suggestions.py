"""Categories for notes that lack one, learned from the notes that have one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = "".join(filter(str.isspace, map(chr, range(0x3001))))


def _clues(reason: str, component: str) -> Column:
    """What may tell a note's category: structs of ``level``, best first, and ``clue``.

    A note is known by its wording, otherwise by its words, otherwise by its kind of component
    (``INV 29`` is an ``inv``). Notes without wording are first told apart by component.
    """
    wording = F.lower(F.btrim(F.coalesce(reason, F.lit("")), F.lit(SPACES)))
    kind = F.lower(F.regexp_extract(F.coalesce(component, F.lit("")), r"\p{L}+", 0))
    clue = lambda level, name, value: F.struct(F.lit(level).alias("level"), F.concat(F.lit(name), value).alias("clue"))
    words = F.array_distinct(F.regexp_extract_all(wording, F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    worded = F.concat(
        F.array(clue(1, "wording ", F.sha2(wording, 256)), clue(3, "component ", kind)),
        F.transform(words, lambda word: clue(2, "word ", word)),
    )
    blank = F.array(clue(1, "blank at ", kind), clue(2, "blank", F.lit("")), clue(3, "component ", kind))
    return F.when(wording == "", blank).otherwise(worded)


def _exact(value: Column) -> Column:
    """A logarithm as a decimal, whose sums don't depend on the order of the rows."""
    return value.cast("decimal(18,9)")


def suggest_missing_categories(notes: DataFrame, categories: DataFrame) -> DataFrame:
    """``suggested_category`` and ``confidence`` for each reason and component without a category.

    A category's share of all categorised interventions is weighed by how often each clue of the
    note occurs with it. Only the best level of clues that is known at all counts, and only
    categories seen with one of them are suggested, so a wording that always had one category gets
    that one. Interventions count once, whatever their number of days; notes without any known clue
    get the commonest category. Without categorised notes there are no suggestions.
    """
    names = categories.select(F.col("id").alias("monitorsubcategory_id"), F.col("name").alias("category"))
    named = notes.join(names, "monitorsubcategory_id", "left")
    learned = (
        named.filter(F.col("category").isNotNull())
        .select("solarplant_id", "startdatetime", "enddatetime", "reason", "invertername", "category")
        .distinct()
        .select("category", _clues("reason", "invertername").alias("clues"))
    )
    seen = learned.select("category", F.explode(F.concat("clues.clue", F.array(F.lit("any")))).alias("clue"))
    seen = seen.groupBy("clue", "category").agg(F.count(F.lit(1)).alias("n"))
    counts = seen.filter("clue = 'any'").select("category", "n")
    shares = counts.crossJoin(counts.agg(F.sum("n").alias("total"))).select(
        "category", (F.col("n") / F.col("total")).alias("share")
    )  # a row per category
    weights = seen.join(shares, "category").select(
        "clue", "category", "share", _exact(F.log1p(F.col("n") / F.col("share"))).alias("weight")
    )

    open_notes = named.filter(F.col("category").isNull()).select("reason", "invertername").distinct()
    clues = open_notes.select("reason", "invertername", _clues("reason", "invertername").alias("clues"))
    keyed = clues.withColumn("note", F.sha2(F.to_json("clues"), 256))
    known = keyed.select("note", F.inline("clues")).distinct().join(weights, "clue")
    evidence = F.struct(F.sum("weight").cast("double").alias("weight"), "category", F.max("share").alias("share"), F.count(F.lit(1)).alias("clues"))
    levels = known.groupBy("note", "level", "category").agg(evidence.alias("option"))
    levels = levels.groupBy("note", "level").agg(F.array_sort(F.collect_list("option")).alias("options"))  # up to one per category
    best = levels.groupBy("note").agg(F.min_by("options", "level").alias("options"))
    best = best.withColumn("top", F.array_max(F.transform("options", lambda o: F.struct((F.log(o["share"]) + o["weight"]).alias("score"), o["category"].alias("category")))))
    # Words of a note are no independent witnesses, so the chance follows from their mean evidence.
    # Categories never seen with the clues keep their share of all notes.
    clues_seen = F.array_max("options.clues")
    odds = lambda o: o["share"] * F.exp(o["weight"] / clues_seen)
    total = lambda options: F.aggregate(options, F.lit(0.0), lambda sum_, o: sum_ + odds(o))
    others = F.greatest(1 - F.aggregate("options", F.lit(0.0), lambda sum_, o: sum_ + o["share"]), F.lit(0.0))
    chosen = total(F.filter("options", lambda o: o["category"] == F.col("top.category")))
    judged = best.select("note", F.col("top.category").alias("category"), (chosen / (total("options") + others)).alias("confidence"))
    commonest = shares.agg(F.max(F.struct("share", "category")).alias("commonest")).filter("commonest is not null")
    return (
        keyed.join(judged, "note", "left")
        .crossJoin(F.broadcast(commonest))  # one row, or none if nothing is categorised
        .select(
            "reason", "invertername",
            F.coalesce("category", "commonest.category").alias("suggested_category"),
            F.round(F.coalesce("confidence", "commonest.share"), 9).alias("confidence"),
        )
    )
