"""The nightly refresh: everything the dashboard serves, published together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliodesk.functions.expressions import now_utc, parse_instant
from heliodesk.operators import filters, options, quality
from heliodesk.plans import reports
from heliodesk.sinks import publish_together
from heliodesk.sources.tables import Tables

OUTCOMES = ("open", "out of range", *quality.MISSING_LINKS, "reported")


def note_outcomes(tables: Tables, today) -> DataFrame:
    """Every note row with its ``outcome`` in the full report up to ``today``."""
    in_range = F.coalesce(filters.contained_in(reports.FIRST_PICKABLE_DAY, today), F.lit(False))
    outcome = (
        F.when(F.col("enddatetime").isNull(), "open")
        .when(~in_range, "out of range")
        .otherwise(F.coalesce("drop_reason", F.lit("reported")))
    )
    return quality.with_missing_link(tables.monitorcomment, tables).withColumn("outcome", outcome).drop("drop_reason")


def refresh(tables: Tables, path: str, as_of=None) -> DataFrame:
    """Publish ``report``, ``options`` and ``missed_notes`` in one commit; count the outcomes.

    :func:`heliodesk.sinks.read_together` gets all three from one run: that of the latest ``as_of``. A
    run that fails commits nothing, and a rerun takes the place of earlier ones for its ``as_of``.
    """
    instant = parse_instant(as_of, "as_of") or now_utc()
    today = instant.date()
    published = publish_together(
        {
            "report": reports.report_full_range(tables, today),
            "options": options.group_plant_options(reports.report_trailing(tables, instant)),
            "missed_notes": note_outcomes(tables, today).filter(F.col("outcome") != "reported"),
        },
        path,
        instant.isoformat(),
    )
    missed = published["missed_notes"]
    # Reported rows are all note rows less the missed ones; outcomes without rows count 0.
    none = missed.sparkSession.createDataFrame([(o, 0) for o in OUTCOMES], "outcome string, n long")
    counted = (
        none.unionByName(missed.select("outcome", F.lit(1).alias("n")))
        .unionByName(missed.select(F.lit("reported").alias("outcome"), F.lit(-1).alias("n")))
        .unionByName(tables.monitorcomment.select(F.lit("reported").alias("outcome"), F.lit(1).alias("n")))
    )
    return counted.groupBy("outcome").agg(F.sum("n").alias("note_rows"))
