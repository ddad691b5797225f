"""Start-up snapshots of the trailing report, and the difference between two of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliodesk.functions.expressions import instant, parse_instant, trailing_bounds
from heliodesk.plans.report import report
from heliodesk.sinks import publish_and_read
from heliodesk.sources.tables import Tables


def trailing_snapshot(tables: Tables, as_of, days: int = 7) -> DataFrame:
    """The trailing report for ``as_of`` tagged with ``snapshot_at = as_of``."""
    moment = parse_instant(as_of, "as_of")
    lo, hi = trailing_bounds(moment, days)
    rows = report(tables, (F.col("startdatetime") > instant(lo)) & (F.col("enddatetime") < instant(hi)))
    return rows.withColumn("snapshot_at", instant(moment))


def store_trailing_snapshot(
    tables: Tables, snapshots_path: str, as_of, days: int = 7
) -> DataFrame:
    """Compute the snapshot for ``as_of``, store it and return its rows as stored.

    Every instant has a versioned table of its own below ``snapshots_path``, so rerunning the same
    ``as_of`` replaces its rows, also by none, and leaves the other snapshots alone.
    """
    moment = parse_instant(as_of, "as_of")
    path = f"{snapshots_path}/as_of={moment:%Y%m%dT%H%M%S%f%z}"
    return publish_and_read(trailing_snapshot(tables, moment, days), path)


def report_snapshot_diff(tables: Tables, old_as_of, new_as_of, days: int = 7) -> DataFrame:
    """Report rows added and removed between the trailing snapshots at two instants.

    An intervention's report rows depend only on its own notes, which all share its start and
    end, so a row belongs to a snapshot exactly when its start and end lie in that window. The
    report is therefore computed once for the union of both windows and each row is tagged by
    window; rows in only the new window are ``added``, rows in only the old one ``removed``.
    Identical rows move together, so the result is the multiset difference.
    """
    old_lo, old_hi = trailing_bounds(old_as_of, days)
    new_lo, new_hi = trailing_bounds(new_as_of, days)
    start, end = F.col("startdatetime"), F.col("enddatetime")

    def inside(lo, hi, s, e):
        return (s > instant(lo)) & (e < instant(hi))

    either = inside(old_lo, old_hi, start, end) | inside(new_lo, new_hi, start, end)
    rows = report(tables, either)
    in_old = inside(old_lo, old_hi, F.col("epoch"), F.col("closind_date"))
    in_new = inside(new_lo, new_hi, F.col("epoch"), F.col("closind_date"))
    change = F.when(in_new & ~in_old, F.lit("added")).when(in_old & ~in_new, F.lit("removed"))
    return rows.withColumn("change", change).filter(F.col("change").isNotNull())
