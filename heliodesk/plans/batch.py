"""Backfills: the report for every calendar week or month of a span, in one pass.

Running the report once per week would read and shuffle the inputs once per week. Instead each
note is tagged with the periods it qualifies for and the report is computed once. All rows of
an intervention share its start and end, so they qualify for the same periods, and an
intervention's report rows are identical in each of its periods; the tags are therefore
attached to the finished report rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliodesk.functions.expressions import UTC, parse_day
from heliodesk.plans.report import report
from heliodesk.sources.tables import Tables


def _monday_on_or_before(day: dt.date) -> dt.date:
    return day - dt.timedelta(days=day.weekday())


def qualifying_weeks(start: Column, end: Column, first_monday: dt.date, last_monday: dt.date) -> Column:
    """Mondays ``w`` in ``[first_monday, last_monday]`` with ``start > w`` and ``end < w + 7 days``.

    Candidates run from the Monday on or after ``end - 7 days`` to the Monday on or before
    ``start``, clipped to the span, so the array never exceeds the span's weeks and is empty
    for open notes.
    """
    lo = F.greatest(F.next_day(F.date_sub(F.to_date(end), 8), "Mon"), F.lit(first_monday))
    hi = F.least(F.to_date(F.date_trunc("week", start)), F.lit(last_monday))
    candidates = F.when(
        end.isNotNull() & start.isNotNull() & (lo <= hi),
        F.sequence(lo, hi, F.expr("INTERVAL 7 DAYS")),
    ).otherwise(F.array().cast("array<date>"))
    return F.filter(
        candidates,
        lambda w: (start > w.cast("timestamp")) & (end < F.date_add(w, 7).cast("timestamp")),
    )


def mondays(first_monday, last_monday) -> list[str]:
    """The weeks of a span by their ISO dates."""
    first, last = parse_day(first_monday, "first_monday"), parse_day(last_monday, "last_monday")
    return [(first + dt.timedelta(days=i)).isoformat() for i in range(0, (last - first).days + 1, 7)]


def report_weekly(tables: Tables, first_monday, last_monday) -> DataFrame:
    """The range report of every Monday-to-Monday week in the span, tagged ``week_start``."""
    first, last = parse_day(first_monday, "first_monday"), parse_day(last_monday, "last_monday")
    if first.weekday() != 0 or last.weekday() != 0:
        raise ValueError("weeks start on Mondays")
    start, end = F.col("startdatetime"), F.col("enddatetime")
    covering = (start > F.lit(dt.datetime(first.year, first.month, first.day, tzinfo=UTC))) & (
        end < F.lit(dt.datetime(last.year, last.month, last.day, tzinfo=UTC) + dt.timedelta(days=7))
    )
    where = covering & (F.size(qualifying_weeks(start, end, first, last)) > 0)
    rows = report(tables, where)
    return rows.withColumn(
        "week_start",
        F.explode(qualifying_weeks(F.col("epoch"), F.col("closind_date"), first, last)),
    )


def report_monthly(tables: Tables) -> DataFrame:
    """The calendar report of every month, all groups, tagged ``report_year``/``report_month``.

    A note belongs to month ``m`` of year ``y`` when its start and end both fall in month ``m``
    and it starts in year ``y``: exactly the month and year of its start, when the end has the
    same month number.
    """
    start, end = F.col("startdatetime"), F.col("enddatetime")
    rows = report(tables, F.month(start) == F.month(end))
    return rows.withColumn("report_year", F.year("epoch")).withColumn(
        "report_month", F.month("epoch")
    )
