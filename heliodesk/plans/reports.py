"""The report for each way the dashboard selects notes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliodesk.functions.expressions import default_date_range, parse_day, today_utc
from heliodesk.operators import filters
from heliodesk.plans.report import report
from heliodesk.plans.selections import one_of, selected_report
from heliodesk.sources.tables import Tables

# The earliest date the dashboard lets a user pick.
FIRST_PICKABLE_DAY = dt.date(2018, 1, 1)


def report_date_range(tables: Tables, start_date, end_date, today=None) -> DataFrame:
    """Notes strictly between the midnights of ``start_date`` and ``end_date``.

    A missing bound takes the default range relative to ``today``.
    """
    return report(tables, filters.contained_in(start_date, end_date, today))


def report_default_range(
    tables: Tables, today=None, start_offset: int = 7, end_offset: int = 1
) -> DataFrame:
    """The default range: ``start_offset`` days before ``today`` to ``end_offset`` days before.

    The dashboard uses seven and one; a wider view (thirty and zero) is the same report with
    other offsets. Bounds are exclusive, so work ending on the last day itself is left out.
    """
    lo, hi = default_date_range(today, start_offset, end_offset)
    return report(tables, filters.contained_in(lo, hi))


def report_trailing(tables: Tables, as_of=None, days: int = 7) -> DataFrame:
    """Notes strictly inside the ``days`` before ``as_of``; the start-up snapshot."""
    return report(tables, filters.trailing(as_of, days))


def report_calendar(
    tables: Tables, first_month: int, last_month: int, years: Iterable[int], group: str | None
) -> DataFrame:
    """Notes whose start and end months lie in a month range, started in ``years``, one group."""
    return selected_report(tables, filters.in_calendar(first_month, last_month, years), one_of("group", group))


def report_full_range(tables: Tables, today=None) -> DataFrame:
    """Every note from the first pickable day to the midnight beginning ``today``."""
    day = parse_day(today, "today") or today_utc()
    return report(tables, filters.contained_in(FIRST_PICKABLE_DAY, day))


def report_labeled(rows: DataFrame) -> DataFrame:
    """Report columns renamed to their business labels, in the dashboard's display order."""
    from heliodesk.schemas import DISPLAY_ORDER, REPORT_LABELS

    labelled = rows.select(*[F.col(f"`{c}`").alias(label) for c, label in REPORT_LABELS.items()])
    return labelled.select(*[F.col(f"`{label}`") for label in DISPLAY_ORDER])
