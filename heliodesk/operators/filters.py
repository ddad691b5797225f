"""Row filters: note-level predicates on dates, and report-level selections.

The note predicates are plain comparisons on the stored timestamp columns, so Spark pushes them
into the Parquet scan (row groups outside the range are skipped). Calendar tests on months or
years wrap the column in a function, which no scan can use; :func:`started_in_years` therefore
adds the covering timestamp range as a second, pushable condition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliodesk.functions.expressions import (
    UTC,
    as_list,
    default_date_range,
    instant,
    midnight,
    parse_day,
    trailing_bounds,
)


def _start() -> Column:
    return F.col("startdatetime")


def _end() -> Column:
    return F.col("enddatetime")


def contained_in(start_date: dt.date | str | None, end_date: dt.date | str | None,
                 today: dt.date | str | None = None) -> Column:
    """Interventions strictly between the midnights beginning ``start_date`` and ``end_date``.

    Both bounds are exclusive and an open intervention (NULL end) never qualifies. A missing
    bound takes the dashboard's default (seven days before ``today`` to the day before).
    """
    lo, hi = parse_day(start_date, "start_date"), parse_day(end_date, "end_date")
    if lo is None or hi is None:
        default_lo, default_hi = default_date_range(today)
        lo, hi = lo or default_lo, hi or default_hi
    return (_start() > midnight(lo)) & (_end() < midnight(hi))


def trailing(as_of: dt.datetime | str | None = None, days: int = 7) -> Column:
    """Interventions strictly inside the ``days`` before ``as_of`` (same time of day)."""
    if days < 0:
        raise ValueError(f"days must not be negative, got {days!r}")
    lo, hi = trailing_bounds(as_of, days)
    return (_start() > instant(lo)) & (_end() < instant(hi))


def months_between(first_month: int, last_month: int) -> Column:
    """Start month and end month both in ``[first_month, last_month]``; the year is ignored."""
    for month in (first_month, last_month):
        if not isinstance(month, int) or not 1 <= month <= 12:
            raise ValueError(f"months are numbered 1 to 12, got {month!r}")
    return F.month(_start()).between(first_month, last_month) & F.month(_end()).between(
        first_month, last_month
    )


def started_in_years(years: Iterable[int] | int) -> Column:
    """Interventions that started in one of ``years`` (or in one year); an empty selection keeps
    nothing."""
    years = sorted({int(y) for y in ([years] if isinstance(years, int) else years)})
    if not years:
        return F.lit(False)
    covering = (_start() >= F.lit(dt.datetime(years[0], 1, 1, tzinfo=UTC))) & (
        _start() < F.lit(dt.datetime(years[-1] + 1, 1, 1, tzinfo=UTC))
    )
    return covering & F.year(_start()).isin(years)


def in_calendar(first_month: int, last_month: int, years: Iterable[int]) -> Column:
    """The calendar selection: a month range for start and end, and a set of start years."""
    return months_between(first_month, last_month) & started_in_years(years)


def filter_date_range(notes: DataFrame, start_date, end_date, today=None) -> DataFrame:
    """Note rows strictly between the midnights of two dates."""
    return notes.filter(contained_in(start_date, end_date, today))


def filter_trailing_days(notes: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Note rows strictly inside the ``days`` before ``as_of``."""
    return notes.filter(trailing(as_of, days))


def filter_month_between(notes: DataFrame, first_month: int, last_month: int) -> DataFrame:
    """Note rows whose start and end months lie in a month range."""
    return notes.filter(months_between(first_month, last_month))


def filter_year_in(notes: DataFrame, years: Iterable[int]) -> DataFrame:
    """Note rows that started in one of ``years``."""
    return notes.filter(started_in_years(years))


def filter_groups(report: DataFrame, groups: str | Iterable[str] | None) -> DataFrame:
    """Report rows of the selected groups, compared exactly (case and spaces matter).

    ``None`` keeps every row, an empty selection keeps none, and a single name is a selection
    of one.
    """
    selected = as_list(groups)
    if selected is None:
        return report
    if not selected:
        return report.filter(F.lit(False))
    return report.filter(F.col("group").isin(selected))


def filter_plant_inverter(report: DataFrame, plants, inverter: str | None) -> DataFrame:
    """Drill down to plants (by name) and one component label, both compared exactly.

    ``plants`` is a name, a list of names, or a one-column DataFrame of names (joined as a
    semi-join, so the selection need not pass through the driver); ``None`` means no plant
    filter and an empty list keeps nothing. ``inverter`` ``None`` means no component filter.
    """
    if isinstance(plants, DataFrame):
        names = plants.select(plants.columns[0]).withColumnRenamed(plants.columns[0], "plant")
        columns = report.columns
        report = report.join(names.distinct(), "plant", "left_semi").select(*columns)
    else:
        selected = as_list(plants)
        if selected is not None:
            report = report.filter(F.col("plant").isin(selected) if selected else F.lit(False))
    if inverter is not None:
        report = report.filter(F.col("inverter_name") == F.lit(inverter))
    return report
