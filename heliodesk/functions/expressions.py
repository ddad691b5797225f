"""Column expressions shared by the report and its operators.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
Calendar functions follow the session time zone; the jobs in :mod:`heliodesk.plans.jobs` run
with the session zone set to UTC, so days, months and years are UTC ones.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First name, one space, last name, unchanged; NULL when either part is NULL."""
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(first, F.lit(" "), last)


def component_label(raw: str | Column = "invertername") -> Column:
    """Display label of an inverter name: the empty name means the whole plant."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.when(raw == "", F.lit("Plant")).otherwise(raw)


def day_of(ts: str | Column) -> Column:
    """Calendar day of a timestamp in the session time zone."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def earliest_pick(value: str | Column, order: str | Column) -> Column:
    """Aggregate: the non-NULL ``value`` with the least ``order``, ties to the smaller value.

    Returned as ``struct<o, v>`` so that picks taken on parts of the data can be combined by
    taking the minimum again (telemetry per day first, then per note). NULL ``order`` sorts
    first. The result is NULL when every value is NULL. Use :func:`picked` to unwrap it.
    """
    value = F.col(value) if isinstance(value, str) else value
    order = F.col(order) if isinstance(order, str) else order
    return F.min(F.when(value.isNotNull(), F.struct(order.alias("o"), value.alias("v"))))


def repick(pick: str | Column) -> Column:
    """Aggregate: combine partial picks made by :func:`earliest_pick`."""
    return F.min(F.col(pick) if isinstance(pick, str) else pick)


def picked(pick: str | Column) -> Column:
    """The value inside a pick struct."""
    return (F.col(pick) if isinstance(pick, str) else pick).getField("v")


def parse_day(value: dt.date | str | None, what: str = "date") -> dt.date | None:
    """Accept a calendar date or its ISO text ``YYYY-MM-DD``; reject anything else.

    ``None`` passes through so that callers can apply their default.
    """
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        raise ValueError(f"{what} must be a calendar date, not a date and time: {value!r}")
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        text = value.strip()
        if len(text) == 10 and text[4] == "-" and text[7] == "-":
            try:
                return dt.date.fromisoformat(text)
            except ValueError:
                pass
    raise ValueError(f"{what} must be a date written YYYY-MM-DD, got {value!r}")


def parse_instant(value: dt.datetime | str | None, what: str = "instant") -> dt.datetime | None:
    """Accept an aware or UTC-naive datetime, or ISO text; the result is aware, in UTC."""
    if value is None:
        return None
    if isinstance(value, str):
        try:
            value = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
        except ValueError as exc:
            raise ValueError(f"{what} must be an ISO date and time, got {value!r}") from exc
    if not isinstance(value, dt.datetime):
        raise ValueError(f"{what} must be a date and time, got {value!r}")
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def midnight(day: dt.date) -> Column:
    """Timestamp literal of the UTC midnight that begins ``day``."""
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=UTC))


def instant(value: dt.datetime) -> Column:
    """Timestamp literal of an aware datetime."""
    return F.lit(value)


def today_utc() -> dt.date:
    """The current UTC date."""
    return dt.datetime.now(UTC).date()


def now_utc() -> dt.datetime:
    """The current instant, in UTC."""
    return dt.datetime.now(UTC)


def default_date_range(
    today: dt.date | str | None = None, start_offset: int = 7, end_offset: int = 1
) -> tuple[dt.date, dt.date]:
    """The dashboard's default range: ``today - start_offset`` to ``today - end_offset`` days."""
    day = parse_day(today, "today") or today_utc()
    return day - dt.timedelta(days=start_offset), day - dt.timedelta(days=end_offset)


def trailing_bounds(
    as_of: dt.datetime | str | None = None, days: int = 7
) -> tuple[dt.datetime, dt.datetime]:
    """``as_of - days`` (same time of day) and ``as_of``; ``as_of`` defaults to now."""
    end = parse_instant(as_of, "as_of") or now_utc()
    return end - dt.timedelta(days=days), end


def as_list(values: str | Iterable[str] | None) -> list[str] | None:
    """A selection given as one string or several; ``None`` stays ``None`` (no filter)."""
    if values is None:
        return None
    if isinstance(values, str):
        return [values]
    return list(values)
