"""Table view operations: column filters, sorting, top-n and paging over any report.

Sorts put NULLs last and break ties on the remaining columns in order, so a sorted report has
one order and pages never overlap. A top-n or a page is planned as Spark's
``TakeOrderedAndProject``: each task keeps its best rows and only those are merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ordering(df: DataFrame, column: str, ascending: bool) -> list[Column]:
    first = F.col(f"`{column}`")
    first = first.asc_nulls_last() if ascending else first.desc_nulls_last()
    rest = [F.col(f"`{c}`").asc_nulls_last() for c in df.columns if c != column]
    return [first, *rest]


def sort_by_column(df: DataFrame, column: str, ascending: bool = True) -> DataFrame:
    """Sort on one chosen column, NULLs last, ties broken by the other columns ascending."""
    if column not in df.columns:
        raise ValueError(f"unknown sort column {column!r}")
    return df.orderBy(*_ordering(df, column, ascending))


def order_newest_first(report: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest report rows, ranked 1..n, latest start first."""
    if n < 0:
        raise ValueError(f"n must not be negative, got {n!r}")
    ordering = _ordering(report, "epoch", ascending=False)
    top = report.orderBy(*ordering).limit(n)
    # The window only ranks the n rows already selected.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*ordering)).cast("bigint"))


def paginate(sorted_df: DataFrame, page: int = 0, page_size: int = 10) -> DataFrame:
    """A zero-based page of an already sorted frame."""
    if page < 0 or page_size <= 0:
        raise ValueError("page must be >= 0 and page_size > 0")
    return sorted_df.offset(page * page_size).limit(page_size)


_COMPARISONS = {
    "=": lambda c, v: c == v,
    "!=": lambda c, v: c != v,
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
}


def column_filter(column: str | Column, op: str, value=None) -> Column:
    """One table-widget filter as a predicate on a column, given by name or as an expression.

    ``=``, ``!=``, ``<``, ``<=``, ``>``, ``>=`` compare with the value; ``contains`` is a
    case-sensitive substring test on the text form; ``datestartswith`` a prefix test on the ISO
    text form; ``is blank`` holds for NULL and ``''``; ``in`` for the values of a list, none if it
    is empty.
    """
    col = F.col(f"`{column}`") if isinstance(column, str) else column
    if op == "in":
        return col.isin(list(value)) if value else F.lit(False)
    if op in _COMPARISONS:
        return _COMPARISONS[op](col, F.lit(value))
    if op == "contains":
        return col.cast("string").contains(str(value))
    if op == "datestartswith":
        return F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss").startswith(str(value)) | col.cast(
            "string"
        ).startswith(str(value))
    if op == "is blank":
        return col.isNull() | (col.cast("string") == "")
    raise ValueError(f"unsupported filter operator {op!r}")


def filter_columns(df: DataFrame, conditions: Iterable[Sequence]) -> DataFrame:
    """Apply ``(column, op, value)`` filters joined by AND."""
    for condition in conditions:
        df = df.filter(column_filter(*condition))
    return df


def report_view(
    report: DataFrame,
    conditions: Iterable[Sequence] = (),
    sort: tuple[str, bool] | None = None,
    page: int = 0,
    page_size: int = 10,
) -> DataFrame:
    """A filtered, sorted page of the report, as the dashboard's table shows it."""
    column, ascending = sort or ("epoch", False)
    return paginate(sort_by_column(filter_columns(report, conditions), column, ascending), page,
                    page_size)

