"""Reference SQL kept beside the queries it states.

Each ``.sql`` file states what one query returns, directly and without the plan's
optimisations, in DuckDB's dialect over the source tables registered under their own names.
Placeholders are written ``${name}``. The tests run these statements on the same data and
compare their rows with the Spark queries.
"""

from __future__ import annotations

from importlib import resources
from string import Template


def statement(package: str, name: str, **params: str) -> str:
    """The SQL text of ``<package>/<name>.sql`` with its placeholders filled in."""
    text = resources.files(package).joinpath(f"{name}.sql").read_text()
    return Template(text).substitute(**params)


def utc_literal(value: str) -> str:
    """A DuckDB timestamp-with-zone literal for an ISO date or date-time taken as UTC."""
    text = value.replace("T", " ").replace("+00:00", "").replace("Z", "")
    if len(text) == 10:
        text += " 00:00:00"
    return f"TIMESTAMPTZ '{text}+00'"


def report_sql(note_filter: str) -> str:
    """The report for notes passing ``note_filter``."""
    return _from_versions("report", note_filter)


def pick_measures_sql() -> str:
    """One picked value per measure for each version of every note."""
    return _from_versions("pick_measures", "TRUE")


def _from_versions(name: str, note_filter: str) -> str:
    versions = plan_sql("note_versions", note_filter=note_filter)
    return plan_sql(name, versions=versions, memberships=plan_sql("memberships"))


def range_filter(start_date: str, end_date: str) -> str:
    """Note predicate of strict containment between two UTC midnights."""
    return (
        f"startdatetime > {utc_literal(start_date)} "
        f"AND enddatetime < {utc_literal(end_date)}"
    )


def trailing_filter(as_of: str, days: int) -> str:
    """Note predicate of strict containment in the ``days`` before ``as_of``."""
    return (
        f"startdatetime > {utc_literal(as_of)} - INTERVAL {24 * int(days)} HOUR "
        f"AND enddatetime < {utc_literal(as_of)}"
    )


def calendar_filter(first_month: int, last_month: int, years: list[int]) -> str:
    """Note predicate of a month range for start and end and a set of start years."""
    listed = ", ".join(str(int(y)) for y in years) or "NULL"
    return (
        f"month(timezone('UTC', startdatetime)) BETWEEN {int(first_month)} AND {int(last_month)} "
        f"AND month(timezone('UTC', enddatetime)) BETWEEN {int(first_month)} AND {int(last_month)} "
        f"AND year(timezone('UTC', startdatetime)) IN ({listed})"
    )


def text_literal(value: str) -> str:
    """A SQL text literal with quotes doubled."""
    return "'" + value.replace("'", "''") + "'"


def weekly_report_sql(first_monday: str, last_monday: str) -> str:
    """The range report of each Monday-to-Monday week, one statement per week, unioned."""
    import datetime as dt

    day = dt.date.fromisoformat(first_monday)
    last = dt.date.fromisoformat(last_monday)
    parts = []
    while day <= last:
        week_end = day + dt.timedelta(days=7)
        body = report_sql(range_filter(day.isoformat(), week_end.isoformat()))
        parts.append(f"SELECT *, DATE '{day.isoformat()}' AS week_start FROM ({body})")
        day = week_end
    return "\nUNION ALL\n".join(parts)


def monthly_report_sql(years: list[int]) -> str:
    """The calendar report of each month of ``years``, all groups, unioned."""
    parts = []
    for year in years:
        for month in range(1, 13):
            body = report_sql(calendar_filter(month, month, [year]))
            parts.append(
                f"SELECT *, CAST({int(year)} AS INTEGER) AS report_year, "
                f"CAST({month} AS INTEGER) AS report_month FROM ({body})"
            )
    return "\nUNION ALL\n".join(parts)


def operator_sql(name: str, **params: str) -> str:
    """A statement kept beside the operators."""
    return statement("heliodesk.operators", name, **params)


def plan_sql(name: str, **params: str) -> str:
    """A statement kept beside the plans."""
    return statement("heliodesk.plans", name, **params)


def order_clause(columns: list[str], first: str, ascending: bool) -> str:
    """ORDER BY one column (NULLs last), ties broken by the others ascending, binary text order.

    Measures are ordered rounded to 6 places: each group's copy of a report row is summed
    separately here, so copies may differ in the last bit.
    """
    text = {"plant", "group", "assignee_name", "inverter_name", "comment", "reason_code",
            "description"}
    measures = {"irradiation_validated", "capacity_operational", "pr_operational",
                "energy_validated"}

    def term(column: str, asc: bool) -> str:
        collate = ' COLLATE "binary"' if column in text else ""
        key = f'round("{column}", 6)' if column in measures else f'"{column}"{collate}'
        return f'{key} {"ASC" if asc else "DESC"} NULLS LAST'

    return ", ".join([term(first, ascending)] + [term(c, True) for c in columns if c != first])


def energy_audit_sql(start_date: str, end_date: str) -> str:
    """The energy audit of the range report."""
    return plan_sql(
        "report_energy_audit", lo=utc_literal(start_date), hi=utc_literal(end_date),
        report=report_sql(range_filter(start_date, end_date)),
    )
