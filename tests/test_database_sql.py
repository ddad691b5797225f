"""The report as sent to a database: explicit SQL that must give the report's rows."""

from __future__ import annotations

import pytest

from heliodesk import sqlref
from heliodesk.sources.database import SPLIT_COLUMNS, Connection, range_options, report_query
from tests.conftest import as_multiset, duck_over, tables_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_database_report_sql_equals_the_report(data_root, folder):
    con = duck_over(tables_dir(data_root, folder))
    sent = con.execute(report_query(Connection("jdbc:unused"), "2023-12-01", "2024-01-15")).fetchall()
    stated = con.execute(sqlref.report_sql(sqlref.range_filter("2023-12-01", "2024-01-15"))).fetchall()
    assert as_multiset(sent) == as_multiset(stated)


def test_database_report_uses_the_callers_table_names():
    sql = report_query(
        Connection("jdbc:unused", table_names={"app_user": "warehouse.app_user"}), "2023-12-01", "2024-01-15"
    )
    assert "FROM warehouse.app_user\n" in sql


def test_no_range_of_a_split_read_holds_most_readings(data_root):
    column = SPLIT_COLUMNS["api1_monitor"]
    con = duck_over(tables_dir(data_root, "sf0.01"))
    counts = con.execute(
        f"SELECT count(*) FROM api1_monitor, (SELECT min({column}) lo, max({column}) hi FROM api1_monitor) "
        f"GROUP BY least(floor(8 * (epoch({column}) - epoch(lo)) / (epoch(hi) - epoch(lo))), 7)"
    ).fetchall()
    assert len(counts) == 8 and max(n for n, in counts) < sum(n for n, in counts) / 4


def test_a_read_without_bounds_is_not_split():
    assert range_options("id", None, None, 8) == {}
    assert range_options("id", "1", "9", 1) == {}
    assert range_options("id", "1", "9", 4) == {
        "partitionColumn": "id", "lowerBound": "1", "upperBound": "9", "numPartitions": "4"
    }


@pytest.mark.parametrize("bad", ["2023-12-01'; DROP TABLE x; --", "last week", None])
def test_database_report_bounds_must_be_dates(bad):
    with pytest.raises(ValueError):
        report_query(Connection("jdbc:unused"), bad, "2024-01-15")
