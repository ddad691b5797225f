"""Reading from a SQL database reached through a JDBC connection the caller supplies.

Large reads are split into parallel ranges of an id or of time: Spark issues one query per range (``partitionColumn``, ``lowerBound``, ``upperBound``, ``numPartitions``), so no single task
or the driver receives a whole table. Date bounds are validated as calendar dates and sent as
typed timestamp literals, never as free text.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliodesk.functions.expressions import parse_day
from heliodesk.schemas import REPORT_SCHEMA, TABLE_SCHEMAS
from heliodesk.sources.tables import conform


@dataclass(frozen=True)
class Connection:
    """A JDBC URL with its properties (user, password, driver, ...) and table names."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    # Database-side name of each source table, for example {"app_user": "warehouse.app_user"}.
    table_names: dict[str, str] = field(default_factory=dict)

    def name_of(self, table: str) -> str:
        """The database-side name of a source table."""
        return self.table_names.get(table, table)


def _reader(spark: SparkSession, connection: Connection):
    reader = spark.read.format("jdbc").option("url", connection.url)
    for key, value in connection.properties.items():
        reader = reader.option(key, value)
    return reader


def column_bounds(
    spark: SparkSession, connection: Connection, table: str, column: str
) -> tuple[str | None, str | None]:
    """Least and greatest value of a table's column as text, fetched as one small row."""
    query = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {connection.name_of(table)}"
    kind = TABLE_SCHEMAS[table][column].dataType
    bounds = _reader(spark, connection).option("query", query).load()
    row = bounds.select(*[F.col(c).cast(kind).cast("string") for c in bounds.columns]).first()
    return row[0], row[1]


def range_options(column: str, lo: str | None, hi: str | None, num_partitions: int) -> dict[str, str]:
    """Reader options that split a read into ranges of ``column``; none if there is nothing to split.

    The first and last range are open, and the first takes NULLs, so the bounds never drop a row.
    """
    if num_partitions < 2 or lo is None or hi is None:
        return {}
    return {"partitionColumn": column, "lowerBound": lo, "upperBound": hi, "numPartitions": str(num_partitions)}


# Column each source table is split on.
SPLIT_COLUMNS: dict[str, str] = {
    "monitorcomment": "id",
    "api1_monitor": "pr_datetime",
    "solarplant": "id",
    "app_user": "id",
    "monitorsubcategory": "id",
    "sitegroup_link": "solarplant_id",
    "sitegroup": "id",
}


def read_source_table(
    spark: SparkSession, connection: Connection, table: str, num_partitions: int = 8
) -> DataFrame:
    """One source table through the connection, conformed to its declared schema."""
    columns = ", ".join(TABLE_SCHEMAS[table].fieldNames())
    relation = f"(SELECT {columns} FROM {connection.name_of(table)}) src"
    column = SPLIT_COLUMNS[table]
    ranges = range_options(column, *column_bounds(spark, connection, table, column), num_partitions)
    return conform(_reader(spark, connection).option("dbtable", relation).options(**ranges).load(), table)


def snapshot_source_tables(
    spark: SparkSession, read_table, target_dir: str, tables=tuple(TABLE_SCHEMAS)
) -> DataFrame:
    """Copy each source table whole into ``<target_dir>/<table>``, replacing the previous copy.

    ``read_table(table)`` returns the conformed source table (for example
    ``lambda t: read_source_table(spark, connection, t)``). A rerun rewrites every copy, so a run
    stopped half-way is repaired by running again. Returns each table's copied row count, read
    back from the copy.
    """
    counts = []
    for table in tables:
        path = os.path.join(target_dir, table)
        columns = TABLE_SCHEMAS[table].fieldNames()
        read_table(table).select(*columns).write.mode("overwrite").parquet(path)
        copied = spark.read.parquet(path)
        counts.append(
            copied.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(table).alias("table_name"), "row_count"
            )
        )
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result


MEASURES = ["irradiation_value", "capacity_operational", "pr_acquisition", "energy_validated"]


def _earliest(source: str, keys: str) -> str:
    """SQL for one row per ``keys`` of ``source`` with each measure's earliest known value.

    ``source`` has a column of each measure and one of its time, named ``<measure>_at``.
    """
    first = ", ".join(
        f"MIN(CASE WHEN {m} IS NOT NULL THEN {m}_at END) OVER (PARTITION BY {keys}) AS {m}_first"
        for m in MEASURES
    )
    picked = ", ".join(
        f"MIN({m}_first) AS {m}_at, MIN(CASE WHEN {m}_at = {m}_first THEN {m} END) AS {m}" for m in MEASURES
    )
    return f"SELECT {keys}, {picked} FROM (SELECT s.*, {first} FROM {source} s) timed GROUP BY {keys}"


def report_query(connection: Connection, start_date, end_date) -> str:
    """The range report as portable SQL, with every choice the report makes spelled out.

    Readings are reduced to one row per plant and day before notes look them up, so a note never
    meets more rows than it covers days. The category default, the NULL-propagating name and the
    earliest-value picks are written explicitly, so the database's own defaults for missing joins,
    ``concat`` or ``any`` cannot change the result.
    """
    lo, hi = parse_day(start_date, "start_date"), parse_day(end_date, "end_date")
    if lo is None or hi is None:
        raise ValueError("both bounds are required")
    name = connection.name_of
    intervention = "plant_id, started, ended, component, reason, author, category"
    timed = ", ".join(f"{m}, pr_datetime AS {m}_at" for m in MEASURES)
    values = ", ".join(f"{m}, {m}_at" for m in MEASURES)
    return f"""
WITH reading AS (
    SELECT solarplant_id AS metered_id, CAST(pr_datetime AS DATE) AS metered_day, {timed}
    FROM {name('api1_monitor')}
), day_reading AS (
    {_earliest('reading', 'metered_id, metered_day')}
), author AS (
    SELECT id AS author_id, CASE WHEN first_name IS NOT NULL AND last_name IS NOT NULL
                                 THEN first_name || ' ' || last_name END AS author
    FROM {name('app_user')}
), category AS (
    SELECT id AS category_id, name AS category_name FROM {name('monitorsubcategory')}
), note_day AS (
    SELECT solarplant_id AS plant_id, startdatetime AS started, enddatetime AS ended,
           invertername AS component, reason, author, COALESCE(category_name, '') AS category,
           create_at AS entered, {values}
    FROM {name('monitorcomment')}
    JOIN day_reading ON metered_id = solarplant_id AND metered_day = CAST(meterdate AS DATE)
    JOIN author ON author_id = createdby_user_id
    LEFT JOIN category ON category_id = monitorsubcategory_id
    WHERE startdatetime > TIMESTAMP '{lo.isoformat()} 00:00:00'
      AND enddatetime < TIMESTAMP '{hi.isoformat()} 00:00:00'
), version AS (
    {_earliest('note_day', intervention + ', entered')}
), ordered AS (
    SELECT v.*, ROW_NUMBER() OVER (
        PARTITION BY {intervention}
        ORDER BY CASE WHEN pr_acquisition IS NULL THEN 1 ELSE 0 END,
                 CASE WHEN entered IS NULL THEN 0 ELSE 1 END, entered) AS place
    FROM version v
), total AS (
    SELECT {intervention}, MIN(entered) AS entered,
           SUM(irradiation_value) AS irradiation, SUM(capacity_operational) AS capacity,
           MAX(CASE WHEN place = 1 THEN pr_acquisition END) AS ratio, SUM(energy_validated) AS energy
    FROM ordered
    GROUP BY {intervention}
), membership AS (
    SELECT DISTINCT solarplant_id AS member_id, plant.name AS plant_name, plant_group.name AS group_name
    FROM {name('sitegroup_link')}
    JOIN {name('sitegroup')} plant_group ON plant_group.id = sitegroup_id
    JOIN {name('solarplant')} plant ON plant.id = solarplant_id
)
SELECT started AS epoch, plant_name AS plant, group_name AS "group", plant_id AS fk_id_plant,
       author AS assignee_name, entered AS creation_date, ended AS closind_date,
       started AS planned_date, ended AS planned_to,
       CASE WHEN component = '' THEN 'Plant' ELSE component END AS inverter_name, '' AS comment,
       category AS reason_code, reason AS description, irradiation AS irradiation_validated,
       capacity AS capacity_operational, ratio AS pr_operational, energy AS energy_validated
FROM total JOIN membership ON member_id = plant_id
"""


def load_report_from_database(
    spark: SparkSession,
    connection: Connection,
    start_date,
    end_date,
    num_partitions: int = 8,
) -> DataFrame:
    """Run the range report inside the database and load its rows in parallel ranges of start time."""
    relation = f"({report_query(connection, start_date, end_date)}) report"
    lo, hi = (f"{parse_day(day, 'date')} 00:00:00" for day in (start_date, end_date))
    ranges = range_options("epoch", lo, hi, num_partitions)
    rows = _reader(spark, connection).option("dbtable", relation).options(**ranges).load()
    return rows.select(
        *[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in REPORT_SCHEMA.fields]
    )
