"""The command-line runner writes a job's result."""

from __future__ import annotations

import os
import tempfile

from heliodesk.__main__ import main
from tests.conftest import tables_dir


def test_runner_writes_the_job_result(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="heliodesk-cli-"), "groups")
    main(["group_lookup", "--tables", tables_dir(data_root, "sf0.001"), "--output", out])
    assert spark.read.parquet(out).count() == 12


def test_runner_passes_parameters(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="heliodesk-cli-"), "years")
    main(["filter_year_in", "--tables", tables_dir(data_root, "sf0.001"), "years=2023,2024",
          "--output", out])
    years = {r[0] for r in spark.read.parquet(out).selectExpr("year(startdatetime)").distinct().collect()}
    assert years <= {2023, 2024} and years


def test_names_keep_their_spaces(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="heliodesk-cli-"), "group")
    main(["filter_group", "--tables", tables_dir(data_root, "sf0.01"), "start_date=2023-12-01",
          "end_date=2024-01-15", "group=Co-owned Assets ", "--output", out])
    assert {r.group for r in spark.read.parquet(out).select("group").distinct().collect()} == {"Co-owned Assets "}
