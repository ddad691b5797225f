"""The library fetches only small, bounded values to the Spark driver.

Every call that brings rows to the driver is listed here with what it fetches. A new call
fails this test until it is reviewed and added.
"""

from __future__ import annotations

import os
import re

import heliodesk

ALLOWED = {
    # two-value spans and single scalars
    ("operators/telemetry.py", "meter_day_span"),
    ("plans/incremental.py", "touched_interventions"),
    ("plans/incremental.py", "notes_of"),
    ("streaming/batches.py", "_latest_base"),
    ("streaming/batches.py", "compact"),
    ("sources/database.py", "column_bounds"),
    ("sinks.py", "read_parts"),  # the newest run of each week or month
    ("sinks.py", "latest_version"),
    # the distinct start months of one batch's touched interventions
    ("plans/incremental.py", "merge_into_months"),
}

FETCH = re.compile(r"\.(collect|first|take|toPandas|toLocalIterator)\(")


def fetching_functions():
    root = os.path.dirname(heliodesk.__file__)
    found = set()
    for folder, parts, files in os.walk(root):
        if "llm" in parts:  # a separate part with tests of its own
            parts.remove("llm")
        for name in files:
            if not name.endswith(".py"):
                continue
            path = os.path.join(folder, name)
            current = None
            for line in open(path, encoding="utf-8"):
                match = re.match(r"\s*def (\w+)\(", line)
                if match and not line.startswith(" " * 8):
                    current = match.group(1)
                if FETCH.search(line):
                    found.add((os.path.relpath(path, root), current))
    return found


def test_only_reviewed_functions_fetch_to_the_driver():
    assert fetching_functions() <= ALLOWED
