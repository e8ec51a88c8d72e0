"""Physical plans: native expressions only, and no accidental pair joins.

Batch jobs must not run Python per row, and a nested-loop or cartesian join
is allowed only where the result is a deliberate fan-out (reviews times
linked clients) or a single-row constant.
"""

from __future__ import annotations

import pytest

from chairside.operators import quality
from chairside.plans import bookings, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_quality_audit_reads_each_table_once_beside_the_known_keys(spark, sf_dir):
    found = reports.quality_tables(spark, sf_dir)
    text = plan_text(quality.quality_findings(found))
    with_keys = {parent for _, _, parent, _ in quality.EDGES} | {table for table, _, _ in quality.UNIQUE_KEYS.values()}
    assert text.count("FileScan parquet") <= len(found) + len(with_keys)
    assert text.count("Join ") == 1
