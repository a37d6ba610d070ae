"""Physical plans of the batch jobs: no nested-loop or cartesian joins, no Python
evaluation outside the workbook reader, and the ledger scan reads only the columns
it needs with the reversal filter pushed into the scan."""

from __future__ import annotations

import inspect

import pytest

from ledgerloom.plans import (
    close_queries,
)
FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "MapInPandas",
             "FlatMapGroupsInPandas")


def test_ledger_scan_is_pruned_and_filtered(spark, small_dir):
    plan = close_queries.translated_balances(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "ledger_entries" in line]
    assert scans
    wide = [s for s in scans if "description" in s.split("Batched")[0] or "document_no" in s.split("Batched")[0]]
    assert not wide
    assert any("reversed" in s and "DataFilters" in s for s in scans)
