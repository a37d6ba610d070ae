"""Workbook intake: the code ladder on hand-built rows, differencing with a vanished
account and a month without a sheet, and the round trip on the tables (emitted
movements re-accumulate to the sheets' balances)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from ledgerloom.plans import intake_queries as q
from tests.conftest import data_root

LINES = "entity string, period string, row int, source_code string, description string, norm_description string, balance double"
BOOK = "entity string, code string, norm_description string, first_seen struct<source:int,ordinal:bigint>"


def _book(spark, rows):
    return spark.createDataFrame([(e, c, d, (s, o)) for e, c, d, s, o in rows], BOOK)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_intake_round_trips_the_sheets(spark, name):
    folder = os.path.join(data_root(), name)
    check = q.load_check(spark, folder)
    assert check.count() > 0
    assert check.filter(F.abs("difference") > 0).count() == 0
    entries = q.pack_intake(spark, folder)
    assert entries.select("entity", "entry_no").distinct().count() == entries.count()
    audit = q.code_audit(spark, folder)
    assert audit.filter(F.col("assigned_code").isNull()).count() == 0
    per_basis = audit.select("entity", "basis", "basis_account_months").distinct()
    assert per_basis.agg(F.sum("basis_account_months")).first()[0] == audit.count()
    flagged = audit.filter(F.col("review_flag") != "").select("entity", "assigned_code", "norm_description").distinct()
    want = {r.entity: r["count"] for r in flagged.groupBy("entity").count().collect()}
    got = {r.entity: r.flagged_accounts for r in audit.select("entity", "flagged_accounts").distinct().collect()}
    assert got == {e: want.get(e, 0) for e in got}


def _budget_cells(spark, period, extra_label=None, total=None):
    from decimal import Decimal as D

    rows = [
        ("Budget", 1, 2, "s", "E1", None), ("Budget", 1, 5, "s", "TOTAL", None),
        ("Budget", 2, 2, "s", "MTD", None), ("Budget", 2, 3, "s", "MTD", None), ("Budget", 2, 4, "s", "LYMTD", None),
        ("Budget", 3, 2, "s", "Budget", None), ("Budget", 3, 3, "s", "Actual", None),
        ("Budget", 3, 4, "s", "Actual", None), ("Budget", 3, 5, "s", "Budget", None),
        ("Budget", 4, 1, "s", "Revenue", None), ("Budget", 4, 2, "n", None, D("100")),
        ("Budget", 4, 3, "n", None, D("90")), ("Budget", 4, 4, "n", None, D("80")), ("Budget", 4, 5, "n", None, D("999")),
        ("Budget", 5, 1, "s", " staff COSTS ", None), ("Budget", 5, 2, "s", "(1,200)", None),
        ("Budget", 6, 1, "s", "Staff costs", None), ("Budget", 6, 2, "s", "-", None),
    ]
    if extra_label:
        rows += [("Budget", 7, 1, "s", extra_label, None), ("Budget", 7, 2, "n", None, D("5"))]
    if total is not None:
        rows += [("Budget", 8, 1, "s", "Total Expenses", None), ("Budget", 8, 2, "n", None, D(str(total)))]
    return spark.createDataFrame(
        [(f"pack {period}.xlsx", period, sh, r, c, k, t, n, None, None) for sh, r, c, k, t, n in rows],
        "path string, period string, sheet string, row int, col int, kind string, text string, "
        "number decimal(30,10), date date, formula string",
    )


def test_budget_sheets_accumulate_and_gate(spark):
    from ledgerloom.operators import budget
    from ledgerloom.plans import budget_queries

    catalogue = spark.createDataFrame([
        ("revenue", "STATEMENT", "SCI", -1, None, 1, "INCOME", None, None, "Revenue", None),
        ("staff_costs", "STATEMENT", "SCI", 1, None, 2, "EXPENSES", None, None, "Staff costs", None),
        ("group_rev", "REPORT", "REVENUE", None, 1, 1, None, None, None, "Group revenue", None),
    ], "line_code string, catalogue string, statement_type string, sign_multiplier int, presentation_sign int, "
       "line_order int, category_l1 string, category_l2 string, category_l3 string, line_label string, "
       "tb_category string")
    cells = _budget_cells(spark, "2025-01").unionByName(_budget_cells(spark, "2025-02"))
    mtd = budget.budget_months(cells)
    measures = {(r.period, r.label, r.measure): float(r.amount) for r in mtd.collect()}
    assert measures[("2025-01", "Revenue", "actual")] == 90.0
    assert measures[("2025-01", "Revenue", "lymtd")] == 80.0
    assert ("2025-01", "TOTAL", "budget") not in measures
    rows = {(r.line_code, r.period): float(r.amount_budget_group) for r in budget.entity_budget(mtd, catalogue).collect()}
    # Income stays positive, expenses are negated onto the presentation basis, and a
    # label in two rows (case and blanks aside) is one line.
    assert rows == {("revenue", "2025-01"): 100.0, ("revenue", "2025-02"): 200.0,
                    ("staff_costs", "2025-01"): 1200.0, ("staff_costs", "2025-02"): 2400.0}
    rules = spark.createDataFrame([("group_rev", "Revenue", "*"), ("zero_line", None, "*")],
                                  "line_code string, label string, entity string")
    group = {(r.line_code, r.period): float(r.amount_budget_group) for r in budget.group_budget(mtd, rules).collect()}
    assert group == {("group_rev", "2025-01"): 100.0, ("group_rev", "2025-02"): 200.0,
                     ("zero_line", "2025-01"): 0.0, ("zero_line", "2025-02"): 0.0}
    rows_ok, checks_ok = budget_queries.budget_from_cells(cells, catalogue)
    assert budget.publishable(rows_ok, checks_ok).count() == 4
    bad = cells.unionByName(_budget_cells(spark, "2025-03", extra_label="Mystery line"))
    rows_bad, checks_bad = budget_queries.budget_from_cells(bad, catalogue)
    assert checks_bad["budget_unknown_labels"][1].count() == 1
    assert budget.publishable(rows_bad, checks_bad).count() == 0
    # A stated total that the expense lines meet passes; one they miss blocks.
    footed = cells.unionByName(_budget_cells(spark, "2025-03", total=-1200))
    rows_f, checks_f = budget_queries.budget_from_cells(footed, catalogue)
    assert checks_f["budget_totals"][1].count() == 0
    assert checks_f["budget_unknown_labels"][1].count() == 0
    off = cells.unionByName(_budget_cells(spark, "2025-03", total=-1000))
    rows_o, checks_o = budget_queries.budget_from_cells(off, catalogue)
    assert [float(r.difference) for r in checks_o["budget_totals"][1].collect()] == [200.0]
    assert budget.publishable(rows_o, checks_o).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_assigned_codes_never_merge_descriptions(spark, name):
    audit = q.code_audit(spark, os.path.join(data_root(), name))
    merged = audit.groupBy("entity", "assigned_code").agg(F.count_distinct("norm_description").alias("n"))
    assert merged.filter("n > 1").count() == 0
