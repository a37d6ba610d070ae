"""Publishing the close and the group budget, and movements from balance sheets, on small
inputs made up for the tests."""

from __future__ import annotations

import os
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import balance_sheets, group_budget
from ledgerloom.sources.extracts import conform
from ledgerloom.sources.stored import publish_together, read_published


def test_a_run_that_breaks_off_leaves_all_earlier_tables(spark, tmp_path):
    target, names = str(tmp_path), [f"table_{i}" for i in range(8)]
    publish_together({name: spark.range(3) for name in names}, target)
    broken = {name: spark.range(5) for name in names}
    broken["table_4"] = spark.range(5).select(F.raise_error(F.lit("the run breaks off")).alias("id"))
    with pytest.raises(Exception, match="the run breaks off"):
        publish_together(broken, target)
    assert {read_published(spark, target, name).count() for name in names} == {3}
    publish_together({name: spark.range(7) for name in names}, target)
    assert {read_published(spark, target, name).count() for name in names} == {7}


CELLS = "path string, period string, sheet string, row int, col int, kind string, text string, number decimal(30,10)"


def budget_sheet(path, period, total, parts):
    """One sheet with an entity E1: an income label per part, one in older wording, and a total."""
    text = [(1, 2, "E1 "), (3, 2, "Actual"), (3, 3, "BUDGET "), (1, 5, "total"), (3, 6, "Budget")]
    rows = [(path, period, period, r, c, "s", t, None) for r, c, t in text]
    for i, (label, value) in enumerate([*parts, ("Total Income", total)], 4):
        rows.append((path, period, period, i, 1, "s", label, None))
        typed = isinstance(value, str)
        rows.append((path, period, period, i, 3, "s" if typed else "n", value if typed else None,
                     None if typed else Decimal(value)))
        rows += [(path, period, period, i, c, "n", None, Decimal(999)) for c in (2, 4, 6)]
    return rows


def test_only_workbooks_whose_income_ties_are_published(spark, tmp_path):
    rows = budget_sheet("a", "2025-01", 90, [("TURNOVER ", "1,00.00"), ("Revenue", "(10)"), ("Other", "-")])
    rows += budget_sheet("a", "2025-03", 5, [("Revenue", 5)])
    rows += budget_sheet("b", "2025-01", 50, [("Revenue", 40)])
    rules = spark.createDataFrame(
        [("POOL", "sales", "E1", "Total Income", None), ("ZERO", "travel", None, None, None),
         ("ALIAS", None, None, "Turnover", "Revenue")],
        "rule_type string, line_code string, entity string, sheet_label string, alias_of string")
    catalogue = spark.createDataFrame(
        [("STATEMENT", "revenue", "SCI", 1, 1, "INCOME", None, None, "Revenue", None)],
        "catalogue string, line_code string, statement_type string, sign_multiplier int, line_order int, category_l1 string, "
        "category_l2 string, category_l3 string, line_label string, tb_category string")
    out = group_budget.group_budget_rows(spark.createDataFrame(rows, CELLS), rules, catalogue)
    got = {(r.path, r.line_code, r.period): (r.amount_budget_group, r.detail_income, r.ties, r.published) for r in out.collect()}
    assert len(got) == 8
    assert got["a", "sales", "2025-01"] == (90, 90, True, True)
    assert got["a", "sales", "2025-02"] == (90, 90, True, True)
    assert got["a", "sales", "2025-03"] == (95, 95, True, True)
    assert got["a", "travel", "2025-03"] == (0, None, None, True)
    assert got["b", "sales", "2025-01"] == (50, 40, False, False)
    assert got["b", "travel", "2025-01"] == (0, None, None, False)

    target = str(tmp_path / "budget")
    group_budget.write_published(out, target)
    group_budget.write_published(out, target)
    written = spark.read.parquet(target)
    assert written.count() == 6 and {r.path for r in written.select("path").distinct().collect()} == {"a"}


def test_movements_follow_lines_that_appear_and_vanish(spark):
    sheets = spark.createDataFrame(
        [("E1", "2025-01", "Cash", Decimal(100), None), ("E1", "2025-02", "Cash", Decimal(100), Decimal(60)),
         ("E1", "2025-02", "Loan", Decimal(-30), Decimal(-15)), ("E1", "2025-03", "Loan", Decimal(-30), Decimal(-15))],
        "entity string, period string, description string, local_balance decimal(20,4), group_balance decimal(20,4)")
    entities = spark.createDataFrame(
        [("E1", "USD", None, "Full")],
        "entity_code string, functional_ccy string, region string, consolidation_method string")
    rates = spark.createDataFrame(
        [("USD", "2025-01", "CLOSING", Decimal("0.5"))],
        "currency string, period string, rate_type string, rate_to_group decimal(16,10)")
    got = {tuple(r) for r in balance_sheets.movements_from_balances(sheets, entities, rates).collect()}
    assert got == {
        ("E1", date(2025, 1, 31), "Cash", 100, 50), ("E1", date(2025, 2, 28), "Cash", 0, 10),
        ("E1", date(2025, 2, 28), "Loan", -30, -15), ("E1", date(2025, 3, 31), "Cash", -100, -60),
    }


def test_extracts_take_the_ledger_types(spark):
    odd = spark.createDataFrame([("", " 7 ", "2025-01-31", " x\n", "")],
                                "reversed_entry_no string, entry_no string, posting_date string, description string, user_id string")
    row = conform(odd).first()
    assert (row.entry_no, row.posting_date, row.description, row.user_id) == (7, date(2025, 1, 31), " x\n", "")
    assert row.reversed_entry_no is None and row.amount is None
