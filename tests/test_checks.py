"""Data-quality and ledger-health jobs against DuckDB reference SQL, on the sf0.01
tables and on the small table set with nulls, repeats and repeated keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import checks, group_budget
from ledgerloom.plans import check_queries as q
from ledgerloom.plans import check_sql as sql
from ledgerloom.sources.tables import Tables
from tests.compare import assert_same
from tests.conftest import data_root, duck_for

CASES = [
    (q.check_tb_balances, sql.CHECK_TB_BALANCES_SQL),
    (q.check_unmapped_accounts, sql.CHECK_UNMAPPED_ACCOUNTS_SQL),
    (q.check_map_overlaps, sql.CHECK_MAP_OVERLAPS_SQL),
    (q.check_journals_balance, sql.CHECK_JOURNALS_BALANCE_SQL),
    (q.check_reserve_masking, sql.CHECK_RESERVE_MASKING_SQL),
    (q.check_accruals_net_zero, sql.CHECK_ACCRUALS_NET_ZERO_SQL),
    (q.ledger_null_keys, sql.LEDGER_NULL_KEYS_SQL),
    (q.duplicate_entry_numbers, sql.DUPLICATE_ENTRY_NUMBERS_SQL),
    (q.duplicate_map_starts, sql.DUPLICATE_MAP_STARTS_SQL),
    (q.unknown_consolidation_methods, sql.UNKNOWN_CONSOLIDATION_METHODS_SQL),
    (q.orphan_ledger_accounts, sql.ORPHAN_LEDGER_ACCOUNTS_SQL),
    (q.ledger_freshness, sql.LEDGER_FRESHNESS_SQL),
    (q.late_postings, sql.LATE_POSTINGS_SQL),
    (q.entity_ownership_chain, sql.ENTITY_OWNERSHIP_CHAIN_SQL),
    (q.implied_rates, sql.IMPLIED_RATES_SQL),
    (q.mapping_changes, sql.MAPPING_CHANGES_SQL),
    (q.chart_merge, sql.CHART_MERGE_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,reference", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf_dir, duck, job, reference):
    assert_same(job(spark, sf_dir), duck.sql(reference))


@pytest.fixture(scope="module")
def odd_duck():
    con = duck_for(os.path.join(data_root(), "odd"))
    yield con
    con.close()


@pytest.mark.parametrize("job,reference", CASES, ids=IDS)
def test_odd_rows_match_reference_sql(spark, odd_duck, job, reference):
    assert_same(job(spark, os.path.join(data_root(), "odd")), odd_duck.sql(reference))


def test_a_planted_break_in_the_running_budget_is_found(spark, sf_dir):
    t = Tables(spark, sf_dir)
    budget = group_budget.group_budget_rows(t.budget_cells, t.budget_rules, t.line_catalogue).cache()
    assert q.check_budget_cumulation(spark, sf_dir, budget).isEmpty()
    one = budget.filter("month(to_date(period || '-01')) = 5 AND amount_budget_group <> 0").orderBy("path", "line_code").first()
    planted = (F.col("path") == one.path) & (F.col("line_code") == one.line_code) & (F.col("period") == one.period)
    amount = F.col("amount_budget_group") + F.when(planted, 40).otherwise(0)
    found = q.check_budget_cumulation(spark, sf_dir, budget.withColumn("amount_budget_group", amount)).collect()
    # The month itself is off, and so is the next one, which goes on from the true figure.
    assert {(r.path, r.line_code, r.period[5:], int(r.difference)) for r in found} == {
        (one.path, one.line_code, "05", 40), (one.path, one.line_code, "06", -40)}


def test_repeated_entries_are_compared_without_shuffling_their_rows(spark):
    # Made-up entries: copies, a text that moved to the next column, a NULL against a blank.
    rows = [("E1", 1, "a", None), ("E1", 1, "a", None), ("E1", 2, "a", None), ("E1", 2, None, "a"),
            ("E1", 3, "", "b"), ("E1", 3, None, "b"), (None, 4, None, None), (None, 4, None, None),
            ("E1", None, "a", "b"), ("E1", None, "a", "b"), ("E1", 5, "a", "b"), ("E2", 5, "a", "b")]
    entries = spark.createDataFrame(rows, "entity string, entry_no bigint, document_no string, description string")
    found = checks.duplicate_entry_numbers(entries)
    assert {tuple(r) for r in found.collect()} == {
        ("E1", 1, 2, True), ("E1", 2, 2, False), ("E1", 3, 2, False), (None, 4, 2, True)}
    # Whole rows can only be compared by an aggregate that sorts them first.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
