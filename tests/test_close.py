"""The close jobs against independent DuckDB SQL written in the naive
cross-join form, on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from ledgerloom.plans import close_queries as q
from ledgerloom.plans import close_sql as sql
from tests.compare import assert_same
from tests.conftest import data_root, duck_for

CASES = [
    (q.translated_balances, sql.TRANSLATED_BALANCES_SQL),
    (q.descriptive_balances, sql.DESCRIPTIVE_BALANCES_SQL),
    (q.accrual_balances, sql.ACCRUAL_BALANCES_SQL),
    (q.computed_tax, sql.COMPUTED_TAX_SQL),
    (q.translation_reserve, sql.TRANSLATION_RESERVE_SQL),
    (q.net_profit, sql.NET_PROFIT_SQL),
    (q.entity_balance_sheet, sql.ENTITY_BALANCE_SHEET_SQL),
    (q.entity_income_statement, sql.ENTITY_INCOME_STATEMENT_SQL),
    (q.account_trial_balance, sql.ACCOUNT_TRIAL_BALANCE_SQL),
    (q.presentation_order, sql.PRESENTATION_ORDER_SQL),
    (q.group_trial_balance, sql.GROUP_TRIAL_BALANCE_SQL),
    (q.group_income_statement, sql.GROUP_INCOME_STATEMENT_SQL),
    (q.group_balance_sheet, sql.GROUP_BALANCE_SHEET_SQL),
    (q.subconsolidation, sql.SUBCONSOLIDATION_SQL),
    (q.management_pl, sql.MANAGEMENT_PL_SQL),
    (q.entity_dimension, sql.ENTITY_DIMENSION_SQL),
    (q.statement_line_dimension, sql.STATEMENT_LINE_DIMENSION_SQL),
    (q.entity_trial_balance, sql.ENTITY_TRIAL_BALANCE_SQL),
    (q.fiscal_year_close, sql.FISCAL_YEAR_CLOSE_SQL),
    (q.restated_close, sql.RESTATED_CLOSE_SQL),
    (q.intercompany_matching, sql.INTERCOMPANY_MATCHING_SQL),
    (q.intercompany_eliminations, sql.INTERCOMPANY_ELIMINATIONS_SQL),
    (q.restatement_impact, sql.RESTATEMENT_IMPACT_SQL),
    (q.balance_bridge, sql.BALANCE_BRIDGE_SQL),
    (q.revenue_streams, sql.REVENUE_STREAMS_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, reference):
    assert_same(job(spark, sf_dir), duck.sql(reference))


@pytest.fixture(scope="module")
def odd_duck():
    con = duck_for(os.path.join(data_root(), "odd"))
    yield con
    con.close()


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_reference_sql(spark, odd_duck, job, reference):
    assert_same(job(spark, os.path.join(data_root(), "odd")), odd_duck.sql(reference))


def test_balance_sheet_gap_is_the_unmapped_share(spark, sf_dir):
    """Equity and liabilities exceed assets by exactly the unmapped group balance,
    which the posted translation reserve absorbs; with everything mapped the sheet
    balances. Entity-periods with a missing rate are left out (their group amounts
    are NULL by design)."""
    from pyspark.sql import functions as F

    from ledgerloom.operators.close import Close
    from ledgerloom.sources.tables import Tables

    close = Close(Tables(spark, sf_dir))
    missing = close.translated().filter(F.col("amount_group").isNull()).select("entity", "period").distinct()
    bs = q.entity_balance_sheet(spark, sf_dir).join(missing, ["entity", "period"], "left_anti")
    sides = bs.groupBy("entity", "period").agg(
        F.sum(F.when(F.col("category_l1") == "ASSETS", F.col("amount_group")).otherwise(0)).alias("assets"),
        F.sum(F.when(F.col("category_l1") == "EQUITY AND LIABILITIES", F.col("amount_group")).otherwise(0)).alias("el"),
    )
    checked = sides.join(close.reserve().filter("posted"), ["entity", "period"])
    assert checked.count() > 0
    gap = F.col("el") - F.col("assets") - F.col("unmapped_group")
    assert checked.filter(F.abs(gap) > 0.05).count() == 0


def test_results_ignore_row_order_and_partitioning(spark, sf_dir):
    import tempfile

    from pyspark.sql import functions as F

    from ledgerloom.sources.tables import TABLE_NAMES

    shuffled = tempfile.mkdtemp(prefix="shuffled-")
    for name in TABLE_NAMES:
        src = spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))
        src.orderBy(F.rand(7)).repartition(5).write.parquet(os.path.join(shuffled, f"{name}.parquet"))
    want = q.entity_trial_balance(spark, sf_dir)
    got = q.entity_trial_balance(spark, shuffled)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
