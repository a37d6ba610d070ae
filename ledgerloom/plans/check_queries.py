"""Data-quality and ledger-health jobs over a folder of close tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import chart, checks, entities, fx_audit, group_budget, ledger_health
from ledgerloom.operators.close import Close
from ledgerloom.sources.tables import Tables


def check_tb_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Entity-periods whose cumulative debits and credits differ by more than 1."""
    return checks.check_tb_balances(Tables(spark, folder).ledger_entries)


def check_unmapped_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Unmapped accounts with a balance, largest first."""
    c = Close(Tables(spark, folder))
    return checks.check_unmapped_accounts(c.translated(), c.descriptive())


def check_map_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Intersecting account-map spans."""
    return checks.check_map_overlaps(Tables(spark, folder).account_map)


def check_journals_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Unbalanced elimination journals."""
    return checks.check_journals_balance(Tables(spark, folder).manual_journals)


def check_reserve_masking(spark: SparkSession, folder: str) -> DataFrame:
    """Translation reserves that hide unmapped balances."""
    return checks.check_reserve_masking(Close(Tables(spark, folder)).reserve())


def check_accruals_net_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Entity-months whose cumulative accruals do not net to zero."""
    return checks.check_accruals_net_zero(Tables(spark, folder).accrual_overlay)


def check_budget_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Periods where entity income budgets miss the group revenue budget."""
    t = Tables(spark, folder)
    return checks.check_budget_ties(t.budget_lines, t.line_catalogue)


def check_budget_cumulation(spark: SparkSession, folder: str, budget: DataFrame | None = None) -> DataFrame:
    """Group budget rows whose year-to-date figure is not that of the month before plus the
    month as the workbook states it. ``budget`` (path, line_code, period,
    amount_budget_group) is by default what the budget intake makes of the workbooks; give a
    stored one to check what has become of it."""
    t = Tables(spark, folder)
    if budget is None:
        budget = group_budget.group_budget_rows(t.budget_cells, t.budget_rules, t.line_catalogue)
    to_date = budget.select("path", "line_code", "period", F.col("amount_budget_group").alias("amount"))
    months = group_budget.line_months(group_budget.budget_months(t.budget_cells, t.budget_rules), t.budget_rules)
    return checks.check_budget_cumulation(to_date, months, ["path", "line_code"])


def budget_month_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Budget rows whose prior month is missing within the financial year."""
    return checks.budget_month_gaps(Tables(spark, folder).budget_lines)


def ledger_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows with NULL required columns."""
    return checks.ledger_null_keys(Tables(spark, folder).ledger_entries)


def duplicate_entry_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Entry numbers repeated within an entity."""
    return checks.duplicate_entry_numbers(Tables(spark, folder).ledger_entries)


def duplicate_map_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Account-map keys repeated at the same start."""
    return checks.duplicate_map_starts(Tables(spark, folder).account_map)


def unknown_consolidation_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidation methods outside the accepted list."""
    return checks.unknown_consolidation_methods(Tables(spark, folder).entity_register)


def orphan_ledger_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger accounts missing from the chart."""
    t = Tables(spark, folder)
    return checks.orphan_ledger_accounts(t.ledger_entries, t.gl_accounts)


def ledger_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Age of each entity's latest ledger load."""
    return ledger_health.ledger_freshness(Tables(spark, folder).ledger_entries)


def late_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Back-dated postings per entity and posting month."""
    return ledger_health.late_postings(Tables(spark, folder).ledger_entries)


def entity_ownership_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Ultimate parent and depth of every entity."""
    return entities.entity_ownership_chain(Tables(spark, folder).entity_register)


def implied_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Implied exchange rates from supplied group amounts."""
    t = Tables(spark, folder)
    return fx_audit.implied_rates(t.descriptive_entries, t.entity_register)


def mapping_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Register of account reclassifications."""
    return chart.mapping_changes(Tables(spark, folder).account_map)


def chart_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Chart of accounts with ledger accounts it lacks inserted."""
    t = Tables(spark, folder)
    return chart.chart_merge(t.gl_accounts, t.ledger_entries)
