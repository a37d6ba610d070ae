"""Close and report jobs over a folder of close tables.

Each function takes a SparkSession and the folder holding the tables
(``ledger_entries.parquet`` and friends) and returns the job's DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import consolidation as cons
from ledgerloom.operators import dimensions as dims
from ledgerloom.operators import balance_bridge as bridge
from ledgerloom.operators import fiscal_year, intercompany, ledger, reports, restatement
from ledgerloom.operators.close import Close
from ledgerloom.operators.ledger import last_month
from ledgerloom.session import checkpoint_dir, materialize
from ledgerloom.sources.tables import Tables


def _close(spark: SparkSession, folder: str) -> Close:
    return Close(Tables(spark, folder))


def translated_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Month-end balance of every ledger account, mapped, signed and translated."""
    return _close(spark, folder).translated().select(
        "entity", "account", "period", "line_code", "statement_type",
        "amount_local", "amount_presentation", "rate", "amount_group",
    )


def descriptive_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Codeless ledger keyed by hashed description, accumulated per month."""
    return ledger.descriptive_balances(Tables(spark, folder).descriptive_entries).select(
        "entity", "account", "description", "period", "amount_local", "amount_group_supplied", "has_unsupplied"
    )


def accrual_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative accrual overlay, mapped, signed and translated."""
    return _close(spark, folder).accruals().select(
        "entity", "account", "description", "period", "line_code", "statement_type",
        "amount_local", "amount_presentation", "amount_group",
    )


def computed_tax(spark: SparkSession, folder: str) -> DataFrame:
    """Tax charge on profit before tax and the top-up over tax already booked."""
    return _close(spark, folder).tax()


def translation_reserve(spark: SparkSession, folder: str) -> DataFrame:
    """Group-currency imbalance per entity-period posted to the translation reserve."""
    return _close(spark, folder).reserve()


def net_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Net profit equity line per entity-period."""
    return _close(spark, folder).net_profit()


def entity_trial_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Entity trial balance per (entity, period, statement line)."""
    return _close(spark, folder).trial_balance()


def fiscal_year_close(spark: SparkSession, folder: str, first_month: int = 1) -> DataFrame:
    """Entity trial balance by financial year, beginning in ``first_month``, with the prior
    year's figures."""
    return fiscal_year.fiscal_year_close(Tables(spark, folder), first_month)


def restated_close(spark: SparkSession, folder: str, since: str | None = None, store: str | None = None) -> DataFrame:
    """Entity trial balance of the months restated after back-dated postings: from the
    earliest month touched by entries loaded since the last close (by default, the latest
    extract's month) on. They replace those months in the close kept in ``store``. Without a
    store, the close as it stood before those entries is built first, in a new one."""
    t = Tables(spark, folder)
    entries = t.ledger_entries
    cutoff = restatement.latest_extract_start(entries) if since is None else F.to_timestamp(F.lit(since))
    start = restatement.earliest_affected_period(entries, cutoff).first().restated_from
    if store is None:
        store = f"{checkpoint_dir(spark)}/close-{uuid.uuid4().hex}"
        restatement.store_close(t.replaced(ledger_entries=entries.filter(F.col("loaded_at") < cutoff)), store)
    if start is None:
        return Close(t).trial_balance().filter("false").withColumn("restated_from", F.lit(None).cast("string"))
    return restatement.restate(t, store, start).withColumn("restated_from", F.lit(start))


def account_trial_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Debit-positive trial balance per entity, period and account."""
    t = Tables(spark, folder)
    c = Close(t)
    last_posting = F.greatest(
        last_month(t.ledger_entries, "posting_date"), last_month(t.descriptive_entries, "posting_date")
    )
    return reports.account_trial_balance(
        c.translated(), c.descriptive(), t.accrual_overlay, t.line_catalogue, t.gl_accounts, last_posting
    )


def entity_income_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Income statement rows per entity and month with budget and variance."""
    t = Tables(spark, folder)
    return reports.entity_income_statement(Close(t).trial_balance(), t.line_catalogue, t.budget_lines)


def entity_balance_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Balance sheet rows per entity and month."""
    t = Tables(spark, folder)
    return reports.entity_balance_sheet(Close(t).trial_balance(), t.line_catalogue)


def presentation_order(spark: SparkSession, folder: str, by: str = "entity") -> DataFrame:
    """Entity statements numbered in presentation order."""
    t = Tables(spark, folder)
    tb = Close(t).trial_balance()
    bs = reports.entity_balance_sheet(tb, t.line_catalogue).select(
        F.lit("SFP").alias("statement_type"), "entity", "period", "line_code", "amount_group"
    )
    inc = reports.entity_income_statement(tb, t.line_catalogue, t.budget_lines).select(
        F.lit("SCI").alias("statement_type"), "entity", "period", "line_code", F.col("actual_group").alias("amount_group")
    )
    return reports.presentation_order(bs.unionByName(inc), t.line_catalogue, by)


def group_trial_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidated trial balance per period and line."""
    t = Tables(spark, folder)
    return cons.group_trial_balance(Close(t).trial_balance(), t.entity_register, t.manual_journals, t.line_catalogue)


def group_income_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Group income statement per period."""
    t = Tables(spark, folder)
    return cons.group_statement(group_trial_balance(spark, folder), t.line_catalogue, "SCI")


def group_balance_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Group balance sheet per period."""
    t = Tables(spark, folder)
    return cons.group_statement(group_trial_balance(spark, folder), t.line_catalogue, "SFP")


def subconsolidation(spark: SparkSession, folder: str, name: str = "SUBGROUP") -> DataFrame:
    """The sub-consolidated entity and its children summed before accruals."""
    t = Tables(spark, folder)
    return cons.subconsolidation(Close(t).translated(), t.entity_register, name)


def management_pl(spark: SparkSession, folder: str) -> DataFrame:
    """Group management P&L per period and report line."""
    t = Tables(spark, folder)
    return cons.management_pl(
        Close(t).translated(), t.gl_accounts, t.line_catalogue, t.manual_journals, t.budget_lines, t.entity_register
    )


def revenue_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Management P&L lines by department, with each one's share of the line."""
    t = Tables(spark, folder)
    return cons.revenue_streams(
        t.ledger_entries, t.account_map, t.line_catalogue, t.entity_register, t.fx_rates, t.gl_accounts, t.manual_journals
    )


def intercompany_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Receivables and payables between group companies, side by side per month."""
    t = Tables(spark, folder)
    return intercompany.intercompany_matching(
        t.ledger_entries, t.account_map, t.line_catalogue, t.entity_register, t.fx_rates
    )


def intercompany_eliminations(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Journals that eliminate what group companies agree they owe each other. They replace
    those of an earlier run among the journals kept in ``store``. Without a store, a new one
    is made from the journals entered by hand."""
    t = Tables(spark, folder)
    eliminations = materialize(
        intercompany.elimination_journals(intercompany_matching(spark, folder), t.entity_register)
    )
    if store is None:
        store = f"{checkpoint_dir(spark)}/journals-{uuid.uuid4().hex}"
        intercompany.store_journals(t.manual_journals, store)
    intercompany.store_eliminations(eliminations, store)
    return eliminations


def restatement_impact(spark: SparkSession, folder: str, close_days: int = 5) -> DataFrame:
    """Closed figures that back-dated postings have changed since, per entity, month and line."""
    t = Tables(spark, folder)
    return restatement.restatement_impact(
        t.ledger_entries, t.account_map, t.line_catalogue, t.entity_register, t.fx_rates, close_days
    )


def balance_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Statement lines from opening to closing balance: postings, reclassified accounts, rates."""
    t = Tables(spark, folder)
    return bridge.balance_bridge(t.ledger_entries, t.account_map, t.line_catalogue, t.entity_register, t.fx_rates)


def entity_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Entity register with a surrogate key."""
    return dims.entity_dimension(Tables(spark, folder).entity_register)


def statement_line_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Statement-line catalogue with a surrogate key."""
    return dims.statement_line_dimension(Tables(spark, folder).line_catalogue)
