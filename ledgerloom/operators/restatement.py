"""Restating the close after back-dated postings.

Balances are cumulative, so one entry posted into an old month changes that month
and every month after it. Each close is stored by month: the account balances and the trial
balance. A restatement finds the earliest month touched by the entries of the latest
extracts, goes on from the stored balances of the month before, and replaces exactly the
months from there on. Older entries are neither read nor summed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import DEFAULT, CloseConfig
from ledgerloom.functions.expressions import is_reversed, money, period_of
from ledgerloom.operators.close import Close, translate
from ledgerloom.operators.ledger import balances_after, cumulative_balances, dedupe_entries, last_month, ledger_balances
from ledgerloom.session import materialize
from ledgerloom.sources.stored import read_stored, replace_groups

BALANCE_COLUMNS = ("entity", "account", "period", "amount_local")
BALANCES = "entity string, account string, period string, amount_local decimal(20,4)"


def latest_extract_start(entries: DataFrame) -> Column:
    """Scalar: start of the month of the latest load, i.e. the latest extract."""
    return entries.select(F.date_trunc("month", F.max("loaded_at"))).scalar()


def earliest_affected_period(entries: DataFrame, since: Column) -> DataFrame:
    """One row: the earliest posting month among entries loaded at or after
    ``since`` (a timestamp column), with how many such entries there are."""
    once = dedupe_entries(entries, ["posting_date", "loaded_at"])
    fresh = once.filter(F.col("loaded_at") >= since)
    return fresh.agg(
        F.min(period_of("posting_date")).alias("restated_from"),
        F.count(F.lit(1)).alias("entries_since"),
    )


def store_close(tables, store: str) -> None:
    """Close all months and store them under ``store``."""
    _store(tables, materialize(ledger_balances(tables.ledger_entries).select(*BALANCE_COLUMNS, "period_end")), None, store)


def restate(tables, store: str, start: str) -> DataFrame:
    """Close the months from ``start`` ('YYYY-MM') on again, from the balances stored for the
    month before, and replace them in ``store``. Returns their trial balance. Months that
    passed without a close since the last stored one are closed as well."""
    spark = tables.ledger_entries.sparkSession
    held = read_stored(spark, f"{store}/account_balances", BALANCES)
    before = held.where(F.col("period") < start).agg(F.max("period")).first()[0]
    opening = held.where(F.col("period") == before)
    balances = materialize(
        balances_after(tables.ledger_entries, opening, before or "0001-01").select(*BALANCE_COLUMNS, "period_end")
    )
    return _store(tables, balances, before, store).where(F.col("period") >= start)


def _store(tables, balances: DataFrame, after: str | None, store: str) -> DataFrame:
    closed = materialize(Close(tables, balances=balances, after=after).trial_balance())
    replace_groups(balances.select(*BALANCE_COLUMNS), f"{store}/account_balances", balances, ("period",))
    replace_groups(closed, f"{store}/entity_trial_balance", closed, ("period",))
    return read_stored(closed.sparkSession, f"{store}/entity_trial_balance", closed.schema)


def restatement_impact(
    entries: DataFrame,
    account_map: DataFrame,
    catalogue: DataFrame,
    entities: DataFrame,
    fx_rates: DataFrame,
    close_days: int = 5,
    cfg: CloseConfig = DEFAULT,
) -> DataFrame:
    """Statement lines whose balance today differs from the one that was closed.

    A month closes at the end of the day ``close_days`` after its last day. An entry counts
    today from the month it is dated in, and counted in the closes from the first month that
    closed after it was loaded. So every entry moves two running balances, each once, and no
    close has to be built again. An entry delivered again counts from its first delivery.
    """
    once = (
        entries.filter(~is_reversed("reversed"))
        .groupBy("entity", "entry_no", F.col("gl_account_no").alias("account"), "posting_date", "amount")
        .agg(F.min("loaded_at").alias("loaded_at"))
    )
    dated = F.trunc("posting_date", "month")
    known = F.greatest(dated, F.trunc(F.date_sub(F.to_date("loaded_at"), close_days), "month"))
    moved = once.groupBy("entity", "account", dated.alias("dated"), known.alias("known")).agg(F.sum("amount").alias("amount"))
    nothing = F.lit(0).cast(moved.schema["amount"].dataType)
    steps = F.array(
        F.struct(F.col("dated").alias("month"), F.col("amount").alias("amount_local"), nothing.alias("closed")),
        F.struct(F.col("known").alias("month"), nothing.alias("amount_local"), F.col("amount").alias("closed")),
    )
    last = last_month(entries, "posting_date")
    monthly = (
        moved.select("entity", "account", F.inline(steps))
        .filter(F.col("month") <= last)
        .groupBy("entity", "account", "month")
        .agg(F.sum("amount_local").alias("amount_local"), F.sum("closed").alias("closed"))
    )
    balances = cumulative_balances(monthly, ["entity", "account"], ["amount_local", "closed"], last)
    balances = balances.withColumn("amount_local", money("amount_local")).withColumn("closed", money("closed"))
    rows = translate(balances, account_map, catalogue, entities, fx_rates, cfg, keep=["closed"])
    lines = rows.groupBy("entity", "period", "line_code").agg(
        money(F.sum(F.col("closed") * F.col("sign_multiplier"))).alias("closed_local"),
        money(F.sum("amount_presentation")).alias("current_local"),
        F.max("rate").alias("rate"),
    )
    return (
        lines.filter("closed_local <> current_local")
        .withColumn("closed_group", money(F.col("closed_local") * F.col("rate")))
        .withColumn("current_group", money(F.col("current_local") * F.col("rate")))
        .withColumn("change_group", money(F.col("current_group") - F.col("closed_group")))
        .drop("rate")
    )
