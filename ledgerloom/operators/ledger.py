"""Ledger staging: cleaning, monthly movements and cumulative month-end balances.

The cumulative balance of a key at a month end is the sum of every movement dated on
or before that day. Rather than copying each entry into every later month and joining
(work = entries x months), movements are first summed to (key, month) with map-side
partial aggregation, then a running sum over the key's months gives the balance, and
idle months are filled by exploding the gap up to the next active month. Every later
join runs at account-month grain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import (
    MONEY,
    hashed_code,
    is_reversed,
    month_of_period,
)

LEDGER_KEY = ("entity", "entry_no")


def clean_ledger(entries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop reversed rows and keep each (entity, entry_no) once.

    Repeated deliveries of an entry are identical copies, so any copy serves.
    Only ``columns`` travel through the de-duplicating shuffle, which is keyed on
    (entity, entry_no) and therefore evenly spread even when one account is hot.
    """
    return dedupe_entries(entries.filter(~is_reversed("reversed")), columns)


def dedupe_entries(entries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per (entity, entry_no) with ``columns``.

    Copies of an entry are identical, so the distinct rows are the entries. That is a hash
    aggregation without a sort, and deterministic, which lets Spark reuse the shuffle
    wherever the same ledger feeds several branches of one plan.
    """
    rest = [c for c in dict.fromkeys(columns) if c not in LEDGER_KEY]
    return entries.select(*LEDGER_KEY, *rest).distinct()


def last_month(df: DataFrame, date_col: str) -> Column:
    """Scalar subquery: first day of the latest month in ``date_col``."""
    return df.select(F.max(F.trunc(F.col(date_col), "month"))).scalar()


def last_month_of_periods(df: DataFrame, period_col: str = "period") -> Column:
    return df.select(F.max(month_of_period(period_col))).scalar()


def monthly_movements(
    rows: DataFrame,
    keys: Sequence[str],
    sums: dict[str, Column],
    month: Column,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Sum movements to (keys, month). ``sums`` maps output names to summed columns;
    ``extra`` holds further aggregates (flags, texts) to carry."""
    aggs = [F.sum(c).alias(name) for name, c in sums.items()]
    aggs += [c.alias(name) for name, c in (extra or {}).items()]
    return rows.groupBy(*keys, month.alias("month")).agg(*aggs)


def cumulative_balances(
    monthly: DataFrame,
    keys: Sequence[str],
    sum_cols: Sequence[str],
    through: Column,
    running_max: Sequence[str] = (),
) -> DataFrame:
    """Month-end cumulative balances from each key's first month through ``through``.

    ``monthly`` holds one row per (keys, month) with movement columns. The result has
    one row per (keys, month) for every month from the key's first active month to
    ``through`` inclusive, idle months included, with running sums of ``sum_cols`` and
    running maxima of ``running_max``. Output adds ``period`` ('YYYY-MM') and
    ``period_end`` (last day of the month).
    """
    ordered = Window.partitionBy(*keys).orderBy("month")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [F.col(k) for k in keys]
    cols += [F.sum(c).over(running).alias(c) for c in sum_cols]
    cols += [F.max(c).over(running).alias(c) for c in running_max]
    cols += [F.col("month"), F.lead("month").over(ordered).alias("_next")]
    stepped = monthly.select(*cols)
    fill_to = F.coalesce(F.add_months(F.col("_next"), -1), through)
    months = F.sequence(F.col("month"), fill_to, F.expr("INTERVAL 1 MONTH"))
    dense = stepped.select(*keys, *sum_cols, *running_max, F.explode(months).alias("month"))
    return dense.withColumn("period", F.date_format("month", "yyyy-MM")).withColumn(
        "period_end", F.last_day("month")
    )


def ledger_balances(entries: DataFrame, by: Sequence[str] = (), through: Column | None = None) -> DataFrame:
    """Cumulative debit-positive balance per (entity, account, period) of the standard ledger.

    Keys run from their first posting month to the last month with any posting in the
    ledger, or to the month ``through``. Columns: entity, account, period, period_end,
    amount_local. Further ledger columns ``by`` split the balances and come first.
    """
    keys = [*by, "entity", "account"]
    last = last_month(entries, "posting_date") if through is None else through
    clean = clean_ledger(entries, ["gl_account_no", "posting_date", "amount", *by])
    monthly = monthly_movements(
        clean.withColumnRenamed("gl_account_no", "account"),
        keys,
        {"amount_local": F.col("amount")},
        F.trunc("posting_date", "month"),
    )
    balances = cumulative_balances(monthly, keys, ["amount_local"], last)
    return balances.select(
        *keys, "period", "period_end", F.col("amount_local").cast(MONEY).alias("amount_local")
    )


def balances_after(entries: DataFrame, opening: DataFrame, period: str) -> DataFrame:
    """Balances as :func:`ledger_balances` gives them, for the months after ``period``
    ('YYYY-MM') only, going on from ``opening`` (entity, account, amount_local), the balances
    at its end. Only entries dated later are read."""
    month = month_of_period(F.lit(period))
    later = entries.filter(F.col("posting_date") > F.last_day(month))
    clean = clean_ledger(later, ["gl_account_no", "posting_date", "amount"])
    moved = monthly_movements(
        clean.withColumnRenamed("gl_account_no", "account"),
        ["entity", "account"],
        {"amount_local": F.col("amount")},
        F.trunc("posting_date", "month"),
    )
    start = opening.select("entity", "account", month.alias("month"), "amount_local")
    balances = cumulative_balances(
        moved.unionByName(start), ["entity", "account"], ["amount_local"], last_month(entries, "posting_date")
    )
    return balances.filter(F.col("month") > month).select(
        "entity", "account", "period", "period_end", F.col("amount_local").cast(MONEY).alias("amount_local")
    )


def ledger_debit_credit_balances(entries: DataFrame) -> DataFrame:
    """Cumulative debits and credits per (entity, period) from each entity's first
    posting month to the last posting month overall."""
    clean = clean_ledger(entries, ["posting_date", "debit_amount", "credit_amount"])
    monthly = monthly_movements(
        clean,
        ["entity"],
        {"debits": F.col("debit_amount"), "credits": F.col("credit_amount")},
        F.trunc("posting_date", "month"),
    )
    return cumulative_balances(monthly, ["entity"], ["debits", "credits"], last_month(entries, "posting_date"))


def descriptive_balances(entries: DataFrame) -> DataFrame:
    """Key the codeless ledger by a hash of its raw description and accumulate.

    account = entity, '-', the first 10 upper-case hex digits of the MD5 of the raw
    description (so case and blanks matter). Rows with a NULL or blank description are
    dropped; repeated rows are legitimate and all count. Besides the reported columns
    this keeps ``amount_local_unsupplied``, the local sum of rows without a supplied
    group amount, which translation needs (a supplied amount wins row by row).
    """
    rows = entries.filter(F.col("description").isNotNull() & (F.trim(F.col("description")) != ""))
    rows = rows.withColumn("account", hashed_code(F.col("entity"), F.col("description")))
    unsupplied = F.col("amount_group_supplied").isNull()
    monthly = monthly_movements(
        rows,
        ["entity", "account", "description"],
        {
            "amount_local": F.col("net_debit_credit"),
            "amount_group_supplied": F.col("amount_group_supplied"),
            "amount_local_unsupplied": F.when(unsupplied, F.col("net_debit_credit")),
        },
        F.trunc("posting_date", "month"),
        extra={"has_unsupplied": F.max(unsupplied)},
    )
    balances = cumulative_balances(
        monthly,
        ["entity", "account", "description"],
        ["amount_local", "amount_group_supplied", "amount_local_unsupplied"],
        last_month(entries, "posting_date"),
        running_max=["has_unsupplied"],
    )
    return balances.select(
        "entity",
        "account",
        "description",
        "period",
        "period_end",
        F.col("amount_local").cast(MONEY).alias("amount_local"),
        F.coalesce(F.col("amount_group_supplied"), F.lit(0)).cast(MONEY).alias("amount_group_supplied"),
        F.coalesce(F.col("amount_local_unsupplied"), F.lit(0)).cast(MONEY).alias("amount_local_unsupplied"),
        F.col("has_unsupplied"),
    )


def accrual_cumulative(overlay: DataFrame, through: Column | None = None) -> DataFrame:
    """Cumulative accrual overlay per (entity, account, description, period).

    Every overlay row counts as given. Keys run from their first accrual month to the
    last accrual month overall, or to the month ``through`` if that is later.
    """
    last = overlay.select(F.max(month_of_period("period"))).scalar()
    monthly = monthly_movements(
        overlay,
        ["entity", "account", "description"],
        {"amount_local": F.col("accrual_local")},
        month_of_period("period"),
    )
    balances = cumulative_balances(
        monthly,
        ["entity", "account", "description"],
        ["amount_local"],
        last if through is None else F.greatest(last, through),
    )
    return balances.select(
        "entity", "account", "description", "period", "period_end",
        F.col("amount_local").cast(MONEY).alias("amount_local"),
    )
