"""Data-quality checks. Each returns the violations (empty means pass) unless noted.

All are single-pass filters or partial-then-final aggregates; the few joins run
against bounded dimensions or at account-month grain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import MONEY, money
from ledgerloom.operators import dimensions as dims
from ledgerloom.operators import ledger
from ledgerloom.operators.ordering import number_rows

DEFAULT_REQUIRED_LEDGER_COLUMNS = ("entry_no", "entity", "posting_date", "gl_account_no", "amount")
DEFAULT_CONSOLIDATION_METHODS = ("Full", "Equity", "Sub-consolidated")


def check_not_null(df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()) -> DataFrame:
    """One row per (column, violating row) where that column is NULL, with the row's
    identifying columns. A single pass: each row explodes into the names of its NULL
    columns."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    flagged = df.select(*id_columns, F.filter(names, lambda x: x.isNotNull()).alias("_nulls"))
    return flagged.select(F.explode("_nulls").alias("column_name"), *id_columns)


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repeated non-NULL keys with their counts."""
    keyed = df
    for c in columns:
        keyed = keyed.filter(F.col(c).isNotNull())
    return keyed.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Distinct values outside ``values`` (exact comparison) with counts; NULL passes."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_relationships(child: DataFrame, child_cols: Sequence[str], parent: DataFrame, parent_cols: Sequence[str]) -> DataFrame:
    """Child keys with no parent row, with the number of child rows. Child rows are
    counted per key first (map-side partial aggregation) so the anti join runs on
    distinct keys."""
    keyed = child
    for c in child_cols:
        keyed = keyed.filter(F.col(c).isNotNull())
    counts = keyed.groupBy(*child_cols).agg(F.count(F.lit(1)).alias("entries"))
    parents = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, child_cols)]).distinct()
    return counts.join(parents, list(child_cols), "left_anti")


def ledger_null_keys(entries: DataFrame, columns: Sequence[str] = DEFAULT_REQUIRED_LEDGER_COLUMNS) -> DataFrame:
    """Ledger rows with a NULL in a required column, one row per (column, row)."""
    out = check_not_null(entries, columns, ["entity", "entry_no"])
    return out.select("column_name", "entity", F.col("entry_no").cast("long"))


def duplicate_entry_numbers(entries: DataFrame) -> DataFrame:
    """(entity, entry_no) groups with more than one row; identical when all copies
    agree in every column.

    Rows are compared by two 64-bit hashes, over the columns forwards and backwards, so
    that a few numbers per entry are shuffled and not the rows. Hashes skip NULLs;
    hashing where they stand keeps (NULL, 'a') apart from ('a', NULL)."""
    values = [part for c in entries.columns for part in (F.col(c), F.col(c).isNull())]
    hashed = entries.filter(F.col("entry_no").isNotNull()).select(
        "entity", "entry_no", F.xxhash64(*values).alias("_forwards"), F.xxhash64(*reversed(values)).alias("_backwards")
    )
    alike = (F.min("_forwards") == F.max("_forwards")) & (F.min("_backwards") == F.max("_backwards"))
    return (
        hashed.groupBy("entity", "entry_no")
        .agg(F.count(F.lit(1)).alias("rows"), alike.alias("identical"))
        .filter(F.col("rows") > 1)
    )


def duplicate_map_starts(account_map: DataFrame) -> DataFrame:
    """Account-map keys (entity, account, effective_from) that occur more than once,
    with the distinct lines they carry (bounded by the line catalogue)."""
    return (
        account_map.groupBy("entity", "account", "effective_from")
        .agg(F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_set("line_code")).alias("lines"))
        .filter(F.col("rows") > 1)
    )


def unknown_consolidation_methods(entities: DataFrame, accepted: Sequence[str] = DEFAULT_CONSOLIDATION_METHODS) -> DataFrame:
    return check_accepted_values(entities, "consolidation_method", accepted)


def orphan_ledger_accounts(entries: DataFrame, gl_accounts: DataFrame) -> DataFrame:
    """Ledger accounts with no chart row for their entity, with entry counts."""
    return check_relationships(entries, ["entity", "gl_account_no"], gl_accounts, ["entity", "gl_account_no"])


def check_tb_balances(entries: DataFrame, tolerance: int = 1) -> DataFrame:
    """Entity-periods whose cumulative debits and credits differ by more than 1."""
    bal = ledger.ledger_debit_credit_balances(entries)
    diff = F.col("debits") - F.col("credits")
    return bal.filter(F.abs(diff) > tolerance).select(
        "entity", "period", money("debits").alias("debits"), money("credits").alias("credits"), money(diff).alias("difference")
    )


def check_unmapped_accounts(translated: DataFrame, descriptive: DataFrame) -> DataFrame:
    """Unmapped accounts with a non-zero balance per (entity, account, period),
    ranked by absolute size (largest first)."""
    cols = ["entity", "account", "period", "amount_local"]
    rows = translated.filter(F.col("line_code").isNull()).select(*cols).unionByName(
        descriptive.filter(F.col("line_code").isNull()).select(*cols)
    ).filter(F.col("amount_local") != 0)
    order = [F.abs(F.col("amount_local")).desc(), F.col("entity"), F.col("account"), F.col("period")]
    return number_rows(rows, order, "rank").select("rank", *cols)


def check_map_overlaps(account_map: DataFrame) -> DataFrame:
    """Pairs of map rows for one account whose inclusive spans intersect, each pair
    once: b starts later, or at the same start with a greater line. Exact copies
    never pair; repeated rows give repeated pairs."""
    a = account_map.select(
        "entity", "account", F.col("line_code").alias("line_a"),
        F.col("effective_from").alias("from_a"), F.col("effective_to").alias("to_a"),
    )
    b = account_map.select(
        F.col("entity").alias("_b_entity"), F.col("account").alias("_b_account"), F.col("line_code").alias("line_b"),
        F.col("effective_from").alias("from_b"), F.col("effective_to").alias("to_b"),
    )
    later = (F.col("from_b") > F.col("from_a")) | (
        (F.col("from_b") == F.col("from_a")) & (F.col("line_b") > F.col("line_a"))
    )
    cond = (
        (F.col("entity") == F.col("_b_entity"))
        & (F.col("account") == F.col("_b_account"))
        & later
        & (F.col("from_b") <= F.col("to_a"))
        & (F.col("from_a") <= F.col("to_b"))
    )
    return a.join(b, cond, "inner").select(
        "entity", "account", "line_a", "line_b", "from_a", "to_a", "from_b", "to_b"
    )


def check_journals_balance(journals: DataFrame, tolerance: int = 1) -> DataFrame:
    """Elimination journals out of balance by more than 1 in a period, posted or not."""
    per = journals.filter(F.col("input_type") == "ELIMINATION").groupBy("journal_id", "period").agg(
        money(F.sum(F.coalesce(F.col("debit_group"), F.lit(0)))).alias("debits"),
        money(F.sum(F.coalesce(F.col("credit_group"), F.lit(0)))).alias("credits"),
    )
    diff = F.col("debits") - F.col("credits")
    return per.filter(F.abs(diff) > tolerance).select("journal_id", "period", "debits", "credits", money(diff).alias("difference"))


def check_reserve_masking(reserve: DataFrame, tolerance: int = 1) -> DataFrame:
    """Posted translation-reserve rows whose unmapped share exceeds 1."""
    return reserve.filter(F.col("posted") & (F.abs(F.col("unmapped_group")) > tolerance)).select(
        "entity", "period", "reserve_group", "unmapped_group"
    )


def check_accruals_net_zero(overlay: DataFrame, tolerance: int = 1) -> DataFrame:
    """Entity-months with accrual rows whose cumulative accruals miss zero by more
    than 1. Monthly sums first, then a running sum per entity."""
    monthly = overlay.groupBy("entity", "period").agg(F.sum("accrual_local").alias("_m"))
    w = Window.partitionBy("entity").orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = monthly.select("entity", "period", money(F.sum("_m").over(w)).alias("cumulative"))
    return running.filter(F.abs(F.col("cumulative")) > tolerance)


def check_budget_ties(budget_lines: DataFrame, catalogue: DataFrame, tolerance: int = 1) -> DataFrame:
    """Per period, the entity budget on INCOME statement lines against the group
    budget on REVENUE report lines; rows where they differ by more than 1.

    Income lines are positive on both bases, so they compare directly.
    """
    stmt = dims.statement_lines(catalogue).filter(F.col("category_l1") == "INCOME").select("line_code")
    revenue = dims.report_lines(catalogue).filter(F.col("section") == "REVENUE").select("line_code")
    budget = budget_lines.dropDuplicates(["budget_level", "entity", "line_code", "period"])
    entity_side = (
        budget.filter(F.col("budget_level") == "ENTITY")
        .join(F.broadcast(stmt), "line_code", "left_semi")
        .groupBy("period")
        .agg(F.sum("amount_budget_group").alias("entity_income"))
    )
    group_side = (
        budget.filter(F.col("budget_level") == "GROUP")
        .join(F.broadcast(revenue), "line_code", "left_semi")
        .groupBy("period")
        .agg(F.sum("amount_budget_group").alias("group_income"))
    )
    both = group_side.join(entity_side, "period", "full")
    g = F.coalesce(F.col("group_income"), F.lit(0))
    e = F.coalesce(F.col("entity_income"), F.lit(0))
    return both.select(
        "period", money(g).alias("group_income"), money(e).alias("entity_income"), money(g - e).alias("difference")
    ).filter(F.abs(F.col("difference")) > tolerance)


def check_budget_cumulation(ytd: DataFrame, mtd: DataFrame, keys: Sequence[str], tolerance: int = 1) -> DataFrame:
    """Rows whose year-to-date figure is not the prior month's year-to-date (0 in
    January) plus the month's figure, within 1. ``ytd`` and ``mtd`` carry keys,
    ``period`` and ``amount``."""
    w = Window.partitionBy(*keys, F.substring("period", 1, 4)).orderBy("period")
    y = ytd.select(*keys, "period", F.col("amount").alias("ytd"))
    y = y.withColumn("prior_ytd", F.coalesce(F.lag("ytd").over(w), F.lit(0)))
    m = mtd.groupBy(*keys, "period").agg(F.sum("amount").alias("month"))
    joined = y.join(m, [*keys, "period"], "left")
    expected = F.col("prior_ytd") + F.coalesce(F.col("month"), F.lit(0))
    return joined.select(
        *keys, "period", money("ytd").alias("ytd"), money("prior_ytd").alias("prior_ytd"),
        money(F.coalesce(F.col("month"), F.lit(0))).alias("month"), money(F.col("ytd") - expected).alias("difference"),
    ).filter(F.abs(F.col("difference")) > tolerance)


def budget_month_gaps(budget_lines: DataFrame) -> DataFrame:
    """Budget series rows (after January) whose previous month is missing, so their
    year-to-date figure cannot be checked against a prior figure."""
    keys = ["budget_level", "entity", "line_code"]
    b = budget_lines.dropDuplicates([*keys, "period"])
    w = Window.partitionBy(*keys, F.substring("period", 1, 4)).orderBy("period")
    prev = F.lag("period").over(w)
    expected = F.date_format(F.add_months(F.to_date(F.concat(F.col("period"), F.lit("-01"))), -1), "yyyy-MM")
    with_prev = b.select(*keys, "period", "amount_budget_group", prev.alias("_prev"), expected.alias("_expected"))
    return with_prev.filter(
        (F.substring("period", 6, 2) != "01") & (F.col("_prev").isNull() | (F.col("_prev") != F.col("_expected")))
    ).select(*keys, "period", F.col("amount_budget_group").cast(MONEY).alias("ytd"), F.col("_prev").alias("previous_period"))
