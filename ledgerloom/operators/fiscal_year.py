"""The close by financial year.

Income and expenses start anew each year, while assets, equity and liabilities go on. What a
year leaves behind are its net profit, which joins retained earnings, and its computed tax,
which stays deducted from the tax recoverable.

An account's balance since the start of the year is its balance less that at the end of the
year before. Both come from the cumulative balances, so the ledger is read once, and
everything here works on account-months.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.config import DEFAULT, CloseConfig
from ledgerloom.functions.expressions import GROUP_MONEY, MONEY, group_money, money, month_of_period
from ledgerloom.operators import close, ledger
from ledgerloom.operators import dimensions as dims
from ledgerloom.session import materialize

AMOUNTS = ("amount_local", "supplied_group", "unsupplied_local")


def financial_year(period: Column, first_month: int) -> Column:
    """The calendar year in which the financial year of a 'YYYY-MM' period begins."""
    return F.year(F.add_months(month_of_period(period), 1 - first_month))


def all_balances(tables) -> DataFrame:
    """Cumulative balances of the ledger, the ledger without codes and the accrual overlay,
    each with the part of the group amount that is already given."""
    shape = ("source", "entity", "account", "description", "period", "period_end", *AMOUNTS)
    none, nothing = F.lit(0).cast(MONEY), F.lit(None).cast("string")
    entries = ledger.ledger_balances(tables.ledger_entries).withColumns(
        {"source": F.lit("ledger"), "description": nothing, "supplied_group": none, "unsupplied_local": F.col("amount_local")}
    )
    codeless = ledger.descriptive_balances(tables.descriptive_entries).withColumns(
        {"source": F.lit("codeless"), "supplied_group": F.col("amount_group_supplied"),
         "unsupplied_local": F.col("amount_local_unsupplied")}
    )
    accruals = ledger.accrual_cumulative(tables.accrual_overlay).withColumns(
        {"source": F.lit("accrual"), "supplied_group": none, "unsupplied_local": F.col("amount_local")}
    )
    return reduce(DataFrame.unionByName, [part.select(*shape) for part in (entries, codeless, accruals)])


def with_year_openings(balances: DataFrame, first_month: int) -> DataFrame:
    """``balances`` with the year of each row and, as ``<amount>_before``, the same account's
    amounts at the end of the year before (0 if it had none)."""
    keys = ("source", "entity", "account", "description")
    dated = balances.withColumn("year", financial_year(F.col("period"), first_month))
    last = F.month("period_end") == (first_month + 10) % 12 + 1
    before = dated.where(last).select(
        *[F.col(key).alias(f"_{key}") for key in keys],
        (F.col("year") + 1).alias("_year"),
        *[F.col(amount).alias(f"{amount}_before") for amount in AMOUNTS],
    )
    same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    found = dated.join(before, reduce(Column.__and__, same, F.col("year") == F.col("_year")), "left")
    zero = {f"{amount}_before": F.coalesce(f"{amount}_before", F.lit(0).cast(MONEY)) for amount in AMOUNTS}
    return found.withColumns(zero).drop("_year", *[f"_{key}" for key in keys])


def year_lines(tables, first_month: int, cfg: CloseConfig) -> DataFrame:
    """Balances per entity, period and line in presentation signs: since the start of the
    financial year on income and expense lines, since ever on all others and unmapped."""
    balances = with_year_openings(all_balances(tables), first_month)
    mapped = close.attach_statement_lines(close.map_accounts(balances, tables.account_map), tables.line_catalogue)
    # Accruals count only where they are mapped.
    mapped = mapped.where((F.col("source") != "accrual") | F.col("statement_type").isNotNull())
    priced = close.attach_rates(mapped, tables.entity_register, tables.fx_rates)
    in_year = F.col("statement_type") == "SCI"

    sign = F.coalesce("sign_multiplier", F.lit(1))

    def presented(name: str) -> Column:
        return money((F.col(name) - F.when(in_year, F.col(f"{name}_before")).otherwise(F.lit(0).cast(MONEY))) * sign)

    accrual = F.col("source") == "accrual"
    rate = F.when(accrual, close.applied_rate(cfg, missing_as_one=True)).otherwise(close.applied_rate(cfg))
    translated = group_money(presented("unsupplied_local") * rate)
    # A codeless account whose rate is missing still has the group amounts that came with it.
    translated = F.when(F.col("source") == "codeless", F.coalesce(translated, F.lit(0).cast(GROUP_MONEY))).otherwise(translated)
    group = group_money(group_money(presented("supplied_group")) + translated)
    rows = priced.select(
        "entity", "period", "line_code", "statement_type", "category_l1", sign.alias("sign_multiplier"),
        presented("amount_local").alias("amount_local"),
        F.when(accrual, group_money(money(group))).otherwise(group).alias("amount_group"),
    )
    return close.line_grain(rows)


def carried_forward(profit: DataFrame, tax: DataFrame, first_month: int, cfg: CloseConfig) -> DataFrame:
    """What all earlier financial years left behind, per entity and period: net profit on
    retained earnings, and less tax recoverable. A year counts with its last month."""
    year = financial_year(F.col("period"), first_month)
    both = profit.join(tax.select("entity", "period", "top_up_local", "top_up_group"), ["entity", "period"], "left")
    left = both.groupBy("entity", year.alias("year")).agg(
        F.max_by(F.struct("net_profit_local", "net_profit_group", "top_up_local", "top_up_group"), "period").alias("last")
    )
    earlier = Window.partitionBy("entity").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    sums = left.select("entity", "year", *[
        F.sum(f"last.{name}").over(earlier).alias(name)
        for name in ("net_profit_local", "net_profit_group", "top_up_local", "top_up_group")
    ])
    legs = F.inline(F.array(
        F.struct(F.lit(cfg.retained_earnings_line).alias("line_code"), F.col("net_profit_local").alias("amount_local"),
                 F.col("net_profit_group").alias("amount_group")),
        F.struct(F.lit(cfg.tax_recoverable_line).alias("line_code"), (-F.col("top_up_local")).alias("amount_local"),
                 (-F.col("top_up_group")).alias("amount_group")),
    ))
    periods = profit.select("entity", "period", year.alias("year"))
    return periods.join(sums, ["entity", "year"]).select("entity", "period", legs).where("amount_local IS NOT NULL")


def fiscal_year_close(tables, first_month: int = 1, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Trial balance per entity, period and statement line whose income and expenses restart
    in ``first_month``, with the group amount of twelve months earlier beside each line.

    The translation reserve takes what is missing in group currency for the debits and
    credits of all rows but the year's net profit to cancel, unmapped balances included."""
    lines = materialize(year_lines(tables, first_month, cfg))
    tax = close.computed_tax(lines, tables.tax_rates, cfg)
    profit = materialize(close.net_profit(lines, tax, cfg))
    shape = ("entity", "period", "line_code", "amount_local", "amount_group")
    parts = [lines, close.tax_journal(tax, cfg), carried_forward(profit, tax, first_month, cfg)]
    rows = reduce(DataFrame.unionByName, [
        part.select("entity", "period", "line_code", money("amount_local").alias("amount_local"),
                    group_money("amount_group").alias("amount_group"))
        for part in parts
    ])
    catalogue = dims.statement_lines(tables.line_catalogue).select("line_code", "statement_type", "sign_multiplier")
    sums = materialize(
        rows.groupBy("entity", "period", "line_code").agg(
            F.sum("amount_local").cast(MONEY).alias("amount_local"), F.sum("amount_group").cast(GROUP_MONEY).alias("amount_group")
        ).join(F.broadcast(catalogue), "line_code", "left")
    )
    debit = F.when(F.col("sign_multiplier") == -1, -F.col("amount_group")).otherwise(F.col("amount_group"))
    reserve_sign = catalogue.where(F.col("line_code") == cfg.translation_reserve_line).select(F.max("sign_multiplier")).scalar()
    reserve = sums.groupBy("entity", "period").agg(money(-F.sum(debit)).alias("missing")).where(
        F.abs("missing") > F.lit(cfg.reserve_threshold).cast("decimal(10,4)")
    ).select("entity", "period", F.lit(cfg.translation_reserve_line).alias("line_code"), F.lit(0).cast(MONEY).alias("amount_local"),
             group_money(F.col("missing") * reserve_sign).alias("amount_group"))
    year_profit = profit.select("entity", "period", "line_code", F.col("net_profit_local").alias("amount_local"),
                                group_money("net_profit_group").alias("amount_group"))
    balance = materialize(
        sums.where("line_code IS NOT NULL").select(*shape).unionByName(reserve).unionByName(year_profit)
        .groupBy("entity", "period", "line_code")
        .agg(money(F.sum("amount_local")).alias("amount_local"), money(F.sum("amount_group")).alias("amount_group"))
        .join(F.broadcast(catalogue.drop("sign_multiplier")), "line_code", "left")
    )
    later = F.date_format(F.add_months(month_of_period("period"), 12), "yyyy-MM")
    year_before = balance.select("entity", later.alias("period"), "line_code", F.col("amount_group").alias("prior_year_group"))
    return balance.join(year_before, ["entity", "period", "line_code"], "left").select(
        "entity", "period", "line_code", "statement_type", "amount_local", "amount_group", "prior_year_group"
    )
