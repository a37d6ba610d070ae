"""Ledger movements from the monthly balance sheets of an entity without account codes.

Such an entity reports, each month, every line's balance by description, in local and
usually also in group currency. The ledger needs movements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import DEFAULT, CloseConfig
from ledgerloom.functions.expressions import GROUP_MONEY, money, period_end
from ledgerloom.operators import dimensions as dims


def with_group_balances(sheets: DataFrame, entities: DataFrame, fx_rates: DataFrame, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Fill group balances that a sheet does not give: the local balance at the month's
    closing rate of the entity's currency, 0 where that rate is missing."""
    currencies = dims.entity_currencies(entities).select("entity", "functional_ccy")
    rates = dims.rate_pairs(fx_rates).select(F.col("currency").alias("functional_ccy"), "period", "closing_rate")
    priced = sheets.join(F.broadcast(currencies), "entity", "left").join(
        F.broadcast(rates), ["functional_ccy", "period"], "left"
    )
    rate = F.when(F.col("functional_ccy") == cfg.group_currency, F.lit(1)).otherwise(F.coalesce("closing_rate", F.lit(0)))
    group = F.coalesce(F.col("group_balance").cast(GROUP_MONEY), (F.col("local_balance") * rate).cast(GROUP_MONEY))
    return priced.select("entity", "period", "description", "local_balance", group.alias("group_balance"))


def movements_from_balances(
    sheets: DataFrame, entities: DataFrame, fx_rates: DataFrame, cfg: CloseConfig = DEFAULT, places: int = 2
) -> DataFrame:
    """Movements that lead from each sheet to the next, dated at the month's end.

    ``sheets`` holds (entity, period, description, local_balance, group_balance), with a
    NULL group balance where the sheet has none. A balance adds to its own month and is
    taken back in the entity's next sheet, so the sum per month is the movement, also for
    lines that appear or vanish, and no month's balances need to be sorted. Descriptions
    compare exactly; lines that repeat within a sheet add up. Rows where both movements
    round to 0 are left out.
    """
    balances = with_group_balances(sheets, entities, fx_rates, cfg)
    # One row per sheet: bounded by entities x months.
    months = sheets.groupBy("entity").agg(F.sort_array(F.collect_set("period")).alias("months"))
    following = months.select("entity", F.posexplode("months").alias("at", "period"), "months").select(
        "entity", "period", F.get("months", F.col("at") + 1).alias("next_period")
    )
    effects = F.array(
        F.struct(F.col("period").alias("in_period"), F.lit(1).alias("sign")),
        F.struct(F.col("next_period").alias("in_period"), F.lit(-1).alias("sign")),
    )
    spread = balances.join(following, ["entity", "period"]).select(
        "entity", "description", "local_balance", "group_balance", F.inline(effects)
    ).filter(F.col("in_period").isNotNull())

    def movement(balance: str):
        signed = F.when(F.col("sign") == 1, F.col(balance)).otherwise(-F.col(balance))
        return money(F.round(F.sum(signed), places))

    moved = spread.groupBy("entity", "in_period", "description").agg(
        movement("local_balance").alias("net_debit_credit"), movement("group_balance").alias("amount_group_supplied")
    )
    return moved.filter("net_debit_credit <> 0 OR amount_group_supplied <> 0").select(
        "entity", period_end("in_period").alias("posting_date"), "description", "net_debit_credit", "amount_group_supplied"
    )
