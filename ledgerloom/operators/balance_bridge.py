"""Why a statement line moved since the month before.

The change of a line's group balance has three causes: what was posted, what came from or
went to other lines because accounts were mapped anew, and what exchange rates did to the
balance that was already there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.config import DEFAULT, CloseConfig
from ledgerloom.functions.expressions import money, month_of_period, period_of
from ledgerloom.operators.close import applied_rate, attach_rates, translate
from ledgerloom.operators.ledger import last_month, ledger_balances

PARTS = ("opening", "postings", "exchange", "closing")


def balance_bridge(
    entries: DataFrame,
    account_map: DataFrame,
    catalogue: DataFrame,
    entities: DataFrame,
    fx_rates: DataFrame,
    cfg: CloseConfig = DEFAULT,
) -> DataFrame:
    """Opening balance, postings, reclassified accounts, exchange differences and closing
    balance per (entity, line_code, period), in group currency and presentation sign.

    A line has a row in each month in which it holds accounts, and in the month after, where
    the accounts that left it show as reclassified. Unmapped accounts form the NULL line. A
    missing rate counts as 0. The parts are rounded after summing, so they can miss the
    closing balance in the last place.
    """
    # Balances have no idle months left out, so the row before is the month before.
    months = Window.partitionBy("entity", "account").orderBy("period")
    before = F.coalesce(F.lag("amount_local").over(months), F.lit(0))
    balances = ledger_balances(entries).withColumn("prior", money(before))
    rows = translate(balances, account_map, catalogue, entities, fx_rates, cfg, keep=["prior"])
    # All accounts of a line share its sign and rate, so both apply to the sums.
    lines = rows.groupBy("entity", "line_code", "statement_type", "period").agg(
        money(F.sum((F.col("amount_local") - F.col("prior")) * F.col("sign_multiplier"))).alias("posted"),
        money(F.sum(F.col("prior") * F.col("sign_multiplier"))).alias("held"),
        F.coalesce(F.sum("amount_group"), F.lit(0)).alias("closing"),
        F.coalesce(F.max("rate"), F.lit(0)).alias("rate"),
    )
    month = month_of_period("period")
    nothing = F.lit(0)
    earlier = attach_rates(
        lines.withColumn("this_period", F.col("period")).withColumn("period", period_of(F.add_months(month, -1))),
        entities,
        fx_rates,
    )
    moved = earlier.select(
        "entity",
        "line_code",
        F.col("this_period").alias("period"),
        nothing.alias("opening"),
        (F.col("posted") * F.col("rate")).alias("postings"),
        (F.col("held") * (F.col("rate") - F.coalesce(applied_rate(cfg), nothing))).alias("exchange"),
        "closing",
    )
    carried = lines.filter(month < last_month(entries, "posting_date")).select(
        "entity",
        "line_code",
        period_of(F.add_months(month, 1)).alias("period"),
        F.col("closing").alias("opening"),
        nothing.alias("postings"),
        nothing.alias("exchange"),
        nothing.alias("closing"),
    )
    bridge = moved.unionByName(carried).groupBy("entity", "line_code", "period").agg(*[F.sum(c).alias(c) for c in PARTS])
    reclassified = F.col("closing") - F.col("opening") - F.col("postings") - F.col("exchange")
    return bridge.select(
        "entity",
        "line_code",
        "period",
        money("opening").alias("opening_group"),
        money("postings").alias("postings_group"),
        money(reclassified).alias("reclassified_group"),
        money("exchange").alias("exchange_group"),
        money("closing").alias("closing_group"),
    )
