"""Exchange-rate diagnostics: rates implied by supplied group amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.config import DEFAULT, CloseConfig
from ledgerloom.functions.expressions import period_of

# Share of a group's ratios on either side of the median that are looked at one by one. The
# sketch's own error is a tenth of it.
MARGIN = 0.01


def implied_rates(desc_entries: DataFrame, entities: DataFrame, min_rows: int = 5, min_local: int = 1000,
                  cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Upper median of group / local over large postings per foreign (currency, month).

    The median is exact, but only the ratios close to it are sorted: a quantile sketch, which
    is merged from all tasks, gives a range that holds it, and counts tell its place in there.
    Groups with fewer than ``min_rows`` ratios give no row.
    """
    ccy = entities.select(F.col("entity_code").alias("entity"), "functional_ccy")
    rows = (
        desc_entries.filter(F.col("amount_group_supplied").isNotNull() & (F.abs("net_debit_credit") > min_local))
        .join(F.broadcast(ccy), "entity", "inner")
        .filter(F.col("functional_ccy") != cfg.group_currency)
        .select(
            F.col("functional_ccy").alias("currency"),
            period_of("posting_date").alias("period"),
            (F.col("amount_group_supplied").cast("double") / F.col("net_debit_credit").cast("double")).alias("ratio"),
        )
    )
    around = F.percentile_approx("ratio", [0.5 - MARGIN, 0.5 + MARGIN], int(10 / MARGIN))
    ranges = rows.groupBy("currency", "period").agg(F.count(F.lit(1)).alias("rows"), around.alias("range"))
    ranges = ranges.filter(F.col("rows") >= min_rows)
    # Few distinct values are left of a group: one count for all below the range, and those in it.
    low, high = F.col("range")[0], F.col("range")[1]
    value = F.when(F.col("ratio") >= low, F.col("ratio"))
    near = rows.join(F.broadcast(ranges), ["currency", "period"]).filter(F.col("ratio") <= high)
    counted = near.groupBy("currency", "period", "rows", value.alias("ratio")).agg(F.count(F.lit(1)).alias("n"))
    running = Window.partitionBy("currency", "period").orderBy(F.asc_nulls_first("ratio"))
    through = F.sum("n").over(running.rowsBetween(Window.unboundedPreceding, 0))
    target = F.floor(F.col("rows") / 2)
    picked = counted.withColumn("through", through).filter(
        F.col("ratio").isNotNull() & (F.col("through") - F.col("n") <= target) & (target < F.col("through"))
    )
    return picked.select("currency", "period", F.col("rows").cast("int").alias("rows"), F.col("ratio").alias("implied_rate"))
