"""Cell-by-cell reconciliation of computed statements with reported ones, and the
summaries built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.config import DEFAULT, CloseConfig
from ledgerloom.functions.expressions import money
from ledgerloom.operators import dimensions as dims
from ledgerloom.operators.ordering import number_rows

RECON_KEYS = ("entity", "period", "statement", "line_code")


def computed_side(tb: DataFrame) -> DataFrame:
    """Presentation group amounts of the entity trial balance per statement cell."""
    return tb.filter(F.col("statement_type").isNotNull()).select(
        "entity", "period", F.col("statement_type").alias("statement"), "line_code", F.col("amount_group").alias("computed")
    )


def reported_side(by_line: DataFrame) -> DataFrame:
    return by_line.select("entity", "period", "statement", "line_code", F.col("reported_presentation").alias("reported"))


def reconcile(computed: DataFrame, reported: DataFrame, catalogue: DataFrame, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Compared cells with their classification and offset line: :func:`compare_cells`
    followed by :func:`name_offsets`."""
    return name_offsets(compare_cells(computed, reported, catalogue, cfg), catalogue)


def compare_cells(computed: DataFrame, reported: DataFrame, catalogue: DataFrame,
                  cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Full outer join of computed and reported cells over the reported periods, a
    missing side counting 0, with each difference classified (first match wins):
    tie, reported_nil, computed_nil, rounding_fx, classification.

    A classification difference names an offset line: another line of the same
    (entity, period, statement) whose difference, rounded to whole units half to
    even, mirrors it within max(1, 1%); the lowest line order wins. That is an
    equi-join on the rounded mirror value, not a pairing of all lines.
    """
    periods = reported.select("period").distinct()
    comp = computed.join(F.broadcast(periods), "period", "left_semi")
    joined = comp.join(reported, list(RECON_KEYS), "full")
    c = F.coalesce(F.col("computed"), F.lit(0)).cast("decimal(20,4)")
    r = F.coalesce(F.col("reported"), F.lit(0)).cast("decimal(20,4)")
    base = joined.select(*RECON_KEYS, c.alias("computed"), r.alias("reported")).withColumn(
        "difference", money(F.col("computed") - F.col("reported"))
    )
    d, rep, comp_amt = F.abs(F.col("difference")), F.abs(F.col("reported")), F.abs(F.col("computed"))
    tol = F.lit(cfg.tie_tolerance)
    reason = (
        F.when(d <= tol, F.lit("tie"))
        .when(rep <= tol, F.lit("reported_nil"))
        .when(comp_amt <= tol, F.lit("computed_nil"))
        .when((d < F.lit(cfg.rounding_fx_limit)) & (d <= F.lit(cfg.rounding_fx_share).cast("decimal(10,4)") * rep),
              F.lit("rounding_fx"))
        .otherwise(F.lit("classification"))
    )
    pct = F.when(rep <= tol, F.lit(None).cast("double")).otherwise(
        F.lit(100.0) * F.col("difference").cast("double") / F.col("reported").cast("double")
    )
    return base.withColumn("reason", reason).withColumn("pct", pct)


def name_offsets(classified: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add the offset line of each classification difference (see :func:`reconcile`)."""
    orders = dims.statement_lines(catalogue).select("line_code", "line_order")
    mirrors = classified.join(F.broadcast(orders), "line_code", "left").select(
        F.col("entity").alias("_e"), F.col("period").alias("_p"), F.col("statement").alias("_s"),
        F.col("line_code").alias("offset_line"), F.col("line_order").alias("_order"),
        F.col("difference").alias("_d"), F.bround(F.col("difference"), 0).alias("_key"),
    )
    wanted = classified.filter(F.col("reason") == "classification").select(
        *RECON_KEYS, "difference", F.bround(-F.col("difference"), 0).alias("_mirror")
    )
    limit = F.greatest(F.lit(1).cast("decimal(20,4)"), F.abs(F.col("difference")) * F.lit("0.01").cast("decimal(4,2)"))
    cond = (
        (F.col("entity") == F.col("_e")) & (F.col("period") == F.col("_p")) & (F.col("statement") == F.col("_s"))
        & (F.col("_key") == F.col("_mirror")) & (F.col("offset_line") != F.col("line_code"))
        & (F.abs(F.col("_d") + F.col("difference")) <= limit)
    )
    candidates = wanted.join(mirrors, cond, "inner")
    best = candidates.groupBy(*RECON_KEYS).agg(
        F.min(F.struct(F.col("_order").isNull().alias("_unknown"), F.col("_order"), F.col("offset_line"))).alias("_best")
    ).select(*RECON_KEYS, F.col("_best.offset_line").alias("offset_line"))
    return classified.join(best, list(RECON_KEYS), "left").select(
        *RECON_KEYS, "computed", "reported", "difference", "pct", "reason", "offset_line"
    )


def recon_summary(recon: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per (entity, period, statement): lines compared, tying and off, percent tying,
    absolute and largest non-tie differences, and both sides' category totals
    (income and expenses for SCI; assets and equity and liabilities for SFP)."""
    cats = dims.statement_lines(catalogue).select("line_code", "category_l1")
    rows = recon.join(F.broadcast(cats), "line_code", "left")
    off = F.col("reason") != "tie"
    first = ((F.col("statement") == "SCI") & (F.col("category_l1") == "INCOME")) | (
        (F.col("statement") == "SFP") & (F.col("category_l1") == "ASSETS")
    )
    second = ((F.col("statement") == "SCI") & (F.col("category_l1") == "EXPENSES")) | (
        (F.col("statement") == "SFP") & (F.col("category_l1") == "EQUITY AND LIABILITIES")
    )

    def total(cond, col):
        return money(F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(0)))

    out = rows.groupBy("entity", "period", "statement").agg(
        F.count(F.lit(1)).cast("int").alias("lines_compared"),
        F.count(F.when(~off, 1)).cast("int").alias("lines_tying"),
        F.count(F.when(off, 1)).cast("int").alias("lines_off"),
        money(F.coalesce(F.sum(F.when(off, F.abs("difference"))), F.lit(0))).alias("total_absolute_difference"),
        money(F.coalesce(F.max(F.when(off, F.abs("difference"))), F.lit(0))).alias("largest_difference"),
        total(first, "computed").alias("computed_first"),
        total(first, "reported").alias("reported_first"),
        total(second, "computed").alias("computed_second"),
        total(second, "reported").alias("reported_second"),
    )
    return out.select(
        "entity", "period", "statement", "lines_compared", "lines_tying", "lines_off",
        (F.lit(100.0) * F.col("lines_tying") / F.col("lines_compared")).alias("pct_tying"),
        "total_absolute_difference", "largest_difference",
        "computed_first", "reported_first", "computed_second", "reported_second",
        money(F.col("computed_first") - F.col("reported_first")).alias("first_gap"),
        money(F.col("computed_second") - F.col("reported_second")).alias("second_gap"),
    )


def recon_by_line(recon: DataFrame) -> DataFrame:
    """Per (statement, line): cells, cells off, absolute and net non-tie difference,
    and the sorted distinct entities with a non-tie row (bounded by the register)."""
    off = F.col("reason") != "tie"
    return recon.groupBy("statement", "line_code").agg(
        F.count(F.lit(1)).cast("int").alias("cells"),
        F.count(F.when(off, 1)).cast("int").alias("cells_off"),
        money(F.coalesce(F.sum(F.when(off, F.abs("difference"))), F.lit(0))).alias("absolute_difference"),
        money(F.coalesce(F.sum(F.when(off, F.col("difference"))), F.lit(0))).alias("net_difference"),
        F.sort_array(F.collect_set(F.when(off, F.col("entity")))).alias("entities"),
    )


def recon_matrix(recon: DataFrame) -> DataFrame:
    """(entity, statement) x period grid of absolute non-tie differences, plus a
    total row per (entity, statement) with period NULL: one rollup aggregate."""
    off = F.col("reason") != "tie"
    grid = recon.rollup("entity", "statement", "period").agg(
        money(F.coalesce(F.sum(F.when(off, F.abs("difference"))), F.lit(0))).alias("abs_difference"),
        F.count(F.when(off, 1)).cast("int").alias("lines_off"),
        F.grouping_id().alias("_g"),
    )
    return grid.filter(F.col("_g").isin(0, 1)).select("entity", "statement", "period", "abs_difference", "lines_off")


def recon_headline(recon: DataFrame) -> DataFrame:
    """Cells, ties and absolute difference (ties included) overall, by reason and by
    (entity, statement).

    One grouping-sets aggregate gives the reason and (entity, statement) rows; the
    overall row is a global aggregate of the (entity, statement) rows, so it exists
    even when nothing was compared, and the shared aggregate's exchange is reused.
    """
    agg = recon.groupingSets([["reason"], ["entity", "statement"]], "reason", "entity", "statement").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count(F.when(F.col("reason") == "tie", 1)).alias("ties"),
        money(F.coalesce(F.sum(F.abs("difference")), F.lit(0))).alias("abs_difference"),
        F.grouping_id("reason", "entity", "statement").alias("_g"),
    )
    level = F.when(F.col("_g") == 3, F.lit("reason")).otherwise(F.lit("entity_statement"))
    parts = agg.select(level.alias("level"), "reason", "entity", "statement", "cells", "ties", "abs_difference")
    overall = parts.filter(F.col("level") == "entity_statement").agg(
        F.coalesce(F.sum("cells"), F.lit(0)).cast("bigint").alias("cells"),
        F.coalesce(F.sum("ties"), F.lit(0)).cast("bigint").alias("ties"),
        money(F.coalesce(F.sum("abs_difference"), F.lit(0))).alias("abs_difference"),
    ).select(
        F.lit("overall").alias("level"), F.lit(None).cast("string").alias("reason"),
        F.lit(None).cast("string").alias("entity"), F.lit(None).cast("string").alias("statement"),
        "cells", "ties", "abs_difference",
    )
    return overall.unionByName(parts)


def largest_differences(recon: DataFrame, k: int | None = None) -> DataFrame:
    """Non-tie differences ranked by absolute size, then key; optionally the top k."""
    rows = recon.filter(F.col("reason") != "tie").select(
        "entity", "period", "statement", "line_code", "difference", "reason"
    )
    order = [F.abs(F.col("difference")).desc(), F.col("entity"), F.col("period"), F.col("statement"),
             F.col("line_code").asc_nulls_last()]
    if k is not None:
        top = rows.orderBy(*order).limit(k)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    else:
        ranked = number_rows(rows, order, "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "entity", "period", "statement", "line_code",
                         "difference", "reason")
