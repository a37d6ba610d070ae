"""Group consolidation: subsidiaries, elimination journals and equity pickup, the
group statements, a named sub-consolidation and the management P&L."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.config import DEFAULT, CloseConfig
from ledgerloom.functions.expressions import GROUP_MONEY, MONEY, is_posted, money, safe_ratio
from ledgerloom.operators import dimensions as dims
from ledgerloom.operators.close import translate
from ledgerloom.operators.ledger import ledger_balances


def elimination_entries(journals: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Posted elimination lines in their own period: (debit - credit) x the line's
    sign (1 if unknown); NULL sides count 0; statement type from the journal."""
    lines = dims.statement_lines(catalogue).select("line_code", "sign_multiplier")
    elim = journals.filter((F.col("input_type") == "ELIMINATION") & is_posted("posted"))
    elim = elim.join(F.broadcast(lines), "line_code", "left")
    amount = (F.coalesce(F.col("debit_group"), F.lit(0)) - F.coalesce(F.col("credit_group"), F.lit(0))) * F.coalesce(
        F.col("sign_multiplier"), F.lit(1)
    )
    return elim.select("period", "line_code", "statement_type", money(amount).alias("amount_group"))


def equity_pickup(journals: DataFrame, periods: DataFrame, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Associate amounts accumulated by treatment onto share of profit (SCI) and the
    investment (SFP), for each of ``periods``. No sign, rate or ownership share.

    The periods and the monthly associate sums are unioned and a running sum over
    period order (a range frame, so equal periods count together) gives the
    cumulative figure; only the requested periods are kept.
    """
    treatment = F.upper(F.trim(F.col("treatment_code")))
    assoc = journals.filter(F.col("input_type") == "ASSOCIATE").select(
        "period",
        F.when(treatment == "SHARE_OF_PROFIT", F.lit(cfg.share_of_assoc_profit_line))
        .when(treatment == "INVESTMENT", F.lit(cfg.investment_in_associate_line))
        .alias("line_code"),
        F.col("amount_group"),
    ).filter(F.col("line_code").isNotNull())
    monthly = assoc.groupBy("period", "line_code").agg(F.sum("amount_group").alias("amount"), F.lit(False).alias("_wanted"))
    # Every (period, line) of the spine: the handful of lines times an array of the
    # months, exploded; no join is needed to form the grid.
    months = periods.select(F.sort_array(F.collect_set("period"))).scalar()
    wanted = monthly.select("line_code").distinct().select(
        F.explode(months).alias("period"), "line_code", F.lit(None).cast(MONEY).alias("amount"),
        F.lit(True).alias("_wanted"),
    )
    both = monthly.unionByName(wanted)
    w = Window.partitionBy("line_code").orderBy("period").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = both.select(
        "period", "line_code", "_wanted",
        F.sum("amount").over(w).alias("cum"),
        F.count("amount").over(w).alias("n"),
    )
    stype = F.when(F.col("line_code") == cfg.share_of_assoc_profit_line, F.lit("SCI")).otherwise(F.lit("SFP"))
    return running.filter(F.col("_wanted") & (F.col("n") > 0)).select(
        "period", "line_code", stype.alias("statement_type"), money("cum").alias("amount_group")
    )


def group_trial_balance(
    tb: DataFrame,
    entities: DataFrame,
    journals: DataFrame,
    catalogue: DataFrame,
    methods: Sequence[str] = ("Full",),
    cfg: CloseConfig = DEFAULT,
) -> DataFrame:
    """Consolidated TB per (period, line, statement type): subsidiaries of the given
    consolidation methods, eliminations and equity pickup, and their total.

    Absent components are 0; rows with a NULL line are dropped; only periods of the
    entity trial balance appear.
    """
    members = entities.filter(F.col("consolidation_method").isin(*methods)).select(F.col("entity_code").alias("entity"))
    subs = tb.join(F.broadcast(members), "entity", "left_semi").select(
        "period", "line_code", "statement_type", F.col("amount_group").alias("amount"), F.lit("subsidiaries").alias("part")
    )
    periods = tb.select("period").distinct()
    elim = elimination_entries(journals, catalogue).join(F.broadcast(periods), "period", "left_semi").select(
        "period", "line_code", "statement_type", F.col("amount_group").alias("amount"), F.lit("eliminations").alias("part")
    )
    pickup = equity_pickup(journals, periods, cfg).select(
        "period", "line_code", "statement_type", F.col("amount_group").alias("amount"), F.lit("equity_pickup").alias("part")
    )
    parts = subs.unionByName(elim).unionByName(pickup).filter(F.col("line_code").isNotNull())

    def part(name: str):
        return money(F.coalesce(F.sum(F.when(F.col("part") == name, F.col("amount"))), F.lit(0))).alias(name)

    out = parts.groupBy("period", "line_code", "statement_type").agg(
        part("subsidiaries"), part("eliminations"), part("equity_pickup")
    )
    return out.withColumn("total", money(F.col("subsidiaries") + F.col("eliminations") + F.col("equity_pickup")))


def group_statement(group_tb: DataFrame, catalogue: DataFrame, statement_type: str) -> DataFrame:
    """Rows of one statement type whose line is in the catalogue, with attributes."""
    attrs = ["line_label", "category_l1", "line_order"] if statement_type == "SCI" else [
        "line_label", "category_l1", "category_l2", "line_order"
    ]
    lines = dims.statement_lines(catalogue).select("line_code", *attrs)
    rows = group_tb.filter(F.col("statement_type") == statement_type).join(F.broadcast(lines), "line_code", "inner")
    return rows.select("period", "line_code", *attrs, "subsidiaries", "eliminations", "equity_pickup", "total")


def subconsolidation(
    translated: DataFrame,
    entities: DataFrame,
    name: str | None = None,
    members: Sequence[str] | None = None,
) -> DataFrame:
    """Sum a sub-group per (currency, period, line) before accruals under ``name``.

    Default members: the Sub-consolidated entity and every entity whose parent it is.
    The NULL line is kept as its own group; the group amount is NULL only when all
    member amounts are.
    """
    regs = entities.select("entity_code", "functional_ccy", "consolidation_method", "parent_entity_code")
    if members is None:
        heads = regs.filter(F.col("consolidation_method") == "Sub-consolidated").select(F.col("entity_code").alias("_head"))
        # The head itself, and every entity whose parent is the head: two equi semi-joins.
        itself = regs.join(F.broadcast(heads.withColumnRenamed("_head", "entity_code")), "entity_code", "left_semi")
        children = regs.join(
            F.broadcast(heads.withColumnRenamed("_head", "parent_entity_code")), "parent_entity_code", "left_semi"
        )
        member_df = itself.unionByName(children).distinct()
    else:
        member_df = regs.filter(F.col("entity_code").isin(*members))
    member_df = member_df.select(F.col("entity_code").alias("entity"), "functional_ccy")
    if name is None:
        name = "SUBGROUP"
    rows = translated.join(F.broadcast(member_df), "entity", "inner")
    return rows.groupBy("functional_ccy", "period", "line_code").agg(
        money(F.sum("amount_local")).alias("amount_local"),
        money(F.sum("amount_presentation")).alias("amount_presentation"),
        F.sum("amount_group").cast(GROUP_MONEY).alias("amount_group"),
    ).select(F.lit(name).alias("entity"), "functional_ccy", "period", "line_code", "amount_local",
             "amount_presentation", "amount_group")


def report_line_actuals(
    translated: DataFrame, gl_accounts: DataFrame, catalogue: DataFrame, journals: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """SCI balances on the report lines that the chart gives their accounts, in the lines'
    sign, with the already-signed manual adjustments: ``actual`` per (period, line_code).
    Columns ``by`` of ``translated`` split it further; adjustments have NULL there."""
    rl = dims.report_lines(catalogue)
    chart = gl_accounts.filter(F.col("report_line_code").isNotNull()).select(
        "entity", F.col("gl_account_no").alias("account"), "report_line_code"
    ).distinct()
    tb = (
        translated.filter(F.col("statement_type") == "SCI")
        .select(*by, "entity", "account", "period", "amount_group")
        .join(chart, ["entity", "account"], "inner")
        .withColumnRenamed("report_line_code", "line_code")
    )
    tb_lines = tb.join(F.broadcast(rl.select("line_code", "presentation_sign")), "line_code", "inner").select(
        *by, "period", "line_code", (F.col("amount_group") * F.col("presentation_sign")).alias("amount")
    )
    adjustments = journals.filter(F.col("input_type") == "PL_ADJUSTMENT").select(
        *[F.lit(None).cast(translated.schema[c].dataType).alias(c) for c in by],
        "period", "line_code", F.col("amount_group").cast(GROUP_MONEY).alias("amount"),
    ).join(F.broadcast(rl.select("line_code")), "line_code", "left_semi")
    return tb_lines.unionByName(adjustments).groupBy(*by, "period", "line_code").agg(F.sum("amount").alias("actual"))


def revenue_streams(
    entries: DataFrame,
    account_map: DataFrame,
    catalogue: DataFrame,
    entities: DataFrame,
    fx_rates: DataFrame,
    gl_accounts: DataFrame,
    journals: DataFrame,
    cfg: CloseConfig = DEFAULT,
) -> DataFrame:
    """The gross column of :func:`management_pl` by stream: the department on the entries.

    Entries without a department and manual adjustments form the NULL stream. ``share`` is
    the stream's part of its line in the month, NULL where the line is 0; streams of
    opposite sign give shares below 0 or above 1. Streams of 0 are left out.
    """
    stream = F.trim("global_dimension_1_code")
    named = entries.withColumn("stream", F.when(stream != "", stream))
    balances = ledger_balances(named, by=["stream"])
    translated = translate(balances, account_map, catalogue, entities, fx_rates, cfg, keep=["stream"])
    actual = report_line_actuals(translated, gl_accounts, catalogue, journals, by=["stream"])
    gross = money(F.sum("actual").over(Window.partitionBy("period", "line_code")))
    amount = money("actual")
    return actual.select(
        "period", "line_code", "stream", amount.alias("amount"), safe_ratio(amount, gross).alias("share")
    ).filter("amount <> 0")


def management_pl(
    translated: DataFrame,
    gl_accounts: DataFrame,
    catalogue: DataFrame,
    journals: DataFrame,
    budget_lines: DataFrame,
    entities: DataFrame,
) -> DataFrame:
    """Group management P&L per (period, report line).

    Actuals regroup SCI balances onto report lines by the chart's report_line_code,
    times the line's presentation sign, plus already-signed manual adjustments. Every
    period with an actual gets every report line (a broadcast join against the
    fixed-size report-line list). provision = -(bad-debt provisions of known
    entities), NULL if none; net = gross + provision; variance against the group
    budget, ratio NULL when the budget is NULL or 0; prior year is always NULL.
    """
    rl = dims.report_lines(catalogue)
    actual = report_line_actuals(translated, gl_accounts, catalogue, journals)
    months = actual.select(F.sort_array(F.collect_set("period"))).scalar()
    grid = rl.select("line_code", "line_order", F.explode(months).alias("period"))
    known = entities.select(F.col("entity_code").alias("entity"))
    provisions = (
        journals.filter(F.col("input_type") == "BAD_DEBT_PROVISION")
        .join(F.broadcast(known), "entity", "left_semi")
        .groupBy("period", "line_code")
        .agg(F.sum("amount_group").alias("provision_sum"))
    )
    budget = (
        budget_lines.filter(F.col("budget_level") == "GROUP")
        .groupBy("line_code", "period")
        .agg(F.max("amount_budget_group").alias("budget"))
    )
    out = grid.join(actual, ["period", "line_code"], "left").join(provisions, ["period", "line_code"], "left").join(
        budget, ["period", "line_code"], "left"
    )
    gross = money(F.coalesce(F.col("actual"), F.lit(0)))
    provision = money(-F.col("provision_sum"))
    net = money(gross + F.coalesce(provision, F.lit(0)))
    variance = money(net - F.coalesce(F.col("budget"), F.lit(0)))
    return out.select(
        "period",
        "line_code",
        "line_order",
        gross.alias("gross"),
        provision.alias("provision"),
        net.alias("net"),
        money("budget").alias("budget"),
        variance.alias("variance"),
        safe_ratio(variance, F.col("budget")).alias("variance_ratio"),
        F.lit(None).cast(MONEY).alias("prior_year"),
    )
