"""The monthly close: map, sign and translate balances, overlay accruals, compute tax,
post the translation reserve and net profit, and build the entity trial balance.

Everything after staging runs at account-month grain; the three branches that the
trial balance needs (tax, reserve, net profit) all read one aggregate at
(entity, period, line) grain, so the ledger is scanned and shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import DEFAULT, CloseConfig
from ledgerloom.functions.expressions import GROUP_MONEY, MONEY, RATE, group_money, money
from ledgerloom.operators import dimensions as dims
from ledgerloom.operators import ledger
from ledgerloom.session import materialize

CLOSE_ROW_COLUMNS = (
    "entity",
    "account",
    "period",
    "line_code",
    "statement_type",
    "category_l1",
    "sign_multiplier",
    "amount_local",
    "amount_group",
    "source",
)


def map_accounts(balances: DataFrame, account_map: DataFrame) -> DataFrame:
    """Interval join: the map row of (entity, account) whose inclusive span holds the
    report's period end. Several matching rows give one row each; none gives NULL.

    The equi-keys (entity, account) drive the join; the span test is a residual
    condition on the matched rows, so no nested-loop join is needed.
    """
    spans = account_map.select(
        F.col("entity").alias("_m_entity"),
        F.col("account").alias("_m_account"),
        "line_code",
        "effective_from",
        "effective_to",
    )
    cond = (
        (F.col("entity") == F.col("_m_entity"))
        & (F.col("account") == F.col("_m_account"))
        & (F.col("effective_from") <= F.col("period_end"))
        & (F.col("period_end") <= F.col("effective_to"))
    )
    return balances.join(spans, cond, "left").drop("_m_entity", "_m_account", "effective_from", "effective_to")


def attach_statement_lines(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Left join to the (fixed-size, broadcast) statement-line catalogue."""
    lines = dims.statement_lines(catalogue).select("line_code", "statement_type", "sign_multiplier", "category_l1")
    return df.join(F.broadcast(lines), "line_code", "left")


def attach_rates(df: DataFrame, entities: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Add functional_ccy plus the period's closing and average rate of that currency.

    The entity register and the pivoted rate table are bounded by entities and by
    currencies x months, so both are broadcast.
    """
    ents = dims.entity_currencies(entities).select("entity", "functional_ccy")
    rates = dims.rate_pairs(fx_rates).withColumnRenamed("currency", "functional_ccy")
    return df.join(F.broadcast(ents), "entity", "left").join(F.broadcast(rates), ["functional_ccy", "period"], "left")


def applied_rate(cfg: CloseConfig, missing_as_one: bool = False) -> Column:
    """1 for group-currency entities and unmapped rows, else the closing rate for SFP
    lines and the average rate for SCI lines; a missing rate is NULL unless
    ``missing_as_one``."""
    one = F.lit(1).cast(RATE)
    picked = (
        F.when(F.col("statement_type") == "SFP", F.col("closing_rate"))
        .when(F.col("statement_type") == "SCI", F.col("average_rate"))
        .otherwise(F.lit(None).cast(RATE))
    )
    if missing_as_one:
        picked = F.coalesce(picked, one)
    return (
        F.when(F.col("functional_ccy") == cfg.group_currency, one)
        .when(F.col("line_code").isNull(), one)
        .otherwise(picked)
        .cast(RATE)
    )


def _sign() -> Column:
    return F.coalesce(F.col("sign_multiplier"), F.lit(1))


def translated_balances(
    entries: DataFrame,
    account_map: DataFrame,
    catalogue: DataFrame,
    entities: DataFrame,
    fx_rates: DataFrame,
    cfg: CloseConfig = DEFAULT,
) -> DataFrame:
    """Cumulative balance of every ledger account at each month end, mapped to a
    statement line, signed for presentation and translated to the group currency."""
    return translate(ledger.ledger_balances(entries), account_map, catalogue, entities, fx_rates, cfg)


def translate(
    balances: DataFrame,
    account_map: DataFrame,
    catalogue: DataFrame,
    entities: DataFrame,
    fx_rates: DataFrame,
    cfg: CloseConfig = DEFAULT,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Month-end balances (entity, account, period, period_end, amount_local) mapped,
    signed and translated; the columns in ``keep`` are carried along."""
    mapped = attach_statement_lines(map_accounts(balances, account_map), catalogue)
    priced = attach_rates(mapped, entities, fx_rates)
    presentation = money(F.col("amount_local") * _sign())
    return priced.select(
        *keep,
        "entity",
        "account",
        "period",
        "line_code",
        "statement_type",
        "category_l1",
        _sign().alias("sign_multiplier"),
        "amount_local",
        presentation.alias("amount_presentation"),
        applied_rate(cfg).alias("rate"),
    ).withColumn("amount_group", group_money(F.col("amount_presentation") * F.col("rate")))


def descriptive_translated(
    desc_entries: DataFrame,
    account_map: DataFrame,
    catalogue: DataFrame,
    entities: DataFrame,
    fx_rates: DataFrame,
    cfg: CloseConfig = DEFAULT,
) -> DataFrame:
    """Descriptive-ledger balances mapped, signed and translated.

    A supplied group amount wins row by row: the group amount is the supplied sum plus
    the local sum of rows without one, translated at the applied rate.
    """
    balances = ledger.descriptive_balances(desc_entries)
    mapped = attach_statement_lines(map_accounts(balances, account_map), catalogue)
    priced = attach_rates(mapped, entities, fx_rates)
    rate = applied_rate(cfg)
    group_dp = F.col("amount_group_supplied").cast(GROUP_MONEY) + F.coalesce(
        F.col("amount_local_unsupplied") * rate, F.lit(0)
    )
    return priced.select(
        "entity",
        "account",
        "description",
        "period",
        "line_code",
        "statement_type",
        "category_l1",
        _sign().alias("sign_multiplier"),
        "amount_local",
        money(F.col("amount_local") * _sign()).alias("amount_presentation"),
        rate.alias("rate"),
        group_money(group_dp * _sign()).alias("amount_group"),
        group_money(group_dp).alias("amount_group_dp"),
        "amount_group_supplied",
        "has_unsupplied",
    )


def accrual_balances(
    overlay: DataFrame,
    account_map: DataFrame,
    catalogue: DataFrame,
    entities: DataFrame,
    fx_rates: DataFrame,
    cfg: CloseConfig = DEFAULT,
) -> DataFrame:
    """Cumulative accrual overlay per (entity, account, description), mapped, signed
    and translated; unmapped accruals drop out and a missing rate counts as 1."""
    balances = ledger.accrual_cumulative(overlay)
    mapped = map_accounts(balances, account_map).filter(F.col("line_code").isNotNull())
    lines = dims.statement_lines(catalogue).select("line_code", "statement_type", "sign_multiplier", "category_l1")
    mapped = mapped.join(F.broadcast(lines), "line_code", "inner")
    priced = attach_rates(mapped, entities, fx_rates)
    presentation = F.col("amount_local") * F.col("sign_multiplier")
    return priced.select(
        "entity",
        "account",
        "description",
        "period",
        "line_code",
        "statement_type",
        "category_l1",
        "sign_multiplier",
        "amount_local",
        money(presentation).alias("amount_presentation"),
        money(presentation * applied_rate(cfg, missing_as_one=True)).alias("amount_group"),
    )


def close_rows(translated: DataFrame, descriptive: DataFrame, accruals: DataFrame) -> DataFrame:
    """Ledger + descriptive ledger + accrual overlay at account-month grain, in
    presentation signs: the reported basis on which tax is computed."""
    pick = [
        "entity",
        "account",
        "period",
        "line_code",
        "statement_type",
        "category_l1",
        "sign_multiplier",
        F.col("amount_presentation").alias("amount_local"),
        group_money("amount_group").alias("amount_group"),
    ]
    return (
        translated.select(*pick, F.lit("ledger").alias("source"))
        .unionByName(descriptive.select(*pick, F.lit("descriptive").alias("source")))
        .unionByName(accruals.select(*pick, F.lit("accrual").alias("source")))
    )


def line_grain(rows: DataFrame) -> DataFrame:
    """Sum close rows to (entity, period, line), keeping the NULL line."""
    return rows.groupBy("entity", "period", "line_code", "statement_type", "category_l1", "sign_multiplier").agg(
        F.sum("amount_local").cast(MONEY).alias("amount_local"),
        F.sum("amount_group").cast(GROUP_MONEY).alias("amount_group"),
    )


def computed_tax(lines: DataFrame, tax_rates: DataFrame, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Tax on profit before tax per entity-period, and the top-up over tax booked.

    Only entity-periods with a tax rate and at least one SCI row. pbt = income lines
    minus expense lines excluding taxation; charge = pbt x rate; top-up = charge -
    booked. A loss gives a negative charge. Outputs round half away from zero to 4dp.
    """
    sci = lines.filter(F.col("statement_type") == "SCI")
    is_tax = F.col("line_code") == cfg.taxation_line
    income = (F.col("category_l1") == "INCOME") & ~is_tax
    expense = (F.col("category_l1") == "EXPENSES") & ~is_tax

    def side(amount: str, cond: Column) -> Column:
        return F.sum(F.when(cond, F.col(amount)).otherwise(F.lit(0)))

    def booked(amount: str) -> Column:
        return F.coalesce(F.sum(F.when(is_tax, F.col(amount))), F.lit(0))

    per = sci.groupBy("entity", "period").agg(
        (side("amount_local", income) - side("amount_local", expense)).cast(MONEY).alias("pbt_local"),
        # Group profit is unknown if there are income or expense rows but none has a rate.
        (F.count_if(income | expense) > F.lit(0)).alias("_has_profit"),
        F.count_if((income | expense) & F.col("amount_group").isNotNull()).alias("_known"),
        F.coalesce(F.sum(F.when(income, F.col("amount_group"))), F.lit(0)).alias("_inc_g"),
        F.coalesce(F.sum(F.when(expense, F.col("amount_group"))), F.lit(0)).alias("_exp_g"),
        booked("amount_local").cast(MONEY).alias("booked_local"),
        F.coalesce(F.sum(F.when(is_tax, F.col("amount_group"))), F.lit(0)).cast(GROUP_MONEY).alias("_booked_g"),
    )
    pbt_group = F.when(F.col("_has_profit") & (F.col("_known") == 0), F.lit(None)).otherwise(F.col("_inc_g") - F.col("_exp_g"))
    per = per.withColumn("_pbt_g", pbt_group.cast(GROUP_MONEY))
    rates = dims.tax_rate_table(tax_rates)
    joined = per.join(rates, ["entity", "period"], "inner")
    charge_local = F.col("pbt_local") * F.col("tax_rate")
    charge_group = F.col("_pbt_g") * F.col("tax_rate")
    return joined.select(
        "entity",
        "period",
        "tax_rate",
        "pbt_local",
        money("_pbt_g").alias("pbt_group"),
        "booked_local",
        money("_booked_g").alias("booked_group"),
        money(charge_local).alias("charge_local"),
        money(charge_group).alias("charge_group"),
        money(charge_local - F.col("booked_local")).alias("top_up_local"),
        money(charge_group - F.col("_booked_g")).alias("top_up_group"),
    )


def tax_journal(tax: DataFrame, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Two rows per top-up: + on taxation and - on tax recoverable (presentation)."""
    legs = F.array(
        F.struct(F.lit(cfg.taxation_line).alias("line_code"), F.lit(1).alias("leg")),
        F.struct(F.lit(cfg.tax_recoverable_line).alias("line_code"), F.lit(-1).alias("leg")),
    )
    exploded = tax.select("entity", "period", "top_up_local", "top_up_group", F.inline(legs))
    return exploded.select(
        "entity",
        "period",
        "line_code",
        money(F.col("top_up_local") * F.col("leg")).alias("amount_local"),
        money(F.col("top_up_group") * F.col("leg")).alias("amount_group"),
    )


def translation_reserve(lines: DataFrame, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Group-currency imbalance per entity-period left by translation.

    reserve_group is the debit-positive group total over all close rows, unmapped
    included and computed tax excluded; unmapped_group the NULL-line share. A reserve
    is posted when its absolute value exceeds the threshold.
    """
    dp = F.col("amount_group") * F.col("sign_multiplier")
    per = lines.groupBy("entity", "period").agg(
        money(F.sum(dp)).alias("reserve_group"),
        money(F.coalesce(F.sum(F.when(F.col("line_code").isNull(), dp)), F.lit(0))).alias("unmapped_group"),
    )
    return per.select(
        "entity",
        "period",
        "reserve_group",
        money(-F.col("reserve_group")).alias("negated_group"),
        "unmapped_group",
        F.coalesce(F.abs(F.col("reserve_group")) > F.lit(cfg.reserve_threshold).cast("decimal(10,4)"), F.lit(False)).alias(
            "posted"
        ),
    )


def net_profit(lines: DataFrame, tax: DataFrame, cfg: CloseConfig = DEFAULT) -> DataFrame:
    """Income minus expenses after the computed-tax top-up, per entity-period of the
    trial balance; 0 where there are no SCI rows. Cumulative, no yearly reset."""
    mapped_sci = lines.filter((F.col("statement_type") == "SCI") & F.col("line_code").isNotNull())
    signed = F.when(F.col("category_l1") == "INCOME", F.lit(1)).when(F.col("category_l1") == "EXPENSES", F.lit(-1)).otherwise(
        F.lit(0)
    )
    sci = mapped_sci.groupBy("entity", "period").agg(
        F.sum(F.col("amount_local") * signed).alias("_np_local"),
        F.sum(F.col("amount_group") * signed).alias("_np_group"),
    )
    periods = lines.select("entity", "period").distinct()
    tax_legs = tax.select("entity", "period", "top_up_local", "top_up_group")
    out = periods.join(sci, ["entity", "period"], "left").join(tax_legs, ["entity", "period"], "left")
    return out.select(
        "entity",
        "period",
        F.lit(cfg.net_profit_line).alias("line_code"),
        money(F.coalesce(F.col("_np_local"), F.lit(0)) - F.coalesce(F.col("top_up_local"), F.lit(0))).alias(
            "net_profit_local"
        ),
        money(F.coalesce(F.col("_np_group"), F.lit(0)) - F.coalesce(F.col("top_up_group"), F.lit(0))).alias(
            "net_profit_group"
        ),
    )


class Close:
    """The close of one set of tables, with each stage available as a DataFrame.

    Each stage is built once and the same DataFrame is handed to every later stage.
    The line-grain aggregate, which the tax, reserve, net-profit and balance
    branches all read, is materialised once (it is bounded by entities x periods x
    lines), so the ledger is scanned and shuffled once per close, not once per branch.

    ``balances`` are the ledger's month-end balances if they are known already; with
    ``after`` only later periods are closed.
    """

    def __init__(self, tables, cfg: CloseConfig = DEFAULT, balances: DataFrame | None = None, after: str | None = None):
        self.t = tables
        self.cfg = cfg
        self.balances = balances
        self.after = after
        self._stages: dict[str, DataFrame] = {}

    def _stage(self, name: str, build) -> DataFrame:
        if name not in self._stages:
            self._stages[name] = build()
        return self._stages[name]

    def translated(self) -> DataFrame:
        t = self.t
        return self._stage("translated", lambda: translate(
            ledger.ledger_balances(t.ledger_entries) if self.balances is None else self.balances,
            t.account_map, t.line_catalogue, t.entity_register, t.fx_rates, self.cfg))

    def hold_balances(self) -> None:
        """Compute the account-month balances once, for runs that build many reports."""
        self._stages["translated"] = materialize(self.translated())
        self._stages["descriptive"] = materialize(self.descriptive())

    def descriptive(self) -> DataFrame:
        t = self.t
        return self._stage("descriptive", lambda: descriptive_translated(
            t.descriptive_entries, t.account_map, t.line_catalogue, t.entity_register, t.fx_rates, self.cfg))

    def accruals(self) -> DataFrame:
        t = self.t
        return self._stage("accruals", lambda: accrual_balances(
            t.accrual_overlay, t.account_map, t.line_catalogue, t.entity_register, t.fx_rates, self.cfg))

    def lines(self) -> DataFrame:
        rows = close_rows(self.translated(), self.descriptive(), self.accruals())
        if self.after is not None:
            rows = rows.filter(F.col("period") > self.after)
        return self._stage("lines", lambda: materialize(line_grain(rows)))

    def tax(self) -> DataFrame:
        return self._stage("tax", lambda: computed_tax(self.lines(), self.t.tax_rates, self.cfg))

    def reserve(self) -> DataFrame:
        return self._stage("reserve", lambda: translation_reserve(self.lines(), self.cfg))

    def net_profit(self) -> DataFrame:
        return self._stage("net_profit", lambda: net_profit(self.lines(), self.tax(), self.cfg))

    def trial_balance(self) -> DataFrame:
        return self._stage("trial_balance", lambda: entity_trial_balance(
            self.lines(), self.tax(), self.reserve(), self.t.line_catalogue, self.t.entity_register, self.cfg,
            np=self.net_profit()))


def entity_trial_balance(
    lines: DataFrame,
    tax: DataFrame,
    reserve: DataFrame,
    catalogue: DataFrame,
    entities: DataFrame,
    cfg: CloseConfig = DEFAULT,
    np: DataFrame | None = None,
) -> DataFrame:
    """The central fact: per (entity, period, line) in local and group currency,
    presentation signs. Line balances + tax journal + posted reserve + net profit,
    re-summed. The NULL line (unmapped balances) is kept with no statement type."""
    if np is None:
        np = net_profit(lines, tax, cfg)
    parts = [
        lines.select("entity", "period", "line_code", money("amount_local").alias("amount_local"),
                     group_money("amount_group").alias("amount_group")),
        tax_journal(tax, cfg).select("entity", "period", "line_code", "amount_local",
                                     group_money("amount_group").alias("amount_group")),
        reserve.filter("posted").select(
            "entity", "period", F.lit(cfg.translation_reserve_line).alias("line_code"),
            F.lit(0).cast(MONEY).alias("amount_local"), group_money("reserve_group").alias("amount_group"),
        ),
        np.select("entity", "period", "line_code", F.col("net_profit_local").alias("amount_local"),
                  group_money("net_profit_group").alias("amount_group")),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    summed = union.groupBy("entity", "period", "line_code").agg(
        money(F.sum("amount_local")).alias("amount_local"), money(F.sum("amount_group")).alias("amount_group")
    )
    cat = dims.statement_lines(catalogue).select("line_code", "statement_type")
    regions = dims.entity_currencies(entities).select("entity", "region")
    return (
        summed.join(F.broadcast(cat), "line_code", "left")
        .join(F.broadcast(regions), "entity", "left")
        .select("entity", "period", "line_code", "statement_type", "region", "amount_local", "amount_group")
    )
