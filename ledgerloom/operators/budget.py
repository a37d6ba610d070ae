"""Budget intake: monthly budget sheets become cumulative entity and group budgets.

A budget sheet holds one three-column block per entity: row 1 names the entity at
the block's first column, row 2 the span (month to date, or last year's) and row 3
the measure ('Budget' or 'Actual'); from row 4, column A labels a budget line. The
intake reads every block of every pack at once (a band join of cells to blocks),
maps labels to statement lines (or pools them into report lines by a rule table),
accumulates month-to-date figures within each financial year, and publishes only
when its checks find no error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import MONEY, clean_label
from ledgerloom.operators import checks as checks_ops
from ledgerloom.operators import dimensions as dims

BUDGET_SHEET = "Budget"
FIRST_DATA_ROW = 4
BLOCK_WIDTH = 3
# Labels below this absolute amount do not count as carrying a budget.
NIL = 0.005
# Subtotal rows of a budget sheet (compared lower-cased): never lines of their own.
SUBTOTAL_LABELS = ("income", "expenses", "total income", "total expenses", "profit before tax")
TOTAL_EXPENSES_LABEL = "total expenses"


def sheet_number(c: Column) -> Column:
    """A figure typed as text or number: commas dropped, '(1,234)' is -1234, '-' or
    blank is no figure."""
    text = F.trim(F.regexp_replace(F.col("text"), ",", ""))
    negative = text.startswith("(") & text.endswith(")")
    bare = F.regexp_replace(text, r"[()]", "")
    parsed = F.when(bare.isin("", "-"), F.lit(None)).otherwise(bare.try_cast("decimal(30,10)"))
    from_text = F.when(negative, -parsed).otherwise(parsed)
    return F.when(F.col("kind").isin("n", "f"), c).when(F.col("kind") == "s", from_text)


def budget_months(cells: DataFrame, sheet: str = BUDGET_SHEET, aliases: DataFrame | None = None) -> DataFrame:
    """Month-to-date figures per (period, entity, label, measure) from every budget
    sheet; the TOTAL block is skipped and repeated labels are summed.

    measure: 'budget'; 'actual'; or 'lymtd' for an actual column whose span names
    last year. ``aliases`` (alias, label) renames labels, compared case-blind.
    """
    s = cells.filter(F.col("sheet") == sheet)
    blocks = s.filter((F.col("row") == 1) & (F.trim("text") != "")).select(
        "path", F.col("col").alias("start"), F.trim("text").alias("entity")
    ).filter(F.upper("entity") != "TOTAL")
    heads = s.filter(F.col("row").isin(2, 3)).groupBy("path", "col").agg(
        F.max(F.when(F.col("row") == 2, F.lower(F.trim("text")))).alias("span"),
        F.max(F.when(F.col("row") == 3, F.lower(F.trim("text")))).alias("head"),
    )
    measure = (
        F.when(F.col("head") == "budget", F.lit("budget"))
        .when((F.col("head") == "actual") & (F.col("span").contains("lymtd") | F.col("span").contains("lytd")),
              F.lit("lymtd"))
        .when(F.col("head") == "actual", F.lit("actual"))
    )
    columns = blocks.join(heads, "path").filter(
        (F.col("col") >= F.col("start")) & (F.col("col") < F.col("start") + BLOCK_WIDTH)
    ).select("path", "col", "entity", measure.alias("measure")).filter(F.col("measure").isNotNull())
    labels = s.filter((F.col("col") == 1) & (F.col("row") >= FIRST_DATA_ROW) & (F.trim("text") != "")).select(
        "path", "row", F.trim("text").alias("label")
    )
    if aliases is not None:
        alias = aliases.select(F.lower(F.trim("alias")).alias("_a"), F.col("label").alias("_to"))
        labels = labels.join(F.broadcast(alias), F.lower("label") == F.col("_a"), "left").select(
            "path", "row", F.coalesce("_to", "label").alias("label")
        )
    values = s.filter(F.col("row") >= FIRST_DATA_ROW).select(
        "path", "period", "row", "col", sheet_number(F.col("number")).alias("amount")
    ).filter(F.col("amount").isNotNull())
    joined = values.join(columns, ["path", "col"]).join(labels, ["path", "row"])
    return joined.groupBy("period", "entity", "label", "measure").agg(F.sum("amount").alias("amount"))


def label_lines(catalogue: DataFrame) -> DataFrame:
    """Income-statement lines by label, with the sign that puts a budget on the
    presentation basis: the sheets show income positive and expenses negative."""
    lines = dims.statement_lines(catalogue).filter(F.col("statement_type") == "SCI")
    return lines.select(
        clean_label("line_label").alias("_label"), "line_code",
        F.when(F.col("category_l1") == "INCOME", F.lit(1)).otherwise(F.lit(-1)).alias("sign"),
    )


def _ytd(mtd: DataFrame, keys: list[str]) -> DataFrame:
    """Running sum within each financial year, densified over the year's months from
    the key's first month so that a quiet month carries the year-to-date figure."""
    year = F.substring("period", 1, 4)
    months = mtd.select("period").distinct().withColumn("_year", year)
    first = mtd.groupBy(*keys, year.alias("_year")).agg(F.min("period").alias("_first"))
    dense = first.join(F.broadcast(months), "_year").filter(F.col("period") >= F.col("_first")).select(*keys, "period")
    full = dense.join(mtd, [*keys, "period"], "left")
    w = Window.partitionBy(*keys, F.substring("period", 1, 4)).orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    return full.select(*keys, "period", F.sum(F.coalesce("amount", F.lit(0))).over(w).alias("amount"))


def entity_budget(mtd: DataFrame, catalogue: DataFrame) -> DataFrame:
    """ENTITY budget rows: per (entity, statement line, period) the year-to-date
    budget on the presentation basis; nil rows are dropped."""
    lines = label_lines(catalogue)
    mapped = mtd.filter(F.col("measure") == "budget").join(
        F.broadcast(lines), clean_label("label") == F.col("_label"), "inner"
    ).groupBy("entity", "line_code", "period").agg(F.sum(F.col("amount") * F.col("sign")).alias("amount"))
    ytd = _ytd(mapped, ["entity", "line_code"])
    return ytd.filter(F.abs("amount") >= NIL).select(
        F.lit("ENTITY").alias("budget_level"), "entity", "line_code", "period",
        F.round("amount", 2).cast(MONEY).alias("amount_budget_group"),
    )


def group_budget(mtd: DataFrame, rules: DataFrame) -> DataFrame:
    """GROUP budget rows: report lines pooled from (entity, label) figures by
    ``rules`` (line_code, label, entity; entity '*' pools every entity), accumulated
    as they stand on the sheet; a rule with a NULL label gives a constant-zero line."""
    budget = mtd.filter(F.col("measure") == "budget").select(
        "entity", "period", "amount", clean_label("label").alias("_label")
    )
    r = rules.select("line_code", clean_label("label").alias("_label"), F.col("entity").alias("_entity"))
    every = r.filter(F.col("_entity") == "*").drop("_entity")
    named = r.filter(F.col("_entity") != "*").withColumnRenamed("_entity", "entity")
    pooled = (
        budget.join(F.broadcast(every), "_label").unionByName(budget.join(F.broadcast(named), ["_label", "entity"]))
        .groupBy("line_code", "period").agg(F.sum("amount").alias("amount"))
    )
    ytd = _ytd(pooled, ["line_code"])
    periods = mtd.select(F.sort_array(F.collect_set("period"))).scalar()
    zero = r.filter(F.col("_label").isNull()).select("line_code").distinct().select(
        "line_code", F.explode(periods).alias("period"), F.lit(0).alias("amount")
    )
    return ytd.unionByName(zero).select(
        F.lit("GROUP").alias("budget_level"), F.lit(None).cast("string").alias("entity"), "line_code", "period",
        F.round("amount", 2).cast(MONEY).alias("amount_budget_group"),
    )


def unknown_labels(mtd: DataFrame, catalogue: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Budget labels that map to no line and carry more than 1 in some month."""
    known = label_lines(catalogue).select("_label").unionByName(
        catalogue.sparkSession.createDataFrame([(x,) for x in SUBTOTAL_LABELS], "_label string")
    )
    if rules is not None:
        known = known.unionByName(rules.filter(F.col("label").isNotNull()).select(clean_label("label").alias("_label")))
    budget = mtd.filter(F.col("measure") == "budget").withColumn("_label", clean_label("label"))
    return budget.join(F.broadcast(known.distinct()), "_label", "left_anti").groupBy("entity", "label").agg(
        F.max(F.abs("amount")).alias("largest_month")
    ).filter(F.col("largest_month") > 1)


def money_of(c, name: str | None = None) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(MONEY).alias(name or c)


def check_budget_totals(mtd: DataFrame, catalogue: DataFrame, tolerance: int = 1) -> DataFrame:
    """(period, entity) blocks whose expense lines do not add up to the sheet's
    stated total expenses within ``tolerance``; blocks without that row pass."""
    expenses = label_lines(catalogue).filter(F.col("sign") == -1).select("_label")
    budget = mtd.filter(F.col("measure") == "budget").withColumn("_label", clean_label("label"))
    detail = budget.join(F.broadcast(expenses), "_label", "left_semi").groupBy("period", "entity").agg(
        F.sum("amount").alias("lines_total")
    )
    stated = budget.filter(F.col("_label") == TOTAL_EXPENSES_LABEL).groupBy("period", "entity").agg(
        F.sum("amount").alias("stated_total")
    )
    out = stated.join(detail, ["period", "entity"], "left")
    diff = F.col("stated_total") - F.coalesce(F.col("lines_total"), F.lit(0))
    return out.select(
        "period", "entity", money_of("stated_total"), money_of(F.coalesce(F.col("lines_total"), F.lit(0)), "lines_total"),
        diff.cast(MONEY).alias("difference"),
    ).filter(F.abs("difference") > tolerance)


def budget_checks(mtd: DataFrame, entity_rows: DataFrame, catalogue: DataFrame,
                  group_rows: DataFrame | None = None, rules: DataFrame | None = None) -> dict[str, tuple[str, DataFrame]]:
    """The checks a budget must pass before it is published, by name: (severity,
    violations). Cumulation, unknown labels and expense lines that miss the stated
    total are errors; the entity-to-group tie
    on income is an error when a group budget is built."""
    lines = label_lines(catalogue)
    month = mtd.filter(F.col("measure") == "budget").join(
        F.broadcast(lines), clean_label("label") == F.col("_label")
    ).select("entity", "line_code", "period", (F.col("amount") * F.col("sign")).alias("amount"))
    ytd = entity_rows.select("entity", "line_code", "period", F.col("amount_budget_group").alias("amount"))
    out = {
        "budget_cumulation": ("error", checks_ops.check_budget_cumulation(ytd, month, ["entity", "line_code"])),
        "budget_unknown_labels": ("error", unknown_labels(mtd, catalogue, rules)),
        "budget_totals": ("error", check_budget_totals(mtd, catalogue)),
    }
    if group_rows is not None:
        out["budget_ties"] = ("error", checks_ops.check_budget_ties(entity_rows.unionByName(group_rows), catalogue))
    return out


def publishable(budget: DataFrame, checks: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """``budget`` when no error-level check has a violation, else no rows; the
    decision is a scalar subquery, evaluated with the query."""
    errors = None
    for severity, violations in checks.values():
        if severity != "error":
            continue
        n = violations.agg(F.count(F.lit(1)).alias("n"))
        errors = n if errors is None else errors.unionByName(n)
    if errors is None:
        return budget
    return budget.filter(errors.agg(F.sum("n")).scalar() == 0)
