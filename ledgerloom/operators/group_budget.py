"""Group budget pooled from monthly budget sheets into management report lines.

Each sheet is a month with a block of three columns per entity, one of them the budget.
A rule table says which labels of which entities belong to a report line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import clean_label, money, month_of_period
from ledgerloom.operators import dimensions as dims

BLOCK_COLUMNS = 3
FIRST_LABEL_ROW = 4
TOTAL_INCOME = "Total Income"
# Amounts typed as text: 1,234.50, or (1,234.50) for a negative one.
AMOUNT_TEXT = r"^(\()?([0-9][0-9,]*(?:\.[0-9]+)?)(\))?$"


def cell_amount() -> Column:
    """A cell's number, cached or typed as text; NULL for any other text."""
    text = F.trim("text")
    opened, closed = F.regexp_extract(text, AMOUNT_TEXT, 1) != "", F.regexp_extract(text, AMOUNT_TEXT, 3) != ""
    size = F.replace(F.regexp_extract(text, AMOUNT_TEXT, 2), F.lit(",")).try_cast("decimal(30,10)")
    typed = F.when(opened & closed, -size).when(~opened & ~closed, size)
    return F.coalesce("number", typed)


def budget_months(cells: DataFrame, rules: DataFrame) -> DataFrame:
    """Budget of each label per (path, period, entity, label); repeated labels add up and
    older wordings take their present name."""
    text = F.trim("text")
    head = cells.filter((F.col("row") == 1) & (F.col("col") > 1) & (text != "") & (F.upper(text) != "TOTAL"))
    blocks = head.select(
        "path", "sheet", text.alias("entity"), F.explode(F.sequence("col", F.col("col") + BLOCK_COLUMNS - 1)).alias("col")
    )
    budgets = cells.filter((F.col("row") == 3) & (F.upper(text) == "BUDGET")).select("path", "sheet", "col")
    aliases = rules.filter("rule_type = 'ALIAS'").groupBy(clean_label("sheet_label").alias("_label")).agg(
        F.min(F.trim("alias_of")).alias("alias_of")
    )
    body = cells.filter(F.col("row") >= FIRST_LABEL_ROW)
    labels = body.filter((F.col("col") == 1) & (text != "")).select("path", "sheet", "row", text.alias("label"))
    labels = labels.join(aliases, clean_label("label") == F.col("_label"), "left").select(
        "path", "sheet", "row", F.coalesce("alias_of", "label").alias("label")
    )
    amounts = body.filter(F.col("col") > 1).select("path", "period", "sheet", "row", "col", cell_amount().alias("amount"))
    named = amounts.join(blocks.join(budgets, ["path", "sheet", "col"]), ["path", "sheet", "col"])
    return named.join(labels, ["path", "sheet", "row"]).groupBy("path", "period", "entity", "label").agg(
        F.sum("amount").alias("amount")
    )


def pool_rules(rules: DataFrame) -> DataFrame:
    """Which labels of which entities belong to a report line."""
    return rules.filter("rule_type = 'POOL'").select(
        F.trim("line_code").alias("line_code"), F.trim("entity").alias("entity"), F.trim("sheet_label").alias("label")
    ).distinct()


def line_months(months: DataFrame, rules: DataFrame) -> DataFrame:
    """Budget of each report line per (path, line_code, period), for the month alone."""
    pooled = months.join(pool_rules(rules), ["entity", "label"])
    return pooled.groupBy("path", "line_code", "period").agg(F.sum("amount").alias("amount"))


def group_budget_rows(cells: DataFrame, rules: DataFrame, catalogue: DataFrame, tolerance: int = 1) -> DataFrame:
    """Year-to-date group budget per workbook, report line and month.

    Every line named by a rule has a row for each month from the workbook's first to its
    last, 0 where nothing is budgeted. Lines that pool an entity's total income are compared
    with the sum of its income lines (``detail_income``); ``ties`` tells whether they agree
    within ``tolerance``. ``published`` is false for a workbook with any line and month that
    does not tie.
    """
    months = budget_months(cells, rules)
    income_pool = pool_rules(rules).filter(F.col("label") == TOTAL_INCOME).select("line_code", "entity")
    income_labels = dims.statement_lines(catalogue).filter(F.col("category_l1") == "INCOME").select(
        F.trim("line_label").alias("label")
    ).distinct()
    key = ["path", "line_code", "period"]
    pooled = line_months(months, rules).withColumnRenamed("amount", "budget")
    detail = months.join(income_labels, "label", "left_semi").join(income_pool, "entity").groupBy(*key).agg(
        F.sum("amount").alias("detail")
    )
    codes = rules.filter("rule_type <> 'ALIAS'").select(F.collect_set(F.trim("line_code"))).scalar()
    span = F.sequence(month_of_period(F.min("period")), month_of_period(F.max("period")), F.expr("INTERVAL 1 MONTH"))
    grid = cells.groupBy("path").agg(span.alias("months")).select("path", F.explode("months").alias("month")).select(
        "path", F.date_format("month", "yyyy-MM").alias("period"), F.explode(codes).alias("line_code")
    )
    income_lines = income_pool.select("line_code", F.lit(True).alias("is_income")).distinct()
    rows = grid.join(pooled, key, "left").join(detail, key, "left").join(income_lines, "line_code", "left")
    to_date = Window.partitionBy("path", "line_code", F.substring("period", 1, 4)).orderBy("period").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = rows.select(
        *key,
        money(F.coalesce(F.sum("budget").over(to_date), F.lit(0))).alias("amount_budget_group"),
        F.when(F.col("is_income"), money(F.coalesce(F.sum("detail").over(to_date), F.lit(0)))).alias("detail_income"),
    )
    rows = rows.withColumn("ties", F.abs(F.col("amount_budget_group") - F.col("detail_income")) <= tolerance)
    return rows.withColumn("published", F.min(F.coalesce("ties", F.lit(True))).over(Window.partitionBy("path")))


def write_published(rows: DataFrame, target: str) -> None:
    """Replace the budget of each workbook that ties; the others' tables stay as they were."""
    published = rows.filter("published").select("line_code", "period", "amount_budget_group", "path")
    published.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("path").parquet(target)
