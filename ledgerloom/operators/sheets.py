"""Reading monthly workbooks as relational jobs over the cell table.

The cell table holds one row per non-empty cell (path, period, sheet, row, col, kind,
text, number, date, formula). Every job here works on all sheets of all packs at once:
header detection is an aggregate per (path, sheet), reshaping is a join of cells to
the detected header columns followed by a conditional pivot per (path, sheet, row).
Nothing loops over sheets on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.config import DEFAULT, CloseConfig
from ledgerloom.functions.expressions import RATE, clean_label, money, norm_text
from ledgerloom.operators import dimensions as dims

# Header words of a trial-balance sheet (trimmed, lower-cased) and the role each names.
TB_HEADER_WORDS = (
    ("account no", "code"),
    ("g/l no.", "code"),
    ("code", "code"),
    ("description", "description"),
    ("account name", "description"),
    ("amount", "amount"),
    ("debit", "debit"),
    ("credit", "credit"),
    ("accruals", "accrual"),
    ("net amount", "netted"),
)
AMOUNT_ROLES = ("amount", "debit", "credit", "netted")

# Statement sheets and the statement each holds.
STATEMENT_SHEETS = (("SCI detailed", "SCI"), ("SFP", "SFP"))


def _vocabulary(spark: SparkSession, pairs: Sequence[tuple[str, str]], names: tuple[str, str]) -> DataFrame:
    return spark.createDataFrame(list(pairs), list(names))


def _number(cells: DataFrame) -> DataFrame:
    """Numeric value of a cell: numbers and cached formula results."""
    return cells.filter(F.col("number").isNotNull() & F.col("kind").isin("n", "f"))


def tb_headers(cells: DataFrame, header_rows: int = 12, header_cols: int = 14) -> DataFrame:
    """Header row and role columns of every trial-balance sheet.

    The header row is the first of rows 1-12 holding, in columns 1-14, a description
    header and an amount header; within it the leftmost column wins each role.
    Returns (path, sheet, header_row, role, col).
    """
    spark = cells.sparkSession
    words = _vocabulary(spark, TB_HEADER_WORDS, ("word", "role"))
    candidates = cells.filter(
        F.col("sheet").startswith("TB ")
        & (F.col("row") <= header_rows)
        & (F.col("col") <= header_cols)
        & (F.col("kind") == "s")
    ).select("path", "sheet", "row", "col", F.lower(F.trim("text")).alias("word"))
    roles = candidates.join(F.broadcast(words), "word", "inner")
    qualifying = (
        roles.groupBy("path", "sheet", "row")
        .agg(
            F.max((F.col("role") == "description").cast("int")).alias("has_desc"),
            F.max(F.col("role").isin(*AMOUNT_ROLES).cast("int")).alias("has_amount"),
        )
        .filter((F.col("has_desc") == 1) & (F.col("has_amount") == 1))
        .groupBy("path", "sheet")
        .agg(F.min("row").alias("header_row"))
    )
    picked = roles.join(qualifying, ["path", "sheet"]).filter(F.col("row") == F.col("header_row"))
    return picked.groupBy("path", "sheet", "header_row", "role").agg(F.min("col").alias("col"))


def tb_rows(cells: DataFrame, headers: DataFrame) -> DataFrame:
    """Account rows of every trial-balance sheet, one per (path, sheet, row), with the
    cell of each role pivoted into a column."""
    body = cells.join(headers.select("path", "sheet", "header_row").distinct(), ["path", "sheet"])
    body = body.filter(F.col("row") > F.col("header_row"))
    tagged = body.join(headers.select("path", "sheet", "role", "col"), ["path", "sheet", "col"], "inner")

    def text_of(role: str):
        return F.max(F.when(F.col("role") == role, F.col("text")))

    def num_of(role: str):
        return F.max(F.when((F.col("role") == role) & F.col("kind").isin("n", "f"), F.col("number")))

    code_text = F.when(F.col("kind") == "s", F.col("text")).when(
        F.col("kind") == "n", F.regexp_replace(F.col("number").cast("string"), r"\.0+$", "")
    )
    rows = tagged.groupBy("path", "period", "sheet", "row").agg(
        F.max(F.when(F.col("role") == "code", code_text)).alias("code_text"),
        text_of("description").alias("description"),
        num_of("amount").alias("amount"),
        num_of("debit").alias("debit"),
        num_of("credit").alias("credit"),
        num_of("accrual").alias("accrual"),
        num_of("netted").alias("netted"),
    )
    has_accrual = headers.groupBy("path", "sheet").agg(
        F.max((F.col("role") == "accrual").cast("int")).cast("boolean").alias("sheet_has_accrual")
    )
    return rows.join(has_accrual, ["path", "sheet"], "left")


def tb_sheet_lines(cells: DataFrame) -> DataFrame:
    """Account rows of every 'TB <entity>' sheet, one per sheet row.

    Rows with a blank description, or one starting with 'total' or 'period', and rows
    with no amount are skipped. balance = the amount cell, else debit - credit (a
    missing side is 0); a row with only a netted figure counts 0 on sheets that have
    an accrual column and the netted figure otherwise.
    Returns (path, entity, period, row, source_code, description, norm_description,
    balance); description is the trimmed text as written.
    """
    rows = tb_rows(cells, tb_headers(cells))
    desc = F.trim(F.col("description"))
    lowered = F.lower(desc)
    keep = (
        desc.isNotNull()
        & (desc != "")
        & ~lowered.startswith("total")
        & ~lowered.startswith("period")
    )
    has_amount = F.col("amount").isNotNull() | F.col("debit").isNotNull() | F.col("credit").isNotNull() | F.col(
        "netted"
    ).isNotNull()
    balance = (
        F.when(F.col("amount").isNotNull(), F.col("amount"))
        .when(
            F.col("debit").isNotNull() | F.col("credit").isNotNull(),
            F.coalesce(F.col("debit"), F.lit(0)) - F.coalesce(F.col("credit"), F.lit(0)),
        )
        .when(F.coalesce(F.col("sheet_has_accrual"), F.lit(False)), F.lit(0))
        .otherwise(F.col("netted"))
    )
    code = F.trim(F.col("code_text"))
    return rows.filter(keep & has_amount).select(
        "path",
        F.substring(F.col("sheet"), 4, 1000).alias("entity"),
        "period",
        "row",
        F.when(code == "", F.lit(None)).otherwise(code).alias("source_code"),
        desc.alias("description"),
        norm_text("description").alias("norm_description"),
        balance.alias("balance"),
    )


def tb_sheet_balances(cells: DataFrame) -> DataFrame:
    """Year-to-date balance per (path, entity, period, source code, normalised
    description) from every 'TB <entity>' sheet; repeats within a sheet are summed."""
    return tb_sheet_lines(cells).groupBy("path", "entity", "period", "source_code", "norm_description").agg(
        money(F.sum("balance")).alias("ytd_local")
    )


def tb_sheets_loaded(cells: DataFrame) -> DataFrame:
    """(entity, period) of every trial-balance sheet present in the packs."""
    return cells.filter(F.col("sheet").startswith("TB ")).select(
        F.substring(F.col("sheet"), 4, 1000).alias("entity"), "period"
    ).distinct()


def fx_rate_intake(cells: DataFrame, cfg: CloseConfig = DEFAULT, header_rows: int = 12) -> DataFrame:
    """Closing and average rates per (period, currency) from each pack's 'Rates' sheet.

    Header: the first of rows 1-12 with three or more cells naming a three-letter
    currency. Closing = the currency's value in the last row dated within the pack's
    period; average = its value in the last row labelled 'average...', else the
    closing value. Zero or empty cells are skipped; the group currency is 1; a
    currency with no closing value gives no rows.
    """
    rates = cells.filter(F.col("sheet") == "Rates")
    code = F.upper(F.trim(F.col("text")))
    heads = rates.filter((F.col("row") <= header_rows) & (F.col("kind") == "s") & code.rlike("^[A-Z]{3}$")).select(
        "path", "row", "col", code.alias("currency")
    )
    header_row = (
        heads.groupBy("path", "row").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 3)
        .groupBy("path").agg(F.min("row").alias("header_row"))
    )
    currency_cols = heads.join(header_row, "path").filter(F.col("row") == F.col("header_row")).select(
        "path", "header_row", "col", "currency"
    )
    first = rates.filter(F.col("col") == 1).select(
        "path",
        "row",
        (
            (F.col("kind") == "d") & (F.date_format("date", "yyyy-MM") == F.col("period"))
        ).alias("in_period"),
        F.lower(F.trim(F.col("text"))).startswith("average").alias("is_average"),
    )
    values = _number(rates).filter(F.col("number") != 0).join(currency_cols, ["path", "col"], "inner")
    values = values.filter(F.col("row") > F.col("header_row")).join(first, ["path", "row"], "inner")
    picked = values.groupBy("path", "period", "currency").agg(
        F.max_by(F.when(F.col("in_period"), F.col("number")), F.when(F.col("in_period"), F.col("row"))).alias("closing"),
        F.max_by(F.when(F.col("is_average"), F.col("number")), F.when(F.col("is_average"), F.col("row"))).alias("average"),
    )
    priced = picked.filter(F.col("closing").isNotNull() & (F.col("currency") != cfg.group_currency)).select(
        "period", "currency", "closing", F.coalesce("average", "closing").alias("average")
    )
    group_rows = header_row.join(cells.select("path", "period").distinct(), "path").select(
        "period", F.lit(cfg.group_currency).alias("currency"), F.lit(1).alias("closing"), F.lit(1).alias("average")
    )
    both = priced.unionByName(group_rows)
    return both.select(
        "period",
        "currency",
        F.inline(
            F.array(
                F.struct(F.lit("CLOSING").alias("rate_type"), F.col("closing").cast(RATE).alias("rate_to_group")),
                F.struct(F.lit("AVERAGE").alias("rate_type"), F.col("average").cast(RATE).alias("rate_to_group")),
            )
        ),
    ).groupBy("period", "currency", "rate_type").agg(F.max("rate_to_group").alias("rate_to_group"))


def statement_columns(cells: DataFrame, entities: DataFrame, min_entities: int = 3, header_rows: int = 9,
                      first_col: int = 3) -> DataFrame:
    """Entity columns of each statement sheet.

    The entity row is the row among 1-9 whose cells from column C on name the most
    register codes, the earliest on ties; the TOTAL column of that row is kept too.
    Sheets with fewer than ``min_entities`` entity columns are dropped.
    Returns (path, sheet, statement, header_row, col, entity, is_total).
    """
    spark = cells.sparkSession
    sheets = _vocabulary(spark, STATEMENT_SHEETS, ("sheet", "statement"))
    head = cells.join(F.broadcast(sheets), "sheet").filter(
        (F.col("row") <= header_rows) & (F.col("col") >= first_col) & (F.col("kind") == "s")
    ).select("path", "sheet", "statement", "row", "col", F.trim("text").alias("name"))
    codes = entities.select(F.col("entity_code").alias("name"))
    named = head.join(F.broadcast(codes), "name", "left_semi")
    counts = named.groupBy("path", "sheet", "row").agg(F.count(F.lit(1)).alias("n"))
    best = counts.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("path", "sheet").orderBy(F.col("n").desc(), F.col("row")))
    ).filter((F.col("_rank") == 1) & (F.col("n") >= min_entities)).select("path", "sheet", F.col("row").alias("header_row"))
    in_row = head.join(best, ["path", "sheet"]).filter(F.col("row") == F.col("header_row"))
    entity_cols = in_row.join(F.broadcast(codes), "name", "left_semi").select(
        "path", "sheet", "statement", "header_row", "col", F.col("name").alias("entity"), F.lit(False).alias("is_total")
    )
    total_cols = in_row.filter(F.upper(F.col("name")) == "TOTAL").groupBy("path", "sheet", "statement", "header_row").agg(
        F.min("col").alias("col")
    ).select("path", "sheet", "statement", "header_row", "col", F.lit(None).cast("string").alias("entity"),
             F.lit(True).alias("is_total"))
    return entity_cols.unionByName(total_cols)


def statement_row_labels(cells: DataFrame, columns: DataFrame) -> DataFrame:
    """Marker (column A) and label (column B) of every row below the entity row."""
    sheets = columns.select("path", "sheet", "statement", "header_row").distinct()
    rows = cells.filter(F.col("col") <= 2).join(sheets, ["path", "sheet"]).filter(
        F.col("row") > F.col("header_row")
    )
    return rows.groupBy("path", "period", "sheet", "statement", "row").agg(
        F.max(F.when(F.col("col") == 1, F.lower(F.trim("text")))).alias("marker"),
        F.max(F.when(F.col("col") == 2, F.trim("text"))).alias("label"),
    )


def statement_values(cells: DataFrame, columns: DataFrame) -> DataFrame:
    """Numbers under the entity and TOTAL columns: (path, sheet, row, entity, is_total, number)."""
    cols = columns.select("path", "sheet", "header_row", "col", "entity", "is_total")
    vals = _number(cells).join(cols, ["path", "sheet", "col"]).filter(F.col("row") > F.col("header_row"))
    return vals.select("path", "sheet", "row", "entity", "is_total", "number")


def reported_statements(cells: DataFrame, catalogue: DataFrame, entities: DataFrame, min_entities: int = 3) -> DataFrame:
    """Long statement rows: one per (path, statement, detail row, entity column holding
    a number), with the matched statement line and both sign bases."""
    columns = statement_columns(cells, entities, min_entities)
    labels = statement_row_labels(cells, columns).filter(F.col("marker") == "x")
    values = statement_values(cells, columns).filter(~F.col("is_total"))
    rows = labels.join(values, ["path", "sheet", "row"], "inner")
    lines = dims.statement_lines(catalogue).select(
        F.col("statement_type").alias("statement"),
        clean_label("line_label").alias("_label"),
        "line_code",
        "sign_multiplier",
    )
    matched = rows.join(F.broadcast(lines), (rows["statement"] == lines["statement"]) & (clean_label(rows["label"]) == lines["_label"]), "left")
    amount = money(F.col("number"))
    return matched.select(
        "path",
        "period",
        rows["statement"].alias("statement"),
        "row",
        "entity",
        "label",
        "line_code",
        amount.alias("amount_reported"),
        money(amount * F.coalesce(F.col("sign_multiplier"), F.lit(1))).alias("amount_presentation"),
    )


def reported_by_line(statement_rows: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Mapped reported rows summed per (period, entity, statement, line), both bases."""
    lines = dims.statement_lines(catalogue).select("line_code", "line_label", "category_l1", "line_order")
    summed = statement_rows.filter(F.col("line_code").isNotNull()).groupBy(
        "period", "entity", "statement", "line_code"
    ).agg(
        money(F.sum("amount_reported")).alias("reported_basis"),
        money(F.sum("amount_presentation")).alias("reported_presentation"),
    )
    return summed.join(F.broadcast(lines), "line_code", "left").select(
        "period", "entity", "statement", "line_code", "line_label", "category_l1", "line_order",
        "reported_basis", "reported_presentation",
    )


def statement_matrix(cells: DataFrame, statement_rows: DataFrame, entities: DataFrame, min_entities: int = 3) -> DataFrame:
    """One row per reported detail row: entity amounts (bounded by the entity
    columns), their total, the stated TOTAL and the difference."""
    per_row = statement_rows.groupBy("path", "statement", "row").agg(
        F.max("label").alias("label"),
        F.max("line_code").alias("line_code"),
        F.sort_array(F.collect_list(F.struct(F.col("entity"), F.col("amount_reported").alias("amount")))).alias("amounts"),
        money(F.sum("amount_reported")).alias("row_total"),
    )
    columns = statement_columns(cells, entities, min_entities)
    totals = statement_values(cells, columns).filter(F.col("is_total")).join(
        columns.select("path", "sheet", "statement").distinct(), ["path", "sheet"]
    ).groupBy("path", "statement", "row").agg(money(F.max("number")).alias("stated_total"))
    out = per_row.join(totals, ["path", "statement", "row"], "left")
    return out.select(
        "path", "statement", "row", "label", "line_code", "amounts", "row_total", "stated_total",
        money(F.col("row_total") - F.col("stated_total")).alias("difference"),
    )


def check_cross_foot(matrix: DataFrame, tolerance: int = 1) -> DataFrame:
    """Reported rows whose entity columns miss the stated TOTAL by more than 1."""
    return matrix.filter(F.col("stated_total").isNotNull() & (F.abs("difference") > tolerance)).select(
        "path", "statement", "row", "label", "row_total", "stated_total", "difference"
    )


def check_unmapped_labels(statement_rows: DataFrame) -> DataFrame:
    """Detail labels matching no statement line, with the number of rows carrying them."""
    return (
        statement_rows.filter(F.col("line_code").isNull())
        .groupBy("statement", clean_label("label").alias("label"))
        .agg(F.count_distinct("path", "row").alias("occurrences"))
    )


def check_extract_coverage(cells: DataFrame, statement_rows: DataFrame) -> DataFrame:
    """Per (period, statement): the sheet used, entities and lines extracted, and a
    status: ok (3 or more entities), group_only (fewer), not_found (no sheet or no
    rows)."""
    spark = cells.sparkSession
    sheets = _vocabulary(spark, STATEMENT_SHEETS, ("sheet", "statement"))
    periods = cells.select("period").distinct()
    grid = periods.select("period", F.explode(F.array(F.lit("SCI"), F.lit("SFP"))).alias("statement"))
    present = cells.select("period", "sheet").distinct().join(F.broadcast(sheets), "sheet").select(
        "period", "statement", F.col("sheet").alias("tab")
    )
    got = statement_rows.groupBy("period", "statement").agg(
        F.count_distinct("entity").cast("int").alias("entities"),
        F.count_distinct("line_code").cast("int").alias("lines"),
    )
    out = grid.join(present, ["period", "statement"], "left").join(got, ["period", "statement"], "left")
    entities_n = F.coalesce(F.col("entities"), F.lit(0))
    status = (
        F.when(F.col("tab").isNull() | (entities_n == 0), F.lit("not_found"))
        .when(entities_n >= 3, F.lit("ok"))
        .otherwise(F.lit("group_only"))
    )
    return out.select(
        "period", "statement", "tab", entities_n.alias("entities"),
        F.coalesce(F.col("lines"), F.lit(0)).alias("lines"), status.alias("status"),
    )


def check_statement_totals(
    cells: DataFrame,
    statement_rows: DataFrame,
    entities: DataFrame,
    catalogue: DataFrame,
    min_entities: int = 3,
    cfg: CloseConfig = DEFAULT,
) -> DataFrame:
    """Detail rows against the stated totals of each statement sheet, per entity column.

    Every row whose label starts with 'total' closes a section holding the detail
    rows since the previous total row. A total without detail rows of its own that names
    a category of lines, such as 'Total assets' below the totals of its parts, is compared
    with all rows of that category; taxation is no part of total expenses. Per (path,
    statement, section, entity): the detail sum, the stated total, their difference, and
    the part of the detail sum on labels that map to no line.
    """
    columns = statement_columns(cells, entities, min_entities)
    labels = statement_row_labels(cells, columns)
    is_total = F.lower(F.coalesce(F.col("label"), F.lit(""))).startswith("total")
    w = Window.partitionBy("path", "sheet").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    sections = labels.select(
        "path", "sheet", "statement", "row", "label", is_total.alias("is_total_row"),
        F.coalesce(F.sum(is_total.cast("int")).over(w), F.lit(0)).alias("section"),
    )
    totals = (
        statement_values(cells, columns).filter(~F.col("is_total"))
        .join(sections.filter("is_total_row"), ["path", "sheet", "row"])
        .select("path", "statement", "section", "entity", F.col("label").alias("total_label"),
                money("number").alias("stated_total"))
    )
    detail = statement_rows.join(sections.select("path", "statement", "row", "section"), ["path", "statement", "row"])
    sums = detail.groupBy("path", "period", "statement", "section", "entity").agg(
        money(F.sum("amount_reported")).alias("detail_total"),
        money(F.coalesce(F.sum(F.when(F.col("line_code").isNull(), F.col("amount_reported"))), F.lit(0))).alias(
            "unmapped_amount"
        ),
    )
    out = sums.join(totals, ["path", "statement", "section", "entity"], "left")
    categories = dims.statement_lines(catalogue).filter(F.col("line_code") != cfg.taxation_line).select(
        "line_code", F.concat(F.lit("total "), norm_text("category_l1")).alias("_total")
    )
    by_category = statement_rows.join(F.broadcast(categories), "line_code").groupBy(
        "path", "period", "statement", "entity", "_total"
    ).agg(money(F.sum("amount_reported")).alias("detail_total"), money(F.lit(0)).alias("unmapped_amount"))
    own_rows = detail.select("path", "statement", "section").distinct()
    grand = totals.join(own_rows, ["path", "statement", "section"], "left_anti").withColumn("_total", norm_text("total_label"))
    out = out.unionByName(grand.join(by_category, ["path", "statement", "entity", "_total"]).select(*out.columns))
    return out.select(
        "path", "period", "statement", "section", "total_label", "entity", "detail_total", "stated_total",
        money(F.col("detail_total") - F.col("stated_total")).alias("difference"), "unmapped_amount",
    )
