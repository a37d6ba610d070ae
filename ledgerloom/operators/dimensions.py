"""Reference dimensions: statement lines, report lines, rates, entities, tax rates.

These tables are bounded by the chart of lines, the number of currencies times
months, or the number of entities - never by ledger volume - so they are the sides
that joins may broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import RATE, TAX_RATE, surrogate_key


def statement_lines(catalogue: DataFrame) -> DataFrame:
    """STATEMENT rows of the line catalogue (one per line_code)."""
    return catalogue.filter(F.col("catalogue") == "STATEMENT").select(
        "line_code",
        "statement_type",
        "sign_multiplier",
        "line_order",
        "category_l1",
        "category_l2",
        "category_l3",
        "line_label",
        "tb_category",
    )


def report_lines(catalogue: DataFrame) -> DataFrame:
    """REPORT rows of the line catalogue: management report lines."""
    return catalogue.filter(F.col("catalogue") == "REPORT").select(
        "line_code", F.col("statement_type").alias("section"), "presentation_sign", "line_order", "line_label"
    )


def rate_pairs(fx_rates: DataFrame) -> DataFrame:
    """One row per (currency, period) with the closing and average rate side by side.

    A key delivered twice (another source) keeps its largest rate. Pivoting once lets
    translation join the rate table a single time.
    """
    return fx_rates.groupBy("currency", "period").agg(
        F.max(F.when(F.col("rate_type") == "CLOSING", F.col("rate_to_group"))).cast(RATE).alias("closing_rate"),
        F.max(F.when(F.col("rate_type") == "AVERAGE", F.col("rate_to_group"))).cast(RATE).alias("average_rate"),
    )


def entity_currencies(entities: DataFrame) -> DataFrame:
    return entities.select(F.col("entity_code").alias("entity"), "functional_ccy", "region", "consolidation_method")


def tax_rate_table(tax_rates: DataFrame) -> DataFrame:
    """One rate per (entity, period); a repeated key keeps the largest rate."""
    return tax_rates.groupBy("entity", "period").agg(F.max("tax_rate").cast(TAX_RATE).alias("tax_rate"))


def entity_dimension(entities: DataFrame) -> DataFrame:
    """Entity register as a dimension; is_active filters nothing."""
    return entities.select(
        surrogate_key("entity_code").alias("entity_key"),
        "entity_code",
        "entity_name",
        "functional_ccy",
        "consolidation_method",
        "parent_entity_code",
        "is_active",
        "region",
    )


def statement_line_dimension(catalogue: DataFrame) -> DataFrame:
    """Statement-line catalogue with hierarchy, TB category and a surrogate key."""
    lines = statement_lines(catalogue)
    return lines.select(surrogate_key("line_code").alias("line_key"), *lines.columns)


def calendar_dimension(spark, start: str, end: str) -> DataFrame:
    """One row per day in [start, end): year, quarter, month, month start, period, key."""
    days = spark.range(1).select(
        F.explode(
            F.sequence(F.to_date(F.lit(start)), F.date_sub(F.to_date(F.lit(end)), 1), F.expr("INTERVAL 1 DAY"))
        ).alias("date_day")
    )
    return days.select(
        F.date_format("date_day", "yyyyMMdd").cast("int").alias("date_key"),
        "date_day",
        F.year("date_day").alias("year"),
        F.quarter("date_day").alias("quarter"),
        F.month("date_day").alias("month"),
        F.trunc("date_day", "month").alias("month_start"),
        F.date_format("date_day", "yyyy-MM").alias("period"),
    )
