"""Reading computed line totals from database marts over JDBC.

The aggregation runs in the database: each mart is read through a ``query`` that
groups by (entity, period, line), so only line totals cross the wire, never mart
rows. The result has the shape of the statement exports and can stand as the
computed side of a reconciliation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import MONEY


def totals_query(table: str, entity: str = "entity", period: str = "period", line: str = "line_code",
                 amount: str = "amount_group") -> str:
    """SQL that sums one mart to (entity, period, line) inside the database."""
    return (
        f"select {entity} as entity, {period} as period, {line} as line_code, sum({amount}) as amount "
        f"from {table} group by {entity}, {period}, {line}"
    )


def read_mart_totals(spark: SparkSession, url: str, marts: Mapping[str, str],
                     options: Mapping[str, str] | None = None) -> DataFrame:
    """Line totals of each mart as (entity, period, statement, line_code, amount).

    ``marts`` maps a statement name to its mart table; ``options`` carries driver,
    user and password and any other JDBC option. A NULL total counts 0.
    """
    frames = []
    for statement, table in marts.items():
        reader = spark.read.format("jdbc").option("url", url).option("query", totals_query(table))
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        frames.append(reader.load().select(
            F.col("entity").cast("string"), F.col("period").cast("string"), F.lit(statement).alias("statement"),
            F.col("line_code").cast("string"), F.coalesce(F.col("amount"), F.lit(0)).cast(MONEY).alias("amount"),
        ))
    out = frames[0]
    for more in frames[1:]:
        out = out.unionByName(more)
    return out.groupBy("entity", "period", "statement", "line_code").agg(F.sum("amount").cast(MONEY).alias("amount"))
