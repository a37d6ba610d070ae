"""File sinks: reports as CSV or JSON, guarded publishing of one table, and rates by month."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def export_report(df: DataFrame, path: str, fmt: str = "csv") -> str:
    """Write a report table as headed CSV or JSON lines, replacing the folder."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        raise ValueError(f"unknown format {fmt}")
    return path


def publish_if_valid(
    df: DataFrame, checks: Mapping[str, tuple[str, DataFrame]], target: str, dry_run: bool = False
) -> DataFrame:
    """Count each check's violations; write ``df`` to ``target`` only when no
    error-level check has any (warnings never block) and this is not a dry run.

    ``checks`` maps a check name to (severity, violations). Returns the per-check
    counts as (check, severity, violations, blocking).
    """
    spark = df.sparkSession
    counts = None
    for name, (severity, violations) in checks.items():
        one = violations.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(name).alias("check"), F.lit(severity).alias("severity"), "violations"
        )
        counts = one if counts is None else counts.unionByName(one)
    if counts is None:
        counts = spark.createDataFrame([], "check string, severity string, violations long")
    counts = counts.withColumn("blocking", (F.col("severity") == "error") & (F.col("violations") > 0)).cache()
    blocked = counts.filter("blocking").limit(1).count() > 0
    if not blocked and not dry_run:
        df.write.mode("overwrite").parquet(target)
    return counts


def replace_rate_periods(rates: DataFrame, table_path: str, source: str = "WORKBOOK") -> None:
    """Write intake rates into a period-partitioned rate table, replacing only the
    periods the intake covers; every other period's files stay untouched."""
    shaped = rates.select(
        "currency", "rate_type", "rate_to_group", F.lit(source).alias("rate_source"), "period"
    )
    (
        shaped.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("period")
        .parquet(table_path)
    )
