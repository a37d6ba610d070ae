"""Ledger delivery health: freshness of each entity's extract and back-dated postings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import money, period_of
from ledgerloom.operators.ledger import dedupe_entries

MICROS_PER_DAY = 86_400_000_000


def ledger_freshness(entries: DataFrame, as_of: Column | None = None, warn_days: int = 7, error_days: int = 30) -> DataFrame:
    """Per entity: latest load time, age in days at ``as_of`` and a grade.

    ``as_of`` defaults to the latest load time across the whole ledger, which grades
    each entity against the newest extract delivered.
    """
    if as_of is None:
        as_of = entries.select(F.max("loaded_at")).scalar()
    latest = entries.groupBy("entity").agg(F.max("loaded_at").alias("latest"))
    age = (F.unix_micros(as_of) - F.unix_micros(F.col("latest"))).cast("double") / MICROS_PER_DAY
    graded = latest.select("entity", "latest", age.alias("age_days"))
    status = (
        F.when(F.col("age_days") > error_days, F.lit("error"))
        .when(F.col("age_days") > warn_days, F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return graded.withColumn("status", status)


def late_postings(entries: DataFrame, grace_days: int = 5) -> DataFrame:
    """Entries loaded after their month closed, per (entity, posting month).

    Late means loaded after the end of the day ``grace_days`` after the month's last
    day. Repeated deliveries count once; reversed entries count too.
    """
    once = dedupe_entries(entries, ["posting_date", "amount", "loaded_at"])
    cutoff = F.to_timestamp(F.date_add(F.last_day("posting_date"), grace_days + 1))
    late = once.filter(F.col("loaded_at") >= cutoff)
    return late.groupBy("entity", period_of("posting_date").alias("period")).agg(
        F.count(F.lit(1)).alias("late_entries"),
        money(F.sum(F.abs("amount"))).alias("late_abs_amount"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
