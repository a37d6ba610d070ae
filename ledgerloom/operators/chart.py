"""Chart-of-accounts maintenance and account-map history."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def chart_merge(gl_accounts: DataFrame, entries: DataFrame) -> DataFrame:
    """Insert-only merge of accounts seen in the ledger but missing from the chart.

    Existing rows are returned unchanged. A new (entity, account) is named after its
    latest entry (greatest posting date, then entry number; trimmed), typed
    'Posting', not blocked, with the income/balance flag left open. The latest entry
    is found with ``max_by`` on a (date, number) struct, a partial aggregate, so no
    account's entries are gathered in one place. Merging the output again inserts
    nothing.
    """
    existing = gl_accounts.select(
        "entity", "gl_account_no", "name", "account_type", "income_balance", "blocked", F.lit(False).alias("is_new")
    )
    seen = entries.filter(F.col("gl_account_no").isNotNull()).groupBy("entity", "gl_account_no").agg(
        F.max_by(F.col("description"), F.struct("posting_date", "entry_no")).alias("_latest")
    )
    new = seen.join(gl_accounts.select("entity", "gl_account_no").distinct(), ["entity", "gl_account_no"], "left_anti")
    inserted = new.select(
        "entity",
        "gl_account_no",
        F.trim("_latest").alias("name"),
        F.lit("Posting").alias("account_type"),
        F.lit(None).cast("string").alias("income_balance"),
        F.lit("false").alias("blocked"),
        F.lit(True).alias("is_new"),
    )
    return existing.unionByName(inserted)


def mapping_changes(account_map: DataFrame) -> DataFrame:
    """Reclassifications: consecutive spans of an account (by start, end, line) whose
    lines differ, with both date ranges. Identical map rows count once."""
    spans = account_map.select("entity", "account", "line_code", "effective_from", "effective_to").distinct()
    w = Window.partitionBy("entity", "account").orderBy("effective_from", "effective_to", "line_code")
    paired = spans.select(
        "entity",
        "account",
        F.lag("line_code").over(w).alias("old_line"),
        F.col("line_code").alias("new_line"),
        F.lag("effective_from").over(w).alias("old_from"),
        F.lag("effective_to").over(w).alias("old_to"),
        F.col("effective_from").alias("new_from"),
        F.col("effective_to").alias("new_to"),
    )
    return paired.filter(F.col("old_line").isNotNull() & (F.col("old_line") != F.col("new_line"))).select(
        "entity",
        "account",
        "old_line",
        "new_line",
        F.date_format("new_from", "yyyy-MM").alias("change_period"),
        "old_from",
        "old_to",
        "new_from",
        "new_to",
    )


def upsert_chart(spark, chart_path: str, entries: DataFrame) -> DataFrame:
    """Insert-only upsert of the chart table at ``chart_path`` (Parquet): accounts
    seen in ``entries`` but missing from the table are appended in the table's own
    columns; existing rows are never rewritten, so a rerun appends nothing. Returns
    the rows appended.
    """
    table = spark.read.parquet(chart_path)
    merged = chart_merge(table, entries).filter("is_new").drop("is_new")
    row = {c: F.col(c) for c in merged.columns}
    new = merged.select(
        *[row.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in table.schema.fields]
    )
    # The new rows are computed from the table itself: write them to a new folder
    # beside it first, then append, so the append never reads the files it writes.
    staged = f"{chart_path.rstrip('/')}_pending-{uuid.uuid4().hex}"
    new.write.mode("errorifexists").parquet(staged)
    appended = spark.read.parquet(staged)
    appended.write.mode("append").parquet(chart_path)
    return appended
