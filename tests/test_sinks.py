"""Table sinks: the insert-only chart upsert and the period replacement of the rate
table, each on a fresh copy written by the test."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ledgerloom.operators import chart, sheets
from ledgerloom.sources.files import replace_rate_periods


def test_chart_upsert_inserts_once(spark, sf_dir):
    work = tempfile.mkdtemp(prefix="chart-")
    path = os.path.join(work, "gl_accounts")
    original = spark.read.parquet(os.path.join(sf_dir, "gl_accounts.parquet"))
    original.write.parquet(path)
    entries = spark.read.parquet(os.path.join(sf_dir, "ledger_entries.parquet"))
    missing = entries.select("entity", "gl_account_no").distinct().join(
        original.select("entity", "gl_account_no"), ["entity", "gl_account_no"], "left_anti"
    ).count()
    first = chart.upsert_chart(spark, path, entries).count()
    assert first == missing
    assert spark.read.parquet(path).count() == original.count() + missing
    assert chart.upsert_chart(spark, path, entries).count() == 0
    table = spark.read.parquet(path)
    assert table.exceptAll(table.dropDuplicates()).count() == original.exceptAll(original.dropDuplicates()).count()
    assert original.exceptAll(table).count() == 0


def test_rate_intake_replaces_only_its_periods(spark, sf_dir):
    work = tempfile.mkdtemp(prefix="rates-")
    path = os.path.join(work, "fx_rates")
    rates = spark.read.parquet(os.path.join(sf_dir, "fx_rates.parquet"))
    rates.write.partitionBy("period").parquet(path)
    intake = sheets.fx_rate_intake(spark.read.parquet(os.path.join(sf_dir, "workbook_cells.parquet")))
    replace_rate_periods(intake, path)
    after = spark.read.parquet(path)
    loaded = intake.select("period").distinct()
    untouched = rates.join(loaded, "period", "left_anti")
    assert after.join(loaded, "period", "left_anti").select(*untouched.columns).exceptAll(untouched).count() == 0
    assert untouched.exceptAll(after.join(loaded, "period", "left_anti").select(*untouched.columns)).count() == 0
    replaced = after.join(loaded, "period", "left_semi")
    assert replaced.filter(F.col("rate_source") != "WORKBOOK").count() == 0
    assert replaced.select("period", "currency", "rate_type", "rate_to_group").exceptAll(
        intake.select("period", "currency", "rate_type", "rate_to_group")).count() == 0
