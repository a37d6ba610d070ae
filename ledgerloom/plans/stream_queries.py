"""Streaming ledger jobs over a folder of extracts: each runs its stream until the
files present are processed (available-now trigger) and returns the resulting table.
A production deployment runs the same queries with a processing-time trigger."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.tables import Tables
from ledgerloom.streaming import ledger_stream as ls

# Columns of the clean ledger that the de-duplication job reports.
CLEAN_LEDGER_COLUMNS = ("entry_no", "entity", "posting_date", "gl_account_no", "amount", "reversed", "loaded_at")


def _source(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger extracts in ``folder``; each is a file, or a folder of part files of any name."""
    schema = Tables(spark, folder).ledger_entries.schema
    return ls.ledger_stream(spark, os.path.join(folder, "ledger_entries*.parquet"), schema, pattern="*")


def streaming_entry_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ledger extracts into a clean ledger holding each (entity, entry_no) once."""
    work = ls.work_dir(spark, "clean-ledger")
    table, checkpoint = os.path.join(work, "table"), os.path.join(work, "checkpoint")
    ls.start_entry_dedup(_source(spark, folder), table, checkpoint).awaitTermination()
    return ls.read_clean_ledger(spark, table).select(*CLEAN_LEDGER_COLUMNS)


def streaming_account_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ledger extracts into net monthly movements per entity and account."""
    work = ls.work_dir(spark, "account-movements")
    table, checkpoint = os.path.join(work, "table"), os.path.join(work, "checkpoint")
    ls.start_account_movements(_source(spark, folder), table, checkpoint).awaitTermination()
    return ls.read_account_movements(spark, table)
