"""Ledger extracts as a stream: a clean, de-duplicated ledger table and running
monthly movements per account.

Extract files land in a folder; Structured Streaming picks up new files, keeps its
progress in a checkpoint, and resumes after a stop without losing or repeating rows.

* **De-duplication** keeps every (entity, entry_no) once, whenever its copy arrives.
  No watermark is used, because no row may be dropped for arriving late; the key
  state lives in the RocksDB state store (on local disk of each executor, backed up
  to the checkpoint), so it grows with the number of entries without pressing on the
  JVM heap. The clean table is a file sink, which commits each micro-batch exactly
  once.
* **Monthly movements** aggregate the de-duplicated, non-reversed rows per (entity,
  account, posting month). A back-dated row updates its own month. Each micro-batch
  emits only the keys it changed (update mode); they are written as that batch's
  slice of a change log, overwriting the slice if the batch is replayed after a
  failure, and the movement table is the latest value of every key.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerloom.functions.expressions import MONEY, is_reversed, period_of
from ledgerloom.operators.ledger import clean_ledger

ENTRY_KEY = ("entity", "entry_no")
MOVEMENT_KEY = ("entity", "gl_account_no", "period")
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one stream's table and checkpoint.

    It lies under ``spark.checkpoint.dir`` (shared storage on a cluster). Only a
    local-mode session without that setting falls back to a new temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; streams need a shared folder")
        base = tempfile.mkdtemp(prefix="ledgerloom-streams-")
    return os.path.join(base, "streams", f"{name}-{uuid.uuid4().hex}")


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider already."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def ledger_stream(spark: SparkSession, folder: str, schema: StructType, pattern: str = "ledger_entries*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Ledger extract files arriving in ``folder`` (names matching ``pattern``).

    The pattern applies to files. Extracts that are folders of part files are read by a
    ``folder`` with wildcards that match them, and the pattern ``*``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def dedup_entries(stream: DataFrame) -> DataFrame:
    """Each (entity, entry_no) once; copies are identical, so the first one serves."""
    return stream.dropDuplicates(list(ENTRY_KEY))


def start_entry_dedup(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Append de-duplicated entries to the clean ledger table, partitioned by posting month."""
    use_rocksdb_state(stream.sparkSession)
    clean = dedup_entries(stream).withColumn("posting_month", period_of("posting_date"))
    writer = (
        clean.writeStream.format("parquet").outputMode("append").partitionBy("posting_month")
        .option("checkpointLocation", checkpoint).option("path", table)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_clean_ledger(spark: SparkSession, table: str) -> DataFrame:
    """The clean ledger table written by :func:`start_entry_dedup`."""
    return spark.read.parquet(table)


def monthly_movements(stream: DataFrame) -> DataFrame:
    """Net movement, debits, credits and entry count per (entity, account, posting month)."""
    kept = stream.filter(~is_reversed("reversed"))
    return dedup_entries(kept).groupBy(
        "entity", "gl_account_no", period_of("posting_date").alias("period")
    ).agg(
        F.sum("amount").alias("movement"),
        F.sum("debit_amount").alias("debits"),
        F.sum("credit_amount").alias("credits"),
        F.count(F.lit(1)).alias("entries"),
    )


def start_account_movements(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                            processing_time: str | None = None) -> StreamingQuery:
    """Run :func:`monthly_movements`, writing each batch's changed keys to the change log."""
    use_rocksdb_state(stream.sparkSession)

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        # A replayed batch overwrites its own slice, so the log stays exactly-once.
        changed.write.mode("overwrite").parquet(os.path.join(table, f"batch_id={batch_id}"))

    writer = (
        monthly_movements(stream).writeStream.outputMode("update").foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_account_movements(spark: SparkSession, table: str) -> DataFrame:
    """The movement table: the latest value of every key in the change log."""
    log = spark.read.parquet(table)
    latest = log.groupBy(*MOVEMENT_KEY).agg(
        F.max_by(F.struct("movement", "debits", "credits", "entries"), "batch_id").alias("v")
    )
    return latest.select(
        *MOVEMENT_KEY,
        F.col("v.movement").cast(MONEY).alias("movement"),
        F.col("v.debits").cast(MONEY).alias("debits"),
        F.col("v.credits").cast(MONEY).alias("credits"),
        F.col("v.entries").cast("bigint").alias("entries"),
    )


def batch_account_movements(entries: DataFrame) -> DataFrame:
    """The same aggregation over a ledger read in batch, for reconciling the stream."""
    kept = clean_ledger(entries, ["gl_account_no", "posting_date", "amount", "debit_amount", "credit_amount"])
    return kept.groupBy("entity", "gl_account_no", period_of("posting_date").alias("period")).agg(
        F.sum("amount").cast(MONEY).alias("movement"),
        F.sum("debit_amount").cast(MONEY).alias("debits"),
        F.sum("credit_amount").cast(MONEY).alias("credits"),
        F.count(F.lit(1)).alias("entries"),
    )


def run_ledger_streams(spark: SparkSession, landing: str, schema: StructType, base: str,
                       every: str = "5 minutes") -> dict[str, StreamingQuery]:
    """Start both ledger streams continuously over the extract folder ``landing``.

    ``base`` is a shared folder holding, per stream, its table and its checkpoint;
    restarting with the same ``base`` resumes where each stream stopped.
    """
    clean = start_entry_dedup(
        ledger_stream(spark, landing, schema), os.path.join(base, "clean_ledger"),
        os.path.join(base, "checkpoints", "clean_ledger"), available_now=False, processing_time=every,
    )
    moves = start_account_movements(
        ledger_stream(spark, landing, schema), os.path.join(base, "account_movements"),
        os.path.join(base, "checkpoints", "account_movements"), available_now=False, processing_time=every,
    )
    return {"clean_ledger": clean, "account_movements": moves}
