"""Streaming ledger jobs: the final tables equal the batch results, also when the
extracts arrive over several files, copies arrive late, and the stream is stopped and
restarted from its checkpoint."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ledgerloom.plans import stream_queries as q
from ledgerloom.plans import stream_sql as sql
from ledgerloom.streaming import ledger_stream as ls
from tests.compare import assert_same, rows_of
from tests.conftest import data_root, duck_for


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder_and_duck(request):
    folder = os.path.join(data_root(), request.param)
    con = duck_for(folder)
    yield folder, con
    con.close()


@pytest.mark.parametrize("job,reference", [
    (q.streaming_entry_dedup, sql.STREAMING_ENTRY_DEDUP_SQL),
    (q.streaming_account_movements, sql.STREAMING_ACCOUNT_MOVEMENTS_SQL),
], ids=["streaming_entry_dedup", "streaming_account_movements"])
def test_matches_reference_sql(spark, folder_and_duck, job, reference):
    folder, con = folder_and_duck
    assert_same(job(spark, folder), con.sql(reference))


@pytest.mark.parametrize("job,want", [
    (q.streaming_account_movements, {("4000", "2025-01", -100.0, 1), ("4000", "2025-02", -70.0, 1), ("1000", "2025-02", 70.0, 1)}),
    (q.streaming_entry_dedup, {(1, "4000", -100.0), (2, "4000", -70.0), (3, "1000", 70.0)}),
], ids=["streaming_account_movements", "streaming_entry_dedup"])
def test_table_of_several_part_files(spark, job, want):
    # Made-up entries; the copy of the first lies in another part file.
    rows = [(1, "4000", "2025-01-31", -100), (2, "4000", "2025-02-28", -70), (3, "1000", "2025-02-28", 70), (1, "4000", "2025-01-31", -100)]
    entries = spark.createDataFrame(rows, "entry_no bigint, gl_account_no string, day string, value int").selectExpr(
        "entry_no", "'E1' entity", "cast(day as date) posting_date", "gl_account_no", "cast(value as decimal(20,4)) amount",
        "cast(greatest(value, 0) as decimal(20,4)) debit_amount", "cast(greatest(-value, 0) as decimal(20,4)) credit_amount",
        "'' reversed", "timestamp'2025-03-01 00:00:00' loaded_at",
    )
    folder = tempfile.mkdtemp(prefix="extracts-parts-")
    for part in (entries.limit(3), entries.where("entry_no = 1").limit(1)):
        part.coalesce(1).write.mode("append").parquet(os.path.join(folder, "ledger_entries.parquet"))
    found = job(spark, folder).collect()
    if job is q.streaming_entry_dedup:
        got = [(r.entry_no, r.gl_account_no, float(r.amount)) for r in found]
    else:
        got = [(r.gl_account_no, r.period, float(r.movement), r.entries) for r in found]
    assert len(got) == len(want) and set(got) == want


def _split_extracts(source: str, target: str, parts: int) -> list[str]:
    """Cut the ledger into extract files in loaded_at order; every copied row goes
    into the last file, so copies arrive batches after their original."""
    table = pq.read_table(source).sort_by("loaded_at")
    n = table.num_rows
    keys = [f"{e}|{k}" for e, k in zip(table.column("entity").to_pylist(), table.column("entry_no").to_pylist())]
    seen, late = set(), []
    for k in keys:
        late.append(k in seen)
        seen.add(k)
    late_mask = pa.array(late)
    first, copies = table.filter(pc.invert(late_mask)), table.filter(late_mask)
    files = []
    step = (first.num_rows + parts - 1) // parts
    for i in range(parts):
        chunk = first.slice(i * step, step)
        if i == parts - 1:
            chunk = pa.concat_tables([chunk, copies])
        path = os.path.join(target, f"ledger_entries_{i:03d}.parquet")
        pq.write_table(chunk, path)
        files.append(path)
    assert sum(pq.read_metadata(f).num_rows for f in files) == n
    return files


def test_restart_from_checkpoint_counts_each_entry_once(spark):
    folder = os.path.join(data_root(), "sf0.01")
    staging = tempfile.mkdtemp(prefix="extracts-staging-")
    landing = tempfile.mkdtemp(prefix="extracts-landing-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    files = _split_extracts(os.path.join(folder, "ledger_entries.parquet"), staging, 4)
    schema = spark.read.parquet(os.path.join(folder, "ledger_entries.parquet")).schema
    movements, clean = os.path.join(work, "movements"), os.path.join(work, "clean")
    for batch in (files[:2], files[2:]):
        for f in batch:
            shutil.copy(f, landing)
        stream = ls.ledger_stream(spark, landing, schema, max_files_per_trigger=1)
        ls.start_account_movements(stream, movements, os.path.join(work, "ck-m")).awaitTermination()
        stream = ls.ledger_stream(spark, landing, schema, max_files_per_trigger=1)
        ls.start_entry_dedup(stream, clean, os.path.join(work, "ck-c")).awaitTermination()
    # Four files, one per micro-batch, across two runs of the same checkpoint.
    assert spark.read.parquet(movements).select("batch_id").distinct().count() == 4
    want = ls.batch_account_movements(spark.read.parquet(os.path.join(folder, "ledger_entries.parquet")))
    cols = want.columns
    got = ls.read_account_movements(spark, movements).select(*cols)
    assert rows_of([r.asDict() for r in got.collect()], cols, 4) == rows_of([r.asDict() for r in want.collect()], cols, 4)
    table = ls.read_clean_ledger(spark, clean)
    assert table.count() == table.select("entity", "entry_no").distinct().count()
    assert table.count() == spark.read.parquet(os.path.join(folder, "ledger_entries.parquet")).select(
        "entity", "entry_no").distinct().count()


def test_back_dated_and_reversed_rows(spark):
    # Made-up entries: a late copy, a back-dated posting and odd reversed spellings.
    rows = [
        (1, "E1", "2025-01-31", "4000", "-100.0000", "-0", "100", "", "2025-02-01 00:00:00"),
        (2, "E1", "2025-01-15", "4000", "-50.0000", "0", "50", "TRUE ", "2025-02-01 00:00:00"),
        (3, "E1", "2025-02-28", "4000", "-70.0000", "0", "70", None, "2025-03-01 00:00:00"),
        (4, "E1", "2025-01-20", "4000", "-5.0000", "0", "5", "no", "2025-06-01 00:00:00"),
        (1, "E1", "2025-01-31", "4000", "-100.0000", "-0", "100", "", "2025-02-01 00:00:00"),
        (5, "E1", "2025-01-31", "1000", "155.0000", "155", "0", " t", "2025-02-01 00:00:00"),
    ]
    ddl = ("entry_no bigint, entity string, posting_date string, gl_account_no string, amount string, "
           "debit_amount string, credit_amount string, reversed string, loaded_at string")
    def frame(part):
        return spark.createDataFrame(part, ddl).selectExpr(
            "entry_no", "entity", "cast(posting_date as date) posting_date", "gl_account_no",
            "cast(amount as decimal(20,4)) amount", "abs(cast(debit_amount as decimal(20,4))) debit_amount",
            "cast(credit_amount as decimal(20,4)) credit_amount", "reversed", "cast(loaded_at as timestamp) loaded_at",
        )
    landing = tempfile.mkdtemp(prefix="extracts-odd-")
    work = tempfile.mkdtemp(prefix="stream-odd-")
    for i, part in enumerate([rows[:3], rows[3:]]):
        frame(part).toPandas().to_parquet(os.path.join(landing, f"ledger_entries_{i}.parquet"), index=False)
    stream = ls.ledger_stream(spark, landing, frame(rows[:1]).schema, max_files_per_trigger=1)
    movements = os.path.join(work, "m")
    ls.start_account_movements(stream, movements, os.path.join(work, "ck")).awaitTermination()
    got = {(r.gl_account_no, r.period): (float(r.movement), r.entries)
           for r in ls.read_account_movements(spark, movements).collect()}
    assert got == {("4000", "2025-01"): (-105.0, 2), ("4000", "2025-02"): (-70.0, 1)}


def test_continuous_streams_start_and_stop(spark):
    folder = os.path.join(data_root(), "sf0.01")
    landing = tempfile.mkdtemp(prefix="extracts-live-")
    base = tempfile.mkdtemp(prefix="streams-live-")
    shutil.copy(os.path.join(folder, "ledger_entries.parquet"), os.path.join(landing, "ledger_entries_000.parquet"))
    schema = spark.read.parquet(os.path.join(folder, "ledger_entries.parquet")).schema
    running = ls.run_ledger_streams(spark, landing, schema, base, every="1 second")
    try:
        for query in running.values():
            query.processAllAvailable()
    finally:
        for query in running.values():
            query.stop()
    want = ls.batch_account_movements(spark.read.parquet(os.path.join(folder, "ledger_entries.parquet")))
    cols = want.columns
    got = ls.read_account_movements(spark, os.path.join(base, "account_movements")).select(*cols)
    assert rows_of([r.asDict() for r in got.collect()], cols, 4) == rows_of([r.asDict() for r in want.collect()], cols, 4)
    clean = ls.read_clean_ledger(spark, os.path.join(base, "clean_ledger"))
    assert clean.count() == clean.select("entity", "entry_no").distinct().count()
