"""Stored tables: what a load replaces, what it leaves, and loads that repeat. The rows are
made up for the tests."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerloom.operators.pack_loads import load_packs, stored_movements
from ledgerloom.plans.intake_queries import one_month_load
from ledgerloom.sources.stored import read_stored, replace_groups

ROWS = "entity string, period string, amount int"


def test_groups_are_replaced_also_without_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    frame = lambda rows: spark.createDataFrame(rows, ROWS)
    stored = lambda: sorted(map(tuple, read_stored(spark, path, ROWS).collect()))
    assert stored() == []
    first = frame([("001", "2025-01", 1), ("001", "2025-01", 1), ("001", "2025-02", 2), ("B", "2025-02", 3)])
    replace_groups(first, path, first)
    assert stored() == sorted(map(tuple, first.collect()))
    for _ in range(2):
        load = frame([("001", "2025-02", 9), ("C", "2025-02", 5)])
        replace_groups(load, path, frame([("001", "2025-02", 0), ("B", "2025-02", 0), ("D", "2025-03", 0)]))
        assert stored() == [("001", "2025-01", 1), ("001", "2025-01", 1), ("001", "2025-02", 9)]


def test_a_corrected_month_changes_itself_and_the_next_sheet(spark, tmp_path):
    store = str(tmp_path)

    def load(rows, *periods):
        balances = spark.createDataFrame(rows, "entity string, period string, norm_description string, balance decimal(20,4)")
        load_packs(balances, spark.createDataFrame([(p,) for p in periods], "period string"), store)
        return {tuple(r)[:3]: float(r.movement) for r in stored_movements(spark, store).collect()}

    rows = [("A", "2025-01", "cash", D(10)), ("A", "2025-03", "cash", D(25)), ("A", "2025-04", "cash", D(25)),
            ("A", "2025-04", "rent", D("0.005")), ("B", "2025-01", "cash", D(7)), ("B", "2025-03", "bank", D(7))]
    months = ("2025-01", "2025-02", "2025-03", "2025-04")
    first = load(rows, *months)
    assert first == {("A", "2025-01", "cash"): 10, ("A", "2025-03", "cash"): 15, ("A", "2025-04", "rent"): 0.01,
                     ("B", "2025-01", "cash"): 7, ("B", "2025-03", "cash"): -7, ("B", "2025-03", "bank"): 7}
    # B has no sheet in the corrected month; A's next sheet follows the new balance.
    for _ in range(2):
        second = load([("A", "2025-03", "cash", D(5))], "2025-03")
        assert second == {("A", "2025-01", "cash"): 10, ("A", "2025-03", "cash"): -5, ("A", "2025-04", "cash"): 20,
                          ("A", "2025-04", "rent"): 0.01, ("B", "2025-01", "cash"): 7}
    assert load([row for row in rows if row[1] == "2025-03"], "2025-03") == first


def test_month_loads_replace_their_month_only(spark, small_dir, tmp_path):
    target = str(tmp_path)
    cells = spark.read.parquet(f"{small_dir}/workbook_cells.parquet")
    latest = cells.agg(F.max("period")).first()[0]
    earlier = cells.where(F.col("period") < latest).agg(F.max("period")).first()[0]
    rows = lambda table: sorted(tuple(r)[:-1] for r in table.drop("loaded_at").withColumn("_", F.lit(0)).collect())
    first = rows(one_month_load(spark, small_dir, earlier, target))
    both = rows(one_month_load(spark, small_dir, latest, target))
    assert first and len(both) > len(first) and set(first) <= set(both)
    assert rows(one_month_load(spark, small_dir, earlier, target)) == both
