"""Rules that must hold at any size: exact numbering, free codes, wide exports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.operators.close import computed_tax
from ledgerloom.operators.ledger import accrual_cumulative
from ledgerloom.operators.ordering import number_rows
from ledgerloom.sources.exports import read_exports


def test_positions_are_gap_free_over_many_partitions(spark):
    rows = spark.range(0, 500_000, 1, 16).select(
        F.xxhash64("id").alias("sort"), F.repeat(F.lit("x"), 20).alias("other"), "id"
    )
    numbered = number_rows(rows, [F.col("sort"), F.col("id")])
    found = numbered.agg(F.count("*"), F.countDistinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(found) == (500_000, 500_000, 1, 500_000)
    ahead = numbered.select(F.col("position").alias("p"), F.col("sort").alias("later"))
    assert numbered.join(ahead, F.col("p") == F.col("position") + 1).where("later < sort").isEmpty()


def test_export_of_thirty_columns_is_read_in_full(spark, tmp_path):
    header = ["entity", "period", "line_code", *[f"extra_{i}" for i in range(26)], "amount_group"]
    row = ["E1", "2025-01", "revenue", *["x"] * 26, "123.45"]
    (tmp_path / "sci.csv").write_text(",".join(header) + "\n" + ",".join(row) + "\n")
    assert [r.amount for r in read_exports(spark, str(tmp_path), {"SCI": "sci"}).collect()] == [Decimal("123.4500")]


def test_accruals_carry_on_after_their_last_month(spark):
    overlay = spark.createDataFrame(
        [("E1", "2050", "x", "2025-06", Decimal("10"))],
        "entity string, account string, description string, period string, accrual_local decimal(20,4)",
    )
    through = F.to_date(F.lit("2025-08-01"))
    rows = accrual_cumulative(overlay, through).orderBy("period").collect()
    assert [(r.period, r.amount_local) for r in rows] == [(p, Decimal("10.0000")) for p in ("2025-06", "2025-07", "2025-08")]


def test_tax_without_profit_lines_tops_up_to_zero_in_both_currencies(spark):
    lines = spark.createDataFrame(
        [("E1", "2025-01", "taxation", "SCI", "EXPENSES", Decimal("7"), Decimal("14"))],
        "entity string, period string, line_code string, statement_type string, category_l1 string,"
        " amount_local decimal(20,4), amount_group decimal(20,4)",
    )
    rates = spark.createDataFrame(
        [("E1", "2025-01", Decimal("0.3"))], "entity string, period string, tax_rate decimal(7,6)"
    )
    row = computed_tax(lines, rates).first()
    assert (row.charge_local, row.charge_group, row.top_up_local, row.top_up_group) == (0, 0, -7, -14)
