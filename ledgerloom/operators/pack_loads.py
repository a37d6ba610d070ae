"""Loading monthly workbooks into stored movements, one month after another.

A sheet states balances; a movement is the difference to the entity's latest earlier sheet.
So a workbook that arrives, again or for the first time, changes the movements of its own
month and of each entity's next sheet, and nothing else. Balances are stored beside the
movements, so that a load reads only the months it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import MONEY
from ledgerloom.session import materialize
from ledgerloom.sources.stored import GROUP, read_stored, replace_groups

BALANCES = "entity string, period string, norm_description string, balance decimal(30,4)"
MOVEMENTS = "entity string, period string, norm_description string, movement decimal(20,4)"


def _changed_sheets(held: DataFrame, replaced: DataFrame) -> DataFrame:
    """Entity-months whose movements a load changes: those it replaced and the next sheet of
    each, with the latest earlier sheet (``earlier``). ``listed`` is false where none is left."""
    sheets = held.select(*GROUP).distinct().withColumn("listed", F.lit(True))
    both = sheets.join(replaced.withColumn("replaced", F.lit(True)), list(GROUP), "full").select(
        *GROUP, F.coalesce("listed", F.lit(False)).alias("listed"), F.coalesce("replaced", F.lit(False)).alias("replaced")
    )
    months = Window.partitionBy("entity").orderBy("period")
    earlier = F.last(F.when(F.col("listed"), F.col("period")), ignorenulls=True)
    return both.select(
        *GROUP,
        "listed",
        (F.col("replaced") | F.lag("replaced", 1, False).over(months)).alias("changed"),
        earlier.over(months.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
    ).where("changed")


def load_packs(balances: DataFrame, periods: DataFrame, store: str) -> None:
    """Load the workbooks of ``periods`` (period) into the tables under ``store``.

    ``balances`` (entity, period, norm_description, balance) holds what their sheets state;
    an entity without any has no sheet in that month. Entities that an earlier workbook of
    the month listed and this one does not lose the month's movements. Movements are rounded
    to 2 places; those of 0 are not kept. Loading the same again changes nothing."""
    spark = balances.sparkSession
    months = periods.select("period").distinct()
    balance = F.col("balance").cast("decimal(30,4)").alias("balance")
    fresh = materialize(balances.select(*GROUP, "norm_description", balance).join(months, "period", "left_semi"))
    before = read_stored(spark, f"{store}/balances", BALANCES).join(months, "period", "left_semi")
    replaced = materialize(fresh.select(*GROUP).unionByName(before.select(*GROUP)).distinct())
    replace_groups(fresh, f"{store}/balances", replaced)

    held = read_stored(spark, f"{store}/balances", BALANCES)
    changed = materialize(_changed_sheets(held, replaced))
    now = held.join(changed.where("listed").select(*GROUP), list(GROUP), "left_semi")
    earlier = changed.where("listed").select("entity", F.col("earlier").alias("period"), F.col("period").alias("next"))
    taken_off = held.join(earlier, list(GROUP)).select(
        "entity", F.col("next").alias("period"), "norm_description", (-F.col("balance")).alias("balance")
    )
    movement = F.round(F.sum("balance"), 2).cast(MONEY).alias("movement")
    movements = now.unionByName(taken_off).groupBy(*GROUP, "norm_description").agg(movement).where("movement <> 0")
    replace_groups(movements, f"{store}/movements", changed)


def stored_movements(spark: SparkSession, store: str) -> DataFrame:
    return read_stored(spark, f"{store}/movements", MOVEMENTS)
