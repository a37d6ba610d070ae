"""Mixing the sources of a corpus to target weights.

Each source gets a target number of words from its weight, no more than a set number of
passes over its documents; what a small source cannot take goes to the others. A target
is filled by complete passes first. The rest is a weighted sample without replacement:
every document draws an exponential key scaled by its quality weight, and the documents
with the smallest keys are taken until their words reach the rest.

Keys come from a hash of the document, so a rerun takes the same documents. Prefix sums
run over ranges of keys first and inside each range second, so a source that holds most
of the corpus is not sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_PASSES = 2
KEY_RANGES = 4096
_SYMBOLS = "#*$%&|<>"


def word_count(text: Column) -> Column:
    """Words between blanks, tabs and line ends; 0 for null."""
    parts = F.split(F.translate(text, "\t\n\x0b\f\r", "     "), " ")
    return F.coalesce(F.size(F.array_remove(parts, "")), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """Between 0.05 and 1: falls with the share of symbols in the text."""
    symbols = F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))
    return F.coalesce(F.greatest(1 - 5 * symbols / F.greatest(F.length(text), F.lit(1)), F.lit(0.05)), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: Sequence[int], total_share: float, max_passes: float) -> DataFrame:
    """Targets of sources from (source, source_size), one row each.

    All sources share ``total_share`` times the corpus by weight. A source whose share
    exceeds ``max_passes`` times its size stops there and the excess is shared out anew.
    With the sources ordered by the level at which they stop, that is a running sum."""
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn(
        "weight", F.element_at(cycle, ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    ).withColumn("most", max_passes * F.col("source_size"))
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (
        total_share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    ) / F.sum("weight").over(onwards)
    # The first source that does not stop sets the level of all that follow it.
    reached = ranked.withColumn("level", level).withColumn(
        "level", F.when(F.col("level") <= F.col("most") / F.col("weight"), F.col("level"))
    )
    return reached.withColumn("level", F.first("level", ignorenulls=True).over(everything)).select(
        "source",
        "source_size",
        F.coalesce(F.least(F.col("most"), F.col("weight") * F.col("level")), F.col("most")).cast("double").alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_passes: int = MAX_PASSES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Decide how many words the mix takes of every row of ``docs`` (doc_id, text, source).

    Returns doc_id, size, source_size, target, taken and the columns named in ``keep``.
    ``taken`` is a whole multiple of ``size``. The document at which a source reaches its
    target is taken if that brings the source nearer to it. Texts that are null or have no
    words have size 0 and nothing to take; a null source is a source of its own, last in
    order; repeated rows count each and may be taken each.
    """
    source = F.col("source").cast("string")
    sized = docs.select(
        *[F.col(name).alias(f"kept_{i}") for i, name in enumerate(keep)],
        "doc_id",
        source.alias("source"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit("mix"), F.col("doc_id"), F.xxhash64("text")).alias("tie"),
        quality_weight(F.col("text")).alias("quality"),
    )
    uniform = (F.expr("pmod(tie, 4503599627370496)") + 1) / F.lit(4503599627370497.0)
    # 1 - exp(-key) orders like the key and lies between 0 and 1, which makes even ranges.
    keyed = sized.withColumn("key", 1 - F.pow(uniform, 1 / F.col("quality"))).withColumn(
        "range", F.floor(F.col("key") * KEY_RANGES).cast("int")
    )
    ranges = keyed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    sizes = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    targets = source_targets(sizes, weights, total_share, max_passes)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        ranges.withColumn("before_range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .drop("of", "range_size")
        .withColumnRenamed("source", "of")
        .withColumnRenamed("range", "in_range")
    )
    within = Window.partitionBy("source", "range").orderBy("key", "tie", "doc_id", "size")
    passes = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    rest = F.col("target") - passes * F.col("source_size")
    middle = F.col("before_range") + F.col("running") - F.col("size") / 2
    return (
        keyed.withColumn("running", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in_range")))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * (passes + F.when(middle <= rest, 1).otherwise(0))).cast("long").alias("taken"),
            *[F.col(f"kept_{i}").alias(name) for i, name in enumerate(keep)],
        )
    )
