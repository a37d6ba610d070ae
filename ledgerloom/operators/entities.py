"""Entity hierarchy: ultimate parent and depth by following parent links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import materialize


def entity_ownership_chain(entities: DataFrame, checkpoint_every: int = 8) -> DataFrame:
    """Ultimate parent, depth and path of every register row.

    Parent links are followed one hop per round as a join against the register,
    until every walk has ended at a NULL or unknown parent or has revisited a code
    (a cycle: in_cycle true, ultimate_parent and depth NULL, path stopped before the
    repeat). The number of rounds is bounded by the register's size; lineage is cut
    with a checkpoint every few rounds.
    """
    links = entities.select(F.col("entity_code").alias("_code"), F.col("parent_entity_code").alias("_parent"))
    walks = entities.select(
        "entity_code",
        F.array(F.col("entity_code")).alias("path"),
        F.col("parent_entity_code").alias("next"),
        F.lit(False).alias("in_cycle"),
    )
    limit = entities.count() + 1
    for round_no in range(limit):
        step = walks.join(F.broadcast(links), F.col("next") == F.col("_code"), "left")
        known = F.col("_code").isNotNull()
        repeat = known & F.array_contains(F.col("path"), F.col("next"))
        advance = known & ~repeat & ~F.col("in_cycle")
        walks = step.select(
            "entity_code",
            F.when(advance, F.concat(F.col("path"), F.array(F.col("next")))).otherwise(F.col("path")).alias("path"),
            F.when(advance, F.col("_parent")).otherwise(F.lit(None).cast("string")).alias("next"),
            (F.col("in_cycle") | repeat).alias("in_cycle"),
        )
        if checkpoint_every and (round_no + 1) % checkpoint_every == 0:
            walks = materialize(walks)
        if walks.filter(F.col("next").isNotNull()).limit(1).count() == 0:
            break
    return walks.select(
        "entity_code",
        F.when(F.col("in_cycle"), F.lit(None).cast("string")).otherwise(F.element_at("path", -1)).alias("ultimate_parent"),
        F.when(F.col("in_cycle"), F.lit(None).cast("int")).otherwise((F.size("path") - 1).cast("int")).alias("depth"),
        "path",
        "in_cycle",
    )
