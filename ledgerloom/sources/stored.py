"""Tables kept from run to run.

A stored table is partitioned by the keys under which its rows are replaced, such as entity
and month. A load names all groups that it replaces. Each of them is written with one more
row that marks the group as loaded, so that a group left without rows replaces its earlier
ones as well, and Spark's partition overwrite does all the work.

A publication is a set of tables that belong together. Every run writes its tables to a
folder of its own; one record, appended last, makes them the current ones. A run that breaks
off leaves no record, and readers keep the earlier tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

GROUP = ("entity", "period")
_MARK = "_marks_group"
_RUNS = "run string, published_at timestamp"


def replace_groups(rows: DataFrame, path: str, groups: DataFrame, keys: Sequence[str] = GROUP) -> None:
    """Make ``rows`` the content of every group in ``groups`` (``keys``) of the table at
    ``path``; groups without rows become empty and all others stay. Rows outside ``groups``
    are not written. Neither frame may still read the table itself: materialise it first.

    Loading the same again leaves the same table. A group that holds much of all rows is
    written by several tasks."""
    wanted = groups.select(*keys).distinct()
    marks = wanted.select(*keys, *[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema if f.name not in keys])
    inside = rows.join(wanted, list(keys), "left_semi").withColumn(_MARK, F.lit(False))
    loaded = inside.unionByName(marks.withColumn(_MARK, F.lit(True))).hint("rebalance", *keys)
    writer = loaded.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*keys).parquet(path)


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Rows of a stored table in the columns of ``schema``; none if nothing was stored yet."""
    nothing = spark.createDataFrame([], schema)
    try:
        table = spark.read.schema(nothing.withColumn(_MARK, F.lit(False)).schema).parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return nothing
    return table.where(~F.col(_MARK)).select(*nothing.columns)


def publish_together(frames: Mapping[str, DataFrame], target: str) -> str:
    """Write all ``frames`` under ``target`` and then make them the current tables at once.
    Returns the run's folder. Folders of earlier runs stay for readers that still use them
    and can be expired by age."""
    run = uuid.uuid4().hex
    for name, frame in frames.items():
        frame.write.parquet(f"{target}/runs/{run}/{name}")
    spark = next(iter(frames.values())).sparkSession
    record = spark.range(1).select(F.lit(run).alias("run"), F.current_timestamp().alias("published_at"))
    record.coalesce(1).write.mode("append").json(f"{target}/published")
    return f"{target}/runs/{run}"


def read_published(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Table ``name`` of the latest complete publication under ``target``."""
    records = spark.read.schema(_RUNS).json(f"{target}/published")
    run = records.agg(F.max_by("run", "published_at")).first()[0]
    return spark.read.parquet(f"{target}/runs/{run}/{name}")
