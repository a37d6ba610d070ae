"""From raw documents to encoded training data, in stages.

Each stage takes the documents that its predecessor kept. All but the last return the
columns of ``documents``; every stage's result is written as a table before the next one
reads it, so a lost executor costs at most the stage that was running.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import byte_bpe, minhash_dedup, passage_dedup, source_mix, toxicity
from ledgerloom.session import checkpoint_dir
from ledgerloom.sources.tables import read_table


# Columns of a document that stages use.
FIELDS = ("doc_id", "text", "source", "n_chars")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def other_columns_aside(stage: Stage) -> Stage:
    """Let ``stage`` see all columns that it does not use under neutral names, and give them
    their own names back, so that none can clash with what the stage adds."""

    @wraps(stage)
    def guarded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        neutral = [name if name in FIELDS else f"other_{i}" for i, name in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*neutral), sf_dir).select(*neutral).toDF(*docs.columns)

    return guarded


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the severity model, learned from the labelled ones, finds harmless."""
    grades = read_table(spark, f"{sf_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("grade"))
    model = toxicity.learn_severity(docs, grades)
    score = F.pandas_udf(lambda texts: texts.map(model.severity, na_action=None).astype("float64"), "double")
    return docs.where(score(F.col("text").cast("string")) < toxicity.REJECTED)


@other_columns_aside
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-equal texts; a repeated row stays once."""
    groups = minhash_dedup.near_duplicates(docs)
    dropped = groups.where("NOT kept").select(F.col("doc_id").alias("dropped")).distinct()
    repeated = groups.where("kept AND doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("twice")).count()
    repeated = repeated.where("count > 1").select("twice")
    rest = docs.join(dropped, F.col("doc_id") == F.col("dropped"), "left_anti")
    once = rest.join(repeated, F.col("doc_id") == F.col("twice"), "left_anti")
    return once.unionByName(rest.join(repeated, F.col("doc_id") == F.col("twice"), "left_semi").dropDuplicates(["doc_id"]))


@other_columns_aside
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the passages that occur in several places. A character that
    lost a byte goes with the passage; ``n_chars`` follows the text; null texts stay null."""
    others = tuple(name for name in docs.columns if name not in ("doc_id", "text", "n_chars"))
    marked = docs.withColumn("had_text", F.col("text").isNotNull())
    cut = passage_dedup.remove_repeated_passages(marked, keep=(*others, "had_text"))
    decode = F.pandas_udf(lambda kept: kept.map(lambda raw: raw.decode("utf-8", "ignore")), "string")
    text = F.when(F.col("had_text"), decode("kept_bytes"))
    cut = cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
    return cut.select(*docs.columns)


@other_columns_aside
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix of sources takes, each as often as it takes them."""
    others = tuple(name for name in docs.columns if name != "doc_id")
    mixed = source_mix.mix_sources(docs, keep=others)
    times = (F.col("taken") / F.col("size")).cast("int")
    return mixed.where("taken > 0").withColumn("pass", F.explode(F.sequence(F.lit(1), times))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the decoded text."""
    return byte_bpe.encode_documents(docs, byte_bpe.rank_path(), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, f"{sf_dir}/documents.parquet")
    base = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{base}/stage-{number}")
        docs = spark.read.parquet(f"{base}/stage-{number}")
    return docs
