"""Corpus jobs over a folder of tables: each reads its table, applies one operator to all
rows and returns the operator's decisions per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (
    byte_bpe,
    decontamination,
    embedding_dedup,
    language_id,
    minhash_dedup,
    page_text,
    passage_dedup,
    quality_rules,
    source_mix,
    token_counts,
    toxicity,
    whitening,
)
from ledgerloom.sources.tables import read_table


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 85% or more."""
    return minhash_dedup.near_duplicates(_table(spark, folder, "documents"), percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeated passages make up, and a digest of the rest."""
    cut = passage_dedup.remove_repeated_passages(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, learned from the labelled ones."""
    docs = _table(spark, folder, "documents")
    grades = _table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("grade"))
    return toxicity.grade_documents(docs, toxicity.learn_severity(docs, grades))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.98 or more."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"), cosine=0.98)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document. A quarter of the documents, by a checksum of the id, is
    held out of training, so that accuracy can be measured on them."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    found = language_id.identify(docs, language_id.learn_languages(docs, ~F.col("held_out")), keep=("held_out",))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the verdict of base checks and learned rules per document."""
    return quality_rules.filter_by_rules(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of what they decode to."""
    return byte_bpe.encode_documents(_table(spark, folder, "documents"), byte_bpe.rank_path())


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.main_text(_table(spark, folder, "pages"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    return source_mix.mix_sources(_table(spark, folder, "documents"))


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Documents by encoded length, with totals for every context limit."""
    lengths = token_counts.encoded_lengths(_table(spark, folder, "documents"), byte_bpe.rank_path())
    return token_counts.length_histogram(lengths)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened principal components of every vector. A deviation that
    outgrows a long is null."""
    rows = whitening.whiten(_table(spark, folder, "embeddings"), components=4)
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document belong to ten-word windows of benchmark items, and
    a digest of the items that they come from."""
    found = decontamination.find_benchmark_text(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc.doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )
