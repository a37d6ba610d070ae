"""Token counts of a corpus from its exact length histogram.

Documents are counted by encoded length. Suffix sums over the histogram then answer, for
every context limit at once, how many documents are longer, how many tokens the corpus
has, and how many remain when each document is cut at the limit; quantiles are read off
the shares. Only the histogram is ordered, never the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.batches import in_parts, in_small_batches
from ledgerloom.llm.byte_bpe import encoding_of
from ledgerloom.session import materialize

# Lengths are summed in ranges of this many first, so that no task orders all of them.
RANGE = 1024


def encoded_lengths(docs: DataFrame, ranks: str) -> DataFrame:
    """(n_tokens) of every row's text; a null or empty text has 0."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = encoding_of(ranks)
        for frame in in_parts(frames, "text"):
            yield pd.DataFrame({"n_tokens": [len(encoding.encode_ordinary(text or "")) for text in frame["text"]]})

    return in_small_batches(docs).select(F.col("text").cast("string")).mapInPandas(count, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """From rows of ``n_tokens``, one row per length that occurs:

    n_docs (documents of that length), n_docs_longer, total_tokens (of documents up to that
    length), truncated_tokens (of the corpus when every document is cut at that length),
    and share (documents up to that length, 0 to 1: the first row with share >= q is the
    quantile q). Null lengths are left out; an empty input gives an empty table.
    """
    # Both the ranges and the lengths read the counts; the texts are encoded once.
    counted = materialize(
        lengths.where(F.col("n_tokens").isNotNull())
        .groupBy("n_tokens")
        .agg(F.count(F.lit(1)).alias("n_docs"))
        .withColumn("range", F.expr(f"n_tokens div {RANGE}"))
    )
    ranges = counted.groupBy("range").agg(
        F.sum("n_docs").alias("docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("tokens")
    )
    later = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = ranges.select(
        "range",
        F.coalesce(F.sum("docs").over(later), F.lit(0)).alias("docs_after"),
        F.coalesce(F.sum("tokens").over(later), F.lit(0)).alias("tokens_after"),
        F.sum("docs").over(everything).alias("all_docs"),
        F.sum("tokens").over(everything).alias("all_tokens"),
    )
    longer = Window.partitionBy("range").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    suffix = lambda value, after: F.coalesce(F.sum(value).over(longer), F.lit(0)) + F.col(after)
    return (
        counted.join(ranges, "range")
        .withColumn("n_docs_longer", suffix(F.col("n_docs"), "docs_after"))
        .withColumn("total_tokens", F.col("all_tokens") - suffix(F.col("n_docs") * F.col("n_tokens"), "tokens_after"))
        .select(
            "n_tokens",
            "n_docs",
            "n_docs_longer",
            "total_tokens",
            (F.col("total_tokens") + F.col("n_docs_longer") * F.col("n_tokens")).alias("truncated_tokens"),
            ((F.col("all_docs") - F.col("n_docs_longer")) / F.col("all_docs")).alias("share"),
        )
    )
