"""Near-duplicate texts by one-permutation MinHash and exact confirmation.

A text is the set of its five-word shingles. One hash per shingle serves all bins of a
signature: a shingle falls into the bin that the top of its hash names, and each bin keeps
its smallest. Empty bins borrow from a bin drawn by a hash of their own, so that two
signatures agree in a bin as often as their sets overlap.

Bands of bins form buckets. Every text of a bucket is first paired with one centre of the
bucket, not with every other text, which joins large groups with few pairs; then again
around the text that has proved to have most links. Pairs are confirmed on the full sets.

Texts whose buckets still hold several groups are compared across these groups by their
rarest shingles. Sets that overlap enough share one of them, while texts that merely share
a passage or a template do not, so this finds every link that the centres have left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import in_parts, in_small_batches
from ledgerloom.llm.components import connected_components
from ledgerloom.llm.rolling import mixed
from ledgerloom.session import materialize

SHINGLE_WORDS = 5
BANDS, ROWS = 32, 5
BINS = BANDS * ROWS
# Rounds of pairs around centres.
CENTRE_ROUNDS = 2
_MIX = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) | 1 for k in range(1, 8)], np.uint64)
# For each bin, all bins in the order in which it borrows from them.
_DONORS = np.array([np.random.default_rng(b).permutation(BINS) for b in range(BINS)])


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles. Words are what stands between
    blanks, tabs and line ends, with A-Z in lower case. A shorter text is one shingle."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    span = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - span + 1, span, np.uint64)
    for k in range(span):
        total += hashes[k : len(hashes) - span + 1 + k] * _MIX[k]
    return np.unique(mixed(total))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin, empty bins filled from others."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    used, first = np.unique(bins, return_index=True)
    values, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    values[used], filled[used] = shingles[first], True
    empty = np.flatnonzero(~filled)
    if len(empty):
        donors = _DONORS[empty]
        values[empty] = values[donors[np.arange(len(empty)), filled[donors].argmax(1)]]
    return values


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key per band."""
    rows = signature(shingles).reshape(BANDS, ROWS)
    return mixed((rows * _MIX[:ROWS]).sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * _MIX[6])


def _sketches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in in_parts(frames, "text"):
        sets = [shingle_set(text) for text in frame["text"]]
        yield pd.DataFrame(
            {
                "doc_id": frame["doc_id"],
                "n_shingles": [len(s) for s in sets],
                "print": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "bands": [band_keys(s).view(np.int64) if len(s) else None for s in sets],
            }
        )


def _sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in in_parts(frames, "text"):
        yield pd.DataFrame(
            {"id": frame["doc_id"], "shingles": [shingle_set(text).view(np.int64) for text in frame["text"]]}
        )


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets overlap by ``percent`` of their union or more."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("wanted")).distinct()
    sets = materialize(docs.join(wanted, F.col("doc_id") == F.col("wanted"), "left_semi").mapInPandas(
        _sets, "id long, shingles array<long>"
    ))
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - shared
    return pairs.join(left, "a").join(right, "b").where(100 * shared >= percent * union).select("a", "b")


def _placed(nodes: DataFrame, links: DataFrame | None, groups: DataFrame | None) -> DataFrame:
    """Texts of ``nodes`` by bucket, where a bucket's texts lie in several groups: bucket,
    id, n (size of the set), own (group) and degree (number of links)."""
    known = nodes.select("id", "n", "bands").withColumn("own", F.col("id")).withColumn("degree", F.lit(0))
    if links is not None:
        degree = links.select(F.explode(F.array("a", "b")).alias("linked")).groupBy("linked").count()
        known = (
            nodes.join(groups, F.col("id") == F.col("node"), "left")
            .join(degree, F.col("id") == F.col("linked"), "left")
            .select("id", "n", "bands", F.coalesce("component", "id").alias("own"), F.coalesce("count", F.lit(0)).alias("degree"))
        )
    members = known.select("id", "n", "own", "degree", F.explode("bands").alias("bucket"))
    several = members.groupBy("bucket").agg(F.min("own").alias("low"), F.max("own").alias("high")).where("low < high")
    return members.join(several.select("bucket"), "bucket", "left_semi")


def _around_centres(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of each bucket's best linked text with the texts of other groups whose
    sets are of a size that allows a link."""
    centres = placed.groupBy("bucket").agg(F.max(F.struct("degree", (-F.col("id")).alias("minus_id"), "own", "n")).alias("centre"))
    centres = centres.select("bucket", -F.col("centre.minus_id"), "centre.own", "centre.n").toDF("bucket", "c", "around", "m")
    fits = 100 * F.least("n", "m") >= percent * F.greatest("n", "m")
    return (
        placed.join(centres, "bucket")
        .where((F.col("own") != F.col("around")) & fits)
        .select(F.greatest("id", "c").alias("a"), F.least("id", "c").alias("b"))
        .distinct()
    )


def _by_rare_shingles(placed: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of the texts in ``placed`` that lie in different groups, among them all
    whose sets overlap by ``percent`` of their union or more.

    Shingles have one order for all texts, rare ones first. From the first shingle that two
    linked sets share, both go on for at least the size of their overlap; ``rest`` is how
    far a set goes on. Shingles of one group only cannot link it to another and are left
    out. Nearly all texts with a common shingle may lie in one group: its texts are paired
    with those outside it, not with each other.
    """
    texts = placed.select(F.col("id").alias("met"), "own").distinct()
    sets = docs.join(texts.select("met"), F.col("doc_id") == F.col("met"), "left_semi").mapInPandas(
        _sets, "id long, shingles array<long>"
    )
    # Rows that repeat an id are sets of their own.
    sets = materialize(sets.join(texts, F.col("id") == F.col("met")).select(
        F.monotonically_increasing_id().alias("row"), "id", "own", "shingles"
    ))
    held = sets.select("row", "own", F.explode("shingles").alias("shingle"))
    across = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("uses"), F.min("own").alias("low"), F.max("own").alias("high"))
    ordered = (
        held.select("row", "shingle")
        .join(across.where("low < high").select("shingle", "uses"), "shingle")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("uses", "shingle"))).alias("shared"))
    )
    starts = materialize(
        sets.select("row", "id", "own", F.size("shingles").cast("long").alias("n"))
        .join(ordered, "row")
        .where(100 * F.size("shared") >= percent * F.col("n"))
        .select("id", "own", "n", F.size("shared").alias("k"), F.posexplode("shared").alias("at", "held"))
        .select("id", "own", "n", (F.col("k") - F.col("at")).cast("long").alias("rest"), F.col("held.shingle").alias("shingle"))
        .where(100 * F.col("rest") >= percent * F.col("n"))
    )
    largest = (
        starts.groupBy("shingle", "own").count()
        .groupBy("shingle")
        .agg(F.max(F.struct("count", "own")).alias("most"), F.count(F.lit(1)).alias("groups"))
        .where("groups > 1")
        .select("shingle", F.col("most.own").alias("main"))
    )
    sided = starts.join(largest, "shingle").withColumn("inside", F.col("own") == F.col("main"))
    # The smaller set of a pair has to share an even rarer shingle than the larger.
    small = sided.where((100 + percent) * F.col("rest") >= 2 * percent * F.col("n")).select(
        "shingle", F.col("id").alias("a"), F.col("own").alias("own_a"), F.col("n").alias("n_a"), F.col("rest").alias("rest_a"),
        F.explode(F.when(F.col("inside"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))).alias("inside"),
    )
    large = sided.select("shingle", "inside", F.col("id").alias("b"), "own", "n", "rest")
    return (
        small.join(large, ["shingle", "inside"])
        .where((F.col("own_a") != F.col("own")) & (F.col("n_a") <= F.col("n")) & (100 * F.col("n_a") >= percent * F.col("n")))
        .where((100 + percent) * F.least("rest_a", "rest") >= percent * (F.col("n_a") + F.col("n")))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by near-equal text.

    Two texts are linked if their shingle sets overlap by ``percent`` of their union or
    more. Returns one row per row: doc_id, n_shingles, component_id (smallest doc_id
    reachable by links, itself included) and kept (it is that document). Texts that are
    null or without words have no shingles and no links. A row without an id has no
    component and is kept. Rows that repeat an id are linked by their own texts.
    """
    docs = in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = materialize(
        docs.mapInPandas(_sketches, "doc_id long, n_shingles long, print binary, bands array<long>")
    )
    # Equal sets are one node, named by their smallest id.
    nodes = materialize(
        sketches.where("print IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("print")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    )
    links = tried = groups = None
    for turn in range(CENTRE_ROUNDS + 1):
        placed = materialize(_placed(nodes, links, groups))
        pairs = _around_centres(placed, percent) if turn < CENTRE_ROUNDS else _by_rare_shingles(placed, docs, percent)
        pairs = materialize(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"))
        tried = pairs if tried is None else tried.unionByName(pairs)
        found = materialize(_confirmed(pairs, docs, percent))
        links = found if links is None else links.unionByName(found)
        groups = materialize(connected_components(links))
    named = nodes.join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("print").alias("of"), F.coalesce("component", "id").alias("component")
    )
    component = F.coalesce("component", "doc_id")
    return sketches.join(named, F.col("print") == F.col("of"), "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )
