"""Near-duplicate vectors by an epsilon grid order join.

Vectors of one label are projected on the axes along which all vectors vary most, and
sorted by the grid cells that they fall into there, a cell being as wide as the largest
distance at which two vectors are linked. The sorted sequence is cut into blocks. Two
blocks are joined only where their extents come within that distance; inside, both
intervals are halved again and again and pairs of halves that are provably too far apart
are skipped. What is left is compared exactly, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.session import materialize

AXES = 8
BLOCK_ROWS = 1024
LEAF_ROWS = 128


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _second_moments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of products of components, one row per dimension and pair of components."""
    sums: dict[int, np.ndarray] = {}
    for frame in frames:
        for size, group in frame.groupby(frame["vector"].map(len)):
            unit = _unit(np.stack(group["vector"].to_numpy()))
            sums[size] = sums.get(size, 0) + unit.T @ unit
    for size, total in sums.items():
        yield pd.DataFrame({"dims": size, "place": range(size * size), "total": total.ravel()})


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each number of dimensions, the axes (dimensions by up to AXES) of most variance."""
    rows = (
        vectors.select("vector")
        .mapInPandas(_second_moments, "dims int, place int, total double")
        .groupBy("dims", "place")
        .agg(F.sum("total").alias("total"))
        .toPandas()
    )
    axes = {}
    for size, group in rows.groupby("dims"):
        moments = group.sort_values("place")["total"].to_numpy().reshape(size, size)
        axes[size] = np.linalg.eigh(moments)[1][:, ::-1][:, :AXES]
    return axes


def _apart(a: np.ndarray, b: np.ndarray) -> float:
    """Least squared distance between the extents of two sets of projections."""
    gap = np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)))
    return float(gap @ gap)


def join_intervals(
    a: np.ndarray, b: np.ndarray, on_a: np.ndarray, on_b: np.ndarray, cosine: float, reach: float
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Where rows of unit vectors ``a`` and ``b`` have at least this cosine: first rows of
    two intervals and a boolean matrix between them. ``on_a`` and ``on_b`` are the
    projections; intervals whose extents are further apart than ``reach`` are skipped."""
    open_pairs = [(0, len(a), 0, len(b))]
    while open_pairs:
        a0, a1, b0, b1 = open_pairs.pop()
        if _apart(on_a[a0:a1], on_b[b0:b1]) > reach * reach:
            continue
        if max(a1 - a0, b1 - b0) <= LEAF_ROWS:
            close = a[a0:a1] @ b[b0:b1].T >= cosine
            if close.any():
                yield a0, b0, close
        elif a1 - a0 >= b1 - b0:
            middle = (a0 + a1) // 2
            open_pairs += [(a0, middle, b0, b1), (middle, a1, b0, b1)]
        else:
            middle = (b0 + b1) // 2
            open_pairs += [(a0, a1, b0, middle), (a0, a1, middle, b1)]


def _lowest_linked(parent: dict[int, int], node: int) -> int:
    while parent.setdefault(node, node) != node:
        parent[node] = node = parent[parent[node]]
    return node


def _lowest_here(close: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids that have a link in a matrix of links, and the smallest id each reaches in it."""
    none = np.iinfo(np.int64).max
    low_a, before = np.where(close.any(1), ids_a, none), None
    while before is None or (low_a != before).any():
        before = low_a
        low_b = np.minimum(np.where(close, low_a[:, None], none).min(0), np.where(close.any(0), ids_b, none))
        low_a = np.minimum(low_a, np.where(close, low_b, none).min(1))
    ids, low = np.concatenate([ids_a, ids_b]), np.concatenate([low_a, low_b])
    return ids[low < none], low[low < none]


def _linked(axes: dict[int, np.ndarray], cosine: float, reach: float):
    """Links between two blocks: for each vector that has some, how many others it is
    linked with there and the smallest id that they reach."""

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                a, b = (np.frombuffer(v).reshape(-1, row.dims) for v in (row.vectors_a, row.vectors_b))
                ids_a, ids_b = np.frombuffer(row.ids_a, np.int64), np.frombuffer(row.ids_b, np.int64)
                copies_a, copies_b = np.frombuffer(row.copies_a, np.int64), np.frombuffer(row.copies_b, np.int64)
                same = row.block_a == row.block_b
                n_a, n_b, parent = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64), {}
                on_a, on_b = a @ axes[row.dims], b @ axes[row.dims]
                for a0, b0, close in join_intervals(a, b, on_a, on_b, cosine, reach):
                    if same:
                        close &= (a0 + np.arange(close.shape[0]))[:, None] != b0 + np.arange(close.shape[1])
                    n_a[a0 : a0 + close.shape[0]] += close @ copies_b[b0 : b0 + close.shape[1]]
                    if not same:
                        n_b[b0 : b0 + close.shape[1]] += copies_a[a0 : a0 + close.shape[0]] @ close
                    here_a, here_b = ids_a[a0 : a0 + close.shape[0]], ids_b[b0 : b0 + close.shape[1]]
                    for i, low in zip(*_lowest_here(close, here_a, here_b)):
                        x, y = _lowest_linked(parent, int(i)), _lowest_linked(parent, int(low))
                        parent[max(x, y)] = min(x, y)
                ids, counts = np.concatenate([ids_a, ids_b]), np.concatenate([n_a, n_b])
                ids, counts = ids[counts > 0], counts[counts > 0]
                yield pd.DataFrame({"id": ids, "n": counts, "low": [_lowest_linked(parent, int(i)) for i in ids]})

    return link


def _blocks(axes: dict[int, np.ndarray]):
    """Cut a sorted partition into blocks of one label, with the extents of each."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for (label, dims), group in frame.groupby(["label", "dims"], sort=False):
                for at in range(0, len(group), BLOCK_ROWS):
                    part = group.iloc[at : at + BLOCK_ROWS]
                    unit = _unit(np.stack(part["vector"].to_numpy()))
                    on = unit @ axes[dims]
                    yield pd.DataFrame(
                        {
                            "label": [label],
                            "dims": [dims],
                            "low": [on.min(0)],
                            "high": [on.max(0)],
                            "ids": [part["id"].to_numpy(np.int64).tobytes()],
                            "copies": [part["copies"].to_numpy(np.int64).tobytes()],
                            "vectors": [unit.tobytes()],
                        }
                    )

    return cut


def near_duplicate_vectors(rows: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link the rows of ``rows`` (vec_id, embedding, label) that have the same label and
    at least this cosine.

    Returns one row per row: vec_id, n_links (other rows linked directly), component_id
    (smallest vec_id reachable by links, itself included) and kept (it is that one). A row
    links with nothing if its label or id is null, or its vector is null, empty, all zero or
    holds a null or non-finite component; vectors of different length are never linked."""
    reach = float(np.sqrt(2 - 2 * cosine)) + 1e-9
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (
        F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))
        & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False))
    )
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), vector.alias("vector"))
    rows = rows.withColumn("usable", usable)
    # Equal vectors are one, with their number.
    distinct = materialize(
        rows.where("usable").groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    )
    axes = principal_axes(distinct)

    def cells(vectors: pd.Series) -> pd.Series:
        found = []
        for v in vectors:
            found.append(np.floor((v / np.linalg.norm(v)) @ axes[len(v)] / reach).astype(np.int32))
        return pd.Series(found)

    grid = distinct.withColumn("dims", F.size("vector")).withColumn("cells", F.pandas_udf(cells, "array<int>")("vector"))
    order = ["label", "dims", "cells", "id"]
    blocks = materialize(
        grid.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("label", "dims", "id", "copies", "vector")
        .mapInPandas(
            _blocks(axes),
            "label string, dims int, low array<double>, high array<double>, ids binary, copies binary, vectors binary",
        )
        .withColumn("block", F.monotonically_increasing_id())
    )
    # Blocks meet in the cells of the first axis that they span, or next to them.
    first = lambda bound: F.floor(F.element_at(bound, 1) / reach).cast("int")
    extents = blocks.select("block", "label", "dims", "low", "high")
    left = extents.select("*", F.explode(F.sequence(first(F.col("low")), first(F.col("high")) + 1)).alias("cell"))
    right = extents.select(
        F.col("block").alias("block_b"), "label", "dims", F.col("low").alias("low_b"), F.col("high").alias("high_b"),
        F.explode(F.sequence(first(F.col("low")), first(F.col("high")) + 1)).alias("cell"),
    )
    gaps = F.expr(
        "aggregate(zip_with(zip_with(low, high_b, (x, y) -> x - y), zip_with(low_b, high, (x, y) -> x - y),"
        " (x, y) -> greatest(x, y, 0D)), 0D, (total, x) -> total + x * x)"
    )
    pairs = (
        left.join(right, ["label", "dims", "cell"])
        .where((F.col("block") <= F.col("block_b")) & (gaps <= reach * reach))
        .select(F.col("block").alias("block_a"), "block_b", "dims")
        .distinct()
    )
    side = lambda s: blocks.select(*[F.col(c).alias(f"{c}_{s}") for c in ("block", "ids", "copies", "vectors")])
    links = materialize(
        pairs.join(side("a"), "block_a")
        .join(side("b"), "block_b")
        .repartition("block_a", "block_b")
        .mapInPandas(_linked(axes, cosine, reach), "id long, n long, low long")
    )
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("low").alias("b")))
    counts = links.groupBy(F.col("id").alias("linked")).agg(F.sum("n").alias("n"))
    found = (
        distinct.join(counts, F.col("id") == F.col("linked"), "left")
        .join(groups, F.col("id") == F.col("node"), "left")
        .select(
            F.col("label").alias("of_label"),
            F.col("vector").alias("of_vector"),
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        )
    )
    same = F.col("usable") & (F.col("label") == F.col("of_label")) & (F.col("vector") == F.col("of_vector"))
    component = F.coalesce("component", "vec_id")
    return rows.join(found, same, "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
