"""Whitening of embeddings: projection on their principal components, each scaled to unit
variance.

Vectors are rounded down to a fixed grid, so that sums are exact and equal vectors are easy
to find; each distinct one counts once in all statistics. The centred vectors form a
distributed matrix of blocks of rows. Its product with its own transpose, summed over the
blocks, is the scatter matrix, which is only as large as the number of dimensions squared
and is decomposed on the driver. A second product projects all rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.ordering import number_rows
from ledgerloom.session import materialize

GRID = 256
ROWS_PER_BLOCK = 4096
# Blocks of rows whose products one task adds up.
BLOCKS_PER_TASK = 8
# Larger entries do not stay exact.
LARGEST = float(1 << 40)


def _doubles(values: np.ndarray):
    return F.array(*[F.lit(float(v)) for v in values])


def _block_matrix(rows: DataFrame, dims: int) -> BlockMatrix:
    """The rows (index, vector) as blocks of ROWS_PER_BLOCK rows and all columns."""
    vectors = rows.select("index", array_to_vector("vector").alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector")).toBlockMatrix(ROWS_PER_BLOCK, dims)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The product of the transposed matrix with itself. It is a single block; cutting the
    dimension that is summed over keeps the blocks of rows from meeting in one task. Only
    the JVM's method takes that number."""
    splits = -(-matrix.numRowBlocks // BLOCKS_PER_TASK)
    wrapper = matrix.transpose()._java_matrix_wrapper
    product = wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _projected(matrix: BlockMatrix, axes: np.ndarray) -> DataFrame:
    """(index, whitened): every row of the matrix times ``axes``."""
    block = DenseMatrix(*axes.shape, axes.ravel(order="F"))
    blocks = matrix.blocks.context.parallelize([((0, 0), block)], 1)
    product = matrix.multiply(BlockMatrix(blocks, *axes.shape)).toIndexedRowMatrix()
    rows = callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model)
    return rows.select("index", vector_to_array("vector").alias("whitened"))


def _largest_identity_error(rows: DataFrame, count: int) -> float:
    """How far the covariance of ``whitened`` is from the identity, at its worst entry."""
    means = rows.agg(*[F.avg(F.col("whitened")[i]) for i in range(count)]).first()
    centred = [F.col("whitened")[i] - F.lit(means[i]) for i in range(count)]
    pairs = [(i, j) for i in range(count) for j in range(i, count)]
    found = rows.agg(*[F.avg(centred[i] * centred[j]) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))


def whiten(rows: DataFrame, components: int = 4) -> DataFrame:
    """Whiten the vectors of ``rows`` (vec_id, embedding).

    Each entry c becomes the whole number x = floor(256 * c). Returns a row for each vector
    and each of the first ``components`` principal components: vec_id, component from 1, n
    (distinct vectors), deviation (exact sum over the dimensions of (n * x - sum of x) ** 2,
    as a decimal), whitened, explained (the component's share of all variance) and
    identity_error (largest absolute entry of the covariance of the whitened values minus
    the identity, one value for all).

    Left out are vectors that are null or empty, hold a null or non-finite entry or one of
    2 ** 40 or more, or differ in length from most of the table. Components without variance
    are left out as well, so that a table of equal vectors gives no rows. A repeated vec_id
    keeps all its rows; other columns are ignored."""
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))
    vectors = (
        rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
        .where(usable & (F.size("embedding") > 0))
        .select("vec_id", F.transform("embedding", lambda c: F.floor(c * GRID)).alias("x"))
    )
    common = vectors.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = common.dims if common else 1
    vectors = vectors.where(F.size("x") == dims)
    # Positions come from one materialised sort, so they stay when a lost task runs again.
    fitted = number_rows(vectors.select("x").distinct(), [F.col("x")], "index")
    n, *sums = fitted.agg(F.count(F.lit(1)), *[F.sum(F.col("x")[i]) for i in range(dims)]).first()
    means = np.array([total or 0 for total in sums]) / max(n, 1)
    centred = F.zip_with(F.col("x").cast("array<double>"), _doubles(means), lambda x, mean: x - mean)
    variances, axes = np.zeros(0), np.zeros((dims, 0))
    if n > 1:
        matrix = _block_matrix(fitted.select((F.col("index") - 1).alias("index"), centred.alias("vector")), dims)
        variances, axes = np.linalg.eigh(_scatter(matrix) / n)
        variances, axes = variances[::-1], axes[:, ::-1]
    explained = variances / max(variances.sum(), np.finfo(float).tiny)
    count = int((explained[:components] > 1e-12).sum())
    if not count:
        nothing = F.lit(None).cast("decimal(38,0)").alias("deviation"), F.array().cast("array<double>").alias("whitened")
        return _result(vectors.where("false").select("vec_id", *nothing), 0, explained, 0.0)
    projected = materialize(_projected(matrix, axes[:, :count] / np.sqrt(variances[:count])))
    error = _largest_identity_error(projected, count)
    exact = lambda value: value.cast("decimal(19,0)")
    apart = F.zip_with("x", F.array(*[F.lit(total) for total in sums]), lambda x, total: exact(x * n - total))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    known = fitted.select(F.col("x").alias("of_x"), (F.col("index") - 1).alias("index"), deviation.alias("deviation"))
    known = known.join(projected, "index").drop("index")
    return _result(vectors.join(known, F.col("x") == F.col("of_x")), n, explained[:count], error)


def _result(rows: DataFrame, n: int, explained: np.ndarray, error: float) -> DataFrame:
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(_doubles(explained), F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
