"""Whitening of vectors: rotated to their main directions and scaled to unit variance.

Vectors are whole numbers, so sums over any number of rows are exact. Every
distinct vector counts once. Their centred rows form an MLlib BlockMatrix, whose
product with its transpose is the scatter matrix; only that matrix, as wide as
the vectors, comes to the driver for its eigenvectors. A second product with the
whitening matrix projects all rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.llm.common import with_position

BLOCK_ROWS = 1024
BLOCK_COLUMNS = 1024
BLOCKS_AT_ONCE = 8  # row blocks that one task adds up
# Directions with less than this share of the largest variance are rounding errors.
LEAST_VARIANCE = 1e-12


def whole_numbers(vector: str | Column, steps: int = 64, shift: int = 1_000_000) -> Column:
    """A vector as whole numbers, ``steps`` to a unit; NULL if an entry is NULL or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + shift))


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The product with its own transpose, its row blocks dealt to many tasks.

    Spark can split the dimension that is summed over, but Python's ``multiply``
    doesn't pass the number of splits, so the method behind it is called.
    """
    splits = -(-matrix.numRows() // (BLOCK_ROWS * BLOCKS_AT_ONCE))
    turned, model = matrix.transpose()._java_matrix_wrapper, matrix._java_matrix_wrapper._java_model
    product = turned.call("multiply", model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _in_blocks(spark, array: np.ndarray) -> BlockMatrix:
    cuts = range(0, len(array), BLOCK_COLUMNS)
    parts = [((i, 0), array[at : at + BLOCK_COLUMNS]) for i, at in enumerate(cuts)]
    blocks = [(place, Matrices.dense(*part.shape, part.ravel(order="F"))) for place, part in parts]
    return BlockMatrix(spark.sparkContext.parallelize(blocks, 1), BLOCK_COLUMNS, array.shape[1], *array.shape)


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Whitened coordinates of every row of ``vectors``, which has a column x, array<long>.

    Keeps all columns and returns a row for each component, numbered from 1 by
    falling variance: ``whitened``, the row's coordinate; ``explained``, the
    component's share of all variance; ``n``, the number of distinct vectors;
    ``deviation``, the sum of (n * x - sum of x) squared over the dimensions, NULL
    if it exceeds a long; ``identity_error``, how far the covariance of the result
    is from the identity. Columns of these names are replaced.

    Rows whose x is NULL, empty or not of the commonest length are left out, as are
    components without variance, so equal vectors alone give no rows.
    """
    spark = vectors.sparkSession
    new = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    vectors = vectors.drop(*new)
    lengths = vectors.where(F.size("x") > 0).groupBy(F.size("x").alias("size")).count()
    width = (lengths.orderBy(F.desc("count"), F.desc("size")).first() or [0])[0]
    vectors = vectors.where(F.size("x") == width)
    fit = with_position(vectors.select("x").distinct(), ["x"])
    sums = fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("sum"), F.count("*").alias("n")).orderBy("pos").collect()
    n = sums[0]["n"] if sums else 0

    total = F.array(*[F.lit(r["sum"]).cast("long") for r in sums]).cast("array<long>")
    apart = F.zip_with("x", total, lambda x, s: x * n - s)
    squares = F.aggregate(apart, F.lit(0).cast("long"), lambda a, d: F.try_add(a, F.try_multiply(d, d)))
    fit = fit.select("position", "x", squares.alias("deviation"), F.transform(apart, lambda d: d / n).alias("centred"))

    found = np.zeros((0, 0))
    if n > 1:
        rows = fit.select("position", array_to_vector("centred").alias("vector"))
        rows = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(rows, "vector"), n, width)
        rows = rows.toBlockMatrix(BLOCK_ROWS, BLOCK_COLUMNS)
        covariance = _scatter(rows) / n
        variances, directions = np.linalg.eigh((covariance + covariance.T) / 2)
        kept = [i for i in np.argsort(-variances)[:components] if variances[i] > LEAST_VARIANCE * variances[-1]]
        found = directions[:, kept] / np.sqrt(variances[kept])
    if not found.size:
        return vectors.where("false").select("*", *[F.lit(None).cast(t).alias(c) for c, t in zip(new, ["int", "long", "long", *["double"] * 3])])

    projected = rows.multiply(_in_blocks(spark, found))
    error = float(np.abs(_scatter(projected) / n - np.eye(len(kept))).max())
    coordinates = projected.toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist()))
    coordinates = spark.createDataFrame(coordinates, "position long, whitened array<double>")
    shares = F.array(*[F.lit(float(variances[i] / np.trace(covariance))) for i in kept])

    fit = fit.select("position", "x", "deviation").join(coordinates, "position").drop("position")
    return vectors.join(fit, "x").select(
        *vectors.columns, "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        *vectors.columns,
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
