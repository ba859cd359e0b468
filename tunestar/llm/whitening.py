"""Whitening of embeddings with distributed block matrices.

The distinct vectors, less their mean, are the rows of a block matrix. Its
transpose times itself gives the covariance, a small matrix whose eigenvectors
are found on the driver. A second product with the whitening matrix projects all
rows, so that their components are uncorrelated and have variance one.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.columns import col, saved
from tunestar.operators.keys import with_dense_ids

# Rows of a block.
BLOCK = 8192
# Directions with less than this share of the largest variance are flat.
FLAT = 1e-12


def _scatter(rows: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself, summed in several tasks."""
    turned = rows.transpose()
    splits = max(1, math.isqrt(rows.numRowBlocks))
    product = turned._java_matrix_wrapper.call("multiply", rows._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, turned.rowsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "x", components: int = 16) -> DataFrame:
    """Uncorrelated components of unit variance for vectors of whole numbers (``array<long>``).

    Mean and covariance are those of the distinct vectors, so repeated rows weigh
    nothing extra; there are ``n`` of them. Returns one row for each row and
    component, by falling variance from 1: ``id``, ``component``, ``n``,
    ``deviation`` (squared distance from the mean times n squared, exact; null
    beyond a long), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error`` (how far the covariance of the whitened
    vectors is from the identity, at most). Null vectors and those of another
    length than most are left out; directions without variance have no component.
    """
    spark = vectors.sparkSession
    rows = vectors.select(col(id_col).alias("id"), col(vector_col).cast("array<long>").alias("x")).where("x is not null")
    schema = (f"id {dict(rows.dtypes)['id']}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    sizes = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if not sizes:
        return spark.createDataFrame([], schema)
    size = sizes["d"]
    rows = rows.where(F.size("x") == size)
    fit = saved(with_dense_ids(rows.select("x").distinct(), "index"))
    n = fit.count()
    sums = {r["pos"]: r["s"] for r in fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("s")).collect()}
    total = F.array(*[F.lit(sums[k]).cast("long") for k in range(size)])
    off = F.zip_with("x", total, lambda x, s: x * F.lit(n).cast("long") - s)

    centred = fit.select("index", array_to_vector(F.transform(off, lambda d: d / F.lit(float(n)))).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, size).toBlockMatrix(BLOCK, size)
    covariance = _scatter(matrix) / n
    values, turns = np.linalg.eigh((covariance + covariance.T) / 2)
    order = np.argsort(-values)[:components]
    order = order[values[order] > FLAT * values.max()]
    if not len(order):
        return spark.createDataFrame([], schema)
    weights = turns[:, order] / np.sqrt(values[order])
    block = DenseMatrix(size, len(order), weights.ravel(order="F").tolist())
    projected = matrix.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), block)], 1), size, len(order)))
    error = float(np.abs(_scatter(projected) / n - np.eye(len(order))).max())

    found = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    square = F.aggregate(off, F.lit(0).cast("decimal(38,0)"), lambda a, d: (
        a + d.cast("decimal(19,0)") * d.cast("decimal(19,0)")).cast("decimal(38,0)"))
    known = (fit.select("index", "x", square.try_cast("long").alias("deviation"))
             .join(found.select("index", vector_to_array("vector").alias("w")), "index"))
    shares = F.array(*[F.lit(float(v)) for v in values[order] / np.trace(covariance)])
    return (rows.join(known, "x").select("id", "deviation", F.posexplode("w").alias("at", "whitened"))
            .select("id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.element_at(shares, F.col("at") + 1).alias("explained"), F.lit(error).alias("identity_error")))
