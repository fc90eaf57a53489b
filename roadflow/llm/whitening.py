"""Whitened embeddings: uncorrelated components of unit variance, the widest first.

Vectors are rounded to whole numbers, so that sums, products and covariances
are exact however the rows are dealt out.  The covariance is a matrix of the
vectors' dimension, the only thing that the driver works on; its leading
eigenpairs come from spectrum slicing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.spectrum import leading_eigenpairs
from roadflow.llm.tables import written

STEPS, SHIFT = 64, 1_000_000

RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whole_steps(vector: Column) -> Column:
    """The entries in steps of 1/64, as whole numbers."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + SHIFT)


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _cells(batches: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The sum of equally large matrices, one row per cell."""
    total = sum(batches, np.zeros((1, 1), np.int64))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])


def exact_covariance(vectors: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """The covariance of n vectors (x) of whole numbers with these sums.

    Products are taken of the distances to the whole number next to the mean, and
    what that leaves is taken off exactly before the only rounding.
    """
    centre = np.array([round(s / n) for s in sums])
    rest = [s - n * int(c) for s, c in zip(sums, centre)]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apart = (_matrix(b["x"]) - centre for b in batches)
        yield from _cells(d.T @ d for d in apart)

    cells = vectors.mapInArrow(products, "cell long, value long").groupBy("cell").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    d, out = len(sums), np.zeros((len(sums), len(sums)))
    for r in cells.collect():
        i, j = divmod(r["cell"], d)
        if i < d:
            out[i, j] = (n * int(r["value"]) - rest[i] * rest[j]) / n**2
    return out


def whiten(vectors: DataFrame, most: int = 16) -> DataFrame:
    """Up to `most` whitened components of every vector (vec_id, embedding), one row each.

    Entries are taken in steps of 1/64.  Mean and covariance are those of the
    distinct vectors, so copies don't count twice.  Columns: vec_id, component
    (from 1, by falling variance), n (distinct vectors), deviation (sum of the
    squared distances to the mean, times n squared; null beyond 64 bits),
    whitened, explained (the component's part of all variance) and
    identity_error (how far the covariance of the whitened vectors is from the
    identity at most).

    Vectors that are null or hold null, infinite or undefined entries are left
    out, and so are those of another length than most.  Components without
    variance are left out: vectors that are all alike give no rows, and so does
    an empty table.  Repeated rows stay.  Other columns are not read.
    """
    spark = vectors.sparkSession
    rows = vectors.where(is_finite(F.col("embedding"))).select("vec_id", whole_steps(F.col("embedding")).alias("x"))
    rows = written(rows.where(F.size("x") > 0), "vectors")
    length = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if length is None:
        return spark.createDataFrame([], RESULT)
    rows = rows.where(F.size("x") == length["d"])
    distinct = written(rows.select("x").distinct(), "distinct_vectors")
    sums = distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("s"), F.count("*").alias("n")).orderBy("pos").collect()
    n, sums = sums[0]["n"], [r["s"] for r in sums]
    covariance = exact_covariance(distinct, n, sums)
    values, axes = leading_eigenpairs(covariance, most)
    if not len(values):
        return spark.createDataFrame([], RESULT)
    centre = np.array([round(s / n) for s in sums])
    rest = np.array([s - n * int(c) for s, c in zip(sums, centre)])
    scaled, k = axes / np.sqrt(values), len(values)

    def project(x: np.ndarray) -> np.ndarray:
        return (x - centre - rest / n) @ scaled

    def whitened_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            w = np.column_stack([project(_matrix(b["x"])), np.ones(len(b))])  # the last column gives the sums
            yield from _cells([w.T @ w])

    cells = distinct.mapInArrow(whitened_products, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").collect()
    moments = np.array([r["value"] for r in cells]).reshape(k + 1, k + 1) / n
    error = float(np.abs(moments[:k, :k] - np.outer(moments[k, :k], moments[k, :k]) - np.eye(k)).max())
    explained = values / np.trace(covariance)

    def components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = _matrix(b["x"])
            apart = n * (x - centre) - rest
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array((apart**2).sum(axis=1), mask=~fits)
            row = np.repeat(np.arange(len(b)), k)
            yield pa.RecordBatch.from_arrays(
                [b["vec_id"].take(pa.array(row)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(b))), pa.array(np.full(len(row), n)),
                 deviation.take(pa.array(row)), pa.array(project(x).ravel()), pa.array(np.tile(explained, len(b))), pa.array(np.full(len(row), error))],
                [f.split()[0] for f in RESULT.split(", ")])

    return rows.mapInArrow(components, RESULT)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen widest whitened components of all embeddings."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
