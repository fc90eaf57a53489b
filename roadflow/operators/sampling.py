"""Seeded sampling and splitting that do not depend on row order or partitioning.

Every row gets a uniform number in [0, 1) from a hash of the seed and its key
columns.  A split is a threshold on that number; a sample of exactly n rows is
the n smallest numbers.  To keep the final top-n small, rows are first
filtered with a threshold a few standard deviations above n / N, so only about
n rows reach the ordering step; if that filter ever kept fewer than n rows the
whole input is ordered instead, so the result is always exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MANTISSA = float(1 << 53)


def uniform(seed: int, cols: list[str], purpose: str = "") -> Column:
    """Deterministic uniform number in [0, 1) per row from the seed and key columns.

    ``purpose`` salts the hash so that, with one seed, a sample and a split
    drawn from the same rows are independent of each other.
    """
    h = F.xxhash64(F.lit(seed), F.lit(purpose), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_MANTISSA)


def holdout_flag(seed: int, cols: list[str], share: float = 0.2) -> Column:
    return uniform(seed, cols, "holdout") < F.lit(share)


def sample_exact(df: DataFrame, n: int, seed: int, key_cols: list[str]) -> DataFrame:
    """Exactly min(n, N) distinct rows, each with the same chance, stable under repartitioning."""
    total = df.count()
    if total <= n:
        return df
    u = uniform(seed, key_cols, "sample")
    p = n / total
    p_hi = min(1.0, p + 8.0 * math.sqrt(p * (1.0 - p) / total) + 16.0 / total)
    cand = df.withColumn("_u", u).where(F.col("_u") < F.lit(p_hi))
    if cand.count() < n:
        cand = df.withColumn("_u", u)
    return cand.orderBy("_u", *key_cols).limit(n).drop("_u")


def regression_metrics(df: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """rows, MAPE (fraction), MSLE, RMSE and R² of predictions p against truth y in one pass."""
    yc, pc = F.col(y).cast("double"), F.col(p).cast("double")
    err = yc - pc
    g = df.agg(
        F.count("*").alias("rows"),
        F.avg(F.abs(err) / F.greatest(F.abs(yc), F.lit(2.22e-16))).alias("mape"),
        F.avg(F.pow(F.log1p(yc) - F.log1p(pc), 2)).alias("msle"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(yc) * F.count("*")).alias("_sst"),
    )
    return g.select("rows", "mape", "msle", "rmse",
                    F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"))


def least_squares_line(df: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """Slope and intercept of p = slope * y + intercept; NULL when every y is equal."""
    return df.agg(
        F.count("*").alias("rows"),
        F.regr_slope(F.col(p).cast("double"), F.col(y).cast("double")).alias("slope"),
        F.regr_intercept(F.col(p).cast("double"), F.col(y).cast("double")).alias("intercept"),
    )
