"""Road descriptors for the traffic models: encoding, min-max scaling and PCA.

Statistics (minima, maxima, means, the covariance matrix) are computed with
one distributed aggregation each; only those few numbers reach the driver,
where the 7 x 7 eigen-decomposition is done with numpy.  The projection is
then applied to every road as literal Column arithmetic.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.labels import road_rank

ROAD_FEATURES = ("speed_limit", "width_m", "poi_density", "bus_stops", "signal_count", "is_oneway")
SCALED_FEATURES = ("road_rank",) + ROAD_FEATURES


def encode_road_features(roads: DataFrame) -> DataFrame:
    """Numeric class rank and numeric features with missing values set to 0."""
    return roads.select(
        "road_id",
        road_rank(F.col("road_class")).alias("road_rank"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ROAD_FEATURES],
    )


def minmax_scale(df: DataFrame, cols: tuple[str, ...] = SCALED_FEATURES, key: str = "road_id",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """(v - min) / (max - min) per column; a constant column gives 0.  ``keep`` columns pass through."""
    stats = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in cols],
                   *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in cols]).first()
    out = []
    for c in cols:
        lo, hi = stats[f"lo_{c}"], stats[f"hi_{c}"]
        if lo is None or hi is None or hi == lo:
            out.append(F.lit(0.0).alias(c))
        else:
            out.append(((F.col(c).cast("double") - F.lit(lo)) / F.lit(hi - lo)).alias(c))
    return df.select(key, *[F.col(k).alias(f"_keep_{k}") for k in keep], *out)


def pca_axes(df: DataFrame, cols: tuple[str, ...], k: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Means and the top-k unit eigenvectors of the covariance matrix.

    Each axis's sign is fixed so that its component of largest absolute value
    is positive, which makes the result independent of the solver.
    """
    means_row = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    mu = np.array([means_row[c] or 0.0 for c in cols], dtype=float)
    centred = [(F.col(c) - F.lit(float(m))) for c, m in zip(cols, mu)]
    prods = []
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            prods.append(F.sum(centred[i] * centred[j]).alias(f"c{i}_{j}"))
    cov_row = df.agg(F.count("*").alias("n"), *prods).first()
    n = max(cov_row["n"], 1)
    d = len(cols)
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = (cov_row[f"c{i}_{j}"] or 0.0) / n
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    axes = vecs[:, order].T.copy()
    for a in axes:
        if a[np.argmax(np.abs(a))] < 0:
            a *= -1
    return mu, axes


def road_pca(roads: DataFrame, k: int = 2, prefix: str = "road", keep: tuple[str, ...] = ()) -> DataFrame:
    """road_id and k principal components (road0, road1, ...) of the scaled features.

    ``keep`` names encoded columns (such as road_rank) carried through unscaled.
    """
    scaled = minmax_scale(encode_road_features(roads), keep=keep)
    mu, axes = pca_axes(scaled, SCALED_FEATURES, k)
    comps = []
    for a_idx, a in enumerate(axes):
        expr = F.lit(0.0)
        for c, m, w in zip(SCALED_FEATURES, mu, a):
            expr = expr + (F.col(c) - F.lit(float(m))) * F.lit(float(w))
        comps.append(expr.alias(f"{prefix}{a_idx}"))
    return scaled.select("road_id", *[F.col(f"_keep_{c}").alias(c) for c in keep], *comps)


def road_descriptors(roads: DataFrame) -> DataFrame:
    """road_id, road0, road1 and the non-feature road_rank carried beside them."""
    return road_pca(roads, keep=("road_rank",))
