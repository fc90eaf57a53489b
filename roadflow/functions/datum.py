"""Datum conversions between WGS-84, GCJ-02 and BD-09 as Column expressions.

Map services in China publish positions in the GCJ-02 datum (a deterministic
offset of WGS-84) or in BD-09 (a further polar perturbation of GCJ-02).  The
geocoding service answers in BD-09, so geocoded cameras are converted back to
WGS-84 before they are matched to roads.

All functions take and return longitude/latitude Columns and run as native
Spark expressions.  A NULL input gives NULL output; points outside China's
bounding box pass through unchanged, each stage testing its own input.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# GCJ-02 offset parameters: Krasovsky semi-major axis and squared eccentricity.
GCJ_A = 6378245.0
GCJ_EE = 0.00669342162296594323

# China bounding box used to decide whether the offset applies (bounds inside).
CHINA_LNG_MIN, CHINA_LNG_MAX = 72.004, 137.8347
CHINA_LAT_MIN, CHINA_LAT_MAX = 0.8293, 55.8271

# BD-09 shifts and perturbation factors; the angle constant is pi itself.
BD_LNG_SHIFT, BD_LAT_SHIFT = 0.0065, 0.006
BD_Z_FACTOR, BD_THETA_FACTOR = 2e-5, 3e-6

EARTH_RADIUS_M = 6_371_000.0

_PI_VALUE = math.pi


def out_of_china(lng: Column, lat: Column) -> Column:
    return ~(lng.between(CHINA_LNG_MIN, CHINA_LNG_MAX) & lat.between(CHINA_LAT_MIN, CHINA_LAT_MAX))


def _s(t: Column) -> Column:
    return F.sin(F.lit(_PI_VALUE) * t)


def gcj_offset(lng: Column, lat: Column) -> Column:
    """struct<dlng, dlat> in degrees: the GCJ-02 offset at (lng, lat)."""
    x = lng - F.lit(105.0)
    y = lat - F.lit(35.0)
    common = F.lit(20.0) * _s(F.lit(6.0) * x) + F.lit(20.0) * _s(F.lit(2.0) * x)
    north = (
        F.lit(-100.0) + F.lit(2.0) * x + F.lit(3.0) * y + F.lit(0.2) * y * y + F.lit(0.1) * x * y
        + F.lit(0.2) * F.sqrt(F.abs(x))
        + F.lit(2.0 / 3.0) * (common + F.lit(20.0) * _s(y) + F.lit(40.0) * _s(y / F.lit(3.0))
                             + F.lit(160.0) * _s(y / F.lit(12.0)) + F.lit(320.0) * _s(y / F.lit(30.0)))
    )
    east = (
        F.lit(300.0) + x + F.lit(2.0) * y + F.lit(0.1) * x * x + F.lit(0.1) * x * y
        + F.lit(0.1) * F.sqrt(F.abs(x))
        + F.lit(2.0 / 3.0) * (common + F.lit(20.0) * _s(x) + F.lit(40.0) * _s(x / F.lit(3.0))
                             + F.lit(150.0) * _s(x / F.lit(12.0)) + F.lit(300.0) * _s(x / F.lit(30.0)))
    )
    rad_lat = F.radians(lat)
    w = F.lit(1.0) - F.lit(GCJ_EE) * F.pow(F.sin(rad_lat), 2)
    dlat = F.degrees(north * F.pow(w, 1.5) / F.lit(GCJ_A * (1 - GCJ_EE)))
    dlng = F.degrees(east * F.sqrt(w) / (F.lit(GCJ_A) * F.cos(rad_lat)))
    return F.struct(dlng.alias("dlng"), dlat.alias("dlat"))


def _point(lng: Column, lat: Column) -> Column:
    return F.struct(lng.alias("lng"), lat.alias("lat"))


def _guard(lng: Column, lat: Column, shifted: Column) -> Column:
    """NULL for NULL input, identity outside China, else the shifted point."""
    return (
        F.when(lng.isNull() | lat.isNull(), F.lit(None))
        .when(out_of_china(lng, lat), _point(lng, lat))
        .otherwise(shifted)
    )


def wgs_to_gcj(lng: Column, lat: Column) -> Column:
    """struct<lng, lat>: WGS-84 to GCJ-02."""
    d = gcj_offset(lng, lat)
    return _guard(lng, lat, _point(lng + d["dlng"], lat + d["dlat"]))


def gcj_to_wgs(lng: Column, lat: Column) -> Column:
    """struct<lng, lat>: approximate GCJ-02 to WGS-84 (offset taken at the GCJ point)."""
    d = gcj_offset(lng, lat)
    return _guard(lng, lat, _point(lng - d["dlng"], lat - d["dlat"]))


def gcj_to_bd(lng: Column, lat: Column) -> Column:
    """struct<lng, lat>: GCJ-02 to BD-09."""
    z = F.sqrt(lng * lng + lat * lat) + F.lit(BD_Z_FACTOR) * F.sin(F.lit(_PI_VALUE) * lat)
    theta = F.atan2(lat, lng) + F.lit(BD_THETA_FACTOR) * F.cos(F.lit(_PI_VALUE) * lng)
    return _guard(lng, lat, _point(z * F.cos(theta) + F.lit(BD_LNG_SHIFT), z * F.sin(theta) + F.lit(BD_LAT_SHIFT)))


def bd_to_gcj(lng: Column, lat: Column) -> Column:
    """struct<lng, lat>: approximate BD-09 to GCJ-02."""
    x = lng - F.lit(BD_LNG_SHIFT)
    y = lat - F.lit(BD_LAT_SHIFT)
    z = F.sqrt(x * x + y * y) - F.lit(BD_Z_FACTOR) * F.sin(F.lit(_PI_VALUE) * y)
    theta = F.atan2(y, x) - F.lit(BD_THETA_FACTOR) * F.cos(F.lit(_PI_VALUE) * x)
    return _guard(lng, lat, _point(z * F.cos(theta), z * F.sin(theta)))


def gcj_to_wgs_exact(lng: Column, lat: Column, max_steps: int = 30, tolerance: float = 1e-6,
                     half_box: float = 0.01) -> Column:
    """struct<lng, lat, steps, converged>: invert WGS-84 to GCJ-02 by bisection.

    Starts from a box of +-half_box degrees around the input; each step takes
    the midpoint m, evaluates d = wgs_to_gcj(m) - input and stops when both
    errors are below the tolerance; otherwise it moves the upper bound of an
    axis to m when that error is positive and the lower bound otherwise.  The
    iteration is an ``aggregate`` over ``sequence(1, max_steps)`` so the plan
    does not grow with the number of steps.
    """
    init = F.struct(
        (lng - F.lit(half_box)).alias("lng_lo"), (lng + F.lit(half_box)).alias("lng_hi"),
        (lat - F.lit(half_box)).alias("lat_lo"), (lat + F.lit(half_box)).alias("lat_hi"),
        lng.alias("m_lng"), lat.alias("m_lat"),
        F.lit(0).alias("steps"), F.lit(False).alias("done"),
    )

    def step(acc: Column, _i: Column) -> Column:
        mid = F.struct(((acc["lng_lo"] + acc["lng_hi"]) / F.lit(2.0)).alias("lng"),
                       ((acc["lat_lo"] + acc["lat_hi"]) / F.lit(2.0)).alias("lat"))

        def at_mid(m: Column) -> Column:
            def with_shift(g: Column) -> Column:
                d_lng = g["lng"] - lng
                d_lat = g["lat"] - lat
                ok = (F.abs(d_lng) < F.lit(tolerance)) & (F.abs(d_lat) < F.lit(tolerance))
                return F.struct(
                    F.when(ok | (d_lng > 0), acc["lng_lo"]).otherwise(m["lng"]).alias("lng_lo"),
                    F.when(ok | ~(d_lng > 0), acc["lng_hi"]).otherwise(m["lng"]).alias("lng_hi"),
                    F.when(ok | (d_lat > 0), acc["lat_lo"]).otherwise(m["lat"]).alias("lat_lo"),
                    F.when(ok | ~(d_lat > 0), acc["lat_hi"]).otherwise(m["lat"]).alias("lat_hi"),
                    m["lng"].alias("m_lng"), m["lat"].alias("m_lat"),
                    (acc["steps"] + F.lit(1)).alias("steps"), ok.alias("done"),
                )
            return _let(wgs_to_gcj(m["lng"], m["lat"]), with_shift)
        return F.when(acc["done"], acc).otherwise(_let(mid, at_mid))

    res = F.aggregate(F.sequence(F.lit(1), F.lit(max_steps)), init, step)
    out = F.struct(res["m_lng"].alias("lng"), res["m_lat"].alias("lat"),
                   res["steps"].alias("steps"), res["done"].alias("converged"))
    return F.when(lng.isNotNull() & lat.isNotNull(), out)


def _let(value: Column, body) -> Column:
    """Evaluate value once and pass it to body (a one-element transform)."""
    return F.element_at(F.transform(F.array(value), body), 1)


def wgs_to_bd(lng: Column, lat: Column) -> Column:
    g = wgs_to_gcj(lng, lat)
    return gcj_to_bd(g["lng"], g["lat"])


def bd_to_wgs(lng: Column, lat: Column) -> Column:
    g = bd_to_gcj(lng, lat)
    return gcj_to_wgs(g["lng"], g["lat"])


def great_circle_distance(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column,
                          radius: float = EARTH_RADIUS_M) -> Column:
    """Spherical law of cosines in metres, with the cosine clamped to [-1, 1]."""
    pa, pb = F.radians(lat_a), F.radians(lat_b)
    c = F.sin(pa) * F.sin(pb) + F.cos(pa) * F.cos(pb) * F.cos(F.radians(lng_a - lng_b))
    clamped = F.when(c > 1.0, F.lit(1.0)).when(c < -1.0, F.lit(-1.0)).otherwise(c)
    return F.acos(clamped) * F.lit(radius)


def format_six_decimals(c: Column) -> Column:
    """Fixed six-decimal text, no grouping or exponent; NULL stays NULL."""
    return F.when(c.isNotNull(), F.format_string("%.6f", c))


def convert_columns(df, lng: str, lat: str, stages, out_lng: str = "lng", out_lat: str = "lat"):
    """Apply conversion stages one projection at a time.

    Each stage's struct result is materialised as its own column before the
    next stage reads it, so chained conversions do not nest whole formulas
    inside each other; the optimiser keeps the projections apart because the
    intermediate is referenced many times.
    """
    cur_lng, cur_lat = F.col(lng), F.col(lat)
    tmp = []
    for i, fn in enumerate(stages):
        name = f"_datum_stage{i}"
        df = df.withColumn(name, fn(cur_lng, cur_lat))
        tmp.append(name)
        cur_lng, cur_lat = F.col(name)["lng"], F.col(name)["lat"]
    df = df.withColumn(out_lng, cur_lng).withColumn(out_lat, cur_lat)
    return df.drop(*tmp)
