"""Transverse Mercator (Gauss-Krüger) projection as Spark Column expressions.

Forward and inverse mappings use the Krüger series to sixth order in the third
flattening n (Karney 2011, "Transverse Mercator with an accuracy of a few
nanometers"), which is exact to well below a millimetre inside a zone.  The
default zone is the city's metric grid, EPSG:2334 (Xian 1980 / Gauss-Krüger
zone 20): ellipsoid a = 6378140 m, 1/f = 298.257, central meridian 117°E,
scale 1, false easting 20,500,000 m, false northing 0.  No datum shift is
applied.

Everything here is a plain Column expression, so projection runs inside
whole-stage code generation on the executors.  Geometry arrays are projected
with nested ``transform`` calls, staged through intermediate structs so that
shared sub-expressions are evaluated once per vertex.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TransverseMercator:
    """Parameters of one transverse Mercator zone."""

    a: float = 6378140.0
    inv_f: float = 298.257
    lon0: float = 117.0
    k0: float = 1.0
    false_easting: float = 20_500_000.0
    false_northing: float = 0.0

    @property
    def n(self) -> float:
        f = 1.0 / self.inv_f
        return f / (2.0 - f)

    @property
    def rectifying_radius(self) -> float:
        n = self.n
        return self.a / (1 + n) * (1 + n**2 / 4 + n**4 / 64 + n**6 / 256)

    @property
    def e(self) -> float:
        n = self.n
        return 2 * math.sqrt(n) / (1 + n)

    @property
    def alpha(self) -> list[float]:
        n = self.n
        return [
            n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180 - 127 * n**5 / 288 + 7891 * n**6 / 37800,
            13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440 + 281 * n**5 / 630 - 1983433 * n**6 / 1935360,
            61 * n**3 / 240 - 103 * n**4 / 140 + 15061 * n**5 / 26880 + 167603 * n**6 / 181440,
            49561 * n**4 / 161280 - 179 * n**5 / 168 + 6601661 * n**6 / 7257600,
            34729 * n**5 / 80640 - 3418889 * n**6 / 1995840,
            212378941 * n**6 / 319334400,
        ]

    @property
    def beta(self) -> list[float]:
        n = self.n
        return [
            n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96 - n**4 / 360 - 81 * n**5 / 512 + 96199 * n**6 / 604800,
            n**2 / 48 + n**3 / 15 - 437 * n**4 / 1440 + 46 * n**5 / 105 - 1118711 * n**6 / 3870720,
            17 * n**3 / 480 - 37 * n**4 / 840 - 209 * n**5 / 4480 + 5569 * n**6 / 90720,
            4397 * n**4 / 161280 - 11 * n**5 / 504 - 830251 * n**6 / 7257600,
            4583 * n**5 / 161280 - 108847 * n**6 / 3991680,
            20648693 * n**6 / 638668800,
        ]

    @property
    def delta(self) -> list[float]:
        n = self.n
        return [
            2 * n - 2 * n**2 / 3 - 2 * n**3 + 116 * n**4 / 45 + 26 * n**5 / 45 - 2854 * n**6 / 675,
            7 * n**2 / 3 - 8 * n**3 / 5 - 227 * n**4 / 45 + 2704 * n**5 / 315 + 2323 * n**6 / 945,
            56 * n**3 / 15 - 136 * n**4 / 35 - 1262 * n**5 / 105 + 73814 * n**6 / 2835,
            4279 * n**4 / 630 - 332 * n**5 / 35 - 399572 * n**6 / 14175,
            4174 * n**5 / 315 - 144838 * n**6 / 6237,
            601676 * n**6 / 22275,
        ]


#: The city's metric grid: Xian 1980 / 3-degree Gauss-Krüger zone 20.
CITY_GRID = TransverseMercator()


def _forward_stage1(lng: Column, lat: Column, tm: TransverseMercator) -> Column:
    """Conformal Gauss-Schreiber coordinates (xi', eta') of a WGS-84 point."""
    phi = F.radians(lat)
    lam = F.radians(lng - F.lit(tm.lon0))
    e = tm.e
    sphi = F.sin(phi)
    t = F.sinh(F.atanh(sphi) - F.lit(e) * F.atanh(F.lit(e) * sphi))
    xi_p = F.atan2(t, F.cos(lam))
    eta_p = F.atanh(F.sin(lam) / F.sqrt(F.lit(1.0) + t * t))
    return F.struct(xi_p.alias("xi"), eta_p.alias("eta"))


def _forward_stage2(s: Column, tm: TransverseMercator) -> Column:
    xi_p, eta_p = s["xi"], s["eta"]
    xi = xi_p
    eta = eta_p
    for j, al in enumerate(tm.alpha, start=1):
        xi = xi + F.lit(al) * F.sin(F.lit(2.0 * j) * xi_p) * F.cosh(F.lit(2.0 * j) * eta_p)
        eta = eta + F.lit(al) * F.cos(F.lit(2.0 * j) * xi_p) * F.sinh(F.lit(2.0 * j) * eta_p)
    ka = tm.k0 * tm.rectifying_radius
    x = F.lit(tm.false_easting) + F.lit(ka) * eta
    y = F.lit(tm.false_northing) + F.lit(ka) * xi
    return F.struct(x.alias("x"), y.alias("y"))


def project_point(lng: Column, lat: Column, tm: TransverseMercator = CITY_GRID) -> Column:
    """struct<x, y> in metres for a WGS-84 point; NULL when either input is NULL."""
    out = _forward_stage2(_forward_stage1(lng, lat, tm), tm)
    return F.when(lng.isNotNull() & lat.isNotNull(), out)


def project_line(geometry: Column, tm: TransverseMercator = CITY_GRID) -> Column:
    """Project array<array<struct<x,y>>> (parts, vertices) vertex by vertex."""
    return F.transform(
        geometry,
        lambda part: F.transform(
            F.transform(part, lambda v: _forward_stage1(v["x"], v["y"], tm)),
            lambda s: _forward_stage2(s, tm),
        ),
    )


def project_polygons(geometry: Column, tm: TransverseMercator = CITY_GRID) -> Column:
    """Project array<array<array<struct<x,y>>>> (polygons, rings, vertices)."""
    return F.transform(geometry, lambda poly: project_line(poly, tm))


def _inverse_stage1(x: Column, y: Column, tm: TransverseMercator) -> Column:
    ka = tm.k0 * tm.rectifying_radius
    xi = (y - F.lit(tm.false_northing)) / F.lit(ka)
    eta = (x - F.lit(tm.false_easting)) / F.lit(ka)
    return F.struct(xi.alias("xi"), eta.alias("eta"))


def _inverse_stage2(s: Column, tm: TransverseMercator) -> Column:
    xi, eta = s["xi"], s["eta"]
    xi_p = xi
    eta_p = eta
    for j, be in enumerate(tm.beta, start=1):
        xi_p = xi_p - F.lit(be) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
        eta_p = eta_p - F.lit(be) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
    return F.struct(xi_p.alias("xi"), eta_p.alias("eta"))


def _inverse_stage3(s: Column, tm: TransverseMercator) -> Column:
    xi_p, eta_p = s["xi"], s["eta"]
    chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
    phi = chi
    for j, de in enumerate(tm.delta, start=1):
        phi = phi + F.lit(de) * F.sin(F.lit(2.0 * j) * chi)
    lam = F.atan2(F.sinh(eta_p), F.cos(xi_p))
    return F.struct((F.degrees(lam) + F.lit(tm.lon0)).alias("x"), F.degrees(phi).alias("y"))


def unproject_point(x: Column, y: Column, tm: TransverseMercator = CITY_GRID) -> Column:
    """struct<x = longitude, y = latitude> in degrees for projected metres."""
    s1 = _inverse_stage1(x, y, tm)
    out = _inverse_stage3(_inverse_stage2(s1, tm), tm)
    return F.when(x.isNotNull() & y.isNotNull(), out)


def unproject_line(geometry: Column, tm: TransverseMercator = CITY_GRID) -> Column:
    """Inverse of :func:`project_line`."""
    return F.transform(
        geometry,
        lambda part: F.transform(
            F.transform(
                F.transform(part, lambda v: _inverse_stage1(v["x"], v["y"], tm)),
                lambda s: _inverse_stage2(s, tm),
            ),
            lambda s: _inverse_stage3(s, tm),
        ),
    )


def unproject_polygons(geometry: Column, tm: TransverseMercator = CITY_GRID) -> Column:
    return F.transform(geometry, lambda poly: unproject_line(poly, tm))
