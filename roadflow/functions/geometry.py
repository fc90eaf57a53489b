"""Planar geometry on nested coordinate arrays, as Column expressions.

Lines are ``array<array<struct<x,y>>>`` (parts, vertices) and polygons are
``array<array<array<struct<x,y>>>>`` (polygons, rings with the shell first,
vertices).  Lengths, areas and clipping are computed on projected metres.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pairs(part: Column) -> tuple[Column, Column]:
    """Vertices 1..n-1 and 2..n of a part, empty for fewer than two vertices."""
    n = F.greatest(F.size(part) - F.lit(1), F.lit(0))
    return F.slice(part, 1, n), F.slice(part, 2, n)


def part_length(part: Column) -> Column:
    a, b = _pairs(part)
    steps = F.zip_with(a, b, lambda p, q: F.hypot(q["x"] - p["x"], q["y"] - p["y"]))
    return F.aggregate(steps, F.lit(0.0), lambda s, d: s + d)


def line_length(geometry: Column) -> Column:
    """Sum of straight-line distances between consecutive vertices of every part."""
    return F.coalesce(F.aggregate(geometry, F.lit(0.0), lambda s, p: s + part_length(p)), F.lit(0.0))


def ring_area(ring: Column) -> Column:
    """Absolute shoelace area of one closed ring, relative to its first vertex."""
    o = F.element_at(ring, 1)
    a, b = _pairs(ring)
    cross = F.zip_with(
        a, b,
        lambda p, q: (p["x"] - o["x"]) * (q["y"] - o["y"]) - (q["x"] - o["x"]) * (p["y"] - o["y"]),
    )
    return F.abs(F.aggregate(cross, F.lit(0.0), lambda s, d: s + d)) / F.lit(2.0)


def polygons_area(geometry: Column) -> Column:
    """Sum over polygons of shell area minus hole areas."""
    def poly_area(poly: Column) -> Column:
        shell = ring_area(F.element_at(poly, 1))
        holes = F.aggregate(F.slice(poly, 2, F.greatest(F.size(poly) - F.lit(1), F.lit(0))),
                            F.lit(0.0), lambda s, r: s + ring_area(r))
        return F.when(F.size(poly) > 0, shell - holes).otherwise(F.lit(0.0))
    return F.coalesce(F.aggregate(geometry, F.lit(0.0), lambda s, p: s + poly_area(p)), F.lit(0.0))


def vertex_count(geometry: Column) -> Column:
    return F.coalesce(F.aggregate(geometry, F.lit(0), lambda s, p: s + F.size(p)), F.lit(0))


def all_vertices(geometry: Column) -> Column:
    """Flat array of every vertex of a line layer row."""
    return F.flatten(geometry)


def clip_interval(x0: Column, y0: Column, x1: Column, y1: Column,
                  xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """Liang-Barsky: struct<t0, t1> of the segment inside a closed box, NULL if it misses.

    A segment that only touches the box gives t0 = t1.  The expressions use
    ``greatest`` / ``least`` and stay inside code generation.
    """
    dx = x1 - x0
    dy = y1 - y0

    def bounds(p: Column, lo: Column, hi: Column, d: Column) -> tuple[Column, Column, Column]:
        # Entry and exit parameters along one axis; a parallel segment is in or out.
        inside = (p >= lo) & (p <= hi)
        ta = F.try_divide(lo - p, d)
        tb = F.try_divide(hi - p, d)
        t_in = F.when(d == 0, F.when(inside, F.lit(float("-inf"))).otherwise(F.lit(float("inf")))) \
            .otherwise(F.least(ta, tb))
        t_out = F.when(d == 0, F.when(inside, F.lit(float("inf"))).otherwise(F.lit(float("-inf")))) \
            .otherwise(F.greatest(ta, tb))
        return t_in, t_out, inside

    txi, txo, _ = bounds(x0, xmin, xmax, dx)
    tyi, tyo, _ = bounds(y0, ymin, ymax, dy)
    t0 = F.greatest(F.lit(0.0), txi, tyi)
    t1 = F.least(F.lit(1.0), txo, tyo)
    return F.when(t0 <= t1, F.struct(t0.alias("t0"), t1.alias("t1")))
