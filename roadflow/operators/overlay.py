"""Spatial overlay of road lines with grid cells.

Roads are exploded to straight segments.  A segment is assigned to the cells
of a regular grid by walking it column by column: for each column the segment
crosses, only the rows its piece in that column spans are emitted.  A long
diagonal segment therefore produces O(length / cell) rows, not the cells of its
whole bounding box.  The same walker produces bucket keys for spatial
equi-joins (segments against camera boxes, points or polygons), so no join
here is a nested loop and each stage is an ordinary shuffle or broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions import geometry as geo
from roadflow.functions.projection import CITY_GRID, TransverseMercator, project_line
from roadflow.operators.layers import GridSpec

# Relative slack (in cell units) when deciding which cells a segment may touch;
# it only adds candidate cells, whose exact share is then clipped.
_CELL_SLACK = 1e-9


def road_segments(projected_roads: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per straight segment: part and segment index, ends and length.

    Input has road_id and projected geometry; zero-length segments are kept
    (their length is 0) so vertex roles can still be reconstructed.
    """
    keep = keep or []
    parts = projected_roads.select("road_id", *keep, F.posexplode("geometry").alias("part", "verts"))
    n = F.greatest(F.size("verts") - F.lit(1), F.lit(0))
    pairs = F.arrays_zip(F.slice("verts", 1, n).alias("a"), F.slice("verts", 2, n).alias("b"))
    segs = parts.select("road_id", *keep, "part", F.posexplode(pairs).alias("seg", "ab"))
    return segs.select(
        "road_id", *keep, "part", "seg",
        F.col("ab.a.x").alias("ax"), F.col("ab.a.y").alias("ay"),
        F.col("ab.b.x").alias("bx"), F.col("ab.b.y").alias("by"),
    ).withColumn("seg_len", F.hypot(F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")))


def _floor_cell(v: Column, origin: float, size: float, slack: float) -> Column:
    return F.floor((v - F.lit(origin)) / F.lit(size) + F.lit(slack)).cast("long")


def _clamp(c: Column, hi: int | None) -> Column:
    if hi is None:
        return c
    return F.least(F.greatest(c, F.lit(0)), F.lit(hi - 1))


def walk_cells(segs: DataFrame, x0: float, y0: float, w: float, h: float, reach: float = 0.0,
               nx: int | None = None, ny: int | None = None) -> DataFrame:
    """Add cell columns ``ix, iy`` for every cell within ``reach`` of each segment.

    Cells are [x0 + ix*w, x0 + (ix+1)*w] x [y0 + iy*h, ...].  With nx / ny the
    indices are clamped to the grid (a point on the outer edge belongs to the
    last cell).  Columns are walked one at a time and within a column only the
    rows spanned by the segment's piece there are produced.
    """
    xa, xb = F.least("ax", "bx"), F.greatest("ax", "bx")
    lo = _clamp(_floor_cell(xa - F.lit(reach), x0, w, -_CELL_SLACK), nx)
    hi = _clamp(_floor_cell(xb + F.lit(reach), x0, w, _CELL_SLACK), nx)
    cols = segs.withColumn("ix", F.explode(F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))))
    # Piece of the segment inside this column's slab (widened by reach).
    sx0 = F.lit(x0) + F.col("ix") * F.lit(w) - F.lit(reach)
    sx1 = F.lit(x0) + (F.col("ix") + F.lit(1)) * F.lit(w) + F.lit(reach)
    dx = F.col("bx") - F.col("ax")
    ta = F.try_divide(sx0 - F.col("ax"), dx)
    tb = F.try_divide(sx1 - F.col("ax"), dx)
    t0 = F.when(dx == 0, F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), F.least(ta, tb)))
    t1 = F.when(dx == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.greatest(ta, tb)))
    dy = F.col("by") - F.col("ay")
    ya = F.col("ay") + dy * t0
    yb = F.col("ay") + dy * t1
    rlo = _clamp(_floor_cell(F.least(ya, yb) - F.lit(reach), y0, h, -_CELL_SLACK), ny)
    rhi = _clamp(_floor_cell(F.greatest(ya, yb) + F.lit(reach), y0, h, _CELL_SLACK), ny)
    return cols.withColumn(
        "iy", F.explode(F.when(rlo <= rhi, F.sequence(rlo, rhi)).otherwise(F.array().cast("array<bigint>")))
    )


def _projected(geometry: Column, tm: TransverseMercator | None) -> Column:
    """Project WGS-84 geometry, or pass through geometry already in metres (tm=None)."""
    return geometry if tm is None else project_line(geometry, tm)


def road_grid_shares(roads: DataFrame, spec: GridSpec, tm: TransverseMercator | None = CITY_GRID) -> DataFrame:
    """How each road's length splits across grid cells.

    Cells are half-open [x0, x1) x [y0, y1), except that the last column and
    row include their outer edge; a segment lying on a cell border belongs to
    the cell above or to the right.  Roads of zero length are left out.  One
    shuffle: the final ``groupBy(road_id, grid_id)``.
    """
    proj = _projected(F.col("geometry"), tm)
    r = roads.select("road_id", proj.alias("geometry")).withColumn("road_len", geo.line_length(F.col("geometry")))
    r = r.where(F.col("road_len") > 0)
    segs = road_segments(r, keep=["road_len"]).where(F.col("seg_len") > 0)
    cells = walk_cells(segs, spec.x_min, spec.y_min, spec.width, spec.length, 0.0, spec.nx, spec.ny)
    cx0 = F.lit(spec.x_min) + F.col("ix") * F.lit(spec.width)
    cy0 = F.lit(spec.y_min) + F.col("iy") * F.lit(spec.length)
    cx1 = F.lit(spec.x_min) + (F.col("ix") + F.lit(1)) * F.lit(spec.width)
    cy1 = F.lit(spec.y_min) + (F.col("iy") + F.lit(1)) * F.lit(spec.length)
    clip = geo.clip_interval(F.col("ax"), F.col("ay"), F.col("bx"), F.col("by"), cx0, cy0, cx1, cy1)
    # A segment on an inner border belongs to the next column / row only.
    on_right = (F.col("ax") == F.col("bx")) & (F.col("ax") == cx1) & (F.col("ix") < F.lit(spec.nx - 1))
    on_top = (F.col("ay") == F.col("by")) & (F.col("ay") == cy1) & (F.col("iy") < F.lit(spec.ny - 1))
    pieces = cells.select(
        "road_id", "road_len",
        (F.col("ix") * F.lit(spec.ny) + F.col("iy") + F.lit(1)).alias("grid_id"),
        F.when(clip.isNotNull() & ~on_right & ~on_top, (clip["t1"] - clip["t0"]) * F.col("seg_len"))
        .otherwise(F.lit(0.0)).alias("piece"),
    ).where(F.col("piece") > 0)
    agg = pieces.groupBy("road_id", "grid_id").agg(F.sum("piece").alias("length_m"), F.max("road_len").alias("road_len"))
    return agg.where(F.col("length_m") > 0).select(
        "road_id", "grid_id", "length_m", (F.col("length_m") / F.col("road_len")).alias("ratio"),
    )
