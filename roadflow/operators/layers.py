"""Operators on the road and district layers.

Each function takes and returns DataFrames.  Geometry stays in nested arrays;
per-row work is Column expressions (projection, lengths, areas), and layer-wide
results (bounds) are single-row aggregations.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions import geometry as geo
from roadflow.functions.labels import road_rank
from roadflow.functions.projection import CITY_GRID, TransverseMercator, project_line, project_point, project_polygons
from roadflow.functions.text import clean_name
from roadflow.sources.tables import LINE


def project_roads(roads: DataFrame, tm: TransverseMercator = CITY_GRID) -> DataFrame:
    """road_id and geometry projected to metres; parts and vertex order kept."""
    return roads.select("road_id", project_line(F.col("geometry"), tm).alias("geometry"))


def road_lengths(roads: DataFrame, tm: TransverseMercator = CITY_GRID) -> DataFrame:
    """Planar length of each road in metres."""
    return project_roads(roads, tm).select("road_id", geo.line_length(F.col("geometry")).alias("length_m"))


def layer_bounds(roads: DataFrame, tm: TransverseMercator | None = CITY_GRID) -> DataFrame:
    """One row: the extent of all vertices in degrees and in projected metres."""
    v = roads.select(F.explode(geo.all_vertices(F.col("geometry"))).alias("v")).where(F.col("v").isNotNull())
    v = v.select(F.col("v.x").alias("lng"), F.col("v.y").alias("lat"))
    p = F.struct(F.col("lng").alias("x"), F.col("lat").alias("y")) if tm is None else project_point(F.col("lng"), F.col("lat"), tm)
    v = v.withColumn("p", p)
    return v.agg(
        F.min("lng").alias("lng_min"), F.min("lat").alias("lat_min"),
        F.max("lng").alias("lng_max"), F.max("lat").alias("lat_max"),
        F.min("p.x").alias("x_min"), F.min("p.y").alias("y_min"),
        F.max("p.x").alias("x_max"), F.max("p.y").alias("y_max"),
    )


@dataclass(frozen=True)
class GridSpec:
    """A regular grid anchored at (x_min, y_min): nx columns of `width`, ny rows of `length`."""

    x_min: float
    y_min: float
    width: float
    length: float
    nx: int
    ny: int

    @staticmethod
    def over_bounds(bounds_row, width: float = 1000.0, length: float = 1000.0) -> "GridSpec":
        nx = max(1, math.ceil((bounds_row["x_max"] - bounds_row["x_min"]) / width))
        ny = max(1, math.ceil((bounds_row["y_max"] - bounds_row["y_min"]) / length))
        return GridSpec(bounds_row["x_min"], bounds_row["y_min"], width, length, nx, ny)


def road_grid_spec(roads: DataFrame, width: float = 1000.0, length: float = 1000.0,
                   tm: TransverseMercator | None = CITY_GRID) -> GridSpec:
    """Grid over the projected road extent; only the one-row extent reaches the driver."""
    b = layer_bounds(roads, tm).first()
    if b is None or b["x_min"] is None:
        raise ValueError("the road layer has no vertices")
    return GridSpec.over_bounds(b, width, length)


def grid_cells(spark: SparkSession, spec: GridSpec) -> DataFrame:
    """Every cell, empty ones included; ids run up each column: ix * ny + iy + 1."""
    ny = spec.ny
    c = spark.range(spec.nx * spec.ny)
    return c.select(
        (F.col("id") + 1).alias("grid_id"),
        (F.col("id") / F.lit(ny)).cast("long").cast("int").alias("ix"),
        F.pmod(F.col("id"), F.lit(ny)).cast("int").alias("iy"),
    ).select(
        "grid_id", "ix", "iy",
        (F.lit(spec.x_min) + F.col("ix") * F.lit(spec.width)).alias("x0"),
        (F.lit(spec.y_min) + F.col("iy") * F.lit(spec.length)).alias("y0"),
    ).select(
        "grid_id", "ix", "iy", "x0", "y0",
        (F.col("x0") + F.lit(spec.width)).alias("x1"),
        (F.col("y0") + F.lit(spec.length)).alias("y1"),
    )


def cell_polygons(cells: DataFrame) -> DataFrame:
    """Closed rectangle rings (projected) for grid cells."""
    def pt(x, y):
        return F.struct(F.col(x).alias("x"), F.col(y).alias("y"))
    ring = F.array(pt("x0", "y0"), pt("x1", "y0"), pt("x1", "y1"), pt("x0", "y1"), pt("x0", "y0"))
    return cells.select("grid_id", F.array(F.array(ring)).alias("geometry"))


def region_areas(regions: DataFrame, tm: TransverseMercator = CITY_GRID) -> DataFrame:
    """Planar area of each district in km², holes subtracted."""
    return regions.select(
        "region_id",
        (geo.polygons_area(project_polygons(F.col("geometry"), tm)) / F.lit(1e6)).alias("area_km2"),
    )


def validate_road_layer(roads: DataFrame, tm: TransverseMercator = CITY_GRID) -> DataFrame:
    """Normalised name and class, part and vertex counts, length and a validity flag."""
    g = F.col("geometry")
    proj = project_line(g, tm)
    length = F.when(g.isNotNull(), geo.line_length(proj))
    parts_ok = F.forall(g, lambda p: F.size(p) >= 2)
    out = roads.select(
        "road_id",
        clean_name(F.col("road_name")).alias("road_name"),
        road_rank(F.col("road_class")).alias("road_rank"),
        F.coalesce(F.size(g), F.lit(0)).cast("int").alias("n_parts"),
        geo.vertex_count(g).cast("int").alias("n_vertices"),
        length.alias("length_m"),
        ((F.coalesce(F.size(g), F.lit(0)) >= 1) & F.coalesce(parts_ok, F.lit(False))).alias("_parts_ok"),
    )
    return out.select(
        "road_id", "road_name", "road_rank", "n_parts", "n_vertices", "length_m",
        (F.col("_parts_ok") & F.coalesce(F.col("length_m") > 0, F.lit(False))).alias("valid"),
    )


def dissolve_roads_by_name(roads: DataFrame) -> DataFrame:
    """One multi-line per trimmed street name.

    Parts are gathered in road_id order, then part order, and are not merged.
    road_class is the non-NULL class of the lowest road_id that has one.  The
    group's parts must meet in one row by definition; the partial aggregation
    of ``collect_list`` combines them map-side before the shuffle.
    """
    r = roads.select("road_id", clean_name(F.col("road_name")).alias("road_name"), "road_class", "geometry") \
        .where(F.col("road_name").isNotNull())
    agg = r.groupBy("road_name").agg(
        F.count("*").alias("n_roads"),
        F.min_by("road_class", F.when(F.col("road_class").isNotNull(), F.col("road_id"))).alias("road_class"),
        F.array_sort(F.collect_list(F.struct("road_id", F.coalesce(F.col("geometry"), F.array().cast(LINE)).alias("g")))).alias("parts"),
    )
    return agg.select(
        "road_name", "n_roads", "road_class",
        F.flatten(F.transform(F.col("parts"), lambda s: s["g"])).alias("geometry"),
    )
