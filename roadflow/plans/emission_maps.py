"""Emission map jobs: grid cells, districts and street names.

Each public function takes a SparkSession and the folder holding the input
tables and returns the result DataFrame.  Jobs that publish a layer also write
it as GeoJSON under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.calendar import WORKDAY
from roadflow.functions.projection import unproject_polygons
from roadflow.functions.text import clean_name
from roadflow.operators import layers, overlay, tiles
from roadflow.operators.rollups import (MEASURES, PERIODIC_KEYS, EmissionRollup, distinct_facts, per_area, periodic_means, top_cells,
                                        with_small_share)
from roadflow.session import run_dir, written
from roadflow.sources.geojson import geometry_struct, write_feature_texts, write_features
from roadflow.sources.tables import read_table

# --- layers ------------------------------------------------------------------


def project_road_layer(spark: SparkSession, root: str) -> DataFrame:
    """Road lines in the city's metric grid."""
    return layers.project_roads(read_table(spark, root, "roads"))


def road_layer_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Extent of the road layer in degrees and metres (one row)."""
    return layers.layer_bounds(read_table(spark, root, "roads"))


def road_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Planar length of each road in metres."""
    return layers.road_lengths(read_table(spark, root, "roads"))


def region_areas(spark: SparkSession, root: str) -> DataFrame:
    """Planar area of each district in km²."""
    return layers.region_areas(read_table(spark, root, "regions"))


def road_grid_cells(spark: SparkSession, root: str, width: float = 1000.0, length: float = 1000.0) -> DataFrame:
    """Regular cells over the projected road extent, numbered column by column."""
    spec = layers.road_grid_spec(read_table(spark, root, "roads"), width, length)
    return layers.grid_cells(spark, spec)


def road_grid_shares(spark: SparkSession, root: str, width: float = 1000.0, length: float = 1000.0) -> DataFrame:
    """Share of each road's length in each grid cell."""
    roads = read_table(spark, root, "roads")
    return overlay.road_grid_shares(roads, layers.road_grid_spec(roads, width, length))


def road_region_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share of each road's length in each district."""
    return tiles.road_polygon_shares(read_table(spark, root, "roads"), read_table(spark, root, "regions"))


def region_road_density(spark: SparkSession, root: str) -> DataFrame:
    """Kilometres of road per km² in every district, and the roads touching it."""
    shares = road_region_shares(spark, root)
    per = shares.groupBy("region_id").agg(
        (F.sum("length_m") / F.lit(1000.0)).alias("road_km"), F.countDistinct("road_id").alias("roads"))
    areas = region_areas(spark, root)
    out = areas.join(per, "region_id", "left")
    return out.select(
        "region_id",
        F.coalesce("road_km", F.lit(0.0)).alias("road_km"),
        F.coalesce("roads", F.lit(0)).cast("long").alias("roads"),
        "area_km2",
        F.try_divide(F.coalesce("road_km", F.lit(0.0)), F.col("area_km2")).alias("density"),
    )


def dissolve_roads_by_name(spark: SparkSession, root: str) -> DataFrame:
    """One multi-line per street name."""
    return layers.dissolve_roads_by_name(read_table(spark, root, "roads"))


# --- rollup builders ---------------------------------------------------------


def _facts(spark: SparkSession, root: str) -> DataFrame:
    return distinct_facts(read_table(spark, root, "road_emissions"))


def grid_rollup(spark: SparkSession, root: str, width: float = 1000.0, length: float = 1000.0) -> EmissionRollup:
    """Rollups of the deduplicated hourly emissions to grid cells, weighted by road length shares."""
    roads = read_table(spark, root, "roads")
    spec = layers.road_grid_spec(roads, width, length)
    weights = overlay.road_grid_shares(roads, spec)
    return EmissionRollup(_facts(spark, root), "grid_id", ("road_id",), weights)


def region_rollup(spark: SparkSession, root: str) -> EmissionRollup:
    """Rollups of the deduplicated hourly emissions to districts, weighted by road length shares."""
    weights = road_region_shares(spark, root)
    return EmissionRollup(_facts(spark, root), "region_id", ("road_id",), weights)


def named_facts(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated facts with the street name of each row.

    The emission file's own name wins; when it is missing the road layer's
    name of the same road_id is used; rows still unnamed are dropped.
    """
    return _with_names(spark, root).where(F.col("road_name").isNotNull())


def _with_names(spark: SparkSession, root: str) -> DataFrame:
    names = read_table(spark, root, "roads").select("road_id", clean_name(F.col("road_name")).alias("layer_name"))
    f = _facts(spark, root).join(names, "road_id", "left")
    return f.withColumn("road_name", F.coalesce(clean_name(F.col("road_name")), F.col("layer_name"))).drop("layer_name")


def name_rollup(spark: SparkSession, root: str) -> EmissionRollup:
    """Rollups of the named hourly emissions by street name, one unit per (name, road)."""
    return EmissionRollup(named_facts(spark, root), "road_name", ("road_name", "road_id"), None)


# --- grid --------------------------------------------------------------------


def grid_emission_year_total(spark: SparkSession, root: str) -> DataFrame:
    """Tonnes of NOx a year per 1 km cell; also writes the WGS-84 cell layer.

    The rollup is written once as a table and both the layer and the
    returned rows are read from it.
    """
    out = written(grid_rollup(spark, root).year_total(), "grid_year_total")
    write_grid_layer(spark, root, out, "grid_year_total_layer")
    return out


def cell_shapes(spark: SparkSession, spec: layers.GridSpec) -> DataFrame:
    """Outlines of all grid cells in WGS-84: grid_id, geometry."""
    return layers.cell_polygons(layers.grid_cells(spark, spec)).select("grid_id", unproject_polygons(F.col("geometry")).alias("geometry"))


def write_grid_layer(spark: SparkSession, root: str, rollup: DataFrame, name: str, width: float = 1000.0, length: float = 1000.0) -> str:
    """Write a table per cell of this size with WGS-84 cell polygons as GeoJSON; returns the folder."""
    spec = layers.road_grid_spec(read_table(spark, root, "roads"), width, length)
    path = run_dir(spark, name)
    write_features(rollup.join(cell_shapes(spark, spec), "grid_id"), path, geometry_type="MultiPolygon")
    return path


def grid_emission_day_average(spark: SparkSession, root: str, day_factor: float = 365.0) -> DataFrame:
    """Average daily NOx per cell for workdays and weekends, times day_factor / 1000."""
    return grid_rollup(spark, root).day_average(day_factor)


def grid_emission_peak_hour_average(spark: SparkSession, root: str) -> DataFrame:
    """Average NOx grams per peak hour per cell, for both peaks and both day types."""
    return grid_rollup(spark, root).peak_hour_average()


def grid_emission_hourly_profile(spark: SparkSession, root: str, day_type: str = WORKDAY) -> DataFrame:
    """Average NOx grams per hour of day per cell for one day type."""
    return grid_rollup(spark, root).hourly_profile(day_type)


def grid_small_vehicle_share(spark: SparkSession, root: str, day_type: str = WORKDAY) -> DataFrame:
    """The hourly cell profile with the small-vehicle share of NOx."""
    return with_small_share(grid_rollup(spark, root).hourly_profile(day_type))


def emission_hotspot_cells(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k cells with the most yearly NOx and their share of the city total."""
    return top_cells(grid_rollup(spark, root).year_total(), "grid_id", "nox_total_t", k)


# --- districts ---------------------------------------------------------------

_T = ["nox_small_t", "nox_large_t", "nox_total_t"]
_KG = ["nox_small_kg", "nox_large_kg", "nox_total_kg"]
_G = ["nox_small_g", "nox_large_g", "nox_total_g"]


def _areas(spark: SparkSession, root: str) -> DataFrame:
    return layers.region_areas(read_table(spark, root, "regions"))


def region_emission_year_density(spark: SparkSession, root: str) -> DataFrame:
    """Yearly tonnes per km² per district; also writes the WGS-84 district layer."""
    out = per_area(region_rollup(spark, root).year_total(), _areas(spark, root), "region_id", _T)
    out = written(out, "region_year_density")
    write_region_layer(spark, root, out, "region_year_density_layer")
    return out


def region_emission_day_density(spark: SparkSession, root: str, day_factor: float = 365.0) -> DataFrame:
    """Average daily NOx per km² per district for workdays and weekends."""
    return per_area(region_rollup(spark, root).day_average(day_factor), _areas(spark, root), "region_id", _KG)


def region_emission_peak_hour_density(spark: SparkSession, root: str) -> DataFrame:
    """Average peak-hour NOx grams per km² per district."""
    return per_area(region_rollup(spark, root).peak_hour_average(), _areas(spark, root), "region_id", _G)


def region_emission_hourly_density(spark: SparkSession, root: str, day_type: str = WORKDAY) -> DataFrame:
    """Average NOx grams per km² per hour of day per district for one day type."""
    return per_area(region_rollup(spark, root).hourly_profile(day_type), _areas(spark, root), "region_id", _G)


def region_small_vehicle_share(spark: SparkSession, root: str, day_type: str = WORKDAY) -> DataFrame:
    """The hourly district profile with the small-vehicle share of NOx."""
    return with_small_share(region_emission_hourly_density(spark, root, day_type))


def write_region_layer(spark: SparkSession, root: str, rollup: DataFrame, name: str) -> str:
    """Write a per-district table with its WGS-84 polygons as GeoJSON; returns the folder."""
    regions = read_table(spark, root, "regions").select("region_id", "geometry")
    path = run_dir(spark, name)
    write_features(rollup.join(regions, "region_id"), path, geometry_type="MultiPolygon")
    return path


# --- street names ------------------------------------------------------------


def road_name_emission_map(spark: SparkSession, root: str) -> DataFrame:
    """Yearly tonnes per street name with the dissolved geometry of its roads."""
    totals = name_rollup(spark, root).year_total()
    shapes = layers.dissolve_roads_by_name(read_table(spark, root, "roads")).select("road_name", "geometry")
    out = written(totals.join(shapes, "road_name").select("road_name", *_T, "geometry"), "road_name_year_total")
    write_features(out, run_dir(spark, "road_name_year_total_layer"), geometry_type="MultiLineString")
    return out


def road_name_day_average(spark: SparkSession, root: str, day_factor: float = 365.0) -> DataFrame:
    """Average daily NOx per street name for workdays and weekends, times day_factor / 1000."""
    return name_rollup(spark, root).day_average(day_factor)


def road_name_peak_hour_average(spark: SparkSession, root: str) -> DataFrame:
    """Average peak-hour NOx grams per street name."""
    return name_rollup(spark, root).peak_hour_average()


def road_name_hourly_profile(spark: SparkSession, root: str, day_type: str = WORKDAY) -> DataFrame:
    """Average NOx grams per hour of day per street name for one day type."""
    return name_rollup(spark, root).hourly_profile(day_type)


def road_name_small_vehicle_share(spark: SparkSession, root: str, day_type: str = WORKDAY) -> DataFrame:
    """The hourly street-name profile with the small-vehicle share of NOx."""
    return with_small_share(name_rollup(spark, root).hourly_profile(day_type))


def export_emission_layers_geojson(spark: SparkSession, root: str) -> DataFrame:
    """Write the grid, district and street-name yearly layers as WGS-84 GeoJSON.

    Returns one row per written layer with its folder and feature count.
    """
    grid = written(grid_rollup(spark, root).year_total(), "grid_year_total")
    regions = written(per_area(region_rollup(spark, root).year_total(), _areas(spark, root),
                                           "region_id", _T), "region_year_density")
    totals = name_rollup(spark, root).year_total()
    shapes = layers.dissolve_roads_by_name(read_table(spark, root, "roads")).select("road_name", "geometry")
    names = totals.join(shapes, "road_name").select("road_name", *_T, "geometry")
    out = [("grid", write_grid_layer(spark, root, grid, "grid_year_total_layer")),
           ("region", write_region_layer(spark, root, regions, "region_year_density_layer"))]
    p = run_dir(spark, "road_name_year_total_layer")
    write_features(names, p, geometry_type="MultiLineString")
    out.append(("road_name", p))
    counts = [(layer, path, spark.read.text(path).count()) for layer, path in out]
    return spark.createDataFrame(counts, "layer string, path string, features long")


# --- all periodic maps at once -------------------------------------------------


def periodic_emission_map_layers(spark: SparkSession, root: str, frame_date: str = "2021-07-01", day_factor: float = 365.0,
                                 width: float = 1000.0, length: float = 1000.0) -> DataFrame:
    """Daily, peak-hour and hourly NOx of grid cells, districts and streets, with their shapes.

    Values are those of the separate day-average, peak-hour and hourly jobs, in
    their units.  Hourly features are frames of an animation and carry the time
    of their hour on `frame_date`.  All means come from one pass over the hourly
    emissions.  Every layer and rollup is written as GeoJSON in WGS-84 below one
    folder, as layer=.../rollup=...
    """
    roads, regions = read_table(spark, root, "roads"), read_table(spark, root, "regions")
    spec = layers.road_grid_spec(roads, width, length)
    means = written(periodic_means(_with_names(spark, root), [["road_id"], ["road_name", "road_id"]]), "periodic_means")
    by_road, by_name = means.where("kind = 0").drop("road_name"), means.where("kind = 1 and road_name is not null")
    summed = lambda df, unit: df.groupBy(F.col(unit).alias("unit"), *PERIODIC_KEYS).agg(*[F.sum(m).alias(m) for m in MEASURES])

    def shared(weights: DataFrame, unit: str) -> DataFrame:
        rows = by_road.join(weights.select("road_id", unit, "ratio"), "road_id")
        return summed(rows.withColumns({m: F.col(m) * F.col("ratio") for m in MEASURES}), unit)

    def features(rows: DataFrame, layer: str, shapes: DataFrame, geometry_type: str) -> DataFrame:
        unit, geometry = shapes.columns
        text = F.to_json(geometry_struct(F.col(geometry), geometry_type))
        return rows.join(shapes.select(F.col(unit).alias("unit"), text.alias("geometry")), "unit") \
            .select(F.lit(layer).alias("layer"), F.col("unit").cast("string").alias("unit_id"), *PERIODIC_KEYS, *MEASURES, "geometry")

    grid = features(shared(overlay.road_grid_shares(roads, spec), "grid_id"), "grid", cell_shapes(spark, spec), "MultiPolygon")
    areas = layers.region_areas(regions).withColumnRenamed("region_id", "unit")
    density = per_area(shared(tiles.road_polygon_shares(roads, regions), "region_id"), areas, "unit", list(MEASURES))
    region = features(density, "region", regions.select("region_id", "geometry"), "MultiPolygon")
    street = features(summed(by_name, "road_name"), "road_name", layers.dissolve_roads_by_name(roads).select("road_name", "geometry"), "MultiLineString")

    factor = F.when(F.col("rollup") == "day", day_factor / 1000).otherwise(1.0)
    time = F.timestamp_add("HOUR", F.col("hour"), F.lit(frame_date).cast("timestamp_ntz"))
    out = grid.unionByName(region).unionByName(street).select(
        "layer", "rollup", "unit_id", "day_type", "peak", time.alias("frame_time"),
        *[(F.col(m) * factor).alias(m) for m in MEASURES], "geometry")
    out = written(out, "periodic_layers")
    write_feature_texts(out, run_dir(spark, "periodic_layers_geojson"), ["layer", "rollup"])
    return out
