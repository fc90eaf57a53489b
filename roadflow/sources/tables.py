"""Declared schemas and readers for the input tables.

Inputs are read with a declared schema rather than inferred, so an extra
column in a delivery never silently becomes a model feature and a renamed
column fails at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
LINE = T.ArrayType(T.ArrayType(POINT))
POLYGONS = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))

_HOUR_KEY = [
    T.StructField("road_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("weekday", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
]

SCHEMAS: dict[str, T.StructType] = {
    "roads": T.StructType([
        T.StructField("road_id", T.LongType()),
        T.StructField("road_name", T.StringType()),
        T.StructField("road_class", T.StringType()),
        T.StructField("lane_num", T.IntegerType()),
        T.StructField("intersection", T.IntegerType()),
        T.StructField("unique_id", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("speed_limit", T.DoubleType()),
        T.StructField("width_m", T.DoubleType()),
        T.StructField("poi_density", T.DoubleType()),
        T.StructField("bus_stops", T.IntegerType()),
        T.StructField("signal_count", T.IntegerType()),
        T.StructField("is_oneway", T.IntegerType()),
        T.StructField("shape_leng", T.DoubleType()),
        T.StructField("geometry", LINE),
    ]),
    "regions": T.StructType([
        T.StructField("region_id", T.StringType()),
        T.StructField("shape_leng", T.DoubleType()),
        T.StructField("shape_area", T.DoubleType()),
        T.StructField("geometry", POLYGONS),
    ]),
    "camera_sites": T.StructType([
        T.StructField("camera_id", T.LongType()),
        T.StructField("camera_name", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("coord_source", T.StringType()),
    ]),
    "geocode_replies": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("address", T.StringType()),
        T.StructField("full_address", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]),
    "camera_counts": T.StructType([
        T.StructField("workbook", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("device_code", T.StringType()),
        T.StructField("camera_name", T.StringType()),
        T.StructField("camera_direction", T.StringType()),
        T.StructField("analysis_time", T.TimestampNTZType()),
        T.StructField("small_plates", T.LongType()),
        T.StructField("large_plates", T.LongType()),
        T.StructField("other_plates", T.LongType()),
        T.StructField("total_flow", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]),
    "hourly_volume": T.StructType(_HOUR_KEY + [
        T.StructField("small", T.LongType()),
        T.StructField("large", T.LongType()),
    ]),
    "hourly_congestion": T.StructType(_HOUR_KEY + [T.StructField("cong", T.DoubleType())]),
    "road_emissions": T.StructType(_HOUR_KEY + [
        T.StructField("road_name", T.StringType()),
        T.StructField("nox_small", T.DoubleType()),
        T.StructField("nox_large", T.DoubleType()),
        T.StructField("nox_total", T.DoubleType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table under its declared schema; a column that the files lack is an error."""
    path = table_path(root, name)
    missing = set(SCHEMAS[name].names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)
