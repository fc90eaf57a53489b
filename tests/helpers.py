"""Builders for small hand-made layers in planar metres."""

from pyspark.sql import functions as F

from roadflow.sources.tables import LINE, POLYGONS, SCHEMAS


def line(*parts):
    return [[{"x": float(x), "y": float(y)} for x, y in part] for part in parts]


def roads_df(spark, rows):
    """rows: (road_id, road_name, road_class, geometry)."""
    return spark.createDataFrame(rows, f"road_id long, road_name string, road_class string, geometry {LINE.simpleString()}")


def regions_df(spark, rows):
    return spark.createDataFrame(rows, f"region_id string, geometry {POLYGONS.simpleString()}")


def emissions_df(spark, rows):
    """rows: (road_id, date 'YYYY-MM-DD', weekday, hour, small, large)."""
    out = []
    for rid, d, wd, h, s, l in rows:
        y, m, dd = (int(p) for p in d.split("-"))
        out.append((rid, y, m, dd, wd, h, None, float(s), float(l), float(s + l)))
    return spark.createDataFrame(out, SCHEMAS["road_emissions"])


def collect_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}
