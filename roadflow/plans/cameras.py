"""Camera jobs: datum conversion, geocoding, boxes, matching and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.functions import datum
from roadflow.functions.labels import road_rank, road_type
from roadflow.functions.text import clean_name
from roadflow.operators import cameras
from roadflow.operators import traffic
from roadflow.operators.cleaning import camera_hourly_flow
from roadflow.plans.traffic_tables import write_by_month
from roadflow.session import run_dir, written
from roadflow.sources.geojson import write_features
from roadflow.sources.tables import read_table

# --- datum conversions of the site positions ---------------------------------


def _convert(spark: SparkSession, root: str, *stages) -> DataFrame:
    s = read_table(spark, root, "camera_sites").select("camera_id", "lng", "lat")
    return datum.convert_columns(s, "lng", "lat", stages).select("camera_id", "lng", "lat")


def datum_wgs_to_gcj(spark: SparkSession, root: str) -> DataFrame:
    """Site positions shifted from WGS-84 to GCJ-02; NULL stays NULL, outside China unchanged."""
    return _convert(spark, root, datum.wgs_to_gcj)


def datum_gcj_to_wgs(spark: SparkSession, root: str) -> DataFrame:
    """Site positions taken as GCJ-02, less the offset evaluated at the GCJ point."""
    return _convert(spark, root, datum.gcj_to_wgs)


def datum_gcj_to_bd(spark: SparkSession, root: str) -> DataFrame:
    """Site positions taken as GCJ-02, converted to BD-09."""
    return _convert(spark, root, datum.gcj_to_bd)


def datum_bd_to_gcj(spark: SparkSession, root: str) -> DataFrame:
    """Site positions taken as BD-09, converted approximately to GCJ-02."""
    return _convert(spark, root, datum.bd_to_gcj)


def datum_wgs_to_bd(spark: SparkSession, root: str) -> DataFrame:
    """Site positions from WGS-84 to BD-09 in two stages, through GCJ-02."""
    return _convert(spark, root, datum.wgs_to_gcj, datum.gcj_to_bd)


def datum_bd_to_wgs(spark: SparkSession, root: str) -> DataFrame:
    """Site positions from BD-09 to WGS-84 in two approximate stages, as geocodes are converted."""
    return _convert(spark, root, datum.bd_to_gcj, datum.gcj_to_wgs)


def datum_gcj_to_wgs_exact(spark: SparkSession, root: str) -> DataFrame:
    """GCJ-02 site positions inverted to WGS-84 by bisection, with the step count and convergence flag."""
    s = read_table(spark, root, "camera_sites").select("camera_id", "lng", "lat")
    # The search result is materialised as one column before its fields are read.
    s = s.withColumn("_r", datum.gcj_to_wgs_exact(F.col("lng"), F.col("lat")))
    return s.select("camera_id", F.col("_r.lng").alias("lng"), F.col("_r.lat").alias("lat"),
                    F.col("_r.steps").cast("int").alias("steps"), F.col("_r.converged").alias("converged"))


def format_site_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Six-decimal text of each site's longitude and latitude."""
    s = read_table(spark, root, "camera_sites")
    return s.select("camera_id", datum.format_six_decimals(F.col("lng")).alias("lng_text"),
                    datum.format_six_decimals(F.col("lat")).alias("lat_text"))


# --- geocoding from stored service replies -----------------------------------

# Province and city prefixed to every camera name sent to the geocoder.
GEOCODE_PROVINCE = "岱川省"
GEOCODE_CITY = "泺州市"

SUCCESS = "地址查询成功"
NO_RESULT = "地址查询无结果"

_REPLY = T.StructType([
    T.StructField("status", T.IntegerType()),
    T.StructField("result", T.StructType([
        T.StructField("location", T.StructType([
            T.StructField("lng", T.DoubleType()), T.StructField("lat", T.DoubleType())])),
        T.StructField("precise", T.IntegerType()),
        T.StructField("confidence", T.IntegerType()),
        T.StructField("comprehension", T.IntegerType()),
        T.StructField("level", T.StringType()),
    ])),
])


def geocode_addresses(addresses: DataFrame, replies: DataFrame, province: str = GEOCODE_PROVINCE,
                      city: str = GEOCODE_CITY) -> DataFrame:
    """Give each address its BD-09 and WGS-84 location from the latest stored reply.

    The latest reply per trimmed address (by requested_at, then request_id)
    counts.  It succeeds when the HTTP status is 200 and the body parses with
    status 0 and every location and quality field present; otherwise, or with
    no reply, the address stays as a row with the no-result status.
    """
    r = replies.select(clean_name(F.col("address")).alias("address"), "request_id", "requested_at", "status_code", "body")
    latest = r.where(F.col("address").isNotNull()).groupBy("address").agg(
        F.max_by(F.struct("status_code", "body"), F.struct("requested_at", "request_id")).alias("r"))
    # The parser ignores text after a complete value, so the body is read as a member and as an element: no text can close both.
    body = F.col("r.body")
    parsed = latest.select("address", F.col("r.status_code").alias("status_code"),
                           (F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1).alias("whole"),
                           F.from_json(F.concat(F.lit('{"reply":'), body, F.lit("}")), T.StructType([T.StructField("reply", _REPLY)]))["reply"].alias("j"))
    res = F.col("j.result")
    ok = ((F.col("status_code") == 200) & F.col("whole") & (F.col("j.status") == 0) & res["location"]["lng"].isNotNull()
          & res["location"]["lat"].isNotNull() & res["precise"].isNotNull() & res["confidence"].isNotNull()
          & res["comprehension"].isNotNull() & res["level"].isNotNull())
    parsed = parsed.withColumn("ok", F.coalesce(ok, F.lit(False)))
    a = addresses.join(parsed, "address", "left")
    good = F.coalesce(F.col("ok"), F.lit(False))

    def on_ok(c):
        return F.when(good, c)
    a = a.withColumn("_bd_lng", res["location"]["lng"]).withColumn("_bd_lat", res["location"]["lat"])
    a = datum.convert_columns(a, "_bd_lng", "_bd_lat", [datum.bd_to_gcj, datum.gcj_to_wgs], "_wgs_lng", "_wgs_lat")
    wgs = {"lng": F.col("_wgs_lng"), "lat": F.col("_wgs_lat")}
    return a.select(
        "address",
        F.concat(F.lit(province), F.lit(city), F.col("address")).alias("full_address"),
        on_ok(res["location"]["lng"]).alias("lng_bd"), on_ok(res["location"]["lat"]).alias("lat_bd"),
        on_ok(wgs["lng"]).alias("lng_wgs"), on_ok(wgs["lat"]).alias("lat_wgs"),
        on_ok(res["precise"]).alias("precise"), on_ok(res["confidence"]).alias("confidence"),
        on_ok(res["comprehension"]).alias("comprehension"), on_ok(res["level"]).alias("level"),
        F.when(good, F.lit(SUCCESS)).otherwise(F.lit(NO_RESULT)).alias("status"),
    )


def camera_addresses(counts: DataFrame) -> DataFrame:
    """Distinct trimmed camera names; the distinct runs before any lookup."""
    return counts.select(clean_name(F.col("camera_name")).alias("address")).where(F.col("address").isNotNull()).distinct()


def geocode_camera_names(spark: SparkSession, root: str) -> DataFrame:
    """Geocode every distinct camera name and write the WGS-84 point layer."""
    g = geocode_addresses(camera_addresses(read_table(spark, root, "camera_counts")),
                          read_table(spark, root, "geocode_replies"))
    path = run_dir(spark, "geocoded_cameras")
    g.write.parquet(f"{path}/table")  # so that the counts are read once for the layer and the result
    g = spark.read.parquet(f"{path}/table")
    pts = g.withColumn("geometry", F.when(F.col("lng_wgs").isNotNull(),
                                          F.struct(F.col("lng_wgs").alias("x"), F.col("lat_wgs").alias("y"))))
    write_features(pts, f"{path}/layer", geometry_type="Point")
    return g


def geocode_displacement(spark: SparkSession, root: str) -> DataFrame:
    """Distance between each reviewed site and its geocoded position."""
    g = geocode_camera_names(spark, root).where(F.col("status") == F.lit(SUCCESS))
    s = read_table(spark, root, "camera_sites").where(F.col("lng").isNotNull() & F.col("lat").isNotNull())
    s = s.withColumn("address", clean_name(F.col("camera_name")))
    j = s.join(g.select("address", "lng_wgs", "lat_wgs"), "address")
    return j.select("camera_id", "camera_name", "coord_source",
                    datum.great_circle_distance(F.col("lat_wgs"), F.col("lng_wgs"), F.col("lat"), F.col("lng")).alias("distance_m"))


# --- sites against roads -----------------------------------------------------


def camera_direction_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Projected position and direction-shaped box (xmin, ymin, xmax, ymax) of every located site."""
    return cameras.direction_boxes(read_table(spark, root, "camera_sites"))


def clip_roads_to_camera_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Length of each road inside each camera box, 0 for roads that only touch it."""
    boxes = cameras.direction_boxes(read_table(spark, root, "camera_sites"))
    return cameras.clip_roads_to_boxes(boxes, read_table(spark, root, "roads"))


def roads_near_cameras(spark: SparkSession, root: str, radius: float = 100.0) -> DataFrame:
    """Every road within the radius of each located site, with the planar distance."""
    boxes = cameras.direction_boxes(read_table(spark, root, "camera_sites")).select("camera_id", "x", "y")
    return cameras.roads_near_points(boxes, read_table(spark, root, "roads"), radius)


def _matches(spark: SparkSession, root: str) -> DataFrame:
    matched = cameras.match_cameras(read_table(spark, root, "camera_sites"), read_table(spark, root, "roads"), keep=lambda p: written(p, "clipped_pieces"))
    return written(matched, "matched_cameras")


def match_cameras_to_roads(spark: SparkSession, root: str) -> DataFrame:
    """Matched cameras; also writes the matched camera point layer in WGS-84."""
    m = _matches(spark, root)
    pts = m.withColumn("geometry", F.when(F.col("lng").isNotNull(), F.struct(F.col("lng").alias("x"), F.col("lat").alias("y"))))
    write_features(pts, run_dir(spark, "matched_cameras_layer"), geometry_type="Point")
    return m


def write_camera_volume(spark: SparkSession, root: str) -> str:
    """Write hourly vehicle counts per road, from camera counts and matched sites, by month; returns the folder."""
    sites = _matches(spark, root).where(F.col("road_id").isNotNull()).select("camera_id", "road_id")
    named = read_table(spark, root, "camera_sites").select("camera_id", "camera_name", "direction").join(sites, "camera_id")
    volume = traffic.road_volume_from_cameras(camera_hourly_flow(read_table(spark, root, "camera_counts")), named)
    path = f"{run_dir(spark, 'camera_road_volume')}/table"
    write_by_month(volume, path)
    return path


def camera_road_hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Hourly small and large vehicles per road and the number of camera sites behind them."""
    columns = [*traffic.HOUR_KEY, "small", "large", "sites"]
    return spark.read.parquet(write_camera_volume(spark, root)).select(*columns)


def camera_coverage_by_road_class(spark: SparkSession, root: str) -> DataFrame:
    """Share of roads of each type that carry at least one matched camera."""
    roads = read_table(spark, root, "roads")
    types = roads.select("road_id", road_type(road_rank(F.col("road_class"))).alias("road_type"))
    m = _matches(spark, root).where(F.col("road_id").isNotNull())
    per_road = m.groupBy("road_id").agg(F.count("*").alias("cams"))
    j = types.join(per_road, "road_id", "left")
    g = j.groupBy("road_type").agg(
        F.count("*").alias("roads"),
        F.count("cams").alias("matched_roads"),
        F.coalesce(F.sum("cams"), F.lit(0)).cast("long").alias("cameras"),
    )
    return g.withColumn("coverage", F.col("matched_roads") / F.col("roads"))
