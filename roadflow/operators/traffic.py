"""Hourly traffic tables: cleaning, the model training table and scoring input.

The hourly key is ``road_id, year, month, day, weekday, hour``.  Volume and
congestion are shuffled once each, hash-partitioned by road and date: the
duplicate removal, the per-key resolution, the join of both tables and the
per-road-day fault rule then all run inside those partitions.  A road-day
holds at most a day of hourly rows, so no partition key can grow hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.calendar import date_from_parts, season, week_of_month
from roadflow.functions.labels import direction_code, road_rank, road_type
from roadflow.functions.text import clean_name
from roadflow.operators.frames import dealt

HOUR_KEY = ["road_id", "year", "month", "day", "weekday", "hour"]
ROAD_DAY = ["road_id", "year", "month", "day"]
DATE_KEY = ["year", "month", "day"]
PCU_LARGE_WEIGHT = 2


def pcu(small: Column, large: Column, large_weight: int = PCU_LARGE_WEIGHT) -> Column:
    """Passenger car units: small + weight x large (NULL when either is NULL)."""
    return small + F.lit(large_weight) * large


def by_road_day(df: DataFrame) -> DataFrame:
    return dealt(df, *ROAD_DAY)


def clean_congestion(cong: DataFrame) -> DataFrame:
    """Exact repeats once, NULL or NaN levels dropped, the largest level per hourly key."""
    c = by_road_day(cong).dropDuplicates()
    c = c.where(F.col("cong").isNotNull() & ~F.isnan("cong"))
    return c.groupBy(*HOUR_KEY).agg(F.max("cong").alias("cong"))


def clean_volume(vol: DataFrame) -> DataFrame:
    """Exact repeats once, rows with a NULL count dropped, keys still holding two rows dropped."""
    v = by_road_day(vol).dropDuplicates()
    v = v.where(F.col("small").isNotNull() & F.col("large").isNotNull())
    g = v.groupBy(*HOUR_KEY).agg(F.count("*").alias("_n"), F.min("small").alias("small"), F.min("large").alias("large"))
    return g.where(F.col("_n") == 1).drop("_n")


def joined_hours(cong: DataFrame, vol: DataFrame) -> DataFrame:
    """Cleaned congestion and volume joined on the hourly key, with PCU.

    Both tables are tagged, stacked and shuffled once by road and date.  Inside
    that partitioning the exact repeats of each table are removed, each hourly
    key is resolved (largest valid level; exactly one complete volume row) and
    keys present in both tables are kept, which is the inner join.  The
    road-day fault rule that follows reuses the same partitioning, so the
    whole training table costs one exchange of the raw rows.
    """
    c = cong.select(*HOUR_KEY, F.col("cong"), F.lit(None).cast("long").alias("small"),
                    F.lit(None).cast("long").alias("large"), F.lit(0).alias("_src"))
    v = vol.select(*HOUR_KEY, F.lit(None).cast("double").alias("cong"), "small", "large", F.lit(1).alias("_src"))
    u = by_road_day(c.unionByName(v)).dropDuplicates()
    is_c = (F.col("_src") == 0) & F.col("cong").isNotNull() & ~F.isnan("cong")
    is_v = (F.col("_src") == 1) & F.col("small").isNotNull() & F.col("large").isNotNull()
    g = u.groupBy(*HOUR_KEY).agg(
        F.max(F.when(is_c, F.col("cong"))).alias("cong"),
        F.count(F.when(is_v, F.lit(1))).alias("_nv"),
        F.min(F.when(is_v, F.col("small"))).alias("small"),
        F.min(F.when(is_v, F.col("large"))).alias("large"),
    )
    j = g.where(F.col("cong").isNotNull() & (F.col("_nv") == 1)).drop("_nv")
    return j.withColumn("pcu", pcu(F.col("small"), F.col("large")))


def bad_hour(c: DataFrame) -> Column:
    return (F.col("pcu") == 0) & (F.col("cong") > 1)


def faulty_road_days(cong: DataFrame, vol: DataFrame) -> DataFrame:
    """Road-days with at least one hour of zero traffic while congestion says it was slow."""
    j = joined_hours(cong, vol)
    g = j.groupBy(*ROAD_DAY).agg(
        F.sum(F.when(bad_hour(j), 1).otherwise(0)).cast("long").alias("bad_hours"),
        F.count("*").alias("hours"),
    )
    return g.where(F.col("bad_hours") > 0)


def drop_faulty_days(j: DataFrame) -> DataFrame:
    """Remove every hour of a road-day that has a bad hour (window within the road-day partition)."""
    w = Window.partitionBy(*ROAD_DAY)
    flagged = j.withColumn("_bad", F.max(bad_hour(j).cast("int")).over(w))
    return flagged.where(F.col("_bad") == 0).drop("_bad")


def with_calendar(df: DataFrame) -> DataFrame:
    d = date_from_parts(F.col("year"), F.col("month"), F.col("day"))
    return df.withColumn("season", season(F.col("month"))).withColumn("week", week_of_month(d))


TRAINING_COLUMNS = ["road_id", "year", "month", "day", "weekday", "hour", "road0", "road1",
                    "cong", "small", "large", "season", "week"]


def training_table(cong: DataFrame, vol: DataFrame, descriptors: DataFrame) -> DataFrame:
    """The model training table: road descriptors, congestion, counts and calendar features."""
    j = drop_faulty_days(joined_hours(cong, vol))
    # A few numbers per road: broadcast, so that the hourly rows stay where they are.
    j = j.join(F.broadcast(descriptors.select("road_id", "road0", "road1")), "road_id")
    return with_calendar(j).select(*TRAINING_COLUMNS)


PREDICTION_COLUMNS = ["road_id", "year", "month", "day", "weekday", "hour", "road0", "road1",
                      "road_rank", "cong", "season", "week"]


def prediction_input(cong: DataFrame, descriptors: DataFrame, training: DataFrame) -> DataFrame:
    """Every road x every surviving training day x 24 hours, where congestion exists.

    Equal to the scaffold of all roads, days and hours inner-joined to the
    cleaned congestion, but built without the cross product: congestion rows
    are kept when their day survives training, their hour is 0-23 and their
    weekday agrees with the date.  The set of days is bounded by the calendar,
    so it is broadcast.
    """
    days = training.select(*DATE_KEY).distinct()
    c = clean_congestion(cong).where(F.col("hour").between(0, 23))
    d = date_from_parts(F.col("year"), F.col("month"), F.col("day"))
    c = c.where(F.weekday(d) == F.col("weekday"))
    c = c.join(F.broadcast(days), DATE_KEY, "left_semi")
    c = c.join(F.broadcast(descriptors.select("road_id", "road0", "road1", "road_rank")), "road_id")
    return with_calendar(c).select(*PREDICTION_COLUMNS)


def distinct_volume(vol: DataFrame) -> DataFrame:
    return by_road_day(vol).dropDuplicates()


def vehicle_mix_labels(vol: DataFrame) -> DataFrame:
    """PCU and small-vehicle share per distinct observed row; undefined shares dropped."""
    v = distinct_volume(vol).withColumn("pcu", pcu(F.col("small"), F.col("large")))
    v = v.withColumn("ratio", F.try_divide(F.col("small").cast("double"), F.col("pcu").cast("double")))
    v = v.where(F.col("small").isNotNull() & F.col("large").isNotNull() & F.col("ratio").isNotNull())
    return v.select(*HOUR_KEY, "small", "large", "pcu", "ratio")


def heavy_vehicle_share(df: DataFrame, keys: list[str], small: str = "small", large: str = "large") -> DataFrame:
    """Σlarge, Σsmall and Σlarge / (Σlarge + Σsmall) per key, in vehicles, not PCU."""
    g = df.groupBy(*keys).agg(F.sum(large).alias("large_total"), F.sum(small).alias("small_total"))
    return g.withColumn("large_share", F.try_divide(F.col("large_total").cast("double"),
                                                    (F.col("large_total") + F.col("small_total")).cast("double")))


def positive_shares(vol: DataFrame) -> DataFrame:
    """Distinct rows with non-NULL counts and PCU > 0, with small and large shares of PCU."""
    v = distinct_volume(vol).where(F.col("small").isNotNull() & F.col("large").isNotNull())
    v = v.withColumn("pcu", pcu(F.col("small"), F.col("large"))).where(F.col("pcu") > 0)
    v = v.withColumn("small_share", F.col("small") / F.col("pcu"))
    return v.withColumn("large_share", F.lit(1.0) - F.col("small_share"))


def split_vehicle_flows(pcu_col: Column, small_share: Column) -> list[Column]:
    """Large share = 1 - r; small flow = PCU x r; large flow = PCU x (1 - r) / 2."""
    large_share = F.lit(1.0) - small_share
    return [
        pcu_col.alias("pcu"), small_share.alias("small_share"), large_share.alias("large_share"),
        (pcu_col * small_share).alias("small_flow"),
        (pcu_col * large_share / F.lit(float(PCU_LARGE_WEIGHT))).alias("large_flow"),
    ]


def road_types(roads: DataFrame) -> DataFrame:
    return roads.select("road_id", road_type(road_rank(F.col("road_class"))).alias("road_type"))


def road_display_names(roads: DataFrame) -> DataFrame:
    """Trimmed road name, 'NoName' when missing."""
    return roads.select("road_id", F.coalesce(clean_name(F.col("road_name")), F.lit("NoName")).alias("road_name"))


def road_volume_from_cameras(flows: DataFrame, sites: DataFrame) -> DataFrame:
    """Hourly small and large vehicles per road from hourly camera flows.

    A flow goes to the site (camera_id, camera_name, direction, road_id) with its
    camera name and direction, the one with the lowest camera_id if there are
    several.  Sites along one road count the same vehicles, so the road gets the
    mean of its sites, rounded halves up.
    """
    sites = sites.groupBy(clean_name(F.col("camera_name")).alias("site_name"), direction_code(F.col("direction")).alias("site_way")) \
        .agg(F.min(F.struct("camera_id", "road_id")).alias("site"))
    matched = flows.join(sites, (F.col("camera_name") == F.col("site_name")) & direction_code(F.col("camera_direction")).eqNullSafe(F.col("site_way")))
    by_site = matched.groupBy("site", "date", "hour").agg(F.sum("small").alias("small"), F.sum("large").alias("large"))
    mean = lambda c: F.floor(F.sum(c) / F.count("*") + 0.5).cast("long").alias(c)
    roads = by_site.groupBy(F.col("site.road_id").alias("road_id"), "date", "hour").agg(mean("small"), mean("large"), F.count("*").alias("sites"))
    return roads.select("road_id", F.year("date").alias("year"), F.month("date").alias("month"), F.day("date").alias("day"),
                        F.weekday("date").alias("weekday"), "hour", "small", "large", "sites")
