"""Stretches in which a counting device reported nothing usable."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.operators.cleaning import Keep, as_planned


def camera_outages(intervals: DataFrame, min_hours: int = 12, keep: Keep = as_planned) -> DataFrame:
    """Outages of at least `min_hours` hours per device, from the current row of each device and interval.

    An hour counts if any device has a row in it, so months without data are no
    outage.  A device is live in an hour if one of its rows has both counts,
    neither negative, and not both zero.  An outage runs from one live hour to the
    next, or begins with the device's first row, or lasts to the end of the table
    (`ongoing`).  `silent_hours` are those without any row of the device.
    `keep` may write the hours of the devices, so that they are worked out once.
    """
    live = F.coalesce((F.col("small_plates") >= 0) & (F.col("large_plates") >= 0) & (F.col("small_plates") + F.col("large_plates") > 0), F.lit(False))
    hours = intervals.groupBy("device_code", F.date_trunc("hour", "analysis_time").cast("timestamp_ntz").alias("at")).agg(F.max(live).alias("live"))
    hours = keep(hours)
    # At most one row per hour of the calendar.
    known = hours.select("at").distinct().select("at", F.row_number().over(Window.orderBy("at")).alias("k"))
    known = known.withColumn("last", F.max("k").over(Window.partitionBy()))
    rows = hours.join(F.broadcast(known), "at")
    # A run holds one live hour, the first run none, and the hours up to the next live one.
    in_order = Window.partitionBy("device_code").orderBy("k")
    runs = rows.withColumn("run", F.sum(F.col("live").cast("int")).over(in_order)).groupBy("device_code", "run", "last").agg(
        F.min(F.when(F.col("live"), F.col("k"))).alias("live_k"), F.min("k").alias("first_k"), F.count(F.when(~F.col("live"), 1)).alias("reported"))
    begin = F.coalesce(F.col("live_k") + 1, F.col("first_k"))
    end = F.coalesce(F.lead("live_k").over(Window.partitionBy("device_code").orderBy("run")) - 1, F.col("last"))
    found = runs.select("device_code", "last", "reported", begin.alias("begin"), end.alias("end")).withColumn("hours", (F.col("end") - F.col("begin") + 1).cast("long"))
    found = found.where(F.col("hours") >= min_hours)
    time = lambda k, name: F.broadcast(known.select(F.col("k").alias(k), F.col("at").alias(name)))
    return found.join(time("begin", "first_hour"), "begin").join(time("end", "last_hour"), "end").select(
        "device_code", "first_hour", "last_hour", "hours", (F.col("hours") - F.col("reported")).alias("silent_hours"), (F.col("end") == F.col("last")).alias("ongoing"))
