"""Validation and ingest of raw deliveries: volume, congestion, emissions, camera workbooks.

Every ingest reads under a declared schema, removes exact repeats, splits
rows into valid output and a quarantine that records the reason, and writes
the clean table partitioned by year and month.  Writes use dynamic partition
overwrite of exactly the partitions present in the run, so a rerun or a
restart after a stop replaces those partitions and never duplicates rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.calendar import date_from_parts
from roadflow.functions.text import clean_name, trim_name
from roadflow.operators.frames import dealt

HOUR_KEY = ["road_id", "year", "month", "day", "weekday", "hour"]


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    """The first failing check's reason, or NULL when every check passes."""
    expr = F.lit(None).cast("string")
    for ok, reason in reversed(checks):
        expr = F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason)).otherwise(expr)
    return expr


def hourly_key_checks(df: DataFrame, roads: DataFrame) -> tuple[DataFrame, list[tuple[Column, str]]]:
    """Attach road existence and return the checks every hourly table shares."""
    known = roads.select("road_id").distinct().withColumn("_known", F.lit(True))
    df = df.join(known, "road_id", "left")
    d = date_from_parts(F.col("year"), F.col("month"), F.col("day"))
    checks = [
        (F.col("month").between(1, 12), "month outside 1-12"),
        (d.isNotNull(), "not a calendar date"),
        (F.col("hour").between(0, 23), "hour outside 0-23"),
        (F.weekday(d) == F.col("weekday"), "weekday does not match the date"),
        (F.col("_known").isNotNull(), "unknown road_id"),
    ]
    return df, checks


Keep = Callable[[DataFrame], DataFrame]


def split_valid(df: DataFrame, checks: list[tuple[Column, str]], keep: Keep) -> tuple[DataFrame, DataFrame]:
    """Valid rows, and the others with a reason; `keep` may write the checked rows, so that they are worked out once for both."""
    flagged = keep(df.withColumn("reason", _first_reason(checks)))
    return flagged.where(F.col("reason").isNull()).drop("reason"), flagged.where(F.col("reason").isNotNull())


def as_planned(df: DataFrame) -> DataFrame:
    return df


def nan_to_null(c: str) -> Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


def ingest_volume(vol: DataFrame, roads: DataFrame, keep: Keep = as_planned) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) hourly volume: distinct rows, valid keys, PCU added."""
    v = dealt(vol, "road_id", "year", "month", "day").dropDuplicates()
    v, checks = hourly_key_checks(v, roads)
    good, bad = split_valid(v, checks, keep)
    good = good.select(*HOUR_KEY, "small", "large", (F.col("small") + F.lit(2) * F.col("large")).alias("pcu"))
    return good, bad.drop("_known")


def ingest_congestion(cong: DataFrame, roads: DataFrame, keep: Keep = as_planned) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) congestion: valid rows, the largest valid level per hourly key."""
    c = dealt(cong, "road_id", "year", "month", "day").dropDuplicates()
    c, checks = hourly_key_checks(c, roads)
    checks.append((F.col("cong").isNotNull() & ~F.isnan("cong") & (F.col("cong") >= 1), "missing or invalid level"))
    good, bad = split_valid(c, checks, keep)
    good = good.groupBy(*HOUR_KEY).agg(F.max("cong").alias("cong"))
    return good, bad.drop("_known")


def ingest_emissions(em: DataFrame, roads: DataFrame, keep: Keep = as_planned) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) emissions: distinct rows as delivered, then names trimmed (empty to NULL) and NaN to NULL."""
    e = dealt(em, "road_id", "year", "month", "day").dropDuplicates()
    e = e.select(*HOUR_KEY, clean_name(F.col("road_name")).alias("road_name"),
                  *[nan_to_null(c).alias(c) for c in ("nox_small", "nox_large", "nox_total")])
    e, checks = hourly_key_checks(e, roads)
    good, bad = split_valid(e, checks, keep)
    return good.drop("_known"), bad.drop("_known")


COUNT_COLUMNS = ["workbook", "sheet", "row_no", "device_code", "camera_name", "camera_direction", "analysis_time",
                 "small_plates", "large_plates", "other_plates", "total_flow", "loaded_at"]


def distinct_count_rows(counts: DataFrame) -> DataFrame:
    """Rows equal in every column count once.

    Rows that agree on (workbook, sheet, row_no) are copies of each other, so
    the duplicate removal is keyed by that row address: the shuffle spreads
    evenly however many rows one camera name holds.
    """
    return dealt(counts, "workbook", "sheet", "row_no").dropDuplicates()


def ingest_camera_counts(counts: DataFrame, keep: Keep = as_planned) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) workbook rows: names trimmed, bad names and counts quarantined."""
    c = distinct_count_rows(counts)
    name = clean_name(F.col("camera_name"))
    checks = [
        (name.isNotNull(), "missing camera name"),
        (F.col("small_plates") >= 0, "missing or negative small_plates"),
        (F.col("large_plates") >= 0, "missing or negative large_plates"),
        (F.col("other_plates") >= 0, "missing or negative other_plates"),
    ]
    good, bad = split_valid(c, checks, keep)
    good = good.withColumn("camera_name", trim_name(F.col("camera_name"))).select(*COUNT_COLUMNS)
    return good, bad


def latest_interval_rows(counts: DataFrame, columns: list[str] = COUNT_COLUMNS) -> DataFrame:
    """Per (device_code, analysis_time) the row loaded last; the greatest workbook wins a tie."""
    order = F.struct("loaded_at", "workbook", "sheet", "row_no")
    rows = F.struct(*[F.col(c) for c in columns])
    g = counts.groupBy("device_code", "analysis_time").agg(F.max_by(rows, order).alias("r"))
    return g.select("r.*")


def current_counts(counts: DataFrame) -> DataFrame:
    """The plate counts of the current row of each device and interval, in one exchange; a copy of the latest row changes nothing."""
    columns = ["device_code", "analysis_time", "small_plates", "large_plates"]
    rows = counts.select(*columns, "loaded_at", "workbook", "sheet", "row_no")
    return latest_interval_rows(dealt(rows, "device_code", "analysis_time"), columns)


def camera_hourly_flow(counts: DataFrame) -> DataFrame:
    """Hourly counts per camera name and direction from the latest revision of each interval."""
    c = counts.withColumn("camera_name", clean_name(F.col("camera_name"))).where(F.col("camera_name").isNotNull())
    # Copies share their device and interval, so one exchange keyed by the
    # interval serves both the duplicate removal and the latest-row choice.
    c = latest_interval_rows(dealt(c, "device_code", "analysis_time").dropDuplicates())
    c = c.where((F.col("small_plates") >= 0) & (F.col("large_plates") >= 0))
    c = c.withColumn("date", F.to_date("analysis_time")).withColumn("hour", F.hour("analysis_time"))
    g = c.groupBy("camera_name", "camera_direction", "date", "hour").agg(
        F.sum("small_plates").alias("small"), F.sum("large_plates").alias("large"),
        F.sum(F.coalesce("other_plates", F.lit(0))).alias("other"),
        F.count_distinct("device_code").alias("devices"), F.count("*").alias("intervals"))
    return g.select("camera_name", "camera_direction", "date", "hour", "small", "large", "other",
                    (F.col("small") + F.lit(2) * F.col("large")).alias("pcu"), "devices", "intervals")


def workbook_quality(counts: DataFrame) -> DataFrame:
    """Per-workbook repeats, missing names, bad counts, inconsistent totals and late loading."""
    name = clean_name(F.col("camera_name"))
    bad = (F.coalesce(F.col("small_plates") < 0, F.lit(True)) | F.coalesce(F.col("large_plates") < 0, F.lit(True))
           | F.coalesce(F.col("other_plates") < 0, F.lit(True)))
    parts = F.col("small_plates") + F.col("large_plates") + F.col("other_plates")
    mismatch = F.coalesce(F.col("total_flow") != parts, F.lit(False))
    late = F.col("loaded_at") > F.col("analysis_time") + F.expr("INTERVAL 7 DAYS")
    # Rows sharing (workbook, sheet, row_no) are copies: one group per row address.
    per = counts.groupBy("workbook", "sheet", "row_no").agg(
        F.count("*").alias("_n"),
        F.first("analysis_time").alias("analysis_time"), F.first("loaded_at").alias("loaded_at"),
        F.first(F.when(name.isNull(), 1).otherwise(0)).alias("_null"),
        F.first(F.when(bad, 1).otherwise(0)).alias("_bad"),
        F.first(F.when(mismatch, 1).otherwise(0)).alias("_mis"),
        F.first(F.when(late, 1).otherwise(0)).alias("_late"),
    )
    g = per.groupBy("workbook").agg(
        F.sum("_n").alias("rows"), F.count("*").alias("distinct_rows"),
        F.sum(F.col("_n") * F.col("_null")).alias("null_name"),
        F.sum(F.col("_n") * F.col("_bad")).alias("bad_counts"),
        F.sum(F.col("_n") * F.col("_mis")).alias("total_mismatch"),
        F.sum(F.col("_n") * F.col("_late")).alias("late"),
        F.min("analysis_time").alias("first_interval"), F.max("analysis_time").alias("last_interval"),
        F.max("loaded_at").alias("loaded_at"),
    )
    return g.select("workbook", *[F.col(c).cast("long").alias(c) for c in
                                  ("rows", "distinct_rows", "null_name", "bad_counts", "total_mismatch", "late")],
                    "first_interval", "last_interval", "loaded_at")


def distinct_devices_per_camera(counts: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Row count and an approximate distinct device count per trimmed camera name.

    HyperLogLog sketches are built map-side and merged, so even the busiest
    name costs one small sketch per partition.
    """
    c = counts.withColumn("camera_name", clean_name(F.col("camera_name"))).where(F.col("camera_name").isNotNull())
    return c.groupBy("camera_name").agg(F.count("*").alias("rows"),
                                        F.approx_count_distinct("device_code", rsd).cast("long").alias("approx_devices"))
