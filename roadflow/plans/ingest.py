"""Ingest jobs: validated, de-duplicated, month-partitioned copies of the raw tables.

Each job writes its clean table (partitioned by year and month) and its
quarantine (with a reason per row) under the session's shared work folder,
then returns the clean table read back.  Partitions are overwritten
dynamically, so rerunning a job, or restarting it after a stop, leaves the
same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import cleaning, layers, outages
from roadflow.operators.frames import spread
from roadflow.session import run_dir, written
from roadflow.sources.tables import read_table
from roadflow.sources.text_files import read_emission_csv


def write_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write partitioned by the given columns, replacing only the partitions present."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def _checked(df: DataFrame) -> DataFrame:
    """The checked rows, written once for the clean table and the quarantine alike."""
    return spread(written(df, "checked_rows"))


def _publish(spark: SparkSession, name: str, clean: DataFrame, quarantine: DataFrame,
             partition_cols: list[str], path: str | None = None) -> DataFrame:
    base = path or run_dir(spark, name)
    write_partitions(clean, f"{base}/clean", partition_cols)
    quarantine.write.mode("overwrite").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/clean").select(*clean.columns)


def ingest_hourly_volume(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Distinct hourly volume rows with valid keys and known roads, with PCU; the rest quarantined."""
    good, bad = cleaning.ingest_volume(read_table(spark, root, "hourly_volume"), read_table(spark, root, "roads"), _checked)
    return _publish(spark, "hourly_volume", good, bad, ["year", "month"], path)


def ingest_hourly_congestion(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The largest valid congestion level per hourly key; invalid rows quarantined."""
    good, bad = cleaning.ingest_congestion(read_table(spark, root, "hourly_congestion"), read_table(spark, root, "roads"), _checked)
    return _publish(spark, "hourly_congestion", good, bad, ["year", "month"], path)


def ingest_road_emissions(spark: SparkSession, root: str, path: str | None = None,
                          csv_path: str | None = None) -> DataFrame:
    """Emissions from the table, or from a GB18030 text delivery when csv_path is given."""
    src = read_emission_csv(spark, csv_path) if csv_path else read_table(spark, root, "road_emissions")
    good, bad = cleaning.ingest_emissions(src, read_table(spark, root, "roads"), _checked)
    return _publish(spark, "road_emissions", good, bad, ["year", "month"], path)


def ingest_camera_workbooks(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Distinct workbook rows with trimmed names and valid counts, by month; the rest quarantined."""
    good, bad = cleaning.ingest_camera_counts(read_table(spark, root, "camera_counts"), _checked)
    part = good.withColumn("year", F.year("analysis_time")).withColumn("month", F.month("analysis_time"))
    base = path or run_dir(spark, "camera_counts")
    write_partitions(part, f"{base}/clean", ["year", "month"])
    bad.write.mode("overwrite").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/clean").select(*cleaning.COUNT_COLUMNS)


def camera_hourly_flow(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts per camera name and direction from the latest revision of each interval."""
    return cleaning.camera_hourly_flow(read_table(spark, root, "camera_counts"))


def camera_outages(spark: SparkSession, root: str, min_hours: int = 12) -> DataFrame:
    """Stretches of at least `min_hours` hours in which a counting device reported nothing usable."""
    rows = cleaning.current_counts(read_table(spark, root, "camera_counts"))
    return outages.camera_outages(rows, min_hours, keep=lambda hours: written(hours, "device_hours"))


def camera_workbook_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per-workbook counts of repeats, missing names, bad counts, total mismatches and late rows."""
    return cleaning.workbook_quality(read_table(spark, root, "camera_counts"))


def approx_distinct_devices_per_camera(spark: SparkSession, root: str) -> DataFrame:
    """Row count and approximate distinct device count per trimmed camera name."""
    return cleaning.distinct_devices_per_camera(read_table(spark, root, "camera_counts"))


def validate_road_layer(spark: SparkSession, root: str) -> DataFrame:
    """Per-road checks; invalid roads are also written to a quarantine."""
    v = layers.validate_road_layer(read_table(spark, root, "roads"))
    base = run_dir(spark, "road_layer")
    v.write.mode("overwrite").parquet(f"{base}/checked")
    v = spark.read.parquet(f"{base}/checked")
    v.where(~F.col("valid")).write.mode("overwrite").parquet(f"{base}/quarantine")
    return v
