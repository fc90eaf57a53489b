"""Structured Streaming jobs over workbook rows and hourly emissions.

Each job is a stateful streaming aggregation in update mode.  Its sink is an
idempotent upsert: every micro-batch writes the keys it changed into its own
``batch=<id>`` folder (overwriting that folder if the batch is replayed after
a failure), and readers take, per key, the row of the highest batch.  The
stream's checkpoint (offsets and state store) lives under the shared work
folder, so a restart resumes without losing or double-counting rows.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.text import trim_name
from roadflow.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table from a folder, oldest first, all waiting ones at once unless a number is given.

    Each `<name>*.parquet` in the folder may be a file or, as Spark writes tables, a folder of part files.
    """
    stream = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def upsert_sink(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


#: The state of a stream grows with its keys, so it is kept on disk, with a bounded share in memory.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def run_to_end(updates: DataFrame, out_path: str, checkpoint: str) -> None:
    """Process everything available, batch by batch, then stop."""
    conf = updates.sparkSession.conf
    before = {key: conf.get(key, None) for key in STATE_STORE}
    try:
        for key, value in STATE_STORE.items():
            conf.set(key, value)
        # A started stream keeps the settings of its start.
        q = (updates.writeStream.outputMode("update").foreachBatch(upsert_sink(out_path))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    q.awaitTermination()


def current_table(spark: SparkSession, out_path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """Resolve the upserted batches: per key, the row written by the latest batch."""
    rows = spark.read.parquet(out_path)
    value = F.struct(*[F.col(c) for c in columns if c not in keys])
    g = rows.groupBy(*keys).agg(F.max_by(value, F.col("batch")).alias("v"))
    return g.select(*keys, "v.*").select(*columns)


INTERVAL_COLUMNS = ["device_code", "analysis_time", "camera_name", "camera_direction", "small_plates",
                    "large_plates", "other_plates", "total_flow", "loaded_at"]


def interval_flow_updates(counts: DataFrame) -> DataFrame:
    """Current row per (device, interval): latest loaded_at, then the greatest workbook.

    ``max`` over a struct ordered by (loaded_at, workbook, sheet, row_no) is
    idempotent, so repeated rows in any batch cannot change the winner, and a
    late revision replaces an earlier one whenever it arrives.
    """
    c = counts.withColumn("camera_name", trim_name(F.col("camera_name")))
    best = F.max(F.struct("loaded_at", "workbook", "sheet", "row_no", "camera_name", "camera_direction",
                          "small_plates", "large_plates", "other_plates", "total_flow"))
    g = c.groupBy("device_code", "analysis_time").agg(best.alias("w"))
    return g.select("device_code", "analysis_time", "w.camera_name", "w.camera_direction", "w.small_plates",
                    "w.large_plates", "w.other_plates", "w.total_flow", "w.loaded_at")


LATE_COLUMNS = ["device_code", "date", "late_rows", "first_loaded", "max_delay_hours"]


def late_row_updates(counts: DataFrame, late_days: int = 7) -> DataFrame:
    """Per device and day, rows loaded more than late_days after their interval.

    Copies share their (workbook, sheet, row_no) address, so the streaming
    de-duplication keeps that address of late rows in its state rather than whole rows.
    """
    late = counts.where(F.col("loaded_at") > F.col("analysis_time") + F.expr(f"INTERVAL {late_days} DAYS"))
    late = late.dropDuplicates(["workbook", "sheet", "row_no"])
    # The difference of two local times is an interval that no clock change shortens.
    delay = {p: F.extract(F.lit(p), F.col("loaded_at") - F.col("analysis_time")).cast("double") for p in ("DAY", "HOUR", "MINUTE", "SECOND")}
    delay_h = delay["DAY"] * 24 + delay["HOUR"] + delay["MINUTE"] / 60 + delay["SECOND"] / 3600
    g = late.withColumn("date", F.to_date("analysis_time")).groupBy("device_code", "date").agg(
        F.count("*").alias("late_rows"), F.min("loaded_at").alias("first_loaded"),
        F.max(delay_h).alias("max_delay_hours"))
    return g.select(*LATE_COLUMNS)


DAILY_COLUMNS = ["road_id", "year", "month", "day", "nox_small", "nox_large", "nox_total", "hours"]


def daily_emission_updates(emissions: DataFrame) -> DataFrame:
    """Daily sums per road (NULL counting 0) and the number of distinct hours."""
    d = emissions.dropDuplicates()
    g = d.groupBy("road_id", "year", "month", "day").agg(
        *[F.sum(F.coalesce(F.col(m), F.lit(0.0))).alias(m) for m in ("nox_small", "nox_large", "nox_total")],
        F.collect_set("hour").alias("_hours"))
    return g.select("road_id", "year", "month", "day", "nox_small", "nox_large", "nox_total",
                    F.size("_hours").cast("int").alias("hours"))
