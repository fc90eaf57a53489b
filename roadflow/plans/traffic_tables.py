"""Traffic table jobs: calendar features, cleaning reports, training and scoring input.

Jobs that materialise a table write it partitioned by year and month under
the session's shared work folder and return the table read back, which also
cuts the lineage for the steps that follow.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.calendar import date_from_parts, day_type, peak, season, week_of_month, week_of_month_calendar
from roadflow.functions.labels import road_rank, road_type
from roadflow.operators import features, traffic
from roadflow.operators.frames import spread
from roadflow.operators.sampling import holdout_flag, least_squares_line, regression_metrics, sample_exact, uniform
from roadflow.session import run_dir
from roadflow.sources.tables import SCHEMAS, read_table


def read_volume(spark: SparkSession, root: str, volume: str | None = None) -> DataFrame:
    """The hourly vehicle counts per road: the input table, or the table written to the folder `volume`."""
    if volume is None:
        return read_table(spark, root, "hourly_volume")
    return spark.read.schema(SCHEMAS["hourly_volume"]).parquet(volume)


def _inputs(spark: SparkSession, root: str, volume: str | None = None):
    return read_table(spark, root, "hourly_congestion"), read_volume(spark, root, volume), read_table(spark, root, "roads")


def write_by_month(df: DataFrame, path: str) -> DataFrame:
    """Write partitioned by year and month and read the table back."""
    spark = df.sparkSession
    df.write.mode("overwrite").partitionBy("year", "month").parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


# --- road features -----------------------------------------------------------


def encode_road_features(spark: SparkSession, root: str) -> DataFrame:
    """Road class rank and numeric road features with missing values set to 0."""
    return features.encode_road_features(read_table(spark, root, "roads"))


def road_feature_minmax(spark: SparkSession, root: str) -> DataFrame:
    """The encoded road features scaled to 0..1 over all roads."""
    return features.minmax_scale(features.encode_road_features(read_table(spark, root, "roads")))


def road_feature_pca(spark: SparkSession, root: str) -> DataFrame:
    """Two principal components (road0, road1) of the scaled road features per road."""
    return features.road_pca(read_table(spark, root, "roads"))


def decode_road_labels(spark: SparkSession, root: str) -> DataFrame:
    """Road rank and its display label per road."""
    roads = read_table(spark, root, "roads")
    r = road_rank(F.col("road_class"))
    return roads.select("road_id", r.alias("road_rank"), road_type(r).alias("road_type"))


# --- calendar and periods ----------------------------------------------------


def calendar_keys(spark: SparkSession, root: str) -> DataFrame:
    """Weekday, season and week features for every real date with congestion data."""
    cong = read_table(spark, root, "hourly_congestion")
    d = cong.select("year", "month", "day").distinct()
    d = d.withColumn("date", date_from_parts(F.col("year"), F.col("month"), F.col("day"))).where(F.col("date").isNotNull())
    return d.select(
        "year", "month", "day", "date",
        F.weekday("date").alias("weekday"), season(F.col("month")).alias("season"),
        week_of_month(F.col("date")).alias("week"), week_of_month_calendar(F.col("date")).alias("week_calendar"),
    )


def period_labels(spark: SparkSession, root: str) -> DataFrame:
    """Day type and peak period of every distinct hourly emission key."""
    e = read_table(spark, root, "road_emissions").select(*traffic.HOUR_KEY).distinct()
    return e.select(*traffic.HOUR_KEY, day_type(F.col("weekday")).alias("day_type"), peak(F.col("hour")).alias("peak"))


# --- training table ----------------------------------------------------------


def training_rows(spark: SparkSession, root: str, volume: str | None = None) -> DataFrame:
    """The training table as a lazy plan (road descriptors, congestion, counts, calendar features)."""
    cong, vol, roads = _inputs(spark, root, volume)
    return traffic.training_table(cong, vol, features.road_descriptors(roads))


def build_training_table(spark: SparkSession, root: str) -> DataFrame:
    """The model training table, written by month; also writes the monthly heavy-vehicle share."""
    path = run_dir(spark, "training")
    t = write_by_month(training_rows(spark, root), f"{path}/table")
    share = traffic.heavy_vehicle_share(t, ["year", "month"])
    share.write.mode("overwrite").parquet(f"{path}/heavy_vehicle_share")
    return t


def faulty_road_days(spark: SparkSession, root: str) -> DataFrame:
    """Road-days with an hour of zero traffic while congestion shows slow traffic."""
    cong, vol, _ = _inputs(spark, root)
    return traffic.faulty_road_days(cong, vol)


def build_prediction_input(spark: SparkSession, root: str) -> DataFrame:
    """Scoring input for every road and surviving day, written by month.

    The training table is written first; its days are read back from it, so
    the joins behind it run once.
    """
    cong, vol, roads = _inputs(spark, root)
    desc = features.road_descriptors(roads)
    path = run_dir(spark, "prediction_input")
    t = write_by_month(traffic.training_table(cong, vol, desc), f"{path}/training")
    p = traffic.prediction_input(cong, desc, t)
    return write_by_month(p, f"{path}/table")


def refresh_training_months(spark: SparkSession, root: str, months: list[tuple[int, int]] | None = None,
                            table_path: str | None = None, run_id: str | None = None) -> DataFrame:
    """Bring the training table up to date in whole month partitions.

    All given months (by default those of hourly_volume) are built in one job
    from their own rows; road descriptors come from one fit over all roads.  They
    are written to a folder of this run first and then replace their (year,
    month) partitions of the table as a whole, also when a month has no rows
    left, so a stop leaves no partial partition.  A run that was stopped is
    started again with the same `run_id` and passes over the months that it has
    finished.  Months that aren't given stay untouched.
    """
    cong, vol, roads = _inputs(spark, root)
    if months is None:
        months = [(r["year"], r["month"]) for r in vol.select("year", "month").distinct().collect()]
    path = table_path or run_dir(spark, "training_months")
    try:
        record = spark.read.parquet(f"{path}/_done")
        done = {(r["year"], r["month"]) for r in record.where(F.col("run_id") == run_id).collect()}
    except AnalysisException:  # the first run finds no record
        done = set()
    pending = sorted(set(months) - done)
    chosen = reduce(Column.__or__, [(F.col("year") == y) & (F.col("month") == m) for y, m in pending], F.lit(False))
    built = write_by_month(traffic.training_table(cong.where(chosen), vol.where(chosen), features.road_descriptors(roads)),
                           f"{run_dir(spark, 'training_months')}/built")
    spread(built).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(f"{path}/table")
    filled = {(r["year"], r["month"]) for r in built.select("year", "month").distinct().collect()}
    for y, m in sorted(set(pending) - filled):
        built.drop("year", "month").limit(0).write.mode("overwrite").parquet(f"{path}/table/year={y}/month={m}")
    if pending:
        spark.createDataFrame([(run_id, y, m) for y, m in pending], "run_id string, year int, month int").write.mode("append").parquet(f"{path}/_done")
    return spark.read.schema(built.schema).parquet(f"{path}/table").select(*traffic.TRAINING_COLUMNS)


# --- volume reports ----------------------------------------------------------


def vehicle_mix_labels(spark: SparkSession, root: str) -> DataFrame:
    """PCU and small-vehicle share of every distinct observed row with a defined share."""
    return traffic.vehicle_mix_labels(read_table(spark, root, "hourly_volume"))


def heavy_vehicle_share(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals of large and small vehicles and the large-vehicle share of the observed counts."""
    v = traffic.distinct_volume(read_table(spark, root, "hourly_volume"))
    return traffic.heavy_vehicle_share(v, ["year", "month"])


def hourly_flow_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean small and large vehicle counts by hour of day over distinct rows."""
    v = traffic.distinct_volume(read_table(spark, root, "hourly_volume"))
    return v.groupBy("hour").agg(F.avg("small").alias("small_mean"), F.avg("large").alias("large_mean"),
                                 F.count("*").alias("rows"))


def road_class_mix_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean small and large vehicle shares of PCU by road type."""
    v = traffic.positive_shares(read_table(spark, root, "hourly_volume"))
    j = v.join(traffic.road_types(read_table(spark, root, "roads")), "road_id")
    return j.groupBy("road_type").agg(F.avg("small_share").alias("small_share_mean"),
                                      F.avg("large_share").alias("large_share_mean"), F.count("*").alias("rows"))


def weekday_mix_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean small and large vehicle shares of PCU by weekday."""
    v = traffic.positive_shares(read_table(spark, root, "hourly_volume"))
    return v.groupBy("weekday").agg(F.avg("small_share").alias("small_share_mean"),
                                    F.avg("large_share").alias("large_share_mean"), F.count("*").alias("rows"))


def split_vehicle_flows(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in PCU and share estimates from observed counts, split back into flows."""
    v = traffic.positive_shares(read_table(spark, root, "hourly_volume"))
    return v.select(*traffic.HOUR_KEY, *traffic.split_vehicle_flows(F.col("pcu").cast("double"), F.col("small_share")))


def _observed_pcu(spark: SparkSession, root: str) -> DataFrame:
    v = traffic.distinct_volume(read_table(spark, root, "hourly_volume"))
    return v.where(F.col("small").isNotNull() & F.col("large").isNotNull()) \
        .withColumn("y", traffic.pcu(F.col("small"), F.col("large")).cast("double"))


def _stand_in_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Truth y and a stand-in prediction p: the mean PCU of the same road and hour."""
    v = _observed_pcu(spark, root)
    prof = v.groupBy("road_id", "hour").agg(F.avg("y").alias("p"))
    return v.join(prof, ["road_id", "hour"]).select("y", "p")


def regression_metrics_query(spark: SparkSession, root: str) -> DataFrame:
    """MAPE, MSLE, RMSE and R² of stand-in road-hour mean predictions against observed PCU."""
    return regression_metrics(_stand_in_predictions(spark, root))


def truth_prediction_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of the stand-in predictions on observed PCU."""
    return least_squares_line(_stand_in_predictions(spark, root))


def approx_hourly_pcu_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of hourly PCU per road type and hour."""
    v = _observed_pcu(spark, root)
    j = v.join(traffic.road_types(read_table(spark, root, "roads")), "road_id")
    g = j.groupBy("road_type", "hour").agg(
        F.count("*").alias("rows"),
        F.percentile_approx(F.col("y"), [0.5, 0.9], accuracy).alias("_q"))
    return g.select("road_type", "hour", "rows",
                    F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90"))


def congestion_data_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Road-days with fewer than 24 hours of valid congestion, with the count of missing hours."""
    cong = read_table(spark, root, "hourly_congestion")
    ok = F.col("cong").isNotNull() & ~F.isnan("cong") & F.col("hour").between(0, 23)
    g = traffic.by_road_day(cong).groupBy(*traffic.ROAD_DAY).agg(
        F.count_distinct(F.when(ok, F.col("hour"))).cast("int").alias("hours_present"))
    return g.where(F.col("hours_present") < 24).withColumn("missing_hours", (F.lit(24) - F.col("hours_present")).cast("int"))


def congestion_volume_curve(spark: SparkSession, root: str) -> DataFrame:
    """Mean PCU, rows and roads per road type and half-level congestion band."""
    t = training_rows(spark, root)
    t = t.withColumn("pcu", traffic.pcu(F.col("small"), F.col("large")))
    t = t.withColumn("cong_band", F.floor(F.col("cong") * 2) / F.lit(2.0))
    j = t.join(traffic.road_types(read_table(spark, root, "roads")), "road_id")
    return j.groupBy("road_type", "cong_band").agg(
        F.avg("pcu").alias("mean_pcu"), F.count("*").alias("rows"), F.countDistinct("road_id").alias("roads"))


def sampled_road_profiles(spark: SparkSession, root: str, k: int = 10, seed: int = 7) -> DataFrame:
    """24-hour mean flow profiles of k seeded randomly chosen roads with a camera."""
    vol = traffic.distinct_volume(read_table(spark, root, "hourly_volume"))
    roads = read_table(spark, root, "roads")
    cand = vol.select("road_id").distinct().join(roads.select("road_id"), "road_id", "left_semi")
    chosen = cand.orderBy(uniform(seed, ["road_id"]), "road_id").limit(k)
    v = vol.where(F.col("small").isNotNull() & F.col("large").isNotNull())
    v = v.join(F.broadcast(chosen), "road_id", "left_semi")
    prof = v.groupBy("road_id", "hour").agg(F.avg("small").alias("small_mean"), F.avg("large").alias("large_mean"))
    names = traffic.road_display_names(roads)
    return prof.join(names, "road_id").select("road_id", "hour", "road_name", "small_mean", "large_mean")


def holdout_split(spark: SparkSession, root: str, seed: int = 26, share: float = 0.2) -> DataFrame:
    """The seeded, partition-independent hold-out flag of every training row."""
    t = training_rows(spark, root)
    return t.select(*traffic.HOUR_KEY, holdout_flag(seed, traffic.HOUR_KEY, share).alias("is_test"))


def sample_training_rows(spark: SparkSession, root: str, n: int = 100_000, seed: int = 26) -> DataFrame:
    """A seeded sample of exactly min(n, rows) congested training rows."""
    path = run_dir(spark, "training_sample_source")
    t = write_by_month(training_rows(spark, root), path)
    return sample_exact(t.where(F.col("cong") > 1), n, seed, traffic.HOUR_KEY)
