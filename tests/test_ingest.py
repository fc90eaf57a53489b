"""Ingest jobs: quarantine accounting, idempotent reruns and the GB18030 emission file."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadflow.plans import ingest, traffic_tables
from roadflow.operators.sampling import holdout_flag, sample_exact
from roadflow.sources.tables import read_table


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_volume_ingest_accounts_for_every_distinct_row_and_reruns(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    first = _sorted(ingest.ingest_hourly_volume(spark, root, f"{scratch}/vol"))
    second = _sorted(ingest.ingest_hourly_volume(spark, root, f"{scratch}/vol"))
    assert first == second
    quarantined = spark.read.parquet(f"{scratch}/vol/quarantine").count()
    distinct = read_table(spark, root, "hourly_volume").distinct().count()
    assert len(first) + quarantined == distinct


def test_workbook_ingest(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    out = ingest.ingest_camera_workbooks(spark, root, f"{scratch}/cc")
    q = spark.read.parquet(f"{scratch}/cc/quarantine")
    assert out.count() + q.count() == read_table(spark, root, "camera_counts").distinct().count()
    assert out.where(F.col("camera_name").rlike("^[ 　]|[ 　]$")).count() == 0
    assert q.where(F.col("reason").isNull()).count() == 0


def test_gb18030_emission_file(spark, sf0001, scratch):
    pdf = read_table(spark, sf0001, "road_emissions").limit(50).toPandas()
    path = f"{scratch}/emissions.csv"
    pdf.to_csv(path, index=False, encoding="gb18030")
    got = ingest.ingest_road_emissions(spark, sf0001, f"{scratch}/em", csv_path=path)
    names = {r.road_name for r in got.collect()}
    assert names - {None} and all("�" not in n for n in names if n)
    assert got.count() <= 50


def test_sampling_is_exact_seeded_and_partition_independent(spark, sf001):
    t = traffic_tables.training_rows(spark, sf001).where("cong > 1")
    keys = ["road_id", "year", "month", "day", "weekday", "hour"]
    a = sample_exact(t, 500, 7, keys)
    b = sample_exact(t.repartition(13), 500, 7, keys)
    ka = sorted(tuple(r[k] for k in keys) for r in a.collect())
    assert len(ka) == 500 and len(set(ka)) == 500
    assert ka == sorted(tuple(r[k] for k in keys) for r in b.collect())
    c = sample_exact(t, 10 ** 9, 7, keys)
    assert c.count() == t.count()
    flags = t.select(holdout_flag(26, keys).alias("f")).agg(F.avg(F.col("f").cast("double"))).first()[0]
    assert abs(flags - 0.2) < 0.03
