"""Cleaning, the fault rule, labels and the training table on small hand-made rows."""

import pytest
from pyspark.sql import functions as F

from roadflow.operators import features, traffic
from roadflow.sources.tables import SCHEMAS

from helpers import line, roads_df


def hourly(spark, rows, name):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_fault_rule_and_mix_labels(spark):
    # One road: (day, hour, small, large, cong); 2021-03-01 is a Monday.
    days = [(1, 7, 0, 0, 2.0), (1, 8, 100, 10, 1.5), (2, 3, 0, 0, 1.0), (2, 8, 80, 10, 2.0)]
    vol = hourly(spark, [(1, 2021, 3, d, d - 1, h, s, l) for d, h, s, l, _ in days], "hourly_volume")
    cong = hourly(spark, [(1, 2021, 3, d, d - 1, h, c) for d, h, _, _, c in days], "hourly_congestion")
    j = traffic.drop_faulty_days(traffic.joined_hours(cong, vol))
    kept = sorted((r.day, r.hour, r.pcu) for r in j.collect())
    assert kept == [(2, 3, 0), (2, 8, 100)]
    bad = traffic.faulty_road_days(cong, vol).collect()
    assert [(r.day, r.bad_hours, r.hours) for r in bad] == [(1, 1, 2)]
    labels = {r.hour: r.ratio for r in traffic.vehicle_mix_labels(vol).where("day = 2").collect()}
    assert labels == {8: pytest.approx(0.8)}


def test_split_flows_invert_pcu_and_share(spark):
    df = spark.createDataFrame([(100.0, 0.8)], "pcu double, r double")
    r = df.select(*traffic.split_vehicle_flows(F.col("pcu"), F.col("r"))).first()
    assert (r.small_flow, r.large_flow, r.large_share) == pytest.approx((80.0, 10.0, 0.2))


def test_cleaning_resolves_repeats(spark):
    vol = hourly(spark, [(1, 2021, 3, 1, 0, 5, 10, 1), (1, 2021, 3, 1, 0, 5, 10, 1),     # exact repeat: kept once
                         (1, 2021, 3, 1, 0, 6, 10, 1), (1, 2021, 3, 1, 0, 6, 11, 1),     # two rows: key dropped
                         (1, 2021, 3, 1, 0, 7, None, 1)], "hourly_volume")                 # NULL count dropped
    assert sorted(r.hour for r in traffic.clean_volume(vol).collect()) == [5]
    cong = hourly(spark, [(1, 2021, 3, 1, 0, 5, 1.5), (1, 2021, 3, 1, 0, 5, 2.5), (1, 2021, 3, 1, 0, 6, None),
                          (1, 2021, 3, 1, 0, 7, float("nan"))], "hourly_congestion")
    assert [(r.hour, r.cong) for r in traffic.clean_congestion(cong).collect()] == [(5, 2.5)]


def test_pca_laws(spark):
    rows = []
    for i in range(60):
        g = line([(116.9 + i * 0.001, 36.6), (116.901 + i * 0.001, 36.601)])
        rows.append((i, f"r{i}", f"rd0{i % 6}", g))
    roads = roads_df(spark, rows)
    extra = spark.createDataFrame([(i, float(i % 7) * 10 + (i % 3), float((i * 7) % 11), float(i % 5) ** 2, i % 4, i % 9, i % 2)
                                   for i in range(60)],
                                  "road_id long, speed_limit double, width_m double, poi_density double, bus_stops int, signal_count int, is_oneway int")
    pcs = features.road_pca(roads.join(extra, "road_id")).toPandas()
    assert abs(pcs.road0.mean()) < 1e-9 and abs(pcs.road1.mean()) < 1e-9
    assert abs((pcs.road0 * pcs.road1).mean()) < 1e-9
    assert pcs.road0.var() >= pcs.road1.var()
    scaled = features.minmax_scale(features.encode_road_features(roads.join(extra, "road_id"))).toPandas()
    assert scaled.drop(columns="road_id").min().min() == 0.0 and scaled.drop(columns="road_id").max().max() == 1.0


def test_refresh_replaces_corrected_and_emptied_months(spark, sf0001, scratch):
    from roadflow.plans import traffic_tables
    for t in ("roads", "hourly_congestion"):
        spark.read.parquet(f"{sf0001}/{t}.parquet").write.parquet(f"{scratch}/{t}.parquet")
    volume = spark.read.parquet(f"{sf0001}/hourly_volume.parquet")
    volume.write.parquet(f"{scratch}/hourly_volume.parquet")
    total = lambda df: {r[0]: r[1] for r in df.groupBy("month").sum("small").collect()}
    months = [(r.year, r.month) for r in volume.select("year", "month").distinct().collect()]
    before = total(traffic_tables.refresh_training_months(spark, scratch, months, f"{scratch}/t"))
    volume.where("month <> 9").withColumn("small", F.col("small") * 10).write.mode("overwrite").parquet(f"{scratch}/hourly_volume.parquet")
    after = total(traffic_tables.refresh_training_months(spark, scratch, months, f"{scratch}/t"))
    assert 9 in before and after == {m: 10 * n for m, n in before.items() if m != 9}
    assert total(spark.read.parquet(f"{scratch}/t/table")) == after  # nothing old is left in the folder
    assert total(traffic_tables.refresh_training_months(spark, scratch, [], f"{scratch}/t")) == after
    assert traffic_tables.refresh_training_months(spark, scratch, [(1999, 1)], f"{scratch}/new").count() == 0


def test_camera_flows_become_road_volume(spark):
    from roadflow.operators.traffic import road_volume_from_cameras
    flows = spark.createDataFrame([("a", "南北", "2021-03-01", 8, 10, 2), ("b", None, "2021-03-01", 8, 5, 1), ("b", "EW", "2021-03-01", 8, 99, 9)],
                                  "camera_name string, camera_direction string, date string, hour int, small long, large long").withColumn("date", F.col("date").cast("date"))
    sites = spark.createDataFrame([(1, " a", "NS", 7), (2, "a", "南北", 8), (3, "b", None, 7)], "camera_id long, camera_name string, direction string, road_id long")
    assert [tuple(r) for r in road_volume_from_cameras(flows, sites).collect()] == [(7, 2021, 3, 1, 0, 8, 8, 2, 2)]


def test_refresh_training_months_is_idempotent(spark, sf0001, scratch):
    from roadflow.plans import traffic_tables
    keys = ["road_id", "year", "month", "day", "weekday", "hour"]
    months = [(r.year, r.month) for r in spark.read.parquet(f"{sf0001}/hourly_volume.parquet")
              .select("year", "month").distinct().collect()]
    first, rest = months[:1], months[1:]
    # A first run stops after one month; the rerun lists every month, the first one again.
    traffic_tables.refresh_training_months(spark, sf0001, first, f"{scratch}/t")
    got = traffic_tables.refresh_training_months(spark, sf0001, rest + first, f"{scratch}/t")
    want = traffic_tables.training_rows(spark, sf0001)
    g = sorted(tuple(r[k] for k in keys) for r in got.collect())
    assert g == sorted(tuple(r[k] for k in keys) for r in want.collect())
    assert len(g) == len(set(g))
