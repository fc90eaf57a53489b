"""Physical plans of the fact-heavy jobs: no nested-loop joins, no Python row evaluation."""

import pytest

from roadflow.operators import cleaning, traffic
from roadflow.plans import cameras, emission_maps, ingest, traffic_tables
from roadflow.sources.tables import read_table

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = {
    "grid_year_total": lambda s, r: emission_maps.grid_rollup(s, r).year_total(),
    "grid_hourly_profile": lambda s, r: emission_maps.grid_rollup(s, r).hourly_profile(),
    "region_year_density": lambda s, r: emission_maps.region_rollup(s, r).peak_hour_average(),
    "road_name_day_average": emission_maps.road_name_day_average,
    "road_region_shares": emission_maps.road_region_shares,
    "training_rows": traffic_tables.training_rows,
    "camera_hourly_flow": ingest.camera_hourly_flow,
    "camera_workbook_quality": ingest.camera_workbook_quality,
    "clip_roads_to_camera_boxes": cameras.clip_roads_to_camera_boxes,
    "roads_near_cameras": cameras.roads_near_cameras,
    "geocode": lambda s, r: cameras.geocode_addresses(
        cameras.camera_addresses(read_table(s, r, "camera_counts")), read_table(s, r, "geocode_replies")),
    "ingest_volume": lambda s, r: cleaning.ingest_volume(read_table(s, r, "hourly_volume"), read_table(s, r, "roads"))[0],
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_nested_loops_or_python_rows(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    assert not [f for f in FORBIDDEN if f in plan], plan


def test_training_rows_shuffle_raw_rows_once(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(traffic.drop_faulty_days(traffic.joined_hours(
            read_table(spark, sf0001, "hourly_congestion"), read_table(spark, sf0001, "hourly_volume"))))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 1, plan


def test_scans_read_only_needed_columns(spark, sf0001):
    df = traffic_tables.heavy_vehicle_share(spark, sf0001)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "ReadSchema: struct<road_id:bigint,year:int,month:int,day:int,weekday:int,hour:int,small:bigint,large:bigint>" in text
    roads = emission_maps.road_lengths(spark, sf0001)
    text = roads._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "ReadSchema: struct<road_id:bigint,geometry:" in text and "road_name" not in text.split("ReadSchema")[1][:200]
