"""Periodic map layers against the separate rollup jobs, and their shapes and files."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from roadflow.functions.calendar import WEEKEND, WORKDAY
from roadflow.functions.text import clean_name
from roadflow.plans import emission_maps as maps
from roadflow.session import work_dir
from roadflow.sources.tables import read_table


@pytest.fixture(scope="module")
def layers(spark, sf0001):
    return maps.periodic_emission_map_layers(spark, sf0001, frame_date="2021-03-02").cache()


def hourly(job):
    return lambda s, r: job(s, r, WORKDAY).withColumn("day_type", F.lit(WORKDAY)).unionByName(job(s, r, WEEKEND).withColumn("day_type", F.lit(WEEKEND)))


SEPARATE = {
    ("grid", "day"): maps.grid_emission_day_average,
    ("grid", "peak_hour"): maps.grid_emission_peak_hour_average,
    ("grid", "hour"): hourly(maps.grid_emission_hourly_profile),
    ("region", "day"): maps.region_emission_day_density,
    ("region", "peak_hour"): maps.region_emission_peak_hour_density,
    ("region", "hour"): hourly(maps.region_emission_hourly_density),
    ("road_name", "day"): maps.road_name_day_average,
    ("road_name", "peak_hour"): maps.road_name_peak_hour_average,
    ("road_name", "hour"): hourly(maps.road_name_hourly_profile),
}


@pytest.mark.parametrize("layer, rollup", SEPARATE)
def test_values_are_those_of_the_separate_jobs(spark, sf0001, layers, layer, rollup):
    want = SEPARATE[layer, rollup](spark, sf0001)
    unit = want.columns[0]
    if layer == "road_name":
        named = read_table(spark, sf0001, "roads").select(clean_name(F.col("road_name")).alias(unit)).distinct()
        want = want.join(named, unit, "left_semi")
    values = [c for c in want.columns if c.startswith("nox_")]
    want = {(str(r[unit]), r.day_type, r["peak"] if rollup == "peak_hour" else None, r["hour"] if rollup == "hour" else None): [r[v] for v in values]
            for r in want.collect()}
    got = layers.where((F.col("layer") == layer) & (F.col("rollup") == rollup)).collect()
    assert len(got) == len(want) > 0
    for r in got:
        at = r.frame_time and r.frame_time.hour
        assert [r.nox_small, r.nox_large, r.nox_total] == pytest.approx(want[r.unit_id, r.day_type, r.peak, at], nan_ok=True)
        assert r.frame_time == (None if rollup != "hour" else datetime(2021, 3, 2, at))


def test_shapes_are_those_of_the_layers(spark, sf0001, layers):
    shapes = {(r.layer, r.unit_id): json.loads(r.geometry) for r in layers.select("layer", "unit_id", "geometry").distinct().collect()}
    points = lambda coordinates: [[p["x"], p["y"]] for p in coordinates]
    for r in read_table(spark, sf0001, "regions").collect():
        if ("region", r.region_id) in shapes:
            assert shapes["region", r.region_id] == {"type": "MultiPolygon", "coordinates": [[points(ring) for ring in polygon] for polygon in r.geometry]}
    streets = {}
    for r in read_table(spark, sf0001, "roads").withColumn("name", clean_name(F.col("road_name"))).orderBy("road_id").collect():
        streets.setdefault(r.name, []).extend(points(part) for part in r.geometry or [])
    named = {u: g for (layer, u), g in shapes.items() if layer == "road_name"}
    assert named and all(g == {"type": "MultiLineString", "coordinates": streets[u]} for u, g in named.items())
    low, high = (read_table(spark, sf0001, "roads").select(F.explode(F.flatten("geometry")).alias("p")).agg(f("p.x"), f("p.y")).first() for f in (F.min, F.max))
    for (layer, _), g in shapes.items():
        if layer == "grid":
            (ring,), = g["coordinates"]
            assert len(ring) == 5 and ring[0] == ring[-1]
            assert low[0] - 0.05 < ring[0][0] < high[0] + 0.05 and low[1] - 0.05 < ring[0][1] < high[1] + 0.05


def test_every_layer_and_rollup_is_written(spark, layers):
    counts = {(r.layer, r.rollup): r["count"] for r in layers.groupBy("layer", "rollup").count().collect()}
    (folder,) = Path(f"{work_dir(spark)}/periodic_layers_geojson").iterdir()
    for (layer, rollup), n in counts.items():
        features = [json.loads(line) for part in (folder / f"layer={layer}" / f"rollup={rollup}").glob("part-*") for line in part.read_text().splitlines()]
        assert len(features) == n and {f["type"] for f in features} == {"Feature"}
        assert all(f["properties"]["rollup"] == rollup and f["geometry"]["coordinates"] for f in features)
