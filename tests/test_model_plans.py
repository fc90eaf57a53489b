"""Model jobs end to end on the smallest table set with a small forest."""

import threading

import pytest
from roadflow.plans import city_emissions
from roadflow.sources.tables import read_table


def test_emission_factors_of_unmeasured_types(spark):
    key = "road_id long, year int, month int, day int, weekday int, hour int"
    at = (2021, 3, 1, 0, 5)
    counts = spark.createDataFrame([(1, *at, 10, 0), (2, *at, 30, 4)], f"{key}, small long, large long")
    nan = float("nan")
    emissions = spark.createDataFrame([(1, *at, 40.0, 5.0), (1, *at, 40.0, 5.0), (2, *at, 60.0, 8.0), (2, *at, nan, 8.0)], f"{key}, nox_small double, nox_large double")
    roads = spark.createDataFrame([(1, "a", 2.0), (2, "b", 1.0), (3, None, 1.0)], "road_id long, road_type string, km double")
    got = {r.road_type: (r.small_factor, r.large_factor) for r in city_emissions.emission_factors(counts, emissions, roads).collect()}
    assert got == {"a": (2.0, 13 / 4), "b": (2.0, 2.0), None: (2.0, 13 / 4)}
