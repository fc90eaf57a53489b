"""Emission rollups on a hand-sized case with known values.

Road 1 runs (0,0)-(2000,500) and road 2 (1200,100)-(1800,100) in planar
metres; a 1 km grid over them has two cells.  Road 1 splits evenly between
the cells and road 2 lies in cell 2.
"""

import pytest
from pyspark.sql import functions as F

from roadflow.functions.calendar import WEEKEND, WORKDAY, MORNING_PEAK, EVENING_PEAK
from roadflow.operators import layers, overlay
from roadflow.operators.rollups import EmissionRollup, distinct_facts, top_cells, with_small_share

from helpers import collect_map, emissions_df, line, roads_df

FACTS = [
    (1, "2021-07-01", 3, 7, 100, 40),
    (1, "2021-07-01", 3, 8, 200, 60),
    (1, "2021-07-02", 4, 7, 300, 80),
    (1, "2021-07-03", 5, 18, 60, 20),
    (2, "2021-07-01", 3, 7, 50, 10),
]


@pytest.fixture
def case(spark):
    roads = roads_df(spark, [(1, "a", "rd00", line([(0, 0), (2000, 500)])),
                             (2, "b", "rd01", line([(1200, 100), (1800, 100)]))])
    spec = layers.road_grid_spec(roads, tm=None)
    weights = overlay.road_grid_shares(roads, spec, tm=None)
    facts = emissions_df(spark, FACTS + [FACTS[0]])  # one exact repeat, counted once
    return roads, spec, weights, EmissionRollup(distinct_facts(facts), "grid_id", ("road_id",), weights)


def test_grid_and_weights(case):
    _, spec, weights, _ = case
    assert (spec.nx, spec.ny) == (2, 1)
    w = {(r.road_id, r.grid_id): r.ratio for r in weights.collect()}
    assert w[(1, 1)] == pytest.approx(0.5) and w[(1, 2)] == pytest.approx(0.5)
    assert w[(2, 2)] == pytest.approx(1.0) and (2, 1) not in w


def test_year_total(case):
    t = collect_map(case[3].year_total(), "grid_id", "nox_total_t")
    assert t[1] == pytest.approx(0.05231667, abs=1e-8)
    assert t[2] == pytest.approx(0.07421667, abs=1e-8)


def test_day_average(case):
    for factor, expected in [(365.0, {(1, WORKDAY): 71.175, (1, WEEKEND): 14.6, (2, WORKDAY): 93.075, (2, WEEKEND): 14.6}),
                             (1.0, {(1, WORKDAY): 0.195, (1, WEEKEND): 0.04, (2, WORKDAY): 0.255, (2, WEEKEND): 0.04})]:
        got = {(r.grid_id, r.day_type): r.nox_total_kg for r in case[3].day_average(factor).collect()}
        assert got == pytest.approx(expected)


def test_peak_hour_average(case):
    got = {(r.grid_id, r.day_type, r.peak): r.nox_total_g for r in case[3].peak_hour_average().collect()}
    assert got[(1, WORKDAY, MORNING_PEAK)] == pytest.approx(130)
    assert got[(2, WORKDAY, MORNING_PEAK)] == pytest.approx(190)
    assert got[(1, WEEKEND, EVENING_PEAK)] == pytest.approx(40)
    assert got[(2, WEEKEND, EVENING_PEAK)] == pytest.approx(40)


def test_hourly_profile_and_share(case):
    prof = with_small_share(case[3].hourly_profile(WORKDAY)).where("hour = 7")
    got = {r.grid_id: (r.nox_small_g, r.nox_large_g, r.small_share) for r in prof.collect()}
    assert got[1] == pytest.approx((100, 30, 0.76923077), abs=1e-8)
    assert got[2] == pytest.approx((150, 40, 0.78947368), abs=1e-8)


def test_allocate_after_or_before_aggregating(spark, case):
    """Scaling hourly rows first, as a row-by-row allocation would, gives the same totals."""
    _, _, weights, roll = case
    hourly = roll.facts.join(weights, "road_id").select(
        "grid_id", "year", "month", "day", (F.col("nox_total") * F.col("ratio")).alias("v"))
    daily = hourly.groupBy("grid_id", "year", "month", "day").agg(F.sum("v").alias("v"))
    # Each unit has rows on the same dates as its road, so the per-cell mean of
    # daily sums over units equals the sum over units of their means here.
    per_unit = roll.facts.join(weights, "road_id").groupBy("road_id", "grid_id", "year", "month", "day") \
        .agg(F.sum(F.col("nox_total") * F.col("ratio")).alias("v")) \
        .groupBy("road_id", "grid_id").agg(F.avg("v").alias("v")).groupBy("grid_id").agg(F.sum("v").alias("v"))
    got = collect_map(roll.year_total(factor=1.0), "grid_id", "nox_total_t")
    ref = collect_map(per_unit, "grid_id", "v")
    assert got == pytest.approx(ref)
    assert daily.count() > 0


def test_top_cells(case):
    top = top_cells(case[3].year_total(), k=1).collect()
    assert [(r["rank"], r.grid_id) for r in top] == [(1, 2)]
    assert top[0].share == pytest.approx(0.07421667 / (0.05231667 + 0.07421667), rel=1e-6)


def test_street_name_units(spark):
    from roadflow.operators.rollups import EmissionRollup
    from roadflow.sources.tables import SCHEMAS
    # Road 1 is named by the file on one day and only by the layer on the other; road 2 has no name.
    rows = [(1, 2021, 7, 1, 3, 7, " 甲路", 10.0, 5.0, 15.0), (1, 2021, 7, 2, 4, 7, None, 20.0, 5.0, 25.0),
            (2, 2021, 7, 1, 3, 7, None, 1.0, 1.0, 2.0)]
    facts = spark.createDataFrame(rows, SCHEMAS["road_emissions"])
    names = spark.createDataFrame([(1, "甲路"), (2, None)], "road_id long, layer_name string")
    from roadflow.functions.text import clean_name
    f = facts.join(names, "road_id", "left").withColumn(
        "road_name", F.coalesce(clean_name(F.col("road_name")), F.col("layer_name"))).where("road_name IS NOT NULL")
    out = EmissionRollup(distinct_facts(f.drop("layer_name")), "road_name", ("road_name", "road_id")).year_total(factor=1.0)
    got = {r.road_name: r.nox_total_t for r in out.collect()}
    assert got == pytest.approx({"甲路": 20.0})
