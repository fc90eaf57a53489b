"""Column functions: calendar, datum conversions, projection, labels and metrics."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadflow.functions import calendar, datum, labels, text
from roadflow.functions.projection import CITY_GRID, project_point, unproject_point
from roadflow.operators.sampling import least_squares_line, regression_metrics

CALENDAR = [  # date, weekday, season, week of month, calendar week
    ("2020-09-01", 1, 2, 0, 0), ("2020-09-07", 0, 2, 1, 1), ("2020-11-01", 6, 2, 0, 0),
    ("2020-11-02", 0, 2, 1, 1), ("2021-01-04", 0, 3, -52, 1), ("2024-12-30", 0, 3, -47, 5),
]


def test_calendar(spark):
    df = spark.createDataFrame([(dt.date.fromisoformat(d),) for d, *_ in CALENDAR], "d date")
    got = df.select(calendar.weekday(F.col("d")), calendar.season(F.month("d")), calendar.week_of_month(F.col("d")),
                    calendar.week_of_month_calendar(F.col("d"))).collect()
    assert [tuple(r) for r in got] == [tuple(c[1:]) for c in CALENDAR]


def test_invalid_dates_and_months(spark):
    df = spark.createDataFrame([(2021, 2, 30), (2021, 13, 1), (2021, 3, 1)], "y int, m int, d int")
    r = df.select(calendar.date_from_parts(F.col("y"), F.col("m"), F.col("d")).alias("x"),
                  calendar.season(F.col("m")).alias("s")).collect()
    assert [x.x for x in r] == [None, None, dt.date(2021, 3, 1)]
    assert [x.s for x in r] == [3, None, 0]


CONVERSIONS = {  # lat, lng for the input lat 36.65, lng 117.12
    "wgs_to_gcj": (36.65042916, 117.12612775),
    "gcj_to_wgs": (36.64957084, 117.11387225),
    "gcj_to_bd": (36.65567864, 117.12661924),
    "bd_to_gcj": (36.64432387, 117.11337981),
    "wgs_to_bd": (36.65611032, 117.13274618),
    "bd_to_wgs": (36.64389315, 117.10725012),
}


@pytest.mark.parametrize("name", sorted(CONVERSIONS))
def test_datum_conversions(spark, name):
    df = spark.createDataFrame([(117.12, 36.65), (-0.1, 51.5), (None, 36.0)], "lng double, lat double")
    rows = df.select(getattr(datum, name)(F.col("lng"), F.col("lat")).alias("r")).collect()
    lat, lng = CONVERSIONS[name]
    assert (rows[0].r.lat, rows[0].r.lng) == pytest.approx((lat, lng), abs=1e-8)
    assert (rows[1].r.lat, rows[1].r.lng) == (51.5, -0.1)
    assert rows[2].r is None


def test_bisection(spark):
    df = spark.createDataFrame([(117.12, 36.65), (-0.1, 51.5)], "lng double, lat double")
    rows = df.withColumn("r", datum.gcj_to_wgs_exact(F.col("lng"), F.col("lat"))).select("r.*").collect()
    assert (rows[0].lat, rows[0].lng) == pytest.approx((36.64956604, 117.11387024), abs=1e-8)
    assert rows[0].steps == 15 and rows[0].converged
    assert (rows[1].lat, rows[1].lng) == pytest.approx((51.5, -0.1), abs=1e-6)


def test_great_circle_and_format(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0, 1.2345675), (10.0, 20.0, 10.0, 20.0, -3.0)],
                               "la double, ga double, lb double, gb double, v double")
    r = df.select(datum.great_circle_distance(F.col("la"), F.col("ga"), F.col("lb"), F.col("gb")).alias("d"),
                  datum.format_six_decimals(F.col("v")).alias("t")).collect()
    assert r[0].d == pytest.approx(111194.9266, abs=1e-3)
    assert r[1].d < 0.2  # the law of cosines loses precision for coincident points
    assert r[1].t == "-3.000000"


def test_projection_examples_and_round_trip(spark):
    df = spark.createDataFrame([(117.0, 36.65), (117.12, 36.65), (116.3, 37.2)], "lng double, lat double")
    p = df.withColumn("p", project_point(F.col("lng"), F.col("lat"))).select("lng", "lat", "p.x", "p.y")
    back = p.withColumn("q", unproject_point(F.col("x"), F.col("y"))).select("lng", "lat", "x", "y", "q.x", "q.y").collect()
    assert (back[0][2], back[0][3]) == pytest.approx((20500000.000, 4057671.839), abs=1e-3)
    assert (back[1][2], back[1][3]) == pytest.approx((20510730.166, 4057678.546), abs=1e-3)
    for r in back:
        assert (r[4], r[5]) == pytest.approx((r[0], r[1]), abs=1e-10)
    assert CITY_GRID.false_easting == 20_500_000.0


def test_labels_and_names(spark):
    df = spark.createDataFrame([("rd00",), ("rd05",), ("RD03",), (" rd04",), (None,), ("unknown",)], "c string")
    r = df.select(labels.road_rank(F.col("c")).alias("k")).select("k", labels.road_type(F.col("k")).alias("t")).collect()
    assert [(x.k, x.t) for x in r] == [(6, "高速公路"), (1, "乡镇道路"), (0, "0"), (0, "0"), (0, "0"), (0, "0")]
    # Made-up names with the padding found in deliveries.
    names = spark.createDataFrame([(" 青岚大道 ",), ("　松华路",), ("  ",), (None,), ("A b",)], "n string")
    got = [r.x for r in names.select(text.clean_name(F.col("n")).alias("x")).collect()]
    assert got == ["青岚大道", "松华路", None, None, "A b"]


def test_metrics_hand_case(spark):
    df = spark.createDataFrame([(100.0, 110.0), (200.0, 190.0), (300.0, 330.0), (400.0, 380.0)], "y double, p double")
    m = regression_metrics(df).first()
    assert (m.mape, m.msle, m.rmse, m.r2) == pytest.approx((0.075, 0.00579037, 19.36491673, 0.97), abs=1e-8)
    fit = least_squares_line(df).first()
    assert (fit.slope, fit.intercept) == pytest.approx((0.95, 15.0))
    flat = spark.createDataFrame([(5.0, 1.0), (5.0, 2.0)], "y double, p double")
    assert regression_metrics(flat).first().r2 is None and least_squares_line(flat).first().slope is None
