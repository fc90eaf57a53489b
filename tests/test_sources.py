"""GeoJSON and CSV sinks read back, and the projection of whole layers."""

import glob
import json

import pytest
from pyspark.sql import functions as F

from roadflow.functions.projection import project_line, unproject_line
from roadflow.sources.tables import read_table
from roadflow.sources.text_files import read_csv_table, read_emission_csv, write_csv_by_month

from helpers import line


def made_up_features():
    """Features whose members come in any order and whose texts hold braces, quotes and backslashes."""
    names = ["a", 'br{ace "}', "back\\", '\\"}{', "", "类型 }"]
    for i in range(60):
        members = [("type", "Feature"), ("properties", {"name": names[i % 6], "n": {"i": i}}),
                   ("geometry", None if i % 7 == 0 else {"type": "LineString", "coordinates": [[i, k] for k in range(i % 50)]})]
        yield dict(members[i % 3:] + members[: i % 3])


def test_monthly_csv_round_trip(spark, sf0001, scratch):
    v = read_table(spark, sf0001, "hourly_volume")
    write_csv_by_month(v, f"{scratch}/csv")
    back = read_csv_table(spark, f"{scratch}/csv", "hourly_volume")
    cols = ["road_id", "day", "weekday", "hour", "small", "large"]
    assert sorted(map(tuple, back.select(*cols).collect()), key=repr) == sorted(map(tuple, v.select(*cols).collect()), key=repr)


def test_columns_of_each_file_go_by_its_header(spark, scratch):
    rows = {"a": "road_id,year,month,day,weekday,hour,small,large\n1,2021,3,1,0,5,10,2\n", "b": "large,small,note,hour,weekday,day,month,year,road_id\n3,20,x,6,0,1,3,2021,2\n"}
    for name, text in rows.items():
        with open(f"{scratch}/{name}.csv", "w", encoding="utf-8") as f:
            f.write(text)
    assert sorted(map(tuple, read_csv_table(spark, scratch, "hourly_volume").collect())) == [(1, 2021, 3, 1, 0, 5, 10, 2), (2, 2021, 3, 1, 0, 6, 20, 3)]
    with open(f"{scratch}/c.csv", "w", encoding="utf-8") as f:
        f.write(rows["a"].replace("small", "smal"))
    with pytest.raises(ValueError, match="c.csv has no header line with .*small"):
        read_csv_table(spark, scratch, "hourly_volume")


def test_emission_text_leaves_the_session_as_it_was(spark, scratch):
    names = ["road_id", "year", "month", "day", "weekday", "hour", "road_name", "nox_small", "nox_large", "nox_total"]
    with open(f"{scratch}/nox.csv", "w", encoding="gb18030") as f:
        f.write(",".join(names[::-1]) + "\n3.5,2,1.5,东路,5,0,1,3,2021,7\n")
    (r,) = read_emission_csv(spark, f"{scratch}/nox.csv").collect()
    assert (r.road_id, r.road_name, r.nox_small, r.nox_total) == (7, "东路", 1.5, 3.5)
    assert spark.conf.get("spark.sql.legacy.javaCharsets", "false") == "false"


def test_layer_projection_round_trip(spark, sf0001):
    roads = read_table(spark, sf0001, "roads")
    back = roads.select("road_id", "geometry", unproject_line(project_line(F.col("geometry"))).alias("b")).collect()
    for r in back:
        for part_a, part_b in zip(r.geometry, r.b):
            for a, b in zip(part_a, part_b):
                assert (b.x, b.y) == pytest.approx((a.x, a.y), abs=1e-9)


def test_union_by_name_and_limit(spark):
    from roadflow.operators.frames import limit_rows, union_by_name
    a = spark.createDataFrame([(1, "x")], "k int, a string")
    b = spark.createDataFrame([(2, 5.0)], "k int, b double")
    u = union_by_name([a, b])
    assert sorted(tuple(r) for r in u.collect()) == [(1, "x", None), (2, None, 5.0)]
    assert [r.k for r in limit_rows(u, 1, ["k"]).collect()] == [1]
    assert limit_rows(u, None, ["k"]).count() == 2
