"""Loading delivered files: columns by header, broken files in quarantine.  All file contents are made up for the tests."""

import glob
import json
import struct

import pytest

from roadflow.plans import deliveries
from roadflow.sources.shapefile import decode_layer

HEADER = "OBJECTID,PathName,year,month,day,weekday,hour,sp1,sp2,sp_total"


def deliver(spark, folder, kind, contents):
    rows = [(i, kind, f"{i}.txt", c) for i, c in enumerate(contents)]
    spark.createDataFrame(rows, "file_id long, folder string, file_name string, content binary").write.parquet(f"{folder}/delivered_files.parquet")
    return str(folder)


def test_emission_columns_go_by_name(spark, tmp_path):
    line = '7,"东路, 南段𠮷",2021,7,1,3,0,1.5,,4.0'
    backwards = '4.0,,1.5,0,3,1,7,2021,"东路, 南段𠮷",7'
    files = [f"{HEADER}\n{line}\n{line}\n", ",".join(HEADER.split(",")[::-1]) + f"\r\n{backwards}\r\n", HEADER.replace("sp_total", "total") + f"\n{line}\n"]
    root = deliver(spark, tmp_path, "nox", [f.encode("gb18030") for f in files] + [None])
    got = sorted(tuple(r) for r in deliveries.load_emission_files(spark, root).collect())
    row = (7, 2021, 7, 1, 3, 0, "东路, 南段𠮷", 1.5, None, 4.0)
    assert got == [(0, *row), (0, *row), (1, *row)]


def test_camera_points_keep_features_without_geometry(spark, tmp_path):
    point = {"type": "Feature", "properties": {"address": " a ", "状态": None}, "geometry": {"type": "Point", "coordinates": [117, 36.5, 9]}}
    bare = {"geometry": None, "properties": {"direction": "南北"}, "type": "Feature"}
    good = json.dumps({"type": "FeatureCollection", "features": [point, bare]}, indent=1).encode()
    root = deliver(spark, tmp_path, "points", [good, good[:-5], None])
    got = sorted(tuple(r) for r in deliveries.load_camera_points(spark, root).collect())
    assert got == [(0, 1, " a ", None, None, 117.0, 36.5), (0, 2, None, "南北", None, None, None)]


def test_workbooks_cut_short_go_to_the_quarantine(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(deliveries, "run_dir", lambda _, name: f"{tmp_path}/{name}")
    root = deliver(spark, tmp_path, "raw_volume", [b"PK\x03\x04 cut", None])
    assert deliveries.load_workbook_files(spark, root).count() == 0
    kept = spark.read.parquet(*glob.glob(f"{tmp_path}/workbook_files/quarantine"))
    assert {r.file_id: r.reason for r in kept.collect()} == {0: "BadZipFile: File is not a zip file", 1: "ValueError: no content"}


def test_files_broken_after_some_rows_give_none(spark, tmp_path):
    whole = f"{HEADER}\n" + "7,a,2021,7,1,3,0,1,2,3\n" * 3
    root = deliver(spark, tmp_path, "nox", [whole.encode("gb18030"), whole.encode("gb18030") + b'8,"' + b"x" * 200_000 + b'",1'])
    assert [r.file_id for r in deliveries.load_emission_files(spark, root).collect()] == [0] * 3


def test_holes_join_the_innermost_shell_around_them():
    def square(a, b):
        return [(a, a), (a, b), (b, b), (b, a), (a, a)]  # clockwise

    rings = [square(0, 10), square(1, 9)[::-1], square(2, 8), square(3, 7)[::-1]]
    points = [p for r in rings for p in r]
    shape = struct.pack("<i4d2i4i", 5, 0, 0, 10, 10, 4, len(points), 0, 5, 10, 15) + b"".join(struct.pack("<2d", *p) for p in points)
    record = struct.pack(">2i", 1, len(shape) // 2) + shape
    shp = bytearray(100) + record
    shp[24:28], shp[32:36] = struct.pack(">i", len(shp) // 2), struct.pack("<i", 5)
    field = "县".encode("gbk").ljust(11, b"\0") + b"C" + bytes(4) + bytes([8, 0]) + bytes(14)
    dbf = struct.pack("<4xIHH20x", 1, 65, 9) + field + b"\r" + b" " + " 东".encode("gbk").ljust(8)
    (values, polygons), = decode_layer(bytes(shp), dbf, "GBK")
    assert values == {"县": " 东"}
    assert [[[(p["x"], p["y"]) for p in ring] for ring in polygon] for polygon in polygons] == [rings[:2], rings[2:]]
    with pytest.raises(ValueError):
        list(decode_layer(bytes(shp[:-8]), dbf, "GBK"))
