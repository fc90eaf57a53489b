"""Jobs that read delivered files, kept as rows with their bytes, into tables.

Files are decoded one at a time in parallel tasks.  Each job writes what it
decoded once under the shared work folder.  A file that cannot be read gives a
row in the job's quarantine, with the reason, and does not stop the others.
"""

from __future__ import annotations

import csv
import io
import json
import zipfile
import zlib
from collections.abc import Callable, Iterator
from itertools import islice
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.session import run_dir
from roadflow.sources.shapefile import decode_layer
from roadflow.sources.workbooks import decode_workbook, typed_counts

# Header texts of the delivered workbooks, per output column.
WORKBOOK_HEADERS = {
    "device_code": "设备编号",
    "camera_name": "卡口名称",
    "camera_direction": "卡口方向",
    "analysis_time": "分析时间",
    "small_plates": "小型车",
    "large_plates": "大型车",
    "other_plates": "其他车",
    "total_flow": "总流量",
}

# Header texts of the delivered emission files, with output column and type.
EMISSION_HEADERS = {
    "OBJECTID": ("road_id", "bigint"),
    "year": ("year", "int"),
    "month": ("month", "int"),
    "day": ("day", "int"),
    "weekday": ("weekday", "int"),
    "hour": ("hour", "int"),
    "PathName": ("road_name", "string"),
    "sp1": ("nox_small", "double"),
    "sp2": ("nox_large", "double"),
    "sp_total": ("nox_total", "double"),
}

_UNREADABLE = (ValueError, KeyError, IndexError, TypeError, AttributeError, LookupError, EOFError, OverflowError,
               csv.Error, zipfile.BadZipFile, zlib.error, ET.ParseError)
_CHUNK = 10_000


def _load(files: DataFrame, name: str, decode: Callable[[dict], Iterator[tuple]], columns: str) -> DataFrame:
    """Rows of all files that `decode` can read, after the file's id, its first column; the others go to the quarantine.

    Rows are written as they are decoded, so a long file needs little memory.
    What came from a file before it turned out to be broken is left out later.
    """
    key = files.columns[0]
    schema = f"{key} bigint, reason string, {columns}"
    names = files.sparkSession.createDataFrame([], schema).columns

    def rows(file: dict) -> Iterator[tuple]:
        try:
            for row in decode(file):
                yield file[key], None, *row
        except _UNREADABLE as e:
            yield file[key], f"{type(e).__name__}: {e}", *[None] * (len(names) - 2)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file in batch.to_dict("records"):
                decoded = rows(file)
                while held := list(islice(decoded, _CHUNK)):
                    yield pd.DataFrame(held, columns=names, dtype=object)

    base = run_dir(files.sparkSession, name)
    files.mapInPandas(run, schema).write.parquet(f"{base}/decoded")
    decoded = files.sparkSession.read.schema(schema).parquet(f"{base}/decoded")
    decoded.where("reason is not null").select(key, "reason").write.parquet(f"{base}/quarantine")
    broken = files.sparkSession.read.parquet(f"{base}/quarantine").select(key)
    return decoded.drop("reason").join(broken, key, "left_anti")


def _double(value: float | None) -> float | None:
    return None if value is None else float(value)


def _content(file: dict, column: str = "content") -> bytes:
    if file[column] is None:
        raise ValueError(f"no {column}")
    return bytes(file[column])


def _files(spark: SparkSession, root: str, folder: str) -> DataFrame:
    return spark.read.parquet(f"{root}/delivered_files.parquet").where(F.col("folder") == folder).select("file_id", "file_name", "content")


def load_workbook_files(spark: SparkSession, root: str) -> DataFrame:
    """Count rows of every sheet of every delivered camera workbook, columns found by their headers."""

    def decode(file: dict) -> Iterator[tuple]:
        for row in decode_workbook(_content(file)):
            yield file["file_name"], *row

    rows = _load(_files(spark, root, "raw_volume"), "workbook_files", decode, "workbook string, sheet string, row_no int, cells map<string,string>")
    return rows.select("file_id", "workbook", "sheet", "row_no", *typed_counts(WORKBOOK_HEADERS))


def load_emission_files(spark: SparkSession, root: str) -> DataFrame:
    """Hourly NOx per road from the delivered GB18030 text files, columns found by their headers."""

    def decode(file: dict) -> Iterator[tuple]:
        lines = csv.reader(io.StringIO(_content(file).decode("gb18030"), newline=""))
        header = next(lines, [])
        missing = [h for h in EMISSION_HEADERS if h not in header]
        if missing:
            raise ValueError(f"no column {', '.join(missing)}")
        places = [header.index(h) for h in EMISSION_HEADERS]
        for line in lines:
            if line:
                yield tuple(line[i] or None if i < len(line) else None for i in places)

    rows = _load(_files(spark, root, "nox"), "emission_files", decode, ", ".join(f"{c} string" for c, _ in EMISSION_HEADERS.values()))
    return rows.select("file_id", *[F.col(c).try_cast(t).alias(c) for c, t in EMISSION_HEADERS.values()])


def load_camera_points(spark: SparkSession, root: str) -> DataFrame:
    """Camera name, direction, review status and position of every feature of the delivered GeoJSON files."""

    def decode(file: dict) -> Iterator[tuple]:
        for i, feature in enumerate(json.loads(_content(file).decode("utf-8"))["features"], 1):
            properties, geometry = feature.get("properties") or {}, feature.get("geometry") or {}
            lng, lat = (geometry.get("coordinates") or (None, None))[:2]
            yield i, *(properties.get(k) for k in ("address", "direction", "状态")), _double(lng), _double(lat)

    return _load(_files(spark, root, "points"), "camera_points", decode,
                 "feature_no int, camera_name string, direction string, status string, lng double, lat double")


def _layers(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return spark.read.parquet(f"{root}/layer_files.parquet").where(F.col("kind") == kind).select("layer_id", "shp", "dbf", "cpg")


def _records(file: dict) -> Iterator[tuple]:
    return enumerate(decode_layer(_content(file, "shp"), _content(file, "dbf"), file["cpg"] or "utf-8"), 1)


def load_road_shapefiles(spark: SparkSession, root: str) -> DataFrame:
    """Road lines with name, class and speed limit from all delivered road shapefiles."""

    def decode(file: dict) -> Iterator[tuple]:
        for i, (values, lines) in _records(file):
            yield i, values["OBJECTID"], values["PathName"], values["RoadClass"], _double(values["SpeedLimit"]), lines

    return _load(_layers(spark, root, "roads"), "road_shapefiles", decode,
                 "record_no int, road_id bigint, road_name string, road_class string, speed_limit double, geometry array<array<struct<x:double,y:double>>>")


def load_region_shapefiles(spark: SparkSession, root: str) -> DataFrame:
    """District polygons, with holes and detached parts, from all delivered district shapefiles."""

    def decode(file: dict) -> Iterator[tuple]:
        for i, (values, polygons) in _records(file):
            yield i, values["县"], _double(values["Shape_Area"]), polygons

    return _load(_layers(spark, root, "areas"), "region_shapefiles", decode,
                 "record_no int, region_id string, shape_area double, geometry array<array<array<struct<x:double,y:double>>>>")
