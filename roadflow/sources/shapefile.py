"""Shapefile layers (.shp / .shx / .dbf / .cpg) read as a Spark data source.

The reader splits a layer into record ranges using the ``.shx`` index, so
each Spark task seeks straight to its own records in ``.shp`` and ``.dbf``
and no task reads the whole layer.  Attributes are decoded with the code page
named in ``.cpg`` (UTF-8 when absent).  Points, poly-lines and polygons map
to the nested coordinate arrays used throughout roadflow: a point is
``struct<x, y>``, a line is parts of vertices, and a polygon layer row is a
list of polygons, each a shell followed by its holes.

Usage::

    register(spark)
    roads = spark.read.format("shapefile").option("path", "/data/roads.shp").load()

Files are opened with Python's file API, so the path must be visible to every
executor (a shared or mounted file system).
"""

from __future__ import annotations

import io
import os
import struct

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

_POINT = "struct<x:double,y:double>"
_GEOMETRY_TYPES = {1: _POINT, 3: f"array<array<{_POINT}>>", 5: f"array<array<array<{_POINT}>>>"}


def _stem(path: str) -> str:
    return path[:-4] if path.lower().endswith(".shp") else path


def _dbf_fields(f, encoding: str = "utf-8") -> tuple[int, int, list[tuple[str, str, int, int]]]:
    head = f.read(32)
    n_records, header_len, record_len = struct.unpack("<IHH", head[4:12])
    fields = []
    while True:
        d = f.read(32)
        if not d or d[0] == 0x0D:
            break
        name = d[:11].split(b"\x00")[0].decode(encoding, "replace")
        fields.append((name, chr(d[11]), d[16], d[17]))
    return header_len, record_len, fields


def _spark_type(kind: str, decimals: int) -> str:
    if kind in "NF":
        return "bigint" if (kind == "N" and decimals == 0) else "double"
    if kind == "L":
        return "boolean"
    return "string"


def _parse_value(raw: bytes, kind: str, decimals: int, encoding: str):
    text = raw.decode(encoding, "replace").strip(" \x00")
    if kind in "NF":
        if not text or set(text) <= {"*"}:
            return None
        try:
            return int(text) if (kind == "N" and decimals == 0) else float(text)
        except ValueError:
            return None
    if kind == "L":
        return {"T": True, "Y": True, "F": False, "N": False}.get(text.upper()[:1])
    return raw.decode(encoding, "replace").rstrip(" \x00") if text else None


def _signed_area(ring) -> float:
    s = 0.0
    for (x0, y0), (x1, y1) in zip(ring[:-1], ring[1:]):
        s += x0 * y1 - x1 * y0
    return s / 2.0


def _inside(pt, ring) -> bool:
    x, y = pt
    c = False
    for (x0, y0), (x1, y1) in zip(ring[:-1], ring[1:]):
        if (y0 > y) != (y1 > y) and x < x0 + (y - y0) * (x1 - x0) / (y1 - y0):
            c = not c
    return c


def _polygons(parts):
    """Shells are clockwise rings; each counter-clockwise hole joins the shell that holds it."""
    polys: list[list] = []
    holes = []
    for ring in parts:
        (polys.append([ring]) if _signed_area(ring) <= 0 else holes.append(ring))
    for hole in holes:
        around = [p for p in polys if _inside(hole[0], p[0])]
        owner = min(around, key=lambda p: abs(_signed_area(p[0])), default=polys[-1] if polys else None)
        if owner is None:
            polys.append([hole])
        else:
            owner.append(hole)
    return [[[{"x": x, "y": y} for x, y in ring] for ring in poly] for poly in polys]


def _shape(content: bytes, shape_type: int):
    kind = struct.unpack("<i", content[:4])[0]
    if kind == 0:
        return None
    if kind == 1:
        x, y = struct.unpack("<2d", content[4:20])
        return {"x": x, "y": y}
    n_parts, n_points = struct.unpack("<2i", content[36:44])
    starts = list(struct.unpack(f"<{n_parts}i", content[44:44 + 4 * n_parts]))
    off = 44 + 4 * n_parts
    coords = struct.unpack(f"<{2 * n_points}d", content[off:off + 16 * n_points])
    pts = list(zip(coords[0::2], coords[1::2]))
    parts = [pts[a:b] for a, b in zip(starts, starts[1:] + [n_points])]
    if shape_type == 5:
        return _polygons(parts)
    return [[{"x": x, "y": y} for x, y in part] for part in parts]


def _record_values(record: bytes, fields, encoding: str) -> list:
    values, pos = [], 1
    for _name, kind, size, decimals in fields:
        values.append(_parse_value(record[pos:pos + size], kind, decimals, encoding))
        pos += size
    return values


def decode_layer(shp: bytes, dbf: bytes, encoding: str):
    """Yield (attributes by name, geometry) for every record of a shapefile held in memory.

    Raises ValueError if either file is shorter than its header says.
    """
    if len(shp) < 100 or len(shp) < 2 * int.from_bytes(shp[24:28], "big"):
        raise ValueError("shp is cut short")
    if len(dbf) < 32:
        raise ValueError("dbf is cut short")
    header_len, record_len, fields = _dbf_fields(io.BytesIO(dbf), encoding)
    if len(dbf) < header_len + int.from_bytes(dbf[4:8], "little") * record_len:
        raise ValueError("dbf is cut short")
    shape_type, at, row = int.from_bytes(shp[32:36], "little"), 100, header_len
    try:
        while at + 8 <= len(shp):
            size = 2 * int.from_bytes(shp[at + 4:at + 8], "big")
            values = _record_values(dbf[row:row + record_len], fields, encoding)
            yield dict(zip([f[0] for f in fields], values)), _shape(shp[at + 8:at + 8 + size], shape_type)
            at, row = at + 8 + size, row + record_len
    except struct.error as e:
        raise ValueError(f"shp is damaged: {e}") from e


class _Range(InputPartition):
    def __init__(self, start: int, end: int):
        self.start, self.end = start, end


class _Reader(DataSourceReader):
    def __init__(self, stem: str, per_partition: int, encoding: str, shape_type: int, fields):
        self.stem, self.per_partition, self.encoding = stem, per_partition, encoding
        self.shape_type, self.fields = shape_type, fields

    def partitions(self):
        n = (os.path.getsize(self.stem + ".shx") - 100) // 8
        return [_Range(a, min(a + self.per_partition, n)) for a in range(0, n, self.per_partition)] or [_Range(0, 0)]

    def read(self, partition: _Range):
        with open(self.stem + ".shx", "rb") as shx, open(self.stem + ".shp", "rb") as shp, \
                open(self.stem + ".dbf", "rb") as dbf:
            header_len, record_len, fields = _dbf_fields(dbf)
            shx.seek(100 + 8 * partition.start)
            index = shx.read(8 * (partition.end - partition.start))
            for k in range(partition.end - partition.start):
                offset, length = struct.unpack(">2i", index[8 * k:8 * k + 8])
                shp.seek(2 * offset + 8)
                geom = _shape(shp.read(2 * length), self.shape_type)
                dbf.seek(header_len + (partition.start + k) * record_len)
                rec = dbf.read(record_len)
                yield (*_record_values(rec, fields, self.encoding), geom)


class ShapefileDataSource(DataSource):
    """``spark.read.format("shapefile")``; options: path, records_per_partition."""

    @classmethod
    def name(cls) -> str:
        return "shapefile"

    def _layer(self):
        stem = _stem(self.options["path"])
        with open(stem + ".shp", "rb") as f:
            shape_type = struct.unpack("<i", f.read(36)[32:36])[0]
        encoding = "utf-8"
        if os.path.exists(stem + ".cpg"):
            encoding = open(stem + ".cpg", encoding="ascii").read().strip() or "utf-8"
        with open(stem + ".dbf", "rb") as f:
            _, _, fields = _dbf_fields(f, encoding)
        return stem, shape_type, fields, encoding

    def schema(self) -> str:
        _, shape_type, fields, _ = self._layer()
        cols = [f"`{name}` {_spark_type(kind, dec)}" for name, kind, _, dec in fields]
        return ", ".join(cols + [f"geometry {_GEOMETRY_TYPES[shape_type]}"])

    def reader(self, schema) -> DataSourceReader:
        stem, shape_type, fields, encoding = self._layer()
        per = int(self.options.get("records_per_partition", "50000"))
        return _Reader(stem, per, encoding, shape_type, fields)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(ShapefileDataSource)


def read_projection(path: str) -> str | None:
    """The layer's coordinate system text from ``.prj``, if present."""
    prj = _stem(path) + ".prj"
    return open(prj, encoding="utf-8").read() if os.path.exists(prj) else None
