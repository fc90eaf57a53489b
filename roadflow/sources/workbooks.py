"""Camera count workbooks (.xlsx) read as a Spark table.

Every sheet of every workbook in a folder is read.  Files are listed and
loaded by Spark's ``binaryFile`` source, so they are spread over the
executors; each task decodes its files with ``zipfile`` and an XML parser and
emits one row per data row: workbook name, sheet, row number and a map from
header text to cell text.  Naming, typing and date conversion then happen in
Spark expressions.  A workbook is decoded in one task, row by row, so a task
needs the memory of one packed file and its table of texts.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}

RAW_SCHEMA = "workbook string, sheet string, row_no int, cells map<string,string>, loaded_at timestamp"

# Header texts of the camera count export, per output column.
CAMERA_HEADERS = {
    "device_code": "设备编号",
    "camera_name": "卡口名称",
    "camera_direction": "卡口方向",
    "analysis_time": "分析时间",
    "small_plates": "小型汽车号牌",
    "large_plates": "大型汽车号牌",
    "other_plates": "其它号牌",
    "total_flow": "交通流量",
}


def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _cell_text(c, shared: list[str]) -> str | None:
    t = c.get("t")
    if t == "inlineStr":
        return "".join(x.text or "" for x in c.iter(f"{{{_NS['m']}}}t"))
    v = c.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    if t == "s":
        return shared[int(v.text)]
    return v.text


def _elements(archive: zipfile.ZipFile, path: str, inside: str, tag: str) -> Iterator[ET.Element]:
    """The elements `tag` within `inside` one after the other; none is kept once the next is asked for."""
    with archive.open(path) as stream:
        holder = None
        for event, element in ET.iterparse(stream, events=("start", "end")):
            if event == "start" and element.tag == f"{{{_NS['m']}}}{inside}":
                holder = element
            elif event == "end" and element.tag == f"{{{_NS['m']}}}{tag}":
                yield element
                holder.clear()


def _cells(row: ET.Element, shared: list[str]) -> dict[int, str | None]:
    """The cells of a row by column; a cell without a reference follows the one before."""
    cells, column = {}, -1
    for c in row.findall("m:c", _NS):
        column = _col_index(c.get("r")) if c.get("r") else column + 1
        cells[column] = _cell_text(c, shared)
    return cells


def decode_workbook(content: bytes) -> Iterator[tuple[str, int, dict[str, str | None]]]:
    """Yield (sheet, row_no, {header: text}) for every row below row 1 with a filled cell, in every sheet.

    Row 1 names the columns; cells of columns without a name are left out.  Rows
    are handed on as they are read, so the length of a sheet needs no memory;
    the workbook's table of texts is kept.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = ["".join(x.text or "" for x in si.iter(f"{{{_NS['m']}}}t")) for si in _elements(z, "xl/sharedStrings.xml", "sst", "si")]
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
        book = ET.fromstring(z.read("xl/workbook.xml"))
        for sheet in book.find("m:sheets", _NS).findall("m:sheet", _NS):
            target = targets[sheet.get(f"{{{_NS['r']}}}id")]
            path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
            header: dict[int, str] = {}
            row_no = 0
            for row in _elements(z, path, "sheetData", "row"):
                row_no = int(row.get("r") or row_no + 1)
                cells = _cells(row, shared)
                if row_no == 1:
                    header = {k: v.strip() for k, v in cells.items() if v and v.strip()}
                elif any(v is not None for v in cells.values()):
                    yield sheet.get("name"), row_no, {header[k]: v for k, v in cells.items() if k in header}


_BATCH_ROWS = 10_000


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content, mtime in zip(pdf["path"], pdf["content"], pdf["modificationTime"]):
            rows = ((posixpath.basename(path), *row, mtime) for row in decode_workbook(bytes(content)))
            while held := list(islice(rows, _BATCH_ROWS)):
                yield pd.DataFrame(held, columns=["workbook", "sheet", "row_no", "cells", "loaded_at"])


def scan_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Raw rows of every sheet of every workbook under a folder."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder))
    return files.select("path", "content", "modificationTime").mapInPandas(_decode_batches, RAW_SCHEMA)


def _excel_time(text: Column) -> Column:
    """A cell holding an Excel serial date or a date-time text, as a naive timestamp."""
    serial = text.try_cast("double")
    seconds = F.round(serial * F.lit(86400.0)).cast("long")
    from_serial = F.timestamp_add("SECOND", seconds, F.lit("1899-12-30 00:00:00").cast("timestamp_ntz"))
    naive = text.try_cast("timestamp_ntz")
    parsed = F.coalesce(F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")),
                        F.try_to_timestamp(text, F.lit("yyyy/M/d H:mm")),
                        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm")))
    return F.when(serial.isNotNull(), from_serial) \
        .otherwise(F.coalesce(naive, F.to_timestamp_ntz(F.date_format(parsed, "yyyy-MM-dd HH:mm:ss"))))


def typed_counts(headers: dict[str, str]) -> list[Column]:
    """The count columns from `cells`, by header text; counts that are not numbers become NULL."""

    def cell(col: str) -> Column:
        return F.try_element_at(F.col("cells"), F.lit(headers[col]))

    texts = [cell(c).alias(c) for c in ("device_code", "camera_name", "camera_direction")]
    counts = [cell(c).try_cast("double").cast("long").alias(c) for c in ("small_plates", "large_plates", "other_plates", "total_flow")]
    return [*texts, _excel_time(cell("analysis_time")).alias("analysis_time"), *counts]


def camera_counts_from_workbooks(spark: SparkSession, folder: str, headers: dict[str, str] = CAMERA_HEADERS) -> DataFrame:
    """Workbook rows in the camera_counts schema."""
    return scan_workbooks(spark, folder).select(
        "workbook", "sheet", "row_no", *typed_counts(headers),
        F.to_timestamp_ntz(F.date_format("loaded_at", "yyyy-MM-dd HH:mm:ss")).alias("loaded_at"),
    )
