"""Reading large GeoJSON files with many tasks.

A FeatureCollection is one JSON value, often on one line, so lines don't divide
it.  Spark's text source cuts it at every closing brace instead and deals out
the file by byte ranges.  What a range begins in, a text or an object, depends
on all before it.  So a first pass notes what each range does to that state,
for both ways it can begin; adding these up, one small row per range, gives
every range its true beginning, and a second pass cuts out the features.  A
feature that reaches over several ranges is put together from its parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ESCAPED = re.compile(r"\\.", re.S)
_MARK = re.compile(r'\\.|["{]', re.S)
_COLLECTION = re.compile(r'"type"\s*:\s*"FeatureCollection"')


def _after(text: str, quoted: bool) -> tuple[bool, int]:
    """Whether a text is open after this piece and its closing brace, and how many objects it opened less those closed."""
    parts = (_ESCAPED.sub("", text) if "\\" in text else text).split('"')
    opened = sum(p.count("{") for p in parts[quoted::2])
    still = quoted ^ (len(parts) % 2 == 0)
    return still, opened - (not still)


def _opening(text: str, quoted: bool, nth: int) -> int:
    """The place of the nth opening brace outside texts."""
    for m in _MARK.finditer(text):
        if m[0] == '"':
            quoted = not quoted
        elif m[0] == "{" and not quoted:
            nth -= 1
            if not nth:
                return m.start()
    return len(text)


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, Iterator[str]]]:
    """The pieces of each byte range, in order: file, first byte, pieces."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("file", "start", "value"))))
    held = next(rows, None)
    while held:
        file, start, _ = held

        def pieces() -> Iterator[str]:
            nonlocal held
            while held and held[:2] == (file, start):
                text = held[2]
                held = next(rows, None)
                yield text

        yield file, start, pieces()


RANGES = "file string, start long, quoted boolean, open_text boolean, depth int, least int, collection boolean"


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each byte range and both ways it can begin: how it ends, and the change and the least of the depth."""
    for file, start, pieces in _ranges(batches):
        ways, collection = {False: [False, 0, 0], True: [True, 0, 0]}, False
        for text in pieces:
            collection = collection or _COLLECTION.search(text) is not None
            for way in ways.values():
                way[0], change = _after(text, way[0])
                way[1] += change
                way[2] = min(way[1], way[2])
        yield pa.RecordBatch.from_pylist([{"file": file, "start": start, "quoted": q, "open_text": w[0], "depth": w[1], "least": w[2], "collection": collection}
                                          for q, w in ways.items()], schema=_SUMMARY)


_SUMMARY = pa.schema([("file", pa.string()), ("start", pa.int64()), ("quoted", pa.bool_()), ("open_text", pa.bool_()), ("depth", pa.int32()),
                      ("least", pa.int32()), ("collection", pa.bool_())])


def _beginnings(summaries: list) -> dict[tuple[str, int], tuple[bool, int, int, int]]:
    """For each byte range: is a text open, depth, depth inside a feature, first byte of the range where the open feature begins."""
    levels: dict[str, int] = {}
    for r in summaries:
        levels[r["file"]] = max(levels.get(r["file"], 1), 1 + r["collection"])
    out, before = {}, None
    ways = {(r["file"], r["start"], r["quoted"]): r for r in summaries}
    for file, start in sorted({w[:2] for w in ways}):
        level = levels[file]
        if before is None or before[0] != file:
            before = file, False, 0, start
        _, quoted, depth, owner = before
        out[file, start] = quoted, depth, level, owner
        r = ways[file, start, quoted]
        if depth < level or depth + r["least"] < level:
            owner = start
        before = file, r["open_text"], depth + r["depth"], owner
    return out


def feature_texts(spark: SparkSession, path: str) -> DataFrame:
    """The JSON text of every feature in FeatureCollection files or in files with one feature per line: file, feature."""
    raw = spark.read.option("lineSep", "}").text(path).select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
    # Two rows per byte range of a file.
    begins = _beginnings(raw.mapInArrow(_summaries, RANGES).collect())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, start, pieces in _ranges(batches):
            quoted, depth, level, owner = begins[file, start]
            held, found = [], []
            for text in pieces:
                was_quoted, was_depth = quoted, depth
                quoted, change = _after(text, quoted)
                depth += change
                if was_depth < level:
                    if depth + (not quoted) < level:
                        continue  # between features
                    text, owner = text[_opening(text, was_quoted, level - was_depth):], start
                held.append(text + "}")
                if depth < level and not quoted:
                    found.append((file, owner, start, "".join(held), owner == start))
                    held = []
                if len(found) == 1000:
                    yield _rows(found)
                    found = []
            if held:
                found.append((file, owner, start, "".join(held), False))
            if found:
                yield _rows(found)

    parts = raw.mapInArrow(cut, "file string, owner long, start long, text string, whole boolean")
    joined = parts.where("not whole").groupBy("file", "owner").agg(F.array_sort(F.collect_list(F.struct("start", "text"))).alias("parts")) \
        .select("file", F.array_join("parts.text", "").alias("feature"))
    return parts.where("whole").select("file", F.col("text").alias("feature")).unionByName(joined)


def _rows(found: list[tuple]) -> pa.RecordBatch:
    columns = dict(zip(("file", "owner", "start", "text", "whole"), zip(*found)))
    return pa.RecordBatch.from_pydict(columns)
