"""Benchmark decontamination by the q-gram lemma.

A region of a text that lies within k edits of a benchmark passage of m
characters shares at least m - q + 1 - k*q of its q-grams, all on k + 1
neighbouring diagonals (place in the text minus place in the passage).  So
shared q-grams are counted in overlapping bands of diagonals, bands that reach
the bound are kept, and a banded alignment decides.

Texts are compared by character, lower-cased, every white-space character as a
blank.  Passages shorter than `EXACT_BELOW` characters have to stand in a text
exactly as they are.  Those shorter than one q-gram say nothing about where a
text comes from and are not searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.words import mix, slices, utf8

Q = 12
#: Edits allowed per character of a passage.
EDIT_RATE = 0.05
EXACT_BELOW = 3 * Q
#: Benchmark text searched in one pass over the documents; a larger benchmark takes several.
PASS_CHARS = 1 << 22
WINDOW = 1 << 18
TABLE_BITS = 22

MATCHES = "doc_id long, item_id long, start long, end long, edits int"

_STEP = [pow(0x9E3779B97F4A7C15, i, 2**64) for i in range(Q + 1)]


def _fold_table() -> np.ndarray:
    """Lower case of every character that has a single one, and a blank for white space."""
    table = np.arange(0x110000, dtype=np.uint32)
    for c in range(0x20000):
        s = chr(c)
        low = s.lower()
        table[c] = 32 if s.isspace() else ord(low) if len(low) == 1 else c
    return table


_FOLD: list[np.ndarray] = []


def characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Folded code points of UTF-8 texts and the offsets of the rows."""
    if not _FOLD:
        _FOLD.append(_fold_table())
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype="<u4")
    firsts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    return _FOLD[0][points], firsts


def qgrams(points: np.ndarray) -> np.ndarray:
    """The hash of the q characters from each place on, by doubling: 1, 2, 4, 8 and 8 + 4 characters."""
    one = points.astype(np.uint64) + np.uint64(1)
    two = one[:-1] + one[1:] * np.uint64(_STEP[1])
    four = two[:-2] + two[2:] * np.uint64(_STEP[2])
    eight = four[:-4] + four[4:] * np.uint64(_STEP[4])
    return mix(eight[:-4] + four[8:] * np.uint64(_STEP[8]))


class Passages:
    """The q-grams of some benchmark passages, ready to be looked up."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids, self.points = [], []
        for item_id, text in items:
            points, _ = characters(*utf8(pa.array([text])))
            if len(points) >= Q:
                self.ids.append(item_id)
                self.points.append(points)
        grams = [qgrams(p) for p in self.points]
        self.keys = np.concatenate([np.zeros(0, np.uint64), *grams])
        self.items = np.repeat(np.arange(len(grams)), [len(g) for g in grams]).astype(np.int64)
        self.places = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(g)) for g in grams]])
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.items, self.places = self.keys[order], self.items[order], self.places[order]
        self.seen = np.zeros(1 << TABLE_BITS, dtype=bool)
        self.seen[self.keys >> np.uint64(64 - TABLE_BITS)] = True
        lengths = np.array([len(p) for p in self.points], dtype=np.int64)
        self.edits = np.where(lengths < EXACT_BELOW, 0, np.floor(lengths * EDIT_RATE)).astype(np.int64)
        self.bound = lengths - Q + 1 - self.edits * Q

    def hits(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place in the text, passage and place in the passage of every shared q-gram."""
        found = []
        for at in range(0, max(len(points) - Q + 1, 0), WINDOW):
            grams = qgrams(points[at : at + WINDOW + Q - 1])
            places = np.flatnonzero(self.seen[grams >> np.uint64(64 - TABLE_BITS)])
            grams = grams[places]
            first, last = np.searchsorted(self.keys, grams), np.searchsorted(self.keys, grams, side="right")
            n = last - first
            which = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
            found.append((np.repeat(places + at, n), self.items[which], self.places[which]))
        return tuple(np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(3))

    def search(self, points: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Row, item id, start, end and edits of the passages in these texts, the best region of each."""
        places, items, offsets = self.hits(points)
        row = np.searchsorted(rows, places, side="right") - 1
        inside = places + Q <= rows[row + 1]  # not across two texts
        places, items, offsets, row = places[inside], items[inside], offsets[inside], row[inside]
        width = self.edits[items] + 1
        diagonals = places - offsets + int(max(map(len, self.points), default=0))
        band = diagonals // width
        keys = np.stack([np.concatenate([row, row]), np.concatenate([items, items]), np.concatenate([band, band - 1])])
        bands, counts = np.unique(keys, axis=1, return_counts=True)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for (r, item, b), n in zip(bands.T.tolist(), counts.tolist()):
            if n < self.bound[item] or best.get((r, item), (1,))[0] == 0:
                continue
            k, text = int(self.edits[item]), points[rows[r] : rows[r + 1]]
            low = b * (k + 1) - int(max(map(len, self.points))) - int(rows[r])
            match = align(self.points[item], text, low, low + 2 * k + 1, k)
            if match and match < best.get((r, item), (k + 1,)):
                best[r, item] = match
        for (r, item), (edits, start, end) in best.items():
            yield r, self.ids[item], start, end, edits


def align(passage: np.ndarray, text: np.ndarray, low: int, high: int, most: int) -> tuple[int, int, int] | None:
    """Fewest edits, start and end of a region of `text` within `most` edits of `passage`, or None.

    The region starts on a diagonal from `low` to `high`; the band leaves room
    for `most` more on either side.
    """
    low, high = low - most, high + most
    width, far = high - low + 1, np.int64(1) << 40
    padded = np.full(width + len(passage), 0xFFFFFFFF, dtype=np.uint32)  # the text from `low` on, with no character outside it
    a, b = max(low, 0), min(low + len(padded), len(text))
    if b > a:
        padded[a - low : b - low] = text[a:b]
    steps = np.arange(width, dtype=np.int64)
    # A cell holds edits and, in its lower half, the diagonal where its path began.
    edit = np.int64(1) << 32
    cost = steps.copy()
    outside = (steps + low < 0) | (steps + low > len(text))
    cost[outside] = far << 10
    for i, c in enumerate(passage):
        put = cost + np.where(padded[i : i + width] == c, 0, edit)
        put[:-1] = np.minimum(put[:-1], cost[1:] + edit)  # a character of the passage is missing
        cost = np.minimum.accumulate(put - steps * edit) + steps * edit  # characters of the text are extra
    end = int(np.argmin(cost))
    edits, start = int(cost[end] >> 32), int(cost[end] & 0xFFFFFFFF) + low
    return (edits, start, end + low + len(passage)) if edits <= most else None


def benchmark_passes(benchmark: DataFrame) -> Iterator[Passages]:
    """The benchmark's passages in parts of about PASS_CHARS characters, so that no broadcast grows with it."""
    held, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").orderBy("item_id", "text").toLocalIterator():
        held.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= PASS_CHARS:
            yield Passages(held)
            held, size = [], 0
    if held:
        yield Passages(held)


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in documents: doc_id, item_id, start, end, edits, a row for each pair.

    `start` and `end` count characters of the whole text; of several regions
    the one with the fewest edits, then the first, is given.  A null text
    holds nothing; null passages and those under Q characters are not searched.  Repeated rows
    of documents or passages give repeated matches; an empty table gives none.
    Other columns are not read.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], MATCHES)
    for passages in benchmark_passes(benchmark):
        shared = spark.sparkContext.broadcast(passages)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    points, rows = characters(*utf8(part["text"]))
                    matches = list(shared.value.search(points, rows))
                    if matches:
                        row, item, start, end, edits = zip(*matches)
                        yield pa.RecordBatch.from_arrays(
                            [part["doc_id"].take(pa.array(row)), pa.array(item, pa.int64()), pa.array(start, pa.int64()),
                             pa.array(end, pa.int64()), pa.array(edits, pa.int32())], ["doc_id", "item_id", "start", "end", "edits"])

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(search, MATCHES))
    return found


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in a document, with its place and edits."""
    return find_passages(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
