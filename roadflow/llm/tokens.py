"""Token ids in binary blocks of compressed byte planes.

`write_tokens` encodes documents in the order of their ids and appends an end
id to each.  The stream of ids is cut into shards, and each shard into blocks
of `BLOCK_IDS` ids.  A block is transposed: all lowest bytes of its ids, then
all second bytes and so on, each plane compressed with zstandard on its own, so
that planes of equal bytes shrink to nothing.  The files are a Parquet table
`blocks`, one row per block:

    shard, block      place in the stream
    start             ids of the shard before this block
    planes            the four compressed planes
    doc_ids           the documents with ids in this block, in order
    doc_starts        ids of the shard before each of these documents
    doc_parts         how many ids of each document this block holds
    doc_places        which document of the shard each one is

and a table `shards`, the chunk index: shard, start, n_ids, where `start`
counts the ids of all shards before.  Blocks can be read alone and in any order.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from roadflow.llm.words import slices, utf8
from roadflow.session import run_dir

BLOCK_IDS = 1 << 16
#: About how many words a process keeps at hand with their ids, the first that it meets; they take about 30 megabytes.
KNOWN_WORDS = 200_000
#: Bytes of text encoded at once.
SLICE_BYTES = 1 << 20

BLOCKS = ("shard int, block int, start long, planes array<binary>, doc_ids array<long>, doc_starts array<long>, "
          "doc_parts array<long>, doc_places array<long>")
PIECES = "shard long, doc_place long, doc_id long, doc_start long, block long, ids array<long>"
DIGESTS = "shard long, doc_place long, doc_id long, doc_start long, block long, n_ids long, crc long"


_VISIBLE, _LEADS, _LETTERS, _SIGNS = np.zeros((4, 256), dtype=bool)
_VISIBLE[33:127] = True
_LEADS[[*range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True  # first bytes of characters that can't be white space
_LETTERS[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = True
_SIGNS[[*b".,;:!?\n"]] = True


def word_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts (their bytes and the offsets of the rows) can be cut without changing their ids, from 0 to the end.

    A byte-level BPE tokenizer splits a text before it merges anything: always
    before a single blank between two characters that aren't white space, and
    between a letter and a sign or line end.
    """
    cut = np.zeros(len(data) + 1, dtype=bool)
    if len(data) > 2:
        before = _VISIBLE[data]  # whether a character that isn't white space ends here
        inner = (data & 0xC0) == 0x80
        before[1:] |= inner[1:] & _LEADS[data[:-1]] & (data[:-1] < 0xE0)
        before[2:] |= inner[2:] & inner[1:-1] & _LEADS[data[:-2]]
        cut[1:-2] = (data[1:-1] == 0x20) & before[:-2] & (_VISIBLE | _LEADS)[data[2:]]
    cut[1:-1] |= _LETTERS[data[:-1]] & _SIGNS[data[1:]]
    cut[offsets] = True
    return np.flatnonzero(cut)


class WordwiseEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each different word once, and remembers the ids of words."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.begins_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.begins_word[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True  # stands for a blank
        self.known: dict[bytes, int] = {}
        self.ids, self.bounds = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _codes(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(c.ids, dtype="<u4") for c in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of words that begin with their only white space, and how many each has.

        Many words in a row take half the time of as many single ones.  Only the
        first id of each begins with a blank.
        """
        rows = [b"".join(words[i : i + 64]).decode() for i in range(0, len(words), 64)]
        ids = np.concatenate([np.zeros(0, "<u4"), *self._codes(rows)])
        return ids, np.diff(np.append(np.flatnonzero(self.begins_word[ids]), len(ids)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets of the texts; null is empty."""
        data, offsets = utf8(texts)
        cuts = word_cuts(data, offsets)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
        names = pieces.dictionary.to_pylist()
        places = np.fromiter(map(self.known.get, names, repeat(-1)), np.int64, len(names))
        words, others = [], []
        for i in np.flatnonzero(places < 0).tolist():
            name = names[i]
            (words if b" " + name.strip() == name and len(name.split()) == 1 and b"<" not in name and len(name) < 32 else others).append(i)
        ids, sizes = self._words([names[i] for i in words])
        codes = self._codes([names[i].decode() for i in others])
        bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(np.concatenate([sizes, [len(c) for c in codes]]), dtype=np.int64)])
        places[words + others] = np.arange(len(self.bounds) - 1, len(bounds) - 1)
        all_ids = np.concatenate([self.ids, ids, *codes])
        if len(self.known) < KNOWN_WORDS:
            self.known.update((names[i], int(places[i])) for i in words)
            self.bounds = bounds[: len(self.bounds) + len(words)]
            self.ids = all_ids[: self.bounds[-1]]
        used = places[pieces.indices.to_numpy()]
        sizes = np.diff(bounds)[used]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return all_ids[np.repeat(bounds[used] - ends[:-1], sizes) + np.arange(ends[-1])], ends[np.searchsorted(cuts, offsets)]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordwiseEncoder:
    """One encoder for all tasks that a Python process works on."""
    return WordwiseEncoder(tokenizer_json)


def pack(ids: np.ndarray) -> list[bytes]:
    """The byte planes of little-endian 32-bit ids, lowest first, each compressed."""
    planes = np.ascontiguousarray(ids.view(np.uint8).reshape(-1, 4).T)
    press = zstandard.ZstdCompressor(level=3)
    return [press.compress(p.tobytes()) for p in planes]


def unpack(planes: list[bytes]) -> np.ndarray:
    """The ids of a packed block."""
    spread = zstandard.ZstdDecompressor()
    return np.ascontiguousarray(np.stack([np.frombuffer(spread.decompress(p), np.uint8) for p in planes], axis=1)).view("<u4").ravel()


def _blocks(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """The blocks of one shard, from its documents in order."""
    encoder, end = _encoder(tokenizer), np.array([end_id], dtype="<u4").tobytes()
    shard = TaskContext.get().partitionId()
    held, start, block = bytearray(), 0, 0
    docs: list[list[int]] = []  # id, start, ids in the open block, place
    place = total = 0

    def close(n: int) -> pa.RecordBatch:
        nonlocal start, block
        row = {"shard": shard, "block": block, "start": start, "planes": pack(np.frombuffer(bytes(held[: 4 * n]), dtype="<u4")),
               **{name: [d[i] for d in docs] for i, name in enumerate(("doc_ids", "doc_starts", "doc_parts", "doc_places"))}}
        del held[: 4 * n]
        start, block = start + n, block + 1
        return pa.RecordBatch.from_pylist([row], schema=BLOCK_SCHEMA)

    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            ids, bounds = encoder.encode(part["text"])
            for doc_id, first, last in zip(part["doc_id"].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                held += ids[first:last].tobytes() + end
                left = last - first + 1
                begun = total
                total += left
                while left:
                    taken = min(left, start + BLOCK_IDS - (total - left))
                    docs.append([doc_id, begun, taken, place])
                    left -= taken
                    if total - left == start + BLOCK_IDS:
                        yield close(BLOCK_IDS)
                        docs = []
                place += 1
    if held:
        yield close(len(held) // 4)


LONGS = pa.list_(pa.int64())
BLOCK_SCHEMA = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("planes", pa.list_(pa.binary())),
                          ("doc_ids", LONGS), ("doc_starts", LONGS), ("doc_parts", LONGS), ("doc_places", LONGS)])


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Write the ids of all documents to `path`, in ascending doc_id order, nulls first.

    A null or empty text has the end id alone.  Rows that repeat a doc_id are
    kept, ordered by their text.  An empty table gives empty files.  Columns
    other than doc_id and text are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    shards = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards.mapInArrow(lambda batches: _blocks(batches, tokenizer.value, end_id), BLOCKS) \
        .write.option("compression", "none").parquet(f"{path}/blocks")
    parts = docs.sparkSession.read.schema(BLOCKS).parquet(f"{path}/blocks")
    parts = parts.groupBy("shard").agg(F.sum(F.aggregate("doc_parts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n_ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    parts.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"), "n_ids").write.parquet(f"{path}/shards")


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """shard, place, doc_id, start, block and ids of every document part in some blocks."""
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            ids, at = unpack(row["planes"]), 0
            for doc_id, start, n, place in zip(row["doc_ids"], row["doc_starts"], row["doc_parts"], row["doc_places"]):
                yield row["shard"], place, doc_id, start, row["block"], ids[at : at + n]
                at += n


def _batches(rows: Iterator[tuple], columns: str, size: int) -> Iterator[pa.RecordBatch]:
    """Record batches of `size` rows with these columns, all whole numbers or lists of them."""
    schema = pa.schema([(name, LONGS if kind.startswith("array") else pa.int64()) for name, kind in map(str.split, columns.split(", "))])
    while held := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _placed(spark: SparkSession, path: str, parts: DataFrame) -> DataFrame:
    """Turn shard-relative starts into starts in the whole stream; the index has one row per shard."""
    index = spark.read.parquet(f"{path}/shards").select("shard", F.col("start").alias("shard_start"))
    return parts.join(index, "shard").withColumn("start", F.col("shard_start") + F.col("doc_start"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The ids in the files: doc_id, start, block, ids.  A document that crosses blocks has a row for each."""
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    parts = blocks.mapInArrow(lambda b: _batches(((*r[:5], r[5].astype(np.int64)) for r in _pieces(b)), PIECES, 256), PIECES)
    return _placed(spark, path, parts).select("doc_id", "start", "block", "ids")


def join_crc(first: int, second: int, length: int) -> int:
    """The crc32 of two strings in a row, from their own and the length of the second."""
    zeros = bytes(length)
    return zlib.crc32(zeros, first) ^ zlib.crc32(zeros) ^ second


@F.arrow_udf(LongType())
def joined_crc(parts: pa.Array) -> pa.Array:
    """The crc32 of documents from those of their parts, as arrays of (block, ids, crc) in order."""
    out = []
    for doc in parts.to_pylist():
        crc = doc[0]["crc"]
        for p in doc[1:]:
            crc = join_crc(crc, p["crc"], 4 * p["n_ids"])
        out.append(crc)
    return pa.array(out, pa.int64())


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Start, number and crc32 of the ids of every document in the files: doc_id, start, n_tokens, ids_crc32."""
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    parts = blocks.mapInArrow(lambda b: _batches(((*r[:5], len(r[5]), zlib.crc32(r[5].tobytes())) for r in _pieces(b)), DIGESTS, 8192), DIGESTS)
    docs = parts.groupBy("shard", "doc_place", "doc_id", "doc_start") \
        .agg(F.array_sort(F.collect_list(F.struct("block", "n_ids", "crc"))).alias("parts"), F.sum("n_ids").alias("n_tokens"))
    return _placed(spark, path, docs).select("doc_id", "start", "n_tokens", joined_crc("parts").alias("ids_crc32"))


def write_and_digest(docs: DataFrame, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Write the ids of all documents below the session's work folder and return what the files hold of each."""
    path = run_dir(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer_file, end_id)
    return token_digests(docs.sparkSession, path)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, number and checksum of every document's ids, read back from the token files written for them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return write_and_digest(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
