"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint has 64 bits.  Cut into eight blocks of eight bits, two
fingerprints that differ in at most four bits agree in at least four whole
blocks.  So every choice of four blocks gives a table key, and each pair to be
linked shares one of them: joining on the keys and checking the bits finds all
links.

Within a key, each fingerprint is first compared with the smallest one.  What
this leaves in different groups is then searched key by key for links between
the groups, of which only as many are given as join them.  If more than 2^16
fingerprints share a key, the bits left free are cut into eight blocks in turn,
which leaves at most 2^16 per key and again loses no link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roadflow.llm.components import components
from roadflow.llm.tables import written
from roadflow.llm.words import LOWER, slices, word_lists

SEED = 42
BLOCKS, MAX_BITS = 8, 4
#: More fingerprints with one key than this are dealt to finer keys.
CROWDED = 1 << 16


def _masks(blocks: list[int]) -> list[int]:
    """The bits of every choice of so many blocks that two close fingerprints agree in one of them."""
    return [sum(chosen) for chosen in combinations(blocks, len(blocks) - MAX_BITS)]


def _cut(bits: int) -> list[int]:
    """The bits that are set in `bits`, in eight blocks of equal size."""
    places = [1 << i for i in range(64) if bits >> i & 1]
    size = len(places) // BLOCKS
    return [sum(places[i : i + size]) for i in range(0, len(places), size)]


MASKS = _masks(_cut((1 << 64) - 1))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """The bits that are set in the hashes of over half of a text's shingles, repeats included."""
    ones, n, held = np.zeros(64, np.int64), 0, []
    for words in word_lists(text.translate(LOWER.tobytes())):
        held = held[1 - shingle_words:] + words if shingle_words > 1 else words
        shingles = map(b" ".join, zip(*[held[i:] for i in range(shingle_words)]))
        hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(hashes)
    if not n:
        return xxh64_intdigest(b" ".join(held), SEED) if held else 0
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per row of `docs`: doc_id and fp, the fingerprint as a signed number."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [text_fingerprint(t or b"", shingle_words) for t in part["text"].cast(pa.large_binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, fp long")


def _differing(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def shared_keys(fps: DataFrame) -> DataFrame:
    """The keys that several fingerprints (fp) share: mask, bits, fp, with `first`, the smallest one, and `n` of them."""
    keys = F.array(*[F.col("fp").bitwiseAND(F.lit(_signed(m))) for m in MASKS])
    same = Window.partitionBy("mask", "bits")
    return fps.select("fp", F.posexplode(keys).alias("mask", "bits")) \
        .select("mask", "bits", "fp", F.min("fp").over(same).alias("first"), F.count("*").over(same).alias("n")).where("n > 1")


def finer_keys(members: DataFrame) -> DataFrame:
    """Every fingerprint of some keys under all keys that fix half of the bits left free, too."""
    every = (1 << 64) - 1
    finer = [(i, _signed(m | more)) for i, m in enumerate(MASKS) for more in _masks(_cut(every ^ m))]
    masks = members.sparkSession.createDataFrame(finer, "mask int, finer long")
    return members.join(F.broadcast(masks), "mask").withColumn("bits", F.col("fp").bitwiseAND(F.col("finer"))) \
        .select(F.hash("mask", "finer").alias("mask"), "bits", "fp", "component")


def joining_links(table: pa.Table) -> pa.Table:
    """Links between the groups of one key, as few as join all that have close fingerprints: u, v."""
    fps = table["fp"].to_numpy().view(np.uint64)
    _, groups, sizes = np.unique(table["component"].to_numpy(), return_inverse=True, return_counts=True)
    links = []
    # Of two groups to be joined, one is not the largest.
    for i in np.flatnonzero(groups != np.argmax(sizes)).tolist():
        near = np.flatnonzero((np.bitwise_count(fps ^ fps[i]) <= MAX_BITS) & (groups != groups[i]))
        if len(near):
            joined, at = np.unique(groups[near], return_index=True)
            links += [(i, j) for j in near[at].tolist()]
            groups[np.isin(groups, joined)] = groups[i]
    u, v = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"u": table["fp"].combine_chunks().take(pa.array(u)), "v": table["fp"].combine_chunks().take(pa.array(v))})


def linked_fingerprints(fps: DataFrame) -> DataFrame:
    """Groups of different fingerprints (fp) that links of at most four differing bits lead to: node, component."""
    members = written(shared_keys(fps), "fingerprint_keys")
    near = members.where((F.col("fp") != F.col("first")) & (_differing(F.col("fp"), F.col("first")) <= MAX_BITS))
    groups = written(components(near.select(F.col("fp").alias("u"), F.col("first").alias("v"))), "fingerprint_groups")
    grouped = members.where("n > 2").join(groups, F.col("fp") == F.col("node"), "left").select("mask", "bits", "fp", "n", F.coalesce("component", "fp").alias("component"))
    same = Window.partitionBy("mask", "bits")
    apart = grouped.withColumns({"least": F.min("component").over(same), "most": F.max("component").over(same)}).where("least < most")
    apart = written(apart.select("mask", "bits", "fp", "n", "component"), "open_keys")
    ready = apart.where(F.col("n") <= CROWDED).select("mask", "bits", "fp", "component").unionByName(finer_keys(apart.where(F.col("n") > CROWDED)))
    links = ready.groupBy("mask", "bits").applyInArrow(joining_links, "u long, v long")
    return components(links.unionByName(groups.select(F.col("node").alias("u"), F.col("component").alias("v"))))


def simhash_groups(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Groups of documents with close fingerprints: doc_id, fingerprint, component_id.

    Documents are linked if their fingerprints differ in at most four bits;
    `component_id` is the smallest doc_id that links lead to.  A fingerprint is
    given as 16 hexadecimal digits.

    A text with fewer than `shingle_words` words has one shingle, all its words.
    Texts that are null or have no words have the fingerprint zero and are linked
    like any other.  Rows without a doc_id are linked, too, but give no group its
    id; a group of them alone has none.  Repeated rows stay.  An empty table gives
    an empty result.  Columns other than doc_id and text are not read.
    """
    signed = written(fingerprints(docs, shingle_words), "fingerprints")
    fps = written(signed.groupBy("fp").agg(F.min("doc_id").alias("doc_id")), "distinct_fingerprints")
    groups = written(linked_fingerprints(fps.select("fp")), "groups")
    linked = fps.join(groups, F.col("fp") == F.col("node")).select("fp", "doc_id", "component")
    least = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = linked.join(least, "component").select("fp", "component_id") \
        .unionByName(fps.join(groups, F.col("fp") == F.col("node"), "left_anti").select("fp", F.col("doc_id").alias("component_id")))
    return signed.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_simhashes(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents from shingles of four words, and the groups that they form."""
    return simhash_groups(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=4)
