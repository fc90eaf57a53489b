"""Near-duplicate documents by MinHash with tensored bands.

Two small collections of `BANDS` bands hold `BAND_ROWS` minhashes each.  Every
band of the first joined with every band of the second is a table key, so 32
minhashes make 64 tables of four rows.  Two documents that share the fraction s
of their shingles meet in some table with probability
(1 - (1 - s^2)^8)^2, which is 0.9994 at s = 0.8.

Documents with equal shingle sets are first merged into one.  Then each
document is compared with the one central document that it shares most keys
with, which joins nearly all copies of one original into a group.  Those left
over are tried against one member of the largest group in each of their keys, a
different one each time.  After that only documents of different groups that
still share a key are compared: first each with its nearest, then every pair that
is in different groups even so.

Each set also has a parity sketch: every shingle flips one of its bits, of which
there are about eight for each shingle.  Two sketches never differ in more bits
than the sets differ in shingles, so a pair whose sketches differ too much is
ruled out for certain, without its texts.  Folded to `PARITY_BITS` bits, they
still rule out most pairs at less cost.  Every other pair is compared by the
shingles of both whole texts, and comes out once, at the first key it shares.

A key that very many unlike documents share, say for a common passage, is not
compared all against all.  Its documents are put together by their rarest
shingles instead, so many of each that two documents to be linked always have
one of them in common.  No pair is lost by that.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.components import components
from roadflow.llm.membership import maybe_listed
from roadflow.llm.tables import written
from roadflow.llm.words import shingle_sets, slices

BANDS, BAND_ROWS = 8, 2
PARITY_BITS, MOST_PARITY_BITS = 512, 1 << 16
#: If more documents than this lie outside the largest group of a key, they are compared by rare shingles.
OUTSIDE = 1000
#: One crowded document in so many is searched for common shingles, and how many of these are told apart from rare ones.
SAMPLED, COMMON = 16, 1 << 17

_FACTORS = np.random.default_rng(7).integers(1, 2**63, 2 * BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SIGNATURES = "doc_id long, n_shingles long, sum_hash long, xor_hash long, bands array<long>, parity array<long>, sketch array<long>"


def _lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix of 64-bit values as lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.view(np.int64).ravel()))


def _sketches(shingles: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parity sketches of all sets in a row, and the offsets of the sets; lengths double with the size of a set."""
    wanted = np.clip(8 * sizes, PARITY_BITS, MOST_PARITY_BITS)
    lengths = 1 << np.ceil(np.log2(wanted)).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    places = np.repeat(starts[:-1], sizes) + (shingles & np.repeat(lengths - 1, sizes).astype(np.uint64)).astype(np.int64)
    bits = np.zeros(starts[-1] // 8, np.uint8)
    np.bitwise_xor.at(bits, places >> 3, np.left_shift(1, places & 7).astype(np.uint8))
    return bits.view(np.uint64), starts // 64


def _folded(sketches: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sketches of all sets folded to equal lengths."""
    width = PARITY_BITS // 64
    return np.bitwise_xor.reduceat(sketches.reshape(-1, width), bounds[:-1] // width, axis=0) if len(sketches) else np.zeros((0, width), np.uint64)


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per row of `docs`: number of shingles, two hashes of the whole set, the minhash bands, and the parity sketch, folded and whole."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, bounds = shingle_sets(part["text"], shingle_words)
                sizes = np.diff(bounds)
                some = np.flatnonzero(sizes)
                sums, xors = np.zeros((2, len(sizes)), np.uint64)
                bands = np.zeros((len(sizes), 2 * BANDS), np.uint64)
                if len(some):
                    firsts = bounds[some]
                    sums[some] = np.add.reduceat(shingles, firsts)
                    xors[some] = np.bitwise_xor.reduceat(shingles * _FACTORS[0], firsts)
                    for i, factor in enumerate(_FACTORS):
                        bands[some, i // BAND_ROWS] = bands[some, i // BAND_ROWS] * _FACTORS[1] + np.minimum.reduceat(shingles * factor, firsts)
                sketches, places = _sketches(shingles, sizes)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(sizes), pa.array(sums.view(np.int64)), pa.array(xors.view(np.int64)), _lists(bands), _lists(_folded(sketches, places)),
                     pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.array(sketches.view(np.int64)))],
                    ["doc_id", "n_shingles", "sum_hash", "xor_hash", "bands", "parity", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(sign, SIGNATURES)


def _key(value: Column, place: Column) -> Column:
    """A table key: its last six bits tell which band of each collection it is made of."""
    return value.bitwiseAND(F.lit(-BANDS * BANDS)).bitwiseOR(place)


_PLACE = f"pmod(key, {BANDS * BANDS})"


def table_members(sets: DataFrame) -> DataFrame:
    """The table keys that several sets (doc_id, bands) share: key, doc_id."""
    band = lambda k: F.slice("bands", k, BANDS)
    keys = F.flatten(F.transform(band(1), lambda a: F.transform(band(BANDS + 1), lambda b: F.xxhash64(a, b))))
    # Both sides of the join need all of these columns, so that Spark shuffles the keys once for both.
    rows = sets.select("doc_id", F.posexplode(keys).alias("place", "value")) \
        .select(_key(F.col("value"), F.col("place").cast("long")).alias("key"), "doc_id").repartition("key")
    shared = rows.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return rows.join(shared.select("key"), "key")


def _differing() -> Column:
    """In how many bits the folded sketches of the sets `a` and `b` differ."""
    return reduce(Column.__add__, [F.bit_count(F.col("a.parity")[i].bitwiseXOR(F.col("b.parity")[i])) for i in range(PARITY_BITS // 64)])


def _differing_whole() -> Column:
    """In how many bits the whole sketches differ; sets of similar size have sketches of equal lengths or one twice as long."""
    xor = lambda x, y: x.bitwiseXOR(y)
    size = F.least(F.size("a.sketch"), F.size("b.sketch"))
    half = lambda c: F.when(F.size(c) == size, F.col(c)).otherwise(F.zip_with(F.slice(c, 1, size), F.slice(c, size + 1, size), xor))
    return F.aggregate(F.zip_with(half("a.sketch"), half("b.sketch"), lambda x, y: F.bit_count(xor(x, y))), F.lit(0), lambda n, x: n + x)


def _may_link(percent: int) -> Column:
    """Whether sizes and sketches allow the sets `a` and `b` (structs with n, parity and sketch) to share `percent` of a hundred."""
    n, m = F.col("a.n"), F.col("b.n")
    near = lambda differing: differing * (100 + percent) <= (n + m) * (100 - percent)
    return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & near(_differing()) & near(_differing_whole())


def _first_shared(key: Column) -> Column:
    """Whether no earlier band of either collection agrees in `a` and `b`, so that this is the first table key that they share."""
    place = F.pmod(key, F.lit(BANDS * BANDS))
    row, column = F.floor(place / BANDS), place % BANDS
    apart = lambda i: F.col("a.bands")[i] != F.col("b.bands")[i]
    return reduce(Column.__and__, [(row <= i) | apart(i) for i in range(BANDS - 1)] + [(column <= i) | apart(BANDS + i) for i in range(BANDS - 1)])


def central_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Each document with the central one that it shares most keys with, if they may be linked: u, v.

    The centre of a key is the document with most company over its keys.  The
    keys of equally placed bands are enough to find it.
    """
    rows = members.where(f"{_PLACE} % {BANDS + 1} = 0")
    company = rows.groupBy("key").agg(F.count("*").alias("company"))
    rank = rows.join(company, "key").groupBy("doc_id").agg(F.sum("company").alias("rank"))
    centres = rows.join(rank, "doc_id").groupBy("key").agg(F.max(F.struct("rank", "doc_id")).alias("c"))
    shared = rows.join(centres, "key").where("doc_id <> c.doc_id").groupBy("doc_id", "c").agg(F.count("*").alias("keys"))
    best = shared.groupBy("doc_id").agg(F.max(F.struct("keys", "c")).alias("best")).select(F.col("doc_id").alias("u"), F.col("best.c.doc_id").alias("v"))
    return likely(best, sets, percent)


def likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs u, v whose sizes and sketches allow a link."""
    sketch = F.struct("n", "parity", "sketch")
    return pairs.join(sets.select(F.col("doc_id").alias("u"), sketch.alias("a")), "u").join(sets.select(F.col("doc_id").alias("v"), sketch.alias("b")), "v") \
        .where(_may_link(percent)).select("u", "v")


def trial_pairs(members: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Each document outside the largest group of an open key with one member of that group, if they may be linked: u, v.

    The member follows from the key, so a document that shares many keys with a
    group is tried against many of its members, but never more than it has keys.
    """
    rows = open_keys(grouped(members, groups), members.count())
    inside = F.col("component") == F.col("largest")
    chosen = rows.where(inside).groupBy("key").agg(F.min_by("doc_id", F.xxhash64("key", "doc_id")).alias("v"))
    return likely(rows.where(~inside).join(chosen, "key").select(F.col("doc_id").alias("u"), "v").distinct(), sets, percent)


def grouped(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents of all keys with their group: key, doc_id, component."""
    return members.join(groups, F.col("doc_id") == F.col("node"), "left").select("key", "doc_id", F.coalesce("component", "doc_id").alias("component"))


def common_shingles(texts: DataFrame, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles in a sample of `texts`, sorted, and in how many texts each is."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([pa.array(shingle_sets(part["text"], shingle_words)[0].view(np.int64))], ["shingle"])

    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0).select("text")
    counts = sample.mapInArrow(shingles, "shingle long").groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    top = counts.orderBy(F.desc("texts"), "shingle").limit(COMMON).toArrow()
    found, texts_with = (top[c].to_numpy() for c in ("shingle", "texts"))
    found = found.view(np.uint64)
    order = np.argsort(found)
    return found[order], texts_with[order]


def rare_shingles(texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The rarest shingles of each text: key, doc_id, component.

    Two texts that share `percent` of a hundred shingles have at least that part
    of either text's n shingles in common.  Put all shingles in one order: the
    first that both have then comes so early in either text that only the rest
    and one more need to be looked at.  This holds for any order, so a sample is
    enough to find one that begins with rare shingles.
    """
    common = texts.sparkSession.sparkContext.broadcast(common_shingles(texts, shingle_words))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, texts_with = common.value
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, bounds = shingle_sets(part["text"], shingle_words)
                sizes = np.diff(bounds)
                often = np.zeros(len(shingles), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                    often = np.where(known[at] == shingles, texts_with[at], 0)
                rows = np.repeat(np.arange(len(sizes)), sizes)
                order = np.lexsort((shingles, often, rows))
                first = np.arange(len(shingles)) - bounds[rows] <= (sizes - -(-sizes * percent // 100))[rows]
                taken = pa.array(rows[first])
                yield pa.RecordBatch.from_arrays([pa.array(shingles[order][first].view(np.int64)), part["doc_id"].take(taken), part["component"].take(taken)],
                                                 ["key", "doc_id", "component"])

    return texts.select("doc_id", "component", "text").mapInArrow(rarest, "key long, doc_id long, component long")


def open_keys(rows: DataFrame, most: int | None = None) -> DataFrame:
    """The rows (key, doc_id, component) of keys with several groups, with the largest group and how many documents are outside it.

    `most` is how many rows there are at most, if that is known.
    """
    sizes = rows.groupBy("key", "component").agg(F.count("*").alias("size"))
    keys = sizes.groupBy("key").agg(F.sum("size").alias("all"), F.max(F.struct("size", "component")).alias("largest"), F.count("*").alias("groups")) \
        .where("groups > 1").select("key", F.col("largest.component").alias("largest"), (F.col("all") - F.col("largest.size")).alias("outside"))
    return written(rows.join(keys, "key"), "open_keys", most)


def pairs_within_keys(rows: DataFrame, sets: DataFrame, percent: int, table_keys: bool) -> DataFrame:
    """All pairs u, v of open keys that are in different groups and may be linked, with `apart`.

    Pairs that share several table keys come out once; with other keys they may repeat.
    """
    ready = rows.join(sets.select("doc_id", "n", "bands", "parity", "sketch"), "doc_id")
    doc = F.struct("doc_id", "n", "component", "largest", "bands", "parity", "sketch")
    one = ready.where("component <> largest").select("key", doc.alias("a"))
    two = ready.select("key", doc.alias("b"))
    once = _first_shared(one["key"]) if table_keys else F.lit(True)
    # Two documents outside the largest group meet twice, once each way round.
    way = (F.col("a.doc_id") > F.col("b.doc_id")) | (F.col("b.component") == F.col("b.largest"))
    pairs = one.join(two, (one["key"] == two["key"]) & (F.col("a.component") != F.col("b.component")) & way & once & _may_link(percent))
    apart = _differing_whole() / (F.col("a.n") + F.col("b.n"))
    return pairs.select(F.greatest("a.doc_id", "b.doc_id").alias("u"), F.least("a.doc_id", "b.doc_id").alias("v"), apart.alias("apart"))


def pairs_across_groups(members: DataFrame, sets: DataFrame, groups: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """All pairs u, v that share a table key, may be linked and are not in one group (node, component) yet.

    `apart` is the part of their shingles in which their sketches differ.

    In a key with at most OUTSIDE documents outside its largest group, these are
    paired with all others.  The documents of all other keys are paired if they
    share one of their rarest shingles, as any two to be linked do.
    """
    rows = open_keys(grouped(members, groups), members.count())
    found = pairs_within_keys(rows.where(F.col("outside") <= OUTSIDE), sets, percent, table_keys=True)
    crowded = rows.where(F.col("outside") > OUTSIDE).select("doc_id", "component").distinct()
    if not crowded.isEmpty():
        crowded = written(crowded, "crowded")
        texts = written(maybe_listed(docs, crowded.select("doc_id")).join(crowded, "doc_id"), "crowded_texts")
        found = found.unionByName(pairs_within_keys(open_keys(rare_shingles(texts, shingle_words, percent)), sets, percent, table_keys=False))
    return found.distinct()


def nearest_pairs(pairs: DataFrame) -> DataFrame:
    """The pair of each document with the one whose sketch is nearest: u, v."""
    both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v"), "apart"))
    return both.groupBy("u").agg(F.min(F.struct("apart", "v")).alias("best")).select(F.greatest("u", "best.v").alias("u"), F.least("u", "best.v").alias("v")).distinct()


def still_apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs u, v that `groups` (node, component) does not hold together."""
    of = lambda x: groups.select(F.col("node").alias(x), F.col("component").alias(f"{x}_group"))
    return pairs.join(of("u"), "u", "left").join(of("v"), "v", "left") \
        .where(F.coalesce("u_group", "u") != F.coalesce("v_group", "v")).select("u", "v")


def confirmed(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (u, v) whose whole texts share at least `percent` of a hundred shingles."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                a, a_bounds = shingle_sets(part["text"], shingle_words)
                for half in slices(part.append_column("row", pa.array(range(len(part)))), "other_text"):
                    b, b_bounds = shingle_sets(half["other_text"], shingle_words)
                    linked = []
                    for j, i in enumerate(half["row"].to_pylist()):
                        one, two = a[a_bounds[i] : a_bounds[i + 1]], b[b_bounds[j] : b_bounds[j + 1]]
                        both = len(np.intersect1d(one, two, assume_unique=True))
                        linked.append(both > 0 and 100 * both >= percent * (len(one) + len(two) - both))
                    yield half.select(["u", "v"]).filter(pa.array(linked))

    # Written first, so that no task needs a Python process for the filter and another to compare.
    texts = written(maybe_listed(docs, pairs.select(F.explode(F.array("u", "v")).alias("doc_id")).distinct()), "texts_to_compare", docs.count())
    one, two = texts.select(F.col("doc_id").alias("u"), "text"), texts.select(F.col("doc_id").alias("v"), F.col("text").alias("other_text"))
    # First the smaller ids and centres, which recur: rows that repeat a text compress well when they are shuffled again.
    return pairs.join(two, "v").join(one, "u").select("u", "v", "text", "other_text").mapInArrow(compare, "u long, v long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, n_shingles, component_id, kept.

    Shingles are `shingle_words` words in a row; a shorter text has one, all its
    words.  Documents are linked if they share at least `percent` of a hundred
    shingles of their union; `component_id` is the smallest doc_id that links
    lead to, and `kept` marks the document with that id.

    A text that is null or has no words is linked with nothing.  Rows without a
    doc_id are linked with nothing and kept, with a null component_id.  Rows
    that repeat a doc_id are judged one by one.  An empty table gives an empty
    result.  Columns other than doc_id and text are not read.
    """
    docs = docs.select("doc_id", "text")
    signed = written(signatures(docs, shingle_words), "signatures")
    whole = ["n_shingles", "sum_hash", "xor_hash"]
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    sets = written(usable.groupBy(*whole).agg(F.min(F.struct("doc_id", "bands", "parity", "sketch")).alias("first"), F.count("*").alias("copies"))
                   .select(*whole, "first.*", "copies"), "distinct_sets", signed.count())
    most = sets.count()
    keyed = sets.select("doc_id", F.col("n_shingles").alias("n"), "bands", "parity", "sketch")
    members = written(table_members(keyed), "table_members")
    central = written(central_pairs(members, keyed, percent), "central_pairs", most)
    groups = written(components(confirmed(central, docs, shingle_words, percent), most), "central_groups", most)

    def joined(pairs: DataFrame, at_most: int) -> DataFrame:
        """The groups with what the confirmed ones of these pairs link."""
        pairs = written(pairs, "pairs_to_confirm", at_most)
        n_pairs = pairs.count()
        if not n_pairs:
            return groups
        known = groups.select(F.col("node").alias("u"), F.col("component").alias("v"))
        return written(components(confirmed(pairs, docs, shingle_words, percent).unionByName(known), n_pairs + most), "groups", most)

    groups = joined(trial_pairs(members, keyed, groups, percent), members.count())
    across = written(pairs_across_groups(members, keyed, groups, docs, shingle_words, percent), "pairs_across_groups")
    # The nearest pairs join most groups, so few of the other pairs need their texts.
    groups = joined(nearest_pairs(across), most)
    groups = joined(still_apart(across, groups), across.count())
    # Only sets with copies or links lead to another document, and only those need a join.
    led = sets.join(groups, F.col("doc_id") == F.col("node"), "left").where("copies > 1 or component is not null") \
        .select(*whole, F.coalesce("component", "doc_id").alias("component"))
    named = signed.join(led, whole, "left")
    component = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return named.select("doc_id", "n_shingles", component.alias("component_id")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents on shingles of four words, at four fifths in common."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=4, percent=80)
