"""Drawing the documents that a small target collection would most likely hold.

Features are runs of one to three words, hashed into buckets.  A bucket's gain
is the logarithm of how much more frequent it is in the target texts than in
the corpus; a document weighs the sum of the gains of all its features.  Adding
seeded Gumbel noise to the weights and taking the highest scores draws without
replacement, in proportion to the exponential of the weights.  The scores are
put in order by a distributed radix sort.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.radix import unsigned, with_places
from roadflow.llm.tables import written
from roadflow.llm.words import slices, word_lists

BUCKETS = 10_000

#: A-Z become a-z; all ASCII characters but letters and digits part words.
_LETTERS = bytes(c if c > 127 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower())


def text_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all features of each text, the offsets of the rows and their numbers of words."""
    found, sizes, n_words = [np.zeros(0, np.uint16)], [0], []
    for text in column.cast(pa.large_binary()).to_pylist():
        one, two, words_before, features_before = [], [], 0, 0
        for words in word_lists((text or b"").translate(_LETTERS)):
            later = [b" " + w for w in words]
            # A run goes on from the checksum of the run that lacks its last word.
            last_one, last_two = one[-1:], two[-1:]
            one = list(map(crc32, words))
            two = list(map(crc32, later[1 - len(last_one):], last_one + one))
            three = list(map(crc32, later[2 - len(last_one) - len(last_two):], last_two + two))
            found.append((np.array(one + two + three, np.int64) % BUCKETS).astype(np.uint16))
            words_before += len(words)
            features_before += len(found[-1])
        n_words.append(words_before)
        sizes.append(features_before)
    return np.concatenate(found), np.cumsum(sizes), np.array(n_words, np.int64)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                counts += np.bincount(text_buckets(part["text"])[0], minlength=BUCKETS)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for r in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of the smoothed frequencies in target and corpus, rounded down."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus.tolist(), target.tolist())])


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Per row of `docs`: doc_id, n_words, n_features and weight."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                buckets, bounds, n_words = text_buckets(part["text"])
                sums = np.concatenate([[0], np.cumsum(shared.value[buckets])])
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(n_words), pa.array(np.diff(bounds)), pa.array(np.diff(sums[bounds]))],
                                                 ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw `percent` of a hundred documents as the texts of `target` are distributed.

    Returns doc_id, n_features, weight, score and rank for every row: 1 for the
    highest score and so on, ties to the smaller doc_id; rank is null for
    documents that aren't drawn.  Only documents of at least `min_words` words
    take part.  The draw depends on texts, ids and seed alone.

    A null text has no features.  Rows without a doc_id all get the same noise
    and come last among equal scores.  Rows that repeat a doc_id are drawn one
    by one.  An empty corpus gives an empty result; an empty target favours rare
    features.  Columns other than doc_id and text are not read.
    """
    weighed = weigh(docs, bucket_gains(bucket_counts(docs), bucket_counts(target)))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = written(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "scores")
    able = scored.where(F.col("n_words") >= min_words)
    n, highest = able.agg(F.count("*"), F.max("score")).first()
    keys = [F.lit(highest or 0) - F.col("score"), F.col("doc_id").isNull().cast("long"), unsigned(F.coalesce("doc_id", F.lit(0)))]
    drawn = F.when(F.col("place") < n * percent // 100, F.col("place") + 1)
    columns = ["doc_id", "n_features", "weight", "score"]
    return with_places(able, keys).select(*[f"row.{c}" for c in columns], drawn.alias("rank")) \
        .unionByName(scored.where(F.col("n_words") < min_words).select(*columns, F.lit(None).cast("long").alias("rank")))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents against the benchmark texts, and the rank of the twentieth that is drawn."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    return resample(read("documents"), read("benchmark"))
