"""URL filters on a cascade of Bloom filters.

Rules name a host with all its subdomains and the start of a path.  Two lists
of rule keys, block and allow, each become a cascade: the first filter holds
the listed keys, the second those keys of the corpus that the first takes for
listed, the third the listed keys that the second takes for such, and so on
until no key of the corpus is judged wrongly.  Every task then tests its urls
against a few bytes, with exact answers and without a join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.words import mix

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


class BloomFilter:
    """A Bloom filter of 64-bit keys; `level` makes its hashes differ from those of other levels."""

    def __init__(self, keys: np.ndarray, error_rate: float, level: int):
        self.level, self.hashes = level, max(1, round(-math.log2(error_rate)))
        self.size = max(64, math.ceil(len(keys) * self.hashes / math.log(2)))
        self.bits = np.zeros(self.size, dtype=bool)
        for places in self._places(keys):
            self.bits[places] = True
        self.bits = np.packbits(self.bits)

    def _places(self, keys: np.ndarray):
        for i in range(self.hashes):
            salt = np.uint64(((self.level << 8) + i + 1) * 0x9E3779B97F4A7C15 % 2**64)
            yield (mix(keys + salt) % np.uint64(self.size)).astype(np.int64)

    def test(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), dtype=bool)
        for places in self._places(keys):
            found &= (self.bits[places >> 3] >> (7 - (places & 7)) & 1).astype(bool)
        return found


class BloomCascade:
    """Exact membership in `listed` for every key of a known universe."""

    def __init__(self, first: BloomFilter, listed: np.ndarray, mistaken: np.ndarray):
        """`mistaken`: the keys of the universe that are not listed but pass `first`."""
        self.levels = [first]
        held, others = listed, mistaken
        while len(others):
            self.levels.append(BloomFilter(others, 0.5, len(self.levels)))
            held, others = others, held[self.levels[-1].test(held)]

    def test(self, keys: np.ndarray) -> np.ndarray:
        """A key is listed if the first level that it fails is the second, fourth, ... or if it passes an odd number in all."""
        passed, alive = np.zeros(len(keys), dtype=np.int64), np.arange(len(keys))
        for level in self.levels:
            alive = alive[level.test(keys[alive])]
            passed[alive] += 1
        return passed % 2 == 1


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands after the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased, and from there up to `?`, `#` or the end."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def rule_keys(host: Column, path: Column, depth: int, lengths: Sequence[int]) -> Column:
    """All keys under which a rule for this url could be listed.

    The host's endings of up to `depth` labels, each with the path's starts of
    the given lengths; no rule has more labels or another length.
    """
    labels = F.split(host, r"\.")
    n = F.size(labels)
    endings = F.transform(F.sequence(F.lit(1), F.least(n, F.lit(depth))), lambda k: F.array_join(F.slice(labels, n - k + 1, k), "."))
    starts = F.filter(F.array(*[F.when(F.length(path) >= k, F.substring(path, 1, k)) for k in lengths]), lambda s: s.isNotNull())
    return F.flatten(F.transform(endings, lambda e: F.transform(starts, lambda s: F.concat(e, s))))


def _cascade(spark: SparkSession, universe: DataFrame, n_universe: int, keys: list[str]) -> BloomCascade:
    """The cascade of `keys` over the hashed keys `universe` (column key).

    The first filter errs about as often as the list has keys, so what comes
    back to the driver is as long as the rule list, however large the corpus.
    """
    hashed = spark.createDataFrame([(k,) for k in keys], "k string").select(F.xxhash64("k")).toPandas().iloc[:, 0].to_numpy(np.int64)
    listed = np.unique(hashed.view(np.uint64))
    first = BloomFilter(listed, min(0.5, max(len(listed), 1) / max(n_universe, 1)), 0)

    @F.arrow_udf("boolean")
    def mistaken(key: pa.Array) -> pa.Array:
        k = key.to_numpy(zero_copy_only=False).view(np.uint64)
        return pa.array(first.test(k) & ~np.isin(k, listed))

    wrong = universe.where(mistaken("key")).distinct().toPandas()["key"].to_numpy(np.int64).view(np.uint64)
    return BloomCascade(first, listed, wrong)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """Host, path, rule and verdict of every url: page_id, host, path, rule, verdict.

    `rules` holds (verdict, host, path start); a rule fits its host and all
    subdomains, and the longest that fits wins ("allow" wins over "block" for
    the same key).  Urls that no rule fits get `default` and a null rule.  A
    null url, or one without `://`, has empty host and path and fits no rule.
    Repeated rows are judged one by one; an empty table gives an empty result.
    """
    spark = pages.sparkSession
    lists = {verdict: sorted({host + path for v, host, path in rules if v == verdict}) for verdict in ("allow", "block")}
    host, path = host_and_path(F.col("url"))
    keys = rule_keys(F.col("host"), F.col("path"), max([1, *(host.count(".") + 1 for _, host, _ in rules)]),
                     sorted({len(path) for _, _, path in rules}) or [1])
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("keys", keys)
    universe = urls.select(F.explode("keys").alias("key")).select(F.xxhash64("key").alias("key"))
    n = universe.agg(F.approx_count_distinct("key")).first()[0]
    cascades = {verdict: _cascade(spark, universe, n, listed) for verdict, listed in lists.items()}

    @F.arrow_udf("array<int>")
    def listed_in(hashes: pa.Array) -> pa.Array:
        """For each key 2 if it is an allow rule, 1 if a block rule, else 0."""
        offsets = hashes.offsets
        flat = hashes.values.slice(offsets[0].as_py(), offsets[-1].as_py() - offsets[0].as_py())
        k = flat.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        found = np.where(cascades["allow"].test(k), 2, np.where(cascades["block"].test(k), 1, 0)).astype(np.int32)
        places = offsets.to_numpy() - offsets[0].as_py()
        return pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.array(found))

    judged = urls.withColumn("listed", listed_in(F.transform("keys", lambda k: F.xxhash64(k))))
    hits = F.filter(F.zip_with("keys", "listed", lambda k, v: F.struct(F.length(k).alias("n"), v.alias("v"), k.alias("k"))), lambda x: x["v"] > 0)
    judged = judged.withColumn("best", F.array_max(hits))
    verdict = F.when(F.col("best.v") == 2, "allow").when(F.col("best.v") == 1, "block").otherwise(default)
    return judged.select("page_id", "host", "path", F.col("best.k").alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the standing rules on the url of every page."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"), RULES)
