"""Splitting a wide table by a list of ids without shuffling all of it.

The ids are marked in a bitmap of fixed size by their hashes.  Rows whose mark
is missing are certainly not listed; only the others, listed or not, take part
in a join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

BITS = 24  # two megabytes in every task


def _marked(ids: DataFrame) -> Column:
    """Whether `doc_id` may be among the ids (one column, doc_id)."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << BITS))
    rows = ids.select(place.alias("p")).groupBy(F.bitmap_bucket_number("p").alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("b")).collect()
    bits = np.zeros(1 << BITS - 3, dtype=np.uint8)
    for r in rows:  # 4096 bytes each, bit positions from 0 within; bucket 1 begins at 1, position 0 alone lies in bucket 0
        bits[(r["k"] % 512) * 4096 : (r["k"] % 512 + 1) * 4096] |= np.frombuffer(r["b"], np.uint8)
    shared = ids.sparkSession.sparkContext.broadcast(bits)

    def test(bucket: pa.Array, position: pa.Array) -> pa.Array:
        k, p = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (bucket, position))
        return pa.array((shared.value[k % 512 * 4096 + (p >> 3)] >> (p & 7) & 1).astype(bool))

    return F.arrow_udf(test, BooleanType())(F.bitmap_bucket_number(place), F.bitmap_bit_position(place))


def maybe_listed(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of `docs` whose doc_id is among `ids` (column doc_id), and a few others: a filter ahead of a join."""
    return docs.where(_marked(ids))


def not_listed(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of `docs` whose doc_id is null or not among `ids`."""
    marked = _marked(ids)
    some = docs.where(marked).alias("d").join(ids.select("doc_id").alias("i"), F.col("d.doc_id") == F.col("i.doc_id"), "left_anti")
    return docs.where(~marked).unionByName(some)
