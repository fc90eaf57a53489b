"""Places in a total order by a distributed radix sort.

Rows are sorted by one digit of their keys after the other, the least
significant first.  Each step is a stable counting sort: rows are counted per
digit and block of consecutive places, sums over smaller digits and earlier
blocks give every block the place where its rows with that digit go, and a row
adds how many of them come before it.  No task needs more than the rows of one
block that have one digit, however common that digit is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.tables import written

DIGIT_BITS = 12


def unsigned(value: Column) -> Column:
    """A key that orders whole numbers of either sign."""
    return value.bitwiseXOR(F.lit(-(1 << 63)))


def _moved(rows: DataFrame, key: int, shift: int, block_rows: int) -> DataFrame:
    """One stable counting sort of (row, keys, block, place) by a digit of a key."""
    digit = F.shiftrightunsigned(F.col("keys")[key], shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))
    rows = rows.withColumn("digit", digit)
    counts = rows.groupBy("digit", "block").agg(F.count("*").alias("n"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per digit, 4096 at most.
    starts = counts.groupBy("digit").agg(F.sum("n").alias("n")).select("digit", before(Window.orderBy("digit")).alias("start"))
    offsets = counts.withColumn("earlier", before(Window.partitionBy("digit").orderBy("block"))).join(starts, "digit") \
        .select("digit", "block", (F.col("start") + F.col("earlier")).alias("offset"))
    within = F.row_number().over(Window.partitionBy("digit", "block").orderBy("place")) - 1
    return rows.withColumn("within", within).join(offsets, ["digit", "block"]) \
        .withColumn("place", F.col("offset") + F.col("within")) \
        .select("row", "keys", F.floor(F.col("place") / block_rows).alias("block"), "place")


def with_places(rows: DataFrame, keys: list[Column]) -> DataFrame:
    """The rows as a column `row` with their `place`, 0 for the first, in ascending order of `keys`.

    Keys are whole numbers taken as unsigned 64-bit values, the most significant
    first; none may be null.  Rows with equal keys get places in a row, in any
    order.  Digits that are the same in all rows are passed over.  An empty
    table gives an empty result.
    """
    placed = rows.select(F.struct("*").alias("row"), F.array(*keys).alias("keys"), F.spark_partition_id().cast("long").alias("block"),
                         F.monotonically_increasing_id().alias("place"))
    placed = written(placed, "radix")
    spread = [F.bit_or(F.col("keys")[i]).bitwiseXOR(F.bit_and(F.col("keys")[i])) for i in range(len(keys))]
    n, *differing = placed.agg(F.count("*"), *spread).first()
    blocks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    moves = [(key, shift) for key in reversed(range(len(keys))) for shift in range(0, 64, DIGIT_BITS)
             if n and differing[key] >> shift & (1 << DIGIT_BITS) - 1]
    for key, shift in moves or [(0, 0)]:  # rows that are all alike still need dense places
        placed = written(_moved(placed, key, shift, -(-n // blocks) or 1), "radix")
    return placed.select("row", "place")
