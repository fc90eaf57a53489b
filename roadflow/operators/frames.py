"""Small table-level helpers: dealing rows to tasks, stacking frames by name and an ordered row limit."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame

#: As many rows as a task groups and sorts in a few hundred MB.
ROWS_PER_TASK = 500_000


def tasks_for(df: DataFrame, least: int) -> int:
    """As many tasks as give none more than about ROWS_PER_TASK rows."""
    return max(least, math.ceil(df.count() / ROWS_PER_TASK))


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """Partition by keys so that a task's rows stay as few when the table grows.

    The number of rows decides, as hourly tables take so few bytes that tasks
    sized by bytes would hold many millions of rows.
    """
    return df.repartition(tasks_for(df, df.sparkSession.sparkContext.defaultParallelism), *keys)


def spread(df: DataFrame, least: int = 1) -> DataFrame:
    """Deal out the rows of a written table if it arrives in fewer tasks than `least` or than its rows need."""
    target = tasks_for(df, least)
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *df.columns)


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack sheets, months or rollup slices aligned by column name; missing columns become NULL."""
    if not frames:
        raise ValueError("nothing to stack")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def limit_rows(df: DataFrame, n: int | None, order_cols: list[str]) -> DataFrame:
    """The first n rows in key order, or every row when n is None (the default for scoring)."""
    if n is None:
        return df
    return df.orderBy(*order_cols).limit(n)
