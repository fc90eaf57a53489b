"""Written intermediate tables in the session's shared work folder."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from roadflow.session import run_dir


#: A table of at most so many rows for each core needs no more than one file a core.
ROWS_PER_FILE = 20_000


def written(df: DataFrame, name: str, rows: int | None = None) -> DataFrame:
    """Write `df` to a new folder of the shared work folder and read it back.

    Later steps start from files that every executor reaches, so a lost
    executor costs only the tasks that it was running.  With `rows`, about how
    many there are at most, a small table gets few files: writing hundreds of
    tiny ones takes longer than all other work on it.
    """
    if rows is not None:
        df = df.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_FILE)))
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
