"""Tasks are sized by rows, so that none needs more memory when a table grows."""

import pytest

from roadflow.operators import cleaning, frames, rollups, traffic
from roadflow.sources.tables import SCHEMAS


@pytest.mark.parametrize("step, table", [
    (traffic.by_road_day, "hourly_congestion"), (rollups.distinct_facts, "road_emissions"), (cleaning.distinct_count_rows, "camera_counts")])
def test_larger_tables_get_more_tasks(spark, monkeypatch, step, table):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 10)
    empty = spark.createDataFrame([], SCHEMAS[table])
    # Made-up rows: only the first column has values.
    first = empty.columns[0]
    rows = spark.range(200).selectExpr(*[f"cast(string(if({'true' if c == first else 'id < 0'}, id, null)) as {t}) as {c}" for c, t in empty.dtypes])
    assert step(rows).rdd.getNumPartitions() == 20


def test_written_rows_are_dealt_out_only_if_needed(spark, monkeypatch):
    rows = spark.range(200).coalesce(1)
    assert frames.spread(rows).rdd.getNumPartitions() == 1
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 10)
    assert frames.spread(rows).rdd.getNumPartitions() == 20
