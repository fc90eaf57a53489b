"""Camera outages against an hour-by-hour walk over made-up counts."""

import random
from datetime import datetime, timedelta

from roadflow.operators.cleaning import current_counts, distinct_count_rows, latest_interval_rows
from roadflow.operators.outages import camera_outages
from roadflow.sources.tables import read_table

START = datetime(2021, 3, 27, 20)
SCHEMA = "device_code string, analysis_time timestamp_ntz, small_plates long, large_plates long"


def walked(rows, min_hours):
    """Go through all known hours of every device, one after the other."""
    hour = lambda t: t.replace(minute=0)
    known = sorted({hour(t) for _, t, _, _ in rows})
    out = []
    for device in sorted({r[0] for r in rows}):
        mine = {}
        for d, t, s, l in rows:
            if d == device:
                usable = s is not None and l is not None and s >= 0 and l >= 0 and s + l > 0
                mine[hour(t)] = mine.get(hour(t), False) or usable
        run = []
        for h in [h for h in known if h >= min(mine)] + [None]:
            if h is not None and not mine.get(h, False):
                run.append(h)
                continue
            if len(run) >= min_hours:
                out.append((device, run[0], run[-1], len(run), sum(x not in mine for x in run), run[-1] == known[-1]))
            run = []
    return out


def test_outages_equal_a_walk_over_all_hours(spark):
    rng = random.Random(4)
    counts = [(5, 2), (0, 0), (None, 3), (-1, 4), (0, 1)]
    rows = []
    for d in range(12):
        broken = False
        for h in range(d * 3, 200):
            if 60 <= h < 80:
                continue  # no device has data
            if rng.random() < 0.1:
                broken = not broken
            for quarter in range(2):
                if broken and rng.random() < 0.5:
                    continue
                small, large = rng.choice(counts[1:4]) if broken else rng.choice(counts)
                rows.append((f"d{d}", START + timedelta(hours=h, minutes=15 * quarter), small, large))
    for least in (1, 5):
        got = sorted(tuple(r) for r in camera_outages(spark.createDataFrame(rows + rows[:50], SCHEMA), least).collect())
        assert got == walked(rows, least) and got
    assert camera_outages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_current_counts_are_those_of_the_latest_distinct_rows(spark, sf0001):
    counts = read_table(spark, sf0001, "camera_counts")
    got = current_counts(counts.unionByName(counts))
    want = latest_interval_rows(distinct_count_rows(counts)).select(got.columns)
    assert got.count() == want.count() > 0 and got.exceptAll(want).isEmpty()
