"""Camera boxes, clipping and matching on hand-made planar layers."""

import pytest
from pyspark.sql import functions as F
from roadflow.plans import cameras as plans

from helpers import line

ROADS = [(10, "n", "rd01", line([(4, -200), (4, 5), (4, 200)])),
         (20, "e", "rd02", line([(-200, -3), (200, -3)]))]


def sites(spark, rows):
    return spark.createDataFrame(rows, "camera_id long, camera_name string, direction string, lng double, lat double")


def test_only_whole_replies_count(spark):
    reply = '{"status": 0, "result": {"location": {"lng": 117.1, "lat": 36.6}, "precise": 1, "confidence": 80, "comprehension": 90, "level": "}"}}'
    # Made-up damage: text after the reply, or part of it missing.
    bodies = [reply, f" {reply}\n", f"{reply} junk}}", f"{reply}}}", f"{reply}], [1", f"{reply}, \"x\": {{", f"{reply} {reply}", reply[:-1], "", None]
    replies = spark.createDataFrame([(i, f"a{i}", 200, b) for i, b in enumerate(bodies)], "request_id long, address string, status_code int, body string") \
        .withColumn("requested_at", F.lit("2021-01-01").cast("timestamp_ntz"))
    found = plans.geocode_addresses(replies.select("address"), replies).orderBy("address").collect()
    assert [r.lng_bd for r in found] == [117.1, 117.1] + [None] * 8 and [r.status for r in found[1:3]] == [plans.SUCCESS, plans.NO_RESULT]
