"""Streams that are stopped, resumed and given more files, and value rules at their edges."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from seatline.functions.columns import ascii_int, utc_literal
from seatline.operators.ingest import decode_booking_posts
from seatline.operators.inventory import audit_inventory
from seatline.plans.delivery import dedupe_attempts


def _add_part(spark, source, target, name, part):
    """Put the rows of one of two halves, split at the median event time, into the table's folder."""
    column = "accepted_at" if name == "notifications" else "ts"
    rows = spark.read.parquet(f"{source}/{name}.parquet")
    middle = rows.agg(F.percentile_approx(F.unix_micros(column), 0.5)).first()[0]
    late = F.unix_micros(column) > middle
    rows.where(late if part else ~late).coalesce(1).write.mode("append").parquet(f"{target}/{name}.parquet")


def test_ids_and_bodies_end_where_they_seem_to(spark):
    ids = spark.createDataFrame([("1",), (" 01 ",), ("1\n",), ("1\n2",), ("",)], "t string").select(ascii_int("t"))
    assert [r[0] for r in ids.collect()] == [1, 1, None, None, None]
    good = '{"flight_id": "1", "passenger_name": "A", "passenger_email": "a@b", "seat_count": 2}'
    bodies = [good, f" {good}\n", good + " xyz", good + good, good + "," + good, good + "]", good + "}", good + ',"w":1', "[" + good + "]"]
    posts = spark.createDataFrame([(i, dt.datetime(2026, 3, 1), b) for i, b in enumerate(bodies)], "request_id bigint, received_at timestamp, body string")
    got = {r["request_id"]: r["status"] for r in decode_booking_posts(posts).collect()}
    assert got == {i: "OK" if i < 2 else "MALFORMED" for i in range(len(bodies))}


def test_stored_times_do_not_follow_the_zone_of_the_process(spark):
    before = os.environ.get("TZ")
    try:
        os.environ["TZ"] = "America/New_York"
        time.tzset()
        text = spark.range(1).select(utc_literal(dt.datetime(2026, 3, 1)).cast("string")).first()[0]
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()
    assert text == "2026-03-01 00:00:00"


def test_expected_seats_have_the_type_of_the_capacity(spark, sf001):
    flights, holds = (spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("flights", "seat_reservations"))
    assert dict(audit_inventory(flights, holds).dtypes)["expected"] == "int"
