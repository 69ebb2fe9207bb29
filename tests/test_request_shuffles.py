"""Requests move once to be judged, and copies of a request count once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seatline.operators import inventory as inv
from seatline.operators.ordering import ordered_position
from seatline.sources.tables import write_table
from tests.test_hand_worked import BOOKINGS, COMMANDS, FLIGHTS, HOLDS


@pytest.mark.parametrize("creates_only", [True, False])
def test_copies_count_once_and_requests_move_once(spark, tmp_path, creates_only):
    ts, day = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 9)
    flights = [(i, f"F{i}", "A", "LED", "MSQ", day, day, day.date(), 9, 3, 10, "SCHEDULED", None, None) for i in (1, 2)]
    # made-up passengers; booking 7 asks on both flights
    asked = [(1, 7, "1", 2), (2, 8, "1", 2), (3, 7, "2", 1), (4, 9, "1", 1), (5, 8, "2", 3)]
    log = [(seq, ts, "CREATE", b, f, "made up", "made@up.example", n) for seq, b, f, n in asked]
    tables = [spark.createDataFrame(rows, s) for rows, s in ((log * 2, COMMANDS), (flights, FLIGHTS), ([], HOLDS), ([], BOOKINGS))]
    plans = {}

    def persist(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        df.write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    got = inv.apply_requests(*tables, inv.BOOKING_API, persist, creates_only=creates_only)
    assert sorted((r.seq, r.outcome, r.seats_left) for r in got.requests.collect()) == [
        (1, "CONFIRMED", 1), (2, "SOLD_OUT", 1), (3, "ALREADY_EXISTS", 3), (4, "CONFIRMED", 0), (5, "CONFIRMED", 0)]
    assert sorted((r.id, r.available_seats) for r in got.flights.collect()) == [(1, 0), (2, 0)]
    assert "hashpartitioning(b" in plans["requests_classified"] and "hashpartitioning(seq" not in plans["requests_classified"]
    # booking 7 ties the flights; their small table has a known size, so the requests need no shuffle to join it
    assert spark.read.parquet(str(tmp_path / "linked_flights")).count() == 2
    assert "SortMergeJoin" not in plans["requests_that_can_fit" if creates_only else "fold"]


def _made_up_log(spark):
    """Bookings made up for the test: 1 and 2 are stored, the others are new."""
    ts, day = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 9)
    flights = [(i, f"F{i}", "A", "LED", "MSQ", day, day, day.date(), 9, 6, 10, "SCHEDULED", None, None) for i in (1, 2)]
    bookings = [(i, "1", f"stored {i}", "made@up.example", 1, 10, "CONFIRMED", day, day) for i in (1, 2)]
    holds = [(i, "1", str(i), 1, "ACTIVE", day, day) for i in (1, 2)]
    asked = [("CANCEL", 1, None), ("CREATE", 1, "2"), ("CANCEL", 2, None), ("CREATE", 3, "1"), ("CANCEL", 3, None),
             ("CREATE", 3, "2"), ("CREATE", 4, "1"), ("CANCEL", 4, None), ("CREATE", 5, "1")]
    log = [(seq, ts, op, b, f, f and f"asked {seq}", f and "made@up.example", f and 1) for seq, (op, b, f) in enumerate(asked, 1)]
    return [spark.createDataFrame(rows, s) for rows, s in ((log, COMMANDS), (flights, FLIGHTS), (holds, HOLDS), (bookings, BOOKINGS))]


def test_new_bookings_and_holds_follow_from_the_outcomes_alone(spark, tmp_path):
    def persist(df, name):
        df.write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    got = inv.apply_requests(*_made_up_log(spark), inv.BOOKING_API, persist)
    assert sorted((r.id, r.flight_id, r.passenger_name, r.status) for r in got.bookings.collect()) == [
        (1, "2", "asked 2", "CONFIRMED"), (2, "1", "stored 2", "CANCELLED"), (3, "2", "asked 6", "CONFIRMED"),
        (4, "1", "asked 7", "CANCELLED"), (5, "1", "asked 9", "CONFIRMED")]
    assert sorted((r.id, r.booking_id, r.status) for r in got.holds.collect()) == [
        (1, "1", "RELEASED"), (2, "2", "RELEASED"), (3, "1", "ACTIVE"), (4, "3", "RELEASED"), (5, "3", "ACTIVE"),
        (6, "4", "RELEASED"), (7, "5", "ACTIVE")]
    # the rows of new bookings, with names and addresses, are written where they are read
    added = got.bookings._jdf.queryExecution().executedPlan().toString().split("\n   +- ")[-1]
    assert "passenger_name" in added and "Exchange" not in added


def test_a_short_log_starts_few_tasks(spark, tmp_path):
    parts = {}

    def persist(df, name):
        parts[name] = df.rdd.getNumPartitions()
        df.write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    inv.apply_requests(*_made_up_log(spark), inv.BOOKING_API, persist)
    assert parts["fold"] == 1
    numbered = ordered_position(spark.range(40), [], [F.col("id").desc()], "n")
    assert numbered.rdd.getNumPartitions() == 1 and {r.id + r.n for r in numbered.collect()} == {40}


def test_tables_are_written_well_packed(spark, tmp_path):
    write_table(spark.range(9), str(tmp_path), "t")
    assert all(".zstd." in f.name for f in (tmp_path / "t.parquet").glob("part-*"))
