"""The distributed seat fold gives the same outcomes and tables as a serial loop."""

import datetime as dt
import glob
import os
import random
import tracemalloc

import pandas as pd
import pytest

from seatline.operators import inventory as inv
from seatline.plans import inventory as jobs
from seatline.sources.tables import read_table
from tests import serial_inventory as serial

CASES = {
    "replay_booking_commands": ("replay", ["outcome", "total_price", "seats_left"]),
    "create_bookings": ("create", ["outcome", "total_price", "seats_left"]),
    "cancel_bookings": ("cancel", ["outcome", "seats_returned"]),
    "reserve_seats": ("reserve", ["outcome", "seats_left"]),
    "release_reservations": ("release", ["outcome", "seats_returned"]),
}


def _latest_run(spark, job):
    root = spark.conf.get("seatline.output.dir")
    runs = sorted(glob.glob(os.path.join(root, job, "run-*")), key=os.path.getmtime)
    return runs[-1]


def _val(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return int(v) if not isinstance(v, str) else v


def _check(spark, location, name):
    mode, cols = CASES[name]
    got = {r["seq"]: r for r in getattr(jobs, name)(spark, location).collect()}
    want, state = serial.run(location, mode)
    assert set(got) == set(want)
    bad = [(s, {c: got[s][c] for c in cols}, want[s]) for s in want
           if any(_val(got[s][c]) != _val(want[s].get(c)) for c in cols)]
    assert not bad, f"{len(bad)} differences, first: {bad[:3]}"
    run = _latest_run(spark, name)
    flights = pd.read_parquet(os.path.join(run, "flights.parquet"))
    assert dict(zip(flights["id"], flights["available_seats"])) == state.free
    holds = pd.read_parquet(os.path.join(run, "seat_reservations.parquet"))
    want_holds = {h["id"]: (h["booking_id"], h["seat_count"], h["status"]) for h in state.holds}
    got_holds = {r.id: (r.booking_id, r.seat_count, r.status) for r in holds.itertuples()}
    assert got_holds == want_holds
    if os.path.exists(os.path.join(run, "bookings.parquet")) and mode in ("replay", "create", "cancel"):
        b = pd.read_parquet(os.path.join(run, "bookings.parquet"))
        got_b = {r.id: (r.status, r.seats, r.total_price, r.flight_id) for r in b.itertuples()}
        want_b = {k: (v["status"], v["seats"], v["total_price"], v["flight_id"]) for k, v in state.bookings.items()}
        assert got_b == want_b


@pytest.mark.parametrize("name", list(CASES))
def test_fold_matches_serial_loop(spark, sf01, name):
    _check(spark, sf01, name)


@pytest.mark.parametrize("name", list(CASES))
def test_fold_matches_serial_loop_on_odd_rows(spark, odd, name):
    _check(spark, odd, name)


@pytest.mark.parametrize("rules", [inv.BOOKING_API, inv.RESERVATION_CALL])
def test_cancels_alone_run_without_python(spark, sf001, rules):
    tables = [read_table(spark, sf001, t) for t in ("booking_commands", "flights", "seat_reservations", "bookings")]
    plans = []

    def persist(df, name):
        plans.append(df._jdf.queryExecution().toString())
        return df

    out = inv.apply_cancels(tables[0].filter("op = 'CANCEL'"), *tables[1:], rules, persist)
    plans += [t._jdf.queryExecution().toString() for t in (out.flights, out.holds, out.bookings)]
    assert len(plans) == 4 and not any("InPandas" in p or "Python" in p for p in plans)


def test_changed_inputs_start_a_new_replay(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.range(3).write.parquet(path)
    before = jobs.inputs_version([spark.read.parquet(path)])
    assert before == jobs.inputs_version([spark.read.parquet(path)])
    spark.range(1).write.mode("append").parquet(path)
    assert before != jobs.inputs_version([spark.read.parquet(path)])


def _serial_posts(location):
    import json

    posts = pd.read_parquet(os.path.join(location, "booking_posts.parquet")).sort_values(["received_at", "request_id"])
    flights, holds, bookings, _ = serial.load(location)
    st = serial.State(flights, [], bookings)
    base = max(b["id"] for b in bookings)
    out = {}
    for k, p in enumerate(posts.itertuples(), start=1):
        try:
            body = json.loads(p.body.strip(" \t\r\n"))
        except ValueError:
            body = None
        ok = isinstance(body, dict)
        vals = {}
        if ok:
            for key in ["flight_id", "passenger_name", "passenger_email"]:
                ok = ok and isinstance(body.get(key), str)
            s = body.get("seat_count")
            ok = ok and isinstance(s, int) and not isinstance(s, bool) and -(2**31) <= s < 2**31
        cmd = {"booking_id": base + k, "ts": p.received_at.to_pydatetime(),
               "flight_id": body["flight_id"] if ok else None, "passenger_name": body["passenger_name"] if ok else None,
               "passenger_email": body["passenger_email"] if ok else None, "seat_count": body["seat_count"] if ok else None}
        o, total, left = st.create(cmd)
        out[p.request_id] = (base + k, o, total, left)
    return out


def test_posts_match_serial_loop(spark, sf01):
    got = {r.request_id: (r.booking_id, r.outcome, r.total_price, r.seats_left)
           for r in jobs.create_bookings_from_posts(spark, sf01).collect()}
    want = _serial_posts(sf01)
    assert set(got) == set(want)
    bad = [(k, got[k], want[k]) for k in want if tuple(_val(x) for x in got[k]) != tuple(_val(x) for x in want[k])]
    assert not bad, f"{len(bad)} differences, first: {bad[:3]}"


def test_day_batches_equal_one_replay_and_resume(spark, sf001, tmp_path):
    out = str(tmp_path / "batches")
    partial = jobs.replay_days(spark, sf001, out, stop_after=2).collect()
    assert len(partial) == 2
    days = jobs.replay_days(spark, sf001, out).orderBy("day").collect()
    assert [r.day for r in days[:2]] == [r.day for r in sorted(partial, key=lambda r: r.day)]
    want, state = serial.run(sf001, "replay")
    assert sum(r.commands for r in days) == len(want)
    assert sum(r.confirmed for r in days) == sum(1 for v in want.values() if v["outcome"] == "CONFIRMED")
    assert days[-1].free_seats == sum(state.free.values())
    again = jobs.replay_days(spark, sf001, out).orderBy("day").collect()
    assert again == days


def test_days_write_changes_and_end_with_the_tables_of_one_replay(spark, sf001, tmp_path):
    location, out = str(tmp_path / "in"), str(tmp_path / "out")
    for name in ["flights", "seat_reservations", "bookings", "booking_commands"]:
        table = read_table(spark, sf001, name)
        table = table.filter("ts < '2026-03-04'") if name == "booking_commands" else table
        table.write.parquet(f"{location}/{name}.parquet")
    assert jobs.replay_days(spark, location, out, stop_after=1).count() == 1
    assert jobs.replay_days(spark, location, out).count() == 3
    whole = str(tmp_path / "whole")
    tables = [read_table(spark, location, name) for name in ["flights", "seat_reservations", "bookings"]]
    jobs.replay_commands(spark, read_table(spark, location, "booking_commands").dropDuplicates(["seq"]), *tables, whole)
    [final] = (tmp_path / "out" / "final").glob("attempt-*")
    for name, before in zip(["flights", "seat_reservations", "bookings"], tables, strict=True):
        got, want = (read_table(spark, str(folder), name) for folder in (final, whole))
        assert got.count() == want.count() and not got.exceptAll(want).count()
        for day in (tmp_path / "out").glob("day=*/attempt-*"):
            assert read_table(spark, str(day), name).count() < before.count()


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_reconcile_after_replay_counts_both_snapshots(spark, request, which):
    """Before counts come from the opening tables, after counts from the tables the replay
    wrote; both agree with the DuckDB drift rules run on those same files."""
    import duckdb

    from seatline.plans.sql import load_sql

    location = request.getfixturevalue(which)
    got = {r["status"]: (r["before"], r["after"]) for r in jobs.reconcile_after_replay(spark, location).collect()}
    run = _latest_run(spark, "reconcile_after_replay")

    def counts(bookings_path, holds_path):
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        con.execute(f"CREATE VIEW bookings AS SELECT * FROM read_parquet('{bookings_path}')")
        con.execute(f"CREATE VIEW seat_reservations AS SELECT * FROM read_parquet('{holds_path}')")
        rows = con.execute(f"SELECT status, count(*) FROM ({load_sql('reconcile_bookings')}) GROUP BY 1").fetchall()
        return dict(rows)

    before = counts(os.path.join(location, "bookings.parquet"), os.path.join(location, "seat_reservations.parquet"))
    after = counts(os.path.join(run, "bookings.parquet", "*.parquet"),
                   os.path.join(run, "seat_reservations.parquet", "*.parquet"))
    want = {s: (before.get(s, 0), after.get(s, 0)) for s in set(before) | set(after)}
    assert got == want


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_audit_after_replay_matches_both_snapshots(spark, request, which):
    """Free plus held seats of the written tables, against the same sum in the opening tables,
    computed by DuckDB over the files; drift appears only where the snapshot had several
    active holds for one booking."""
    import duckdb

    location = request.getfixturevalue(which)
    got = {r["flight_id"]: (r["available_seats"], r["held_seats"], r["expected"], r["drift"])
           for r in jobs.audit_inventory_after_replay(spark, location).collect()}
    run = _latest_run(spark, "audit_inventory_after_replay")
    con = duckdb.connect()

    def seats(flights_path, holds_path):
        return con.execute(f"""
            WITH h AS (SELECT TRY_CAST(flight_id AS BIGINT) AS f, sum(seat_count) AS held
                       FROM read_parquet('{holds_path}')
                       WHERE status = 'ACTIVE' AND regexp_full_match(trim(flight_id), '[+-]?[0-9]+') GROUP BY 1)
            SELECT id, available_seats, coalesce(h.held, 0) FROM read_parquet('{flights_path}') fl
            LEFT JOIN h ON h.f = fl.id""").fetchall()

    before = {i: a + h for i, a, h in seats(os.path.join(location, "flights.parquet"),
                                            os.path.join(location, "seat_reservations.parquet"))}
    after = seats(os.path.join(run, "flights.parquet", "*.parquet"),
                  os.path.join(run, "seat_reservations.parquet", "*.parquet"))
    want = {i: (a, h, before[i], a + h - before[i]) for i, a, h in after}
    assert got == want
    duplicated = con.execute(f"""
        SELECT DISTINCT TRY_CAST(flight_id AS BIGINT) FROM read_parquet('{os.path.join(location, "seat_reservations.parquet")}')
        WHERE status = 'ACTIVE' AND booking_id IN (
            SELECT booking_id FROM read_parquet('{os.path.join(location, "seat_reservations.parquet")}')
            WHERE status = 'ACTIVE' GROUP BY 1 HAVING count(*) > 1)""").fetchall()
    assert {f for f, v in got.items() if v[3] != 0} <= {r[0] for r in duplicated}


@pytest.mark.parametrize("rules", [inv.BOOKING_API, inv.RESERVATION_CALL])
def test_a_busy_flight_leaves_few_requests_to_fold(spark, tmp_path, rules):
    """Thousands of creates for a few seats, many of them repeated or tried on another flight (made up for the test)."""
    from tests.test_hand_worked import BOOKINGS, COMMANDS, FLIGHTS, HOLDS

    pick, start = random.Random(6), dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    day = dt.datetime(2026, 3, 9)
    flights = [(i, f"F{i}", "A", "LED", "MSQ", day, day, day.date(), 90, free, 10, "SCHEDULED", None, None) for i, free in ((1, 12), (2, 30), (3, 0), (4, 7))]
    holds = [(1, "1", "5", 2, "ACTIVE", day, day), (2, "2", "6", 1, "RELEASED", day, day)]
    log = []
    for seq in range(1, 6001):
        booking = pick.choice([seq, seq, seq, pick.randint(1, 40), pick.randint(1, seq)])
        seats = pick.choice([9, 8, 7, 5, 3, 2, 1, 0]) if seq > 40 else 9
        log.append((seq, start + dt.timedelta(seconds=seq), "CREATE", booking, str(pick.choice([1, 1, 1, 1, 2, 3, 4])), "made up", "made@up.example", seats))
    tables = [spark.createDataFrame(rows, s) for rows, s in ((log, COMMANDS), (flights, FLIGHTS), (holds, HOLDS), ([], BOOKINGS))]
    bookings = tables[3] if rules.require_booking else None

    def persist(df, name):
        df.write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    got = inv.apply_requests(*tables[:3], bookings, rules, persist, creates_only=True)
    rows = lambda names, data: [dict(zip([c.split()[0] for c in names.split(", ")], r)) for r in data]
    state = serial.State(rows(FLIGHTS, flights), rows(HOLDS, holds), [])
    want = {}
    for c in rows(COMMANDS, log):
        outcome = state.create(c) if rules.require_booking else state.reserve(c)
        want[c["seq"]] = (outcome[0], outcome[-1])
    assert {r.seq: (r.outcome, r.seats_left) for r in got.requests.collect()} == want
    assert {r.id: r.available_seats for r in got.flights.collect()} == state.free
    assert spark.read.parquet(str(tmp_path / "requests_that_can_fit")).count() < 1200


def test_bookings_that_got_nothing_are_not_remembered():
    def batches(n=40, size=2000):
        for i in range(n):  # sold out for all, and every booking asks again much later
            ids = range(i * size, (i + 1) * size)
            yield pd.DataFrame({"comp": 1, "seq": ids, "kind": inv.CANDIDATE, "b": ids, "f": 1, "need": 2, "zero": False, "fopen": 1, "active0": False,
                                "has0": False, "hf": inv.NO_ID, "hs": 0, "hopen": 0, "last_seq": 10**9})

    fold = inv._fold_function(inv.BOOKING_API)(batches())
    tracemalloc.start()
    next(fold)
    before = tracemalloc.get_traced_memory()[0]
    for out in fold:
        assert (out["fold_outcome"] == "SOLD_OUT").all()
        grown = tracemalloc.get_traced_memory()[0] - before
    tracemalloc.stop()
    assert grown < 4_000_000
