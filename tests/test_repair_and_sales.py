"""Repair of store drift, sales and booking pace against plain loops over the same tables."""

import datetime as dt
from collections import defaultdict

import pytest

from seatline.operators import inventory as inv
from seatline.operators import metrics, repair
from seatline.plans import inventory as jobs
from tests import serial_inventory as serial
from tests.test_hand_worked import BOOKINGS, FLIGHTS, HOLDS, _persist
from tests.test_inventory import _latest_run


def same_flight(a, b):
    x, y = serial.parse_id(a), serial.parse_id(b)
    return x == y if None not in (x, y) else a == b


def slow_repair(flights, holds, bookings):
    """Changes per booking id, free seats, deleted bookings, and active holds as (booking, flight, seats)."""
    free = {f["id"]: f["available_seats"] for f in flights}
    confirmed = {str(b["id"]): b for b in bookings if b["status"] == "CONFIRMED"}
    good, changes = {}, defaultdict(lambda: [0, 0, "RELEASED"])
    for h in sorted((h for h in holds if h["status"] == "ACTIVE"), key=lambda h: h["id"]):
        key, b = h["booking_id"], confirmed.get(h["booking_id"])
        if b and key not in good and b["seats"] == h["seat_count"] and same_flight(b["flight_id"], h["flight_id"]):
            good[key] = (key, serial.parse_id(h["flight_id"]), h["seat_count"])
            continue
        changes[key][0] += 1
        changes[key][1] += h["seat_count"]
        if serial.parse_id(h["flight_id"]) in free:
            free[serial.parse_id(h["flight_id"])] += h["seat_count"]
    deleted = set()
    for b in sorted(confirmed.values(), key=lambda b: b["id"]):
        key, flight = str(b["id"]), serial.parse_id(b["flight_id"])
        if key in good:
            continue
        if flight in free and 0 < b["seats"] <= free[flight]:
            free[flight] -= b["seats"]
            good[key] = (key, flight, b["seats"])
            changes[key][2] = "RESERVED"
        else:
            deleted.add(b["id"])
            changes[key][2] = "DELETED"
    return {k: tuple(v) for k, v in changes.items()}, free, deleted, sorted(good.values())


def check_repair(changes, bookings, holds, flights, before):
    want, free, deleted, held = slow_repair(*before)
    rows = changes.collect()
    assert {r.booking_id: (r.released_holds, r.returned_seats, r.action) for r in rows} == want and len(rows) == len(want)
    assert {r.id: r.available_seats for r in flights.collect()} == free
    assert {r.id for r in bookings.collect()} == {b["id"] for b in before[2]} - deleted
    after = holds.collect()
    assert sorted((h.booking_id, serial.parse_id(h.flight_id), h.seat_count) for h in after if h.status == "ACTIVE") == held
    assert len({h.id for h in after}) == len(after) >= len(before[1])
    assert {r.status for r in inv.reconcile_bookings(bookings, holds).collect()} <= {"OK"}


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_repair_matches_a_loop_and_leaves_no_drift(spark, request, folder):
    location = request.getfixturevalue(folder)
    changes = jobs.repair_store_drift(spark, location)
    run = _latest_run(spark, "repair_store_drift")
    tables = [spark.read.parquet(f"{run}/{t}.parquet") for t in ("bookings", "seat_reservations", "flights")]
    check_repair(changes, *tables, serial.load(location)[:3])


def test_repair_of_small_tables(spark, tmp_path):
    t = dt.datetime(2026, 3, 1)
    flights = [(i, f"F{i}", "A", "LED", "MSQ", t, t, t.date(), 9, free, 10, status, None, None)
               for i, free, status in ((1, 2, "SCHEDULED"), (2, 0, "CANCELLED"), (3, 4, "SCHEDULED"))]
    bookings = [(i, on, "made up", "made@up.example", seats, 10, status, t, t) for i, on, seats, status in (
        (1, "1", 2, "CONFIRMED"),  # two good holds: the second goes
        (2, " 01", 3, "CONFIRMED"),  # wrong number of seats held: released, then reserved
        (3, "1", 3, "CONFIRMED"),  # no room after booking 2
        (4, "1", 1, "CONFIRMED"),  # smaller, so it still fits
        (5, "2", 1, "CANCELLED"),  # still holds a seat, which booking 6 gets
        (6, "2", 1, "CONFIRMED"), (7, "77", 1, "CONFIRMED"), (8, "3", 0, "CONFIRMED"), (9, "x", 1, "CONFIRMED"), (10, "x", 1, "CONFIRMED"))]
    holds = [(i, on, b, seats, status, t, t) for i, on, b, seats, status in (
        (1, "01", "1", 2, "ACTIVE"), (2, "1", "1", 2, "ACTIVE"), (3, "1", "2", 1, "ACTIVE"), (4, "2", "5", 1, "ACTIVE"),
        (5, "3", "007", 2, "ACTIVE"), (6, "x", "9", 1, "ACTIVE"), (7, "1", "4", 1, "RELEASED"), (8, "78", "gone", 5, "ACTIVE"))]
    f, b, h = (spark.createDataFrame(rows, s) for rows, s in ((flights, FLIGHTS), (bookings, BOOKINGS), (holds, HOLDS)))
    done = repair.repair_store_drift(b, h, f, t, _persist(spark, tmp_path))
    assert {r.booking_id: (r.released_holds, r.returned_seats, r.action) for r in done.changes.collect()} == {
        "1": (1, 2, "RELEASED"), "2": (1, 1, "RESERVED"), "3": (0, 0, "DELETED"), "4": (0, 0, "RESERVED"), "5": (1, 1, "RELEASED"), "6": (0, 0, "RESERVED"),
        "7": (0, 0, "DELETED"), "8": (0, 0, "DELETED"), "007": (1, 2, "RELEASED"), "10": (0, 0, "DELETED"), "gone": (1, 5, "RELEASED")}
    check_repair(done.changes, done.bookings, done.holds, done.flights, [[r.asDict() for r in t.collect()] for t in (f, h, b)])


@pytest.fixture(scope="module", params=["sf001", "odd"])
def replayed(request):
    """A folder of tables, its flights and commands, the state after a serial replay, and all outcomes."""
    location = request.getfixturevalue(request.param)
    flights, _, _, commands = serial.load(location)
    outcomes, state = serial.run(location, "replay")
    return location, flights, {c["seq"]: c for c in commands}, state, outcomes


def test_sales_match_a_loop(spark, replayed):
    location, flights, commands, state, outcomes = replayed
    served = {commands[s]["booking_id"] for s, o in outcomes.items() if o["outcome"] == "CONFIRMED"}
    away = defaultdict(dict)
    for s, o in outcomes.items():
        c = commands[s]
        if o["outcome"] == "SOLD_OUT" and c["booking_id"] not in served:
            refused = away[serial.parse_id(c["flight_id"])]
            refused[c["booking_id"]] = max(c["seat_count"], refused.get(c["booking_id"], 0))
    sold = defaultdict(lambda: [0, 0])
    for b in state.bookings.values():
        if b["status"] == "CONFIRMED":
            sold[serial.parse_id(b["flight_id"])][0] += b["seats"]
            sold[serial.parse_id(b["flight_id"])][1] += b["total_price"]
    want = {f["id"]: (*sold[f["id"]], sold[f["id"]][0] / f["total_seats"] if f["total_seats"] else None, len(away[f["id"]]), sum(away[f["id"]].values()))
            for f in flights}
    got = jobs.flight_sales_report(spark, location).collect()
    assert {r.flight_id: (r.sold_seats, int(r.revenue), r.load_factor, r.turned_away, r.turned_away_seats) for r in got} == want


def test_pace_matches_a_loop(spark, replayed):
    location, flights, commands, _, outcomes = replayed
    days = [c["ts"].date() for c in commands.values()]
    days = [min(days) + dt.timedelta(n) for n in range((max(days) - min(days)).days + 1)]
    got = {(r.flight_id, r.day): r for r in jobs.booking_pace(spark, location).collect()}
    assert set(got) == {(f["id"], d) for f in flights for d in days if d <= f["departure_date"]}
    left, route = {}, defaultdict(list)  # free seats that the last command of a day reports for its flight
    for s in sorted(outcomes):
        if commands[s]["op"] == "CREATE" and outcomes[s]["outcome"] == "CONFIRMED":
            left[serial.parse_id(commands[s]["flight_id"]), s] = outcomes[s]["seats_left"]
    by_id = {f["id"]: f for f in flights}
    for (flight, day), r in got.items():
        f = by_id[flight]
        assert r.days_before == (f["departure_date"] - day).days
        if f["total_seats"]:
            assert r.load_factor == pytest.approx(1 - r.free_seats / f["total_seats"])
            route[f["origin"], f["destination"], r.days_before].append(r.load_factor)
    for (flight, day), r in got.items():
        loads = route[by_id[flight]["origin"], by_id[flight]["destination"], r.days_before]
        assert r.route_load == (pytest.approx(sum(loads) / len(loads)) if loads else None)
    changes = serial_changes(location)
    for (flight, day), r in got.items():
        assert r.free_seats == by_id[flight]["available_seats"] + sum(n for at, n in changes[flight] if at.date() <= day)


def serial_changes(location):
    """Every change of free seats in a serial replay, as (time, seats) per flight."""
    flights, holds, bookings, commands = serial.load(location)
    state, changes = serial.State(flights, holds, bookings), defaultdict(list)
    for c in {c["seq"]: c for c in sorted(commands, key=lambda c: c["seq"])}.values():
        before = dict(state.free)
        if c["op"] == "CREATE":
            state.create(c)
        elif c["op"] == "CANCEL":
            state.release(c["booking_id"], True, "CANCELLED")
        for flight, seats in state.free.items():
            if seats != before[flight]:
                changes[flight].append((c["ts"], seats - before[flight]))
    return changes


def test_provider_load_of_attempts_without_duration(spark):
    at = lambda s: dt.datetime(2026, 3, 1, 0, 0, s, tzinfo=dt.timezone.utc)
    rows = [("p", at(1), at(5), "SUCCESS"), ("p", at(2), at(2), "ERROR"), ("p", at(5), at(6), "SUCCESS"), ("p", at(5), at(6), "ERROR"),
            ("q", at(1), at(3), "SUCCESS"), (None, at(1), at(9), "SUCCESS")]
    attempts = spark.createDataFrame(rows, "provider string, sent_at timestamp, ts timestamp, result string")
    got = {(r.provider, r.load): (r.attempts, r.failures, r.p95_ms) for r in metrics.provider_limits(attempts).collect()}
    assert got == {("p", 1): (1, 0, 4000.0), ("p", 2): (3, 2, 1000.0), ("q", 1): (1, 0, 2000.0)}


def test_latency_report_keeps_kinds_without_latencies(spark):
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(1, "A", at, at + dt.timedelta(milliseconds=250)), (2, "B", at, None)]
    sent = spark.createDataFrame(rows, "notification_id bigint, kind string, accepted_at timestamp, enqueued_at timestamp")
    attempts = spark.createDataFrame([], "notification_id bigint, channel string, ts timestamp, result string")
    got = {r.kind: tuple(r)[1:] for r in metrics.latency_report(sent, attempts).collect()}
    assert got == {"A": (250.0, 250.0, None, None, False), "ALL": (250.0, 250.0, None, None, False), "B": (None,) * 5}
