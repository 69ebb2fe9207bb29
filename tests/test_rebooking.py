"""Rebooking against a loop over all flights, and searches against both logs worked off in order."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from seatline.operators import inventory as inv
from seatline.operators.rebooking import FreeSeats, rebook_cancelled_flights, tables_after
from seatline.plans import inventory as jobs
from tests import serial_inventory as serial
from tests.compare import duck
from tests.test_hand_worked import BOOKINGS, FLIGHTS, HOLDS


def slow_rebooking(bookings, flights):
    free = {f["id"]: f["available_seats"] for f in flights}
    by_id, out = {f["id"]: f for f in flights}, {}
    for b in sorted(bookings, key=lambda b: b["id"]):
        old = by_id.get(serial.parse_id(b["flight_id"]))
        if b["status"] != "CONFIRMED" or b["seats"] <= 0 or old is None or old["status"] != "CANCELLED":
            continue
        fits = [f for f in flights if f["status"] == "SCHEDULED" and (f["origin"], f["destination"]) == (old["origin"], old["destination"])
                and f["departure_time"] >= old["departure_time"] and free[f["id"]] >= b["seats"]]
        to = min(fits, key=lambda f: (f["departure_time"], f["id"]), default=None)
        if to:
            free[to["id"]] -= b["seats"]
        out[b["id"]] = (old["id"], to and to["id"], "REBOOKED" if to else "CANCELLED")
    return out


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_job_matches_a_loop(spark, request, folder):
    location = request.getfixturevalue(folder)
    want = slow_rebooking(*(duck(location, f"SELECT * FROM {t}") for t in ("bookings", "flights")))
    got = jobs.rebook_cancelled_flights(spark, location).collect()
    assert {r.booking_id: (r.old_flight_id, r.new_flight_id, r.outcome) for r in got} == want


def test_tables_of_a_small_route(spark):
    day = lambda n: dt.datetime(2026, 3, n)
    flight = lambda i, status, departs, free, to="MSQ": (i, f"F{i}", "A", "LED", to, day(departs), day(departs), day(departs).date(), 9, free, 10, status, None, None)
    flights = [flight(1, "CANCELLED", 10, 2), flight(2, "SCHEDULED", 9, 9), flight(3, "SCHEDULED", 11, 3), flight(4, "SCHEDULED", 10, 1), flight(5, "SCHEDULED", 12, 9, "KZN")]
    booking = lambda i, on, seats, status="CONFIRMED": (i, on, "made up", "made@up.example", seats, 10, status, day(1), day(1))
    bookings = [booking(1, " 01", 2), booking(2, "1", 3), booking(3, "1", 1), booking(4, "1", 1), booking(5, "1", 1, "CANCELLED"), booking(6, "3", 1)]
    holds = [(7, "1", "1", 2, "ACTIVE", day(1), day(1)), (8, "3", "2", 3, "ACTIVE", day(1), day(1)), (9, "3", "6", 1, "ACTIVE", day(1), day(1)), (10, "1", "4", 1, "EXPIRED", day(1), day(1))]
    f, b, h = (spark.createDataFrame(rows, s) for rows, s in ((flights, FLIGHTS), (bookings, BOOKINGS), (holds, HOLDS)))
    moves = rebook_cancelled_flights(b, f)
    assert {r.booking_id: r.new_flight_id for r in moves.collect()} == {1: 3, 2: None, 3: 4, 4: 3}
    after = tables_after(moves, b, h, f, day(2))
    assert {r.id: (r.flight_id, r.status) for r in after.bookings.collect()} == {
        1: ("3", "CONFIRMED"), 2: ("1", "CANCELLED"), 3: ("4", "CONFIRMED"), 4: ("3", "CONFIRMED"), 5: ("1", "CANCELLED"), 6: ("3", "CONFIRMED")}
    assert sorted((r.id, r.flight_id, r.booking_id, r.seat_count, r.status) for r in after.holds.collect()) == [
        (7, "1", "1", 2, "RELEASED"), (8, "3", "2", 3, "RELEASED"), (9, "3", "6", 1, "ACTIVE"), (10, "1", "4", 1, "RELEASED"),
        (11, "3", "1", 2, "ACTIVE"), (12, "4", "3", 1, "ACTIVE"), (13, "3", "4", 1, "ACTIVE")]
    assert {r.id: r.available_seats for r in after.flights.collect()} == {1: 4, 2: 9, 3: 3, 4: 0, 5: 9}
    assert {r.drift for r in inv.audit_inventory(after.flights, after.holds, opening=(f, h)).collect()} == {0}


def test_free_seats_finds_the_first_fit():
    pick = random.Random(1)
    for n in (0, 1, 2, 5, 64, 100):
        seats = [pick.randint(0, 9) for _ in range(n)]
        tree = FreeSeats(list(seats))
        for _ in range(200):
            start, need = pick.randint(0, n), pick.randint(1, 9)
            want = next((i for i in range(start, n) if seats[i] >= need), None)
            assert tree.first(start, need) == want
            if want is not None:
                seats[want] -= need
                tree.take(want, need)


class Recorder(dict):
    """Free seats that remember every change, for the command being worked off."""

    def __init__(self, values):
        super().__init__(values)
        self.now, self.changes = None, defaultdict(list)

    def __setitem__(self, flight, seats):
        self.changes[flight].append((self.now, seats - self.get(flight)))
        super().__setitem__(flight, seats)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_searches_see_the_seats_of_their_time(spark, request, folder):
    location = request.getfixturevalue(folder)
    flights, holds, bookings, commands = serial.load(location)
    state = serial.State(flights, holds, bookings)
    state.free = Recorder(state.free)
    for c in {c["seq"]: c for c in sorted(commands, key=lambda c: c["seq"])}.values():
        state.free.now = c["ts"]
        if c["op"] == "CREATE":
            state.create(c)
        elif c["op"] == "CANCEL":
            state.release(c["booking_id"], True, "CANCELLED")
    want = {}
    for s in duck(location, "SELECT search_id, ts, origin, destination, date FROM searches"):
        for f in flights:
            if (f["origin"], f["destination"]) == (s["origin"], s["destination"]) and s["date"] in (None, f["departure_date"]):
                want[s["search_id"], f["id"]] = f["available_seats"] + sum(n for at, n in state.free.changes[f["id"]] if at <= s["ts"])
    got = jobs.replay_searches(spark, location).collect()
    assert {(r.search_id, r.flight_id): r.available_seats for r in got} == want and len(got) == len(want)
