"""Journeys with connections against hand-worked flights and a plain search over all flights."""

import datetime as dt

import pytest

from seatline.operators.journeys import plan_journeys
from seatline.schemas import FLIGHTS, SEARCHES
from seatline.sources.tables import read_table

HOUR = dt.timedelta(hours=1)
DAY = dt.date(2026, 4, 1)


def at(hour, minute=0):
    return dt.datetime(2026, 4, 1, hour, minute)


def flight(i, origin, destination, departs, arrives, seats=5, status="SCHEDULED", day=DAY):
    return (i, f"F{i}", None, origin, destination, departs, arrives, day, 9, seats, 1, status, None, None)


def usable(f):
    return f.status == "SCHEDULED" and f.available_seats > 0 and f.arrival_time > f.departure_time


def slow_best(flights, destination):
    """Per flight id, (arrival, number of flights) of the best journey from it to ``destination``."""
    best = {}
    for f in sorted(flights, key=lambda f: f.departure_time, reverse=True):
        if f.destination == destination:
            best[f.id] = (f.arrival_time, 1)
            continue
        onward = [best[g.id] for g in flights if g.id in best and g.origin == f.destination and g.departure_time >= f.arrival_time + HOUR]
        if onward:
            arrival, number = min(onward)
            best[f.id] = (arrival, number + 1)
    return best


def starts(search, f):
    made = search.ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return f.origin == search.origin and f.departure_time > made and search.date in (None, f.departure_date)


def check(rows, searches, flights):
    flights = [f for f in flights if usable(f)]
    by_id = {f.id: f for f in flights}
    best = {d: slow_best(flights, d) for d in {s.destination for s in searches}}
    assert len(rows) == len(searches)
    found = {r.search_id: r for r in rows}
    for s in searches:
        options = [best[s.destination][f.id] for f in flights if starts(s, f) and f.id in best[s.destination]]
        r = found[s.search_id]
        assert (r.arrival_time, r.flights) == min(options, default=(None, None))
        if not options:
            assert r.flight_ids is None
            continue
        legs = [by_id[i] for i in r.flight_ids]
        assert starts(s, legs[0]) and legs[-1].destination == s.destination
        assert (legs[-1].arrival_time, len(legs)) == (r.arrival_time, r.flights)
        assert all(a.destination == b.origin and b.departure_time >= a.arrival_time + HOUR for a, b in zip(legs, legs[1:]))


def test_connections_times_and_dates(spark):
    flights = spark.createDataFrame([
        flight(1, "AAA", "CCC", at(8), at(15)),
        flight(2, "AAA", "BBB", at(8), at(9)),
        flight(3, "BBB", "CCC", at(9, 59), at(11)),  # leaves a minute too early
        flight(4, "BBB", "CCC", at(10), at(12)),
        flight(5, "BBB", "DDD", at(10), at(10, 30)),
        flight(6, "DDD", "CCC", at(11, 30), at(12)),  # as early as flight 4, with one flight more
        flight(7, "AAA", "CCC", at(7), at(9), seats=0),
        flight(8, "AAA", "CCC", at(7), at(9), status="CANCELLED"),
        flight(9, "AAA", "CCC", at(7), at(6)),
        flight(10, "CCC", "AAA", at(13), at(14), day=dt.date(2026, 4, 2)),
    ], FLIGHTS)
    made = at(7).replace(tzinfo=dt.timezone.utc)
    searches = spark.createDataFrame([
        (1, made, "AAA", "CCC", DAY),
        (2, made, "AAA", "CCC", None),
        (3, at(8).replace(tzinfo=dt.timezone.utc), "AAA", "CCC", None),  # flights at 8 left with the search
        (4, made, "AAA", "AAA", None),
        (5, made, "CCC", "AAA", DAY),  # its only flight has the next day's date
        (6, made, "aaa", "CCC", None),
        (7, made, "CCC", "ZZZ", None),
    ], SEARCHES)
    rows = {r.search_id: (r.arrival_time, r.flights, r.flight_ids) for r in plan_journeys(searches, flights).collect()}
    none = (None, None, None)
    assert rows == {1: (at(12), 2, [2, 4]), 2: (at(12), 2, [2, 4]), 3: none, 4: (at(14), 3, [2, 4, 10]), 5: none, 6: none, 7: none}


def test_no_flights(spark):
    searches = spark.createDataFrame([(1, at(7), "AAA", "CCC", None)], SEARCHES)
    assert [tuple(r) for r in plan_journeys(searches, spark.createDataFrame([], FLIGHTS)).collect()] == [(1, None, None, None)]


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_equals_a_plain_search(spark, request, tables):
    location = request.getfixturevalue(tables)
    searches, flights = read_table(spark, location, "searches"), read_table(spark, location, "flights")
    check(plan_journeys(searches, flights).collect(), searches.collect(), flights.collect())
