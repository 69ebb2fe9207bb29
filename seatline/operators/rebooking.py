"""Moving the passengers of cancelled flights to later flights on the same route.

Bookings are served one at a time by id, and each takes the earliest later flight
that still has room for all of it. What one booking takes, the next cannot have, so
a route is worked off in order; routes have nothing in common and run apart. The
flights of a route stand in a tree of free seats by departure, which finds the first
one with enough room in as many steps as the tree is high.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatline.functions.columns import ascii_int, decimal_text_key, utc_literal
from seatline.operators.inventory import _holds_after, flights_after, numbered_holds

_MOVES = "booking_id bigint, old_flight_id bigint, new_flight_id bigint, seats bigint"


class FreeSeats:
    """Free seats of flights in order of departure; each node of the tree holds the most below it."""

    def __init__(self, seats: list[int]):
        self.size = 1 << max(0, len(seats) - 1).bit_length()
        self.most = [0] * self.size + seats + [0] * (self.size - len(seats))
        for i in range(self.size - 1, 0, -1):
            self.most[i] = max(self.most[2 * i], self.most[2 * i + 1])

    def first(self, start: int, need: int) -> int | None:
        """The first flight from place ``start`` on with at least ``need`` (above 0) free seats."""
        i = start + self.size
        if start >= self.size:
            return None
        while self.most[i] < need:
            while i & 1:
                i >>= 1
            if not i:
                return None
            i += 1
        while i < self.size:
            i *= 2
            i += self.most[i] < need
        return i - self.size

    def take(self, place: int, seats: int) -> None:
        i = place + self.size
        self.most[i] -= seats
        while i := i >> 1:
            self.most[i] = max(self.most[2 * i], self.most[2 * i + 1])


def _work_off(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by route: first its flights by departure, then its stranded bookings by id."""
    from bisect import bisect_left

    route, flights, departures, free, tree = None, [], [], [], None
    for batch in batches:
        moves = []
        for origin, destination, booking_id, flight_id, departure, seats in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (origin, destination) != route:
                route, flights, departures, free, tree = (origin, destination), [], [], [], None
            if booking_id is None:
                flights.append(flight_id)
                departures.append(departure)
                free.append(seats)
                continue
            tree = tree or FreeSeats(free)
            place = tree.first(bisect_left(departures, departure), seats)
            if place is not None:
                tree.take(place, seats)
            moves.append((booking_id, flight_id, None if place is None else flights[place], seats))
        columns = [pa.array(c, pa.int64()) for c in zip(*moves, strict=True)] or [pa.array([], pa.int64())] * 4
        yield pa.RecordBatch.from_arrays(columns, ["booking_id", "old_flight_id", "new_flight_id", "seats"])


def rebook_cancelled_flights(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """(booking_id, old_flight_id, new_flight_id, seats) of every confirmed booking on a cancelled flight;
    new_flight_id is null where no later flight on the route has room."""
    route = ["origin", "destination"]
    departs = F.unix_micros(F.col("departure_time").cast("timestamp")).alias("departs")
    cancelled = flights.filter(F.col("status") == "CANCELLED").select(F.col("id").alias("flight"), *route, departs)
    wanted = bookings.filter((F.col("status") == "CONFIRMED") & (F.col("seats") > 0)).select(
        F.col("id").alias("booking"), ascii_int("flight_id").alias("flight"), F.col("seats").cast("bigint").alias("seats")
    )
    columns = [*route, "booking", "flight", "departs", "seats"]
    stranded = wanted.join(cancelled, "flight").select(*columns)
    open_flights = (
        flights.filter((F.col("status") == "SCHEDULED") & (F.col("available_seats") > 0))
        .select(*route, F.lit(None).cast("bigint").alias("booking"), F.col("id").alias("flight"), departs, F.col("available_seats").cast("bigint").alias("seats"))
        .join(stranded.select(*route).distinct(), route, "left_semi")
    )
    by_departure = F.when(F.col("booking").isNull(), F.col("departs"))
    rows = open_flights.unionByName(stranded).repartition(*route)
    return rows.sortWithinPartitions(*route, F.col("booking").asc_nulls_first(), by_departure, "flight").mapInArrow(_work_off, _MOVES)


@dataclass
class Rebooked:
    bookings: DataFrame
    holds: DataFrame
    flights: DataFrame


def tables_after(moves: DataFrame, bookings: DataFrame, holds: DataFrame, flights: DataFrame, as_of: dt.datetime) -> Rebooked:
    """The three tables once ``moves`` have happened at ``as_of``.

    A moved booking names its new flight and has a new ACTIVE hold there; one
    without room is CANCELLED. The holds that stranded bookings had are RELEASED, and the
    seats of those still active are free again on the flight they were held on.
    """
    now = utc_literal(as_of)
    m = moves.select(F.col("booking_id").alias("_b"), F.col("new_flight_id").alias("_to"), F.col("seats").alias("_seats"))
    changed = bookings.join(m, bookings["id"] == m["_b"], "left")
    new = {
        "flight_id": F.coalesce(F.col("_to").cast("string"), F.col("flight_id")),
        "status": F.when(F.col("_b").isNotNull() & F.col("_to").isNull(), "CANCELLED").otherwise(F.col("status")),
        "updated_at": F.when(F.col("_b").isNotNull(), now).otherwise(F.col("updated_at")),
    }
    new_bookings = changed.select(*[new.get(c, F.col(c)).alias(c) for c in bookings.columns])

    moved = m.filter(F.col("_to").isNotNull())
    added = numbered_holds(moved.select(F.col("_b").alias("booking_id"), F.col("_to").alias("flight_id"), F.col("_seats").alias("seat_count")), holds, as_of)
    all_holds = _holds_after(holds, moves.select("booking_id")).unionByName(added)

    freed = (
        holds.filter(F.col("status") == "ACTIVE").withColumn("_k", decimal_text_key("booking_id"))
        .join(m, F.col("_k") == F.col("_b"), "left_semi")
        .select(ascii_int("flight_id").alias("flight"), F.col("seat_count").cast("bigint").alias("delta"))
    )
    taken = moved.select(F.col("_to").alias("flight"), (-F.col("_seats")).alias("delta"))
    return Rebooked(new_bookings, all_holds, flights_after(flights, freed.unionByName(taken)))
