"""Repair of drift between the booking store and the seat holds.

Every confirmed booking ends with exactly one ACTIVE hold, on its flight and for its
seats, and nothing else holds seats. Which holds are good is a join; the seats of
all others go back first, so they can serve bookings that have none. Those are
granted seats as requests are that come in order of their ids.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatline.functions.columns import ascii_int, decimal_text_key, same_id
from seatline.operators import inventory as inv


@dataclass
class Repaired:
    """``changes`` has one row per booking id that was touched; the others are the new tables."""

    changes: DataFrame
    bookings: DataFrame
    holds: DataFrame
    flights: DataFrame


def good_holds(bookings: DataFrame, holds: DataFrame) -> DataFrame:
    """(booking, hold): the lowest ACTIVE hold that agrees with a confirmed booking in flight and seats."""
    confirmed = bookings.filter(F.col("status") == "CONFIRMED").select(
        F.col("id").alias("booking"), F.col("flight_id").alias("_flight"), F.col("seats").alias("_seats")
    )
    active = holds.filter(F.col("status") == "ACTIVE").select("id", "flight_id", "seat_count", decimal_text_key("booking_id").alias("booking"))
    agree = (F.col("seat_count") == F.col("_seats")) & same_id("flight_id", "_flight")
    return active.join(confirmed, "booking").filter(agree).groupBy("booking").agg(F.min("id").alias("hold"))


def _requests(bookings: DataFrame, good: DataFrame, flights: DataFrame) -> DataFrame:
    """Confirmed bookings without a good hold, as requests for seats in the form that ``grant_creates`` takes."""
    unheld = bookings.filter(F.col("status") == "CONFIRMED").join(good, F.col("id") == F.col("booking"), "left_anti")
    wanted = unheld.select(F.col("id").alias("b"), "flight_id", F.col("seats").cast("bigint").alias("need"), ascii_int("flight_id").alias("_fk"))
    found = wanted.join(flights.select(F.col("id").alias("fid"), F.col("available_seats").cast("bigint").alias("fopen")), F.col("_fk") == F.col("fid"), "left")
    possible = F.coalesce(F.col("fid").isNotNull() & (F.col("need") > 0), F.lit(False))
    none, no = F.lit(None).cast("bigint"), F.lit(False)
    return found.select(
        F.col("b").alias("seq"), "b", "flight_id", "fid", "need", "fopen", no.alias("zero"),
        F.when(possible, inv.CANDIDATE).otherwise(inv.STATIC).alias("kind"),
        # none of them holds seats
        no.alias("active0"), F.lit(True).alias("has0"), none.alias("hf"), F.lit(0).cast("bigint").alias("hs"), F.lit(0).cast("bigint").alias("hopen"),
    )


def repair_store_drift(bookings: DataFrame, holds: DataFrame, flights: DataFrame, as_of: dt.datetime, persist) -> Repaired:
    """Release holds that no booking justifies, then reserve seats for confirmed bookings without a hold,
    by ascending id; a booking that cannot have its seats is deleted.

    New holds date from ``as_of``. ``persist(df, name)`` writes a DataFrame and returns it read back.
    """
    good = persist(good_holds(bookings, holds), "good_holds")
    bad = holds.filter(F.col("status") == "ACTIVE").join(good, F.col("id") == F.col("hold"), "left_anti")
    bad = persist(bad.select("id", "booking_id", ascii_int("flight_id").alias("flight"), F.col("seat_count").cast("bigint").alias("delta")), "released_holds")
    freed = persist(inv.flights_after(flights, bad), "flights_after_release")

    requests = persist(inv.with_booking_marks(_requests(bookings, good, freed)), "requests")
    granted = inv.grant_creates(requests, inv.BOOKING_API, persist)
    decided = persist(requests.join(granted, "seq", "left").select("b", "flight_id", "need", "flight", "delta"), "decisions")
    reserved, deleted = decided.filter("flight IS NOT NULL"), decided.filter("flight IS NULL")

    released = bad.groupBy("booking_id").agg(F.count(F.lit(1)).alias("released_holds"), F.sum("delta").alias("returned_seats"))
    action = F.when(F.col("flight").isNotNull(), "RESERVED").otherwise("DELETED").alias("action")
    changes = released.join(decided.select(F.col("b").cast("string").alias("booking_id"), action), "booking_id", "full_outer").select(
        "booking_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("released_holds", "returned_seats")],
        F.coalesce("action", F.lit("RELEASED")).alias("action"),
    )

    marked = holds.join(bad.select(F.col("id").alias("_bad")), F.col("id") == F.col("_bad"), "left").withColumn(
        "status", F.when(F.col("_bad").isNotNull(), "RELEASED").otherwise(F.col("status"))
    )
    added = inv.numbered_holds(reserved.select(F.col("b").alias("booking_id"), "flight_id", F.col("need").alias("seat_count")), holds, as_of)
    return Repaired(
        changes, bookings.join(deleted, F.col("id") == F.col("b"), "left_anti"),
        marked.select(holds.columns).unionByName(added), inv.flights_after(freed, reserved),
    )
