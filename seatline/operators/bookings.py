"""Booking reads: the API booking shape, per-email listing, id lookup, pricing and hold checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatline.functions.columns import ascii_int, decimal_text_key, ntz_as_utc
from seatline.operators.flights import JSON_OPTIONS
from seatline.operators.ordering import ordered_position

BOOKING_VIEW_COLUMNS = [
    "id", "flight_id", "passenger_name", "passenger_email", "seat_count", "total_price", "status", "created_at",
]


def booking_view(bookings: DataFrame) -> DataFrame:
    """Bookings in the API shape: text id, seats as seat_count, no updated_at; values unchanged."""
    return bookings.select(
        F.col("id").cast("string").alias("id"),
        "flight_id",
        "passenger_name",
        "passenger_email",
        F.col("seats").alias("seat_count"),
        "total_price",
        "status",
        ntz_as_utc("created_at").alias("created_at"),
    )


def list_bookings(bookings: DataFrame) -> DataFrame:
    """Every booking with its position among the bookings of its exact email, highest numeric id first.

    Cancelled bookings are included. Positions are computed without a
    single-task window per email, so one address holding most rows still spreads out.
    """
    ranked = ordered_position(
        bookings.select("id", "passenger_email"), ["passenger_email"], [F.col("id").desc()], "position"
    )
    view = booking_view(bookings).withColumnRenamed("id", "id_text").withColumn("_id", F.col("id_text").cast("bigint"))
    # bookings.id is unique, so the position joins back on it
    j = view.join(ranked.select(F.col("id").alias("_id"), "position"), "_id")
    return j.select(
        "passenger_email",
        F.col("position").cast("int").alias("position"),
        F.col("id_text").alias("id"),
        "flight_id", "passenger_name", "seat_count", "total_price", "status", "created_at",
    )


def get_booking(commands: DataFrame, bookings: DataFrame) -> DataFrame:
    """Look up every booking id that cancel commands name; missing ones have found = false."""
    requested = commands.filter(F.col("op") == "CANCEL").select("booking_id").distinct()
    view = booking_view(bookings).withColumn("_id", F.col("id").cast("bigint")).drop("id")
    j = requested.join(view, requested["booking_id"] == view["_id"], "left")
    return j.select(
        "booking_id",
        F.col("_id").isNotNull().alias("found"),
        "flight_id", "passenger_name", "passenger_email", "seat_count", "total_price", "status", "created_at",
    )


def bookings_json_by_email(bookings: DataFrame) -> DataFrame:
    """One row per exact email: the number of bookings and a JSON array of them, newest id first."""
    view = booking_view(bookings)
    obj = F.to_json(F.struct(*[F.col(c) for c in BOOKING_VIEW_COLUMNS]), JSON_OPTIONS)
    items = view.select("passenger_email", F.struct((-F.col("id").cast("bigint")).alias("k"), obj.alias("j")).alias("e"))
    grouped = items.groupBy("passenger_email").agg(
        F.count(F.lit(1)).alias("bookings"), F.array_sort(F.collect_list("e")).alias("es")
    )
    return grouped.select(
        "passenger_email",
        "bookings",
        F.concat(F.lit("["), F.array_join(F.transform("es", lambda e: e["j"]), ","), F.lit("]")).alias("json"),
    )


def dedupe_commands(commands: DataFrame) -> DataFrame:
    """Commands once per seq: rows sharing a seq are redelivered copies of one command."""
    return commands.dropDuplicates(["seq"])


def creates(commands: DataFrame) -> DataFrame:
    return dedupe_commands(commands.filter(F.col("op") == "CREATE"))


def price_requests(commands: DataFrame, flights: DataFrame) -> DataFrame:
    """Price every create request: its flight must exist and be SCHEDULED; total = price * seats."""
    c = creates(commands).withColumn("_fk", ascii_int("flight_id"))
    f = flights.select(F.col("id").alias("_fid"), "price", F.col("status").alias("_fstatus"))
    j = c.join(f, c["_fk"] == f["_fid"], "left")
    total = F.try_multiply(F.col("price"), F.col("seat_count").cast("bigint"))
    outcome = (
        F.when(F.col("flight_id").isNull() | F.col("seat_count").isNull(), "MALFORMED")
        .when(F.col("_fk").isNull(), "INVALID_FLIGHT_ID")
        .when(F.col("_fid").isNull(), "FLIGHT_NOT_FOUND")
        .when(F.col("_fstatus") != "SCHEDULED", "NOT_SCHEDULED")
        .when(total.isNull(), "INVALID_ROW")
        .otherwise("PRICED")
    )
    return j.select("seq", outcome.alias("outcome"), total.alias("_t")).select(
        "seq", "outcome", F.when(F.col("outcome") == "PRICED", F.col("_t")).alias("total_price")
    )


def active_holds_by_booking(holds: DataFrame) -> DataFrame:
    """ACTIVE holds per booking id: (booking_key, active_holds). A hold names its booking by
    the id's exact decimal text."""
    return (
        holds.filter(F.col("status") == "ACTIVE")
        .select(decimal_text_key("booking_id").alias("booking_key"))
        .filter(F.col("booking_key").isNotNull())
        .groupBy("booking_key")
        .agg(F.count(F.lit(1)).alias("active_holds"))
    )


def has_active_reservation(commands: DataFrame, holds: DataFrame) -> DataFrame:
    """For every booking id in the command log: does an ACTIVE hold already name it, and how many."""
    ids = commands.select("booking_id").distinct()
    act = active_holds_by_booking(holds)
    j = ids.join(act, ids["booking_id"] == act["booking_key"], "left")
    n = F.coalesce(F.col("active_holds"), F.lit(0)).cast("bigint")
    return j.select("booking_id", (n > 0).alias("has_active"), n.alias("active_holds"))


def assign_ids(rows: DataFrame, existing_ids: DataFrame, order: list, out_col: str = "booking_id") -> DataFrame:
    """Number ``rows`` max(existing id) + 1, + 2, ... in ``order``, like a serial key.

    ``existing_ids`` has one column ``id``. The numbering is exact and gap-free
    without a single-task window (see ``ordered_position``).
    """
    base = existing_ids.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    pos = ordered_position(rows, [], order, "_k")
    return pos.withColumn(out_col, base + F.col("_k")).drop("_k")
