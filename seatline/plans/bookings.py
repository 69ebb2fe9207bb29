"""Booking read, lookup, pricing and export jobs."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatline.operators import bookings as ops
from seatline.operators import metrics, privacy
from seatline.operators.ingest import decode_booking_posts
from seatline.session import new_run_dir, use_utc
from seatline.sources.tables import read_table, table_path, write_table

SECRET_VARIABLE = "SEATLINE_PSEUDONYM_SECRET"


def booking_view(spark: SparkSession, location: str) -> DataFrame:
    """Every booking in the API booking shape."""
    use_utc(spark)
    return ops.booking_view(read_table(spark, location, "bookings"))


def list_bookings(spark: SparkSession, location: str) -> DataFrame:
    """Bookings by exact email with their position, newest id first, for every email at once."""
    use_utc(spark)
    return ops.list_bookings(read_table(spark, location, "bookings"))


def get_booking(spark: SparkSession, location: str) -> DataFrame:
    """Look up every booking id named by a cancel command."""
    use_utc(spark)
    return ops.get_booking(read_table(spark, location, "booking_commands"), read_table(spark, location, "bookings"))


def export_bookings_by_email(spark: SparkSession, location: str) -> DataFrame:
    """Write one JSON array of bookings per exact email; return (passenger_email, bookings, json)."""
    use_utc(spark)
    out = new_run_dir(spark, "export_bookings_by_email")
    ops.bookings_json_by_email(read_table(spark, location, "bookings")).write.mode("errorifexists").json(out + "/by_email")
    return spark.read.schema("passenger_email STRING, bookings BIGINT, json STRING").json(out + "/by_email")


def price_requests(spark: SparkSession, location: str) -> DataFrame:
    """Price every create command against its flight."""
    use_utc(spark)
    return ops.price_requests(read_table(spark, location, "booking_commands"), read_table(spark, location, "flights"))


def has_active_reservation(spark: SparkSession, location: str) -> DataFrame:
    """For every booking id in the command log, whether the hold snapshot already holds seats for it."""
    use_utc(spark)
    return ops.has_active_reservation(
        read_table(spark, location, "booking_commands"), read_table(spark, location, "seat_reservations")
    )


def assign_ids(spark: SparkSession, location: str) -> DataFrame:
    """Number posted bookings above the largest booking id, in arrival order."""
    use_utc(spark)
    posts = read_table(spark, location, "booking_posts").select("request_id", "received_at")
    ids = read_table(spark, location, "bookings").select("id")
    return ops.assign_ids(posts, ids, [F.col("received_at"), F.col("request_id")]).select("request_id", "booking_id")


def approx_heavy_flights(spark: SparkSession, location: str) -> DataFrame:
    """Flights drawing at least one percent of all create requests, with their approximate share."""
    use_utc(spark)
    return metrics.approx_heavy_flights(read_table(spark, location, "booking_commands"))


def pseudonymize_bookings_to(spark: SparkSession, location: str, out: str, secret: str) -> DataFrame:
    """Write the three booking tables to ``out`` with a pseudonym in place of name and email; return who booked what."""
    tables = {
        "bookings": (read_table(spark, location, "bookings"), "id", "seats"),
        "booking_commands": (read_table(spark, location, "booking_commands").dropDuplicates(["seq"]), "seq", "seat_count"),
        "booking_posts": (decode_booking_posts(read_table(spark, location, "booking_posts")).drop("body"), "request_id", "seat_count"),
    }
    rows = None
    for name, (table, row_id, seats) in tables.items():
        write_table(privacy.with_person(table, secret), out, name)
        written = spark.read.parquet(table_path(out, name)).select(
            F.lit(name).alias("source"), F.col(row_id).alias("row_id"), "person", "flight_id", F.col(seats).alias("seats")
        )
        rows = written if rows is None else rows.unionByName(written)
    return rows


def pseudonymize_bookings(spark: SparkSession, location: str) -> DataFrame:
    """A copy of all booking data for analysts in which a pseudonym stands for each passenger.

    The environment variable SEATLINE_PSEUDONYM_SECRET of the driver process keeps pseudonyms
    equal across runs. Without it each run draws a secret and forgets it.
    """
    use_utc(spark)
    secret = os.environ.get(SECRET_VARIABLE) or secrets.token_hex(32)
    return pseudonymize_bookings_to(spark, location, new_run_dir(spark, "pseudonymize_bookings"), secret)
