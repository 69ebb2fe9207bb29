"""Ingest and validation jobs: read a raw feed with its schema, check it, write the good rows
and quarantine the rest with the rules they break."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatline.operators import ingest as ops
from seatline.functions.columns import utc_literal
from seatline.operators import validation
from seatline.operators.ordering import ordered_position
from seatline.session import new_run_dir, use_utc
from seatline.sources.tables import read_table, write_table

# Cut-off splitting the flights feed into the loaded table and the rows to insert.
NEW_FLIGHTS_FROM = dt.date(2026, 5, 1)
LOAD_AS_OF = dt.datetime(2026, 3, 1)


def ingest_flight_schedule(spark: SparkSession, location: str) -> DataFrame:
    """Check every flight row; write valid ones as flights and the rest to a quarantine table."""
    use_utc(spark)
    out = new_run_dir(spark, "ingest_flight_schedule")
    checked = validation.flight_violations(read_table(spark, location, "flights"))
    write_table(checked, out, "checked")
    checked = spark.read.parquet(out + "/checked.parquet")
    good = checked.filter(F.size("violations") == 0).drop("violations")
    write_table(good, out, "flights")
    write_table(checked.filter(F.size("violations") > 0), out, "flights_quarantine")
    return checked.select("id", (F.size("violations") == 0).alias("ok"), "violations")


def load_new_flights(spark: SparkSession, location: str) -> DataFrame:
    """Bulk-insert new flight rows into the flights loaded before 1 May 2026.

    A new row is rejected when it breaks a table rule or repeats the
    (flight_number, departure_date) of a loaded row or of an earlier inserted row;
    inserted rows get the next ids in arrival order and the load time as audit
    times. Writes the new flights table and the rejected rows with their reasons.
    """
    use_utc(spark)
    out = new_run_dir(spark, "load_new_flights")
    flights = read_table(spark, location, "flights")
    is_old = F.coalesce(F.col("departure_date") < F.lit(NEW_FLIGHTS_FROM), F.lit(False))
    existing = flights.filter(is_old)
    new = flights.filter(~is_old).withColumnRenamed("id", "former_id")
    key = validation.FLIGHT_KEY
    taken = existing.select(*key).distinct().withColumn("_taken", F.lit(True))
    new = new.withColumn("violations", validation.sorted_names(*validation.flight_rule_flags(skip=("not_null:id",))))
    first_new = new.filter(F.size("violations") == 0).groupBy(*key).agg(F.min("former_id").alias("_first"))
    checked = (
        new.join(taken, key, "left")
        .join(first_new, key, "left")
    )
    repeat = F.coalesce(F.col("_taken"), F.lit(False)) | F.coalesce(F.col("_first") < F.col("former_id"), F.lit(False))
    checked = checked.withColumn(
        "outcome", F.when((F.size("violations") > 0) | repeat, "REJECTED").otherwise("INSERTED")
    ).withColumn(
        "violations",
        F.when(repeat, F.array_sort(F.array_union("violations", F.array(F.lit(validation.UNIQUE_FLIGHT_RULE)))))
        .otherwise(F.col("violations")),
    ).drop("_taken", "_first")
    inserted = checked.filter(F.col("outcome") == "INSERTED")
    base = existing.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    numbered = ordered_position(inserted, [], [F.col("former_id")], "_k").withColumn("id", base + F.col("_k"))
    write_table(numbered.select("former_id", "id"), out, "assigned")
    assigned = spark.read.parquet(out + "/assigned.parquet")
    new_rows = inserted.join(assigned, "former_id").withColumn("created_at", utc_literal(LOAD_AS_OF)).withColumn(
        "updated_at", utc_literal(LOAD_AS_OF)
    )
    cols = existing.columns
    table = existing.unionByName(new_rows.select(*[F.col(c).cast(existing.schema[c].dataType) for c in cols]))
    write_table(table, out, "flights")
    write_table(checked.filter(F.col("outcome") == "REJECTED"), out, "rejected")
    return checked.join(assigned, "former_id", "left").select("former_id", "outcome", "id")


def ingest_booking_commands(spark: SparkSession, location: str) -> DataFrame:
    """Drop redelivered commands, check their shape, write good ones by day, quarantine the rest."""
    use_utc(spark)
    out = new_run_dir(spark, "ingest_booking_commands")
    checked = ops.check_commands(read_table(spark, location, "booking_commands"))
    write_table(checked, out, "checked")
    checked = spark.read.parquet(out + "/checked.parquet")
    write_table(checked.filter("ok").drop("ok", "problems"), out, "booking_commands", partition_by=["day"])
    write_table(checked.filter(~F.col("ok")), out, "booking_commands_quarantine")
    return checked.select("seq", "day", "ok", "problems")


def ingest_booking_posts(spark: SparkSession, location: str) -> DataFrame:
    """Decode posted create-booking bodies; write decoded requests and quarantine MALFORMED bodies."""
    use_utc(spark)
    out = new_run_dir(spark, "ingest_booking_posts")
    decoded = ops.decode_booking_posts(read_table(spark, location, "booking_posts"))
    write_table(decoded, out, "decoded")
    decoded = spark.read.parquet(out + "/decoded.parquet")
    write_table(decoded.filter(F.col("status") == "OK").drop("body"), out, "booking_requests")
    write_table(decoded.filter(F.col("status") == "MALFORMED").select("request_id", "received_at", "body"),
                out, "booking_posts_quarantine")
    return decoded.drop("body")


def ingest_delivery_attempts(spark: SparkSession, location: str) -> DataFrame:
    """Drop exact repeats of worker reports, write usable ones, quarantine the rest with their problems."""
    use_utc(spark)
    out = new_run_dir(spark, "ingest_delivery_attempts")
    checked = ops.check_delivery_attempts(
        read_table(spark, location, "delivery_attempts"), read_table(spark, location, "notifications")
    )
    write_table(checked, out, "checked")
    checked = spark.read.parquet(out + "/checked.parquet")
    write_table(checked.filter(F.size("problems") == 0).drop("problems"), out, "delivery_attempts")
    bad = checked.filter(F.size("problems") > 0)
    write_table(bad, out, "delivery_attempts_quarantine")
    return bad


def validate_preferences(spark: SparkSession, location: str) -> DataFrame:
    """Preference rows naming unknown or repeated entries, muting transactional or disabling everything."""
    use_utc(spark)
    checked = ops.check_preferences(read_table(spark, location, "preferences"))
    return checked.filter(F.size("problems") > 0)


def validate_rows(spark: SparkSession, location: str) -> DataFrame:
    """Rule violations of every row of flights, bookings and seat_reservations."""
    use_utc(spark)
    return validation.validate_rows(
        read_table(spark, location, "flights"),
        read_table(spark, location, "bookings"),
        read_table(spark, location, "seat_reservations"),
    )


def find_duplicate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Primary and unique key values held by more than one row of the store tables."""
    use_utc(spark)
    return validation.find_duplicate_keys(
        read_table(spark, location, "flights"),
        read_table(spark, location, "bookings"),
        read_table(spark, location, "seat_reservations"),
    )
