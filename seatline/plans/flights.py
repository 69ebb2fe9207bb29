"""Flight search and lookup jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from seatline.operators import flights as ops
from seatline.operators import journeys
from seatline.session import new_run_dir, use_utc
from seatline.sources.tables import read_table

# The route and day the example searches ask for.
SEARCH_ORIGIN = "QLV"
SEARCH_DESTINATION = "XOR"
SEARCH_INSTANT = dt.datetime(2026, 4, 1, 15, 30, tzinfo=dt.timezone.utc)


def flight_view(spark: SparkSession, location: str) -> DataFrame:
    """Every flight in the API flight shape."""
    use_utc(spark)
    return ops.flight_view(read_table(spark, location, "flights"))


def search_flights(spark: SparkSession, location: str) -> DataFrame:
    """All flights from QLV to XOR, whatever their status or free seats."""
    use_utc(spark)
    return ops.search_flights(read_table(spark, location, "flights"), SEARCH_ORIGIN, SEARCH_DESTINATION)


def search_flights_by_date(spark: SparkSession, location: str) -> DataFrame:
    """Flights from QLV to XOR whose stored departure date is the UTC day of 2026-04-01T15:30Z."""
    use_utc(spark)
    return ops.search_flights(
        read_table(spark, location, "flights"), SEARCH_ORIGIN, SEARCH_DESTINATION, SEARCH_INSTANT
    )


def search_flights_batch(spark: SparkSession, location: str) -> DataFrame:
    """Answer the whole searches table at once: (search_id, flight_id) pairs."""
    use_utc(spark)
    return ops.search_flights_batch(read_table(spark, location, "searches"), read_table(spark, location, "flights"))


def plan_journeys(spark: SparkSession, location: str) -> DataFrame:
    """Answer every search with the journey that arrives first, direct or with connections."""
    use_utc(spark)
    return journeys.plan_journeys(read_table(spark, location, "searches"), read_table(spark, location, "flights"))


def search_demand_by_route(spark: SparkSession, location: str) -> DataFrame:
    """Searches against offer per searched route and date."""
    use_utc(spark)
    return ops.search_demand_by_route(
        read_table(spark, location, "searches"), read_table(spark, location, "flights")
    )


def get_flight(spark: SparkSession, location: str) -> DataFrame:
    """Resolve every flight id text named by the booking commands."""
    use_utc(spark)
    return ops.get_flight(read_table(spark, location, "booking_commands"), read_table(spark, location, "flights"))


def export_flights_json(spark: SparkSession, location: str) -> DataFrame:
    """Write every flight as a JSON line in the API shape; return (id, json) read back."""
    use_utc(spark)
    out = new_run_dir(spark, "export_flights_json")
    objs = ops.flights_json(read_table(spark, location, "flights"))
    objs.write.mode("errorifexists").parquet(out + "/by_id")
    written = spark.read.parquet(out + "/by_id")
    written.select("json").write.mode("errorifexists").text(out + "/flights_jsonl")
    return written
