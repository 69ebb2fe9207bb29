"""How flights sold: what a replay of the command log left booked, turned away and free."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatline.functions.columns import ascii_int, utc_day


def flight_sales_report(flights: DataFrame, bookings: DataFrame, requests: DataFrame) -> DataFrame:
    """Per flight: seats sold, revenue, load factor, and bookings turned away for lack of seats.

    ``bookings`` is the final table and ``requests`` the outcome of every command. A
    booking counts as turned away where it was refused as SOLD_OUT, unless it was
    confirmed at any time, on any flight; it wanted the most seats it asked for there.
    """
    sold = (
        bookings.filter(F.col("status") == "CONFIRMED").groupBy(ascii_int("flight_id").alias("_fk"))
        .agg(F.sum("seats").alias("sold"), F.sum(F.col("total_price").cast("decimal(28,0)")).alias("revenue"))
    )
    creates = requests.filter(F.col("op") == "CREATE")
    served = creates.filter(F.col("outcome") == "CONFIRMED").select("booking_id").distinct()
    refused = (
        creates.filter(F.col("outcome") == "SOLD_OUT").groupBy("booking_id", ascii_int("flight_id").alias("_rk"))
        .agg(F.max("seat_count").alias("wanted"))
        .join(served, "booking_id", "left_anti")
        .groupBy("_rk").agg(F.count(F.lit(1)).alias("away"), F.sum("wanted").alias("away_seats"))
    )
    number = lambda c, kind="bigint": F.coalesce(F.col(c), F.lit(0)).cast(kind)
    return flights.join(sold, F.col("id") == F.col("_fk"), "left").join(refused, F.col("id") == F.col("_rk"), "left").select(
        F.col("id").alias("flight_id"), number("sold").alias("sold_seats"), number("revenue", "decimal(38,0)").alias("revenue"),
        F.when(F.col("total_seats") != 0, number("sold") / F.col("total_seats")).alias("load_factor"),
        number("away").alias("turned_away"), number("away_seats").alias("turned_away_seats"),
    )


def booking_pace(flights: DataFrame, changes: DataFrame, commands: DataFrame, persist) -> DataFrame:
    """Free seats and load factor of every flight at the end of each day up to its departure, with the mean
    load of its route as many days before departure.

    Days run from the first to the last command. ``changes`` are changes of free seats
    (flight_id, ts, delta); ``persist`` writes a DataFrame and returns it read back.
    """
    first, last = commands.agg(F.min(utc_day("ts")), F.max(utc_day("ts"))).first()
    per_day = changes.groupBy("flight_id", utc_day("ts").alias("day")).agg(F.sum("delta").alias("delta"))
    until = F.least(F.lit(last).cast("date"), F.col("departure_date"))
    calendar = flights.filter(F.col("departure_date") >= F.lit(first).cast("date")).select(
        F.col("id").alias("flight_id"), "origin", "destination", "departure_date", "total_seats", "available_seats",
        F.explode(F.sequence(F.lit(first).cast("date"), until)).alias("day"),
    )
    so_far = Window.partitionBy("flight_id").orderBy("day")  # one row a day
    free = F.col("available_seats") + F.sum(F.coalesce("delta", F.lit(0))).over(so_far)
    pace = persist(
        calendar.join(per_day, ["flight_id", "day"], "left").withColumn("free_seats", free.cast("bigint")).select(
            "flight_id", "day", F.date_diff("departure_date", "day").alias("days_before"), "free_seats",
            F.when(F.col("total_seats") != 0, 1 - F.col("free_seats") / F.col("total_seats")).alias("load_factor"), "origin", "destination",
        ),
        "pace",
    )
    place = ["origin", "destination", "days_before"]
    usual = pace.groupBy(*place).agg(F.avg("load_factor").alias("route_load"))
    return pace.join(usual, place).select("flight_id", "day", "days_before", "free_seats", "load_factor", "route_load")
