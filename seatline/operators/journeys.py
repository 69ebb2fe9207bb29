"""Journeys with connections: for every search, the flights that arrive first.

What a traveller reaches depends only on the flight taken first, so journeys are planned
once per flight and destination, not per search. Round k finds the best journeys of at
most k flights: each flight looks up the best journey, of the round before, that starts
where it lands and late enough. For each destination, flights and lookups of an airport
stand in one line by time, and a running maximum over it answers them all: even the
busiest airport is spread over as many tasks as there are destinations. The rounds end when one
changes nothing. Searches are answered in the same way, but their lines, which may be
long for a popular route, are themselves split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatline.operators.ordering import running_max

CONNECTION_US = 3_600_000_000  # time between landing and the next departure


def _micros(c: str) -> Column:
    return F.unix_micros(F.col(c).cast("timestamp"))


def _journey(arrives: Column, flights: Column, ids: Column) -> Column:
    """A journey that is greater the earlier it arrives and then the fewer flights it has."""
    return F.struct((-arrives).alias("early"), (-flights).alias("few"), ids.alias("ids"))


def _latest_first() -> list[Column]:
    return [F.col("at").desc(), F.col("ask").asc_nulls_first()]


def _line(journeys: DataFrame, asks: DataFrame, keys: list[str]) -> DataFrame:
    """``journeys`` (keys, at, journey) and ``asks`` (keys, at, ask) in one table; sorted by
    ``_latest_first``, the journeys an ask may take come before it."""
    return journeys.select(*keys, "at", "journey").unionByName(asks.select(*keys, "at", "ask"), allowMissingColumns=True)


def journeys_by_first_flight(flights: DataFrame) -> DataFrame:
    """(origin, to, at, day, journey): the best journey to every airport that a flight can lead to, with the time
    and date of its departure."""
    usable = flights.filter((F.col("status") == "SCHEDULED") & (F.col("available_seats") > 0) & (F.col("arrival_time") > F.col("departure_time")))
    usable = usable.select("id", "origin", "destination", F.col("departure_date").alias("day"), _micros("departure_time").alias("at"),
                           _micros("arrival_time").alias("arrives")).checkpoint()
    direct = usable.select("origin", F.col("destination").alias("to"), "at", "day", _journey(F.col("arrives"), F.lit(1), F.array("id")).alias("journey"))
    lands = usable.select(F.col("destination").alias("origin"), (F.col("arrives") + CONNECTION_US).alias("at"),
                          F.struct("id", "origin", F.col("at").alias("departs"), "day").alias("ask"))
    so_far = Window.partitionBy("origin", "to").orderBy(*_latest_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    best, before = direct, None
    while True:
        total = F.sum(F.col("journey.early").cast("decimal(38,0)"))
        # journeys only ever get better, so equal sums mean that none did
        state = best.agg(F.count("*"), total, F.sum("journey.few")).first()
        if state == before:
            return best
        before = state
        reached = best.select("origin", "to").distinct()
        asks = lands.join(reached, "origin").filter("to != origin")
        onward = _line(best, asks, ["origin", "to"]).withColumn("best", F.max("journey").over(so_far))
        through = onward.filter("ask IS NOT NULL AND best IS NOT NULL").select(
            F.col("ask.origin").alias("origin"), "to", F.col("ask.departs").alias("at"), F.col("ask.day").alias("day"),
            _journey(-F.col("best.early"), 1 - F.col("best.few"), F.concat(F.array("ask.id"), "best.ids")).alias("journey"),
        )
        best = direct.unionByName(through).checkpoint()


def plan_journeys(searches: DataFrame, flights: DataFrame) -> DataFrame:
    """(search_id, arrival_time, flights, flight_ids): the journey that arrives first and, among those, one with the
    fewest flights; all null where no journey exists.

    A journey starts after the search was made and, if the search names a date, on it.
    """
    by_flight = journeys_by_first_flight(flights)
    any_day = by_flight.withColumn("day", F.lit(None).cast("date"))
    asks = searches.select("origin", F.col("destination").alias("to"), F.col("date").alias("day"), (F.unix_micros("ts") + 1).alias("at"),
                           F.col("search_id").alias("ask"))
    keys = ["origin", "to", "day"]
    found = running_max(_line(by_flight.unionByName(any_day), asks, keys), keys, _latest_first(), F.col("journey"), "best")
    found = found.filter(F.col("ask").isNotNull()).select(F.col("ask").alias("search_id"), "best")
    return searches.select("search_id").join(found, "search_id", "left").select(
        "search_id", F.timestamp_micros(-F.col("best.early")).cast("timestamp_ntz").alias("arrival_time"),
        (-F.col("best.few")).cast("int").alias("flights"), F.col("best.ids").alias("flight_ids"),
    )
