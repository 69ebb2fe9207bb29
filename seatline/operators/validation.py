"""Table rules: not-null, length, range and status checks, and key uniqueness.

Each rule has a stable name (``not_null:<column>``, ``length:<column>``,
``check:<column>``, ``unique:<columns>``); a row's violations are the sorted,
distinct names of the rules it breaks. Rules follow the store's DDL, so a null
only breaks its not-null rule, never a range or status check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatline.functions.columns import sorted_names, text_len
from seatline.schemas import BOOKING_STATUSES, FLIGHT_STATUSES, HOLD_STATUSES

FLIGHT_NOT_NULL = [
    "id", "flight_number", "airline", "origin", "destination", "departure_time", "arrival_time",
    "departure_date", "total_seats", "available_seats", "price", "status",
]
BOOKING_NOT_NULL = ["id", "flight_id", "passenger_name", "passenger_email", "seats", "total_price", "status"]
HOLD_NOT_NULL = ["id", "flight_id", "booking_id", "seat_count", "status", "expires_at"]

FLIGHT_KEY = ["flight_number", "departure_date"]
UNIQUE_FLIGHT_RULE = "unique:flight_number,departure_date"


def _not_null(cols: list[str]) -> list[tuple[str, Column]]:
    return [(f"not_null:{c}", F.col(c).isNull()) for c in cols]


def _too_long(col: str, limit: int) -> tuple[str, Column]:
    return (f"length:{col}", text_len(col) > limit)


def flight_rule_flags(skip: tuple[str, ...] = ()) -> list[tuple[str, Column]]:
    flags = _not_null(FLIGHT_NOT_NULL) + [
        _too_long("flight_number", 10),
        _too_long("airline", 100),
        _too_long("origin", 3),
        _too_long("destination", 3),
        ("check:total_seats", F.col("total_seats") <= 0),
        ("check:available_seats", F.col("available_seats") < 0),
        ("check:price", F.col("price") <= 0),
        ("check:status", ~F.col("status").isin(FLIGHT_STATUSES)),
    ]
    return [(n, c) for n, c in flags if n not in skip]


def booking_rule_flags() -> list[tuple[str, Column]]:
    return _not_null(BOOKING_NOT_NULL) + [
        _too_long("flight_id", 100),
        _too_long("passenger_name", 100),
        _too_long("passenger_email", 100),
        ("check:seats", F.col("seats") <= 0),
        ("check:total_price", F.col("total_price") <= 0),
        ("check:status", ~F.col("status").isin(BOOKING_STATUSES)),
    ]


def hold_rule_flags() -> list[tuple[str, Column]]:
    return _not_null(HOLD_NOT_NULL) + [
        _too_long("flight_id", 100),
        _too_long("booking_id", 100),
        ("check:seat_count", F.col("seat_count") <= 0),
        ("check:status", ~F.col("status").isin(HOLD_STATUSES)),
    ]


def flight_violations(flights: DataFrame, with_unique: bool = True) -> DataFrame:
    """flights plus ``violations``; with ``with_unique`` every row of a repeated
    (flight_number, departure_date) pair breaks the unique rule."""
    flags = flight_rule_flags()
    if not with_unique:
        return flights.withColumn("violations", sorted_names(*flags))
    # counted per pair with a map-side-combined aggregation and joined back, so a repeated
    # pair never gathers its rows in one task
    repeated = (
        flights.filter(F.col("flight_number").isNotNull() & F.col("departure_date").isNotNull())
        .groupBy(*FLIGHT_KEY)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select(*FLIGHT_KEY, F.lit(True).alias("_repeated"))
    )
    j = flights.join(repeated, FLIGHT_KEY, "left")
    flags = flags + [(UNIQUE_FLIGHT_RULE, F.col("_repeated"))]
    return j.withColumn("violations", sorted_names(*flags)).drop("_repeated").select(*flights.columns, "violations")


def validate_rows(flights: DataFrame, bookings: DataFrame, holds: DataFrame) -> DataFrame:
    """Every row of the three store tables that breaks a rule: table_name, id, violations."""
    parts = [
        ("flights", flights, flight_rule_flags()),
        ("bookings", bookings, booking_rule_flags()),
        ("seat_reservations", holds, hold_rule_flags()),
    ]
    out = None
    for name, df, flags in parts:
        v = df.select(F.lit(name).alias("table_name"), "id", sorted_names(*flags).alias("violations"))
        v = v.filter(F.size("violations") > 0)
        out = v if out is None else out.unionByName(v)
    return out


def find_duplicate_keys(flights: DataFrame, bookings: DataFrame, holds: DataFrame) -> DataFrame:
    """Key values held by more than one row (primary keys and the flight's unique key).

    Aggregation runs map-side first, so only one row per key and task is shuffled.
    """
    def dup(df: DataFrame, table: str, key_name: str, value: Column, not_null: Column) -> DataFrame:
        return (
            df.filter(not_null)
            .groupBy(value.alias("key_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(key_name).alias("key_name"), "key_value", "rows")
        )

    idv = F.col("id").cast("string")
    pair = F.concat(F.col("flight_number"), F.lit("|"), F.date_format("departure_date", "yyyy-MM-dd"))
    return (
        dup(flights, "flights", "id", idv, F.col("id").isNotNull())
        .unionByName(dup(flights, "flights", "flight_number,departure_date", pair,
                         F.col("flight_number").isNotNull() & F.col("departure_date").isNotNull()))
        .unionByName(dup(bookings, "bookings", "id", idv, F.col("id").isNotNull()))
        .unionByName(dup(holds, "seat_reservations", "id", idv, F.col("id").isNotNull()))
    )
