"""Checks applied when raw feeds enter the store: commands, posted JSON bodies,
delivery reports and channel preferences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatline.functions.columns import email_ok, sorted_names, trimmed, utc_day
from seatline.schemas import CHANNELS, DELIVERY_RESULTS, KINDS

COMMAND_OPS = ["CREATE", "CANCEL"]
PAYLOAD = ["flight_id", "passenger_name", "passenger_email", "seat_count"]


def check_commands(commands: DataFrame) -> DataFrame:
    """Commands once per seq with their UTC day and shape problems.

    bad_op: op other than CREATE or CANCEL; cancel_payload: a CANCEL that carries a
    payload field; missing_field: a CREATE without one. Values are judged later,
    when the command is applied.
    """
    any_payload = F.lit(False)
    missing = F.lit(False)
    for c in PAYLOAD:
        any_payload = any_payload | F.col(c).isNotNull()
        missing = missing | F.col(c).isNull()
    problems = sorted_names(
        ("bad_op", ~F.col("op").isin(COMMAND_OPS) | F.col("op").isNull()),
        ("cancel_payload", (F.col("op") == "CANCEL") & any_payload),
        ("missing_field", (F.col("op") == "CREATE") & missing),
    )
    return (
        commands.dropDuplicates(["seq"])
        .withColumn("day", utc_day("ts"))
        .withColumn("problems", problems)
        .withColumn("ok", F.size("problems") == 0)
    )


def _is_json_string(v: Column, key: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{key}", "variant")) == "STRING"


def _is_one_json_value(text: Column) -> Column:
    """Whether nothing follows the first JSON value: parsers stop after it, so it is put into an
    array and an object, and text after the value breaks at least one of them."""
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    in_object = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))) == F.array(F.lit("v"))
    return F.coalesce(in_array & in_object, F.lit(False))


def decode_booking_posts(posts: DataFrame) -> DataFrame:
    """Decode create-booking bodies: (request_id, received_at, status, four fields, body).

    A body is usable when, trimmed, it is one JSON object whose flight_id,
    passenger_name and passenger_email are JSON strings and whose seat_count is a
    JSON integer literal within 32 bits; the email needs an '@' with a character
    on each side. Anything else is MALFORMED with the four fields null. The
    variant parse gives exact JSON types; the text form of seat_count tells an
    integer literal from a fraction such as 1.0.
    """
    body = F.trim(F.col("body"), F.lit(" \t\r\n"))
    v = F.try_parse_json(body)
    raw = F.from_json(body, "seat_count STRING")
    seat_text = raw["seat_count"]
    seat_type = F.schema_of_variant(F.variant_get(v, "$.seat_count", "variant"))
    seat_ok = (
        seat_type.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | seat_type.startswith("DECIMAL(")
    ) & seat_text.rlike(r"\A-?[0-9]+\z") & seat_text.try_cast("int").isNotNull()
    email = F.variant_get(v, "$.passenger_email", "string")
    usable = (
        _is_one_json_value(body)
        & F.schema_of_variant(v).startswith("OBJECT")
        & _is_json_string(v, "flight_id")
        & _is_json_string(v, "passenger_name")
        & _is_json_string(v, "passenger_email")
        & seat_ok
        & email_ok(email)
    )
    usable = F.coalesce(usable, F.lit(False))

    def keep(c: Column) -> Column:
        return F.when(usable, c)

    return posts.select(
        "request_id",
        "received_at",
        F.when(usable, "OK").otherwise("MALFORMED").alias("status"),
        keep(F.variant_get(v, "$.flight_id", "string")).alias("flight_id"),
        keep(F.variant_get(v, "$.passenger_name", "string")).alias("passenger_name"),
        keep(email).alias("passenger_email"),
        keep(seat_text.try_cast("int")).alias("seat_count"),
        "body",
    )


def check_delivery_attempts(attempts: DataFrame, notifications: DataFrame) -> DataFrame:
    """Distinct delivery reports with their problems (bad_channel, bad_result,
    bad_attempt_num, unknown_notification, ts_before_sent)."""
    known = notifications.select(F.col("notification_id").alias("_known")).distinct()
    rows = attempts.distinct()
    j = rows.join(known, rows["notification_id"] == known["_known"], "left")
    problems = sorted_names(
        ("bad_channel", ~F.col("channel").isin(CHANNELS)),
        ("bad_result", ~F.col("result").isin(DELIVERY_RESULTS)),
        ("bad_attempt_num", F.col("attempt_num") < 1),
        ("unknown_notification", F.col("_known").isNull()),
        ("ts_before_sent", F.col("ts") < F.col("sent_at")),
    )
    return j.withColumn("problems", problems).drop("_known")


def _bad_entries(arr: str, allowed: list[str]) -> Column:
    lst = F.col(arr)
    unknown = F.exists(lst, lambda x: F.coalesce(~x.isin(allowed), F.lit(True)))
    repeated = F.size(F.array_distinct(lst)) < F.size(lst)
    return F.coalesce(unknown | repeated, F.lit(False))


def check_preferences(preferences: DataFrame) -> DataFrame:
    """Preference rows with their problems (bad_preferred, bad_disabled, bad_muted,
    mutes_transactional, all_disabled, null_list)."""
    disabled_norm = F.transform("disabled_channels", lambda x: F.lower(trimmed(x)))
    muted_norm = F.transform("muted_kinds", lambda x: F.upper(trimmed(x)))
    all_off = F.array_contains(disabled_norm, "push") & F.array_contains(disabled_norm, "email") & F.array_contains(
        disabled_norm, "sms"
    )
    problems = sorted_names(
        ("bad_preferred", F.col("preferred_channel").isNotNull() & ~F.col("preferred_channel").isin(CHANNELS)),
        ("bad_disabled", _bad_entries("disabled_channels", CHANNELS)),
        ("bad_muted", _bad_entries("muted_kinds", KINDS)),
        ("mutes_transactional", F.array_contains(muted_norm, "TRANSACTIONAL")),
        ("all_disabled", all_off),
        ("null_list", F.col("disabled_channels").isNull() | F.col("muted_kinds").isNull()),
    )
    return preferences.select("user_id", problems.alias("problems"))
