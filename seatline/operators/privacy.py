"""Personal-data retention, subject export and pseudonyms."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatline.operators.flights import JSON_OPTIONS


def split_by_cutoff(df: DataFrame, ts_col: str, cutoff) -> tuple[DataFrame, DataFrame]:
    """(kept, removed): rows at or after ``cutoff`` are kept; a filter the scan can use."""
    keep = F.col(ts_col) >= F.lit(cutoff)
    return df.filter(keep), df.filter(~keep | F.col(ts_col).isNull())


def _records(df: DataFrame, source: str, columns: list[str]) -> DataFrame:
    rec = F.to_json(F.struct(*[F.col(c) for c in columns]), JSON_OPTIONS)
    return df.select("request_id", "user_id", F.lit(source).alias("source"), rec.alias("record"))


def export_subject_data(
    requests: DataFrame, notifications: DataFrame, preferences: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Every stored record of each requesting user, one row per request and record, as JSON.

    Rows of other users are dropped before repeats are removed, so the work follows the
    requests, not the tables. Delivery attempts join through the user's notification ids.
    """
    req = requests.select("request_id", "user_id")
    asked = req.select("user_id").distinct()
    n = notifications.join(asked, "user_id", "left_semi").distinct().checkpoint()  # read by three branches
    p = preferences.join(asked, "user_id", "left_semi").distinct()
    owners = n.select("user_id", "notification_id").distinct()
    a = attempts.join(owners, "notification_id", "left_semi").distinct()
    return (
        _records(req.join(n, "user_id"), "notifications", notifications.columns)
        .unionByName(_records(req.join(p, "user_id"), "preferences", preferences.columns))
        .unionByName(_records(a.join(owners, "notification_id").join(req, "user_id"), "delivery_attempts", attempts.columns))
    )


def with_person(df: DataFrame, secret: str) -> DataFrame:
    """``df`` with a column person in place of passenger_name and passenger_email.

    The person is a keyed hash (HMAC-SHA256) of the email, without the white space around it
    and with ASCII letters in lower case; null where nothing is left of it. The hash runs
    in Python so that the secret never stands in a query plan, which Spark writes to its event log.
    """
    key = secret.encode()

    @F.pandas_udf("string")
    def person(emails: pd.Series) -> pd.Series:
        plain = [e.encode().strip(b" \t\r\n").lower() if e is not None else b"" for e in emails]
        return pd.Series([hmac.new(key, e, hashlib.sha256).hexdigest() if e else None for e in plain], dtype=object)

    named = [person("passenger_email").alias("person") if c == "passenger_email" else F.col(c) for c in df.columns]
    return df.select(named).drop("passenger_name")
