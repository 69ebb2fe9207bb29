"""Service-call reliability: per-call summaries over retries, circuit-breaker outage
episodes and monthly availability.

Transport failures are UNAVAILABLE and DEADLINE_EXCEEDED; only they may be
retried, at most three attempts per call. The breaker trips after five
transport failures without an OK call in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatline.operators.ordering import kth_smallest, running_sum
from seatline.schemas import TRANSPORT_FAILURES

MAX_ATTEMPTS = 3
TRIP_THRESHOLD = 5
AVAILABILITY_TARGET = 0.999


def summarize_calls(attempts: DataFrame) -> DataFrame:
    """One row per call over its attempts (exact repeats count once): client, first ts,
    attempts, final code, elapsed ms, and breaches of the retry policy.

    Repeated rows are copies, so every aggregate is a min, max or distinct count
    and the whole summary is one map-side-combined aggregation.
    """
    transport = F.col("code").isin(TRANSPORT_FAILURES)
    agg = attempts.groupBy("call_id").agg(
        F.min("client_id").alias("client_id"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("_last"),
        F.count_distinct("attempt_num").alias("attempts"),
        F.max_by("code", "attempt_num").alias("final_code"),
        F.max("attempt_num").alias("_top"),
        F.min(F.when(~transport, F.col("attempt_num"))).alias("_first_other"),
    )
    elapsed = F.floor((F.unix_micros("_last") - F.unix_micros("first_ts")) / F.lit(1000)).cast("bigint")
    return agg.select(
        "call_id", "client_id", "first_ts", "attempts", "final_code",
        elapsed.alias("elapsed_ms"),
        (F.col("attempts") > MAX_ATTEMPTS).alias("too_many"),
        F.coalesce(F.col("_first_other") < F.col("_top"), F.lit(False)).alias("bad_retry"),
    )


def outage_episodes(calls: DataFrame, threshold: int = TRIP_THRESHOLD) -> DataFrame:
    """Runs of a client's calls (by first_ts, then call_id) without an OK call that hold at
    least ``threshold`` transport failures: start, trip and end times and failures.

    A run's number is the count of the client's OK calls before it (gaps and
    islands). The count is a running sum that splits a busy client across
    partitions; the trip time is the threshold-th failure, found by a salted top-k.
    """
    ok = F.col("final_code") == "OK"
    failed = F.col("final_code").isin(TRANSPORT_FAILURES)
    base = calls.select("client_id", "call_id", "first_ts", ok.alias("_ok"), failed.alias("_failed"))
    runs = running_sum(base, ["client_id"], ["first_ts", "call_id"], F.col("_ok").cast("bigint"), "run")
    per_run = runs.groupBy("client_id", "run").agg(
        F.count_if("_failed").alias("failures"),
        F.min(F.when(F.col("_failed"), F.col("first_ts"))).alias("started_at"),
        F.min(F.when(F.col("_ok"), F.col("first_ts"))).alias("ended_at"),
    ).filter(F.col("failures") >= threshold)
    trips = kth_smallest(
        runs.filter("_failed"), ["client_id", "run"], ["first_ts", "call_id"], threshold
    ).select("client_id", "run", F.col("kth.first_ts").alias("tripped_at"))
    return per_run.join(trips, ["client_id", "run"]).select(
        "client_id", "started_at", "tripped_at", "ended_at", "failures"
    )


def availability_report(calls: DataFrame, target: float = AVAILABILITY_TARGET) -> DataFrame:
    """Per UTC month of first_ts: calls, calls ending in a transport failure, availability."""
    per = calls.groupBy(F.trunc(F.to_date("first_ts"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("final_code").isin(TRANSPORT_FAILURES)).alias("failed"),
    )
    avail = F.lit(1.0) - F.col("failed") / F.col("calls")
    return per.select("month", "calls", "failed", avail.alias("availability"), (avail >= target).alias("target_met"))


def breaches_by_client(calls: DataFrame) -> DataFrame:
    """Per calling client and UTC day of first_ts: calls, calls with too many attempts, calls
    retried after a non-transport code, and calls breaching either rule."""
    return calls.groupBy("client_id", F.to_date("first_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if("too_many").alias("too_many"),
        F.count_if("bad_retry").alias("bad_retry"),
        F.count_if(F.col("too_many") | F.col("bad_retry")).alias("breaching_calls"),
    )
