"""Delivery and load metrics: attempt counts with subtotals, SMS share, latency
percentiles and the daily load profile, in exact and approximate forms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatline.functions.columns import ascii_int, utc_day
from seatline.operators.delivery import dedupe_notifications, first_success
from seatline.operators.ordering import exact_percentiles, running_sum

SMS_SHARE_THRESHOLD = 0.05
ENQUEUE_TARGET_MS = 200.0


def delivery_metrics(attempts: DataFrame) -> DataFrame:
    """Attempts, successes and success rate by channel, provider, result and return code,
    with subtotals at every level of that order (``rollup``) and the grand total."""
    cols = ["channel", "provider", "result", "return_code"]
    agg = attempts.rollup(*cols).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("result") == "SUCCESS").alias("successes"),
    )
    level = (F.lit(len(cols)) - F.bit_count("_gid")).cast("int")
    return agg.select(
        *cols,
        level.alias("level"),
        "attempts",
        "successes",
        (F.col("successes") / F.col("attempts")).alias("success_rate"),
    )


def sms_share(attempts: DataFrame, threshold: float = SMS_SHARE_THRESHOLD) -> DataFrame:
    """Per UTC hour: notifications delivered (by their earliest success), how many by SMS,
    their share and whether it is above ``threshold``."""
    won = first_success(attempts).withColumn("hour", F.date_trunc("hour", "ts"))
    per = won.groupBy("hour").agg(
        F.count(F.lit(1)).alias("delivered"), F.count_if(F.col("channel") == "sms").alias("by_sms")
    )
    share = F.col("by_sms") / F.col("delivered")
    return per.select("hour", "delivered", "by_sms", share.alias("share"), (share > threshold).alias("alert"))


def _ms_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1000.0)


def latencies(notifications: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per notification: kind, enqueue latency and first-success latency in milliseconds."""
    n = dedupe_notifications(notifications).select("notification_id", "kind", "accepted_at", "enqueued_at")
    won = first_success(attempts).select("notification_id", F.col("ts").alias("_won"))
    j = n.join(won, "notification_id", "left")
    return j.select(
        "kind",
        _ms_between(F.col("accepted_at"), F.col("enqueued_at")).alias("enqueue_ms"),
        _ms_between(F.col("accepted_at"), F.col("_won")).alias("success_ms"),
    )


def _with_all(df: DataFrame) -> DataFrame:
    """Every row twice: with its own kind and with ALL."""
    return df.withColumn("kind", F.explode(F.array("kind", F.lit("ALL"))))


def latency_report(notifications: DataFrame, attempts: DataFrame) -> DataFrame:
    """Exact p95 and p99 of enqueue and first-success latency per kind and for ALL,
    and whether enqueue p95 is below 200 ms. Percentiles are found by numbering the
    sorted values across partitions, never by gathering a kind's values in one task."""
    metrics = ["enqueue", "success"]
    # both latencies in one column: a single pass over the data counts the values of all four percentiles
    values = [F.struct(F.lit(m).alias("metric"), F.col(f"{m}_ms").alias("ms")) for m in metrics]
    values.append(F.struct(F.lit("none").alias("metric"), F.lit(0.0).alias("ms")))  # keeps kinds that have neither latency
    stacked = _with_all(latencies(notifications, attempts)).select("kind", F.explode(F.array(*values)).alias("v")).select("kind", "v.*")
    found = exact_percentiles(stacked, ["kind", "metric"], "ms", [0.95, 0.99])
    value = lambda m, p: F.max(F.when(F.col("metric") == m, F.col(p))).alias(f"{m}_{p}_ms")
    report = found.groupBy("kind").agg(*[value(m, p) for m in metrics for p in ("p95", "p99")])
    return report.withColumn("enqueue_target_met", F.col("enqueue_p95_ms") < ENQUEUE_TARGET_MS)


def approx_latency_report(notifications: DataFrame, attempts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """latency_report from mergeable quantile sketches (rank error at most 1/accuracy),
    cheap enough for the full history."""
    lat = _with_all(latencies(notifications, attempts))
    agg = lat.groupBy("kind").agg(
        F.percentile_approx("enqueue_ms", [0.95, 0.99], accuracy).alias("e"),
        F.percentile_approx("success_ms", [0.95, 0.99], accuracy).alias("s"),
    )
    return agg.select(
        "kind",
        F.col("e")[0].alias("enqueue_p95_ms"), F.col("e")[1].alias("enqueue_p99_ms"),
        F.col("s")[0].alias("success_p95_ms"), F.col("s")[1].alias("success_p99_ms"),
        (F.col("e")[0] < ENQUEUE_TARGET_MS).alias("enqueue_target_met"),
    )


def provider_limits(attempts: DataFrame) -> DataFrame:
    """Per provider and number of attempts under way at once: attempts, failures and response times.

    An attempt is under way from sent_at until just before ts. Starts and ends are
    counted per moment, and their running sum, split across tasks for a busy
    provider, is the load at each moment; no attempt is compared with another.
    """
    a = attempts.filter(F.col("provider").isNotNull()).select(
        "provider", "sent_at", "ts", (F.col("result") != "SUCCESS").alias("failed"), (F.col("ts") > F.col("sent_at")).alias("lasts")
    )
    # an attempt without duration is never under way, yet its moment must be there to be looked up
    moments = a.select("provider", F.explode(F.array(
        F.struct(F.col("sent_at").alias("at"), F.col("lasts").cast("bigint").alias("change")),
        F.struct(F.col("ts").alias("at"), (-F.col("lasts").cast("bigint")).alias("change")),
    )).alias("m")).groupBy("provider", "m.at").agg(F.sum("m.change").alias("change"))
    loads = running_sum(moments, ["provider"], ["at"], F.col("change"), "_before")
    loads = loads.select("provider", F.col("at").alias("sent_at"), (F.col("_before") + F.col("change")).alias("under_way"))
    milliseconds = (F.unix_micros("ts") - F.unix_micros("sent_at")) / F.lit(1000.0)
    timed = a.join(loads, ["provider", "sent_at"]).select(
        "provider", (F.col("under_way") + (~F.col("lasts")).cast("bigint")).alias("load"), "failed", milliseconds.alias("ms")
    )
    counts = timed.groupBy("provider", "load").agg(F.count(F.lit(1)).alias("attempts"), F.count_if("failed").alias("failures"))
    return counts.join(exact_percentiles(timed, ["provider", "load"], "ms", [0.95, 0.99]), ["provider", "load"]).select(
        "provider", "load", "attempts", "failures", (F.col("failures") / F.col("attempts")).alias("failure_rate"),
        F.col("p95").alias("p95_ms"), F.col("p99").alias("p99_ms"),
    )


def _load_base(notifications: DataFrame) -> DataFrame:
    return dedupe_notifications(notifications).select(
        "user_id", "accepted_at", utc_day("accepted_at").alias("day")
    ).withColumn("month", F.trunc("day", "month"))


def _peaks(base: DataFrame) -> DataFrame:
    per_second = base.groupBy("day", F.date_trunc("second", "accepted_at").alias("_s")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_second.groupBy("day").agg(F.max("_n").alias("peak_per_second"))


def _profile(per_day: DataFrame, peaks: DataFrame, per_month: DataFrame) -> DataFrame:
    j = per_day.join(peaks, "day").withColumn("month", F.trunc("day", "month")).join(per_month, "month")
    return j.select(
        "day", "notifications", "users",
        (F.col("notifications") / F.lit(86400.0)).alias("mean_per_second"),
        "peak_per_second",
        (F.col("notifications") / F.col("users")).alias("per_user"),
        "month_users",
    )


def load_profile(notifications: DataFrame) -> DataFrame:
    """Per UTC day: notifications, distinct users, mean and peak per second, notifications
    per user, and distinct users over the day's month (exact counts)."""
    base = _load_base(notifications)
    per_day = base.groupBy("day").agg(
        F.count(F.lit(1)).alias("notifications"), F.count_distinct("user_id").alias("users")
    )
    per_month = base.groupBy("month").agg(F.count_distinct("user_id").alias("month_users"))
    return _profile(per_day, _peaks(base), per_month)


def approx_load_profile(notifications: DataFrame, rsd: float = 0.005) -> DataFrame:
    """load_profile with user counts from HyperLogLog sketches (relative standard error ``rsd``)."""
    base = _load_base(notifications)
    per_day = base.groupBy("day").agg(
        F.count(F.lit(1)).alias("notifications"), F.approx_count_distinct("user_id", rsd).alias("users")
    )
    per_month = base.groupBy("month").agg(F.approx_count_distinct("user_id", rsd).alias("month_users"))
    return _profile(per_day, _peaks(base), per_month)


def approx_heavy_flights(commands: DataFrame, min_share: float = 0.01, max_items: int = 16384) -> DataFrame:
    """Flights drawing at least ``min_share`` of all create requests ("1" and "01" together),
    with their approximate share.

    A frequent-items sketch (``approx_top_k``) is built map-side and merged, so
    memory stays bounded however many flights there are. With ``max_items``
    tracked its count error is below 3.5 / max_items of the population (0.0002
    for the default), so keeping estimated shares of at least ``min_share`` minus
    half a tenth of it reports every flight at or above ``min_share`` and none far below.
    """
    c = commands.filter(F.col("op") == "CREATE").dropDuplicates(["seq"])
    keyed = c.select(ascii_int("flight_id").alias("flight_id")).filter(F.col("flight_id").isNotNull())
    k = int(2.0 / min_share)
    sketch = keyed.agg(
        F.count(F.lit(1)).alias("_total"),
        F.expr(f"approx_top_k(flight_id, {k}, {max_items})").alias("_top"),
    )
    items = sketch.select("_total", F.explode("_top").alias("_e"))
    share = F.col("_e.count") / F.col("_total")
    return items.filter(share >= min_share * 0.95).select(
        F.col("_e.item").cast("bigint").alias("flight_id"), share.cast("double").alias("share")
    )
