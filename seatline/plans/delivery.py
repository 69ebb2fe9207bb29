"""Notification delivery jobs: opt-outs, plans, deduplication, state, traces, campaign
rules, audits, metrics, retention and subject export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatline.operators import delivery as ops
from seatline.operators import metrics, privacy
from seatline.session import new_run_dir, use_utc
from seatline.sources.tables import read_table, write_table

# Retention: personal delivery records are kept for 14 days before 31 March 2026.
RETENTION_AS_OF = dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc)
RETENTION = dt.timedelta(days=14)


def _n(spark, location):
    return read_table(spark, location, "notifications")


def _p(spark, location):
    return read_table(spark, location, "preferences")


def _a(spark, location):
    return read_table(spark, location, "delivery_attempts")


def apply_opt_outs(spark: SparkSession, location: str) -> DataFrame:
    """Notifications left after dropping the kinds users muted (never TRANSACTIONAL)."""
    use_utc(spark)
    return ops.apply_opt_outs(_n(spark, location), _p(spark, location))


def plan_channels(spark: SparkSession, location: str) -> DataFrame:
    """The ordered channel plan of every kept notification."""
    use_utc(spark)
    return ops.plan_channels(_n(spark, location), _p(spark, location))


def dedupe_attempts(spark: SparkSession, location: str) -> DataFrame:
    """One delivery attempt per notification, channel and attempt number, the earliest reported."""
    use_utc(spark)
    return ops.dedupe_attempts(_a(spark, location))


def delivery_state(spark: SparkSession, location: str) -> DataFrame:
    """Plan channels, deduplicate attempts and write each notification's delivery state."""
    use_utc(spark)
    out = new_run_dir(spark, "delivery_state")
    plans = ops.plan_channels(_n(spark, location), _p(spark, location))
    state = ops.delivery_state(plans, ops.dedupe_attempts(_a(spark, location)))
    write_table(state, out, "delivery_state")
    return spark.read.parquet(out + "/delivery_state.parquet")


def attempt_trace(spark: SparkSession, location: str) -> DataFrame:
    """The chain of attempts per correlation id with the reason for each channel."""
    use_utc(spark)
    return ops.attempt_trace(_n(spark, location), _p(spark, location), ops.dedupe_attempts(_a(spark, location)))


def failover_funnel(spark: SparkSession, location: str) -> DataFrame:
    """How far down their channel plans notifications got, and which channel delivered them."""
    use_utc(spark)
    plans = ops.plan_channels(_n(spark, location), _p(spark, location))
    return ops.failover_funnel(plans, ops.dedupe_attempts(_a(spark, location)))


def dedupe_campaign(spark: SparkSession, location: str) -> DataFrame:
    """Exactly one marketing send per user and campaign."""
    use_utc(spark)
    return ops.dedupe_campaign(_n(spark, location))


def apply_quota(spark: SparkSession, location: str) -> DataFrame:
    """Admit at most three non-transactional notifications per user and UTC day."""
    use_utc(spark)
    return ops.apply_quota(_n(spark, location))


def dispatch_notifications(spark: SparkSession, location: str) -> DataFrame:
    """Whether, when and on which channel each notification is sent, at most one a user and day
    besides transactional ones.

    Writes the sends by lane (transactional or bulk), day and channel, and the rest with the reason.
    """
    use_utc(spark)
    out = new_run_dir(spark, "dispatch_notifications")
    write_table(ops.dispatch_notifications(_n(spark, location), _p(spark, location)), out, "decisions")
    decided = read_table(spark, out, "decisions")
    lane = F.when(F.col("kind") == "TRANSACTIONAL", "transactional").otherwise("bulk")
    sends = decided.filter(F.col("decision") == "SEND").withColumn("lane", lane)
    folders = ["lane", "send_day", "channel"]
    write_table(sends.select("notification_id", *folders).hint("rebalance", *folders), out, "sends", folders)
    write_table(decided.filter(F.col("decision") != "SEND").select("notification_id", "decision"), out, "not_sent")
    return decided.select("notification_id", "decision", "channel", "send_day")


def audit_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """Notifications delivered twice, sent off plan, or sent by SMS too early."""
    use_utc(spark)
    plans = ops.plan_channels(_n(spark, location), _p(spark, location))
    return ops.audit_deliveries(plans, ops.dedupe_attempts(_a(spark, location)))


def audit_campaign_sends(spark: SparkSession, location: str) -> DataFrame:
    """User and campaign pairs whose marketing send did not succeed exactly once."""
    use_utc(spark)
    return ops.audit_campaign_sends(_n(spark, location), ops.dedupe_attempts(_a(spark, location)))


def delivery_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Attempt counts and success rates with subtotals."""
    use_utc(spark)
    return metrics.delivery_metrics(ops.dedupe_attempts(_a(spark, location)))


def sms_share(spark: SparkSession, location: str) -> DataFrame:
    """Hourly share of deliveries that went by SMS, with an alert flag."""
    use_utc(spark)
    return metrics.sms_share(ops.dedupe_attempts(_a(spark, location)))


def latency_report(spark: SparkSession, location: str) -> DataFrame:
    """Exact enqueue and first-success latency percentiles per kind."""
    use_utc(spark)
    return metrics.latency_report(_n(spark, location), ops.dedupe_attempts(_a(spark, location)))


def approx_latency_report(spark: SparkSession, location: str) -> DataFrame:
    """Approximate enqueue and first-success latency percentiles per kind."""
    use_utc(spark)
    return metrics.approx_latency_report(_n(spark, location), ops.dedupe_attempts(_a(spark, location)))


def provider_limits(spark: SparkSession, location: str) -> DataFrame:
    """Failures and response times of each provider by the number of attempts it handles at once."""
    use_utc(spark)
    return metrics.provider_limits(ops.dedupe_attempts(_a(spark, location)))


def load_profile(spark: SparkSession, location: str) -> DataFrame:
    """Daily load profile with exact user counts."""
    use_utc(spark)
    return metrics.load_profile(_n(spark, location))


def approx_load_profile(spark: SparkSession, location: str) -> DataFrame:
    """Daily load profile with sketched user counts."""
    use_utc(spark)
    return metrics.approx_load_profile(_n(spark, location))


def purge_expired_records(spark: SparkSession, location: str) -> DataFrame:
    """Write notifications, delivery attempts and call attempts without records older than
    the retention period; report kept and removed rows per table."""
    use_utc(spark)
    out = new_run_dir(spark, "purge_expired_records")
    cutoff = RETENTION_AS_OF - RETENTION
    rows = []
    for name, ts_col in [("notifications", "accepted_at"), ("delivery_attempts", "ts"), ("call_attempts", "ts")]:
        df = read_table(spark, location, name)
        kept, _ = privacy.split_by_cutoff(df, ts_col, cutoff)
        write_table(kept, out, name)
        written = spark.read.parquet(f"{out}/{name}.parquet")
        total = df.agg(F.count(F.lit(1))).scalar()
        kept_rows = written.agg(F.count(F.lit(1))).scalar()
        rows.append(spark.range(1).select(
            F.lit(name).alias("table_name"), kept_rows.alias("kept"), (total - kept_rows).alias("removed")
        ))
    result = rows[0].unionByName(rows[1]).unionByName(rows[2])
    write_table(result, out, "purge_report")
    return spark.read.parquet(out + "/purge_report.parquet")


def export_subject_data(spark: SparkSession, location: str) -> DataFrame:
    """Collect every stored record of each user who asked for an export; one folder per request."""
    use_utc(spark)
    out = new_run_dir(spark, "export_subject_data")
    recs = privacy.export_subject_data(
        read_table(spark, location, "subject_requests"), _n(spark, location), _p(spark, location), _a(spark, location)
    )
    recs.hint("rebalance", F.col("request_id")).write.mode("errorifexists").partitionBy("request_id").json(out + "/exports")
    written = spark.read.schema("user_id BIGINT, source STRING, record STRING, request_id BIGINT").json(out + "/exports")
    return written.select("request_id", "user_id", "source", "record")
