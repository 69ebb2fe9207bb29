"""Service-call reliability jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatline.operators import calls as ops
from seatline.session import use_utc
from seatline.sources.tables import read_table


def summarize_calls(spark: SparkSession, location: str) -> DataFrame:
    """One summary per call over its retry attempts."""
    use_utc(spark)
    return ops.summarize_calls(read_table(spark, location, "call_attempts"))


def outage_episodes(spark: SparkSession, location: str) -> DataFrame:
    """Runs of transport failures that trip the circuit breaker, per calling client."""
    use_utc(spark)
    return ops.outage_episodes(ops.summarize_calls(read_table(spark, location, "call_attempts")))


def availability_report(spark: SparkSession, location: str) -> DataFrame:
    """Monthly availability of calls against the 99.9% target."""
    use_utc(spark)
    return ops.availability_report(ops.summarize_calls(read_table(spark, location, "call_attempts")))


def retry_breaches_by_client(spark: SparkSession, location: str) -> DataFrame:
    """Retry-policy breaches counted per calling client and UTC day."""
    use_utc(spark)
    return ops.breaches_by_client(ops.summarize_calls(read_table(spark, location, "call_attempts")))
