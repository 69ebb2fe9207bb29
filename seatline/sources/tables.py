"""Parquet tables: one folder or file per table, read with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatline.schemas import TABLES


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` below ``location`` (``<location>/<name>.parquet``)."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Typed scan of one table; filters and projections applied later reach the scan."""
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(location, name))


def write_table(df: DataFrame, location: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as table ``name`` below ``location`` and return its path.

    ``location`` is expected to be a fresh run folder, so the write never
    replaces an input; ``errorifexists`` makes an accidental reuse fail loudly.
    """
    path = table_path(location, name)
    w = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    num_partitions: int,
    lower_id: int,
    upper_id: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a store table from a live database in ``num_partitions`` parallel range scans on
    its integer ``id`` key (the stored columns keep the database's types)."""
    return spark.read.jdbc(
        url,
        name,
        column="id",
        lowerBound=lower_id,
        upperBound=upper_id,
        numPartitions=num_partitions,
        properties=properties or {},
    )
