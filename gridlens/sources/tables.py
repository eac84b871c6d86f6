"""Loading the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("meter_readings", "meters", "feeders", "reading_batches", "meter_events", "flag_log", "billing_archive",
          "feeder_load")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; column pruning and filters are left to Catalyst."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
