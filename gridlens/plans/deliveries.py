"""Queries on delivered files and rows: lag, duplicates and character sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.sources.tables import table


def batch_ingest_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: rows, distinct readings and the largest read-to-load delay in days."""
    r = table(spark, tables_dir, "meter_readings")
    lag_days = F.timestamp_diff("MICROSECOND", F.col("read_at"), F.col("ingested_at")) / F.lit(86_400_000_000.0)
    per = r.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("reading_id").alias("readings"),
        F.max(lag_days).alias("max_lag_days"),
    )
    b = table(spark, tables_dir, "reading_batches").select("batch_id", "source_system", "encoding")
    return b.join(per, "batch_id", "left").select(
        "batch_id", "source_system", "encoding", F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("readings", F.lit(0)).alias("readings"), "max_lag_days",
    )


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings delivered more than once, with delivery and file counts."""
    r = table(spark, tables_dir, "meter_readings")
    return r.groupBy("reading_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.countDistinct("batch_id").alias("batches"),
        F.min("ingested_at").alias("first_ingested_at"), F.max("ingested_at").alias("last_ingested_at"),
    ).where(F.col("deliveries") > 1)


def encoding_mix_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and rows each sending system delivered in each character set.

    Rows are counted per batch first, so the join with the batch table sees
    one row per batch.
    """
    per = table(spark, tables_dir, "meter_readings").groupBy("batch_id").agg(F.count(F.lit(1)).alias("_rows"))
    b = table(spark, tables_dir, "reading_batches").select("batch_id", "source_system", "encoding")
    return b.join(per, "batch_id", "left").groupBy("source_system", "encoding").agg(
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows")
    )


BATCH_INGEST_LAG_SQL = """
SELECT b.batch_id, b.source_system, b.encoding, coalesce(r.rows, 0) AS rows, coalesce(r.readings, 0) AS readings,
       r.max_lag_days
FROM reading_batches b LEFT JOIN (
  SELECT batch_id, count(*) AS rows, count(DISTINCT reading_id) AS readings,
         max(epoch_us(ingested_at) - epoch_us(read_at)) / 86400000000.0 AS max_lag_days
  FROM meter_readings GROUP BY batch_id) r USING (batch_id)"""

DUPLICATE_DELIVERIES_SQL = """
SELECT reading_id, count(*) AS deliveries, count(DISTINCT batch_id) AS batches,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM meter_readings GROUP BY reading_id HAVING count(*) > 1"""

ENCODING_MIX_BY_SOURCE_SQL = """
SELECT b.source_system, b.encoding, count(*) AS files, CAST(coalesce(sum(r.n), 0) AS BIGINT) AS rows
FROM reading_batches b LEFT JOIN (SELECT batch_id, count(*) AS n FROM meter_readings GROUP BY 1) r USING (batch_id)
GROUP BY 1, 2"""
