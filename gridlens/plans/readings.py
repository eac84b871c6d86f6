"""Queries on delivered readings: the typed panel and the quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import panel as P
from gridlens.session import stored
from gridlens.sources.tables import table


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "meter_readings")


def readings_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per reading: latest delivery, usable period, meter/month/kwh cleaned."""
    return P.readings_panel(readings(spark, tables_dir))


def readings_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered rows whose billing period is missing or impossible, with the reason, from the table they are written to."""
    return stored(P.quarantined_rows(readings(spark, tables_dir)), "quarantine")


# DuckDB statement of the panel, shared by the oracles of the queries built on it.
PANEL_CTE = r"""
latest AS (
  SELECT * FROM meter_readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC) = 1
),
panel AS (
  SELECT reading_id,
         nullif(regexp_replace(meter_no, '^\s+|\s+$', '', 'g'), '') AS meter,
         make_date(year, month, 1) AS month,
         CASE WHEN regexp_matches(regexp_replace(consumption_kwh, '^\s+|\s+$', '', 'g'),
                                  '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN CAST(regexp_replace(consumption_kwh, '^\s+|\s+$', '', 'g') AS DOUBLE)
              ELSE 0.0 END AS kwh,
         read_at,
         lower(regexp_replace(read_type, '^\s+|\s+$', '', 'g')) AS read_type
  FROM latest
  WHERE year IS NOT NULL AND month IS NOT NULL AND month BETWEEN 1 AND 12
)"""

READINGS_PANEL_SQL = f"WITH {PANEL_CTE} SELECT * FROM panel"

READINGS_QUARANTINE_SQL = """
SELECT DISTINCT reading_id, batch_id,
       CASE WHEN year IS NULL THEN 'missing_year'
            WHEN month IS NULL THEN 'missing_month'
            ELSE 'bad_month' END AS reason
FROM meter_readings
WHERE year IS NULL OR month IS NULL OR month NOT BETWEEN 1 AND 12
"""
