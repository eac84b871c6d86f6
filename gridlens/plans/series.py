"""Monthly series queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.operators import series as S
from gridlens.plans.readings import PANEL_CTE, readings_panel
from gridlens.sources.tables import table


def monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network consumption per month: the series forecasts and KPIs use."""
    return S.monthly_totals(readings_panel(spark, tables_dir))


def meter_monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One consumption value and reading count per meter and month."""
    return S.meter_monthly_series(readings_panel(spark, tables_dir))


def monthly_totals_by_feeder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly consumption per feeder."""
    return S.monthly_totals_by_feeder(
        readings_panel(spark, tables_dir), table(spark, tables_dir, "meters"), table(spark, tables_dir, "feeders")
    )


def monthly_totals_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly consumption per customer class."""
    return S.monthly_totals_by_class(readings_panel(spark, tables_dir), table(spark, tables_dir, "meters"))


def monthly_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter, every month from first to last reading, missing months as null kwh."""
    return S.monthly_calendar(meter_monthly_series(spark, tables_dir))


def reading_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meters with months missing between their first and last reading."""
    cal = monthly_calendar(spark, tables_dir)
    return gap_report(cal)


def missing_reading_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An estimate for every month a meter was not read between its first and last reading."""
    return S.missing_month_estimates(monthly_calendar(spark, tables_dir))


def zero_consumption_streaks(spark: SparkSession, tables_dir: str, min_months: int = 3) -> DataFrame:
    """Runs of three or more consecutive months at zero or below, per meter."""
    return streaks(monthly_calendar(spark, tables_dir), min_months)


def streaks(cal: DataFrame, min_months: int = 3) -> DataFrame:
    """Maximal runs of consecutive calendar months with kwh <= 0 (a null month ends a run)."""
    zero = cal.where(F.col("kwh").isNotNull() & (F.col("kwh") <= 0)).select("meter", "month")
    idx = F.months_between("month", F.lit("2000-01-01").cast("date")).cast("int")
    w = Window.partitionBy("meter").orderBy("month")
    runs = zero.withColumn("_grp", idx - F.row_number().over(w)).groupBy("meter", "_grp").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count(F.lit(1)).alias("months")
    )
    return runs.where(F.col("months") >= min_months).select("meter", "first_month", "last_month", "months")


def gap_report(cal: DataFrame) -> DataFrame:
    """Missing-month count and longest run of missing months per meter with gaps.

    Runs are found with the gaps-and-islands trick: months minus a running
    index of null months are constant along a run; only null rows are windowed.
    """
    missing = cal.where(F.col("kwh").isNull()).select("meter", "month")
    idx = F.months_between("month", F.lit("2000-01-01").cast("date")).cast("int")
    w = Window.partitionBy("meter").orderBy("month")
    runs = missing.withColumn("_grp", idx - F.row_number().over(w)).groupBy("meter", "_grp").agg(
        F.count(F.lit(1)).alias("_len")
    )
    per_meter = runs.groupBy("meter").agg(F.sum("_len").alias("missing_months"), F.max("_len").alias("longest_gap"))
    span = cal.groupBy("meter").agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"))
    return span.join(per_meter, "meter", "inner").select(
        "meter", "first_month", "last_month", "missing_months", "longest_gap"
    )


MONTHLY_TOTALS_SQL = f"WITH {PANEL_CTE} SELECT month, sum(kwh::DECIMAL(38,9))::DOUBLE AS kwh FROM panel GROUP BY month"

METER_MONTHLY_SERIES_SQL = f"""WITH {PANEL_CTE}
SELECT meter, month, sum(kwh::DECIMAL(38,9))::DOUBLE AS kwh, count(*) AS readings FROM panel WHERE meter IS NOT NULL GROUP BY ALL"""

MONTHLY_TOTALS_BY_FEEDER_SQL = f"""WITH {PANEL_CTE}
SELECT m.feeder_id, f.feeder_code, p.month, sum(p.kwh::DECIMAL(38,9))::DOUBLE AS kwh, count(DISTINCT p.meter) AS meters
FROM panel p LEFT JOIN meters m ON p.meter = m.meter_no LEFT JOIN feeders f ON m.feeder_id = f.feeder_id
GROUP BY ALL"""

MONTHLY_TOTALS_BY_CLASS_SQL = f"""WITH {PANEL_CTE}
SELECT coalesce(lower(regexp_replace(m.customer_class, '^\\s+|\\s+$', '', 'g')), 'unknown') AS customer_class,
       p.month, sum(p.kwh::DECIMAL(38,9))::DOUBLE AS kwh, count(DISTINCT p.meter) AS meters
FROM panel p LEFT JOIN meters m ON p.meter = m.meter_no
GROUP BY ALL"""

MONTHLY_CALENDAR_CTE = PANEL_CTE + """,
mms AS (SELECT meter, month, sum(kwh::DECIMAL(38,9))::DOUBLE AS kwh FROM panel WHERE meter IS NOT NULL GROUP BY ALL),
span AS (SELECT meter, min(month) AS a, max(month) AS b FROM mms GROUP BY meter),
cal AS (
  SELECT s.meter, CAST(g.m AS DATE) AS month, x.kwh
  FROM span s, LATERAL (SELECT unnest(generate_series(s.a, s.b, INTERVAL 1 MONTH)) AS m) g
  LEFT JOIN mms x ON x.meter = s.meter AND x.month = CAST(g.m AS DATE)
)"""

MONTHLY_CALENDAR_SQL = f"WITH {MONTHLY_CALENDAR_CTE} SELECT meter, month, kwh FROM cal"

READING_GAP_REPORT_SQL = f"""WITH {MONTHLY_CALENDAR_CTE},
miss AS (
  SELECT meter, month,
         date_diff('month', DATE '2000-01-01', month) - row_number() OVER (PARTITION BY meter ORDER BY month) AS grp
  FROM cal WHERE kwh IS NULL
),
runs AS (SELECT meter, grp, count(*) AS len FROM miss GROUP BY ALL)
SELECT c.meter, min(c.month) AS first_month, max(c.month) AS last_month,
       (SELECT sum(len) FROM runs r WHERE r.meter = c.meter) AS missing_months,
       (SELECT max(len) FROM runs r WHERE r.meter = c.meter) AS longest_gap
FROM cal c WHERE c.meter IN (SELECT meter FROM runs)
GROUP BY c.meter"""

ZERO_CONSUMPTION_STREAKS_SQL = f"""WITH {MONTHLY_CALENDAR_CTE},
z AS (SELECT meter, month,
             date_diff('month', DATE '2000-01-01', month) - row_number() OVER (PARTITION BY meter ORDER BY month) AS grp
      FROM cal WHERE kwh IS NOT NULL AND kwh <= 0)
SELECT meter, min(month) AS first_month, max(month) AS last_month, count(*) AS months
FROM z GROUP BY meter, grp HAVING count(*) >= 3"""

MISSING_READING_ESTIMATES_SQL = f"""WITH {PANEL_CTE},
s AS (SELECT meter, month, sum(kwh::DECIMAL(38,9))::DOUBLE AS kwh FROM panel WHERE meter IS NOT NULL GROUP BY 1, 2),
gaps AS (
  SELECT meter, unnest(range(min(month)::TIMESTAMP, max(month)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month FROM s GROUP BY 1
  EXCEPT SELECT meter, month FROM s
)
SELECT g.meter, g.month, coalesce(y.kwh, (b.kwh + a.kwh) / 2), CASE WHEN y.kwh IS NULL THEN 'neighbours' ELSE 'previous_year' END
FROM gaps g LEFT JOIN s y ON y.meter = g.meter AND y.month = g.month - INTERVAL 1 YEAR
ASOF JOIN s b ON b.meter = g.meter AND b.month < g.month
ASOF JOIN s a ON a.meter = g.meter AND a.month > g.month"""
