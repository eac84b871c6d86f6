"""Queries on the flag log: the anomaly report and flag cross-checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions.text import clean_label, parse_flag_date, strip_ws
from gridlens.operators import anomalies as A
from gridlens.operators import causes as C
from gridlens.operators import report as R
from gridlens.operators import series as S
from gridlens.operators.history import settled
from gridlens.operators.panel import latest_deliveries, normalize
from gridlens.plans.anomalies import HISTORY_CTE
from gridlens.plans.readings import readings, readings_panel
from gridlens.session import stored
from gridlens.sources.tables import table


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.month_rule_counts(R.normalize_flags(table(spark, tables_dir, "flag_log")))


def counts_by_criterion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags per rule over the whole flag file, largest first."""
    return R.counts_by_criterion(_counts(spark, tables_dir))


def counts_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags per year and rule, for rows whose date parses."""
    return R.counts_by_year(_counts(spark, tables_dir))


def pivot_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year by rule crosstab of flag counts."""
    return R.pivot_by_year(R.counts_by_year(_counts(spark, tables_dir)))


def pivot_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by rule crosstab of flag counts, in month order."""
    return R.pivot_by_month(_counts(spark, tables_dir))


def criterion_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rule's share of all flags."""
    return R.with_shares(R.counts_by_criterion(_counts(spark, tables_dir)))


def detector_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts by month and rule of the detector's own recent flags."""
    recent = A.detect(readings_panel(spark, tables_dir), focus_months=6)
    return recent.groupBy("month", "criterion").agg(F.count(F.lit(1)).alias("n"))


def unique_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per flag_id (exact copies count once)."""
    return table(spark, tables_dir, "flag_log").dropDuplicates(["flag_id"])


def flags_by_source_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags per source and flagged month, with the mean delay in days until raised."""
    f = unique_flags(spark, tables_dir).select(
        clean_label("raised_by").alias("source"), F.trunc(parse_flag_date("mes_dt"), "month").alias("month"),
        "raised_at",
    ).where(F.col("month").isNotNull())
    delay = F.datediff(F.to_date("raised_at"), F.col("month"))
    return f.groupBy("source", "month").agg(
        F.count(F.lit(1)).alias("flags"), F.avg(delay).cast("double").alias("mean_delay_days")
    )


def flags_confirmed_by_detector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged flags, with confirmed = the detector flagged the same meter and month."""
    f = unique_flags(spark, tables_dir).select(
        "flag_id", strip_ws("meter_no").alias("meter"), F.trunc(parse_flag_date("mes_dt"), "month").alias("month")
    ).where(F.col("month").isNotNull())
    flagged = stored(f.select("meter").distinct(), "flagged-meters")  # the rules look at each meter on its own
    panel = readings_panel(spark, tables_dir).join(flagged, "meter", "left_semi")
    det = A.detect(panel, focus_months=None).select("meter", "month").distinct()
    det = det.withColumn("confirmed", F.lit(True))
    return f.join(det, ["meter", "month"], "left").select(
        "flag_id", "meter", "month", F.coalesce("confirmed", F.lit(False)).alias("confirmed")
    )


def flags_unknown_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged flags naming a meter missing from the register."""
    f = unique_flags(spark, tables_dir).select(
        "flag_id", strip_ws("meter_no").alias("meter"), clean_label("raised_by").alias("raised_by")
    )
    reg = table(spark, tables_dir, "meters").select(F.col("meter_no").alias("meter"))
    return f.join(reg, "meter", "left_anti").select("flag_id", "meter", "raised_by")


def top_flagged_meters(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The meters with the most distinct flags, with the number of distinct rules among them."""
    f = unique_flags(spark, tables_dir).select(
        strip_ws("meter_no").alias("meter"), R.normalize_criterion(F.col("criterio")).alias("criterion")
    )
    per = f.groupBy("meter").agg(F.count(F.lit(1)).alias("flags"), F.countDistinct("criterion").alias("rules"))
    w = Window.orderBy(F.desc("flags"), "meter")
    return per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top).select(
        "rank", "meter", "flags", "rules"
    )


def flag_cause_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged flag with its likely cause: tampering, reconnection, metering fault or reading error."""
    f = unique_flags(spark, tables_dir).select(
        "flag_id", strip_ws("meter_no").alias("meter"), F.trunc(parse_flag_date("mes_dt"), "month").alias("month"),
        R.normalize_criterion(F.col("criterio")).alias("criterion"),
    )
    flagged = stored(f.select(F.col("meter").alias("flagged")).distinct(), "flagged-meters")  # others need no evidence
    latest = settled(latest_deliveries(readings(spark, tables_dir)).join(flagged, strip_ws("meter_no") == F.col("flagged"), "left_semi"))
    return C.classify(
        f, S.register(table(spark, tables_dir, "meters")),
        C.event_evidence(table(spark, tables_dir, "meter_events")),
        C.reading_evidence(latest, S.meter_monthly_series(normalize(latest))),
    )


FLAG_CTE = r"""
fl AS (
  SELECT *,
    CASE WHEN regexp_matches(mes_dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(mes_dt, '%Y-%m-%d')
         WHEN regexp_matches(mes_dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(mes_dt, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_matches(mes_dt, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_strptime(mes_dt, '%m/%d/%Y')
    END::DATE AS d,
    coalesce(lower(regexp_replace(criterio, '^\s+|\s+$', '', 'g')), 'nan') AS criterion
  FROM flag_log
)"""

COUNTS_BY_CRITERION_SQL = f"WITH {FLAG_CTE} SELECT criterion, count(*) AS n FROM fl GROUP BY 1"
COUNTS_BY_YEAR_SQL = f"""WITH {FLAG_CTE}
SELECT CAST(year(d) AS INTEGER) AS year, criterion, count(*) AS n FROM fl WHERE d IS NOT NULL GROUP BY 1, 2"""
CRITERION_SHARE_SQL = f"""WITH {FLAG_CTE}
SELECT criterion, count(*) AS n, count(*) / (SELECT count(*) FROM fl) AS share FROM fl GROUP BY 1"""
DETECTOR_REPORT_SQL = f"""WITH {HISTORY_CTE}
SELECT month, criterion, count(*) AS n FROM flags
WHERE month >= (SELECT max(month) FROM panel) - INTERVAL 5 MONTH GROUP BY 1, 2"""
FLAGS_BY_SOURCE_MONTH_SQL = f"""WITH {FLAG_CTE},
u AS (SELECT * FROM fl QUALIFY row_number() OVER (PARTITION BY flag_id) = 1)
SELECT lower(regexp_replace(raised_by, '^\\s+|\\s+$', '', 'g')) AS source, date_trunc('month', d)::DATE AS month,
       count(*) AS flags, avg(date_diff('day', date_trunc('month', d)::DATE, raised_at::DATE)) AS mean_delay_days
FROM u WHERE d IS NOT NULL GROUP BY 1, 2"""
FLAGS_CONFIRMED_BY_DETECTOR_SQL = f"""WITH {HISTORY_CTE}, {FLAG_CTE},
u AS (SELECT * FROM fl QUALIFY row_number() OVER (PARTITION BY flag_id) = 1)
SELECT flag_id, regexp_replace(meter_no, '^\\s+|\\s+$', '', 'g') AS meter, date_trunc('month', d)::DATE AS month,
       EXISTS (SELECT 1 FROM flags x WHERE x.meter = regexp_replace(u.meter_no, '^\\s+|\\s+$', '', 'g')
               AND x.month = date_trunc('month', u.d)::DATE) AS confirmed
FROM u WHERE d IS NOT NULL"""
FLAGS_UNKNOWN_METER_SQL = """
WITH u AS (SELECT * FROM flag_log QUALIFY row_number() OVER (PARTITION BY flag_id) = 1)
SELECT flag_id, regexp_replace(meter_no, '^\\s+|\\s+$', '', 'g') AS meter,
       lower(regexp_replace(raised_by, '^\\s+|\\s+$', '', 'g')) AS raised_by
FROM u WHERE regexp_replace(meter_no, '^\\s+|\\s+$', '', 'g') NOT IN (SELECT meter_no FROM meters)"""
TOP_FLAGGED_METERS_SQL = f"""WITH {FLAG_CTE},
u AS (SELECT * FROM fl QUALIFY row_number() OVER (PARTITION BY flag_id) = 1),
per AS (SELECT regexp_replace(meter_no, '^\\s+|\\s+$', '', 'g') AS meter, count(*) AS flags,
               count(DISTINCT criterion) AS rules FROM u GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY flags DESC, meter) AS INTEGER) AS rank, meter, flags, rules
FROM per QUALIFY rank <= 20"""
