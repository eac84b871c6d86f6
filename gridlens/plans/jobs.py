"""End-to-end jobs: the consumption job and the anomaly report job.

Both write their tables into an output folder, replacing what an earlier run
left there, and return a small result table.  Intermediate results used more
than once (the readings panel, the forecast timeline, the flag counts) are
written once and read back, which cuts the lineage: a lost executor then
recomputes from the written table, not from the raw files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import anomalies as A
from gridlens.operators import forecast as FC
from gridlens.operators import kpis as K
from gridlens.operators import panel as P
from gridlens.operators import report as R
from gridlens.operators import series as S
from gridlens.operators import worklist as W
from gridlens.operators.headers import any_panel
from gridlens.operators.history import with_history
from gridlens.plans.anomalies import HISTORY_CTE
from gridlens.plans.flags import FLAG_CTE
from gridlens.plans.readings import readings_panel
from gridlens.session import stored, work_dir
from gridlens.sources.files import read_delivered, read_result_csv, write_result_csv
from gridlens.sources.tables import table


def write_csv(df: DataFrame, path: str) -> None:
    """Header CSV folder, replacing earlier content of ``path``."""
    write_result_csv(df, path)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_consumption_job(readings: DataFrame, out_dir: str, horizon: int = FC.HORIZON,
                        focus_months: int = 6) -> DataFrame:
    """Readings in; quarantine, KPI, timeline and recent-anomaly tables out; returns the KPI row.

    Output folders under ``out_dir``: ``quarantine`` (parquet), ``kpis``,
    ``timeline`` and ``anomalies`` (header CSV).  A plain table of readings under
    other column names (see ``operators.headers``) has no quarantine.
    """
    spark = readings.sparkSession
    out = out_dir.rstrip("/")
    if {"reading_id", "batch_id", "year", "month"} <= set(readings.columns):
        P.quarantined_rows(readings).write.mode("overwrite").parquet(f"{out}/quarantine")
    panel = write_parquet(any_panel(readings), f"{out}/_panel")
    totals = S.monthly_totals(panel)
    timeline = write_parquet(FC.forecast_timeline(totals, FC.forecast_auto(totals, horizon)), f"{out}/_timeline")
    write_csv(timeline.orderBy("month"), f"{out}/timeline")
    kpis = K.kpi_table(timeline)
    write_csv(kpis, f"{out}/kpis")
    recent = write_parquet(A.detect(panel, focus_months=focus_months), f"{out}/_anomalies")  # sorting reads its input twice
    write_csv(recent.orderBy("month", "meter"), f"{out}/anomalies")
    return read_result_csv(spark, f"{out}/kpis", kpis.schema)


def consumption_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The consumption job over a table folder; output goes to ``out_dir`` or a new work folder."""
    return run_consumption_job(table(spark, tables_dir, "meter_readings"), out_dir or work_dir(spark, "consumption"))


def inspection_worklist(spark: SparkSession, tables_dir: str, path: str | None = None, months: int = 6) -> DataFrame:
    """The meters to inspect first, written as a header CSV folder to ``path`` in place of an earlier list."""
    panel = stored(readings_panel(spark, tables_dir), "panel")
    latest = panel.agg(F.max("month"), F.add_months(F.max("month"), 1 - months), F.add_months(F.max("month"), 1)).first()
    recent = A.anomaly_flags(with_history(panel, is_settled=True)).where(F.col("month") >= F.lit(latest[1]))
    found = W.inspection_worklist(recent, *(table(spark, tables_dir, t) for t in ("meters", "meter_events", "flag_log")), *latest[1:])
    path = path or work_dir(spark, "worklist")
    write_csv(found.orderBy("rank"), path)
    return read_result_csv(spark, path, found.schema)


def run_anomaly_report_job(flags: DataFrame, out_dir: str, rules: list[str] | None = None) -> DataFrame:
    """Flag table in; counts by rule, by year and rule, and two crosstabs out; returns the year-rule counts.

    Raises ValueError when the date or rule column is missing or when no row
    has a readable date (a table without rows gives empty tables instead).
    """
    spark = flags.sparkSession
    out = out_dir.rstrip("/")
    counts = write_parquet(R.month_rule_counts(R.normalize_flags(flags)), f"{out}/_counts")
    check = counts.agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("month").isNotNull(), F.col("n"))).alias("dated"))
    rows, dated = check.first()
    if rows and not dated:
        raise ValueError("no flag date could be parsed")
    by_rule = R.counts_by_criterion(counts)
    by_year = R.counts_by_year(counts)
    write_csv(by_rule, f"{out}/counts_by_criterion")
    write_csv(by_year, f"{out}/counts_by_year")
    write_csv(R.pivot_by_year(by_year, rules), f"{out}/pivot_by_year")
    write_csv(R.pivot_by_month(counts, rules), f"{out}/pivot_by_month")
    return read_result_csv(spark, f"{out}/counts_by_year", by_year.schema)


def anomaly_report_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The anomaly report over the flag log of a table folder."""
    return run_anomaly_report_job(table(spark, tables_dir, "flag_log"), out_dir or work_dir(spark, "anomaly-report"))


def flag_files_report(spark: SparkSession, paths: str | list[str], out_dir: str | None = None) -> DataFrame:
    """The anomaly report over delivered flag files whose header names and character sets differ."""
    return run_anomaly_report_job(R.delivered_flags(read_delivered(spark, paths)), out_dir or work_dir(spark, "flag-files-report"))


INSPECTION_WORKLIST_SQL = rf"""WITH {HISTORY_CTE}, {FLAG_CTE},
period AS (SELECT (max(month) - INTERVAL 5 MONTH)::DATE AS a, (max(month) + INTERVAL 1 MONTH)::DATE AS b FROM panel),
found AS (
  SELECT meter, count(*) AS flags, max(month) AS last_month,
         round(coalesce(sum((prev_kwh - kwh)::DECIMAL(38,9)) FILTER (criterion = 'abrupt_change' AND score < 0), 0)::DOUBLE, 3) AS lost_kwh
  FROM flags, period WHERE month >= a GROUP BY 1
),
alarms AS (
  SELECT meter_no AS meter, count(DISTINCT event_id) AS n FROM meter_events JOIN meters USING (meter_id), period
  WHERE lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) = 'tamper_alarm' AND event_at >= a AND event_at < b GROUP BY 1
),
logged AS (SELECT regexp_replace(meter_no, '^\s+|\s+$', '', 'g') AS meter, count(DISTINCT flag_id) AS n FROM fl, period WHERE d >= a AND d < b GROUP BY 1),
feeder AS (SELECT meter_no AS meter, min(feeder_id) AS feeder_id FROM meters GROUP BY 1)
SELECT row_number() OVER (ORDER BY lost_kwh DESC, meter) AS rank, meter, feeder_id, flags, last_month, lost_kwh, coalesce(alarms.n, 0), coalesce(logged.n, 0)
FROM found LEFT JOIN feeder USING (meter) LEFT JOIN alarms USING (meter) LEFT JOIN logged USING (meter)"""
