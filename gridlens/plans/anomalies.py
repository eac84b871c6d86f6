"""Anomaly queries over the readings panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import anomalies as A
from gridlens.operators import panel as P
from gridlens.operators import revisions as R
from gridlens.operators import series as S
from gridlens.operators.history import HOT_ROWS, settled, with_history
from gridlens.plans.readings import PANEL_CTE, readings, readings_panel
from gridlens.sources.tables import table


def _history(spark: SparkSession, tables_dir: str, hot_rows: int = HOT_ROWS) -> DataFrame:
    return with_history(readings_panel(spark, tables_dir), A.FRAME_ROWS, hot_rows)


def previous_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with the meter's previous reading and the relative change."""
    return A.previous_reading(_history(spark, tables_dir))


def rolling_robust_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, MAD and robust z of each reading's trailing twelve-row frame."""
    return A.rolling_robust_stats(_history(spark, tables_dir)).drop("prev_kwh")


def abrupt_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that fell to half or less, or tripled or more, over the whole history."""
    return A.abrupt_changes(_history(spark, tables_dir))


def robust_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings four or more robust standard deviations from the rolling median."""
    return A.robust_outliers(_history(spark, tables_dir))


def anomaly_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All flags of both rules over the whole history, six columns."""
    return A.detect(readings_panel(spark, tables_dir), focus_months=None)


def recent_meter_anomalies(spark: SparkSession, tables_dir: str, focus_months: int = 6) -> DataFrame:
    """Flags of both rules in the last ``focus_months`` months, by month then meter."""
    return A.detect(readings_panel(spark, tables_dir), focus_months=focus_months).orderBy("month", "meter")


def anomalies_by_feeder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags of both rules counted per feeder, month and rule, with the share of meters flagged."""
    panel = settled(readings_panel(spark, tables_dir))
    return A.flags_by_feeder(
        A.anomaly_flags(with_history(panel, is_settled=True)), S.meter_months(panel),
        S.register(table(spark, tables_dir, "meters")), table(spark, tables_dir, "feeders"),
    )


def flags_from_unreadable_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags that only exist because unreadable consumption counts as zero, and flags it hides."""
    return A.effect_of_unreadable(P.latest_deliveries(readings(spark, tables_dir)))


def anomaly_report_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags withdrawn, added or kept since each month's report, as late and corrected readings arrived."""
    return R.flag_revisions(readings(spark, tables_dir))


# DuckDB statements of the same results.
HISTORY_CTE = PANEL_CTE + r""",
hist AS (
  SELECT reading_id, meter, month, kwh,
         lag(kwh) OVER w AS prev_kwh,
         count(*) OVER f AS frame_rows,
         median(kwh) OVER f AS med,
         mad(kwh) OVER f AS mad_raw
  FROM panel WHERE meter IS NOT NULL
  WINDOW w AS (PARTITION BY meter ORDER BY month, read_at, reading_id),
         f AS (PARTITION BY meter ORDER BY month, read_at, reading_id
               ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
),
stats AS (
  SELECT reading_id, meter, month, kwh, prev_kwh, CAST(frame_rows AS INTEGER) AS frame_rows,
         CASE WHEN frame_rows >= 6 THEN med END AS median,
         CASE WHEN frame_rows >= 6 THEN mad_raw END AS mad,
         CASE WHEN prev_kwh <> 0 THEN (kwh - prev_kwh) / prev_kwh END AS change
  FROM hist
),
scored AS (
  SELECT *, CASE WHEN mad > 0 THEN (kwh - median) / (1.4826 * mad) END AS z FROM stats
),
abrupt AS (
  SELECT reading_id, meter, month, 'abrupt_change' AS criterion, change AS score, kwh, prev_kwh
  FROM scored WHERE prev_kwh > 0 AND (change <= -0.5 OR change >= 2.0)
),
robust AS (
  SELECT reading_id, meter, month, 'robust_z' AS criterion, z AS score, kwh, prev_kwh
  FROM scored WHERE z IS NOT NULL AND abs(z) >= 4
),
flags AS (
  SELECT DISTINCT meter, month, criterion, score, kwh, prev_kwh FROM abrupt
  UNION SELECT meter, month, criterion, score, kwh, prev_kwh FROM robust
)"""

PREVIOUS_READING_SQL = f"WITH {HISTORY_CTE} SELECT reading_id, meter, month, kwh, prev_kwh, change FROM scored"
ROLLING_ROBUST_STATS_SQL = (
    f"WITH {HISTORY_CTE} SELECT reading_id, meter, month, kwh, frame_rows, median, mad, z FROM scored"
)
ABRUPT_CHANGES_SQL = f"WITH {HISTORY_CTE} SELECT * FROM abrupt"
ROBUST_OUTLIERS_SQL = f"WITH {HISTORY_CTE} SELECT * FROM robust"
ANOMALY_UNION_SQL = f"WITH {HISTORY_CTE} SELECT * FROM flags"
RECENT_METER_ANOMALIES_SQL = f"""WITH {HISTORY_CTE}
SELECT * FROM flags WHERE month >= (SELECT max(month) FROM panel) - INTERVAL 5 MONTH
ORDER BY month, meter"""

ANOMALIES_BY_FEEDER_SQL = f"""WITH {HISTORY_CTE},
fm AS (
  SELECT f.*, m.feeder_id FROM flags f LEFT JOIN meters m ON f.meter = m.meter_no
),
counted AS (
  SELECT feeder_id, month, criterion, count(*) AS flags, count(DISTINCT meter) AS flagged_meters
  FROM fm GROUP BY feeder_id, month, criterion
),
active AS (
  SELECT m.feeder_id, p.month, count(DISTINCT p.meter) AS n
  FROM panel p LEFT JOIN meters m ON p.meter = m.meter_no
  WHERE p.meter IS NOT NULL GROUP BY m.feeder_id, p.month
)
SELECT c.feeder_id, fd.feeder_code, c.month, c.criterion, c.flags, c.flagged_meters,
       c.flagged_meters / a.n AS share
FROM counted c
LEFT JOIN active a ON c.feeder_id IS NOT DISTINCT FROM a.feeder_id AND c.month = a.month
LEFT JOIN feeders fd ON c.feeder_id = fd.feeder_id"""


_READABLE = r"""regexp_matches(regexp_replace(consumption_kwh, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')"""
_ALL_FLAGS = "SELECT reading_id, meter, month, criterion FROM abrupt UNION ALL SELECT reading_id, meter, month, criterion FROM robust"
_READABLE_HISTORY_CTE = HISTORY_CTE.replace("FROM panel WHERE meter IS NOT NULL\n", f"FROM panel WHERE meter IS NOT NULL AND reading_id IN (SELECT reading_id FROM latest WHERE {_READABLE})\n")
FLAGS_FROM_UNREADABLE_VALUES_SQL = f"""
SELECT reading_id, coalesce(a.meter, b.meter), coalesce(a.month, b.month), criterion,
       reading_id NOT IN (SELECT reading_id FROM meter_readings QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC) = 1 AND coalesce({_READABLE}, FALSE)),
       CASE WHEN b.meter IS NULL THEN 'false_alarm' ELSE 'hidden' END
FROM (WITH {HISTORY_CTE} {_ALL_FLAGS}) a FULL JOIN (WITH {_READABLE_HISTORY_CTE} {_ALL_FLAGS}) b USING (reading_id, criterion)
WHERE a.meter IS NULL OR b.meter IS NULL"""


# Every report month as a history of its own, over what had been delivered by then; the year 9999 stands for today.
_REPORTS_CTE = r"""
reports AS (
  SELECT DISTINCT make_date(year, month, 1) AS report FROM meter_readings WHERE year IS NOT NULL AND month BETWEEN 1 AND 12
  UNION ALL SELECT DATE '9999-01-01'
),
seen AS (
  SELECT d.* REPLACE (row(report, reading_id) AS reading_id,
                      report || ' ' || nullif(regexp_replace(meter_no, '^\s+|\s+$', '', 'g'), '') AS meter_no)
  FROM reports JOIN meter_readings d ON d.ingested_at < report + INTERVAL 2 MONTH
)"""
ANOMALY_REPORT_REVISIONS_SQL = f"""WITH {_REPORTS_CTE}, {HISTORY_CTE.replace("FROM meter_readings", "FROM seen")},
found AS (SELECT DISTINCT meter[12:] AS meter, month, criterion, meter[:10] = '9999-01-01' AS now FROM flags
          WHERE meter[:10] IN ('9999-01-01', CAST(month AS VARCHAR)))
SELECT meter, month, criterion, CASE WHEN count(*) = 2 THEN 'kept' WHEN bool_or(now) THEN 'added' ELSE 'withdrawn' END AS status
FROM found GROUP BY meter, month, criterion"""
