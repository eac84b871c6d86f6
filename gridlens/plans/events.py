"""Queries on meter events, alone and against readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import events as E
from gridlens.operators import series as S
from gridlens.plans.readings import PANEL_CTE, readings_panel
from gridlens.sources.tables import table


def comm_loss_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communication outages per meter: comm_loss runs with gaps of at most 24 hours."""
    return E.outages(table(spark, tables_dir, "meter_events"))


def tamper_then_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tamper alarms followed by a fall of consumption to half or less."""
    mms = S.meter_monthly_series(readings_panel(spark, tables_dir))
    return E.tamper_then_drop(table(spark, tables_dir, "meter_events"), table(spark, tables_dir, "meters"), mms)


def readings_while_disconnected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with consumption on meters disconnected at read time."""
    return E.readings_while_disconnected(
        readings_panel(spark, tables_dir), table(spark, tables_dir, "meters"), table(spark, tables_dir, "meter_events")
    )


def meter_replacement_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter number with the chain of replacements it belongs to."""
    return E.replacement_chains(table(spark, tables_dir, "meter_events"), table(spark, tables_dir, "meters"))


EVENTS_CTE = r"""
ev AS (SELECT * REPLACE (lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS event_type)
       FROM meter_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1)"""

COMM_LOSS_OUTAGES_SQL = f"""WITH {EVENTS_CTE},
c AS (SELECT meter_id, event_id, event_at,
             CASE WHEN lag(event_at) OVER (PARTITION BY meter_id ORDER BY event_at) IS NULL
                    OR event_at - lag(event_at) OVER (PARTITION BY meter_id ORDER BY event_at) > INTERVAL 24 HOUR
                  THEN 1 ELSE 0 END AS new_run
      FROM ev WHERE event_type = 'comm_loss'),
r AS (SELECT *, sum(new_run) OVER (PARTITION BY meter_id ORDER BY event_at, event_id ROWS UNBOUNDED PRECEDING) AS run FROM c)
SELECT meter_id, min(event_at) AS outage_start, max(event_at) AS outage_end, count(DISTINCT event_id) AS events
FROM r GROUP BY meter_id, run"""

TAMPER_THEN_DROP_SQL = f"""WITH {PANEL_CTE}, {EVENTS_CTE},
mms AS (SELECT meter, month, sum(kwh::DECIMAL(38,9))::DOUBLE AS kwh FROM panel WHERE meter IS NOT NULL GROUP BY ALL),
al AS (SELECT e.event_id, m.meter_no AS meter, date_trunc('month', e.event_at)::DATE AS month
       FROM ev e JOIN meters m USING (meter_id) WHERE e.event_type = 'tamper_alarm'),
s AS (SELECT al.event_id, al.meter, al.month,
             avg(x.kwh) FILTER (WHERE x.month >= al.month - INTERVAL 3 MONTH AND x.month < al.month) AS before_kwh,
             avg(x.kwh) FILTER (WHERE x.month >= al.month AND x.month < al.month + INTERVAL 3 MONTH) AS after_kwh
      FROM al JOIN mms x ON x.meter = al.meter GROUP BY ALL)
SELECT event_id, meter, month, before_kwh, after_kwh, after_kwh / before_kwh AS ratio
FROM s WHERE before_kwh > 0 AND after_kwh IS NOT NULL AND after_kwh <= 0.5 * before_kwh"""

READINGS_WHILE_DISCONNECTED_SQL = f"""WITH {PANEL_CTE}, {EVENTS_CTE},
st AS (SELECT meter_id, event_id, event_at, event_type FROM ev WHERE event_type IN ('disconnect', 'reconnect')),
rd AS (SELECT p.*, m.meter_id FROM panel p JOIN meters m ON p.meter = m.meter_no WHERE p.kwh > 0),
j AS (SELECT rd.reading_id, rd.meter, rd.month, rd.kwh, st.event_at, st.event_type
      FROM rd JOIN st ON st.meter_id = rd.meter_id AND st.event_at < rd.read_at
      QUALIFY row_number() OVER (PARTITION BY rd.reading_id ORDER BY st.event_at DESC, st.event_id DESC) = 1)
SELECT reading_id, meter, month, kwh, event_at AS disconnected_at FROM j WHERE event_type = 'disconnect'"""

METER_REPLACEMENT_CHAINS_SQL = f"""WITH RECURSIVE {EVENTS_CTE},
links AS (SELECT detail.old_meter_no AS a, meter_no AS b FROM ev JOIN meters USING (meter_id)
          WHERE event_type = 'replacement' AND detail.old_meter_no IS NOT NULL AND meter_no IS NOT NULL),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached AS (SELECT a AS meter_no, a AS other FROM both_ways
            UNION SELECT r.meter_no, l.b FROM reached r JOIN both_ways l ON r.other = l.a)
SELECT meter_no, min(other) AS chain_id, count(*) AS chain_size FROM reached GROUP BY meter_no"""
