"""Queries joining readings to the meter register and feeders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions import exact_sum

from gridlens.operators import network as N
from gridlens.operators import ranking as RK
from gridlens.operators import series as S
from gridlens.plans.readings import PANEL_CTE, readings, readings_panel
from gridlens.sources.tables import table


def _t(spark, d, name):
    return table(spark, d, name)


def meter_register_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated register with normalised class and service flags."""
    return N.register_clean(_t(spark, tables_dir, "meters"), _t(spark, tables_dir, "feeders"))


def readings_outside_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of unregistered meters, or before installation, or after removal."""
    return N.outside_service(readings_panel(spark, tables_dir), _t(spark, tables_dir, "meters"))


def network_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk supply energy against energy read at customer meters, per month."""
    return N.network_losses(readings_panel(spark, tables_dir))


def estimated_read_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and year, the share of estimated readings."""
    return N.estimated_read_share(readings_panel(spark, tables_dir))


def account_yearly_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly consumption per customer account over all its meters."""
    return N.account_yearly(readings_panel(spark, tables_dir), _t(spark, tables_dir, "meters"))


def consumption_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly consumption with feeder, zone and network subtotals."""
    return N.consumption_rollup(
        readings_panel(spark, tables_dir), _t(spark, tables_dir, "meters"), _t(spark, tables_dir, "feeders")
    )


def feeder_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly feeder energy against rated capacity."""
    feeders = _t(spark, tables_dir, "feeders")
    by_feeder = S.monthly_totals_by_feeder(readings_panel(spark, tables_dir), _t(spark, tables_dir, "meters"), feeders)
    return N.feeder_utilisation(by_feeder, feeders)


def late_readings_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each month's consumption arrived late."""
    return N.late_readings(readings(spark, tables_dir))


def top_consumers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest-consuming meters in each month."""
    return N.top_consumers(S.meter_monthly_series(readings_panel(spark, tables_dir)))


def _meter_year_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    mms = S.meter_monthly_series(readings_panel(spark, tables_dir))
    yearly = mms.groupBy("meter", F.year("month").cast("int").alias("year")).agg(exact_sum("kwh").alias("kwh"))
    reg = S.register(_t(spark, tables_dir, "meters")).select("meter", "customer_class")
    return yearly.join(reg, "meter", "left").withColumn(
        "customer_class", F.coalesce("customer_class", F.lit("unknown"))
    )


def meter_class_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter's yearly consumption ranked within its customer class and year."""
    ranked = RK.rank_desc(_meter_year_class(spark, tables_dir), ["customer_class", "year"], "kwh")
    pct = F.when(F.col("count") > 1, (F.col("rank") - 1) / (F.col("count") - 1)).otherwise(F.lit(0.0))
    return ranked.select("meter", "year", "customer_class", "kwh", "rank", pct.alias("pct"))


def approx_active_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct meters with a reading per month (HyperLogLog++, 1% relative error)."""
    p = readings_panel(spark, tables_dir).where(F.col("meter").isNotNull())
    return p.groupBy("month").agg(F.approx_count_distinct("meter", 0.01).alias("active_meters"))


def approx_consumption_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of meter-month consumption per class."""
    mms = S.with_class(S.meter_monthly_series(readings_panel(spark, tables_dir)), _t(spark, tables_dir, "meters"))
    q = F.percentile_approx("kwh", [0.5, 0.9, 0.99], RK.QUANTILE_ACCURACY)
    return mms.groupBy("customer_class").agg(F.count(F.lit(1)).alias("values"), q.alias("_q")).select(
        "customer_class", "values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def audit_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """A reproducible one-percent sample of readings per customer class."""
    p = readings_panel(spark, tables_dir).where(F.col("meter").isNotNull())
    reg = S.register(_t(spark, tables_dir, "meters")).select("meter", "customer_class")
    s = RK.bernoulli_sample(p, "reading_id", fraction, seed)
    return s.join(reg, "meter", "left").select(
        "reading_id", F.coalesce("customer_class", F.lit("unknown")).alias("customer_class"), "meter", "month", "kwh"
    )


CLASS = "lower(regexp_replace(customer_class, '^\\s+|\\s+$', '', 'g'))"

METER_REGISTER_CLEAN_SQL = f"""
SELECT meter_id, meter_no, {CLASS} AS customer_class, m.feeder_id,
       m.feeder_id IN (SELECT feeder_id FROM feeders) AS known_feeder,
       removed_on IS NULL AS in_service, NOT coalesce(removed_on < installed_on, false) AS dates_ok
FROM meters m"""

READINGS_OUTSIDE_SERVICE_SQL = f"""WITH {PANEL_CTE}
SELECT * FROM (
  SELECT p.reading_id, p.meter, p.month,
         CASE WHEN m.meter_no IS NULL THEN 'not_registered'
              WHEN p.month < date_trunc('month', m.installed_on) THEN 'before_install'
              WHEN m.removed_on IS NOT NULL AND p.month > date_trunc('month', m.removed_on) THEN 'after_removal'
         END AS reason
  FROM panel p LEFT JOIN meters m ON p.meter = m.meter_no WHERE p.meter IS NOT NULL
) WHERE reason IS NOT NULL"""

NETWORK_LOSSES_SQL = f"""WITH {PANEL_CTE},
m AS (SELECT month,
             coalesce(CAST(sum(kwh::DECIMAL(38,9)) FILTER (WHERE meter = '00000100') AS DOUBLE), 0.0) AS supply_kwh,
             coalesce(CAST(sum(kwh::DECIMAL(38,9)) FILTER (WHERE meter IS NOT NULL AND meter <> '00000100') AS DOUBLE), 0.0) AS billed_kwh
      FROM panel GROUP BY month)
SELECT month, supply_kwh, billed_kwh, supply_kwh - billed_kwh AS loss_kwh,
       CASE WHEN supply_kwh <> 0 THEN (supply_kwh - billed_kwh) / supply_kwh END AS loss_share
FROM m"""

ESTIMATED_READ_SHARE_SQL = f"""WITH {PANEL_CTE}
SELECT meter, CAST(year(month) AS INTEGER) AS year, count(*) AS readings,
       count(*) FILTER (WHERE read_type = 'estimated') AS estimated,
       count(*) FILTER (WHERE read_type = 'estimated') / count(*) AS share
FROM panel WHERE meter IS NOT NULL GROUP BY 1, 2"""

ACCOUNT_YEARLY_CONSUMPTION_SQL = f"""WITH {PANEL_CTE}
SELECT m.account_no, CAST(year(p.month) AS INTEGER) AS year, count(DISTINCT p.meter) AS meters, sum(p.kwh::DECIMAL(38,9))::DOUBLE AS kwh
FROM panel p JOIN meters m ON p.meter = m.meter_no GROUP BY 1, 2"""

CONSUMPTION_ROLLUP_SQL = f"""WITH {PANEL_CTE},
r AS (SELECT CAST(year(p.month) AS INTEGER) AS year, coalesce(f.zone, 'unknown') AS zone, f.feeder_code, p.kwh
      FROM panel p LEFT JOIN meters m ON p.meter = m.meter_no LEFT JOIN feeders f ON f.feeder_id = m.feeder_id)
SELECT 'feeder' AS level, zone, feeder_code, year, sum(kwh::DECIMAL(38,9))::DOUBLE AS kwh FROM r GROUP BY ALL
UNION ALL SELECT 'zone', zone, NULL, year, sum(kwh::DECIMAL(38,9))::DOUBLE FROM r GROUP BY zone, year
UNION ALL SELECT 'network', NULL, NULL, year, sum(kwh::DECIMAL(38,9))::DOUBLE FROM r GROUP BY year"""

FEEDER_UTILISATION_SQL = f"""WITH {PANEL_CTE},
bf AS (SELECT m.feeder_id, p.month, sum(p.kwh::DECIMAL(38,9))::DOUBLE AS kwh FROM panel p JOIN meters m ON p.meter = m.meter_no GROUP BY 1, 2)
SELECT bf.feeder_id, bf.month, bf.kwh, f.rated_kva * 24.0 * day(last_day(bf.month)) AS capacity_kwh,
       bf.kwh / (f.rated_kva * 24.0 * day(last_day(bf.month))) AS utilisation
FROM bf JOIN feeders f ON f.feeder_id = bf.feeder_id"""

LATE_READINGS_BY_MONTH_SQL = f"""WITH {PANEL_CTE},
arr AS (SELECT reading_id, min(ingested_at) AS a FROM meter_readings GROUP BY 1),
j AS (SELECT p.*, arr.a >= CAST(p.month + INTERVAL 2 MONTH AS TIMESTAMP) AS late FROM panel p JOIN arr USING (reading_id))
SELECT month, count(*) AS readings, count(*) FILTER (WHERE late) AS late_readings,
       coalesce(CAST(sum(kwh::DECIMAL(38,9)) FILTER (WHERE late) AS DOUBLE), 0.0) AS late_kwh, count(*) FILTER (WHERE late) / count(*) AS late_share
FROM j GROUP BY month"""

TOP_CONSUMERS_BY_MONTH_SQL = f"""WITH {PANEL_CTE},
mms AS (SELECT meter, month, sum(kwh::DECIMAL(38,9))::DOUBLE AS kwh FROM panel WHERE meter IS NOT NULL GROUP BY ALL)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY kwh DESC, meter) AS INTEGER) AS rank, meter, kwh
FROM mms QUALIFY rank <= 10"""

METER_CLASS_RANK_SQL = f"""WITH {PANEL_CTE},
y AS (SELECT p.meter, CAST(year(p.month) AS INTEGER) AS year, sum(p.kwh::DECIMAL(38,9))::DOUBLE AS kwh
      FROM panel p WHERE p.meter IS NOT NULL GROUP BY 1, 2),
c AS (SELECT y.*, coalesce({CLASS.replace('customer_class', 'm.customer_class')}, 'unknown') AS customer_class
      FROM y LEFT JOIN meters m ON y.meter = m.meter_no)
SELECT meter, year, customer_class, kwh, rank() OVER w AS rank,
       CASE WHEN count(*) OVER g > 1 THEN (rank() OVER w - 1) / (count(*) OVER g - 1) ELSE 0.0 END AS pct
FROM c WINDOW w AS (PARTITION BY customer_class, year ORDER BY kwh DESC), g AS (PARTITION BY customer_class, year)"""
