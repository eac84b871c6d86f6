"""Forecast, KPI and seasonal queries on network, feeder, class and meter series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions import exact_sum

from gridlens.operators import forecast as FC
from gridlens.operators import kpis as K
from gridlens.operators import series as S
from gridlens.plans.readings import PANEL_CTE, readings_panel
from gridlens.session import checkpoint_root
from gridlens.sources.tables import table


def _totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.monthly_totals(readings_panel(spark, tables_dir))


def future_months(spark: SparkSession, tables_dir: str, h: int = FC.HORIZON) -> DataFrame:
    """Month starts of the forecast horizon after the last month of history."""
    return FC.future_months(_totals(spark, tables_dir), h)


def forecast_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every future month forecast as the mean of the monthly totals."""
    return FC.forecast_mean(_totals(spark, tables_dir))


def forecast_seasonal_naive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same calendar month of the latest year of history, else the mean."""
    return FC.forecast_seasonal_naive(_totals(spark, tables_dir))


def forecast_holt_winters_given(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holt-Winters with weights 0.45, 0.1, 0.5 and the fixed starting rule."""
    return FC.forecast_holt_winters_given(_totals(spark, tables_dir))


def forecast_holt_winters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holt-Winters with weights and start fitted to the network history."""
    return FC.forecast_holt_winters(_totals(spark, tables_dir))


def forecast_auto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast rule on network totals: Holt-Winters with 24 months, else the mean."""
    return FC.forecast_auto(_totals(spark, tables_dir))


def forecast_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History and forecast of network monthly consumption in one labelled table."""
    tot = _totals(spark, tables_dir)
    return FC.forecast_timeline(tot, FC.forecast_auto(tot)).orderBy("month")


def history_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, mean and peak of network monthly consumption, and the peak month."""
    return K.history_kpis(_totals(spark, tables_dir))


def kpi_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six planning KPIs of the network series and its forecast."""
    tot = _totals(spark, tables_dir)
    return K.kpi_table(FC.forecast_timeline(tot, FC.forecast_auto(tot)))


def summary_of(timeline: DataFrame) -> DataFrame:
    """Forecast total, mean and growth over the last twelve calendar months of history."""
    last = timeline.where(F.col("kind") == "history").select(F.max("month")).scalar()
    recent = (F.col("kind") == "history") & (F.col("month") > F.add_months(last, -12))
    fc = F.col("kind") == "forecast"
    out = timeline.agg(
        F.coalesce(exact_sum(F.when(recent, F.col("kwh"))), F.lit(0.0)).alias("history_12m_kwh"),
        F.coalesce(F.sum(F.when(fc, F.col("kwh"))), F.lit(0.0)).alias("forecast_kwh"),
        F.avg(F.when(fc, F.col("kwh"))).alias("forecast_mean_kwh"),
    )
    return out.withColumn(
        "growth", F.when(F.col("history_12m_kwh") != 0, F.col("forecast_kwh") / F.col("history_12m_kwh") - 1)
    )


def forecast_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast total, monthly mean and growth against the last twelve months of history."""
    tot = _totals(spark, tables_dir)
    return summary_of(FC.forecast_timeline(tot, FC.forecast_auto(tot)))


def backtest(series: DataFrame, h: int = 12) -> DataFrame:
    """Forecast the last ``h`` calendar months from the months before them and compare."""
    last = series.select(F.max("month")).scalar()
    held = F.col("month") > F.add_months(last, -h)
    train = series.where(~held)
    fc = FC.forecast_auto(train, h).select("month", F.col("kwh").alias("forecast_kwh"), "method")
    actual = series.where(held).select("month", F.col("kwh").alias("actual_kwh"))
    ape = F.when(F.col("actual_kwh") != 0,
                 F.abs(F.col("actual_kwh") - F.col("forecast_kwh")) / F.abs(F.col("actual_kwh")))
    return actual.join(fc, "month", "left").select("month", "actual_kwh", "forecast_kwh", "method", ape.alias("ape"))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the forecast rule would have predicted the last twelve months."""
    return backtest(_totals(spark, tables_dir))


def yearly_average(series: DataFrame) -> DataFrame:
    """Per calendar year: total, months present, mean monthly kwh and growth over the previous year."""
    y = series.groupBy(F.year("month").alias("year")).agg(
        exact_sum("kwh").alias("total_kwh"), F.count(F.lit(1)).alias("months")
    ).withColumn("mean_monthly_kwh", F.col("total_kwh") / F.col("months"))
    prev = y.select((F.col("year") + 1).alias("year"), F.col("mean_monthly_kwh").alias("_prev"))
    growth = F.when(F.col("_prev") != 0, F.col("mean_monthly_kwh") / F.col("_prev") - 1)
    return y.join(prev, "year", "left").select(
        F.col("year").cast("int").alias("year"), "total_kwh", "months", "mean_monthly_kwh", growth.alias("growth")
    )


def yearly_average_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar year, total and average monthly network consumption."""
    return yearly_average(_totals(spark, tables_dir))


def seasonal(series: DataFrame) -> DataFrame:
    """Mean total per month of the year, its index against the overall mean, and its rank."""
    overall = series.select(F.avg("kwh")).scalar()
    prof = series.groupBy(F.month("month").alias("month_of_year")).agg(
        F.avg("kwh").alias("mean_kwh"), F.count(F.lit(1)).alias("years")
    )
    w = Window.orderBy(F.desc("mean_kwh"), "month_of_year")
    return prof.select(
        F.col("month_of_year").cast("int").alias("month_of_year"), "mean_kwh", "years",
        (F.col("mean_kwh") / overall).alias("index"), F.row_number().over(w).cast("int").alias("rank"),
    )


def seasonal_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average network consumption by month of the year, ranked."""
    return seasonal(_totals(spark, tables_dir))


def _settled(series: DataFrame) -> DataFrame:
    """A per-key series checkpointed to the shared folder.

    The forecast rule reads its series three times (month counts, the short
    series, the fitted ones); the checkpoint, one row per key and month, keeps
    those reads from rebuilding the series from the readings each time.
    """
    checkpoint_root(series.sparkSession)
    return series.checkpoint()


def _class_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.monthly_totals_by_class(readings_panel(spark, tables_dir), table(spark, tables_dir, "meters"))


def _feeder_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    by_feeder = S.monthly_totals_by_feeder(
        readings_panel(spark, tables_dir), table(spark, tables_dir, "meters"), table(spark, tables_dir, "feeders")
    )
    return by_feeder.where(F.col("feeder_id").isNotNull())


def forecast_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve-month forecast for each customer class in parallel."""
    return FC.forecast_auto(_settled(_class_series(spark, tables_dir).select("customer_class", "month", "kwh")),
                            keys=["customer_class"])


def forecast_by_feeder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve-month forecast for every feeder in parallel."""
    return FC.forecast_auto(_settled(_feeder_series(spark, tables_dir).select("feeder_id", "month", "kwh")),
                            keys=["feeder_id"])


def forecast_by_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve-month forecast for every meter in parallel."""
    mms = S.meter_monthly_series(readings_panel(spark, tables_dir)).select("meter", "month", "kwh")
    return FC.forecast_auto(_settled(mms), keys=["meter"])


def kpis_by_feeder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six planning KPIs for every feeder at once."""
    series = _settled(_feeder_series(spark, tables_dir).select("feeder_id", "month", "kwh"))
    fc = FC.forecast_auto(series, keys=["feeder_id"])
    return K.kpi_table(FC.forecast_timeline(series, fc, ["feeder_id"]), ["feeder_id"])


TOTALS_CTE = PANEL_CTE + ",\ntot AS (SELECT month, sum(kwh::DECIMAL(38,9))::DOUBLE AS kwh FROM panel GROUP BY month)"

FUTURE_MONTHS_SQL = f"""WITH {TOTALS_CTE}
SELECT CAST(k AS INTEGER) AS step, CAST((SELECT max(month) FROM tot) + to_months(CAST(k AS INTEGER)) AS DATE) AS month
FROM range(1, 13) r(k) WHERE (SELECT count(*) FROM tot) > 0"""

FORECAST_MEAN_SQL = f"""WITH {TOTALS_CTE}
SELECT CAST((SELECT max(month) FROM tot) + to_months(CAST(k AS INTEGER)) AS DATE) AS month,
       (SELECT avg(kwh) FROM tot) AS kwh, 'mean' AS method
FROM range(1, 13) r(k) WHERE (SELECT count(*) FROM tot) > 0"""

FORECAST_SEASONAL_NAIVE_SQL = f"""WITH {TOTALS_CTE},
fut AS (
  SELECT CAST((SELECT max(month) FROM tot) + to_months(CAST(k AS INTEGER)) AS DATE) AS month,
         CAST((SELECT max(month) FROM tot) + to_months(CAST(k - 12 * ceil(k / 12.0) AS INTEGER)) AS DATE) AS src
  FROM range(1, 13) r(k) WHERE (SELECT count(*) FROM tot) > 0
)
SELECT f.month, coalesce(t.kwh, (SELECT avg(kwh) FROM tot)) AS kwh, 'seasonal_naive' AS method
FROM fut f LEFT JOIN tot t ON t.month = f.src"""

FORECAST_HOLT_WINTERS_GIVEN_SQL = f"""WITH RECURSIVE {TOTALS_CTE},
span AS (SELECT min(month) AS a, max(month) AS b, count(*) AS n_present, avg(kwh) AS mean FROM tot),
cal AS (
  SELECT row_number() OVER (ORDER BY g.m) AS t, CAST(g.m AS DATE) AS month, x.kwh AS y,
         coalesce(x.kwh, span.mean) AS f
  FROM span, unnest(generate_series(span.a, span.b, INTERVAL 1 MONTH)) AS g(m)
  LEFT JOIN tot x ON x.month = CAST(g.m AS DATE)
),
init AS (
  SELECT l0, (m2 - l0) / 12.0 AS b0, s0 FROM (
    SELECT (SELECT sum(f) FROM cal WHERE t <= 12) / 12.0 AS l0,
           (SELECT sum(f) FROM cal WHERE t BETWEEN 13 AND 24) / 12.0 AS m2
  ), (SELECT list(f ORDER BY t) AS fs FROM cal WHERE t <= 12),
  LATERAL (SELECT list_transform(fs, lambda v: v - l0) AS s0)
),
rec(t, l, b, s) AS (
  SELECT 0, l0, b0, s0 FROM init
  UNION ALL
  SELECT r.t + 1, r.l + r.b + 0.45::DOUBLE * e.e, r.b + (0.45::DOUBLE * 0.1::DOUBLE) * e.e,
         list_transform(r.s, lambda v, i: CASE WHEN i = (r.t % 12) + 1 THEN v + 0.5::DOUBLE * e.e ELSE v END)
  FROM rec r JOIN cal c ON c.t = r.t + 1,
       LATERAL (SELECT CASE WHEN c.y IS NULL THEN 0.0
                            ELSE c.y - (r.l + r.b + r.s[(r.t % 12) + 1]) END AS e) e
),
fin AS (SELECT * FROM rec WHERE t = (SELECT count(*) FROM cal))
SELECT CAST((SELECT b FROM span) + to_months(CAST(k AS INTEGER)) AS DATE) AS month,
       fin.l + k * fin.b + fin.s[((fin.t + k - 1) % 12) + 1] AS kwh, 'holt_winters' AS method
FROM fin, range(1, 13) r(k) WHERE (SELECT n_present FROM span) >= 24"""

HISTORY_KPIS_SQL = f"""WITH {TOTALS_CTE}
SELECT coalesce(sum(kwh::DECIMAL(38,9))::DOUBLE, 0.0) AS total_kwh, coalesce(avg(kwh), 0.0) AS mean_monthly_kwh,
       coalesce(max(kwh), 0.0) AS peak_kwh,
       coalesce(strftime(arg_min(month, (-kwh, month)), '%Y-%m-%d'), '') AS peak_month
FROM tot"""

YEARLY_AVERAGE_CONSUMPTION_SQL = f"""WITH {TOTALS_CTE},
y AS (SELECT CAST(year(month) AS INTEGER) AS year, sum(kwh::DECIMAL(38,9))::DOUBLE AS total_kwh, count(*) AS months,
             sum(kwh::DECIMAL(38,9))::DOUBLE / count(*) AS mean_monthly_kwh FROM tot GROUP BY 1)
SELECT y.*, CASE WHEN p.mean_monthly_kwh <> 0 THEN y.mean_monthly_kwh / p.mean_monthly_kwh - 1 END AS growth
FROM y LEFT JOIN y p ON p.year = y.year - 1"""

SEASONAL_PROFILE_SQL = f"""WITH {TOTALS_CTE},
p AS (SELECT CAST(month(month) AS INTEGER) AS month_of_year, avg(kwh) AS mean_kwh, count(*) AS years
      FROM tot GROUP BY 1)
SELECT month_of_year, mean_kwh, years, mean_kwh / (SELECT avg(kwh) FROM tot) AS index,
       CAST(row_number() OVER (ORDER BY mean_kwh DESC, month_of_year) AS INTEGER) AS rank
FROM p"""
