"""Planning KPIs over monthly series and forecast timelines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions import exact_sum


def _peak_month(kwh: Column, month: Column) -> Column:
    """Month of the largest value, the earliest on a tie, as yyyy-MM-dd (null when none)."""
    return F.date_format(F.min_by(month, F.when(kwh.isNotNull(), F.struct(-kwh, month))), "yyyy-MM-dd")


def _history_aggs(kwh: Column, month: Column) -> list[Column]:
    return [
        F.coalesce(exact_sum(kwh), F.lit(0.0)).alias("total_kwh"),
        F.coalesce(F.avg(kwh), F.lit(0.0)).alias("mean_monthly_kwh"),
        F.coalesce(F.max(kwh), F.lit(0.0)).alias("peak_kwh"),
        F.coalesce(_peak_month(kwh, month), F.lit("")).alias("peak_month"),
    ]


def history_kpis(series: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Total, mean over present months, peak and peak month; 0.0 and '' with no months."""
    keys = keys or []
    return series.groupBy(*keys).agg(*_history_aggs(F.col("kwh"), F.col("month")))


def kpi_table(timeline: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The six planning KPIs from a history-plus-forecast timeline, in one aggregation."""
    keys = keys or []
    is_hist = F.col("kind") == "history"
    is_fc = F.col("kind") == "forecast"
    h_kwh = F.when(is_hist, F.col("kwh"))
    f_kwh = F.when(is_fc, F.col("kwh"))
    return timeline.groupBy(*keys).agg(
        *_history_aggs(h_kwh, F.col("month")),
        F.coalesce(F.max(f_kwh), F.lit(0.0)).alias("forecast_peak_kwh"),
        F.coalesce(_peak_month(f_kwh, F.col("month")), F.lit("")).alias("forecast_peak_month"),
    )
