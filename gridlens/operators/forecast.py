"""Monthly demand forecasts for one series or many series in parallel.

Every function takes a series table ``[keys...,] month, kwh`` (one row per
key and month present) and returns ``[keys...,] month, kwh, method`` for the
``h`` months after each key's last month.  ``keys=[]`` is the single network
series.  The mean, seasonal-naive and given-weights Holt-Winters forecasts are
pure Spark SQL; the fitted Holt-Winters runs a NumPy fit over many keys at once
in ``mapInPandas``.  A key's monthly series is bounded by the calendar span of
the history, not by the data volume.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.operators import holt_winters
from gridlens.operators.holt_winters import forecasts as fit_and_forecast

# The fit runs in Python workers; ship this code with the task instead of
# requiring the package to be installed on every executor.
cloudpickle.register_pickle_by_value(holt_winters)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HORIZON = 12
MIN_MONTHS = 24
FIT_ROWS = 200_000  # months of history fitted in one call


def one_month() -> F.Column:
    return F.expr("interval 1 month")


def _steps(h: int) -> F.Column:
    return F.explode(F.sequence(F.lit(1), F.lit(h)))


def future_months(series: DataFrame, h: int = HORIZON, keys: list[str] | None = None) -> DataFrame:
    """Step k = 1..h and the first day of the k-th month after each key's last month."""
    keys = keys or []
    last = series.groupBy(*keys).agg(F.max("month").alias("_last"))
    if h <= 0:
        last = last.where(F.lit(False))
    out = last.select(*keys, "_last", _steps(max(h, 1)).alias("step"))
    return out.select(*keys, F.col("step").cast("int").alias("step"), F.add_months("_last", F.col("step")).alias("month"))


def forecast_mean(series: DataFrame, h: int = HORIZON, keys: list[str] | None = None) -> DataFrame:
    """Every future month is the mean of the months present."""
    keys = keys or []
    stats = series.groupBy(*keys).agg(F.max("month").alias("_last"), F.avg("kwh").alias("_mean"))
    if h <= 0:
        stats = stats.where(F.lit(False))
    return stats.select(*keys, "_last", "_mean", _steps(max(h, 1)).alias("_k")).select(
        *keys, F.add_months("_last", F.col("_k")).alias("month"), F.col("_mean").alias("kwh"), F.lit("mean").alias("method")
    )


def forecast_seasonal_naive(series: DataFrame, h: int = HORIZON, keys: list[str] | None = None) -> DataFrame:
    """Step k takes the total of the month 12*ceil(k/12) months earlier, else the mean."""
    keys = keys or []
    stats = series.groupBy(*keys).agg(F.max("month").alias("_last"), F.avg("kwh").alias("_mean"))
    if h <= 0:
        stats = stats.where(F.lit(False))
    fut = stats.select(*keys, "_last", "_mean", _steps(max(h, 1)).alias("_k")).select(
        *keys, "_mean", F.add_months("_last", F.col("_k")).alias("month"),
        F.add_months("_last", F.col("_k") - F.lit(12) * F.ceil(F.col("_k") / 12)).alias("_src"),
    )
    past = series.select(*keys, F.col("month").alias("_src"), F.col("kwh").alias("_past"))
    return fut.join(past, keys + ["_src"], "left").select(
        *keys, "month", F.coalesce("_past", "_mean").alias("kwh"), F.lit("seasonal_naive").alias("method")
    )


def _calendar_values(series: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: first and last month, present count, mean and the value array over the calendar (null = gap)."""
    agg = series.groupBy(*keys).agg(
        F.min("month").alias("_a"), F.max("month").alias("_b"),
        F.count("kwh").alias("_present"), F.avg("kwh").alias("_mean"),
        F.map_from_entries(F.collect_list(F.struct("month", "kwh"))).alias("_m"),
    )
    cal = F.sequence("_a", "_b", one_month())
    return agg.select(*keys, "_b", "_present", "_mean",
                      F.transform(cal, lambda m: F.try_element_at(F.col("_m"), m)).alias("_y"))


def forecast_holt_winters_given(series: DataFrame, h: int = HORIZON, alpha: float = 0.45, beta: float = 0.1,
                                gamma: float = 0.5, keys: list[str] | None = None,
                                min_months: int = MIN_MONTHS) -> DataFrame:
    """Additive Holt-Winters with given weights and a fixed start, folded in the JVM.

    Start: level = mean of months 1-12, trend = (mean of months 13-24 - level) / 12,
    season j = y[j] - level, with gaps taking the mean of all present months.
    """
    keys = keys or []
    ab = alpha * beta
    v = _calendar_values(series, keys).where(F.col("_present") >= min_months)
    filled = F.transform("_y", lambda y: F.coalesce(y, F.col("_mean")))

    def total(arr):
        return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)

    v = v.withColumn("_f", filled)
    v = v.withColumn("_l0", total(F.slice("_f", 1, 12)) / F.lit(12.0))
    v = v.withColumn("_b0", (total(F.slice("_f", 13, 12)) / F.lit(12.0) - F.col("_l0")) / F.lit(12.0))
    v = v.withColumn("_s0", F.transform(F.slice("_f", 1, 12), lambda x: x - F.col("_l0")))
    start = F.struct(F.col("_l0").alias("l"), F.col("_b0").alias("b"), F.col("_s0").alias("s"), F.lit(0).alias("t"))

    def step(st, y):
        slot = st["t"] % 12
        err = F.when(y.isNull(), F.lit(0.0)).otherwise(y - (st["l"] + st["b"] + F.element_at(st["s"], slot + 1)))
        return F.struct(
            (st["l"] + st["b"] + F.lit(alpha) * err).alias("l"),
            (st["b"] + F.lit(ab) * err).alias("b"),
            F.transform(st["s"], lambda s, i: F.when(i == slot, s + F.lit(gamma) * err).otherwise(s)).alias("s"),
            (st["t"] + 1).alias("t"),
        )

    v = v.select(*keys, "_b", F.aggregate("_y", start, step).alias("_st"))
    if h <= 0:
        v = v.where(F.lit(False))
    out = v.select(*keys, "_b", "_st", _steps(max(h, 1)).alias("_k"))
    slot = (F.col("_st.t") + F.col("_k") - 1) % 12 + 1
    kwh = F.col("_st.l") + F.col("_k") * F.col("_st.b") + F.element_at(F.col("_st.s"), slot)
    return out.select(*keys, F.add_months("_b", F.col("_k")).alias("month"), kwh.alias("kwh"),
                      F.lit("holt_winters").alias("method"))


def forecast_holt_winters(series: DataFrame, h: int = HORIZON, keys: list[str] | None = None,
                          min_months: int = MIN_MONTHS) -> DataFrame:
    """Additive Holt-Winters with weights and start fitted to each key's history.

    Keys with fewer than ``min_months`` present months give no rows, and only
    keys with enough history are sent to the fit, which takes many at once.
    """
    keys = list(keys or [])
    group = keys or ["_one"]
    data = series if keys else series.withColumn("_one", F.lit(1))
    enough = data.groupBy(*group).agg(F.count("kwh").alias("_present")).where(F.col("_present") >= min_months)
    at = (F.year("month") * 12 + F.month("month") - 1).alias("_at")
    data = data.join(enough.select(*group), group, "left_semi").select(*group, at, "kwh")
    # The fit is CPU-bound while the series are small: spread the keys over
    # every core with an explicit partition count, which adaptive execution
    # does not coalesce.
    spark = data.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    data = data.repartition(parts, *group)
    key_fields = [f for f in data.schema.fields if f.name in group]
    out_schema = T.StructType(key_fields + [T.StructField("month", T.DateType()),
                                            T.StructField("kwh", T.DoubleType()),
                                            T.StructField("method", T.StringType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        """Forecasts of whole series, rows sorted by series and month."""
        number = pdf.groupby(group, dropna=False, sort=False).ngroup().to_numpy()
        first = np.flatnonzero(np.diff(number, prepend=-1))
        at, kwh, series = pdf["_at"].to_numpy(), pdf["kwh"].to_numpy(dtype=float), []
        last = np.append(first[1:], len(pdf)) - 1
        for a, b in zip(first, last, strict=True):
            y = np.full(at[b] - at[a] + 1, np.nan)
            y[at[a:b + 1] - at[a]] = kwh[a:b + 1]
            series.append(y)
        found = [(a, at[b], fc) for a, b, fc in zip(first, last, fit_and_forecast(series, h, min_months), strict=True) if fc is not None]
        months = [date((end + k) // 12, (end + k) % 12 + 1, 1) for _, end, _ in found for k in range(1, h + 1)]
        out = {c: np.repeat(pdf[c].to_numpy(dtype=object)[np.array([a for a, _, _ in found], dtype=int)], h) for c in group}
        return pd.DataFrame(out | {"month": months, "kwh": np.concatenate([np.zeros(0), *(fc for _, _, fc in found)]), "method": "holt_winters"})

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []  # the rows not fitted yet; the last series may go on in the next batch
        for pdf in batches:
            held.append(pdf)
            if sum(map(len, held)) < FIT_ROWS:
                continue
            pdf = pd.concat(held, ignore_index=True)
            number = pdf.groupby(group, dropna=False, sort=False).ngroup()
            ended = (number != number.iloc[-1]).to_numpy()
            held = [pdf[~ended]]
            if ended.any():
                yield run(pdf[ended])
        if held:
            yield run(pd.concat(held, ignore_index=True))

    out = data.sortWithinPartitions(*group, "_at").mapInPandas(fit, out_schema)
    return out.drop("_one") if not keys else out


def forecast_auto(series: DataFrame, h: int = HORIZON, keys: list[str] | None = None,
                  min_months: int = MIN_MONTHS, fallback: str = "mean") -> DataFrame:
    """The forecast rule: fitted Holt-Winters with ``min_months`` present months, else the fallback.

    ``fallback`` is ``mean`` (the default) or ``seasonal_naive``.
    """
    keys = list(keys or [])
    group = keys or ["_one"]
    data = series if keys else series.withColumn("_one", F.lit(1))
    counts = data.groupBy(*group).agg(F.count("kwh").alias("_present"))
    short = data.join(counts.where(F.col("_present") < min_months).select(*group), group, "left_semi")
    simple = forecast_seasonal_naive if fallback == "seasonal_naive" else forecast_mean
    fitted = forecast_holt_winters(data, h, group, min_months)
    out = fitted.unionByName(simple(short, h, group))
    return out.drop("_one") if not keys else out


def forecast_timeline(series: DataFrame, fc: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """History rows (kind ``history``) then forecast rows (kind ``forecast``)."""
    keys = keys or []
    hist = series.select(*keys, "month", F.lit("history").alias("kind"), "kwh")
    fut = fc.select(*keys, "month", F.lit("forecast").alias("kind"), "kwh")
    return hist.unionByName(fut)
