"""Forecasts and KPIs on built monthly series, against plain Python loops."""

import datetime as dt
import math

import numpy as np
import pytest

from gridlens.operators import forecast as FC
from gridlens.operators import holt_winters as HW
from gridlens.operators import kpis as K


def _months(n, year=2022, month=1):
    out = []
    for i in range(n):
        k = (month - 1) + i
        out.append(dt.date(year + k // 12, k % 12 + 1, 1))
    return out


def _series(spark, values, key=None, skip=()):
    rows = [((key,) if key else ()) + (m, float(v)) for i, (m, v) in enumerate(zip(_months(len(values)), values))
            if i not in skip]
    schema = ("k string, " if key else "") + "month date, kwh double"
    return spark.createDataFrame(rows, schema)


def _seasonal(n, level=100.0, trend=2.0, amp=30.0):
    return [level + trend * t + amp * math.sin(2 * math.pi * t / 12) for t in range(n)]


def _hw_given(y, h, alpha, beta, gamma):
    """Additive Holt-Winters with the fixed start, as a plain loop (None = gap)."""
    present = [v for v in y if v is not None]
    mean = sum(present) / len(present)
    f = [mean if v is None else v for v in y]
    l = sum(f[:12]) / 12
    b = (sum(f[12:24]) / 12 - l) / 12
    s = [x - l for x in f[:12]]
    for t, v in enumerate(y):
        e = 0.0 if v is None else v - (l + b + s[t % 12])
        l, b = l + b + alpha * e, b + alpha * beta * e
        s[t % 12] += gamma * e
    n = len(y)
    return [l + k * b + s[(n + k - 1) % 12] for k in range(1, h + 1)]


def test_future_months_and_mean(spark):
    sr = _series(spark, [1, 2, 3, 6], skip=())
    fut = FC.future_months(sr, 3).collect()
    assert [(r.step, r.month) for r in fut] == [(1, dt.date(2022, 5, 1)), (2, dt.date(2022, 6, 1)), (3, dt.date(2022, 7, 1))]
    mean = sorted(FC.forecast_mean(sr, 2).collect())
    assert [r.kwh for r in mean] == [3.0, 3.0] and {r.method for r in mean} == {"mean"}
    assert FC.forecast_mean(sr, 0).count() == 0


def test_seasonal_naive_uses_last_year_else_mean(spark):
    vals = list(range(1, 15))          # 2022-01 .. 2023-02
    sr = _series(spark, vals, skip={3})  # 2022-04 missing
    got = sorted((r.month, r.kwh) for r in FC.forecast_seasonal_naive(sr, 14).collect())
    present = [v for i, v in enumerate(vals) if i != 3]
    mean = sum(present) / len(present)
    assert got[0] == (dt.date(2023, 3, 1), 3.0)
    assert got[1] == (dt.date(2023, 4, 1), mean)     # its source month is a gap
    assert got[12] == (dt.date(2024, 3, 1), 3.0)     # k > 12 goes back two years


def test_holt_winters_given_matches_loop(spark):
    y = _seasonal(40)
    gaps = {5, 17}
    sr = _series(spark, y, skip=gaps)
    got = [r.kwh for r in sorted(FC.forecast_holt_winters_given(sr, 12).collect())]
    want = _hw_given([None if i in gaps else v for i, v in enumerate(y)], 12, 0.45, 0.1, 0.5)
    assert np.allclose(got, want, rtol=1e-9)


def test_holt_winters_needs_two_years(spark):
    sr = _series(spark, _seasonal(20))
    assert FC.forecast_holt_winters_given(sr, 12).count() == 0
    assert FC.forecast_holt_winters(sr, 12).count() == 0
    auto = FC.forecast_auto(sr, 12).collect()
    assert len(auto) == 12 and {r.method for r in auto} == {"mean"}


def test_fitted_holt_winters_follows_a_clean_season(spark):
    y = _seasonal(48)
    fc = HW.forecast(np.array(y), 12)
    want = _seasonal(60)[48:]
    assert np.allclose(fc, want, rtol=1e-6)
    sr = _series(spark, y)
    got = [r.kwh for r in sorted(FC.forecast_holt_winters(sr, 12).collect())]
    assert np.allclose(got, fc, rtol=1e-9)


def test_fit_comes_within_a_hundredth_of_the_best_weights():
    """The best of all weights on a fine grid, for noisy series of different lengths with gaps, a trend or nothing but noise."""
    rng, series = np.random.default_rng(1), []
    for k in range(12):
        y = np.array(_seasonal(30 + 2 * k)) * (k % 3 > 0) + k * np.arange(30 + 2 * k) + np.cumsum(rng.normal(0, k, 30 + 2 * k)) + rng.normal(0, 5, 30 + 2 * k)
        y[rng.choice(np.arange(1, len(y) - 1), k % 4, replace=False)] = np.nan
        series.append(y)
    grid = HW._grid(0.04)
    for y, fc in zip(series, HW.forecasts(series, 12), strict=True):
        present = ~np.isnan(y)
        z = np.where(present, (y - np.nanmean(y)) / np.nanstd(y), 0.0)
        every = HW._profile_sse(np.repeat(z[None], len(grid), 0), np.repeat(present[None], len(grid), 0), grid)
        weights = HW.fit_weights(z[None], present[None])
        assert HW._profile_sse(z[None], present[None], weights)[0] <= 1.01 * every.min() + 1e-9
        assert np.allclose(fc, HW.forecast(y, 12), rtol=1e-6)  # alone or with others


def test_fit_tries_few_weights_for_each_series(monkeypatch):
    """The cost of a fit is the number of weight triples it works out exactly."""
    tried, propagate = [], HW._propagate
    monkeypatch.setattr(HW, "_propagate", lambda z, present, params: tried.append(len(z)) or propagate(z, present, params))
    rng = np.random.default_rng(2)
    series = [np.array(_seasonal(48)) + np.cumsum(rng.normal(0, 5, 48)) + rng.normal(0, 5, 48) for _ in range(50)]
    assert all(len(fc) == 12 for fc in HW.forecasts(series, 12))
    assert sum(tried) <= 160 * len(series)


def test_many_series_in_parallel(spark):
    a = _series(spark, _seasonal(30), key="a")
    b = _series(spark, [5.0] * 10, key="b")
    out = FC.forecast_auto(a.unionByName(b), 12, keys=["k"]).collect()
    by = {k: sorted(r for r in out if r.k == k) for k in ("a", "b")}
    assert len(by["a"]) == 12 and {r.method for r in by["a"]} == {"holt_winters"}
    assert len(by["b"]) == 12 and {r.kwh for r in by["b"]} == {5.0}


def test_series_cut_by_batches_are_fitted_whole(spark):
    rows = [(k, m, v + k) for k in range(40) for m, v in zip(_months(36), _seasonal(36), strict=True)]
    sr = spark.createDataFrame(rows, "k int, month date, kwh double")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, "50")
        got = {(r.k, r.month): r.kwh for r in FC.forecast_holt_winters(sr, 12, ["k"]).collect()}
    finally:
        spark.conf.set(size, before)
    want = HW.forecast(np.array(_seasonal(36)), 12)
    assert len(got) == 40 * 12
    for k in range(40):
        assert np.allclose([v - k for (key, _), v in sorted(got.items(), key=lambda x: x[0][1]) if key == k], want, rtol=1e-6)


@pytest.mark.parametrize("values", [[3, 9, 9, 1], [7]])
def test_history_kpis(spark, values):
    sr = _series(spark, values)
    r = K.history_kpis(sr).first().asDict()
    assert r["total_kwh"] == sum(values)
    assert r["mean_monthly_kwh"] == pytest.approx(sum(values) / len(values))
    assert r["peak_kwh"] == max(values)
    assert r["peak_month"] == _months(len(values))[values.index(max(values))].isoformat()


def test_kpi_table_reads_history_and_forecast(spark):
    sr = _series(spark, _seasonal(30))
    fc = FC.forecast_auto(sr, 12)
    r = K.kpi_table(FC.forecast_timeline(sr, fc)).first()
    peak = max(fc.collect(), key=lambda x: (x.kwh, -x.month.toordinal()))
    assert r.forecast_peak_kwh == peak.kwh and r.forecast_peak_month == peak.month.isoformat()
    assert r.total_kwh == pytest.approx(sum(_seasonal(30)))
