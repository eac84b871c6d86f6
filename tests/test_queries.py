"""Queries without a DuckDB statement, checked by their properties on the smallest tables.

Approximate queries are held against exact counts; curated tables, written
outputs and incremental refreshes against the query computed in one pass.
"""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridlens.plans import anomalies, curation, flags, forecasts, jobs, network, readings, series
from tests.conftest import duck, rows_of_duck, rows_of_spark, sf_dir

SF = "sf0.001"


@pytest.fixture(scope="module")
def d():
    return sf_dir(SF)


def _last_month(spark, d):
    return series.monthly_totals(spark, d).agg(F.max("month")).first()[0]


@pytest.mark.parametrize("query", [forecasts.forecast_holt_winters, forecasts.forecast_auto])
def test_network_forecasts_cover_the_next_year(spark, d, query):
    last = _last_month(spark, d)
    got = sorted(r.month for r in query(spark, d).collect())
    assert len(got) == 12 and got[0] > last and len(set(got)) == 12


def test_timeline_kpis_and_summary_agree(spark, d):
    tl = forecasts.forecast_timeline(spark, d).collect()
    hist = [r for r in tl if r.kind == "history"]
    fc = [r for r in tl if r.kind == "forecast"]
    assert len(fc) == 12 and max(r.month for r in hist) < min(r.month for r in fc)
    k = forecasts.kpi_table(spark, d).first()
    assert k.peak_kwh == max(r.kwh for r in hist)
    assert k.forecast_peak_kwh == pytest.approx(max(r.kwh for r in fc))
    s = forecasts.forecast_summary(spark, d).first().asDict()
    assert any(v == pytest.approx(sum(r.kwh for r in fc)) for v in s.values() if isinstance(v, float))


def test_forecasts_per_key(spark, d):
    for query, key in [(forecasts.forecast_by_class, "customer_class"), (forecasts.forecast_by_feeder, "feeder_id")]:
        rows = query(spark, d).collect()
        per = {}
        for r in rows:
            per.setdefault(r[key], []).append(r.month)
        assert per and all(len(v) == 12 == len(set(v)) for v in per.values())
    assert forecasts.kpis_by_feeder(spark, d).count() == forecasts.forecast_by_feeder(spark, d).select("feeder_id").distinct().count()


def test_backtest_scores_the_last_year(spark, d):
    bt = forecasts.forecast_backtest(spark, d).collect()
    last = _last_month(spark, d)
    assert len(bt) == 12 and max(r.month for r in bt) == last


def test_pivots_agree_with_counts(spark, d):
    by_year = {(r.year, r.criterion): r.n for r in flags.counts_by_year(spark, d).collect()}
    piv = flags.pivot_by_year(spark, d).collect()
    cells = {(r.year, c): r[c] for r in piv for c in r.asDict() if c != "year"}
    assert {k: v for k, v in cells.items() if v} == by_year
    months = flags.pivot_by_month(spark, d).collect()
    assert [r.month for r in months] == sorted(r.month for r in months)
    assert sum(v for r in months for c, v in r.asDict().items() if c != "month") == sum(by_year.values())


def test_approximate_counts_are_close(spark, d):
    con = duck(d)
    exact = dict(con.execute(
        "SELECT make_date(year, month, 1), count(DISTINCT trim(meter_no)) FROM meter_readings "
        "WHERE month BETWEEN 1 AND 12 AND year IS NOT NULL AND trim(meter_no) <> '' GROUP BY 1").fetchall())
    got = {r.month: r.active_meters for r in network.approx_active_meters(spark, d).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= max(2, 0.05 * exact[m]) for m in exact)


def _class_of(spark, d):
    register = spark.read.parquet(f"{d}/meters.parquet").collect()
    return {r.meter_no: r.customer_class.strip().lower() for r in register}


def test_approximate_quantiles_are_within_one_percent_of_the_rank(spark, d):
    classes, values = _class_of(spark, d), {}
    for r in series.meter_monthly_series(spark, d).collect():
        values.setdefault(classes.get(r.meter, "unknown"), []).append(r.kwh)
    got = {r.customer_class: r for r in network.approx_consumption_quantiles(spark, d).collect()}
    assert {c: r["values"] for c, r in got.items()} == {c: len(v) for c, v in values.items()}
    for c, v in values.items():
        for q, estimate in [(0.5, got[c].p50), (0.9, got[c].p90), (0.99, got[c].p99)]:
            below, upto = sum(x < estimate for x in v), sum(x <= estimate for x in v)
            assert upto > below and below - 0.01 * len(v) - 1 <= q * len(v) <= upto + 0.01 * len(v) + 1


def test_audit_sample_is_reproducible_and_one_percent_of_each_class(spark, d):
    rows = network.audit_sample(spark, d).collect()
    assert sorted(rows) == sorted(network.audit_sample(spark, d).collect())
    classes = _class_of(spark, d)
    panel = {r.reading_id: (classes.get(r.meter, "unknown"), r.meter, r.month, r.kwh)
             for r in readings.readings_panel(spark, d).where("meter IS NOT NULL").collect()}
    assert all(panel[r.reading_id] == tuple(r)[1:] for r in rows) and len({r.reading_id for r in rows}) == len(rows)
    every, kept = Counter(v[0] for v in panel.values()), Counter(r.customer_class for r in rows)
    assert all(abs(kept[c] - 0.01 * n) <= 4 * (0.01 * n) ** 0.5 + 1 for c, n in every.items())


def test_curated_tables_equal_the_panel(spark, d, tmp_path):
    panel = rows_of_spark(readings.readings_panel(spark, d))
    assert rows_of_spark(curation.readings_upsert(spark, d, str(tmp_path / "up"))) == panel
    assert rows_of_spark(curation.readings_partitioned_write(spark, d, str(tmp_path / "part"))) == panel


def test_incremental_refresh_equals_full_run(spark, d, tmp_path):
    full = rows_of_spark(anomalies.anomaly_union(spark, d))
    assert rows_of_spark(curation.incremental_anomaly_refresh(spark, d, str(tmp_path / "inc"))) == full


def test_jobs_write_and_return_their_tables(spark, d, tmp_path):
    k = jobs.consumption_job(spark, d, str(tmp_path / "c")).collect()
    assert len(k) == 1 and k[0].total_kwh == forecasts.history_kpis(spark, d).first().total_kwh
    got = rows_of_spark(jobs.anomaly_report_job(spark, d, str(tmp_path / "a")))
    assert got == rows_of_spark(flags.counts_by_year(spark, d))


def test_flag_causes_cover_every_flag(spark, d):
    out = flags.flag_cause_classification(spark, d)
    n = flags.unique_flags(spark, d).count()
    assert out.count() == n == out.select("flag_id").distinct().count()
    assert {r.cause for r in out.select("cause").distinct().collect()} <= {
        "tampering", "reconnection", "metering_fault", "reading_error", "undetermined"}
