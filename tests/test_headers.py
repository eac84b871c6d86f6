"""Readings under other column names; all rows are made up for the test."""

import datetime as dt

import pytest

from gridlens.operators.headers import panel_from_any_header
from gridlens.plans.jobs import run_consumption_job
from gridlens.session import work_dir


@pytest.mark.parametrize("columns,row", [
    ("` Fecha` string, `Nro` string, `Consumo kWh` string", ("2024-03-17", " 007 ", "12.5")),
    ("`Año` int, mes int, medidor string, energia string", (2024, 3, "007", "12.5")),
    ("year string, month string, my_meter string, last string", ("2024", "3", "007", " 12.5")),
    ("kwh double, day_date date, meter_id string", (12.5, dt.date(2024, 3, 9), "007")),
])
def test_names_lead_to_the_same_panel(spark, columns, row):
    r = panel_from_any_header(spark.createDataFrame([row], columns)).first()
    assert (r.meter, r.month, r.kwh) == ("007", dt.date(2024, 3, 1), 12.5)


def test_missing_period_and_malformed_date_are_errors(spark):
    with pytest.raises(ValueError, match="no billing period"):
        panel_from_any_header(spark.createDataFrame([("a", 1.0)], "medidor string, kwh double"))
    with pytest.raises(Exception, match="2024-13-45"):
        panel_from_any_header(spark.createDataFrame([("2024-13-45", 1.0)], "fecha string, kwh double")).collect()


def test_blank_periods(spark):
    dated = spark.createDataFrame([("", "1", "a"), (" ", "2", "b"), (None, "3", "c"), ("2024-01-02", "4", "d")], "fecha string, kwh string, medidor string")
    assert [r.kwh for r in panel_from_any_header(dated).collect()] == [4.0]
    for year, month in ((2024, None), (None, 3)):
        with pytest.raises(Exception, match="a row without año or mes"):
            panel_from_any_header(spark.createDataFrame([(year, month, 1.0)], "`año` int, mes int, kwh double")).collect()


def test_consumption_job_takes_a_plain_table(spark):
    rows = [(f"{2022 + m // 12}-{m % 12 + 1:02d}-05", "m1", str(100 + m % 12)) for m in range(30)] + [("", "m1", "7"), (None, "m1", "7")]
    kpis = run_consumption_job(spark.createDataFrame(rows, "fecha string, medidor string, consumo string"), work_dir(spark, "job"))
    assert kpis.count() == 1
