"""Cleaning of raw values: numbers, dates, labels."""

import datetime as dt

from pyspark.sql import functions as F

from gridlens.functions import exact_sum
from gridlens.functions.text import blank_to_null, normalize_criterion, parse_flag_date, parse_kwh, strip_ws


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_kwh_accepts_plain_decimals_only(spark):
    raw = ["283.6", "867", " 12 ", "\t5.5\t", "1.2e3", "-4", ".5", "1,5", "12d", "NaN", "sin lectura", "N/A",
           "abc", "", None]
    got = _one(spark, raw, parse_kwh)
    assert got == [283.6, 867.0, 12.0, 5.5, 1200.0, -4.0, 0.5, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]


def test_parse_flag_date_spellings(spark):
    raw = ["2024-03-01", "2024-03-01 00:00:00", "01/03/2024", "2024-13-01", "bad", "", None]
    got = _one(spark, raw, parse_flag_date)
    assert got == [dt.date(2024, 3, 1), dt.date(2024, 3, 1), dt.date(2024, 1, 3), None, None, None, None]


def test_labels(spark):
    assert _one(spark, ["\tSello_Violado ", None, " caída"], normalize_criterion) == ["sello_violado", "nan", "caída"]
    assert _one(spark, ["  00000100 ", "   ", None], blank_to_null) == ["00000100", None, None]
    assert _one(spark, [" a\t"], strip_ws) == ["a"]


def test_exact_sum_is_order_free(spark):
    vals = [(0.1,), (0.2,), (0.3,), (1e9,), (-1e9,)]
    a = spark.createDataFrame(vals, "x double").repartition(3).agg(exact_sum("x")).first()[0]
    b = spark.createDataFrame(vals[::-1], "x double").coalesce(1).agg(exact_sum("x")).first()[0]
    assert a == b == 0.6


def test_every_kind_of_white_space_is_trimmed_without_a_pattern(spark):
    df = spark.createDataFrame([(" \t\n\x0b\f\ra b\r\f\x0b\n\t ",)], "c string").select(strip_ws("c").alias("c"))
    assert df.first().c == "a b"
    assert "regexp" not in df._jdf.queryExecution().analyzed().toString()
