"""The curated table against the panel of the same rows, on tables with conflicting re-deliveries."""

import os

import pytest
from pyspark.sql import functions as F

from gridlens.functions import exact_sum
from gridlens.operators import events as E
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def odd(spark):
    return spark.read.parquet(os.path.join(sf_dir("odd"), "meter_readings.parquet"))


def test_replacement_chain_longer_than_a_hundred_meters(spark):
    n = 150
    meters = spark.range(n + 2).select(F.col("id").alias("meter_id"), F.format_string("%08d", "id").alias("meter_no"))
    old = F.when(F.col("id") == n + 1, F.col("id")).otherwise(F.col("id") - 1)  # the last replaces itself
    events = spark.range(1, n + 2).where(f"id <> {n}").select(
        F.col("id").alias("event_id"), F.col("id").alias("meter_id"), F.lit(" Replacement").alias("event_type"),
        F.struct(F.format_string("%08d", old).alias("old_meter_no")).alias("detail"))
    got = {r.meter_no: (r.chain_id, r.chain_size) for r in E.replacement_chains(events, meters).collect()}
    assert got == {f"{i:08d}": ("00000000", n) for i in range(n)} | {f"{n + 1:08d}": (f"{n + 1:08d}", 1)}


def test_exact_sum_takes_extreme_values(spark):
    df = spark.createDataFrame([("a", 1e40), ("a", 2.5), ("b", 0.1), ("b", 0.2), ("c", None)], "k string, v double")
    got = {r[0]: r[1] for r in df.groupBy("k").agg(exact_sum("v")).collect()}
    assert got == {"a": 1e40, "b": 0.3, "c": None}
