"""Which meters to inspect first."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions import exact_sum
from gridlens.functions.text import clean_label, parse_flag_date, strip_ws
from gridlens.operators.ranking import numbered

TAMPER_ALARM = "tamper_alarm"


def tamper_alarms(events: DataFrame, meters: DataFrame, since: date, until: date) -> DataFrame:
    """Distinct tamper alarms of each registered meter from ``since`` up to, but not including, ``until``."""
    alarms = events.where((clean_label("event_type") == TAMPER_ALARM) & (F.col("event_at") >= F.lit(since)) & (F.col("event_at") < F.lit(until)))
    named = alarms.join(meters.select("meter_id", F.col("meter_no").alias("meter")), "meter_id")
    return named.groupBy("meter").agg(F.count_distinct("event_id").alias("tamper_alarms"))


def logged_flags(flags: DataFrame, since: date, until: date) -> DataFrame:
    """Distinct logged flags of each meter whose flagged month lies in the period."""
    day = parse_flag_date("mes_dt")
    return flags.where((day >= F.lit(since)) & (day < F.lit(until))).groupBy(strip_ws("meter_no").alias("meter")).agg(F.count_distinct("flag_id").alias("logged_flags"))


def inspection_worklist(anomalies: DataFrame, meters: DataFrame, events: DataFrame, flags: DataFrame, since: date, until: date) -> DataFrame:
    """Every meter with ``anomalies`` (rows of ``operators.anomalies``), ranked by the energy that its sudden falls cost.

    Tamper alarms and logged flags of the same period come along.  A meter that
    the register has on several feeders gets the smallest one.
    """
    fell = (F.col("criterion") == "abrupt_change") & (F.col("score") < 0)
    lost = F.round(F.coalesce(exact_sum(F.when(fell, F.col("prev_kwh") - F.col("kwh"))), F.lit(0.0)), 3)
    found = anomalies.groupBy("meter").agg(F.count(F.lit(1)).alias("flags"), F.max("month").alias("last_month"), lost.alias("lost_kwh"))
    feeder = meters.groupBy(F.col("meter_no").alias("meter")).agg(F.min("feeder_id").alias("feeder_id"))
    rows = (found.join(feeder, "meter", "left").join(tamper_alarms(events, meters, since, until), "meter", "left")
            .join(logged_flags(flags, since, until), "meter", "left").fillna(0, ["tamper_alarms", "logged_flags"]))
    return numbered(rows, [F.desc("lost_kwh"), "meter"]).select(
        (F.col("place") + 1).alias("rank"), "meter", "feeder_id", "flags", "last_month", "lost_kwh", "tamper_alarms", "logged_flags")
