"""Field and device events against readings: outages, tampering, disconnections, replacements.

Per-meter event sequences are handled in bounded pieces: outages are built
from day buckets (all events of one calendar day lie within 24 hours of each
other, so a day never splits an outage), and status look-ups carry the last
event of earlier months forward through a small (meter, month) table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.text import clean_label
from gridlens.operators.components import connected_components


def typed_events(events: DataFrame, *types: str) -> DataFrame:
    """Events of the given (trimmed, lower-cased) types, one row per event_id."""
    t = clean_label("event_type")
    return events.where(t.isin(*types)).dropDuplicates(["event_id"]).withColumn("event_type", t)


def outages(events: DataFrame, gap_hours: float = 24.0) -> DataFrame:
    """Runs of comm_loss events per meter in which each follows the previous within ``gap_hours``.

    Events are first summarised per (meter, calendar day); only those day
    rows, at most one per meter and day, are windowed per meter.
    """
    ev = typed_events(events, "comm_loss")
    days = ev.groupBy("meter_id", F.to_date("event_at").alias("_day")).agg(
        F.min("event_at").alias("_first"), F.max("event_at").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy("meter_id").orderBy("_day")
    days = days.withColumn("_gap", F.timestamp_diff("MICROSECOND", F.lag("_last").over(w), F.col("_first")))
    new_run = F.when(F.col("_gap").isNull() | (F.col("_gap") > int(gap_hours * 3600 * 1_000_000)), 1).otherwise(0)
    runs = days.withColumn("_run", F.sum(new_run).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("meter_id", "_run").agg(
        F.min("_first").alias("outage_start"), F.max("_last").alias("outage_end"), F.sum("_n").alias("events"),
    ).drop("_run")


def tamper_then_drop(events: DataFrame, meters: DataFrame, mms: DataFrame, before: int = 3, after: int = 3,
                     ratio_at: float = 0.5) -> DataFrame:
    """Tamper alarms after which the meter's mean monthly kwh fell to ``ratio_at`` or less.

    ``before`` months before the alarm month against the alarm month and the
    ``after - 1`` months after.  Each alarm expands to its few month offsets
    and joins the meter-month series on (meter, month): an equi-join, no range join.
    """
    alarms = typed_events(events, "tamper_alarm").join(
        meters.select("meter_id", F.col("meter_no").alias("meter")), "meter_id", "inner"
    ).select("event_id", "meter", F.trunc("event_at", "month").alias("alarm_month"))
    offsets = list(range(-before, after))
    ex = alarms.select("event_id", "meter", "alarm_month", F.explode(F.array(*[F.lit(o) for o in offsets])).alias("_off"))
    ex = ex.withColumn("month", F.add_months("alarm_month", F.col("_off")))
    j = ex.join(mms.select("meter", "month", "kwh"), ["meter", "month"], "inner")
    agg = j.groupBy("event_id", "meter", "alarm_month").agg(
        F.avg(F.when(F.col("_off") < 0, F.col("kwh"))).alias("before_kwh"),
        F.avg(F.when(F.col("_off") >= 0, F.col("kwh"))).alias("after_kwh"),
    )
    keep = (F.col("before_kwh") > 0) & F.col("after_kwh").isNotNull() & (F.col("after_kwh") <= ratio_at * F.col("before_kwh"))
    return agg.where(keep).select(
        "event_id", "meter", F.col("alarm_month").alias("month"), "before_kwh", "after_kwh",
        (F.col("after_kwh") / F.col("before_kwh")).alias("ratio"),
    )


def readings_while_disconnected(panel: DataFrame, meters: DataFrame, events: DataFrame) -> DataFrame:
    """Readings with kwh > 0 whose meter's latest status event before read time is a disconnect.

    An as-of look-up without a range join: readings and status events of a
    (meter, month-of-time) bucket meet in one window; the status at each
    bucket's start comes from the last event of earlier buckets, carried
    forward over a per-meter table with one row per bucket.
    """
    reg = meters.select("meter_id", F.col("meter_no").alias("meter"))
    rd = panel.where(F.col("kwh") > 0).join(reg, "meter", "inner").select(
        "meter_id", "reading_id", "meter", "month", "kwh", F.col("read_at").alias("_ts")
    )
    st = typed_events(events, "disconnect", "reconnect")
    rd = rd.join(st.select("meter_id").distinct(), "meter_id", "left_semi")
    ev = st.select("meter_id", F.col("event_at").alias("_ts"), "event_id", "event_type")
    # status event key: (event_at, event_id) orders events; readings sort before events at equal time
    both = rd.select("meter_id", "_ts", F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("event_id"),
                     F.lit(None).cast("string").alias("event_type"), "reading_id", "meter", "month", "kwh").unionByName(
        ev.select("meter_id", "_ts", F.lit(1).alias("_kind"), "event_id", "event_type",
                  F.lit(None).cast("long").alias("reading_id"), F.lit(None).cast("string").alias("meter"),
                  F.lit(None).cast("date").alias("month"), F.lit(None).cast("double").alias("kwh"))
    ).withColumn("_b", F.trunc("_ts", "month"))
    status = F.when(F.col("_kind") == 1, F.struct(F.col("_ts").alias("at"), F.col("event_type").alias("type")))
    last_of_bucket = both.where(F.col("_kind") == 1).groupBy("meter_id", "_b").agg(
        F.max_by(F.struct(F.col("_ts").alias("at"), F.col("event_type").alias("type")),
                 F.struct("_ts", "event_id")).alias("_lastev")
    )
    buckets = both.select("meter_id", "_b").distinct().join(last_of_bucket, ["meter_id", "_b"], "left")
    wb = Window.partitionBy("meter_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select("meter_id", "_b", F.last("_lastev", ignorenulls=True).over(wb).alias("_carry"))
    wi = Window.partitionBy("meter_id", "_b").orderBy("_ts", "_kind", "event_id").rowsBetween(Window.unboundedPreceding, -1)
    inside = both.withColumn("_in", F.last(status, ignorenulls=True).over(wi))
    j = inside.where(F.col("_kind") == 0).join(carry, ["meter_id", "_b"], "inner")
    latest = F.coalesce("_in", "_carry")
    return j.where(latest["type"] == "disconnect").select(
        "reading_id", "meter", "month", "kwh", latest["at"].alias("disconnected_at")
    )


def replacement_chains(events: DataFrame, meters: DataFrame) -> DataFrame:
    """Connected components of meter numbers linked by replacement events.

    A chain's id is its smallest meter number; a meter that only replaces itself is a chain of one.
    """
    rep = typed_events(events, "replacement").where(F.col("detail.old_meter_no").isNotNull())
    links = rep.join(meters.select("meter_id", "meter_no"), "meter_id", "inner").select(
        F.col("detail.old_meter_no").alias("a"), F.col("meter_no").alias("b"))
    chains = connected_components(links).select(F.col("node").alias("meter_no"), F.col("component").alias("chain_id"))
    sizes = chains.groupBy("chain_id").agg(F.count(F.lit(1)).alias("chain_size"))
    return chains.join(sizes, "chain_id").select("meter_no", "chain_id", "chain_size")
