"""Likely cause of a flagged reading, from the meter's events and its readings.

Each flag is matched to evidence of its meter and month:

* tampering: a tamper alarm, or the flag's own rule is a violated seal;
* reconnection: a disconnect or reconnect;
* metering fault: a communication loss, a voltage sag or a meter replacement;
* reading error: the month was estimated or read by the customer, a delivered
  value was not a number, or the month is a spike that the next month undoes.

An event counts for its own month and the month after, since an event late
in one month explains the next month's reading.  The first cause in the order
above wins; a flag with no evidence is ``undetermined``.

Events and readings are first reduced to one row per (meter, month), so a
flag joins a single evidence row on equal keys: a meter with thousands of
events or interval readings never pairs them with its flags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.text import DECIMAL_PATTERN, clean_label, strip_ws
from gridlens.operators.panel import quarantine_reason

CAUSES = ("tampering", "reconnection", "metering_fault", "reading_error", "undetermined")

# Event types that point at each cause.
TAMPER_EVENTS = ("tamper_alarm",)
RECONNECT_EVENTS = ("disconnect", "reconnect")
FAULT_EVENTS = ("comm_loss", "voltage_sag", "replacement")

# Flag rules that name their cause: a violated seal is tampering.
TAMPER_RULES = ("sello_violado",)

# Read types that are not a reading of the register by the utility.
UNREAD_TYPES = ("estimated", "customer")

# A spike that the next month undoes: the month is this far from both
# neighbours while the neighbours are this close to each other.
SPIKE_AT = 0.5
REVERT_WITHIN = 0.25


def event_evidence(events: DataFrame) -> DataFrame:
    """One row per (meter_id, month) with the kinds of events that explain that month."""
    t = clean_label("event_type")
    ev = events.where(t.isin(*TAMPER_EVENTS, *RECONNECT_EVENTS, *FAULT_EVENTS)).dropDuplicates(["event_id"])
    ev = ev.select("meter_id", t.alias("event_type"), F.trunc("event_at", "month").alias("_m"))
    spread = ev.select("meter_id", "event_type", F.explode(F.array(F.col("_m"), F.add_months("_m", 1))).alias("month"))
    return spread.groupBy("meter_id", "month").agg(
        F.max(F.col("event_type").isin(*TAMPER_EVENTS)).alias("tamper_event"),
        F.max(F.col("event_type").isin(*RECONNECT_EVENTS)).alias("reconnect_event"),
        F.max(F.col("event_type").isin(*FAULT_EVENTS)).alias("fault_event"),
    )


def reading_evidence(latest_readings: DataFrame, meter_series: DataFrame) -> DataFrame:
    """One row per (meter, month): unread or unparsable deliveries, and spike-and-revert months.

    ``latest_readings`` holds the latest delivery of each reading with raw
    ``consumption_kwh`` and ``read_type`` (rows without a usable billing period
    are skipped); ``meter_series`` one kwh per meter
    and month.  The spike test looks at the months before and after along the
    meter's months, at most a few dozen rows per meter.
    """
    r = latest_readings.where(quarantine_reason().isNull()).select(
        strip_ws("meter_no").alias("meter"), F.make_date("year", "month", F.lit(1)).alias("month"),
        clean_label("read_type").isin(*UNREAD_TYPES).alias("_unread"),
        (~F.coalesce(strip_ws("consumption_kwh").rlike(DECIMAL_PATTERN), F.lit(False))).alias("_bad"),
    ).where(F.col("meter").isNotNull() & F.col("month").isNotNull())
    per_month = r.groupBy("meter", "month").agg(
        F.max("_unread").alias("unread"), F.max("_bad").alias("unparsable"),
    )
    w = Window.partitionBy("meter").orderBy("month")
    prev, nxt, cur = F.lag("kwh").over(w), F.lead("kwh").over(w), F.col("kwh")
    s = meter_series.select("meter", "month", "kwh", prev.alias("_p"), nxt.alias("_n"))
    far = lambda a, b: F.abs(a - b) > F.lit(SPIKE_AT) * F.abs(b)
    spike = (
        (F.col("_p") > 0) & (F.col("_n") > 0)
        & far(cur, F.col("_p")) & far(cur, F.col("_n"))
        & (F.abs(F.col("_n") - F.col("_p")) <= F.lit(REVERT_WITHIN) * F.col("_p"))
    )
    spikes = s.select("meter", "month", F.coalesce(spike, F.lit(False)).alias("spike"))
    return per_month.join(spikes, ["meter", "month"], "full")


def classify(flags: DataFrame, register: DataFrame, events_ev: DataFrame, readings_ev: DataFrame) -> DataFrame:
    """Each flag with its likely cause and the evidence found.

    ``flags``: flag_id, meter, month, criterion (one row per flag);
    ``register``: meter, meter_id.  Flags of unregistered meters or without a
    month can only be placed by their rule.
    """
    f = flags.join(register.select("meter", "meter_id"), "meter", "left")
    f = f.join(events_ev, ["meter_id", "month"], "left").join(readings_ev, ["meter", "month"], "left")
    yes = lambda c: F.coalesce(F.col(c), F.lit(False))
    tamper = yes("tamper_event") | F.col("criterion").isin(*TAMPER_RULES)
    reading = yes("unread") | yes("unparsable") | yes("spike")
    cause = (
        F.when(tamper, "tampering")
        .when(yes("reconnect_event"), "reconnection")
        .when(yes("fault_event"), "metering_fault")
        .when(reading, "reading_error")
        .otherwise("undetermined")
    )
    signs = [
        ("tamper_event", "tamper_alarm"), ("reconnect_event", "disconnect_or_reconnect"),
        ("fault_event", "device_event"), ("unread", "estimated_or_customer_read"),
        ("unparsable", "unparsable_value"), ("spike", "spike_reverted"),
    ]
    evidence = F.array_compact(F.array(
        F.when(F.col("criterion").isin(*TAMPER_RULES), F.lit("seal_rule")),
        *[F.when(yes(c), F.lit(label)) for c, label in signs],
    ))
    return f.select(
        "flag_id", "meter", "month", "criterion", cause.alias("cause"), evidence.alias("evidence"),
    )
