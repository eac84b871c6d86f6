"""Per-meter anomaly rules: abrupt changes and rolling robust z outliers.

Rows are compared along each meter's readings in panel order; a gap of months
is not filled, so the previous reading may be months back and twelve rows may
span years.  Both rules read one shared history step (``with_history``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.robust import with_median_and_mad
from gridlens.functions.text import DECIMAL_PATTERN, strip_ws
from gridlens.operators.history import HOT_ROWS, settled, with_history
from gridlens.operators.panel import normalize
from gridlens.session import stored

FLAG_COLUMNS = ["meter", "month", "criterion", "score", "kwh", "prev_kwh"]

# Rule parameters and their defaults.
DROP_AT = -0.5        # a fall to half or less of the previous reading
RISE_AT = 2.0         # a rise to three times or more
FRAME_ROWS = 12       # trailing frame of the robust rule, current row included
MIN_FRAME_ROWS = 6    # fewer rows in the frame give no statistics
MAD_SCALE = 1.4826    # MAD to standard deviation under normality
Z_AT = 4.0            # flag at |z| >= 4


def previous_reading(history: DataFrame) -> DataFrame:
    """Each reading with the previous row's kwh and the relative change (null when prev is null or 0)."""
    prev = F.col("prev_kwh")
    change = F.when(prev != 0, (F.col("kwh") - prev) / prev)
    return history.select("reading_id", "meter", "month", "kwh", "prev_kwh", change.alias("change"))


def rolling_robust_stats(history: DataFrame, min_rows: int = MIN_FRAME_ROWS, frame_rows: int = FRAME_ROWS) -> DataFrame:
    """Median, MAD and robust z of each reading's trailing frame of at most ``frame_rows`` rows."""
    stats = with_median_and_mad(history.select("reading_id", "meter", "month", "kwh", "prev_kwh", "frame"), "frame", frame_rows, min_rows)
    return stats.select(
        "reading_id", "meter", "month", "kwh", "prev_kwh", F.size("frame").cast("int").alias("frame_rows"), "median", "mad",
        F.when(F.col("mad") > 0, (F.col("kwh") - F.col("median")) / (F.lit(MAD_SCALE) * F.col("mad"))).alias("z"),
    )


def abrupt_changes(history: DataFrame, drop_at: float = DROP_AT, rise_at: float = RISE_AT) -> DataFrame:
    """Readings whose change against a positive previous reading is <= drop_at or >= rise_at."""
    p = previous_reading(history)
    keep = (F.col("prev_kwh") > 0) & ((F.col("change") <= drop_at) | (F.col("change") >= rise_at))
    return p.where(keep).select(
        "reading_id", "meter", "month", F.lit("abrupt_change").alias("criterion"),
        F.col("change").alias("score"), "kwh", "prev_kwh",
    )


def robust_outliers(history: DataFrame, z_at: float = Z_AT, min_rows: int = MIN_FRAME_ROWS) -> DataFrame:
    """Readings with |robust z| >= z_at; a flat history (MAD 0) never flags."""
    s = rolling_robust_stats(history, min_rows)
    return s.where(F.col("z").isNotNull() & (F.abs(F.col("z")) >= z_at)).select(
        "reading_id", "meter", "month", F.lit("robust_z").alias("criterion"),
        F.col("z").alias("score"), "kwh", "prev_kwh",
    )


def anomaly_flags(history: DataFrame, drop_at: float = DROP_AT, rise_at: float = RISE_AT,
                  z_at: float = Z_AT, min_rows: int = MIN_FRAME_ROWS) -> DataFrame:
    """Both rules' flags in one pass over the history, six columns, equal rows once.

    One projection computes both rules per row and ``inline`` emits a row per
    rule that fires, so the history is read once.
    """
    s = rolling_robust_stats(history, min_rows)
    prev = F.col("prev_kwh")
    change = F.when(prev != 0, (F.col("kwh") - prev) / prev)
    abrupt = (prev > 0) & ((change <= drop_at) | (change >= rise_at))
    robust = F.col("z").isNotNull() & (F.abs(F.col("z")) >= z_at)

    def flag(name, score):
        return F.struct(F.lit(name).alias("criterion"), score.cast("double").alias("score"))

    rules = F.array(
        F.when(abrupt, flag("abrupt_change", change)),
        F.when(robust, flag("robust_z", F.col("z"))),
    )
    fired = F.filter(rules, lambda r: r.isNotNull())
    return (
        s.select("meter", "month", "kwh", "prev_kwh", fired.alias("_f"))
        .where(F.size("_f") > 0)
        .select("meter", "month", "kwh", "prev_kwh", F.inline("_f"))
        .select(*FLAG_COLUMNS)
        .distinct()
    )


def latest_month(panel: DataFrame) -> F.Column:
    """The latest month of all panel rows, null meters included, as a scalar subquery."""
    return panel.select(F.max("month")).scalar()


def recent(flags: DataFrame, panel: DataFrame, months: int = 6) -> DataFrame:
    """Flags in the last ``months`` calendar months, counted back from the panel's latest month."""
    return flags.where(F.col("month") >= F.add_months(latest_month(panel), 1 - months))


def detect(panel: DataFrame, focus_months: int | None = 6, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Both rules over the panel; with ``focus_months`` only the recent months are kept."""
    panel = settled(panel)
    flags = anomaly_flags(with_history(panel, FRAME_ROWS, hot_rows, is_settled=True))
    return flags if focus_months is None else recent(flags, panel, focus_months)


def effect_of_unreadable(deliveries: DataFrame) -> DataFrame:
    """Readings flagged only with unreadable consumption taken as 0 (``false_alarm``), or only without those readings (``hidden``).

    ``deliveries`` has one row for each reading.  Without them, a meter's other
    readings follow each other directly.  ``unreadable`` tells whether the flagged reading is one.
    """
    rows = deliveries.withColumn("unreadable", ~F.coalesce(strip_ws("consumption_kwh").rlike(DECIMAL_PATTERN), F.lit(False)))
    panel = stored(normalize(rows, ["unreadable"]), "panel")

    def flagged(readings: DataFrame, run: str) -> DataFrame:
        history = stored(with_history(readings, FRAME_ROWS), "history")
        keys = ["reading_id", "criterion", "meter", "month"]
        return abrupt_changes(history).select(*keys).unionByName(robust_outliers(history).select(*keys)).withColumn(run, F.lit(True))
    both = flagged(panel, "whole").join(flagged(panel.where("NOT unreadable"), "readable"), ["reading_id", "criterion", "meter", "month"], "full")
    own = panel.where("unreadable").select("reading_id", "unreadable")
    return both.where("whole IS NULL OR readable IS NULL").join(own, "reading_id", "left").select(
        "reading_id", "meter", "month", "criterion", F.coalesce("unreadable", F.lit(False)).alias("unreadable"),
        F.when(F.col("whole"), "false_alarm").otherwise("hidden").alias("effect"))


def flags_by_feeder(flags: DataFrame, meter_months: DataFrame, register: DataFrame, feeders: DataFrame) -> DataFrame:
    """Flag counts per feeder, month and rule, with the share of the feeder's active meters flagged.

    ``meter_months`` has one row per (meter, month) with panel rows and gives
    the denominator: distinct meters of the feeder with a reading that month.
    Meters missing from the register form the group with a null feeder.  Both
    sides are reduced to (feeder, month[, rule]) before they meet, so the final
    join is between two small tables.
    """
    feeder_of = register.select("meter", "feeder_id")
    code = feeders.select("feeder_id", "feeder_code")
    counted = (
        flags.join(feeder_of, "meter", "left")
        .groupBy("feeder_id", "month", "criterion")
        .agg(F.count(F.lit(1)).alias("flags"), F.count_distinct("meter").alias("flagged_meters"))
    )
    active = (
        meter_months.where(F.col("meter").isNotNull())
        .join(feeder_of, "meter", "left")
        .groupBy("feeder_id", "month")
        .agg(F.count(F.lit(1)).alias("_active"))
    )
    a = active.withColumnRenamed("feeder_id", "_fid").withColumnRenamed("month", "_m")
    joined = counted.join(a, F.col("feeder_id").eqNullSafe(F.col("_fid")) & (F.col("month") == F.col("_m")), "left")
    return joined.join(code, "feeder_id", "left").select(
        "feeder_id", "feeder_code", "month", "criterion", "flags", "flagged_meters",
        (F.col("flagged_meters") / F.col("_active")).cast("double").alias("share"),
    )
