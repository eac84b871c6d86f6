"""Monthly series: network totals, per meter, per feeder and per customer class.

Readings are summed per (meter, month) before any join with the register, so
the bulk supply point's many readings collapse in the map-side partial
aggregate and the join sees one row per meter and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import exact_sum

from gridlens.functions.text import clean_label


def monthly_totals(panel: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Sum of kwh per month (and keys); months without rows have no row."""
    keys = keys or []
    return panel.groupBy(*keys, "month").agg(exact_sum("kwh").alias("kwh"))


def meter_months(panel: DataFrame) -> DataFrame:
    """One row per (meter, month) with panel rows, null meter included: kwh sum and row count."""
    return panel.groupBy("meter", "month").agg(exact_sum("kwh").alias("kwh"), F.count(F.lit(1)).alias("readings"))


def meter_monthly_series(panel: DataFrame) -> DataFrame:
    """One consumption value per meter and month; rows with a null meter are left out."""
    return meter_months(panel.where(F.col("meter").isNotNull()))


def register(meters: DataFrame) -> DataFrame:
    """Meter number, feeder and normalised customer class of the register."""
    return meters.select(
        F.col("meter_no").alias("meter"), "meter_id", "feeder_id", "account_no",
        clean_label("customer_class").alias("customer_class"),
    )


def with_register(mm: DataFrame, meters: DataFrame) -> DataFrame:
    """Meter-month rows with the register's columns; unmatched and null meters get nulls."""
    return mm.join(register(meters), "meter", "left")


def monthly_totals_by_feeder(panel: DataFrame, meters: DataFrame, feeders: DataFrame) -> DataFrame:
    """Monthly kwh and distinct meters per feeder; unregistered and null meters form a null group."""
    mm = with_register(meter_months(panel), meters)
    fed = mm.join(feeders.select("feeder_id", "feeder_code"), "feeder_id", "left")
    return fed.groupBy("feeder_id", "feeder_code", "month").agg(
        exact_sum("kwh").alias("kwh"), F.count("meter").alias("meters")
    )


def with_class(mm: DataFrame, meters: DataFrame) -> DataFrame:
    """Meter-month rows with the normalised class; unmatched or null meters are ``unknown``."""
    return with_register(mm, meters).withColumn(
        "customer_class", F.coalesce(F.col("customer_class"), F.lit("unknown"))
    )


def monthly_totals_by_class(panel: DataFrame, meters: DataFrame) -> DataFrame:
    """Monthly kwh and distinct meters per customer class."""
    return with_class(meter_months(panel), meters).groupBy("customer_class", "month").agg(
        exact_sum("kwh").alias("kwh"), F.count("meter").alias("meters")
    )


def monthly_calendar(series: DataFrame, keys: list[str] | None = None, value: str = "kwh") -> DataFrame:
    """Every month from each key's first to last month; absent months have a null value.

    The per-key span is built with ``sequence`` from two aggregates and joined
    back on (keys, month), so no key's rows are gathered into one array.
    """
    keys = keys if keys is not None else ["meter"]
    span = series.groupBy(*keys).agg(F.min("month").alias("_a"), F.max("month").alias("_b"))
    months = span.select(*keys, F.explode(F.sequence("_a", "_b", F.expr("interval 1 month"))).alias("month"))
    return months.join(series.select(*keys, "month", value), keys + ["month"], "left")


def missing_month_estimates(calendar: DataFrame) -> DataFrame:
    """An estimate for every month of ``calendar`` (meter, month, kwh; see ``monthly_calendar``) without a value.

    The meter's value of the same month one year earlier, else the mean of its
    nearest values on both sides, however far away.  Estimates never build on others.
    """
    order = Window.partitionBy("meter").orderBy("month")  # one row a month, none left out
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    near = (F.last("kwh", ignorenulls=True).over(before) + F.first("kwh", ignorenulls=True).over(after)) / 2
    rows = calendar.select("meter", "month", "kwh", F.lag("kwh", 12).over(order).alias("last_year"), near.alias("near"))
    return rows.where("kwh IS NULL").select(
        "meter", "month", F.coalesce("last_year", "near").alias("estimated_kwh"),
        F.when(F.col("last_year").isNotNull(), "previous_year").otherwise("neighbours").alias("method"))
