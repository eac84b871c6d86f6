"""Ten years of consumption: the former billing system's archive joined with today's readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import exact_sum
from gridlens.operators.network import BULK_SUPPLY_METER


def archived_months(archive: DataFrame) -> DataFrame:
    """One row for each archived month with a value: meter_id, month, kwh.  Null and non-finite values are none, nor is any after the twelfth."""
    months = archive.select("meter_id", "year", F.posexplode(F.slice("monthly_kwh", 1, 12)).alias("at", "kwh"))
    return months.where(F.abs("kwh") < float("inf")).select("meter_id", F.make_date("year", F.col("at") + 1, F.lit(1)).alias("month"), "kwh")


def unknown_records(archive: DataFrame, meters: DataFrame) -> DataFrame:
    """Archive records of meters that the register doesn't have."""
    return archive.join(meters.select("meter_id"), "meter_id", "left_anti").select(*archive.columns)


def consumption_history(archive: DataFrame, series: DataFrame, meters: DataFrame) -> DataFrame:
    """One kwh for each meter and month of ``series`` (today's readings) or the archive, and its ``source``.

    Readings count where both have a value, even at 0.  Archived values that fall
    on the same meter number and month are added.
    """
    none = F.lit(None).cast("double")
    old = archived_months(archive).join(meters.select("meter_id", F.col("meter_no").alias("meter")), "meter_id")
    rows = series.select("meter", "month", "kwh", none.alias("archived")).unionByName(
        old.select("meter", "month", none.alias("kwh"), F.col("kwh").alias("archived")))
    # One aggregation of both: a join would sort each of them by meter and month, in far more memory.
    both = rows.groupBy("meter", "month").agg(F.max("kwh").alias("kwh"), exact_sum("archived").alias("archived"))
    return both.select("meter", "month", F.coalesce("kwh", "archived").alias("kwh"),
                       F.when(F.col("kwh").isNotNull(), "readings").otherwise("archive").alias("source"))


def demand_growth(history: DataFrame, meters: DataFrame) -> DataFrame:
    """What drives each feeder's growth from one year to the next, from ``history`` (meter, month, kwh).

    Every month is compared with the one a year earlier, where the history has
    both.  A meter with a value in both changes the usage; one that begins or ends
    in between is new or lost, and one that only misses a month leaves a gap.
    Customer meters of the register only; one on several feeders counts for the smallest.
    """
    feeder = meters.where(F.col("meter_no") != BULK_SUPPLY_METER).groupBy(F.col("meter_no").alias("meter")).agg(F.min("feeder_id").alias("feeder_id"))
    rows = history.join(feeder, "meter").select("feeder_id", "meter", "month", "kwh", (F.year("month") * 12 + F.month("month")).alias("at"))
    start, end = rows.agg(F.min("month"), F.max("month")).first()
    each = Window.partitionBy("meter")
    months_on = lambda n: F.max("kwh").over(each.orderBy("at").rangeBetween(n, n))
    rows = rows.select("*", months_on(-12).alias("before"), months_on(12).alias("after"), F.min("month").over(each).alias("first"), F.max("month").over(each).alias("last"))
    pair = lambda month, now, then: F.struct(month.alias("month"), now.alias("now"), then.alias("then"))
    missed = F.when(F.col("after").isNull(), pair(F.add_months("month", 12), F.lit(None).cast("double"), F.col("kwh")))
    found = F.array_compact(F.array(pair(F.col("month"), F.col("kwh"), F.col("before")), missed))
    pairs = rows.select("feeder_id", "first", "last", F.inline(found)).where((F.add_months("month", -12) >= F.lit(start)) & (F.col("month") <= F.lit(end)))
    change = F.coalesce("now", F.lit(0.0)) - F.coalesce("then", F.lit(0.0))
    kind = (F.when(F.col("now").isNotNull() & F.col("then").isNotNull(), "usage").when(F.col("then").isNull() & (F.add_months("month", -12) < F.col("first")), "new")
            .when(F.col("now").isNull() & (F.col("month") > F.col("last")), "lost").otherwise("gap"))
    total = lambda value: F.round(F.coalesce(exact_sum(value), F.lit(0.0)), 3)
    return pairs.withColumn("kind", kind).withColumn("change", change).groupBy("feeder_id", F.year("month").alias("year")).agg(
        total(F.col("now")).alias("kwh"), total(F.col("then")).alias("previous_kwh"),
        *[total(F.when(F.col("kind") == k, F.col("change"))).alias(f"{k}_kwh") for k in ("new", "lost", "usage", "gap")])
