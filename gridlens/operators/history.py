"""Each reading with the meter's recent readings, computed without hot-key tasks.

Both anomaly rules look back along a meter's rows in panel order: the
abrupt-change rule at the previous row, the robust rule at a trailing frame of
twelve rows.  A window partitioned by meter would send every row of a meter to
one task, and the bulk supply point alone can hold a large share of all rows.

So meters are split by size.  Ordinary meters use one window per meter.  Hot
meters (more than ``hot_rows`` rows) are cut into buckets of one hour of read
time, which are contiguous runs in panel order; the window runs per bucket, and
each bucket receives the last ``frame - 1`` values of the buckets before it
from a small bucket-level table.  Both paths give identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.session import stored

HOT_ROWS = 20_000
"""Meters with more rows than this take the bucketed path."""


def _plain(rows: DataFrame, frame: int) -> DataFrame:
    w = Window.partitionBy("meter").orderBy("month", "read_at", "reading_id")
    return rows.withColumn("prev_kwh", F.lag("kwh").over(w)).withColumn(
        "frame", F.collect_list("kwh").over(w.rowsBetween(-(frame - 1), 0))
    )


def _bucketed(rows: DataFrame, frame: int) -> DataFrame:
    carry_len = frame - 1
    bucket = ["meter", "month", "_hour"]
    wb = Window.partitionBy(*bucket).orderBy("read_at", "reading_id")
    b = (
        rows.withColumn("_hour", F.date_trunc("hour", F.col("read_at")))
        .withColumn("_rn", F.row_number().over(wb))
        .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*bucket)))
        .withColumn("_lag", F.lag("kwh").over(wb))
        .withColumn("_part", F.collect_list("kwh").over(wb.rowsBetween(-(frame - 1), 0)))
    )
    # The last carry_len values of every bucket, in order: at most carry_len rows per bucket.
    tails = (
        b.where(F.col("_rn") > F.col("_n") - carry_len)
        .groupBy(*bucket)
        .agg(F.array_sort(F.collect_list(F.struct("_rn", "kwh"))).alias("_tail"))
        .select(*bucket, F.transform("_tail", lambda t: t["kwh"]).alias("_tail"))
    )
    # Every non-empty bucket has a row, so carry_len earlier buckets hold enough values.
    wm = Window.partitionBy("meter").orderBy("month", "_hour").rowsBetween(-carry_len, -1)
    earlier = F.array_sort(F.collect_list(F.struct("month", "_hour", "_tail")).over(wm))
    flat = F.flatten(F.transform(earlier, lambda x: x["_tail"]))
    carry = tails.select(
        *bucket, F.slice(flat, F.greatest(F.size(flat) - (carry_len - 1), F.lit(1)), carry_len).alias("_carry")
    )
    joined = b.join(carry, bucket, "inner")
    full = F.concat(F.col("_carry"), F.col("_part"))
    return joined.select(
        *[c for c in rows.columns],
        F.when(F.col("_rn") == 1, F.try_element_at(F.col("_carry"), F.lit(-1))).otherwise(F.col("_lag")).alias("prev_kwh"),
        F.slice(full, F.greatest(F.size(full) - (frame - 1), F.lit(1)), frame).alias("frame"),
    )


def settled(panel: DataFrame) -> DataFrame:
    """``panel`` written to the shared folder, for readers that take it more than once and often need few of its columns."""
    return stored(panel, "panel")


def with_history(panel: DataFrame, frame: int = 12, hot_rows: int = HOT_ROWS, is_settled: bool = False) -> DataFrame:
    """Panel rows with a meter, plus ``prev_kwh`` (previous row's kwh) and ``frame``.

    ``frame`` is the array of kwh of the row and up to ``frame - 1`` rows before
    it, oldest first.  Rows with a null meter are left out.
    """
    # The split reads the rows several times (meter sizes, both paths, the
    # bucket tails); a copy in the shared folder makes those reads scan
    # written rows instead of rebuilding the panel from raw deliveries.
    rows = panel.where(F.col("meter").isNotNull())
    rows = rows if is_settled else settled(rows)
    # Stored, the few hot meters have a known size: Spark sends them to the rows and shuffles only for the windows.
    hot = stored(rows.groupBy("meter").count().where(F.col("count") > hot_rows).select("meter"), "hot-meters")
    cold_rows = rows.join(hot, "meter", "left_anti")
    hot_rows_df = rows.join(hot, "meter", "left_semi")
    return _plain(cold_rows, frame).unionByName(_bucketed(hot_rows_df, frame))
