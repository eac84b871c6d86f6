"""Ranking and approximate summaries that hold up when one group dominates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.session import stored

RANK_BUCKETS = 256
QUANTILE_ACCURACY = 10_000


def rank_desc(df: DataFrame, groups: list[str], value: str, buckets: int = RANK_BUCKETS) -> DataFrame:
    """``rank`` = 1 + rows of the same group with a strictly larger value, plus the group ``count``.

    A window over a whole group would put the largest group (say, all
    residential meters) in one task.  Instead equal values are first counted
    together, each group's values are cut into ``buckets`` value ranges at
    approximate quantiles, and the rank is the number of rows in higher ranges
    (a small per-group table) plus a window inside the value's own range.
    """
    vals = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_mult"))
    qs = [i / buckets for i in range(1, buckets)]
    bounds = vals.groupBy(*groups).agg(
        F.percentile_approx(value, qs, QUANTILE_ACCURACY).alias("_bounds"), F.sum("_mult").alias("count")
    )
    v = vals.join(bounds, groups, "inner").withColumn(
        "_bucket", F.aggregate("_bounds", F.lit(0), lambda acc, b: acc + F.when(b < F.col(value), 1).otherwise(0))
    )
    per_bucket = v.groupBy(*groups, "_bucket").agg(F.sum("_mult").alias("_nb"))
    higher = Window.partitionBy(*groups).orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    above = per_bucket.select(*groups, "_bucket", F.coalesce(F.sum("_nb").over(higher), F.lit(0)).alias("_above"))
    inside = Window.partitionBy(*groups, "_bucket").orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranked = v.join(above, groups + ["_bucket"], "inner").select(
        *groups, value, "count",
        (F.lit(1) + F.col("_above") + F.coalesce(F.sum("_mult").over(inside), F.lit(0))).cast("long").alias("rank"),
    )
    return df.join(ranked, groups + [value], "inner")


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a hash of its key.

    The decision depends only on (seed, key), so the sample is the same for
    any partitioning and on every rerun.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return df.where(u < fraction)


def numbered(df: DataFrame, order: list[Column | str], groups: list[str] | None = None) -> DataFrame:
    """``df`` with ``place``, the gapless number from 0 of each row within its group, and ``places``, the group's rows.

    Rows are sorted into ranges over many tasks.  A row's number is its place in
    its range plus the group's rows in earlier ranges, so only one figure for each
    range and group ever meets in a window.  ``order`` should tell rows apart, as
    equal ones share a range.  Null is a group of its own.
    """
    groups = groups or []
    keys = [*groups, *order]
    ranges = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranges = stored(ranges.select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_row")), "ranges")
    sizes = ranges.groupBy("_range", *groups).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    every = Window.partitionBy(*groups)
    before = F.coalesce(F.sum("_rows").over(every.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = sizes.select(F.col("_range").alias("_same"), *[F.col(g).alias(f"_same_{g}") for g in groups],
                          (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(every).alias("places"))
    same = F.col("_range") == F.col("_same")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"_same_{g}"))
    return ranges.join(shifts, same).select(*df.columns, (F.col("_row") + F.col("_shift")).alias("place"), "places")
