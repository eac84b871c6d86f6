"""Column expressions shared by the operators; all built-in Spark SQL functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_SUM_TYPE = "decimal(38,9)"
LARGEST_EXACT = 1e18


def exact_sum(c: str | Column) -> Column:
    """Sum of doubles through ``decimal(38,9)``: exact and independent of row order.

    Double addition depends on the order rows meet in, which varies with
    partitioning; summing as decimals makes every rerun give the same value,
    so ties between totals stay ties.  Values from 1e18 on, which such decimals
    may not hold in sum, are added as doubles.
    """
    col = F.col(c) if isinstance(c, str) else c
    small = F.sum(F.when(F.abs(col) < LARGEST_EXACT, col).try_cast(EXACT_SUM_TYPE)).cast("double")
    large = F.sum(F.when(F.abs(col) >= LARGEST_EXACT, col))
    return F.when(large.isNull(), small).otherwise(large + F.coalesce(small, F.lit(0.0)))
