"""Exact median and MAD of small arrays, for rolling robust statistics.

Every step is a plain column expression over single elements.  Spark compiles
those, while it interprets functions that take a lambda for every element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with the column ``name``, from an ``explode`` of one element: Spark would work a plain column out again wherever it is used."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def middle(ordered: Column, n: Column) -> Column:
    """Median of the first ``n`` elements of a sorted array; the mean of the two middle values when even."""
    at = lambda place: F.get(ordered, F.floor(place).cast("int"))
    return F.when(n % 2 == 1, at(n / 2)).otherwise((at(n / 2 - 1) + at(n / 2)) / F.lit(2.0))


def with_median_and_mad(df: DataFrame, values: str, longest: int, least: int = 1) -> DataFrame:
    """``df`` with ``median`` and ``mad`` (about that median) of the array ``values``, null for fewer than ``least`` elements.

    An array of more than ``longest`` elements is an error.
    """
    n = F.size(values)
    checked = F.when(n <= longest, F.sort_array(values)).otherwise(F.raise_error(F.lit(f"more than {longest} values")))
    rows = with_once(df, "_sorted", checked)
    rows = with_once(rows, "median", F.when(n >= least, middle(F.col("_sorted"), n)))
    away = F.array(*[F.abs(F.get("_sorted", F.lit(i)) - F.col("median")) for i in range(longest)])
    rows = with_once(rows, "_away", F.sort_array(away, asc=False))  # the places beyond the last value are null and come last
    return with_once(rows, "mad", middle(F.col("_away"), n)).drop("_sorted", "_away")
