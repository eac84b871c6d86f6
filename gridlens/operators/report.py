"""Counting flag files by rule, year and month.

A flag file (the detector's output or the field log) needs a date column and
a rule column.  Roles are resolved from the trimmed, lower-cased header: the
date is ``mes_dt`` (or ``month``), else the leftmost name containing ``fecha``
or ``mes``; the rule is ``criterio`` (or ``criterion``).  All four tables roll
up from one (month, rule) count, which is small whatever the file size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.text import normalize_criterion, parse_flag_date
from gridlens.sources.files import field, place_of


def resolve_roles(df: DataFrame) -> tuple[str, str]:
    """Names of the date and rule columns of a flag table; ValueError when missing."""
    names = {c.strip().lower(): c for c in df.columns}
    date = names.get("mes_dt") or names.get("month")
    if date is None:
        date = next((names[n] for n in names if "fecha" in n or "mes" in n), None)
    if date is None:
        raise ValueError("flag table has no date column (mes_dt/fecha)")
    rule = names.get("criterio") or names.get("criterion")
    if rule is None:
        raise ValueError("flag table has no rule column (criterio)")
    return date, rule


def parse_date_any(c: F.Column, dtype) -> F.Column:
    """A date from text in the accepted spellings, or from a date/timestamp column."""
    name = dtype.typeName()
    if name == "date":
        return c
    if name in ("timestamp", "timestamp_ntz"):
        return F.to_date(c)
    return parse_flag_date(c)


def normalize_flags(df: DataFrame) -> DataFrame:
    """``date`` (parsed, null when unreadable), ``year``, ``month`` and ``criterion`` per flag row."""
    date_col, rule_col = resolve_roles(df)
    d = parse_date_any(F.col(date_col), df.schema[date_col].dataType)
    return df.select(
        d.alias("date"), F.year(d).cast("int").alias("year"), F.trunc(d, "month").alias("month"),
        normalize_criterion(F.col(rule_col)).alias("criterion"),
    )


def delivered_flags(rows: DataFrame) -> DataFrame:
    """``mes_dt`` and ``criterio`` of delivered flag files (``sources.files.read_delivered``), whatever their headers call them.

    A file without a date or a rule column is an error.  An empty rule counts as a missing one.
    """
    dated = F.filter("names", lambda n: n.contains("fecha") | n.contains("mes"))
    date = F.coalesce(place_of("mes_dt"), F.nullif(F.array_position("names", F.get(dated, F.lit(0))), F.lit(0)).cast("int") - 1)
    known = lambda place, what: F.when(place.isNull(), F.raise_error(F.concat(F.lit(f"no {what} column in "), "file"))).otherwise(field(place))
    return rows.select(known(date, "date").alias("mes_dt"), F.nullif(known(place_of("criterio"), "rule"), F.lit("")).alias("criterio"))


def month_rule_counts(flags: DataFrame) -> DataFrame:
    """Rows per (month, criterion); rows without a date have a null month."""
    return flags.groupBy("month", "criterion").agg(F.count(F.lit(1)).alias("n"))


def counts_by_criterion(counts: DataFrame) -> DataFrame:
    """Rows per rule, largest first, from the (month, rule) counts."""
    return counts.groupBy("criterion").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "criterion")


def counts_by_year(counts: DataFrame) -> DataFrame:
    """Rows per (year, rule) among dated rows, ascending."""
    return (
        counts.where(F.col("month").isNotNull())
        .groupBy(F.year("month").cast("int").alias("year"), "criterion")
        .agg(F.sum("n").alias("n"))
        .orderBy("year", "criterion")
    )


def pivot_by_year(by_year: DataFrame, rules: list[str] | None = None) -> DataFrame:
    """Year by rule crosstab, 0 in empty cells; ``rules`` fixes the columns."""
    return by_year.groupBy("year").pivot("criterion", rules).agg(F.sum("n")).fillna(0).orderBy("year")


def pivot_by_month(counts: DataFrame, rules: list[str] | None = None) -> DataFrame:
    """Month by rule crosstab of dated rows in month order, 0 in empty cells."""
    dated = counts.where(F.col("month").isNotNull())
    return dated.groupBy("month").pivot("criterion", rules).agg(F.sum("n")).fillna(0).orderBy("month")


def with_shares(by_rule: DataFrame) -> DataFrame:
    """Each rule's count and its share of all flags."""
    total = by_rule.select(F.sum("n")).scalar()
    return by_rule.select("criterion", "n", (F.col("n") / total).alias("share"))
