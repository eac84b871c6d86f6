"""Cleaning of raw text values: white space, numbers, dates and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign, fraction and exponent: 12.5, -4, 1e3, 1.2e3.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

WHITE_SPACE = " \t\n\x0b\f\r"

# Accepted spellings of a flagged month in a flag file.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks); a trim takes far less time than a pattern."""
    return F.trim(col_of(c), F.lit(WHITE_SPACE))


def clean_label(c: str | Column) -> Column:
    """Trimmed and lower-cased text; null stays null."""
    return F.lower(strip_ws(c))


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, with the empty string turned into null."""
    t = strip_ws(c)
    return F.when(t != "", t)


def parse_kwh(c: str | Column) -> Column:
    """Consumption text as a double; anything that is not a plain decimal number is 0.

    Words, blanks, ``NaN``, comma decimals (``1,5``) and type suffixes (``12d``)
    all become 0.0; negative values are kept.
    """
    t = strip_ws(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double")).otherwise(F.lit(0.0))


def parse_flag_date(c: str | Column) -> Column:
    """Date of a flag: ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` or ``M/d/yyyy``; else null.

    Impossible dates such as ``2024-13-01`` are null, never an error.
    """
    t = col_of(c)
    return (
        F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(ISO_DATETIME_PATTERN), F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss"))))
        .when(t.rlike(US_DATE_PATTERN), F.try_to_date(t, "M/d/yyyy"))
    )


def normalize_criterion(c: str | Column) -> Column:
    """Flag rule text trimmed and lower-cased; a missing rule is the text ``nan``.

    Mis-decoded text is kept as it is, so it forms its own rule.
    """
    return F.coalesce(clean_label(c), F.lit("nan"))
