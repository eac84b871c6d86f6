"""Readings whose columns go by other names, brought into the panel that all jobs use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.text import blank_to_null, parse_kwh
from gridlens.operators import panel as P

# Accepted column names, after trimming and lower-casing; of a list the first present one counts.
METER_NAMES = ("numero_medidor", "nro_medidor", "nro", "numero", "medidor", "meter_id", "id_medidor")
METER_PARTS = ("medidor", "meter")
CONSUMPTION_PARTS = ("kwh", "consumo", "energia", "energy")
DATE_PARTS = ("fecha", "date")


def _containing(names: list[str], parts: tuple[str, ...]) -> str | None:
    return next((n for n in names if any(p in n for p in parts)), None)


def period_month(names: list[str]) -> Column:
    """First day of the billing month, from ``fecha``, ``año`` and ``mes``, ``year`` and ``month``, or a date-like column."""
    for year, month in (("año", "mes"), ("year", "month")):
        if "fecha" not in names and year in names and month in names:
            y, m = (blank_to_null(F.col(f"`{c}`").cast("string")).cast("int") for c in (year, month))
            return F.when(y.isNull() | m.isNull(), F.raise_error(F.lit(f"a row without {year} or {month}"))).otherwise(F.make_date(y, m, F.lit(1)))
    date = "fecha" if "fecha" in names else _containing(names, DATE_PARTS)
    if date is None:
        raise ValueError(f"no billing period among the columns {names}")
    return F.trunc(blank_to_null(F.col(f"`{date}`").cast("string")).cast("date"), "month")


def panel_from_any_header(rows: DataFrame) -> DataFrame:
    """Panel rows (see ``operators.panel``) from ``rows`` with other column names, one for each row.

    Consumption is the leftmost column named for it, else the last one; a missing
    meter column gives null meters.  Rows with a blank date are left out.  A table without
    a period column is an error, and so are a malformed date and a blank year or
    month.  Rows without a reading_id get a hash of their values.
    """
    names = [c.strip().lower() for c in rows.columns]
    rows = rows.toDF(*names)
    meter = next((n for n in METER_NAMES if n in names), None) or _containing(names, METER_PARTS)
    kwh = _containing(names, CONSUMPTION_PARTS) or names[-1]
    own = F.col("reading_id").cast("long") if "reading_id" in names else F.xxhash64(*[F.col(f"`{n}`") for n in names])
    typed = {"read_at": "timestamp_ntz", "read_type": "string"}
    return rows.select(
        own.alias("reading_id"), (blank_to_null(F.col(f"`{meter}`").cast("string")) if meter else F.lit(None).cast("string")).alias("meter"),
        period_month(names).alias("month"), parse_kwh(F.col(f"`{kwh}`").cast("string")).alias("kwh"),
        *[(F.col(n) if n in names else F.lit(None)).cast(t).alias(n) for n, t in typed.items()],
    ).where("month IS NOT NULL").select(*P.PANEL_COLUMNS)


def any_panel(readings: DataFrame) -> DataFrame:
    """The panel of delivered readings, or of a plain table under whatever names."""
    delivered = {"reading_id", "meter_no", "year", "month", "consumption_kwh", "batch_id", "ingested_at"}
    return P.readings_panel(readings) if delivered <= set(readings.columns) else panel_from_any_header(readings)
