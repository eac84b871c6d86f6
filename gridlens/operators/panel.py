"""From delivered readings to the typed readings panel.

A reading file may deliver a reading again (same ``reading_id``, later
``ingested_at``) and may contain exact copies.  The panel keeps the latest
delivery of every reading, sets aside readings whose billing period is missing
or impossible, and types the rest as (meter, month, kwh).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.text import blank_to_null, clean_label, parse_kwh
from gridlens.session import stored

PANEL_COLUMNS = ["reading_id", "meter", "month", "kwh", "read_at", "read_type"]
PANEL_ORDER = ["month", "read_at", "reading_id"]
"""Order of a meter's rows: by month, then read time, then reading id."""

MOST_SENT = 8_000_000
"""Up to so many ids of readings delivered again are sent to the rows, which then need no shuffle."""


def quarantine_reason() -> F.Column:
    """Why a delivered row has no usable billing period, or null when it has one."""
    year, month = F.col("year"), F.col("month")
    return (
        F.when(year.isNull(), F.lit("missing_year"))
        .when(month.isNull(), F.lit("missing_month"))
        .when((month < 1) | (month > 12), F.lit("bad_month"))
    )


def quarantined_rows(readings: DataFrame) -> DataFrame:
    """Distinct (reading_id, batch_id) of rows with a missing or impossible period, with the reason."""
    return (
        readings.select("reading_id", "batch_id", quarantine_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["reading_id", "batch_id"])
    )


def delivered_again(readings: DataFrame) -> DataFrame:
    """The ``reading_id`` of every reading with more than one delivery; only ids are shuffled to find them."""
    ids = readings.groupBy("reading_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 AND reading_id IS NOT NULL")
    again = stored(ids.select("reading_id"), "delivered-again")
    return F.broadcast(again) if again.count() <= MOST_SENT else again


def split_by_deliveries(readings: DataFrame, again: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Deliveries of readings that have no other one, and the rest; those without a ``reading_id`` count as one reading."""
    again = delivered_again(readings) if again is None else again
    once = readings.where("reading_id IS NOT NULL").join(again, "reading_id", "left_anti")
    return once, readings.join(again, "reading_id", "left_semi").unionByName(readings.where("reading_id IS NULL"))


def latest_deliveries(readings: DataFrame, first_arrival: bool = False, again: DataFrame | None = None) -> DataFrame:
    """One row per reading_id: the delivery with the latest ``ingested_at``.

    Most readings are delivered once and stay where they are; only the others
    (``again``, if it is known already) are sorted out.  That takes an aggregation
    rather than a window, so exact copies collapse in the map-side partial
    aggregate and a reading delivered very many times never lands whole in one
    task.  ``first_arrival`` adds the earliest ``ingested_at`` of the reading as
    ``first_ingested_at``.
    """
    keep = ["meter_no", "year", "month", "consumption_kwh", "read_at", "read_type", "batch_id", "ingested_at"]
    first = ["first_ingested_at"] if first_arrival else []
    once, more = split_by_deliveries(readings.select("reading_id", *keep), again)
    latest = more.groupBy("reading_id").agg(
        F.max_by(F.struct(*keep), "ingested_at").alias("_d"), F.min("ingested_at").alias("first_ingested_at"))
    return once.withColumn("first_ingested_at", F.col("ingested_at")).select(*keep, "reading_id", *first).unionByName(
        latest.select("_d.*", "reading_id", *first))


def normalize(rows: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Type delivered rows that have a usable period as panel rows (keeps ``ingested_at``, ``batch_id``)."""
    return rows.where(quarantine_reason().isNull()).select(
        *(extra or []),
        "reading_id",
        blank_to_null("meter_no").alias("meter"),
        F.make_date(F.col("year"), F.col("month"), F.lit(1)).alias("month"),
        parse_kwh("consumption_kwh").alias("kwh"),
        "read_at",
        clean_label("read_type").alias("read_type"),
        "ingested_at",
        "batch_id",
    )


def readings_panel(readings: DataFrame, with_delivery: bool = False) -> DataFrame:
    """The typed panel: one row per reading with a usable billing period.

    ``with_delivery`` keeps ``ingested_at`` and ``batch_id`` of the kept delivery.
    """
    panel = normalize(latest_deliveries(readings))
    return panel if with_delivery else panel.select(*PANEL_COLUMNS)
