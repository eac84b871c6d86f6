"""Curated readings tables: batch upserts, restartable loads, month rewrites, incremental flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import anomalies as A
from gridlens.operators import curated as C
from gridlens.operators import panel as P
from gridlens.operators.history import with_history
from gridlens.plans.readings import readings
from gridlens.session import work_dir


def readings_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge the reading batches in arrival order into a curated table keyed by reading_id."""
    return C.load_in_chunks(readings(spark, tables_dir), root or work_dir(spark, "curated"))


def readings_partitioned_write(spark: SparkSession, tables_dir: str, path: str | None = None,
                               months: list | None = None) -> DataFrame:
    """Write the panel partitioned by month, recompute some months from the raw rows, read it back.

    ``months`` defaults to the two latest months of the panel.
    """
    path = path or work_dir(spark, "panel-by-month")
    panel = P.readings_panel(readings(spark, tables_dir))
    C.write_months(panel, path)
    if months is None:
        months = [r["month"] for r in C.read_months(spark, path).select("month").distinct().orderBy(F.desc("month")).limit(2).collect()]
    if months:
        C.write_months(panel, path, months)
    return C.read_months(spark, path).select(*P.PANEL_COLUMNS)


def incremental_anomaly_refresh(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Keep the full-history flag table current batch by batch, recomputing only touched meters."""
    root = root or work_dir(spark, "curated-flags")
    flags = lambda: C.refresh(spark, root, "flags", "meter", lambda rows: A.anomaly_flags(with_history(rows)))
    C.load_in_chunks(readings(spark, tables_dir), root, on_merged=flags)
    return flags().select(*A.FLAG_COLUMNS)
