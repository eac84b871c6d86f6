"""How late and corrected readings change the anomaly flags of months already reported.

A month's report is drawn up at the start of the second month after it and sees
what had been delivered by then, its earlier readings included.  Computing the
rules anew for each report would read the whole history once a month.  Instead
every reading is cut into versions with the reports that saw them, and only
meters whose readings looked different at a report are computed again for it,
over that month and as many earlier readings as a frame can hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators.anomalies import FRAME_ROWS, anomaly_flags
from gridlens.operators.history import HOT_ROWS, settled, with_history
from gridlens.operators.panel import normalize, split_by_deliveries

REPORT_AFTER = 2  # months from the start of a month to its report
_RAW = ["meter_no", "year", "month", "consumption_kwh", "read_at", "read_type"]


def versions(deliveries: DataFrame, report_after: int = REPORT_AFTER) -> DataFrame:
    """Panel rows of each reading as the reports of the months from ``since`` to before ``until`` saw it.

    ``until`` is null for the present version.  Of the deliveries between two
    reports the latest counts, and one that repeats the values before it starts
    no version.  Versions without a usable period or a meter are left out.
    """
    since = F.add_months(F.trunc("ingested_at", "month"), 1 - report_after).alias("since")
    once, more = split_by_deliveries(deliveries.select("reading_id", *_RAW, "batch_id", "ingested_at"))
    last = more.groupBy("reading_id", since).agg(F.max_by(F.struct(*_RAW, "batch_id", "ingested_at"), "ingested_at").alias("_d"))
    in_turn = Window.partitionBy("reading_id").orderBy("since")
    values = F.struct(*[F.col(f"_d.{c}") for c in _RAW])
    changed = last.withColumn("_same", values.eqNullSafe(F.lag(values).over(in_turn))).where("NOT _same")
    rows = changed.withColumn("until", F.lead("since").over(in_turn)).select("reading_id", "since", "until", "_d.*")
    rows = rows.unionByName(once.select("*", since, F.lit(None).cast("date").alias("until")))
    return normalize(rows, ["since", "until"]).where("meter IS NOT NULL").select(
        "reading_id", "since", "until", "meter", "month", "kwh", "read_at")


def _saw(report: Column) -> Column:
    return (F.col("since") <= report) & (F.col("until").isNull() | (report < F.col("until")))


def revised_reports(of_readings: DataFrame) -> DataFrame:
    """Each meter with the ``report`` months that saw other readings of that month or earlier ones than there are now."""
    present = F.col("until").isNull()
    first = F.when(present, F.col("month")).otherwise(F.greatest("month", "since"))
    last = F.add_months(F.when(present, F.col("since")).otherwise(F.col("until")), -1)
    months = F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    return of_readings.where(first <= last).select("meter", F.explode(months).alias("report")).distinct()


def as_reported(of_readings: DataFrame, reports: DataFrame, frame: int = FRAME_ROWS) -> DataFrame:
    """The readings that each of ``reports`` (meter, report) saw of its month, and of as many months before as hold a frame.

    Months are chosen by their number of readings, so a meter with very many
    contributes little more than the reported month.
    """
    sizes = of_readings.groupBy("meter", "month", "since", "until").agg(F.count(F.lit(1)).alias("n"))
    seen = reports.join(sizes, "meter").where((F.col("month") <= F.col("report")) & _saw(F.col("report")))
    seen = seen.groupBy("meter", "report", "month").agg(F.sum("n").alias("n"))
    each = Window.partitionBy("meter", "report")
    later = each.orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    between = F.coalesce(F.sum(F.when(F.col("month") < F.col("report"), F.col("n"))).over(later), F.lit(0))
    needed = seen.select("meter", "report", "month", between.alias("between"), F.max("month").over(each).alias("last")).where(
        (F.col("between") < frame - 1) & (F.col("last") == F.col("report"))).select("meter", "report", "month")
    return needed.join(of_readings, ["meter", "month"]).where(_saw(F.col("report"))).select(
        "report", "reading_id", "meter", "month", "kwh", "read_at")


def flag_revisions(deliveries: DataFrame, report_after: int = REPORT_AFTER, hot_rows: int = HOT_ROWS) -> DataFrame:
    """One row per meter, month and criterion flagged in the month's report or now.

    ``status`` is kept (in both), withdrawn (only in the report) or added (only now).
    """
    of_readings = settled(versions(deliveries, report_after))
    reports = settled(revised_reports(of_readings))
    key = F.struct("meter", "report")  # each report is a history of its own
    then = anomaly_flags(with_history(as_reported(of_readings, reports).withColumn("meter", key).drop("report"), FRAME_ROWS, hot_rows))
    then = then.where(F.col("month") == F.col("meter.report")).select("meter.meter", "month", "criterion", F.lit(False).alias("now"), F.lit(True).alias("then"))
    now = anomaly_flags(with_history(of_readings.where("until IS NULL").drop("since", "until"), FRAME_ROWS, hot_rows, is_settled=True))
    revised = reports.select("meter", F.col("report").alias("month"), F.lit(True).alias("revised"))
    now = now.join(revised, ["meter", "month"], "left").select("meter", "month", "criterion", F.lit(True).alias("now"), F.col("revised").isNull().alias("then"))
    both = now.unionByName(then).groupBy("meter", "month", "criterion").agg(F.max("now").alias("now"), F.max("then").alias("then"))
    status = F.when(~F.col("then"), "added").when(~F.col("now"), "withdrawn").otherwise("kept")
    return both.select("meter", "month", "criterion", status.alias("status"))
