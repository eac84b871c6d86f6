"""Readings delivered once stay where they are; only the others are sorted out."""

from pyspark.sql import functions as F
from gridlens.operators import panel as P
from gridlens.operators import revisions as R
from tests.conftest import rows_of_spark


def _delivered(spark, *rows):
    """Made-up deliveries: (reading_id, consumption, month and day of arrival in 2024)."""
    return spark.createDataFrame([(i, "a", 2024, 1, kwh, None, "actual", 7, f"2024-{day} 00:00:00") for i, kwh, day in rows],
                                 "reading_id long, meter_no string, year int, month int, consumption_kwh string, read_at timestamp_ntz, read_type string, batch_id long, ingested_at string"
                                 ).withColumn("ingested_at", F.col("ingested_at").cast("timestamp_ntz"))


def test_only_readings_delivered_again_are_sorted_out(spark):
    df = _delivered(spark, (1, "1", "02-01"), (2, "1", "02-01"), (2, "9", "02-02"), (3, "1", "02-01"), (3, "1", "02-01"), (None, "1", "02-01"), (None, "9", "02-02"))
    once, more = P.split_by_deliveries(df)
    assert [r.reading_id for r in once.collect()] == [1]
    assert more.count() == 6
    latest = {r.reading_id: (r.consumption_kwh, r.ingested_at.day, r.first_ingested_at.day) for r in P.latest_deliveries(df, first_arrival=True).collect()}
    assert latest == {1: ("1", 1, 1), 2: ("9", 2, 1), 3: ("1", 1, 1), None: ("9", 2, 1)}


def test_a_long_list_of_readings_delivered_again_is_not_sent_to_every_task(spark, monkeypatch):
    df = _delivered(spark, *[(i, str(i + day), f"02-0{day}") for i in range(50) for day in range(1, 2 + i % 3)])
    want = rows_of_spark(P.readings_panel(df))
    monkeypatch.setattr(P, "MOST_SENT", 0)
    assert rows_of_spark(P.readings_panel(df)) == want
    assert [r[3] for r in want] == [float(i + 1 + i % 3) for i in sorted(range(50), key=str)]


def test_versions_of_readings_delivered_once_take_no_window(spark):
    df = _delivered(spark, (1, "1", "02-01"), (2, "1", "02-01"), (2, "1", "05-01"), (3, "1", "02-01"), (3, "9", "05-01"))
    versions = R.versions(df)
    assert "Union" in versions._jdf.queryExecution().optimizedPlan().toString()
    got = sorted((r.reading_id, r.kwh, r.since.month, r.until and r.until.month) for r in versions.collect())
    assert got == [(1, 1.0, 1, None), (2, 1.0, 1, None), (3, 1.0, 1, 4), (3, 9.0, 4, None)]
