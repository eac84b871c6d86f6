"""Flags withdrawn and added since a month's report, on built deliveries."""

import datetime as dt
import random

from gridlens.operators import revisions as R
from gridlens.plans import anomalies
from tests.conftest import assert_same_rows, duck

SCHEMA = ("reading_id long, meter_no string, year int, month int, consumption_kwh string, read_at timestamp, "
          "read_type string, batch_id long, ingested_at timestamp")


def _delivery(rid, meter, year, month, kwh, ingested, read_at=None):
    return (rid, meter, year, month, kwh, read_at or dt.datetime(2022, 1, 28), "actual", rid, ingested)


def test_late_and_corrected_readings_change_a_report(spark):
    on_time = lambda m: dt.datetime(2024, m, 28)
    rows = [_delivery(m, "m1", 2024, m, "100", on_time(m)) for m in range(1, 5)]
    rows += [_delivery(5, "m1", 2024, 5, "900", on_time(5)),                        # typing error, reported as a rise
             _delivery(5, "m1", 2024, 5, "90", dt.datetime(2024, 7, 1)),            # corrected at the very moment of the report
             _delivery(6, "m1", 2024, 6, "90", on_time(6))]                         # a fall only against the error, corrected before this report
    rows += [_delivery(11, "m2", 2024, 1, "100", on_time(1)), _delivery(13, "m2", 2024, 3, "400", on_time(3)),
             _delivery(12, "m2", 2024, 2, "390", dt.datetime(2024, 9, 3)),          # late: the rise came a month earlier
             _delivery(14, "m2", 2024, 4, "10", on_time(4)), _delivery(14, "m2", 2024, 4, "10", dt.datetime(2024, 12, 1))]  # delivered again unchanged
    rows += [_delivery(20, None, 2024, 1, "1", on_time(1)), _delivery(21, "m3", None, 1, "1", on_time(1)), _delivery(22, "m3", 2024, 13, "1", on_time(1))]
    got = sorted((r.meter, r.month.month, r.status) for r in R.flag_revisions(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [("m1", 5, "withdrawn"), ("m2", 2, "added"), ("m2", 3, "withdrawn"), ("m2", 4, "kept")]
    assert R.flag_revisions(spark.createDataFrame([], SCHEMA)).count() == 0


def test_revisions_match_a_run_for_each_report(spark, tmp_path):
    """Readings that arrive late, change their value, month or meter, or come back to an earlier value."""
    rnd, rows, rid = random.Random(8), [], 0
    for meter in ["m1", "m2", "m3", "m4", "hot"]:
        for i in range(30):
            for _ in range(15 if meter == "hot" else rnd.choice([0, 1, 1, 1, 2])):
                rid += 1
                year, month = 2022 + i // 12, i % 12 + 1
                read_at = dt.datetime(year, month, rnd.randint(1, 28), rnd.randint(0, 23))
                arrived = read_at + dt.timedelta(days=rnd.choice([1, 2, 3, 40, 100, 300]), seconds=rid)
                for _ in range(rnd.choice([1, 1, 1, 2, 3])):
                    kwh = str(rnd.choice([100, 101, 105, 110, 95, 90, 400, 20, 0, "abc"]))
                    other = rnd.random() < 0.1
                    rows.append(_delivery(rid, rnd.choice(["m1", " m2 ", None]) if other else meter, year,
                                          rnd.choice([month, 13, 1 + month % 12]) if other else month, kwh, arrived, read_at))
                    arrived += dt.timedelta(days=rnd.choice([1, 30, 70, 400]))
    spark.createDataFrame(rows + rows[::9], SCHEMA).repartition(3).write.parquet(str(tmp_path / "meter_readings.parquet"))
    con = duck(str(tmp_path / "none"))
    con.execute(f"CREATE VIEW meter_readings AS SELECT * FROM read_parquet('{tmp_path}/meter_readings.parquet/*.parquet')")
    assert_same_rows(anomalies.anomaly_report_revisions(spark, str(tmp_path)), con, anomalies.ANOMALY_REPORT_REVISIONS_SQL)
    few = R.flag_revisions(spark.read.parquet(str(tmp_path / "meter_readings.parquet")), hot_rows=40)
    assert_same_rows(few, con, anomalies.ANOMALY_REPORT_REVISIONS_SQL)
    assert {r.status for r in few.select("status").distinct().collect()} == {"kept", "added", "withdrawn"}
