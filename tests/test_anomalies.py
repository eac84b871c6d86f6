"""The anomaly rules on small built panels, against plain Python."""

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from gridlens.operators import anomalies as A
from gridlens.operators.history import with_history

PANEL_SCHEMA = "reading_id long, meter string, month date, kwh double, read_at timestamp, read_type string"


def _panel(spark, rows):
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def _series(meter, values, start_id=0, year=2022):
    rows = []
    for i, v in enumerate(values):
        m = dt.date(year + i // 12, i % 12 + 1, 1)
        rows.append((start_id + i, meter, m, float(v), dt.datetime(m.year, m.month, 1, 8), "actual"))
    return rows


def _brute(values, frame=12, min_rows=6):
    """Previous value, change, median, MAD and z of each position, by plain Python."""
    out = []
    for i, v in enumerate(values):
        prev = values[i - 1] if i else None
        change = (v - prev) / prev if prev not in (None, 0) else None
        win = values[max(0, i - frame + 1): i + 1]
        med = mad = z = None
        if len(win) >= min_rows:
            med = statistics.median(win)
            mad = statistics.median([abs(x - med) for x in win])
            z = (v - med) / (1.4826 * mad) if mad > 0 else None
        out.append((prev, change, med, mad, z))
    return out


def test_rules_match_brute_force(spark):
    rnd = random.Random(3)
    values = [100 + rnd.randint(-10, 10) for _ in range(30)]
    values[10] = 400   # a spike: tripled and far from the median
    values[20] = 30    # a drop to less than half
    values[25] = 0     # zero: the next change has no base
    panel = _panel(spark, _series("00000001", values))
    hist = with_history(panel)
    got = {r.reading_id: r for r in A.rolling_robust_stats(hist).collect()}
    prev = {r.reading_id: r for r in A.previous_reading(hist).collect()}
    for i, (p, ch, med, mad, z) in enumerate(_brute(values)):
        assert prev[i].prev_kwh == p and prev[i].change == ch
        assert got[i].median == med and got[i].mad == mad
        assert (got[i].z is None and z is None) or abs(got[i].z - z) < 1e-9
    abrupt = {r.reading_id for r in A.abrupt_changes(hist).collect()}
    want = {i for i, (p, ch, *_ ) in enumerate(_brute(values)) if p and p > 0 and (ch <= -0.5 or ch >= 2.0)}
    assert abrupt == want and {10, 11, 20} <= abrupt
    robust = {r.reading_id for r in A.robust_outliers(hist).collect()}
    assert robust == {i for i, (*_, z) in enumerate(_brute(values)) if z is not None and abs(z) >= 4}


def test_flat_history_never_flags_robust(spark):
    panel = _panel(spark, _series("00000002", [50] * 20))
    assert A.robust_outliers(with_history(panel)).count() == 0


def test_hot_meter_path_gives_the_same_rows(spark):
    """A meter with many readings per month, split into hour buckets, against one plain window."""
    rnd = random.Random(5)
    rows, rid = [], 0
    for mi in range(4):
        m = dt.date(2024, mi + 1, 1)
        for j in range(60):
            t = dt.datetime(m.year, m.month, 1 + j // 24, j % 24, rnd.randint(0, 59))
            rows.append((rid, "00000100", m, float(rnd.choice([5, 50, 500, 0, -1])), t, "interval"))
            rid += 1
    rows += _series("00000003", [10, 20, 5, 40, 41, 39, 38], start_id=10_000)
    panel = _panel(spark, rows)
    cols = ["reading_id", "meter", "prev_kwh", "frame"]
    plain = sorted(tuple(r) for r in with_history(panel, 12, hot_rows=10**9).select(*cols).collect())
    split = sorted(tuple(r) for r in with_history(panel, 12, hot_rows=50).select(*cols).collect())
    assert plain == split and len(plain) == len(rows)


def test_null_meters_are_left_out_and_duplicates_count_once(spark):
    rows = _series("00000004", [10, 10, 40, 10, 10, 10, 10])
    rows.append((99, None, dt.date(2022, 3, 1), 999.0, dt.datetime(2022, 3, 2), "actual"))
    flags = A.detect(_panel(spark, rows), focus_months=None)
    got = sorted((r.meter, r.month.month, r.criterion) for r in flags.collect())
    assert got == [("00000004", 3, "abrupt_change"), ("00000004", 4, "abrupt_change")]


def test_recent_keeps_the_last_months(spark):
    rows = _series("00000005", [10] * 5 + [40] + [10] * 10 + [40, 10])
    flags = A.detect(_panel(spark, rows), focus_months=6)
    assert sorted(r.month for r in flags.collect()) == [dt.date(2023, 5, 1), dt.date(2023, 6, 1)]


def test_flags_by_feeder_share(spark):
    flags = spark.createDataFrame(
        [("m1", dt.date(2024, 1, 1), "robust_z"), ("m1", dt.date(2024, 1, 1), "robust_z"),
         ("m2", dt.date(2024, 1, 1), "robust_z"), ("zz", dt.date(2024, 1, 1), "abrupt_change")],
        "meter string, month date, criterion string",
    )
    mm = spark.createDataFrame(
        [(m, dt.date(2024, 1, 1)) for m in ["m1", "m2", "m3", "m4", "zz", None]], "meter string, month date"
    )
    reg = spark.createDataFrame([("m1", 1), ("m2", 1), ("m3", 1), ("m4", 2)], "meter string, feeder_id long")
    feeders = spark.createDataFrame([(1, "AL-01"), (2, "AL-02")], "feeder_id long, feeder_code string")
    got = sorted(A.flags_by_feeder(flags, mm, reg, feeders).collect(), key=lambda r: str(r.feeder_id))
    assert [tuple(r) for r in got] == [
        (1, "AL-01", dt.date(2024, 1, 1), "robust_z", 3, 2, 2 / 3),
        (None, None, dt.date(2024, 1, 1), "abrupt_change", 1, 1, 1.0),
    ]


def test_frame_statistics_are_worked_out_once_for_all_rules(spark):
    """However often the rules use z, a row's frame is sorted once."""
    history = spark.range(1).selectExpr("id AS reading_id", "'m' AS meter", "DATE '2024-01-01' AS month", "1D AS kwh", "1D AS prev_kwh", "array(rand()) AS frame")
    plan = A.anomaly_flags(history)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sort_array(frame") == 1


def test_frame_statistics_need_no_lambda(spark):
    """Spark interprets lambdas element by element, which took most of the time over long histories."""
    history = spark.range(1).selectExpr("id AS reading_id", "'m' AS meter", "DATE '2024-01-01' AS month", "1D AS kwh", "1D AS prev_kwh", "array(rand()) AS frame")
    assert "lambda" not in A.rolling_robust_stats(history)._jdf.queryExecution().optimizedPlan().toString()
