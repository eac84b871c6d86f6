"""Cause classification of flags on small built flags, events and readings."""

import datetime as dt

from gridlens.operators import causes as C

M = dt.date(2024, 5, 1)


def _flags(spark, rows):
    return spark.createDataFrame(rows, "flag_id long, meter string, month date, criterion string")


def _events(spark, rows):
    return spark.createDataFrame(rows, "event_id long, meter_id long, event_type string, event_at timestamp")


def _readings(spark, rows):
    return spark.createDataFrame(
        rows, "reading_id long, meter_no string, year int, month int, consumption_kwh string, read_type string"
    )


def test_each_cause_and_its_order(spark):
    reg = spark.createDataFrame([(f"m{i}", i) for i in range(1, 9)], "meter string, meter_id long")
    flags = _flags(spark, [
        (1, "m1", M, "caída"),            # tamper alarm in the month
        (2, "m2", M, "consumo_cero"),     # disconnect late in the month before
        (3, "m3", M, "robust_z"),         # comm loss, and also an estimated read
        (4, "m4", M, "cambio_abrupto"),   # estimated read only
        (5, "m5", M, "cambio_abrupto"),   # value delivered as text
        (6, "m6", M, "robust_z"),         # nothing known
        (7, "m7", M, "sello_violado"),    # the rule itself
        (8, "m1", None, "robust_z"),      # no month: events cannot be matched
        (9, "zz", M, "robust_z"),         # meter missing from the register
        (10, "m8", M, "robust_z"),        # reconnect two months earlier: too old
    ])
    ev = _events(spark, [
        (1, 1, " Tamper_Alarm", dt.datetime(2024, 5, 3)), (1, 1, " Tamper_Alarm", dt.datetime(2024, 5, 3)),
        (2, 2, "disconnect", dt.datetime(2024, 4, 29)),
        (3, 3, "COMM_LOSS", dt.datetime(2024, 5, 10)),
        (4, 8, "reconnect", dt.datetime(2024, 3, 2)),
        (5, 6, "inspection", dt.datetime(2024, 5, 2)),
    ])
    rd = _readings(spark, [
        (1, "m3", 2024, 5, "10", "Estimated "), (2, "m4", 2024, 5, "10", "estimated"),
        (3, "m5", 2024, 5, "sin lectura", "actual"), (4, "m6", 2024, 5, "10", "actual"),
        (5, "m6", 2024, 13, "10", "actual"),
    ])
    series = spark.createDataFrame([("m6", M, 10.0)], "meter string, month date, kwh double")
    out = {r.flag_id: r for r in C.classify(flags, reg, C.event_evidence(ev), C.reading_evidence(rd, series)).collect()}
    assert {k: v.cause for k, v in out.items()} == {
        1: "tampering", 2: "reconnection", 3: "metering_fault", 4: "reading_error", 5: "reading_error",
        6: "undetermined", 7: "tampering", 8: "undetermined", 9: "undetermined", 10: "undetermined",
    }
    assert out[3].evidence == ["device_event", "estimated_or_customer_read"]
    assert out[5].evidence == ["unparsable_value"]


def test_spike_that_reverts_is_a_reading_error(spark):
    series = spark.createDataFrame(
        [("m1", dt.date(2024, m, 1), v) for m, v in [(3, 100.0), (4, 400.0), (5, 105.0), (6, 20.0), (7, 22.0)]],
        "meter string, month date, kwh double",
    )
    ev = C.reading_evidence(_readings(spark, []), series)
    spikes = {r.month.month for r in ev.collect() if r.spike}
    assert spikes == {4}
