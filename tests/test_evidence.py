"""Jobs on logged flags and on the archive read and sort no more than their results need."""

import os

from gridlens.functions.text import strip_ws
from gridlens.operators import anomalies as A
from gridlens.operators import causes as C
from gridlens.plans import flags, jobs
from gridlens.session import work_dir
from tests.conftest import rows_of_spark, sf_dir


def _logged(spark, small):
    log = spark.read.parquet(os.path.join(small, "flag_log.parquet"))
    return {r[0] for r in log.select(strip_ws("meter_no")).distinct().collect()}


def test_only_logged_meters_are_checked_by_the_detector(spark, monkeypatch):
    small, seen, detect = sf_dir("sf0.001"), [], A.detect
    monkeypatch.setattr(A, "detect", lambda panel, **how: seen.append(panel) or detect(panel, **how))
    flags.flags_confirmed_by_detector(spark, small)
    assert {r.meter for r in seen[0].select("meter").distinct().collect()} <= _logged(spark, small)


def test_only_flagged_meters_give_evidence(spark, monkeypatch):
    small, seen, evidence = sf_dir("sf0.001"), [], C.reading_evidence
    monkeypatch.setattr(C, "reading_evidence", lambda latest, series: seen.append(latest) or evidence(latest, series))
    flags.flag_cause_classification(spark, small)
    assert {r[0] for r in seen[0].select(strip_ws("meter_no")).distinct().collect()} <= _logged(spark, small)


def test_recent_anomalies_are_found_once_and_then_sorted(spark):
    small, out = sf_dir("sf0.001"), work_dir(spark, "job")
    jobs.consumption_job(spark, small, out)
    written = spark.read.parquet(f"{out}/_anomalies")
    assert written.count() > 0
    assert rows_of_spark(written.select("meter", "month", "criterion")) == rows_of_spark(
        jobs.read_result_csv(spark, f"{out}/anomalies", written.schema).select("meter", "month", "criterion"))
