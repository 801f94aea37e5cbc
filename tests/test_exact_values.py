"""Values at the edges: large amounts, microseconds, partition folders, exact thresholds, empty loads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyframe.functions.expressions import round_half_away
from tallyframe.operators.complaint_patterns import quality_report
from tallyframe.operators.spend_patterns import split_purchases
from tallyframe.sources.provenance import content_digest, dataset_manifest
from tallyframe.sources.schemas import BANK_COMPLAINTS
from tallyframe.streaming import complaints as complaint_stream


def test_large_amounts_stay_as_they_are(spark):
    rows = spark.createDataFrame([(1.5e15,), (-1.5e15,), (1e300,), (0.00005,), (None,)], "x double")
    assert [r[0] for r in rows.select(round_half_away("x", 4)).collect()] == [1.5e15, -1.5e15, 1e300, 0.0001, None]


def test_digest_sees_microseconds_but_not_the_time_zone(spark):
    moment = dt.datetime(2024, 5, 1, 12, 0, 0, 123456, tzinfo=dt.timezone.utc)
    digest = lambda t: content_digest(spark.createDataFrame([(t,)], "t timestamp")).first()["sha256"]
    first = digest(moment)
    assert digest(moment.replace(microsecond=123457)) != first
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert digest(moment) == first
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_manifest_time_is_now_in_any_zone(spark, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        seconds = dataset_manifest(spark.range(1).toDF("x"), "d", "u").select(F.unix_seconds("retrieved_at")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert abs(seconds - time.time()) < 600


def test_split_purchases_at_exactly_the_threshold(spark):
    day = dt.date(2024, 1, 2)
    rows = [(i, "agency", "payee", x, day) for i, x in enumerate((2974.87, 1317.27, 707.86))]
    payments = spark.createDataFrame(rows, "payment_id bigint, agency string, payee_name string, check_amount double, issue_date date")
    assert [r.window_amount for r in split_purchases(payments).collect()] == [5000.0] * 3


def test_empty_dates_are_unparsable(spark):
    row = {f.name: "x" for f in BANK_COMPLAINTS.fields} | {"date_received": "", "date_sent_to_company": None}
    report = quality_report(spark.createDataFrame([row], BANK_COMPLAINTS)).where("check_name = 'unparsable date'")
    assert {r.column_name: r.violations for r in report.collect()} == {"date_received": 1, "date_sent_to_company": 0}


def test_load_without_usable_rows_is_empty(spark, tmp_path):
    row = {f.name: None for f in BANK_COMPLAINTS.fields}
    spark.createDataFrame([row], BANK_COMPLAINTS).write.parquet(f"{tmp_path}/in")
    complaint_stream.load_complaints_incrementally(spark, f"{tmp_path}/in", f"{tmp_path}/out", monthly=True)
    assert complaint_stream.loaded_complaints(spark, f"{tmp_path}/out").count() == 0
    assert complaint_stream.current_monthly(spark, f"{tmp_path}/out").count() == 0
