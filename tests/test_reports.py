import os
import shutil

import pytest

from tallyframe.plans import reports
from tallyframe.sources import provenance


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.001"


def _has_data(path):
    return any(name.startswith("part-") for name in os.listdir(path))


def test_working_capital_report_publishes(spark, base, tmp_path):
    metrics = reports.working_capital_report(spark, base, output_dir=str(tmp_path))
    assert metrics.count() > 0
    assert _has_data(tmp_path / "company_metrics")
    summary = provenance.read_metrics(spark, str(tmp_path / "working_capital_metrics")).first()
    assert summary["sample_rows"] == metrics.count()


def test_complaint_ingest_and_report_publish(spark, base, tmp_path):
    clean = reports.complaint_ingest(spark, base, output_dir=str(tmp_path))
    manifest = spark.read.json(str(tmp_path / "complaints_clean_manifest")).first()
    assert manifest["rows"] == clean.count() and len(manifest["sha256"]) == 64
    queue = reports.complaint_risk_report(spark, base, output_dir=str(tmp_path))
    assert _has_data(tmp_path / "risk_queue")
    summary = provenance.read_metrics(spark, str(tmp_path / "complaint_metrics")).first()
    assert summary["companies"] == queue.count()


def test_statement_loads_publish(spark, base, tmp_path):
    lines = reports.statement_lines_load(spark, base, output_dir=str(tmp_path))
    assert spark.read.json(str(tmp_path / "statements_manifest")).first()["rows"] == lines.count()
    filers = reports.filings_statements_load(spark, base, output_dir=str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "filer_statements")).count() == filers.count()


def test_backtest_and_sample_publish(spark, base, tmp_path):
    predictions = reports.payment_risk_backtest(spark, base, output_dir=str(tmp_path))
    assert predictions.count() > 0
    for folder in ["predictions", "payment_metrics", "gain_curve", "calibration"]:
        assert _has_data(tmp_path / folder)
    sample = reports.spend_sample_prepare(spark, base, output_dir=str(tmp_path))
    manifest = spark.read.json(str(tmp_path / "spend_sample_manifest")).first()
    assert manifest["rows"] == sample.count() and '"seed": 42' in manifest["extra"]


def test_failing_gate_stops_publishing(spark):
    bad = spark.createDataFrame([("city_payments", "digest mismatch")], "dataset string, reason string")
    with pytest.raises(ValueError):
        reports.fail_on_violations(bad)
    assert reports.fail_on_violations(bad.limit(0)).count() == 0


def test_respondent_segments_are_published_with_their_fit(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyframe.operators.segments.REFIT_SEEDS", [11])
    base = f"{data_root}/sf0.001"
    out = reports.respondent_segments(spark, base, str(tmp_path)).toPandas()
    names = {"vulnerable", "developing saver", "informed but inconsistent", "resilient"}
    assert set(out["segment"]) == names and out["PUF_ID"].is_unique

    def written(name):
        return spark.read.option("header", True).option("inferSchema", True).csv(f"{tmp_path}/{name}").toPandas()

    assert len(written("respondent_segments")) == len(out)
    profiles = written("segment_profiles").set_index("segment_name")
    assert profiles["respondents"].to_dict() == out["segment"].value_counts().to_dict()
    assert profiles["mean_FWBscore"].idxmin() == "vulnerable" and profiles["mean_FWBscore"].idxmax() == "resilient"
    assert len(written("wellbeing_regression")) == 7
    headline = spark.read.json(f"{tmp_path}/segment_metrics").first()
    assert headline["clustered_rows"] == len(out) and headline["top_segment"] == "resilient"


def test_working_capital_needs_a_comparable_year(spark, base, tmp_path):
    rows = spark.read.parquet(f"{base}/annual_statements.parquet")
    rows.dropDuplicates(["company"]).write.parquet(str(tmp_path / "annual_statements.parquet"))
    with pytest.raises(ValueError, match="comparable"):
        reports.working_capital_report(spark, str(tmp_path))


def test_spend_report_publishes_the_recall(spark, base, tmp_path):
    queue = reports.spend_audit_report(spark, base, str(tmp_path)).collect()
    headline = spark.read.json(f"{tmp_path}/spend_metrics").first()
    assert len(queue) == headline["queue_rows"] == 250
    assert headline["top_payee"] == min(queue, key=lambda r: r.queue_rank).payee_name
    assert headline["injected_recall"] >= 0.5
