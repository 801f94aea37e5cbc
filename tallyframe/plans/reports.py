"""Publishing jobs: each computes an analysis and, given ``output_dir``, writes its files.

Written metrics pass the finite-value gate first; tables get a manifest with
their row count and content digest.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import complaints as complaint_ops
from ..operators import evaluation as ev
from ..operators import receivables as rec
from ..operators import segments as segment_ops
from ..operators import statements as statement_ops
from ..sources import files, provenance
from ..sources.tables import read_table, table_path
from . import complaint_risk, filings, payment_risk, segmentation, spend_audit, working_capital
from .publishing import PROJECT_TABLES, declared_manifests, table_manifests


def _write_metrics(df: DataFrame, path: str, name: str) -> None:
    provenance.assert_publishable(df, name)
    df.coalesce(1).write.mode("overwrite").json(path)


def _write_manifest(df: DataFrame, output_dir: str, dataset: str, url: str, extra: dict | None = None) -> None:
    manifest = provenance.dataset_manifest(df, dataset, url)
    if extra:
        manifest = manifest.withColumn("extra", F.lit(json.dumps(extra, sort_keys=True)))
    provenance.write_manifest_json(manifest, f"{output_dir}/{dataset}_manifest")


def complaint_ingest(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Clean, typed, one-row-per-complaint table; written with a manifest when asked."""
    clean = complaint_risk.deduplicated_complaints(spark, base)
    if output_dir:
        path = f"{output_dir}/complaints_clean"
        files.csv_sink(clean, path, decimals=None)
        written = files.csv_read_back(spark, path, clean.schema)
        _write_manifest(written, output_dir, "complaints_clean", path)
    return clean


def complaint_risk_report(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Ranked company queue; queue CSV and summary metrics JSON when asked."""
    complaints = complaint_risk.deduplicated_complaints(spark, base).cache()
    queue = complaint_ops.queue_from_complaints(complaints).cache()
    if output_dir:
        files.csv_sink(queue, f"{output_dir}/risk_queue", decimals=None)
        summary = complaint_ops.complaint_summary(complaints, queue)
        _write_metrics(summary, f"{output_dir}/complaint_metrics", "complaint summary")
    return queue


def working_capital_report(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Per-row cash-cycle metrics; CSV at 4 decimals and summary JSON when asked.

    Fails if no company has a year that can be compared with the one before.
    """
    statements = working_capital.annual_statements(spark, base)
    metrics = statement_ops.company_metrics(statements).cache()
    if statement_ops.latest_comparable(metrics).isEmpty():
        raise ValueError("working capital: no company has a comparable year")
    if output_dir:
        summary = statement_ops.working_capital_summary(statements, metrics)
        _write_metrics(summary, f"{output_dir}/working_capital_metrics", "working capital summary")
        files.csv_sink(metrics, f"{output_dir}/company_metrics", decimals=4)
    return metrics


def statement_lines_load(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Aligned statements ordered by company and period; CSV and manifest when asked."""
    out = working_capital.aligned_statement_lines(spark, base).orderBy("company", "period_end")
    if output_dir:
        files.csv_sink(out, f"{output_dir}/statements", decimals=None)
        _write_manifest(out, output_dir, "statements", table_path(base, "statement_lines"))
    return out


def filings_statements_load(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Statements per filer; the table is replaced and a manifest written when asked."""
    out = filings.filer_statements(spark, base)
    if output_dir:
        path = f"{output_dir}/filer_statements"
        out.write.mode("overwrite").parquet(path)
        _write_manifest(spark.read.parquet(path), output_dir, "filer_statements", table_path(base, "filing_documents"))
    return out


def spend_sample_prepare(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Seeded sample of payments, cleaned; sample file and manifest when asked."""
    out = spend_audit.spend_sample(spark, base)
    if output_dir:
        path = f"{output_dir}/spend_sample"
        out.write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        source_rows = spend_audit.raw_payments(spark, base).count()
        extra = {"source_rows": source_rows, "sample_rows": written.count(),
                 "seed": spend_audit.SAMPLE_SEED, "requested_rows": spend_audit.SAMPLE_ROWS}
        _write_manifest(written, output_dir, "spend_sample", table_path(base, "city_payments"), extra)
    return out


def payment_risk_backtest(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Predictions with deciles; predictions CSV, metrics JSON, gain and calibration tables when asked."""
    split = rec.temporal_split(payment_risk.invoices(spark, base)).cache()
    predictions, _ = payment_risk.backtest_predictions(split)
    predictions = predictions.cache()
    out = predictions.select(*rec.SCORE_COLUMNS, "late_probability", "risk_decile")
    if output_dir:
        files.csv_sink(out, f"{output_dir}/predictions", decimals=None)
        _write_metrics(ev.backtest_summary(split, predictions), f"{output_dir}/payment_metrics", "backtest summary")
        ev.gain_curve(predictions).write.mode("overwrite").parquet(f"{output_dir}/gain_curve")
        ev.calibration_table(predictions).write.mode("overwrite").parquet(f"{output_dir}/calibration")
    return out


def spend_audit_report(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Top-250 review queue; queue and headline metrics, with the recall of injected anomalies, written when asked."""
    payments = spend_audit.clean_payments(spark, base).select(*spend_audit.AUDITED).cache()
    flags, _, queue = spend_audit.scored_queue(payments)
    queue = queue.cache()
    if output_dir:
        queue.write.mode("overwrite").parquet(f"{output_dir}/review_queue")
        _write_metrics(spend_audit.headline_of(payments, flags, queue), f"{output_dir}/spend_metrics", "spend summary")
    return queue


def _publish_segments(spark: SparkSession, fit: tuple, output_dir: str) -> None:
    """Profiles, respondents, regression and headline of one fit."""
    clean, _, _, labels, profiles, names = fit
    coefficients, _ = segment_ops.weighted_least_squares(clean)
    terms = spark.createDataFrame(list(coefficients.items()), "term string, coefficient double")
    _write_metrics(segmentation.headline_of(*fit), f"{output_dir}/segment_metrics", "segment summary")
    files.csv_sink(segmentation.named_respondents(labels, names), f"{output_dir}/respondent_segments", decimals=None)
    files.csv_sink(profiles.join(names, "segment"), f"{output_dir}/segment_profiles", decimals=None)
    files.csv_sink(terms, f"{output_dir}/wellbeing_regression", decimals=None)


def respondent_segments(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Named segment of every respondent; with profiles, regression and headline of the same fit when asked."""
    fit = segmentation.fitted_segments(spark, base)
    if output_dir:
        _publish_segments(spark, fit, output_dir)
    return segmentation.named_respondents(fit[3], fit[5])


def survey_segmentation_report(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Named segment profiles by well-being; with respondents, regression and headline of the same fit when asked."""
    fit = segmentation.fitted_segments(spark, base)
    if output_dir:
        _publish_segments(spark, fit, output_dir)
    return fit[4].join(fit[5], "segment").orderBy("wellbeing_order")


def fail_on_violations(violations: DataFrame) -> DataFrame:
    """Raise when the violation table has rows; otherwise return it (empty)."""
    rows = violations.limit(50).collect()
    if rows:
        raise ValueError("published outputs fail validation: " + "; ".join(f"{r.dataset}: {r.reason}" for r in rows))
    return violations


def validate_published(spark: SparkSession, base: str, output_dir: str, tables=PROJECT_TABLES) -> DataFrame:
    """Check tables against the manifests in ``output_dir`` and their numbers for NaN and infinity.

    Raises with every violation found; returns the empty table of violations if there is none.
    """
    declared = declared_manifests(spark, output_dir, tables)
    finite = provenance.finite_violations({t: read_table(spark, base, t) for t in tables})
    return fail_on_violations(provenance.reconcile(declared, table_manifests(spark, base, tables)).unionByName(finite))
