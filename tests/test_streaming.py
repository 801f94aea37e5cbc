import datetime as dt

import numpy as np
from tallyframe.sources.schemas import BANK_COMPLAINTS, COMPLAINT_EXPORT_COLUMNS
from tallyframe.streaming import complaints as stream_complaints


def _export(spark, rows):
    full = []
    for r in rows:
        d = dict(zip(["complaint_id", "date_received", "company", "timely_response"], r))
        full.append(tuple(d.get(c, "x") for c in COMPLAINT_EXPORT_COLUMNS))
    return spark.createDataFrame(full, BANK_COMPLAINTS)


def test_incremental_load_knows_earlier_ids_without_reading_its_output(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    for k in range(6):
        # Each file repeats all earlier ids, adds one and has a row without a date.
        rows = [(str(i), "2024-01-01", f"from file {k}", "Yes") for i in range(k + 1)] + [("99", "bad", "A", "Yes")]
        _export(spark, rows).coalesce(1).write.parquet(str(landing / f"part{k}"))
        stream_complaints.load_complaints_incrementally(spark, str(landing / "*"), out, files_per_batch=None)
        # Someone else takes the loaded rows away after each run.
        (tmp_path / "out" / "complaints").rename(tmp_path / f"taken{k}")
    for k in range(6):
        taken = spark.read.parquet(str(tmp_path / f"taken{k}")).collect()
        assert [(r.complaint_id, r.company) for r in taken] == [(str(k), f"from file {k}")]
    log = spark.read.parquet(f"{out}/batches").orderBy("batch_id").collect()
    assert [(r.rows_arrived, r.rows_loaded, r.rows_skipped) for r in log] == [(k + 2, 1, k + 1) for k in range(6)]


def test_incremental_load_of_several_files_in_one_batch_and_of_no_usable_row(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    _export(spark, [("1", "bad", "A", "Yes"), (None, "2024-01-01", "A", "Yes")]).coalesce(1).write.parquet(str(landing / "part0"))
    stream_complaints.load_complaints_incrementally(spark, str(landing / "*"), out, monthly=True)
    assert stream_complaints.loaded_complaints(spark, out).count() == 0
    assert stream_complaints.current_monthly(spark, out).count() == 0
    for k in (1, 2):
        _export(spark, [("7", "2024-01-01", f"file {k}", "Yes"), (str(k), "2024-01-01", "A", "No")]).coalesce(1).write.parquet(str(landing / f"part{k}"))
    stream_complaints.load_complaints_incrementally(spark, str(landing / "*"), out, files_per_batch=None, monthly=True)
    loaded = {r.complaint_id: r.company for r in stream_complaints.loaded_complaints(spark, out).collect()}
    assert loaded == {"7": "file 1", "1": "A", "2": "A"}
    last = spark.read.parquet(f"{out}/batches").orderBy("batch_id").collect()[-1]
    assert (last.rows_arrived, last.rows_loaded, last.rows_skipped) == (4, 3, 1)


def test_payment_duplicates_flag_earlier_payments_too(spark, tmp_path):
    from tallyframe.operators import audit
    from tallyframe.sources.schemas import CITY_PAYMENTS
    from tallyframe.streaming import payments

    def batch(rows):
        full = [(pid, a, p, amt, 2024, d, None, None, None, "D", None, None, None, None, f"doc{pid}")
                for pid, a, p, amt, d in rows]
        return spark.createDataFrame(full, CITY_PAYMENTS)

    landing, out = tmp_path / "landing", str(tmp_path / "out")
    batches = [
        [(1, "A", "P", 10.0, "2024-01-01"), (2, "A", "Q", 10.0, "2024-01-01")],
        [(3, "A", "P", 10.0, "2024-01-01"), (4, "B", "P", 10.0, "2024-01-01"), (5, "B", "P", 10.0, "2024-01-01")],
        [(6, "A", "Q", 10.0, "2024-01-02"), (7, "C", "R", 1.0, "bad")],
    ]
    for k, rows in enumerate(batches):
        batch(rows).coalesce(1).write.parquet(str(landing / f"part{k}"))
        payments.flag_duplicates_incrementally(spark, str(landing / "*"), out)
    got = payments.current_duplicate_flags(spark, out).toPandas().set_index("payment_id")["duplicate_like"]
    want = audit.duplicate_flags(audit.payments_clean(spark.read.parquet(str(landing / "*")))).toPandas()
    assert got.to_dict() == want.set_index("payment_id")["duplicate_like"].to_dict()
    assert got.to_dict() == {1: 1, 2: 0, 3: 1, 4: 1, 5: 1, 6: 0}


def test_invoice_stream_scores_each_invoice_once(spark, tmp_path):
    from tallyframe.sources.schemas import RECEIVABLE_INVOICES
    from tallyframe.streaming import invoices

    def batch(rows):
        full = [(i, "c", dt.date(2024, 1, 1), dt.date(2024, 2, 1), 100.0, "SMB", 30, rate, 1.0, 0, days, 0.0, 0)
                for i, rate, days in rows]
        return spark.createDataFrame(full, RECEIVABLE_INVOICES)

    landing, out = tmp_path / "landing", str(tmp_path / "out")
    coefs = {"intercept": -1.0, "prior_late_rate": 2.0, "days_since_last_payment": 0.01}
    required = ["prior_late_rate", "days_since_last_payment"]
    for k, rows in enumerate([[("a", 0.5, 10.0), ("b", 0.1, None)], [("a", 0.5, 10.0), ("c", 0.9, 5.0)]]):
        batch(rows).coalesce(1).write.parquet(str(landing / f"part{k}"))
        invoices.score_invoices_incrementally(spark, str(landing / "*"), out, coefs, required)
    scored = invoices.scored_invoices(spark, out).toPandas().set_index("invoice_id")
    assert sorted(scored.index) == ["a", "c"]
    assert abs(scored.loc["a", "late_probability"] - 1 / (1 + np.exp(-(-1 + 1.0 + 0.1)))) < 1e-12
    assert invoices.rejected_invoices(spark, out).toPandas()["invoice_id"].tolist() == ["b"]


def _landed_complaint_files(spark, landing, files):
    for k in range(files):
        rows = [(str(k), "2024-01-01", "A", "Yes"), ("0", "2024-02-01", "B", "No")]
        _export(spark, rows).coalesce(1).write.parquet(str(landing / f"part{k}"))


def test_many_small_complaint_files_share_a_batch(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    _landed_complaint_files(spark, landing, 5)
    stream_complaints.load_complaints_incrementally(spark, str(landing / "*"), out, monthly=True)
    log = spark.read.parquet(f"{out}/batches").collect()
    assert [(r.rows_arrived, r.rows_loaded, r.rows_skipped) for r in log] == [(10, 5, 5)]
    assert [tuple(r) for r in stream_complaints.current_monthly(spark, out).collect()] == [("A", dt.date(2024, 1, 1), 5, 0.0)]


def test_many_small_payment_files_share_a_batch(spark, tmp_path):
    from tallyframe.sources.schemas import CITY_PAYMENTS
    from tallyframe.streaming import payments

    landing, out = tmp_path / "landing", str(tmp_path / "out")
    for k in range(4):
        row = (k, "A", f"P{k // 2}" if k < 2 else f"Q{k}", 10.0, 2024, "2024-01-01", None, None, None, "D", None, None, None, None, f"doc{k}")
        spark.createDataFrame([row], CITY_PAYMENTS).coalesce(1).write.parquet(str(landing / f"part{k}"))
    payments.flag_duplicates_incrementally(spark, str(landing / "*"), out)
    assert [r.batch_id for r in spark.read.parquet(f"{out}/payments").select("batch_id").distinct().collect()] == [0]
    flags = {r.payment_id: r.duplicate_like for r in payments.current_duplicate_flags(spark, out).collect()}
    assert flags == {0: 1, 1: 1, 2: 0, 3: 0}


def test_many_small_invoice_files_share_a_batch(spark, tmp_path):
    from tallyframe.sources.schemas import RECEIVABLE_INVOICES
    from tallyframe.streaming import invoices

    landing, out = tmp_path / "landing", tmp_path / "out"
    for k in range(4):
        row = (f"i{k}", "c", dt.date(2024, 1, 1), dt.date(2024, 2, 1), 100.0, "SMB", 30, 0.5, 1.0, 0, 1.0, 0.0, 0)
        spark.createDataFrame([row], RECEIVABLE_INVOICES).coalesce(1).write.parquet(str(landing / f"part{k}"))
    invoices.score_invoices_incrementally(spark, str(landing / "*"), str(out), {"intercept": -1.0, "prior_late_rate": 2.0}, ["prior_late_rate"])
    assert invoices.scored_invoices(spark, str(out)).count() == 4
    assert [f.name for f in (out / "_checkpoint_scored" / "commits").iterdir() if f.name.isdigit()] == ["0"]
