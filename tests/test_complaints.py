import datetime as dt

import pytest
from pyspark.sql import functions as F
from tallyframe.operators.complaint_patterns import mix_adjusted_untimely
from tallyframe.plans import complaint_risk
from tallyframe.sources.tables import TABLE_ORDER


def _raw(spark, rows):
    cols = ["Complaint ID", "Date received", "Product", "Issue", "Company", "State", "Timely response?",
            "Consumer disputed?"]
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in cols))
    return df.withColumn(TABLE_ORDER, F.struct(F.lit("f").alias("file"), F.monotonically_increasing_id().alias("row")))


def test_quality_history_has_one_entry_for_each_run(spark, data_root, tmp_path):
    base, history = f"{data_root}/sf0.001", str(tmp_path / "history")
    first = complaint_risk.complaint_quality(spark, base, history, "monday").collect()
    complaint_risk.complaint_quality(spark, base, history, "123")
    runs = complaint_risk.complaint_quality_history(spark, history)
    before = {r.run_id: r.run_at for r in runs.select("run_id", "run_at").distinct().collect()}
    assert set(before) == {"monday", "123"} and before["monday"] < before["123"]
    complaint_risk.complaint_quality(spark, base, history, "123")  # the same run, tried again
    runs = complaint_risk.complaint_quality_history(spark, history)
    assert runs.count() == 2 * len(first) and runs.select("run_id", "run_at").distinct().count() == 2
    assert sorted(first) == sorted(runs.where("run_id = 'monday'").select(*first[0].__fields__).collect())


def test_late_answers_against_the_product_mix(spark):
    # Loans are late in 2 of 4 complaints, complaints without a product in 1 of 2, cards never.
    rows = [("A", "loan", 0), ("A", "loan", 0), ("A", None, 1), ("B", "loan", 1), ("B", "loan", 1), ("B", None, 0), ("B", "card", 1), ("C", "card", 1)]
    got = mix_adjusted_untimely(spark.createDataFrame(rows, "company string, product string, timely_response int")).orderBy("company").collect()
    assert [tuple(r) for r in got] == [("A", 3, 2, 1.5, pytest.approx(4 / 3)), ("B", 4, 1, 1.5, pytest.approx(2 / 3)), ("C", 1, 0, 0.0, None)]
