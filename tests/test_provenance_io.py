import pytest
from pyspark.sql import functions as F

from tallyframe.sources import provenance


def test_digest_ignores_order_and_sees_changes(spark):
    df = spark.createDataFrame([(1, 10.0, "a"), (2, None, "b"), (2, None, "b")], "id int, v double, s string")
    d1 = provenance.content_digest(df).first()
    d2 = provenance.content_digest(df.orderBy(F.desc("id")).repartition(3)).first()
    assert d1 == d2 and d1["rows"] == 3 and len(d1["sha256"]) == 64
    changed = provenance.content_digest(df.withColumn("v", F.when(F.col("id") == 1, 999.0).otherwise(F.col("v"))))
    assert changed.first()["sha256"] != d1["sha256"]
    fewer = provenance.content_digest(df.dropDuplicates())
    assert fewer.first()["sha256"] != d1["sha256"]


def test_reconcile_reports_each_violation(spark):
    actual = spark.createDataFrame([("a", "u", 3, None, "x" * 64), ("b", "u", 5, None, "y" * 64)],
                                   provenance.MANIFEST_SCHEMA)
    declared = spark.createDataFrame(
        [("a", "u", 4, None, "x" * 64), ("b", "u", 5, None, "0" * 64), ("c", "u", 1, None, "z" * 64),
         ("d", None, 1, None, "z" * 64)], provenance.MANIFEST_SCHEMA)
    out = {(r.dataset, r.reason) for r in provenance.reconcile(declared, actual).collect()}
    assert out == {("a", "row count mismatch"), ("b", "digest mismatch"), ("c", "missing dataset"),
                   ("d", "missing dataset"), ("d", "missing manifest key")}
    assert provenance.reconcile(actual, actual).count() == 0


def test_finite_gate(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (float("inf"),)], "x double")
    row = provenance.finite_report(df).first()
    assert row["non_finite"] == 2 and row["nulls"] == 1
    with pytest.raises(ValueError):
        provenance.assert_publishable(df)
    with pytest.raises(ValueError):
        provenance.assert_publishable(df.limit(0))
    provenance.assert_publishable(df.where(F.col("x") == 1.0))


def test_file_digests_match_hashlib(spark, tmp_path):
    import hashlib

    (tmp_path / "d").mkdir()
    (tmp_path / "d" / "a.txt").write_bytes(b"id,value\n1,10\n")
    out = provenance.file_digests(spark, str(tmp_path / "d")).first()
    assert out["sha256"] == hashlib.sha256(b"id,value\n1,10\n").hexdigest() and out["bytes"] == 14


def test_nested_numbers_are_checked_before_publishing(spark, tmp_path):
    schema = "id int, x double, m map<string, struct<amounts: array<double>, note: string>>"
    clean = [(1, 1.0, {"a": ([1.0, None], None), "b": (None, "n")}), (2, None, None), (3, 2.0, {"a": None})]
    bad = [(4, float("nan"), {"a": ([float("inf"), 1.0, float("-inf")], "n")})]
    assert provenance.non_finite_paths(spark.createDataFrame(clean, schema), ["id"]).count() == 0
    found = provenance.non_finite_paths(spark.createDataFrame(clean + bad, schema), ["id"]).collect()
    assert sorted(map(tuple, found)) == [(4, "m.a.amounts", 2), (4, "x", 1)]
    with pytest.raises(ValueError, match="m.a.amounts"):
        provenance.publish_records(spark.createDataFrame(bad, schema), f"{tmp_path}/bad")
    assert not (tmp_path / "bad").exists()
    provenance.publish_records(spark.createDataFrame(clean, schema), f"{tmp_path}/good")
    assert spark.read.json(f"{tmp_path}/good").count() == 3
