import datetime as dt

from pyspark.sql import functions as F

from tallyframe.operators import audit as ops
from tallyframe.operators import spend_patterns as patterns
from tallyframe.plans import spend_audit

COLS = ("payment_id bigint, agency string, payee_name string, check_amount double, fiscal_year int, "
        "issue_date string, industry string, spending_category string, contract_id string, department string, "
        "expense_category string, budget_code string, sub_vendor string, associated_prime_vendor string, "
        "document_id string")

BASE = [
    ("A", "Vendor 1", 1000.0, None), ("A", "Vendor 1", 1000.0, None), ("A", "Vendor 2", 1250.0, "C2"),
    ("B", "V3", 900.0, "C3"), ("B", "V4", 1100.0, "C4"), ("B", "V5", 1050.0, "C5"),
]


def _payments(spark, rows):
    out = [(i, a, p, amt, 2024, d, None, cat, c, "D", exp, None, None, None, f"doc{i}")
           for i, (a, p, amt, c, d, cat, exp) in enumerate(rows)]
    return ops.payments_clean(spark.createDataFrame(out, COLS))


def _fixture(spark, copies=20):
    rows = [(a, p, amt, c, "2024-01-02", "Contracts", "General") for _ in range(copies) for a, p, amt, c in BASE]
    return _payments(spark, rows)


def test_rule_counts_on_repeated_fixture(spark):
    flags = ops.rule_flags(_fixture(spark)).agg(*[F.sum(c).alias(c) for c in ops.FLAG_COLUMNS]).first()
    assert flags["duplicate_like"] == 120 and flags["missing_contract"] == 40
    assert flags["round_amount"] == 0 and flags["category_outlier"] == 0


def test_round_amount_edges_and_empty_contract_tokens(spark):
    rows = [("A", "P", amt, cid, "2024-01-02", "CONTRACTS ", "General")
            for amt, cid in [(20000.0, " N/A "), (19999.995, "n/a"), (20000.004, "<NA>"), (-10000.0, "x")]]
    out = ops.rule_flags(_payments(spark, rows)).orderBy("payment_id").toPandas()
    assert out["round_amount"].tolist() == [1, 0, 1, 0]
    assert out["missing_contract"].tolist() == [1, 0, 1, 0]


def test_clean_drops_incomplete_rows(spark):
    rows = [("A", "P", 1.0, None, "2024-01-02", None, None), (None, "P", 1.0, None, "2024-01-02", None, None),
            ("A", "P", float("nan"), None, "2024-01-02", None, None), ("A", "P", 1.0, None, "2024-13-02", None, None)]
    assert _payments(spark, rows).count() == 1


def test_category_outlier_flags_a_large_amount(spark):
    rows = [("A", f"P{i}", 100.0 + i, "c", "2024-01-02", "x", "General") for i in range(50)]
    rows.append(("A", "BIG", 1e7, "c", "2024-01-02", "x", "General"))
    out = ops.category_outliers(_payments(spark, rows)).toPandas()
    assert out.sort_values("robust_z").iloc[-1]["category_outlier"] == 1
    assert out["category_outlier"].sum() == 1


def test_evidence_score_bounds_and_queue(spark):
    flags = ops.rule_flags(_fixture(spark)).cache()
    anomaly = flags.select("payment_id", F.col("check_amount").alias("anomaly_score"))
    scores = ops.evidence_scores(flags, anomaly)
    s = scores.agg(F.min("evidence_score"), F.max("evidence_score")).first()
    assert 0 <= s[0] <= s[1] <= 100
    queue = ops.review_queue(flags, scores, size=10).toPandas()
    assert queue["queue_rank"].tolist() == list(range(1, 11))


def test_seeded_sample_is_exact_and_repeatable(spark):
    df = spark.range(1000).withColumnRenamed("id", "payment_id")
    a = ops.seeded_sample(df, 100, 42).toPandas()["payment_id"].tolist()
    b = ops.seeded_sample(df.repartition(7), 100, 42).toPandas()["payment_id"].tolist()
    c = ops.seeded_sample(df, 100, 43).toPandas()["payment_id"].tolist()
    assert len(a) == 100 and sorted(a) == sorted(b) and sorted(a) != sorted(c)
    assert ops.seeded_sample(df, 5000, 1).count() == 1000


def test_injection_recall_on_fixture(spark):
    from tallyframe.plans.spend_audit import recall_of_injected

    out = recall_of_injected(_fixture(spark), injections=12, seed=17).first()
    assert out["injected"] == 12 and out["recall"] >= 0.5


def test_split_purchases_and_rolling_frequency(spark):
    rows = [("A", "P", 3000.0, "c", d, "x", "General") for d in ["2024-01-01", "2024-01-05", "2024-01-20"]]
    pay = _payments(spark, rows)
    split = patterns.split_purchases(pay).toPandas()
    assert split["payment_id"].tolist() == [1] and split["window_amount"].tolist() == [6000.0]
    freq = patterns.rolling_payee_frequency(pay).orderBy("payment_id").toPandas()
    assert freq["prior_7"].tolist() == [0, 1, 0] and freq["prior_30"].tolist() == [0, 1, 2]


def test_near_duplicate_names_match_brute_force(spark):
    # made-up payee names for the test
    names = ["ACME SUPPLY CO", "ACME SUPPLY CO.", "ACME SUPPLY INC", "ACNE SUPPLY CO", "BOLT WORKS LLC",
             "BOLT WORKS LTD", "acme supply co", "ZENITH PARTNERS", "ZENITH PARTNER", "SHORT"]
    rows = [("A", n, 1.0, "c", "2024-01-02", "x", "General") for n in names]
    out = patterns.near_duplicate_payees(_payments(spark, rows)).toPandas()
    got = {(a, b, d) for a, b, d in zip(out.name_a, out.name_b, out.distance)}

    def lev(a, b):
        prev = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            cur = [i]
            for j, cb in enumerate(b, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
            prev = cur
        return prev[-1]

    norm = sorted({" ".join(n.upper().split()) for n in names})
    want = {(a, b, lev(a, b)) for a in norm for b in norm
            if a < b and len(a) >= 8 and len(b) >= 8 and 1 <= lev(a, b) <= 2}
    want |= {("ACME SUPPLY CO", "ACME SUPPLY CO", 0)}
    assert got == want


def test_issue_dates_are_parsed(spark):
    rows = [("A", "P", 1.0, None, "2024-02-29", None, None)]
    assert _payments(spark, rows).first()["issue_date"] == dt.date(2024, 2, 29)


def test_hot_payee_matches_brute_force(spark):
    # one payee holds a third of the rows
    rows = []
    for i in range(90):
        payee = "HOT" if i % 3 == 0 else f"P{i % 7}"
        rows.append(("A", payee, float(100 + (i % 4)), "c", f"2024-01-{1 + i % 9:02d}", "x", "General"))
    pay = _payments(spark, rows).cache()
    dup = ops.duplicate_flags(pay).toPandas().set_index("payment_id")["duplicate_like"]
    freq = patterns.rolling_payee_frequency(pay).toPandas().set_index("payment_id")
    pdf = pay.toPandas()
    for _, r in pdf.iterrows():
        same = pdf[(pdf.agency == r.agency) & (pdf.payee_name == r.payee_name) & (pdf.check_amount == r.check_amount)
                   & (pdf.issue_date == r.issue_date)]
        assert dup[r.payment_id] == int(len(same) > 1)
        gap = (r.issue_date - pdf[pdf.payee_name == r.payee_name].issue_date).map(lambda d: d.days)
        assert freq.loc[r.payment_id, "prior_7"] == ((gap >= 1) & (gap <= 7)).sum()


def test_scoring_plans_from_kept_rows(spark):
    """A second scoring of the same payments would otherwise plan everything before it once more."""
    flags, anomaly = spend_audit.forest_scores(_fixture(spark, copies=3), n_trees=4)
    scores = ops.evidence_scores(flags, anomaly)
    for df in (flags, anomaly, scores):
        assert len(df._jdf.queryExecution().analyzed().toString().splitlines()) < 100
    assert scores.count() == flags.count() == 18


def test_duplicates_match_missing_values_and_every_key(spark):
    rows = [(1, "A", "P", 5.0, None), (2, "A", "P", 5.0, None), (3, "A", "P", 5.0, "x"), (4, "A", "P", None, None), (5, "B", "P", 5.0, None)]
    df = spark.createDataFrame(rows, "payment_id int, agency string, payee_name string, check_amount double, issue_date string")
    got = {r["payment_id"]: r["duplicate_like"] for r in ops.duplicate_flags(df).collect()}
    assert got == {1: 1, 2: 1, 3: 0, 4: 0, 5: 0}
