import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tallyframe.operators import segments as ops
from tallyframe.plans import segmentation as plans
from tallyframe.sources.schemas import SURVEY_ANSWER_COLUMNS

CENTRES = [(25, 2, 2, 2), (45, 3, 4, 3), (65, 5, 5, 4), (80, 6, 6, 5)]


def _survey(spark, rng, n_per=30):
    rows = []
    for k, centre in enumerate(CENTRES):
        for _ in range(n_per):
            fwb, save, know, horizon = (rng.normal(c, s) for c, s in zip(centre, (2, 0.2, 0.2, 0.2)))
            rows.append({"PUF_ID": len(rows), "finalwt": 0.5 + rng.random(), "FWBscore": fwb, "SAVEHABIT": save,
                         "SUBKNOWL1": know, "SCFHORIZON": horizon, "truth": k})
    pdf = pd.DataFrame(rows)
    for c in SURVEY_ANSWER_COLUMNS:
        if c not in pdf:
            pdf[c] = rng.integers(1, 5, len(pdf)).astype(float)
    pdf["sample"] = 1
    return spark.createDataFrame(pdf)


def test_special_codes_become_null(spark):
    rows = [(1, 1.0, 55.0, 6.0, 4.0), (2, 1.0, -1.0, -1.0, 8.0), (3, 1.0, -4.0, 3.0, -1.0)]
    df = spark.createDataFrame(rows, "PUF_ID bigint, finalwt double, FWBscore double, SAVEHABIT double, "
                                     "ABSORBSHOCK double")
    out = ops.survey_clean(df).orderBy("PUF_ID").toPandas()
    assert out[["FWBscore", "SAVEHABIT", "ABSORBSHOCK"]].fillna(-99).values.tolist() == [
        [55, 6, 4], [-99, -99, -99], [-99, 3, -99]]


def test_kmeans_recovers_four_groups_and_names_them(spark):
    rng = np.random.default_rng(7)
    survey = _survey(spark, rng).cache()
    complete = ops.complete_cases(ops.survey_clean(survey.drop("truth"))).cache()
    z = ops.standardized_features(complete).cache()
    labels = ops.kmeans_segments(z, seed=42)
    again = ops.kmeans_segments(z, seed=42)
    assert ops.adjusted_rand_index(labels, again).first()["ari"] == 1.0
    truth = survey.select("PUF_ID", F.col("truth").alias("segment"))
    assert ops.adjusted_rand_index(labels, truth).first()["ari"] > 0.9
    profiles = ops.segment_profiles(complete, labels)
    assert profiles.count() == 4
    names = set(r.segment_name for r in ops.segment_names(profiles).collect())
    assert names == {"vulnerable", "developing saver", "informed but inconsistent", "resilient"}


def test_ari_is_symmetric_and_label_free(spark):
    a = spark.createDataFrame([(i, i % 3) for i in range(30)], "PUF_ID long, segment int")
    b = spark.createDataFrame([(i, (i // 2) % 4) for i in range(30)], "PUF_ID long, segment int")
    b2 = b.withColumn("segment", F.col("segment") + 10)
    x = ops.adjusted_rand_index(a, b).first()["ari"]
    assert np.isclose(x, ops.adjusted_rand_index(b2, a).first()["ari"])


def test_weighted_regression_matches_numpy(spark):
    rng = np.random.default_rng(11)
    n = 400
    pdf = pd.DataFrame({c: rng.normal(size=n) + 3 for c in ops.REGRESSION_PREDICTORS})
    pdf["FWBscore"] = 50 + pdf.values @ np.arange(1, 7) + rng.normal(size=n)
    pdf["finalwt"] = rng.random(n) + 0.1
    pdf["PUF_ID"] = range(n)
    coefs, z = ops.weighted_least_squares(spark.createDataFrame(pdf))
    x = pdf[ops.REGRESSION_PREDICTORS].to_numpy()
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    xa = np.column_stack([np.ones(n), x])
    w = pdf["finalwt"].to_numpy()
    beta = np.linalg.solve(xa.T @ (xa * w[:, None]), xa.T @ (w * pdf["FWBscore"].to_numpy()))
    assert np.allclose([coefs[t] for t in ["intercept", *ops.REGRESSION_PREDICTORS]], beta)
    diag = ops.regression_diagnostics(coefs, z).first()
    yhat = xa @ beta
    y = pdf["FWBscore"].to_numpy()
    ybar = np.sum(w * y) / np.sum(w)
    r2 = 1 - np.sum(w * (y - yhat) ** 2) / np.sum(w * (y - ybar) ** 2)
    assert np.isclose(diag["r2"], r2) and diag["strongest_predictor"] == "FSscore"


def test_median_policy_fills_missing_values(spark):
    rows = [(1, 1.0, 10.0, 1.0, 1.0, 1.0), (2, 1.0, None, 2.0, 2.0, 2.0), (3, 1.0, 30.0, 3.0, 3.0, None),
            (4, 1.0, 20.0, 4.0, 4.0, 4.0)]
    df = spark.createDataFrame(rows, "PUF_ID bigint, finalwt double, FWBscore double, SAVEHABIT double, "
                                     "SUBKNOWL1 double, SCFHORIZON double")
    out = ops.complete_cases(df, policy="median").orderBy("PUF_ID").toPandas()
    assert out["FWBscore"].tolist() == [10.0, 20.0, 30.0, 20.0]
    assert out["SCFHORIZON"].tolist() == [1.0, 2.0, 2.0, 4.0]
    assert ops.complete_cases(df).count() == 2


def test_each_fit_is_as_good_as_plain_kmeans(spark):
    rng = np.random.default_rng(2)
    x = np.round(rng.normal(size=(500, 2)) * 3) / 2
    weights = rng.integers(0, 4, 500)
    z = spark.createDataFrame([(i, *map(float, p), int(w)) for i, (p, w) in enumerate(zip(x, weights, strict=True))], "PUF_ID long, z_a double, z_b double, w int")
    fits = [ops.Fit(k=2), ops.Fit(k=5, seed=3), ops.Fit(k=5, weight=1)]
    found = ops.fit_kmeans(z, fits, [F.lit(1.0), F.col("w")])
    assert found == ops.fit_kmeans(z.repartition(7), fits, [F.lit(1.0), F.col("w")])
    for fit, (centres, cost) in zip(fits, found, strict=True):
        w = weights if fit.weight else np.ones(500)
        best = np.inf
        for _ in range(40):  # plain starts from random points
            c = x[rng.choice(500, fit.k, replace=False, p=w / w.sum())]
            for _ in range(60):
                label = ((x[:, None] - c) ** 2).sum(axis=2).argmin(axis=1)
                c = np.array([np.average(x[label == i], axis=0, weights=w[label == i]) if w[label == i].sum() else c[i] for i in range(fit.k)])
            best = min(best, (((x[:, None] - c) ** 2).sum(axis=2).min(axis=1) * w).sum())
        assert len(centres) == fit.k and cost <= 1.01 * best


def test_agreement_and_resampling_equal_one_at_a_time(spark):
    rng = np.random.default_rng(8)
    survey = _survey(spark, rng).drop("truth")
    clean = ops.survey_clean(survey).cache()
    z = ops.standardized_features(ops.complete_cases(clean)).cache()
    labels = ops.kmeans_segments(z).cache()
    refits = [[[0.0] * 4, [1.0] * 4], [[-1.0] * 4, [0.0] * 4, [1.0] * 4]]
    cols = [c for c in z.columns if c.startswith("z_")]
    want = [ops.adjusted_rand_index(labels, z.select("PUF_ID", ops.nearest_centre(c, cols).alias("segment"))).first()["ari"] for c in refits]
    assert np.allclose(ops.segment_agreement(labels, z, refits), want)
    coefs, rows = ops.weighted_least_squares(clean)
    same, doubled, _ = ops.resampled_regressions(rows, [F.lit(1.0), F.lit(2.0), F.col("PUF_ID") % 3])
    assert np.allclose(list(same.values()), list(coefs.values())) and np.allclose(list(doubled.values()), list(coefs.values()))


def test_published_comparisons(spark, data_root):
    base = f"{data_root}/sf0.01"
    selection = plans.k_selection(spark, base).orderBy("k").collect()
    assert [r.k for r in selection] == list(range(2, 9))
    assert all(a.within_ss > b.within_ss and -1 <= a.silhouette <= 1 for a, b in zip(selection, selection[1:]))
    stability = {r.metric: r for r in plans.bootstrap_stability(spark, base).collect()}
    assert set(stability) == {"ari", "intercept", *ops.REGRESSION_PREDICTORS}
    assert all(r.lower_95 <= r.replicate_mean <= r.upper_95 and r.replicates == 10 for r in stability.values())
    assert 0.3 < stability["ari"].replicate_mean <= 1


def test_nearest_centres_need_no_room_for_all_distances():
    import tracemalloc

    import numpy as np

    from tallyframe.operators.segments import _nearest

    points = np.asfortranarray(np.random.default_rng(3).integers(-3, 4, (20_000, 4)) / 2.0)
    centres = np.repeat(points[:20], 2, axis=0)  # every centre twice: the first of equals wins
    tracemalloc.start()
    label, distance = _nearest(points, centres)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    wanted = ((points[:, None, :] - centres) ** 2).sum(axis=2)
    assert (label == wanted.argmin(axis=1)).all() and (distance == wanted.min(axis=1)).all()
    assert peak < wanted.nbytes
