"""Survey segmentation jobs over ``survey_responses``."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import round_half_away
from ..operators import segments as ops
from ..sources.tables import read_table

K_RANGE = range(2, 9)
BOOTSTRAP_REPLICATES, BOOTSTRAP_SEED = 10, 42


def clean_survey(spark: SparkSession, base: str) -> DataFrame:
    return ops.survey_clean(read_table(spark, base, "survey_responses"))


def survey_complete(spark: SparkSession, base: str) -> DataFrame:
    return ops.complete_cases(clean_survey(spark, base))


def standardized_survey(spark: SparkSession, base: str) -> DataFrame:
    return ops.standardized_features(survey_complete(spark, base))


def survey_segments(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    return ops.kmeans_segments(standardized_survey(spark, base).cache(), seed=seed)


def regression_coefficients(spark: SparkSession, base: str) -> DataFrame:
    coefs, _ = ops.weighted_least_squares(clean_survey(spark, base))
    return spark.createDataFrame(list(coefs.items()), "term string, coefficient double")


def regression_fit_diagnostics(spark: SparkSession, base: str) -> DataFrame:
    coefs, z = ops.weighted_least_squares(clean_survey(spark, base))
    return ops.regression_diagnostics(coefs, z)


def fitted_segments(spark: SparkSession, base: str, seed: int = 42):
    clean = clean_survey(spark, base).cache()
    complete = ops.complete_cases(clean).cache()
    z = ops.standardized_features(complete).cache()
    labels = ops.kmeans_segments(z, seed=seed).cache()
    profiles = ops.segment_profiles(complete, labels).cache()
    names = ops.segment_names(profiles)
    return clean, complete, z, labels, profiles, names


def segmentation_headline(spark: SparkSession, base: str) -> DataFrame:
    """Counts, stability over refit seeds, R squared and the well-being gap of segments."""
    return headline_of(*fitted_segments(spark, base))


def headline_of(
    clean: DataFrame, complete: DataFrame, z: DataFrame, labels: DataFrame, profiles: DataFrame, names: DataFrame
) -> DataFrame:
    """The segmentation headline of a fit at hand."""
    refits = ops.fit_kmeans(z, [ops.Fit(seed=s) for s in ops.REFIT_SEEDS])
    aris = ops.segment_agreement(labels, z, [centres for centres, _ in refits])
    coefs, rz = ops.weighted_least_squares(clean)
    diag = ops.regression_diagnostics(coefs, rz)
    named = profiles.join(names, "segment")
    ends = named.agg(
        F.max_by("segment_name", "wellbeing_order").alias("top_segment"),
        F.min_by("segment_name", "wellbeing_order").alias("bottom_segment"),
        (F.max("mean_FWBscore") - F.min("mean_FWBscore")).alias("_gap"),
        F.count(F.lit(1)).alias("segments"),
    )
    counts = clean.agg(F.count(F.lit(1)).alias("respondents")).crossJoin(
        complete.agg(F.count(F.lit(1)).alias("clustered_rows"))
    )
    mean_ari = sum(aris) / len(aris)
    return counts.crossJoin(ends).crossJoin(diag).select(
        "respondents", "clustered_rows", "segments",
        round_half_away(F.lit(mean_ari), 3).alias("stability_ari"),
        round_half_away("r2", 3).alias("weighted_r2"),
        "top_segment", "bottom_segment",
        round_half_away("_gap", 1).alias("wellbeing_gap"),
        "strongest_predictor",
    )


def k_selection(spark: SparkSession, base: str, ks=K_RANGE) -> DataFrame:
    """Within-segment sum of squares and silhouette for each candidate k."""
    from pyspark.ml.evaluation import ClusteringEvaluator
    from pyspark.ml.feature import VectorAssembler

    z = standardized_survey(spark, base).cache()
    cols = [c for c in z.columns if c.startswith("z_")]
    rows = []
    for k, (centres, cost) in zip(ks, ops.fit_kmeans(z, [ops.Fit(k=k) for k in ks]), strict=True):
        labels = z.withColumn("segment", ops.nearest_centre(centres, cols).cast("int"))
        vec = VectorAssembler(inputCols=cols, outputCol="_v").transform(labels)
        sil = ClusteringEvaluator(featuresCol="_v", predictionCol="segment").evaluate(vec)
        rows.append((k, float(cost), float(sil)))
    return spark.createDataFrame(rows, "k int, within_ss double, silhouette double")


def bootstrap_stability(
    spark: SparkSession, base: str, replicates: int = BOOTSTRAP_REPLICATES, seed: int = BOOTSTRAP_SEED
) -> DataFrame:
    """Poisson-bootstrap intervals for segment agreement (ARI) and regression coefficients.

    Each replicate weights every respondent by a hashed Poisson(1) count, which resamples with
    replacement without moving rows. Segments and regressions of all replicates are fitted
    together, each with its own column of weights.
    """
    *_, z, labels, _, _ = fitted_segments(spark, base)
    base_coefs, rows_used = ops.weighted_least_squares(clean_survey(spark, base))
    weights = [_poisson_weight(seed, b) for b in range(replicates)]
    refits = ops.fit_kmeans(z, [ops.Fit(seed=seed + b, weight=b) for b in range(replicates)], weights)
    stats: dict[str, list[float]] = {"ari": ops.segment_agreement(labels, z, [centres for centres, _ in refits])}
    resampled = ops.resampled_regressions(rows_used, weights)
    stats |= {term: [coefs[term] for coefs in resampled] for term in base_coefs}
    full = {"ari": 1.0, **base_coefs}
    rows = []
    for metric, values in stats.items():
        arr = sorted(values)
        rows.append((metric, float(full[metric]), float(sum(arr) / len(arr)),
                     _percentile(arr, 0.025), _percentile(arr, 0.975), len(arr)))
    return spark.createDataFrame(
        rows, "metric string, estimate double, replicate_mean double, lower_95 double, upper_95 double, replicates int"
    )


def _percentile(sorted_values: list[float], q: float) -> float:
    pos = q * (len(sorted_values) - 1)
    lo = int(pos)
    hi = min(lo + 1, len(sorted_values) - 1)
    return float(sorted_values[lo] + (pos - lo) * (sorted_values[hi] - sorted_values[lo]))


def _poisson_weight(seed: int, replicate: int) -> F.Column:
    """Poisson(1) draw by inverse CDF of a hashed uniform of (seed, replicate, id)."""
    bits = F.xxhash64(F.lit(seed), F.lit(replicate), F.col(ops.ID)).bitwiseAND(F.lit((1 << 53) - 1))
    u = bits.cast("double") / F.lit(float(1 << 53))
    cdf, p, k = [], math.exp(-1.0), 0
    total = 0.0
    while total < 1 - 1e-12 and k < 20:
        total += p
        cdf.append(total)
        k += 1
        p = p / k
    draw = F.lit(len(cdf))
    for k in reversed(range(len(cdf))):
        draw = F.when(u < F.lit(cdf[k]), F.lit(k)).otherwise(draw)
    return draw.cast("double")


def named_respondents(labels: DataFrame, names: DataFrame) -> DataFrame:
    """Each respondent with the name of its segment."""
    return labels.join(names, "segment").select(ops.ID, F.col("segment_name").alias("segment"))
