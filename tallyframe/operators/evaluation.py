"""Ranking and calibration metrics of scored rows, computed without collecting them.

Inputs have a probability column ``p``, a 0/1 label ``y`` and, where needed, a
1-based ``score_rank`` (riskiest first). Metrics that walk the score order run
on one row per distinct score with global running sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import round_half_away
from ..functions.ranking import exact_quantiles, ordered_totals

TOP_FRACTION = 0.1
SHARE_FLOOR = 0.0001


def risk_deciles(scored: DataFrame) -> DataFrame:
    """Decile 1 is the riskiest: bin = max(1, ceil(10 (a - 1) / (n - 1))), a = n + 1 - rank.

    The ceiling is taken in integer arithmetic, so bin edges that fall exactly on
    a rank are never moved by rounding.
    """
    n = scored.agg(F.count(F.lit(1)).alias("_n"))
    out = scored.crossJoin(F.broadcast(n)).withColumns(
        {
            "_num": F.lit(10) * (F.col("_n") - F.col("score_rank")),
            "_den": F.col("_n") - F.lit(1),
        }
    )
    bin_ = F.greatest(F.lit(1), F.expr("(_num + _den - 1) div _den"))
    decile = F.when(F.col("_n") == 1, F.lit(1)).otherwise(F.lit(11) - bin_)
    return out.withColumn("risk_decile", decile.cast("int")).drop("_n", "_num", "_den")


def top_fraction_lift(scored: DataFrame, rank_col: str = "score_rank", fraction: float = TOP_FRACTION) -> DataFrame:
    """Lift and late-amount capture of the top max(1, floor(f n)) ranks."""
    n = scored.agg(F.count(F.lit(1)).alias("_n"))
    with_n = scored.crossJoin(F.broadcast(n))
    m = F.greatest(F.lit(1), F.floor(F.lit(fraction) * F.col("_n"))).cast("bigint")
    top = F.col(rank_col) <= m
    late = F.col("late_30") == 1
    out = with_n.agg(
        F.max(m).alias("top_rows"),
        F.avg(F.col("late_30").cast("double")).alias("prevalence"),
        (F.sum(F.when(top, F.col("late_30")).otherwise(0)) / F.max(m)).alias("top_late_rate"),
        F.sum(F.when(top & late, F.col("amount")).otherwise(0.0)).alias("_top_late_amt"),
        F.sum(F.when(late, F.col("amount")).otherwise(0.0)).alias("_late_amt"),
        F.sum(F.when(late, 1).otherwise(0)).alias("_late_rows"),
    )
    return out.select(
        "top_rows", "prevalence", "top_late_rate",
        F.when(F.col("prevalence") == 0, F.lit(None)).otherwise(F.col("top_late_rate") / F.col("prevalence")).alias("lift"),
        F.when(F.col("_late_rows") == 0, F.lit(0.0)).otherwise(F.col("_top_late_amt") / F.col("_late_amt")).alias(
            "late_amount_capture"
        ),
    )


def _score_counts(scored: DataFrame) -> DataFrame:
    return scored.groupBy("late_probability").agg(
        F.sum(F.col("late_30")).cast("bigint").alias("_pos"),
        F.sum(F.lit(1) - F.col("late_30")).cast("bigint").alias("_neg"),
    )


def roc_auc(scored: DataFrame) -> DataFrame:
    """Exact ROC AUC with tied scores counted half."""
    counts = _score_counts(scored)
    walked = ordered_totals(
        counts, [F.col("late_probability").asc()], row_number=None, running={"_neg_cum": F.col("_neg")}
    )
    out = walked.agg(
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_neg_cum") - F.col("_neg") + F.col("_neg") / F.lit(2.0))).alias("_u"),
    )
    auc = F.when((F.col("positives") == 0) | (F.col("negatives") == 0), F.lit(None)).otherwise(
        F.col("_u") / (F.col("positives").cast("double") * F.col("negatives"))
    )
    return out.select(
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
        auc.alias("roc_auc"),
    )


def average_precision(scored: DataFrame) -> DataFrame:
    """Step sum over distinct thresholds, descending, of recall gain times precision."""
    counts = _score_counts(scored)
    walked = ordered_totals(
        counts, [F.col("late_probability").desc()], row_number=None,
        running={"_pos_cum": F.col("_pos"), "_all_cum": F.col("_pos") + F.col("_neg")},
    )
    out = walked.agg(
        F.sum("_pos").alias("_p"),
        F.sum(F.col("_pos") * F.col("_pos_cum") / F.col("_all_cum")).alias("_s"),
    )
    return out.select(
        F.when(F.coalesce(F.col("_p"), F.lit(0)) == 0, F.lit(None)).otherwise(F.col("_s") / F.col("_p")).alias(
            "average_precision"
        )
    )


def brier_score(scored: DataFrame) -> DataFrame:
    err = F.pow(F.col("late_probability") - F.col("late_30"), 2)
    return scored.agg(F.count(F.lit(1)).alias("rows"), F.avg(err).alias("brier"))


def gain_curve(scored: DataFrame) -> DataFrame:
    """Share of invoices reviewed against share of late invoices captured, by rank."""
    totals = scored.agg(F.count(F.lit(1)).alias("_n"), F.sum("late_30").alias("_late"))
    walked = ordered_totals(
        scored.select("score_rank", "late_30"), [F.col("score_rank").asc()], row_number=None,
        running={"_cum": F.col("late_30")},
    )
    out = walked.crossJoin(F.broadcast(totals))
    return out.select(
        "score_rank",
        (F.col("score_rank") / F.col("_n")).alias("population_share"),
        (F.col("_cum") / F.greatest(F.col("_late"), F.lit(1))).alias("captured_late_share"),
    )


def quantile_edges(scored: DataFrame, quantiles: list[float], value: str = "late_probability") -> list[float]:
    """Exact quantiles of a column (linear interpolation), returned to the driver."""
    names = {f"q{i}": q for i, q in enumerate(quantiles)}
    row = exact_quantiles(scored, value, names).first()
    return [row[name] for name in names]


def calibration_table(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Mean predicted against observed rate in right-closed quantile bins of the score."""
    edges = quantile_edges(scored, [i / bins for i in range(bins + 1)])
    distinct = sorted(set(edges))
    inner = distinct[1:-1]
    bin_ = F.lit(1)
    for e in inner:
        bin_ = bin_ + (F.col("late_probability") > F.lit(e)).cast("int")
    out = scored.withColumn("bin", bin_.cast("int")).groupBy("bin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("late_probability").alias("mean_predicted"),
        F.avg(F.col("late_30").cast("double")).alias("observed_rate"),
    )
    edge_of = F.array(*[F.lit(e) for e in distinct])
    last = len(distinct)
    return out.select(
        "bin", "rows", "mean_predicted", "observed_rate",
        F.element_at(edge_of, F.col("bin")).alias("lower_edge"),
        F.element_at(edge_of, F.least(F.col("bin") + F.lit(1), F.lit(last))).alias("upper_edge"),
    )


def backtest_summary(split: DataFrame, scored: DataFrame) -> DataFrame:
    """One-row headline of a backtest: sizes, cutoff, late rate, lift, capture, ranking metrics."""
    sizes = split.agg(
        F.sum((F.col("split") == "train").cast("int")).cast("bigint").alias("train_rows"),
        F.sum((F.col("split") == "test").cast("int")).cast("bigint").alias("test_rows"),
        F.max("cutoff_date").alias("test_start"),
    )
    lift = top_fraction_lift(scored)
    row = (
        sizes.crossJoin(lift).crossJoin(roc_auc(scored)).crossJoin(average_precision(scored))
        .crossJoin(brier_score(scored))
    )
    return row.select(
        "train_rows", "test_rows", "test_start",
        round_half_away(F.lit(100.0) * F.col("prevalence"), 2).alias("test_late_rate_pct"),
        round_half_away("lift", 2).alias("top_decile_lift"),
        round_half_away(F.lit(100.0) * F.col("late_amount_capture"), 2).alias("top_decile_late_amount_pct"),
        round_half_away("roc_auc", 3).alias("roc_auc"),
        round_half_away("average_precision", 3).alias("pr_auc"),
        round_half_away("brier", 3).alias("brier"),
    )


def daily_top_expected_loss(scored: DataFrame, per_day: int = 20) -> DataFrame:
    """The ``per_day`` highest expected late amounts per invoice date."""
    from pyspark.sql import Window

    rows = scored.withColumn("expected_late_amount", F.col("late_probability") * F.col("amount"))
    w = Window.partitionBy("invoice_date").orderBy(F.col("expected_late_amount").desc(), F.col("invoice_id").asc())
    ranked = rows.withColumn("day_rank", F.row_number().over(w)).where(F.col("day_rank") <= per_day)
    return ranked.select(
        "invoice_date", F.col("day_rank").cast("int").alias("day_rank"), "invoice_id", "amount",
        "late_probability", "expected_late_amount",
    )


def population_stability(train_p: DataFrame, test_p: DataFrame, bins: int = 10) -> DataFrame:
    """PSI per test month of ``late_probability`` against training-quantile bins."""
    edges = quantile_edges(train_p, [i / bins for i in range(1, bins)])
    bin_ = F.lit(1)
    for e in edges:
        bin_ = bin_ + (F.col("late_probability") > F.lit(e)).cast("int")
    all_bins = train_p.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    n_train = train_p.agg(F.count(F.lit(1)).alias("_nt"))
    expected = (
        all_bins.join(train_p.withColumn("bin", bin_.cast("int")).groupBy("bin").count(), "bin", "left")
        .crossJoin(n_train)
        .select("bin", F.greatest(F.coalesce(F.col("count"), F.lit(0)) / F.col("_nt"), F.lit(SHARE_FLOOR)).alias("_e"))
    )
    monthly = test_p.withColumns({"bin": bin_.cast("int"), "month": F.trunc("invoice_date", "month")})
    month_rows = monthly.groupBy("month").agg(F.count(F.lit(1)).alias("rows"))
    per_bin = monthly.groupBy("month", "bin").agg(F.count(F.lit(1)).alias("_c"))
    grid = month_rows.crossJoin(F.broadcast(expected)).join(per_bin, ["month", "bin"], "left")
    t = F.greatest(F.coalesce(F.col("_c"), F.lit(0)) / F.col("rows"), F.lit(SHARE_FLOOR))
    psi = grid.groupBy("month", "rows").agg(F.sum((t - F.col("_e")) * F.log(t / F.col("_e"))).alias("psi"))
    return psi.select("month", "rows", "psi")


def policy_lift(rows: DataFrame, policies: dict[str, str], fraction: float = TOP_FRACTION) -> DataFrame:
    """Top-fraction lift and capture when ranking ``rows`` by each policy's column.

    Each ranking is descending with ties to the smaller invoice_id.
    """
    out = None
    for policy, column in policies.items():
        ranked = ordered_totals(
            rows.select("invoice_id", "late_30", "amount", column),
            [F.col(column).desc(), F.col("invoice_id").asc()], row_number="_policy_rank",
        )
        lift = top_fraction_lift(ranked, "_policy_rank", fraction).select(
            F.lit(policy).alias("policy"), "top_rows", "lift", "late_amount_capture"
        )
        out = lift if out is None else out.unionByName(lift)
    return out
