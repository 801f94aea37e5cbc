"""Spend audit: rule flags, features and an explainable review queue for payments.

Flags that compare a payment with others (duplicates, frequencies, category
medians) are computed by aggregating to the comparison key first and joining
the small result back, never by a window over a key that may hold a third of
the table. Medians are exact and come from the distributed rank helper.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import log1p_clipped, strip_ws
from ..functions.ranking import average_rank_pct, average_rank_pcts, narrowed_quantiles, ordered_totals
from ..functions.sizing import broadcast_if_small
from ..session import settle

DUPLICATE_KEYS = ["agency", "payee_name", "check_amount", "issue_date"]
FLAG_COLUMNS = ["duplicate_like", "missing_contract", "round_amount", "category_outlier"]
# Contract ids that mean "no contract" once trimmed (case-sensitive).
EMPTY_CONTRACT_IDS = ["", "N/A", "None", "<NA>"]
ROUND_UNIT, ROUND_TOLERANCE = 10_000.0, 0.01
# Robust z: 0.6745 scales a MAD to a normal deviation; 3.5 is the cut.
ROBUST_Z_SCALE, ROBUST_Z_CUT = 0.6745, 3.5
UNKNOWN_CATEGORY = "Unknown"
# Evidence score weights: anomaly percentile, rule hits (capped at 3), amount percentile.
ANOMALY_WEIGHT, RULE_WEIGHT, AMOUNT_WEIGHT, RULE_CAP = 45.0, 35.0, 20.0, 3
REVIEW_QUEUE_SIZE = 250
INJECTION_MULTIPLIER = 75.0

PAYMENT_COLUMNS = [
    "payment_id", "agency", "payee_name", "check_amount", "fiscal_year", "issue_date",
    "industry", "spending_category", "contract_id", "department", "expense_category",
    "budget_code", "sub_vendor", "associated_prime_vendor", "document_id",
]


def parse_issue_date(text: F.Column) -> F.Column:
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def coerce_payments(raw: DataFrame) -> DataFrame:
    """Type the raw extract: a date for issue_date, NaN amounts as null."""
    amount = F.col("check_amount").cast("double")
    return raw.withColumns(
        {
            "issue_date": parse_issue_date(F.col("issue_date").cast("string")),
            "check_amount": F.when(F.isnan(amount), F.lit(None)).otherwise(amount),
        }
    )


def payments_clean(raw: DataFrame) -> DataFrame:
    """Typed payments that have an agency, payee, numeric amount and valid date."""
    typed = raw.withColumn("issue_date", parse_issue_date(F.col("issue_date").cast("string")))
    keep = (
        F.col("agency").isNotNull() & F.col("payee_name").isNotNull()
        & F.col("check_amount").isNotNull() & ~F.isnan("check_amount")
        & F.col("issue_date").isNotNull()
    )
    return typed.where(keep).select(*[c for c in PAYMENT_COLUMNS if c in raw.columns])


def with_duplicate_flag(payments: DataFrame) -> DataFrame:
    """Add duplicate_like: 1 when another payment has the same four keys."""
    repeated = payments.groupBy(*DUPLICATE_KEYS).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    p, g = payments.alias("p"), repeated.alias("g")
    # Amounts come first: they tell most payments apart, so a sort rarely compares the texts.
    keys = sorted(DUPLICATE_KEYS, key=lambda k: k != "check_amount")
    cond = reduce(and_, [F.col(f"p.{k}").eqNullSafe(F.col(f"g.{k}")) for k in keys])
    return p.join(g, cond, "left").select("p.*", F.col("g._n").isNotNull().cast("int").alias("duplicate_like"))


def duplicate_flags(payments: DataFrame) -> DataFrame:
    """payment_id and duplicate_like of every payment."""
    return with_duplicate_flag(payments.select("payment_id", *DUPLICATE_KEYS)).select("payment_id", "duplicate_like")


def missing_contract_flag() -> F.Column:
    category = F.lower(F.col("spending_category")).contains("contract")
    empty = F.col("contract_id").isNull() | strip_ws("contract_id").isin(EMPTY_CONTRACT_IDS)
    return F.coalesce(category & empty, F.lit(False)).cast("int")


def round_amount_flag() -> F.Column:
    amount = F.col("check_amount")
    hit = (amount >= ROUND_UNIT) & (F.pmod(amount, F.lit(ROUND_UNIT)) <= ROUND_TOLERANCE)
    return F.coalesce(hit, F.lit(False)).cast("int")


_ALL = "_all_payments"


def _category_statistics(payments: DataFrame) -> DataFrame:
    """Centre and scale of the log amounts of each category, one row a category.

    Each payment is counted twice, under its category and under an all-payments
    group, so one median pass and one MAD pass give the category and the
    fallback statistics together.
    """
    x = payments.select(_category().alias("_cat"), log1p_clipped("check_amount").alias("_x")).cache()
    both = x.select(
        "_x",
        F.explode(F.array(F.struct(F.lit(False).alias("_global"), F.col("_cat").alias("_grp")),
                          F.struct(F.lit(True).alias("_global"), F.lit(_ALL).alias("_grp")))).alias("_g"),
    ).select("_x", "_g._global", "_g._grp")
    med = settle(narrowed_quantiles(both, "_x", {"_med": 0.5}, by=["_global", "_grp"]).select("_global", "_grp", "_med"))
    dev = both.join(broadcast_if_small(med), ["_global", "_grp"]).withColumn("_dev", F.abs(F.col("_x") - F.col("_med")))
    mad = narrowed_quantiles(dev, "_dev", {"_mad": 0.5}, by=["_global", "_grp"]).select("_global", "_grp", "_mad")
    stats = med.join(mad, ["_global", "_grp"])
    cat = stats.where(~F.col("_global")).select(F.col("_grp").alias("_cat"), "_med", "_mad")
    glob = stats.where(F.col("_global")).select(F.col("_med").alias("_gmed"), F.col("_mad").alias("_gmad"))
    stats = cat.crossJoin(F.broadcast(glob))  # one row
    use_global = F.col("_mad") == 0
    centre = F.when(use_global, F.col("_gmed")).otherwise(F.col("_med"))
    scale = F.when(use_global, F.when(F.col("_gmad") == 0, F.lit(1.0)).otherwise(F.col("_gmad"))).otherwise(
        F.col("_mad")
    )
    stats = settle(stats.select("_cat", centre.alias("_centre"), scale.alias("_scale")))
    x.unpersist()
    return stats


def _category() -> F.Column:
    return F.coalesce("expense_category", F.lit(UNKNOWN_CATEGORY))


def with_category_outlier(payments: DataFrame) -> DataFrame:
    """Add robust_z and category_outlier from category medians of log amounts."""
    stats = broadcast_if_small(_category_statistics(payments))
    z = F.lit(ROBUST_Z_SCALE) * (log1p_clipped("check_amount") - F.col("_centre")) / F.col("_scale")
    out = payments.join(stats, _category() == F.col("_cat"), "left").withColumn("robust_z", z)
    flag = F.coalesce(F.col("robust_z") > ROBUST_Z_CUT, F.lit(False)).cast("int")
    return out.withColumn("category_outlier", flag).drop("_cat", "_centre", "_scale")


def category_outliers(payments: DataFrame) -> DataFrame:
    """payment_id, robust_z and category_outlier of every payment."""
    narrow = payments.select("payment_id", "expense_category", "check_amount")
    return with_category_outlier(narrow).select("payment_id", "robust_z", "category_outlier")


def rule_flags(payments: DataFrame) -> DataFrame:
    """All four audit flags per payment, with the payment's own columns."""
    flagged = payments.withColumns(
        {"missing_contract": missing_contract_flag(), "round_amount": round_amount_flag()}
    )
    return with_duplicate_flag(with_category_outlier(flagged).drop("robust_z")).select(*flagged.columns, "duplicate_like", "category_outlier")


def anomaly_features(flags: DataFrame) -> DataFrame:
    """Seven numeric features per payment for unsupervised scoring."""
    out = flags
    for key in ("payee_name", "agency"):
        counts = flags.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(f"_{key}")).agg(F.count(F.lit(1)).alias(f"_{key}_n"))
        out = out.join(broadcast_if_small(counts.cache()), F.col(key) == F.col(f"_{key}"), "left")
    frequency = lambda key: F.log1p(F.coalesce(f"_{key}_n", F.lit(0)))
    return out.select(
        "payment_id", F.coalesce(log1p_clipped("check_amount"), F.lit(0.0)).alias("amount_log"),
        frequency("payee_name").alias("payee_log_frequency"), frequency("agency").alias("agency_log_frequency"),
        *[F.col(c).cast("double").alias(c) for c in FLAG_COLUMNS],
    )


def amount_percentile(payments: DataFrame) -> DataFrame:
    """payment_id and amount_pct: average-rank percentile of max(amount, 0)."""
    v = payments.select(
        "payment_id",
        F.when(F.col("check_amount") < 0, F.lit(0.0)).otherwise(F.col("check_amount")).alias("_v"),
    )
    return average_rank_pct(v, "_v", "amount_pct").select("payment_id", "amount_pct")


def evidence_scores(flags: DataFrame, anomaly: DataFrame) -> DataFrame:
    """Blend anomaly percentile, rule hits and amount percentile into a 0-100 score.

    ``anomaly`` has payment_id and anomaly_score (higher is stranger).
    """
    rules = flags.select("payment_id", "check_amount", sum(F.col(c) for c in FLAG_COLUMNS).cast("int").alias("rule_count"))
    both = settle(rules.join(anomaly.select("payment_id", "anomaly_score"), "payment_id"))
    clipped = F.when(F.col("check_amount") < 0, F.lit(0.0)).otherwise(F.col("check_amount"))
    out = average_rank_pcts(both, {"anomaly_pct": F.col("anomaly_score"), "amount_pct": clipped})
    raw = (
        F.lit(ANOMALY_WEIGHT) * F.col("anomaly_pct")
        + F.lit(RULE_WEIGHT) * F.least(F.col("rule_count"), F.lit(RULE_CAP)) / F.lit(float(RULE_CAP))
        + F.lit(AMOUNT_WEIGHT) * F.col("amount_pct")
    )
    clipped = F.when(raw < 0, F.lit(0.0)).when(raw > 100, F.lit(100.0)).otherwise(raw)
    return out.select(
        "payment_id", "anomaly_score", "anomaly_pct", "amount_pct", "rule_count",
        clipped.alias("evidence_score"),
    )


def review_queue(flags: DataFrame, scores: DataFrame, size: int = REVIEW_QUEUE_SIZE) -> DataFrame:
    """The ``size`` highest evidence scores (ties to the smaller id) with reason codes.

    ``scores`` are those of the payments in ``flags``.
    """
    best = [F.col("evidence_score").desc(), F.col("payment_id").asc()]
    highest = scores.select("payment_id", "rule_count", "evidence_score").orderBy(*best).limit(size)
    top = flags.join(F.broadcast(highest), "payment_id").orderBy(*best).limit(size)
    reasons = F.filter(
        F.array(*[F.when(F.col(c) == 1, F.lit(c)) for c in FLAG_COLUMNS]), lambda r: r.isNotNull()
    )
    rank = F.row_number().over(Window.orderBy(F.col("evidence_score").desc(), F.col("payment_id")))
    return top.select(
        rank.cast("int").alias("queue_rank"), "payment_id", "agency", "payee_name", "check_amount",
        "issue_date", "rule_count", "evidence_score", reasons.alias("reasons"),
    )


def hash_uniform(seed: int, key: F.Column) -> F.Column:
    """A repeatable uniform draw in [0, 1) from a seed and a key column."""
    bits = F.xxhash64(F.lit(seed), key).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def seeded_sample(df: DataFrame, n: int, seed: int, key: str = "payment_id") -> DataFrame:
    """Exactly min(n, rows) rows without replacement, the same for the same seed.

    Rows are ordered by a hash of (seed, key); a threshold on the hash first
    keeps a little more than n candidates, which are then numbered exactly.
    """
    rows = df.count()
    target = min(n, rows)
    if target == 0:
        return df.limit(0)
    u = hash_uniform(seed, F.col(key))
    drawn = df.withColumn("_u", u)
    frac = min(1.0, (target * 1.1 + 50) / rows)
    candidates = drawn.where(F.col("_u") < frac) if frac < 1.0 else drawn
    if frac < 1.0 and candidates.count() < target:
        candidates = drawn
    ranked = ordered_totals(candidates, [F.col("_u"), F.col(key)], row_number="_draw")
    return ranked.where(F.col("_draw") <= target).drop("_u", "_draw")


def inject_anomalies(payments: DataFrame, injections: int = 100, seed: int = 42) -> DataFrame:
    """Append m marked copies of sampled payments with inflated amounts and no contract.

    m = min(injections, max(1, n // 3)). Copies get new ids above the current
    maximum and a payee name made from that id.
    """
    n = payments.count()
    m = min(injections, max(1, n // 3))
    cols = [
        "payment_id", "agency", "payee_name", "check_amount", "issue_date", "spending_category",
        "contract_id", "expense_category",
    ]
    base = payments.select(*cols).withColumn("injected", F.lit(0))
    chosen = seeded_sample(payments.select(*cols), m, seed)
    top_id = payments.agg(F.max("payment_id")).first()[0] or 0
    numbered = ordered_totals(chosen, [F.col("payment_id")], row_number="_k")
    new_id = F.lit(top_id) + F.col("_k")
    copies = numbered.select(
        new_id.alias("payment_id"), "agency",
        F.concat(F.lit("INJECTED ANOMALY PAYEE "), new_id.cast("string")).alias("payee_name"),
        (F.coalesce(F.col("check_amount"), F.lit(1.0)) * F.lit(INJECTION_MULTIPLIER)).alias("check_amount"),
        "issue_date", "spending_category", F.lit(None).cast("string").alias("contract_id"),
        "expense_category", F.lit(1).alias("injected"),
    )
    return base.unionByName(copies)
