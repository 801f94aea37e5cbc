"""Further spend-audit signals: concentration, first digits, timing and frequency.

Per-payee and per-agency windows run over daily aggregates (one row per key and
day), so a payee with a third of all payments still has at most one row per
day in a window; the result is joined back to the payments.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import log1p_clipped
from ..functions.ranking import average_rank_pct
from .audit import UNKNOWN_CATEGORY

BENFORD_MIN_AMOUNT, BENFORD_MIN_PAYMENTS = 10.0, 500
SPIKE_MIN_MONTHS, SPIKE_RATIO = 6, 2.0
LOOKBACK_DAYS = (7, 30, 90)
SPLIT_THRESHOLD, SPLIT_WINDOW_DAYS = 5_000.0, 7
NEAR_DUPLICATE_MIN_LENGTH, NEAR_DUPLICATE_MAX_DISTANCE = 8, 2


def vendor_concentration(payments: DataFrame) -> DataFrame:
    """Per agency and fiscal year: payees, total, top payee, its share and the HHI."""
    per_payee = (
        payments.where(F.col("check_amount") > 0)
        .groupBy("agency", "fiscal_year", "payee_name")
        .agg(F.sum("check_amount").alias("_amt"))
    )
    out = per_payee.groupBy("agency", "fiscal_year").agg(
        F.count(F.lit(1)).alias("payees"),
        F.sum("_amt").alias("total_amount"),
        F.min_by(F.struct("payee_name", "_amt"), F.struct(-F.col("_amt"), F.col("payee_name"))).alias("_top"),
        F.sum(F.col("_amt") * F.col("_amt")).alias("_sq"),
    )
    return out.select(
        "agency", "fiscal_year", "payees", "total_amount",
        F.col("_top.payee_name").alias("top_payee"),
        (F.col("_top._amt") / F.col("total_amount")).alias("top_share"),
        (F.col("_sq") / (F.col("total_amount") * F.col("total_amount"))).alias("hhi"),
    )


def first_digit(amount: F.Column) -> F.Column:
    """Leading digit of an amount of at least 1, from its integer part."""
    return F.substring(F.format_string("%.0f", F.floor(amount).cast("double")), 1, 1).cast("int")


def benford_first_digit(payments: DataFrame) -> DataFrame:
    """Observed first-digit shares per agency against log10(1 + 1/d)."""
    big = payments.where(F.col("check_amount") >= BENFORD_MIN_AMOUNT).select(
        "agency", first_digit(F.col("check_amount")).alias("digit")
    )
    counts = big.groupBy("agency", "digit").agg(F.count(F.lit(1)).alias("payments"))
    totals = counts.groupBy("agency").agg(F.sum("payments").alias("_total")).where(
        F.col("_total") >= BENFORD_MIN_PAYMENTS
    )
    digits = payments.sparkSession.range(1, 10).select(F.col("id").cast("int").alias("digit"))
    grid = totals.crossJoin(F.broadcast(digits))
    out = grid.join(counts, ["agency", "digit"], "left").withColumn(
        "payments", F.coalesce("payments", F.lit(0)).cast("bigint")
    )
    out = out.withColumns(
        {
            "observed_share": F.col("payments") / F.col("_total"),
            "expected_share": F.log10(F.lit(1.0) + F.lit(1.0) / F.col("digit")),
        }
    )
    dev = F.abs(F.col("observed_share") - F.col("expected_share"))
    out = out.withColumn("agency_mad", F.avg(dev).over(Window.partitionBy("agency")))
    return out.select("agency", "digit", "payments", "observed_share", "expected_share", "agency_mad")


def year_end_spike(payments: DataFrame) -> DataFrame:
    """June spending against the mean of the other eleven fiscal months."""
    rows = payments.where((F.col("check_amount") > 0) & F.col("fiscal_year").isNotNull())
    out = rows.groupBy("agency", "fiscal_year").agg(
        F.count_distinct(F.trunc("issue_date", "month")).alias("_months"),
        F.sum(F.when(F.month("issue_date") == 6, F.col("check_amount")).otherwise(0.0)).alias("june_amount"),
        F.sum("check_amount").alias("_total"),
    ).where(F.col("_months") >= SPIKE_MIN_MONTHS)
    mean_other = (F.col("_total") - F.col("june_amount")) / F.lit(11.0)
    out = out.withColumn("mean_other_month", mean_other)
    ratio = F.when(F.col("mean_other_month") == 0, F.lit(None)).otherwise(
        F.col("june_amount") / F.col("mean_other_month")
    )
    out = out.withColumn("ratio", ratio)
    return out.select(
        "agency", "fiscal_year", "june_amount", "mean_other_month", "ratio",
        F.coalesce(F.col("ratio") > SPIKE_RATIO, F.lit(False)).cast("int").alias("spike"),
    )


def rolling_payee_frequency(payments: DataFrame, lookbacks=LOOKBACK_DAYS) -> DataFrame:
    """Payments to the same payee in the previous 7, 30 and 90 days (same day excluded)."""
    daily = payments.groupBy("payee_name", "issue_date").agg(F.count(F.lit(1)).alias("_n"))
    day = F.datediff(F.col("issue_date"), F.lit("1970-01-01"))
    daily = daily.withColumn("_day", day)
    cols = {}
    for d in lookbacks:
        w = Window.partitionBy("payee_name").orderBy("_day").rangeBetween(-d, -1)
        cols[f"prior_{d}"] = F.coalesce(F.sum("_n").over(w), F.lit(0)).cast("bigint")
    daily = daily.withColumns(cols).drop("_n", "_day")
    out = payments.select("payment_id", "payee_name", "issue_date").join(
        daily, ["payee_name", "issue_date"], "left"
    )
    return out.select("payment_id", *[f"prior_{d}" for d in lookbacks])


def split_purchases(
    payments: DataFrame, threshold: float = SPLIT_THRESHOLD, window_days: int = SPLIT_WINDOW_DAYS
) -> DataFrame:
    """Small payments whose same-payee window of days adds up to the threshold."""
    small = payments.where((F.col("check_amount") > 0) & (F.col("check_amount") < threshold))
    keys = ["agency", "payee_name"]
    daily = small.groupBy(*keys, "issue_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("check_amount").cast("decimal(38,6)")).alias("_amt")  # exact at the threshold
    )
    daily = daily.withColumn("_day", F.datediff(F.col("issue_date"), F.lit("1970-01-01")))
    w = Window.partitionBy(*keys).orderBy("_day").rangeBetween(-(window_days - 1), 0)
    daily = daily.withColumns(
        {"window_payments": F.sum("_n").over(w), "window_amount": F.sum("_amt").over(w).cast("double")}
    ).where((F.col("window_payments") >= 2) & (F.col("window_amount") >= threshold))
    out = small.join(daily.select(*keys, "issue_date", "window_payments", "window_amount"),
                     [*keys, "issue_date"])
    return out.select(
        "payment_id", "agency", "payee_name", "issue_date",
        F.col("window_payments").cast("bigint").alias("window_payments"), "window_amount",
    )


def payment_group_percentile(payments: DataFrame) -> DataFrame:
    """Average-rank percentile of the log amount within agency, category and year."""
    rows = payments.select(
        "payment_id", "agency",
        F.coalesce("expense_category", F.lit(UNKNOWN_CATEGORY)).alias("_cat"),
        "fiscal_year", log1p_clipped("check_amount").alias("amount_log"),
    )
    by = ["agency", "_cat", "fiscal_year"]
    sizes = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("group_rows"))
    ranked = average_rank_pct(rows, "amount_log", "group_pct", by=by)
    r, s = ranked.alias("r"), sizes.alias("s")
    cond = None
    for k in by:
        c = F.col(f"r.{k}").eqNullSafe(F.col(f"s.{k}"))
        cond = c if cond is None else cond & c
    return r.join(s, cond).select("r.payment_id", "r.amount_log", "s.group_rows", "r.group_pct")


def category_quantiles_approx(payments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of amounts per expense category (one pass, mergeable)."""
    out = payments.groupBy(
        F.coalesce("expense_category", F.lit(UNKNOWN_CATEGORY)).alias("expense_category")
    ).agg(
        F.count(F.lit(1)).alias("payments"),
        F.percentile_approx("check_amount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return out.select(
        "expense_category", "payments",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def top_payees(payments: DataFrame, k: int = 100) -> DataFrame:
    """The k payees with the most payments; counts are exact (map-side combined)."""
    counts = payments.groupBy("payee_name").agg(F.count(F.lit(1)).alias("approx_payments"))
    return counts.orderBy(F.col("approx_payments").desc(), F.col("payee_name").asc()).limit(k)


def normalise_name(name: F.Column) -> F.Column:
    return F.trim(F.regexp_replace(F.upper(name), r"\s+", " "))


def _segment(length: F.Column, index: F.Column) -> tuple[F.Column, F.Column]:
    """0-based start and length of segment ``index`` (0-2) when a name of ``length`` is cut in three.

    The first 3 - (length % 3) segments are length // 3 long, the others one longer.
    """
    base = F.floor(length / F.lit(3)).cast("int")
    short = F.lit(3) - F.pmod(length, F.lit(3))
    seg_len = base + (index >= short).cast("int")
    start = index * base + F.greatest(F.lit(0), index - short)
    return start, seg_len


def _close_pairs(names: DataFrame, max_distance: int) -> DataFrame:
    """Pairs of different names within ``max_distance`` edits, with their ``distance``.

    Each name is cut into max_distance + 1 segments; a name within that many
    edits contains one of the segments unchanged, shifted by at most
    max_distance places (the pigeonhole filter of partition-based joins). Every
    name emits a fixed number of probe keys, however long it is. Only the longer
    name of a pair probes the segments of the shorter one, so each pair is
    generated from one side (both sides when lengths are equal). The distance is taken
    where a pair is found, so only true pairs are shuffled to remove repeats.
    """
    parts = max_distance + 1
    sized = names.withColumn("_len", F.length("name"))
    seg_ids = F.array(*[F.lit(i) for i in range(parts)])
    index = sized.select("name", "_len", F.explode(seg_ids).alias("_i"))
    start, seg_len = _segment(F.col("_len"), F.col("_i"))
    index = index.select(
        F.col("name").alias("_indexed"), F.col("_len").alias("_target"), "_i",
        F.substring("name", start + F.lit(1), seg_len).alias("_key"),
    )
    combos = F.array(
        *[
            F.struct(F.lit(dl).alias("dl"), F.lit(i).alias("i"), F.lit(sh).alias("sh"))
            for dl in range(-max_distance, 1)
            for i in range(parts)
            for sh in range(-max_distance, max_distance + 1)
        ]
    )
    probe = sized.select("name", "_len", F.explode(combos).alias("_c"))
    target = F.col("_len") + F.col("_c.dl")
    p_start, p_len = _segment(target, F.col("_c.i"))
    at = p_start + F.col("_c.sh")
    probe = probe.where(
        (target >= NEAR_DUPLICATE_MIN_LENGTH) & (at >= 0) & (at + p_len <= F.col("_len"))
    ).select(
        F.col("name").alias("_probe"), target.alias("_target"), F.col("_c.i").alias("_i"),
        F.substring("name", at + F.lit(1), p_len).alias("_key"),
    )
    matched = probe.join(index, ["_target", "_i", "_key"]).where(F.col("_probe") != F.col("_indexed"))
    pairs = matched.select(
        F.least("_probe", "_indexed").alias("name_a"), F.greatest("_probe", "_indexed").alias("name_b"),
        F.levenshtein("_probe", "_indexed", max_distance).alias("distance"),
    )
    return pairs.where(F.col("distance") >= 1).distinct()


def near_duplicate_payees(payments: DataFrame) -> DataFrame:
    """Pairs of normalised payee names within edit distance 1-2, and respelled names."""
    names = (
        payments.where(F.col("payee_name").isNotNull())
        .groupBy(normalise_name(F.col("payee_name")).alias("name"))
        .agg(F.count(F.lit(1)).alias("payments"), F.count_distinct("payee_name").alias("_spellings"))
    )
    long_names = names.where(F.length("name") >= NEAR_DUPLICATE_MIN_LENGTH).select("name")
    pairs = _close_pairs(long_names, NEAR_DUPLICATE_MAX_DISTANCE)
    respelled = names.where(F.col("_spellings") > 1).select(
        F.col("name").alias("name_a"), F.col("name").alias("name_b"), F.lit(0).alias("distance")
    )
    counts = names.select("name", "payments")
    out = pairs.unionByName(respelled)
    out = out.join(counts.toDF("name_a", "payments_a"), "name_a").join(
        counts.toDF("name_b", "payments_b"), "name_b"
    )
    return out.select(
        "name_a", "name_b", F.col("distance").cast("int").alias("distance"), "payments_a", "payments_b"
    )
