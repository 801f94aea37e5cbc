"""Payment risk: temporal split, features, a logistic model and invoice scoring.

The split cutoff, the training statistics and the model are small results
computed once (a date, a few means and deviations, a coefficient per feature);
everything per invoice stays a column expression on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import safe_divide, sigmoid
from ..functions.ranking import ordered_totals

NUMERIC_FEATURES = [
    "amount", "payment_terms_days", "prior_late_rate", "prior_avg_delay_days", "dispute_flag",
    "days_since_last_payment", "macro_pressure",
]
SEGMENT_PREFIX = "segment="
LABEL = "late_30"
TEST_FRACTION = 0.2


def split_cutoff(invoices: DataFrame, test_fraction: float = TEST_FRACTION):
    """The first test date: index max(1, floor(d * (1 - f))) of the sorted distinct dates."""
    dates = invoices.select("invoice_date").where(F.col("invoice_date").isNotNull()).distinct()
    d = dates.count()
    if d < 2:
        raise ValueError(f"temporal split needs at least two distinct invoice dates, found {d}")
    k = max(1, math.floor(d * (1.0 - test_fraction)))
    if k >= d:
        raise ValueError("temporal split leaves no test dates")
    return dates.orderBy("invoice_date").offset(k).first()[0]


def temporal_split(invoices: DataFrame, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Every invoice with ``split`` ('train' before the cutoff, else 'test') and ``cutoff_date``."""
    cutoff = split_cutoff(invoices, test_fraction)
    return invoices.withColumns(
        {
            "split": F.when(F.col("invoice_date") < F.lit(cutoff), F.lit("train")).otherwise(F.lit("test")),
            "cutoff_date": F.lit(cutoff).cast("date"),
        }
    )


def training_statistics(split: DataFrame) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each numeric feature over non-null training values."""
    train = split.where(F.col("split") == "train")
    row = train.agg(
        *[F.avg(c).alias(f"m_{c}") for c in NUMERIC_FEATURES],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in NUMERIC_FEATURES],
    ).first()
    stats = {}
    for c in NUMERIC_FEATURES:
        sd = row[f"s_{c}"]
        stats[c] = (row[f"m_{c}"], 1.0 if sd is None or sd == 0 else sd)
    return stats


def training_segments(split: DataFrame) -> DataFrame:
    """Distinct non-null training segments (``level``); one indicator feature each."""
    train = split.where((F.col("split") == "train") & F.col("segment").isNotNull())
    return train.select(F.col("segment").alias("level")).distinct()


def scaled_features(stats: dict[str, tuple[float, float]]) -> dict[str, F.Column]:
    """Numeric features standardised with the training means and deviations."""
    return {c: (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in stats.items()}


def invoice_features_long(split: DataFrame) -> DataFrame:
    """One row per invoice row and feature: invoice_id, split, feature, value.

    The layout has a row for every invoice and segment level, so levels join every invoice.
    """
    cols = scaled_features(training_statistics(split))
    entries = F.array(*[F.struct(F.lit(name).alias("feature"), c.alias("value")) for name, c in cols.items()])
    numeric = split.select("invoice_id", "split", F.inline(entries))
    is_level = F.coalesce((F.col("segment") == F.col("level")).cast("double"), F.lit(0.0))
    indicators = split.select("invoice_id", "split", "segment").crossJoin(training_segments(split)).select(
        "invoice_id", "split", F.concat(F.lit(SEGMENT_PREFIX), "level").alias("feature"), is_level.alias("value")
    )
    return numeric.union(indicators)


def fit_logistic(
    split: DataFrame, max_iter: int = 1000, tol: float = 1e-10
) -> tuple[dict[str, float], dict[str, F.Column]]:
    """L2 logistic regression with C = 1 and a free intercept on distinct training rows.

    Minimises 0.5 |w|^2 + sum of log-losses; MLlib's objective is the mean loss
    plus regParam * 0.5 |w|^2, so regParam = 1 / n gives the same optimum. Segments are
    one-hot in sparse vectors, however many there are.
    Returns the coefficients by term and the numeric feature expressions they apply to.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    cols = scaled_features(training_statistics(split))
    raw_cols = [c for c in split.columns if c not in ("split", "cutoff_date")]
    train = (
        split.where(F.col("split") == "train").select(*raw_cols).distinct()
        .na.drop(subset=NUMERIC_FEATURES)
    )
    safe = {name: f"_x{i}" for i, name in enumerate(cols)}
    design = train.select(
        *[c.alias(safe[name]) for name, c in cols.items()], "segment", F.col(LABEL).cast("double").alias("_y")
    ).cache()
    n = design.count()
    if n == 0:
        raise ValueError("no complete training rows to fit the payment model")
    inputs, levels, coded = list(safe.values()), [], design
    known = training_segments(split)
    if not known.isEmpty():
        indexer = StringIndexer(inputCol="segment", outputCol="_index", stringOrderType="alphabetAsc", handleInvalid="keep")
        indexed = indexer.fit(known.withColumnRenamed("level", "segment"))
        levels, coded = indexed.labels, indexed.transform(design)
        # A null segment has the index after the last level, which the encoder drops.
        coded = OneHotEncoder(inputCol="_index", outputCol="_levels").fit(coded).transform(coded)
        inputs.append("_levels")
    assembled = VectorAssembler(inputCols=inputs, outputCol="_features").transform(coded)
    model = LogisticRegression(
        featuresCol="_features", labelCol="_y", regParam=1.0 / n, elasticNetParam=0.0,
        standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol,
    ).fit(assembled)
    design.unpersist()
    names = [*cols, *[SEGMENT_PREFIX + level for level in levels]]
    coefs = {"intercept": float(model.intercept)}
    coefs.update({name: float(w) for name, w in zip(names, model.coefficients.toArray(), strict=True)})
    return coefs, cols


def with_late_probability(invoices: DataFrame, coefficients: dict[str, float], scaled: dict[str, F.Column]) -> DataFrame:
    """Add ``late_probability`` from fitted coefficients; an unknown segment adds nothing."""
    effects = [(t[len(SEGMENT_PREFIX):], w) for t, w in coefficients.items() if t.startswith(SEGMENT_PREFIX)]
    table = invoices.sparkSession.createDataFrame(effects, "_level string, _effect double")
    linear = F.lit(coefficients["intercept"]) + F.coalesce("_effect", F.lit(0.0))
    for name, c in scaled.items():
        linear = linear + F.lit(coefficients[name]) * c
    joined = invoices.join(table, F.col("segment") == F.col("_level"), "left")
    return joined.withColumn("late_probability", sigmoid(linear)).drop("_level", "_effect")


def coefficient_table(spark, coefficients: dict[str, float]) -> DataFrame:
    return spark.createDataFrame(list(coefficients.items()), "term string, coefficient double")


def logistic_probability(coefficients: dict[str, float], features: dict[str, F.Column]) -> F.Column:
    """sigmoid(intercept + sum of coefficient * feature) as a column expression."""
    linear = F.lit(coefficients.get("intercept", 0.0))
    for name, w in coefficients.items():
        if name != "intercept":
            linear = linear + F.lit(w) * features[name]
    return sigmoid(linear)


def raw_feature_columns(names: list[str]) -> dict[str, F.Column]:
    """Unscaled features by name: numeric columns as doubles, 'segment=X' as indicators."""
    cols = {}
    for name in names:
        if name.startswith(SEGMENT_PREFIX):
            level = name[len(SEGMENT_PREFIX):]
            cols[name] = F.coalesce((F.col("segment") == F.lit(level)).cast("double"), F.lit(0.0))
        elif name != "intercept":
            cols[name] = F.col(name).cast("double")
    return cols


SCORE_COLUMNS = ["invoice_id", "customer_id", "invoice_date", "amount", "segment", LABEL]


def score_invoices(invoices: DataFrame, probability: F.Column, required: list[str]) -> DataFrame:
    """Rows with no null in ``required`` with late_probability and score_rank (riskiest first)."""
    rows = invoices.na.drop(subset=required) if required else invoices
    scored = rows.select(*SCORE_COLUMNS, probability.alias("late_probability"))
    order = [F.col("late_probability").desc(), F.col("invoice_id").asc()]
    return ordered_totals(scored, order, row_number="score_rank")


OUTCOME_DAYS = 30  # an invoice is late when it is unpaid this many days after its due date


def history_features(invoices: DataFrame) -> DataFrame:
    """What a customer's earlier invoices told on the day each invoice was issued.

    Invoices and their outcomes become events on the day after which they are known. Events are
    summed by customer and day, so a window holds a customer's days, not its invoices.
    Amounts are summed as decimals: what is no longer pending leaves exactly nothing behind.
    """
    rows = invoices.distinct()
    money = F.col("amount").try_cast("decimal(28,6)")
    no_money = F.lit(None).cast("decimal(28,6)")

    def event(**values: F.Column) -> F.Column:
        return F.struct(*[c.alias(f"_{name}") for name, c in values.items()])

    issued = event(
        day=F.col("invoice_date"), issued=F.lit(1), amount=money, priced=money.isNotNull().cast("int"),
        known=F.lit(0), late=F.lit(None).cast("int"), settled=no_money,
    )
    settled = event(
        day=F.when(F.col("due_date").isNotNull(), F.greatest(F.date_add("due_date", OUTCOME_DAYS), "invoice_date")), issued=F.lit(0), amount=no_money, priced=F.lit(0),
        known=F.lit(1), late=F.col(LABEL).cast("int"), settled=money,
    )
    events = rows.select("customer_id", F.inline(F.array(issued, settled))).where(F.col("_day").isNotNull())
    days = events.groupBy("customer_id", "_day").agg(
        *[F.sum(c).alias(c) for c in ("_issued", "_amount", "_priced", "_known", "_late", "_settled")],
        F.count("_late").alias("_judged"), F.min(F.when(F.col("_issued") == 1, F.col("_day"))).alias("_first"),
    )
    by_day = Window.partitionBy("customer_id").orderBy("_day")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)

    def so_far(c: str) -> F.Column:
        return F.coalesce(F.sum(c).over(before), F.lit(0))

    mean_amount = safe_divide(so_far("_amount").cast("double"), so_far("_priced"))
    known = days.select(
        F.col("customer_id").alias("_customer"), "_day", "_issued",
        so_far("_issued").alias("prior_invoices"), so_far("_known").alias("known_outcomes"),
        safe_divide(so_far("_late"), so_far("_judged")).alias("known_late_rate"),
        (so_far("_amount") - so_far("_settled")).cast("double").alias("pending_amount"), mean_amount.alias("_mean"),
        F.datediff("_day", F.min("_first").over(by_day)).alias("customer_days"),
    ).where(F.col("_issued") > 0)
    same_day = F.col("customer_id").eqNullSafe(F.col("_customer")) & (F.col("invoice_date") == F.col("_day"))
    return rows.join(known, same_day, "left").select(
        "invoice_id", "customer_id", "invoice_date", "prior_invoices", "known_outcomes", "known_late_rate", "pending_amount",
        safe_divide(F.col("amount"), F.col("_mean")).alias("relative_amount"), "customer_days",
    )
