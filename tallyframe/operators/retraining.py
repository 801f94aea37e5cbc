"""Monthly retraining of the late-payment model, replayed with what was known at the time.

An invoice's outcome is known 31 days after its due date. For every calendar month the model
is fitted on earlier invoices whose outcome was known on its first day, and judged on the
invoices issued in it. Training sets only grow from month to month, so all months are fitted
together: each Newton step is one pass over the invoices that sums, for every month and
segment, what that month's model needs. Segments are indicator features, which makes their
part of the equations diagonal, however many there are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import sigmoid
from ..functions.ranking import ordered_totals
from .receivables import LABEL, NUMERIC_FEATURES

KNOWN_AFTER_DAYS = 31
MOST_STEPS, SETTLED = 60, 1e-9
SIZE = len(NUMERIC_FEATURES) + 1  # numeric features and the intercept
PAIRS = np.triu_indices(SIZE)
SUMS = len(PAIRS[0]) + SIZE + 1  # curvature, gradient and loss


@dataclass
class MonthlyModels:
    """One model for each of ``months``: scale of the numeric features, coefficients (intercept
    first) and the effect of every segment."""

    months: list[dt.date]
    train_rows: np.ndarray
    means: np.ndarray
    deviations: np.ndarray
    coefficients: np.ndarray
    segments: dict[str, np.ndarray]


def dated_invoices(invoices: DataFrame) -> DataFrame:
    """Distinct complete invoices with ``month``, the first day of the month of issue, and
    ``known``, the first month whose model may learn from them."""
    rows = invoices.distinct().na.drop(subset=[*NUMERIC_FEATURES, "invoice_date", "due_date", LABEL])
    learned = F.greatest(F.date_add("due_date", KNOWN_AFTER_DAYS), F.date_add("invoice_date", 1))
    return rows.withColumns(
        {
            "month": F.trunc("invoice_date", "month"),
            "known": F.add_months(F.trunc(F.date_sub(learned, 1), "month"), 1),
        }
    )


def _training_sets(rows: DataFrame) -> tuple[list[dt.date], np.ndarray, np.ndarray, np.ndarray]:
    """Months that can be fitted, with the size, means and deviations of their training sets."""
    months = sorted(r["month"] for r in rows.select("month").distinct().collect())  # calendar months
    groups = rows.groupBy("known").agg(
        F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("late"),
        *[F.avg(c).alias(f"m_{c}") for c in NUMERIC_FEATURES], *[F.var_pop(c).alias(f"v_{c}") for c in NUMERIC_FEATURES],
    ).collect()  # calendar months again
    kept, sizes, means, deviations = [], [], [], []
    for month in months:
        known = [g for g in groups if g["known"] <= month]
        n, late = sum(g["n"] for g in known), sum(g["late"] for g in known)
        if not 0 < late < n:
            continue
        weight = np.array([g["n"] / n for g in known])[:, None]
        mean = np.array([[g[f"m_{c}"] for c in NUMERIC_FEATURES] for g in known])
        within = np.array([[g[f"v_{c}"] for c in NUMERIC_FEATURES] for g in known])
        centre = (weight * mean).sum(axis=0)
        spread = np.sqrt((weight * (within + (mean - centre) ** 2)).sum(axis=0))
        kept.append(month)
        sizes.append(n)
        means.append(centre)
        deviations.append(np.where(spread > 1e-12 * (1 + np.abs(centre)), spread, 1.0))
    return kept, np.array(sizes), np.array(means), np.array(deviations)


def _newton_sums(models: MonthlyModels):
    """Curvature, gradient and loss of every month's training set, one row for each segment."""
    # Features are scaled as in the last month, which keeps sums accurate in all months.
    centre, scale = models.means[-1], models.deviations[-1]
    slopes = models.coefficients[:, 1:] / models.deviations
    intercepts = models.coefficients[:, 0] + (slopes * (centre - models.means)).sum(axis=1)
    slopes = slopes * scale
    firsts = np.array(models.months, "datetime64[D]")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str | None, np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in NUMERIC_FEATURES])
            x = np.column_stack([np.ones(len(x)), (x - centre) / scale])
            y = batch.column(LABEL).to_numpy(zero_copy_only=False).astype(float)
            since = np.searchsorted(firsts, batch.column("known").to_numpy(zero_copy_only=False).astype("datetime64[D]"))
            coded = batch.column("segment").dictionary_encode("encode")
            names, code = coded.dictionary.to_pylist(), coded.indices.to_numpy()
            order = np.argsort(code, kind="stable")
            x, y, since, code = x[order], y[order], since[order], code[order]
            begins = np.searchsorted(code, np.arange(len(names)))
            effects = np.array([models.segments.get(n, np.zeros(len(firsts))) for n in names])
            products = x[:, PAIRS[0]] * x[:, PAIRS[1]]
            found = np.zeros((len(names), len(firsts), SUMS))
            for m in range(len(firsts)):
                score = intercepts[m] + x[:, 1:] @ slopes[m] + effects[code, m]
                used = since <= m
                late = 1 / (1 + np.exp(-np.clip(score, -500, 500)))
                loss = np.logaddexp(0, score) - y * score
                row = np.column_stack([products * (late * (1 - late))[:, None], x * (late - y)[:, None], loss]) * used[:, None]
                found[:, m] = np.add.reduceat(row, begins)
            for name, own in zip(names, found, strict=True):
                totals[name] = totals.get(name, 0) + own
        yield pa.RecordBatch.from_pydict(
            {"segment": list(totals), "sums": [t.ravel().tolist() for t in totals.values()]}, pa.schema([("segment", pa.string()), ("sums", pa.list_(pa.float64()))])
        )

    return sums


def _add_up(table: pa.Table) -> pa.Table:
    total = np.sum([x.as_py() for x in table.column("sums")], axis=0)
    return table.slice(0, 1).set_column(1, "sums", pa.array([total.tolist()], pa.list_(pa.float64())))


def fit_monthly_models(rows: DataFrame) -> MonthlyModels | None:
    """Fit all months of :func:`dated_invoices`; None if no month knows both outcomes.

    Each model minimises half the squared length of its weights, the intercept left out, plus
    the log-losses of its training set, like the single model of the backtest.
    """
    months, sizes, means, deviations = _training_sets(rows)
    if not months:
        return None
    models = MonthlyModels(months, sizes, means, deviations, np.zeros((len(months), SIZE)), {})
    data = rows.select("segment", "known", LABEL, *NUMERIC_FEATURES)
    # From features scaled as in the last month to each month's own scale.
    own_scale = np.zeros((len(months), SIZE, SIZE))
    own_scale[:, 0, 0] = 1
    for j in range(1, SIZE):
        own_scale[:, j, 0] = (means[-1, j - 1] - means[:, j - 1]) / deviations[:, j - 1]
        own_scale[:, j, j] = deviations[-1, j - 1] / deviations[:, j - 1]
    best, before = np.full(len(months), np.inf), None
    for _ in range(MOST_STEPS):
        partial = data.mapInArrow(_newton_sums(models), "segment string, sums array<double>")
        found = {r["segment"]: np.reshape(r["sums"], (len(months), SUMS)) for r in partial.groupBy("segment").applyInArrow(_add_up, partial.schema).collect()}  # one row for each segment
        names = [n for n in found if n is not None]
        effects = np.array([models.segments.get(n, np.zeros(len(months))) for n in names]).reshape(len(names), len(months))
        curve, slope = {}, {}
        for name, sums in found.items():
            full = np.zeros((len(months), SIZE, SIZE))
            full[:, PAIRS[0], PAIRS[1]] = full[:, PAIRS[1], PAIRS[0]] = sums[:, : len(PAIRS[0])]
            curve[name] = own_scale @ full @ own_scale.transpose(0, 2, 1)
            slope[name] = (own_scale @ sums[:, len(PAIRS[0]) : -1, None])[:, :, 0]
        penalty = 0.5 * ((models.coefficients[:, 1:] ** 2).sum(axis=1) + (effects**2).sum(axis=0))
        loss = sum(s[:, -1] for s in found.values()) + penalty
        worse = loss > best + 1e-9 * np.abs(best) if before else np.zeros(len(months), bool)
        move, settled = np.zeros_like(models.coefficients), True
        changed = effects.copy()
        for m in range(len(months)):
            if worse[m]:  # a step too far: go half way back
                move[m] = (models.coefficients[m] - before[0][m]) / 2
                changed[:, m] -= (effects[:, m] - before[1][:, m]) / 2
                settled = False
                continue
            best[m] = loss[m]
            ridge = np.append(0.0, np.ones(SIZE - 1))
            a = sum(c[m] for c in curve.values()) + np.diag(ridge)
            g = sum(s[m] for s in slope.values()) + ridge * models.coefficients[m]
            b = np.array([curve[n][m][:, 0] for n in names]).reshape(-1, SIZE)
            d, h = b[:, 0] + 1, np.array([slope[n][m][0] for n in names]) + effects[:, m]
            move[m] = np.linalg.solve(a - (b.T / d) @ b, g - b.T @ (h / d))
            step = (h - b @ move[m]) / d
            changed[:, m] -= step
            settled &= max(np.abs(move[m]).max(), np.abs(step).max(initial=0)) < SETTLED
        if not worse.any():
            before = models.coefficients.copy(), effects
        models.coefficients = models.coefficients - move
        models.segments = dict(zip(names, changed, strict=True))
        if settled:
            return models
    raise RuntimeError(f"the monthly models still change after {MOST_STEPS} steps")


def monthly_probabilities(rows: DataFrame, models: MonthlyModels) -> DataFrame:
    """``month``, ``late_30`` and ``late_probability`` of invoices issued in a month with a model."""
    spark = rows.sparkSession
    terms = [f"_{kind}{i}" for kind in ("w", "m", "s") for i in range(SIZE - 1)]
    table = [
        (month, *map(float, [c[0], *c[1:], *mean, *spread]))
        for month, c, mean, spread in zip(models.months, models.coefficients, models.means, models.deviations, strict=True)
    ]
    by_month = spark.createDataFrame(table, "month date, _w double, " + ", ".join(f"{t} double" for t in terms))
    effects = [(month, name, float(e)) for name, own in models.segments.items() for month, e in zip(models.months, own, strict=True)]
    by_segment = spark.createDataFrame(effects, "month date, segment string, _effect double")
    linear = F.col("_w") + F.coalesce("_effect", F.lit(0.0))
    for i, c in enumerate(NUMERIC_FEATURES):
        linear = linear + F.col(f"_w{i}") * (F.col(c) - F.col(f"_m{i}")) / F.col(f"_s{i}")
    return rows.join(by_month, "month").join(by_segment, ["month", "segment"], "left").select("month", LABEL, sigmoid(linear).alias("late_probability"))


def monthly_metrics(scored: DataFrame) -> DataFrame:
    """Test rows, late rate, exact ROC AUC, average precision and Brier score of each month.

    One row for each distinct probability is sorted globally, so a month is split over tasks.
    """
    error = F.pow(F.col("late_probability") - F.col(LABEL), 2)
    counts = scored.groupBy("month", "late_probability").agg(F.sum(LABEL).alias("_late"), F.count(F.lit(1)).alias("_n"), F.sum(error).alias("_error"))
    running = {"_late_to": F.col("_late"), "_n_to": F.col("_n")}
    walked = ordered_totals(counts, [F.col("month"), F.col("late_probability").desc()], row_number=None, running=running)
    months = walked.groupBy("month").agg(
        F.min(F.col("_late_to") - F.col("_late")).alias("_late_before"), F.min(F.col("_n_to") - F.col("_n")).alias("_n_before"),
        F.sum("_late").alias("_all_late"), F.sum("_n").alias("test_rows"),
    )
    late_to, n_to = F.col("_late_to") - F.col("_late_before"), F.col("_n_to") - F.col("_n_before")
    on_time = F.col("_n") - F.col("_late")
    sums = walked.join(months, "month").groupBy("month", "test_rows", "_all_late").agg(
        F.sum(on_time * (late_to - F.col("_late") / 2)).alias("_won"), F.sum(F.col("_late") * late_to / n_to).alias("_precision"), F.sum("_error").alias("_error"),
    )
    late, rest = F.col("_all_late").cast("double"), F.col("test_rows") - F.col("_all_late")
    return sums.select(
        "month", "test_rows", (late / F.col("test_rows")).alias("late_rate"),
        F.when((late > 0) & (rest > 0), F.col("_won") / (late * rest)).alias("roc_auc"),
        F.when(late > 0, F.col("_precision") / late).alias("average_precision"), (F.col("_error") / F.col("test_rows")).alias("brier"),
    )


def monthly_backtest(invoices: DataFrame) -> DataFrame:
    """How a model retrained every month would have done: one row for each month that could be fitted.

    Columns: ``month``, ``train_rows``, ``test_rows``, ``late_rate``, ``roc_auc`` (null if the
    month has one outcome only), ``average_precision`` (null if nothing is late) and ``brier``.
    """
    rows = dated_invoices(invoices).select("month", "known", "segment", LABEL, *NUMERIC_FEATURES).cache()
    models = fit_monthly_models(rows)
    sizes = [(m, int(n)) for m, n in zip(models.months, models.train_rows, strict=True)] if models else []
    trained = rows.sparkSession.createDataFrame(sizes, "month date, train_rows bigint")
    if not models:
        return trained.select("*", F.lit(0).cast("bigint").alias("test_rows"), *[F.lit(0.0).alias(c) for c in ("late_rate", "roc_auc", "average_precision", "brier")])
    metrics = monthly_metrics(monthly_probabilities(rows, models))
    return trained.join(metrics, "month").select("month", "train_rows", "test_rows", "late_rate", "roc_auc", "average_precision", "brier")
