"""Behavioural segments of a financial well-being survey.

Cleaning, k-means segments, their profiles and names, and a survey-weighted
regression of well-being. Fits touch the data through distributed passes
(k-means steps, one aggregate of cross-products for least squares);
only centres, k profile rows and a 7 x 7 system reach the driver.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import standardize

ID, WEIGHT = "PUF_ID", "finalwt"
CLUSTER_FEATURES = ["FWBscore", "SAVEHABIT", "SUBKNOWL1", "SCFHORIZON"]
REGRESSION_TARGET = "FWBscore"
REGRESSION_PREDICTORS = ["SAVEHABIT", "SUBKNOWL1", "SCFHORIZON", "ABSORBSHOCK", "PPINCIMP", "FSscore"]
SHOCK_RANGE = (1, 4)
N_SEGMENTS = 4
PART_POINTS = 20_000  # distinct answers that a task of a k-means step takes
MOST_PARTS = 256  # tasks of a k-means step; each sends its sums to the driver
REFIT_SEEDS = [11, 29, 71, 101]
# Segment names, from lowest to highest well-being; the middle two are told
# apart by subjective knowledge (lower first).
SEGMENT_NAMES = {
    "lowest": "vulnerable",
    "middle_lower_knowledge": "developing saver",
    "middle_higher_knowledge": "informed but inconsistent",
    "highest": "resilient",
}


def survey_clean(survey: DataFrame) -> DataFrame:
    """Special codes to null: negatives everywhere but id and weight, ABSORBSHOCK outside 1-4."""
    cols = []
    for c in survey.columns:
        if c in (ID, WEIGHT):
            cols.append(F.col(c))
            continue
        x = F.col(c)
        bad = x < 0
        if c == "ABSORBSHOCK":
            bad = bad | (x < SHOCK_RANGE[0]) | (x > SHOCK_RANGE[1])
        cols.append(F.when(bad, F.lit(None)).otherwise(x).alias(c))
    return survey.select(*cols)


def complete_cases(clean: DataFrame, features: list[str] = CLUSTER_FEATURES, policy: str = "drop") -> DataFrame:
    """Respondents usable for clustering, with id and weight.

    ``drop`` (the default) keeps rows complete on ``features``; ``median`` keeps
    every row and fills each missing feature with the exact median of its column.
    """
    if policy == "drop":
        return clean.na.drop(subset=features).select(ID, WEIGHT, *features)
    if policy != "median":
        raise ValueError(f"unknown missing-value policy: {policy}")
    from ..functions.ranking import exact_quantiles

    medians = None
    for c in features:
        m = exact_quantiles(clean, c, {f"_med_{c}": 0.5}).select(f"_med_{c}")
        medians = m if medians is None else medians.crossJoin(m)
    filled = clean.crossJoin(F.broadcast(medians))
    return filled.select(ID, WEIGHT, *[F.coalesce(F.col(c), F.col(f"_med_{c}")).alias(c) for c in features])


def standardized_features(complete: DataFrame, features: list[str] = CLUSTER_FEATURES) -> DataFrame:
    out = standardize(complete, features, suffix="_z")
    return out.select(ID, *[F.col(f"{c}_z").alias(f"z_{c}") for c in features])


@dataclass(frozen=True)
class Fit:
    """One clustering asked for: its number of segments, its seed, and which weight column counts."""

    k: int = N_SEGMENTS
    seed: int = 42
    weight: int = 0


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centre of each point (the first of equally near ones), and the squared distance to it."""
    label, nearest = np.zeros(len(points), dtype=np.int64), np.full(len(points), np.inf)
    # A column at a time: the features are few and the points many.
    for i, centre in enumerate(centres):
        distance = np.zeros(len(points))
        for x, c in zip(points.T, centre, strict=True):
            distance += (x - c) ** 2
        label[distance < nearest] = i
        np.minimum(nearest, distance, out=nearest)
    return label, nearest


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features (a row each), weights (a row each) and hashes of a batch of points."""
    lists = [batch.column(c).flatten().to_numpy().reshape(batch.num_rows, -1) for c in ("_x", "_w")]
    return np.asfortranarray(lists[0]), lists[1], batch.column("_h").to_numpy().astype(np.uint64)


def _draw_centres(centres: list[np.ndarray], fits: list[Fit], salts: list[int]):
    """Candidates for the next centre of every start, by k-means++: far and heavy points are likelier.

    Each point draws an exponential waiting time at a rate of its weight times its squared
    distance to the nearest centre; the shortest wait of all points wins. A draw depends on
    the point and the start alone, so it is the same under any partitioning.
    """

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[float, list[float]]] = {}
        for batch in batches:
            points, weights, hashes = _columns(batch)
            for i, (chosen, fit, salt) in enumerate(zip(centres, fits, salts, strict=True)):
                if len(chosen) == fit.k or not len(points):
                    continue
                mixed = (hashes ^ np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
                mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
                uniform = ((mixed >> np.uint64(11)).astype(float) + 0.5) / 2.0**53
                rate = weights[:, fit.weight] * (_nearest(points, chosen)[1] if len(chosen) else 1.0)
                wait = np.divide(-np.log(uniform), rate, out=np.full(len(rate), np.inf), where=rate > 0)
                at = wait.argmin()
                best[i] = min(best.get(i, (np.inf, [])), (float(wait[at]), points[at].tolist()))
        rows = [(i, wait, x) for i, (wait, x) in best.items() if x]
        yield pa.RecordBatch.from_pylist([{"start": i, "wait": w, "x": x} for i, w, x in rows], DRAWN)

    return draw


def _step_sums(centres: list[np.ndarray], fits: list[Fit]):
    """Weight, sum of features and cost of the points nearest each centre, for all starts."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(c), c.shape[1] + 2)) for c in centres]
        for batch in batches:
            points, weights, _ = _columns(batch)
            for total, own, fit in zip(totals, centres, fits, strict=True):
                label, distance = _nearest(points, own)
                w = weights[:, fit.weight]
                for j, column in enumerate([w, w * distance, *(w * x for x in points.T)]):
                    total[:, j] += np.bincount(label, column, minlength=len(own))
        yield pa.RecordBatch.from_pydict({"totals": [np.concatenate([t.ravel() for t in totals]).tolist()]}, TOTALS)

    return sums


DRAWN = pa.schema([("start", pa.int32()), ("wait", pa.float64()), ("x", pa.list_(pa.float64()))])
TOTALS = pa.schema([("totals", pa.list_(pa.float64()))])


def fit_kmeans(z: DataFrame, fits: Sequence[Fit] = (Fit(),), weights: Sequence[F.Column] = (), starts: int = 20, most_steps: int = 300):
    """K-means centres and cost of every entry of ``fits``, each the best of ``starts`` k-means++ starts.

    All starts of all fits advance together, one Spark job a step, so more of them cost little
    more time. Equal rows are one point with one weight for each column of ``weights`` (one for
    each row by default): the distinct combinations of answers are clustered, not every
    respondent. Only centres and their sums reach the driver. A seed gives the same fit.
    """
    cols = [c for c in z.columns if c.startswith("z_")]
    weights = weights or [F.lit(1.0)]
    points = z.groupBy(*cols).agg(*[F.sum(w).cast("double").alias(f"_w{i}") for i, w in enumerate(weights)]).cache()
    parts = min(MOST_PARTS, math.ceil((points.count() + 1) / PART_POINTS))
    points = points.repartition(parts, *cols).sortWithinPartitions(*cols)
    points = points.select(
        F.array(*[F.col(c).cast("double") for c in cols]).alias("_x"), F.array(*[f"_w{i}" for i in range(len(weights))]).alias("_w"), F.xxhash64(*cols).alias("_h")
    ).cache()
    tasks = [(f, start) for f in range(len(fits)) for start in range(starts)]
    own = [fits[f] for f, _ in tasks]
    centres = [np.zeros((0, len(cols))) for _ in tasks]
    for turn in range(max(f.k for f in fits)):
        salts = [int(np.random.SeedSequence([abs(fit.seed), start, turn]).generate_state(1, np.uint64)[0]) for fit, (_, start) in zip(own, tasks, strict=True)]
        drawn: dict[int, tuple[float, list[float]]] = {}
        for row in points.mapInArrow(_draw_centres(centres, own, salts), "start int, wait double, x array<double>").collect():
            drawn[row["start"]] = min(drawn.get(row["start"], (np.inf, [])), (row["wait"], row["x"]))
        for i, (_, x) in drawn.items():
            centres[i] = np.vstack([centres[i], x])

    costs, moving = [np.inf] * len(tasks), list(range(len(tasks)))
    for _ in range(most_steps):
        rows = points.mapInArrow(_step_sums([centres[i] for i in moving], [own[i] for i in moving]), "totals array<double>").collect()
        totals = np.sum([r["totals"] for r in rows], axis=0)  # a row for each of MOST_PARTS parts at most
        still, at = [], 0
        for i in moving:
            size = len(centres[i]) * (len(cols) + 2)
            found = totals[at : at + size].reshape(len(centres[i]), len(cols) + 2)
            at += size
            costs[i] = float(found[:, 1].sum())
            moved = np.where(found[:, :1] > 0, found[:, 2:] / np.maximum(found[:, :1], 1e-300), centres[i])
            if np.abs(moved - centres[i]).max(initial=0) > 1e-9:
                still.append(i)
            centres[i] = moved
        moving = still
        if not moving:
            break
    points.unpersist()
    best = []
    for f in range(len(fits)):
        # Sums can differ in their last digits, so nearly equal costs are told apart by the start.
        cost, _, i = min((float(f"{costs[i]:.9g}"), start, i) for i, (g, start) in enumerate(tasks) if g == f)
        best.append((sorted(centres[i].tolist()), cost))
    return best


def nearest_centre(centres: list[list[float]], cols: list[str]) -> F.Column:
    dists = [
        sum((F.col(c) - F.lit(v)) * (F.col(c) - F.lit(v)) for c, v in zip(cols, centre))
        for centre in centres
    ]
    best = F.lit(0)
    best_d = dists[0]
    for i, d in enumerate(dists[1:], start=1):
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return best


def assign_segments(z: DataFrame, centres: list[list[float]], most_rounds: int = 1000) -> DataFrame:
    """Nearest-centre labels, after Lloyd steps until every row is nearest its own segment mean."""
    cols = [c for c in z.columns if c.startswith("z_")]
    for _ in range(most_rounds):
        label = nearest_centre(centres, cols)
        means = {r["_s"]: [r[c] for c in cols] for r in z.groupBy(label.alias("_s")).agg(*[F.avg(c).alias(c) for c in cols]).collect()}
        moved = [means.get(i, centre) for i, centre in enumerate(centres)]
        if z.where(nearest_centre(moved, cols) != label).isEmpty():
            return z.select(ID, label.cast("int").alias("segment"))
        centres = moved
    raise RuntimeError(f"segments still change after {most_rounds} rounds")


def kmeans_segments(z: DataFrame, k: int = N_SEGMENTS, seed: int = 42, starts: int = 20) -> DataFrame:
    [(centres, _)] = fit_kmeans(z, [Fit(k, seed)], starts=starts)
    return assign_segments(z, centres)


def adjusted_rand_index(a: DataFrame, b: DataFrame, label_a: str = "segment", label_b: str = "segment") -> DataFrame:
    """ARI between two labelings joined on respondent id, in doubles (no overflow)."""
    pairs = a.select(ID, F.col(label_a).alias("_a")).join(b.select(ID, F.col(label_b).alias("_b")), ID)
    cells = pairs.groupBy("_a", "_b").agg(F.count(F.lit(1)).cast("double").alias("_n"))

    def comb2(x):
        return x * (x - F.lit(1.0)) / F.lit(2.0)

    rows = cells.groupBy("_a").agg(F.sum("_n").alias("_r"))
    cols = cells.groupBy("_b").agg(F.sum("_n").alias("_c"))
    s = cells.agg(F.sum(comb2(F.col("_n"))).alias("S"), F.sum("_n").alias("N"))
    a_ = rows.agg(F.sum(comb2(F.col("_r"))).alias("A"))
    b_ = cols.agg(F.sum(comb2(F.col("_c"))).alias("B"))
    t = s.crossJoin(a_).crossJoin(b_)
    e = F.col("A") * F.col("B") / comb2(F.col("N"))
    denom = (F.col("A") + F.col("B")) / F.lit(2.0) - e
    ari = F.when(denom == 0, F.lit(1.0)).otherwise((F.col("S") - e) / denom)
    return t.select(F.coalesce(F.col("N"), F.lit(0.0)).cast("bigint").alias("respondents"), ari.alias("ari"))


def segment_agreement(labels: DataFrame, z: DataFrame, refits: Sequence[list[list[float]]]) -> list[float]:
    """Adjusted Rand index between ``labels`` and the segments of each list of centres, in one pass."""
    cols = [c for c in z.columns if c.startswith("z_")]
    others = F.posexplode(F.array(*[nearest_centre(centres, cols) for centres in refits])).alias("refit", "other")
    cells = z.join(labels, ID).select("segment", others).groupBy("refit", "segment", "other").count().collect()  # pairs of segments
    pairs = lambda counts: sum(n * (n - 1) / 2 for n in counts)
    found = []
    for i in range(len(refits)):
        table: dict[tuple[int, int], int] = {(r["segment"], r["other"]): r["count"] for r in cells if r["refit"] == i}
        sides = [Counter(), Counter()]
        for key, n in table.items():
            for side, label in zip(sides, key, strict=True):
                side[label] += n
        a, b, whole = pairs(sides[0].values()), pairs(sides[1].values()), pairs([sum(table.values())])
        chance = a * b / whole if whole else 0.0
        found.append(1.0 if (a + b) / 2 == chance else (pairs(table.values()) - chance) / ((a + b) / 2 - chance))
    return found


def segment_profiles(complete: DataFrame, labels: DataFrame) -> DataFrame:
    """Raw-scale means and unweighted share per segment, numbered by well-being."""
    joined = complete.join(labels, ID)
    total = joined.agg(F.count(F.lit(1)).alias("_total"))
    prof = joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("respondents"), *[F.avg(c).alias(f"mean_{c}") for c in CLUSTER_FEATURES]
    ).crossJoin(total)
    order = Window.orderBy(F.col("mean_FWBscore").asc(), F.col("segment").asc())
    return prof.select(
        F.col("segment").cast("int").alias("segment"), "respondents",
        (F.lit(100.0) * F.col("respondents") / F.col("_total")).alias("share_pct"),
        *[f"mean_{c}" for c in CLUSTER_FEATURES],
        F.row_number().over(order).cast("int").alias("wellbeing_order"),
    )


def segment_names(profiles: DataFrame, names: dict[str, str] = SEGMENT_NAMES) -> DataFrame:
    """segment -> name from well-being order and, in the middle, subjective knowledge."""
    k = Window.orderBy(F.col("mean_FWBscore").asc(), F.col("segment").asc())
    ranked = profiles.withColumns({"_w": F.row_number().over(k), "_k": F.count(F.lit(1)).over(Window.partitionBy())})
    middle = Window.partitionBy("_mid").orderBy(F.col("mean_SUBKNOWL1").asc(), F.col("segment").asc())
    ranked = ranked.withColumn("_mid", (F.col("_w") > 1) & (F.col("_w") < F.col("_k")))
    ranked = ranked.withColumn("_m", F.row_number().over(middle))
    name = (
        F.when(F.col("_w") == 1, F.lit(names["lowest"]))
        .when(F.col("_w") == F.col("_k"), F.lit(names["highest"]))
        .when(F.col("_m") == 1, F.lit(names["middle_lower_knowledge"]))
        .otherwise(F.lit(names["middle_higher_knowledge"]))
    )
    return ranked.select("segment", name.alias("segment_name"))


def weighted_least_squares(clean: DataFrame) -> tuple[dict[str, float], DataFrame]:
    """Survey-weighted least squares of well-being on standardised predictors.

    Returns the coefficients by term and the rows used (with z predictors).
    The normal equations come from one distributed aggregate of cross-products.
    """
    cols = [REGRESSION_TARGET, *REGRESSION_PREDICTORS]
    rows = clean.na.drop(subset=cols + [WEIGHT]).select(ID, WEIGHT, *cols)
    z = standardize(rows, REGRESSION_PREDICTORS, suffix="_z")
    return _solved(z.agg(*_cross_products(F.col(WEIGHT))).first()), z


def resampled_regressions(z: DataFrame, weights: Sequence[F.Column]) -> list[dict[str, float]]:
    """The regression on rows of :func:`weighted_least_squares` once more for each column of
    ``weights``, which multiplies the survey weight. All of them come from one aggregate."""
    each = z.select("*", F.posexplode(F.array(*weights)).alias("_draw", "_times"))
    sums = each.groupBy("_draw").agg(*_cross_products(F.col(WEIGHT) * F.col("_times"))).orderBy("_draw")
    return [_solved(r) for r in sums.collect()]  # one row for each column of weights


def _cross_products(w: F.Column) -> list[F.Column]:
    """Weighted sums of products of all terms with each other and with the target."""
    xs = [F.lit(1.0)] + [F.col(f"{c}_z") for c in REGRESSION_PREDICTORS]
    sums = [F.sum(w * xs[i] * xs[j]).alias(f"xx_{i}_{j}") for i in range(len(xs)) for j in range(i, len(xs))]
    return sums + [F.sum(w * x * F.col(REGRESSION_TARGET)).alias(f"xy_{i}") for i, x in enumerate(xs)]


def _solved(sums) -> dict[str, float]:
    """Coefficients by term from the row of cross-products."""
    terms = ["intercept", *REGRESSION_PREDICTORS]
    xtx = np.array([[sums[f"xx_{min(i, j)}_{max(i, j)}"] for j in range(len(terms))] for i in range(len(terms))])
    xty = np.array([sums[f"xy_{i}"] for i in range(len(terms))])
    return {t: float(b) for t, b in zip(terms, np.linalg.lstsq(xtx, xty, rcond=None)[0], strict=True)}


def regression_diagnostics(coefficients: dict[str, float], z: DataFrame) -> DataFrame:
    """Weighted R squared and the predictor with the largest absolute coefficient."""
    yhat = F.lit(coefficients["intercept"])
    for c in REGRESSION_PREDICTORS:
        yhat = yhat + F.lit(coefficients[c]) * F.col(f"{c}_z")
    w, y = F.col(WEIGHT), F.col(REGRESSION_TARGET)
    ybar = z.agg((F.sum(w * y) / F.sum(w)).alias("_ybar"))
    out = z.crossJoin(ybar).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(w * (y - yhat) * (y - yhat)).alias("_sse"),
        F.sum(w * (y - F.col("_ybar")) * (y - F.col("_ybar"))).alias("_sst"),
    )
    strongest = sorted(REGRESSION_PREDICTORS, key=lambda c: (-abs(coefficients[c]), c))[0]
    return out.select(
        "rows", (F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"),
        F.lit(strongest).alias("strongest_predictor"),
    )


def weighted_descriptives(complete: DataFrame, labels: DataFrame) -> DataFrame:
    """Survey-weighted share and feature means per segment, with the unweighted count."""
    joined = complete.join(labels, ID)
    total = joined.agg(F.sum(WEIGHT).alias("_wt"))
    w = F.col(WEIGHT)
    out = joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("respondents"), F.sum(w).alias("_sw"),
        *[F.sum(w * F.col(c)).alias(f"_s_{c}") for c in CLUSTER_FEATURES],
    ).crossJoin(total)
    return out.select(
        F.col("segment").cast("int").alias("segment"), "respondents",
        (F.lit(100.0) * F.col("_sw") / F.col("_wt")).alias("weighted_share_pct"),
        *[(F.col(f"_s_{c}") / F.col("_sw")).alias(f"wmean_{c}") for c in CLUSTER_FEATURES],
    )
