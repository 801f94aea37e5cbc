"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its state depends on features of the line and of the lines
before and after it, and on the states of its neighbours. Forward-backward gives each
line's probability of being good; their mean, weighted by line length, is the document's
quality, which a logistic curve turns into a score.

Labels exist for documents only. Training starts with each line labelled as its document;
after the first fit, lines of bad documents that look good are relabelled and the model is
fitted again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ..sources.tables import read_table
from .languages import held_out_fold
from .textarrays import span_hashes, text_slices, utf8_buffer, words

TRAINING_DOCS = 6_000  # labelled documents that the fit uses at most
STEPS = 120
CLASSES = {  # characters whose share of a line is a feature
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "symbols": b"#*$%&|<>{}[]=+~^\\_@/",
    "shouts": b"!?",
    "pauses": b".,;:",
}
FEATURES = len(CLASSES) + 4


def line_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line, and the first line of each text (a null or empty text has one)."""
    data, offsets = utf8_buffer(column)
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    # A text's own start comes before a start left by the last line break of the text before it.
    first = np.searchsorted(breaks, offsets[:-1]) + np.arange(len(column))
    owner = np.repeat(np.arange(len(column)), np.diff(np.append(first, len(starts))))
    ends = np.append(starts[1:], len(data)) - 1
    last = np.append(first[1:], len(starts)) - 1
    ends[last] = offsets[1:]
    starts[first] = offsets[:-1]
    lengths = np.maximum(ends - starts, 0)

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return sums[ends] - sums[starts]

    word_starts, word_ends, _ = words(data, offsets)
    hashes = span_hashes(data, word_starts, word_ends)
    at = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    again = np.zeros(len(hashes) + 1, np.int64)
    again[2:] = np.cumsum(hashes[1:] == hashes[:-1])
    n_words = np.maximum(at[1] - at[0], 1)
    columns = []
    for chars in CLASSES.values():
        table = np.zeros(256, bool)
        table[list(chars)] = True
        columns.append(total(table[data]) / n_words)
    columns[0] = columns[0] * n_words / (lengths + 1)
    repeated = np.maximum(again[at[1]] - again[np.minimum(at[0] + 1, at[1])], 0)
    columns += [repeated / n_words, np.log1p(lengths), lengths / n_words / 10, (at[1] == at[0]).astype(float)]
    return np.minimum(np.stack(columns, axis=1), 12.0), lengths, np.append(first, len(owner))


def with_neighbours(features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the lines before and after it in the same text, and a constant."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.column_stack([features, before, after, np.ones(len(features))])


def forward_backward(good: np.ndarray, pairs: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and expected counts of neighbouring state pairs.

    ``good`` is the log-odds of the good state from the features alone, ``pairs`` the
    log-weight of each pair of states. All texts advance together, one line at a time.
    """
    emit = np.stack([1 / (1 + np.exp(np.clip(good, -30, 30))), 1 / (1 + np.exp(-np.clip(good, -30, 30)))], axis=1)
    move = np.exp(pairs - pairs.max())
    lines = np.diff(first)
    order = np.argsort(-lines, kind="stable")
    starts, lines = first[:-1][order], lines[order]
    active = [int(n) for n in np.searchsorted(-lines, -np.arange(1, (lines.max() if len(lines) else 0) + 1), side="right")]
    ahead, back = emit.copy(), np.ones_like(emit)
    for t, n in enumerate(active):
        at = starts[:n] + t
        if t:
            ahead[at] = (ahead[at - 1] @ move) * emit[at]
        ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        at = starts[: active[t]] + t
        back[at - 1] = (emit[at] * back[at]) @ move.T
        back[at - 1] /= back[at - 1].sum(axis=1, keepdims=True)
    both = ahead * back
    inner = np.ones(len(good), bool)
    inner[first[:-1]] = False
    at = np.flatnonzero(inner)
    joint = ahead[at - 1][:, :, None] * move * (emit[at] * back[at])[:, None, :]
    joint /= joint.sum(axis=(1, 2), keepdims=True) + 1e-300
    return both[:, 1] / both.sum(axis=1), joint.sum(axis=0)


@dataclass
class LineQualityModel:
    weights: np.ndarray
    pairs: np.ndarray
    curve: tuple[float, float]  # slope and shift from line quality to score

    def document_quality(self, features: np.ndarray, lengths: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Length-weighted mean probability of the lines of each text."""
        good, _ = forward_backward(with_neighbours(features, first) @ self.weights, self.pairs, first)
        heavy = lengths + 1
        return np.add.reduceat(good * heavy, first[:-1]) / np.add.reduceat(heavy, first[:-1])

    def scores(self, column: pa.Array) -> np.ndarray:
        quality = self.document_quality(*line_features(column))
        return 1 / (1 + np.exp(-(self.curve[0] * quality + self.curve[1])))


def _fit_chain(inputs: np.ndarray, states: np.ndarray, first: np.ndarray, weights: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood of the lines' states by Adam steps over all training lines."""
    inner = np.ones(len(states), bool)
    inner[first[:-1]] = False
    at = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (states[at - 1], states[at]), 1)
    flat = np.concatenate([weights, pairs.ravel()])
    speed, power = np.zeros_like(flat), np.zeros_like(flat)
    for step in range(1, STEPS + 1):
        good, expected = forward_backward(inputs @ flat[:-4], flat[-4:].reshape(2, 2), first)
        slope = np.concatenate([inputs.T @ (states - good), (seen - expected).ravel()]) / len(states) - 1e-4 * flat
        speed, power = 0.9 * speed + 0.1 * slope, 0.99 * power + 0.01 * slope**2
        flat += 0.15 * (speed / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.99**step)) + 1e-8)
    return flat[:-4], flat[-4:].reshape(2, 2)


def fit_line_quality(features: np.ndarray, lengths: np.ndarray, first: np.ndarray, labels: np.ndarray) -> LineQualityModel:
    """Fit to the lines of labelled texts; ``labels`` is 1 for each good text, else 0."""
    if len(set(labels.tolist())) < 2:  # nothing to tell apart: every text scores as the labels do
        return LineQualityModel(np.zeros(3 * FEATURES + 1), np.zeros((2, 2)), (0.0, 4.0 if labels.sum() or not len(labels) else -4.0))
    inputs = with_neighbours(features, first)
    owner = np.repeat(np.arange(len(labels)), np.diff(first))
    weights, pairs = _fit_chain(inputs, labels[owner], first, np.zeros(inputs.shape[1]), np.zeros((2, 2)))
    good, _ = forward_backward(inputs @ weights, pairs, first)
    states = np.where(labels[owner] == 1, 1, (good > 0.5).astype(int))
    model = LineQualityModel(*_fit_chain(inputs, states, first, weights, pairs), (1.0, 0.0))
    quality = model.document_quality(features, lengths, first)
    design, curve = np.column_stack([quality, np.ones(len(quality))]), np.zeros(2)
    for _ in range(25):  # Newton steps of a logistic regression with a slight pull to zero
        p = 1 / (1 + np.exp(-design @ curve))
        bend = (design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        curve += np.linalg.solve(bend, design.T @ (labels - p) - 1e-2 * curve)
    return LineQualityModel(model.weights, model.pairs, (float(curve[0]), float(curve[1])))


def train_line_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS) -> LineQualityModel:
    """Fit on at most ``most`` rows of ``labels`` (``doc_id``, ``quality`` 0 or 1), drawn by a hash of the id.

    Line features are computed by Spark; only those of the drawn texts reach the driver.
    """
    drawn = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                features, lengths, first = line_features(part.column("text"))
                cut = [(features[a:b].astype("<f4").tobytes(), lengths[a:b].astype("<i8").tobytes()) for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("quality"), *(pa.array(c, pa.binary()) for c in zip(*cut, strict=True))], names=["doc_id", "quality", "features", "lengths"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(drawn), "doc_id")  # at most ``most`` rows
    rows = texts.mapInArrow(describe, "doc_id bigint, quality int, features binary, lengths binary").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("features", "ascending")]) if rows.num_rows else rows
    features = np.frombuffer(b"".join(rows.column("features").to_pylist()), "<f4").reshape(-1, FEATURES).astype(float)
    lengths = [np.frombuffer(x, "<i8") for x in rows.column("lengths").to_pylist()]
    first = np.cumsum([0, *(len(x) for x in lengths)])
    return fit_line_quality(features, np.concatenate([*lengths, np.zeros(0, np.int64)]), first, rows.column("quality").to_numpy().astype(int))


def quality_score(model: LineQualityModel, text: Column) -> Column:
    """Quality score (0 to 1) of a text column; a null text counts as empty."""

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        parts = [model.scores(part.column("text")) for part in text_slices(batch, "text")]
        return pa.array(np.concatenate([*parts, np.zeros(0)]))

    return score(text.cast("string"))


def document_quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every text in ``documents``, learned from labels outside the held-out third."""
    docs = read_table(spark, base, "documents")
    model = train_line_quality(docs, read_table(spark, base, "labels").where(~held_out_fold(3, 1)))
    scored = docs.select("doc_id", quality_score(model, F.col("text")).alias("score"))
    return scored.select("doc_id", held_out_fold(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
