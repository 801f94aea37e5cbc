"""Language identification as a mixture: which languages a text holds, and in what shares.

A model holds, for each language, the probability of byte trigrams inside words. A text's
words get a likelihood under every language from their trigrams; expectation-maximisation
then estimates the share of each language. Of the sets made by the largest one, two, three
... languages, the one with the best likelihood less a penalty for each further language is
chosen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from ..sources.tables import read_table
from .textarrays import lower_ascii_table, runs, text_slices, utf8_buffer

UNKNOWN = "und"
PREDICTION = StructType().add("lang_pred", StringType()).add("score", DoubleType()).add("languages", ArrayType(StringType()))
GRAMS = 1 << 16
ROUNDS = 8
BLOCK_CELLS = 1 << 22  # likelihoods held at once: words times languages
PENALTY = 4.0  # times the logarithm of the number of words, for each further language


@dataclass
class LanguageModel:
    """``weights[i]`` holds the log-probability of each hashed trigram in ``names[i]``."""

    names: list[str]
    weights: np.ndarray


def _letters() -> np.ndarray:
    """Lower-case ASCII letters and all bytes of other characters stay; the rest become spaces."""
    table = lower_ascii_table()
    table[[b for b in range(128) if not chr(b).isalpha()]] = 32
    return table


def _trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed trigram around each byte of a word, start of each word, and first word of each text."""
    data, offsets = utf8_buffer(column)
    data = _letters()[data]
    inside = data != 32
    starts, ends = runs(inside, offsets)
    before, after = np.full(len(data), 32, np.uint32), np.full(len(data), 32, np.uint32)
    before[1:], after[:-1] = data[:-1], data[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    before[borders] = after[borders - 1] = 32  # a text's trigrams don't depend on its neighbours
    grams = (before << 16) | (data.astype(np.uint32) << 8) | after
    grams = ((grams * np.uint32(2654435761)) >> np.uint32(16)).astype(np.uint16)[inside]
    lengths = ends - starts
    return grams, np.cumsum(lengths) - lengths, np.searchsorted(starts, offsets)


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from ``docs`` (``text``, ``lang``): trigram counts over all rows with a language.

    At most one count for each language and hashed trigram reaches the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in text_slices(batch, "text"):
                grams, starts, first = _trigrams(part.column("text"))
                borders = np.append(starts, len(grams))[first]
                for lang, a, b in zip(part.column("lang").to_pylist(), borders[:-1], borders[1:], strict=True):
                    if b > a:
                        own = totals.setdefault(lang, np.zeros(GRAMS, np.int64))
                        if b - a < 4096:
                            np.add.at(own, grams[a:b], 1)
                        else:
                            own += np.bincount(grams[a:b], minlength=GRAMS)
        for lang, own in totals.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(seen), "gram": seen, "n": own[seen]})

    counts = (
        docs.where("lang is not null and text is not null")
        .select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
        .mapInArrow(count, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    langs = counts.column("lang").to_numpy()
    names = sorted(set(langs))
    weights = np.full((len(names), GRAMS), 0.5, np.float32)
    for i, name in enumerate(names):
        own = langs == name
        weights[i, counts.column("gram").to_numpy()[own]] += counts.column("n").to_numpy()[own]
    return LanguageModel(names, np.log(weights / weights.sum(axis=1, keepdims=True)))


def mixture_shares(model: LanguageModel, column: pa.Array, most: int = BLOCK_CELLS) -> np.ndarray:
    """Share of each language in each text, zero outside the chosen set; all zero without words.

    Likelihoods are held for blocks of words, ``most`` numbers at a time. If the texts need several
    blocks, each pass over the words computes them again, so a long text under many languages
    takes time in proportion to both but no more memory.
    """
    grams, starts, first = _trigrams(column)
    shares = np.zeros((len(column), len(model.names)))
    full = np.flatnonzero(np.diff(first))
    if not len(full) or not model.names:
        return shares
    begins, words = first[:-1][full], np.diff(first)[full]
    step = max(1, most // len(model.names))
    ends = np.append(starts, len(grams))

    def block(a: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Likelihood of the words from ``a`` on, the texts they belong to and each one's first word."""
        b = min(a + step, len(starts))
        own, inside = grams[ends[a] : ends[b]], starts[a:b] - starts[a]
        log_like = np.stack([np.add.reduceat(w[own], inside) for w in model.weights], axis=1)
        texts = np.arange(np.searchsorted(begins, a, side="right") - 1, np.searchsorted(begins, b))
        return np.exp(log_like - log_like.max(axis=1, keepdims=True)), texts, np.maximum(begins[texts] - a, 0)

    places = range(0, len(starts), step)
    kept = [block(0)] if len(places) == 1 else None

    def total(of_words: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum over each text's words of ``of_words``, given their likelihoods and texts."""
        sums = np.zeros((len(full), len(model.names)))
        for likes, texts, at in kept or map(block, places):
            owner = np.repeat(texts, np.diff(np.append(at, len(likes))))
            sums[texts] += np.add.reduceat(of_words(likes, owner), at)
        return sums

    def parts(likes: np.ndarray, owner: np.ndarray) -> np.ndarray:
        weighted = likes * mix[owner]
        return weighted / (weighted.sum(axis=1, keepdims=True) + 1e-300)

    mix = np.full((len(full), len(model.names)), 1 / len(model.names))
    for _ in range(ROUNDS):
        mix = total(parts) / words[:, None]
    # The k largest shares make the k-th set; running sums give the fit of all sets in one pass.
    order = np.argsort(-mix, axis=1, kind="stable")
    ranked = np.take_along_axis(mix, order, axis=1) + 1e-12
    fit = total(lambda likes, owner: np.log(np.cumsum(np.take_along_axis(likes, order[owner], axis=1) * ranked[owner], axis=1) + 1e-300))
    held = np.cumsum(ranked, axis=1)
    fit -= words[:, None] * np.log(held) + PENALTY * np.arange(len(model.names)) * np.log(words + 1)[:, None]
    size = fit.argmax(axis=1)[:, None]
    chosen = np.where(np.arange(len(model.names)) <= size, ranked / np.take_along_axis(held, size, axis=1), 0)
    ordered = np.zeros_like(mix)
    np.put_along_axis(ordered, order, chosen, axis=1)
    shares[full] = ordered
    return shares


def text_language(model: LanguageModel, text: Column) -> Column:
    """Language of a text column: ``lang_pred`` (the largest share), ``score`` (that share) and ``languages``.

    ``languages`` is the chosen set, largest share first. A text that is null or has no
    letter, or any text under an empty model, is ``und`` with score 0.
    """

    @F.arrow_udf(PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        names = np.array([*model.names, UNKNOWN], object)
        labels, scores, sets = [], [], []
        for part in text_slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text"):
            shares = mixture_shares(model, part.column("text"))
            labels += names[np.column_stack([shares, np.full(len(shares), 1e-9)]).argmax(axis=1)].tolist()
            scores += shares.max(axis=1, initial=0.0).tolist()
            sets += [[names[i] for i in np.argsort(-x, kind="stable") if x[i] > 0] for x in shares]
        columns = [pa.array(labels, pa.string()), pa.array(scores, pa.float64()), pa.array(sets, pa.list_(pa.string()))]
        return pa.StructArray.from_arrays(columns, names=PREDICTION.fieldNames())

    text = text.cast("string")
    return predict(F.when(text.rlike(r"\p{L}"), text))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id`` and the fields of :func:`text_language` for every row of ``docs`` (``doc_id``, ``text``)."""
    return docs.select("doc_id", text_language(model, F.col("text")).alias("found")).select("doc_id", "found.*")


def held_out_fold(folds: int, fold: int) -> Column:
    """True on documents whose CRC-32 of the id as text leaves ``fold`` when divided by ``folds``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds == fold


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every text in ``documents``, learned from the three quarters that are not held out."""
    docs = read_table(spark, base, "documents")
    model = fit_languages(docs.where(~held_out_fold(4, 2)))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out_fold(4, 2).alias("held_out"), "lang_pred", "score", "languages")
