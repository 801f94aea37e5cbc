"""Lempel-Ziv fingerprints: texts that would compress well together get similar ones.

A text is parsed as an LZ78 compressor would: from left to right, each phrase is the
shortest run of words not yet in the dictionary. The phrases are hashed and the smallest
hashes form the fingerprint. The overlap of two fingerprints estimates the share of phrases
that two texts have in common. Words longer than 24 bytes are parsed byte by byte, so text
without spaces between words has phrases too.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from ..sources.tables import read_table
from .textarrays import mix64, span_hashes, text_slices, utf8_buffer, words

KEPT = 128
LONG_WORD = 24
NO_ID = -(1 << 63)  # stands for a null id while documents are in order
_MASK = (1 << 61) - 1


def phrase_hashes(symbols: list[int]) -> list[int]:
    """Hash of each phrase of the parse; the last, unfinished phrase counts too."""
    seen: set[int] = set()
    add, phrase = seen.add, 0
    for symbol in symbols:
        phrase = (phrase * 1_000_003 + symbol) & _MASK
        if phrase not in seen:
            add(phrase)
            phrase = 0
    return list(seen)


def _symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, or byte of a long word, and the first one of each text."""
    data, offsets = utf8_buffer(column)
    starts, ends, first = words(data, offsets)
    long = np.flatnonzero(ends - starts > LONG_WORD)
    if len(long):
        single = np.concatenate([np.arange(starts[i], ends[i]) for i in long])
        rest = np.delete(np.arange(len(starts)), long)
        starts, ends = np.concatenate([starts[rest], single]), np.concatenate([ends[rest], single + 1])
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], ends[order]
        first = np.searchsorted(starts, offsets)
    return span_hashes(data, starts, ends) >> np.uint64(4), first


def fingerprints(column: pa.Array) -> list[str]:
    """Fingerprint of each text: its smallest phrase hashes in base 64; empty without words."""
    symbols, first = _symbols(column)
    found = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        hashes = mix64(np.array(phrase_hashes(symbols[a:b].tolist()), np.uint64)) >> np.uint64(32)
        found.append(base64.b64encode(np.unique(hashes)[:KEPT].astype("<u4").tobytes()).decode())
    return found


def fingerprint_likeness(one: str, other: str) -> float:
    """Estimated share of common phrases, 0 to 1; two texts without words are alike."""
    if one == other:
        return 1.0
    a, b = (np.frombuffer(base64.b64decode(x), "<u4") for x in (one, other))
    lowest = np.union1d(a, b)[:KEPT]
    return float(np.isin(lowest, a, assume_unique=True)[np.isin(lowest, b, assume_unique=True)].sum() / len(lowest))


@F.arrow_udf(StringType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    return pa.array([x for part in text_slices(batch, "text") for x in fingerprints(part.column("text"))], pa.string())


@F.arrow_udf(DoubleType())
def _likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    pairs = zip(one.to_pylist(), other.to_pylist(), strict=True)
    return pa.array([None if a is None or b is None else fingerprint_likeness(a, b) for a, b in pairs], pa.float64())


def phrase_fingerprint(text: Column) -> Column:
    """Fingerprint of a text column. Equal texts have equal fingerprints; null counts as empty."""
    return _fingerprint(text)


def phrase_likeness(one: Column, other: Column) -> Column:
    """Likeness of two fingerprint columns; null if either is."""
    return _likeness(one, other)


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of ``documents`` (``doc_id``, ``text``; others are ignored) and how they stand a large edit.

    The edited text keeps the first half and ends with the beginning of the next document by
    descending ``doc_id``; after the last comes the first. ``near_edited`` is the likeness to it,
    ``near_next`` that to the next document. A null text is empty. Null ids come last; rows that
    share an id follow their text. Documents are dealt into runs of consecutive ids; each run also
    gets the first document of the run after it, so the next text is found within a run and texts
    are shuffled once.
    """
    spark = documents.sparkSession
    key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID))
    docs = documents.select(key.alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    runs = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.approxQuantile("doc_id", [i / runs for i in range(1, runs)], 0.2 / runs)
    cuts = F.array(*[F.lit(int(x)).cast("bigint") for x in sorted(set(cuts))]) if cuts else F.array().cast("array<bigint>")
    run = -F.size(F.filter(cuts, lambda c: c < F.col("doc_id")))  # ascending runs hold descending ids
    heads = docs.select("doc_id").groupBy(run.alias("run")).agg(F.max("doc_id").alias("head")).orderBy("run").collect()  # one row for each run
    before = {h["head"]: heads[i - 1]["run"] for i, h in enumerate(heads)}  # the first head follows the last run
    rows = docs.withColumns({"run": run, "copy": F.lit(0)})
    if before:
        moved = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
        rows = rows.union(docs.where(F.col("doc_id").isin(list(before))).withColumns({"run": moved[F.col("doc_id")], "copy": F.lit(1)}))
    order = Window.partitionBy("run").orderBy("copy", F.desc("doc_id"), "text")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 2) as int))"), F.substring(F.col("next_text"), F.lit(1), half))
    marked = (
        rows.withColumns({"next_text": F.coalesce(F.lead("text").over(order), F.lit("")), "place": F.row_number().over(order)})
        .withColumn("edited", edited)
        .select(
            "run", "place", "copy", "doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
            phrase_fingerprint(F.col("text")).alias("fingerprint"), phrase_fingerprint(F.col("edited")).alias("edited_fingerprint"),
        )
        .sortWithinPartitions("run", "place")
    )
    return marked.mapInArrow(
        _compare_with_next,
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    ).withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def _compare_with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Likeness to the edited text and to the next row's; the last row of a run is a copy that only serves as next."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        yield from _compared(table)
        held = table.slice(table.num_rows - 1).to_batches()[0]


def _compared(table: pa.Table) -> Iterator[pa.RecordBatch]:
    own, edited = table.column("fingerprint").to_pylist(), table.column("edited_fingerprint").to_pylist()
    real = [i for i, copy in enumerate(table.column("copy").to_pylist()[:-1]) if not copy]
    if real:
        rows = table.take(pa.array(real)).select(["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint"])
        rows = rows.append_column("near_edited", pa.array([fingerprint_likeness(own[i], edited[i]) for i in real]))
        rows = rows.append_column("near_next", pa.array([fingerprint_likeness(own[i], own[i + 1]) for i in real]))
        yield from rows.combine_chunks().to_batches()


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table, each compared with its edited text and the next document."""
    return edited_fingerprints(read_table(spark, base, "documents"))
