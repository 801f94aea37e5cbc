"""Pack documents into training sequences: best fit that keeps copies and sources apart.

Documents are dealt by hash into groups of a bounded size and every group is packed on its
own, longest piece first. Open bins are ordered by the room they have left and carry
bitmaps of the duplicate clusters and sources they hold. For each piece the search starts
at the least room that fits it and moves on until the tightest compatible bin is found; if
there is none, a new bin opens. A bin is compatible if it holds no document of the same
duplicate cluster and fewer than ``per_source`` of the same source.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..sources.tables import read_table
from .near_copies import near_duplicates
from .word_columns import word_count, words_of

CAPACITY = 2048
PER_SOURCE = 2
GROUP_PIECES = 20_000
COPY_SIMILARITY = 0.8  # from it, two texts are near copies


def _bits(values: Sequence, least: int) -> list[int]:
    """A bit for each value that occurs at least ``least`` times; rarer ones can't conflict and have none."""
    counts = Counter(values)
    bits = {v: 1 << i for i, v in enumerate(v for v, n in counts.items() if n >= least)}
    return [bits.get(v, 0) for v in values]


def best_fit(lengths: Sequence[int], clusters: Sequence, sources: Sequence, capacity: int, per_source: int) -> list[int]:
    """Bin of each piece; pieces are at most ``capacity`` long."""
    cluster_bits, source_bits = _bits(clusters, 2), _bits(sources, per_source + 1)
    held: list[int] = []  # clusters in each bin
    levels: list[list[int]] = []  # sources that occur at least once, twice, ... in each bin
    room: list[tuple[int, int]] = []  # room left and bin, in order
    places = [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        cluster, source = cluster_bits[i], source_bits[i]
        at = bisect_left(room, (lengths[i], -1))
        while at < len(room) and (held[room[at][1]] & cluster or levels[room[at][1]][-1] & source):
            at += 1
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            left, chosen = capacity, len(held)
            held.append(0)
            levels.append([0] * per_source)
        places[i] = chosen
        held[chosen] |= cluster
        own = levels[chosen]
        for k in range(per_source):
            if not own[k] & source:
                own[k] |= source
                break
        if left > lengths[i]:
            insort(room, (left - lengths[i], chosen))
    return places


def pack_documents(docs: DataFrame, length: str, cluster: str, source: str, capacity: int = CAPACITY, per_source: int = PER_SOURCE) -> DataFrame:
    """Assign every row of ``docs`` to sequences of at most ``capacity`` units.

    ``length``, ``cluster`` and ``source`` name columns; ``doc_id`` identifies a document.
    Returns ``doc_id``, ``piece``, ``start`` and ``length`` of the piece in the document,
    ``bin_id`` and ``position`` in the bin. A document longer than ``capacity`` is cut into
    pieces that fill a bin each, and a rest. Repeated rows are packed one by one. A null
    cluster or source conflicts with nothing. A document without length has one row with no bin.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.greatest(F.coalesce(F.col(length), F.lit(0)), F.lit(0)).cast("bigint")
    rows = docs.select(F.col("doc_id"), size.alias("_n"), F.col(cluster).cast("string").alias("_c"), F.col(source).cast("string").alias("_s"))
    last = F.greatest(F.ceil(F.col("_n") / capacity) - 1, F.lit(0))
    pieces = rows.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("bigint"), last))).select(
        "doc_id", "piece", (F.col("piece") * capacity).alias("start"), F.least(F.lit(capacity), F.col("_n") - F.col("piece") * capacity).alias("length"), "_c", "_s"
    ).checkpoint()
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    fields = "doc_id bigint, piece bigint, start bigint, length bigint, bin_id string, position int"

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        order = [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("_c", "ascending"), ("_s", "ascending")]
        table = table.sort_by(order)
        apart = lambda name: [object() if v is None else v for v in table.column(name).to_pylist()]
        bins = best_fit(table.column("length").to_pylist(), apart("_c"), apart("_s"), capacity, per_source)
        seen: Counter = Counter()
        positions = []
        for b in bins:
            positions.append(seen[b])
            seen[b] += 1
        names = pa.array([f"{key[0].as_py()}-{b}" for b in bins], pa.string())
        return table.select(["doc_id", "piece", "start", "length"]).append_column("bin_id", names).append_column("position", pa.array(positions, pa.int32()))

    full = pieces.where("length > 0").withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    packed = full.groupBy("_group").applyInArrow(pack, fields)
    empty = pieces.where("length = 0").select("doc_id", "piece", "start", "length", F.lit(None).cast("string").alias("bin_id"), F.lit(None).cast("int").alias("position"))
    return packed.unionByName(empty)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Pack the whole ``documents`` table by words, near copies apart."""
    return pack_copies_apart(read_table(spark, base, "documents"))


def pack_copies_apart(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` like ``pack_texts``, with each group of near copies, whatever their case, as one cluster."""
    text = F.lower("text")
    key = F.xxhash64("doc_id", text)  # ids can be null, or shared by different texts
    found = near_duplicates(docs.select(key.alias("doc_id"), text.alias("text")), COPY_SIMILARITY)
    clusters = found.groupBy(F.col("doc_id").alias("key")).agg(F.min("component_id").alias("cluster"))
    rows = docs.select("doc_id", word_count(F.col("text")).alias("words"), key.alias("key"), "source")
    return pack_documents(rows.join(clusters, "key"), "words", "cluster", "source")


def pack_texts(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``, ``source``) with the words of each text as its length.

    Texts with the same words, whatever the case, are one cluster. This is enough where near
    copies are gone already.
    """
    cluster = F.xxhash64(F.array_join(words_of(F.lower("text")), " "))
    rows = docs.select("doc_id", word_count(F.col("text")).alias("words"), cluster.alias("cluster"), "source")
    return pack_documents(rows, "words", "cluster", "source")
