"""Near-duplicate documents: candidates from an LSH forest, links confirmed on whole shingle sets.

Two documents are linked when their sets of distinct five-word shingles have a Jaccard
similarity of at least ``similarity``. The work runs in four steps:

1. Every text becomes a set key, the set's size and a signature of 128 minimum hashes, one
   byte each. Documents with equal sets collapse to the one with the smallest id.
2. LSH forest: the signatures are sorted in several orders, each a permutation of the 128
   places. Neighbours that share a prefix of at least three bytes form a region. Regions
   with more than 1,024 documents are split by longer prefixes, so the depth adapts to the
   density. Inside a region, signatures that agree enough join a coarse group.
3. The coarse groups are joined over all orders. Each document's shingles are read again
   and sent once to its group, where links are confirmed exactly: a search from document to
   document compares only with those not reached yet, so no list of all pairs is made.
   Groups with too many shingles for one task are dealt into blocks of several sorted
   orders instead, which overlap, so their links meet again in step 4.
4. Connected components over the confirmed links. In groups that were dealt into blocks,
   documents of different components are then compared if they share one of their rarest
   shingles. Linked sets always do, so no link depends on two documents having met in a
   sorted order, while texts that only share a template don't meet.

A pair exactly at the limit is missed about once in 7,000 at 0.85 and once in 10,000 at 0.8:
it shares no region in any order, or its signatures agree too little. Lower limits get more
orders for this. Pairs nearer to each other are missed less often still.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..sources.tables import read_table
from .components import connected_components
from .textarrays import lower_ascii_table, mix64, span_hashes, text_slices, utf8_buffer, words

SHINGLE_WORDS = 5
PLACES = 128  # minimum hashes in a signature
ORDERS = 12  # sorted orders of the forest at a limit of 0.85 or more
LEAST_PREFIX = 3
REGION_DOCS = 1024
GROUP_SHINGLES = 2_000_000  # most shingles that one confirming task holds together
BUCKETS = 1 << 20  # of shingles whose documents are counted together
SLACK = 0.13  # four standard errors of a similarity of 0.85 estimated from 128 places

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(1, 2**63, PLACES, dtype=np.uint64) | np.uint64(1)
_STEPS = _rng.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def _forest_size(similarity: float) -> tuple[int, float]:
    """Number of orders and slack with which pairs at this limit are missed no more often than at 0.85."""
    limit = min(similarity, 0.85)
    orders = math.ceil(ORDERS * math.log(1 - 0.85**LEAST_PREFIX) / math.log(1 - limit**LEAST_PREFIX))
    return orders, SLACK * math.sqrt(limit * (1 - limit) / (0.85 * 0.15))


def _shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts, and the index of each text's first one (repeats included)."""
    data, offsets = utf8_buffer(column)
    data = lower_ascii_table()[data]
    starts, ends, first = words(data, offsets)
    hashes = span_hashes(data, starts, ends)
    counts = np.diff(first)
    rolled = np.zeros(len(hashes), np.uint64)
    for k in range(SHINGLE_WORDS):
        part = hashes[k:]
        rolled[: len(part)] += part * _STEPS[k]
    # A text of w words has w - 4 shingles; a shorter one has a single shingle of all its words.
    per_text = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    for i in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        own = hashes[first[i] : first[i + 1]]
        rolled[first[i]] = (own * _STEPS[: len(own)]).sum() + np.uint64(len(own))
    borders = np.concatenate([[0], np.cumsum(per_text)])
    index = np.repeat(first[:-1] - borders[:-1], per_text) + np.arange(borders[-1])
    return mix64(rolled[index]), borders


def _profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            hashes, borders = _shingles(part.column("text"))
            full = np.flatnonzero(np.diff(borders))
            signature = np.zeros((part.num_rows, PLACES), np.uint8)
            if len(full):
                for k in range(PLACES):
                    least = np.minimum.reduceat(hashes * _FACTORS[k], borders[full])
                    signature[full, k] = mix64(least) & np.uint64(255)
            sizes, keys = np.zeros(part.num_rows, np.int64), np.zeros((part.num_rows, 2), np.uint64)
            for i in full:
                own = np.unique(hashes[borders[i] : borders[i + 1]])
                sizes[i] = len(own)
                keys[i] = own.sum(), mix64(own).sum()
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(sizes),
                    pa.array([x.tobytes() for x in keys], pa.binary()),
                    pa.array([x.tobytes() for x in signature], pa.binary()),
                ],
                names=["doc_id", "n_shingles", "set_key", "signature"],
            )


def _near(signatures: np.ndarray, one: np.ndarray, least: float) -> np.ndarray:
    """Which signatures agree with ``one`` in at least the share expected at ``least``."""
    share = (signatures == one).mean(axis=1)
    return (share - 1 / 256) / (1 - 1 / 256) >= least


def _regions(rows: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of sorted signatures that share a prefix, split deeper where they are dense."""
    if len(rows) < 2:
        return
    same = rows[1:] == rows[:-1]
    prefix = np.where(same.all(axis=1), PLACES, same.argmin(axis=1))  # shared with the row before
    todo = [(0, len(rows), LEAST_PREFIX)]
    while todo:
        start, stop, depth = todo.pop()
        cuts = start + 1 + np.flatnonzero(prefix[start : stop - 1] < depth)
        for a, b in zip([start, *cuts], [*cuts, stop], strict=True):
            if b - a < 2:
                continue
            if b - a <= REGION_DOCS:
                yield a, b
            elif depth < PLACES:
                todo.append((a, b, depth + 1))
            else:  # equal signatures: consecutive blocks that overlap by half
                for c in range(a, b - REGION_DOCS // 2, REGION_DOCS // 2):
                    yield c, min(c + REGION_DOCS, b)


def _forest_links(least: float):
    """Links from each coarse group's first document to its others, region by region."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= 100_000:
                yield from _link_block(held, least)
                # The tail goes on to the next block, so a region on the border is seen whole.
                held = [batch.slice(max(0, batch.num_rows - REGION_DOCS))]
                size = held[0].num_rows
        if held:
            yield from _link_block(held, least)

    return links


def _link_block(held: list[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(held)
    ids = table.column("doc_id").to_numpy()
    trees = table.column("tree").to_numpy()
    rows = np.frombuffer(b"".join(table.column("path").to_pylist()), np.uint8).reshape(-1, PLACES)
    sources, targets = [], []
    for tree in np.unique(trees):
        at = np.flatnonzero(trees == tree)
        own, names = rows[at], ids[at]
        for a, b in _regions(own):
            left = np.arange(a, b)
            while len(left) > 1:
                todo, left = [left[0]], left[1:]
                root = names[todo[0]]
                while todo and len(left):
                    hit = _near(own[left], own[todo.pop()], least)
                    if hit.any():
                        found = left[hit]
                        sources.append(np.full(len(found), root))
                        targets.append(names[found])
                        todo += found.tolist()
                        left = left[~hit]
    if sources:
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(sources), pa.int64()), pa.array(np.concatenate(targets), pa.int64())], names=["a", "b"]
        )


def _shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by its sorted distinct shingle hashes."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            hashes, borders = _shingles(part.column("text"))
            sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(borders[:-1], borders[1:], strict=True)]
            at = part.schema.get_field_index("text")
            yield part.set_column(at, "shingles", pa.array(sets, pa.binary())).select(["cell", "doc_id", "shingles"])


def confirm_links(ids: np.ndarray, sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Smallest id that each document reaches over exact links within the given sets."""
    order = np.argsort(ids, kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1]
    borders = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(codes.max() + 1, bool)
    percent = round(similarity * 100)
    label = np.empty(len(ids), ids.dtype)
    left, flat = np.arange(len(ids)), codes  # documents not reached yet, and their shingles
    while len(left):
        todo, root = [left[0]], ids[order[left[0]]]
        label[order[left[0]]] = root
        left, flat = left[1:], flat[sizes[left[0]] :]
        while todo and len(left):
            one = todo.pop()
            own = codes[borders[one] : borders[one + 1]]
            marked[own] = True
            starts = np.concatenate([[0], np.cumsum(sizes[left])])[:-1]
            common = np.add.reduceat(marked[flat], starts, dtype=np.int64)
            marked[own] = False
            hit = 100 * common >= percent * (sizes[left] + sizes[one] - common)
            if hit.any():
                label[order[left[hit]]] = root
                todo += left[hit].tolist()
                flat, left = flat[np.repeat(~hit, sizes[left])], left[~hit]
    return label


def _confirm_cell(similarity: float):
    def confirm(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("shingles")]
        return pa.table({"doc_id": ids, "root": confirm_links(ids, sets, similarity)})

    return confirm


def _deal_blocks(most: int):
    """Number blocks of at most ``most`` shingles along rows sorted by group, order and signature."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, number, held, last = TaskContext.get().partitionId(), 0, 0, None
        for batch in batches:
            cells = []
            for group, tree, size in zip(*(batch.column(c).to_pylist() for c in ("component", "tree", "n_shingles")), strict=True):
                if (group, tree) != last or held + size > most:
                    number, held, last = number + 1, 0, (group, tree)
                held += size
                cells.append(f"{part}-{number}")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(cells, pa.string())], names=["doc_id", "cell"])

    return deal


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents hold a shingle of each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for part in text_slices(batch, "text"):
            hashes, borders = _shingles(part.column("text"))
            for a, b in zip(borders[:-1], borders[1:], strict=True):
                counts[np.unique(hashes[a:b]) % np.uint64(BUCKETS)] += 1
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["bucket", "n"])


def _rarest_shingles(counts: np.ndarray, similarity: float):
    """The rarest shingles of each document, so many that two linked sets have one in common.

    A set can miss at most the share 1 - ``similarity`` of its shingles in a linked one. So if
    both are sorted by the same order, their first shingles up to one more than that share meet.
    """
    percent = round(similarity * 100)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                hashes, borders = _shingles(part.column("text"))
                chosen = []
                for a, b in zip(borders[:-1], borders[1:], strict=True):
                    own = np.unique(hashes[a:b])
                    order = np.lexsort((own, counts[own % np.uint64(BUCKETS)]))
                    chosen.append(own[order[: len(own) + percent * len(own) // -100 + 1]].view(np.int64))
                rows = np.repeat(np.arange(part.num_rows), [len(x) for x in chosen])
                rest = part.drop_columns(["text"]).take(pa.array(rows))
                yield rest.append_column("shingle", pa.array(np.concatenate(chosen)))

    return rarest


def _unmet_cells(members: DataFrame, texts: DataFrame, found: DataFrame, similarity: float, most: int) -> DataFrame:
    """Cells in which documents of a group meet that share a rare shingle but no component yet.

    Shingles are ordered by how many documents hold one of their bucket; ``BUCKETS`` counts
    reach the driver. Cells with the same documents are one, and cells too large for a task are
    dealt into blocks.
    """
    docs = members.join(found.select(F.col("node").alias("doc_id"), F.col("component").alias("part")), "doc_id", "left").select(
        "component", "doc_id", "n_shingles", F.coalesce("part", "doc_id").alias("part")
    )
    whole = texts.join(docs, "doc_id").select("component", "doc_id", "n_shingles", "part", "text")
    counts = np.zeros(BUCKETS, np.int64)
    for row in whole.mapInArrow(_count_buckets, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    schema = "component bigint, doc_id bigint, n_shingles bigint, part bigint, shingle bigint"
    rare = whole.mapInArrow(_rarest_shingles(counts, similarity), schema).checkpoint()
    cells = rare.groupBy("component", "shingle").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("who"), F.sum("n_shingles").alias("weight"),
        F.min("part").alias("least"), F.max("part").alias("greatest"),
    )
    cells = cells.where("least <> greatest").groupBy("component", "n", "who").agg(F.min("shingle").alias("shingle"), F.first("weight").alias("weight"))
    met = rare.join(cells.select("component", "shingle", "weight"), ["component", "shingle"]).withColumn("component", F.concat_ws("-", "component", "shingle"))
    small = met.where(F.col("weight") <= most).select("doc_id", F.col("component").alias("cell"))
    return small.union(_block_cells(met.where(F.col("weight") > most).drop("shingle", "weight"), similarity, most))


def _block_cells(docs: DataFrame, similarity: float, most: int) -> DataFrame:
    """Cells in which each document outside its group's largest component meets the whole group.

    Linked sets have sizes within a factor of ``similarity``, so only neighbouring size
    classes meet. Each class is hashed into blocks of about half of ``most`` shingles, and a
    cell joins one block of outside documents with one block of the group.
    """
    docs = docs.withColumn("size_class", F.floor(F.log("n_shingles") / (0.01 - math.log(similarity))).cast("int"))
    weights = docs.groupBy("component", "part").agg(F.sum("n_shingles").alias("weight"))
    largest = weights.groupBy("component").agg(F.max_by("part", F.struct("weight", "part")).alias("largest"))
    outside = docs.join(largest, "component").where("part <> largest")

    def blocks(rows: DataFrame) -> DataFrame:
        count = F.ceil(2 * F.sum("n_shingles") / most).cast("int")
        return rows.groupBy("component", "size_class").agg(count.alias("blocks"))

    def meet(rows: DataFrame, others: DataFrame, cell: list[str]) -> DataFrame:
        theirs = blocks(others).select("component", F.col("size_class").alias("other_class"), F.col("blocks").alias("others"))
        return (
            rows.join(blocks(rows), ["component", "size_class"])
            .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
            .withColumn("other_class", F.explode(F.array(*[F.col("size_class") + d for d in (-1, 0, 1)])))
            .join(theirs, ["component", "other_class"])
            .withColumn("other_block", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
            .select("doc_id", F.concat_ws("-", "component", *cell).alias("cell"))
        )

    own, other = ["size_class", "block"], ["other_class", "other_block"]
    return meet(outside, docs, own + other).union(meet(docs, outside, other + own)).distinct()


def _in_orders(profiles: DataFrame, orders: int) -> DataFrame:
    """Each row once for every sorted order, with its signature permuted."""
    rng = copy.deepcopy(_rng)  # the same orders in every call
    permutations = [rng.permutation(PLACES) for _ in range(orders)]

    def permute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, PLACES)
            rest = batch.drop_columns(["signature"])
            for tree, places in enumerate(permutations):
                paths = pa.array([x.tobytes() for x in rows[:, places]], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*rest.columns, pa.array(np.full(len(rows), tree, np.int32)), paths], names=[*rest.schema.names, "tree", "path"]
                )

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in profiles.drop("signature").schema)
    return profiles.mapInArrow(permute, f"{kinds}, tree int, path binary")


def near_duplicates(docs: DataFrame, similarity: float = 0.85, group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """Group near-duplicate documents of ``docs`` (``doc_id`` bigint, ``text`` string; other columns are ignored).

    Returns ``doc_id``, ``n_shingles`` (distinct five-word shingles; a shorter text counts
    as one), ``component_id`` (smallest id reachable over links, itself included) and
    ``kept`` (true on the document that stands for its group), one row per input row.
    Null and blank texts have no shingles and are linked with nothing. Rows that share a
    ``doc_id`` are one document, linked through any of their texts; a row without an id is kept alone.
    ``group_shingles`` bounds the memory of a confirming task, not what is found.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    narrow = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profiles = narrow.mapInArrow(
        _profile_batches, "doc_id bigint, n_shingles bigint, set_key binary, signature binary"
    ).checkpoint()

    usable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    distinct = (
        profiles.where(usable)
        .groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "n_shingles", "signature")).alias("first"))
        .select("set_key", "first.*")
        .checkpoint()
    )
    orders, slack = _forest_size(similarity)
    coarse = max(0.0, similarity - slack)
    order = ["tree", "path", "doc_id"]
    candidates = (
        _in_orders(distinct.select("doc_id", "signature"), orders)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_forest_links(coarse), "a bigint, b bigint")
    )
    groups = connected_components(candidates)

    members = distinct.join(groups.withColumnRenamed("node", "doc_id"), "doc_id")
    weights = groups.join(distinct.select(F.col("doc_id").alias("node"), "n_shingles"), "node").groupBy("component").agg(
        F.sum("n_shingles").alias("weight")
    )
    members = members.join(weights, "component").checkpoint()
    small = members.where(F.col("weight") <= group_shingles).select("doc_id", F.col("component").cast("string").alias("cell"))
    large = members.where(F.col("weight") > group_shingles)
    order = ["component", *order]
    dealt = (
        _in_orders(large.select("component", "doc_id", "n_shingles", "signature"), orders)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_deal_blocks(group_shingles), "doc_id bigint, cell string")
    )

    def confirmed(cells: DataFrame) -> DataFrame:
        return (
            narrow.join(cells, "doc_id")
            .select("cell", "doc_id", "text")
            .mapInArrow(_shingle_batches, "cell string, doc_id bigint, shingles binary")
            .groupBy("cell")
            .applyInArrow(_confirm_cell(similarity), "doc_id bigint, root bigint")
            .where("root <> doc_id")
            .select(F.col("root").alias("a"), F.col("doc_id").alias("b"))
        )

    found = connected_components(confirmed(small.unionByName(dealt)))
    if not large.isEmpty():
        unmet = confirmed(_unmet_cells(large, narrow, found, similarity, group_shingles))
        found = connected_components(unmet.union(found.select("component", "node")))

    by_set = distinct.select("set_key", F.col("doc_id").alias("node")).join(found, "node", "left")
    by_set = by_set.select("set_key", F.coalesce("component", "node").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return (
        profiles.drop("signature")
        .withColumn("set_key", F.when(usable, F.col("set_key")))
        .join(by_set, "set_key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
    )


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table, linked from a similarity of 0.85."""
    return near_duplicates(read_table(spark, base, "documents"))
