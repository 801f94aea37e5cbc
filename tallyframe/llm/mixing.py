"""Mix overlapping sources to target weights by a minimum-cost flow.

A document may belong to several sources. Documents are summed by membership pattern (the
set of sources they belong to), and a flow routes the words of each pattern to the quotas
of its sources. A pattern can be repeated a few times; every further repetition costs more
than the one before, so no text is repeated while another could fill the quota. Then whole
documents are drawn in a seeded order until each pattern has given its words.

Sums for patterns and sources stay in tables, however many sources there are. A source that
shares no document with another needs no flow. The others fall into groups that are connected
by shared documents, and one task routes the words of each group.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.window import Window

from ..functions.ranking import ordered_totals
from ..functions.sizing import broadcast_if_small
from ..session import ensure_checkpoint_dir
from ..sources.tables import read_table
from .components import connected_components
from .word_columns import word_count

MOST_REPEATS = 3
DOCS_PER_SLOT = 1_000  # documents that the last, partly taken slot of a pattern holds on average
CYCLE = (5, 2, 1)
START = object()  # marks where a path of the flow begins; None is a source


def source_targets(sets: DataFrame, weights: Sequence[float] = CYCLE, share: float = 1.0, most: int = MOST_REPEATS) -> DataFrame:
    """Number, size and target of each source of ``sets`` (``members``, ``words``).

    ``weights`` repeat in the order of sources, by code point with null last, which share
    ``share`` of all words. What exceeds ``most`` times a source's size goes to the others by
    weight. Sources are sorted by the level at which they are full; the highest level that
    running sums allow is the common one.
    """
    total = sets.agg(F.coalesce(F.sum("words") * F.lit(float(share)), F.lit(0.0)).alias("_total"))
    sizes = sets.select(F.explode("members").alias("source"), "words").groupBy("source").agg(F.sum("words").alias("source_size"))
    numbered = ordered_totals(sizes, [F.col("source").asc_nulls_last()], row_number="number")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("number") - 1, F.lit(len(weights))) + 1).cast("int"))
    rows = numbered.withColumns({"_weight": weight, "_full": (most * F.col("source_size")).cast("double")})
    running = {"_full_to": F.col("_full"), "_weight_to": F.col("_weight")}
    rows = ordered_totals(rows, [F.col("_full") / F.col("_weight"), F.col("number")], row_number=None, running=running)
    every = rows.agg(F.sum("_weight").alias("_weights")).crossJoin(total)  # one row
    left = F.col("_total") - F.col("_full_to") + F.col("_full")
    level = rows.crossJoin(F.broadcast(every)).agg(F.max(left / (F.col("_weights") - F.col("_weight_to") + F.col("_weight"))).alias("_level"))
    return rows.crossJoin(F.broadcast(level)).select("source", "number", "source_size", F.least("_full", F.col("_level") * F.col("_weight")).alias("target"))


def route_words(capacity: Sequence[int], members: Sequence[Sequence], quota: dict, most: int = MOST_REPEATS) -> list[dict]:
    """Minimum-cost flow from patterns to source quotas: words of each pattern for each of its sources.

    The cost of a word depends only on how often its pattern is repeated and grows with it,
    so the flow of least cost fills the quotas with first uses as far as they go, then opens
    second uses, and so on. Each opening is a maximum flow by shortest augmenting paths,
    which may pass words of one pattern from source to source to make room for another.
    """
    flow = [dict.fromkeys(m, 0) for m in members]
    users: dict = {}
    for p, own in enumerate(members):
        for s in own:
            users.setdefault(s, []).append(p)
    need, spare = dict(quota), [0] * len(capacity)
    for _ in range(most):
        spare = [a + b for a, b in zip(spare, capacity, strict=True)]
        for p, own in enumerate(flow):  # the shortest paths, all at once
            for s in own:
                amount = min(spare[p], need.get(s, 0))
                if amount > 0:
                    own[s], spare[p], need[s] = own[s] + amount, spare[p] - amount, need[s] - amount
        while any(n > 0 for n in need.values()):
            came: dict = {p: START for p in range(len(spare)) if spare[p] > 0}
            reached: dict = {}
            queue, end = deque(came), START
            while queue and end is START:
                p = queue.popleft()
                for s in flow[p]:
                    if s in reached:
                        continue
                    reached[s] = p
                    if need.get(s, 0) > 0:
                        end = s
                        break
                    for other in users[s]:
                        if other not in came and flow[other][s] > 0:
                            came[other] = s
                            queue.append(other)
            if end is START:
                break
            path, s = [], end
            while s is not START:
                p = reached[s]
                path.append((p, s, came[p]))
                s = came[p]
            amount = min([need[end], spare[path[-1][0]], *(flow[p][back] for p, _, back in path if back is not START)])
            for p, s, back in path:
                flow[p][s] += amount
                if back is not START:
                    flow[p][back] -= amount
            spare[path[-1][0]] -= amount
            need[end] -= amount
    return flow


def routed_words(sets: DataFrame, sources: DataFrame, most: int = MOST_REPEATS) -> DataFrame:
    """``_pattern`` and ``routed``, the words that each set of sources gives to all of its sources."""
    quota = F.round("target").cast("bigint").alias("quota")
    named = sources.select(F.col("source").alias("_name"), "number", quota)
    links = sets.select("_pattern", "words", F.explode("members").alias("source"), (F.size("members") > 1).alias("shared"))
    links = links.join(named, F.col("source").eqNullSafe(F.col("_name"))).select("_pattern", "words", "number", "quota", "shared").checkpoint()
    shared = links.where("shared")
    alone = F.least("quota", most * F.col("words")).alias("routed")
    if shared.isEmpty():
        return links.select("_pattern", alone)
    firsts = shared.groupBy("_pattern").agg(F.min("number").alias("a"))
    groups = connected_components(shared.join(firsts, "_pattern").select("a", F.col("number").alias("b")))
    grouped = links.join(groups, F.col("number") == F.col("node"), "left")

    def route(table: pa.Table) -> pa.Table:
        rows = sorted(table.select(["_pattern", "number", "words", "quota"]).to_pylist(), key=lambda r: (r["_pattern"], r["number"]))
        words = {r["_pattern"]: r["words"] for r in rows}
        members: dict[str, list[int]] = {}
        for r in rows:
            members.setdefault(r["_pattern"], []).append(r["number"])
        flow = route_words(list(words.values()), list(members.values()), {r["number"]: r["quota"] for r in rows}, most)
        return pa.table({"_pattern": list(words), "routed": pa.array([sum(f.values()) for f in flow], pa.int64())})

    together = grouped.where("component is not null").groupBy("component").applyInArrow(route, "_pattern string, routed bigint")
    return grouped.where("component is null").select("_pattern", alone).union(together)


@dataclass
class Mix:
    """``documents`` has every input row with ``copies`` and ``taken``; ``source_table`` has the
    ``source_size`` and ``target`` of each ``source`` in words."""

    documents: DataFrame
    source_table: DataFrame

    @property
    def sources(self) -> dict:
        """Size and target of each source, for a handful of sources."""
        return {r["source"]: (r["source_size"], r["target"]) for r in self.source_table.collect()}


def _fill_gap(rows: pa.Table) -> pa.Table:
    """Take documents in seeded order, skipping those that no longer fit, then the one that ends nearest."""
    sizes, gap = rows.column("_size").to_pylist(), rows.column("_gap")[0].as_py()
    places = zip(rows.column("_draw").to_pylist(), rows.column("_tie").to_pylist(), range(len(sizes)), strict=True)
    taken, rest = [0] * len(sizes), []
    for _, _, i in sorted(places):
        if 0 < sizes[i] <= gap:
            taken[i], gap = 1, gap - sizes[i]
        elif sizes[i]:
            rest.append(i)
    nearest = min(rest, key=lambda i: abs(gap - sizes[i]), default=None)
    if nearest is not None and abs(gap - sizes[nearest]) < gap:
        taken[nearest] = 1
    return rows.drop_columns("_gap").append_column("_more", pa.array(taken, pa.int32()))


def mix_sources(
    docs: DataFrame,
    members: str,
    size: str,
    weights: Sequence[float] = CYCLE,
    share: float = 1.0,
    most: int = MOST_REPEATS,
    seed: int = 17,
) -> Mix:
    """Choose documents of ``docs`` so each source nears its target.

    ``members`` names an array column with the sources of a row, ``size`` a count of words and
    ``doc_id`` identifies a row; other columns pass through unless they start with ``_``, and
    those named copies or taken come back as input_copies and input_taken. For ``weights``,
    ``share`` and ``most`` see :func:`source_targets`. Rows without sources or words have no copies.
    Equal rows are drawn one by one. The same rows and seed give the same mix.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    for name in ("copies", "taken"):
        members, size = (f"input_{name}" if x == name else x for x in (members, size))
        docs = docs.withColumnRenamed(name, f"input_{name}")
    # Rows without an id are told apart by their other columns, so they don't share one draw.
    key = F.coalesce("doc_id", F.xxhash64(*docs.columns))
    draw = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 40)) / F.lit(float(1 << 40))
    rows = docs.withColumns({"_pattern": F.to_json(F.array_sort(F.array_distinct(members))), "_size": F.coalesce(size, F.lit(0)).cast("bigint"), "_draw": draw})
    # One row for each set of sources. They stay on the executors, as does every table of sources.
    sets = rows.where(F.size(members) > 0).groupBy("_pattern").agg(
        F.sum("_size").alias("words"), F.count("*").alias("docs"), F.first(F.array_sort(F.array_distinct(members))).alias("members")
    ).checkpoint()
    sources = source_targets(sets, weights, share, most).checkpoint()
    plan = routed_words(sets, sources, most).join(sets, "_pattern").where("words > 0").select(
        "_pattern", F.expr("routed div words").alias("_whole"), F.expr("routed % words").alias("_rest"), F.ceil(F.col("docs") / DOCS_PER_SLOT).alias("_slots")
    )
    plan = broadcast_if_small(plan.checkpoint())

    # Slots cut the seeded order of a pattern into short runs; all but one are taken whole or not at all.
    slotted = rows.join(plan, "_pattern", "left").withColumn("_slot", F.floor(F.col("_draw") * F.col("_slots")))
    before = F.sum("_words").over(Window.partitionBy("_pattern").orderBy("_slot")) - F.col("_words")
    slots = slotted.where("_rest > 0").groupBy("_pattern", "_slot", "_rest").agg(F.sum("_size").alias("_words")).withColumn("_before", before)
    last = broadcast_if_small(
        slots.where("_before < _rest and _before + _words >= _rest").groupBy("_pattern").agg(F.min(F.struct(F.col("_slot").alias("_last"), (F.col("_rest") - F.col("_before")).alias("_gap"))).alias("e")).select("_pattern", "e.*")
    )  # one row for each pattern
    marked = slotted.join(last, "_pattern", "left")
    partly = F.coalesce(F.col("_slot") == F.col("_last"), F.lit(False))
    columns = [*docs.columns, "_size", "_whole", "_more"]
    sure = marked.where(~partly).withColumn("_more", F.coalesce((F.col("_slot") < F.col("_last")).cast("int"), F.lit(0)))
    open_rows = marked.where(partly).select(*docs.columns, "_pattern", "_size", "_whole", "_draw", F.xxhash64(*docs.columns).alias("_tie"), "_gap")
    drawn = open_rows.groupBy("_pattern").applyInArrow(_fill_gap, StructType([*open_rows.schema.fields[:-1], StructField("_more", IntegerType())]))
    copies = F.when(F.col("_size") > 0, F.coalesce("_whole", F.lit(0)) + F.col("_more")).otherwise(0)
    chosen = sure.select(*columns).unionByName(drawn.select(*columns)).withColumn("copies", copies.cast("int"))
    return Mix(
        chosen.withColumn("taken", F.col("copies") * F.col("_size")).select(*docs.columns, "copies", "taken"),
        sources.drop("number"),
    )


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Mix the whole ``documents`` table: for each document its words, the size and target of its source, and the words taken."""
    docs = read_table(spark, base, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    ensure_checkpoint_dir(spark)
    docs = docs.checkpoint()
    mix = mix_sources(docs.withColumn("members", F.array("source")), "members", "size")
    sources = mix.source_table.withColumnRenamed("source", "name")
    joined = mix.documents.join(broadcast_if_small(sources), F.col("source").eqNullSafe(F.col("name")), "left")
    return joined.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
