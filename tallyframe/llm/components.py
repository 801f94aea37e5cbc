"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node that each node of ``edges`` (``a``, ``b`` bigint) reaches.

    Returns ``node`` and ``component``, one row for each node that has an edge; nodes
    without an edge are their own component and are left out. Null ends and loops are
    ignored. Every round points each edge's larger end at the smallest neighbour of its
    ends, by turns over larger and smaller neighbours, until no edge changes; the number of
    rounds grows with the logarithm of a component's size. Edges stay on the executors.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    hi, lo = F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")
    now = edges.where("a <> b").select(hi, lo).distinct().checkpoint()
    state = None
    while True:
        both = now.select("hi", "lo").union(now.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("least")).select(F.col("hi").alias("at"), F.least("hi", "least").alias("least"))
        # Larger neighbours of a node move to the smallest node around it.
        large = now.join(least, now["lo"] == least["at"]).select("hi", F.col("least").alias("lo")).distinct()
        # A node's smaller neighbours, and the node itself, move to the smallest of them.
        low = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = large.join(low, "hi").select(F.explode(F.array(F.struct("lo", "least"), F.struct(F.col("hi").alias("lo"), "least"))).alias("e"))
        now = small.select(F.col("e.lo").alias("hi"), F.col("e.least").alias("lo")).where("hi <> lo").distinct().checkpoint()
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if seen == state:
            roots = now.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
            return now.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)
        state = seen
