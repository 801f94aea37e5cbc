"""Global ranks, running totals and exact quantiles without a single-task window.

A window with no ``partitionBy`` runs in one task, and a window per group puts a
hot group in one task. The helpers here instead sort globally (Spark's range
partitioning splits even a hot key across tasks), number rows inside each sorted
partition, and add the row counts of the earlier partitions, which are a table
with one row per partition and are broadcast.

The sorted table is written to the session's checkpoint folder before it is
used twice, so a lost executor cannot make the partition sizes and the row
positions disagree.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import settle
from .sizing import broadcast_if_small

_POS, _PART, _IDX, _OFF = "_rk_pos", "_rk_part", "_rk_idx", "_rk_off"
_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _sorted_positions(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort globally and attach the partition number and index within partition."""
    ordered = settle(df.orderBy(*order).withColumn(_POS, F.monotonically_increasing_id()))
    return ordered.withColumns(
        {
            _PART: F.shiftright(F.col(_POS), _ROW_BITS),
            _IDX: F.col(_POS).bitwiseAND(F.lit((1 << _ROW_BITS) - 1)),
        }
    )


def ordered_totals(
    df: DataFrame,
    order: Sequence[Column],
    row_number: str | None = "row_number",
    running: dict[str, Column] | None = None,
) -> DataFrame:
    """Add a global 1-based row number and inclusive running sums in ``order``.

    ``order`` must be a total order (end it with a unique key) for the numbers to
    be reproducible. ``running`` maps an output name to a numeric column whose
    running sum (this row included) is wanted.
    """
    running = running or {}
    pos = _sorted_positions(df, order)
    part_aggs = [F.count(F.lit(1)).alias("_rk_n")]
    part_aggs += [F.sum(c).alias(f"_rk_sum_{name}") for name, c in running.items()]
    per_part = pos.groupBy(_PART).agg(*part_aggs)
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        _PART,
        F.coalesce(F.sum("_rk_n").over(before), F.lit(0)).alias(_OFF),
        *[
            F.coalesce(F.sum(f"_rk_sum_{name}").over(before), F.lit(0)).alias(f"_rk_off_{name}")
            for name in running
        ],
    )
    out = pos.join(F.broadcast(offsets), _PART)
    cols = {}
    if row_number:
        cols[row_number] = F.col(_OFF) + F.col(_IDX) + F.lit(1)
    if running:
        within = Window.partitionBy(_PART).orderBy(_IDX).rowsBetween(Window.unboundedPreceding, 0)
        for name, c in running.items():
            cols[name] = F.col(f"_rk_off_{name}") + F.sum(c).over(within)
    out = out.withColumns(cols)
    return out.drop(_POS, _PART, _IDX, _OFF, *[f"_rk_off_{n}" for n in running])


def _group_cond(left: DataFrame, right: DataFrame, by: Sequence[str]) -> Column:
    cond = None
    for k in by:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def value_positions(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """One row per distinct (by..., value) with its place among the group's rows.

    Columns: the keys, ``_ties`` (rows with this value), ``_below`` (rows of the
    group with a smaller value) and ``_n`` (rows in the group). Nulls in
    ``value`` are left out. Tied rows collapse to one row before sorting, so a
    hot value costs one row.
    """
    by = list(by)
    distinct = (
        df.where(F.col(value).isNotNull())
        .groupBy(*by, value)
        .agg(F.count(F.lit(1)).alias("_ties"))
    )
    order = [F.col(b).asc_nulls_first() for b in by] + [F.col(value).asc()]
    ranked = ordered_totals(distinct, order, row_number=None, running={"_cum": F.col("_ties")})
    if by:
        groups = ranked.groupBy(*by).agg(
            F.min(F.col("_cum") - F.col("_ties")).alias("_base"),
            F.sum("_ties").alias("_n"),
        )
        # Few groups are broadcast: a shuffle by group would put a large group's values in one task.
        g = broadcast_if_small(groups.cache()).alias("_g")
        r = ranked.alias("_r")
        joined = r.join(g, _group_cond(r, g, by)).select(
            *[F.col(f"_r.{b}").alias(b) for b in by],
            F.col(f"_r.{value}").alias(value),
            F.col("_r._ties").alias("_ties"),
            (F.col("_r._cum") - F.col("_r._ties") - F.col("_g._base")).alias("_below"),
            F.col("_g._n").alias("_n"),
        )
        return joined
    total = ranked.agg(F.sum("_ties").alias("_n"))
    return ranked.crossJoin(F.broadcast(total)).select(
        value, "_ties", (F.col("_cum") - F.col("_ties")).alias("_below"), "_n"
    )


def attach_value_positions(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Join :func:`value_positions` back onto every row of ``df``."""
    by = list(by)
    pos = value_positions(df, value, by)
    keys = by + [value]
    left = df.alias("_l")
    right = pos.alias("_p")
    joined = left.join(right, _group_cond(left, right, keys), "left")
    return joined.select(
        "_l.*", F.col("_p._ties").alias("_ties"), F.col("_p._below").alias("_below"),
        F.col("_p._n").alias("_n"),
    )


def average_rank_pct(df: DataFrame, value: str, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Average rank of ``value`` within its group, divided by the group size.

    Tied rows share the mean of their 1-based ranks: for 1, 2, 2, 3 the result is
    0.25, 0.625, 0.625, 1.0. A null value gives null.
    """
    out = attach_value_positions(df, value, by)
    pct = (F.col("_below") + (F.col("_ties") + F.lit(1)) / F.lit(2.0)) / F.col("_n")
    return out.withColumn(name, pct).drop("_ties", "_below", "_n")


def percent_rank_strict(df: DataFrame, value: str, name: str, by: Sequence[str] = ()) -> DataFrame:
    """(rows with a strictly smaller value) / (rows - 1); 0 for a single row."""
    out = attach_value_positions(df, value, by)
    pct = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise(
        F.col("_below").cast("double") / (F.col("_n") - F.lit(1))
    )
    return out.withColumn(name, pct).drop("_ties", "_below", "_n")


def _holds_position(k: Column) -> Column:
    """True on the distinct value whose run of tied rows covers 0-based position k."""
    return (F.col("_below") <= k) & (k < F.col("_below") + F.col("_ties"))


def exact_quantiles(
    df: DataFrame, value: str, quantiles: dict[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Exact quantiles per group by linear interpolation at position q * (n - 1).

    Returns one row per group with the group keys, ``n`` and one column per
    entry of ``quantiles``. Equal to ``percentile`` but never holds a group's
    values in one task: only distinct values are sorted, globally.
    """
    by = list(by)
    return _quantiles_at(value_positions(df, value, by), value, quantiles, by)


def _quantiles_at(pos: DataFrame, value: str, quantiles: dict[str, float], by: list[str]) -> DataFrame:
    """Interpolated quantiles from the places of a group's values."""
    aggs = [F.max("_n").alias("n")]
    for name, q in quantiles.items():
        p = F.lit(float(q)) * (F.col("_n") - F.lit(1))
        lo, hi = F.floor(p), F.ceil(p)
        frac = p - lo
        aggs.append(F.max(F.when(_holds_position(lo), F.col(value))).alias(f"_lo_{name}"))
        aggs.append(F.max(F.when(_holds_position(hi), F.col(value))).alias(f"_hi_{name}"))
        aggs.append(F.max(frac).alias(f"_fr_{name}"))
    grouped = pos.groupBy(*by).agg(*aggs) if by else pos.agg(*aggs)
    out_cols = [*by, "n"]
    for name in quantiles:
        lo_v, hi_v, fr = F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), F.col(f"_fr_{name}")
        grouped = grouped.withColumn(name, lo_v + fr * (hi_v - lo_v))
        out_cols.append(name)
    return grouped.select(*out_cols)


def _bin(value: str) -> Column:
    """A coarse step of ``value`` that never falls as the value grows: 1024 steps each time it grows e-fold."""
    x = F.col(value).cast("double")
    step = F.signum(x) * F.floor(F.log1p(F.abs(x)) * F.lit(1024.0))
    return F.when(F.isnan(x), F.lit(float("inf"))).otherwise(step)


def narrowed_quantiles(df: DataFrame, value: str, quantiles: dict[str, float], by: Sequence[str]) -> DataFrame:
    """The same rows as :func:`exact_quantiles`, for tables too large to sort for a few quantiles.

    A first pass counts the rows of every group in coarse bins; only the bins that hold a
    wanted position are sorted. ``df`` is read twice, so it should be cached or cheap.
    """
    by = list(by)
    rows = df.where(F.col(value).isNotNull()).select(*by, value, _bin(value).alias("_bin"))
    group = Window.partitionBy(*by)
    upto = F.sum("_in").over(group.orderBy("_bin"))
    bins = rows.groupBy(*by, "_bin").agg(F.count(F.lit(1)).alias("_in")).select(
        *by, "_bin", "_in", (upto - F.col("_in")).alias("_under"), F.sum("_in").over(group).alias("_all")
    )
    places = [side(F.lit(float(q)) * (F.col("_all") - F.lit(1))) for q in quantiles.values() for side in (F.floor, F.ceil)]
    wanted = reduce(or_, [(F.col("_under") <= k) & (k < F.col("_under") + F.col("_in")) for k in places])
    held = broadcast_if_small(bins.where(wanted).drop("_in").cache()).alias("_h")
    r = rows.alias("_r")
    near = r.join(held, _group_cond(r, held, [*by, "_bin"])).select("_r.*", "_h._under", "_h._all")
    pos = value_positions(near, value, [*by, "_under", "_all"])
    pos = pos.withColumns({"_below": F.col("_under") + F.col("_below"), "_n": F.col("_all")})
    return _quantiles_at(pos, value, quantiles, by)


def top_rows(df: DataFrame, value: str, key: str, size: int) -> DataFrame:
    """The ``size`` rows with the highest ``value``, ties to the smaller ``key``.

    Made for a size that grows with the table: only the coarse bin of values in which the last
    place falls is sorted. ``df`` is read twice, so it should be cached or cheap.
    """
    rows = df.withColumn("_bin", _bin(value))
    best_first = F.col("_bin").desc_nulls_last()
    upto = F.sum("_in").over(Window.orderBy(best_first))
    bins = rows.groupBy("_bin").agg(F.count(F.lit(1)).alias("_in")).withColumn("_before", upto - F.col("_in"))
    placed = rows.alias("_r").join(F.broadcast(bins.where(F.col("_before") < size)).alias("_b"), F.col("_r._bin").eqNullSafe(F.col("_b._bin")))
    placed = placed.select(*[F.col(f"_r.{c}").alias(c) for c in df.columns], "_before", (F.col("_before") + F.col("_in") <= size).alias("_whole"))
    split = ordered_totals(placed.where(~F.col("_whole")), [F.col(value).desc(), F.col(key).asc()], row_number="_place")
    last = split.where(F.col("_before") + F.col("_place") <= size)
    return placed.where("_whole").select(*df.columns).unionByName(last.select(*df.columns))


def average_rank_pcts(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """``df`` with one added column per entry: the average-rank percentile of that value over all rows.

    ``df`` is read once more per value, so it should be cheap to read.
    """
    out = df.withColumns({f"_v_{name}": value.cast("double") for name, value in values.items()})
    joined = out
    for name in values:
        pct = (F.col("_below") + (F.col("_ties") + F.lit(1)) / F.lit(2.0)) / F.col("_n")
        places = value_positions(out.select(f"_v_{name}"), f"_v_{name}").select(F.col(f"_v_{name}").alias("_place_of"), pct.alias(name))
        joined = joined.join(places, F.col(f"_v_{name}") == F.col("_place_of"), "left").drop("_place_of")
    return joined.drop(*[f"_v_{name}" for name in values])


def percent_ranks_strict(df: DataFrame, key: str, values: dict[str, Column]) -> DataFrame:
    """Several strict percent ranks in one sort; ``key`` must identify rows.

    Returns ``df`` with one added column per entry of ``values``.
    """
    names = list(values)
    stacked = df.select(
        key,
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("_which"), values[n].cast("double").alias("_v")) for n in names])
        ).alias("_s"),
    ).select(key, "_s._which", "_s._v")
    ranked = percent_rank_strict(stacked, "_v", "_pct", by=["_which"])
    wide = ranked.groupBy(key).agg(*[F.max(F.when(F.col("_which") == n, F.col("_pct"))).alias(n) for n in names])
    return df.join(wide, key)
