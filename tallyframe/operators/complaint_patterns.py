"""Further complaint analyses: data quality, grouping totals, acceleration, routing delay.

All of them aggregate to company, product-state or company-month grain first;
the four-part score ranks companies with the distributed percent-rank helper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import safe_divide, strip_ws
from ..functions.ranking import exact_quantiles, ordered_totals, percent_ranks_strict
from ..sources.provenance import row_digest
from ..sources.tables import TABLE_ORDER
from .complaints import parse_complaint_date

DATE_COLUMNS = ["date_received", "date_sent_to_company"]
RECENT_MONTHS, YEAR_MONTHS = 3, 12


def quality_report(raw: DataFrame) -> DataFrame:
    """check_name, column_name, violations, rows for the raw complaint export."""
    cols = [c for c in raw.columns if c != TABLE_ORDER]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        x = F.col(f"`{c}`").cast("string")
        aggs.append(F.count_if(x.isNull() | (strip_ws(x) == "")).alias(f"null:{c}"))
    for c in DATE_COLUMNS:
        x = F.col(c)
        bad = x.isNotNull() & parse_complaint_date(x).isNull()
        aggs.append(F.count_if(bad).alias(f"unparsable date:{c}"))
    received, sent = parse_complaint_date(F.col("date_received")), parse_complaint_date(F.col("date_sent_to_company"))
    aggs.append(F.count_if(received.isNotNull() & sent.isNotNull() & (sent < received)).alias("sent before received:*"))
    ids = F.regexp_replace(F.col("complaint_id"), r"\.0$", "")
    aggs.append((F.count(ids) - F.count_distinct(ids)).alias("repeated id:complaint_id"))
    counts = raw.agg(*aggs)
    # Exact repeats are counted on a 256-bit digest of each row, so long
    # narratives are not shuffled.
    digest = row_digest(raw.select(*[F.col(f"`{c}`") for c in cols]))
    repeats = raw.groupBy(digest.alias("_h")).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum(F.col("_n") - F.lit(1)), F.lit(0)).alias("exact repeat:*")
    )
    row = counts.crossJoin(repeats)
    checks = [n for n in row.columns if n != "_rows"]
    entries = F.array(
        *[
            F.struct(
                F.lit(n.split(":", 1)[0]).alias("check_name"), F.lit(n.split(":", 1)[1]).alias("column_name"),
                F.col(f"`{n}`").cast("bigint").alias("violations"),
            )
            for n in checks
        ]
    )
    return row.select(F.explode(entries).alias("_c"), "_rows").select(
        "_c.check_name", "_c.column_name", "_c.violations", F.col("_rows").cast("bigint").alias("rows")
    )


def grouping_totals(complaints: DataFrame) -> DataFrame:
    """Counts by product and state, product subtotals and a grand total (a rollup)."""
    out = complaints.rollup("product", "state").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.sum(F.when(F.col("timely_response") == 0, 1).otherwise(0)).cast("bigint").alias("untimely"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, F.lit("detail")).when(F.col("_g") == 1, F.lit("product")).otherwise(F.lit("total"))
    return out.select(level.alias("level"), "product", "state", "complaints", "untimely")


def _month_index(month: F.Column) -> F.Column:
    return F.year(month) * F.lit(12) + F.month(month)


def _with_window_months(monthly: DataFrame) -> DataFrame:
    latest = monthly.agg(F.max("complaint_month").alias("as_of_month"))
    out = monthly.crossJoin(F.broadcast(latest))
    return out.withColumn("_age", _month_index(F.col("as_of_month")) - _month_index(F.col("complaint_month")))


def acceleration(monthly: DataFrame) -> DataFrame:
    """Three-month against twelve-month average on a full calendar ending at the latest month."""
    rows = _with_window_months(monthly).where(F.col("_age") < YEAR_MONTHS)
    out = rows.groupBy("company", "as_of_month").agg(
        (F.sum(F.when(F.col("_age") < RECENT_MONTHS, F.col("monthly_complaints")).otherwise(0)) / F.lit(3.0)).alias("avg_3m"),
        (F.sum("monthly_complaints") / F.lit(12.0)).alias("avg_12m"),
        F.count(F.lit(1)).cast("int").alias("active_months_12"),
    )
    return out.select(
        "company", "as_of_month", "avg_3m", "avg_12m",
        (F.col("avg_3m") / F.col("avg_12m")).alias("acceleration"), "active_months_12",
    )


def routing_delay(complaints_with_sent: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of days from receipt to forwarding, per company."""
    sent = parse_complaint_date(F.col("date_sent_to_company"))
    rows = complaints_with_sent.select(
        "company", F.datediff(sent, F.col("date_received")).cast("double").alias("_delay")
    ).where(F.col("_delay").isNotNull() & (F.col("_delay") >= 0))
    out = exact_quantiles(rows, "_delay", {"median_delay": 0.5, "p90_delay": 0.9}, by=["company"])
    return out.select("company", F.col("n").cast("bigint").alias("complaints"), "median_delay", "p90_delay")


def four_part_score(complaints: DataFrame) -> DataFrame:
    """Recent volume, acceleration, recent untimely rate and persistence, as percent ranks."""
    monthly = complaints.groupBy("company", F.trunc("date_received", "month").alias("complaint_month")).agg(
        F.count(F.lit(1)).alias("monthly_complaints"),
        F.sum(F.lit(1) - F.col("timely_response")).alias("_untimely"),
    )
    rows = _with_window_months(monthly).where(F.col("_age") < YEAR_MONTHS)
    recent = F.col("_age") < RECENT_MONTHS
    parts = rows.groupBy("company").agg(
        F.sum(F.when(recent, F.col("monthly_complaints")).otherwise(0)).cast("bigint").alias("recent"),
        F.sum(F.when(recent, F.col("_untimely")).otherwise(0)).alias("_recent_untimely"),
        F.count_if(recent).alias("_recent_months"),
        (F.sum(F.when(recent, F.col("monthly_complaints")).otherwise(0)) / F.lit(3.0)
         / (F.sum("monthly_complaints") / F.lit(12.0))).alias("acceleration"),
    )
    parts = parts.select(
        "company", "recent", "acceleration",
        F.when(F.col("recent") == 0, F.lit(0.0)).otherwise(F.col("_recent_untimely") / F.col("recent")).alias("untimely"),
        (F.col("_recent_months") == RECENT_MONTHS).cast("int").alias("persistence"),
    ).cache()
    scored = percent_ranks_strict(
        parts, "company", {f"_pct_{c}": F.col(c) for c in ["recent", "acceleration", "untimely", "persistence"]}
    )
    score = F.lit(25.0) * (
        F.col("_pct_recent") + F.col("_pct_acceleration") + F.col("_pct_untimely") + F.col("_pct_persistence")
    )
    scored = scored.withColumn("score", score)
    ranked = ordered_totals(scored, [F.col("score").desc(), F.col("company").asc()], row_number="rank")
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "company", "recent", "acceleration", "untimely", "persistence", "score"
    )


def distinct_approx(complaints: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per product and month: exact count, HyperLogLog estimates of distinct companies and states."""
    return complaints.groupBy("product", F.trunc("date_received", "month").alias("complaint_month")).agg(
        F.count(F.lit(1)).alias("complaints"),
        F.approx_count_distinct("company", rsd).alias("approx_companies"),
        F.approx_count_distinct("state", rsd).alias("approx_states"),
    )


def growth_drivers(complaints: DataFrame) -> DataFrame:
    """Products and issues ranked by how much they add to the year's change in complaints.

    Compares the twelve months up to the latest one with the twelve before. ``mix_shift_points``
    is the change of a group's share in percentage points; ``acceleration`` sets the last three
    months' pace against the recent year's.
    """
    month = 12 * F.year("date_received") + F.month("date_received")
    monthly = complaints.groupBy("product", "issue", month.alias("_month")).agg(F.count(F.lit(1)).alias("_n"))
    aged = monthly.crossJoin(monthly.agg(F.max("_month").alias("_last"))).withColumn("_age", F.col("_last") - F.col("_month"))

    def within(first: int, months: int) -> F.Column:
        inside = F.col("_age").between(first, first + months - 1)
        return F.sum(F.when(inside, F.col("_n")).otherwise(0)).cast("bigint")

    groups = aged.where(F.col("_age") < 2 * YEAR_MONTHS).groupBy("product", "issue").agg(
        within(0, YEAR_MONTHS).alias("recent"), within(YEAR_MONTHS, YEAR_MONTHS).alias("earlier"),
        within(0, RECENT_MONTHS).alias("_latest"),
    )
    totals = groups.agg(F.sum("recent").alias("_all_recent"), F.sum("earlier").alias("_all_earlier"))
    share = safe_divide(F.col("recent"), F.col("_all_recent")) - safe_divide(F.col("earlier"), F.col("_all_earlier"))
    rows = groups.crossJoin(totals).select(
        "product", "issue", "recent", "earlier", (F.col("recent") - F.col("earlier")).alias("change"),
        (F.lit(100.0) * share).alias("mix_shift_points"),
        safe_divide(F.col("_latest") / F.lit(float(RECENT_MONTHS)), F.col("recent") / F.lit(float(YEAR_MONTHS))).alias("acceleration"),
    )
    order = [F.col("change").desc(), F.col("recent").desc(), F.col("product").asc_nulls_last(), F.col("issue").asc_nulls_last()]
    ranked = ordered_totals(rows, order, row_number="driver_rank")
    return ranked.select(F.col("driver_rank").cast("int").alias("driver_rank"), *rows.columns)


def mix_adjusted_untimely(complaints: DataFrame) -> DataFrame:
    """Untimely answers of each company against those that its mix of products explains.

    ``expected_untimely`` gives every complaint the untimely share of its product over all
    companies, a missing product being one of its own. ``ratio`` above 1 means more late answers
    than the mix explains; it is null where none are expected.
    """
    late = F.count_if(F.col("timely_response") == 0)
    cells = complaints.groupBy("company", "product").agg(F.count(F.lit(1)).alias("n"), late.alias("late"))
    rates = cells.groupBy(F.col("product").alias("_product")).agg((F.sum("late") / F.sum("n")).alias("rate"))
    out = cells.join(rates, F.col("product").eqNullSafe(F.col("_product"))).groupBy("company").agg(
        F.sum("n").alias("complaints"), F.sum("late").alias("untimely"),
        F.sum(F.col("n") * F.col("rate")).alias("expected_untimely"),
    )
    return out.withColumn("ratio", safe_divide(F.col("untimely"), F.col("expected_untimely")))
