"""From flattened filing facts to annual statements, one company per filer.

Steps: keep annual facts of the mapped tags (``annual_facts``), keep the latest
filing per document, tag and period (``latest_filing``), choose one tag per
document and metric by priority (``tag_priority``) and pivot the seven metrics
into statement rows (``facts_to_statements``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sizing import broadcast_if_small
from ..sources.schemas import STATEMENT_METRICS

ANNUAL_FORMS = ["10-K", "10-K/A"]
MIN_SPAN_DAYS, MAX_SPAN_DAYS = 300, 430
FIRST_STATEMENT_YEAR = 2018
FACT_COLUMNS = ["doc_id", "cik", "metric", "tag", "pos", "start", "end", "form", "fp", "filed", "val"]


def annual_facts(facts: DataFrame, metric_tags: DataFrame) -> DataFrame:
    """USD annual facts of mapped tags; flow items also need a 300-430 day span."""
    tags = broadcast_if_small(metric_tags.select("metric", "tag", "is_duration"))
    joined = facts.where(
        (F.col("unit") == "USD") & F.col("form").isin(ANNUAL_FORMS) & (F.col("fp") == "FY")
        & F.col("end").isNotNull()
    ).join(tags, "tag")
    span = F.datediff("end", "start")
    keep = ~F.col("is_duration") | (
        F.col("start").isNotNull() & span.between(MIN_SPAN_DAYS, MAX_SPAN_DAYS)
    )
    return joined.where(keep).select(*FACT_COLUMNS)


def latest_filing(annual: DataFrame) -> DataFrame:
    """One fact per document, metric, tag and period end: latest filed, then larger pos."""
    rank = F.struct(F.col("filed").isNotNull(), F.col("filed"), F.col("pos"))
    keep = F.max_by(F.struct(*FACT_COLUMNS), rank).alias("_f")
    out = annual.groupBy("doc_id", "metric", "tag", "end").agg(keep)
    return out.select(*[F.col(f"_f.{c}").alias(c) for c in FACT_COLUMNS])


def tag_priority(latest: DataFrame, metric_tags: DataFrame, per_period: bool = False) -> DataFrame:
    """Use, for all periods, the best-priority tag that has any fact for the document.

    With ``per_period`` the choice is made for each period end instead, so a
    preferred tag that stops being reported no longer hides later periods.
    """
    tags = broadcast_if_small(metric_tags.select("metric", "tag", "priority"))
    ranked = latest.join(tags, ["metric", "tag"])
    keys = ["doc_id", "metric", "end"] if per_period else ["doc_id", "metric"]
    best = ranked.groupBy(*keys).agg(F.min("priority").alias("priority"))
    chosen = ranked.join(best, [*keys, "priority"], "left_semi")
    return chosen.select(
        "doc_id", "cik", "metric", "tag", F.col("end").alias("period_end"),
        F.col("val").alias("value"), "filed",
    )


def facts_to_statements(chosen: DataFrame, documents: DataFrame) -> DataFrame:
    """Pivot the chosen series into complete statement rows from 2018 on."""
    wide = (
        chosen.where(F.year("period_end") >= FIRST_STATEMENT_YEAR)
        .groupBy("doc_id", "period_end")
        .pivot("metric", STATEMENT_METRICS)
        .agg(F.max("value"))
        .na.drop(subset=STATEMENT_METRICS)
    )
    names = documents.select("doc_id", F.col("entity_name").alias("company"))
    return wide.join(names, "doc_id").select("doc_id", "company", "period_end", *STATEMENT_METRICS)


def latest_documents(documents: DataFrame) -> DataFrame:
    """Per cik the document fetched last, ties to the larger doc_id."""
    winners = documents.groupBy("cik").agg(
        F.max_by("doc_id", F.struct("fetched_at", "doc_id")).alias("doc_id")
    )
    return documents.join(winners.select("doc_id"), "doc_id", "left_semi")
