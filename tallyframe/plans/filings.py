"""Filing jobs: landed company-facts documents to annual statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import filings as ops
from ..sources.filings import filing_facts
from ..sources.tables import read_table


def _docs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "filing_documents")


def _tags(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "metric_tags")


def flattened_facts(spark: SparkSession, base: str) -> DataFrame:
    return filing_facts(_docs(spark, base))


def annual_filing_facts(spark: SparkSession, base: str) -> DataFrame:
    return ops.annual_facts(filing_facts(_docs(spark, base)), _tags(spark, base))


def latest_filed_facts(spark: SparkSession, base: str) -> DataFrame:
    return ops.latest_filing(annual_filing_facts(spark, base))


def prioritised_tag_facts(spark: SparkSession, base: str) -> DataFrame:
    return ops.tag_priority(latest_filed_facts(spark, base), _tags(spark, base))


def document_statements(spark: SparkSession, base: str) -> DataFrame:
    return ops.facts_to_statements(prioritised_tag_facts(spark, base), _docs(spark, base))


def filer_statements(spark: SparkSession, base: str) -> DataFrame:
    """Annual statements per cik from the latest fetched document of each filer."""
    docs = ops.latest_documents(_docs(spark, base))
    tags = _tags(spark, base)
    chosen = ops.tag_priority(ops.latest_filing(ops.annual_facts(filing_facts(docs), tags)), tags)
    statements = ops.facts_to_statements(chosen, docs)
    ciks = docs.select("doc_id", "cik")
    return statements.join(ciks, "doc_id").select(
        "cik", "company", "period_end", *statements.columns[3:]
    )
