"""Working capital jobs over ``annual_statements`` and ``statement_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import statements as ops
from ..sources.tables import read_table


def annual_statements(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "annual_statements")


def balances(spark: SparkSession, base: str) -> DataFrame:
    return ops.average_balances(annual_statements(spark, base))


def cash_cycle(spark: SparkSession, base: str) -> DataFrame:
    out = ops.with_cash_cycle(ops.average_balances(annual_statements(spark, base)))
    return out.select("company", "period_end", "dso", "dio", "dpo", "ccc", "free_cash_flow")


def cycle_changes(spark: SparkSession, base: str) -> DataFrame:
    out = ops.company_metrics(annual_statements(spark, base))
    return out.select("company", "period_end", "revenue_growth_pct", "ccc_change_days", "cash_effect")


def company_metrics(spark: SparkSession, base: str) -> DataFrame:
    return ops.company_metrics(annual_statements(spark, base))


def latest_comparable_rows(spark: SparkSession, base: str) -> DataFrame:
    return ops.latest_comparable(company_metrics(spark, base))


def working_capital_headline(spark: SparkSession, base: str) -> DataFrame:
    statements = annual_statements(spark, base)
    return ops.working_capital_summary(statements, ops.company_metrics(statements))


def peer_cycle_medians(spark: SparkSession, base: str) -> DataFrame:
    return ops.peer_median_cycle(ops.with_cash_cycle(ops.average_balances(annual_statements(spark, base))))


def cycle_deterioration_streaks(spark: SparkSession, base: str) -> DataFrame:
    return ops.deterioration_streaks(company_metrics(spark, base))


def aligned_statement_lines(spark: SparkSession, base: str) -> DataFrame:
    return ops.align_statements(read_table(spark, base, "statement_lines"))


def releasable_cash_scenarios(spark: SparkSession, base: str) -> DataFrame:
    return ops.releasable_cash(ops.with_cash_cycle(ops.average_balances(annual_statements(spark, base))))
