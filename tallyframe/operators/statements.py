"""Working capital: cash-conversion-cycle metrics from annual statements.

Input is one row per company and fiscal period end with revenue, cogs,
receivables, inventory, payables, operating cash flow and capex. Windows are
partitioned by company, whose history is a handful of rows, so no window ever
holds more than one company's years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import round_half_away, safe_divide
from ..functions.ranking import exact_quantiles
from ..sources.schemas import STATEMENT_METRICS

BALANCES = ["accounts_receivable", "inventory", "accounts_payable"]
DAYS_PER_YEAR = 365.0

def _by_company():
    return Window.partitionBy("company").orderBy("period_end")


def average_balances(statements: DataFrame) -> DataFrame:
    """avg_x = (x + previous x) / 2, previous falling back to x itself."""
    cols = {}
    for b in BALANCES:
        prev = F.coalesce(F.lag(b).over(_by_company()), F.col(b))
        cols[f"avg_{b}"] = (F.col(b) + prev) / F.lit(2.0)
    return statements.select("company", "period_end", *STATEMENT_METRICS).withColumns(cols)


def _days(balance: str, flow: str) -> F.Column:
    return safe_divide(F.col(balance), F.col(flow)) * F.lit(DAYS_PER_YEAR)


def with_cash_cycle(balanced: DataFrame) -> DataFrame:
    """Add dso, dio, dpo, ccc and free cash flow; a zero or null divisor gives null."""
    out = balanced.withColumns(
        {
            "dso": _days("avg_accounts_receivable", "revenue"),
            "dio": _days("avg_inventory", "cogs"),
            "dpo": _days("avg_accounts_payable", "cogs"),
        }
    )
    return out.withColumns(
        {
            "ccc": F.col("dso") + F.col("dio") - F.col("dpo"),
            "free_cash_flow": F.col("operating_cash_flow") - F.col("capex"),
        }
    )


def with_period_changes(cycled: DataFrame) -> DataFrame:
    """Revenue growth (revenue filled forward), cycle change and its cash effect."""
    filled = F.last("revenue", ignorenulls=True).over(
        _by_company().rowsBetween(Window.unboundedPreceding, 0)
    )
    out = cycled.withColumn("_rev_filled", filled)
    prev_rev = F.lag("_rev_filled").over(_by_company())
    growth = (safe_divide(F.col("_rev_filled"), prev_rev) - F.lit(1.0)) * F.lit(100.0)
    change = F.col("ccc") - F.lag("ccc").over(_by_company())
    out = out.withColumns({"revenue_growth_pct": growth, "ccc_change_days": change})
    out = out.withColumn(
        "cash_effect", F.col("ccc_change_days") / F.lit(DAYS_PER_YEAR) * F.col("revenue")
    )
    return out.drop("_rev_filled")


def company_metrics(statements: DataFrame) -> DataFrame:
    """All per-row working-capital metrics in one pass of company windows."""
    return with_period_changes(with_cash_cycle(average_balances(statements)))


def latest_comparable(metrics: DataFrame) -> DataFrame:
    """Each company's latest row with both revenue growth and a cycle change."""
    cols = ["period_end", "ccc", "ccc_change_days", "revenue_growth_pct", "cash_effect"]
    latest = (
        metrics.where(F.col("revenue_growth_pct").isNotNull() & F.col("ccc_change_days").isNotNull())
        .groupBy("company")
        .agg(F.max_by(F.struct(*cols), F.col("period_end")).alias("_latest"))
    )
    return latest.select("company", *[F.col(f"_latest.{c}").alias(c) for c in cols])


def working_capital_summary(statements: DataFrame, metrics: DataFrame) -> DataFrame:
    """One-row headline; evaluating it fails when no row is comparable."""
    sizes = statements.agg(
        F.count(F.lit(1)).alias("sample_rows"), F.count_distinct("company").alias("companies")
    )
    comparable = metrics.where(
        F.col("revenue_growth_pct").isNotNull() & F.col("ccc_change_days").isNotNull()
    ).agg(F.count(F.lit(1)).alias("comparable_observations"))
    latest = latest_comparable(metrics)
    worst = latest.agg(
        F.min_by(
            F.struct("company", "period_end", "ccc_change_days", "cash_effect"),
            F.struct(-F.col("ccc_change_days"), F.col("company")),
        ).alias("_w")
    )
    median = exact_quantiles(latest, "ccc", {"median_ccc": 0.5}).select("median_ccc")
    row = sizes.crossJoin(comparable).crossJoin(worst).crossJoin(median)
    guard = F.when(
        F.col("comparable_observations") == 0,
        F.raise_error(F.lit("working capital: no company has a comparable year")),
    )
    return row.select(
        "sample_rows", "companies",
        F.coalesce(guard.cast("bigint"), F.col("comparable_observations")).alias(
            "comparable_observations"
        ),
        F.year("_w.period_end").cast("int").alias("latest_year"),
        F.col("_w.company").alias("largest_deterioration_company"),
        round_half_away("_w.ccc_change_days", 2).alias("largest_ccc_change_days"),
        round_half_away("_w.cash_effect", 2).alias("approximate_cash_effect_usd"),
        round_half_away("median_ccc", 2).alias("median_latest_ccc_days"),
    )


def peer_median_cycle(cycled: DataFrame) -> DataFrame:
    """Each row's ccc against the exact median ccc of all rows of its calendar year."""
    rows = cycled.where(F.col("ccc").isNotNull()).withColumn(
        "fiscal_year", F.year("period_end").cast("int")
    )
    medians = exact_quantiles(rows, "ccc", {"peer_median_ccc": 0.5}, by=["fiscal_year"])
    out = rows.join(medians.withColumnRenamed("n", "peer_companies"), "fiscal_year")
    return out.select(
        "company", "period_end", "fiscal_year", "ccc", "peer_companies", "peer_median_ccc",
        (F.col("ccc") - F.col("peer_median_ccc")).alias("gap_days"),
    )


def deterioration_streaks(changes: DataFrame) -> DataFrame:
    """Longest and current run of years with a lengthening cash cycle, per company."""
    worse = F.coalesce(F.col("ccc_change_days") > 0, F.lit(False))
    rows = changes.withColumn("_worse", worse).withColumn(
        "_run",
        F.sum(F.when(F.col("_worse"), 0).otherwise(1)).over(
            _by_company().rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    runs = (
        rows.where("_worse")
        .groupBy("company", "_run")
        .agg(F.count(F.lit(1)).alias("_len"), F.sum("cash_effect").alias("_cash"))
    )
    last = rows.groupBy("company").agg(
        F.max("period_end").alias("latest_period_end"),
        F.max_by(F.struct("_worse", "_run"), F.col("period_end")).alias("_last"),
    )
    longest = runs.groupBy("company").agg(F.max("_len").alias("_longest"))
    current = runs.alias("r").join(
        last.alias("l"),
        (F.col("r.company") == F.col("l.company")) & (F.col("r._run") == F.col("l._last._run"))
        & F.col("l._last._worse"),
    ).select(F.col("r.company").alias("company"), "r._len", "r._cash")
    out = last.join(longest, "company", "left").join(current, "company", "left")
    return out.select(
        "company", "latest_period_end",
        F.coalesce("_longest", F.lit(0)).cast("int").alias("longest_streak"),
        F.coalesce("_len", F.lit(0)).cast("int").alias("current_streak"),
        F.when(F.col("_len").isNull(), F.lit(0.0)).otherwise(F.col("_cash")).alias("released_cash"),
    )


# Statement line labels per item, in priority order, and the statement each comes from.
LABEL_PRIORITY = {
    "revenue": ("income", ["TotalRevenue", "OperatingRevenue"]),
    "cogs": ("income", ["CostOfRevenue", "ReconciledCostOfRevenue"]),
    "accounts_receivable": ("balance", ["AccountsReceivable", "Receivables", "GrossAccountsReceivable"]),
    "inventory": ("balance", ["Inventory", "FinishedGoods"]),
    "accounts_payable": ("balance", ["AccountsPayable", "Payables", "PayablesAndAccruedExpenses"]),
    "operating_cash_flow": ("cashflow", ["OperatingCashFlow", "TotalCashFromOperatingActivities"]),
    "capex": ("cashflow", ["CapitalExpenditure", "CapitalExpenditures"]),
}
STATEMENT_KINDS = ["income", "balance", "cashflow"]


def label_priority_table(spark) -> DataFrame:
    rows = [
        (metric, statement, label, i + 1)
        for metric, (statement, labels) in LABEL_PRIORITY.items()
        for i, label in enumerate(labels)
    ]
    return spark.createDataFrame(rows, "metric string, statement string, label string, priority int")


def align_statements(lines: DataFrame) -> DataFrame:
    """Annual statements from long line items, first available label per item and period."""
    labels = label_priority_table(lines.sparkSession)
    items = (
        lines.where(F.col("value").isNotNull() & ~F.isnan("value"))
        .join(F.broadcast(labels), ["statement", "label"])
        .groupBy("company", "period_end")
        .pivot("metric", list(LABEL_PRIORITY))
        .agg(F.min_by("value", "priority"))
    )
    complete = (
        lines.where(F.col("statement").isin(STATEMENT_KINDS))
        .groupBy("company", "period_end")
        .agg(F.count_distinct("statement").alias("_kinds"))
        .where(F.col("_kinds") == len(STATEMENT_KINDS))
        .select("company", "period_end")
    )
    out = items.join(complete, ["company", "period_end"], "left_semi")
    out = out.withColumn("capex", F.abs("capex"))
    return out.select("company", "period_end", *STATEMENT_METRICS).na.drop(subset=STATEMENT_METRICS)


def releasable_cash(cycled: DataFrame) -> DataFrame:
    """Cash that each company would free if its receivable and inventory days fell to a target.

    Three targets for the latest usable year: the company's own median over its last three
    usable years, the median of all companies in that calendar year, and five days less.
    Years without revenue, cost of goods or days are not usable.
    """
    usable = cycled.where((F.col("revenue") > 0) & (F.col("cogs") > 0) & F.col("dso").isNotNull() & F.col("dio").isNotNull())
    usable = usable.withColumn("_year", F.year("period_end"))
    newest = Window.partitionBy("company").orderBy(F.col("period_end").desc(), "dso", "dio", "revenue", "cogs")
    ranked = usable.withColumn("_age", F.row_number().over(newest)).where(F.col("_age") <= 3)
    own = ranked.groupBy("company").agg(F.median("dso").alias("_own_dso"), F.median("dio").alias("_own_dio"))
    peers = [
        exact_quantiles(usable, days, {f"_peer_{days}": 0.5}, by=["_year"]).select("_year", f"_peer_{days}") for days in ("dso", "dio")
    ]
    latest = ranked.where(F.col("_age") == 1).join(own, "company").join(peers[0], "_year").join(peers[1], "_year")

    def scenario(name: str, dso: F.Column, dio: F.Column) -> F.Column:
        return F.struct(F.lit(name).alias("scenario"), dso.alias("target_dso"), dio.alias("target_dio"))

    def five_less(days: str) -> F.Column:
        return F.greatest(F.col(days) - F.lit(5.0), F.lit(0.0))

    scenarios = F.array(
        scenario("own_median", F.col("_own_dso"), F.col("_own_dio")),
        scenario("peer_median", F.col("_peer_dso"), F.col("_peer_dio")),
        scenario("five_days", five_less("dso"), five_less("dio")),
    )
    out = latest.select("company", "period_end", "dso", "dio", "revenue", "cogs", F.inline(scenarios))

    def freed(days: str, flow: str) -> F.Column:
        return F.greatest(F.col(days) - F.col(f"target_{days}"), F.lit(0.0)) / F.lit(DAYS_PER_YEAR) * F.col(flow)

    out = out.withColumns({"receivables_cash": freed("dso", "revenue"), "inventory_cash": freed("dio", "cogs")})
    return out.select(
        "company", "period_end", "scenario", "target_dso", "target_dio", "receivables_cash", "inventory_cash",
        (F.col("receivables_cash") + F.col("inventory_cash")).alias("releasable_cash"),
    )
