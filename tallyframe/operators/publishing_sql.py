"""DuckDB statements of what the source, sink and finite-gate jobs return."""

PARQUET_SCAN_SQL = "SELECT * FROM city_payments"

CSV_SINK_SQL = """
SELECT company, period_end,
""" + ",\n".join(
    f"    sign({c}) * floor(abs({c}) * 10000 + 0.5) / 10000 AS {c}"
    for c in ["revenue", "cogs", "accounts_receivable", "inventory", "accounts_payable", "operating_cash_flow", "capex"]
) + "\nFROM annual_statements"

METRICS_FINITE_GATE_SQL = """
SELECT 'check_amount' AS column_name,
       count(*) FILTER (WHERE check_amount IS NOT NULL AND (isnan(check_amount) OR isinf(check_amount)))
           AS non_finite,
       count(*) FILTER (WHERE check_amount IS NULL) AS nulls
FROM city_payments
"""
