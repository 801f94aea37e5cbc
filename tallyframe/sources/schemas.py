"""Declared schemas of the raw tables the analyses read."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()
DT, TS = T.DateType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


COMPLAINT_EXPORT_COLUMNS = [
    "complaint_id", "date_received", "product", "sub_product", "issue", "sub_issue",
    "consumer_complaint_narrative", "company", "state", "zip_code", "tags",
    "consumer_consent_provided", "submitted_via", "date_sent_to_company",
    "company_response_to_consumer", "timely_response", "consumer_disputed",
]

BANK_COMPLAINTS = _struct(*[(c, S) for c in COMPLAINT_EXPORT_COLUMNS])

CITY_PAYMENTS = _struct(
    ("payment_id", L), ("agency", S), ("payee_name", S), ("check_amount", D),
    ("fiscal_year", I), ("issue_date", S), ("industry", S), ("spending_category", S),
    ("contract_id", S), ("department", S), ("expense_category", S), ("budget_code", S),
    ("sub_vendor", S), ("associated_prime_vendor", S), ("document_id", S),
)

RECEIVABLE_INVOICES = _struct(
    ("invoice_id", S), ("customer_id", S), ("invoice_date", DT), ("due_date", DT),
    ("amount", D), ("segment", S), ("payment_terms_days", I), ("prior_late_rate", D),
    ("prior_avg_delay_days", D), ("dispute_flag", I), ("days_since_last_payment", D),
    ("macro_pressure", D), ("late_30", I),
)

SURVEY_ANSWER_COLUMNS = [
    "FWBscore", "FSscore", "SUBKNOWL1", "SAVEHABIT", "SCFHORIZON", "ABSORBSHOCK",
    "PPINCIMP", "LMscore", "FINGOALS", "SELFCONTROL_1", "PPGENDER", "agecat", "PPEDUC",
    "PPREG4", "MATHARDSHIP_1",
]

SURVEY_RESPONSES = _struct(
    ("PUF_ID", L), ("sample", I), ("finalwt", D), *[(c, D) for c in SURVEY_ANSWER_COLUMNS]
)

FILING_DOCUMENTS = _struct(
    ("doc_id", L), ("cik", S), ("entity_name", S), ("fetched_at", TS), ("payload", S)
)

STATEMENT_LINES = _struct(
    ("company", S), ("statement", S), ("label", S), ("period_end", DT), ("value", D)
)

STATEMENT_METRICS = [
    "revenue", "cogs", "accounts_receivable", "inventory", "accounts_payable",
    "operating_cash_flow", "capex",
]

ANNUAL_STATEMENTS = _struct(("company", S), ("period_end", DT), *[(m, D) for m in STATEMENT_METRICS])

METRIC_TAGS = _struct(("metric", S), ("tag", S), ("priority", I), ("is_duration", B))

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "bank_complaints": BANK_COMPLAINTS,
    "city_payments": CITY_PAYMENTS,
    "receivable_invoices": RECEIVABLE_INVOICES,
    "survey_responses": SURVEY_RESPONSES,
    "filing_documents": FILING_DOCUMENTS,
    "statement_lines": STATEMENT_LINES,
    "annual_statements": ANNUAL_STATEMENTS,
    "metric_tags": METRIC_TAGS,
}
