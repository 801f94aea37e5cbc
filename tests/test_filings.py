import datetime as dt
import json

from tallyframe.operators import filings as ops
from tallyframe.sources.filings import filing_facts

TAGS = "metric string, tag string, priority int, is_duration boolean"


def _doc(spark, facts_by_tag, doc_id=1):
    payload = {"cik": "1", "entityName": "Co", "facts": {"us-gaap": {
        tag: {"label": tag, "units": units} for tag, units in facts_by_tag.items()}}}
    return spark.createDataFrame(
        [(doc_id, "0000000001", "Co", dt.datetime(2026, 1, 1), json.dumps(payload))],
        "doc_id bigint, cik string, entity_name string, fetched_at timestamp, payload string",
    )


def test_amended_filing_wins_and_quarterly_is_dropped(spark):
    facts = [
        {"start": "2024-01-01", "end": "2024-12-31", "form": "10-K", "fp": "FY", "filed": "2025-02-01", "val": 100},
        {"start": "2024-01-01", "end": "2024-12-31", "form": "10-K/A", "fp": "FY", "filed": "2025-03-01", "val": 110},
        {"start": "2025-01-01", "end": "2025-03-31", "form": "10-Q", "fp": "Q1", "filed": "2025-05-01", "val": 30},
    ]
    docs = _doc(spark, {"Revenues": {"USD": facts, "EUR": facts}})
    tags = spark.createDataFrame([("revenue", "Revenues", 1, True)], TAGS)
    latest = ops.latest_filing(ops.annual_facts(filing_facts(docs), tags)).toPandas()
    assert latest["val"].tolist() == [110.0]


def test_span_limits_and_tag_priority(spark):
    def fact(start, end, val, filed="2025-01-01"):
        return {"start": start, "end": end, "form": "10-K", "fp": "FY", "filed": filed, "val": val}

    docs = _doc(spark, {
        "Old": {"USD": [fact("2014-01-01", "2014-12-31", 1.0)]},
        "New": {"USD": [fact("2023-01-01", "2023-12-31", 2.0), fact("2024-01-01", "2024-10-26", 3.0),
                        fact("2024-01-01", "2025-03-06", 4.0)]},
    })
    tags = spark.createDataFrame([("revenue", "Old", 1, True), ("revenue", "New", 2, True)], TAGS)
    annual = ops.annual_facts(filing_facts(docs), tags).toPandas()
    # 2024-01-01..2024-10-26 is 299 days and 2024-01-01..2025-03-06 is 430 days
    assert sorted(annual["val"].tolist()) == [1.0, 2.0, 4.0]
    chosen = ops.tag_priority(ops.latest_filing(ops.annual_facts(filing_facts(docs), tags)), tags).toPandas()
    assert chosen["tag"].unique().tolist() == ["Old"]


def test_document_without_us_gaap_gives_no_rows(spark):
    docs = spark.createDataFrame(
        [(1, "1", "Co", dt.datetime(2026, 1, 1), json.dumps({"facts": {"dei": {}}}))],
        "doc_id bigint, cik string, entity_name string, fetched_at timestamp, payload string",
    )
    assert filing_facts(docs).count() == 0


def test_per_period_fallback_fills_newer_periods(spark):
    def fact(end, val):
        return {"start": end[:4] + "-01-01", "end": end, "form": "10-K", "fp": "FY", "filed": "2025-01-01", "val": val}

    docs = _doc(spark, {"Old": {"USD": [fact("2014-12-31", 1.0)]}, "New": {"USD": [fact("2023-12-31", 2.0)]}})
    tags = spark.createDataFrame([("revenue", "Old", 1, True), ("revenue", "New", 2, True)], TAGS)
    latest = ops.latest_filing(ops.annual_facts(filing_facts(docs), tags))
    chosen = ops.tag_priority(latest, tags, per_period=True).toPandas()
    assert sorted(chosen["value"].tolist()) == [1.0, 2.0]
