import datetime as dt

import pytest

from tallyframe.operators import statements as ops

COLS = "company string, period_end date, revenue double, cogs double, accounts_receivable double, " \
       "inventory double, accounts_payable double, operating_cash_flow double, capex double"


def test_unit_ratios(spark):
    rows = [
        ("U", dt.date(2023, 12, 31), 1000.0, 600.0, 100.0, 80.0, 50.0, 120.0, 30.0),
        ("U", dt.date(2024, 12, 31), 1200.0, 720.0, 140.0, 90.0, 60.0, 140.0, 35.0),
    ]
    out = ops.company_metrics(spark.createDataFrame(rows, COLS)).orderBy("period_end").toPandas().iloc[1]
    assert round(out.dso, 2) == 36.5 and round(out.dio, 2) == 43.09 and round(out.dpo, 2) == 27.88
    assert round(out.ccc, 2) == 51.71 and out.free_cash_flow == 105.0 and round(out.revenue_growth_pct, 6) == 20.0


def test_golden_company(spark):
    rows = [
        ("G", dt.date(2023, 10, 31), 60248.0, 37942.0, 7739.0, 8219.0, 3467.0, 8589.0, 4468.0),
        ("G", dt.date(2024, 10, 31), 50518.0, 31023.0, 5392.0, 7199.0, 2698.0, 9231.0, 4802.0),
        ("G", dt.date(2025, 10, 31), 44665.0, 28370.0, 5386.0, 7508.0, 2985.0, 7459.0, 4228.0),
    ]
    last = ops.company_metrics(spark.createDataFrame(rows, COLS)).orderBy("period_end").toPandas().iloc[2]
    assert round(last.dso, 4) == 44.0386 and round(last.dio, 4) == 94.6079 and round(last.dpo, 4) == 36.5579
    assert round(last.ccc, 4) == 102.0887 and round(last.revenue_growth_pct, 4) == -11.5860
    assert round(last.ccc_change_days, 4) == 0.2190


def test_zero_and_null_revenue_and_single_row(spark):
    rows = [
        ("Z", dt.date(2022, 12, 31), 100.0, 50.0, 10.0, 5.0, 4.0, 1.0, 1.0),
        ("Z", dt.date(2023, 12, 31), 0.0, 50.0, 10.0, 5.0, 4.0, 1.0, 1.0),
        ("Z", dt.date(2024, 12, 31), None, 50.0, 10.0, 5.0, 4.0, 1.0, 1.0),
        ("Z", dt.date(2025, 12, 31), 150.0, 50.0, 10.0, 5.0, 4.0, 1.0, 1.0),
        ("S", dt.date(2025, 12, 31), 10.0, 5.0, 1.0, 1.0, 1.0, 1.0, 1.0),
    ]
    out = ops.company_metrics(spark.createDataFrame(rows, COLS)).orderBy("company", "period_end").toPandas()
    z = out[out.company == "Z"].reset_index(drop=True)
    assert z.dso.isna().tolist() == [False, True, True, False]
    assert z.revenue_growth_pct.isna().tolist() == [True, False, True, True]
    assert out[out.company == "S"].revenue_growth_pct.isna().all()


def test_summary_fails_without_comparable_rows(spark):
    rows = [("S", dt.date(2025, 12, 31), 10.0, 5.0, 1.0, 1.0, 1.0, 1.0, 1.0)]
    statements = spark.createDataFrame(rows, COLS)
    with pytest.raises(Exception):
        ops.working_capital_summary(statements, ops.company_metrics(statements)).collect()


def test_streaks(spark):
    changes = [None, 1.0, 2.0, -1.0, 0.0, 3.0, 4.0, 5.0]
    rows = [("W", dt.date(2018 + i, 12, 31), c, None if c is None else c * 10) for i, c in enumerate(changes)]
    df = spark.createDataFrame(rows, "company string, period_end date, ccc_change_days double, cash_effect double")
    out = ops.deterioration_streaks(df).toPandas().iloc[0]
    assert out.longest_streak == 3 and out.current_streak == 3 and out.released_cash == 120.0
    rows[-1] = ("W", dt.date(2025, 12, 31), -2.0, -20.0)
    df = spark.createDataFrame(rows, "company string, period_end date, ccc_change_days double, cash_effect double")
    out = ops.deterioration_streaks(df).toPandas().iloc[0]
    assert out.longest_streak == 2 and out.current_streak == 0 and out.released_cash == 0.0
