"""Tests for audit procedures and reports, using examples small enough to verify by hand."""

from datetime import date

import pytest

from ledgerscope.audit import sampling, statements
from ledgerscope.operators.indicators import round_amount, weekend
from ledgerscope.reports import calibration, risk
from tests.builders import create_df, table, transaction
from tests.compare import assert_same_rows, rows_of

SATURDAY = date(2022, 4, 16)
RISK_SCHEMA = "analysis_id string, rowid bigint, txid bigint, risk int"


@pytest.fixture
def three_years():
    """A ledger with 7 posted in 2020, 40 in 2021 and 50 in 2022, and periods for the last two."""
    ledger_df = table(
        "journal_lines",
        *transaction(1, "7", effective_date=date(2020, 12, 31)),
        *transaction(2, "40", effective_date=date(2021, 12, 31)) * 2,
        *transaction(3, "50", effective_date=date(2022, 1, 1)),
        *transaction(4, "99", effective_date=date(2023, 1, 1)),
    )
    periods = [
        {"start_date": date(y, 1, 1), "end_date": date(y, 12, 31)} for y in (2022, 2021)
    ]
    return ledger_df, table("analyses", {"periods": periods})


@pytest.fixture
def reviewed():
    """Lines 1 to 4 score 10000, 8000, 8000 and 0. The first two were confirmed."""
    amounts = {1: "5", 2: "6", 3: "7", 4: "7.50"}
    lines = [
        {"rowid": rowid, "transaction_id": rowid, "account_id": "1", "debit": debit}
        for rowid, debit in amounts.items()
    ]
    lines[0]["effective_date"] = SATURDAY
    verdicts = [
        (1, "CONFIRMED"),
        (2, "CONFIRMED"),
        (3, "DISMISSED"),
        (4, "DISMISSED"),
        (4, "OPEN"),
    ]
    tasks = [{"row_id": rowid, "status": status} for rowid, status in verdicts]
    rules = [round_amount(4), weekend(1)]
    return table("journal_lines", *lines), table("review_tasks", *tasks), rules


def test_trial_balance(three_years):
    result_df = statements.trial_balance(*three_years).drop(
        "analysis_id", "start_date", "end_date"
    )
    assert rows_of(result_df) == [
        (1, "1000", 47, 50, 0, 97),
        (1, "4000", -47, 0, 50, -97),
        (2, "1000", 7, 40, 0, 47),
        (2, "4000", -7, 0, 40, -47),
    ]


def test_financial_statement_variance(three_years):
    chart_df = table("account_chart", {"account_id": "1000"})
    assert rows_of(statements.financial_statement_variance(*three_years, chart_df)) == [
        ("a1", "0042", None, -50, -40, -10, -0.25),
        ("a1", "0042", "cash", 50, 40, 10, 0.25),
    ]


def test_monetary_unit_sample():
    # Five sampling points over a total of 100 fall at 10, 30, 50, 70 and 90.
    amounts = {1: "10", 2: "19", 300: "0", 301: "60", 900: "11"}
    ledger_df = table(
        "journal_lines", *[{"rowid": n, "credit": amt} for n, amt in amounts.items()]
    )
    sample_df = sampling.monetary_unit_sample(ledger_df, points=5)
    expected = [(1, 10, 1), (301, 89, 3), (900, 100, 1)]
    assert rows_of(sample_df, "rowid", "cumulative_amount", "hits") == expected


def test_risk_floor_sweep():
    ledger_df = table("journal_lines", *transaction(1, "5"), *transaction(2, "20"))
    risks = [
        ("a1", 10, 1, 5000),
        ("a1", 11, 1, 9999),
        ("a1", 20, 2, 4999),
        ("a1", 21, 2, None),
    ]
    assert rows_of(
        risk.risk_floor_sweep(create_df(RISK_SCHEMA, risks), ledger_df, step=5000)
    ) == [
        ("a1", 0, 3, 2, 30, 0.75),
        ("a1", 5000, 2, 1, 10, 0.5),
        ("a1", 10000, 0, 0, 0, 0),
    ]


def test_customer_risk_ranking():
    entries_df = create_df(
        "analysis_id string, customer_id string, amount decimal(18,2), risk int",
        [
            ("a1", "big", "40", 3000),
            ("a1", "big", "-20", 9000),
            ("a1", "tie1", "20", 3000),
            ("a1", "tie2", "20", 4000),
            ("a1", "safe", "500", 2999),
            ("a1", None, "900", 9000),
        ],
    )
    columns = (
        "risk_rank",
        "customer_id",
        "net_amount",
        "high_risk_amount",
        "cumulative_share",
    )
    assert rows_of(risk.customer_risk_ranking(entries_df), *columns) == [
        (1, "big", 20, 60, 0.6),
        (2, "tie1", 20, 20, 1.0),
        (2, "tie2", 20, 20, 1.0),
        (4, "safe", 500, 0, 1.0),
    ]


def test_indicator_verdict_rates(reviewed):
    expected = [("round_amount", 3, 2, 2 / 3, 4 / 3), ("weekend", 1, 1, 1.0, 2.0)]
    assert_same_rows(rows_of(calibration.indicator_verdict_rates(*reviewed)), expected)


def test_rule_and_service_agreement(reviewed):
    ledger_df, _, rules = reviewed
    risks = enumerate([3000, 1500, None, 3000], 1)
    service_df = create_df(
        RISK_SCHEMA, [("a1", rowid, rowid, risk) for rowid, risk in risks]
    )
    assert rows_of(
        calibration.rule_and_service_agreement(ledger_df, service_df, rules)
    ) == [
        ("a1", "HIGH", "HIGH", 1, 0.5),
        ("a1", "HIGH", "LOW", 1, 0.5),
        ("a1", "MEDIUM", "HIGH", 1, 1.0),
    ]


def test_backtest_counts_a_tie_as_half(reviewed):
    ledger_df, tasks_df, rules = reviewed
    risks = enumerate([100, 300, 200, 400], 1)
    service_df = table(
        "result_rows", *[{"rowid": rowid, "risk": risk} for rowid, risk in risks]
    )
    assert rows_of(
        calibration.backtest_scores_on_verdicts(ledger_df, tasks_df, service_df, rules)
    ) == [
        ("a1", "RULES", 2, 2, 3.5 / 4),
        ("a1", "SERVICE", 2, 2, 1 / 4),
    ]
