"""Tests for filter, column mapping, account, entity and routing operators on synthetic rows."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import desc

from ledgerscope.errors import ColumnMappingError, FilterError, RoutingError
from ledgerscope.operators import (
    accounts,
    columns,
    filters,
    ledger,
    periods,
    runs,
    tasks,
)
from ledgerscope.operators.columns import Field
from ledgerscope.operators.validation import check_exactly_one
from tests.builders import create_df, table
from tests.compare import sorted_column_values, rows_of


@pytest.mark.parametrize(
    ("query", "kept"),
    [
        ({}, [None, 0, 2999, 3000, 3001]),
        ({"risk": 3000}, [3000]),
        ({"risk": {"$gte": 0}}, [0, 2999, 3000, 3001]),
        ({"risk": {"$gte": 2999, "$lt": 3001}}, [2999, 3000]),
        ({"risk": {"$gt": 2999, "$lte": 3001}}, [3000, 3001]),
    ],
)
def test_filter_query_applies_bounds(query, kept):
    df = create_df("risk int", [(None,), (0,), (2999,), (3000,), (3001,)])
    assert sorted_column_values(filters.filter_query(df, query), "risk") == kept


@pytest.mark.parametrize("query", [{"cost": 1}, {"risk": {"$near": 1}}, {"risk": {}}])
def test_invalid_query_raises_filter_error(query):
    with pytest.raises(FilterError):
        filters.filter_query(create_df("risk int", []), query)


def test_date_range_includes_start_and_excludes_end():
    days = [date(2022, 3, 31), date(2022, 4, 1), date(2022, 5, 31), date(2022, 6, 1)]
    df = create_df("day date", [(day,) for day in days])
    assert (
        sorted_column_values(
            filters.filter_date_range(df, "day", days[1], days[3]), "day"
        )
        == days[1:3]
    )


def test_headers_must_match_exactly_once():
    fields = [Field("transaction_id", aliases=("txid",)), Field("memo", required=False)]
    assert columns.match_headers(["Transaction ID"], fields) == {
        "transaction_id": "Transaction ID"
    }
    for headers in (["memo"], ["TXID", "transaction-id"], ["txid", "Memo", "memo"]):
        with pytest.raises(ColumnMappingError):
            columns.match_headers(headers, fields)
    with pytest.raises(ColumnMappingError):
        columns.match_headers(["txid"], fields, {"memo": "Notiz"})


def test_date_columns_are_detected_by_name():
    df = create_df(
        "due_date string, x_date_y string, date string, Paid_Date string", []
    )
    types = [data_type for _, data_type in columns.coerce_date_columns(df).dtypes]
    assert types == ["date", "date", "string", "string"]
    with pytest.raises(ColumnMappingError):
        columns.coerce_date_columns(df.select("date"))


def test_coerce_date_to_timestamp_returns_midnight():
    df = create_df("day string", [("2021-1-5",), ("2021-01-05 10:00:00",)])
    coerced_df = columns.coerce_date(df, "day", data_type="timestamp_ntz")
    assert sorted_column_values(coerced_df, "day") == [None, datetime(2021, 1, 5)]


def test_overlapping_periods_are_counted_without_duplicating_lines():
    calendar = [
        {
            "period_id": "late",
            "start_date": date(2022, 1, 3),
            "end_date": date(2022, 1, 4),
        },
        {
            "period_id": "early",
            "start_date": date(2022, 1, 2),
            "end_date": date(2022, 1, 3),
        },
    ]
    lines = [
        {"rowid": day, "effective_date": date(2022, 1, day)} for day in range(1, 6)
    ]
    analyses_df = table("analyses", {"periods": calendar})
    assigned_df = periods.assign_periods(table("journal_lines", *lines), analyses_df)
    assert rows_of(assigned_df, "rowid", "period_id", "is_current", "matches") == [
        (1, None, False, 0),
        (2, "early", False, 1),
        (3, "late", True, 2),
        (4, "late", True, 1),
        (5, None, False, 0),
    ]


def test_account_suggestions_use_longest_prefix_and_require_approval():
    chart_df = table(
        "account_chart",
        {"account_id": "4", "category": "revenue"},
        {"account_id": "45", "category": "other income"},
        {"account_id": "450", "category": None},
    )
    account_keys = [("e1", account_id) for account_id in ("4", "41", "4500", "9")]
    accounts_df = create_df("engagement_id string, account_id string", account_keys)
    suggested_df = accounts.suggest_accounts(accounts_df, chart_df)
    assert rows_of(suggested_df, "account_id", "category", "origin", "verified") == [
        ("4", "revenue", "CHART", True),
        ("41", "revenue", "SUGGESTED", False),
        ("4500", "other income", "SUGGESTED", False),
        ("9", None, "NONE", False),
    ]
    verified_df = accounts.verify_accounts(
        suggested_df, approved=accounts_df.filter("account_id > '41'")
    )
    assert sorted_column_values(verified_df.filter("verified"), "account_id") == [
        "4",
        "4500",
    ]


def test_append_source_is_idempotent_and_preserves_other_sources():
    existing_df = create_df("source_id string, x int", [("s1", 1)])
    batch_df = create_df("x int, y int", [(1, 2)])
    result_df = ledger.append_source(
        ledger.append_source(existing_df, batch_df, "s2"), batch_df, "s2"
    )
    assert rows_of(result_df) == [("s1", 1, None), ("s2", 1, 2)]


def test_check_exactly_one_distinguishes_missing_from_multiple_matches():
    parent_df = create_df("k int", [(0,), (1,), (2,)])
    child_df = create_df("k int", [(1,), (2,), (2,)])
    assert rows_of(check_exactly_one(parent_df, child_df, "k")) == [
        (0, 0, "NONE"),
        (2, 2, "SEVERAL"),
    ]


def test_latest_completed_runs_exclude_incomplete_runs():
    runs_df = table(
        "analysis_runs", {}, {"run_seq": 2}, {"run_seq": 3, "run_state": "FAILED"}
    )
    assert sorted_column_values(runs.get_latest_completed_runs(runs_df), "run_seq") == [
        2
    ]
    assert sorted_column_values(
        runs.first_per_key(runs_df, [], [desc("run_seq")]), "run_seq"
    ) == [3]


def test_routing_requires_exact_string_match():
    # Synthetic email address.
    email = "one@audit.example"
    requests_df = table(
        "review_requests", {"assignees": [{"company_code": "42", "email": email}]}
    )
    users_df = table("reviewers", {"user_id": "u1", "email": email})
    assignees_df = tasks.resolve_assignees(
        tasks.explode_routing_rules(requests_df), users_df
    )
    df = create_df("request_id bigint, code string", [(1, "42"), (1, "0042")])

    def route(on_missing: str) -> list[tuple]:
        return rows_of(
            tasks.route_rows(df, "code", assignees_df, on_missing),
            "code",
            "assigned_id",
        )

    assert route("keep") == [("0042", None), ("42", "u1")]
    assert route("skip") == [("42", "u1")]
    with pytest.raises(RoutingError, match="0042"):
        route("error")
