"""Risk scoring tests with hand-calculated results, to catch bugs shared with the reference SQL."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from ledgerscope.operators import indicators
from ledgerscope.operators.indicators import Indicator
from ledgerscope.operators.scoring import (
    SubledgerRoles,
    score_lines,
    score_subledger,
    score_transactions,
)
from ledgerscope.sources.dataset import read_table
from tests.builders import create_df, table, transaction
from tests.compare import assert_matches_sql, sorted_column_values, rows_of


def make_debit_lines(
    *amounts: str, account: str = "1000", first_rowid: int = 0
) -> list[dict]:
    return [
        {
            "rowid": rowid,
            "transaction_id": rowid,
            "account_id": account,
            "debit": amount,
        }
        for rowid, amount in enumerate(amounts, first_rowid)
    ]


def test_transaction_scores_match_hand_calculated_values():
    saturday_at_month_end = date(2022, 4, 30)
    ledger_df = table(
        "journal_lines",
        *transaction(1, "10.50"),
        *transaction(1, "10.50"),
        *transaction(2, "10.50"),
        *transaction(3, "20.25"),
        *transaction(4, "900", effective_date=saturday_at_month_end),
        transaction(5, "30.10")[0],
        *transaction(6, "7777", effective_date=None),
    )
    duplicate, unbalanced = 1000, 2000
    large_amount = 2500
    weekend = 1000
    month_end = 1000
    round_amount = 500
    common_digit = 500
    assert rows_of(
        score_transactions(score_lines(ledger_df)), "txid", "risk", "line_count"
    ) == [
        (1, duplicate, 2),
        (2, duplicate, 2),
        (3, 0, 2),
        (4, large_amount + weekend + month_end + round_amount + common_digit, 2),
        (5, unbalanced, 1),
    ]


def test_large_amount_threshold_is_exclusive_and_exact():
    at_threshold = make_debit_lines("0.18", "0.02", account="exactly")
    above_threshold = make_debit_lines("0.19", "0.02", account="over", first_rowid=2)
    ledger_df = table("journal_lines", *at_threshold, *above_threshold)
    scored_df = score_lines(ledger_df, [indicators.large_amount()])
    assert sorted_column_values(scored_df.filter("large_amount"), "rowid") == [2]


@pytest.mark.parametrize(("other_lines", "rare"), [(99, []), (100, [1000])])
def test_rare_account_is_flagged_strictly_below_one_percent(other_lines, rare):
    lines = make_debit_lines(*["1"] * other_lines) + make_debit_lines(
        "1", account="9999", first_rowid=1000
    )
    scored_df = score_lines(table("journal_lines", *lines), [indicators.rare_account()])
    assert sorted_column_values(scored_df.filter("rare_account"), "rowid") == rare


@pytest.mark.parametrize("weights", [(1, 2), (500, 1000), (0.1, 0.2)])
def test_weights_are_normalized(weights):
    ledger_df = table(
        "journal_lines", *transaction(1, "5", journal="MANUAL"), *transaction(2, "5")
    )
    manual_indicator = Indicator(
        "manual", weights[1], col("journal") == "MANUAL", reads=("journal",)
    )
    scored_df = score_lines(
        ledger_df, [indicators.round_amount(weights[0]), manual_indicator]
    )
    assert sorted_column_values(scored_df, "risk") == [3333, 3333, 10000, 10000]


def test_rejects_invalid_indicator_settings():
    weekend = indicators.weekend
    month_end = indicators.month_end
    for settings in (
        [],
        [weekend(0)],
        [weekend(-1), month_end()],
        [weekend(), weekend()],
    ):
        with pytest.raises(ValueError):
            score_lines(table("journal_lines"), settings)


def test_subledger_scoring_uses_column_mapping_and_keeps_incomplete_entries():
    entries_df = create_df(
        "book int, id int, client string, booked string, gross decimal(18,2)",
        [
            (1, 1, "c1", "2022-4-2", "-1.50"),
            (1, 2, "c1", "2022-02-30", "1.50"),
            (1, 3, None, None, "2.50"),
            (1, 4, None, None, "2.50"),
            (1, 5, "c1", None, None),
            (1, 6, "c1", None, None),
        ],
    )
    scored_df = score_subledger(
        entries_df, SubledgerRoles("id", "client", "booked", "gross", "book")
    )
    risks = [risk for _, risk in rows_of(scored_df, "id", "risk")]
    assert risks == [10000 * 2000 // 6500, 10000 * 1000 // 6500, 0, 0, 0, 0]


def test_scores_match_reference_sql_without_broadcast_joins(
    spark, awkward_dir, as_if_large
):
    ledger_df = read_table(spark, awkward_dir, "journal_lines").repartition(5)
    scored_df = score_lines(ledger_df).select("rowid", "risk")
    assert_matches_sql(
        scored_df, "SELECT rowid, risk FROM ({{scored_ledger}})", awkward_dir
    )
