"""Tests for the ML models, including evaluation on held-out data."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from ledgerscope.learning import (
    account_categories,
    anomalies,
    peer_groups,
    queries,
    service_risk,
    task_outcomes,
)
from ledgerscope.operators import indicators
from ledgerscope.schemas import JOURNAL_LINES
from ledgerscope.sources.dataset import read_latest, read_table
from tests.builders import create_df, table, transaction
from tests.compare import sorted_column_values, rows_of, run_sql

CUTOFF = date(2022, 1, 1)
LABEL_SCHEMA = "analysis_id string, rowid bigint, risk int"


def test_risk_model_beats_baseline_and_matches_after_reload(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    ledger_df = read_table(spark, data_dir, "journal_lines")
    labels_df = read_latest(spark, data_dir, JOURNAL_LINES)
    predicted_df = service_risk.learn_service_risk(
        ledger_df, labels_df, CUTOFF, tmp_path / "model"
    )
    y_true, y_pred = np.array(
        rows_of(predicted_df.dropna(), "service_risk", "predicted_risk")
    ).T
    assert np.sqrt(np.mean((y_true - y_pred) ** 2)) < 0.6 * y_true.std()

    holdout_df = ledger_df.filter(col("effective_date") >= CUTOFF)
    rescored_df = service_risk.estimate_service_risk(holdout_df, tmp_path / "model")
    scores = [
        dict(rows_of(df, "rowid", "predicted_risk"))
        for df in (predicted_df, rescored_df)
    ]
    assert scores[0] == pytest.approx(scores[1])


def test_holdout_labels_do_not_leak_into_risk_model(tmp_path):
    training_rows = transaction(1, "5", effective_date=date(2021, 12, 31))
    ledger_df = table(
        "journal_lines", *training_rows, {"rowid": 20, "effective_date": CUTOFF}
    )
    labels_df = create_df(
        LABEL_SCHEMA, [("a1", 10, 700), ("a1", 11, 700), ("a1", 20, 9000)]
    )
    predicted_df = service_risk.learn_service_risk(
        ledger_df, labels_df, CUTOFF, tmp_path / "model"
    )
    assert rows_of(predicted_df) == [(20, "a1", 9000, pytest.approx(700))]


def test_indicator_weights_match_least_squares_on_all_lines(spark, awkward_dir):
    terms = [
        "large_amount",
        "unbalanced",
        "rare_account",
        "weekend",
        "month_end",
        "round_amount",
    ]
    sql = f"SELECT 1, {', '.join(terms)}, service.risk FROM " + (
        "({{scored_ledger}}) JOIN ({{latest_rows:gl_journal_lines}}) service "
        "USING (analysis_id, rowid) WHERE service.risk IS NOT NULL"
    )
    samples = np.array(run_sql(sql, awkward_dir)[1], dtype=float)
    weights = np.linalg.lstsq(samples[:, :-1], samples[:, -1], rcond=None)[0]
    fitted_df = queries.fit_indicator_weights(spark, awkward_dir)
    expected = dict(zip(["intercept", *terms], weights, strict=True))
    assert dict(rows_of(fitted_df, "term", "weight")) == pytest.approx(
        expected, abs=1e-6
    )
    assert set(sorted_column_values(fitted_df, "examples")) == {len(samples)}


def test_confirmed_tasks_score_higher_than_dismissed_tasks(spark, data_root):
    predictions = rows_of(queries.predict_task_outcomes(spark, data_root / "sf0.01"))
    confirmed_probs, dismissed_probs = (
        np.array([prob for _, status, prob in predictions if status == label])
        for label in ("CONFIRMED", "DISMISSED")
    )
    assert np.mean(confirmed_probs[:, None] > dismissed_probs) > 0.75


def test_predicts_one_probability_per_recent_line_task(spark, awkward_dir):
    predicted_df = queries.predict_task_outcomes(spark, awkward_dir)
    sql = """SELECT task_id, status FROM review_tasks
             WHERE row_id IS NOT NULL AND created_at >= '2023-01-01'"""
    assert rows_of(predicted_df, "task_id", "status") == sorted(
        run_sql(sql, awkward_dir)[1]
    )
    assert all(
        0 <= prob <= 1
        for prob in sorted_column_values(predicted_df, "confirm_probability")
    )


def test_category_accuracy_on_unverified_accounts(spark, data_root):
    rows = queries.learn_account_categories(spark, data_root / "sf0.01").collect()
    correct = [
        row.predicted_category == row.chart_category
        for row in rows
        if row.chart_category
    ]
    assert len(correct) >= 50
    assert np.mean(correct) > 0.8


def test_least_frequent_journal_can_determine_account_category():
    def make_lines(account_id: str, rare_journal: str) -> list[dict]:
        journals = ["A", "B", "C"] * 2 + [rare_journal]
        return [{"account_id": account_id, "journal": journal} for journal in journals]

    lines = sum(map(make_lines, "1234", ["PAYROLL", "BILLING"] * 2), [])
    ledger_df = table(
        "journal_lines", *[{"rowid": n, **line} for n, line in enumerate(lines)]
    )
    labels = {"account_id": "1", "category": "wages"}, {
        "account_id": "2",
        "category": "sales",
    }
    predicted_df = account_categories.learn_account_categories(
        ledger_df, table("analyses", {}), table("account_chart", *labels)
    )
    actual = rows_of(predicted_df, "account_id", "predicted_category")
    assert actual == [("3", "wages"), ("4", "sales")]


def test_predicts_one_category_per_unverified_account(spark, awkward_dir):
    predicted_df = queries.learn_account_categories(spark, awkward_dir)
    sql = """SELECT engagement_id, account_id, category FROM ({{used_accounts:journal_lines}})
             LEFT JOIN account_chart USING (engagement_id, account_id)
             WHERE verified IS NOT TRUE OR category IS NULL"""
    assert [row[:3] for row in rows_of(predicted_df)] == sorted(
        run_sql(sql, awkward_dir)[1]
    )
    assert all(
        category and 0 <= prob <= 1 for *_, category, prob in rows_of(predicted_df)
    )


@pytest.mark.parametrize("dataset", ["awkward", "sf0.01"])
def test_peer_groups_have_low_variance_and_correct_centroid_distances(
    spark, dataset, awkward_dir, data_root
):
    data_dir = awkward_dir if dataset == "awkward" else data_root / dataset
    sql = """SELECT analysis_id, vendor_id, count(*), ln(count(*)),
                    avg(ln(1 + abs(amount::DOUBLE))), avg((amount = floor(amount))::INT)
             FROM (SELECT DISTINCT * FROM vendor_entries)
             WHERE vendor_id IS NOT NULL AND amount IS NOT NULL GROUP BY ALL"""
    vendors = sorted(run_sql(sql, data_dir)[1])
    actual = rows_of(queries.vendor_peer_groups(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in vendors]

    features = np.array([row[3:] for row in vendors])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    clusters, distances = np.array([row[3:] for row in actual]).T
    centroids = np.array(
        [features[clusters == cluster].mean(axis=0) for cluster in clusters]
    )
    assert set(clusters) <= set(range(8))
    assert distances == pytest.approx(
        np.linalg.norm(features - centroids, axis=1), abs=1e-6
    )
    assert (distances**2).sum() < 0.4 * (features**2).sum()


def test_injected_anomalies_score_highest_with_expected_reason():
    morning = datetime(2022, 4, 13, 10)
    normal = {"journal": "BILLING", "entered_by": "clerk", "posted_at": morning}
    outliers = {
        "accounts": transaction(101, "120.10", **normal, account_id="9999"),
        "amounts": transaction(102, "900000", **normal),
        "timing": transaction(
            103, "120.10", **normal | {"posted_at": morning + timedelta(days=90)}
        ),
        "preparer": transaction(104, "120.10", **normal | {"entered_by": "director"}),
    }
    lines = [
        line for txid in range(100) for line in transaction(txid, "120.10", **normal)
    ]
    other_analysis_lines = transaction(105, "900000", **normal, analysis_id="a2")
    ledger_df = table(
        "journal_lines", *lines, *sum(outliers.values(), []), *other_analysis_lines
    )
    scores_df = anomalies.transaction_anomaly_scores(ledger_df).filter(
        "anomaly_score > 1"
    )
    assert rows_of(scores_df, "analysis_id", "transaction_id", "main_reason") == [
        ("a1", txid, reason) for txid, reason in enumerate(outliers, 101)
    ]


def test_computes_one_anomaly_score_per_transaction(spark, awkward_dir):
    scores_df = queries.transaction_anomaly_scores(spark, awkward_dir).filter(
        "anomaly_score >= 0"
    )
    sql = """SELECT analysis_id, transaction_id, count(*) FROM ({{lines}})
             WHERE transaction_id IS NOT NULL GROUP BY ALL"""
    expected = sorted(run_sql(sql, awkward_dir)[1])
    assert rows_of(scores_df, "analysis_id", "transaction_id", "line_count") == expected


def test_models_handle_insufficient_training_data(tmp_path):
    ledger_df = table("journal_lines", *transaction(1, "5"))
    empty_labels_df = create_df(LABEL_SCHEMA, [])
    risks_df = service_risk.learn_service_risk(
        ledger_df, empty_labels_df, CUTOFF, tmp_path / "model"
    )
    assert sorted_column_values(risks_df, "predicted_risk") == [0, 0]

    weights_df = service_risk.fit_indicator_weights(
        ledger_df, empty_labels_df, [indicators.weekend()]
    )
    assert rows_of(weights_df) == [("intercept", None, 0), ("weekend", None, 0)]

    tasks_df = table("review_tasks", {"task_id": "t1", "row_id": 99})
    outcomes_df = task_outcomes.predict_task_outcomes(
        tasks_df, ledger_df, table("result_rows"), CUTOFF
    )
    assert rows_of(outcomes_df) == [("t1", "OPEN", 0.5)]

    lookup_dfs = table("analyses", {}), table("account_chart")
    categories_df = account_categories.learn_account_categories(ledger_df, *lookup_dfs)
    assert (
        rows_of(categories_df, "predicted_category", "confidence") == [(None, None)] * 2
    )

    entries_df = table(
        "vendor_entries", {"entry_id": 1, "vendor_id": "v1", "amount": "5"}
    )
    assert rows_of(peer_groups.vendor_peer_groups(entries_df)) == [
        ("a1", "v1", 1, 0, 0)
    ]
