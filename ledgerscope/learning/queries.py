"""Queries that fit each model to a dataset directory, using 2022 as the audited year."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.learning import (
    account_categories,
    anomalies,
    peer_groups,
    service_risk,
    task_outcomes,
    trends,
)
from ledgerscope.operators import indicators
from ledgerscope.scale.scratch import new_scratch_path
from ledgerscope.schemas import JOURNAL_LINES
from ledgerscope.sources.dataset import (
    read_latest,
    read_results,
    read_table,
    read_tables,
)

AUDITED_YEAR = 2022


def learn_service_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict external risk scores from the audited year onward, training on earlier lines."""
    return service_risk.learn_service_risk(
        read_table(spark, data_dir, "journal_lines"),
        read_latest(spark, data_dir, JOURNAL_LINES),
        cutoff=date(AUDITED_YEAR, 1, 1),
        model_path=new_scratch_path(spark, "model"),
    )


def fit_indicator_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the weights of six standard indicators to the external service's risk scores."""
    standard_indicators = [
        indicators.large_amount(),
        indicators.unbalanced(),
        indicators.rare_account(),
        indicators.weekend(),
        indicators.month_end(),
        indicators.round_amount(),
    ]
    ledger = read_table(spark, data_dir, "journal_lines")
    targets = read_latest(spark, data_dir, JOURNAL_LINES)
    return service_risk.fit_indicator_weights(ledger, targets, standard_indicators)


def predict_task_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the confirmation probability of each task created after the audited year."""
    return task_outcomes.predict_task_outcomes(
        *read_tables(spark, data_dir, "review_tasks", "journal_lines"),
        read_results(spark, data_dir, JOURNAL_LINES),
        cutoff=date(AUDITED_YEAR + 1, 1, 1),
    )


def learn_account_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for unverified ledger accounts, training on verified accounts."""
    tables = read_tables(spark, data_dir, "journal_lines", "analyses", "account_chart")
    return account_categories.learn_account_categories(*tables)


def expected_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's monthly activity in the audited year with its two-year trend."""
    ledger = read_table(spark, data_dir, "journal_lines")
    return trends.expected_account_activity(ledger, AUDITED_YEAR)


def vendor_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vendors by billing behaviour and compute each one's distance from its centroid."""
    return peer_groups.vendor_peer_groups(read_table(spark, data_dir, "vendor_entries"))


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each transaction is within its ledger and report the reason."""
    return anomalies.transaction_anomaly_scores(
        read_table(spark, data_dir, "journal_lines")
    )
