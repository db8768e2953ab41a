"""Queries against stores seeded from a dataset in a temporary workspace."""

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.operators import queries as operator_queries
from ledgerscope.schemas import JOURNAL_TRANSACTIONS, RESULT_ID
from ledgerscope.sources.dataset import read_table, read_tables
from ledgerscope.stores.results import ResultStore
from ledgerscope.stores.tasks import TaskStore
from ledgerscope.stores.workspace import Workspace


def scan_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transaction table by logical name for the latest result of each analysis."""
    history_dfs = read_tables(spark, data_dir, "analysis_runs", "result_rows")
    store = ResultStore(Workspace.temporary(spark)).start_as(*history_dfs)
    return store.scan_result(JOURNAL_TRANSACTIONS).select(
        "analysis_id",
        RESULT_ID,
        "rowid",
        "txid",
        "risk",
        "effective_date",
        "company_code",
    )


def save_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit a task for each requested risky line and return the tasks that the store saved."""
    store = TaskStore(Workspace.temporary(spark))
    store.start_as(read_table(spark, data_dir, "review_tasks"))
    saved_df = store.save_tasks(operator_queries.build_tasks(spark, data_dir))
    return saved_df.drop("created_at", "closed_at")
