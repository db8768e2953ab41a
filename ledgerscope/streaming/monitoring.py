"""Ledger metrics that are updated incrementally, including for late-arriving lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, min_by, trunc, when

from ledgerscope.functions.money import net_amount, total
from ledgerscope.operators.ledger import ACCOUNT_KEY, TRANSACTION_KEY
from ledgerscope.stores.workspace import Workspace
from ledgerscope.streaming.runner import for_each_batch


def stream_account_activity(workspace: Workspace, ledger: DataFrame) -> DataFrame:
    """Maintain monthly totals per account. Months never close, so backdated lines still count.

    Each micro-batch adds its new lines to the affected totals. Lines are deduplicated against a
    table of processed lines, because a full ledger is too large for the streaming state store.
    """
    group_keys = [*ACCOUNT_KEY, "month_start"]
    lines = ledger.filter(isnotnull("account_id") & isnotnull("effective_date")).select(
        "rowid",
        *ACCOUNT_KEY,
        trunc("effective_date", "month").alias("month_start"),
        lit(1).alias("line_count"),
        col("debit").alias("total_debit"),
        col("credit").alias("total_credit"),
        col("loaded_at").alias("last_loaded_at"),
    )

    def aggregate_activity(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            F.sum("line_count").alias("line_count"),
            total("total_debit").alias("total_debit"),
            total("total_credit").alias("total_credit"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )

    processed_table = workspace.table("counted_lines", schema=lines.schema)
    activity_table = workspace.table(
        "account_activity", group_keys, aggregate_activity(lines).schema
    )

    def update_activity(batch: DataFrame, token: str) -> None:
        new_lines = processed_table.append(
            processed_table.unseen(batch, "rowid"), token
        ).drop("rowid")
        activity_table.upsert(
            aggregate_activity(
                new_lines.unionByName(activity_table.matching(new_lines, group_keys))
            ),
            token=token,
        )

    for_each_batch(workspace, "account_activity", lines, update_activity)
    return activity_table.read()


def stream_incomplete_transactions(
    workspace: Workspace, ledger: DataFrame
) -> DataFrame:
    """Maintain a watch list of transactions that arrived unbalanced or are currently unbalanced.

    Each micro-batch recomputes only the affected transactions, using all their stored lines.
    """
    postings = ledger.filter(isnotnull("transaction_id")).select(
        "rowid", *TRANSACTION_KEY, "loaded_at", "debit", "credit"
    )
    postings_table = workspace.table("watched_postings", schema=postings.schema)
    watch_list = workspace.table(
        "incomplete_transactions",
        TRANSACTION_KEY,
        incomplete_transactions(postings_table.read()).schema,
    )

    def update_watch_list(batch: DataFrame, token: str) -> None:
        new_lines = postings_table.append(postings_table.unseen(batch, "rowid"), token)
        if not watch_list.exists():
            watch_list.replace(incomplete_transactions(postings_table.read()))
            return
        affected_lines = postings_table.matching(
            new_lines, TRANSACTION_KEY, rising="transaction_id"
        )
        stale_rows = watch_list.matching(new_lines, TRANSACTION_KEY)
        watch_list.upsert(incomplete_transactions(affected_lines), withdraw=stale_rows)

    for_each_batch(workspace, "incomplete_transactions", postings, update_watch_list)
    return watch_list.read()


def incomplete_transactions(lines: DataFrame) -> DataFrame:
    """Return transactions that were unbalanced in their first load or are currently unbalanced.

    ``lines`` must already be deduplicated. The status is SETTLED if later loads have balanced
    the transaction, and UNBALANCED otherwise.
    """
    load_totals = lines.groupBy(*TRANSACTION_KEY, "loaded_at").agg(
        total(net_amount()).alias("difference"), count("*").alias("lines")
    )
    transactions = load_totals.groupBy(*TRANSACTION_KEY).agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        min_by("difference", "loaded_at").alias("first_difference"),
        total("difference").alias("final_difference"),
        F.sum("lines").alias("line_count"),
    )
    is_settled = col("final_difference") == 0
    return transactions.filter((col("first_difference") != 0) | ~is_settled).withColumn(
        "status", when(is_settled, "SETTLED").otherwise("UNBALANCED")
    )
