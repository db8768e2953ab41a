"""Streaming jobs that refresh risk scores as new data arrives.

New entries change the means and proportions used to score existing entries, so each micro-batch
fully rescores the affected analyses. Other analyses are unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from ledgerscope.functions.risk import HIGH_RISK
from ledgerscope.operators.columns import (
    GENERAL_LEDGER,
    VENDOR_SUBLEDGER,
    coerce_date,
    map_columns,
)
from ledgerscope.operators.filters import filter_risk
from ledgerscope.operators.indicators import Indicator
from ledgerscope.operators.ledger import LINE_KEY, LINE_KEY_ROWID_FIRST
from ledgerscope.operators.runs import select_result_table
from ledgerscope.operators.scoring import VENDOR_ROLES, score_subledger
from ledgerscope.plans.ledger_runs import run_analyses
from ledgerscope.scale.joins import lookup, cache_lookup_table, filter_by_values
from ledgerscope.scale.scratch import materialize
from ledgerscope.scale.sizing import small_tasks
from ledgerscope.schemas import COMPLETED, JOURNAL_LINES, MONEY_TYPE, RESULT_ID
from ledgerscope.stores.ledger import LedgerStore
from ledgerscope.stores.results import ResultStore
from ledgerscope.stores.workspace import Workspace
from ledgerscope.streaming.runner import for_each_batch

_VENDOR_ENTRY_SCHEMA = f"entry_id bigint, analysis_id string, vendor_id string, date date, amount {MONEY_TYPE}"
_LINE_RISK_SCHEMA = """
    analysis_id string, rowid bigint, analysis_result_id string, txid bigint, risk int,
    peak_risk int, run_seq bigint"""


def stream_refresh(
    workspace: Workspace,
    ledger: DataFrame,
    indicators: Sequence[Indicator] | None = None,
) -> ResultStore:
    """Store incoming ledger lines and create a new result for each analysis with new lines.

    If ``indicators`` is omitted, each analysis is scored with its stored settings or the defaults.
    Returns the result store, in which earlier results remain readable.
    """
    ledger_store = LedgerStore(workspace)
    result_store = ResultStore(workspace)

    def refresh_analyses(batch: DataFrame, token: str) -> None:
        analysis_ids = cache_lookup_table(
            ledger_store.add_lines(batch, token).select("analysis_id").distinct()
        )
        if not analysis_ids.isEmpty():
            run_analyses(
                result_store,
                ledger_store.accepted(),
                analysis_ids,
                indicators,
                run_key=token,
            )

    # Batches are partitioned before the handler runs, so set the task size for the whole stream.
    with small_tasks(ledger.sparkSession):
        for_each_batch(
            workspace,
            "ledger_refresh",
            map_columns(ledger, GENERAL_LEDGER),
            refresh_analyses,
        )
    return result_store


def stream_subledger_refresh(
    workspace: Workspace,
    entries: DataFrame,
    min_risk: int = HIGH_RISK,
    indicators: Sequence[Indicator] | None = None,
) -> DataFrame:
    """Maintain and return a table of vendor entries with a risk score of at least ``min_risk``.

    Entries are added to or removed from the table as new data changes their scores.
    """
    subledger = workspace.table("vendor_subledger", schema=_VENDOR_ENTRY_SCHEMA)
    high_risk_table = workspace.table(
        "risky_vendor_entries", ["analysis_id"], f"{_VENDOR_ENTRY_SCHEMA}, risk int"
    )

    def refresh_scores(batch: DataFrame, token: str) -> None:
        new_entries = subledger.append(subledger.unseen(batch, "entry_id"), token)
        analysis_ids = materialize(new_entries.select("analysis_id").distinct())
        affected_entries = filter_by_values(
            subledger.read(), analysis_ids, "analysis_id"
        )
        scored_entries = score_subledger(affected_entries, VENDOR_ROLES, indicators)
        high_risk_table.upsert(
            filter_risk(scored_entries, min_risk), withdraw=analysis_ids
        )

    typed_entries = subledger.conform(
        coerce_date(map_columns(entries, VENDOR_SUBLEDGER), "date")
    )
    for_each_batch(workspace, "subledger_refresh", typed_entries, refresh_scores)
    return high_risk_table.read()


def stream_latest_line_risk(
    workspace: Workspace, result_rows: DataFrame, runs: DataFrame
) -> DataFrame:
    """Maintain and return a table of the latest and peak risk scores for each ledger line.

    The latest score comes from the run with the highest sequence number, so out-of-order and
    duplicate rows do not affect the result.
    """
    risk_table = workspace.table("latest_line_risk", LINE_KEY, _LINE_RISK_SCHEMA)
    completed_runs = runs.filter(col("run_state") == COMPLETED)

    def merge_batch(batch: DataFrame, _: str) -> None:
        enriched = lookup(batch, completed_runs, RESULT_ID, "inner")
        updates = materialize(
            risk_table.conform(enriched.withColumn("peak_risk", col("risk")))
        )
        combined = updates.unionByName(
            risk_table.matching(updates, LINE_KEY, rising="rowid")
        )
        merged = combined.groupBy(*LINE_KEY_ROWID_FIRST).agg(
            F.max(struct("run_seq", RESULT_ID, "txid", "risk")).alias("last"),
            F.max("peak_risk").alias("peak_risk"),
        )
        risk_table.upsert(merged.select(*LINE_KEY, "last.*", "peak_risk"))

    lines = select_result_table(result_rows, JOURNAL_LINES).select(
        RESULT_ID, "rowid", "txid", "risk"
    )
    for_each_batch(workspace, "latest_line_risk", lines, merge_batch)
    return risk_table.read()
