"""Persistent storage for the run history and each run's result tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from ledgerscope.errors import UnknownTableError
from ledgerscope.functions.dates import utc_now
from ledgerscope.functions.ids import entity_id
from ledgerscope.operators.runs import (
    get_latest_completed_runs,
    select_result_table,
    get_latest_run_per_result,
    union_tables,
)
from ledgerscope.scale.joins import lookup, cache_lookup_table, filter_by_values
from ledgerscope.schemas import (
    COMPLETED,
    JOURNAL_LINES,
    JOURNAL_TRANSACTIONS,
    MONEY_TYPE,
    RESULT_ID,
    RUNNING,
    TABLES,
    TOTAL,
    VENDOR_ENTRIES,
)
from ledgerscope.stores.table import StoredTable
from ledgerscope.stores.workspace import Workspace

LEDGER_TABLES = (JOURNAL_LINES, JOURNAL_TRANSACTIONS)

# Run identifiers included in every result row.
RUN_COLUMNS = (RESULT_ID, "analysis_id", "run_seq")

_RUN_SCHEMA = f"{TABLES['analysis_runs']}, run_key string, settings string, loaded_through timestamp_ntz"
_SETTINGS_SCHEMA = "analysis_id string, settings string"
_RUN_COLUMNS_DDL = "analysis_result_id string, analysis_id string, run_seq bigint"
_LEDGER_ROW_DDL = (
    "rowid bigint, txid bigint, risk int, effective_date date, company_code string"
)
RESULT_SCHEMAS = {
    JOURNAL_LINES: f"""
        {_RUN_COLUMNS_DDL}, {_LEDGER_ROW_DDL}, source_id string, account_id string,
        debit {MONEY_TYPE}, credit {MONEY_TYPE}, indicators string, loaded_at timestamp_ntz,
        posted_at timestamp_ntz, period_id string, account_name string, journal string,
        entered_by string, reverses_id bigint, memo string""",
    JOURNAL_TRANSACTIONS: f"""
        {_RUN_COLUMNS_DDL}, {_LEDGER_ROW_DDL}, riskiest_rowid bigint, line_count bigint,
        total_debit {TOTAL}, total_credit {TOTAL}, total_risk bigint""",
    VENDOR_ENTRIES: f"""
        {_RUN_COLUMNS_DDL}, entry_id bigint, vendor_id string, date string, amount {MONEY_TYPE},
        description string, risk int, indicators string""",
}


class ResultStore:
    """Stores result tables by logical name, partitioned by ``run_seq`` and sorted by result ID.

    A run is marked RUNNING before its rows are written and COMPLETED afterwards, so the latest
    result of an analysis is never partial. Analyses that run together share a ``run_seq``.
    Line-level results also preserve any client columns outside the ledger schema.
    """

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        self._runs = workspace.table("runs", ["analysis_id", "run_seq"], _RUN_SCHEMA)
        self._settings = workspace.table(
            "analysis_settings", ["analysis_id"], _SETTINGS_SCHEMA
        )

    def start_as(
        self, runs_df: DataFrame, results_df: DataFrame | None = None
    ) -> "ResultStore":
        """Seed the store with a run history and optional ledger results, unless it has runs."""
        if self._runs.exists():
            return self
        if results_df is not None:
            enriched_df = lookup(
                results_df.drop("analysis_id"),
                get_latest_run_per_result(runs_df),
                RESULT_ID,
            )
            for name in LEDGER_TABLES:
                self.table(name).start_as(select_result_table(enriched_df, name))
        self._runs.replace(runs_df)
        return self

    def settings(self) -> DataFrame:
        """Return the JSON ``settings`` of each analysis that has custom settings."""
        return self._settings.read()

    def store_settings(self, analyses_df: DataFrame, settings: str) -> None:
        """Upsert the settings used by future runs of the given analyses."""
        self._settings.upsert(
            analyses_df.select("analysis_id", lit(settings).alias("settings"))
        )

    def with_settings(self, df: DataFrame, default: str) -> DataFrame:
        """Add each analysis's ``settings`` as a column, falling back to ``default``."""
        if not self._settings.exists():
            return df.withColumn("settings", lit(default))
        return lookup(df, self.settings(), "analysis_id").fillna(default, ["settings"])

    def runs(self, run_key: str | None = None) -> DataFrame:
        """Return all runs with their current state, optionally filtered by ``run_key``."""
        runs_df = self._runs.read()
        return runs_df if run_key is None else runs_df.filter(col("run_key") == run_key)

    def has_begun(self, run_key: str) -> bool:
        """Return whether any run has been started with ``run_key``."""
        return self._runs.log.find(run_key) is not None

    def still_to_run(self, analyses_df: DataFrame, run_key: str) -> DataFrame:
        """Return the analyses that have no completed run for ``run_key``."""
        if not self.has_begun(run_key):
            return analyses_df
        completed_df = self.runs(run_key).filter(col("run_state") == COMPLETED)
        return cache_lookup_table(
            lookup(analyses_df, cache_lookup_table(completed_df), "analysis_id", "anti")
        )

    def begin(self, analyses_df: DataFrame, run_key: str | None = None) -> DataFrame:
        """Record a new run with a new result ID for each analysis, and return those runs.

        The input may include the ``settings`` used and ``loaded_through``, the latest load time.
        """
        max_run_seq = self._runs.highest("run_seq")
        run_seq = lit((max_run_seq or 0) + 1)
        run_key_col = lit(run_key).cast("string")
        runs_df = analyses_df.withColumns(
            {
                "run_seq": run_seq,
                RESULT_ID: entity_id(
                    "result", col("analysis_id"), run_seq, run_key_col
                ),
                "run_state": lit(RUNNING),
                "started_at": utc_now(),
                "run_key": run_key_col,
            }
        )
        runs_df = cache_lookup_table(self._runs.conform(runs_df))
        token = None if run_key and self.has_begun(run_key) else run_key
        self._runs.append(runs_df.coalesce(1), token)
        return runs_df

    def complete(self, runs_df: DataFrame) -> DataFrame:
        """Mark runs as COMPLETED once all their tables are written, publishing their results."""
        completed_df = runs_df.withColumn("run_state", lit(COMPLETED))
        self._runs.upsert(completed_df.coalesce(1))
        return completed_df

    def table(
        self, logical_name: str, incoming_schema: StructType | None = None
    ) -> StoredTable:
        """Return a result table across all runs, adding any new columns in ``incoming_schema``."""
        if logical_name not in RESULT_SCHEMAS:
            raise UnknownTableError(
                f"{logical_name!r} is not one of {list(RESULT_SCHEMAS)}"
            )
        name = f"results/{logical_name}"
        schema = self._workspace.open_schema(
            name, RESULT_SCHEMAS[logical_name], incoming_schema
        )
        return self._workspace.table(
            name, [RESULT_ID], schema, "run_seq", sort_by=RESULT_ID
        )

    def runs_of(self, result_id: str | None = None) -> DataFrame:
        """Return the run for a result ID, which must exist, or by default the latest completed runs."""
        if result_id is None:
            return cache_lookup_table(get_latest_completed_runs(self.runs()))
        runs_df = cache_lookup_table(self.runs().filter(col(RESULT_ID) == result_id))
        if runs_df.isEmpty():
            raise UnknownTableError(f"No run has the result id {result_id!r}")
        return runs_df

    def scan_result(self, logical_name: str, result_id: str | None = None) -> DataFrame:
        """Read a result table for ``result_id``, defaulting to each analysis's latest result."""
        return self.rows_of(logical_name, self.runs_of(result_id))

    def result_rows(self) -> DataFrame:
        """Union the ledger results of all runs into the format publishing and task jobs expect."""
        return union_tables({name: self.table(name).read() for name in LEDGER_TABLES})

    def rows_of(self, logical_name: str, runs_df: DataFrame) -> DataFrame:
        """Read a result table for the given runs, with partition pruning on ``run_seq``."""
        return filter_by_values(
            self.table(logical_name).read(), runs_df, "run_seq", RESULT_ID
        )
