"""General ledger analysis jobs: initial runs, reruns with new sources, and resumed runs.

Indicators passed to a job are saved as the settings of its input analyses. If none are passed,
the job uses each analysis's stored settings, falling back to the defaults.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from ledgerscope.functions.links import DEFAULT_BASE_URL, build_link
from ledgerscope.operators.columns import GENERAL_LEDGER, map_columns
from ledgerscope.operators.entities import attach_context, get_earliest_analyses
from ledgerscope.operators.indicators import Indicator, get_ledger_indicators
from ledgerscope.operators.ledger import REJECT_REASONS
from ledgerscope.operators.periods import with_current_period
from ledgerscope.operators.runs import get_latest_completed_runs, get_latest_runs
from ledgerscope.operators.scoring import (
    resolve_available_columns,
    format_triggered_flags,
    score_accepted_lines,
    score_transactions,
)
from ledgerscope.operators.settings import deserialize_settings, serialize_settings
from ledgerscope.operators.validation import READY, count_account_usage, preflight
from ledgerscope.scale.joins import lookup, cache_lookup_table, filter_by_values
from ledgerscope.scale.parallel import run_concurrently
from ledgerscope.scale.scratch import materialize
from ledgerscope.schemas import (
    COMPLETED,
    JOURNAL_LINES,
    JOURNAL_TRANSACTIONS,
    RESULT_ID,
)
from ledgerscope.stores.ledger import (
    SOURCE_KEY,
    LedgerStore,
    filter_accepted_lines,
    rename_reserved_columns,
)
from ledgerscope.stores.results import RUN_COLUMNS, ResultStore
from ledgerscope.stores.table import StoredTable
from ledgerscope.stores.workspace import Workspace


def first_analysis_run(
    workspace: Workspace,
    ledger: DataFrame,
    analyses: DataFrame,
    chart: DataFrame,
    engagements: DataFrame,
    indicators: Sequence[Indicator] | None = None,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Load every general ledger analysis and score those whose accounts are all verified.

    Returns one row per analysis with its status, line counts and a link. The link points to the
    result if the analysis ran, and otherwise to the analysis list, where the issue can be fixed.
    """
    ledger_analyses = cache_lookup_table(
        analyses.filter(col("analysis_type") == "GENERAL_LEDGER")
    )
    load_sources(workspace, ledger, ledger_analyses)
    run_report = rerun_analysis(workspace, ledger_analyses, chart, indicators)
    summary = lookup(
        run_report,
        cache_lookup_table(compute_result_totals(ResultStore(workspace), run_report)),
        RESULT_ID,
    )
    link = coalesce(
        build_link("risk_overview", base_url), build_link("analysis_list", base_url)
    )
    return attach_context(summary, ledger_analyses, engagements).withColumn(
        "link", link
    )


def append_and_rerun_analysis(
    workspace: Workspace,
    sources: DataFrame,
    analyses: DataFrame,
    chart: DataFrame,
    indicators: Sequence[Indicator] | None = None,
    run_key: str | None = None,
    replace_sources: bool = False,
) -> DataFrame:
    """Append lines to each engagement's earliest analysis and rescore its full ledger.

    Designed for scheduled runs: redelivered lines are deduplicated, previous results remain
    readable, and a retry with the same ``run_key`` does not create a duplicate result. A source
    keeps its existing lines unless ``replace_sources`` is set. Returns the ``rerun_analysis``
    report for the analyses that received lines.
    """
    earliest_analyses = get_earliest_analyses(analyses.coalesce(1))
    affected_analyses = load_sources(
        workspace, sources, earliest_analyses, replace_sources
    )
    return rerun_analysis(
        workspace,
        affected_analyses,
        chart,
        indicators,
        build_run_key("append", run_key),
    )


def store_settings(
    workspace: Workspace,
    analyses: DataFrame,
    indicators: Sequence[Indicator],
    ledger: DataFrame | None = None,
) -> None:
    """Save indicators with their thresholds and weights for all future runs of the analyses.

    Indicators are validated against the columns of ``ledger`` (default: the workspace ledger).
    """
    lines = LedgerStore(workspace).accepted() if ledger is None else ledger
    ResultStore(workspace).store_settings(
        analyses, serialize_settings(indicators, lines)
    )


def rerun_with_stored_settings(workspace: Workspace, ledger: DataFrame) -> DataFrame:
    """Rescore each analysis that has stored settings and a missing or stale result.

    A result is stale if lines were loaded after its run's cutoff. Stopped runs with recorded
    settings are resumed first. Returns the runs completed by this call, each with the
    ``previous_result_id`` of its analysis.
    """
    result_store = ResultStore(workspace)
    run_history = cache_lookup_table(result_store.runs())
    previous_results = get_latest_completed_runs(run_history).select(
        "analysis_id", col(RESULT_ID).alias("previous_result_id")
    )
    resume_candidates = get_latest_runs(run_history).filter(isnotnull("settings"))
    resumed_runs = _resume_runs(result_store, ledger, resume_candidates, None)

    load_cutoff = _get_load_cutoff().alias("covered")
    cutoffs = get_latest_completed_runs(run_history.unionByName(resumed_runs)).select(
        "analysis_id", load_cutoff
    )
    latest_loads = ledger.groupBy("analysis_id").agg(
        F.max("loaded_at").alias("loaded_through")
    )
    stale_analyses = cache_lookup_table(
        result_store.settings()
        .select("analysis_id")
        .join(cutoffs, "analysis_id", "left")
        .join(latest_loads, "analysis_id", "left")
        .filter(isnull("covered") | (col("loaded_through") > col("covered")))
    )
    runs = resumed_runs
    if not stale_analyses.isEmpty():
        lines = prepare_scoring_input(
            filter_by_values(ledger, stale_analyses, "analysis_id")
        )
        runs = runs.unionByName(run_analyses(result_store, lines, stale_analyses))
    return cache_lookup_table(runs.join(previous_results, "analysis_id", "left"))


def resume_stopped_runs(
    result_store: ResultStore,
    ledger: DataFrame,
    indicators: Sequence[Indicator] | None = None,
) -> DataFrame:
    """Resume each ledger's latest run if it failed or stopped, and return the resumed runs.

    Each run is re-executed with its original result id and settings, excluding lines loaded after
    it started. ``indicators`` apply only to runs with no recorded settings. Partial output is
    replaced, and other results are not rewritten.
    """
    return _resume_runs(
        result_store, ledger, get_latest_runs(result_store.runs()), indicators
    )


def split_at_latest_load(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split each ledger into lines from earlier loads and lines from its latest load."""
    latest_loads = cache_lookup_table(
        ledger.groupBy("analysis_id").agg(F.max("loaded_at").alias("newest"))
    )
    is_latest_load = col("loaded_at") == col("newest")
    earlier_lines = lookup(ledger, latest_loads, "analysis_id", "semi", ~is_latest_load)
    return earlier_lines, lookup(
        ledger, latest_loads, "analysis_id", "semi", is_latest_load
    )


def load_sources(
    workspace: Workspace,
    ledger: DataFrame,
    analyses: DataFrame,
    replace_sources: bool = False,
) -> DataFrame:
    """Map a ledger's columns by name, store its lines, and return the affected analyses.

    Each source is assigned to its analysis's current period. Sources whose analysis is not in
    ``analyses`` are skipped and listed in the ``skipped_sources`` report.
    """
    analyses, mapped_lines = cache_lookup_table(analyses), map_columns(
        ledger, GENERAL_LEDGER
    )
    matched_lines = with_current_period(
        filter_by_values(mapped_lines, analyses, "analysis_id"), analyses
    )

    def summarize_sources() -> DataFrame:
        sources = cache_lookup_table(
            mapped_lines.groupBy(*SOURCE_KEY).agg(count("*").alias("row_count"))
        )
        workspace.report(
            "skipped_sources", lookup(sources, analyses, "analysis_id", "anti")
        )
        return sources

    _, source_counts = run_concurrently(
        workspace.spark,
        lambda: LedgerStore(workspace).add_lines(
            matched_lines, replace_sources=replace_sources
        ),
        summarize_sources,
    )
    return filter_by_values(analyses, source_counts, "analysis_id")


def prepare_scoring_input(ledger: DataFrame) -> DataFrame:
    """Deduplicate and materialize a raw ledger's accepted lines, keeping all columns."""
    accepted_lines = rename_reserved_columns(ledger).dropna(
        subset=list(REJECT_REASONS.values())
    )
    return materialize(accepted_lines.distinct())


def rerun_analysis(
    workspace: Workspace,
    analyses: DataFrame,
    chart: DataFrame,
    indicators: Sequence[Indicator] | None = None,
    run_key: str | None = None,
    usage: DataFrame | None = None,
) -> DataFrame:
    """Validate the analyses' stored sources and create a new result for each analysis that passes.

    Returns the ``preflight`` report, which is also saved in the workspace. Analyses that ran have
    status COMPLETED and an ``analysis_result_id``. To avoid a scan, pass the precomputed
    ``count_account_usage`` of the stored lines as ``usage``.
    """
    result_store = ResultStore(workspace)
    analyses = cache_lookup_table(analyses)
    lines = LedgerStore(workspace).lines()
    if indicators is not None:
        store_settings(workspace, analyses, indicators, filter_accepted_lines(lines))
    if usage is None:
        usage = count_account_usage(filter_by_values(lines, analyses, "analysis_id"))
    preflight_report = cache_lookup_table(preflight(usage, analyses, chart))
    workspace.report("preflight", preflight_report)
    ready_analyses = preflight_report.filter(col("status") == READY)
    runs = run_analyses(
        result_store,
        filter_accepted_lines(lines),
        ready_analyses,
        run_key=build_run_key("rerun", run_key),
    )
    run_report = lookup(preflight_report, runs.select(*RUN_COLUMNS), "analysis_id")
    status = when(isnotnull(RESULT_ID), COMPLETED).otherwise(col("status"))
    return cache_lookup_table(run_report.withColumn("status", status))


def run_analyses(
    result_store: ResultStore,
    lines: DataFrame,
    analyses: DataFrame,
    indicators: Sequence[Indicator] | None = None,
    run_key: str | None = None,
) -> DataFrame:
    """Score the analyses' accepted lines under new result ids and return the completed runs.

    ``run_key`` is an idempotency key that identifies a job and batch. If an analysis already has
    a run with this key, that run is reused, and resumed if it is incomplete.
    """
    analyses = cache_lookup_table(analyses)
    if indicators is not None:
        result_store.store_settings(analyses, serialize_settings(indicators, lines))
    run_configs = cache_lookup_table(
        result_store.with_settings(
            analyses, serialize_settings(get_ledger_indicators(), lines)
        )
    )
    for settings in _collect_distinct_settings(run_configs):
        resolve_available_columns(lines, deserialize_settings(settings))
    if run_key is None or not result_store.has_begun(run_key):
        return _score_runs(
            result_store, lines, result_store.begin(run_configs, run_key), redo=False
        )

    runs = cache_lookup_table(
        filter_by_values(result_store.runs(run_key), analyses, "analysis_id")
    )
    pending_configs = cache_lookup_table(
        lookup(run_configs, runs, "analysis_id", "anti")
    )
    if not pending_configs.isEmpty():
        runs = cache_lookup_table(
            runs.unionByName(result_store.begin(pending_configs, run_key))
        )
    incomplete_runs = runs.filter(col("run_state") != COMPLETED)
    if not incomplete_runs.isEmpty():
        _score_runs(result_store, lines, incomplete_runs, redo=True)
    return runs.withColumn("run_state", lit(COMPLETED))


def build_run_key(job_name: str, batch_id: str | None) -> str | None:
    """Prefix a batch id, such as a date, with the job name to avoid collisions between jobs."""
    return None if batch_id is None else f"{job_name}/{batch_id}"


def compute_result_totals(result_store: ResultStore, runs: DataFrame) -> DataFrame:
    """Return the ``transactions`` count and summed line risk (``total_risk``) for each run."""
    return (
        result_store.rows_of(JOURNAL_TRANSACTIONS, runs)
        .groupBy(RESULT_ID)
        .agg(count("*").alias("transactions"), F.sum("total_risk").alias("total_risk"))
    )


def _resume_runs(
    result_store: ResultStore,
    ledger: DataFrame,
    runs: DataFrame,
    indicators: Sequence[Indicator] | None,
) -> DataFrame:
    stopped_runs = cache_lookup_table(runs.filter(col("run_state") != COMPLETED))
    ledger = filter_by_values(ledger, stopped_runs, "analysis_id")
    stopped_runs = filter_by_values(
        stopped_runs, ledger.select("analysis_id").distinct(), "analysis_id"
    )
    if stopped_runs.isEmpty():
        return stopped_runs
    stopped_runs = stopped_runs.withColumnRenamed("settings", "recorded")
    if indicators is None:
        stopped_runs = result_store.with_settings(
            stopped_runs, serialize_settings(get_ledger_indicators(), ledger)
        )
    else:
        stopped_runs = stopped_runs.withColumn(
            "settings", lit(serialize_settings(indicators, ledger))
        )
    settings = coalesce("recorded", "settings")
    stopped_runs = cache_lookup_table(
        stopped_runs.withColumn("settings", settings).drop("recorded")
    )

    cutoffs = stopped_runs.select("analysis_id", _get_load_cutoff().alias("_until"))
    is_within_cutoff = isnull("loaded_at") | (col("loaded_at") <= col("_until"))
    eligible_lines = lookup(ledger, cutoffs, "analysis_id", "semi", is_within_cutoff)
    return _score_runs(
        result_store, prepare_scoring_input(eligible_lines), stopped_runs, redo=True
    )


def _get_load_cutoff() -> Column:
    """Return a run's load cutoff, allowing for load timestamps that are ahead due to clock skew."""
    return greatest("started_at", "loaded_through")


def _collect_distinct_settings(runs: DataFrame) -> list[str]:
    """Collect the distinct settings from a DataFrame with one row per analysis."""
    settings_df = runs.select("settings")
    rows = (settings_df if runs.isLocal() else settings_df.distinct()).collect()
    return sorted({row.settings for row in rows})


def _score_runs(
    result_store: ResultStore, lines: DataFrame, runs: DataFrame, redo: bool
) -> DataFrame:
    """Compute and write line and transaction results before marking the runs completed."""

    def score_lines(settings: str) -> DataFrame:
        indicators = deserialize_settings(settings)
        matched_lines = filter_by_values(
            lines, runs.filter(col("settings") == settings), "analysis_id"
        )
        scored_lines = score_accepted_lines(matched_lines, indicators).withColumn(
            "indicators", format_triggered_flags(indicators)
        )
        return scored_lines.drop(
            "transaction_id", "amount", *[indicator.name for indicator in indicators]
        )

    def write_results(table: StoredTable, df: DataFrame) -> DataFrame:
        return table.upsert(df, withdraw=runs) if redo else table.append(df)

    scored_dfs = [
        score_lines(settings) for settings in _collect_distinct_settings(runs)
    ]
    if not scored_dfs:
        return runs
    run_metadata = runs.select(*RUN_COLUMNS)
    line_results = lookup(
        reduce(DataFrame.unionByName, scored_dfs), run_metadata, "analysis_id", "inner"
    )
    stored_lines = write_results(
        result_store.table(JOURNAL_LINES, line_results.schema), line_results
    )
    transactions = score_transactions(
        stored_lines, RUN_COLUMNS, [F.sum("risk").alias("total_risk")]
    )
    write_results(result_store.table(JOURNAL_TRANSACTIONS), transactions)
    return result_store.complete(runs)
