"""Engagement setup: registration, account mapping verification and source validation."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_distinct, isnull, lit, struct, when

from ledgerscope.functions.dates import utc_now
from ledgerscope.functions.ids import entity_id
from ledgerscope.operators.accounts import (
    CHART_KEY,
    suggest_accounts,
    used_accounts,
    verify_accounts,
)
from ledgerscope.operators.entities import ENGAGEMENT_NAME_COLUMNS, resolve_engagements
from ledgerscope.operators.validation import validate_source
from ledgerscope.scale.joins import lookup, cache_lookup_table
from ledgerscope.scale.scratch import materialize
from ledgerscope.schemas import TABLES
from ledgerscope.stores.table import StoredTable
from ledgerscope.stores.workspace import Workspace

NO_LEAD = "unassigned"


@dataclass(frozen=True)
class AnalysisSpec:
    """The name, currency and periods of a general ledger analysis to be created.

    Each period is an inclusive (start, end) date range, and the first is the current period. If
    none are given, the analysis defaults to the calendar year in which it is created.
    """

    name: str = "General Ledger Analysis"
    currency_code: str = "USD"
    periods: Sequence[tuple[date, date]] = ()

    def __post_init__(self):
        if any(start > end for start, end in self.periods):
            raise ValueError("A period cannot end before it starts")

    def id_under(self, organization_name: Column, engagement_name: Column) -> Column:
        """Return the deterministic ID of this analysis within the given engagement."""
        return entity_id("analysis", organization_name, engagement_name, lit(self.name))

    def under(self, engagements: DataFrame) -> DataFrame:
        """Build one row of the analyses table per engagement from this spec."""
        analysis_id = self.id_under(*map(col, ENGAGEMENT_NAME_COLUMNS))
        periods = [
            struct(entity_id("period", analysis_id, lit(index)), lit(start), lit(end))
            for index, (start, end) in enumerate(self.periods)
        ]
        periods_type = "array<struct<period_id:string, start_date:date, end_date:date>>"
        return engagements.select(
            analysis_id.alias("analysis_id"),
            "engagement_id",
            lit(self.name).alias("analysis_name"),
            lit("GENERAL_LEDGER").alias("analysis_type"),
            array(lit("JOURNAL")).alias("source_types"),
            lit(self.currency_code).alias("currency_code"),
            array(*periods).cast(periods_type).alias("periods"),
            utc_now().alias("created_at"),
        )


def get_analysis_table(workspace: Workspace) -> StoredTable:
    """Return the table of analyses created by jobs in the workspace."""
    return workspace.table("analyses", schema=TABLES["analyses"])


def get_known_analyses(workspace: Workspace, analyses: DataFrame) -> DataFrame:
    """Union the given analyses with any others stored in the workspace."""
    table = get_analysis_table(workspace)
    if not table.exists():
        return analyses
    stored_only = lookup(table.read(), analyses, "analysis_id", "anti")
    return analyses.unionByName(stored_only, allowMissingColumns=True)


def ensure_analyses(
    workspace: Workspace, analyses: DataFrame, requested: DataFrame
) -> DataFrame:
    """Insert the requested analyses that do not exist yet, and return all known analyses."""
    existing = cache_lookup_table(get_known_analyses(workspace, analyses))
    missing = cache_lookup_table(lookup(requested, existing, "analysis_id", "anti"))
    if missing.isEmpty():
        return existing
    get_analysis_table(workspace).append(missing)
    return cache_lookup_table(existing.unionByName(missing, allowMissingColumns=True))


def get_engagement_table(workspace: Workspace) -> StoredTable:
    """Return the workspace's table of organizations and engagements."""
    return workspace.table("engagements", schema=TABLES["engagements"])


def get_mapping_table(workspace: Workspace) -> StoredTable:
    """Return the workspace's account mapping table, which uses the chart of accounts schema."""
    return workspace.table("account_mappings", CHART_KEY, TABLES["account_chart"])


def get_known_mappings(workspace: Workspace, chart: DataFrame) -> DataFrame:
    """Return the workspace's verified mappings, falling back to ``chart`` for other accounts."""
    verified = get_mapping_table(workspace).read().filter("verified")
    return verified.unionByName(lookup(chart, verified, CHART_KEY, "anti"))


def ensure_engagements(
    table: StoredTable, requested: DataFrame, lead_id: str = NO_LEAD
) -> DataFrame:
    """Insert the requested organizations and engagements that do not exist yet, matching by name.

    New engagements are led by the user ``lead_id``. Returns every organization and engagement name
    pair with its IDs and whether this call created it.
    """
    candidates = requested.select(
        *ENGAGEMENT_NAME_COLUMNS, lit(lead_id).alias("engagement_lead_id")
    )
    resolved = cache_lookup_table(
        resolve_engagements(
            cache_lookup_table(table.read()).coalesce(1), candidates.coalesce(1)
        )
    )
    if not resolved.filter("engagement_created").isEmpty():
        table.append(resolved.filter("engagement_created"))
    return resolved


def register_engagements(
    table: StoredTable, uploads: DataFrame, lead_id: str = NO_LEAD
) -> DataFrame:
    """Create the organizations and engagements in ``uploads``, and count uploads per engagement."""
    source_count = count_distinct("source_id").alias("uploads")
    upload_counts = materialize(
        uploads.groupBy(*ENGAGEMENT_NAME_COLUMNS).agg(source_count)
    )
    registered = ensure_engagements(table, upload_counts, lead_id)
    return lookup(registered, upload_counts, ENGAGEMENT_NAME_COLUMNS).fillna(
        0, ["uploads"]
    )


def verify_account_mappings(
    table: StoredTable, ledger: DataFrame, analyses: DataFrame
) -> DataFrame:
    """Accept the suggested category for each chart or ledger account, and upsert the changes.

    Returns all mappings with their ``action``: INSERTED, UPDATED or UNCHANGED. A stored category
    is never overwritten, and an account that matches no chart code stays unverified.
    """
    chart = table.read()
    accounts = used_accounts(ledger, analyses).unionByName(chart.select(*CHART_KEY))
    mappings = verify_accounts(suggest_accounts(accounts, chart))
    existing = chart.fillna(False, ["verified"]).select(
        *CHART_KEY,
        "account_name",
        "parent_account_id",
        struct("category", "verified").alias("before"),
    )
    action = (
        when(isnull("before"), "INSERTED")
        .when(col("before") == struct("category", "verified"), "UNCHANGED")
        .otherwise("UPDATED")
    )
    mapping_diff = materialize(
        lookup(mappings, existing, CHART_KEY).select(
            *chart.columns, action.alias("action")
        )
    )
    table.upsert(mapping_diff.filter(col("action") != "UNCHANGED"))
    return mapping_diff


def validate_ledger_sources(
    workspace: Workspace, ledger: DataFrame, analyses: DataFrame, chart: DataFrame
) -> DataFrame:
    """Run the integrity checks on every source and write the ``source_validation`` report."""
    return workspace.report(
        "source_validation", validate_source(ledger, analyses, chart)
    )
