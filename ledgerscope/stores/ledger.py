"""Persistent general ledger storage for all analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from ledgerscope.functions.dates import utc_now
from ledgerscope.functions.text import quoted
from ledgerscope.operators.indicators import BUILT_IN_INDICATORS
from ledgerscope.operators.ledger import reject_reason
from ledgerscope.operators.runs import first_per_key
from ledgerscope.scale.joins import join_back, split_duplicate_candidates
from ledgerscope.scale.parallel import run_concurrently
from ledgerscope.scale.scratch import materialize
from ledgerscope.scale.sizing import small_tasks
from ledgerscope.schemas import RESULT_ID, TABLES
from ledgerscope.stores.table import StoredTable
from ledgerscope.stores.workspace import Workspace

SOURCE_KEY = ("analysis_id", "source_id")

# Internal metadata that the store tracks for each line.
METADATA_COLUMNS = (
    "line_key",
    "reject_reason",
    "malformed_record",
    "sent_at",
    "record_id",
    "action",
)
_SCHEMA = f"""{TABLES["journal_lines"]}, period_id string, line_key bigint, reject_reason string,
    malformed_record string, sent_at timestamp_ntz, record_id bigint, action string"""
_SUPERSEDED_SCHEMA = (
    "analysis_id string, rowid bigint, source_id string, version string"
)

_KEY = ["line_key", "analysis_id"]
_LINEAGE_COLUMNS = ("source_id", "loaded_at", "period_id")

# Client columns that collide with these names are prefixed with ``client_``.
_RESULT_COLUMNS = (
    RESULT_ID,
    "run_seq",
    "logical_name",
    "amount",
    "risk",
    "indicators",
    *BUILT_IN_INDICATORS,
)
_RESERVED_COLUMNS = {*METADATA_COLUMNS, *_RESULT_COLUMNS} - {"malformed_record"}


class LedgerStore:
    """Stores one row per analysis and ``rowid``, deduplicated across files, sources and jobs.

    Lines that cannot be scored are retained with a ``reject_reason``. Extra columns outside the
    ledger schema are also preserved.
    """

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        self._superseded = workspace.table(
            "superseded_lines", schema=_SUPERSEDED_SCHEMA
        )

    def add_lines(
        self, df: DataFrame, token: str | None = None, replace_sources: bool = False
    ) -> DataFrame:
        """Upsert lines produced by ``map_columns`` and return those that are new or changed.

        The most recently loaded version of a line is kept, and the others are archived in
        ``superseded``. Loads never overwrite uploaded corrections. With ``replace_sources``,
        existing lines from the incoming sources are deleted if they are missing from this load.

        Only potential duplicates are shuffled. The input is scanned multiple times, so materialize
        it first if it could change between scans.
        """
        df = rename_reserved_columns(df).withColumn("reject_reason", reject_reason(df))
        df = df.drop("unreadable_fields")
        table = self._table(df.schema)
        df = table.conform(df)
        # A truncated record may have a partial rowid, so key it by its content hash instead.
        natural_key = when(isnull("malformed_record"), col("rowid"))
        content_hash = _content_hash(df)
        df = df.withColumn("line_key", coalesce(natural_key, content_hash))
        defaults = {"loaded_at": coalesce("loaded_at", utc_now())}
        precedence = [
            desc("loaded_at"),
            "reject_reason",
            desc("source_id"),
            content_hash,
        ]
        has_conflict = (F.min(content_hash) < F.max(content_hash)).alias("disputed")
        with small_tasks(df.sparkSession):
            candidates_df, unique_df = split_duplicate_candidates(df, _KEY)
            candidates_df = materialize(candidates_df).withColumns(defaults)
            conflict_keys_df = (
                candidates_df.groupBy(*_KEY).agg(has_conflict).filter("disputed")
            )
            deduplicated_df = first_per_key(candidates_df, _KEY, precedence)
            latest_df = unique_df.withColumns(defaults).unionByName(deduplicated_df)
            upserted_df, no_conflicts = run_concurrently(
                self._workspace.spark,
                lambda: self._merge(table, latest_df, token, replace_sources),
                conflict_keys_df.isEmpty,
            )
        if not no_conflicts:
            versions_df = materialize(
                join_back(candidates_df, conflict_keys_df, _KEY, "semi").distinct()
            )
            self._note_superseded(
                versions_df.exceptAll(first_per_key(versions_df, _KEY, precedence))
            )
        return upserted_df

    def apply_changes(self, records: DataFrame) -> DataFrame:
        """Upsert valid uploaded records and return those that were applied.

        The most recently sent record takes precedence regardless of arrival order, so this is
        idempotent and handles out-of-order records. ``action`` is set to INSERTED or UPDATED.
        ``records`` is scanned multiple times, so materialize it first.
        """
        table = self._table()
        records = records.withColumn("line_key", col("rowid"))
        version = struct("sent_at", "record_id")
        matched_df = table.matching(records, _KEY, rising="line_key").select(
            *_KEY, version.alias("stored")
        )
        action = when(isnull("stored"), "INSERTED").otherwise("UPDATED")
        return table.upsert(
            first_per_key(records, _KEY, [desc("sent_at"), desc("record_id")])
            .join(matched_df, _KEY, "left")
            .filter(isnull("stored.sent_at") | (version > col("stored")))
            .withColumns({"action": action, "loaded_at": utc_now()})
            .to(StructType.fromDDL(_SCHEMA))
        )

    def lines(self) -> DataFrame:
        """Return all stored lines."""
        return self._table().read()

    def accepted(self) -> DataFrame:
        """Return the lines that are valid for scoring."""
        return filter_accepted_lines(self.lines())

    def rejected(self) -> DataFrame:
        """Return the lines that failed validation."""
        return self.lines().filter(isnotnull("reject_reason"))

    def superseded(self) -> DataFrame:
        """Return the line versions replaced or deleted by a load, each serialized as JSON."""
        return self._superseded.read().distinct()

    def _merge(
        self,
        table: StoredTable,
        source_df: DataFrame,
        token: str | None,
        replace_sources: bool,
    ) -> DataFrame:
        if not table.exists() or (token and table.log.find(token)):
            return table.append(source_df, token)
        source_df, content_hash = materialize(source_df), _content_hash(source_df)
        matched_df = materialize(table.matching(source_df, _KEY, rising="line_key"))
        if not replace_sources and matched_df.isEmpty():
            return table.append(source_df, token)

        stored_version = struct(
            "loaded_at", "sent_at", content_hash.alias("content")
        ).alias("_stored")
        is_newer = isnull("_stored.sent_at") & (
            col("loaded_at") >= col("_stored.loaded_at")
        )
        changes_df = materialize(
            source_df.join(
                matched_df.select(*_KEY, stored_version), _KEY, "left"
            ).filter(
                isnull("_stored")
                | (is_newer & (content_hash != col("_stored.content")))
            )
        )
        superseded_df = matched_df.join(changes_df, _KEY, "semi")
        if replace_sources:
            superseded_df = superseded_df.unionByName(
                table.matching(source_df, SOURCE_KEY).join(matched_df, _KEY, "anti")
            )
        superseded_df = materialize(superseded_df)
        self._note_superseded(superseded_df)
        return table.upsert(changes_df, superseded_df, token)

    def _note_superseded(self, df: DataFrame) -> None:
        payload = struct(
            *[quoted(name) for name in df.columns if name not in METADATA_COLUMNS]
        )
        self._superseded.append(df.withColumn("version", to_json(payload)))

    def _table(self, incoming_schema: StructType | None = None) -> StoredTable:
        schema = self._workspace.open_schema("ledger", _SCHEMA, incoming_schema)
        return self._workspace.table("ledger", _KEY, schema, sort_by="analysis_id")


def filter_accepted_lines(df: DataFrame) -> DataFrame:
    """Keep the lines that are valid for scoring and drop the store's metadata columns."""
    return df.filter(isnull("reject_reason")).drop(*METADATA_COLUMNS)


def rename_reserved_columns(df: DataFrame) -> DataFrame:
    """Add a ``client_`` prefix to columns whose names are reserved for metadata or results."""
    conflicting_columns = [
        name for name in df.columns if name.lower() in _RESERVED_COLUMNS
    ]
    return df.withColumnsRenamed(
        {name: f"client_{name}" for name in conflicting_columns}
    )


def _content_hash(df: DataFrame) -> Column:
    """Return a hash of each line's content, excluding lineage columns."""
    columns = [
        name
        for name in df.columns
        if name not in {*_LINEAGE_COLUMNS, *METADATA_COLUMNS}
    ]
    # xxhash64 skips nulls, so also hash the positions of the non-null columns.
    non_null_positions = [
        when(isnotnull(quoted(name)), i) for i, name in enumerate(columns)
    ]
    return xxhash64(
        "reject_reason", "malformed_record", *map(quoted, columns), *non_null_positions
    )
