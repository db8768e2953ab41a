"""Storage for records from uploaded ledger files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from ledgerscope.operators.columns import LEDGER_FILE
from ledgerscope.operators.uploads import OK
from ledgerscope.stores.workspace import Workspace

LINEAGE_COLUMNS = ("record_id", "source_id", "analysis_id", "file_name", "sent_at")
LINE_FIELDS = tuple(field.name for field in LEDGER_FILE)

_RAW_TEXT_COLUMNS = ("header_line", "record_text")
_LINE_FIELDS_DDL = ", ".join(f"{field.name} {field.data_type}" for field in LEDGER_FILE)
_SCHEMA = f"""
    record_id bigint, source_id string, analysis_id string, file_name string,
    sent_at timestamp_ntz, status string, header_line string, record_text string,
    {_LINE_FIELDS_DDL}"""


class UploadStore:
    """A store of parsed records: typed lines for status OK, and raw text for rejected records.

    Valid and rejected records are written in a single commit, so each record is parsed once and
    none can be lost between separate writes.
    """

    def __init__(self, workspace: Workspace, file_format: str):
        self._table = workspace.table(f"uploads/{file_format}", ["source_id"], _SCHEMA)

    def replace_sources(self, parsed: DataFrame) -> DataFrame:
        """Upsert complete sources by ``source_id``, leaving other sources unchanged."""
        return self._table.upsert(_clear_raw_text_if_valid(parsed))

    def append_records(self, parsed: DataFrame) -> DataFrame:
        """Append records from sources that are loaded incrementally."""
        return self._table.append(_clear_raw_text_if_valid(parsed))

    def unseen(self, records: DataFrame) -> DataFrame:
        """Return the distinct records whose ``record_id`` is not stored yet."""
        return self._table.unseen(records, "record_id")

    def lines(self) -> DataFrame:
        """Return the valid records."""
        return (
            self._table.read()
            .filter(col("status") == OK)
            .select(*LINEAGE_COLUMNS, *LINE_FIELDS)
        )

    def rejected(self) -> DataFrame:
        """Return the rejected records with their status and raw text."""
        invalid_records = self._table.read().filter(col("status") != OK)
        return invalid_records.select(*LINEAGE_COLUMNS, "status", *_RAW_TEXT_COLUMNS)


def _clear_raw_text_if_valid(parsed: DataFrame) -> DataFrame:
    raw_columns = [name for name in _RAW_TEXT_COLUMNS if name in parsed.columns]
    return parsed.withColumns(
        {name: when(col("status") != OK, col(name)) for name in raw_columns}
    )
