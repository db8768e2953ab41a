"""Streaming ingestion of ledger records and volume monitoring for the upload feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from ledgerscope.functions.dates import hour_start
from ledgerscope.functions.text import byte_length
from ledgerscope.operators.columns import LEDGER_FILE, SourceType
from ledgerscope.operators.uploads import parse_json_records, filter_by_format
from ledgerscope.stores.uploads import LINEAGE_COLUMNS, UploadStore
from ledgerscope.stores.workspace import Workspace
from ledgerscope.streaming.runner import for_each_batch


def stream_json_lines(
    spark: SparkSession, path: str, source_type: SourceType = LEDGER_FILE
) -> DataFrame:
    """Stream a directory of JSON Lines files as typed records with a ``status`` column."""
    lines = spark.readStream.text(str(path))
    records = lines.select("_metadata.file_name", col("value").alias("record_text"))
    return parse_json_records(records, source_type)


def stream_json_lines_ingest(workspace: Workspace, uploads: DataFrame) -> DataFrame:
    """Ingest each uploaded JSON record exactly once and return all valid lines loaded so far.

    Invalid records remain in the upload store with their raw text and rejection reason.
    """
    store = UploadStore(workspace, "jsonl")

    def ingest_batch(batch: DataFrame, _: str) -> None:
        store.append_records(parse_json_records(store.unseen(batch)))

    records = filter_by_format(uploads, "jsonl").select(*LINEAGE_COLUMNS, "record_text")
    for_each_batch(workspace, "json_lines_ingest", records, ingest_batch)
    return store.lines()


def stream_upload_volume(workspace: Workspace, uploads: DataFrame) -> DataFrame:
    """Maintain record counts per organization and hour, including empty and unassigned records.

    The streaming query is stateless. Records are deduplicated against a table of processed IDs,
    and each micro-batch adds its new records to the affected hourly totals.
    """
    group_keys = ["organization_name", "hour_start"]
    size_bytes = byte_length(col("record_text"))
    metrics = {
        "records": lit(1),
        "empty_records": size_bytes == 0,
        "unassigned_records": isnull("analysis_id"),
        "text_bytes": size_bytes,
    }
    records = uploads.select(
        "record_id",
        "organization_name",
        hour_start(col("sent_at")).alias("hour_start"),
        *[expr.cast("bigint").alias(name) for name, expr in metrics.items()],
    )
    processed_table = workspace.table("counted_uploads", schema=records.schema)
    volume_table = workspace.table(
        "upload_volume", group_keys, records.drop("record_id").schema
    )

    def update_volume(batch: DataFrame, token: str) -> None:
        new_records = processed_table.append(
            processed_table.unseen(batch, "record_id"), token
        ).drop("record_id")
        combined = new_records.unionByName(
            volume_table.matching(new_records, group_keys, rising="hour_start")
        )
        totals = combined.groupBy(*group_keys).agg(
            *[F.sum(name).alias(name) for name in metrics]
        )
        volume_table.upsert(totals, token=token)

    for_each_batch(workspace, "upload_volume", records, update_volume)
    return volume_table.read()
