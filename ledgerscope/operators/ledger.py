"""Ledger line keys, validation rules and transformations shared by all jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, shiftright, when, xxhash64

from ledgerscope.scale.joins import join_back

# Transaction, account and vendor IDs are only unique within a ledger.
TRANSACTION_KEY = ("analysis_id", "transaction_id")
ACCOUNT_KEY = ("analysis_id", "account_id")
LINE_KEY = ("analysis_id", "rowid")
VENDOR = ("analysis_id", "vendor_id")

# Sort-based joins and aggregations are fastest when the leading key has high cardinality.
LINE_KEY_ROWID_FIRST = ["rowid", "analysis_id"]

# Column added by ``repartition_lines``. Each block of 1024 consecutive rowids shares a bucket.
ROWID_BUCKET = "_part"
_ROWID_BLOCK_BITS = 10
_BUCKETS_PER_TASK = 16

# Maps each rejection reason to a field that must be non-null for a line to be scored.
REJECT_REASONS = {
    "NO_TRANSACTION": "transaction_id",
    "NO_DATE": "effective_date",
    "NO_ACCOUNT": "account_id",
}


def repartition_lines(ledger: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` and a ``ROWID_BUCKET`` column derived from the rowid.

    Deduplicating and grouping by those columns then needs no further shuffle. Adjacent lines
    mostly stay colocated, while skewed keys are spread across all partitions.
    """
    bucket = pmod(
        xxhash64(shiftright("rowid", _ROWID_BLOCK_BITS)),
        num_partitions * _BUCKETS_PER_TASK,
    )
    return ledger.withColumn(ROWID_BUCKET, bucket).repartition(
        num_partitions, *keys, ROWID_BUCKET
    )


def distinct_lines(ledger: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``rowid`` and the given columns, and drop duplicate rows.

    Rows with the same rowid are exact duplicates, so only the required columns have to be
    shuffled, and each partition is deduplicated before the shuffle.
    """
    return ledger.select("rowid", *columns).distinct()


def accepted_lines(ledger: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct scorable lines, with the scoring fields and any extra ``columns``."""
    required_cols = list(REJECT_REASONS.values())
    output_cols = dict.fromkeys(
        ["analysis_id", *required_cols, "debit", "credit", *columns]
    )
    valid_df = ledger
    for name in required_cols:
        valid_df = valid_df.filter(col(name).isNotNull())
    return distinct_lines(valid_df, *output_cols)


def with_line_details(
    df: DataFrame, ledger: DataFrame, columns: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add columns from each row's ledger line. Deduplication and the join share one shuffle."""
    lines = ledger.select(*LINE_KEY, *columns).dropDuplicates(LINE_KEY_ROWID_FIRST)
    return df.drop(*columns).join(lines, LINE_KEY_ROWID_FIRST, how)


def reject_reason(lines: DataFrame) -> Column:
    """Return the first rejection reason for each mapped line, or null if it can be scored."""
    required_cols = {"NO_ROWID": "rowid", **REJECT_REASONS}
    raw_text = (
        col("malformed_record") if "malformed_record" in lines.columns else lit(None)
    )
    return coalesce(
        when(raw_text.isNotNull(), "MALFORMED"),
        when(col("unreadable_fields").isNotNull(), "BAD_VALUE"),
        *[when(col(name).isNull(), reason) for reason, name in required_cols.items()],
    )


def append_source(
    ledger: DataFrame, batch: DataFrame, source_id: str | None = None
) -> DataFrame:
    """Append a batch to a ledger, replacing any existing rows from the same source.

    If given, ``source_id`` is assigned to every batch row; otherwise the batch must have its own
    ``source_id`` column. Columns missing from either side are filled with nulls.
    """
    if source_id is not None:
        batch = batch.withColumn("source_id", lit(source_id))
        retained_df = ledger.filter(~col("source_id").eqNullSafe(source_id))
    else:
        retained_df = join_back(
            ledger, batch.select("source_id").distinct(), "source_id", "anti"
        )
    return retained_df.unionByName(batch, allowMissingColumns=True)
