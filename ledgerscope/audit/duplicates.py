"""Duplicate detection for transactions and vendor invoices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    count,
    datediff,
    isnotnull,
    min_by,
    sha2,
    substring,
    unix_date,
    upper,
)

from ledgerscope.functions.dates import parse_date
from ledgerscope.functions.money import net_amount, to_cents, total
from ledgerscope.functions.text import strip_non_alphanumeric
from ledgerscope.operators.ledger import (
    ROWID_BUCKET,
    TRANSACTION_KEY,
    accepted_lines,
    repartition_lines,
)
from ledgerscope.scale.joins import join_back
from ledgerscope.scale.scratch import materialize
from ledgerscope.scale.sizing import small_tasks, estimate_partition_count


def duplicate_transactions(ledger: DataFrame) -> DataFrame:
    """Return transactions that match a lower-numbered one on every date, account and net amount.

    Transactions are fingerprinted by summing a 120-bit digest of each line. The sum is independent
    of line order, counts repeated lines and is computed in parallel even for a huge transaction.
    """
    line_key = concat_ws(
        "|", unix_date("effective_date"), to_cents(net_amount()), "account_id"
    )
    num_partitions = estimate_partition_count(ledger)
    repartitioned = repartition_lines(ledger, num_partitions, *TRANSACTION_KEY)
    lines = accepted_lines(repartitioned, ROWID_BUCKET).withColumn(
        "digest", sha2(line_key, 256)
    )
    partial_aggs = lines.groupBy(*TRANSACTION_KEY, ROWID_BUCKET).agg(
        count("*").alias("line_count"),
        F.sum("debit").alias("debit"),
        F.sum(_digest_part(0)).alias("upper_sum"),
        F.sum(_digest_part(1)).alias("lower_sum"),
    )
    sum_cols = ["line_count", "upper_sum", "lower_sum"]
    transactions = materialize(
        partial_aggs.repartition(num_partitions, *TRANSACTION_KEY)
        .groupBy(*TRANSACTION_KEY)
        .agg(
            total("debit").alias("total_debit"),
            *[F.sum(name).alias(name) for name in sum_cols]
        )
    )
    fingerprint_key = ["analysis_id", *sum_cols]
    duplicate_groups = (
        transactions.groupBy(*fingerprint_key)
        .agg(F.min("transaction_id").alias("original_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    with small_tasks(ledger.sparkSession):
        matched = join_back(
            transactions, duplicate_groups, fingerprint_key, "inner", sparse=True
        )
    duplicates = matched.filter(col("transaction_id") > col("original_id"))
    return duplicates.select(
        *TRANSACTION_KEY, "original_id", "copies", "line_count", "total_debit"
    )


def duplicate_vendor_invoices(entries: DataFrame) -> DataFrame:
    """Return entries with the same vendor, amount and invoice number as an earlier entry.

    Invoice numbers are compared ignoring case, spaces and punctuation, but not leading zeros.
    """
    match_key = ["analysis_id", "vendor_id", "invoice_key", "amount"]
    normalized = (
        entries.withColumn(
            "invoice_key", upper(strip_non_alphanumeric(col("invoice_no")))
        )
        .filter(
            isnotnull("vendor_id") & isnotnull("amount") & (col("invoice_key") != "")
        )
        .select("entry_id", *match_key, parse_date(col("entry_date")).alias("day"))
    )
    originals = (
        normalized.groupBy(*match_key)
        .agg(
            F.min("entry_id").alias("original_entry_id"),
            F.max("entry_id").alias("last_entry_id"),
            min_by("day", "entry_id").alias("original_day"),
        )
        .filter(col("last_entry_id") > col("original_entry_id"))
    )
    days_apart = datediff("day", "original_day").alias("days_apart")
    return (
        join_back(normalized, originals, match_key, "inner")
        .filter(col("entry_id") > col("original_entry_id"))
        .select("entry_id", *match_key, "original_entry_id", days_apart)
        .distinct()
    )


def _digest_part(index: int) -> Column:
    """Extract 60 bits of the hex digest as a decimal wide enough to sum without overflow."""
    hex_digits = substring("digest", 15 * index + 1, 15)
    return conv(hex_digits, 16, 10).cast("bigint").cast("decimal(28,0)")
