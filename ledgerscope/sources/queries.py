"""Queries that run each reader and writer against a dataset. Output goes to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from ledgerscope.functions.money import total
from ledgerscope.functions.risk import HIGH_RISK
from ledgerscope.operators.ledger import ACCOUNT_KEY, distinct_lines
from ledgerscope.scale.scratch import new_scratch_path
from ledgerscope.schemas import JOURNAL_TRANSACTIONS, RESULT_ID
from ledgerscope.sources import catalog, csv_files
from ledgerscope.sources.dataset import read_table

_JOURNAL_EXTRACT = """
    SELECT DISTINCT rowid, analysis_id, transaction_id, account_id, debit, credit, currency_code
    FROM IDENTIFIER(:ledger) JOIN IDENTIFIER(:analyses) USING (analysis_id)
    WHERE journal = :journal"""


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full vendor subledger by its three-part catalog name."""
    schema_name = catalog.temporary_schema(spark)
    table_name = catalog.register_table(spark, data_dir, "vendor_entries", schema_name)
    return catalog.scan_table(spark, table_name)


def sql_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract manual journal lines and their currency from catalog tables using SQL."""
    schema_name = catalog.temporary_schema(spark)
    args = {
        "ledger": catalog.register_table(spark, data_dir, "journal_lines", schema_name),
        "analyses": catalog.register_table(spark, data_dir, "analyses", schema_name),
        "journal": "MANUAL",
    }
    return catalog.sql_extract(spark, _JOURNAL_EXTRACT, args)


def save_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all revenue results to a catalog table and read them back."""
    table_name = f"{catalog.temporary_schema(spark)}.revenue_results"
    return catalog.save_table(
        read_table(spark, data_dir, "revenue_results"), table_name
    )


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full vendor subledger to CSV files and read it back."""
    entries_df = read_table(spark, data_dir, "vendor_entries")
    export_dir = csv_files.write_csv(entries_df, new_scratch_path(spark, "export"))
    return csv_files.read_csv(
        spark, export_dir, entries_df.schema, keep_empty_text=True
    )


def write_csv_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-account ledger totals to a single gzipped CSV file and read them back."""
    ledger_df = read_table(spark, data_dir, "journal_lines")
    lines_df = distinct_lines(ledger_df, *ACCOUNT_KEY, "debit", "credit")
    totals_df = lines_df.groupBy(*ACCOUNT_KEY).agg(
        count("*").alias("line_count"),
        total("debit").alias("total_debit"),
        total("credit").alias("total_credit"),
    )
    path = csv_files.write_csv_single(
        totals_df, new_scratch_path(spark, "export"), "accounts.csv.gz"
    )
    return csv_files.read_csv(spark, path, totals_df.schema, keep_empty_text=True)


def export_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the high-risk transactions of every result to CSV and read them back."""
    return csv_files.export_table(
        read_table(spark, data_dir, "result_rows"),
        new_scratch_path(spark, "export"),
        query={"logical_name": JOURNAL_TRANSACTIONS, "risk": {"$gte": HIGH_RISK}},
        fields=[RESULT_ID, "txid", "risk", "effective_date"],
    )
