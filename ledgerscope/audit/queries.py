"""Entry points that run each audit procedure on a dataset directory with default settings."""

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.audit import (
    amounts,
    content,
    duplicates,
    flows,
    integrity,
    networks,
    sampling,
    similar_names,
    statements,
)
from ledgerscope.schemas import JOURNAL_TRANSACTIONS
from ledgerscope.sources.dataset import read_latest, read_table, read_tables


def unbalanced_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose debits and credits differ, overall or within a company."""
    return integrity.unbalanced_transactions(
        read_table(spark, data_dir, "journal_lines")
    )


def transaction_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of transaction numbers missing from each ledger."""
    return integrity.transaction_number_gaps(
        read_table(spark, data_dir, "journal_lines")
    )


def postings_after_period_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines posted after the end of the period containing their effective date."""
    tables = read_tables(spark, data_dir, "journal_lines", "analyses")
    return integrity.postings_after_period_end(*tables)


def vendor_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the vendor subledger against the ledger lines it references."""
    tables = read_tables(spark, data_dir, "vendor_entries", "journal_lines")
    return integrity.vendor_ledger_reconciliation(*tables)


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate transactions posted under a different number."""
    return duplicates.duplicate_transactions(
        read_table(spark, data_dir, "journal_lines")
    )


def duplicate_vendor_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate vendor invoices, ignoring invoice number formatting."""
    return duplicates.duplicate_vendor_invoices(
        read_table(spark, data_dir, "vendor_entries")
    )


def first_digit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the first digits of each company's amounts with Benford's law."""
    return amounts.first_digit_profile(read_table(spark, data_dir, "journal_lines"))


def robust_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier lines far above their account's median amount."""
    return amounts.robust_amount_outliers(read_table(spark, data_dir, "journal_lines"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentiles and maximum of each account's line amounts."""
    return amounts.approx_amount_quantiles(read_table(spark, data_dir, "journal_lines"))


def approx_frequent_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amounts that recur unusually often in each ledger."""
    return amounts.frequent_amounts(read_table(spark, data_dir, "journal_lines"))


def memo_keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose memo contains an audit keyword."""
    return content.memo_keyword_search(read_table(spark, data_dir, "journal_lines"))


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct transaction, account, preparer and memo counts per source and ledger."""
    return content.approx_source_profile(read_table(spark, data_dir, "journal_lines"))


def risk_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample each latest result's transactions deterministically, oversampling riskier bands."""
    return sampling.risk_stratified_sample(
        read_latest(spark, data_dir, JOURNAL_TRANSACTIONS)
    )


def monetary_unit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a systematic sample of each ledger's lines, with probability proportional to amount."""
    return sampling.monetary_unit_sample(read_table(spark, data_dir, "journal_lines"))


def trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trial balance of each analysis and financial period."""
    return statements.trial_balance(
        *read_tables(spark, data_dir, "journal_lines", "analyses")
    )


def financial_statement_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's movements per category between the current and prior periods."""
    tables = read_tables(spark, data_dir, "journal_lines", "analyses", "account_chart")
    return statements.financial_statement_variance(*tables)


def running_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line with its account's running balance after that line."""
    return statements.running_account_balances(
        read_table(spark, data_dir, "journal_lines")
    )


def account_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up ledger totals to every heading in the chart of accounts."""
    tables = read_tables(spark, data_dir, "journal_lines", "analyses", "account_chart")
    return statements.account_tree_rollup(*tables)


def account_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the money flow from each credited account to each debited account."""
    return flows.account_flows(read_table(spark, data_dir, "journal_lines"))


def reversal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every reversal back to its original transaction."""
    return networks.reversal_chains(read_table(spark, data_dir, "journal_lines"))


def linked_vendor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vendors linked by a shared bank account or tax reference, and total their spend."""
    return networks.linked_vendor_groups(read_table(spark, data_dir, "vendor_entries"))


def similar_vendor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of vendors in the same subledger with near-duplicate names."""
    return similar_names.similar_vendor_names(
        read_table(spark, data_dir, "vendor_entries")
    )
