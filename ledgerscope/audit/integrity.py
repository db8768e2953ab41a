"""Ledger integrity checks: balance, completeness, period cutoff and subledger reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    try_subtract,
    when,
)

from ledgerscope.functions.money import line_amount, net_amount, total
from ledgerscope.operators.ledger import (
    ROWID_BUCKET,
    TRANSACTION_KEY,
    repartition_lines,
    distinct_lines,
)
from ledgerscope.operators.periods import assign_periods
from ledgerscope.scale.joins import join_back, lookup
from ledgerscope.scale.ordered import with_previous
from ledgerscope.scale.scratch import materialize
from ledgerscope.scale.sizing import estimate_partition_count
from ledgerscope.schemas import TOTAL


def unbalanced_transactions(ledger: DataFrame) -> DataFrame:
    """Return transactions whose debits and credits differ within at least one company code."""
    num_partitions = estimate_partition_count(ledger)
    repartitioned = repartition_lines(
        ledger.filter(isnotnull("transaction_id")), num_partitions, *TRANSACTION_KEY
    )
    company_key = [*TRANSACTION_KEY, "company_code"]
    lines = distinct_lines(
        repartitioned, *company_key, ROWID_BUCKET, "effective_date", "debit", "credit"
    )
    partial_aggs = lines.groupBy(*company_key, ROWID_BUCKET).agg(
        F.min("effective_date").alias("effective_date"),
        count("*").alias("lines"),
        F.sum("debit").alias("debit"),
        F.sum("credit").alias("credit"),
    )
    by_transaction = partial_aggs.repartition(num_partitions, *TRANSACTION_KEY)
    company_totals = by_transaction.groupBy(*company_key).agg(
        F.min("effective_date").alias("effective_date"),
        F.sum("lines").alias("lines"),
        total("debit").alias("debit"),
        total("credit").alias("credit"),
    )
    transactions = company_totals.groupBy(*TRANSACTION_KEY).agg(
        F.min("effective_date").alias("effective_date"),
        F.sum("lines").alias("line_count"),
        total("debit").alias("total_debit"),
        total("credit").alias("total_credit"),
        (total("debit") - total("credit")).alias("difference"),
        count_if(col("debit") != col("credit")).alias("unbalanced_companies"),
    )
    return transactions.filter(col("unbalanced_companies") > 0)


def transaction_number_gaps(ledger: DataFrame) -> DataFrame:
    """Return gaps in each ledger's transaction numbers, with the posting times before and after."""
    transactions = (
        ledger.filter(isnotnull("transaction_id"))
        .groupBy(*TRANSACTION_KEY)
        .agg(
            F.min("posted_at").alias("first_posted"),
            F.max("posted_at").alias("last_posted"),
        )
    )
    gap_start = col("previous.transaction_id") + 1
    return (
        with_previous(transactions, ["analysis_id"], "transaction_id", ["last_posted"])
        .filter(gap_start < col("transaction_id"))
        .select(
            "analysis_id",
            gap_start.alias("gap_start"),
            (col("transaction_id") - 1).alias("gap_end"),
            try_subtract("transaction_id", gap_start).alias("missing"),
            col("previous.last_posted").alias("posted_before"),
            col("first_posted").alias("posted_after"),
        )
    )


def postings_after_period_end(ledger: DataFrame, analyses: DataFrame) -> DataFrame:
    """Return lines posted after the end of the period containing their effective date."""
    with_periods = assign_periods(ledger, analyses).withColumn(
        "days_late", datediff(col("posted_at").cast("date"), "period_end")
    )
    return distinct_lines(
        with_periods.filter(col("days_late") > 0),
        *TRANSACTION_KEY,
        "effective_date",
        "posted_at",
        "period_end",
        "days_late",
        "entered_by",
        line_amount().cast(TOTAL).alias("amount"),
    )


def vendor_ledger_reconciliation(entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reconcile vendor entry totals against the amounts of the ledger lines they reference.

    The status is UNPOSTED if ``ledger_rowid`` is null, NO_LINE if the referenced line does not
    exist, and otherwise MATCHED or DIFFERENT.
    """
    subledger_totals = materialize(
        entries.select("entry_id", "analysis_id", "ledger_rowid", "amount")
        .distinct()
        .groupBy("analysis_id", "ledger_rowid")
        .agg(count("*").alias("entries"), total("amount").alias("subledger_amount"))
    )
    lines = ledger.select(col("rowid").alias("ledger_rowid"), "debit", "credit")
    referenced = lookup(lines, subledger_totals, "ledger_rowid", "semi").distinct()
    amounts = referenced.select(
        "ledger_rowid", (-net_amount()).cast(TOTAL).alias("ledger_amount")
    )
    difference = col("subledger_amount") - col("ledger_amount")
    status = (
        when(isnull("ledger_rowid"), "UNPOSTED")
        .when(isnull("ledger_amount"), "NO_LINE")
        .when(difference == 0, "MATCHED")
        .otherwise("DIFFERENT")
    )
    joined = join_back(subledger_totals, amounts, "ledger_rowid")
    return joined.withColumns({"difference": difference, "status": status})
