"""Account-to-account money flow analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    struct,
    when,
)

from ledgerscope.functions.money import net_amount
from ledgerscope.operators.ledger import TRANSACTION_KEY
from ledgerscope.scale.joins import join_back, lookup, salted_join
from ledgerscope.scale.scratch import materialize
from ledgerscope.scale.sizing import repartition_by_key, small_tasks

_FLOW_COLUMNS = (
    "analysis_id",
    "moved",
    "credit_account",
    "sent",
    "debit_account",
    "received",
)


def account_flows(ledger: DataFrame, long_transaction_rows: int = 1000) -> DataFrame:
    """Compute the flow from each credited account to each debited account, per analysis.

    In a balanced transaction, each account's net credit is allocated pro rata across the accounts
    with a net debit. Lines are netted per account first, so pairs are generated between accounts
    rather than individual lines.

    A typical transaction is processed in one task after a single shuffle. Transactions with more
    than ``long_transaction_rows`` rows use a salted join, giving the same results across tasks.
    """
    lines = ledger.filter(isnotnull("transaction_id") & isnotnull("account_id")).select(
        "rowid", *TRANSACTION_KEY, "account_id", "debit", "credit"
    )
    row_counts = lines.groupBy(*TRANSACTION_KEY).count()
    with small_tasks(ledger.sparkSession):
        large_txns = materialize(
            row_counts.filter(col("count") > long_transaction_rows)
        )
    flows = _compute_small_transaction_flows(
        lookup(lines, large_txns, TRANSACTION_KEY, "anti"), ledger.count()
    )
    if not large_txns.isEmpty():
        flows = flows.unionByName(
            _compute_large_transaction_flows(
                lookup(lines, large_txns, TRANSACTION_KEY, "semi")
            )
        )
    return flows.groupBy("analysis_id", "credit_account", "debit_account").agg(
        count("*").alias("transactions"),
        F.sum(col("sent") * col("received") / col("moved")).alias("flow_amount"),
    )


def _aggregate_account_nets(lines: DataFrame) -> DataFrame:
    """Return nonzero ``net`` per transaction and account, with its magnitude as double ``size``."""
    by_account = lines.distinct().groupBy(*TRANSACTION_KEY, "account_id")
    nets = by_account.agg(F.sum(net_amount()).alias("net")).filter(col("net") != 0)
    return nets.withColumn("size", F.abs("net").cast("double"))


def _get_balanced_transactions(nets: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return transactions that net to zero, with each one's total net debit as ``moved``."""
    total_debit = F.sum(when(col("net") > 0, col("size"))).alias("moved")
    by_transaction = nets.groupBy("transaction_id", "analysis_id")
    totals = by_transaction.agg(
        F.sum("net").alias("difference"), total_debit, *extra_aggs
    )
    return totals.filter(col("difference") == 0)


def _compute_small_transaction_flows(lines: DataFrame, row_count: int) -> DataFrame:
    leg = struct("account_id", "size")
    transactions = _get_balanced_transactions(
        _aggregate_account_nets(repartition_by_key(lines, row_count, *TRANSACTION_KEY)),
        collect_list(when(col("net") < 0, leg)).alias("senders"),
        collect_list(when(col("net") > 0, leg)).alias("receivers"),
    )
    return (
        transactions.select("*", inline("senders").alias("credit_account", "sent"))
        .select("*", inline("receivers").alias("debit_account", "received"))
        .select(*_FLOW_COLUMNS)
    )


def _compute_large_transaction_flows(lines: DataFrame) -> DataFrame:
    nets = materialize(_aggregate_account_nets(lines))
    credit_legs = join_back(
        nets.filter(col("net") < 0),
        _get_balanced_transactions(nets),
        TRANSACTION_KEY,
        "inner",
    )
    credit_legs = credit_legs.withColumnsRenamed(
        {"account_id": "credit_account", "size": "sent"}
    )
    debit_legs = nets.filter(col("net") > 0).drop("net")
    debit_legs = debit_legs.withColumnsRenamed(
        {"account_id": "debit_account", "size": "received"}
    )
    return salted_join(credit_legs, debit_legs, TRANSACTION_KEY).select(*_FLOW_COLUMNS)
