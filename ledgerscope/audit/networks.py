"""Graph analysis of directly or transitively linked transactions and vendors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from ledgerscope.functions.money import total
from ledgerscope.functions.text import is_blank
from ledgerscope.operators.ledger import TRANSACTION_KEY, VENDOR
from ledgerscope.scale.graphs import connected_components, find_roots
from ledgerscope.scale.joins import join_back, lookup
from ledgerscope.scale.parallel import materialize_all
from ledgerscope.scale.scratch import materialize

# Identifiers that distinct vendors are not expected to share.
VENDOR_LINK_COLUMNS = ("bank_account", "tax_ref")


def reversal_chains(ledger: DataFrame) -> DataFrame:
    """Trace each reversal through any intermediate reversals to the original transaction.

    A transaction can only reverse an existing one with a lower number, which rules out cycles.
    Original transactions are included at depth 0.
    """
    candidate_edges = materialize(
        ledger.filter(col("reverses_id") < col("transaction_id"))
        .groupBy("analysis_id", col("transaction_id").alias("node"))
        .agg(F.min("reverses_id").alias("parent"))
    )
    parent_key = ["analysis_id", "parent"]
    txn_ids = ledger.select(*TRANSACTION_KEY).toDF(*parent_key)
    parents = lookup(
        txn_ids, candidate_edges.select(*parent_key).distinct(), parent_key, "semi"
    ).distinct()
    edges = materialize(join_back(candidate_edges, parents, parent_key, "semi"))

    chain_key = ["analysis_id", "root"]
    paths = find_roots(edges, "analysis_id")
    chain_sizes = materialize(
        paths.groupBy(*chain_key).agg((count("*") + 1).alias("chain_size"))
    )
    reversals = lookup(
        edges.join(paths, ["analysis_id", "node"]), chain_sizes, chain_key, "inner"
    )
    originals = chain_sizes.withColumns({"node": col("root"), "depth": lit(0)})
    return reversals.unionByName(originals, allowMissingColumns=True).select(
        "analysis_id",
        col("node").alias("transaction_id"),
        col("parent").alias("parent_id"),
        col("root").alias("root_id"),
        "depth",
        "chain_size",
    )


def linked_vendor_groups(entries: DataFrame) -> DataFrame:
    """Group vendors linked by a shared bank account or tax reference, and total their spend.

    Vendors sharing an identifier are linked only to the one with the smallest id. This gives the
    same connected components as linking all pairs, with one edge per vendor and identifier.
    """
    entries = entries.filter(isnotnull("vendor_id"))
    unpivoted = entries.unpivot(
        list(VENDOR), list(VENDOR_LINK_COLUMNS), "kind", "detail"
    )
    amounts = entries.select("entry_id", *VENDOR, "amount").distinct()
    identifiers, spend = materialize_all(
        unpivoted.filter(~is_blank(col("detail"))).distinct(),
        amounts.groupBy(*VENDOR).agg(total("amount").alias("vendor_amount")),
    )
    link_key = ["analysis_id", "kind", "detail"]
    shared = (
        identifiers.groupBy(*link_key)
        .agg(F.min("vendor_id").alias("other"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = join_back(identifiers, shared, link_key, "inner").withColumnRenamed(
        "vendor_id", "node"
    )
    roots = connected_components(edges, "analysis_id").withColumnRenamed(
        "node", "vendor_id"
    )

    group_key = ["analysis_id", "group_id"]
    members = lookup(spend, roots, VENDOR).withColumn(
        "group_id", coalesce("root", "vendor_id")
    )
    group_totals = members.groupBy(*group_key).agg(
        count("*").alias("group_size"), total("vendor_amount").alias("group_amount")
    )
    return join_back(members, group_totals, group_key, "inner").select(
        *VENDOR, "group_id", "group_size", "vendor_amount", "group_amount"
    )
