"""Unsupervised anomaly scoring of transactions relative to their own ledger.

Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012). Each ledger has its own
model, and all models are fitted in a single aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    log2,
    struct,
    when,
    xxhash64,
)

from ledgerscope.functions.dates import is_night, is_weekend
from ledgerscope.functions.money import line_amount, net_amount, to_cents, total
from ledgerscope.operators.ledger import TRANSACTION_KEY, distinct_lines
from ledgerscope.scale.joins import join_back, lookup
from ledgerscope.scale.scratch import materialize

ANOMALY_DIMENSIONS = ("accounts", "amounts", "timing", "preparer")


def transaction_anomaly_scores(ledger: DataFrame) -> DataFrame:
    """Score each transaction for anomalies in its accounts, amounts, timing and preparer.

    A line's surprisal per dimension is log2(mode count / feature value count) within its peer
    group. A transaction takes the maximum surprisal of its lines in each dimension.
    ``anomaly_score`` sums the four dimensions, and ``main_reason`` names the largest.
    """
    lines = materialize(_extract_line_features(ledger))
    surprisals = _compute_surprisal(lines)
    for dim in ANOMALY_DIMENSIONS:
        join_keys = ["analysis_id", f"{dim}_peers", f"{dim}_trait"]
        dim_scores = surprisals.filter(col("aspect") == dim).drop("aspect")
        lines = lookup(
            lines, dim_scores.toDF(*join_keys, f"{dim}_surprise"), join_keys, "inner"
        )

    score_cols = [f"{dim}_surprise" for dim in ANOMALY_DIMENSIONS]
    transactions = lines.groupBy(*TRANSACTION_KEY).agg(
        count("*").alias("line_count"),
        total("debit").alias("total_debit"),
        *[F.max(name).alias(name) for name in score_cols],
    )
    max_score = greatest(*score_cols)
    reasons = [
        when(col(f"{dim}_surprise") == max_score, dim) for dim in ANOMALY_DIMENSIONS
    ]
    return transactions.withColumns(
        {
            "anomaly_score": sum(map(col, score_cols)),
            "main_reason": when(max_score > 0, coalesce(*reasons)),
        }
    )


def _extract_line_features(ledger: DataFrame) -> DataFrame:
    """Return deduplicated lines with a hashed feature value and peer group for each dimension.

    Amounts are compared within their account, and all other features across the whole ledger.
    """
    cents = to_cents(line_amount())
    delay_days = datediff(col("posted_at").cast("date"), "effective_date")
    features = {
        "accounts": [col("account_id"), net_amount() < 0],
        "amounts": [_magnitude_bucket(cents), cents % 10000 == 0],
        "timing": [
            is_weekend(col("effective_date")),
            is_night(col("posted_at")),
            _magnitude_bucket(F.abs(delay_days)),
        ],
        "preparer": [col("entered_by"), col("journal")],
    }
    peer_groups = dict.fromkeys(ANOMALY_DIMENSIONS, lit("all")) | {
        "amounts": col("account_id")
    }
    return distinct_lines(
        ledger.filter(isnotnull("transaction_id")),
        *TRANSACTION_KEY,
        "debit",
        *[
            xxhash64(peer_groups[dim]).alias(f"{dim}_peers")
            for dim in ANOMALY_DIMENSIONS
        ],
        *[xxhash64(*features[dim]).alias(f"{dim}_trait") for dim in ANOMALY_DIMENSIONS],
    )


def _compute_surprisal(lines: DataFrame) -> DataFrame:
    """Compute each feature value's surprisal in bits, relative to the mode of its peer group."""
    observations = [
        struct(
            lit(dim).alias("aspect"),
            col(f"{dim}_peers").alias("peers"),
            col(f"{dim}_trait").alias("trait"),
        )
        for dim in ANOMALY_DIMENSIONS
    ]
    histogram_keys = ["analysis_id", "aspect", "peers"]
    features = lines.select("analysis_id", inline(array(*observations)))
    counts = materialize(features.groupBy(*histogram_keys, "trait").count())
    mode_counts = counts.groupBy(*histogram_keys).agg(F.max("count").alias("commonest"))
    surprisal = log2(col("commonest") / col("count")).alias("bits")
    return materialize(
        join_back(counts, mode_counts, histogram_keys, "inner").select(
            *histogram_keys, "trait", surprisal
        )
    )


def _magnitude_bucket(value: Column) -> Column:
    """Bucket a non-negative number on a base-4 logarithmic scale."""
    return floor(log(4.0, value + 1))
