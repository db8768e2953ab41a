"""Memo keyword search and per-source cardinality profiling."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from ledgerscope.functions.text import is_full_match
from ledgerscope.operators.ledger import TRANSACTION_KEY, distinct_lines

# Memo keywords that suggest a forced or rushed posting.
AUDIT_KEYWORDS = ("error", "override", "plug", "urgent")

# Maps each distinct-count column of the source profile to its input column.
_PROFILED_COLUMNS = {
    "transactions": "transaction_id",
    "accounts": "account_id",
    "preparers": "entered_by",
    "memos": "memo",
}


def memo_keyword_search(
    ledger: DataFrame, keywords: Sequence[str] = AUDIT_KEYWORDS
) -> DataFrame:
    """Return lines whose memo contains a keyword as a whole word, ignoring ASCII case.

    A cheap substring prefilter ensures that only candidate lines are shuffled and tokenized.
    """
    pattern = f"(?i:{'|'.join(map(re.escape, keywords))})"
    candidates = distinct_lines(
        ledger.filter(col("memo").rlike(pattern)), *TRANSACTION_KEY, "memo"
    )
    words = regexp_extract_all("memo", lit(r"[\p{L}\p{Nd}]+"), 0)
    matches = transform(
        F.filter(words, lambda word: is_full_match(word, pattern)), lower
    )
    return (
        candidates.withColumn("found", matches)
        .filter(size("found") > 0)
        .select(
            "rowid",
            *TRANSACTION_KEY,
            sort_array(array_distinct("found")).alias("keywords"),
            size("found").alias("hits"),
            "memo",
        )
    )


def approx_source_profile(ledger: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Estimate distinct counts per source, plus a rollup row per ledger with a null ``source_id``.

    The ledger is scanned once, and the per-source HyperLogLog sketches are merged. The default
    sketch size gives a standard error under 1%.
    """

    def build_sketch(column: str) -> Column:
        # Hash the values first: the sketch ignores empty strings, which must be counted here.
        return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), log2_buckets)

    source_key = ["analysis_id", "source_id"]
    sketches = ledger.groupBy(*source_key).agg(
        count("*").alias("rows"),
        *[build_sketch(column).alias(n) for n, column in _PROFILED_COLUMNS.items()],
    )
    return sketches.groupingSets([source_key, source_key[:1]], *source_key).agg(
        F.sum("rows").alias("row_count"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in _PROFILED_COLUMNS
        ],
    )
