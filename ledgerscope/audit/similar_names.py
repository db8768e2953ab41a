"""Fuzzy matching of vendor names to detect duplicate vendor records.

Names are compared by the Jaccard similarity of their trigram sets. The similarity join is exact
and uses prefix filtering to prune candidate pairs. With trigrams sorted by ascending frequency, two
similar sets must share two trigrams in their prefixes, so only those sets are compared. See Wang,
Li and Feng, "Can We Beat the Prefix Filtering?" (2012), and Xiao et al., "Efficient Similarity
Joins for Near Duplicate Detection" (2008).
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    collect_list,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    lower,
    max_by,
    md5,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from ledgerscope.functions.money import integer_divide, to_fraction
from ledgerscope.functions.text import strip_non_alphanumeric
from ledgerscope.operators.ledger import VENDOR
from ledgerscope.scale.joins import join_back, lookup, salted_join
from ledgerscope.scale.scratch import materialize

# Larger sets would generate too many trigram pairs, so they use single-trigram join keys.
_MAX_SIZE_FOR_PAIRS = 100


def similar_vendor_names(entries: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Return vendor pairs within a subledger whose latest names meet the similarity threshold.

    Case, spaces and punctuation are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    vendors = materialize(_build_vendor_trigrams(entries))
    sets = materialize(_sort_trigrams_by_frequency(vendors))
    exact_matches = sets.filter(col("vendors") > 1).select(
        col("set_id").alias("larger"), col("set_id").alias("smaller"), lit(1.0)
    )
    set_pairs = materialize(
        _find_similar_sets(sets, to_fraction(threshold)).union(exact_matches)
    )

    left_vendors = vendors.select("set_id", *VENDOR).toDF(
        "larger", "analysis_id", "one"
    )
    right_vendors = vendors.select("set_id", "vendor_id").toDF("smaller", "other")
    with_left_vendor = materialize(salted_join(set_pairs, left_vendors, ["larger"]))
    is_unique_pair = (col("larger") != col("smaller")) | (col("one") < col("other"))
    return salted_join(
        with_left_vendor, right_vendors, ["smaller"], is_unique_pair
    ).select(
        "analysis_id",
        least("one", "other").alias("vendor_a"),
        greatest("one", "other").alias("vendor_b"),
        "similarity",
    )


def _build_vendor_trigrams(entries: DataFrame) -> DataFrame:
    """Return each vendor's ``trigrams`` and a ``set_id`` shared by equal sets in an analysis."""
    latest_name = max_by("vendor_name", "entry_id")
    names = (
        entries.filter(isnotnull("vendor_id") & isnotnull("vendor_name"))
        .groupBy(*VENDOR)
        .agg(lower(strip_non_alphanumeric(latest_name)).alias("name"))
        .filter(length("name") >= 3)
    )
    trigrams = sort_array(
        array_distinct(regexp_extract_all("name", lit("(?=(...))"), 1))
    )
    set_id = unhex(md5(to_json(struct("analysis_id", "trigrams"))))
    return names.select(*VENDOR, trigrams.alias("trigrams")).withColumn(
        "set_id", set_id
    )


def _sort_trigrams_by_frequency(vendors: DataFrame) -> DataFrame:
    """Deduplicate the trigram sets and sort each set's trigrams by ascending vendor count."""
    frequencies = (
        vendors.select(explode("trigrams").alias("trigram")).groupBy("trigram").count()
    )
    sets = vendors.groupBy("analysis_id", "set_id", "trigrams").agg(
        F.count("*").alias("vendors")
    )
    exploded = sets.withColumn("trigram", explode("trigrams"))
    sorted_trigrams = sort_array(collect_list(struct("count", "trigram")))["trigram"]
    return (
        join_back(exploded, frequencies, "trigram", "inner")
        .groupBy("analysis_id", "set_id", "vendors")
        .agg(sorted_trigrams.alias("trigrams"), F.count("*").alias("size"))
    )


def _find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (larger, smaller, similarity) for pairs of distinct sets that meet the threshold."""
    size = col("size")
    # The smaller set determines whether the join key is a trigram pair or a single trigram. The
    # larger set emits every key type that a smaller set of compatible size could use.
    min_overlap = _ceil_fraction(size, threshold)
    use_pairs = (min_overlap >= 2) & (size <= _MAX_SIZE_FOR_PAIRS)
    probe_singles = (_ceil_fraction(min_overlap, threshold) < 2) | (
        size > _MAX_SIZE_FOR_PAIRS
    )
    probe_pairs = min_overlap <= _MAX_SIZE_FOR_PAIRS
    larger_keys = _build_prefix_join_keys(
        sets, "larger", threshold, probe_singles, probe_pairs
    )
    smaller_keys = _build_prefix_join_keys(
        sets, "smaller", 2 * threshold / (1 + threshold), ~use_pairs, use_pairs
    )

    is_ordered = struct("smaller_size", "smaller") < struct("larger_size", "larger")
    total_size = col("larger_size") + col("smaller_size")
    required_overlap = _ceil_fraction(total_size, threshold / (1 + threshold))
    positional_filter = least("larger_reach", "smaller_reach") >= required_overlap
    joined = salted_join(
        larger_keys, smaller_keys, ["signature"], positional_filter & is_ordered
    )
    candidates = joined.select(
        "larger", "smaller", "larger_size", "smaller_size"
    ).distinct()

    for side in ("larger", "smaller"):
        set_lookup = sets.select("set_id", struct("analysis_id", "trigrams"))
        candidates = lookup(
            candidates, set_lookup.toDF(side, f"{side}_set"), side, "inner"
        )
    overlap = F.size(array_intersect("larger_set.trigrams", "smaller_set.trigrams"))
    same_subledger = col("larger_set.analysis_id") == col("smaller_set.analysis_id")
    return candidates.filter(same_subledger & (overlap >= required_overlap)).select(
        "larger", "smaller", (overlap / (total_size - overlap)).alias("similarity")
    )


def _build_prefix_join_keys(
    sets: DataFrame,
    side: str,
    overlap_ratio: Fraction,
    emit_singles: Column,
    emit_pairs: Column,
) -> DataFrame:
    """Build prefix join keys for sets that must share ``overlap_ratio`` of their trigrams to match.

    Each key hashes a trigram that could be the first shared one, or a pair that could be the first
    two. ``{side}_reach`` is the upper bound on the overlap in that case.
    """
    size = col("size")
    first = col("first")
    second = col("second")
    prefix_end = size - _ceil_fraction(size, overlap_ratio)
    start = when(emit_singles, first).otherwise(first + 1)
    stop = when(emit_pairs, least(prefix_end + 1, size - 1)).otherwise(first)
    trigrams = [get("trigrams", index.cast("int")) for index in (first, second)]
    return (
        sets.withColumn("first", explode(sequence(lit(0), prefix_end)))
        .withColumn("second", explode(when(start <= stop, sequence(start, stop))))
        .select(
            xxhash64("analysis_id", *trigrams).alias("signature"),
            col("set_id").alias(side),
            size.alias(f"{side}_size"),
            (size - second + (first < second).cast("int")).alias(f"{side}_reach"),
        )
    )


def _ceil_fraction(count: Column, ratio: Fraction) -> Column:
    """Return ``ceil(count * ratio)`` using exact integer arithmetic."""
    return integer_divide(
        count * ratio.numerator + ratio.denominator - 1, ratio.denominator
    )
