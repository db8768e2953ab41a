"""Near-duplicate clustering by the weighted Jaccard similarity of word shingles.

Exact duplicates are collapsed first. The remaining texts are assigned to LSH buckets by their
BagMinHash bands, and each bucket member is compared exactly with the bucket's centre. This
resolves a cluster of near duplicates in linear time, regardless of its size. If a bucket still
spans several classes, an exact prefix filter finds the few candidate pairs that could merge them,
so buckets are never capped or expanded into all pairs.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from ledgerscope.llm.arrays import to_list_array, to_struct_array
from ledgerscope.llm.bag_minhash import Bags, compute_band_keys, compute_signatures
from ledgerscope.llm.blocks import map_blocks
from ledgerscope.llm.expressions import coalesce_empty
from ledgerscope.scale.graphs import connected_components
from ledgerscope.scale.joins import join_back, join_on, lookup, salted_join
from ledgerscope.scale.scratch import keeps_only_result, materialize

ROWS_PER_BAND = 5

# Filters lower the threshold by this tolerance so that rounding errors never drop a valid pair.
_EPSILON = 1e-9
_DIGEST_COLUMNS = ["digest_high", "digest_low"]


@keeps_only_result
def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id``, the smallest id in its connected component.

    Two texts share an edge if their shingle multisets have a similarity of at least ``threshold``.
    Every edge is verified exactly, and a pair exactly at the threshold is found with probability
    ``recall``. Texts are compared in full, ignoring case and the type of whitespace.

    A text shorter than one shingle matches only exact duplicates. Null and empty texts form one
    class. Rows that share a ``doc_id`` are treated as duplicates and produce one output row. Rows
    with a null id are dropped. Other columns are ignored.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1")
    texts = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", coalesce_empty("text").alias("text")
    )
    num_bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**ROWS_PER_BAND))
    sketches = _add_original_ids(
        materialize(_compute_sketches(texts, shingle_words, num_bands))
    )
    members = _get_bucket_members(
        sketches.filter(col("doc_id") == col("original")).distinct()
    )
    texts = join_back(texts, members.select("doc_id").distinct(), "doc_id", "semi")
    texts = materialize(texts.distinct())

    non_centres = members.filter(col("doc_id") != col("other"))
    size_ratio = least("size", "other_size") / greatest("size", "other_size")
    edges = _verified(
        non_centres.filter(size_ratio >= threshold), texts, shingle_words, threshold
    )
    classes = _find_components(edges)

    unresolved_docs = _find_unresolved_docs(
        _assign_class_ids(non_centres, classes, "doc_id")
    )
    if not unresolved_docs.isEmpty():
        unresolved_texts = lookup(texts, unresolved_docs, "doc_id", "inner")
        candidate_pairs = _find_candidate_pairs(
            unresolved_texts, shingle_words, threshold
        )
        new_edges = _verified(candidate_pairs, texts, shingle_words, threshold)
        if not new_edges.isEmpty():
            classes = _find_components(
                classes.toDF(*new_edges.columns).union(new_edges)
            )

    classified = _assign_class_ids(
        sketches.select("doc_id", "original"), classes, "original"
    )
    return classified.groupBy("doc_id").agg(F.min("class_id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame, **settings: float) -> DataFrame:
    """Keep the document with the smallest id in each class, preserving all columns.

    Rows are also deduplicated by ``doc_id``. Rows with a null id are all kept.
    """
    classes = near_duplicate_classes(docs, **settings)
    near_duplicate_ids = classes.filter(col("doc_id") != col("class_id")).select(
        "doc_id"
    )
    canonical_docs = join_back(docs, near_duplicate_ids, "doc_id", "anti")
    id_counts = docs.select("doc_id").dropna().groupBy("doc_id").count()
    repeated_ids = materialize(id_counts.filter("count > 1").select("doc_id"))
    if repeated_ids.isEmpty():
        return canonical_docs
    deduplicated = lookup(
        canonical_docs, repeated_ids, "doc_id", "semi"
    ).dropDuplicates(["doc_id"])
    return lookup(canonical_docs, repeated_ids, "doc_id", "anti").union(deduplicated)


def _compute_sketches(
    texts: DataFrame, shingle_words: int, num_bands: int
) -> DataFrame:
    def sketch_block(block: pa.StringArray) -> pa.StructArray:
        bags = Bags.of_shingles(block, shingle_words)
        keys = compute_band_keys(
            compute_signatures(bags, num_bands * ROWS_PER_BAND), ROWS_PER_BAND
        )
        return to_struct_array(
            digest_high=bags.digests(1).view(np.int64),
            digest_low=bags.digests(2).view(np.int64),
            size=bags.sizes,
            buckets=to_list_array(
                keys.ravel().view(np.int64), num_bands * np.arange(len(block) + 1)
            ),
        )

    schema = "struct<digest_high:bigint, digest_low:bigint, size:bigint, buckets:array<bigint>>"
    return texts.select(
        "doc_id", map_blocks(sketch_block, schema, "text").alias("sketch")
    ).select("doc_id", "sketch.*")


def _add_original_ids(sketches: DataFrame) -> DataFrame:
    """Add ``original``, the smallest id with the same multiset of shingles."""
    digest_groups = sketches.groupBy(*_DIGEST_COLUMNS).agg(
        F.min("doc_id").alias("original"), count("*").alias("copies")
    )
    joined = join_back(
        sketches, digest_groups.filter("copies > 1").drop("copies"), _DIGEST_COLUMNS
    )
    return joined.withColumn("original", coalesce("original", "doc_id"))


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of shared buckets, with the centre as ``other`` and ``other_size``.

    The centre is the member with the largest total bucket size, which is likely to be the text
    that the others were derived from.
    """
    entries = sketches.select("doc_id", "size", explode("buckets").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter("count > 1")
    members = join_back(entries, shared_buckets, "bucket", "inner")
    centrality = F.sum("count").over(Window.partitionBy("doc_id"))
    members = materialize(
        members.select("bucket", "doc_id", "size", centrality.alias("company"))
    )
    centre = F.max(struct("company", "doc_id", "size"))
    centres = members.groupBy("bucket").agg(
        centre["doc_id"].alias("other"), centre["size"].alias("other_size")
    )
    return materialize(join_back(members.drop("company"), centres, "bucket", "inner"))


def _verified(
    pairs: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return the distinct (doc_id, other) pairs whose exact similarity meets the threshold."""

    def compute_jaccard(
        block: pa.StringArray, other_block: pa.StringArray
    ) -> pa.DoubleArray:
        encoded = pc.dictionary_encode(
            pa.concat_arrays([block, other_block.cast(pa.string())])
        )
        shingles, offsets = Bags.of_shingles(encoded.dictionary, shingle_words).units()
        sets = np.split(shingles, offsets[1:-1])
        similarities = []
        for left, right in encoded.indices.to_numpy().reshape(2, -1).T.tolist():
            overlap = len(np.intersect1d(sets[left], sets[right], assume_unique=True))
            similarities.append(
                overlap / (len(sets[left]) + len(sets[right]) - overlap)
            )
        return pa.array(similarities, pa.float64())

    pairs = pairs.select("doc_id", "other").distinct().join(texts, "doc_id")
    pairs = join_on(pairs, texts.toDF("other", "other_text"), "other", "inner")
    scored = pairs.withColumn(
        "similarity", map_blocks(compute_jaccard, "double", "text", "other_text")
    )
    return materialize(
        scored.filter(col("similarity") >= threshold).select("doc_id", "other")
    )


def _find_components(pairs: DataFrame) -> DataFrame:
    edges = pairs.select(lit(0).alias("graph"), col("doc_id").alias("node"), "other")
    return connected_components(edges, "graph").select("node", "root")


def _assign_class_ids(df: DataFrame, classes: DataFrame, column: str) -> DataFrame:
    joined = lookup(df, classes.toDF(column, "class_id"), column)
    return joined.withColumn("class_id", coalesce("class_id", column))


def _has_multiple_classes() -> Column:
    return (F.min("class_id") < F.max("class_id")).alias("spans_classes")


def _find_unresolved_docs(non_centres: DataFrame) -> DataFrame:
    """Return the documents that share a bucket with another class, excluding bucket centres."""
    mixed_buckets = (
        non_centres.groupBy("bucket")
        .agg(_has_multiple_classes())
        .filter("spans_classes")
    )
    members = join_back(non_centres, mixed_buckets.select("bucket"), "bucket", "semi")
    return materialize(members.select("doc_id", "class_id", "size").distinct())


def _find_candidate_pairs(
    texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return the cross-class pairs that could meet the threshold, with few false positives.

    The overlap of two texts is bounded by ``rest`` at their rarest shared shingle group (``run``).
    The largest class in each group is joined only with the other classes, never with itself.
    """
    bound = threshold - _EPSILON
    groups = _group_shared_shingles(texts, shingle_words)
    groups = materialize(groups.filter(col("rest") >= bound * col("size")))

    def min_overlap(other_size_column: str) -> Column:
        return bound / (1 + bound) * (col("size") + col(other_size_column))

    group_stats = (
        groups.groupBy("run", "class_id")
        .agg(count("*").alias("texts"), F.min("size").alias("size"))
        .groupBy("run")
        .agg(
            F.max(struct("texts", "class_id"))["class_id"].alias("largest_class"),
            F.min("size").alias("least_size"),
            _has_multiple_classes(),
        )
    )
    joined = join_back(groups, group_stats.filter("spans_classes"), "run", "inner")
    groups = materialize(joined.filter(col("rest") >= min_overlap("least_size")))
    columns = ["run", "doc_id", "class_id", "size", "rest"]
    left = groups.filter(col("class_id") != col("largest_class")).select(*columns)
    right = groups.select(*columns).toDF(
        "run", "other", "other_class", "other_size", "other_rest"
    )
    join_condition = (col("class_id") != col("other_class")) & (
        least("rest", "other_rest") >= min_overlap("other_size")
    )
    return salted_join(left, right, ["run"], join_condition).select(
        greatest("doc_id", "other").alias("doc_id"),
        least("doc_id", "other").alias("other"),
    )


def _group_shared_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Group each text's cross-class shingles by the exact set of texts that contain them.

    ``run`` identifies the group. ``rest`` counts the text's shingles in this group and in all more
    frequent groups.
    """

    def extract_shingles(block: pa.StringArray) -> pa.ListArray:
        hashes, offsets = Bags.of_shingles(block, shingle_words).units()
        return to_list_array(hashes.view(np.int64), offsets)

    doc_key = ["doc_id", "class_id", "size"]
    shingled = texts.select(
        *doc_key, map_blocks(extract_shingles, "array<bigint>", "text").alias("units")
    )
    shingles = materialize(shingled).select(*doc_key, explode("units").alias("unit"))
    stats = shingles.groupBy("unit").agg(
        count("*").alias("frequency"),
        bit_xor(xxhash64("doc_id", "size")).alias("run"),
        _has_multiple_classes(),
    )
    frequency_window = Window.partitionBy(*doc_key).orderBy(desc("frequency"), "run")
    return (
        join_back(
            shingles,
            stats.filter("spans_classes").drop("spans_classes"),
            "unit",
            "inner",
        )
        .groupBy(*doc_key, "frequency", "run")
        .count()
        .select(*doc_key, "run", F.sum("count").over(frequency_window).alias("rest"))
    )
