"""License notice detection using only built-in Spark functions.

Each text is split into overlapping windows of word shingles. MinHash LSH retrieves candidate
templates for each window, which are then verified by exact shingle containment.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    explode,
    expr,
    flatten,
    from_json,
    get,
    inline,
    lit,
    log2,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerscope.llm.expressions import let, coalesce_empty, shingle_hashes
from ledgerscope.llm.identity import with_composite_ids, restore_doc_ids
from ledgerscope.llm.license_templates import TEMPLATES, TERMS, Template
from ledgerscope.scale.joins import lookup, shuffle_join
from ledgerscope.scale.scratch import materialize

SHINGLE_WORDS = 3
ROWS_PER_BAND = 2


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_containment: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Return ``doc_id``, ``licenses``, the strictest ``terms`` and matched ``notices`` per row.

    When notices overlap, such as two versions of a license, only the best matches are kept. Texts
    that are null, empty or have no notice get no licenses and null terms. Texts are scanned in
    full. Each row gets the results for its own text, including duplicates and rows with a null
    id. Other columns are ignored.
    """
    docs = with_composite_ids(docs)
    notice = struct("first_word", "last_word", "license", "terms", "containment")
    notices_by_doc = (
        find_notices(docs, templates, min_containment, recall)
        .groupBy("doc_id")
        .agg(
            let(
                sort_array(collect_set(notice)), _deduplicate_overlapping_notices
            ).alias("notices")
        )
    )
    notices = coalesce("notices", array())
    ranked_terms = lit(list(TERMS))
    strictness = transform(notices, lambda x: array_position(ranked_terms, x["terms"]))
    return restore_doc_ids(
        shuffle_join(docs.select("doc_id"), notices_by_doc, "doc_id")
    ).select(
        "doc_id",
        sort_array(array_distinct(notices["license"])).alias("licenses"),
        get(ranked_terms, array_max(strictness).cast("int") - 1).alias("terms"),
        notices.alias("notices"),
    )


def find_notices(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_containment: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Find spans where a window contains at least ``min_containment`` of a template's shingles.

    Each such window is retrieved with a probability of at least ``recall``. Returns ``doc_id``,
    ``license``, ``terms``, ``containment``, and zero-based ``first_word`` and ``last_word``.
    """
    template_shingles = _build_template_shingles(
        docs.sparkSession, templates, min_containment
    )
    specs = _collect_window_specs(template_shingles)
    num_bands = compute_num_bands(min(spec.similarity for spec in specs), recall)
    index = template_shingles.select(
        "template",
        "stride",
        explode(_compute_band_keys("wanted", num_bands)).alias("band"),
    )
    windows = _build_candidate_windows(docs, specs).withColumn(
        "band", explode(_compute_band_keys("window", num_bands))
    )
    candidates = lookup(windows, materialize(index), ["stride", "band"], "inner")
    candidates = lookup(
        candidates.drop("band", "stride").distinct(),
        template_shingles,
        "template",
        "inner",
    )

    overlap = size(array_intersect("wanted", "window"))
    match_positions = transform(
        "window", lambda shingle, i: when(array_contains("wanted", shingle), i)
    )
    return (
        candidates.filter(overlap >= col("needed"))
        .select(
            "doc_id",
            "license",
            "terms",
            (overlap / size("wanted")).alias("containment"),
            (col("start") + array_min(match_positions)).alias("first_word"),
            (col("start") + array_max(match_positions) + SHINGLE_WORDS - 1).alias(
                "last_word"
            ),
        )
        .distinct()
    )


def compute_num_bands(similarity: float, recall: float) -> int:
    """Return the number of LSH bands needed to reach ``recall`` at this Jaccard similarity."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**ROWS_PER_BAND))


def _hash_shingles(text_col: str) -> Column:
    words = regexp_extract_all(
        lower(coalesce_empty(text_col)), lit(r"[\p{L}\p{N}]+"), 0
    )
    return let(words, lambda bound: shingle_hashes(bound, SHINGLE_WORDS))


def _compute_band_keys(shingles_col: str, num_bands: int) -> Column:
    def min_hash(seed: Column) -> Column:
        return array_min(
            transform(shingles_col, lambda shingle: xxhash64(seed, shingle))
        )

    return transform(
        sequence(lit(0), lit(num_bands * ROWS_PER_BAND - 1), lit(ROWS_PER_BAND)),
        lambda base_seed: xxhash64(
            *[min_hash(base_seed + row) for row in range(ROWS_PER_BAND)]
        ),
    )


def _build_template_shingles(
    spark: SparkSession, templates: Sequence[Template], min_containment: float
) -> DataFrame:
    """Compute each template's distinct shingles, minimum overlap for a match, and window stride.

    The stride is at least the template length and each window spans two strides, so a notice always
    fits entirely within some window.
    """
    if not templates or any(template.terms not in TERMS for template in templates):
        raise ValueError(f"Give at least one template, each with terms among {TERMS}")
    template_array = from_json(
        lit(
            json.dumps(
                [
                    {"template": n, **template._asdict()}
                    for n, template in enumerate(templates)
                ]
            )
        ),
        "array<struct<template:int, license:string, terms:string, text:string>>",
    )
    templates_df = (
        spark.range(0, 1, 1, 1)
        .select(inline(template_array))
        .withColumn("all", _hash_shingles("text"))
    )
    distinct_shingles = array_distinct("all")
    return materialize(
        templates_df.select(
            "template",
            "license",
            "terms",
            distinct_shingles.alias("wanted"),
            ceil(size(distinct_shingles) * min_containment - 1e-9).alias("needed"),
            F.pow(2, ceil(log2(size("all")))).cast("int").alias("stride"),
        )
    )


def _collect_window_specs(template_shingles: DataFrame) -> list[Row]:
    """Collect each stride's template shingles and the minimum overlap and similarity of a match."""
    union_size = 2 * col("stride") + size("wanted") - col("needed")
    specs_df = template_shingles.groupBy("stride").agg(
        array_distinct(flatten(collect_list("wanted"))).alias("shingles"),
        F.min("needed").alias("needed"),
        F.min(col("needed") / union_size).alias("similarity"),
    )
    specs = specs_df.collect()
    if any(spec.stride is None for spec in specs):
        raise ValueError(f"A template needs at least {SHINGLE_WORDS} words")
    return specs


def _build_candidate_windows(docs: DataFrame, specs: Sequence[Row]) -> DataFrame:
    """Return the ``stride``, ``start`` and shingles of every window that could match a template.

    A window with too few shingles from all templates combined cannot match any single one, so it
    is pruned before its MinHash signature is computed.
    """

    def build_in_predicate(shingles: Sequence[int]) -> str:
        return f"shingle -> shingle IN ({', '.join(f'{value}L' for value in shingles)})"

    def build_windows(spec: Row) -> Column:
        window_sql = f"slice(shingles, start + 1, {2 * spec.stride})"
        starts = expr(
            f"""filter(sequence(0, size(shingles) - 1, {spec.stride}),
                start -> size(filter({window_sql}, {build_in_predicate(spec.shingles)})) >= {spec.needed})"""
        )
        return transform(
            starts,
            lambda start: struct(
                lit(spec.stride).alias("stride"),
                start.alias("start"),
                F.slice("shingles", start + 1, 2 * spec.stride).alias("window"),
            ),
        )

    known_shingles = sorted({shingle for spec in specs for shingle in spec.shingles})
    has_known_shingle = expr(f"exists(shingles, {build_in_predicate(known_shingles)})")
    all_windows = when(has_known_shingle, concat(*map(build_windows, specs)))
    # Explode a one-element array so Spark does not inline the expression into the lambdas above.
    doc_shingles = docs.select(
        "doc_id", explode(array(_hash_shingles("text"))).alias("shingles")
    )
    return doc_shingles.select("doc_id", inline(all_windows))


def _deduplicate_overlapping_notices(notices: Column) -> Column:
    """Drop notices that overlap another notice with higher containment."""

    def supersedes(other: Column, notice: Column) -> Column:
        return (
            (other["containment"] > notice["containment"])
            & (other["first_word"] <= notice["last_word"])
            & (other["last_word"] >= notice["first_word"])
        )

    return F.filter(
        notices,
        lambda notice: (notice["containment"] == 1)
        | ~exists(notices, lambda other: supersedes(other, notice)),
    )
