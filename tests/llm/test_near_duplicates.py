"""Tests for BagMinHash and near-duplicate clustering against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ledgerscope.llm import near_duplicates
from ledgerscope.llm.bag_minhash import Bags, compute_signatures
from ledgerscope.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tests.builders import settings
from tests.compare import sorted_column_values, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    replace_words,
    with_clashing_columns,
)


def brute_force_clusters(texts: list[str | None]) -> list[tuple]:
    word_lists = [(text or "").lower().encode().split() for text in texts]
    bags = [
        Counter(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1)))
        for w in word_lists
    ]
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 5 * (bags[a] & bags[b]).total() >= 4 * (bags[a] | bags[b]).total():
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return list(enumerate(cluster_ids))


@pytest.mark.parametrize(
    ("left", "right"),
    [([1] * 50, [1] * 40 + [2] * 10), ([3], [4]), ([1, 700, 90], [5, 1000, 33])],
)
def test_signature_match_rate_estimates_weighted_jaccard(left, right):
    elements = np.random.default_rng(1).integers(
        1 << 63, size=len(left), dtype=np.uint64
    )
    bags = Bags(np.tile(elements, 2), np.array(left + right), len(left) * np.arange(3))
    left_signature, right_signature = compute_signatures(bags, 20_000)
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert np.mean(left_signature == right_signature) == pytest.approx(
        similarity, abs=0.012
    )


def test_signatures_are_independent_of_batching():
    texts = ["", "word " * 900, generate_text(1, 30), generate_text(2, 40_000)]
    batched = compute_signatures(Bags.of_shingles(pa.array(texts), 5), 120)
    unbatched = [
        compute_signatures(Bags.of_shingles(pa.array([text]), 5), 120)[0]
        for text in texts
    ]
    assert np.array_equal(batched, unbatched)


def test_clusters_match_brute_force(as_if_large):
    rng = Random(1)
    words = generate_text(1, 400).split()
    passage = generate_text(2, 100)
    texts = [
        *EDGE_CASE_TEXTS,
        *[" ".join(words[start : start + 100]) for start in range(0, 300, 10)],
        *[
            replace_words(generate_text(3, 150), rng.randint(1, 5), seed)
            for seed in range(40)
        ],
        *[
            f"{passage} {generate_text(seed, rng.randint(5, 45))}"
            for seed in range(100, 140)
        ],
        *["spam " * repeats for repeats in (44, 54, 69)],
        *[
            generate_text(4, 20),
            generate_text(4, 20).upper().replace(" ", "\n"),
            "TWO words",
        ],
    ]
    rng.shuffle(texts)
    with settings({"spark.sql.shuffle.partitions": 3}):
        actual = rows_of(near_duplicate_classes(documents(enumerate(texts))))
    assert actual == brute_force_clusters(texts)


def test_candidate_pair_count_is_bounded_for_large_groups(monkeypatch):
    pair_counts = []
    original_verified = near_duplicates._verified

    def verified_spy(pairs, *args):
        pair_counts.append(pairs.select("doc_id", "other").distinct().count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verified_spy)
    similar_texts = [
        replace_words(generate_text(1, 150), 1, seed) for seed in range(600)
    ]
    shared_prefix_texts = [
        f"{generate_text(2, 100)} {generate_text(seed, 20)}"
        for seed in range(1000, 1600)
    ]
    docs = documents(
        enumerate([generate_text(3, 50)] * 600 + similar_texts + shared_prefix_texts)
    )
    cluster_ids = sorted_column_values(near_duplicate_classes(docs), "class_id")
    assert cluster_ids == [0] * 600 + [600] * 600 + list(range(1200, 1800))
    assert sum(pair_counts) < 10 * 1800


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns():
    long_text = generate_text(1, 40_000)
    rows = [(1, long_text), (2, replace_words(long_text, 9, 1)), (3, None), (4, "")]
    rows += [(5, "x"), (None, "x")] * 2
    docs = with_clashing_columns(documents(rows))
    deduped_df = drop_near_duplicates(docs)
    assert (deduped_df.columns, sorted_column_values(deduped_df, "doc_id")) == (
        docs.columns,
        [None, None, 1, 3, 5],
    )
    assert drop_near_duplicates(documents([])).isEmpty()
