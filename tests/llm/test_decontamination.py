"""Tests for benchmark decontamination, using synthetic items and a reference edit distance."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerscope.llm.benchmark_index import BenchmarkIndex
from ledgerscope.llm.decontamination import drop_contaminated, find_benchmark_copies
from ledgerscope.llm.edit_embedding import Walk, find_closest_match
from ledgerscope.llm.tables import TABLES
from tests.builders import create_df
from tests.compare import sorted_column_values, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

BENCHMARK_ITEMS = [
    generate_text(-length, length) for length in (5, 8, 14, 20, 26, 40, 64, 65, 200)
]


def distance(pattern: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (token != pattern_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(item: str, num_edits: int, random: Random) -> str:
    words = item.split()
    for _ in range(num_edits):
        position = random.randrange(len(words))
        words[position : position + 1] = random.choice(
            [[], ["other"], ["other", words[position]]]
        )
    return " ".join(words)


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    edits, end = find_closest_match(pattern, text)
    assert edits == distance(pattern, text) == distance(pattern, text[:end])


def test_shifted_string_embeds_close_to_original():
    rng = np.random.default_rng(1)
    original, unrelated = rng.integers(1, 1 << 32, (2, 60), dtype=np.uint32)
    strings = np.array([original, np.roll(original, 1), unrelated])
    embeddings = np.concatenate([Walk.draw(rng, 60).embed(strings) for _ in range(50)])
    _, shifted_similarity, unrelated_similarity = (
        embeddings == embeddings[:, :1]
    ).mean(axis=0)
    assert shifted_similarity > 0.7 and unrelated_similarity < 0.05


def test_matches_only_copies_within_edit_distance_threshold():
    random, cases = Random(1), []
    for item_id, item in list(enumerate(BENCHMARK_ITEMS)) * 30:
        max_edits = int(0.15 * len(item.split()) + 1e-9)
        edited_item = apply_random_edits(
            item, max_edits + random.choice([0, 0, 0, 2]), random
        )
        prefix, suffix = (
            generate_text(random.randrange(1000, 10**9), random.choice([0, 9]))
            for _ in "12"
        )
        text = f"{prefix} {edited_item.upper()} {suffix}"
        edits = distance(*[re.findall(r"\w+", value.lower()) for value in (item, text)])
        cases.append((text, [(item_id, edits)] if edits <= max_edits else []))
    index = BenchmarkIndex(pa.array(BENCHMARK_ITEMS), 0.15, 0.99, 5)
    results = index.search(pa.array([text for text, _ in cases]))
    assert results == [index.search(pa.array([text]))[0] for text, _ in cases]
    results = [
        [(match["item"], match["edits"]) for match in matches] for matches in results
    ]
    assert all(
        matches in ([], expected)
        for matches, (_, expected) in zip(results, cases, strict=True)
    )
    assert (
        sum(map(len, results))
        >= 0.98 * sum(len(expected) for _, expected in cases)
        > 150
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 2000])
def test_handles_edge_case_documents_and_items_regardless_of_sharding(shard_bytes):
    items = [
        *enumerate(BENCHMARK_ITEMS),
        (20, BENCHMARK_ITEMS[3]),
        (21, None),
        (22, ""),
        (23, "one"),
        (None, BENCHMARK_ITEMS[0]),
    ]
    contaminated_rows = [
        (50, f"{generate_text(1000, 40_000)} {BENCHMARK_ITEMS[3]}"),
        *[(51, BENCHMARK_ITEMS[8])] * 2,
        (None, BENCHMARK_ITEMS[0]),
    ]
    docs_df = with_clashing_columns(
        documents([*enumerate(EDGE_CASE_TEXTS), *contaminated_rows])
    )
    matches_df = find_benchmark_copies(
        docs_df, create_df(TABLES["benchmark"], items), shard_bytes=shard_bytes
    )
    assert rows_of(matches_df) == [
        (None, None, 0, 5),
        (None, 0, 0, 5),
        (3, 23, 0, 1),
        (50, 3, 0, 40_020),
        (50, 20, 0, 40_020),
        (51, 8, 0, 200),
        (51, 8, 0, 200),
    ]


def test_matches_long_items_by_excerpt_and_short_items_by_whole_line():
    words = BENCHMARK_ITEMS[8].split()
    texts = [
        " ".join(words[:160]),
        f"{generate_text(1000, 300)} {' '.join([*words[100:120], 'other', *words[121:150]])}",
        " ".join(words[:30]),
        "Name the\ncapital",
        "Quiz:\r\nNAME THE CAPITAL!\r\nname the capital",
        "Please name the capital\nname the\ncapital\nthe capital name",
    ]
    items = [
        (1, BENCHMARK_ITEMS[8]),
        (2, "Name the capital."),
        (3, "name the capital"),
        (4, "?"),
    ]
    matches_df = find_benchmark_copies(
        documents(enumerate(texts)), create_df(TABLES["benchmark"], items)
    )
    assert rows_of(matches_df) == [
        (0, 1, 40, 160),
        (
            1,
            1,
            distance(
                *[re.findall(r"\w+", text) for text in (BENCHMARK_ITEMS[8], texts[1])]
            ),
            350,
        ),
        (3, 2, 0, 3),
        (3, 3, 0, 3),
        (4, 2, 0, 4),
        (4, 3, 0, 4),
    ]


def test_shuffle_join_distinguishes_rows_with_null_ids(as_if_large):
    docs_df = documents([(None, BENCHMARK_ITEMS[2]), (None, "clean"), (None, None)])
    clean_df = drop_contaminated(
        docs_df, create_df(TABLES["benchmark"], [(1, BENCHMARK_ITEMS[2])])
    )
    assert rows_of(clean_df, "doc_id", "text") == [(None, None), (None, "clean")]


def test_drops_only_contaminated_documents():
    benchmark_df = create_df(TABLES["benchmark"], enumerate(BENCHMARK_ITEMS))
    docs_df = with_clashing_columns(
        documents(enumerate([BENCHMARK_ITEMS[2], generate_text(1000, 300), None]))
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert (clean_df.columns, sorted_column_values(clean_df, "doc_id")) == (
        docs_df.columns,
        [1, 2],
    )
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 3
    assert drop_contaminated(docs_df.limit(0), benchmark_df).isEmpty()
