"""Tests for vectorized word splitting, shingling and batching of texts into blocks."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerscope.llm.blocks import map_blocks
from ledgerscope.llm.words import split_normalized_words, split_words
from tests.compare import rows_of
from tests.llm.corpus import documents

TEXTS = st.lists(st.text("aaaaab\x00é \n", max_size=60), min_size=1, max_size=6)


def assert_one_to_one(values: list, hashes: list) -> None:
    assert (
        len(set(values))
        == len(set(hashes))
        == len(set(zip(values, hashes, strict=True)))
    )


@given(TEXTS)
@settings(deadline=None)
def test_words_and_shingles_map_one_to_one_to_hashes(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    word_lists = [text.encode().split() for text in texts]
    assert words.counts.tolist() == list(map(len, word_lists))
    assert_one_to_one(sum(word_lists, []), words.hashes.tolist())
    shingles = [
        tuple(w[i : i + 3]) for w in word_lists for i in range(max(len(w) - 2, 1))
    ]
    assert_one_to_one(shingles, words.shingles(3)[0].tolist())


def test_normalized_words_ignore_case_and_punctuation():
    left, right = (
        split_normalized_words(pa.array([text]))
        for text in ("«Straße» — ÉTÉ’s!", "STRASSE été s")
    )
    assert left.hashes.tolist() == right.hashes.tolist()


def test_map_blocks_limits_block_size_and_preserves_row_alignment():
    def get_sizes(texts):
        sizes = [[len(text), len(texts)] for text in texts.to_pylist()]
        return pa.array(sizes, pa.list_(pa.int32()))

    docs = documents(enumerate([None, "x" * 9000, *["y" * 1000] * 20])).coalesce(1)
    sizes_df = docs.select(
        "doc_id", map_blocks(get_sizes, "array<int>", "text", block_bytes=4000)
    )
    lengths, block_sizes = zip(*[value for _, value in rows_of(sizes_df)], strict=True)
    assert lengths == (0, 9000, *[1000] * 20)
    assert max(block_sizes) == 4
