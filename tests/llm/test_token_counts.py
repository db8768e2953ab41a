"""Tests for prefix token counts against a reference that encodes each prefix separately."""

from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from ledgerscope.llm import token_counts, tokenizing
from ledgerscope.llm.tables import COUNTING_TOKENIZER, PACKING_TOKENIZER
from ledgerscope.llm.tokenizing import Encoder, tokenizer_path
from tests.compare import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

NON_SEPARATORS = [
    *"aA1'sl=-é\u0301Σ你，🙂",
    "<|endoftext|>",
    "'ll",
    "tion",
    "aaaaaaaa",
    "========",
]
SEPARATORS = [*" \n\t.!#\u00a0\u2003\x85\x1c", "  ", " the", "\n" * 9]
TEXTS = st.one_of(
    st.lists(st.sampled_from(fragments), max_size=50).map("".join)
    for fragments in (NON_SEPARATORS, NON_SEPARATORS + SEPARATORS)
)


@cache
def loaded(name: str) -> tuple[Tokenizer, Encoder]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return tokenizer, Encoder(tokenizer.to_str())


def encode_token_ids(text: str | None, name: str = COUNTING_TOKENIZER) -> list[int]:
    return loaded(name)[0].encode(text or "", add_special_tokens=False).ids


def counts_of(text: str | None) -> list[int]:
    return [len(encode_token_ids(text[: end + 1])) for end in range(len(text or ""))]


@given(st.lists(TEXTS, min_size=1, max_size=3))
@settings(deadline=None, max_examples=150)
def test_token_ids_and_prefix_counts_match_tokenizer(texts):
    for name in (COUNTING_TOKENIZER, PACKING_TOKENIZER):
        actual = loaded(name)[1].token_ids(pa.array(texts))
        assert actual.to_pylist() == [encode_token_ids(text, name) for text in texts]
    counts = loaded(COUNTING_TOKENIZER)[1].prefix_counts(pa.array(texts))
    assert counts.to_pylist() == list(map(counts_of, texts))


def test_prefix_counts_are_correct_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 500)
    encoder = Encoder(loaded(COUNTING_TOKENIZER)[0].to_str())
    for text in (generate_text(1, 60), generate_text(2, 60), generate_text(1, 60)):
        assert encoder.prefix_counts(pa.array([text])).to_pylist() == [counts_of(text)]


def test_derives_token_counts_and_truncation_from_prefix_counts():
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "🙂", generate_text(1, 40)]),
        (3, "one"),
        (None, "no id"),
    ]
    docs = with_clashing_columns(documents(rows))
    counts_df = token_counts.add_prefix_token_counts(
        docs, tokenizer_path(COUNTING_TOKENIZER)
    )
    assert counts_df.columns == [*docs.columns, "prefix_tokens"]
    for budget in (1, 20):
        count_exprs = token_counts.total_tokens(), token_counts.tokens_in_prefix(7)
        result_df = counts_df.select(
            "text", *count_exprs, token_counts.truncated_text(budget)
        )
        for text, total, prefix_count, truncated in result_df.collect():
            valid_lengths = [
                end
                for end, count in enumerate([0, *counts_of(text)])
                if count <= budget
            ]
            assert (total, prefix_count) == (
                len(encode_token_ids(text)),
                len(encode_token_ids(text and text[:7])),
            )
            assert truncated == (text and text[: valid_lengths[-1]])


def test_counts_long_texts_and_words_without_truncation():
    long_texts = [
        generate_text(1, 50_000),
        "ab" * 50_000,
        generate_text(2, 500).replace(" ", ""),
    ]
    for texts, expected in (
        (long_texts, [len(encode_token_ids(text)) for text in long_texts]),
        ([], []),
    ):
        path = tokenizer_path(COUNTING_TOKENIZER)
        counts_df = token_counts.add_prefix_token_counts(
            documents(enumerate(texts)), path
        )
        totals = rows_of(counts_df.select("doc_id", token_counts.total_tokens()))
        assert totals == list(enumerate(expected))


def test_rejects_position_dependent_tokenizer():
    tokenizer = Tokenizer.from_file(tokenizer_path(COUNTING_TOKENIZER))
    tokenizer.normalizer = normalizers.Prepend("x")
    with pytest.raises(ValueError, match="must split"):
        Encoder(tokenizer.to_str())
