"""Tests for best-fit packing: exact round trips and comparison with the sequential algorithm."""

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerscope.llm import packing
from ledgerscope.llm.packing import best_fit, build_sequences, pack_documents
from ledgerscope.llm.tables import PACKING_TOKENIZER
from ledgerscope.llm.tokenizing import tokenizer_path
from tests.builders import create_df, settings
from tests.compare import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)


def validate_and_count_sequences(packed_df, capacity: int) -> int:
    """Assert that sequences are contiguous from offset 0 and within capacity; return their count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in rows_of(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def sequential_best_fit(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        i = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(i) if i < len(free_space) else capacity) - length,
        )
    return len(free_space)


def pieces(lengths: list[int]):
    return create_df("id int, length bigint", enumerate(lengths))


def test_packed_sequences_round_trip_all_documents():
    path = tokenizer_path(PACKING_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_text(1, 5000)])
    )
    rows += [rows[4], (None, "no id")]
    docs = with_clashing_columns(documents(rows))
    packed_df = pack_documents(docs, path, capacity=64)
    validate_and_count_sequences(packed_df, 64)

    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, i // 64, i, ids[i : i + 64]) for i in range(0, len(ids), 64)
        ]
    sequences = dict(
        rows_of(build_sequences(docs, packed_df, path, 64), "sequence_id", "ids")
    )
    actual = []
    for row in packed_df.collect():
        ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        actual.append((row.doc_id, row.piece, row.start, ids))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_packing_efficiency_is_close_to_sequential_best_fit():
    rng = Random(1)
    lengths = [min(int(rng.lognormvariate(4.5, 1)) + 1, 512) for _ in range(3000)]
    num_sequences = validate_and_count_sequences(best_fit(pieces(lengths), 512), 512)
    assert num_sequences <= 1.005 * sequential_best_fit(lengths, 512)


@pytest.mark.parametrize(
    ("lengths", "fewest"), [([1] * 5000, 50), ([34] * 99, 50), ([60, 40] * 9, 9)]
)
def test_equal_length_pieces_are_packed_optimally(lengths, fewest):
    assert validate_and_count_sequences(best_fit(pieces(lengths), 100), 100) == fewest


def test_single_small_piece_does_not_inflate_slot_count(monkeypatch):
    slot_counts, original_match = [], packing._match

    def match_spy(pending_df, slots_df):
        slot_counts.append(slots_df.count())
        return original_match(pending_df, slots_df)

    monkeypatch.setattr(packing, "_match", match_spy)
    assert (
        validate_and_count_sequences(best_fit(pieces([2049] * 20 + [1]), 4096), 4096)
        == 20
    )
    assert slot_counts == [20, 20]


def test_layout_is_independent_of_partitioning():
    pieces_df = pieces([7] * 40 + [3, 5, 9, 12] * 15)
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        repartitioned_layout = rows_of(best_fit(pieces_df.repartition(5), 16))
    assert repartitioned_layout == rows_of(best_fit(pieces_df.coalesce(1), 16))


def test_handles_empty_input_and_rejects_oversized_piece():
    assert pack_documents(documents([]), tokenizer_path(PACKING_TOKENIZER)).isEmpty()
    with pytest.raises(ValueError, match="from 1 to 8"):
        best_fit(pieces([9]), 8)
