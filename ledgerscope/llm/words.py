"""Vectorized splitting of a block of texts into arrays of word offsets and hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerscope.llm.arrays import (
    SPLITMIX_GAMMA,
    explode_indices,
    list_sums,
    lengths_to_offsets,
    mix64,
    text_bytes,
)

_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_LETTER_OR_DIGIT = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordBatch:
    """The words of multiple texts in flat arrays. The words of text ``i`` start at ``offsets[i]``.

    ``data`` holds the bytes of the texts, each starting at its ``text_starts`` entry and followed
    by a space. ``starts`` and ``stops`` are the byte offsets of the words in ``data``.
    """

    data: np.ndarray
    text_starts: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles and each text's offset into them.

        A text with fewer words, including an empty one, gets one shingle covering the whole text.
        """
        counts = self.counts
        text_indices = np.repeat(np.arange(len(counts)), counts)
        padded_hashes = np.zeros(len(text_indices) + width * len(counts), np.uint64)
        padded_hashes[np.arange(len(text_indices)) + width * text_indices] = self.hashes
        window_hashes = np.zeros(len(padded_hashes) - width + 1, np.uint64)
        for shift in range(width):
            window_hashes *= SPLITMIX_GAMMA
            window_hashes += padded_hashes[shift : shift + len(window_hashes)]
        shingle_counts = np.maximum(counts - width + 1, 1)
        text_indices, positions = explode_indices(shingle_counts)
        return mix64(
            window_hashes[self.offsets[text_indices] + width * text_indices + positions]
        ), lengths_to_offsets(shingle_counts)


def split_words(texts: pa.StringArray) -> WordBatch:
    """Split texts into words on ASCII whitespace."""
    raw, text_starts = _to_padded_bytes(texts)
    return _build_word_batch(
        raw, text_starts, np.frombuffer(raw.translate(_NOT_SPACE), bool)
    )


def split_normalized_words(texts: pa.StringArray) -> WordBatch:
    """Split texts into lowercase words, treating punctuation and symbols as whitespace."""
    raw, text_starts = _to_padded_bytes(pc.utf8_lower(texts))
    raw = raw.replace("ß".encode(), b"ss")
    data = np.frombuffer(raw, np.uint8)
    in_word = np.frombuffer(raw.translate(_LETTER_OR_DIGIT), bool).copy()
    # UTF-8 lead bytes and sequence lengths for U+0080 to U+00BF and U+2000 to U+2FFF, which
    # contain the typographic spaces, quotes, dashes and symbols.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    return _build_word_batch(raw, text_starts, in_word)


def _to_padded_bytes(texts: pa.StringArray) -> tuple[bytes, np.ndarray]:
    data, offsets = text_bytes(pc.binary_join_element_wise(texts, "", " "))
    return b"".join([b" ", data.data, b" " * 8]), offsets + 1


def _build_word_batch(
    raw: bytes, text_starts: np.ndarray, in_word: np.ndarray
) -> WordBatch:
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[0::2] + 1
    stops = boundaries[1::2] + 1
    offsets = np.searchsorted(starts, text_starts)
    hashes = _hash_spans(raw, starts, stops - starts)
    return WordBatch(
        np.frombuffer(raw, np.uint8), text_starts, offsets, starts, stops, hashes
    )


def _hash_spans(raw: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span in 8-byte chunks."""
    uint64_windows = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))
    hashes = uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes += lengths.view(np.uint64) * SPLITMIX_GAMMA
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) // 8
    span_indices, positions = explode_indices(extra_chunk_counts)
    span_indices = long_spans[span_indices]
    byte_offsets = 8 * positions + 8
    chunks = (
        uint64_windows[starts[span_indices] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - byte_offsets, 8)]
    )
    chunks = mix64(chunks + byte_offsets.view(np.uint64) * SPLITMIX_GAMMA)
    hashes[long_spans] += list_sums(chunks, lengths_to_offsets(extra_chunk_counts))
    return mix64(hashes)
