"""Content-defined chunking with a gear rolling hash.

Cut points are the word ends whose hash is a local minimum. They depend only on nearby text, so a
passage is chunked the same way regardless of its position or the preceding content. Passages with
too few cut points, such as a single repeated word, fall back to sliding word windows.
"""

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

from ledgerscope.llm.arrays import (
    SPLITMIX_GAMMA,
    to_list_array,
    to_struct_array,
    explode_indices,
    list_sums,
    mix64,
)
from ledgerscope.llm.words import WordBatch, split_words

CHUNKS_TYPE = "array<struct<digest:bigint, start:int, length:int>>"
CHUNKED_TYPE = f"struct<chunks:{CHUNKS_TYPE}, windows:{CHUNKS_TYPE}>"

# The hash width in bits, which is also the number of trailing bytes the hash depends on.
_HASH_BITS = 16
_MAX_HASH = np.iinfo(np.uint16).max
# Gear lookup table: a random value per byte, with all whitespace sharing the same value.
_GEAR = mix64(np.arange(1, 257, dtype=np.uint64) * SPLITMIX_GAMMA).astype(np.uint16)
_GEAR[list(b"\t\n\v\f\r")] = _GEAR[ord(" ")]


def chunk_texts(texts: pa.StringArray, width: int, margin_bytes: int) -> pa.StructArray:
    """Return each text's ``chunks`` and the ``width``-word ``windows`` not covered by chunks.

    Both have a ``digest`` plus a ``start`` and ``length`` in bytes. Chunks average ``width / 5``
    words, and fragments up to half that size at either end of a text are dropped. Every span of
    ``width`` words is either emitted as a window or contains the same complete chunks wherever it
    occurs, with fewer than ``margin_bytes`` bytes remaining on either side.
    """
    words = split_words(texts)
    radius = max(width // 10, 1)
    text_idx = np.repeat(np.arange(len(texts)), words.counts)
    is_cut = _is_local_minimum(gear_hashes(words, text_idx), text_idx, radius)
    uncovered = _find_uncovered_windows(
        words, np.flatnonzero(is_cut), width, radius, margin_bytes
    )
    uncovered = uncovered[text_idx[uncovered] == text_idx[uncovered + width - 1]]
    return to_struct_array(
        chunks=_split_into_chunks(words, is_cut, radius),
        windows=_build_windows(words, uncovered, width),
    )


def get_overlapping_windows(
    texts: pa.StringArray, ranges: Sequence[list[tuple]], width: int
) -> pa.ListArray:
    """Return each text's ``width``-word windows that overlap its byte ranges, as chunk structs."""
    words = split_words(texts)
    text_idx = np.repeat(np.arange(len(texts)), list(map(len, ranges)))
    bounds = np.array(list(chain.from_iterable(ranges)), np.int64).reshape(-1, 2)
    starts, stops = np.searchsorted(
        words.starts, bounds.T + words.text_starts[text_idx]
    )
    starts = np.maximum(starts - width + 1, words.offsets[text_idx])
    stops = np.minimum(stops, words.offsets[text_idx + 1] - width + 1)
    range_idx, positions = explode_indices(np.maximum(stops - starts, 0))
    return _build_windows(words, np.unique(starts[range_idx] + positions), width)


def gear_hashes(words: WordBatch, text_idx: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` at each word end, resetting for each text.

    The recurrence is unrolled by doubling the number of bytes that each position covers.
    """
    rolling = _GEAR.take(words.data)
    window_bytes = 1
    while window_bytes < _HASH_BITS:
        rolling[window_bytes:] += rolling[:-window_bytes] << window_bytes
        window_bytes *= 2
    hashes = rolling[words.stops - 1]
    relative_stops = words.stops - words.text_starts[text_idx]
    leading_words = np.flatnonzero(relative_stops < _HASH_BITS)
    carryover = rolling[words.text_starts[text_idx[leading_words]] - 1]
    hashes[leading_words] -= carryover << relative_stops[leading_words].astype(
        np.uint16
    )
    return hashes


def _split_into_chunks(
    words: WordBatch, is_cut: np.ndarray, radius: int
) -> pa.ListArray:
    """Split at cut points and text boundaries, keeping chunks longer than ``radius`` words."""
    is_boundary = np.append(True, is_cut)
    is_boundary[words.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    first_words = boundaries[:-1]
    word_counts = np.diff(boundaries)

    positions = np.arange(len(is_cut)) - np.repeat(first_words, word_counts)
    lengths = words.stops[boundaries[1:] - 1] - words.starts[first_words]
    digests = list_sums(
        mix64(words.hashes + positions.view(np.uint64) * SPLITMIX_GAMMA), boundaries
    )
    digests += lengths.view(np.uint64)

    keep_mask = word_counts > radius
    return _to_chunk_lists(
        words, first_words[keep_mask], lengths[keep_mask], digests[keep_mask]
    )


def _build_windows(
    words: WordBatch, first_words: np.ndarray, width: int
) -> pa.ListArray:
    """Build chunk structs for the ``width``-word windows starting at ``first_words``."""
    digests = np.zeros(len(first_words), np.uint64)
    for offset in range(width):
        digests = digests * SPLITMIX_GAMMA + words.hashes[first_words + offset]
    lengths = words.stops[first_words + width - 1] - words.starts[first_words]
    return _to_chunk_lists(words, first_words, lengths, digests)


def _find_uncovered_windows(
    words: WordBatch, cuts: np.ndarray, width: int, radius: int, margin_bytes: int
) -> np.ndarray:
    """Return the first word index of each window that is not covered by chunks.

    A covered window has two stable cut points, one less than ``margin_bytes`` from each end. A cut
    point is stable if the window contains every input byte of the hashes compared to select it.
    """
    last_words = np.arange(width - 1, len(words.stops))
    first_words = last_words - width + 1
    if len(cuts) < 2:
        return first_words
    starts = words.starts[first_words]
    stops = words.stops[last_words]
    first_full_hash = np.searchsorted(words.stops, starts + _HASH_BITS)
    first_cut = np.searchsorted(cuts, first_full_hash + radius)
    last_cut = np.searchsorted(cuts, last_words - radius, "right") - 1
    head_bytes = (
        words.starts.take(cuts + 1, mode="clip").take(first_cut, mode="clip") - starts
    )
    tail_bytes = stops - words.stops[cuts].take(last_cut, mode="clip")
    return first_words[
        (last_cut <= first_cut)
        | (head_bytes >= margin_bytes)
        | (tail_bytes >= margin_bytes)
    ]


def _to_chunk_lists(
    words: WordBatch, first_words: np.ndarray, lengths: np.ndarray, digests: np.ndarray
) -> pa.ListArray:
    """Group chunks into one list per text. ``first_words`` must be sorted."""
    text_idx = np.searchsorted(words.offsets, first_words, "right") - 1
    chunks = to_struct_array(
        digest=digests.view(np.int64),
        start=(words.starts[first_words] - words.text_starts[text_idx]).astype(
            np.int32
        ),
        length=lengths.astype(np.int32),
    )
    return to_list_array(chunks, np.searchsorted(first_words, words.offsets))


def _is_local_minimum(
    hashes: np.ndarray, text_idx: np.ndarray, radius: int
) -> np.ndarray:
    """Return a mask of local minima within ``radius`` in each text. Ties go to the first value."""
    positions = np.arange(len(hashes)) + radius * text_idx
    padded = np.full(positions.max(initial=0) + 2 * radius + 1, _MAX_HASH, np.uint16)
    padded[positions + radius] = hashes
    centre = padded[radius:-radius]
    is_minimum = np.ones(len(centre), bool)
    for offset in range(1, radius + 1):
        is_minimum &= centre < padded[radius - offset :][: len(centre)]
        is_minimum &= centre <= padded[radius + offset :][: len(centre)]
    return is_minimum[positions]
