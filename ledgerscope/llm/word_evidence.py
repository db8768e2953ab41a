"""Word-level evidence for binary text classification, from smoothed odds ratios of hashed features.

The positive class is texts with a given defect. A word's features are the word itself and its
character n-grams, so rare or unseen words share features with similarly spelled ones. Features are
never pruned: smoothing just keeps the odds ratio of a rare feature close to 1.
"""

from collections.abc import Iterator

import numpy as np

from ledgerscope.llm.arrays import SPLITMIX_GAMMA, explode_indices, list_sums, mix64
from ledgerscope.llm.words import WordBatch

_HASH_BITS = 20
NUM_HASH_BUCKETS = 1 << _HASH_BITS

_NGRAM_BYTE_LENGTHS = range(4, 9)
# Pseudocount added to each feature, split between the classes in proportion to their total counts.
_PRIOR_COUNT = 8
_TOP_K_WORDS = 3


def iter_hashed_features(words: WordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of text indices and hash buckets for the features of each text's unique words."""
    text_indices = np.repeat(np.arange(len(words.counts)), words.counts)
    unique_indices = np.unique(
        words.hashes + text_indices.view(np.uint64) * SPLITMIX_GAMMA, return_index=True
    )[1]
    unique_indices.sort()
    text_indices = text_indices[unique_indices]
    for word_indices, buckets in _parts(words, unique_indices):
        yield text_indices[word_indices], buckets


def compute_odds_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute each bucket's smoothed odds ratio from its negative and positive class counts."""
    negative_counts, positive_counts = counts
    positive_rate = (positive_counts.sum() + 1) / (counts.sum() + 2)
    positive_evidence = 1 + positive_counts / (_PRIOR_COUNT * positive_rate)
    negative_evidence = 1 + negative_counts / (_PRIOR_COUNT * (1 - positive_rate))
    return (positive_evidence / negative_evidence).astype(np.float32)


def compute_word_log_odds(words: WordBatch, ratios: np.ndarray) -> list[np.ndarray]:
    """Compute each text's top-k and mean word log odds, for each row of ``ratios``.

    The top-k values are separate so that a few toxic words are not diluted in a long text.
    """
    _, unique_indices, inverse = np.unique(
        words.hashes, return_index=True, return_inverse=True
    )
    sums, feature_counts = np.zeros((len(ratios), len(unique_indices))), np.zeros(
        len(unique_indices)
    )
    for word_indices, buckets in _parts(words, unique_indices):
        feature_counts += np.bincount(word_indices, minlength=len(unique_indices))
        for total, bucket_ratios in zip(sums, ratios, strict=True):
            total += np.bincount(
                word_indices, bucket_ratios[buckets], len(unique_indices)
            )
    return [
        _pool_log_odds(log_odds[inverse], words)
        for log_odds in np.log(sums / feature_counts)
    ]


def _pool_log_odds(log_odds: np.ndarray, words: WordBatch) -> np.ndarray:
    for text_log_odds in np.split(log_odds, words.offsets[1:-1]):
        text_log_odds.sort()
    ranks = np.arange(1, _TOP_K_WORDS + 1)
    top_indices = np.where(
        ranks <= words.counts[:, None], words.offsets[1:, None] - ranks, -1
    )
    mean = list_sums(log_odds, words.offsets) / np.maximum(words.counts, 1)
    return np.column_stack([np.append(log_odds, 0)[top_indices], mean])


def _parts(
    words: WordBatch, selected: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices into ``selected`` and hash buckets, for whole words and each n-gram size."""

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)

    yield np.arange(len(selected)), to_buckets(words.hashes[selected])
    # Pad each word with spaces to distinguish prefixes and suffixes from interior n-grams.
    lengths = words.stops[selected] - words.starts[selected] + 2
    word_indices, positions = explode_indices(lengths)
    remaining = lengths[word_indices] - positions
    padded = words.data[words.starts[selected][word_indices] + positions - 1]
    padded[(positions == 0) | (remaining == 1)] = ord(" ")
    uint64_windows = np.ndarray(
        len(padded), "<u8", padded.tobytes() + bytes(8), strides=(1,)
    )
    for size in _NGRAM_BYTE_LENGTHS:
        starts = np.flatnonzero(remaining >= size)
        yield word_indices[starts], to_buckets(
            mix64(uint64_windows[starts] & np.uint64((1 << 8 * size) - 1))
        )
