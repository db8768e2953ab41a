"""An index for finding approximate matches of benchmark items in a block of texts."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ledgerscope.llm.arrays import (
    SPLITMIX_GAMMA,
    explode_indices,
    list_sums,
    lengths_to_offsets,
    mix64,
)
from ledgerscope.llm.edit_embedding import find_closest_match, walks_for
from ledgerscope.llm.words import WordBatch, split_normalized_words

# The embedding's random walks diverge permanently after many edits, so longer items are indexed as
# equal-length passages of at most this many words. By the pigeonhole principle, at least one
# passage of a match has no more than its proportional share of the edits.
_MAX_PASSAGE_WORDS = 64
_PAIR_SLOTS_PER_WORD = 32
_WINDOWS_PER_LOOKUP = 8192


class BenchmarkIndex:
    """LSH tables of benchmark item embeddings, with one set of tables per edit budget."""

    def __init__(
        self, items: pa.StringArray, max_edit_rate: float, recall: float, min_words: int
    ):
        words = split_normalized_words(items)
        self._hashes = words.hashes
        self._offsets = words.offsets
        self._edits = (words.counts * max_edit_rate + 1e-9).astype(np.int64)
        self._slot_bits = (
            _PAIR_SLOTS_PER_WORD * max(len(words.hashes), 1)
        ).bit_length()
        self._known_pairs = np.zeros(1 << self._slot_bits, bool)
        self._known_pairs[self._pair_slots(words)] = True

        passages_by_edits = defaultdict(list)
        for item in np.flatnonzero(words.counts >= max(min_words, 1)).tolist():
            length = int(words.offsets[item + 1] - words.offsets[item])
            num_passages = -(-length // _MAX_PASSAGE_WORDS)
            for passage_idx in range(num_passages):
                passage = (
                    item,
                    passage_idx * length // num_passages,
                    length // num_passages,
                )
                passages_by_edits[int(self._edits[item]) // num_passages].append(
                    passage
                )
        self._tables = [
            _LshTables(words, *np.array(passages).T, edits, recall)
            for edits, passages in passages_by_edits.items()
        ]

        short_items = np.flatnonzero((words.counts > 0) & (words.counts < min_words))
        digests = _hash_word_spans(
            words, words.offsets[short_items], words.counts[short_items]
        )
        order = np.argsort(digests)
        self._short_digests = digests[order]
        self._short_items = short_items[order]
        self._short_lengths = np.unique(words.counts[short_items])

    def search(self, texts: pa.StringArray, excerpts: bool = False) -> list[list[dict]]:
        """Return each text's best match per ``item``, with its ``edits`` and ``end_word``.

        If ``excerpts`` is true, matching a single passage is sufficient. The edit distance is
        still measured against the whole item, so it includes words missing from the excerpt.
        """
        words = split_normalized_words(texts)
        bigram_cumsum = np.zeros(len(words.hashes) + _MAX_PASSAGE_WORDS + 1, np.int32)
        bigram_cumsum[1 : len(words.hashes)] = self._known_pairs[
            self._pair_slots(words)
        ]
        np.cumsum(bigram_cumsum, out=bigram_cumsum)

        candidates = defaultdict(lambda: defaultdict(set))
        for tables in self._tables:
            for text_idx, item, offset, start in tables.candidates(
                words, bigram_cumsum
            ):
                candidates[text_idx, item][offset].add(start)
        matches: list[list[dict]] = [[] for _ in range(len(texts))]
        for (text_idx, item), starts in sorted(candidates.items()):
            text_hashes = words.hashes[
                words.offsets[text_idx] : words.offsets[text_idx + 1]
            ]
            pattern = self._hashes[
                self._offsets[item] : self._offsets[item + 1]
            ].tolist()
            max_edits = int(self._edits[item])
            item_starts = {
                start - offset for offset in starts for start in starts[offset]
            }
            edits, end = min(
                _compute_edit_distances(pattern, max_edits, text_hashes, item_starts)
            )
            if edits <= max_edits or (
                excerpts and _has_passage(pattern, max_edits, text_hashes, starts)
            ):
                matches[text_idx].append(
                    {"item": item, "edits": edits, "end_word": end}
                )
        for (text_idx, item), end in sorted(self._short_copies(words).items()):
            matches[text_idx].append({"item": item, "edits": 0, "end_word": end})
        return matches

    def _short_copies(self, words: WordBatch) -> dict[tuple[int, int], int]:
        """Map (text, short item) to the end of the first exact full-line or full-text match."""
        if not len(self._short_items):
            return {}
        line_breaks = np.flatnonzero(
            (words.data == ord("\n")) | (words.data == ord("\r"))
        )
        line_offsets = np.union1d(
            words.offsets, np.searchsorted(words.starts, line_breaks)
        )
        first_words = np.concatenate([line_offsets[:-1], words.offsets[:-1]])
        lengths = np.concatenate([np.diff(line_offsets), words.counts])
        has_item_length = np.isin(lengths, self._short_lengths)
        first_words = first_words[has_item_length]
        lengths = lengths[has_item_length]
        hits, digest_idx = _find_matching_keys(
            _hash_word_spans(words, first_words, lengths), self._short_digests
        )
        text_indices = np.searchsorted(words.offsets, first_words[hits], "right") - 1
        ends = first_words[hits] + lengths[hits] - words.offsets[text_indices]
        matches = np.column_stack(
            [text_indices, self._short_items[digest_idx], ends]
        ).tolist()
        return {(text_idx, item): end for text_idx, item, end in reversed(matches)}

    def _pair_slots(self, words: WordBatch) -> np.ndarray:
        bigram_hashes = words.hashes[:-1] * SPLITMIX_GAMMA + words.hashes[1:]
        return (bigram_hashes >> np.uint64(64 - self._slot_bits)).view(np.int64)


class _LshTables:
    """LSH tables for passages that share an edit budget and therefore have similar lengths."""

    def __init__(
        self,
        words: WordBatch,
        items: np.ndarray,
        passage_offsets: np.ndarray,
        lengths: np.ndarray,
        edits: int,
        recall: float,
    ):
        self._items = items
        self._places = passage_offsets
        self._length = int(lengths.min())
        self._pairs_needed = self._length - 1 - 2 * edits
        self._walks = walks_for(self._length, edits, recall)
        keys = self._embed(
            words, words.offsets[items] + passage_offsets, words.offsets[items + 1]
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._passages = (order % len(items)).astype(np.int32)

    def candidates(
        self, words: WordBatch, bigram_cumsum: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield (text index, item, passage offset, window start) for each LSH collision.

        A window starts at every word. Each edit changes at most two bigrams, so windows that share
        too few bigrams with the benchmark cannot match and are pruned before embedding.
        ``bigram_cumsum`` is the running count of bigrams found in the benchmark.
        """
        num_words = len(words.hashes)
        window_bigrams = self._length - 1
        hit_counts = (
            bigram_cumsum[window_bigrams : window_bigrams + num_words]
            - bigram_cumsum[:num_words]
        )
        starts = np.flatnonzero(hit_counts >= self._pairs_needed)
        text_idx = np.searchsorted(words.offsets, starts, "right") - 1
        last_words = np.minimum(
            starts + window_bigrams, words.offsets[text_idx + 1] - 1
        )
        eligible = np.flatnonzero(
            bigram_cumsum[last_words] - bigram_cumsum[starts] >= self._pairs_needed
        )

        for batch_start in range(0, len(eligible), _WINDOWS_PER_LOOKUP):
            batch = eligible[batch_start : batch_start + _WINDOWS_PER_LOOKUP]
            keys = self._embed(words, starts[batch], words.offsets[text_idx[batch] + 1])
            windows, passages = self._collisions(keys, len(batch))
            windows = batch[windows]
            relative_starts = starts[windows] - words.offsets[text_idx[windows]]
            columns = (
                text_idx[windows],
                self._items[passages],
                self._places[passages],
                relative_starts,
            )
            yield from zip(*[column.tolist() for column in columns], strict=True)

    def _embed(
        self, words: WordBatch, starts: np.ndarray, text_ends: np.ndarray
    ) -> np.ndarray:
        """Return the LSH keys of the windows at ``starts``, concatenated in table order."""
        word_idx = starts[:, None] + np.arange(self._length)
        symbols = words.hashes.take(word_idx, mode="clip").astype(np.uint32)
        symbols[word_idx >= text_ends[:, None]] = 0
        return np.concatenate([walk.keys(symbols).ravel() for walk in self._walks])

    def _collisions(
        self, keys: np.ndarray, window_count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (window, passage) pairs that share a key."""
        hits, key_idx = _find_matching_keys(keys, self._keys)
        pairs = hits % window_count * len(self._items) + self._passages[key_idx]
        return np.divmod(np.unique(pairs), len(self._items))


def _has_passage(
    item: list[int], max_edits: int, text: np.ndarray, starts: dict[int, set]
) -> bool:
    """Check whether any candidate passage of a long item matches within its own edit budget."""
    num_passages = -(-len(item) // _MAX_PASSAGE_WORDS)
    length = len(item) // num_passages
    edit_budget = max_edits // num_passages
    return num_passages > 1 and any(
        edits <= edit_budget
        for offset in starts
        for edits, _ in _compute_edit_distances(
            item[offset : offset + length], edit_budget, text, starts[offset]
        )
    )


def _compute_edit_distances(
    pattern: list[int], max_edits: int, text: np.ndarray, candidate_starts: set
) -> Iterator[tuple]:
    """Yield the exact edit distance and match end position for each cluster of candidate starts."""
    starts = sorted(candidate_starts)
    margin = min(len(pattern), _MAX_PASSAGE_WORDS) // 2 + max_edits
    search_width = len(pattern) + 2 * margin
    cluster_start = starts[0]
    for start, next_start in zip(starts, [*starts[1:], None], strict=True):
        if next_start is None or next_start > start + search_width:
            low = max(cluster_start - margin, 0)
            high = max(start - margin + search_width, 0)
            edits, end = find_closest_match(pattern, text[low:high].tolist())
            yield edits, low + end
            cluster_start = next_start


def _find_matching_keys(
    keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``keys`` and ``sorted_keys`` of every pair of equal keys."""
    lower_bounds = np.searchsorted(sorted_keys, keys)
    hits = np.flatnonzero(sorted_keys.take(lower_bounds, mode="clip") == keys)
    hit_idx, ranks = explode_indices(
        np.searchsorted(sorted_keys, keys[hits], "right") - lower_bounds[hits]
    )
    return hits[hit_idx], lower_bounds[hits[hit_idx]] + ranks


def _hash_word_spans(
    words: WordBatch, first_words: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each word span, given its first word index and its length in words."""
    span_idx, positions = explode_indices(lengths)
    salted = mix64(
        words.hashes[first_words[span_idx] + positions]
        + positions.view(np.uint64) * SPLITMIX_GAMMA
    )
    return list_sums(salted, lengths_to_offsets(lengths))
