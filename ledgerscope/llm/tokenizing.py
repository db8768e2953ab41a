"""Exact token ids and prefix counts, with each distinct word encoded only once.

Byte-level BPE tokenizers pre-tokenize a text into words before applying merges. A text can
therefore be split into *segments* that are encoded independently and cached on each worker.
"""

import hashlib
import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ledgerscope.llm.arrays import (
    to_list_array,
    explode_indices,
    lengths_to_offsets,
    text_bytes,
)

# Lookup time is proportional to the cache size, so use large blocks to amortize it.
BLOCK_BYTES = 6 << 20

_MEMO_BYTES = 32 << 20
_SEGMENTS_PER_CALL = 4096
_SHORT_SEGMENT = 32

_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_MAY_START_SEGMENT = bytes(byte in b" \t\n\v\f\r.,;:!?#$%&*" for byte in range(256))

# Synthetic text that covers every kind of segment boundary.
_PROBE_TEXT = "It's  one,two: 3.14!\n\nÉté\tdéjà. x_1?\r\n  (a);b 'll #5 50% c&d* \n"


class Encoder:
    """Encodes blocks of texts exactly as the tokenizer does, without adding special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ids = _TokenCache(self._encode)
        self._steps = _TokenCache(self._count_steps)
        probe = pa.array([_PROBE_TEXT])
        if self.token_ids(probe).to_pylist() != self._encode(probe).to_pylist():
            raise ValueError(
                "The tokenizer must split texts at white space and punctuation"
            )

    def token_ids(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each text."""
        segments, offsets = _split_segments(texts)
        ids = self._ids.lookup(segments)
        return to_list_array(ids.values, ids.offsets.to_numpy()[offsets])

    def prefix_counts(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token count of every non-empty prefix of each text.

        Counts are a cumulative sum of per-character deltas. Each delta depends only on the
        segment that contains the character.
        """
        segments, offsets = _split_segments(texts)
        deltas = self._steps.lookup(segments)
        offsets = deltas.offsets.to_numpy()[offsets]
        counts = np.zeros(offsets[-1] + 1, np.int32)
        np.cumsum(deltas.values.to_numpy(), dtype=np.int32, out=counts[1:])
        counts[1:] -= np.repeat(counts[offsets[:-1]], np.diff(offsets))
        return to_list_array(counts[1:], offsets)

    def _encode(self, texts: pa.StringArray) -> pa.ListArray:
        id_batches = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(texts), _SEGMENTS_PER_CALL):
            batch = texts[start : start + _SEGMENTS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encodings], id_batches[0].type)
            )
        return pa.concat_arrays(id_batches)

    def _count_steps(self, segments: pa.StringArray) -> pa.ListArray:
        """Return the token count delta for each character of each segment."""
        lengths = pc.utf8_length(segments).to_numpy()
        offsets = lengths_to_offsets(lengths)
        is_short = lengths <= _SHORT_SEGMENT
        counts = np.empty(offsets[-1], np.int32)
        prefix_ids = self._ids.lookup(_expand_prefixes(segments.filter(is_short)))
        counts[np.repeat(is_short, lengths)] = prefix_ids.value_lengths()
        for index in np.flatnonzero(~is_short):
            counts[offsets[index] : offsets[index + 1]] = self._extend(
                segments[index].as_py()
            )
        deltas = np.diff(counts, prepend=np.int32(0))
        deltas[offsets[:-1]] = counts[offsets[:-1]]
        return to_list_array(deltas, offsets)

    def _extend(self, segment: str) -> list[int]:
        """Compute the token count of each prefix of a long segment in linear time.

        A token sequence is a valid BPE encoding if and only if every adjacent pair is. Each prefix
        is therefore encoded incrementally: re-encode the previous prefix's last few tokens with
        the new character, backtracking until the first re-encoded token is unchanged.
        """

        @lru_cache(_SEGMENTS_PER_CALL)
        def encode_suffix(suffix: str) -> list[tuple[int, int]]:
            encoding = self._tokenizer.encode(suffix, add_special_tokens=False)
            return [
                (offset, id_)
                for (offset, _), id_ in zip(encoding.offsets, encoding.ids, strict=True)
            ]

        tokens: list[tuple[int, int]] = []
        counts = []
        for end in range(1, len(segment) + 1):
            num_reused, start = len(tokens), end - _SHORT_SEGMENT
            while True:
                num_reused = _find_token_before(tokens, num_reused, start)
                start = tokens[num_reused][0] if num_reused else 0
                suffix_tokens = encode_suffix(segment[start:end])
                if not num_reused or (
                    suffix_tokens and suffix_tokens[0][1] == tokens[num_reused][1]
                ):
                    break
            tokens[num_reused:] = [
                (start + offset, id_) for offset, id_ in suffix_tokens
            ]
            counts.append(len(tokens))
        return counts


class SharedTokenizer:
    """A ``tokenizers`` JSON file, read once and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        self._digest = hashlib.sha256(definition.encode()).digest()
        self._definition = spark.sparkContext.broadcast(definition)

    def __hash__(self) -> int:
        return hash(self._digest)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, SharedTokenizer) and self._digest == other._digest

    def definition(self) -> str:
        """Return the tokenizer's JSON definition."""
        return self._definition.value


@lru_cache(maxsize=1)
def worker_encoder(tokenizer: SharedTokenizer) -> Encoder:
    """Return this worker process's encoder, whose caches are reused across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(tokenizer.definition())


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class _TokenCache:
    """A memory-bounded cache that maps strings to lists of integers."""

    def __init__(self, compute: Callable[[pa.StringArray], pa.ListArray]):
        self._compute = compute
        self._keys = pa.array([], pa.string())
        self._values = pa.array([], pa.list_(pa.int32()))

    def lookup(self, keys: pa.StringArray) -> pa.ListArray:
        num_cached = len(self._keys)
        encoded_keys = pc.dictionary_encode(pa.concat_arrays([self._keys, keys]))
        values = pa.concat_arrays(
            [self._values, self._compute(encoded_keys.dictionary[num_cached:])]
        )
        # Entries are in insertion order, so frequent keys tend to come first and avoid eviction.
        size_bytes = encoded_keys.dictionary.nbytes + values.nbytes
        num_retained = len(values) * _MEMO_BYTES // max(size_bytes, _MEMO_BYTES)
        self._keys, self._values = (
            encoded_keys.dictionary[:num_retained],
            values[:num_retained],
        )
        return values.take(encoded_keys.indices[num_cached:])


def _split_segments(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into segments, returning the segments and each text's offset into them.

    A segment starts at a run of whitespace, or where punctuation follows a letter or digit.
    """
    data, text_offsets = text_bytes(texts)
    is_start = np.frombuffer(
        data.tobytes().translate(_MAY_START_SEGMENT) + b"\0", bool
    ).copy()
    is_start[:3] = False
    candidates = np.flatnonzero(is_start)
    prev_byte = data[candidates - 1]
    third_prev_byte = data[candidates - 3]
    # In UTF-8, all non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    may_follow_space = (
        (prev_byte <= 32)
        | (data[candidates - 2] == 0xC2)
        | (third_prev_byte - np.uint8(0xE1) < 3)
    )
    is_start[candidates] = np.where(
        _IS_SPACE[data[candidates]], ~may_follow_space, _IS_ALPHANUMERIC[prev_byte]
    )
    is_start[text_offsets] = True
    boundaries = np.flatnonzero(is_start)
    return _build_string_array(data, boundaries), np.searchsorted(
        boundaries, text_offsets
    )


def _expand_prefixes(texts: pa.StringArray) -> pa.StringArray:
    """Return every non-empty prefix of each text, in order."""
    data, offsets = text_bytes(texts)
    char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    starts = offsets[np.searchsorted(offsets, char_offsets, "right") - 1]
    lengths = np.append(char_offsets, len(data))[1:] - starts
    prefix_indices, positions = explode_indices(lengths)
    return _build_string_array(
        data[starts[prefix_indices] + positions], lengths_to_offsets(lengths)
    )


def _build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def _find_token_before(tokens: list[tuple[int, int]], index: int, position: int) -> int:
    """Find the last token before ``index`` that starts on a character boundary before ``position``.

    Return its index, or 0 if there is none.
    """
    index = max(index - 1, 0)
    while index and (
        tokens[index][0] >= position or tokens[index][0] == tokens[index - 1][0]
    ):
        index -= 1
    return index
