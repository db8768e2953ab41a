"""Locality-sensitive hashing for edit distance, with exact verification of candidates.

The CGK embedding (Chakraborty, Goldenberg and Koucky, STOC 2016) is a random walk over a string.
Each step emits the current symbol, then advances or stays based on a random bit derived from the
step and the symbol. After an edit, the walks of two strings diverge until they realign, so a small
edit distance gives a small Hamming distance, which is detected by sampling a few positions.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

_TABLES_PER_WALK = 6
_SAMPLES_PER_TABLE = 4
_MAX_WALKS = 128
_TRIALS = 1000


@dataclass(frozen=True)
class Walk:
    """A CGK embedding, with a random multiplier per step and sampled steps per hash table."""

    coins: np.ndarray
    samples: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(cls, rng: np.random.Generator, length: int) -> "Walk":
        """Sample a random walk of ``2 * length`` steps for strings of the given length."""
        shape = _TABLES_PER_WALK, _SAMPLES_PER_TABLE
        return cls(
            coins=rng.integers(1 << 32, size=2 * length, dtype=np.uint32)
            | np.uint32(1),
            samples=rng.integers(2 * length, size=shape),
            weights=rng.integers(1 << 64, size=(*shape, 1), dtype=np.uint64),
        )

    def embed(self, strings: np.ndarray) -> np.ndarray:
        """Return embeddings with shape (steps, strings), zero-padded past each string's end."""
        num_strings, length = strings.shape
        padded = np.pad(strings, ((0, 0), (0, 1))).ravel()
        positions = np.arange(num_strings) * (length + 1)
        embedding = np.empty((len(self.coins), num_strings), np.uint32)
        for symbols, multiplier in zip(embedding, self.coins, strict=True):
            padded.take(positions, out=symbols, mode="clip")
            positions += symbols * multiplier >> np.uint32(31)
        return embedding

    def keys(self, strings: np.ndarray) -> np.ndarray:
        """Return hash keys with shape (tables, strings), given rows of 32-bit symbols."""
        sampled = self.embed(strings)[self.samples]
        return ((sampled + np.uint64(1)) * self.weights).sum(axis=1)


@lru_cache
def walks_for(length: int, edits: int, recall: float) -> tuple[Walk, ...]:
    """Return enough walks for strings ``edits`` apart to collide with probability ``recall``.

    Theoretical bounds are far too loose for short strings, so recall is estimated by simulating
    random edits. The estimate excludes additional hits from windows slightly offset from the match.
    """
    rng = np.random.default_rng([length, edits])
    streams = rng.integers(1, 1 << 32, (_TRIALS, length + 2 * edits), dtype=np.uint32)
    originals = streams[:, :length]
    edited = np.array(
        [_apply_random_edits(stream, length, rng) for stream in streams.tolist()],
        np.uint32,
    )
    walks, found = [], np.zeros(_TRIALS, bool)
    while found.mean() < recall:
        if len(walks) == _MAX_WALKS:
            raise ValueError(
                f"A recall of {recall} is out of reach at {edits} edits in {length}"
            )
        walks.append(Walk.draw(rng, length))
        found[~found] = (
            walks[-1].keys(originals[~found]) == walks[-1].keys(edited[~found])
        ).any(0)
    return tuple(walks)


def find_closest_match(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the substring of ``text`` closest to ``pattern``.

    Uses the bit-parallel edit distance algorithm (Myers, JACM 1999). ``vp``/``vn`` and ``hp``/``hn``
    are the positive/negative vertical and horizontal deltas; ``d0`` marks zero diagonal deltas.
    """
    symbol_masks: dict[int, int] = {}
    for i, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << i
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    best_distance, best_end = distance, 0
    for end, symbol in enumerate(text, 1):
        eq = symbol_masks.get(symbol, 0)
        d0 = ((eq & vp) + vp) ^ vp | eq | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        if hp & high_bit:
            distance += 1
        elif hn & high_bit:
            distance -= 1
            if distance < best_distance:
                best_distance, best_end = distance, end
        hp <<= 1
        vp = (hn << 1 | ~(d0 | hp)) & full_mask
        vn = hp & d0 & full_mask
    return best_distance, best_end


def _apply_random_edits(
    stream: list[int], length: int, rng: np.random.Generator
) -> list[int]:
    """Randomly edit and return the first ``length`` symbols, with one edit per two extra symbols."""
    for edit_type, i in rng.integers(
        [3, length], size=((len(stream) - length) // 2, 2)
    ).tolist():
        new_symbol = stream.pop()
        stream[i : i + 1] = ([new_symbol], [new_symbol, stream[i]], [])[edit_type]
    return stream[:length]
