"""Vectorized 64-bit hashing of words and shingles, and a fixed-size hash table for lookups."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tollbook.llm.batches import (
    counts_to_offsets,
    segment_positions,
    run_starts,
    segment_sums,
    to_byte_buffers,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Words as byte spans of `data`. Text i contains the words in the range `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)


class HashTable:
    """A fixed-size, direct-mapped table from 64-bit hashes to positive values. A collision evicts the old entry."""

    def __init__(self, slots: int, dtype: type) -> None:
        self.keys = np.zeros(slots, np.uint64)
        self.values = np.zeros(slots, dtype)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or 0 if the key is missing."""
        slots = self._slots_of(keys)
        return self.values[slots] * (self.keys[slots] == keys)

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert the entries. If several of them map to the same slot, only the first is stored."""
        slots, first_idx = np.unique(self._slots_of(keys), return_index=True)
        self.keys[slots], self.values[slots] = keys[first_idx], values[first_idx]

    def _slots_of(self, keys: np.ndarray) -> np.ndarray:
        return (
            (keys >> np.uint64(32)) * np.uint64(len(self.keys)) >> np.uint64(32)
        ).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIER_2
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = (
        mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, counts)
    offsets = 8 * (segment_positions(counts) + 1)
    tail_blocks = (
        blocks[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    hashes[long_spans] += segment_sums(
        mix64(mix64(tail_blocks) + offsets.astype(np.uint64) * GOLDEN_GAMMA),
        counts_to_offsets(counts),
    )
    return hashes


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: pa.Array) -> WordSpans:
    """Split texts into words on ASCII whitespace."""
    data, offsets = to_byte_buffers(texts)
    return find_word_spans(~is_space(data), data, offsets)


def find_word_spans(
    in_word: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> WordSpans:
    """Return the spans of consecutive bytes flagged by `in_word`. Spans never cross text boundaries."""
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return WordSpans(
        data,
        starts,
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's `width`-word shingles, after ASCII lowercasing.

    A text with fewer than `width` words yields a single shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    return distinct_shingles(words.hashes(), words.offsets, width)


def distinct_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> list[np.ndarray]:
    """Build shingle sets from precomputed word hashes. See `shingle_sets`."""
    counts = np.diff(offsets)
    # Zero-pad each text so that one with fewer than `width` words still forms a full shingle.
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width - 1), 0)
    shingles = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for position in range(width):
        shingles = shingles * GOLDEN_GAMMA + padded[position : position + len(shingles)]
    shingles = mix64(shingles)
    starts = offsets[:-1] + (width - 1) * np.arange(len(counts))
    ends = starts + np.maximum(counts - width + 1, counts > 0)
    sorted_shingles = (
        np.sort(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    )
    return [
        text_shingles[run_starts(text_shingles)] for text_shingles in sorted_shingles
    ]
