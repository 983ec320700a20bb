"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", 2006).

Similar sets have similar sizes, so sets are compared within size bands, where the similarity threshold bounds their
Hamming distance. For each band, the hash space is split into partitions and each partition into three parts. Every
subset of two parts yields a signature: a hash of the elements in those parts. One differing element leaves one of a
partition's signatures intact, so it takes two to invalidate a partition. Similar sets differ in too few elements to
invalidate every partition.

The scheme uses more partitions than this guarantee requires, which allows prefix filtering: each set ranks its
signatures, rarest first, and keeps just enough that the allowed differences cannot invalidate them all. The ranking
is global, so two similar sets both keep their highest-ranked shared signature. This drops signatures of empty parts
and boilerplate, which would generate far too many candidates.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from tollbook.llm.hashing import GOLDEN_GAMMA, HashTable, mix64

# The high bits of a signature hold its zone, a coarse bucket of size bands. The remaining bits are a hash.
HASH_BITS = 56
ZONES = 2 ** (64 - HASH_BITS)

_PARTS = 3
_SUBSETS = np.array(list(itertools.combinations(range(_PARTS), _PARTS - 1)))
_PARTITIONS_PER_DIFFERENCE = 7 / 8
_MAX_RARITY = 2**16
_BITMAP_BITS_PER_ELEMENT = 4


@dataclass(frozen=True)
class SignatureScheme:
    """Signature scheme for sets with a Jaccard similarity of at least `percent` / 100.

    `common` maps frequent elements to the number of sets containing them. Accurate counts reduce the number of
    candidates, but results are correct with any table.
    """

    percent: int
    common: HashTable

    def signatures(self, elements: np.ndarray) -> np.ndarray:
        """Return the signatures of a set of sorted hashes. Sets that meet the threshold share at least one."""
        prefix_sums = np.zeros((2, len(elements) + 1), np.uint64)
        np.cumsum(elements, out=prefix_sums[0, 1:])
        np.cumsum(
            1 + _MAX_RARITY // np.maximum(self.common.get(elements), 1),
            out=prefix_sums[1, 1:],
        )
        selected = [
            _select_top_signatures(
                *self._enumerate(elements, prefix_sums, band_max), max_distance
            )
            >> 64 - HASH_BITS
            | _zone(band_max) << HASH_BITS
            for band_max, max_distance in self._bands(len(elements))
        ]
        return np.concatenate([np.zeros(0, np.uint64), *selected])

    def expected_by_zone(self, size_counts: Iterable[tuple[int, int]]) -> np.ndarray:
        """Estimate the number of signatures per zone from (set size, set count) pairs."""
        expected = np.zeros(ZONES)
        for size, num_sets in size_counts:
            for band_max, max_distance in self._bands(size):
                expected[_zone(band_max)] += (
                    num_sets * (max_distance + 1) * len(_SUBSETS) / 2
                )
        return expected

    def _bands(self, size: int) -> Iterator[tuple[int, int]]:
        """Yield the upper size bound and maximum Hamming distance of each band in which a set can have a match.

        A pair is compared in the band of its larger set, which is either the smaller set's band or the next one.
        """
        band_min = 1
        max_match_size = size * 100 // self.percent
        while band_min <= max_match_size:
            band_max = band_min * 100 // self.percent
            if band_max >= size:
                yield band_max, max_hamming_distance(
                    size + min(band_max, max_match_size), self.percent
                )
            band_min = band_max + 1

    def _enumerate(
        self, elements: np.ndarray, prefix_sums: np.ndarray, band_max: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all signatures and their rarities for the band ending at `band_max`, by subset and partition."""
        num_parts = _PARTS * (
            int(
                max_hamming_distance(2 * band_max, self.percent)
                * _PARTITIONS_PER_DIFFERENCE
            )
            + 3
        )
        part_ids = np.arange(num_parts, dtype=np.uint64)
        bounds = np.append(
            np.searchsorted(elements, part_ids * np.uint64(2**64 // num_parts)),
            len(elements),
        )
        part_sums = np.diff(prefix_sums.take(bounds, axis=1)).reshape(2, _PARTS, -1)
        hash_sums, rarity = part_sums[:, _SUBSETS].sum(axis=2)
        salts = (part_ids + np.uint64(band_max << 32)) * GOLDEN_GAMMA
        return mix64(hash_sums + salts.reshape(hash_sums.shape)), rarity


def max_hamming_distance(
    total_size: int | np.ndarray, percent: int
) -> int | np.ndarray:
    """Return the maximum Hamming distance between two similar sets whose sizes sum to `total_size`."""
    return total_size * (100 - percent) // (100 + percent)


def parity_bitmap(elements: np.ndarray) -> bytes:
    """Build a bitmap in which each element toggles one bit.

    The Hamming distance between two bitmaps of equal width is a lower bound on the distance between their sets.
    The width is a power of two, and XORing the two halves gives the half-width bitmap (Sandes et al., 2020).
    """
    num_bits = max(64, 1 << (_BITMAP_BITS_PER_ELEMENT * len(elements) - 1).bit_length())
    flip_counts = np.bincount(
        (elements & np.uint64(num_bits - 1)).view(np.int64), minlength=num_bits
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()


def _zone(band_max: int) -> int:
    return int(4 * math.log2(band_max))


def _select_top_signatures(
    signatures: np.ndarray, rarity: np.ndarray, max_distance: int
) -> np.ndarray:
    """Select just enough top-ranked signatures that `max_distance` differing elements cannot invalidate them all.

    Within a partition, one difference can invalidate the first two, which share a part. The third takes one more.
    """
    rank = np.minimum(rarity, 2**32 - 1) << np.uint64(32) | signatures >> np.uint64(32)
    critical_ranks = np.concatenate([rank.max(axis=0), rank.min(axis=0)])
    return signatures[
        rank >= np.partition(critical_ranks, -max_distance - 1)[-max_distance - 1]
    ]
