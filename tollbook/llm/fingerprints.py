"""Document fingerprints from closed syncmers (Edgar, "Syncmers are more sensitive than minimizers", 2021).

A k-mer (a substring of `k` characters) is an anchor if its first or last s-mer has the minimum hash of all its s-mers.
Selection depends only on the k-mer itself, so an edit can only remove anchors that it overlaps, and two texts have
the same anchors within any shared passage. Every `k - s` consecutive k-mers include an anchor, and the average
anchor density is `2 / (k - s + 1)`.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    coalesce,
    format_string,
    lit,
    size,
    try_divide,
    xxhash64,
)

from tollbook.llm.batches import (
    chunks,
    to_list_array,
    counts_to_offsets,
    configure_workers,
    to_byte_buffers,
    sanitize_text,
)
from tollbook.llm.hashing import GOLDEN_GAMMA, mix64, span_hashes

ANCHOR_LENGTH = 20
INNER_LENGTH = 5

_CHUNK_BYTES = 2**16


def fingerprint(
    text: Column | str, k: int = ANCHOR_LENGTH, s: int = INNER_LENGTH
) -> Column:
    """Return a struct with the `positions` (zero-based, in code points) and `hashes` of a text's anchors, in order.

    A null or empty text has no anchors. Any other text too short to contain one is treated as a single anchor.
    """
    if not 0 < s < k:
        raise ValueError("s must lie between 0 and k")

    def find_anchors(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_extract_anchors(chunk, k, s) for chunk in chunks(texts, _CHUNK_BYTES)]
        )

    configure_workers(SparkSession.active())
    # Spark runs multiple scalar Arrow UDFs in one worker, whereas each `text_udf` would need its own.
    return arrow_udf(
        find_anchors, "struct<positions: array<int>, hashes: array<bigint>>"
    )(sanitize_text(text))


def with_fingerprints(
    docs: DataFrame, k: int = ANCHOR_LENGTH, s: int = INNER_LENGTH
) -> DataFrame:
    """Add a `fingerprint` column computed from `text`, without a shuffle."""
    return docs.withColumn("fingerprint", fingerprint("text", k, s))


def digest(anchors: Column) -> Column:
    """Hash a fingerprint to 32 hex digits. Fingerprints with the same anchors and positions have the same digest."""
    return format_string(
        "%016x%016x", *(xxhash64(lit(seed), anchors) for seed in (1, 2))
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' anchor hashes, or 1.0 if neither has anchors."""
    num_shared = size(array_intersect(left["hashes"], right["hashes"]))
    return coalesce(
        try_divide(num_shared, size(array_union(left["hashes"], right["hashes"]))),
        lit(1.0),
    )


def shared_passages(left: Column, right: Column, k: int = ANCHOR_LENGTH) -> Column:
    """Return the passages two fingerprints share, as an array of `(left_start, right_start, length)` in code points.

    Anchors that occur exactly once in each text are matched, and overlapping matches with the same relative offset
    are merged. Passage boundaries are accurate to within `k - s` characters. Identical texts that are too short to
    contain a syncmer match with length `k`.
    """

    def match_batch(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        passages = [
            _match_passages(a, b, k)
            for a, b in zip(left_batch, right_batch, strict=True)
        ]
        fields = pa.StructArray.from_arrays(
            list(np.hstack(passages)), ["left_start", "right_start", "length"]
        )
        return to_list_array(
            fields,
            counts_to_offsets([row_passages.shape[1] for row_passages in passages]),
        )

    configure_workers(SparkSession.active())
    return arrow_udf(
        match_batch, "array<struct<left_start: int, right_start: int, length: int>>"
    )(left, right)


def _extract_anchors(texts: pa.Array, k: int, s: int) -> pa.Array:
    data, byte_offsets = to_byte_buffers(texts)
    char_to_byte = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    offsets = np.searchsorted(char_to_byte, byte_offsets)
    starts = _closed_syncmers(
        np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4"), k, s
    )
    starts = starts[starts + k <= offsets[np.searchsorted(offsets, starts, "right")]]

    anchor_offsets = np.searchsorted(starts, offsets)
    needs_fallback = (np.diff(anchor_offsets) == 0) & (np.diff(offsets) > 0)
    ends = np.insert(
        starts + k, anchor_offsets[:-1][needs_fallback], offsets[1:][needs_fallback]
    )
    starts = np.insert(
        starts, anchor_offsets[:-1][needs_fallback], offsets[:-1][needs_fallback]
    )
    counts = np.diff(anchor_offsets) + needs_fallback
    positions = (starts - np.repeat(offsets[:-1], counts)).astype(np.int32)
    hashes = span_hashes(data, char_to_byte[starts], char_to_byte[ends]).view(np.int64)
    fields = [
        to_list_array(values, counts_to_offsets(counts))
        for values in (positions, hashes)
    ]
    return pa.StructArray.from_arrays(fields, ["positions", "hashes"])


def _closed_syncmers(code_points: np.ndarray, k: int, s: int) -> np.ndarray:
    """Return the start positions of the closed syncmers in an array of code points."""
    if len(code_points) < k:
        return np.zeros(0, np.int64)
    smer_hashes = np.zeros(len(code_points) - s + 1, np.uint64)
    for offset in range(s):
        smer_hashes *= GOLDEN_GAMMA
        smer_hashes += code_points[offset : offset + len(smer_hashes)]
    smer_hashes = mix64(smer_hashes).astype(np.uint32)
    window_min = smer_hashes
    covered = 1
    width = k - s + 1
    while covered < width:
        step = min(covered, width - covered)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        covered = covered + step
    return np.flatnonzero(
        (window_min == smer_hashes[: len(window_min)])
        | (window_min == smer_hashes[width - 1 :])
    )


def _match_passages(
    left: pa.StructScalar, right: pa.StructScalar, k: int
) -> np.ndarray:
    if not (left.is_valid and right.is_valid):
        return np.zeros((3, 0), np.int32)
    (left_hashes, left_positions), (right_hashes, right_positions) = _unique_anchors(
        left
    ), _unique_anchors(right)
    _, left_idx, right_idx = np.intersect1d(
        left_hashes, right_hashes, assume_unique=True, return_indices=True
    )
    order = np.argsort(left_positions[left_idx])
    left_starts = left_positions[left_idx][order]
    right_starts = right_positions[right_idx][order]
    is_first = np.ones(len(left_starts), bool)
    is_first[1:] = (np.diff(left_starts) > k) | (
        np.diff(left_starts) != np.diff(right_starts)
    )
    return np.array(
        [
            left_starts[is_first],
            right_starts[is_first],
            left_starts[np.roll(is_first, -1)] + k - left_starts[is_first],
        ],
        np.int32,
    )


def _unique_anchors(anchors: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    hashes, first_idx, counts = np.unique(
        anchors["hashes"].values.to_numpy(), return_index=True, return_counts=True
    )
    return (
        hashes[counts == 1],
        anchors["positions"].values.to_numpy()[first_idx[counts == 1]],
    )
