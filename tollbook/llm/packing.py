"""Pack tokenized documents into training sequences, splitting only those that exceed the sequence capacity.

Pieces of equal length are interchangeable, so bin packing for the whole corpus is planned from a length histogram
with at most `capacity` entries. Each piece is then assigned a position by its rank among pieces of the same length.
The result matches that of a single global packer, regardless of the number of tasks.
"""

import bisect
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    posexplode,
    sort_array,
    struct,
    when,
)

from tollbook.llm.batches import (
    to_binary_array,
    to_list_array,
    counts_to_offsets,
    segment_positions,
    text_udf,
)
from tollbook.llm.prefix_sums import ROWS_PER_BLOCK, lot, with_prefix_sum
from tollbook.llm.pretokens import BroadcastTokenizer
from tollbook.workspace import checkpoint, generate_unique_name

CAPACITY = 2048


class PlacementRun(NamedTuple):
    """Equal-length pieces, starting at `first_rank`, placed `each` per sequence at `offset` in consecutive sequences."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    each: int
    offset: int


def tokenize_and_split(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split the result into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids` (encoded as
    little-endian uint32). A null or empty text produces one piece containing only `eos_id`.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        BroadcastTokenizer(tokenizer)
    )

    def encode_pieces(texts: pa.Array) -> pa.Array:
        ids, offsets = broadcast_tokenizer.value.encoder.encode(texts)
        ids = np.insert(ids, offsets[1:], eos_id).astype("<u4")
        offsets = offsets + np.arange(len(offsets))
        counts = -(-np.diff(offsets) // capacity)
        starts = np.repeat(offsets[:-1], counts) + capacity * segment_positions(counts)
        return to_list_array(
            to_binary_array(ids, np.append(starts, len(ids))), counts_to_offsets(counts)
        )

    return docs.select(
        "doc_id",
        posexplode(text_udf(encode_pieces, "array<binary>")("text")).alias(
            "piece", "ids"
        ),
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("bigint") * capacity).alias("start"),
        (octet_length("ids") / 4).cast("bigint").alias("length"),
        "ids",
    )


def pack_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add a `sequence_id` and an `offset` within that sequence to rows with `doc_id`, `piece` and `length`.

    Sequences are numbered from 0 and filled contiguously. Pieces of equal length are ordered deterministically by a
    hash of `doc_id` and `piece`. Duplicate rows and rows with a null id each get their own position. Raises
    `ValueError` if a length is null or outside 1 to `capacity`. The input is checkpointed once and shuffled once, so
    omit `ids` if only the layout is needed.
    """
    pieces = checkpoint(pieces)
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    rank_col = generate_unique_name("rank")
    run_col = generate_unique_name("run")
    random_key = lot("doc_id", "piece")
    block_id = floor(
        random_key * max(16, max(histogram.values(), default=0) // ROWS_PER_BLOCK)
    )
    ranked_df = with_prefix_sum(
        pieces, rank_col, lit(1), ["length"], block_id, [random_key, "doc_id", "piece"]
    )
    plan = np.array(plan_sequences(histogram, capacity), np.int64).reshape(
        -1, len(PlacementRun._fields)
    )
    runs = pieces.sparkSession.createDataFrame(
        pa.table(list(plan.T), PlacementRun._fields)
    ).select(struct("*").alias(run_col))

    length, first_rank, first_sequence, sequences, per_sequence, offset = (
        col(run_col)[field] for field in PlacementRun._fields
    )
    rank_in_run = col(rank_col) - first_rank
    # Safe to broadcast because the capacity bounds the number of runs; see `plan_sequences`.
    return (
        ranked_df.join(
            broadcast(runs),
            (col("length") == length)
            & rank_in_run.between(0, sequences * per_sequence - 1),
        )
        .withColumn(
            "sequence_id",
            first_sequence + call_function("div", rank_in_run, per_sequence),
        )
        .withColumn("offset", offset + rank_in_run % per_sequence * length)
        .drop(rank_col, run_col)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return the concatenated `ids` of each `sequence_id`, with the `doc_ids` and `offsets` of its pieces in order."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PlacementRun]:
    """Compute a packing plan from a histogram of piece lengths.

    A sequence holds at most two pieces longer than a third of the capacity, so these are paired first: the longest
    with the longest that still fits. The smaller pieces are then packed using best-fit decreasing.
    Sequences with the same layout are handled as one group. Each length adds at most three groups, and a group holds
    fewer than sqrt(2 * capacity) distinct lengths, so neither runtime nor plan size grows with the number of pieces.
    """
    plan = _PackingPlan(capacity)
    large = Counter(
        {length: count for length, count in histogram.items() if 3 * length > capacity}
    )
    while large := +large:
        longest = max(large)
        candidates = (
            length
            for length in large
            if length + longest <= capacity and large[length] > (length == longest)
        )
        paired_length = max(candidates, default=None)
        layout = Counter([longest, paired_length] if paired_length else [longest])
        group = plan.open(
            min(
                large[length] // per_sequence for length, per_sequence in layout.items()
            )
        )
        for length, per_sequence in layout.items():
            group = plan.place(group, length, per_sequence)
            large[length] -= per_sequence * group.size
        plan.shelve(group)
    for length in sorted(
        (length for length in histogram if 3 * length <= capacity), reverse=True
    ):
        plan.best_fit(length, histogram[length])
    return plan.runs


class _SequenceGroup(NamedTuple):
    """A group of `size` consecutive sequences with the same remaining capacity (`gap`)."""

    gap: int
    first: int
    size: int


class _PackingPlan:
    """The runs placed so far and the open sequence groups, sorted by remaining capacity."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.runs: list[PlacementRun] = []
        self._groups: list[_SequenceGroup] = []
        self._placed = Counter()
        self._sequences = 0

    def open(self, size: int) -> _SequenceGroup:
        self._sequences += size
        return _SequenceGroup(self.capacity, self._sequences - size, size)

    def place(
        self, group: _SequenceGroup, length: int, per_sequence: int
    ) -> _SequenceGroup:
        self.runs.append(
            PlacementRun(
                length,
                self._placed[length],
                group.first,
                group.size,
                per_sequence,
                self.capacity - group.gap,
            )
        )
        self._placed[length] += per_sequence * group.size
        return group._replace(gap=group.gap - per_sequence * length)

    def shelve(self, group: _SequenceGroup) -> None:
        if group.gap and group.size:
            bisect.insort(self._groups, group)

    def best_fit(self, length: int, count: int) -> None:
        """Place pieces by best fit. A gap stays the best fit after taking a piece, so fill it before moving on."""
        while count:
            best_idx = bisect.bisect_left(self._groups, (length,))
            if best_idx < len(self._groups):
                group = self._groups.pop(best_idx)
            else:
                group = self.open(max(1, count // (self.capacity // length)))
            per_sequence = min(group.gap // length, count)
            num_used = min(group.size, count // per_sequence)
            self.shelve(self.place(group._replace(size=num_used), length, per_sequence))
            self.shelve(
                _SequenceGroup(group.gap, group.first + num_used, group.size - num_used)
            )
            count -= per_sequence * num_used
