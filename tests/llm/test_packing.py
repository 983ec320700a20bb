import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_same_rows, to_sorted_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    preserves_columns,
    with_conflicting_columns,
)
from tollbook.llm import queries
from tollbook.llm.packing import (
    assemble_sequences,
    pack_sequences,
    plan_sequences,
    tokenize_and_split,
)
from tollbook.llm.pretokens import read_tokenizer


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return read_tokenizer(queries.PACKING_TOKENIZER)


def reference_pieces(tokenizer_json: str, rows, capacity: int) -> list[tuple]:
    encoder = Tokenizer.from_str(tokenizer_json)
    pieces = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*encoder.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            pieces.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    return pieces


def validate_sequence_lengths(placements) -> list[int]:
    """Check `(sequence, offset, length)` placements for gaps and overlaps, and return the sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    return sorted(sequence_lengths.values())


def pack_sequentially(lengths: list[int], capacity: int) -> list[int]:
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    bin_loads = []
    while large_lengths:
        bin_loads.append(large_lengths.pop())
        if best_fit_length := max(
            (length for length in large_lengths if length + bin_loads[-1] <= capacity),
            default=0,
        ):
            large_lengths.remove(best_fit_length)
            bin_loads[-1] += best_fit_length
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if best_fit_load := max(
            (load for load in bin_loads if load + length <= capacity), default=0
        ):
            bin_loads.remove(best_fit_load)
        bin_loads.append(best_fit_load + length)
    return sorted(bin_loads)


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_plan_matches_sequential_packing(histogram):
    placements = [
        (
            run.first_sequence + sequence,
            run.offset + piece_index * run.length,
            run.length,
        )
        for run in plan_sequences(histogram, 30)
        for sequence in range(run.sequences)
        for piece_index in range(run.each)
    ]
    assert Counter(length for *_, length in placements) == histogram
    assert validate_sequence_lengths(placements) == pack_sequentially(
        list(Counter(histogram).elements()), 30
    )


def test_plan_stays_small_for_billions_of_pieces():
    histogram = {length: 10**10 // (length + 50) for length in range(1, 2049)}
    runs = plan_sequences(histogram, 2048)
    num_sequences = max(run.first_sequence + run.sequences for run in runs)
    assert len(runs) < 20_000
    assert (
        num_sequences
        < 1.001 * sum(length * count for length, count in histogram.items()) / 2048
    )


def test_corpus_packing_is_near_optimal_and_preserves_all_tokens(
    spark, small_data, tokenizer
):
    packed_df = queries.packed_sequences(spark, small_data)
    pieces = reference_pieces(
        tokenizer, to_sorted_rows(queries.documents(spark, small_data)), 2048
    )
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*piece, zlib.crc32(ids)) for *piece, ids in pieces],
    )
    lengths = validate_sequence_lengths(
        to_sorted_rows(packed_df.select("sequence_id", "offset", "length"))
    )
    assert max(lengths) <= 2048 and len(lengths) <= math.ceil(sum(lengths) / 2048) + 1


def test_edge_case_rows_round_trip_through_assembled_sequences(spark, tokenizer):
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows()), "piece", "length", "ids"
    )
    packed_df = pack_sequences(
        with_conflicting_columns(
            tokenize_and_split(docs, tokenizer, 512), "offset", "each", "count"
        ),
        512,
    )
    assert preserves_columns(packed_df, "each", "count")
    unpacked = Counter(
        (doc_id, ids[4 * start : 4 * end])
        for _, ids, doc_ids, offsets in to_sorted_rows(assemble_sequences(packed_df))
        for doc_id, start, end in zip(
            doc_ids, offsets, [*offsets[1:], 512], strict=True
        )
    )
    assert unpacked == Counter(
        (doc_id, ids)
        for doc_id, *_, ids in reference_pieces(tokenizer, edge_case_rows(), 512)
    )


def test_empty_input_produces_no_sequences(spark, tokenizer):
    assert (
        pack_sequences(tokenize_and_split(documents(spark, []), tokenizer)).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_sequences(
            spark.createDataFrame(
                [(0, 0, length)], "doc_id bigint, piece int, length bigint"
            )
        )
