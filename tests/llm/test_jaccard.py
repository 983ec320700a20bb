from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    preserves_columns,
    with_conflicting_columns,
    words,
)
from tollbook.llm import canopies, jaccard, queries
from tollbook.llm.hashing import HashTable
from tollbook.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tollbook.llm.partenum import SignatureScheme


def shingles(text: str, width: int) -> set[tuple]:
    tokens = text.encode().lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_pairs(
    texts: list[str], width: int, percent: int
) -> list[tuple[int, int, float]]:
    pairs = combinations(enumerate(shingles(text, width) for text in texts), 2)
    sizes = ((a, b, len(x & y), len(x | y)) for (a, x), (b, y) in pairs)
    return [
        (a, b, overlap / union)
        for a, b, overlap, union in sizes
        if overlap and 100 * overlap >= percent * union
    ]


def brute_force_groups(
    texts: list[str], width: int = 5, percent: int = 75
) -> list[tuple[int, int, int]]:
    components = list(range(len(texts)))
    for a, b, _ in brute_force_pairs(texts, width, percent):
        to_merge = components[a], components[b]
        components = [
            min(to_merge) if component in to_merge else component
            for component in components
        ]
    return [
        (doc_id, len(shingles(text, width)), components[doc_id])
        for doc_id, text in enumerate(texts)
    ]


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate distinct texts by mutating a few base texts and their variants, many near the similarity threshold."""
    rng, texts = Random(seed), []
    boilerplate = words(rng, 40)
    for num_words, num_variants in [(3, 6), (8, 12), (30, 25), (70, 90), (300, 20)]:
        variants = [words(rng, num_words)]
        for _ in range(num_variants):
            variant = list(rng.choice(variants))
            for _ in range(1 + rng.randrange(1 + num_words // 35)):
                position = rng.randrange(len(variant) + 1)
                variant[position : position + rng.randrange(2)] = words(
                    rng, rng.randrange(3)
                )
            variants.append(variant)
        texts += variants
    texts += [boilerplate + words(rng, rng.randint(3, 25)) for _ in range(60)]
    rng.shuffle(texts)
    return list(dict.fromkeys(map(" ".join, texts)))


@settings(max_examples=500, deadline=None)
@given(
    st.integers(1, 400),
    st.floats(0, 1),
    st.sampled_from([30, 75, 90, 100]),
    st.floats(0, 1),
    st.integers(0, 99),
)
def test_sets_at_similarity_threshold_share_a_signature(
    overlap, split_fraction, percent, frequent_fraction, seed
):
    rng = np.random.default_rng(seed)
    elements = rng.integers(2**64, size=overlap * 100 // percent, dtype=np.uint64)
    split_index = overlap + round(split_fraction * (len(elements) - overlap))
    # Worst case: the shared elements are frequent, so both sets prefer the signatures in which they differ.
    frequencies = HashTable(4096, np.uint32)
    frequent_elements = elements[: round(frequent_fraction * overlap)]
    frequencies.put(frequent_elements, rng.integers(2, 1000, len(frequent_elements)))
    sets = elements[:split_index], np.concatenate(
        [elements[:overlap], elements[split_index:]]
    )
    assert len(
        np.intersect1d(
            *(
                SignatureScheme(percent, frequencies).signatures(np.sort(x))
                for x in sets
            )
        )
    )


def test_sets_that_share_only_boilerplate_share_no_signature():
    boilerplate, *unique_parts = np.random.default_rng(0).integers(
        2**64, size=(51, 300), dtype=np.uint64
    )
    frequencies = HashTable(2**20, np.uint32)
    frequencies.put(boilerplate[:200], np.full(200, 1000))
    signatures = np.concatenate(
        [
            SignatureScheme(75, frequencies).signatures(
                np.sort(np.append(boilerplate[:200], x))
            )
            for x in unique_parts
        ]
    )
    assert len(set(signatures)) == len(signatures)


def test_near_duplicate_groups_match_reference_sql(spark, medium_data):
    assert_matches_sql(
        queries.near_duplicates(spark, medium_data),
        medium_data,
        queries.NEAR_DUPLICATES_SQL,
    )


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (2, 50)])
def test_finds_each_similar_pair_exactly_once(spark, width, percent):
    texts = generate_near_duplicates(0)
    actual = similar_pairs(documents(spark, enumerate(texts)), width, percent)
    assert_same_rows(actual, brute_force_pairs(texts, width, percent))


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_groups_and_pairs_are_exact_when_canopies_span_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_TILE_SIDE", 8)
    monkeypatch.setattr(canopies, "_SIGNATURES_PER_CELL", 500)
    texts = generate_near_duplicates(1)
    assert_same_rows(
        similar_pairs(documents(spark, enumerate(texts))),
        brute_force_pairs(texts, 5, 75),
    )
    texts += [texts[7]] * 100
    assert_same_rows(
        near_duplicate_groups(documents(spark, enumerate(texts))),
        brute_force_groups(texts),
    )


def test_threshold_boundary_and_case_and_whitespace_normalization(spark):
    texts = [
        "a b c d e f g",
        "a b c d e f g h",
        "a b c d e f",
        "A\tB\x0bC ",
        "a b c",
        "a\xa0b c",
        "É",
        "é",
        "a b c d",
    ]
    actual = near_duplicate_groups(documents(spark, enumerate(texts)))
    assert_same_rows(actual, brute_force_groups(texts))
    assert [row.component_id for row in actual.orderBy("doc_id").collect()] == [
        0,
        0,
        2,
        3,
        3,
        5,
        6,
        7,
        8,
    ]


def test_handles_edge_case_rows(spark):
    rows = edge_case_rows()
    rows += [
        (7, rows[5][1] + " more", None),
        (8, rows[3][1], "web"),
        (None, "alone", None),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "component_id", "text_id", "size", "key", "rows"
    )
    self_mapped = [
        (doc_id, doc_id) for doc_id in (0, 1, 2, 3, 4, 5, 5, 6, 6, 8, None, None)
    ]
    assert_same_rows(
        near_duplicate_groups(docs).drop("n_shingles"),
        [*self_mapped, (7, 3), (None, 8)],
    )
    deduplicated = drop_near_duplicates(docs)
    assert_same_rows(
        deduplicated.select("doc_id"),
        [(doc_id,) for doc_id in (0, 1, 2, 3, 4, 5, 6, 6, 8, None, None)],
    )
    assert deduplicated.columns == docs.columns and preserves_columns(
        deduplicated, "text_id", "size", "key", "rows"
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
