from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, zeroifnull

from tests.compare import to_sorted_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    preserves_columns,
    random_sentence,
    with_conflicting_columns,
)
from tollbook.llm.fingerprints import (
    digest,
    fingerprint,
    fingerprint_similarity,
    shared_passages,
    with_fingerprints,
)
from tollbook.llm.hashing import GOLDEN_GAMMA, mix64


def closed_syncmers(text: str, k: int, s: int) -> list[int]:
    def hash_smer(smer: str) -> int:
        polynomial_hash = sum(
            ord(char) * int(GOLDEN_GAMMA) ** power
            for power, char in enumerate(reversed(smer))
        )
        return int(mix64(np.array([polynomial_hash % 2**64], np.uint64))[0]) % 2**32

    smer_hashes = [
        hash_smer(text[start : start + s]) for start in range(len(text) - s + 1)
    ]
    windows = (
        smer_hashes[start : start + k - s + 1] for start in range(len(text) - k + 1)
    )
    return [
        start
        for start, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]


def compare_fingerprints(spark, left, right):
    pair_df = spark.createDataFrame([(left, right)], "a string, b string")
    a, b = col("a"), col("b")
    fingerprints_df = pair_df.select(
        fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    return fingerprints_df.select(
        fingerprint_similarity(a, b), shared_passages(a, b), digest(a) == digest(b)
    ).first()


@pytest.mark.parametrize(("k", "s"), [(20, 5), (7, 2)])
def test_anchors_are_closed_syncmers_with_bounded_gaps(spark, k, s):
    rng = Random(1)
    texts = [
        random_sentence(rng, num_words) + "😀"
        for num_words in (1, 2, 3, 4, 5, 8, 50, 300)
    ] + ["a" * 40]
    result = with_fingerprints(documents(spark, enumerate(texts)), k, s)
    hash_by_kmer = {}
    for text, anchors in to_sorted_rows(result.select("text", "fingerprint")):
        expected = closed_syncmers(text, k, s)
        assert anchors["positions"] == (expected or [0])
        assert max(np.diff(anchors["positions"]), default=0) <= k - s
        for start, kmer_hash in zip(expected, anchors["hashes"], strict=False):
            assert (
                hash_by_kmer.setdefault(text[start : start + k], kmer_hash) == kmer_hash
            )
    assert len(set(hash_by_kmer.values())) == len(hash_by_kmer)


def test_locates_shared_passage_in_both_texts_regardless_of_context(spark):
    rng = Random(2)
    passage = random_sentence(rng, 100)
    left_prefix = random_sentence(rng, 30)
    right_prefix = random_sentence(rng, 70)
    similarity, (match,), same_digest = compare_fingerprints(
        spark, left_prefix + passage + random_sentence(rng, 50), right_prefix + passage
    )
    assert match.left_start - len(left_prefix) == match.right_start - len(right_prefix)
    assert (
        abs(match.left_start - len(left_prefix)) <= 15
        and abs(match.length - len(passage)) <= 30
    )
    assert 0.25 < similarity < 0.55 and not same_digest


def test_compares_identical_unrelated_and_empty_texts(spark):
    text = random_sentence(Random(3), 80)
    assert compare_fingerprints(spark, text, text)[::2] == (1.0, True)
    assert compare_fingerprints(spark, text, random_sentence(Random(4), 80)) == (
        0.0,
        [],
        False,
    )
    assert compare_fingerprints(spark, None, "") == (1.0, [], True)
    assert compare_fingerprints(spark, "x", "") == (0.0, [], False)


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows()), "fingerprint", "hashes"
    )
    result = with_fingerprints(docs)
    rows = to_sorted_rows(
        result.select(zeroifnull(F.length("text")), array_max("fingerprint.positions"))
    )
    assert len(rows) == len(edge_case_rows()) and preserves_columns(result, "hashes")
    assert all(
        last_anchor is None if length == 0 else length - last_anchor < 35
        for length, last_anchor in rows
    )
    assert with_fingerprints(documents(spark, [])).collect() == []
