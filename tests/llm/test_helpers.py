import re
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor

import tollbook
from tests.compare import assert_same_rows
from tests.llm.corpus import documents
from tollbook.llm.batches import chunks
from tollbook.llm.hashing import HashTable, split_words
from tollbook.llm.prefix_sums import with_prefix_sum
from tollbook.llm.samples import is_held_out, sample_texts, training_labels


@given(st.lists(st.text("ab é\x00\n\x0b", max_size=40), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    actual = split_words(pa.array(["skipped", *texts]).slice(1))
    expected = [word for text in texts for word in text.encode().split()]
    assert np.diff(actual.offsets).tolist() == [
        len(text.encode().split()) for text in texts
    ]
    assert (
        len(set(zip(actual.hashes(), expected, strict=True)))
        == len(set(expected))
        == len(set(actual.hashes()))
    )


@given(st.lists(st.text(max_size=30)))
def test_chunks_contain_every_text_once_in_order(texts):
    assert [
        text
        for chunk in chunks(pa.array(texts, pa.string()), 16)
        for text in chunk.to_pylist()
    ] == texts


def test_full_hash_table_drops_entries_but_never_returns_wrong_values():
    keys = np.random.default_rng(0).integers(2**64, size=100, dtype=np.uint64)
    table = HashTable(16, np.int64)
    values = np.arange(1, 101)
    table.put(keys, values)
    actual = table.get(keys)
    assert np.count_nonzero(actual) == 16 and actual[0] == 1
    assert ((actual == values) | (actual == 0)).all()


def test_prefix_sums_span_blocks_and_reset_per_key(spark):
    df = spark.range(200).withColumn("key", col("id") % 2).repartition(5)
    actual = with_prefix_sum(
        df, "before", col("id"), ["key"], floor(col("id") / 7), ["id"]
    )
    expected = [
        pair
        for key in (0, 1)
        for pair in zip(range(key, 200, 2), accumulate(range(key, 200, 2), initial=0))
    ]
    assert_same_rows(actual.select("id", "before"), expected)


def test_training_excludes_held_out_null_and_conflicting_labels(spark):
    held_out_ids = [
        doc_id for doc_id in range(-20, 20) if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    assert (
        sorted(
            row.id for row in spark.range(-20, 20).filter(is_held_out("id")).collect()
        )
        == held_out_ids
    )
    a, b, c, *_ = (doc_id for doc_id in range(20) if doc_id not in held_out_ids)
    rows = [(a, 1), (a, 1), (b, 0), (b, 1), (c, None), (None, 1), (held_out_ids[0], 1)]
    assert_same_rows(
        training_labels(
            spark.createDataFrame(rows, "doc_id bigint, toxic int"), "toxic"
        ),
        [(a, 1)],
    )


def test_sample_respects_size_limits_and_is_independent_of_partitioning(spark):
    docs = documents(
        spark, [(n, f"{n % 300:010}") for n in range(400)] + [(400, "x" * 5000)]
    )
    assert len(sample_texts(docs, 50, 10**6)) == 50
    byte_limited_sample = sample_texts(docs, 500, 205)
    assert len(set(byte_limited_sample.to_pylist())) == 20
    assert byte_limited_sample == sample_texts(docs.repartition(7), 500, 205)


def test_core_library_does_not_depend_on_llm_package():
    package_dir = Path(tollbook.__file__).parent
    core_files = [
        file
        for file in package_dir.rglob("*.py")
        if not file.is_relative_to(package_dir / "llm")
    ]
    assert core_files and not [
        file for file in core_files if re.search(r"\bllm\b", file.read_text())
    ]
