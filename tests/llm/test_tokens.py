import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.compare import assert_same_rows, to_sorted_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    preserves_columns,
    with_conflicting_columns,
)
from tollbook.llm import queries
from tollbook.llm.pretokens import CachingEncoder, read_tokenizer, split_pretokens
from tollbook.llm.token_counts import count_tokens, build_token_count_table

# Text fragments that exercise tokenizer splitting, merging and normalisation.
WHITESPACE_CHARS = " \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u3000"
EDGE_CASE_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"aZ7.,'\"!<|\u0301ßΣİ€日😀",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
    "<|startoftext|>",
]


@pytest.fixture(scope="module")
def counting() -> str:
    return read_tokenizer(queries.COUNTING_TOKENIZER)


@pytest.fixture(
    scope="module", params=[queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def cramped_encoder(request) -> CachingEncoder:
    return CachingEncoder(read_tokenizer(request.param), slots=32, room=200)


def reference_token_counts(tokenizer_json: str, rows) -> list[tuple]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return [
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text, *_ in rows
    ]


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=20
        ).map("".join),
        max_size=4,
    )
)
def test_cached_ids_match_reference_tokenizer_despite_cache_overflow(
    cramped_encoder, texts
):
    ids, offsets = cramped_encoder.encode(pa.array(texts, pa.string()))
    expected = [
        cramped_encoder.tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert [
        ids[start:end].tolist()
        for start, end in zip(offsets, offsets[1:], strict=False)
    ] == expected


def test_corpus_token_counts_match_reference_tokenizer(spark, small_data, counting):
    rows = to_sorted_rows(queries.documents(spark, small_data).select("doc_id", "text"))
    counts = dict(reference_token_counts(counting, rows))
    expected = [
        (doc_id, len(text.encode()), counts[doc_id], counts[doc_id] > 512)
        for doc_id, text in rows
    ]
    assert_same_rows(queries.token_counts(spark, small_data), expected)


def test_small_lookup_table_covers_most_pretokens(spark, small_data, counting):
    docs = queries.documents(spark, small_data)
    keys = split_pretokens(docs.toArrow()["text"].combine_chunks()).hashes()
    assert (
        0.6
        < (build_token_count_table(docs, counting, slots=2048).get(keys) > 0).mean()
        < 1
    )


def test_counts_tokens_in_edge_case_rows_without_a_shuffle(spark, counting, capsys):
    rows = [*edge_case_rows(), (7, "x<|endoftext|> y", None), (8, "qz" * 2000, None)]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows), "n_tokens", "key", "size"),
        counting,
    )
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"), reference_token_counts(counting, rows)
    )
    assert preserves_columns(counts_df, "key", "size")
    counts_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert count_tokens(documents(spark, []), counting).collect() == []


def test_rejects_tokenizer_that_does_not_split_on_word_boundaries(tmp_path):
    line_tokenizer = Tokenizer(models.WordLevel({"?": 0}, unk_token="?"))
    line_tokenizer.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
    line_tokenizer.save(str(tmp_path / "by_line.json"))
    with pytest.raises(ValueError, match="word by word"):
        read_tokenizer("by_line.json", str(tmp_path))
