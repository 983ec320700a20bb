"""Exact token counts, computed map-side with a two-tier cache."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tollbook.llm.batches import chunks, segment_sums, text_udf
from tollbook.llm.hashing import HashTable
from tollbook.llm.pretokens import CachingEncoder, BroadcastTokenizer, split_pretokens
from tollbook.llm.samples import sample_texts

_MAX_CACHED_TOKEN_COUNT = np.iinfo(np.uint8).max


def build_token_count_table(
    docs: DataFrame,
    tokenizer: str,
    slots: int = 2**19,
    sample_rows: int = 2000,
    sample_bytes: int = 2**22,
) -> HashTable:
    """Build a lookup table of token counts for frequent pre-tokens, using 9 bytes per slot for any corpus.

    The table is populated from a sample with the given bounds, and the more frequent pre-token is kept on a slot
    collision. It is only a cache: its contents never affect the resulting counts.
    """
    encoder = CachingEncoder(tokenizer, slots, room=sample_bytes)
    keys = [np.zeros(0, np.uint64)]
    token_counts = [np.zeros(0, np.int64)]
    for pretokens in map(
        split_pretokens, chunks(sample_texts(docs, sample_rows, sample_bytes))
    ):
        keys.append(pretokens.hashes())
        token_counts.append(
            encoder.locate(pretokens.data, pretokens.starts, pretokens.ends, keys[-1])[
                1
            ]
        )
    keys, first_indices, frequencies = np.unique(
        np.concatenate(keys), return_index=True, return_counts=True
    )
    token_counts = np.concatenate(token_counts)[first_indices]
    by_frequency = np.argsort(-frequencies, kind="stable")
    by_frequency = by_frequency[token_counts[by_frequency] <= _MAX_CACHED_TOKEN_COUNT]
    table = HashTable(slots, np.uint8)
    table.put(keys[by_frequency], token_counts[by_frequency])
    return table


def count_tokens(
    docs: DataFrame, tokenizer: str, table: HashTable | None = None
) -> DataFrame:
    """Add `n_tokens`, the text's token count under `tokenizer` (see `read_tokenizer`), without added special tokens.

    Each pre-token is looked up in the broadcast `table` (by default from `build_token_count_table` on `docs`), then in
    the worker-local cache, which encodes it on a miss. Pre-tokens are never shuffled. A special token string in the
    text counts as one token, and null or empty texts have none.
    """
    table = table or build_token_count_table(docs, tokenizer)
    broadcast_caches = docs.sparkSession.sparkContext.broadcast(
        (table, BroadcastTokenizer(tokenizer))
    )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        lookup_table, shared_tokenizer = broadcast_caches.value
        pretokens = split_pretokens(texts)
        keys = pretokens.hashes()
        token_counts = lookup_table.get(keys).astype(np.int64)
        misses = np.flatnonzero(token_counts == 0)
        starts = pretokens.starts[misses]
        ends = pretokens.ends[misses]
        _, token_counts[misses] = shared_tokenizer.encoder.locate(
            pretokens.data, starts, ends, keys[misses]
        )
        return pa.array(segment_sums(token_counts, pretokens.offsets))

    return docs.withColumn("n_tokens", text_udf(count_batch_tokens, "bigint")("text"))
