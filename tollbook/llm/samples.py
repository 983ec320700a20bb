"""Bounded sampling for model fitting, and the split between training and held-out documents."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, octet_length, xxhash64

from tollbook.llm.batches import sanitize_text
from tollbook.llm.prefix_sums import lot
from tollbook.workspace import checkpoint, scratch_checkpoints

NUM_FOLDS = 5

_MIN_TEXTS = 16


class LabelSample(NamedTuple):
    """Sampled document `ids` for one class, and the `total` number of documents in that class."""

    ids: pa.Table
    total: int


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout, whose labels must not be trained on. False for null ids."""
    return (crc32(col(id_col).cast("string").cast("binary")) % NUM_FOLDS).eqNullSafe(0)


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one `label` per `doc_id` outside the holdout, dropping non-binary and conflicting labels."""
    return (
        labels.filter(
            col("doc_id").isNotNull() & ~is_held_out() & col(label_col).isin(0, 1)
        )
        .groupBy("doc_id")
        .agg(
            F.min(label_col).cast("int").alias("label"),
            F.max(label_col).alias("highest"),
        )
        .filter(col("label") == col("highest"))
        .drop("highest")
    )


def collect_sample(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect a deterministic uniform sample of at most `max_rows` distinct rows, independent of partitioning.

    The rows are counted first so that about `2 * max_rows` candidates pass the filter, regardless of the task count.
    """
    sample_key = lot(*df.columns)
    candidates = df.filter(sample_key * df.count() < 2 * max_rows)
    return (
        candidates.distinct().orderBy(sample_key, *df.columns).limit(max_rows).toArrow()
    )


def join_sample(
    df: DataFrame, sample: pa.Table, join_keys: str | list[str]
) -> DataFrame:
    """Inner join `df` with a collected sample, broadcasting the sample to avoid a shuffle."""
    return df.join(broadcast(df.sparkSession.createDataFrame(sample)), join_keys)


def sample_labels(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> list[LabelSample]:
    """Sample at most `max_rows` ids from `docs` per class, returning the samples in `label` order (0, then 1)."""
    matched_labels = labels.select("doc_id", "label").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    with scratch_checkpoints():
        matched_labels = checkpoint(matched_labels)
        ids_by_class = (
            matched_labels.filter(col("label") == label).select("doc_id")
            for label in (0, 1)
        )
        return [
            LabelSample(collect_sample(ids, max_rows), ids.count())
            for ids in ids_by_class
        ]


def sample_texts(docs: DataFrame, max_rows: int, max_bytes: int) -> pa.Array:
    """Collect at most `max_rows` distinct, untruncated texts totalling at most `max_bytes`.

    Sampling uses only hashes and sizes, so only the selected texts leave the tasks that read them. Texts larger
    than 1/16 of `max_bytes` are excluded.
    """
    texts = docs.select(sanitize_text().alias("text"))
    texts = texts.withColumns({"key": xxhash64("text"), "size": octet_length("text")})
    candidates = collect_sample(texts.select("key", "size"), max_rows)
    candidates = candidates.filter(
        candidates["size"].to_numpy() <= max_bytes // _MIN_TEXTS
    )
    selected = candidates.filter(
        np.cumsum(candidates["size"].to_numpy(), dtype=np.int64) <= max_bytes
    )
    if not selected.num_rows:
        return pa.array([], pa.string())
    sampled_texts = join_sample(texts, selected, ["key", "size"]).dropDuplicates(
        ["key"]
    )
    return sampled_texts.toArrow().sort_by("key")["text"].combine_chunks()
