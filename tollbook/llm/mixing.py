"""Mix data sources to target weights using systematic sampling."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log1p,
    regexp_count,
    row_number,
    sequence,
    struct,
    to_json,
    try_divide,
    when,
    zeroifnull,
)

from tollbook.llm.prefix_sums import ROWS_PER_BLOCK, lot, with_prefix_sum
from tollbook.operators.joins import broadcast_if_small, join_null_safe
from tollbook.workspace import checkpoint_with_aggregates, generate_unique_name

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]

# Sum expected copy counts as decimals so that totals do not depend on summation order.
_COPIES_TYPE = "decimal(18, 12)"
_SIZE_BUCKETS_PER_LOG_UNIT = 32
# Duplicate documents fall into the same size bucket, so split buckets even for small sources.
_MIN_BLOCKS_PER_BUCKET = 16


def word_count(column: Column | str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(column, lit(r"\S+"))).cast("bigint")


def weights_by_name(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources get weight 0 and are excluded from the mix."""
    cases = [
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(0.0)))


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by name, with nulls last.

    The global sort covers only the source names, one row per source.
    """
    index = (
        row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    ) % len(weights)
    return lambda sources: sources.withColumn(
        "weight", get(lit([float(weight) for weight in weights]), index)
    )


def compute_source_targets(
    docs: DataFrame, weighting: Weighting, fraction: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Return each source's row count (`documents`), total size (`source_size`) and `target` size in the mix.

    `fraction` of the corpus size is allocated to sources by weight. Each source is capped at `max_copies` times its
    own size, and any excess is redistributed by weight for as long as some source is below its cap.
    """
    sources = docs.groupBy("source").agg(
        count("*").alias("documents"), F.sum(_non_negative_size()).alias("source_size")
    )
    sources, totals = checkpoint_with_aggregates(
        weighting(sources), size=zeroifnull(F.sum("source_size"))
    )
    cap = col("source_size") * max_copies
    weight = greatest("weight", lit(0.0))
    budget, uncapped_weight = 0.0, 1.0
    while True:
        is_capped = weight * budget / uncapped_weight > cap
        capped_size, next_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_budget = fraction * totals["size"] - (capped_size or 0)
        if not next_weight or next_budget / next_weight <= budget / uncapped_weight:
            return sources.withColumn(
                "target", least(weight * budget / uncapped_weight, cap)
            ).drop("weight")
        budget, uncapped_weight = next_budget, next_weight


def sample_copy_counts(
    docs: DataFrame,
    weighting: Weighting,
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add `source_size`, `target` and the sampled number of `copies` to rows with `doc_id`, `source` and `size`.

    Each document's expected copy count is `target / source_size`. Systematic sampling accumulates these counts from a
    random offset per source and selects a document once for each integer its interval crosses, so the actual count is
    the expected count rounded up or down. Documents are ordered by size, which keeps each source within about one
    document of its target. Results are deterministic for a given seed.

    Null is treated as a regular source, and null or negative sizes count as 0. A source of total size 0 gets no copies.
    `docs` is scanned three times and shuffled once, by block, so that a large source is spread across many tasks.
    """
    doc_count_col = generate_unique_name("documents")
    prefix_sum_col = generate_unique_name("before")
    targets = compute_source_targets(
        docs, weighting, fraction, max_copies
    ).withColumnRenamed("documents", doc_count_col)
    docs = join_null_safe(
        docs.drop("source_size", "target"), broadcast_if_small(targets), ["source"]
    )

    expected = zeroifnull(try_divide("target", "source_size")).cast(_COPIES_TYPE)
    random_key = lot("doc_id", seed=seed)
    blocks_per_bucket = _MIN_BLOCKS_PER_BUCKET + floor(
        col(doc_count_col) / (10 * ROWS_PER_BLOCK)
    )
    size_bucket = floor(log1p(_non_negative_size()) * _SIZE_BUCKETS_PER_LOG_UNIT)
    block_id = size_bucket * blocks_per_bucket + floor(random_key * blocks_per_bucket)
    key_col = generate_unique_name("source")
    docs = docs.withColumn(key_col, to_json(struct("source")))
    docs = with_prefix_sum(
        docs,
        prefix_sum_col,
        expected,
        [key_col],
        block_id,
        [_non_negative_size(), random_key, "doc_id"],
    )

    start = col(prefix_sum_col) + lot("source", seed=seed).cast(_COPIES_TYPE)
    return docs.withColumn(
        "copies", (floor(start + expected) - floor(start)).cast("int")
    ).drop(key_col, doc_count_col, prefix_sum_col)


def explode_copies(sampled_docs: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a zero-based `copy` index."""
    return sampled_docs.filter(col("copies") > 0).withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )


def _non_negative_size() -> Column:
    return greatest(col("size").cast("bigint"), lit(0))
