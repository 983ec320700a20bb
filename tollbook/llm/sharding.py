"""Balanced label propagation for building evenly sized shards that co-locate linked documents.

Based on Ugander and Backstrom, "Balanced label propagation for partitioning massive graphs", 2013.
"""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log2,
    stack,
    when,
    zeroifnull,
)

from tollbook.functions.logic import array_literal
from tollbook.llm.prefix_sums import lot, range_block_id, with_prefix_sum
from tollbook.workspace import (
    checkpoint,
    checkpoint_with_aggregates,
    release_checkpoints,
    generate_unique_name,
)

# Moves are approved in batches (parcels): at most this many, or four per pair of shards if that is greater.
_MAX_PARCELS = 2**15
_GAIN_BUCKETS = 4


def exact_match_edges(docs: DataFrame, key_col: str) -> DataFrame:
    """Return edges `(a, b)` from each duplicate to the lowest `doc_id` with the same non-null `key_col` value."""
    canonical_ids = docs.groupBy(key_col).agg(
        F.min("doc_id").alias("b"), F.max("doc_id").alias("last")
    )
    # Checkpointing gives this side of the join its own shuffle, without which a skewed key would not be split.
    canonical_ids = checkpoint(canonical_ids.filter(col("b") != col("last")))
    return (
        docs.select(key_col, col("doc_id").alias("a"))
        .join(canonical_ids, key_col)
        .select("a", "b")
    )


def assign_shards(
    docs: DataFrame,
    edges: DataFrame,
    num_shards: int,
    slack: float = 0.01,
    max_iterations: int = 12,
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous, zero-based `slot` within it to rows with `doc_id` and `size`.

    Documents with `edges` `(a, b)` start evenly distributed. Each iteration proposes moving them to the shard with
    most of their neighbours, and approves the moves that most reduce the edge cut, provided no shard then exceeds the
    mean size by more than the fraction `slack`. Isolated documents then fill the shards, smaller ones last. Shard sizes
    thus differ from the mean by at most the slack plus about one document, and a group too large for a shard is split.

    Null or negative sizes count as 0. Linked rows with the same id move together, and rows with a null id have no
    edges. Self-loops, duplicate edges and edges to unknown ids are ignored. `docs` is scanned several times, so pass a
    narrow, materialized DataFrame.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    num_rows, total_size = docs.agg(
        count("*"), zeroifnull(F.sum(_non_negative_size()))
    ).first()
    both_directions = stack(lit(2), "a", "b", "b", "a").alias("doc_id", "voter")
    symmetric_edges = checkpoint(
        edges.filter(col("a") != col("b")).select(both_directions).distinct()
    )
    sizes = docs.groupBy("doc_id").agg(F.sum(_non_negative_size()).alias("size"))
    nodes = sizes.join(symmetric_edges.select("doc_id").distinct(), "doc_id")

    nodes, loads = _assign_to_least_loaded(nodes, np.zeros(num_shards, np.int64))
    nodes, loads = _propagate_labels(
        nodes,
        symmetric_edges,
        loads,
        (1 + slack) * total_size / num_shards,
        max_iterations,
    )

    labelled = checkpoint(
        docs.drop("shard").join(nodes.select("doc_id", "shard"), "doc_id", "left")
    )
    release_checkpoints(symmetric_edges)
    assigned = labelled.filter(col("shard").isNotNull())
    is_large = _non_negative_size() > total_size / max(num_rows, 1)
    for in_tier in (is_large, ~is_large):
        assigned_tier, loads = _assign_to_least_loaded(
            labelled.filter(col("shard").isNull() & in_tier), loads
        )
        assigned = assigned.unionByName(assigned_tier)
    sort_key = lot("doc_id", "size", seed=1)
    return with_prefix_sum(
        assigned,
        "slot",
        lit(1),
        ["shard"],
        range_block_id(sort_key, num_rows),
        [sort_key, "doc_id"],
    )


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write rows with a `shard` and a `slot` to a new directory as Parquet, partitioned by shard.

    Multiple tasks can write to one shard. Reading its files in filename order yields its rows in slot order.
    """
    df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    ).write.parquet(output_dir, partitionBy="shard")


def _non_negative_size() -> Column:
    return greatest(col("size").cast("bigint"), lit(0))


def _assign_to_least_loaded(
    df: DataFrame, loads: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Assign each row a `shard` by water-filling the least loaded shards. Return the rows and the updated loads."""
    num_rows, total_size = df.agg(
        count("*"), zeroifnull(F.sum(_non_negative_size()))
    ).first()
    target_load = np.min(
        (np.cumsum(np.sort(loads)) + total_size) / np.arange(1, len(loads) + 1)
    )
    bounds = np.cumsum(np.maximum(target_load - loads, 0))[:-1]
    offset_col = generate_unique_name("before")
    sort_key = lot("doc_id", "size")
    df = with_prefix_sum(
        df,
        offset_col,
        _non_negative_size(),
        [],
        range_block_id(sort_key, num_rows),
        [sort_key, "doc_id"],
    )
    crossed_bounds = F.filter(
        array_literal(bounds.tolist(), "double"),
        lambda bound: bound <= col(offset_col) + _non_negative_size() / 2,
    )
    df = checkpoint(df.withColumn("shard", F.size(crossed_bounds)).drop(offset_col))
    loads = loads.copy()
    for shard, added_size in (
        df.groupBy("shard").agg(F.sum(_non_negative_size())).collect()
    ):
        loads[shard] += added_size
    return df, loads


def _propagate_labels(
    nodes: DataFrame,
    edges: DataFrame,
    loads: np.ndarray,
    capacity: float,
    max_iterations: int,
) -> tuple[DataFrame, np.ndarray]:
    """Move nodes until convergence, until no move is approved in either direction, or for `max_iterations`."""
    checkpointed, idle_iterations = nodes, 0
    for iteration in range(max_iterations):
        proposals, stats = checkpoint_with_aggregates(
            _propose_moves(nodes, edges, len(loads), iteration),
            restless=count_if("restless"),
        )
        release_checkpoints(checkpointed)
        nodes = checkpointed = proposals
        if not stats["restless"]:
            break
        batch_keys = ["shard", "wanted", "parcel"]
        batches = (
            proposals.filter(col("gain") > 0)
            .groupBy(*batch_keys)
            .agg(*(F.sum(c).alias(c) for c in ("size", "gain")))
        )
        approved, loads = _approve_moves(
            batches.toArrow().sort_by([(key, "ascending") for key in batch_keys]),
            loads,
            capacity,
        )
        idle_iterations = 0 if approved.num_rows else idle_iterations + 1
        if idle_iterations == 2:
            break
        moves = nodes.sparkSession.createDataFrame(
            approved.select(batch_keys)
        ).withColumn("moved_to", col("wanted"))
        nodes = proposals.join(broadcast(moves), batch_keys, "left").withColumn(
            "shard", coalesce("moved_to", "shard")
        )
    return nodes, loads


def _propose_moves(
    nodes: DataFrame, edges: DataFrame, num_shards: int, iteration: int
) -> DataFrame:
    """Return each node with its target shard (`wanted`), edge cut reduction (`gain`) and move batch (`parcel`)."""
    nodes = nodes.select("doc_id", "size", "shard")
    votes = (
        edges.join(
            nodes.select(col("doc_id").alias("voter"), col("shard").alias("to")),
            "voter",
        )
        .groupBy("doc_id", "to")
        .agg(count("*").alias("votes"))
    )
    # Alternate the allowed direction between two shards on each iteration, so neighbours never swap shards.
    source, target = col("shard"), col("to")
    is_allowed = ((target > source).cast("int") + target + source + iteration) % 2 == 0
    encoded_best_move = F.max(when(is_allowed, col("votes") * num_shards + target))
    local_votes = zeroifnull(F.max(when(target == source, col("votes"))))
    num_splits = max(1, _MAX_PARCELS // (_GAIN_BUCKETS * num_shards**2))
    gain_bucket = least(floor(log2(greatest("gain", lit(1)))), lit(_GAIN_BUCKETS - 1))
    return (
        nodes.join(votes, "doc_id", "left")
        .groupBy("doc_id", "size", "shard")
        .agg(
            (encoded_best_move % num_shards).cast("int").alias("wanted"),
            (
                call_function("div", encoded_best_move, lit(num_shards)) - local_votes
            ).alias("gain"),
            (F.max("votes") > local_votes).alias("restless"),
        )
        .withColumn(
            "parcel",
            gain_bucket * num_splits
            + floor(lot("doc_id", seed=iteration) * num_splits),
        )
    )


def _approve_moves(
    batches: pa.Table, loads: np.ndarray, capacity: float
) -> tuple[pa.Table, np.ndarray]:
    """Return the approved move batches and the resulting shard loads.

    A shard's quota is its spare capacity plus its outgoing load. All batches start approved. While a shard exceeds
    its quota, its incoming batch with the lowest gain per unit of size is rejected.
    """
    source, target, size, gain = (
        batches[name].to_numpy() for name in ("shard", "wanted", "size", "gain")
    )
    limits = np.maximum(loads, capacity)
    loads = loads.copy()
    np.add.at(loads, target, size)
    np.subtract.at(loads, source, size)
    by_target = itertools.groupby(
        np.lexsort((size / gain, target)), key=lambda batch_idx: target[batch_idx]
    )
    incoming = {shard: list(ranked_batches) for shard, ranked_batches in by_target}
    is_approved = np.ones(batches.num_rows, bool)
    while loads[most_overloaded := np.argmax(loads - limits)] > limits[most_overloaded]:
        rejected_idx = incoming[most_overloaded].pop()
        is_approved[rejected_idx] = False
        loads[most_overloaded] -= size[rejected_idx]
        loads[source[rejected_idx]] += size[rejected_idx]
    return batches.filter(is_approved), loads
