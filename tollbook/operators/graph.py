"""Graph algorithms implemented as iterative joins. Checkpoints in the shared directory truncate the lineage."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from tollbook.functions.logic import sum_if
from tollbook.operators.joins import union_measures, size_in_bytes, with_join_hint
from tollbook.workspace import (
    checkpoint_with_aggregates,
    keeping_only_the_result,
    release_checkpoints,
)

_STEPS_PER_CHECKPOINT = 8
_MAX_CHECKPOINTS = 500


@keeping_only_the_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges `(a, b)` with its `component`, identified by one of its nodes.

    Each node is contracted into its minimum-hash neighbour until no edges remain. Reseeding the hash shrinks
    the graph by a constant factor per iteration, so even a long chain takes O(log n) iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    contractions = []
    for seed in itertools.count():
        edges = _normalize_edges(edges)
        edges, stats = checkpoint_with_aggregates(edges, size=size_in_bytes(edges))
        representatives = _find_min_hash_neighbours(edges, seed)
        if not stats["size"]:
            break
        # There are at most two nodes per edge. Once the graph is small, the joins no longer need to shuffle it.
        contractions.append((representatives, 2 * stats["size"]))
        representatives = with_join_hint(*contractions[-1])
        edges = relabel(relabel(edges, "a", representatives), "b", representatives)
    # Compose the mappings in reverse, so each join is only as large as the graph was in that iteration.
    components, size = contractions.pop() if contractions else (representatives, 0)
    for mapping, mapping_size in reversed(contractions):
        components = relabel(mapping, "component", with_join_hint(components, size))
        size = mapping_size
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a `component`: the node with the minimum hash among itself and its neighbours."""
    endpoints = [
        struct(xxhash64(lit(seed), column).alias("lot"), col(column).alias("name"))
        for column in ("a", "b")
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*endpoints).alias("choice")
        )
        .groupBy("node")
        .agg(F.min("choice")["name"].alias("component"))
    )


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their component labels. Unmatched nodes are left unchanged."""
    mapping = components.select(
        col("node").alias(column), col("component").alias("_label")
    )
    return (
        df.join(mapping, column, "left")
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank `score` of each `node`, given edges `(source, target, weight)`.

    Scores sum to 1, with an L1 error of at most `tolerance`. Each iteration propagates scores along the edges and adds
    a uniform teleport term. That term only scales the solution, so it is updated only at checkpoints. Each iteration
    in between takes one join and one sum, with no global aggregation.
    """
    if not 0 < damping < 1:
        raise ValueError("the damping must lie between 0 and 1")
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    probability = damping * col("weight") / col("outgoing")
    transitions = edges.join(out_weights, "source").select(
        col("source").alias("node"), "target", probability.alias("chance")
    )
    # A self-loop with a null probability keeps each node in every iteration and carries its previous score.
    self_loops = nodes.select("node", col("node").alias("target"))
    links, stats = checkpoint_with_aggregates(
        union_measures(transitions, self_loops), nodes=count_if(isnull("chance"))
    )
    if not stats["nodes"]:
        return nodes.select("node", lit(0.0).alias("score"))

    scores = links.filter(isnull("chance")).select(
        "node", lit(1 / stats["nodes"]).alias("score")
    )
    last_checkpoint = scores
    teleport_mass = 1 - damping
    for _ in range(_MAX_CHECKPOINTS):
        for _ in range(_STEPS_PER_CHECKPOINT):
            scores = _propagate_scores(links, scores, teleport_mass / stats["nodes"])
        relative_change = F.sum(F.abs(col("score") - col("before"))) / F.sum("score")
        scores, totals = checkpoint_with_aggregates(
            scores, now=F.sum("score"), before=F.sum("before"), change=relative_change
        )
        release_checkpoints(last_checkpoint)
        last_checkpoint = scores
        scores = scores.select("node", (col("score") / totals["now"]).alias("score"))
        # The change shrinks by a factor of `damping` per iteration, and normalization at most doubles the error.
        if 2 * totals["change"] * damping / (1 - damping) <= tolerance:
            release_checkpoints(links)
            return scores
        teleport_mass = 1 - (totals["now"] - teleport_mass) / totals["before"]
    raise RuntimeError(f"the scores did not come within {tolerance} of the solution")


def _propagate_scores(
    links: DataFrame, scores: DataFrame, teleport_score: float
) -> DataFrame:
    return (
        links.join(scores.select("node", "score").hint("shuffle_hash"), "node")
        .groupBy(col("target").alias("node"))
        .agg(
            (F.sum(col("score") * zeroifnull("chance")) + teleport_score).alias(
                "score"
            ),
            sum_if("score", isnull("chance")).alias("before"),
        )
    )
