"""Exact single-linkage clustering of sets by Jaccard similarity, without an all-pairs comparison.

Three optimisations keep the cost near linear when many sets share items, without changing the result:

- Identical sets are deduplicated.
- Each set is indexed only by its rarest items, enough that any similar set must contain at least one
  (prefix filtering; Xiao, Wang, Lin and Yu, 2008).
- For each item, a few probe sets per iteration are compared with the sets outside their group,
  then removed from that item's entries. The item is resolved once its remaining sets are all in one group.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tollbook.functions.logic import ratio_margin
from tollbook.operators.graph import connected_components, relabel
from tollbook.workspace import (
    checkpoint,
    checkpoint_with_aggregates,
    keeping_only_the_result,
)

# An inverted index entry: the set's id, its size, the item's position in it, and its current group.
_INDEX_ENTRY_COLUMNS = ("id", "size", "position", "group")
_PROBE_GROWTH = 4
_SETS_PER_TILE = 256


@dataclass(frozen=True)
class _SimilarityThreshold:
    min_jaccard: Fraction
    min_common: int

    def is_met_by(self, overlap: Column) -> Column:
        """Return whether sets of `size` and `probe_size` that share `overlap` items meet the threshold."""
        union_size = col("size") + col("probe_size") - overlap
        return (overlap >= self.min_common) & (
            ratio_margin(overlap, union_size, self.min_jaccard) >= 0
        )

    def fewest_common(self) -> Column:
        """Return the minimum overlap that a set of `size` must have with any similar set."""
        min_jaccard_overlap = ceil(
            col("size") * self.min_jaccard.numerator / self.min_jaccard.denominator
        )
        return greatest(min_jaccard_overlap, lit(self.min_common))


@keeping_only_the_result
def similar_set_groups(
    members: DataFrame,
    min_jaccard: Fraction,
    min_common: int = 1,
    first_probes: int = 16,
) -> DataFrame:
    """Cluster sets given as distinct `(name, item)` rows, returning each set's `name`, `size` and `group`.

    Two sets are linked into a group if they share at least `min_common` items and meet `min_jaccard`. Any number
    of sets may share an item, but each set must fit in a single row.
    """
    threshold = _SimilarityThreshold(min_jaccard, min_common)
    named_sets = checkpoint(_sort_items_by_frequency(checkpoint(members)))
    sets = (
        named_sets.filter(col("size") >= min_common)
        .groupBy("items", "size")
        .agg(F.min("name").alias("id"))
    )
    groups = named_sets.join(sets, ["items", "size"], "left").select(
        "name", "size", coalesce("id", "name").alias("group")
    )
    index = _build_prefix_index(sets, threshold)
    num_probes = first_probes
    while True:
        index, counts = checkpoint_with_aggregates(
            _choose_probes(index, num_probes), waiting=count_if("is_waiting")
        )
        components = connected_components(
            _verify_candidate_pairs(_generate_candidate_pairs(index), sets, threshold)
        )
        if not counts["waiting"]:
            return relabel(groups, "group", components)
        groups = relabel(groups, "group", components)
        index = relabel(
            index.filter(~col("is_probe")).select("item", *_INDEX_ENTRY_COLUMNS),
            "group",
            components,
        )
        num_probes *= _PROBE_GROWTH


def _sort_items_by_frequency(members: DataFrame) -> DataFrame:
    item_counts = members.groupBy("item").agg(count("*").alias("holders"))
    items = sort_array(collect_list(struct("holders", "item")))["item"]
    return (
        members.join(item_counts, "item")
        .groupBy("name")
        .agg(items.alias("items"), count("*").alias("size"))
    )


def _build_prefix_index(sets: DataFrame, threshold: _SimilarityThreshold) -> DataFrame:
    prefix = F.slice(
        "items", 1, (col("size") - threshold.fewest_common() + 1).cast("int")
    )
    return sets.select(
        "id",
        "size",
        posexplode(prefix).alias("position", "item"),
        col("id").alias("group"),
    )


def _choose_probes(index: DataFrame, num_probes: int) -> DataFrame:
    """Filter to unresolved items and sample about `num_probes` sets outside each item's largest group as probes.

    The other sets outside that group are flagged `is_waiting` and deferred to a later iteration.
    """
    largest_group = F.max(struct("count", "group"))
    unresolved_items = (
        index.groupBy("item", "group")
        .count()
        .groupBy("item")
        .agg(
            largest_group["group"].alias("largest_group"),
            (F.sum("count") - largest_group["count"]).alias("outsiders"),
            ceil(F.sum("count") / _SETS_PER_TILE).alias("tiles"),
        )
        .filter(col("outsiders") > 0)
    )
    is_sampled = pmod(xxhash64(lit(num_probes), "id"), col("outsiders")) < num_probes
    is_outside_largest = col("group") != col("largest_group")
    return index.join(unresolved_items, "item").withColumns(
        {
            "is_probe": is_outside_largest & is_sampled,
            "is_waiting": is_outside_largest & ~is_sampled,
        }
    )


def _generate_candidate_pairs(index: DataFrame) -> DataFrame:
    """Pair each probe with sets from other groups indexed by the same item. Hot items are salted by `tile`."""
    probes = index.filter("is_probe").select(
        "item",
        explode(sequence(lit(0), col("tiles") - 1)).alias("tile"),
        *(col(name).alias(f"probe_{name}") for name in _INDEX_ENTRY_COLUMNS),
    )
    salted_index = index.withColumn("tile", pmod(xxhash64("id"), col("tiles")))
    # Use a fixed partition count: AQE would size partitions by their input, not by the pairs they produce.
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_canonical_pair = ~col("is_probe") | (col("probe_id") < col("id"))
    return (
        salted_index.repartition(num_partitions, "item", "tile")
        .join(probes, ["item", "tile"])
        .filter((col("group") != col("probe_group")) & is_canonical_pair)
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: _SimilarityThreshold
) -> DataFrame:
    """Return group edges `(a, b)` for pairs that meet the threshold, pruning by position before joining items."""
    # From the first item that two sets share, their overlap is bounded by the length of the shorter suffix.
    max_overlap = least(
        col("size") - col("position"), col("probe_size") - col("probe_position")
    )
    set_items = sets.select("id", "items")
    return (
        pairs.filter(threshold.is_met_by(max_overlap))
        .select("id", "size", "group", "probe_id", "probe_size", "probe_group")
        .distinct()
        .join(set_items, "id")
        .join(set_items.toDF("probe_id", "probe_items"), "probe_id")
        .filter(threshold.is_met_by(size(array_intersect("items", "probe_items"))))
        .select(col("group").alias("a"), col("probe_group").alias("b"))
    )
