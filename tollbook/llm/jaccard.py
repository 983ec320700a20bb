"""Near-duplicate detection using an exact Jaccard similarity self-join on word shingles.

A text's shingle set contains the 64-bit hash of every run of `width` consecutive words, after ASCII lowercasing and
splitting on ASCII whitespace. A shorter text has a single shingle of all its words. A null or blank text has an empty
set and matches nothing. Two texts match if their intersection is at least `percent` percent of their union.

Identical texts are deduplicated first. PartEnum signatures then group the rest into canopies, size and parity bitmap
filters prune most pairs within each canopy, and the remaining candidates are verified against their texts. No step
introduces false negatives.
"""

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from tollbook.llm.batches import chunks, text_udf, sanitize_text
from tollbook.llm.canopies import find_canopies, text_key
from tollbook.llm.hashing import shingle_sets
from tollbook.llm.partenum import max_hamming_distance, parity_bitmap
from tollbook.operators.graph import connected_components, relabel
from tollbook.operators.joins import broadcast_if_small, join_null_safe
from tollbook.workspace import (
    checkpoint,
    checkpoint_with_aggregates,
    keeping_only_the_result,
    release_checkpoints,
    generate_unique_name,
)

SHINGLE_WORDS = 5
LEAST_PERCENT = 75

# Comparisons within a canopy are split into square tiles with about this many texts per side.
_TILE_SIDE = 2048
# Tile sampling continues while the largest count of texts outside a canopy's core exceeds _THINNED_TILES tiles,
# and each pass reduces that count to less than _THINNED_SHARE of its previous value.
_THINNED_TILES = 2
_THINNED_SHARE = 0.9
_QUOTA_GROWTH = 32
_TEXT_NAME = "struct<doc_id: bigint, text_id: binary, component: binary>"


def near_duplicate_groups(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Matching is based on text, so rows with the same id but dissimilar texts are in different groups. Rows with a null
    id are matched like any other, and a group with only null ids has a null `component_id`.
    """
    rows = _assign_components(docs, width, percent)
    groups = rows.groupBy("component").agg(
        F.min("doc_id").alias("least"), F.count("component").alias("rows")
    )
    duplicate_groups = checkpoint(groups.filter(col("rows") > 1))
    return rows.join(duplicate_groups, "component", "left").select(
        "doc_id", "n_shingles", coalesce("least", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT
) -> DataFrame:
    """Keep one row with the smallest `doc_id` per group, or an arbitrary row if all its ids are null.

    Rows with null or blank text are always kept.
    """
    rows = _assign_components(docs, width, percent).filter(col("component").isNotNull())
    doc_counts = rows.groupBy("component", "doc_id", "text_id").agg(
        F.count("*").alias("rows")
    )
    sort_key = struct(isnull("doc_id").alias("nameless"), "doc_id", "text_id")
    groups = doc_counts.groupBy("component").agg(
        F.min(sort_key).alias("first"), F.sum("rows").alias("group_rows")
    )
    text_id_col = generate_unique_name("text_id")
    keep_col = generate_unique_name("stays")
    keep_flags = (
        doc_counts.join(checkpoint(groups.filter(col("group_rows") > 1)), "component")
        .filter((sort_key != col("first")) | (col("rows") > 1))
        .select(
            "doc_id",
            col("text_id").alias(text_id_col),
            (sort_key == col("first")).alias(keep_col),
        )
    )
    docs = docs.withColumn(text_id_col, _text_id())
    flagged_docs = join_null_safe(
        docs, broadcast_if_small(keep_flags), ["doc_id", text_id_col], "left"
    )
    deduplicated = flagged_docs.filter(col(keep_col)).dropDuplicates([text_id_col])
    return (
        flagged_docs.filter(isnull(keep_col))
        .unionByName(deduplicated)
        .drop(text_id_col, keep_col)
    )


@keeping_only_the_result
def similar_pairs(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT
) -> DataFrame:
    """Return each matching pair of distinct texts once, with their smallest ids `a` and `b` and their `jaccard`.

    The output is quadratic in the size of a near-duplicate group, so prefer `near_duplicate_groups` if groups suffice.
    """
    join = _SimilarityJoin(docs, width, percent)
    members = join.members()
    id_cols = ("a.doc_id", "b.doc_id")
    matches = join.links_among(
        join.proposals(
            members, _unresolved_canopies(members), seed=0, every_tile=True, quota=None
        )
    )
    return matches.select(
        least(*id_cols).alias("a"), greatest(*id_cols).alias("b"), "jaccard"
    )


@keeping_only_the_result
def _assign_components(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each row's `doc_id`, `text_id`, `n_shingles` and `component`, which is null for an empty shingle set."""
    join = _SimilarityJoin(docs, width, percent)
    component = when(col("size") > 0, col("text_id")).alias("component")
    rows = join.rows.select(
        "doc_id", "text_id", col("size").alias("n_shingles"), component
    )
    return relabel(rows, "component", join.components())


def _text_id() -> Column:
    return unhex(substring(sha2(sanitize_text(), 256), 1, 32))


class _SimilarityJoin:
    """The stages of one similarity join. `rows` holds a checkpointed shingle set summary for each row of `docs`."""

    def __init__(self, docs: DataFrame, width: int, percent: int) -> None:
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "the width must be at least 1, and the percentage from 1 to 100"
            )
        self.docs = docs.select(col("doc_id").cast("bigint"), "text")
        self.width = width
        self.percent = percent

        def summarize_shingles(texts: pa.Array) -> pa.Array:
            sets = shingle_sets(texts, width)
            return pa.array(
                [
                    {"size": len(shingles), "bitmap": parity_bitmap(shingles)}
                    for shingles in sets
                ]
            )

        summary = text_udf(summarize_shingles, "struct<size: bigint, bitmap: binary>")(
            "text"
        ).alias("set")
        rows = self.docs.select(
            "doc_id", _text_id().alias("text_id"), text_key().alias("key"), summary
        )
        self.rows = checkpoint(rows.select("*", "set.*").drop("set"))
        self.canopies = checkpoint(find_canopies(self.docs, self.rows, width, percent))
        canopy_rows = self.rows.join(
            broadcast_if_small(self.canopies.select("key").distinct()), "key"
        )
        grouped_by_text = canopy_rows.groupBy("key", "text_id", "size", "bitmap")
        self.texts = checkpoint(grouped_by_text.agg(F.min("doc_id").alias("doc_id")))

    def members(self) -> DataFrame:
        """Return one row per `canopy` and `text_id`, with each text in its own `component`."""
        return self.canopies.join(self.texts, "key").select(
            "canopy", "text_id", col("text_id").alias("component")
        )

    def components(self) -> DataFrame:
        """Merge components until no two texts in different components can match.

        Only cross-component pairs are considered, and each text verifies its closest candidates first, so a group of
        near duplicates costs about one verification per text. Large canopies are first reduced using a sample of their
        tiles. After that all tiles are compared, and the candidate quota grows until no text has candidates left.
        """
        components = self.texts.select(
            col("text_id").alias("node"), col("text_id").alias("component")
        )
        members, quota, sampling, prev_max_non_core = (
            checkpoint(self.members()),
            1,
            True,
            math.inf,
        )
        for seed in itertools.count():
            canopies, stats = checkpoint_with_aggregates(
                _unresolved_canopies(members), outsiders=F.max("outsiders")
            )
            if not stats["outsiders"]:
                break
            sampling = (
                sampling
                and _THINNED_TILES * _TILE_SIDE
                < stats["outsiders"]
                < _THINNED_SHARE * prev_max_non_core
            )
            prev_max_non_core = stats["outsiders"]
            candidates = self.proposals(members, canopies, seed, not sampling, quota)
            candidates, stats = checkpoint_with_aggregates(
                candidates, waiting=count_if(col("turn") > quota)
            )
            edges = self.links_among(candidates.filter(col("turn") <= quota))
            edges, edge_stats = checkpoint_with_aggregates(
                edges.select("a.component", "b.component").toDF("a", "b"),
                links=F.count("*"),
            )
            remaining = members
            if edge_stats["links"]:
                merged = connected_components(edges)
                components, remaining = (
                    relabel(df, "component", merged) for df in (components, members)
                )
            if not sampling:
                if not stats["waiting"]:
                    break
                pending = members.join(
                    candidates.filter(col("turn") > quota).select("a.text_id"),
                    "text_id",
                )
                remaining = remaining.join(
                    pending.select("canopy").distinct(), "canopy"
                )
                quota *= _QUOTA_GROWTH
            members, prev_members = checkpoint(remaining), members
            release_checkpoints(prev_members, canopies, candidates, edges)
        return checkpoint(components.filter(col("node") != col("component")))

    def proposals(
        self,
        members: DataFrame,
        canopies: DataFrame,
        seed: int,
        every_tile: bool,
        quota: int | None,
    ) -> DataFrame:
        """Return cross-component pairs `a`, `b` that pass the filters, with b's rank among a's candidates as `turn`.

        Texts outside a canopy's largest component probe all texts in that canopy. If `quota` is set, each text gets
        up to `quota + 1` candidates.
        """
        is_probe = col("component") != col("core")
        text_ref = struct("doc_id", "text_id", "component").alias("name")
        tile_entry = struct(
            text_ref,
            "bitmap",
            "size",
            "seeker",
            "partner",
            (~is_probe).alias("in_core"),
        )
        tiles = (
            members.join(canopies, "canopy")
            .join(self.texts, "text_id")
            .select("*", inline(_assign_tiles(is_probe, seed, every_tile)))
            .groupBy("canopy", "tile")
            .agg(collect_list(tile_entry).alias("guests"))
        )
        compare = functools.partial(
            _compare_tiles, percent=self.percent, most=quota and quota + 1
        )
        pairs = tiles.select("guests").mapInArrow(
            compare, f"a {_TEXT_NAME}, b {_TEXT_NAME}, distance double"
        )
        distance_window = Window.partitionBy("a").orderBy("distance", "b.text_id")
        pairs = pairs.groupBy("a", "b").agg(F.max("distance").alias("distance"))
        pairs = pairs.select("a", "b", row_number().over(distance_window).alias("turn"))
        return pairs.filter(col("turn") <= quota + 1) if quota else pairs

    def links_among(self, pairs: DataFrame) -> DataFrame:
        """Verify candidate pairs `a`, `b` and return matches with their `jaccard`. Only candidate texts are shuffled."""
        width = self.width

        def compute_overlap(left: pa.Array, right: pa.Array) -> pa.Array:
            sides = (
                (
                    shingles
                    for texts in chunks(side)
                    for shingles in shingle_sets(texts, width)
                )
                for side in (left, right)
            )
            return pa.array([_overlap(*sets) for sets in zip(*sides, strict=True)])

        pair_keys = array(
            *(struct(f"{side}.doc_id", f"{side}.text_id") for side in "ab")
        )
        texts = self.docs.select(
            "doc_id", _text_id().alias("text_id"), sanitize_text().alias("text")
        )
        exploded_pairs = broadcast_if_small(pairs.select("a", "b", inline(pair_keys)))
        text_aggs = [
            F.max(when(col("text_id") == col(f"{side}.text_id"), col("text")))
            for side in "ab"
        ]
        overlap_udf = arrow_udf(
            compute_overlap, "struct<both: bigint, either: bigint>"
        ).asNondeterministic()
        return (
            join_null_safe(texts, exploded_pairs, ["doc_id", "text_id"])
            .groupBy("a", "b")
            .agg(text_aggs[0].alias("left"), text_aggs[1].alias("right"))
            .select("a", "b", overlap_udf("left", "right").alias("sizes"))
            .filter(100 * col("sizes.both") >= self.percent * col("sizes.either"))
            .select(
                "a", "b", (col("sizes.both") / col("sizes.either")).alias("jaccard")
            )
        )


def _unresolved_canopies(members: DataFrame) -> DataFrame:
    """Return one row per `canopy` with multiple components.

    `texts` is the canopy's size, `core` its largest component, and `outsiders` the number of texts outside the core.
    """
    largest = F.min(struct((-col("count")).alias("fewer"), "component"))
    return (
        members.groupBy("canopy", "component")
        .count()
        .groupBy("canopy")
        .agg(
            F.sum("count").alias("texts"),
            largest["component"].alias("core"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .filter(col("outsiders") > 0)
    )


def _assign_tiles(is_probe: Column, seed: int, every_tile: bool) -> Column:
    """Assign a text to tiles of its canopy as a probe (`seeker`), a candidate (`partner`) or both.

    Tiles form a grid. Each text is a candidate in one column, and probe texts also probe one row. Without `every_tile`,
    each column is a single tile whose texts are compared only with each other.
    """
    num_rows, num_cols = (
        ceil(col(count_col) / _TILE_SIDE) for count_col in ("outsiders", "texts")
    )
    row, column = (
        pmod(xxhash64(lit(seed), "canopy", "text_id"), count)
        for count in (num_rows, num_cols)
    )

    def assign(tile: Column, as_probe: Column | bool, as_candidate: bool) -> Column:
        return struct(
            tile.alias("tile"),
            lit(as_probe).alias("seeker"),
            lit(as_candidate).alias("partner"),
        )

    if not every_tile:
        return array(assign(column, is_probe, True))
    row_indices, col_indices = (
        sequence(lit(0), count - 1) for count in (num_rows, num_cols)
    )
    column_tiles = transform(
        row_indices,
        lambda i: assign(i * num_cols + column, is_probe & (i == row), True),
    )
    row_tiles = transform(
        array_remove(col_indices, column),
        lambda j: assign(row * num_cols + j, True, False),
    )
    return when(is_probe, concat(column_tiles, row_tiles)).otherwise(column_tiles)


def _overlap(left: np.ndarray, right: np.ndarray) -> dict[str, int]:
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return {
        "both": intersection_size,
        "either": len(left) + len(right) - intersection_size,
    }


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], percent: int, most: int | None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = batch["guests"].flatten()
        text_refs, bitmaps, *scalar_fields = entries.flatten()
        sizes, is_probe, is_candidate, in_core = map(np.asarray, scalar_fields)
        # The higher-ranked text emits each pair. The core ranks lowest because its texts never probe.
        ranks = (
            np.asarray(pc.rank(text_refs.field("component"), tiebreaker="dense"))
            * ~in_core
        )
        offsets = np.asarray(batch["guests"].offsets)
        buffer, buffer_size = [], 0
        for start, end in itertools.pairwise((offsets - offsets[0]).tolist()):
            tile = _Tile(sizes[start:end], bitmaps[start:end].to_pylist(), percent)
            for probe in np.flatnonzero(is_probe[start:end]).tolist():
                eligible = is_candidate[start:end] & (
                    ranks[start:end] < ranks[start + probe]
                )
                candidates, distances = tile.nearest(probe, eligible, most)
                buffer.append(
                    (
                        np.full(len(candidates), start + probe),
                        start + candidates,
                        distances,
                    )
                )
                buffer_size += len(candidates) + 1
            if buffer and (buffer_size >= 2**16 or end == len(entries)):
                a, b, distances = map(np.concatenate, zip(*buffer, strict=True))
                yield pa.record_batch(
                    {
                        "a": text_refs.take(a),
                        "b": text_refs.take(b),
                        "distance": distances,
                    }
                )
                buffer, buffer_size = [], 0


class _Tile:
    """Sizes and parity bitmaps for a bounded number of shingle sets."""

    def __init__(self, sizes: np.ndarray, bitmaps: list[bytes], percent: int) -> None:
        self.sizes = sizes
        self.bitmaps = [np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps]
        self.widths = np.array([len(bitmap) for bitmap in self.bitmaps])
        self.percent = percent
        self._folded: dict[int, np.ndarray] = {}

    def nearest(
        self, probe: int, eligible: np.ndarray, most: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and distances of up to `most` eligible sets that may match set `probe`, nearest first."""
        sizes, size = self.sizes, self.sizes[probe]
        candidates = np.flatnonzero(
            eligible
            & (100 * np.minimum(sizes, size) >= self.percent * np.maximum(sizes, size))
        )
        if not len(candidates):
            return candidates, np.zeros(0)
        bitmaps = self._at_width(min(self.widths[probe], self.widths[candidates].min()))
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[probe]).sum(
            axis=1
        )
        combined_sizes = sizes[candidates] + size
        passed = np.flatnonzero(
            hamming_distances <= max_hamming_distance(combined_sizes, self.percent)
        )
        distances = hamming_distances[passed] / combined_sizes[passed]
        top_k = np.argsort(distances, kind="stable")[:most]
        return candidates[passed[top_k]], distances[top_k]

    def _at_width(self, width: int) -> np.ndarray:
        if width not in self._folded:
            self._folded[width] = np.zeros((len(self.bitmaps), width), np.uint64)
            for row in np.flatnonzero(self.widths >= width).tolist():
                self._folded[width][row] = np.bitwise_xor.reduce(
                    self.bitmaps[row].reshape(-1, width)
                )
        return self._folded[width]
