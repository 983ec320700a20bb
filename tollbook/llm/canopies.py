"""Candidate generation for the Jaccard join: find texts that share a PartEnum signature.

A text has roughly one signature per word, and very few are shared. Signatures are therefore shuffled as a few packed
binary values per task and cell (a range of one band's signatures), and only shared ones are expanded into rows. Texts
that share a signature are assigned to the canopy of their minimum key. Near-duplicates share hundreds of signatures
but few minimum keys, so each text belongs to few canopies, and any two similar texts have a canopy in common.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    lit,
    log1p,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tollbook.llm.batches import (
    to_binary_array,
    chunks,
    release_memory,
    to_list_array,
    counts_to_offsets,
    configure_workers,
    run_starts,
    segment_sums,
    to_byte_buffers,
    sanitize_text,
)
from tollbook.llm.hashing import HashTable, mix64, shingle_sets
from tollbook.llm.partenum import HASH_BITS, SignatureScheme
from tollbook.workspace import (
    checkpoint,
    checkpoint_with_aggregates,
    release_checkpoints,
)

_SHINGLES_AT_ONCE = 2**20
_SIGNATURES_PER_CELL = 2**21
# Enough bytes to distinguish signatures within a cell. A collision only adds a false-positive candidate.
_SIGNATURE_BYTES = 5
_SIZE_CLASSES_PER_E_FOLD = 256
_LEAST_COMMON = 3
_MOST_COMMON_SHINGLES = 2**18
_MOST_UNBUNDLED = 8
_MOST_TASKS_PER_PARTITION = 8
_SIGN = -(2**63)

# A _PARCEL row holds packed signatures and keys, and a _MATCH row a canopy and a key. Either can hold a bundle instead.
_BUNDLE = {"key": pa.int64(), "origin": pa.int64(), "members": pa.list_(pa.int64())}
_PARCEL = pa.schema(
    {"cell": pa.int32(), "signatures": pa.binary(), "keys": pa.binary(), **_BUNDLE}
)
_MATCH = pa.schema({"canopy": pa.int64(), **_BUNDLE})


def text_key() -> Column:
    """Hash the text to a negative 64-bit key. Texts with the same key share their candidates."""
    return xxhash64(sanitize_text()).bitwiseOR(lit(_SIGN))


def count_common_shingles(docs: DataFrame, width: int) -> HashTable:
    """Return approximate document frequencies of the most common shingles in a fixed-size hash table."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets_by_key in _distinct_shingle_sets(batches, width):
            shingles, doc_freqs = np.unique(
                np.concatenate(list(sets_by_key.values())), return_counts=True
            )
            is_common = doc_freqs >= _LEAST_COMMON
            yield pa.record_batch(
                {
                    "shingle": shingles[is_common].view(np.int64),
                    "uses": doc_freqs[is_common],
                }
            )

    counts_df = _keyed_texts(docs).mapInArrow(
        count_shingles, "shingle bigint, uses bigint"
    )
    counts_df, totals = checkpoint_with_aggregates(
        counts_df.groupBy("shingle").agg(F.sum("uses").alias("uses")),
        uses=F.sum("uses"),
    )
    # At most _MOST_COMMON_SHINGLES shingles can reach this share of the total, which bounds the collected result.
    common = counts_df.where(
        col("uses") * _MOST_COMMON_SHINGLES >= (totals["uses"] or 0)
    ).toArrow()
    release_checkpoints(counts_df)
    shingles, doc_freqs = (
        column.to_numpy() for column in common.sort_by([("uses", "descending")]).columns
    )
    table = HashTable(4 * _MOST_COMMON_SHINGLES, np.uint32)
    table.put(shingles.view(np.uint64), doc_freqs.clip(max=2**32 - 1))
    return table


def find_canopies(
    docs: DataFrame, sizes_df: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return a (`canopy`, `key`) row per canopy member. Each set's `size` in `sizes_df` determines the cell count."""
    spark = docs.sparkSession
    scheme = spark.sparkContext.broadcast(
        SignatureScheme(percent, count_common_shingles(docs, width))
    )
    buckets_df = sizes_df.groupBy(floor(log1p("size") * _SIZE_CLASSES_PER_E_FOLD)).agg(
        F.max("size"), count("*")
    )
    expected_signatures = scheme.value.expected_by_zone(
        (size, num_sets) for _, size, num_sets in buckets_df.collect()
    )
    cell_counts = 1 + expected_signatures.astype(np.int64) // _SIGNATURES_PER_CELL
    num_tasks = min(
        int(cell_counts.sum()),
        _MOST_TASKS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )

    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sets_by_key in _distinct_shingle_sets(batches, width):
            yield from _pack_by_cell(
                *_compute_signatures(sets_by_key, scheme.value), cell_counts
            )

    packed_df = _keyed_texts(docs).mapInArrow(
        generate_signatures, from_arrow_schema(_PARCEL)
    )
    # Cells are few and equally sized, so assign them round-robin. Hash partitioning would cause skew.
    packed_df = packed_df.repartitionById(num_tasks, "cell")
    matches_df = checkpoint(
        packed_df.groupBy("cell")
        .applyInArrow(_assign_canopies, from_arrow_schema(_MATCH))
        .distinct()
    )
    assignments_df = matches_df.where(col("canopy").isNotNull()).select("canopy", "key")
    # Deduplicate before exploding: an origin's bundles in a canopy mostly overlap, and texts per origin are bounded.
    bundle_members_df = (
        assignments_df.join(
            matches_df.where(col("canopy").isNull()).drop("canopy"), "key"
        )
        .groupBy("canopy", "origin")
        .agg(array_distinct(flatten(collect_list("members"))).alias("members"))
        .select("canopy", explode("members").alias("key"))
    )
    return (
        assignments_df.where(col("key") < 0).unionByName(bundle_members_df).distinct()
    )


def _keyed_texts(docs: DataFrame) -> DataFrame:
    configure_workers(docs.sparkSession)
    return docs.select(text_key().alias("key"), sanitize_text().alias("text"))


def _distinct_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[dict[int, np.ndarray]]:
    """Yield a task's shingle sets by text key in bounded groups, deduplicating each group before the shuffle."""
    sets_by_key, buffer_size = {}, 0
    for batch in batches:
        batch_sets = (
            shingles
            for texts in chunks(batch["text"])
            for shingles in shingle_sets(texts, width)
        )
        for key, shingles in zip(batch["key"].to_pylist(), batch_sets, strict=True):
            buffer_size += 0 if key in sets_by_key else len(shingles) + 16
            sets_by_key[key] = shingles
            if buffer_size >= _SHINGLES_AT_ONCE:
                yield sets_by_key
                sets_by_key, buffer_size = {}, 0
    if sets_by_key:
        yield sets_by_key
    release_memory()


def _compute_signatures(
    sets_by_key: dict[int, np.ndarray], scheme: SignatureScheme
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of signatures and text keys. Empties `sets_by_key` incrementally to free memory."""
    keys = list(sets_by_key)
    signatures = [scheme.signatures(sets_by_key.pop(key)) for key in keys]
    return np.concatenate(signatures), np.repeat(
        keys, [len(text_signatures) for text_signatures in signatures]
    )


def _shared_signature_mask(signatures: np.ndarray, min_dups: int) -> np.ndarray:
    """Return a boolean mask of the signatures that have at least `min_dups` other occurrences."""
    ordered = np.sort(signatures)
    return np.asarray(
        pc.is_in(
            signatures,
            pa.array(ordered[min_dups:][ordered[min_dups:] == ordered[:-min_dups]]),
        )
    )


def _group_by_signature(
    signatures: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct signatures, the keys sorted by (signature, key), and the offsets of each group of keys."""
    order = np.lexsort((keys, signatures))
    group_starts = np.flatnonzero(run_starts(signatures[order]))
    return (
        signatures[order[group_starts]],
        keys[order],
        np.append(group_starts, len(keys)),
    )


def _pack_by_cell(
    signatures: np.ndarray, keys: np.ndarray, cell_counts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Pack (signature, key) pairs by cell. `cell_counts` gives the number of cells in each zone.

    To avoid skew, texts that share a hot signature in this batch are grouped into a bundle with a non-negative ID.
    Only that ID and the minimum key are sent to the signature's cell; the bundle itself goes to an arbitrary cell.
    """
    is_hot = _shared_signature_mask(signatures, _MOST_UNBUNDLED)
    if is_hot.any():
        hot_signatures, members, offsets = _group_by_signature(
            signatures[is_hot], keys[is_hot]
        )
        bundle_ids = (
            segment_sums(mix64(members.view(np.uint64)), offsets) >> np.uint64(1)
        ).view(np.int64)
        origin = np.full(len(bundle_ids), keys.min())
        yield _build_record_batch(
            _PARCEL,
            cell=bundle_ids % cell_counts.sum(),
            key=bundle_ids,
            origin=origin,
            members=to_list_array(members, offsets),
        )
        signatures = np.concatenate(
            [signatures[~is_hot], hot_signatures, hot_signatures]
        )
        keys = np.concatenate([keys[~is_hot], members[offsets[:-1]], bundle_ids])

    zone, hash_prefix = np.divmod((signatures >> HASH_BITS - 24).view(np.int64), 2**24)
    cell = (
        counts_to_offsets(cell_counts)[zone] + (hash_prefix * cell_counts[zone] >> 24)
    ).astype(np.min_scalar_type(cell_counts.sum()))
    order = np.argsort(cell, kind="stable")
    offsets = np.append(np.flatnonzero(run_starts(cell[order])), len(order))
    packed = to_binary_array(
        _low_bytes(signatures[order]).ravel(), offsets * _SIGNATURE_BYTES
    )
    cell_ids = cell[order[offsets[:-1]]].astype(np.int64)
    yield _build_record_batch(
        _PARCEL,
        cell=cell_ids,
        signatures=packed,
        keys=to_binary_array(keys[order], offsets),
    )


def _build_record_batch(
    schema: pa.Schema, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build a record batch from the given columns, filling the remaining schema fields with nulls."""
    num_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema],
        schema=schema,
    )


def _low_bytes(signatures: np.ndarray) -> np.ndarray:
    return signatures.view(np.uint8).reshape(-1, 8)[:, :_SIGNATURE_BYTES]


def _assign_canopies(cell: pa.Table) -> pa.Table:
    """Assign keys that share a signature to the canopy of their minimum key. Bundle rows pass through."""
    packed = [
        to_byte_buffers(chunk)[0].reshape(-1, _SIGNATURE_BYTES)
        for chunk in cell["signatures"].chunks
    ]
    signatures = np.zeros(sum(map(len, packed)), np.uint64)
    np.concatenate(packed, out=_low_bytes(signatures))
    is_shared = _shared_signature_mask(signatures, 1)
    keys = np.concatenate(
        [to_byte_buffers(chunk)[0] for chunk in cell["keys"].chunks]
    ).view(np.int64)[is_shared]
    _, keys, offsets = _group_by_signature(signatures[is_shared], keys)
    min_keys, max_keys = (
        np.repeat(keys[indices], np.diff(offsets))
        for indices in (offsets[:-1], offsets[1:] - 1)
    )
    # Drop self-matches: duplicates of a text from different tasks share all signatures but yield no candidate pair.
    assignments = pa.table({"canopy": min_keys, "key": keys}).filter(
        min_keys != max_keys
    )
    assignments = assignments.group_by(["canopy", "key"], use_threads=False).aggregate(
        []
    )
    bundles = cell.select(list(_BUNDLE)).drop_null()
    return pa.concat_tables([assignments, bundles], promote_options="default").cast(
        _MATCH
    )
