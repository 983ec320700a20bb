import zlib
from itertools import combinations
from random import Random

import pyarrow.parquet as pq

from tests.compare import assert_same_rows, to_sorted_rows
from tests.llm.corpus import preserves_columns, with_conflicting_columns
from tollbook.llm import queries
from tollbook.llm.sharding import assign_shards, exact_match_edges, write_shards


def create_sized_docs(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, size bigint")


def linked(spark, pairs):
    return spark.createDataFrame(list(pairs), "a bigint, b bigint")


def assert_balanced_and_contiguous(
    sharded_pdf, num_shards: int, slack: float = 0.01
) -> None:
    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(num_shards))
    assert (
        shard_sizes.max()
        <= (1 + slack) * shard_sizes.mean() + sharded_pdf["size"].max()
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded_pdf.groupby("shard").slot
    )


def test_duplicate_texts_are_colocated_in_balanced_shards(spark, medium_data):
    sharded_pdf = queries.balanced_shards(spark, medium_data).toPandas()
    texts = dict(
        to_sorted_rows(queries.documents(spark, medium_data).select("doc_id", "text"))
    )
    expected = {
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert sorted(
        sharded_pdf[["doc_id", "size", "text_crc32"]].itertuples(index=False)
    ) == sorted(expected)
    assert_balanced_and_contiguous(sharded_pdf, 16)
    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert shard_sizes.max() < 1.03 * shard_sizes.min()
    assert sharded_pdf.groupby("text_crc32").shard.nunique().max() == 1


def test_communities_are_colocated_even_when_every_document_has_edges(spark):
    rng = Random(0)
    edges = [
        pair
        for start in range(0, 800, 10)
        for pair in combinations(range(start, start + 10), 2)
    ]
    edges += [(rng.randrange(800), rng.randrange(800)) for _ in range(100)]
    docs = create_sized_docs(spark, ((n, rng.randint(1, 9)) for n in range(800)))
    sharded_pdf = assign_shards(docs, linked(spark, edges), 4, slack=0.03).toPandas()
    assert_balanced_and_contiguous(sharded_pdf, 4, slack=0.03)
    shard_by_doc = dict(zip(sharded_pdf.doc_id, sharded_pdf.shard, strict=True))
    # For comparison, a random assignment would cut about 75% of the edges.
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.1 * len(edges)


def test_oversized_group_is_split_across_shards_deterministically(spark):
    docs = spark.createDataFrame(
        [(n, 5, min(n, 600)) for n in range(900)],
        "doc_id bigint, size bigint, content int",
    )
    sharded_dfs = [
        assign_shards(docs.repartition(n), exact_match_edges(docs, "content"), 8)
        for n in (2, 5)
    ]
    assert_same_rows(*sharded_dfs)
    sharded_pdf = sharded_dfs[0].toPandas()
    assert_balanced_and_contiguous(sharded_pdf, 8)
    assert sharded_pdf[sharded_pdf.content == 600].shard.value_counts().max() > 100


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        spark.range(900).selectExpr("id % 3 AS shard", "299 - id div 3 AS slot"),
        f"{tmp_path}/shards",
    )
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(300))


def test_handles_edge_case_rows_and_graph_edges(spark):
    rows = [
        (None, 3),
        (None, None),
        (1, 0),
        (2, 4),
        (2, 4),
        (3, -1),
        (4, 10**12),
        (5, 2),
    ]
    edges_df = linked(spark, [(2, 5), (5, 2), (2, 2), (None, 1), (3, 99)])
    sharded_df = assign_shards(
        with_conflicting_columns(
            create_sized_docs(spark, rows), "shard", "slot", "a", "gain"
        ),
        edges_df,
        3,
    )
    assert_same_rows(sharded_df.select("doc_id", "size"), rows)
    assert sharded_df.where("shard BETWEEN 0 AND 2").select(
        "shard", "slot"
    ).distinct().count() == len(rows)
    assert sharded_df.where("doc_id IN (2, 5)").select("shard").distinct().count() == 1
    assert preserves_columns(sharded_df, "a", "gain")
    assert (
        assign_shards(create_sized_docs(spark, []), linked(spark, []), 1).collect()
        == []
    )


def test_propagation_recovers_from_executor_loss(
    spark, small_data, start_losing_the_executor
):
    expected = to_sorted_rows(queries.balanced_shards(spark, small_data))
    executor_losses = start_losing_the_executor()
    assert_same_rows(queries.balanced_shards(spark, small_data), expected)
    assert len(executor_losses) > 5
