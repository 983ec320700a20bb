import math
from random import Random

import pytest

from tests.compare import assert_same_rows, to_sorted_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    preserves_columns,
    with_conflicting_columns,
)
from tollbook.llm.mixing import (
    sample_copy_counts,
    explode_copies,
    compute_source_targets,
    weights_by_name,
    round_robin_weights,
    word_count,
)
from tollbook.llm.queries import source_mix


def create_sized_docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")


def test_excess_budget_from_capped_sources_is_redistributed(spark):
    docs = create_sized_docs(
        spark, [(0, "B", 10), (1, "a", 70), (2, "é", 820), (3, None, 100), (4, "😀", 0)]
    )
    targets = compute_source_targets(docs, round_robin_weights([5, 2, 1])).select(
        "source", "target"
    )
    assert_same_rows(
        targets, [("B", 30.0), ("a", 210.0), ("é", 460.0), ("😀", 0.0), (None, 300.0)]
    )


def test_unweighted_sources_are_excluded_even_when_others_are_exhausted(spark):
    docs = create_sized_docs(spark, [(0, "a", 10), (1, "b", 90), (2, None, 5)])
    sampled_df = sample_copy_counts(docs, weights_by_name({"a": 1, None: 1}))
    assert_same_rows(
        explode_copies(sampled_df).select("doc_id", "copy"),
        [(n, copy) for n in (0, 2) for copy in range(3)],
    )


def test_each_source_is_within_one_document_of_its_target(spark, medium_data):
    mix_pdf = source_mix(spark, medium_data).toPandas()
    assert mix_pdf.groupby("source").target.first().sum() == pytest.approx(
        mix_pdf["size"].sum()
    )
    for _, source_pdf in mix_pdf.groupby("source"):
        rate = source_pdf.target.iloc[0] / source_pdf["size"].sum()
        assert (
            set(source_pdf.copies)
            <= {math.floor(rate), math.ceil(rate)}
            <= {0, 1, 2, 3}
        )
        assert abs(source_pdf.copies.sum() - rate * len(source_pdf)) < 1
        assert (
            abs(source_pdf.taken.sum() - source_pdf.target.iloc[0])
            <= source_pdf["size"].max()
        )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    rng = Random(0)
    docs = create_sized_docs(
        spark,
        [
            (n, "hot" if n % 3 else f"s{n % 2}", rng.choice([7, 7, 9, 400]))
            for n in range(3000)
        ],
    )

    def sample_rows(num_partitions: int, seed: int) -> list[tuple]:
        return to_sorted_rows(
            sample_copy_counts(
                docs.repartition(num_partitions), round_robin_weights([1]), seed=seed
            )
        )

    assert sample_rows(2, seed=0) == sample_rows(9, seed=0) != sample_rows(2, seed=1)


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_handles_edge_case_rows(spark):
    docs = documents(
        spark, [*edge_case_rows(), (9, "a\x0bb\x1cc\x85d", "web")]
    ).withColumn("size", word_count())
    assert all(
        size == len((text or "").encode().split())
        for text, size in to_sorted_rows(docs.select("text", "size"))
    )
    docs = docs.drop("text").unionByName(
        create_sized_docs(spark, [(7, "web", None), (8, "web", -3)])
    )
    sampled_df = sample_copy_counts(
        with_conflicting_columns(docs, "target", "copies", "weight", "documents"),
        round_robin_weights([1]),
    )
    assert_same_rows(sampled_df.select("doc_id", "source", "size"), docs)
    assert preserves_columns(sampled_df, "weight", "documents")
    small_sources = sampled_df.where("source IS NULL OR source = 'web'")
    assert_same_rows(
        small_sources.select("source", "copies").distinct(), [(None, 0), ("web", 3)]
    )
    assert (
        sample_copy_counts(
            create_sized_docs(spark, []), round_robin_weights([1])
        ).collect()
        == []
    )
