import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    preserves_columns,
    with_conflicting_columns,
)
from tollbook.llm import queries
from tollbook.llm.jaccard import near_duplicate_groups
from tollbook.llm.mixing import word_count
from tollbook.sources.dataset import read_table


def run_stages(
    spark, docs: DataFrame, data_dir: str, output_dir
) -> dict[str, DataFrame]:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{output_dir}/{name}")
        docs = results[name] = spark.read.parquet(f"{output_dir}/{name}")
    return results


@pytest.fixture(scope="module")
def after(spark, medium_data, tmp_path_factory) -> dict[str, DataFrame]:
    return run_stages(
        spark,
        queries.documents(spark, medium_data),
        medium_data,
        tmp_path_factory.mktemp("stages"),
    )


def test_filters_drop_bad_documents_and_keep_clean_ones_unchanged(
    spark, medium_data, after
):
    labels = read_table(spark, medium_data, "labels").toPandas()
    is_retained = labels.doc_id.isin(after["toxicity"].toPandas().doc_id)
    assert is_retained[(labels.quality == 1) & (labels.toxic == 0)].mean() > 0.97
    assert (
        is_retained[labels.quality == 0].mean() < 0.05
        and is_retained[labels.toxic == 1].mean() < 0.4
    )
    assert after["toxicity"].exceptAll(queries.documents(spark, medium_data)).isEmpty()


def test_deduplication_keeps_first_document_per_group(after):
    representative_ids = (
        near_duplicate_groups(after["toxicity"]).select("component_id").distinct()
    )
    assert_same_rows(after["near_duplicates"].select("doc_id"), representative_ids)
    assert after["near_duplicates"].count() < after["toxicity"].count()


def test_mixing_upsamples_and_downsamples_and_every_copy_is_packed(after):
    deduplicated_df = after["near_duplicates"]
    mixed_df = after["mixing"]
    assert (
        mixed_df.count() > mixed_df.distinct().count() < deduplicated_df.count()
        and mixed_df.subtract(deduplicated_df).isEmpty()
    )
    input_word_count, mixed_word_count = (
        docs.agg(F.sum(word_count())).first()[0] for docs in (deduplicated_df, mixed_df)
    )
    assert mixed_word_count == pytest.approx(input_word_count, rel=0.05)
    assert_same_rows(
        after["packing"].where("piece = 0").select("doc_id"), mixed_df.select("doc_id")
    )


def test_pipeline_recovers_from_executor_loss(
    spark, medium_data, after, start_losing_the_executor
):
    executor_losses = start_losing_the_executor()
    assert_same_rows(corpus_pipeline.run(spark, medium_data), after["packing"])
    assert len(executor_losses) > 10


def test_every_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, small_data, tmp_path
):
    conflicting_columns = [
        "score",
        "predicted",
        "size",
        "copies",
        "copy",
        "target",
        "document",
    ]
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows()), *conflicting_columns
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stage(spark, docs, small_data)
        assert output_df.dtypes == docs.dtypes and preserves_columns(
            output_df, *conflicting_columns
        ), name
    assert corpus_pipeline.pack_sequences(spark, docs, small_data).where(
        "piece = 0"
    ).count() == len(edge_case_rows())


def test_every_stage_handles_empty_input(spark, small_data, tmp_path):
    assert all(
        df.isEmpty()
        for df in run_stages(spark, documents(spark, []), small_data, tmp_path).values()
    )
