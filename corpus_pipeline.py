"""Build packed training sequences from raw documents: filter, remove near duplicates, mix sources, and pack.

Each stage takes the Spark session, the previous stage's output, and the dataset directory. Both filters are trained on
that dataset's labelled documents. The first stage drops documents with no words. Duplicate rows get the same scores and
are deduplicated in the near-duplicate stage. A null id, language or source is passed through like any other value.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tollbook.llm.jaccard import drop_near_duplicates
from tollbook.llm.mixing import (
    sample_copy_counts,
    explode_copies,
    round_robin_weights,
    word_count,
)
from tollbook.llm.quality import classify_quality
from tollbook.llm.queries import SOURCE_WEIGHTS, documents, labels, sequence_layout
from tollbook.llm.toxicity import fit_toxicity, score_toxicity
from tollbook.workspace import generate_scratch_path, scratch_checkpoints


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scored = classify_quality(
        _select_operator_input(docs),
        documents(spark, sf_dir),
        labels(spark, sf_dir, "quality"),
    )
    return scored.filter(col("predicted") == 1).select("document.*")


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents classified as toxic."""
    model = fit_toxicity(documents(spark, sf_dir), labels(spark, sf_dir, "toxic"))
    return (
        score_toxicity(_select_operator_input(docs), model)
        .filter(col("predicted") == 0)
        .select("document.*")
    )


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source's share of the total word count matches its weight."""
    docs_with_size = (
        _select_operator_input(docs, "source")
        .withColumn("size", word_count())
        .drop("text")
    )
    return explode_copies(
        sample_copy_counts(docs_with_size, round_robin_weights(SOURCE_WEIGHTS))
    ).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Each copy of a document is packed separately."""
    return sequence_layout(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near_duplicates", keep_distinct),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing each stage's output in the shared scratch directory."""
    scratch_dir = generate_scratch_path(spark, "corpus")
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_checkpoints():
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _select_operator_input(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select an operator's inputs, plus the full row as a `document` struct that its output columns can't overwrite."""
    return docs.select("doc_id", "text", *extra_columns, struct("*").alias("document"))


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the layout of the sequences")
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), args.data_dir
    ).write.parquet(args.output)
