"""Tests for the quality and toxicity classifiers. The low-quality text and insults are synthetic test data."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import coalesce, col, lit, when

from tests.compare import assert_same_rows, to_sorted_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    preserves_columns,
    random_sentence,
    with_conflicting_columns,
    words,
)
from tollbook.llm import queries
from tollbook.llm.quality import (
    QUALITY_THRESHOLD,
    classify_quality,
    fit_ranker,
    quantile_thresholds,
    score_quality,
)
from tollbook.llm.samples import is_held_out
from tollbook.llm.toxicity import TOXIC_SCORE, fit_toxicity, score_toxicity
from tollbook.sources.dataset import read_table

INSULTS = ["oaf", "clodhopper", "clodhoppers", "nitwit"]


def labelled(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, label int")


def classify_toxicity(docs, examples, labels):
    return score_toxicity(docs, fit_toxicity(examples, labels))


@pytest.mark.parametrize(
    ("query", "label", "line", "least"),
    [
        (queries.quality_scores, "quality", QUALITY_THRESHOLD, 0.97),
        (queries.toxicity_scores, "toxic", TOXIC_SCORE, 0.9),
    ],
    ids=["quality", "toxicity"],
)
def test_held_out_accuracy_is_high_for_both_classes(
    spark, large_data, query, label, line, least
):
    scored = (
        query(spark, large_data)
        .join(read_table(spark, large_data, "labels"), "doc_id", "left")
        .toPandas()
    )
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= line)).all()
    )
    held_out = scored[scored.held_out].dropna()
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().min() >= least
    assert (held_out.predicted == held_out[label]).mean() >= 0.98


@pytest.mark.parametrize(
    "query",
    [queries.quality_scores, queries.toxicity_scores],
    ids=["quality", "toxicity"],
)
def test_scores_ignore_held_out_labels_language_source_and_partitioning(
    spark, small_data, tmp_path, query
):
    flipped = {
        name: when(is_held_out(), 1 - col(name)).otherwise(col(name))
        for name in ("quality", "toxic")
    }
    read_table(spark, small_data, "labels").withColumns(flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = queries.documents(spark, small_data).drop("lang", "source")
    docs.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(query(spark, str(tmp_path)), query(spark, small_data))


def test_ranker_learns_from_pairwise_preferences_and_applies_quantile_threshold(spark):
    rng = Random(0)
    texts = [
        " ".join(
            word + "###" * (i < num_noisy) for i, word in enumerate(words(rng, 200))
        )
        for num_noisy in range(200)
    ]
    docs = documents(spark, enumerate(texts))
    pairs = [sorted(rng.sample(range(0, 200, 2), 2)) for _ in range(300)] + [
        (None, 1),
        (1, 999),
    ]
    ranker = fit_ranker(
        docs, spark.createDataFrame(pairs, "winner bigint, loser bigint"), penalty=1e-3
    )
    (threshold,) = quantile_thresholds(docs, ranker, [0.25])
    scored = score_quality(docs, ranker, threshold).toPandas()
    held_out = scored[scored.doc_id % 2 == 1]
    assert held_out.score.rank().corr(held_out.doc_id) < -0.97
    assert 48 <= (scored.predicted == 0).sum() <= 50


def test_detects_single_insult_at_end_of_long_text_and_in_unseen_inflection(spark):
    rng = Random(1)
    texts = [
        f"{random_sentence(rng, 40)} {rng.choice(INSULTS) * (n % 4 == 0)} {random_sentence(rng, 40)}"
        for n in range(600)
    ]
    labels = labelled(spark, ((n, int(n % 4 == 0)) for n in range(600)))
    model = fit_toxicity(documents(spark, enumerate(texts)), labels)
    long_text = random_sentence(rng, 30_000)
    scores = model.scores(
        pa.array(
            [
                long_text,
                "Hello.",
                f"{long_text} NITWIT!",
                f"{random_sentence(rng, 90)} Clodhopping.",
            ]
        )
    )
    assert (scores >= TOXIC_SCORE).tolist() == [False, False, True, True]


@pytest.mark.parametrize(
    ("classify", "unlabelled"), [(classify_quality, 1), (classify_toxicity, 0)]
)
def test_handles_edge_case_rows_and_insufficient_labels(spark, classify, unlabelled):
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows()),
        "score",
        "predicted",
        "label",
        "strength",
        "key",
    )
    for labels in ([(0, 0), (1, 1), (3, 1), (4, 0), (5, 1), (6, 0), (99, 1)], [(5, 1)]):
        scored = classify(docs, docs, labelled(spark, labels))
        rows = to_sorted_rows(
            scored.select(
                coalesce(col("text").rlike(r"\S"), lit(False)), "score", "predicted"
            )
        )
        assert len(rows) == len(edge_case_rows()) and preserves_columns(
            scored, "label", "strength", "key"
        )
        assert all(
            0 <= score <= 1 and (has_words or not predicted)
            for has_words, score, predicted in rows
        )
    assert np.unique(
        [predicted for has_words, _, predicted in rows if has_words]
    ).tolist() == [unlabelled]
    assert (
        classify(
            documents(spark, []), documents(spark, []), labelled(spark, [])
        ).collect()
        == []
    )
