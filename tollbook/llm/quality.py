"""A document quality classifier trained on pairwise preferences (Bradley and Terry, 1952).

Each text has a strength, a weighted sum of its features, and text A is preferred to text B with probability
`sigmoid(strength_a - strength_b)`. Strengths are only relative, so the decision threshold is set at a quantile of the
strengths across the whole corpus.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp

from tollbook.functions.logic import sum_if
from tollbook.llm.batches import (
    to_list_array,
    segment_ids,
    run_starts,
    segment_sums,
    text_udf,
    to_byte_buffers,
)
from tollbook.llm.hashing import distinct_shingles, split_words
from tollbook.llm.logistic import fit_weights
from tollbook.llm.samples import LabelSample, collect_sample, join_sample, sample_labels

# The score of a document whose strength is exactly at the decision threshold.
QUALITY_THRESHOLD = 0.3

# ASCII character classes whose relative frequencies are features. Non-ASCII bytes count as lowercase letters.
_PUNCTUATION_CLASSES = (" ", "\n", ".", ",", "!?", "|", "#$%&*", "'\"-:;()")
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *_PUNCTUATION_CLASSES,
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHAR_CLASSES)
                if chr(byte) in chars
            ),
            len(_CHAR_CLASSES),
        )
        for byte in range(128)
    ]
    + [0] * 128
)
_NUM_FEATURES = 2 * (len(_CHAR_CLASSES) + 1 + 5) + 1
# Strengths are clipped and quantized, so the exact histogram stays small for any corpus.
_MAX_STRENGTH = 64
_BINS_PER_UNIT = 128
_NUM_QUANTILES = 1000


@dataclass(frozen=True)
class Ranker:
    """A linear ranker with feature `weights`. `centre` is the mean training feature vector, which has strength 0."""

    weights: np.ndarray
    centre: np.ndarray

    def strength(self, text: Column | str = "text") -> Column:
        """Compute each text's Bradley-Terry strength. Null texts and texts without words get the minimum."""

        def compute_strengths(texts: pa.Array) -> pa.Array:
            features = extract_text_features(texts)
            strengths = (
                ((features - self.centre) * self.weights)
                .sum(axis=1)
                .clip(1 - _MAX_STRENGTH, _MAX_STRENGTH)
            )
            strengths = np.round(strengths * _BINS_PER_UNIT) / _BINS_PER_UNIT
            return pa.array(np.where(features.any(axis=1), strengths, -_MAX_STRENGTH))

        return text_udf(compute_strengths, "double")(text)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text.

    Features are the ratios of each character class and of short, long and repeated words, the square roots of those
    ratios, and the scaled log word count. A text without words gets all zeros.
    """
    data, offsets = to_byte_buffers(texts)
    byte_counts = np.diff(offsets)
    num_classes = len(_CHAR_CLASSES) + 1
    class_counts = np.bincount(
        segment_ids(byte_counts) * num_classes + _BYTE_TO_CHAR_CLASS[data],
        minlength=len(texts) * num_classes,
    )
    words = split_words(texts)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    word_counts = np.diff(words.offsets)
    is_repeat = ~run_starts(hashes) & ~run_starts(segment_ids(word_counts))
    word_stats = [
        segment_sums(mask, words.offsets)
        for mask in (lengths <= 3, lengths > 15, is_repeat)
    ]
    for width in (2, 5):
        distinct_counts = [
            len(shingles)
            for shingles in distinct_shingles(hashes, words.offsets, width)
        ]
        word_stats.append(np.maximum(word_counts - width + 1 - distinct_counts, 0))
    ratios = np.hstack(
        [
            class_counts.reshape(-1, num_classes) / np.maximum(byte_counts, 1)[:, None],
            np.column_stack(word_stats) / np.maximum(word_counts, 1)[:, None],
        ]
    )
    return (
        np.column_stack([ratios, np.sqrt(ratios), np.log1p(word_counts) / 10])
        * (word_counts > 0)[:, None]
    )


def preferences_from_labels(
    bad: LabelSample, good: LabelSample, num_pairs: int, seed: int = 0
) -> pa.Table:
    """Return `num_pairs` random pairs of a good `winner` and a bad `loser`, or no rows if either class is empty."""
    rng, num_pairs = np.random.default_rng(seed), (
        num_pairs if bad.ids and good.ids else 0
    )
    columns = [
        rng.permutation(np.resize(label_sample.ids["doc_id"].to_numpy(), num_pairs))
        for label_sample in (good, bad)
    ]
    return pa.table(columns, ["winner", "loser"])


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 20_000,
    penalty: float = 1e-5,
) -> Ranker:
    """Fit a ranker by minimising logistic loss on the feature differences of `(winner, loser)` id pairs.

    At most `max_pairs` pairs are sampled, and only their features are collected to the driver. Pairs with a null or
    unknown id are ignored, and texts are deduplicated by id. With no valid pairs, all weights are zero.
    """
    pairs = collect_sample(preferences.select("winner", "loser").dropna(), max_pairs)
    winners, losers = (column.to_numpy() for column in pairs.columns)
    features_udf = text_udf(
        lambda texts: to_list_array(
            extract_text_features(texts).ravel(),
            _NUM_FEATURES * np.arange(len(texts) + 1),
        ),
        "array<double>",
    )
    feature_table = (
        join_sample(docs, pa.table({"doc_id": np.union1d(winners, losers)}), "doc_id")
        .select("doc_id", features_udf("text").alias("features"))
        .groupBy("doc_id")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    ids = feature_table["doc_id"].to_numpy()
    is_known = np.isin(winners, ids) & np.isin(losers, ids)
    if not is_known.any():
        return Ranker(np.zeros(_NUM_FEATURES), np.zeros(_NUM_FEATURES))
    features = (
        feature_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    differences = (
        features[np.searchsorted(ids, winners[is_known])]
        - features[np.searchsorted(ids, losers[is_known])]
    )
    weights = fit_weights(
        differences, np.ones(len(differences)), penalty * len(differences)
    )
    return Ranker(weights, features.mean(axis=0))


def quantile_thresholds(
    docs: DataFrame, ranker: Ranker, quantiles: np.ndarray | list[float]
) -> np.ndarray:
    """Return, for each quantile, the threshold that rejects that fraction of documents, or fewer if strengths tie.

    Each threshold is the midpoint between the highest rejected strength and the lowest accepted one. Texts without
    words fall below every threshold and are excluded from the quantiles.
    """
    histogram = (
        docs.groupBy(ranker.strength().alias("strength"))
        .count()
        .toArrow()
        .sort_by("strength")
    )
    strengths, counts = (column.to_numpy() for column in histogram.columns)
    strengths, counts = (
        strengths[strengths > -_MAX_STRENGTH],
        counts[strengths > -_MAX_STRENGTH],
    )
    cutoff_idx = np.searchsorted(
        np.cumsum(counts), np.asarray(quantiles) * counts.sum() + 1e-6, "right"
    )
    padded = np.concatenate([[-_MAX_STRENGTH], strengths, [_MAX_STRENGTH + 1]])
    return (padded[cutoff_idx] + padded[cutoff_idx + 1]) / 2


def calibrate_threshold(
    docs: DataFrame, ranker: Ranker, labelled_df: DataFrame
) -> float:
    """Return the strength threshold that minimises misclassification cost on `labelled_df`.

    Candidates are the quantiles of `docs` in steps of 0.001. Each example has a `label` and a `weight`. A false
    negative costs `1 - QUALITY_THRESHOLD` and a false positive `QUALITY_THRESHOLD` per unit of weight. Ties are broken
    by the largest margin to any labelled text. If either class is missing, the lowest threshold is returned, which
    rejects only texts without words.
    """
    thresholds = quantile_thresholds(
        docs, ranker, np.linspace(0, 1, _NUM_QUANTILES + 1)
    )
    weight_sums = [
        sum_if("weight", col("label") == label).alias(name)
        for name, label in (("good", 1), ("bad", 0))
    ]
    histogram = (
        labelled_df.groupBy(ranker.strength().alias("strength"))
        .agg(*weight_sums)
        .toArrow()
        .sort_by("strength")
    )
    strengths, good, bad = (column.to_numpy() for column in histogram.columns)
    if not (good.any() and bad.any()):
        return float(thresholds[0])
    cutoff_idx = np.searchsorted(strengths, thresholds)
    costs = np.concatenate(
        [[0], np.cumsum((1 - QUALITY_THRESHOLD) * good - QUALITY_THRESHOLD * bad)]
    )[cutoff_idx]
    padded = np.concatenate([[-np.inf], strengths, [np.inf]])
    margins = np.minimum(
        thresholds - padded[cutoff_idx], padded[cutoff_idx + 1] - thresholds
    )
    return float(thresholds[np.lexsort((-margins, costs))[0]])


def score_quality(
    docs: DataFrame, ranker: Ranker, strength_threshold: float
) -> DataFrame:
    """Add a `score` from 0 to 1 and a `predicted` label, which is 1 if the score is at least `QUALITY_THRESHOLD`.

    The score is the probability of being preferred to a fixed reference document, chosen so that `strength_threshold`
    maps to `QUALITY_THRESHOLD`. Null texts and texts without words score near 0, and identical texts get identical
    scores. No text is shuffled.
    """
    reference_strength = strength_threshold - math.log(
        QUALITY_THRESHOLD / (1 - QUALITY_THRESHOLD)
    )
    scored_df = docs.withColumn(
        "score", 1 / (1 + exp(reference_strength - ranker.strength()))
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def classify_quality(
    docs: DataFrame, examples: DataFrame, labels: DataFrame, most_labels: int = 10_000
) -> DataFrame:
    """Fit a ranker and threshold on `examples` with `labels` (`doc_id`, `label`), then run `score_quality` on `docs`.

    Both are fitted on a sample of at most `most_labels` documents per class.
    """
    bad, good = sample_labels(examples, labels, most_labels)
    preferences = docs.sparkSession.createDataFrame(
        preferences_from_labels(bad, good, 2 * most_labels)
    )
    ranker = fit_ranker(examples, preferences, 2 * most_labels)
    # Weight each sampled document by the inverse sampling rate of its class, scaled by 1000.
    weights = [
        1000 * label_sample.total // max(len(label_sample.ids), 1)
        for label_sample in (bad, good)
    ]
    label = np.repeat([0, 1], [len(bad.ids), len(good.ids)])
    ids = np.concatenate(
        [label_sample.ids["doc_id"].to_numpy() for label_sample in (bad, good)]
    )
    sample = pa.table(
        {"doc_id": ids, "label": label, "weight": np.take(weights, label)}
    )
    labelled_df = join_sample(examples.select("doc_id", "text"), sample, "doc_id")
    return score_quality(docs, ranker, calibrate_threshold(docs, ranker, labelled_df))
