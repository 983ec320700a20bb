"""Compression-based toxicity classifier: text is toxic if a toxic dictionary compresses it better than an ordinary one.

Zstandard cannot detect short words in plain text, since a match costs about as much as four or five letters and chance
matches obscure the remaining signal. Each word and stem is therefore encoded as an 8-byte code that matches fully or
not at all. The dictionaries are trained contrastively: both contain the common terms, and each contains the
discriminative terms (markers) of its own class. Texts are compressed in windows, so one toxic passage in a long text is
not averaged out, and the byte savings are calibrated to a probability on out-of-fold texts.
"""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tollbook.llm.batches import (
    chunks,
    counts_to_offsets,
    run_starts,
    text_udf,
    to_byte_buffers,
)
from tollbook.llm.hashing import find_word_spans, shingle_sets, span_hashes
from tollbook.llm.logistic import fit_weights, sigmoid
from tollbook.llm.samples import join_sample, sample_labels, sample_texts
from tollbook.workspace import cached

TOXIC_SCORE = 0.5

_STEM_BYTES = (4, 5, 7)
_WINDOW_TERMS = 256
_COMMON_TERMS = 512
_MAX_MARKERS = 8192
# A marker must be at least this many times likelier in its own class, and significant at this false discovery rate.
_MIN_ODDS_RATIO = 12
_FALSE_MARKER_RATE = 0.1
_NEAR_DUPLICATE_KEYS = 8
_CALIBRATION_FOLDS = 5
_COMPRESSION_LEVEL = 5


class Dictionaries(NamedTuple):
    """The raw content of the two Zstandard dictionaries."""

    ordinary: bytes
    toxic: bytes

    def savings(self, texts: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """For each text encoded by `term_codes`, yield the bytes per window saved by using the toxic dictionary."""
        dictionaries = (
            zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
            for content in self
        )
        compress_ordinary, compress_toxic = (
            zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dictionary).compress
            for dictionary in dictionaries
        )
        for terms in texts:
            windows = (
                terms[start : start + _WINDOW_TERMS]
                for start in range(0, len(terms), _WINDOW_TERMS)
            )
            yield np.array(
                [
                    len(compress_ordinary(window)) - len(compress_toxic(window))
                    for window in windows
                ]
            )

    def evidence(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return each text's features: an intercept term and its maximum and mean window savings, arcsinh-scaled."""
        stats = [
            (saved.max(), saved.mean()) if len(saved) else (0, 0)
            for saved in self.savings(texts)
        ]
        return np.column_stack(
            [np.ones(len(stats)), np.arcsinh(np.reshape(stats, (-1, 2)) / 4)]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The compression dictionaries and the weights that map their features to the log-odds of toxicity."""

    dictionaries: Dictionaries
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for a text with no words."""
        encoded_texts = term_codes(texts)
        log_odds = (self.dictionaries.evidence(encoded_texts) * self.weights).sum(
            axis=1
        )
        return sigmoid(log_odds) * [len(terms) > 0 for terms in encoded_texts]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 5000,
    max_bytes: int = 12 * 2**20,
) -> ToxicityModel:
    """Train on the documents that have `labels` (`doc_id`, and `label` 1 for toxic or 0 otherwise).

    At most `max_texts` untruncated texts and `max_bytes` are collected per class. If either class has no texts,
    the returned model classifies every text as non-toxic.
    """
    samples = sample_labels(docs, labels, max_texts)
    texts_by_class = []
    for sample in samples:
        with cached(
            join_sample(docs.select("doc_id", "text"), sample.ids, "doc_id")
        ) as sampled_docs:
            texts_by_class.append(
                _drop_near_duplicates(sample_texts(sampled_docs, max_texts, max_bytes))
            )
    if not all(texts_by_class):
        return ToxicityModel(Dictionaries(b"", b""), np.array([-np.inf, 0, 0]))

    folds = [
        [texts[fold::_CALIBRATION_FOLDS] for fold in range(_CALIBRATION_FOLDS)]
        for texts in texts_by_class
    ]
    term_counts = [list(map(_count_terms, class_folds)) for class_folds in folds]
    features, targets = [], []
    for fold in range(_CALIBRATION_FOLDS):
        dictionaries = _train_dictionaries(
            *(counts[:fold] + counts[fold + 1 :] for counts in term_counts)
        )
        for label, class_folds in enumerate(folds):
            features += [
                dictionaries.evidence(term_codes(texts))
                for texts in chunks(class_folds[fold])
            ]
            targets += [label] * len(class_folds[fold])
    weights = fit_weights(
        np.vstack(features), np.array(targets), penalty=np.array([1e-3, 0.1, 0.1])
    )

    # Sampling changes the class balance, so correct the intercept to the class prior of the full labelled set.
    weights[0] += np.log(samples[1].total / samples[0].total) - np.log(
        len(texts_by_class[1]) / len(texts_by_class[0])
    )
    return ToxicityModel(_train_dictionaries(*term_counts), weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the text is toxic, and `predicted`, which is 1 if `score >= TOXIC_SCORE`.

    Every window of every text is scored, without a shuffle. Null texts and texts with no words score 0, and identical
    texts get identical scores.
    """
    scored = docs.withColumn(
        "score", text_udf(lambda texts: pa.array(model.scores(texts)), "double")("text")
    )
    return scored.withColumn("predicted", (col("score") >= TOXIC_SCORE).cast("int"))


def term_codes(texts: pa.Array) -> list[np.ndarray]:
    """Encode each text in word order: an odd code for each lowercased word, followed by even codes for its stems."""
    data, offsets = to_byte_buffers(pc.utf8_lower(texts))
    is_word_byte = (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )
    words = find_word_spans(is_word_byte, data, offsets)
    indices_by_stem = [
        np.flatnonzero(words.ends - words.starts >= size) for size in _STEM_BYTES
    ]
    code_offsets = counts_to_offsets(
        1 + np.searchsorted(_STEM_BYTES, words.ends - words.starts, "right")
    )
    codes = np.empty(code_offsets[-1], np.uint64)
    codes[code_offsets[:-1]] = words.hashes() | 1
    for stem_offset, (size, word_indices) in enumerate(
        zip(_STEM_BYTES, indices_by_stem, strict=True), start=1
    ):
        starts = words.starts[word_indices]
        codes[code_offsets[word_indices] + stem_offset] = (
            span_hashes(data, starts, starts + size) << 1
        )
    return np.split(codes, code_offsets[words.offsets])[1:-1]


class _TermCounts(NamedTuple):
    """Sorted distinct terms and their frequencies in a set of texts."""

    terms: np.ndarray
    uses: np.ndarray


def _count_terms(texts: pa.Array) -> _TermCounts:
    """Compute term frequencies, counting each distinct word and its stems once per text."""
    term_arrays = [np.zeros(0, np.uint64)]
    for terms in itertools.chain.from_iterable(map(term_codes, chunks(texts))):
        is_word = terms & 1 == 1
        is_first = np.zeros(np.count_nonzero(is_word), bool)
        is_first[np.unique(terms[is_word], return_index=True)[1]] = True
        term_arrays.append(terms[is_first[np.cumsum(is_word) - 1]])
    return _TermCounts(*np.unique(np.concatenate(term_arrays), return_counts=True))


def _train_dictionaries(
    ordinary_counts: list[_TermCounts], toxic_counts: list[_TermCounts]
) -> Dictionaries:
    """Build a dictionary per class from its markers and the frequent terms that are markers of neither class."""
    terms = np.sort(
        np.concatenate(
            [fold_counts.terms for fold_counts in ordinary_counts + toxic_counts]
        )
    )
    terms = terms[run_starts(terms)]
    counts = np.zeros((2, len(terms)), np.int64)
    for label, class_counts in enumerate((ordinary_counts, toxic_counts)):
        for fold_counts in class_counts:
            counts[label, np.searchsorted(terms, fold_counts.terms)] += fold_counts.uses
    markers = [_select_markers(*counts), _select_markers(*counts[::-1])]
    frequent = np.argsort(counts.sum(axis=0), kind="stable")[-_COMMON_TERMS:]
    common = frequent[~np.isin(frequent, np.concatenate(markers))]
    # Put common terms last so that matching them costs the same in both dictionaries.
    return Dictionaries(
        *(
            terms[np.concatenate([class_markers, common])].tobytes()
            for class_markers in markers
        )
    )


def _select_markers(class_counts: np.ndarray, other_counts: np.ndarray) -> np.ndarray:
    """Return the indices of a class's discriminative terms, given the term counts for it and for the other class."""
    if not (class_counts.any() and other_counts.any()):
        return np.zeros(0, np.int64)
    total_counts = class_counts + other_counts
    prior = class_counts.sum() / (class_counts.sum() + other_counts.sum())
    candidates = np.flatnonzero(
        class_counts * (1 - prior) >= _MIN_ODDS_RATIO * other_counts * prior
    )
    hits = class_counts[candidates]
    misses = other_counts[candidates]
    trials = total_counts[candidates]
    # Multiply the Chernoff bound on the p-value by the number of terms frequent enough to get that many hits.
    divergence = hits * np.log(hits / trials / prior) + misses * np.log(
        np.maximum(misses, 1) / trials / (1 - prior)
    )
    adjusted_p_values = np.exp(-divergence) * (
        len(total_counts) - np.searchsorted(np.sort(total_counts), trials)
    )
    order = np.argsort(adjusted_p_values, kind="stable")
    significant = np.flatnonzero(
        adjusted_p_values[order] <= _FALSE_MARKER_RATE * np.arange(1, len(order) + 1)
    )
    return candidates[order[: min(significant.max(initial=-1) + 1, _MAX_MARKERS)]]


def _drop_near_duplicates(texts: pa.Array) -> pa.Array:
    """Drop texts with no words, and near duplicates, whose rare words would otherwise all become markers."""
    keep_mask, seen = [], set()
    for shingles in (
        shingle_set for chunk in chunks(texts) for shingle_set in shingle_sets(chunk, 5)
    ):
        keys = shingles[:_NEAR_DUPLICATE_KEYS].tolist()
        keep_mask.append(2 * len(seen.intersection(keys)) < len(keys))
        seen.update(keys)
    return texts.filter(pa.array(keep_mask, pa.bool_()))
