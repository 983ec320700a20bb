"""Extract the main text of web pages by labelling their blocks with a bidirectional LSTM.

Based on Leonhardt, Anand and Khosla, "Boilerplate removal using a neural sequence labeling model", 2020. Bidirectional
context lets the labeller distinguish a short article paragraph from a similar one in the comments below it.
"""

import itertools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tollbook.llm.batches import text_udf
from tollbook.llm.html.blocks import parse_blocks
from tollbook.llm.html.examples import Example, generate_example, marked_example
from tollbook.llm.html.features import NUM_FEATURES, extract_features, vectors
from tollbook.llm.html.lstm import Labeller, train
from tollbook.llm.samples import sample_texts

_TRAINING_BATCH_PAGES = 16
_MAX_BATCH_BLOCKS = 1024


def fit_labeller(
    pages: DataFrame,
    max_pages: int = 300,
    max_bytes: int = 2**23,
    layouts: int = 3000,
    seed: int = 0,
) -> Labeller:
    """Train a labeller on a sample of unlabelled pages.

    Collects a sample of the `html` column, limited by `max_pages` and `max_bytes`. The training set consists of the
    sampled pages with explicit article markup, plus `layouts` synthetic pages generated from the sampled words.
    """
    sample = sample_texts(pages.select(col("html").alias("text")), max_pages, max_bytes)
    parsed_pages = [parse_blocks(html) for html in sample.to_pylist()]
    words = [
        word
        for blocks in parsed_pages
        for block in blocks
        for word in block.text.split()
    ]
    synthetic = (
        generate_example(words, seed * layouts + layout) for layout in range(layouts)
    )
    return train_labeller(
        itertools.chain(filter(None, map(marked_example, parsed_pages)), synthetic),
        seed=seed,
    )


def train_labeller(
    examples: Iterable[Example], epochs: int = 6, seed: int = 0
) -> Labeller:
    """Train a labeller on labelled pages. Pages of similar length are batched together to reduce wasted timesteps."""
    dataset = [
        (extract_features([blocks]), np.array(labels, np.float32))
        for blocks, labels in examples
        if blocks
    ]
    rng = np.random.default_rng(seed)
    batch_starts = np.arange(0, len(dataset), _TRAINING_BATCH_PAGES)

    def iter_batches() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        while True:
            order = np.argsort(
                [len(labels) * rng.uniform(1, 2) for _, labels in dataset]
            )
            for start in rng.permutation(batch_starts):
                features, labels = zip(
                    *(dataset[i] for i in order[start : start + _TRAINING_BATCH_PAGES]),
                    strict=True
                )
                yield vectors(np.concatenate(features)), np.array(
                    list(map(len, labels))
                ), np.concatenate(labels)

    return train(
        Labeller.untrained(NUM_FEATURES, seed=seed),
        iter_batches(),
        epochs * len(batch_starts),
    )


def extract_main_text(pages: DataFrame, labeller: Labeller) -> DataFrame:
    """Add a `text` column with the main-text blocks of `html`, in page order, one per line.

    Labels every block of every page without a shuffle. Null pages, empty pages and pages without main text yield an
    empty string. Malformed markup is parsed on a best-effort basis.
    """
    extract_udf = text_udf(
        lambda htmls: pa.array(
            extract_batch_texts(htmls.to_pylist(), labeller), pa.string()
        ),
        "string",
    )
    return pages.withColumn("text", extract_udf("html"))


def extract_batch_texts(htmls: Sequence[str], labeller: Labeller) -> list[str]:
    """Return the main text of each page in a batch."""
    pages = [parse_blocks(html) for html in htmls]
    features = extract_features(pages)
    embeddings = [
        labeller.embed(vectors(chunk))
        for chunk in np.array_split(features, len(features) // _MAX_BATCH_BLOCKS + 1)
    ]
    is_main = iter(
        (
            labeller.log_odds(np.vstack(embeddings), np.array(list(map(len, pages))))
            > 0
        ).tolist()
    )
    return [
        "\n".join([block.text for block in blocks if next(is_main)]) for blocks in pages
    ]
