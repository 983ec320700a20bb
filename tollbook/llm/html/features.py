"""Block features for the labeller: tag path, hashed words, and numeric text and position features."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tollbook.llm.batches import segment_ids
from tollbook.llm.hashing import split_words
from tollbook.llm.html.blocks import PATH_BITS, Block, Element

_WORD_BITS = 512
_NUM_NUMERIC_FEATURES = 12
# Packed features of one block: path bitmap, word bitmap and numeric features.
_ROW_DTYPE = np.dtype(
    [
        ("path", "u1", PATH_BITS // 8),
        ("words", "u1", _WORD_BITS // 8),
        ("measures", "f4", _NUM_NUMERIC_FEATURES),
    ]
)

NUM_FEATURES = PATH_BITS + _WORD_BITS + _NUM_NUMERIC_FEATURES


def extract_features(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Return one packed feature row per block, in input order."""
    blocks = [block for page in pages for block in page]
    rows = np.zeros(len(blocks), _ROW_DTYPE)
    if blocks:
        paths = b"".join(block.path.to_bytes(PATH_BITS // 8) for block in blocks)
        rows["path"] = np.frombuffer(paths, np.uint8).reshape(len(blocks), -1)
        words = split_words(pc.ascii_lower(pa.array([block.text for block in blocks])))
        word_bits = np.zeros((len(blocks), _WORD_BITS), bool)
        word_bits[
            segment_ids(np.diff(words.offsets)),
            words.hashes() & np.uint64(_WORD_BITS - 1),
        ] = True
        rows["words"] = np.packbits(word_bits, axis=1)
        rows["measures"] = [
            features for page in pages if page for features in _numeric_features(page)
        ]
    return rows


def vectors(rows: np.ndarray) -> np.ndarray:
    """Unpack rows into input vectors. Word features are L2-normalised so they don't outweigh a long block's path."""
    word_bits = np.unpackbits(rows["words"], axis=1)
    scale = (
        np.maximum(np.bitwise_count(rows["words"]).sum(axis=1, dtype=np.float32), 1)
        ** -0.5
    )
    return np.hstack(
        [
            np.unpackbits(rows["path"], axis=1),
            word_bits * scale[:, None],
            rows["measures"],
        ],
        dtype=np.float32,
    )


def _numeric_features(page: Sequence[Block]) -> Iterator[tuple[float, ...]]:
    parents = [block.element.box or block.element for block in page]
    prose_lengths = Counter()
    for block, parent in zip(page, parents, strict=True):
        prose_lengths[parent] += len(block.text) * (1 - block.linked)
    largest_parent = max(prose_lengths, key=prose_lengths.get)
    total_length = prose_lengths.total() + 1
    title_parent = next(
        (parents[i] for i in reversed(range(len(page))) if page[i].element.tag == "h1"),
        None,
    )
    for i, (block, parent) in enumerate(zip(page, parents, strict=True)):
        element = block.element
        previous = page[max(i - 1, 0)].element
        ancestor_depth = _common_ancestor_depth(element, i)
        yield (
            math.log(len(block.text)) / 2 - 2,
            block.linked,
            block.text[-1] in ".!?",
            i / len(page),
            math.tanh((previous.depth - ancestor_depth) / 3),
            math.tanh((element.depth - ancestor_depth) / 3),
            i > 0 and parent is parents[i - 1],
            prose_lengths[parent] / total_length,
            parent is largest_parent,
            largest_parent.first <= i < largest_parent.end,
            parent is title_parent,
            title_parent is not None and title_parent.first <= i < title_parent.end,
        )


def _common_ancestor_depth(element: Element, block_index: int) -> int:
    """Return the depth of the lowest common ancestor of the block at `block_index` and the previous block."""
    while element.first >= block_index and element.box:
        element = element.box
    return element.depth
