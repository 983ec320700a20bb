"""Cached tokenization: split texts into pre-tokens and encode each distinct one only once per worker."""

import functools
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tollbook.llm.batches import (
    counts_to_offsets,
    segment_positions,
    run_starts,
    to_byte_buffers,
)
from tollbook.llm.hashing import HashTable, WordSpans, is_space

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_CLOSING_PUNCTUATION = b'.,;:!?)"'
# In UTF-8, non-ASCII whitespace is either two bytes starting with C2, or three starting with E1, E2 or E3.
_TWO_BYTE_SPACE_LEAD = 0xC2
_THREE_BYTE_SPACE_LEADS = (0xE1, 0xE3)

_CACHE_SLOTS = 2**21
_CACHE_IDS = 2**23
_ENCODE_BATCH_SIZE = 4096
_PROBE_TEXT = "It's  one small test, isn't it?\nYes: 12.5 déjà-vu (twice).\n\n End "


def read_tokenizer(file_name: str, directory: str | None = None) -> str:
    """Read a `tokenizers` JSON definition from `directory`, which defaults to `$TOKENIZER_DIR`.

    Raises `ValueError` if tokens span word boundaries, since caching by pre-token would miscount them.
    """
    definition = Path(
        directory or os.environ[TOKENIZER_DIR_ENV_VAR], file_name
    ).read_text(encoding="utf-8")
    encoder = CachingEncoder(definition, slots=64, room=0)
    ids, _ = encoder.encode(pa.array([_PROBE_TEXT]))
    if (
        ids.tolist()
        != encoder.tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    ):
        raise ValueError(f"{file_name} does not encode a text word by word")
    return definition


def split_pretokens(texts: pa.Array) -> WordSpans:
    """Split texts at guaranteed pre-token boundaries: after words, before closing punctuation and at line starts.

    The rules use no Unicode tables, so they cannot conflict with the tokenizer's. Ambiguous spans, including special
    tokens, are left intact for the tokenizer to split on a cache miss.
    """
    data, offsets = to_byte_buffers(texts)
    lowercase = data | 0x20
    is_alnum = ((lowercase >= ord("a")) & (lowercase <= ord("z"))) | (
        (data >= ord("0")) & (data <= ord("9"))
    )
    is_closing = functools.reduce(
        np.logical_or, (data == byte for byte in _CLOSING_PUNCTUATION)
    )
    ends_non_space = data > 0x20
    ends_non_space[1:] &= data[:-1] != _TWO_BYTE_SPACE_LEAD
    ends_non_space[2:] &= (data[:-2] < _THREE_BYTE_SPACE_LEADS[0]) | (
        data[:-2] > _THREE_BYTE_SPACE_LEADS[1]
    )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (ends_non_space[:-1] & is_space(data[1:])) | (
        is_alnum[:-1] & is_closing[1:]
    )
    is_boundary[2:-1] |= ends_non_space[:-2] & (data[1:-1] == ord("\n")) & is_alnum[2:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return WordSpans(
        data, boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, offsets)
    )


class CachingEncoder:
    """A tokenizer that caches token ids by pre-token and clears the cache once it holds more than `room` ids."""

    def __init__(
        self, definition: str, slots: int = _CACHE_SLOTS, room: int = _CACHE_IDS
    ) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._room = room
        self._ids = np.zeros(room, np.uint32)
        self._used = 0
        # Each entry packs a pre-token's offset in `_ids` into the high 32 bits and its id count into the low 32 bits.
        self._entries = HashTable(slots, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's start offset followed by the end offset."""
        pretokens = split_pretokens(texts)
        id_starts, lengths = self.locate(
            pretokens.data, pretokens.starts, pretokens.ends, pretokens.hashes()
        )
        return (
            self._ids[np.repeat(id_starts, lengths) + segment_positions(lengths)],
            counts_to_offsets(lengths)[pretokens.offsets],
        )

    def locate(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each span's cache offset and id count, encoding any misses. Offsets are valid until the next call."""
        if self._used > self._room:
            self._entries.values[:] = 0
            self._used = 0
        entries = self._entries.get(hashes) - 1
        misses = np.flatnonzero(entries < 0)
        if len(misses):
            misses = misses[np.argsort(hashes[misses])]
            is_first = run_starts(hashes[misses])
            unique_misses = misses[is_first]
            raw_bytes = data.tobytes()
            spans = zip(
                starts[unique_misses].tolist(),
                ends[unique_misses].tolist(),
                strict=True,
            )
            new_entries = self._store(
                [raw_bytes[start:end].decode() for start, end in spans]
            )
            self._entries.put(hashes[unique_misses], new_entries + 1)
            entries[misses] = new_entries[np.cumsum(is_first) - 1]
        return entries >> 32, entries & (2**32 - 1)

    def _store(self, pretokens: list[str]) -> np.ndarray:
        entries = []
        for start in range(0, len(pretokens), _ENCODE_BATCH_SIZE):
            batch = pretokens[start : start + _ENCODE_BATCH_SIZE]
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            offsets = self._used + counts_to_offsets(lengths)
            if offsets[-1] > len(self._ids):
                self._ids = np.concatenate(
                    [
                        self._ids[: self._used],
                        np.zeros(len(encoding) + self._used // 4, "u4"),
                    ]
                )
            self._ids[self._used : offsets[-1]] = encoding.ids
            self._used = offsets[-1]
            entries.append(offsets[:-1] << 32 | lengths)
        return np.concatenate(entries)


@dataclass(frozen=True)
class BroadcastTokenizer:
    """A broadcastable tokenizer. Each worker retains the broadcast, and thus its cache, until it runs unrelated work."""

    definition: str

    @functools.cached_property
    def encoder(self) -> CachingEncoder:
        return CachingEncoder(self.definition)
