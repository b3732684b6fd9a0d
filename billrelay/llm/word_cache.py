"""A per-task cache for byte-level BPE tokenizers, so that each distinct word is encoded once.

Their pre-tokenization pattern always splits where whitespace follows non-whitespace, and has no lookbehind. Text
can therefore be split at these boundaries into "words", whose token ids concatenate to those of the full text.
"""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from billrelay.llm.arrays import pack, unpack

ID_LISTS = pa.list_(pa.int32())

_CACHE_BYTES = 48 << 20
_SPACE, _NEWLINE = 0x20, 0x0A
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_IS_MULTIBYTE_SPACE_BYTE = np.isin(np.arange(256), (0x80, 0x81, 0x9A, 0xC2))


def vocabulary_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def regroup(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def split_into_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return a flat array of words, including their leading whitespace, and each text's offset into that array."""
    data, text_offsets = unpack(texts, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    current, previous = data[1:], data[:-1]
    is_boundary[1:-1] = ((current == _SPACE) | (current == _NEWLINE)) & (
        previous > _SPACE
    )
    ambiguous_offsets = 1 + np.flatnonzero(is_boundary[1:-1] & (previous >= 0x80))
    is_boundary[ambiguous_offsets] = ~_IS_MULTIBYTE_SPACE_BYTE[
        data[ambiguous_offsets - 2]
    ]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return pack(data, word_offsets), np.searchsorted(word_offsets, text_offsets)


class WordCache:
    """Encodes texts by caching a word encoder's results. The cache is cleared when it exceeds ``max_bytes``."""

    def __init__(
        self,
        encode_words: Callable[[pa.StringArray], pa.ListArray],
        max_bytes: int = _CACHE_BYTES,
    ) -> None:
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], ID_LISTS)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        words, offsets = split_into_words(texts)
        dict_encoded = words.dictionary_encode()
        cache_indices = self._entries(dict_encoded.dictionary)
        return regroup(
            self._ids.take(cache_indices).take(dict_encoded.indices), offsets
        )

    def _entries(self, words: pa.BinaryArray) -> np.ndarray:
        """Return each word's cache index, encoding and inserting cache misses. ``words`` must be distinct."""
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = words.take(misses)
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(new_words.cast(pa.string()))]
            )
        return cache_indices
