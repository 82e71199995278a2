"""Lossless variable-length byte encoding of word sequences, used to reduce shuffle size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.batches import from_buffers, to_buffers
from martwright.llm.words import number

# Bytes that never occur in a word: whitespace other than space, and bytes invalid in UTF-8.
_TERMINATOR_BYTES = np.array(
    [*range(0x09, 0x0E), 0xC0, 0xC1, *range(0xF5, 0x100)], np.uint8
)
_SPACE_BYTE = 0x20
_IS_TERMINATOR = np.isin(np.arange(256), [*_TERMINATOR_BYTES, _SPACE_BYTE])
_CONTINUATION_BYTES = np.flatnonzero(~_IS_TERMINATOR).astype(np.uint8)


def _generate_short_codes(count: int) -> pa.Array:
    """Return the ``count`` shortest codes: zero or more continuation bytes, then a terminator."""
    chunks = [pa.array([], pa.binary())]
    prefix_len = 0
    while count:
        alphabets = [*[_CONTINUATION_BYTES] * prefix_len, _TERMINATOR_BYTES]
        shape = [len(alphabet) for alphabet in alphabets]
        size = min(count, int(np.prod(shape)))
        digits = np.unravel_index(np.arange(size), shape)
        data = np.column_stack(
            [alphabet[digit] for alphabet, digit in zip(alphabets, digits)]
        )
        chunks.append(
            from_buffers(data.reshape(-1), np.arange(size + 1) * (prefix_len + 1))
        )
        count, prefix_len = count - size, prefix_len + 1
    return pa.concat_arrays(chunks)


class WordCodec:
    """Assigns the shortest codes to ``frequent_words``, in order, and encodes the rest as literals.

    Every code ends in a terminator byte that occurs nowhere else in it. Two word sequences
    therefore have the same encoding if and only if they are equal, and word boundaries can be found
    without the vocabulary.
    """

    def __init__(self, frequent_words: pa.Array):
        self._words = frequent_words.cast(pa.binary())
        self._codes = _generate_short_codes(len(frequent_words))

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the code for each word."""
        literals = pc.binary_join_element_wise(words, b"", bytes([_SPACE_BYTE]))
        return pc.coalesce(self._codes.take(pc.index_in(words, self._words)), literals)


def split_codes(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split encoded sequences into word IDs, shared by equal words, and per-sequence offsets."""
    data, offsets = to_buffers(encoded)
    code_offsets = np.concatenate([[0], np.flatnonzero(_IS_TERMINATOR[data]) + 1])
    ids, _ = number(from_buffers(data, code_offsets))
    return ids, np.searchsorted(code_offsets, offsets)
