"""Helpers for running third-party tokenizers in Spark tasks, with a word-level encoding cache."""

from __future__ import annotations

import os
import string
import struct
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.batches import from_buffers, to_buffers
from martwright.llm.words import number

EncodeFn = Callable[[list[str]], Iterable[Sequence[int]]]

# Bit flags for UTF-8 byte classes: ASCII letter, lead byte of a two-byte Latin or Cyrillic character,
# whitespace or punctuation that may follow a word, and a byte that never starts whitespace.
_LETTER = 1
_LETTER_LEAD = 2
_CLOSER = 4
_SOLID = 8
_CLASS_MEMBERS = {
    _LETTER: string.ascii_letters.encode(),
    # Exclude 0xC4, the lead byte of dotted capital I, whose lowercase ends in a combining mark.
    _LETTER_LEAD: bytes([0xC3, *range(0xC5, 0xCA), 0xD0, 0xD1]),
    _CLOSER: (string.whitespace + ',.;:!?#$%&*)"').encode(),
    _SOLID: bytes(
        value for value in range(0x21, 0x100) if value not in (0xC2, 0xE1, 0xE2, 0xE3)
    ),
}
_BYTE_CLASS_TABLE = bytes(
    sum(flag for flag, members in _CLASS_MEMBERS.items() if value in members)
    for value in range(256)
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(
            "Pass the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return os.path.join(folder, name)


def read_tokenizer(path: str) -> tuple[str, bytes]:
    """Return the name of the library that loads the tokenizer at ``path``, and the file's bytes."""
    library_by_suffix = {".json": "tokenizers", ".model": "sentencepiece"}
    if Path(path).suffix not in library_by_suffix:
        raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
    return library_by_suffix[Path(path).suffix], Path(path).read_bytes()


def library_encoder(library: str, model: bytes) -> EncodeFn:
    """Build a single-threaded encoder with no added special tokens, truncation or padding."""
    if library == "sentencepiece":
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        return lambda texts: map(processor.encode, texts)

    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> Iterable[Sequence[int]]:
        for start in range(0, len(texts), 256):
            encodings = tokenizer.encode_batch_fast(
                texts[start : start + 256], add_special_tokens=False
            )
            yield from (encoding.ids for encoding in encodings)

    return encode


def pack_token_ids(encoded: Iterable[Sequence[int]]) -> list[bytes]:
    """Serialize each sequence of token ids as little-endian unsigned 32-bit integers."""
    return [struct.pack(f"<{len(ids)}I", *ids) for ids in encoded]


class CachedWordEncoder:
    """Encodes texts word by word, calling ``encode`` only on cache misses.

    Text is split between a letter and any following whitespace or punctuation, and before the space
    that precedes a word. The ids match those from encoding the whole text for any tokenizer that
    starts a pre-token at these boundaries and adds no prefix, as the GPT-2 and CLIP patterns do.
    """

    def __init__(self, encode: EncodeFn, capacity: int = 600_000):
        self._encode, self._capacity = encode, capacity
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, in the ``pack_token_ids`` format."""
        data, offsets = to_buffers(texts)
        byte_classes = np.frombuffer(
            data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8
        )
        is_letter_end = byte_classes & _LETTER > 0
        # Exclude the multiplication and division signs, which share a lead byte with Latin letters.
        is_letter_end[1:] |= (byte_classes[:-1] & _LETTER_LEAD > 0) & (
            data[1:] | 0x20 != 0xB7
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_letter_end[:-1] & (byte_classes[1:] & _CLOSER > 0)
        is_boundary[:-2] |= (data[:-1] == ord(" ")) & (byte_classes[1:] & _SOLID > 0)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        word_indices, distinct_words = number(from_buffers(data, word_offsets))
        ids, id_offsets = to_buffers(
            self._recall(distinct_words.to_numpy(False)).take(word_indices)
        )
        return from_buffers(ids, id_offsets[np.searchsorted(word_offsets, offsets)])

    def _recall(self, words: np.ndarray) -> pa.Array:
        cache = self._known
        cached_ids = pa.array(list(map(cache.get, words)), pa.binary())
        cache_misses = words[cached_ids.is_null().to_numpy(False)]
        encoded = pack_token_ids(self._encode([word.decode() for word in cache_misses]))
        cache.update(zip(cache_misses, encoded))
        if len(cache) > self._capacity:
            # Evict the newest entries first, since frequent words tend to be cached early.
            for _ in range(len(cache) - self._capacity * 3 // 4):
                cache.popitem()
        return pc.replace_with_mask(
            cached_ids, cached_ids.is_null(), pa.array(encoded, pa.binary())
        )
