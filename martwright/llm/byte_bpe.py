"""Byte-level BPE by a file of ranks, giving the ids that tiktoken gives.

Encoding has two tiers. A minimal perfect hash resolves the pre-tokens that are in the vocabulary as
a whole. The others are merged from a heap of candidate pairs over a linked list of their bytes,
which takes O(n log n) even for a pre-token of megabytes.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.batches import (
    WorkerSingleton,
    from_buffers,
    apply_text_udf,
    to_buffers,
    runs,
    equals_previous,
    make_struct_array,
)
from martwright.llm.frames import sanitize_text, with_struct_fields
from martwright.llm.perfect_hash import build_displacements, lookup_slots
from martwright.llm.tokenizing import CachedWordEncoder

# The pre-tokens of GPT-2: contractions, and runs of letters, digits, other signs or white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file, in which each line is a base64 token and its rank."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            f"{path} is not byte-level: it lacks some of the 256 single bytes"
        )
    return ranks


@cache
def split_pattern() -> str:
    """``SPLIT_PATTERN`` for the ``regex`` package, with the letters and digits that tiktoken knows.

    The two follow different versions of Unicode, and would cut differently at recent characters.
    """
    characters = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    ranks = {bytes([value]): value for value in range(256)}
    pattern = SPLIT_PATTERN
    for kind in (r"\p{L}", r"\p{N}"):
        # An encoder skips what its pattern does not match, so a round trip leaves just this class.
        probe = tiktoken.Encoding(
            kind, pat_str=kind, mergeable_ranks=ranks, special_tokens={}
        )
        members = probe.decode(probe.encode_ordinary(characters))
        if disputed := set(members) ^ set(regex.findall(kind, characters)):
            points = np.array(sorted(map(ord, disputed)))
            ends = zip(*runs(equals_previous(points - np.arange(len(points)))))
            listed = "".join(
                f"{chr(points[first])}-{chr(points[last])}" for first, last in ends
            )
            pattern = pattern.replace(kind, f"[{kind}~~[{listed}]]")
    return f"(?V1){pattern}"


class ByteBpe:
    """The encoder and decoder that a task applies to its slices of texts."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self._ranks = ranks
        self._split = regex.compile(pattern).findall
        self._memo = CachedWordEncoder(self._encode_words)

        tokens = list(ranks)
        self._table = build_displacements(tokens)
        by_slot = np.argsort(lookup_slots(self._table, tokens))
        self._slot_tokens = np.array(tokens, object)[by_slot]
        self._slot_ids = np.array(list(ranks.values()))[by_slot]

        by_id = np.full(max(ranks.values()) + 1, None, object)
        by_id[self._slot_ids] = self._slot_tokens
        self._id_tokens = pa.array([*by_id, None], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        return self._memo.encode(texts)

    def decode(self, packed: pa.Array) -> pa.Array:
        """The bytes that each string of ids stands for; null unless it is all known ids."""
        whole = pc.equal(pc.bit_wise_and(pc.binary_length(packed), 3), 0).fill_null(
            False
        )
        data, offsets = to_buffers(pc.if_else(whole, packed, b""))
        tokens = self._id_tokens.take(
            np.minimum(data.view("<u4"), len(self._id_tokens) - 1)
        )
        unknown = np.flatnonzero(tokens.is_null().to_numpy(False))
        known = np.diff(np.searchsorted(unknown, offsets // 4)) == 0
        decoded, token_offsets = to_buffers(tokens)
        texts = from_buffers(decoded, token_offsets[offsets // 4])
        return pc.if_else(pc.and_(whole, known), texts, None)

    def _encode_words(self, words: list[str]) -> Iterator[list[int]]:
        split = [self._split(word) for word in words]
        pre_tokens = [part.encode() for parts in split for part in parts]
        found = lookup_slots(self._table, pre_tokens)
        is_token = self._slot_tokens[found] == np.array(pre_tokens, object)
        looked_up = zip(pre_tokens, is_token.tolist(), self._slot_ids[found].tolist())
        encoded = (
            [rank] if hit else self._merge(part) for part, hit, rank in looked_up
        )
        return (
            list(chain.from_iterable(islice(encoded, len(parts)))) for parts in split
        )

    def _merge(self, piece: bytes) -> list[int]:
        """Join the neighbouring parts of lowest rank, leftmost first, until no pair is a token."""
        rank_of, size = self._ranks.get, len(piece)
        # A part is named by its first byte. ``after`` is 0 for one that was joined to its left.
        after = [*range(1, size + 1), 0]
        before = list(range(-1, size))
        heap = [
            (rank, left, left + 1, left + 2)
            for left in range(size - 1)
            if (rank := rank_of(piece[left : left + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, left, right, end = heappop(heap)
            if after[left] != right or after[right] != end:
                continue
            after[left], after[right], before[end] = end, 0, left
            if left and (rank := rank_of(piece[before[left] : end])) is not None:
                heappush(heap, (rank, before[left], left, end))
            if end < size and (rank := rank_of(piece[left : after[end]])) is not None:
                heappush(heap, (rank, left, end, after[end]))
        return [rank_of(piece[start:end]) for start, end in enumerate(after) if end]


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    *,
    text_col: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Append ``ids``, as little-endian unsigned 32-bit integers, and ``n_tokens``.

    There are no special tokens; their strings are ordinary text. A null or empty text has no ids.
    With ``round_trip``, the same task also decodes the ids again, into ``decoded``.
    """
    codec = WorkerSingleton(
        docs.sparkSession, ByteBpe, read_ranks(ranks_path), split_pattern()
    )

    def encode(texts: pa.Array) -> pa.Array:
        ids = codec.get().encode(texts)
        decoded = {"decoded": codec.get().decode(ids)} if round_trip else {}
        return make_struct_array(
            ids=ids, n_tokens=np.diff(to_buffers(ids)[1]) // 4, **decoded
        )

    result_type = "ids binary, n_tokens long" + (
        ", decoded binary" if round_trip else ""
    )
    return with_struct_fields(
        docs, apply_text_udf(encode, result_type, sanitize_text(text_col))
    )


def decode_ids(rows: DataFrame, ranks_path: str, *, ids_col: str = "ids") -> DataFrame:
    """Append ``decoded``: the bytes of packed ids, which need not be valid UTF-8.

    It is null where the ids are null, are not a multiple of four bytes, or hold an unknown id.
    """
    codec = WorkerSingleton(
        rows.sparkSession, ByteBpe, read_ranks(ranks_path), split_pattern()
    )
    decoded = apply_text_udf(
        lambda packed: codec.get().decode(packed), "binary", F.col(ids_col)
    )
    return rows.withColumn("decoded", decoded)
