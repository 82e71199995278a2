"""Merkle trees for documents: equal roots mean equal texts, and differing subtrees locate edits.

A paragraph is one line, including its line feed. Its sentences are the leaves, so edits can be
located even in single-line texts. Sections use content-defined chunking: a section ends at a blank
line, or after a paragraph whose digest is a multiple of eight. Inserting or deleting a paragraph
therefore changes its own section without shifting the other section boundaries.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.batches import iter_text_slices
from martwright.llm.frames import sanitize_text

Spans = list[tuple[int, int]]

# Fields for each level, top-down: the concatenated digests, and each node's end offset in the level
# below. Sentence end offsets are in code points.
_LEVEL_FIELDS = [
    (f"{name}_digests", f"{name}_ends") for name in ("section", "paragraph", "sentence")
]
_LEVEL_TYPES = (pa.binary(), pa.list_(pa.int32()))
_TREE_ARROW_TYPE = pa.struct(
    [
        ("root", pa.string()),
        *(field for level in _LEVEL_FIELDS for field in zip(level, _LEVEL_TYPES)),
    ]
)
TREE_TYPE = "root string, " + ", ".join(
    f"{digests_field} binary, {ends_field} array<int>"
    for digests_field, ends_field in _LEVEL_FIELDS
)
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_DIFF_ARROW_TYPE = pa.struct(
    {"likeness": pa.float64(), "removed": _SPANS_ARROW_TYPE, "added": _SPANS_ARROW_TYPE}
)

_SENTENCE_PATTERN = re.compile(r"(?!\Z)[^.!?。\n]*[.!?。]* *\n?")
_NODE_BYTES = 16
_MEAN_SECTION_SIZE = 8
# Domain separation tags prevent hash collisions between nodes at different levels.
_LEAF = b"\x00"
_PARAGRAPH = b"\x01"
_SECTION = b"\x02"
_ROOT = b"\x03"


def fingerprint_documents(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add each text's Merkle ``tree`` and its root hash as ``fingerprint`` (64 hex digits).

    A null text is treated as empty, and its tree has no sections. No key column is required.
    """
    with_tree = docs.withColumn("tree", merkle_tree(text_col))
    return with_tree.withColumn("fingerprint", F.col("tree")["root"])


def merkle_tree(text: Column | str) -> Column:
    """Build a text's Merkle tree as a ``TREE_TYPE`` struct that can be stored and compared."""

    def build_trees(texts: pa.Array) -> pa.Array:
        chunks = (
            pa.array(map(_build_tree, texts[rows].to_pylist()), _TREE_ARROW_TYPE)
            for rows in iter_text_slices(texts)
        )
        return pa.concat_arrays([pa.array([], _TREE_ARROW_TYPE), *chunks])

    return F.arrow_udf(build_trees, TREE_TYPE).asNondeterministic()(sanitize_text(text))


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """Return the diff of two trees as a struct, or null if either tree is null.

    ``removed`` and ``added`` are the half-open code point spans of sentences found only in the old
    or only in the new text; duplicate sentences are matched one to one. ``likeness`` is the
    fraction of both texts outside these spans. It is 1 if the sentences are identical or only
    reordered, and if both texts are empty.
    """

    def compute_diffs(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        return pa.array(
            map(_diff_trees, _rows(old_trees), _rows(new_trees)), _DIFF_ARROW_TYPE
        )

    result_type = f"likeness double, removed {_SPANS_TYPE}, added {_SPANS_TYPE}"
    return F.arrow_udf(compute_diffs, result_type).asNondeterministic()(old, new)


def _rows(trees: pa.Array) -> Iterator[dict | None]:
    """Convert trees to dicts. Column-wise conversion is much faster than row-wise."""
    rows = zip(*(field.to_numpy(False) for field in trees.flatten()))
    return (dict(zip(_TREE_ARROW_TYPE.names, row)) if row[0] else None for row in rows)


def _groups(ends: list[int]) -> Iterator[slice]:
    return map(slice, [0, *ends], ends)


def _hash_parent_nodes(
    tag: bytes, children: list[bytes], ends: list[int]
) -> list[bytes]:
    return [
        sha256(tag + b"".join(children[group])).digest()[:_NODE_BYTES]
        for group in _groups(ends)
    ]


def _build_tree(text: str) -> dict:
    sentences = _SENTENCE_PATTERN.findall(text)
    sentence_digests = [
        sha256(_LEAF + sentence.encode()).digest()[:_NODE_BYTES]
        for sentence in sentences
    ]
    paragraph_ends = [
        end
        for end, sentence in enumerate(sentences, 1)
        if sentence[-1] == "\n" or end == len(sentences)
    ]
    paragraph_digests = _hash_parent_nodes(_PARAGRAPH, sentence_digests, paragraph_ends)
    section_ends = [
        end
        for end, (digest, start) in enumerate(
            zip(paragraph_digests, [0, *paragraph_ends]), 1
        )
        if digest[-1] % _MEAN_SECTION_SIZE == 0
        or sentences[start].isspace()
        or end == len(paragraph_digests)
    ]
    section_digests = b"".join(
        _hash_parent_nodes(_SECTION, paragraph_digests, section_ends)
    )
    return {
        "root": sha256(_ROOT + section_digests).hexdigest(),
        "section_digests": section_digests,
        "section_ends": section_ends,
        "paragraph_digests": b"".join(paragraph_digests),
        "paragraph_ends": paragraph_ends,
        "sentence_digests": b"".join(sentence_digests),
        "sentence_ends": list(accumulate(map(len, sentences))),
    }


def _digests_in_spans(digests: bytes, spans: Spans) -> dict[int, bytes]:
    """Return one level's digests within the given spans, keyed by node index."""
    return {
        index: digests[index * _NODE_BYTES : (index + 1) * _NODE_BYTES]
        for start, end in spans
        for index in range(start, end)
    }


def _unmatched_child_spans(
    nodes: dict[int, bytes], other_nodes: dict[int, bytes], ends: np.ndarray
) -> Spans:
    """Match nodes one to one by digest and return the merged child spans of unmatched nodes."""
    available = Counter(other_nodes.values())
    bounds = [0, *ends.tolist()]
    spans = []
    for index, digest in nodes.items():
        if available.get(digest):
            available[digest] -= 1
        else:
            start = (
                spans.pop()[0]
                if spans and spans[-1][1] == bounds[index]
                else bounds[index]
            )
            spans.append((start, bounds[index + 1]))
    return spans


def _diff_trees(old: dict | None, new: dict | None) -> dict | None:
    """Diff two trees level by level, descending only into unmatched subtrees."""
    if old is None or new is None:
        return None
    if old["root"] == new["root"]:
        return {"likeness": 1.0, "removed": [], "added": []}
    removed, added = ([(0, len(tree["section_ends"]))] for tree in (old, new))
    for digests_field, ends_field in _LEVEL_FIELDS:
        old_nodes = _digests_in_spans(old[digests_field], removed)
        new_nodes = _digests_in_spans(new[digests_field], added)
        removed, added = _unmatched_child_spans(
            old_nodes, new_nodes, old[ends_field]
        ), _unmatched_child_spans(new_nodes, old_nodes, new[ends_field])
    total_chars = sum(int(tree["sentence_ends"][-1:].sum()) for tree in (old, new))
    changed_chars = sum(end - start for start, end in removed + added)
    return {
        "likeness": 1 - changed_chars / total_chars,
        "removed": removed,
        "added": added,
    }
