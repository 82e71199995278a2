"""Parent-child hierarchies of any depth, including dangling references and cycles.

Ancestors are traversed by pointer jumping. Each node tracks a segment of its ancestor chain and a
pointer to the next node, and each pass merges four segments into one. A depth of a million thus
takes ten passes over one row per node. The transitive closure (all ancestor-descendant pairs),
which grows quadratically with depth, is never materialized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.integrity import nullify_dangling_references
from martwright.operators.rows import (
    with_match_flag,
    distinct_keys,
    build_lookup_table,
    union_all,
)
from martwright.runtime import materialize, attach_observation

_JUMPS_PER_PASS = 4

# A node's path segment runs from the node itself to ``top``, ``depth`` levels up. ``has_parent``
# says whether ``top`` has a parent, and ``least`` is the minimum id in the segment. ``ahead``
# points to the next node, or is null at the end of the chain.
_PATH_COLUMNS = ("top", "has_parent", "depth", "least", "ahead")


def _pointer_jump_pass(nodes: DataFrame, sum_columns: Sequence[str]) -> DataFrame:
    """Extend each path segment and propagate ``sum_columns`` to the ancestors it jumped to."""
    segments = nodes.select(
        F.col("id").alias("ahead"), F.struct(*_PATH_COLUMNS).alias("_next")
    )
    resolved = nodes.filter("ahead IS NULL")
    nodes = nodes.filter("ahead IS NOT NULL")
    target_columns = ["id"]
    for step in range(1, _JUMPS_PER_PASS):
        nodes = nodes.join(segments, "ahead", "left").selectExpr(
            *target_columns,
            *sum_columns,
            f"ahead AS _joined{step}",
            "coalesce(_next.top, top) AS top",
            "coalesce(_next.has_parent, has_parent) AS has_parent",
            "depth + coalesce(_next.depth + 1, 0) AS depth",
            "least(least, _next.least) AS least",
            "_next.ahead AS ahead",
        )
        target_columns.append(f"_joined{step}")
    nodes = union_all([nodes, resolved])
    if not sum_columns:
        return nodes.select("id", *_PATH_COLUMNS)
    contributions = nodes.select(
        F.posexplode(F.array(*target_columns)).alias("step", "id"),
        *_PATH_COLUMNS,
        *sum_columns,
    )
    path_aggs = [
        F.max(F.when(F.col("step") == 0, F.col(name))).alias(name)
        for name in _PATH_COLUMNS
    ]
    # Sums keep accumulating around a cycle and may overflow; those values are replaced later.
    sum_aggs = [F.try_sum(name).alias(name) for name in sum_columns]
    return (
        contributions.filter("id IS NOT NULL").groupBy("id").agg(*path_aggs, *sum_aggs)
    )


def _traverse_ancestors(
    nodes: DataFrame, sum_columns: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Run pointer jumping until every chain has terminated or fully traversed its cycle.

    Returns the initial and final node states, the latter with an ``on_cycle`` flag.
    """
    single_node_paths = nodes.selectExpr(
        "id",
        *sum_columns,
        "id AS top",
        "parent IS NOT NULL AS has_parent",
        "0L AS depth",
        "id AS least",
        "parent AS ahead",
    )
    initial = paths = materialize(
        nullify_dangling_references(single_node_paths, "ahead", "id")
    )
    segment_length, converged = 1, False
    while not converged:
        extended, metrics = attach_observation(
            _pointer_jump_pass(paths, sum_columns),
            climbing=F.count("ahead"),
            deepest_end=F.expr("coalesce(max(if(ahead IS NULL, depth, NULL)), 0)"),
        )
        paths = materialize(extended)
        segment_length = segment_length * _JUMPS_PER_PASS
        # An acyclic chain longer than a segment would contain a full-length segment that ends
        # exactly at the chain's last node.
        only_cycles_left = (
            metrics.get["deepest_end"] < segment_length - 1
            and metrics.get["climbing"] <= segment_length
        )
        converged = metrics.get["climbing"] == 0 or only_cycles_left
    return initial, with_match_flag(
        paths, distinct_keys(paths, "ahead", "id"), "on_cycle"
    )


def resolve_chains(nodes: DataFrame) -> DataFrame:
    """Return the ``state``, ``top_id`` and ``depth`` of each (``id``, ``parent``) node.

    A node is ``rooted`` if its ancestor chain ends at a node with no parent, and ``orphaned`` if it
    ends at a dangling reference. ``in_cycle`` and ``under_cycle`` nodes have a null ``top_id`` and
    ``depth``.
    """
    is_resolved = F.col("ahead").isNull()
    state = (
        F.when(F.col("on_cycle"), "in_cycle")
        .when(~is_resolved, "under_cycle")
        .when(F.col("has_parent"), "orphaned")
        .otherwise("rooted")
    )
    _, paths = _traverse_ancestors(nodes)
    return paths.select(
        "id",
        state.alias("state"),
        F.when(is_resolved, F.col("top")).alias("top_id"),
        F.when(is_resolved, F.col("depth")).cast("int").alias("depth"),
    )


def subtree_sums(nodes: DataFrame, sum_columns: Sequence[str]) -> DataFrame:
    """Return each (``id``, ``parent``) node's ``sum_columns`` and their ``subtree_<name>`` rollups.

    A subtree consists of a node and all its descendants, each counted once. Nodes in the same
    cycle share a subtree.
    """
    initial, paths = _traverse_ancestors(nodes, sum_columns)
    cycles = paths.filter("on_cycle").selectExpr("id AS ahead", "least")
    members = (
        paths.select("id", "ahead")
        .join(cycles, "ahead")
        .join(initial.drop("least"), "id")
    )
    cycle_sums = build_lookup_table(
        members, ["least"], *(F.sum(n).alias(f"cycle_{n}") for n in sum_columns)
    )
    totals = paths.join(cycle_sums, "least", "left").selectExpr(
        "id",
        *(
            f"if(on_cycle, cycle_{name}, {name}) AS subtree_{name}"
            for name in sum_columns
        ),
    )
    return initial.select("id", *sum_columns).join(totals, "id")
