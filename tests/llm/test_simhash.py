"""Tests that SimHash fingerprints and near-duplicate groups match a brute-force reference."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from martwright.llm.components import connected_components
from martwright.llm.pigeonhole import (
    allocate_thresholds,
    group_correlated_bits,
    link_fingerprints,
)
from martwright.llm.simhash import drop_near_duplicates, near_duplicate_groups
from martwright.runtime import materialize
from tests.llm.corpora import (
    collect_by_id,
    create_docs_df,
    generate_mixed_corpus,
    generate_prose,
    split_words,
)
from tests.support.sessions import with_settings


def compute_reference_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_reference_components(fingerprints, max_distance):
    """Map each key to the smallest key in its connected component, linking by Hamming distance."""
    component_ids = {}
    for key in sorted(fingerprints):
        queue = [key] if component_ids.setdefault(key, key) == key else []
        for current in queue:
            for candidate, fingerprint in fingerprints.items():
                hamming_distance = (
                    (fingerprint ^ fingerprints[current]) % 2**64
                ).bit_count()
                if candidate not in component_ids and hamming_distance <= max_distance:
                    component_ids[candidate] = key
                    queue.append(candidate)
    return component_ids


def test_groups_match_all_pairs_comparison(spark):
    rows = generate_mixed_corpus()
    fingerprints = {
        doc_id: compute_reference_fingerprint(text) for doc_id, text in rows
    }
    expected = compute_reference_components(fingerprints, 3)
    actual = collect_by_id(
        near_duplicate_groups(create_docs_df(spark, rows)),
        "fingerprint",
        "component_id",
    )
    assert {key: value % 2**64 for key, (value, _) in actual.items()} == fingerprints
    assert {key: component_id for key, (_, component_id) in actual.items()} == expected
    assert any(
        fingerprints[key] != fingerprints[component_id]
        for key, component_id in expected.items()
    )


@pytest.mark.parametrize(
    ("distance", "parts", "tile_size"), [(3, 3, 8), (3, 2, 1024), (5, 7, 50)]
)
def test_components_match_reference_for_skewed_fingerprints(
    spark, distance, parts, tile_size
):
    rng = random.Random(parts)

    def flip_random_bits(value, n_flips, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), n_flips))

    values = {
        rng.getrandbits(64) & rng.choice([2**64 - 1, 2**30 - 1]) for _ in range(200)
    }
    values |= {flip_random_bits(value, distance + rng.randrange(2)) for value in values}
    values |= {flip_random_bits(2**64 - 1, rng.randrange(9), 24) for _ in range(400)}
    signed_values = np.array(sorted(values), np.uint64).view(np.int64)
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": signed_values}))
    roots = connected_components(
        link_fingerprints(fingerprints_df, distance, parts, tile_size)
    ).collect()
    expected = compute_reference_components(
        {value: value for value in signed_values.tolist()}, distance
    )
    assert sorted(map(tuple, roots)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_thresholds_minimize_cost_with_full_recall():
    costs = np.random.default_rng(0).exponential(size=(3, 200, 5)).cumsum(axis=2)
    thresholds = allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 3 - 3 + 1).all() and thresholds.min() == -1
    allocations = [
        units for units in itertools.product(range(5), repeat=3) if sum(units) == 4
    ]
    for query, query_thresholds in enumerate(thresholds.T):
        min_cost = min(costs[range(3), query, units].sum() for units in allocations)
        assert costs[range(3), query, query_thresholds + 1].sum() == pytest.approx(
            min_cost
        )


def test_correlated_bits_are_grouped_together():
    bits = np.random.default_rng(0).integers(0, 2, (2000, 64))
    bits[:, ::4] = bits[:, :1]
    groups = group_correlated_bits(bits.T @ bits, len(bits), 3)
    assert sorted(itertools.chain(*groups)) == list(range(64))
    assert any(set(range(0, 64, 4)) <= set(group) for group in groups)


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(0).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in itertools.pairwise(nodes)]
    roots_df = connected_components(
        spark.createDataFrame(edges, "node long, parent long")
    )
    assert sorted(map(tuple, roots_df.collect())) == [
        (node, 0) for node in range(1, 100)
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c, d = (generate_prose(random.Random(seed), 200) for seed in range(4))
    rows = [
        (5, a),
        (5, a),
        (5, a + " "),
        (9, a),
        (None, a),
        (None, b),
        (None, b),
        (7, c),
        (7, d),
    ]
    deduplicated_rows = drop_near_duplicates(
        create_docs_df(spark, [*rows, (2, None), (3, "")])
    ).collect()
    assert len(deduplicated_rows) == 5
    actual = {(row.doc_id, row.text and row.text.strip()) for row in deduplicated_rows}
    assert actual == {(5, a), (None, b), (7, c), (7, d), (2, None)}


def test_deduplication_shuffles_text_once(spark):
    docs_df = materialize(create_docs_df(spark, [(1, "a"), (2, "a")]))
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = (
            drop_near_duplicates(docs_df)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert plan.partition("FileScan")[0].count("Exchange") == 1
