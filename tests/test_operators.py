"""Test the distributed operators against naive single-machine reference implementations."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from martwright.functions.dates import whole_years_between
from martwright.functions.money import ratio_sort_keys, divide_and_round
from martwright.operators.as_of import with_nearest_events
from martwright.operators.calendar import build_sparse_date_spine, build_date_spine
from martwright.operators.hierarchy import resolve_chains, subtree_sums
from martwright.operators.keys import with_surrogate_keys
from martwright.operators.matching import substring_join, edit_distance_join
from martwright.operators.ranking import RankSpec, order_statistics, with_ranks
from martwright.plans.ingest.countries import suggest_country_names
from martwright.statements import load_statement
from tests.support.compare import assert_rows_equal, run_sql
from tests.support.datasets import create_df, read_table
from tests.support.sessions import with_settings


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_surrogate_keys_are_dense_and_ordered_across_partitions(spark):
    names = [None, "", "ｚ", "🍋", *(f"n{i}" for i in range(500))]
    df = create_df(spark, "name string", zip(names)).repartition(5)
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        keyed_df = with_surrogate_keys(df, "key", ["name"], after=10)
    assert len(keyed_df.inputFiles()) > 1
    assert_rows_equal(keyed_df, enumerate([None, *sorted(names[1:])], 11))


def test_ties_share_rank_and_leave_gaps(spark):
    rng = random.Random(3)
    values = [
        0,
        0,
        0,
        -1,
        1,
        10**9,
        *range(-9005, -9000),
        *range(10**6, 10**6 + 3000, 100),
    ]
    rows = [(rng.randrange(3), rng.choice(values)) for _ in range(300)]
    rank_specs = {
        "up": RankSpec([F.col("v")]),
        "down": RankSpec([F.col("v")], descending=True),
    }
    ranked_df = with_ranks(create_df(spark, "g int, v bigint", rows), ["g"], rank_specs)
    expected = []
    for group, value in rows:
        group_values = [v for g, v in rows if g == group]
        num_smaller = sum(v < value for v in group_values)
        num_larger = sum(v > value for v in group_values)
        expected.append((group, value, num_smaller + 1, num_larger + 1))
    assert_rows_equal(ranked_df, expected)


def test_ratio_ranking_is_exact_beyond_double_precision(spark):
    rows = [
        ("0.10", "0.3"),
        ("1", "3"),
        ("100000000000", "300000000000.000001"),
        ("100000000000", "299999999999.999999"),
        ("0", "1"),
        ("9999999999.99", "0.000001"),
    ]
    df = create_df(spark, "paid decimal(38,2), sold decimal(38,6)", rows).withColumn(
        "g", F.lit(1)
    )
    rank_specs = {"rank": RankSpec(ratio_sort_keys("paid", "sold"))}
    ratios = [Fraction(paid) / Fraction(sold) for paid, sold in rows]
    expected = [
        (Decimal(sold), 1 + sum(other < ratio for other in ratios))
        for (_, sold), ratio in zip(rows, ratios)
    ]
    ranked_df = with_ranks(df, ["g"], rank_specs)
    assert_rows_equal(ranked_df.select("sold", "rank"), expected)


def test_order_statistics_are_exact(spark):
    rng = random.Random(4)
    groups = {
        size: [rng.randint(-30, 30) + 10**5 * (size % 2) for _ in range(size)]
        for size in (1, 2, 8, 101, 400)
    }
    rows = [(size, value) for size, values in groups.items() for value in values]
    histogram_df = (
        create_df(spark, "g int, value int", rows).groupBy("g", "value").count()
    )
    positions = {
        "least": F.lit(1),
        "middle": F.expr("total div 2 + 1"),
        "most": F.col("total"),
    }
    expected = [(n, n, min(v), sorted(v)[n // 2], max(v)) for n, v in groups.items()]
    assert_rows_equal(order_statistics(histogram_df, ["g"], positions), expected)


def test_divide_and_round_avoids_double_rounding(spark):
    cases = [("3.014999", 3, "1.00"), ("3.015", 3, "1.01"), ("-3.015", 3, "-1.01")]
    cases += [("18815.53", 15, "1254.37"), (f"{10**22}.01", 2, f"{5 * 10**21}.01")]
    df = create_df(
        spark, "total decimal(38,6), orders bigint, wanted decimal(38,2)", cases
    )
    assert (
        df.filter(divide_and_round("total", "orders") != F.col("wanted")).collect()
        == []
    )


def test_whole_years_between_truncates_toward_zero(spark):
    birth_date = datetime(1966, 1, 27)
    hire_date = datetime(1994, 11, 15)
    rows = [(birth_date, hire_date), (hire_date, birth_date), (None, hire_date)]
    df = create_df(spark, "start timestamp_ntz, finish timestamp_ntz", rows)
    assert_rows_equal(
        df.select(whole_years_between("start", "finish")), [(28,), (-28,), (None,)]
    )


@pytest.mark.parametrize(
    ("span", "last"), [(10_000, date(2027, 7, 17)), (10_001, date(2010, 2, 28))]
)
def test_date_spine_is_truncated_only_beyond_10000_days(spark, span, last):
    first = date(2000, 2, 29)
    spine_df = build_date_spine(
        create_df(spark, "d date", zip([first, first + timedelta(span)])), "d", first
    )
    assert_rows_equal(
        spine_df.agg(F.max("calendar_date"), F.count("*")),
        [(last, (last - first).days + 1)],
    )


def test_sparse_date_spine_keeps_main_range_contiguous_despite_outliers(spark):
    input_dates = [
        date(1924, 1, 31),
        date(2023, 12, 30),
        None,
        date(2024, 1, 31),
        date(9999, 12, 31),
    ]
    contiguous_dates = [input_dates[1] + timedelta(offset) for offset in range(33)]
    spine_df = build_sparse_date_spine(
        create_df(spark, "d date", zip(input_dates)), "d"
    )
    assert_rows_equal(
        spine_df, zip([input_dates[0], *contiguous_dates, input_dates[-1]])
    )


def test_substring_join_finds_all_matching_pairs(spark):
    words = [
        "".join(chars) for size in range(4) for chars in product("aB🍋", repeat=size)
    ]
    words += ["".join(chars) for size in (4, 5) for chars in product("aB", repeat=size)]
    words += ["%", "a\nb", "\n", "straße", "SS"]
    texts_df = create_df(spark, "text string", zip([None, *words]))
    expected = [(a, b) for a in words for b in words if b and b.upper() in a.upper()]
    assert_rows_equal(
        substring_join(texts_df, "text", texts_df.toDF("part"), "part"), expected
    )
    long_matches_df = substring_join(
        texts_df, "text", texts_df.toDF("part"), "part", min_length=4
    )
    assert_rows_equal(long_matches_df, [(a, b) for a, b in expected if len(b) >= 4])


def test_edit_distance_join_finds_all_pairs_within_threshold(spark):
    rng = random.Random(5)
    words = sorted(
        {"".join(rng.choices("abé🍋", k=rng.randrange(9))) for _ in range(250)}
    )
    texts_df = create_df(spark, "text string", zip(words))
    distances = [(a, b, edit_distance(a, b)) for a in words for b in words]
    matches_df = edit_distance_join(texts_df, "text", texts_df.toDF("name"), "name", 2)
    assert_rows_equal(matches_df, [pair for pair in distances if pair[2] <= 2])


def test_country_suggestions_match_brute_force_search(spark, data_dir):
    known_countries = {
        row["country"] for row in read_table(data_dir, "country_stats")
    } - {None}
    counts_sql = f"SELECT standard_country, count(*) FROM ({load_statement('country_mentions')}) GROUP BY 1"
    expected = []
    for value, count in (row.values() for row in run_sql(data_dir, counts_sql)):
        if value not in known_countries:
            normalized = value.strip(" \t\r\n").lower()
            candidates = [
                (edit_distance(normalized, name.strip(" \t\r\n").lower()), name)
                for name in known_countries
            ]
            distance, name = min(
                (pair for pair in candidates if pair[0] <= 2), default=(None, None)
            )
            expected.append((value, count, name, distance))
    assert_rows_equal(suggest_country_names(spark, data_dir), expected)


def test_as_of_join_finds_previous_and_next_events(spark):
    events_df = create_df(
        spark, "k int, t int, name string", [(1, None, "old"), (1, 5, "a"), (1, 9, "b")]
    )
    expected = [
        (1, 4, "old", "a"),
        (1, 5, "a", "b"),
        (1, 5, "a", "b"),
        (1, 10, "b", None),
    ]
    expected += [(1, None, None, None), (None, 5, None, None), (2, 5, None, None)]
    df = create_df(spark, "k int, t int", (row[:2] for row in expected))
    joined_df = with_nearest_events(df, events_df, "k", "t")
    assert_rows_equal(joined_df.select("k", "t", "before.name", "after.name"), expected)


HIERARCHIES = {
    "chain ending where a pass does": {n: n - 1 if n else None for n in range(17)},
    "long chain into a long cycle": {n: n + 1 if n < 299 else 200 for n in range(300)},
    "random": {n: random.Random(n).choice([None, *range(125)]) for n in range(120)},
}


@pytest.mark.parametrize("shape", HIERARCHIES)
def test_hierarchy_operators_match_naive_traversal(spark, shape):
    parents = HIERARCHIES[shape]
    expected_chains = []
    expected_sums = dict.fromkeys(HIERARCHIES[shape], 0)
    for node in parents:
        path = [node]
        while (parent := parents[path[-1]]) in parents and parent not in path:
            path.append(parent)
        for path_node in path:
            expected_sums[path_node] += node
        if parent in path:
            expected_chains.append(
                (node, "in_cycle" if parent == node else "under_cycle", None, None)
            )
        else:
            state = "rooted" if parent is None else "orphaned"
            expected_chains.append((node, state, path[-1], len(path) - 1))
    nodes_df = create_df(spark, "id bigint, parent bigint", parents.items())
    assert_rows_equal(resolve_chains(nodes_df), expected_chains)
    sums_df = subtree_sums(nodes_df.withColumn("weight", F.col("id")), ["weight"])
    assert_rows_equal(
        sums_df, [(node, node, total) for node, total in expected_sums.items()]
    )
