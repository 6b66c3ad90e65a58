"""Tests comparing the generic operators with brute-force reference implementations."""

from fractions import Fraction
from itertools import combinations, groupby
from random import Random

import pytest
from pyspark.sql.functions import desc, struct

from tests import brute_force
from tests.compare import assert_rows_equal
from tests.samples import timestamp_at
from trackmart.operators.batches import split_by_arrival
from trackmart.operators.components import connected_components
from trackmart.operators.joins import as_of_join, semi_join_log, prefilter_by_keys
from trackmart.operators.pairs import tiled_join
from trackmart.operators.periods import build_validity_periods
from trackmart.operators.ranking import most_frequent, row_numbers
from trackmart.operators.sets import group_identical_sets, set_similarity_join


@pytest.mark.parametrize("tile_rows", [3, 1000])
def test_tiled_join_equals_plain_join(spark, tile_rows):
    rows = [("hot", i // 2) for i in range(40)] + [("cold", 1), ("lonely", None)]
    left = spark.createDataFrame(rows, "key string, a int")
    right = spark.createDataFrame(rows[30:-1], "key string, b int")
    assert_rows_equal(
        tiled_join(left, right, ["key"], tile_rows).select("key", "a", "b"),
        left.join(right, "key"),
    )


@pytest.mark.parametrize("max_ids", [0, 2, 4, 100])
def test_semi_join_log_is_independent_of_broadcast_limit(spark, max_ids):
    rows = [(i, timestamp_at(i / 4)) for i in range(40)]
    expected = [rows[i] for i in (5, 12, 13, 36, 37, 39)]
    log_df, ids_df = (
        spark.createDataFrame(records, "id long, time timestamp")
        for records in (rows, expected)
    )
    assert_rows_equal(semi_join_log(log_df, ids_df, "id", "time", max_ids), expected)


def test_as_of_join_returns_latest_event_before_cutoff(spark):
    rng = Random(0)
    events = [
        (rng.choice("ab"), timestamp_at(rng.randrange(20) / 4), seq)
        for seq in range(30)
    ]
    probes = [
        (key, timestamp_at(quarter / 4))
        for key in ["a", "b", "c", None]
        for quarter in range(-1, 26)
    ]
    expected = [
        (
            key,
            cutoff,
            max(
                [
                    (ts, seq)
                    for event_key, ts, seq in events
                    if event_key == key and ts < cutoff
                ],
                default=None,
            ),
        )
        for key, cutoff in probes
    ]
    events_df = spark.createDataFrame(
        events, "key string, event_time timestamp, tie int"
    )
    events_df = events_df.select(
        "key", "event_time", struct("event_time", "tie").alias("event")
    )
    probes_df = spark.createDataFrame(probes, "key string, cutoff timestamp")
    assert_rows_equal(as_of_join(probes_df, events_df, "key"), expected)


@pytest.mark.parametrize("slice_seconds", [None, 60, 4 * 3600])
def test_build_validity_periods(spark, slice_seconds):
    rng = Random(0)
    rows, expected = [], []
    for key in "abc":
        series = [
            (timestamp_at(hour), rng.choice([1, 1, 1, 2, None]))
            for hour in sorted(rng.sample(range(80), 40))
        ]
        rows += [(key, *observation) for observation in series]
        runs = [
            list(run)
            for _, run in groupby(series, key=lambda observation: observation[1])
        ]
        ends = [run[0][0] for run in runs[1:]] + [None]
        expected += [
            (key, n, run[0][1], run[0][0], end, len(run))
            for n, (run, end) in enumerate(zip(runs, ends), 1)
        ]
    observations_df = spark.createDataFrame(
        rows, "key string, time timestamp, value int"
    )
    assert_rows_equal(
        build_validity_periods(observations_df, "key", "time", "value", slice_seconds),
        expected,
    )


def test_connected_components_with_long_chain_and_random_edges(spark):
    rng = Random(0)
    chain = rng.sample(range(500), 500)
    edges = list(zip(chain, chain[1:])) + [
        rng.sample(range(500, 900), 2) for _ in range(220)
    ]
    adjacency = {node: set() for node in range(900)}
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    assert_rows_equal(
        connected_components(spark.range(900), edges_df),
        brute_force.components(adjacency),
    )


@pytest.fixture(scope="module")
def random_sets(spark):
    rng = Random(0)
    sets = {
        n: set(rng.choices("aaaaaabbbccdefghijklmn", k=rng.randint(1, 12)))
        for n in range(150)
    }
    return sets, spark.createDataFrame(
        [(n, item) for n in sets for item in sets[n]], "set_id int, item string"
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_set_similarity_join_finds_all_pairs_meeting_jaccard_threshold(
    random_sets, threshold
):
    sets, members_df = random_sets
    ids_by_size = sorted(sets, key=lambda n: (len(sets[n]), n), reverse=True)
    expected = [
        (
            large,
            len(sets[large]),
            small,
            len(sets[small]),
            len(sets[large] & sets[small]),
        )
        for large, small in combinations(ids_by_size, 2)
        if Fraction(len(sets[large] & sets[small]), len(sets[large] | sets[small]))
        >= threshold
    ]
    assert_rows_equal(set_similarity_join(members_df, threshold), expected)


def test_group_identical_sets(random_sets):
    sets, members_df = random_sets
    assert_rows_equal(
        group_identical_sets(members_df),
        [(n, len(sets[n]), min(m for m in sets if sets[m] == sets[n])) for n in sets],
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(300).selectExpr(
        "nullif(id % 7 DIV 3, 0) AS key", "id % 5 AS n", "id"
    )
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY n DESC, id)"
    )
    assert_rows_equal(row_numbers(df, ["key"], [desc("n"), "id"], "place"), expected_df)


@pytest.mark.parametrize("max_ids, kept", [(2, [1, 3]), (1, range(5))])
def test_prefilter_by_keys_keeps_all_matching_rows(spark, max_ids, kept):
    assert_rows_equal(
        prefilter_by_keys(spark.range(5), spark.range(1, 4, 2), "id", 2, max_ids),
        [(row_id,) for row_id in kept],
    )


def test_most_frequent_breaks_ties_by_smallest_value(spark):
    df = spark.createDataFrame(
        [(1, "b"), (1, "a"), (2, "a"), (2, "z"), (2, "z")], "key int, value string"
    )
    assert_rows_equal(most_frequent(df, ["key"], "value"), [(1, "a", 1), (2, "z", 2)])


@pytest.mark.parametrize("ids", [[], [7], [-(2**63), -1, 0, 2**63 - 1]])
def test_split_by_arrival_assigns_each_row_to_one_batch(spark, ids):
    batches = split_by_arrival(
        spark.createDataFrame([(n,) for n in ids], "id long"), "id", 3
    )
    assert [row.id for batch_df in batches for row in batch_df.collect()] == ids
