"""Tests comparing skew-aware operators with brute-force results on the small- and large-table code paths."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from missionlake.operators import keyed
from missionlake.operators.graphs import components, find_nearest_sources
from missionlake.operators.intervals import find_overlaps, trailing_sums
from missionlake.operators.joins import SaltedRows
from missionlake.operators.sequences import (
    Sequences,
    agg_preceding,
    agg_following,
    agg_overall,
)
from missionlake.runtime import scratch
from tests.conftest import force_large_table_paths

KEYS = ["hot", "hot", "hot", None, None, "", "rare"]


@pytest.fixture
def dice():
    return random.Random(3)


@pytest.fixture
def spread_out(spark, monkeypatch):
    """Return 3000 rows with a single key, in a session with AQE and automatic broadcast joins disabled."""
    force_large_table_paths(monkeypatch)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session.range(3000).selectExpr(
        "id", "id DIV 3000 AS key", "id DIV 3000 AS time"
    )


def max_partition_size(df):
    return max(
        Counter(
            row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
        ).values()
    )


def test_running_aggregates(spark, dice, either_size):
    rows = [
        (dice.choice(KEYS), dice.randrange(5), n, dice.choice([None, n % 7]))
        for n in range(200)
    ]
    df = spark.createDataFrame(rows, "key string, time int, id int, value int")
    sequences = Sequences.of(df, ["key"], ["time", "id"])
    result_df = sequences.with_running(
        a=agg_preceding(F.sum, "value"),
        b=agg_following(F.min, "value"),
        c=agg_overall(F.sum, "value"),
    ).rows
    for row in result_df.collect():
        values = {
            (time, id): value
            for key, time, id, value in rows
            if key == row.key and value is not None
        }
        preceding = [
            value for sort_key, value in values.items() if sort_key < (row.time, row.id)
        ]
        following = [
            value for sort_key, value in values.items() if sort_key > (row.time, row.id)
        ]
        assert row.a == (sum(preceding) if preceding else None)
        assert (row.b, row.c) == (min(following, default=None), sum(values.values()))
    assert result_df.count() == len(rows)


def test_sequences_split_hot_key_across_partitions_despite_tied_timestamps(spread_out):
    numbered = Sequences.of(spread_out, ["key"], ["time", "id"]).with_running(
        ahead=agg_preceding(F.sum, F.lit(1))
    )
    assert max_partition_size(numbered.rows) < 750


def test_salted_join_splits_hot_key_across_partitions(spread_out):
    lookup_df = spread_out.sparkSession.range(2).selectExpr("int(id) AS key")
    joined_df = SaltedRows(spread_out, ["key"], ["id"], row_count=3000).join(lookup_df)
    assert joined_df.count() == 3000
    assert max_partition_size(joined_df) < 750


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salting_preserves_join_results(spark, dice, either_size, how):
    left_rows = [(dice.choice(KEYS), n) for n in range(200)]
    right_rows = [("hot", 1), ("hot", 2), (None, 3), ("unused", 4)]
    left_df = spark.createDataFrame(left_rows, "key string, id int")
    right_df = spark.createDataFrame(right_rows, "key string, value int")
    unmatched = [None] if how == "left" else []
    expected = [
        (key, id, value)
        for key, id in left_rows
        for value in [v for k, v in right_rows if k == key] or unmatched
    ]
    assert Counter(
        SaltedRows(left_df, ["key"], ["id"], row_count=200)
        .join(right_df, how)
        .collect()
    ) == Counter(expected)


@pytest.mark.parametrize("filter_words", [0, 1, keyed.FILTER_WORDS])
def test_find_new_rows_returns_first_row_per_new_key(
    spark, either_size, monkeypatch, filter_words
):
    monkeypatch.setattr(keyed, "FILTER_WORDS", filter_words)
    incoming_df = spark.createDataFrame(
        [("a", 2), ("b", 3), ("b", 1), (None, 4), ("c", 5)], "key string, turn int"
    )
    existing_df = spark.createDataFrame([("a",), (None,), ("z",)], "key string")
    assert sorted(
        keyed.find_new_rows(incoming_df, existing_df, ["key"], ["turn"]).collect()
    ) == [("b", 1), ("c", 5)]


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark, monkeypatch):
    force_large_table_paths(monkeypatch)
    monkeypatch.setattr(keyed, "FILTER_WORDS", 100)
    batch_df = spark.range(0, 100_000, 100).selectExpr("int(id) AS id")
    candidate_ids = {
        row.id
        for row in keyed.prefilter_by_keys(
            spark.range(200_000), batch_df, ["id"]
        ).collect()
    }
    assert candidate_ids >= set(range(0, 100_000, 100))
    assert len(candidate_ids) < 10_000


def test_trailing_sums(spark, dice, either_size):
    rows = [
        (dice.choice(KEYS), n, dice.randrange(-15, 25), dice.choice([1.0, 0.25]))
        for n in range(150)
    ]
    rows.append(("hot", 150, -40, 1e30))
    df = spark.createDataFrame(rows, "key string, id int, time long, mass double")
    result_df = trailing_sums(df, "key", 10, ["mass"])
    expected = {
        id: sum(m for k, _, t, m in rows if k == key and time - 10 < t <= time)
        for key, id, time, _ in rows
    }
    assert {row.id: row.mass for row in result_df.collect()} == expected


def test_overlaps(spark, dice, either_size):
    starts = [dice.randrange(400) for _ in range(150)]
    rows = [
        (dice.choice(KEYS), n, start, start + dice.choice([0, 0, 0, 1, 5, 5, 150]))
        for n, start in enumerate(starts)
    ]
    result_df = find_overlaps(
        spark.createDataFrame(rows, "key string, id int, start long, end long"), "key"
    )
    overlaps_by_id = {
        id: [
            other_id
            for k, other_id, s, e in rows
            if k == key and other_id != id and s <= end and start <= e
        ]
        for key, id, start, end in rows
    }
    expected = {
        id: (len(other_ids), min(other_ids))
        for id, other_ids in overlaps_by_id.items()
        if other_ids
    }
    assert {
        row.id: (row.others, row.first_other) for row in result_df.collect()
    } == expected


def test_connected_components_of_long_chain_star_and_pair(spark, either_size):
    chain, star, pair = (
        [f"{prefix}{n}" for n in range(size)]
        for prefix, size in [("c", 300), ("s", 100), ("p", 2)]
    )
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        tuple(pair),
        tuple(pair[::-1]),
    ]
    result_df = components(spark.createDataFrame(edges, "a string, b string"))
    members = result_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in members) == sorted(
        map(sorted, [chain, star, pair])
    )


def test_nearest_sources_prefer_fewest_hops_then_lowest_source(spark):
    groups = [*pairwise(range(9)), (4, 20, 21), (30, 31)]
    links_df = spark.createDataFrame(
        [(n, node) for n, nodes in enumerate(groups) for node in nodes],
        "link int, node int",
    )
    result_df = find_nearest_sources(
        links_df, spark.createDataFrame([(0, "z"), (8, "y")], "node int, source string")
    )
    expected = {node: min((node, "z"), (8 - node, "y")) for node in range(9)} | {
        20: (5, "y"),
        21: (5, "y"),
    }
    assert {row.node: (row.hops, row.source) for row in result_df.collect()} == expected


def reference_bfs(groups, sources):
    """Find each reachable node's nearest source by breadth-first search, breaking ties by lowest source."""
    visited, frontier = {}, {node: (0, source) for node, source in sources}
    while frontier:
        visited |= frontier
        reached_groups = (
            (frontier[node], group)
            for group in groups
            for node in group
            if node in frontier
        )
        candidates = [
            ((hops + 1, source), node)
            for (hops, source), group in reached_groups
            for node in group
        ]
        frontier = {
            node: candidate
            for candidate, node in sorted(candidates, reverse=True)
            if node not in visited
        }
    return visited


def collect_nearest_sources(spark, groups, sources):
    links_df = spark.createDataFrame(
        [(n, node) for n, nodes in enumerate(groups) for node in nodes],
        "link int, node int",
    )
    result_df = find_nearest_sources(
        links_df, spark.createDataFrame(sources, "node int, source string")
    )
    return sorted((row.node, (row.hops, row.source)) for row in result_df.collect())


@pytest.mark.parametrize(
    "redundant",
    [[], [*pairwise(range(2001)), *zip(range(2001))]],
    ids=["plain", "doubled and lone links"],
)
def test_nearest_sources_on_long_chain_use_logarithmic_number_of_writes(
    spark, monkeypatch, redundant
):
    writes = []
    original_scratch_path = scratch.scratch_path
    monkeypatch.setattr(
        scratch,
        "scratch_path",
        lambda *args: writes.append(1) or original_scratch_path(*args),
    )
    groups = [*pairwise(range(2001)), *redundant]
    sources = [(0, "z"), (1600, "y")]
    assert collect_nearest_sources(spark, groups, sources) == sorted(
        reference_bfs(groups, sources).items()
    )
    assert len(writes) < 20


def test_nearest_sources_handle_branches_cycles_and_duplicate_links(
    spark, dice, monkeypatch
):
    force_large_table_paths(monkeypatch)
    cycles = [
        *pairwise([100, 101, 102, 100]),
        *pairwise([110, 111, 112, 113, 110]),
        (0, 120),
        (0, 120),
    ]
    groups = [
        tuple(dice.sample(range(60), dice.choice([1, 2, 2, 3]))) for _ in range(60)
    ] + cycles
    sources = [(0, "d"), (1, "c"), (2, "b"), (110, "a"), (999, "e")]
    assert collect_nearest_sources(spark, groups, sources) == sorted(
        reference_bfs(groups, sources).items()
    )


@pytest.mark.parametrize(
    "value", ["date '0000-12-25'", "timestamp '0000-12-31 22:00:00Z'"]
)
def test_prefilter_handles_dates_outside_python_datetime_range(
    spark, either_size, value
):
    df = spark.range(1).selectExpr(f"{value} AS key")
    assert keyed.prefilter_by_keys(df, df, ["key"]).count() == 1
