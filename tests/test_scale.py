"""Tests for large-group utilities, using plain Python reference results and skewed data."""

import statistics
from collections import defaultdict
from itertools import accumulate
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    sha2,
    spark_partition_id,
    when,
    xxhash64,
)

from ledgerscope.errors import UnsafePathError
from ledgerscope.scale import graphs, joins, ordered
from ledgerscope.scale.parallel import run_concurrently
from ledgerscope.scale.scratch import (
    get_application_folder,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from tests.builders import create_df, settings
from tests.compare import executed_plan, rows_of


def skewed_rows(count: int = 600) -> list[tuple]:
    """Generate (key, position, value) rows with one hot key and some null keys."""
    rng = Random(1)
    keys = rng.choices(["hot", "a", "b", None], [12, 1, 2, 3], k=count)
    positions = rng.sample(range(-(2**60), 2**60), count)
    return [
        (key, pos, rng.randint(-50, 50))
        for key, pos in zip(keys, positions, strict=True)
    ]


def in_order(rows: list[tuple]) -> list[list[tuple]]:
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return [sorted(group) for group in groups.values()]


def largest_partition_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_running_totals_accumulate_across_partitions(as_if_large):
    rows = skewed_rows()
    source_df = create_df("key string, at bigint, value int", rows)
    totals_df = ordered.running_totals(source_df, ["key"], ["at"], {"total": "value"})
    expected = [
        (pos, total)
        for group in in_order(rows)
        for (pos, _), total in zip(
            group, accumulate(value for _, value in group), strict=True
        )
    ]
    assert rows_of(totals_df, "at", "total") == sorted(expected)
    assert largest_partition_share(totals_df.filter("key = 'hot'")) < 0.3


def test_with_previous_computes_lag_across_partitions(as_if_large):
    rows = skewed_rows()
    source_df = create_df("key string, at bigint, value int", rows)
    result_df = ordered.with_previous(source_df, ["key"], "at", ["value"])
    expected = [
        (pos, *previous_row)
        for group in in_order(rows)
        for (pos, _), previous_row in zip(group, [(None, None), *group], strict=False)
    ]
    previous_df = result_df.selectExpr(
        "at", "previous.at AS previous_at", "previous.value"
    )
    assert rows_of(previous_df) == sorted(expected)


def test_medians_are_exact_for_ties_zeros_and_large_clustered_values():
    rng = Random(2)
    groups = {
        "one": [5],
        "even": [1, 2, 3, 4],
        "zeros": [0, 0, 0, 9],
        "spread": [rng.randrange(10 ** rng.randint(1, 18)) for _ in range(301)],
        "close": [
            2 * 10**18 - 10**16,
            *[2 * 10**18 - rng.randrange(50) for _ in range(200)],
        ],
    }
    df = create_df(
        "key string, cents bigint", [(k, v) for k in groups for v in groups[k]]
    )
    expected = [
        (key, len(values), statistics.median_low(values))
        for key, values in groups.items()
    ]
    assert rows_of(ordered.exact_percentile(df, ["key"], col("cents"))) == sorted(
        expected
    )


def test_top_per_key_applies_limit_before_shuffle():
    df = create_df("key string, at bigint, value int", skewed_rows())
    plan = executed_plan(ordered.top_per_key(df, ["key"], ["at"], 3))
    assert "row_number(), 3, Partial" in plan


def test_find_roots_handles_chain_and_star_graphs():
    chain = [("chain", node, node - 1) for node in range(1, 200)]
    star = [("star", node, 0) for node in range(1, 50)]
    roots_df = graphs.find_roots(
        create_df("scope string, node int, parent int", chain + star), "scope"
    )
    expected = [("chain", node, 0, node) for _, node, _ in chain] + [
        (*edge, 1) for edge in star
    ]
    assert rows_of(roots_df) == expected


def test_connected_components_match_min_label_propagation():
    rng = Random(3)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *[(199, leaf) for leaf in range(100, 140)],
        (7, 7),
    ]
    edges += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    labels = {node: node for edge in edges for node in edge}
    for _ in edges:
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])

    rows = [("one", *edge) for edge in edges] + [("two", 5, 199)]
    components_df = graphs.connected_components(
        create_df("scope string, node int, other int", rows), "scope"
    )
    expected = [("one", node, root) for node, root in labels.items() if node != root]
    assert rows_of(components_df) == sorted([*expected, ("two", 199, 5)])


def test_ancestor_lists_handle_path_leading_into_cycle():
    parents = {node: node + 1 for node in range(9)} | {9: 5, 20: 99, 21: None, 22: 22}
    nodes_df = create_df(
        "scope int, node int, parent int", [(0, *edge) for edge in parents.items()]
    )
    actual = dict(
        rows_of(graphs.ancestor_lists(nodes_df, "scope"), "node", "ancestors")
    )
    expected = {node: list(range(min(node + 1, 5), 10)) for node in range(10)}
    assert {node: sorted(actual[node]) for node in actual} == expected | {
        20: [],
        21: [],
        22: [22],
    }


def test_salted_join_distributes_hot_key_and_preserves_all_matches(spark):
    df = spark.range(210).select(greatest("id", lit(199)).alias("key"), "id")
    left_df = df.toDF("key", "a")
    right_df = df.toDF("key", "b")
    joined_df = joins.salted_join(
        left_df, right_df, ["key"], col("a") <= col("b"), tile_rows=20
    )
    expected = [(a, b) for b in range(210) for a in range(b + 1) if b < 200 or a == b]
    assert rows_of(joined_df, "a", "b") == sorted(expected)
    assert largest_partition_share(joined_df) < 0.3


def test_lookup_table_is_broadcast_only_within_size_limit(spark):
    df = spark.range(100)
    lookup_df = materialize(
        spark.range(1000).withColumn("text", sha2(col("id").cast("string"), 0))
    )
    for limit, should_broadcast in ((200_000, True), (50_000, False)):
        conf = {
            joins.BROADCAST_LIMIT_SETTING: limit,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
        with settings(conf):
            plan = executed_plan(joins.lookup(df, lookup_df, "id"))
        assert ("BroadcastHashJoin" in plan) == should_broadcast


def test_broadcast_limit_applies_to_uncompressed_size(spark, tmp_path):
    spark.range(50_000).select(lit("x" * 4000).alias("text")).write.parquet(
        str(tmp_path / "t")
    )
    assert sum(file.stat().st_size for file in (tmp_path / "t").iterdir()) < 500_000
    df = spark.read.parquet(str(tmp_path / "t"))
    assert not joins.fits_broadcast(df)
    assert joins.fits_broadcast(df.select(length("text")))


@pytest.mark.parametrize("count", [0, 3, 1500])
def test_cache_lookup_table_preserves_all_rows(spark, count):
    assert rows_of(joins.cache_lookup_table(spark.range(count))) == [
        (i,) for i in range(count)
    ]


def test_scratch_scope_and_graph_traversal_clean_up_intermediate_files(spark):
    scratch_dir = Path(get_application_folder(spark).removeprefix("file:"))
    initial_paths = set(scratch_dir.iterdir())
    with scratch_scope(spark):
        assert run_concurrently(spark, lambda: materialize(spark.range(3)).count()) == [
            3
        ]
    assert set(scratch_dir.iterdir()) == initial_paths
    graphs.connected_components(
        create_df("scope int, node int, other int", [(0, 1, 2)]), "scope"
    )
    assert len(set(scratch_dir.iterdir()) - initial_paths) == 1


def test_lookup_uses_skew_join_when_aggregate_is_too_large_to_broadcast(
    spark, as_if_large
):
    skewed_key = when(col("id") % 2 == 0, -1).otherwise(col("id"))
    df = spark.range(40_000, numPartitions=8).select(
        skewed_key.alias("key"), xxhash64("id")
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(skew_conf):
        joined_df = joins.lookup(df, df.groupBy("key").count(), "key")
        assert "skew=true" in executed_plan(joined_df.groupBy("key").max())


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_null_keys_never_match_in_broadcast_or_shuffle_joins(how):
    df = create_df("key int", [(1,), (2,), (None,)])
    lookup_df = create_df("key int, value int", [(1, 10), (None, 20)])
    with settings({joins.BROADCAST_LIMIT_SETTING: -1}):
        shuffle_join_rows = rows_of(joins.lookup(df, lookup_df, "key", how))
    assert shuffle_join_rows == rows_of(joins.lookup(df, lookup_df, "key", how))
    assert shuffle_join_rows == rows_of(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("wanted", [0, 3, 1500])
def test_filter_by_values_handles_small_and_large_value_sets(spark, wanted):
    assert (
        joins.filter_by_values(spark.range(2000), spark.range(wanted), "id").count()
        == wanted
    )


def test_cluster_requires_configured_shared_folder():
    def make_stub_session(conf: dict) -> SimpleNamespace:
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert (
        get_shared_folder(make_stub_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(UnsafePathError):
        get_shared_folder(make_stub_session({}))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
