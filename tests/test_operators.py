"""Generic operators checked against brute force, with limits set low enough to exercise their hot-key code paths."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chartlake.operators import independent_set
from chartlake.operators.compare import field_changes, diff_rows
from chartlake.operators.components import component_roots, with_component
from chartlake.operators.groups import (
    first_per_key,
    last_per_key,
    sum_by_label,
    top_per_key,
)
from chartlake.operators.independent_set import greedy_independent_set
from chartlake.operators.joins import (
    lookup,
    merge_tables,
    salted_lookup,
    tiled_join,
    tiled_pairs,
)
from chartlake.operators.ordering import (
    as_of_join,
    with_row_number,
    paginate,
    with_previous_value,
)
from chartlake.operators.similarity_join import similar_texts
from chartlake.operators.token_graph import TokenGraph
from tests import brute_force
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    executed_plan,
    frame,
    settings,
    collect_sorted_tuples,
)


def make_skewed_df(spark, num_rows):
    """Build a DataFrame in which a third of the rows have key 0 and some keys are null."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 = 1 THEN NULL ELSE id % 97 END AS key"
    )
    return spark.range(num_rows, numPartitions=8).selectExpr("id", key_expr)


def test_first_and_last_per_key_keep_whole_rows(spark):
    df = frame(
        spark,
        "`a.b` string, line int, value string",
        [("k", 2, "x"), ("k", 1, None), (None, 3, "y")],
    )
    assert collect_sorted_tuples(first_per_key(df, ["a.b"], ["line"])) == [
        (None, 3, "y"),
        ("k", 1, None),
    ]
    assert collect_sorted_tuples(last_per_key(df, ["a.b"], ["line"])) == [
        (None, 3, "y"),
        ("k", 2, "x"),
    ]


def test_lookup_uses_skew_join_even_against_an_aggregate(spark):
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    df = make_skewed_df(spark, 30_000)
    counts_df = df.groupBy("key").count()
    with settings(spark, LARGE_DATA_SETTINGS | skew_settings):
        assert "skew=true" not in executed_plan(df.join(counts_df, "key", "left"))
        assert "skew=true" in executed_plan(lookup(df, counts_df, ["key"]))


def test_lookup_can_match_null_keys(spark):
    df = frame(spark, "key int", [(1,), (None,)])
    lookup_df = frame(spark, "key int, name string", [(1, "one"), (None, "none")])
    assert collect_sorted_tuples(lookup(df, lookup_df, ["key"])) == [
        (None, None),
        (1, "one"),
    ]
    assert collect_sorted_tuples(lookup(df, lookup_df, ["key"], nulls_match=True)) == [
        (None, "none"),
        (1, "one"),
    ]


def test_salted_lookup_matches_left_join_and_distributes_hot_key(spark):
    df = make_skewed_df(spark, 3000)
    lookup_df = make_skewed_df(spark, 40).withColumnRenamed("id", "other")
    with settings(spark, LARGE_DATA_SETTINGS):
        salted_df = salted_lookup(df, lookup_df, ["key"], "left", spread_by="id")
        assert_same_rows(
            salted_df, df.join(lookup_df, "key", "left").select(*salted_df.columns)
        )
        assert (
            salted_df.withColumn("task", F.spark_partition_id())
            .filter("key = 0")
            .select("task")
            .distinct()
            .count()
            > 3
        )


def test_sum_by_label_fills_missing_labels_with_zero(spark):
    counts_df = frame(
        spark, "label string, seen bigint", [("a", 1), ("a", 2), ("c", None)]
    )
    assert collect_sorted_tuples(sum_by_label(counts_df, "label", ["a", "b"])) == [
        ("a", 3),
        ("b", 0),
        ("c", 0),
    ]


def test_tiled_join_matches_inner_join_and_distributes_hot_key(spark):
    left_df = make_skewed_df(spark, 300)
    right_df = make_skewed_df(spark, 240).withColumnRenamed("id", "other")
    with settings(spark, LARGE_DATA_SETTINGS):
        tiled_df = tiled_join(left_df, right_df, ["key"], tile_rows=10)
        assert_same_rows(tiled_df, left_df.join(right_df, "key"))
        assert (
            tiled_df.withColumn("task", F.spark_partition_id())
            .filter("key = 0")
            .select("task")
            .distinct()
            .count()
            == 8
        )


def test_merge_tables_matches_outer_join(spark):
    left_df = make_skewed_df(spark, 60)
    right_df = make_skewed_df(spark, 90).selectExpr("id AS other", "key * 2 AS key")
    for how, keep_right in (("left", False), ("full", True)):
        merged_df = merge_tables(left_df, right_df, ["key"], keep_right)
        assert_same_rows(
            merged_df, left_df.join(right_df, "key", how).select(*merged_df.columns)
        )


@pytest.mark.parametrize("size", [0, 3, 1000])
def test_row_numbers_are_consecutive_across_partitions(spark, size):
    df = spark.range(size, numPartitions=5).selectExpr("string(id) AS text")
    with settings(spark, LARGE_DATA_SETTINGS):
        row_numbers = dict(with_row_number(df, ["text"], "number", start=10).collect())
    assert row_numbers == {
        text: number
        for number, text in enumerate(sorted(map(str, range(size))), start=10)
    }


def test_paginate_returns_global_ranks(spark):
    assert collect_sorted_tuples(
        paginate(spark.range(5), [F.desc("id")], size=3, page=2)
    ) == [(4, 1), (5, 0)]
    with pytest.raises(ValueError):
        paginate(spark.range(5), ["id"], size=3, page=0)


def test_top_per_key_applies_partial_limit_before_shuffle(spark):
    assert "Partial" in executed_plan(
        top_per_key(make_skewed_df(spark, 900), ["key"], [F.desc("id")], 2, "rank")
    )


@pytest.mark.parametrize("one_value_in", [2, 400])
def test_previous_value_propagates_across_hot_key_slices(spark, one_value_in):
    df = make_skewed_df(spark, 3000).withColumn(
        "key", F.expr("if(id % 3 = 1, NULL, key)")
    )
    value = F.when(F.col("id") % one_value_in == 0, F.col("id"))
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        result_df = with_previous_value(
            df, ["key"], ["id"], value, "before", window_rows=100
        )
        assert_same_rows(
            result_df,
            df.withColumn("before", F.last(value, True).over(preceding_window)),
        )


def test_as_of_join_includes_equal_timestamps_and_breaks_ties(spark):
    history_df = frame(
        spark,
        "key string, since int, serial int",
        [("a", 5, 1), ("a", 5, 2), ("a", 9, 0), ("b", 1, 3)],
    )
    queries_df = frame(
        spark, "key string, at int", [("a", 4), ("a", 5), ("a", 10), ("c", 7)]
    )
    result_df = as_of_join(
        queries_df, history_df, ["key"], "at", "since", "serial", "state"
    ).select("key", "at", "state.serial")
    assert collect_sorted_tuples(result_df) == [
        ("a", 4, None),
        ("a", 5, 2),
        ("a", 10, 0),
        ("c", 7, None),
    ]


@pytest.mark.parametrize(
    "limits",
    [(10_000, 10_000), (0, 10_000), (0, 0)],
    ids=["small blocks", "small cells", "segment index"],
)
def test_similar_texts_matches_brute_force(spark, limits):
    rng = random.Random(5)

    def add_typos(text):
        chars = list(text)
        for _ in range(rng.randrange(5)):
            position = rng.randrange(len(chars) + 1)
            chars[position : position + rng.randrange(2)] = rng.choice(
                ["", "a", "r", "é", "𝐀"]
            )
        return "".join(chars)

    texts = sorted(
        {
            add_typos(rng.choice(["ab", "velomar", "anna velomara", "hanna tiskavelo"]))
            for _ in range(400)
        }
    )
    thresholds = ["0.5", "0.799", "0.9", "1"]
    rows = [
        (threshold, float(threshold), text)
        for threshold in thresholds
        for text in texts
    ]
    df = frame(spark, "block string, minimum double, text string", rows)
    scores = {pair: brute_force.similarity(*pair) for pair in combinations(texts, 2)}
    pairs_df = similar_texts(df.union(df), *limits).select(
        "block", F.sort_array(F.array("text", "other"))
    )
    assert sorted((block, *pair) for block, pair in pairs_df.collect()) == sorted(
        (threshold, *pair)
        for threshold in thresholds
        for pair, score in scores.items()
        if score >= Fraction(threshold)
    )


SIMILARITY_THRESHOLDS = {"s": 0.8}


def generate_random_items():
    """Generate items with one exact-match and one fuzzy-match token each; about half share one island (subgraph)."""
    rng = random.Random(11)
    island_ids = [rng.choice([0, rng.randrange(40)]) for _ in range(300)]

    def random_string():
        return "".join(
            rng.choices("abcé𝐀", k=rng.choice([0, 1, 4, 5, 5, 5, 6, 6, 6, 7]))
        )

    return [
        (order_key, i, [f"={i}:{rng.randrange(400)}", f"s{i}\t{random_string()}"])
        for order_key, i in enumerate(island_ids)
    ]


def build_token_graph(spark, items, island_items):
    return TokenGraph.of(
        frame(spark, "order_key int, island int, tokens array<string>", items),
        SIMILARITY_THRESHOLDS,
        island_items,
    )


def are_neighbours(tokens, other_tokens):
    (block, text), (other_block, other_text) = tokens[1].split("\t"), other_tokens[
        1
    ].split("\t")
    return (
        tokens[0] == other_tokens[0]
        or block == other_block
        and brute_force.similarity(text, other_text) >= Fraction(4, 5)
    )


@pytest.mark.parametrize("island_items", [12, 1000])
def test_greedy_independent_set_matches_sequential_algorithm(spark, island_items):
    items = generate_random_items()
    selected = {}
    expected = {}
    for order_key, _, tokens in items:
        expected[order_key] = {
            selected_key
            for selected_key, selected_tokens in selected.items()
            if are_neighbours(tokens, selected_tokens)
        }
        if not expected[order_key]:
            selected[order_key] = tokens

    result_df = greedy_independent_set(build_token_graph(spark, items, island_items))
    selected_neighbours = result_df.select(
        "order_key", "rivals.chosen.order_key"
    ).collect()
    assert {
        order_key: set(neighbour_keys)
        for order_key, neighbour_keys in selected_neighbours
    } == expected


def test_greedy_independent_set_resolves_chain_in_few_passes(spark, monkeypatch):
    chain = [
        (order_key, 0, [f"={order_key}", f"={order_key + 1}"])
        for order_key in range(600)
    ]
    sweep_calls = []
    original_sweep = independent_set._sweep
    monkeypatch.setattr(
        independent_set,
        "_sweep",
        lambda graph: sweep_calls.append(graph) or original_sweep(graph),
    )
    selected_df = greedy_independent_set(
        build_token_graph(spark, chain, island_items=250)
    ).filter("size(rivals) = 0")
    assert collect_sorted_tuples(selected_df.select("order_key")) == [
        (order_key,) for order_key in range(0, 600, 2)
    ]
    assert len(sweep_calls) <= 4


@pytest.mark.parametrize("island_items", [12, 100, 1000])
def test_token_graph_connected_components_match_flood_fill(spark, island_items):
    items, expected = generate_random_items(), {}
    for root, _, tokens in items:
        frontier = [] if root in expected else [tokens]
        while frontier:
            current_tokens = frontier.pop()
            neighbours = {
                order_key: item_tokens
                for order_key, _, item_tokens in items
                if order_key not in expected
                and are_neighbours(current_tokens, item_tokens)
            }
            expected |= dict.fromkeys(neighbours, root)
            frontier += neighbours.values()
    assert (
        dict(with_component(build_token_graph(spark, items, island_items)).collect())
        == expected
    )


def test_empty_graph_returns_no_rows(spark):
    graph = build_token_graph(spark, [], island_items=100)
    assert greedy_independent_set(graph).count() == with_component(graph).count() == 0


def test_in_batches_rejects_oversized_subgraph(spark):
    graph = build_token_graph(spark, generate_random_items(), island_items=100)
    with pytest.raises(ValueError, match="crowded"):
        graph.in_batches(lambda items, tokens: items, graph.items.schema)


@pytest.mark.parametrize("tile_rows", [7, 1000])
def test_tiled_pairs_returns_each_pair_exactly_once(spark, tile_rows):
    df = make_skewed_df(spark, 150).filter("key IS NOT NULL")
    pairs_df = tiled_pairs(
        df.selectExpr("key", "struct(id) AS a"), ["key"], "id", tile_rows
    ).select("a.id", "b.id")
    assert collect_sorted_tuples(pairs_df) == [
        (a.id, b.id) for a, b in combinations(sorted(df.collect()), 2) if a.key == b.key
    ]


def test_component_roots_handles_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 260)),
        (900, 900),
    ]
    roots = dict(component_roots(frame(spark, "a int, b int", edges)).collect())
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 260), 500], 200
    )


def test_table_diff_uses_null_safe_equality(spark):
    old_df = frame(spark, "id int, value string", [(1, None), (2, "a"), (3, "gone")])
    new_df = frame(spark, "id int, value string", [(1, None), (2, None), (4, None)])
    actions = dict(
        diff_rows(old_df, new_df, ["id"], ["value"]).select("id", "action").collect()
    )
    assert actions == {1: "unchanged", 2: "updated", 3: "kept", 4: "inserted"}
    assert collect_sorted_tuples(field_changes(old_df, new_df, ["id"], ["value"])) == [
        (2, "value", "a", None)
    ]


def test_deep_pagination_avoids_single_partition_window(spark):
    page_df = paginate(spark.range(100_000), [F.desc("id")], size=2, page=30_000)
    assert (page_df.dtypes[0], collect_sorted_tuples(page_df)) == (
        ("list_rank", "int"),
        [(59_999, 40_001), (60_000, 40_000)],
    )
    assert "Window" not in executed_plan(page_df)
