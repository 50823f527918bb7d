import math

import numpy as np
import pytest

from chartlake.llm.cover_tree import CoverTree, DualTreeSearch
from chartlake.llm.jobs import nearest_embeddings
from chartlake.llm.top_k import CellIndex, top_inner_products
from tests.llm.corpora import table, with_clashing_columns
from tests.support import collect_sorted_tuples

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, query_ids, k):
    ids = np.arange(len(vectors))
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        top_ids = [
            vec_id
            for vec_id in np.lexsort((ids, -scores))[: k + 1]
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )


def clustered(num_vectors, scale):
    rng = np.random.default_rng(num_vectors)
    centres = rng.integers(-1000 * scale, 1000 * scale, (30, 8))
    return centres[rng.integers(30, size=num_vectors)] + rng.integers(
        -20 * scale, 20 * scale, (num_vectors, 8)
    )


@pytest.mark.parametrize("scale", [1, 500_000])
def test_dual_tree_search_is_exact_and_prunes_most_pairs_on_clustered_data(scale):
    vectors = clustered(6000, scale)
    search = DualTreeSearch(
        CoverTree(np.arange(3000), vectors[:3000]), 5, skip_own_id=True
    )
    search.add(CoverTree(np.arange(6000), vectors))
    expected = [
        row[2:] for row in brute_force_top_k(vectors, search.queries.ids[::7], 5)
    ]
    assert list(zip(search.ids[::7].ravel(), search.scores[::7].ravel())) == expected
    assert search.scored_pairs < 0.25 * 3000 * 6000


def test_every_node_covers_its_points():
    tree = CoverTree(
        np.arange(3000), np.vstack((clustered(2500, 1), np.ones((500, 8), int)))
    )
    assert sorted(tree.ids) == list(range(3000))
    nodes = [tree.root]
    for node in nodes:
        assert (
            np.linalg.norm(tree.vectors[node.points] - node.centre, axis=1).max()
            <= node.radius
        )
        nodes += node.children


def test_block_search_matches_brute_force_with_ties_and_skew(spark):
    vectors = np.random.default_rng(7).integers(-2, 3, (1500, 5))
    vectors[::3] = vectors[0]
    vectors_df = with_clashing_columns(
        table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    )
    top_k_df = top_inner_products(
        vectors_df.filter("vec_id % 2 = 0"), vectors_df, 4, block_vectors=400
    )
    assert collect_sorted_tuples(top_k_df) == list(
        brute_force_top_k(vectors, range(0, 1500, 2), 4)
    )


@pytest.mark.parametrize("scale", [1, 500_000])
def test_search_is_exact_and_probes_few_cells_on_clustered_data(spark, scale):
    vectors = clustered(3000, scale)
    vectors_df = table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    top_k_df = top_inner_products(
        queries_df, vectors_df, 5, block_vectors=100, sample_vectors=500
    )
    assert collect_sorted_tuples(top_k_df) == list(
        brute_force_top_k(vectors, range(0, 3000, 10), 5)
    )
    index = CellIndex.of(
        queries_df.toDF("id", "vector"), vectors_df.toDF("id", "vector"), 100, 500
    )
    assert index.visits(5, skip_own_id=True).count() < 0.15 * 300 * index.blocks.sum()


def test_blocks_and_strips_may_be_empty_or_smaller_than_k(spark):
    vectors = np.random.default_rng(3).integers(-9, 10, (24, 3))
    vectors[::2] = vectors[0]
    vectors_df = table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    assert collect_sorted_tuples(
        top_inner_products(vectors_df, vectors_df, 3, block_vectors=1)
    ) == list(brute_force_top_k(vectors, range(24), 3))


def test_job_quantizes_embeddings_and_drops_invalid_vectors(spark, tmp_path):
    invalid_vectors = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1e30, 1.0],
    ]
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, [0.25]),
        (3, []),
        (None, [1.0, 1.0]),
    ]
    rows += [(50 * (i + 1), vector) for i, vector in enumerate(invalid_vectors)]
    table(spark, "vec_id long, embedding array<float>", rows).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    top_k_df = nearest_embeddings(spark, str(tmp_path))
    assert top_k_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted_tuples(top_k_df) == [
        (0, 1, 1, 128 * 256 - 256),
        (0, 2, 2, 128 * 64),
        (0, 3, 3, 0),
    ]


def test_empty_queries_or_candidates(spark):
    empty_df = table(spark, VECTOR_SCHEMA, [])
    single_row_df = table(spark, VECTOR_SCHEMA, [(1, [2])])
    assert (
        top_inner_products(empty_df, single_row_df, 5).collect()
        == top_inner_products(single_row_df, empty_df, 5).collect()
        == []
    )
    assert collect_sorted_tuples(
        top_inner_products(single_row_df, single_row_df, 5, skip_own_id=False)
    ) == [(1, 1, 1, 4)]
