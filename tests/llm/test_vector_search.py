"""Test exact and approximate vector search against brute-force pairwise scoring."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from birthlake.llm import proximity_graph, queries, queries_sql
from birthlake.llm.neighbours import GraphIndex
from birthlake.llm.top_k import exact_top_k
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>"

EDGE_CASE_VECTORS = [
    *[(vec_id, [1.0, -0.5]) for vec_id in (0, 1, 2, 3, 4, 5, 6, 100, 100)],
    *enumerate(
        [
            None,
            [1.0, None],
            [math.nan, 1.0],
            [math.inf, 0.0],
            [0.0, -0.0],
            [],
            [-0.25],
            [0.5, 0.5, 8.0],
        ],
        7,
    ),
    *[
        (200, None),
        (300, [0.0, 0.0]),
        (400, [-math.inf]),
        (-100, [-1.0, 0.001953125, 1.0]),
        (None, [9.0, 9.0]),
    ],
]


def inner_product(left: list, right: list) -> float:
    return sum(a * b for a, b in zip(left, right))


def brute_force_top_k(
    vectors: dict[int, list], query_stride: int, k: int
) -> list[tuple]:
    hits = []
    for query_id in (vec_id for vec_id in vectors if vec_id % query_stride == 0):
        scores = {
            vec_id: inner_product(vectors[query_id], vectors[vec_id])
            for vec_id in vectors
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        hits += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return hits


def filter_finite_vectors(rows: list[tuple]) -> dict[int, list]:
    non_null_rows = [
        (vec_id, vector) for vec_id, vector in rows if None not in (vec_id, vector)
    ]
    return {
        vec_id: vector
        for vec_id, vector in non_null_rows
        if all(x is not None and math.isfinite(x) for x in vector)
    }


@pytest.fixture(params=["typical", "odd", "empty"])
def embeddings(request, spark, typical, tmp_path) -> tuple[str, list[tuple]]:
    typical_rows = [
        (row["vec_id"], row["embedding"]) for row in typical.rows("embeddings")
    ]
    rows = {"typical": typical_rows, "odd": EDGE_CASE_VECTORS, "empty": []}[
        request.param
    ]
    with_conflicting_columns(spark.createDataFrame(rows, VECTOR_SCHEMA)).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    return str(tmp_path), rows


def test_top_k_inner_products_match_brute_force(spark, embeddings):
    data_dir, rows = embeddings
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in filter_finite_vectors(rows).items()
    }
    result_df = queries.top_k_inner_products(spark, data_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(result_df.collect(), brute_force_top_k(quantized, 50, 5))


def test_top_k_inner_products_match_sql(spark, typical):
    typical.assert_matches(
        queries.top_k_inner_products(spark, typical.path),
        queries_sql.TOP_K_INNER_PRODUCTS,
    )


def test_sparse_top_k_matches_brute_force_across_shards_and_query_blocks(spark):
    rng = random.Random(0)
    sparse_vectors = [
        {0: 0.5} | {term: rng.randint(-4, 4) / 2 for term in rng.sample(range(60), 3)}
        for _ in range(400)
    ]
    corpus_df = spark.createDataFrame(
        list(enumerate(sparse_vectors)), "vec_id long, terms map<int, double>"
    )
    result_df = exact_top_k(
        corpus_df,
        corpus_df.filter("vec_id % 10 = 0"),
        k=7,
        shard_rows=90,
        block_rows=15,
    )
    dense_vectors = {
        vec_id: [terms.get(term, 0.0) for term in range(60)]
        for vec_id, terms in enumerate(sparse_vectors)
    }
    assert_same_rows(result_df.collect(), brute_force_top_k(dense_vectors, 10, 7))


def test_nearest_neighbours_have_exact_scores_and_high_recall(spark, embeddings):
    data_dir, rows = embeddings
    vectors = {
        vec_id: vector
        for vec_id, vector in filter_finite_vectors(rows).items()
        if any(vector)
    }
    actual = queries.nearest_neighbours(spark, data_dir).collect()
    expected = brute_force_top_k(vectors, 20, 20)
    assert sorted(hit[:2] for hit in actual) == sorted(hit[:2] for hit in expected)
    assert sorted(actual) == sorted(
        actual, key=lambda hit: (hit.query_id, -hit.score, hit.vec_id)
    )
    for hit in actual:
        assert hit.score == pytest.approx(
            inner_product(vectors[hit.query_id], vectors[hit.vec_id]), abs=1e-14
        )
    assert len(
        {hit[::2] for hit in actual} & {hit[::2] for hit in expected}
    ) >= 0.99 * len(expected)


@pytest.mark.parametrize("shape", ["unit", "uneven_lengths", "hot_cluster"])
def test_recall_in_large_shards(spark, shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(12_000, 48))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "uneven_lengths":
        vectors *= rng.lognormal(0, 1, (len(vectors), 1))
    if shape == "hot_cluster":
        vectors[1::3] = (
            vectors[1]
            + rng.normal(0, 0.01, (4000, 48)) * (np.arange(4000) % 2)[:, None]
        )
    corpus_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"
    )
    index = GraphIndex.build(corpus_df, shards=2)
    assert sorted(
        row[0] for row in index.nodes.select(F.explode("ids")).collect()
    ) == list(range(len(vectors)))

    hits = index.search(
        corpus_df.filter("vec_id % 50 = 0"), k=20, block_rows=100
    ).collect()
    score_thresholds = {
        query_id: np.sort(np.delete(vectors @ vectors[query_id], query_id))[-20]
        for query_id in range(0, len(vectors), 50)
    }
    assert sum(
        hit.score >= score_thresholds[hit.query_id] - 1e-12 for hit in hits
    ) >= 0.95 * 20 * len(score_thresholds)


def test_pruning_keeps_distant_neighbour_in_different_direction():
    angles = np.array([0, 0.10, 0.11, 0.12, -0.5])
    vectors = np.stack([np.cos(angles), np.sin(angles)], axis=1).astype(np.float32)
    edges = np.zeros((5, 3), np.int32)
    config = proximity_graph.GraphConfig(degree=3)
    proximity_graph._prune_edges(
        vectors, edges, np.array([0]), np.array([[4, 3, 2, 1]]), config
    )
    assert edges[0].tolist() == [1, 4, 0]
