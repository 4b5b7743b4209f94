"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from birthlake.llm import near_duplicates, queries, queries_sql
from birthlake.llm.components import find_component_roots
from birthlake.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from birthlake.llm.shingles import CirculantMinHash, SimilarityConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def shingles(text: str | None) -> set[tuple]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_clusters(
    texts: dict[int, str | None], threshold_pct: int
) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for doc_id, doc_shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            other_id for shingle in doc_shingles for other_id in inverted_index[shingle]
        ).items():
            if (
                100 * overlap
                >= threshold_pct
                * (len(doc_shingles) + len(shingle_sets[other_id]) - overlap)
                and other_id not in clusters[doc_id]
            ):
                merged = clusters[doc_id] | clusters[other_id]
                clusters.update(dict.fromkeys(merged, merged))
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(clusters[doc_id]),
            doc_id == min(clusters[doc_id]),
        )
        for doc_id in shingle_sets
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_corpus_clusters_match_brute_force(spark, typical):
    expected = brute_force_clusters(
        {row["doc_id"]: row["text"] for row in typical.rows("documents")}, 85
    )
    result_df = queries.near_duplicate_documents(spark, typical.path)
    assert_same_rows(result_df.collect(), expected)
    typical.assert_matches(result_df, queries_sql.NEAR_DUPLICATE_DOCUMENTS)


def test_clusters_edge_case_texts_chains_and_pairs_at_threshold(spark):
    first_words = make_random_text(1, 24).split()
    second_words = make_random_text(2, 104).split()
    chain_words = make_random_text(3, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *map(
            " ".join, [first_words, first_words[:21], second_words, second_words[:88]]
        ),
        "word " * 50_000,
        "word " * 6,
    ]
    texts += [
        " ".join(chain_words[start : start + 100])
        for start in random.Random(0).sample(range(0, 300, 6), 50)
    ]
    actual = cluster_near_duplicates(
        with_conflicting_columns(documents(spark, texts)), SimilarityConfig(0.85)
    ).collect()
    assert_same_rows(actual, brute_force_clusters(dict(enumerate(texts)), 85))
    assert [row.kept for row in sorted(actual)[len(EDGE_CASE_TEXTS) :][:4]] == [
        True,
        False,
        True,
        True,
    ]


def test_splitting_hot_buckets_into_small_blocks_preserves_clusters(spark):
    rng = random.Random(1)
    template = make_random_text(4, 120)
    variants = [
        apply_random_edits(template, rng.choice([1, 2, 3, 3]), rng) for _ in range(120)
    ]
    texts = variants + [apply_random_edits(text, 1, rng) for text in variants[::2]]
    rng.shuffle(texts)
    result_df = cluster_near_duplicates(
        documents(spark, texts), SimilarityConfig(0.85), block_shingles=12_000
    )
    assert_same_rows(
        result_df.collect(), brute_force_clusters(dict(enumerate(texts)), 85)
    )


@pytest.fixture
def tile_sizes(monkeypatch) -> list[int]:
    """Record the number of texts in each tile passed to pairwise verification."""
    sizes = []
    original_verify = near_duplicates._verified_links

    def record_tile_sizes(tiles_df, *args):
        sizes.extend(count for _, count in tiles_df.groupBy("tile").count().collect())
        return original_verify(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified_links", record_tile_sizes)
    return sizes


def test_finds_all_duplicates_in_linear_work_despite_shared_boilerplate(
    spark, tile_sizes
):
    rng = random.Random(3)
    boilerplate = make_random_text(9, 44)
    texts = [f"{boilerplate} {make_random_text(100 + i, 11)}" for i in range(600)]
    # These pairs differ in most of their document-specific words, so nearly all their similarity comes from the boilerplate.
    texts += [
        f"{text.rsplit(' ', 4)[0]} {make_random_text(1000 + i, 4)}"
        for i, text in enumerate(texts[::6])
    ]
    rng.shuffle(texts)
    actual = cluster_near_duplicates(
        documents(spark, texts), SimilarityConfig(0.85), block_shingles=12_000
    ).collect()
    assert_same_rows(actual, brute_force_clusters(dict(enumerate(texts)), 85))
    assert sum(not row.kept for row in actual) == 100
    assert sum(tile_sizes) < 15 * len(texts)


def test_large_cluster_has_bounded_tile_sizes_and_linear_work(spark, tile_sizes):
    docs_df = spark.range(9000).select(F.col("id").alias("doc_id"))
    docs_df = docs_df.withColumn(
        "text",
        F.concat_ws(
            " ", F.lit(make_random_text(5, 80)), F.least("doc_id", F.lit(6000))
        ),
    )
    assert cluster_near_duplicates(docs_df).groupBy(
        "component_id"
    ).count().collect() == [(0, 9000)]
    assert max(tile_sizes) < 700 and sum(tile_sizes) < 5 * 6000


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = make_random_text(6, 100)
    other_text = make_random_text(7, 100)
    rows = [
        (3, text),
        (3, text),
        (9, text + " more"),
        (4, other_text),
        (None, other_text),
        (5, None),
        (6, None),
        (9, text),
    ]
    docs_df = with_conflicting_columns(
        table(spark, [(*row, None, None) for row in rows])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id").collect(), [(3,), (4,), (None,), (5,), (6,)]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


def test_minhash_signatures_use_circular_shifts_and_estimate_jaccard_similarity():
    words = make_random_text(8, 1004).split()
    hasher = CirculantMinHash(SimilarityConfig(0.6), universe=1 << 16)
    shingle_sets = hasher.shingle_sets(
        pa.array([" ".join(words[:754]), " ".join(words[250:])])
    )
    first_signature, second_signature = map(hasher.signature, shingle_sets)
    assert np.mean(first_signature == second_signature) == pytest.approx(0.5, abs=0.04)

    initial_perm, shifted_perms = hasher._permutations
    circulant_perm = shifted_perms[:, 0]
    positions = initial_perm[shingle_sets[0] % np.uint64(1 << 16)]
    assert sorted(circulant_perm) == sorted(initial_perm) == list(range(1 << 16))
    assert first_signature[:50].tolist() == [
        np.roll(circulant_perm, -shift)[positions].min() for shift in range(50)
    ]


def test_finds_connected_components_of_chain_and_star_graphs(spark):
    node_ids = random.Random(2).sample(range(-5000, 5000), 400)
    chain, star = node_ids[:300], node_ids[300:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), leaf) for leaf in star if leaf != max(star)),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node long, parent long"
    )
    expected = [
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(find_component_roots(edges_df).collect(), expected)
