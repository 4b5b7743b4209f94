"""Exact top-k search over sparse vectors, using exhaustive term-at-a-time accumulation.

Each task builds an inverted index of its shard. For each term in a query batch, it adds the weighted postings to a
dense score array, then selects each query's top k with a partial sort. Per-shard results are merged by rank.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from birthlake.llm.search import (
    is_finite,
    hash_partition_id,
    search_shards,
    compute_num_shards,
)

# Maximum number of scores accumulated at once, sized to fit in the CPU cache.
_MAX_ACCUMULATORS = 1 << 16


def exact_top_k(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "terms",
    exclude_self: bool = True,
    shard_rows: int = 32_768,
    block_rows: int = 8192,
) -> DataFrame:
    """Return up to `k` highest inner products per query as `query_id`, `rank`, the corpus id and `score`.

    Both inputs need an integer id and a map from integer terms to weights. If all weights are integers, scores are
    64-bit integers and the sums must not overflow; otherwise they are doubles. Ties go to the smaller id, and rows
    that share no term with a query score 0. With `exclude_self`, the row with the query's own id is excluded.

    Rows with a null id, a null map, or a null or non-finite weight are dropped. Rows are deduplicated by id, keeping
    the smallest vector in sort order. Other columns are ignored. The result is empty if either input is empty.
    """
    integral = all(
        isinstance(df.schema[vector_column].dataType.valueType, IntegralType)
        for df in (corpus, queries)
    )
    score_type = "long" if integral else "double"
    corpus, queries = (
        _select_valid_vectors(df, id_column, vector_column, score_type)
        for df in (corpus, queries)
    )
    num_shards = compute_num_shards(corpus, shard_rows)

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        ids, hits = shard["id"].to_numpy(), []
        for query_id, scores in zip(
            query_block["id"].to_pylist(),
            _scores(shard["entries"], query_block["entries"]),
        ):
            top_indices = _top_k_indices(scores, k + exclude_self)
            top_indices = (
                top_indices[ids[top_indices] != query_id]
                if exclude_self
                else top_indices
            )
            hits.append(
                (
                    np.full(len(top_indices), query_id),
                    ids[top_indices],
                    scores[top_indices],
                )
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*hits)],
            ["query_id", "id", "score"],
        )

    sharded = corpus.withColumn("shard", hash_partition_id("id", num_shards))
    return search_shards(
        sharded, num_shards, queries, block_rows, search_shard, score_type, k
    ).withColumnRenamed("id", id_column)


def quantize_to_sparse(vector: Column, scale: int) -> Column:
    """Quantize a dense vector to a map of index to nonzero `floor(scale * x)`; null if any element is not finite."""
    entries = F.transform(
        vector,
        lambda x, position: F.struct(
            position, F.floor(x.cast("double") * scale).alias("w")
        ),
    )
    return F.when(
        F.forall(vector, is_finite),
        F.map_from_entries(F.filter(entries, lambda entry: entry["w"] != 0)),
    )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, weight_type: str
) -> DataFrame:
    valid_rows = df.filter(
        F.col(id_column).isNotNull() & F.forall(F.map_values(vector_column), is_finite)
    )
    entries = F.sort_array(
        F.map_entries(vector_column).cast(
            f"array<struct<term: long, weight: {weight_type}>>"
        )
    )
    return valid_rows.groupBy(F.col(id_column).cast("long").alias("id")).agg(
        F.min(entries).alias("entries")
    )


class _InvertedIndex:
    """An inverted index of sparse vectors, mapping each term to its row indices and weights."""

    def __init__(self, vectors: pa.ChunkedArray):
        vectors = vectors.combine_chunks()
        terms, weights = (field.to_numpy() for field in vectors.flatten().flatten())
        order = np.argsort(terms, kind="stable")
        self._rows = np.repeat(
            np.arange(len(vectors)), vectors.value_lengths().to_numpy()
        )[order]
        self._terms = terms[order]
        self._weights = weights[order]
        self.weight_type = weights.dtype

    def terms(self) -> list[int]:
        return np.unique(self._terms).tolist()

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        term_slice = slice(
            self._terms.searchsorted(term), self._terms.searchsorted(term, "right")
        )
        return self._rows[term_slice], self._weights[term_slice]


def _scores(shard: pa.ChunkedArray, queries: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Yield each query's inner products with all rows of the shard."""
    shard_index = _InvertedIndex(shard)
    batch_size = max(1, _MAX_ACCUMULATORS // len(shard))
    dense_postings = {}
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        query_index = _InvertedIndex(batch)
        scores = np.zeros((len(batch), len(shard)), shard_index.weight_type)
        for term in query_index.terms():
            (query_rows, query_weights), (rows, weights) = query_index.of(
                term
            ), shard_index.of(term)
            if 4 * len(rows) < len(shard):
                scores[query_rows[:, None], rows] += query_weights[:, None] * weights
                continue
            # Densify and cache posting lists that cover much of the shard, then add them as whole rows.
            if term not in dense_postings:
                dense_postings[term] = np.zeros(len(shard), shard_index.weight_type)
                dense_postings[term][rows] = weights
            scores[query_rows] += query_weights[:, None] * dense_postings[term]
        yield from scores


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores, breaking ties by lowest index."""
    if k >= len(scores):
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > threshold), np.flatnonzero(scores == threshold)]
    )[:k]
