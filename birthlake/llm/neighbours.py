"""Approximate nearest neighbour search by inner product, using one robust-pruned directed graph per shard."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birthlake.llm import proximity_graph
from birthlake.llm.arrays import lengths_to_offsets, concat_ranges
from birthlake.llm.proximity_graph import GraphConfig
from birthlake.llm.search import (
    is_finite,
    hash_partition_id,
    search_shards,
    compute_num_shards,
    repartition_by_group,
)
from birthlake.storage import materialize

SHARD_ROWS = 16_384

_NODE_SCHEMA = (
    "shard int, node int, ids array<long>, vector array<double>, neighbours array<int>"
)


@dataclass(frozen=True)
class GraphIndex:
    """A graph index with one row per `(shard, node)`, holding a distinct `vector`, its `ids` and its `neighbours`.

    To persist the index, write `nodes` to a table. To reload it, pass that table to the constructor.

    Both building and searching skip rows whose id is null or whose vector is null, zero or contains a null or
    non-finite component. Rows are deduplicated by id, keeping the minimum vector. Shorter vectors are zero-padded.
    Other columns are ignored, and an empty corpus or query table returns no hits.
    """

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        corpus: DataFrame,
        id_column: str = "vec_id",
        vector: str = "embedding",
        config: GraphConfig = GraphConfig(),
        shards: int | None = None,
    ) -> "GraphIndex":
        """Index the corpus, by default in shards of up to about `SHARD_ROWS` rows.

        Shards are built in parallel and materialized so that losing an executor does not trigger a rebuild.
        """
        vectors = _select_valid_vectors(corpus, id_column, vector)
        shards = shards or compute_num_shards(vectors, SHARD_ROWS)
        sharded = repartition_by_group(
            vectors.withColumn("shard", hash_partition_id("id", shards)),
            "shard",
            shards,
        )
        return cls(
            materialize(
                sharded.groupBy("shard").applyInArrow(
                    lambda shard: _build_shard_graph(shard, config), _NODE_SCHEMA
                )
            )
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector: str = "embedding",
        exclude_self: bool = True,
        beam_width: int = 160,
        block_rows: int = 8192,
    ) -> DataFrame:
        """Return up to `k` approximate nearest neighbours per query as `query_id`, `rank`, the corpus id and `score`.

        The score is the double-precision inner product of the original vectors, with ties broken by smaller id.
        A larger `beam_width` improves recall. `exclude_self` excludes the corpus row with the same id as the query.
        """
        num_shards = (self.nodes.agg(F.max("shard")).first()[0] or 0) + 1

        def search_block(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            return _search_shard(
                shard.sort_by("node"),
                query_block,
                k,
                max(beam_width, k + 1),
                exclude_self,
            )

        hits = search_shards(
            self.nodes,
            num_shards,
            _select_valid_vectors(queries, id_column, vector),
            block_rows,
            search_block,
            "double",
            k,
        )
        return hits.withColumnRenamed("id", id_column)


def _select_valid_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    valid_df = df.filter(
        F.col(id_column).isNotNull()
        & F.forall(vector, is_finite)
        & F.exists(vector, lambda x: x != 0)
    )
    by_id = valid_df.groupBy(F.col(id_column).cast("long").alias("id"))
    return by_id.agg(F.min(vector).cast("array<double>").alias("vector"))


def _build_shard_graph(shard: pa.Table, config: GraphConfig) -> pa.Table:
    shard = shard.sort_by("id")
    (matrix,) = _to_padded_matrices(shard["vector"])
    unique_vectors, inverse_indices = np.unique(matrix, axis=0, return_inverse=True)
    permutation = np.random.default_rng(0).permutation(len(unique_vectors))
    vectors = unique_vectors[permutation]
    row_to_node = np.argsort(permutation)[inverse_indices]

    edges = proximity_graph.build(_l2_normalize(vectors), config)
    nodes = np.arange(len(vectors), dtype=np.int32)
    is_valid_edge = edges != nodes[:, None]
    ids = shard["id"].to_numpy()[np.argsort(row_to_node, kind="stable")]
    columns = {
        "shard": shard["shard"][: len(nodes)],
        "node": nodes,
        "ids": pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(row_to_node)), ids
        ),
        "vector": pa.ListArray.from_arrays(
            np.arange(len(nodes) + 1) * vectors.shape[1], vectors.ravel()
        ),
        "neighbours": pa.ListArray.from_arrays(
            lengths_to_offsets(is_valid_edge.sum(axis=1)), edges[is_valid_edge]
        ),
    }
    return pa.table(columns)


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, beam_width: int, exclude_self: bool
) -> pa.Table:
    vectors, queries = _to_padded_matrices(shard["vector"], query_block["vector"])
    (edges,) = _to_padded_matrices(shard["neighbours"], padding=-1)
    edges = np.where(edges < 0, shard["node"].to_numpy()[:, None], edges)
    scaled = (vectors / np.abs(vectors).max()).astype(np.float32)
    candidates = proximity_graph.search(
        scaled, edges, _l2_normalize(queries), beam_width
    )

    ids_by_node = shard["ids"].combine_chunks()
    all_ids = ids_by_node.flatten().to_numpy()
    id_counts = ids_by_node.value_lengths().to_numpy()
    hits = []
    # Duplicate vectors have equal scores and sorted ids, so only a node's first k + 1 ids can reach the top k.
    id_offsets = lengths_to_offsets(id_counts)
    capped_counts = np.minimum(id_counts, k + 1)
    for query_id, query, nodes in zip(
        query_block["id"].to_pylist(), queries, candidates
    ):
        ids = all_ids[concat_ranges(id_offsets[nodes], capped_counts[nodes])]
        # Sum in a fixed order so that duplicate vectors in different shards get identical scores.
        scores = np.repeat(
            np.cumsum(vectors[nodes] * query, axis=1)[:, -1], capped_counts[nodes]
        )
        top_indices = np.lexsort((ids, -scores))
        top_indices = (
            top_indices[ids[top_indices] != query_id] if exclude_self else top_indices
        )[:k]
        hits.append(
            (np.full(len(top_indices), query_id), ids[top_indices], scores[top_indices])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*hits)], ["query_id", "id", "score"]
    )


def _to_padded_matrices(
    *columns: pa.ChunkedArray, padding: int = 0
) -> list[np.ndarray]:
    """Convert list columns to matrices padded to the same width."""
    list_arrays = [column.combine_chunks() for column in columns]
    lengths = [array.value_lengths().to_numpy() for array in list_arrays]
    width = max(1, *map(np.max, lengths))
    matrices = []
    for array, row_lengths in zip(list_arrays, lengths):
        values = array.flatten().to_numpy()
        matrices.append(np.full((len(array), width), padding, values.dtype))
        matrices[-1][np.arange(width) < row_lengths[:, None]] = values
    return matrices


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)
