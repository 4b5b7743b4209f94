"""Near-duplicate clustering with circulant MinHash, LSH banding and exact Jaccard verification.

1. Compute each document's signature once, and deduplicate documents with the same shingle set to one representative.
2. Use the minimum id in each bucket as its anchor. Buckets with the same anchor form one candidate group, so
   documents that share dozens of bands are still shuffled only a few times.
3. Split candidate groups into blocks of bounded size. A task compares a block's texts exactly and emits one edge
   per document instead of every matching pair. This resolves all groups that fit in a single block.
4. In larger groups, most members are now connected. Compare the rest with every member, block by block. If many
   remain, as happens with shared boilerplate, first regroup the skewed group's texts by their rarest shingles.

Every pair that shares a band is therefore compared, already in the same cluster, or provably below the threshold.
Work is linear for very large groups of near duplicates or of texts that only share a passage. Only texts that all
fall just below the threshold cost more, and that work is distributed across executors.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from birthlake.llm.arrays import iter_chunk_slices, sanitize_utf8
from birthlake.llm.components import find_component_roots
from birthlake.llm.shingles import (
    CirculantMinHash,
    SimilarityConfig,
    cluster_by_jaccard,
)
from birthlake.llm.workers import WorkerBroadcast
from birthlake.operators.lookup import Lookup
from birthlake.session import limit_arrow_batch_size
from birthlake.storage import Intermediates, materialize

# Target shingles per block. Short documents get a minimum weight, which caps a block at about 500 documents.
BLOCK_SHINGLES = 500_000
_MIN_WEIGHT = 1000

# The first pass only needs to connect most members, which is cheaper with smaller blocks.
_FIRST_PASS_PARTS = 4

# Above this many blocks of unconnected members, counting shingles shuffles less than replicating texts to every tile.
_SKEW_THRESHOLD_BLOCKS = 4


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each input row's integer id, `n_shingles`, `component_id` (the minimum id in its cluster) and `kept`.

    Text that is null or has no words has no shingles and forms a singleton cluster. A row with a null id is never
    matched: it is kept with a null `component_id`. Rows with the same id share their edges. Other columns are ignored,
    and empty input returns no rows. `block_shingles` controls task size and does not affect the result.
    """
    rows = docs.select(
        F.col(id_column).cast("long").alias("node"), F.col(text).alias("text")
    )
    with Intermediates(docs.sparkSession) as intermediates:
        signatures = intermediates.add(_compute_signatures(rows, similarity))
        valid_signatures = signatures.filter("n_shingles > 0 AND node IS NOT NULL")
        representative_lookup = Lookup.growing(
            valid_signatures.groupBy("digest").agg(F.min("node").alias("least")),
            "digest",
        )
        members = intermediates.add(
            _build_candidate_groups(
                valid_signatures, block_shingles / _FIRST_PASS_PARTS, intermediates
            )
        )
        texts = intermediates.add(_get_member_texts(rows, members))

        member_tiles = members.select(
            "node",
            F.xxhash64("anchor", _hash_block_id("blocks")).alias("tile"),
            _probe_flag(True),
        )
        anchor_blocks = (
            members.filter("blocks > 1")
            .select("anchor", _hash_block_id("blocks").alias("block"))
            .distinct()
        )
        anchor_tiles = anchor_blocks.select(
            "anchor", F.xxhash64("anchor", "block"), _probe_flag(True)
        )
        clusters = find_component_roots(
            _verified_links(member_tiles.union(anchor_tiles), texts, similarity)
        )
        unresolved = _find_unresolved_groups(
            members.filter("blocks > 1").drop("blocks"),
            clusters,
            block_shingles,
            intermediates,
        )
        if unresolved is not None and not unresolved.filter("crowded").isEmpty():
            unresolved = _find_unresolved_groups(
                intermediates.add(
                    _regroup_skewed_groups(unresolved, texts, similarity)
                ),
                clusters,
                block_shingles,
                intermediates,
            )
        if unresolved is not None:
            clusters = find_component_roots(
                clusters.unionByName(
                    _verified_links(
                        _build_comparison_tiles(unresolved), texts, similarity
                    )
                )
            )

        with_representative = representative_lookup.attach(
            signatures.drop("buckets"), "digest", least="least"
        )
        labelled = Lookup.growing(clusters, "node").attach(
            with_representative, "least", parent="parent"
        )
        component_id = F.when(
            F.col("node").isNotNull(), F.coalesce("parent", "least", "node")
        )
        is_kept = F.col("node").eqNullSafe(component_id)
        columns = (
            F.col("node").alias(id_column),
            "n_shingles",
            component_id.alias("component_id"),
            is_kept.alias("kept"),
        )
        return materialize(labelled.select(*columns))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows kept by `cluster_near_duplicates` with all columns, deduplicated on non-null id and text."""
    clusters = cluster_near_duplicates(docs, similarity, id_column, text).filter(
        F.col(id_column).isNotNull()
    )
    keep_flags = clusters.groupBy(F.col(id_column).alias("node")).agg(
        F.bool_or("kept").alias("kept"), _rows()
    )
    duplicate_ids = materialize(keep_flags.filter("NOT kept OR rows > 1").drop("rows"))
    dedup_key = [F.col("row")[id_column], F.col("row")[text]]
    flagged = Lookup.measured(duplicate_ids, "node").attach(
        docs.select(F.struct("*").alias("row")), dedup_key[0], kept="kept"
    )
    deduplicated = flagged.filter("kept IS NULL").select("row")
    if not duplicate_ids.filter("kept").isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter("kept")
            .groupBy(*dedup_key)
            .agg(F.first("row").alias("row"))
            .select("row")
        )
    return deduplicated.select("row.*")


def _compute_signatures(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    limit_arrow_batch_size(rows.sparkSession)
    hasher = WorkerBroadcast(rows.sparkSession, CirculantMinHash(similarity))

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                yield pa.record_batch(
                    {
                        "node": batch["node"][chunk],
                        **hasher.get().fingerprints(batch["text"][chunk]),
                    }
                )

    texts = rows.select("node", sanitize_utf8("text").alias("text"))
    return texts.mapInArrow(
        hash_batches, "node long, n_shingles long, digest binary, buckets array<long>"
    )


def _build_candidate_groups(
    signatures: DataFrame, block_shingles: float, intermediates: Intermediates
) -> DataFrame:
    """Return `(anchor, node, weight, blocks)` for every representative that shares an LSH bucket with another."""
    representatives = signatures.groupBy("digest").agg(
        F.min("node").alias("node"),
        F.first("n_shingles").alias("size"),
        F.first("buckets").alias("buckets"),
    )
    entries = representatives.select(
        "node", _weight(), F.explode("buckets").alias("bucket")
    )
    shared_buckets = intermediates.add(
        entries.groupBy("bucket")
        .agg(F.min("node").alias("anchor"), _rows())
        .filter("rows > 1")
    )
    with_anchor = Lookup.measured(shared_buckets.drop("rows"), "bucket").attach(
        entries, "bucket", anchor="anchor"
    )
    members = intermediates.add(
        with_anchor.filter("anchor IS NOT NULL")
        .select("anchor", "node", "weight")
        .distinct()
    )
    block_counts = members.groupBy("anchor").agg(
        F.ceil(F.sum("weight") / block_shingles).alias("blocks")
    )
    return Lookup.growing(block_counts, "anchor").attach(
        members, "anchor", blocks="blocks"
    )


def _get_member_texts(rows: DataFrame, members: DataFrame) -> DataFrame:
    joined = Lookup.measured(members.select("node").distinct(), "node").attach(
        rows, "node", wanted="node"
    )
    return (
        joined.filter("wanted IS NOT NULL")
        .select("node", sanitize_utf8("text").alias("text"))
        .distinct()
    )


def _find_unresolved_groups(
    members: DataFrame,
    clusters: DataFrame,
    block_shingles: int,
    intermediates: Intermediates,
) -> DataFrame | None:
    """Return members of multi-cluster groups with their cluster and the group's `largest`, or None if there are none."""
    if members.isEmpty():
        return None
    labelled = Lookup.growing(clusters, "node").attach(members, "node", parent="parent")
    labelled = intermediates.add(
        labelled.withColumn("parent", F.coalesce("parent", "node"))
    )
    cluster_weights = labelled.groupBy("anchor", "parent").agg(
        F.sum("weight").alias("weight")
    )
    group_stats = cluster_weights.groupBy("anchor").agg(
        F.max(F.struct("weight", "parent"))["parent"].alias("largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias(
            "outer_blocks"
        ),
        F.ceil(F.sum("weight") / block_shingles).alias("blocks"),
    )
    unresolved = intermediates.add(group_stats.filter("outer_blocks > 0"))
    if unresolved.isEmpty():
        return None
    return labelled.join(unresolved, "anchor").withColumn(
        "crowded", F.col("outer_blocks") > _SKEW_THRESHOLD_BLOCKS
    )


def _regroup_skewed_groups(
    unresolved: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Regroup the texts of skewed candidate groups by their rarest shingles (prefix filtering). No match is lost.

    Matching texts share at least a `threshold` fraction of each one's shingles. With shingles ranked by descending
    frequency, the last shared one is therefore at least that far down both lists (Chaudhuri et al., 2006).
    """
    shingles = _explode_shingles(
        texts.join(unresolved.filter("crowded").select("node"), "node", "left_semi"),
        similarity,
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(F.min("node").alias("anchor"), _rows())
        .filter("rows > 1")
    )
    with_frequency = Lookup.growing(shared_shingles, "shingle").attach(
        shingles, "shingle", anchor="anchor", holders="rows"
    )
    rank = F.row_number().over(
        Window.partitionBy("node", "size").orderBy(F.desc("holders"), "shingle")
    )
    ranked = with_frequency.filter("anchor IS NOT NULL").withColumn("rank", rank)
    rarest_shingles = ranked.filter(
        F.col("rank") >= F.floor(F.col("size") * similarity.threshold)
    )
    non_skewed = unresolved.filter("NOT crowded").select("anchor", "node", "weight")
    return non_skewed.union(
        rarest_shingles.select("anchor", "node", _weight())
    ).distinct()


def _explode_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per distinct `shingle` of each text, with the `size` of the text's shingle set."""
    hasher = CirculantMinHash(similarity)

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                shingle_sets = hasher.shingle_sets(batch["text"][chunk])
                sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
                node_ids = np.repeat(batch["node"][chunk].to_numpy(), sizes)
                hashes = np.concatenate(shingle_sets).view(np.int64)
                yield pa.record_batch(
                    {
                        "node": node_ids,
                        "size": np.repeat(sizes, sizes),
                        "shingle": hashes,
                    }
                )

    return texts.mapInArrow(explode_batches, "node long, size long, shingle long")


def _build_comparison_tiles(rows: DataFrame) -> DataFrame:
    """Build tiles (block pairs) that compare the members outside a group's largest cluster with the whole group."""
    probes = rows.filter("parent != largest").select(
        "node",
        "anchor",
        _hash_block_id("outer_blocks").alias("outer"),
        _explode_block_ids("blocks").alias("inner"),
        _probe_flag(True),
    )
    candidates = rows.select(
        "node",
        "anchor",
        _explode_block_ids("outer_blocks"),
        _hash_block_id("blocks"),
        _probe_flag(False),
    )
    return probes.union(candidates).select(
        "node", F.xxhash64("anchor", "outer", "inner").alias("tile"), "probe"
    )


def _verified_links(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare probes with all texts in each `(node, tile, probe)` tile and link nodes to their cluster's minimum id."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        root_indices = cluster_by_jaccard(
            tile["text"].combine_chunks(),
            np.flatnonzero(tile["probe"].to_numpy()),
            similarity,
        )
        edges = pa.table(
            {"node": tile["node"], "parent": tile["node"].take(root_indices)}
        )
        return edges.filter(pc.not_equal(edges["node"], edges["parent"]))

    return (
        tiles.join(texts, "node")
        .groupBy("tile")
        .applyInArrow(verify_tile, "node long, parent long")
    )


def _weight() -> Column:
    return F.greatest("size", F.lit(_MIN_WEIGHT)).alias("weight")


def _hash_block_id(count_column: str) -> Column:
    return F.pmod(F.xxhash64("anchor", "node"), F.col(count_column))


def _explode_block_ids(count_column: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count_column) - 1))


def _probe_flag(is_probe: bool) -> Column:
    return F.lit(is_probe).alias("probe")


def _rows() -> Column:
    return F.count("*").alias("rows")
