"""Detect births submitted more than once. Their lineage differs, so the fact table's key cannot catch them.

No step generates record pairs, and a duplicate group may make up any fraction of the table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from birthlake.operators.graphs import connected_components
from birthlake.operators.harmonize import clean_fields, clean_values_as_array
from birthlake.operators.lookup import Lookup
from birthlake.registry import RAW_FIELDS
from birthlake.schemas import RECORD_KEY
from birthlake.storage import materialize

# Exclude the sender's row counter, which differs between duplicates.
COMPARED_FIELDS = tuple(name for name in RAW_FIELDS if name != "contador")

# Records of the same birth match on these fields. A correction changes the time of birth or the weight, not both.
BLOCKING_FIELDS = ("dtnasc", "dtnascmae", "codmunres", "sexo")

# Blocks of at most this many records are clustered within one row, larger ones as a distributed graph.
MAX_SMALL_BLOCK_SIZE = 64

_NUM_SALT_BUCKETS = 1024


def find_exact_duplicates(
    records: DataFrame, fields: Sequence[str] = COMPARED_FIELDS
) -> DataFrame:
    """Return the records that are duplicates on their cleaned `fields`, with their group's size and first record.

    A 32-byte digest of each record is shuffled instead of its fields.
    """
    digests = materialize(
        records.select(
            *RECORD_KEY, _digest(clean_values_as_array(fields)).alias("group")
        )
    )
    duplicates = _with_group_summary(digests, min_size=2).withColumnRenamed(
        "size", "group_size"
    )
    return duplicates.selectExpr(
        *RECORD_KEY,
        "group_size",
        "first_zip",
        "first_row_number",
        "source_zip = first_zip AND source_row_number = first_row_number AS is_first",
    )


def cluster_linked_records(
    records: DataFrame, max_small_block_size: int = MAX_SMALL_BLOCK_SIZE
) -> DataFrame:
    """Cluster resubmitted births and return every record with its cluster's first record and size.

    Records that match on `BLOCKING_FIELDS` form a block. Within a block, two records are linked if they also match on
    time of birth or weight, and clusters are the connected components of those links. Nulls never match.
    """
    linkable = F.expr(
        " AND ".join(
            f"{name} IS NOT NULL"
            for name in (*BLOCKING_FIELDS, "coalesce(horanasc, peso)")
        )
    )
    blocking_key = F.when(linkable, _digest(F.array(*BLOCKING_FIELDS))).alias("block")
    cleaned = clean_fields(records, [*BLOCKING_FIELDS, "horanasc", "peso"])
    keyed_records = materialize(
        cleaned.select(*RECORD_KEY, "horanasc", "peso", blocking_key)
    )

    clusters = keyed_records.filter("block IS NULL").selectExpr(
        *RECORD_KEY,
        "source_zip AS first_zip",
        "source_row_number AS first_row_number",
        "1L AS size",
    )
    candidates = keyed_records.filter("block IS NOT NULL")
    large_blocks = materialize(
        candidates.groupBy("block")
        .count()
        .filter(F.col("count") > max_small_block_size)
    )
    if not large_blocks.isEmpty():
        flagged = Lookup.measured(large_blocks, "block").attach(
            candidates, "block", crowd="count"
        )
        clusters = clusters.unionByName(
            _cluster_as_graph(flagged.filter("crowd IS NOT NULL"))
        )
        candidates = flagged.filter("crowd IS NULL")
    return clusters.unionByName(_cluster_small_blocks(candidates)).withColumnRenamed(
        "size", "cluster_size"
    )


def _digest(values: Column) -> Column:
    """Return the SHA-256 digest of a string array, JSON-encoded so that distinct arrays serialize differently."""
    return F.unhex(F.sha2(F.to_json(values), 256))


def _with_group_summary(records: DataFrame, min_size: int = 1) -> DataFrame:
    """Add the size and first record of each record's `group`, dropping groups smaller than `min_size`.

    The aggregation and the join are both salted to handle skew, so no single task processes an entire large group.
    """
    salted = records.withColumn(
        "salt", F.pmod(F.xxhash64(*RECORD_KEY), F.lit(_NUM_SALT_BUCKETS))
    )
    partial_aggs = salted.groupBy("group", "salt").agg(
        F.count("*").alias("size"), F.min(F.struct(*RECORD_KEY)).alias("first")
    )
    window = Window.partitionBy("group")
    summaries = partial_aggs.withColumns(
        {"size": F.sum("size").over(window), "first": F.min("first").over(window)}
    )
    members = salted.join(
        summaries.filter(F.col("size") >= min_size), ["group", "salt"]
    )
    return _with_first_record(members)


def _with_first_record(members: DataFrame) -> DataFrame:
    return members.selectExpr(
        *RECORD_KEY,
        "first.source_zip AS first_zip",
        "first.source_row_number AS first_row_number",
        "size",
    )


def _cluster_small_blocks(records: DataFrame) -> DataFrame:
    """Cluster small blocks by adding one record at a time and merging the clusters that it links to."""

    def add_record(clusters: Column, record: Column) -> Column:
        def is_linked(cluster: Column) -> Column:
            matches = F.exists(
                cluster,
                lambda other: (other.horanasc == record.horanasc)
                | (other.peso == record.peso),
            )
            return matches.eqNullSafe(True)

        merged = F.concat(F.flatten(F.filter(clusters, is_linked)), F.array(record))
        return F.concat(
            F.filter(clusters, lambda cluster: ~is_linked(cluster)), F.array(merged)
        )

    blocks = records.groupBy("block").agg(
        F.collect_list(F.struct(*RECORD_KEY, "horanasc", "peso")).alias("entries")
    )
    initial_cluster = F.slice("entries", 1, 1)
    remaining = F.slice("entries", 2, F.size("entries"))
    clusters = blocks.select(
        F.explode(F.aggregate(remaining, F.array(initial_cluster), add_record)).alias(
            "cluster"
        )
    )
    summary_columns = [
        F.array_min("cluster").alias("first"),
        F.size("cluster").cast("bigint").alias("size"),
    ]
    return _with_first_record(clusters.select(F.inline("cluster"), *summary_columns))


def _cluster_as_graph(records: DataFrame) -> DataFrame:
    """Cluster blocks of any size by connected components. Each record is an edge between its time and weight nodes."""
    time_node, weight_node = (
        F.concat(F.hex("block"), F.lit(name), F.col(name))
        for name in ("horanasc", "peso")
    )
    edges = records.withColumns(
        {
            "node": F.coalesce(time_node, weight_node),
            "neighbour": F.coalesce(weight_node, time_node),
        }
    )
    components = Lookup.measured(connected_components(edges), "node")
    return _with_group_summary(components.attach(edges, "node", group="component"))
