"""Shared vector search helpers for sharding the corpus, splitting queries into blocks and merging shard results.

Neither side is broadcast. Each task holds one shard and one block, both of bounded size, and returns a few hits per
query. Shards and blocks are hash-partitioned by id, so duplicate vectors do not cause skew.
"""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Shards smaller than this are not worth the task overhead, even if cores are idle.
_MIN_SHARD_ROWS = 1024


def is_finite(number: Column) -> Column:
    """Return a boolean column that is false for null, NaN and infinite values."""
    return F.coalesce(F.abs(number.cast("double")) < math.inf, F.lit(False))


def compute_num_shards(df: DataFrame, shard_rows: int) -> int:
    """Return a shard count that caps shards at about `shard_rows` rows and uses every core if there are enough rows."""
    num_rows = df.count()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        1, math.ceil(num_rows / shard_rows), min(num_cores, num_rows // _MIN_SHARD_ROWS)
    )


def hash_partition_id(id_column: str, num_partitions: int) -> Column:
    """Hash each id into one of `num_partitions` evenly distributed partitions."""
    return F.pmod(F.xxhash64(id_column), F.lit(num_partitions)).cast("int")


def search_shards(
    corpus_df: DataFrame,
    num_shards: int,
    queries_df: DataFrame,
    block_rows: int,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
    k: int,
) -> DataFrame:
    """Run `search_fn` on every pair of corpus `shard` and query block, and keep the top `k` hits per query.

    `search_fn` returns `(query_id, id, score)`. The result adds a one-based `rank`, with ties broken by ascending id.
    """
    hit_schema = StructType.fromDDL(f"query_id long, id long, score {score_type}")
    num_blocks = max(1, math.ceil(queries_df.count() / block_rows))

    def replicate(df: DataFrame, index_column: str, num_copies: int):
        replicated_df = df.withColumn(
            index_column, F.explode(F.sequence(F.lit(0), F.lit(num_copies - 1)))
        )
        return replicated_df.withColumn(
            "tile", F.col("shard").cast("long") * num_blocks + F.col("block")
        )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return (
            search_fn(shard, block)
            if len(shard) and len(block)
            else to_arrow_schema(hit_schema).empty_table()
        )

    tiled_dfs = replicate(corpus_df, "block", num_blocks), replicate(
        queries_df.withColumn("block", hash_partition_id("id", num_blocks)),
        "shard",
        num_shards,
    )
    corpus_groups, query_groups = (
        repartition_by_group(df, "tile", num_shards * num_blocks).groupBy("tile")
        for df in tiled_dfs
    )
    hits_df = corpus_groups.cogroup(query_groups).applyInArrow(search_tile, hit_schema)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "id", "score").where(
        F.col("rank") <= k
    )


def repartition_by_group(
    df: DataFrame, group_column: str, num_groups: int
) -> DataFrame:
    """Repartition to spread groups across tasks. They are small but expensive, so AQE must not coalesce them."""
    return df.repartition(min(4 * num_groups, 100_000), group_column)
