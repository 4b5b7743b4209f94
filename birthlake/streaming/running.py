"""Helpers for creating streaming sources and starting streaming queries."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from birthlake.sources.downloads import BATCH_BYTES
from birthlake.sources.tables import list_files
from birthlake.storage import new_working_path

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# On-disk input size whose keys fit comfortably in one state store partition.
_INPUT_BYTES_PER_STATE_PARTITION = 1 << 30


def replay_table(
    spark: SparkSession,
    path: str,
    batches: int = 3,
    columns: Sequence[str] = ("*",),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream a Parquet table for a backfill in about `batches` micro-batches, or more if capped by `batch_bytes`.

    Micro-batches consist of whole files. A table with enough files is read in place; otherwise it is first copied
    into smaller files.
    """
    df = spark.read.parquet(path).select(*columns)
    if list_files(spark, path).count() < batches:
        path = new_working_path(spark, "landing")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
            path
        )
    # Add half the average file size as headroom so that small size differences do not create extra batches.
    bytes_per_trigger = (
        list_files(spark, path)
        .selectExpr(f"ceil(sum(length) / {batches} + avg(length) / 2)")
        .first()[0]
    )
    return (
        spark.readStream.schema(df.schema)
        .option("maxBytesPerTrigger", min(bytes_per_trigger, batch_bytes))
        .parquet(path)
    )


def estimate_state_partitions(spark: SparkSession, expected_bytes: int) -> int:
    """Estimate the state partition count from a stream's lifetime input size on disk, with at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(expected_bytes / _INPUT_BYTES_PER_STATE_PARTITION),
    )


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    state_partitions: int | None = None,
    large_state: bool = False,
) -> StreamingQuery:
    """Start an update-mode query that calls `process_batch` on each micro-batch, checkpointing to `checkpoint_dir`.

    With a `trigger_interval` such as "1 minute" the query runs indefinitely; otherwise it processes the available
    data and stops. The last batch may be replayed after a restart, so `process_batch` must be idempotent.

    `state_partitions` defaults to the session's shuffle partitions. `large_state` selects RocksDB unless the session
    already configures a state store provider. Neither can change after the query's first run.
    """
    spark, settings = stream_df.sparkSession, {}
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    if large_state:
        settings[_STATE_STORE_SETTING] = spark.conf.get(
            _STATE_STORE_SETTING, _ROCKSDB_PROVIDER
        )
    writer = stream_df.writeStream.foreachBatch(process_batch).outputMode("update")
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    # The query copies the session config at startup, so the overrides can be reverted afterwards.
    with _temporary_conf(spark, settings):
        return writer.start(checkpointLocation=checkpoint_dir)


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
