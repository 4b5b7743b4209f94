"""Streaming jobs that replay a full table in micro-batches and return the stored output on completion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from birthlake.queries import inputs
from birthlake.schemas import DERIVED, FACT_KEY
from birthlake.sources.downloads import from_file_table
from birthlake.sources.tables import read_table, table_path
from birthlake.storage import get_size_bytes, new_working_path
from birthlake.streaming.archive_ingest import ArchiveIngest
from birthlake.streaming.fact_load import start_fact_load
from birthlake.streaming.monitors import IndicatorMonitor, create_quality_monitor
from birthlake.streaming.running import replay_table, estimate_state_partitions


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally harmonize archives from 2013 onwards and return their lineage and derived columns."""
    ingest = ArchiveIngest(
        spark, new_working_path(spark, "ingest"), inputs.places(spark, data_dir)
    )
    ingest.start(
        from_file_table(replay_table(spark, table_path(data_dir, "raw_files")))
    ).awaitTermination()
    return ingest.harmonized().selectExpr(*DERIVED.names)


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged births in micro-batches and return the fact table's keys, with `is_new` flagging inserted rows."""
    load = inputs.create_fact_load(spark, data_dir)
    staged = replay_table(spark, table_path(data_dir, "staged_births"))
    start_fact_load(
        staged, load, new_working_path(spark, "progress")
    ).awaitTermination()
    existing_keys = read_table(spark, data_dir, "fact_births").select(
        *FACT_KEY, F.lit(False).alias("is_new")
    )
    flagged_facts = (
        load.target.read()
        .join(existing_keys, list(FACT_KEY), "left")
        .fillna({"is_new": True})
    )
    return flagged_facts.select(
        *FACT_KEY, "is_new", "source_zip", "codmunres_std", "sexo", "peso_int"
    )


def stream_monthly_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly preterm and low birth weight rates per state from a stream with late and duplicate records."""
    path = table_path(data_dir, "staged_births")
    monitor = IndicatorMonitor(
        replay_table(spark, path), new_working_path(spark, "rates")
    )
    monitor.start(
        state_partitions=estimate_state_partitions(spark, get_size_bytes(spark, path))
    ).awaitTermination()
    return monitor.current()


def stream_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality counters per archive from a stream of raw records."""
    input_columns = ("source_zip", "codestab", "dtnasc", "codmunres")
    records = replay_table(
        spark, table_path(data_dir, "raw_births"), columns=input_columns
    )
    monitor = create_quality_monitor(
        records, inputs.places(spark, data_dir), new_working_path(spark, "counters")
    )
    monitor.start(
        state_partitions=spark.sparkContext.defaultParallelism
    ).awaitTermination()
    return monitor.current()
