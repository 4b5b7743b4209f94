"""Streaming ingestion and harmonization of archives, with exactly-once semantics."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from birthlake.functions.dates import generate_run_id
from birthlake.operators.harmonize import harmonize
from birthlake.operators.lookup import Lookup
from birthlake.plans.concurrency import run_concurrently
from birthlake.registry import RAW_FIELDS, YearRange
from birthlake.schemas import DERIVED, build_string_schema
from birthlake.sources.archives import Unpacked
from birthlake.sources.downloads import (
    BATCH_BYTES,
    list_empty_files,
    select_archives,
    stream_folder,
)
from birthlake.sources.revisions import RevisedTable
from birthlake.storage import Intermediates
from birthlake.streaming.running import start


class ArchiveIngest:
    """Maintains a harmonized table, a table of skipped archives and the stream's checkpoint under `folder`.

    Future source schemas are unknown, so records are aligned to the registry's 68 known fields. Each micro-batch is
    written as one table revision with its own run ID, which makes replays idempotent. Every `compact_every`
    revisions are compacted into large files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        municipality_lookup: Lookup,
        compact_every: int = 50,
    ):
        self.spark = spark
        self.places = municipality_lookup
        self.checkpoint_dir = f"{folder}/progress"
        schema = StructType([*build_string_schema(RAW_FIELDS), *DERIVED])
        self.records = RevisedTable(
            spark, f"{folder}/harmonized", schema, compact_every, partition_by=("year",)
        )
        self.problems = RevisedTable(
            spark,
            f"{folder}/skipped_archives",
            build_string_schema(["path", "problem"]),
            compact_every,
        )

    def start(
        self, files_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Ingest a stream of downloaded files, with no late-data cutoff and no upper bound on the year."""
        return start(files_df, self._store, self.checkpoint_dir, trigger_interval)

    def watch(
        self,
        raw_dir: str,
        trigger_interval: str | None = None,
        batch_bytes: int = BATCH_BYTES,
    ) -> StreamingQuery:
        """Ingest files as they land in `raw_dir`. Empty files, which the file source ignores, are reported as skipped."""

        def process_batch(files_df: DataFrame, batch_id: int) -> None:
            new_empty_files_df = list_empty_files(self.spark, raw_dir).join(
                self.skipped_archives(), "path", "left_anti"
            )
            self._store(files_df.unionByName(new_empty_files_df), batch_id)

        return start(
            stream_folder(self.spark, raw_dir, batch_bytes),
            process_batch,
            self.checkpoint_dir,
            trigger_interval,
        )

    def harmonized(self) -> DataFrame:
        """Return the harmonized records from all committed batches."""
        return self.records.appended()

    def skipped_archives(self) -> DataFrame:
        """Return the unreadable archives and their failure reasons."""
        return self.problems.appended()

    def _store(self, files_df: DataFrame, batch_id: int) -> None:
        def write_and_compact(
            table: RevisedTable, build_df: Callable[[], DataFrame]
        ) -> None:
            table.add(build_df(), batch_id)
            table.compact()

        def harmonize_records() -> DataFrame:
            return harmonize(
                unpacked.records(RAW_FIELDS), self.places, generate_run_id()
            )

        with Intermediates(self.spark) as intermediates:
            unpacked = Unpacked.of(
                select_archives(files_df, YearRange()), intermediates
            )
            write_tasks = partial(
                write_and_compact, self.records, harmonize_records
            ), partial(write_and_compact, self.problems, unpacked.unusable)
            run_concurrently(self.spark, *write_tasks)
