"""Harmonization run log: a summary per run, the latest summary and an append-only history."""

from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from birthlake.sources.tables import literal_table
from birthlake.storage import exists, write_json

_SUMMARY_SCHEMA = """
    run_id string, etl_version string, started_at timestamp, finished_at timestamp, start_year int, end_year int,
    paths map<string, string>, files_processed bigint, files_skipped bigint, rows_read bigint, rows_written bigint,
    invalid_codestab bigint, total_columns int, input_fingerprint string
"""


@dataclass(frozen=True)
class RunSummary:
    """Input and output metrics for a completed run. The fingerprint covers its rules and archive paths and sizes."""

    run_id: str
    etl_version: str
    started_at: datetime
    finished_at: datetime
    start_year: int
    end_year: int | None
    paths: dict[str, str]
    files_processed: int
    files_skipped: int
    rows_read: int
    rows_written: int
    invalid_codestab: int
    total_columns: int
    input_fingerprint: str


@dataclass(frozen=True)
class RunLog:
    """JSON run summaries in `folder`. History uses one file per run because object stores do not support appends."""

    spark: SparkSession
    folder: str

    def record(self, summary: RunSummary) -> None:
        """Log a successful run."""
        history_file = f"history/{summary.started_at:%Y%m%dT%H%M%S%f}.json"
        for name in (f"run_{summary.run_id}.json", history_file, "latest.json"):
            write_json(self.spark, f"{self.folder}/{name}", asdict(summary))

    def latest(self) -> DataFrame:
        """Return the latest run summary, or an empty DataFrame if no run has been logged."""
        return self._read("latest.json")

    def history(self) -> DataFrame:
        """Return one row per run, with `is_latest` flagging the most recent."""
        latest = self.latest().select("started_at", F.lit(True).alias("is_latest"))
        return (
            self._read("history")
            .join(latest, "started_at", "left")
            .fillna({"is_latest": False})
        )

    def _read(self, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        if not exists(self.spark, path):
            return literal_table(self.spark, [], StructType.fromDDL(_SUMMARY_SCHEMA))
        return self.spark.read.schema(_SUMMARY_SCHEMA).json(path, mode="DROPMALFORMED")
