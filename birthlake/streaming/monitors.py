"""Streaming aggregations that maintain running totals as records arrive."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from birthlake.operators.indicators import monthly_counts, summed_counts, with_rates
from birthlake.operators.lookup import Lookup
from birthlake.operators.raw_profiles import compute_archive_metrics
from birthlake.schemas import STAGED_KEY
from birthlake.sources.revisions import RevisedTable
from birthlake.streaming.running import start


@dataclass(frozen=True)
class Monitor:
    """A streaming aggregate with one row per `key`, stored under `folder` along with its checkpoint.

    Each micro-batch upserts the totals for the keys it changed. Writing totals rather than deltas avoids
    double counting when a batch is replayed after a restart.
    """

    totals: DataFrame
    key: Sequence[str]
    folder: str

    def start(
        self, trigger_interval: str | None = None, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Start updating the output table, resuming from the checkpoint if one exists."""
        return start(
            self.totals,
            self._store,
            f"{self.folder}/progress",
            trigger_interval,
            state_partitions,
        )

    def current(self) -> DataFrame:
        """Return the totals as of the last committed batch."""
        return self._table().merged(self.key)

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        self._table().upsert(updates_df, self.key, batch_id)

    def _table(self) -> RevisedTable:
        return RevisedTable(
            self.totals.sparkSession, f"{self.folder}/totals", self.totals.schema
        )


class IndicatorMonitor:
    """Computes monthly preterm and low birth weight rates per state of residence from a stream of staged births.

    Duplicates are counted once and late births update their month, no matter how late they arrive. This rules out a
    watermark, so the state store holds one key per birth with a non-null date: size its partitions for future growth.
    Each micro-batch adds its new births to the latest revision of the rates. Replaying a batch has no effect because
    its revision already exists.
    """

    def __init__(self, staged_df: DataFrame, folder: str):
        births_df = staged_df.select(
            *STAGED_KEY, "dtnasc_iso", "codmunres_uf", "semagestac", "peso_int"
        )
        timestamped_df = births_df.filter(F.col("dtnasc_iso").isNotNull()).withColumn(
            "batch_time", F.current_timestamp()
        )
        # Unlike streaming `dropDuplicates`, an aggregation combines duplicates map-side, before the shuffle.
        is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
        self._arrivals = timestamped_df.groupBy(*births_df.columns).agg(is_new)
        self._progress = f"{folder}/progress"
        self._rates = RevisedTable(
            staged_df.sparkSession,
            f"{folder}/totals",
            _rates(_monthly_counts_by_state(births_df)).schema,
        )

    def start(
        self, trigger_interval: str | None = None, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Start updating the output table, resuming from the checkpoint if one exists."""
        return start(
            self._arrivals,
            self._store,
            self._progress,
            trigger_interval,
            state_partitions,
            large_state=True,
        )

    def current(self) -> DataFrame:
        """Return the rates as of the last committed batch."""
        return self._rates.newest()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_counts_df = _monthly_counts_by_state(batch_df.filter("is_new"))
        self._rates.add(
            _rates(new_counts_df.unionByName(self.current(), allowMissingColumns=True)),
            batch_id,
        )


def create_quality_monitor(
    raw_df: DataFrame, municipality_lookup: Lookup, folder: str
) -> Monitor:
    """Create a monitor that counts raw records and invalid facilities, dates and residences per archive."""
    return Monitor(
        compute_archive_metrics(raw_df, municipality_lookup), ("source_zip",), folder
    )


def _monthly_counts_by_state(births_df: DataFrame) -> DataFrame:
    return monthly_counts(births_df, ["codmunres_uf"])


def _rates(counts_df: DataFrame) -> DataFrame:
    return with_rates(
        counts_df.groupBy("mes_ref", "codmunres_uf").agg(*summed_counts())
    )
