"""Main ETL job: transform yearly zipped CSV archives into one cleaned, enriched table with lineage."""

import hashlib
import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession

from birthlake.functions.dates import generate_run_id
from birthlake.operators.dimensions import (
    build_category_dimension,
    build_municipality_dimension,
)
from birthlake.operators.harmonize import (
    STANDARD_RULES,
    CleaningRules,
    harmonize,
    build_municipality_lookup,
)
from birthlake.operators.lookup import Lookup
from birthlake.plans.concurrency import run_concurrently
from birthlake.registry import STUDY_YEARS, TRANSFORM_VERSION, YearRange
from birthlake.schemas import DERIVED
from birthlake.sources.archives import (
    Unpacked,
    to_column_names,
    listing_digest,
    resolve_header,
)
from birthlake.sources.csv_files import write_csv
from birthlake.sources.downloads import read_folder, select_archives
from birthlake.sources.municipalities import (
    read_flat_file,
    read_payload_files,
    update_snapshot,
)
from birthlake.sources.revisions import RevisedTable
from birthlake.sources.run_log import RunLog, RunSummary
from birthlake.storage import Intermediates, overwrite_output, write_json

log = logging.getLogger(__name__)


class UnusableArchiveError(ValueError):
    """Raised when an archive cannot be read in strict mode."""


@dataclass(frozen=True)
class RawInputs:
    """Inputs of a run: the downloaded `files` at `location` and the sources of the municipality list."""

    location: str
    files: DataFrame
    payloads: DataFrame | None = None
    initial_places: DataFrame | None = None

    @classmethod
    def from_folders(
        cls,
        spark: SparkSession,
        raw_dir: str,
        payload_dir: str | None = None,
        places_csv: str | None = None,
    ) -> "RawInputs":
        """Read a download directory and, optionally, saved municipality API responses and a fallback CSV."""
        payloads_df = read_payload_files(spark, payload_dir) if payload_dir else None
        fallback_df = read_flat_file(spark, places_csv) if places_csv else None
        return cls(raw_dir, read_folder(spark, raw_dir), payloads_df, fallback_df)


class ProcessedFolder:
    """Directory layout for a run's outputs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.table = f"{root}/harmonized"
        self.columns = f"{root}/harmonized_columns.json"
        self.codebook = f"{root}/codebook"
        self.skipped_archives = f"{root}/skipped_archives"
        self.municipalities = f"{root}/municipalities"
        self.log = RunLog(spark, f"{root}/logs")

    def editions(self) -> RevisedTable:
        """Open the versioned harmonized table: one full snapshot per run, partitioned by `year`. The latest is current."""
        return RevisedTable.open(self.spark, self.table)

    def read(self) -> DataFrame:
        """Read the latest revision of the harmonized table. Filters on `year` use partition pruning."""
        versioned_table = self.editions()
        if not versioned_table.revisions():
            raise FileNotFoundError(f"no harmonized table at {self.table}")
        return versioned_table.newest()


@dataclass(frozen=True)
class HarmonizeJob:
    """Harmonizes the archives for `years`.

    Unusable archives are skipped and reported, or fail the run in `strict` mode. An existing table is replaced only
    with `overwrite`, after the new revision is written and its row count validated. `header` pins the raw columns
    to keep `missing_count` comparable across year ranges; the default is the union of the archives' headers.
    """

    years: YearRange = STUDY_YEARS
    overwrite: bool = False
    strict: bool = False
    header: Sequence[str] | None = None
    rules: CleaningRules = STANDARD_RULES

    def run(
        self, inputs: RawInputs, output: ProcessedFolder, run_id: str | None = None
    ) -> RunSummary:
        """Write the table, column list, codebook and list of skipped archives. Only successful runs are logged."""
        spark = output.spark
        started_at = datetime.now(UTC)
        run_id = run_id or generate_run_id(started_at)
        if not re.fullmatch(r"[\w-]{1,16}", run_id, re.ASCII):
            raise ValueError(
                f"a run id is up to 16 letters, digits, underscores or hyphens, got {run_id!r}"
            )
        revision = len(output.editions().revisions())
        if revision and not self.overwrite:
            raise FileExistsError(f"{output.table} exists; ask to overwrite it")

        def refresh_municipality_lookup() -> Lookup:
            municipalities_df = update_snapshot(
                spark, output.municipalities, inputs.payloads, inputs.initial_places
            )
            return build_municipality_lookup(
                build_municipality_dimension(municipalities_df)
            )

        with Intermediates(spark) as intermediates:
            (unpacked, header), municipality_lookup = run_concurrently(
                spark,
                lambda: self._unpack(inputs, intermediates),
                refresh_municipality_lookup,
            )
            archive_count, unusable_count, record_count = (
                _sum_counter(unpacked, name)
                for name in ("archives", "unusable", "records")
            )
            harmonized_df = harmonize(
                unpacked.records(header),
                municipality_lookup,
                run_id,
                to_column_names(header),
                self.rules,
            )
            versioned_table = RevisedTable(
                spark, output.table, harmonized_df.schema, partition_by=("year",)
            )
            with versioned_table.drafting(harmonized_df) as uncommitted_df:
                write_stats = uncommitted_df.selectExpr(
                    "count(*) AS rows", "count_if(codestab_valid = 0) AS invalid"
                ).first()
                if write_stats.rows != record_count:
                    raise RuntimeError(
                        f"the archives held {record_count} records, but {write_stats.rows} rows were written"
                    )
            run_concurrently(
                spark,
                lambda: overwrite_output(
                    unpacked.unusable(), output.skipped_archives, "json"
                ),
                lambda: _write_data_dictionary(header, output),
            )

        summary = RunSummary(
            run_id=run_id,
            etl_version=TRANSFORM_VERSION,
            started_at=started_at,
            finished_at=datetime.now(UTC),
            start_year=self.years.start,
            end_year=self.years.end,
            paths={
                "raw": inputs.location,
                "processed": output.root,
                "table": versioned_table.folder(revision),
                "columns": output.columns,
                "codebook": output.codebook,
                "skipped_archives": output.skipped_archives,
            },
            files_processed=archive_count - unusable_count,
            files_skipped=unusable_count,
            rows_read=record_count,
            rows_written=write_stats.rows,
            invalid_codestab=write_stats.invalid,
            total_columns=len(header) + len(DERIVED.names),
            input_fingerprint=self._fingerprint(unpacked.years),
        )
        output.log.record(summary)
        return summary

    def fingerprint(self, inputs: RawInputs) -> str:
        """Compute the `input_fingerprint` that a run over these inputs would log, without opening any archive."""
        listings_df = (
            select_archives(inputs.files, self.years)
            .groupBy("ano")
            .agg(listing_digest())
        )
        return self._fingerprint(listings_df.collect())

    def _fingerprint(self, year_rows: Sequence[Row]) -> str:
        listings = sorted((row.ano, row.listing) for row in year_rows)
        hash_inputs = (
            listings,
            self.years,
            self.header and list(self.header),
            self.rules,
            TRANSFORM_VERSION,
        )
        return hashlib.sha256(repr(hash_inputs).encode()).hexdigest()

    def _unpack(
        self, inputs: RawInputs, intermediates: Intermediates
    ) -> tuple[Unpacked, Sequence[str]]:
        """Return the unpacked archives and target header. Raise if none exist, or if any is unusable in strict mode."""
        unpacked = Unpacked.of(select_archives(inputs.files, self.years), intermediates)
        header, *_ = run_concurrently(
            inputs.files.sparkSession,
            lambda: self.header or resolve_header(unpacked.layouts()),
            lambda: unpacked.years,
            lambda: unpacked.sound_blocks,
        )
        if not unpacked.years:
            raise FileNotFoundError(f"no archives for {self.years}")
        if unusable_count := _sum_counter(unpacked, "unusable"):
            if self.strict:
                example = unpacked.unusable().first()
                raise UnusableArchiveError(
                    f"{unusable_count} unusable archives, such as {example.path}: {example.problem}"
                )
            log.warning(
                "skipping %d unusable archives of %d",
                unusable_count,
                _sum_counter(unpacked, "archives"),
            )
        return unpacked, header


def _sum_counter(unpacked: Unpacked, counter: str) -> int:
    return sum(row[counter] for row in unpacked.years)


def _write_data_dictionary(header: Sequence[str], output: ProcessedFolder) -> None:
    codebook_df = build_category_dimension(output.spark).toDF(
        "variable", "code", "label", "is_missing"
    )
    write_csv(codebook_df, output.codebook, overwrite=True)
    column_metadata = {
        "etl_version": TRANSFORM_VERSION,
        "generated_at": datetime.now(UTC),
        "columns_raw_harmonized": to_column_names(header),
        "columns_derived": DERIVED.names,
        "total_columns": len(header) + len(DERIVED.names),
    }
    write_json(output.spark, output.columns, column_metadata, indent=2)
