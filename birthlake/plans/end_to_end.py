"""End-to-end pipeline: harmonize the archives, load the warehouse and export the monthly series."""

import logging
from datetime import UTC, datetime

from pyspark.sql import Row
from pyspark.sql import functions as F

from birthlake.operators.staging import select_staging_columns, cast_to_staging_types
from birthlake.plans.concurrency import run_concurrently
from birthlake.plans.export import export_series
from birthlake.plans.harmonize import HarmonizeJob, ProcessedFolder, RawInputs
from birthlake.plans.load import YearReport
from birthlake.plans.warehouse import FACT, Warehouse
from birthlake.registry import STUDY_YEARS, YearRange
from birthlake.schemas import ARCHIVE_AWARE_KEY
from birthlake.sources.municipalities import read_snapshot
from birthlake.sources.run_log import RunSummary
from birthlake.storage import exists, write_json

log = logging.getLogger(__name__)


def run_all_stages(
    inputs: RawInputs,
    processed: ProcessedFolder,
    warehouse: Warehouse,
    series_dir: str,
    years: YearRange = STUDY_YEARS,
    run_id: str | None = None,
) -> list[YearReport]:
    """Harmonize `years`, build the dimensions, load the facts, reconcile row counts and export the series.

    Every stage either overwrites its output or appends only missing data, so the pipeline can be restarted after
    any interruption. Without a `run_id`, it resumes an unfinished run over the same years or starts a new one.
    A resumed run reuses its harmonized table only if the archives and rules are unchanged.
    The fact key includes the run ID, so a new run over previously loaded years duplicates their births.
    """
    spark = processed.spark
    run, _ = run_concurrently(
        spark,
        lambda: _harmonize_if_needed(inputs, processed, years, run_id),
        warehouse.create,
    )

    staging_df = cast_to_staging_types(select_staging_columns(processed.read()))
    warehouse.store_reference_tables(read_snapshot(spark, processed.municipalities))
    reports = warehouse.load(staging_df, years, key=ARCHIVE_AWARE_KEY)

    is_current_run = F.col("run_id") == run.run_id
    fact_counts_df = (
        warehouse.read(FACT)
        .filter(years.covers())
        .agg(F.count_if(is_current_run), F.count_if(~is_current_run))
    )
    (loaded_count, other_run_row_count), quarantined_count = run_concurrently(
        spark,
        fact_counts_df.first,
        warehouse.quarantined().filter(is_current_run).count,
    )
    if other_run_row_count:
        log.warning(
            "years %s also hold %d rows of other runs, so births may count twice",
            years,
            other_run_row_count,
        )
    if loaded_count + quarantined_count != run.rows_read:
        raise RuntimeError(
            f"read {run.rows_read} records, but loaded {loaded_count} and quarantined {quarantined_count}"
        )

    export_series(warehouse, series_dir)
    load_summary = {
        "finished_at": datetime.now(UTC),
        "loaded": loaded_count,
        "quarantined": quarantined_count,
    }
    write_json(spark, _load_marker_path(processed, run.run_id), load_summary)
    return reports


def _load_marker_path(processed: ProcessedFolder, run_id: str) -> str:
    return f"{processed.log.folder}/loaded_{run_id}.json"


def _harmonize_if_needed(
    inputs: RawInputs, processed: ProcessedFolder, years: YearRange, run_id: str | None
) -> RunSummary:
    """Return the last run's summary if its table can be reused; otherwise harmonize and return the new summary."""
    job = HarmonizeJob(years, overwrite=True)
    last_run = processed.log.latest().first()
    if last_run and (last_run.start_year, last_run.end_year) == (
        years.start,
        years.end,
    ):
        if run_id is None and not exists(
            processed.spark, _load_marker_path(processed, last_run.run_id)
        ):
            run_id = last_run.run_id
        if (
            run_id == last_run.run_id
            and _is_latest_revision(last_run, processed)
            and last_run.input_fingerprint == job.fingerprint(inputs)
        ):
            return RunSummary(**last_run.asDict())
    return job.run(inputs, processed, run_id)


def _is_latest_revision(run: Row, processed: ProcessedFolder) -> bool:
    versioned_table = processed.editions()
    return any(
        run.paths["table"] == versioned_table.folder(revision)
        for revision in versioned_table.revisions()[-1:]
    )
