"""Command-line interface with one subcommand per job. Paths may be on any file system that Spark can access."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from birthlake.models import forecasting
from birthlake.models.lstm import Lstm
from birthlake.models.sarima import Sarima
from birthlake.operators.dimensions import build_municipality_dimension
from birthlake.operators.harmonize import build_municipality_lookup
from birthlake.operators.series import CUTOFF, regularize
from birthlake.operators.staging import select_staging_columns, cast_to_staging_types
from birthlake.plans.audit import audit
from birthlake.plans.end_to_end import run_all_stages
from birthlake.plans.export import export_series, read_exports
from birthlake.plans.harmonize import HarmonizeJob, ProcessedFolder, RawInputs
from birthlake.plans.schema_check import find_constraint_violations
from birthlake.plans.staging import (
    read_staging_csv,
    write_harmonized_csv,
    write_staging_csv,
)
from birthlake.plans.study import run_comparison
from birthlake.plans.warehouse import (
    CATEGORIES,
    FACILITIES,
    FACT,
    MUNICIPALITIES,
    Warehouse,
)
from birthlake.queries import (
    analytics,
    cleaning,
    forecasts,
    ingest,
    quality,
    streams,
    warehouse,
)
from birthlake.registry import FIRST_YEAR, YearRange
from birthlake.schemas import ARCHIVE_AWARE_KEY
from birthlake.session import build_session
from birthlake.sources.database import get_configured_table
from birthlake.sources.manifests import read_manifest_files
from birthlake.sources.municipalities import (
    read_payload_files,
    update_snapshot,
    read_snapshot,
)
from birthlake.storage import materialize
from birthlake.streaming.archive_ingest import ArchiveIngest

Arguments = argparse.Namespace

MODELS = {"sarima": Sarima, "lstm": Lstm}

QUERY_REGISTRY = {
    name: function
    for module in (ingest, cleaning, warehouse, analytics, quality, forecasts, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

CLI_OPTIONS = {
    "--raw": {
        "required": True,
        "help": "download folder with one subfolder of archives per year",
    },
    "--processed": {
        "required": True,
        "help": "folder of the harmonized table and its logs",
    },
    "--warehouse": {"required": True, "help": "folder of the star schema"},
    "--series": {"required": True, "help": "folder of the exported monthly series"},
    "--folder": {"required": True, "help": "folder for this job's files"},
    "--municipalities": {"help": "saved answers of the municipality service"},
    "--municipality-csv": {
        "help": "flat list of municipalities, used if no answer is good and no list is stored"
    },
    "--manifests": {
        "required": True,
        "help": "a download manifest, or a folder of them",
    },
    "--remote-sizes": {
        "help": "Parquet table of the publisher's sizes: url, probed_at, content_length"
    },
    "--staging-csv": {"help": "load this staging CSV instead of the harmonized table"},
    "--start-year": {
        "type": int,
        "help": f"first year; archives start in {FIRST_YEAR}, series have no bound",
    },
    "--end-year": {"type": int, "help": "last year, by default unbounded"},
    "--replace-year": {
        "type": int,
        "help": "replace this year by its newest run instead of adding rows",
    },
    "--run-id": {"help": "identifier to stamp on the rows, by default the start time"},
    "--overwrite": {
        "action": "store_true",
        "help": "replace an existing harmonized table",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on bad input instead of setting it aside",
    },
    "--slices": {
        "type": int,
        "default": 1,
        "help": "commit the load in this many parts",
    },
    "--model": {"choices": MODELS, "default": "sarima"},
    "--cutoff": {
        "type": date.fromisoformat,
        "default": CUTOFF,
        "help": "last training month, as yyyy-mm-dd",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
    "--data": {"required": True, "help": "folder of input tables"},
    "name": {
        "choices": sorted(QUERY_REGISTRY),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "statement": {"help": "a Spark SQL query"},
}


def _harmonize(spark: SparkSession, args: Arguments) -> None:
    """Clean the archives into one harmonized table."""
    job = HarmonizeJob(_get_year_range(args), args.overwrite, args.strict)
    inputs = RawInputs.from_folders(
        spark, args.raw, args.municipalities, args.municipality_csv
    )
    run = job.run(inputs, ProcessedFolder(spark, args.processed), args.run_id)
    print(
        f"run {run.run_id}: {run.rows_written} rows from {run.files_processed} archives, {run.files_skipped} skipped"
    )


def _stage(spark: SparkSession, args: Arguments) -> None:
    """Write the harmonized table and its 26 staging columns as CSV."""
    harmonized_csv = f"{args.folder}/harmonized_csv"
    write_harmonized_csv(
        ProcessedFolder(spark, args.processed).read(), harmonized_csv, args.overwrite
    )
    print(
        write_staging_csv(spark, harmonized_csv, f"{args.folder}/staging_csv"),
        "staging rows written",
    )


def _load(spark: SparkSession, args: Arguments) -> None:
    """Update the dimensions and load the births into the fact table."""
    processed = ProcessedFolder(spark, args.processed)
    target = Warehouse(spark, args.warehouse)
    untyped_df = (
        read_staging_csv(spark, args.staging_csv)
        if args.staging_csv
        else select_staging_columns(processed.read())
    )
    staged_df = cast_to_staging_types(untyped_df)
    options = {
        "years": _get_year_range(args),
        "key": ARCHIVE_AWARE_KEY,
        "strict": args.strict,
    }
    target.create()
    target.store_reference_tables(read_snapshot(spark, processed.municipalities))
    if args.replace_year:
        received_df = target.receive(staged_df)
        target.loader(**options).replace_year(received_df, args.replace_year)
    else:
        print(*target.load(staged_df, slices=args.slices, **options), sep="\n")


def _check(spark: SparkSession, args: Arguments) -> None:
    """List the constraints that the warehouse's tables break."""
    tables = map(
        Warehouse(spark, args.warehouse).open().read,
        (FACT, MUNICIPALITIES, FACILITIES, CATEGORIES),
    )
    _write_or_show(find_constraint_violations(*tables, key=ARCHIVE_AWARE_KEY), args)


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export the two monthly indicator views as CSV."""
    _print_metrics(export_series(Warehouse(spark, args.warehouse).open(), args.series))


def _fetch(spark: SparkSession, args: Arguments) -> None:
    """Export the two monthly indicator views of the JDBC database that the session's settings name as CSV."""
    _print_metrics(export_series(get_configured_table(spark), args.series))


def _run(spark: SparkSession, args: Arguments) -> None:
    """Harmonize, load and export in one go, resuming an interrupted run."""
    inputs = RawInputs.from_folders(
        spark, args.raw, args.municipalities, args.municipality_csv
    )
    processed = ProcessedFolder(spark, args.processed)
    target = Warehouse(spark, args.warehouse)
    print(
        *run_all_stages(
            inputs, processed, target, args.series, _get_year_range(args), args.run_id
        ),
        sep="\n",
    )


def _audit(spark: SparkSession, args: Arguments) -> None:
    """Check the downloads and the harmonized table, and write the integrity report."""
    report = audit(
        RawInputs.from_folders(spark, args.raw),
        ProcessedFolder(spark, args.processed),
        read_manifest_files(spark, args.manifests),
        args.folder,
        probes=spark.read.parquet(args.remote_sizes) if args.remote_sizes else None,
        years=_get_year_range(args) if args.start_year or args.end_year else None,
    )
    _print_metrics(report["conclusion"])


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Harmonize the archives that have landed since the last call."""
    payloads_df = (
        read_payload_files(spark, args.municipalities) if args.municipalities else None
    )
    municipality_lookup = build_municipality_lookup(
        build_municipality_dimension(
            update_snapshot(spark, f"{args.folder}/municipalities", payloads_df)
        )
    )
    ArchiveIngest(spark, args.folder, municipality_lookup).watch(
        args.raw
    ).awaitTermination()


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Copy new fact rows to the JDBC database that the session's settings name, and define its monthly views."""
    jdbc_table = get_configured_table(spark, ARCHIVE_AWARE_KEY)
    jdbc_table.publish(Warehouse(spark, args.warehouse).read(FACT))
    jdbc_table.create_views()


def _forecast(spark: SparkSession, args: Arguments) -> None:
    """Forecast the exported series 1, 3 and 6 months ahead."""
    series_df = regularize(_read_exported_series(spark, args), key=["indicador"])
    forecast_df = forecasting.forecast(
        series_df, MODELS[args.model](), key=["indicador"]
    )
    _write_or_show(
        materialize(forecast_df).orderBy("indicador", "horizon", "step"), args
    )


def _compare(spark: SparkSession, args: Arguments) -> None:
    """Backtest both models on the exported series."""
    _write_or_show(
        run_comparison(
            _read_exported_series(spark, args),
            args.folder,
            key=["indicador"],
            cutoff=args.cutoff,
        ),
        args,
    )


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Query the warehouse's tables and views by name."""
    database = Warehouse(spark, args.warehouse).open()
    database.create_research_view()
    spark.catalog.setCurrentDatabase(database.name)
    _write_or_show(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a folder of input tables."""
    _write_or_show(QUERY_REGISTRY[args.name](spark, args.data), args)


COMMANDS: dict[Callable[[SparkSession, Arguments], None], str] = {
    _run: "--raw --municipalities --municipality-csv --processed --warehouse --series --start-year --end-year --run-id",
    _harmonize: "--raw --municipalities --municipality-csv --processed --start-year --end-year --run-id "
    "--overwrite --strict",
    _stage: "--processed --folder --overwrite",
    _load: "--processed --warehouse --staging-csv --start-year --end-year --replace-year --strict --slices",
    _check: "--warehouse --output",
    _export: "--warehouse --series",
    _audit: "--raw --processed --manifests --remote-sizes --folder --start-year --end-year",
    _watch: "--raw --municipalities --folder",
    _publish: "--warehouse",
    _fetch: "--series",
    _forecast: "--series --model --start-year --end-year --output",
    _compare: "--series --folder --cutoff --start-year --end-year --output",
    _sql: "--warehouse statement --output",
    _query: "name --data --output",
}


def _get_year_range(args: Arguments) -> YearRange:
    return YearRange(
        FIRST_YEAR if args.start_year is None else args.start_year, args.end_year
    )


def _read_exported_series(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read the exported series, filtered by the optional start and end years."""
    series_df = read_exports(spark, args.series)
    if args.start_year is not None:
        series_df = series_df.filter(series_df.ano >= args.start_year)
    return (
        series_df
        if args.end_year is None
        else series_df.filter(series_df.ano <= args.end_year)
    )


def _print_metrics(metrics: Mapping[str, object]) -> None:
    print(*(f"{name}: {value}" for name, value in metrics.items()), sep="\n")


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(50, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="birthlake", description="Birth-registry jobs on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for command, options in COMMANDS.items():
        name = command.__name__.lstrip("_")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for option in options.split():
            subparser.add_argument(option, **CLI_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = build_session(settings=dict(setting.split("=", 1) for setting in args.conf))
    try:
        args.command(spark, args)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"birthlake: {error}\n")
