"""Reconciliation checks for data loss between the publisher, the download folder and the harmonized table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birthlake.functions.text import matches_format
from birthlake.operators.lookup import Lookup


def get_latest_publisher_sizes(probes: DataFrame) -> DataFrame:
    """Return the latest Content-Length reported by the publisher for each URL, ignoring non-numeric values."""
    valid_probes = probes.filter(
        F.col("url").isNotNull()
        & matches_format(F.col("content_length"), "[0-9]{1,18}")
    )
    timestamped_length = F.struct(
        "probed_at", F.col("content_length").try_cast("bigint").alias("length")
    )
    return valid_probes.groupBy("url").agg(
        F.max(timestamped_length)["length"].alias("length")
    )


def audit_downloads(
    manifest: DataFrame, files: DataFrame, probes: DataFrame | None = None
) -> DataFrame:
    """Report each manifest entry's local existence and size, comparing with the remote size if `probes` is given."""
    saved_path = F.translate("saved_as", "\\", "/")
    with_sizes = Lookup.growing(files, "path").attach(
        manifest, saved_path, size="size_bytes"
    )
    if probes is None:
        with_sizes = with_sizes.withColumn(
            "remote_content_length", F.lit(None).cast("bigint")
        )
    else:
        with_sizes = Lookup.growing(get_latest_publisher_sizes(probes), "url").attach(
            with_sizes, "url", remote_content_length="length"
        )
    local_size = F.col("size")
    remote_size = F.col("remote_content_length")
    return with_sizes.select(
        "manifest_path",
        "entry_no",
        "year",
        F.col("status").alias("status_manifest"),
        "url",
        "saved_as",
        local_size.isNotNull().alias("exists_local"),
        F.coalesce(local_size, F.lit(0)).alias("size_bytes_local"),
        remote_size,
        F.when(remote_size.isNotNull(), local_size.eqNullSafe(remote_size)).alias(
            "size_match_remote"
        ),
    )


def summarize_downloads(audit_results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the output of `audit_downloads`. Duplicate manifest entries are counted separately."""
    return audit_results.groupBy(*by).agg(
        F.count("*").alias("total_manifest_files"),
        F.count_if(F.col("status_manifest").isin("ok", "skip")).alias(
            "ok_or_skip_files"
        ),
        F.count_if(~F.col("exists_local")).alias("missing_local_files"),
        F.count_if(F.col("exists_local") & (F.col("size_bytes_local") == 0)).alias(
            "zero_size_local_files"
        ),
        F.count("remote_content_length").alias("remote_size_checked_count"),
        F.count_if(~F.col("size_match_remote")).alias("remote_size_mismatch_count"),
    )


def reconcile_years(layouts: DataFrame, harmonized: DataFrame) -> DataFrame:
    """Compare archive and harmonized row counts per year, with a grand total row flagged by `is_total`."""
    count_columns = ("archives", "unusable_archives", "raw_rows", "harmonized_rows")
    raw_counts = layouts.groupBy("ano").agg(
        F.count("*").alias("archives"),
        F.count("problem").alias("unusable_archives"),
        F.sum("record_count").alias("raw_rows"),
    )
    year = F.col("year").try_cast("smallint").alias("ano")
    harmonized_counts = harmonized.groupBy(year).agg(
        F.count("*").alias("harmonized_rows")
    )
    combined = raw_counts.unionByName(harmonized_counts, allowMissingColumns=True)
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns
    ]
    yearly_totals = combined.rollup("ano").agg(
        (F.grouping("ano") == 1).alias("is_total"), *sum_exprs
    )
    difference = F.col("harmonized_rows") - F.col("raw_rows")
    return yearly_totals.withColumns(
        {"difference": difference, "exact_match": difference == 0}
    )


def reconcile_states(
    staging: DataFrame, research_view: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Compare staged and loaded row counts per year and state.

    Also counts loaded births at a valid facility and those with more than six prenatal visits.
    """
    facility_lookup = Lookup.measured(facilities, "cod_estabelecimento")
    loaded_counts = (
        facility_lookup.attach(
            research_view, "codestab_std", flag="cod_estabelecimento_valid"
        )
        .groupBy("ano", "uf")
        .agg(
            F.count("*").alias("nascidos"),
            F.count_if(F.col("flag") == 1).alias("at_valid_facility"),
            F.count_if(F.col("consultas_pre_natal") > 6).alias("over_six_visits"),
        )
    )
    staged_counts = staging.groupBy("ano", F.col("codmunres_uf").alias("uf")).agg(
        F.count("*").alias("staged_rows")
    )
    combined = staged_counts.unionByName(loaded_counts, allowMissingColumns=True)
    return combined.groupBy("ano", "uf").agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in combined.columns[2:]]
    )
