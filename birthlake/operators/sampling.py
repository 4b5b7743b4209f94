"""Reproducible stratified samples of exact size."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from birthlake.operators.lookup import Lookup
from birthlake.storage import materialize

# Each stratum's row hashes are counted in 2 ** BUCKET_BITS histogram buckets.
BUCKET_BITS = 12


def sample_strata(
    df: DataFrame,
    strata: Sequence[str],
    id_columns: Sequence[str],
    fraction: float,
    seed: int,
) -> DataFrame:
    """Sample exactly `ceil(n * fraction)` of each stratum's `n` rows, regardless of input order or partitioning.

    Hashes `id_columns` with `seed` and selects the rows with the lowest hashes. To avoid sorting a whole stratum,
    a histogram of the hashes identifies the bucket where the sample size is reached, and only that bucket is ranked.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, got {fraction}")
    row_hash = F.xxhash64(F.lit(seed), *id_columns)
    hashed = df.withColumns(
        {"_ticket": row_hash, "_bucket": F.shiftright(row_hash, 64 - BUCKET_BITS)}
    )

    stratum_window = Window.partitionBy(*strata)
    sample_size = F.ceil(
        F.sum("count").over(stratum_window) * F.lit(Decimal(str(fraction)))
    ).cast("bigint")
    preceding_count = F.sum("count").over(stratum_window.orderBy("_bucket")) - F.col(
        "count"
    )
    buckets = (
        hashed.groupBy(*strata, "_bucket")
        .count()
        .withColumn("places", sample_size - preceding_count)
    )
    cutoff_buckets = buckets.filter(F.col("places").between(1, F.col("count"))).select(
        *strata, "_bucket", "places"
    )

    cutoff_lookup = Lookup.measured(materialize(cutoff_buckets), *strata)
    with_cutoffs = cutoff_lookup.attach(
        hashed, *strata, _last_bucket="_bucket", _places="places"
    )
    rank = F.row_number().over(stratum_window.orderBy("_ticket", *id_columns))
    cutoff_sample = (
        with_cutoffs.filter("_bucket = _last_bucket")
        .withColumn("_rank", rank)
        .filter("_rank <= _places")
    )
    return (
        with_cutoffs.filter("_bucket < _last_bucket")
        .select(*df.columns)
        .union(cutoff_sample.select(*df.columns))
    )
