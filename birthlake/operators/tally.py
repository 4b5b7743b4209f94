"""Reports with one row per field or rule, computed in a single pass."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_to_rows(
    df: DataFrame,
    row_specs: Iterable[Mapping[str, Column | str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and row spec. Each spec maps output columns to aggregates or string labels.

    All specs are computed in a single aggregation, and only its small result is unpivoted.
    """
    report_rows = F.array(
        *[
            F.struct(*[F.lit(value).alias(name) for name, value in spec.items()])
            for spec in row_specs
        ]
    )
    return (
        df.groupBy(*by).agg(report_rows.alias("_lines")).select(*by, F.inline("_lines"))
    )
