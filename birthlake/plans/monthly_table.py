"""A materialized table of monthly indicators, refreshed incrementally from the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, ShortType, StructField, StructType

from birthlake.operators.indicators import (
    COUNTS,
    TOTAL,
    monthly_counts,
    summed_counts,
    with_rates,
)
from birthlake.registry import YearRange
from birthlake.sources.fact_table import FactTable
from birthlake.sources.revisions import RevisedTable
from birthlake.storage import materialize

_CHANGELOG_SCHEMA = StructType(
    [
        StructField("ano", ShortType()),
        StructField("mes_ref", DateType()),
        *(StructField(name, LongType()) for name in COUNTS),
    ]
)


class MonthlyTable:
    """Counts per fact partition and month of birth, stored at `path` as a changelog of deltas.

    A late-arriving record lands in a partition later than its birth year. Keeping counts per partition lets a
    refresh read only the years that were loaded and still update any month.
    """

    def __init__(self, fact_table: FactTable, path: str):
        self.fact = fact_table
        self.ledger = RevisedTable(fact_table.spark, path, _CHANGELOG_SCHEMA)

    def refresh(self, years: YearRange | None = None) -> bool:
        """Recompute `years` (default: all) and append deltas for changed months. Return whether a revision was written.

        The changelog is compared with the fact table rather than a load report, so the refresh is idempotent
        and catches up after an interrupted load or an overwritten year.
        """
        in_scope = years.covers() if years else F.lit(True)
        actual_df = monthly_counts(self.fact.read().filter(in_scope), ["ano"])
        negated_history_df = (
            self.ledger.history()
            .filter(in_scope)
            .withColumns({name: -F.col(name) for name in COUNTS})
        )
        deltas_df = (
            actual_df.unionByName(negated_history_df.drop("revision"))
            .groupBy("ano", "mes_ref")
            .agg(*summed_counts())
        )
        changes_df = materialize(
            deltas_df.filter(" OR ".join(f"{name} != 0" for name in COUNTS))
        )
        if changes_df.isEmpty() and self.ledger.revisions():
            return False
        self.ledger.add(changes_df)
        return True

    def revision(self) -> int:
        """Return the latest changelog revision, or -1 before the first refresh."""
        return max(self.ledger.revisions(), default=-1)

    def read(self, since: int | None = None) -> DataFrame:
        """Return monthly counts and rates, flagging changes after revision `since` (default: the previous revision)."""
        is_recent = F.col("revision") > (
            self.revision() - 1 if since is None else since
        )
        added_births = F.sum(F.when(is_recent, F.col(TOTAL)).otherwise(0)).alias(
            "added_births"
        )
        has_changes = F.bool_or(is_recent).alias("touched")
        monthly_df = (
            self.ledger.history()
            .groupBy("mes_ref")
            .agg(*summed_counts(), added_births, has_changes)
        )
        change_type = F.when(F.col("added_births") == F.col(TOTAL), "new").when(
            F.col("touched"), "updated"
        )
        rates_df = with_rates(monthly_df.filter(F.col(TOTAL) > 0))
        output_cols = [
            name for name in rates_df.columns if name not in ("added_births", "touched")
        ]
        return rates_df.select(
            *output_cols,
            "added_births",
            change_type.otherwise("unchanged").alias("change"),
        )
