"""Many-to-one lookup joins that handle large tables and skewed join keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_SETTING = "spark.birthlake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20

# Estimated per-cell overhead in a broadcast hash table, on top of the value's size as a string.
_CELL_OVERHEAD_BYTES = 24


@dataclass(frozen=True)
class Lookup:
    """A lookup table with at most one row per `key`, used to enrich other DataFrames.

    Joins use null-safe equality, so exclude null keys from the table if nulls should not match.
    Null-safe equality also helps in shuffle joins: each side gets its own exchange and no downstream operator
    inherits the join's partitioning, which adaptive query execution (AQE) requires to split skewed partitions.
    """

    table: DataFrame
    key: tuple[str, ...]

    @classmethod
    def measured(cls, table: DataFrame, *key: str) -> Lookup:
        """Create a lookup for a small table. Eagerly estimates its size and broadcasts it only if within the limit."""
        text_bytes = F.octet_length(
            F.concat_ws("", *[F.col(name).cast("string") for name in table.columns])
        )
        estimated_bytes = (
            table.agg(
                F.sum(text_bytes + _CELL_OVERHEAD_BYTES * len(table.columns))
            ).first()[0]
            or 0
        )
        broadcast_limit = int(
            table.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
            )
        )
        return cls(
            F.broadcast(table) if estimated_bytes <= broadcast_limit else table, key
        )

    @classmethod
    def growing(cls, table: DataFrame, *key: str) -> Lookup:
        """Create a lookup for a table that grows with the data. Spark picks the join strategy from runtime sizes."""
        return cls(table, key)

    def attach(self, rows: DataFrame, *on: Column | str, **columns: str) -> DataFrame:
        """Left-join `rows` to the table, matching `on` to the key. `columns` maps output names to lookup columns.

        Output columns replace existing columns of the same name. Every input row is returned exactly once.
        """
        lookup_df = self.table.select(
            *[F.col(name).alias(f"_key_{name}") for name in self.key],
            *[
                F.col(source).alias(f"_found_{name}")
                for name, source in columns.items()
            ],
        )
        join_conditions = [
            F.col(f"_key_{name}").eqNullSafe(
                F.col(join_key) if isinstance(join_key, str) else join_key
            )
            for name, join_key in zip(self.key, on, strict=True)
        ]
        output_columns = {name: F.col(f"_found_{name}") for name in columns}
        return (
            rows.join(lookup_df, join_conditions, "left")
            .withColumns(output_columns)
            .drop(*lookup_df.columns)
        )
