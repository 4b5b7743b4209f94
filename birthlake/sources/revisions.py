"""Versioned tables written as numbered revisions, so that a failed write never corrupts committed data."""

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from birthlake.functions.text import quoted
from birthlake.operators.ranking import get_first_per_key
from birthlake.sources.tables import literal_table
from birthlake.storage import exists, read_text, overwrite_output, write_text


@dataclass(frozen=True)
class RevisedTable:
    """A Parquet table partitioned by `revision`, starting at 0. Only committed revisions are visible to readers."""

    spark: SparkSession
    path: str
    schema: StructType
    carry_over_every: int = 50
    partition_by: tuple[str, ...] = ()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "RevisedTable":
        """Open a table with the schema of its latest revision, or an empty schema if it has no revisions."""
        table = cls(spark, path, StructType())
        for revision in table.revisions()[-1:]:
            schema = json.loads(read_text(spark, f"{path}/_schemas/{revision}.json"))
            return replace(table, schema=StructType.fromJson(schema))
        return table

    def revisions(self) -> range:
        """Return the committed revision numbers. They are contiguous, so an exponential search finds the latest."""
        bound = 1
        while self._is_complete(bound - 1):
            bound *= 2
        return range(
            bisect_left(
                range(bound - 1),
                True,
                bound // 2,
                key=lambda rev: not self._is_complete(rev),
            )
        )

    def folder(self, revision: int) -> str:
        """Return the partition directory of a revision."""
        return f"{self.path}/revision={revision}"

    @contextmanager
    def drafting(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Stage the next revision and yield the written rows. Commit only if the block exits without an error."""
        revision = len(self.revisions())
        write_options = {
            "partitionBy": list(self.partition_by),
            "partitionOverwriteMode": "static",
        }
        overwrite_output(self._in_order(rows), self.folder(revision), **write_options)
        yield self._edition(revision)
        write_text(
            self.spark, f"{self.path}/_schemas/{revision}.json", self.schema.json()
        )
        write_text(self.spark, f"{self.path}/_complete/{revision}", "")

    def add(self, rows: DataFrame, revision: int | None = None) -> None:
        """Write `rows` as the given revision, by default the next one. Committed revisions are never overwritten."""
        committed = self.revisions()
        if revision is None or revision == len(committed):
            with self.drafting(rows):
                return
        if revision not in committed:
            raise ValueError(
                f"revision {revision} cannot follow the {len(committed)} revisions of {self.path}"
            )
        # A replayed micro-batch must still be evaluated to keep the streaming state up to date.
        rows.write.format("noop").mode("append").save()

    def history(self) -> DataFrame:
        """Read all revisions, including the `revision` column."""
        return self._read(self.revisions())

    def newest(self) -> DataFrame:
        """Read the latest revision, which is the current state when each revision is a full snapshot."""
        revisions = self.revisions()
        return (
            self._edition(revisions[-1])
            if revisions
            else literal_table(self.spark, [], self.schema)
        )

    def upsert(self, updates: DataFrame, key: Sequence[str], revision: int) -> None:
        """Upsert rows by `key`, periodically writing a full snapshot to limit how many revisions a read scans."""
        if self.carries_over(revision):
            existing = self._read(self._since_carry_over(range(revision)))
            updates = _get_latest_revisions(
                existing.unionByName(updates.withColumn("revision", F.lit(revision))),
                key,
            )
        self.add(updates, revision)

    def merged(self, key: Sequence[str]) -> DataFrame:
        """Return the latest row per key, which is the current state of a table written by `upsert`."""
        return _get_latest_revisions(self.recent(), key)

    def carries_over(self, revision: int) -> bool:
        """Return whether a revision is a periodic snapshot, from which `recent` starts reading."""
        return revision % self.carry_over_every == 0

    def recent_revisions(self) -> range:
        """Return the revision numbers from the latest periodic snapshot onward."""
        return self._since_carry_over(self.revisions())

    def recent(self) -> DataFrame:
        """Read the revisions in `recent_revisions`, including the `revision` column."""
        return self._read(self.recent_revisions())

    def compact(self) -> None:
        """Compact each full group of `carry_over_every` revisions into a copy with larger files, read by `appended`."""
        compacted_table = self._bundles()
        size = self.carry_over_every
        for group in range(
            len(compacted_table.revisions()), len(self.revisions()) // size
        ):
            compacted_table.add(
                self._read(range(group * size, (group + 1) * size)).hint(
                    "rebalance", *self.partition_by
                )
            )

    def appended(self) -> DataFrame:
        """Read all rows of an append-only table, using compacted files where available."""
        compacted_table = self._bundles()
        compacted_groups = compacted_table.revisions()
        uncompacted_revisions = self.revisions()[
            len(compacted_groups) * self.carry_over_every :
        ]
        return (
            compacted_table._read(compacted_groups)
            .unionByName(self._read(uncompacted_revisions))
            .drop("revision")
        )

    def _bundles(self) -> "RevisedTable":
        return replace(self, path=f"{self.path}/_bundles")

    def _is_complete(self, revision: int) -> bool:
        return exists(self.spark, f"{self.path}/_complete/{revision}")

    def _since_carry_over(self, revisions: range) -> range:
        return revisions[
            (len(revisions) - 1) // self.carry_over_every * self.carry_over_every :
        ]

    def _edition(self, revision: int) -> DataFrame:
        return self._in_order(
            self.spark.read.schema(self.schema).parquet(self.folder(revision))
        )

    def _read(self, revisions: range) -> DataFrame:
        schema = StructType([*self.schema, StructField("revision", LongType())])
        if not revisions:
            return literal_table(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return self._in_order(reader.parquet(*map(self.folder, revisions)), "revision")

    def _in_order(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        return rows.selectExpr(*map(quoted, self.schema.names), *extra_columns)


def _get_latest_revisions(history: DataFrame, key: Sequence[str]) -> DataFrame:
    return get_first_per_key(history, key, [F.desc("revision")]).drop("revision")
