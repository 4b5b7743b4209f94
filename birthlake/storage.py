"""Shared storage helpers for working directories, intermediate tables and small files on any Hadoop file system."""

import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from typing import Any

from pyspark.sql import DataFrame, SparkSession

# File and directory names that Spark writers create in an output directory.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-.*|(?:ano|year)=.*|_SUCCESS|_temporary|\.spark-staging-.*|\..*\.crc"
)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, which a cluster names in `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="birthlake-"))
    return sc.getCheckpointDir()


def new_working_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique directory path under the shared root."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage and read them back, to truncate lineage and survive executor loss.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the planner accurate size statistics.
    The table is written to a new directory that is deleted when the application exits.
    """
    return Intermediates(rows.sparkSession).add(rows)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of a `with` block, so long-running jobs do not accumulate tables."""
    with Intermediates(rows.sparkSession) as intermediates:
        yield intermediates.add(rows)


class Intermediates:
    """Tracks materialized tables and deletes them on context exit or when a newer table supersedes them.

    Only the uniquely named directories created by `add` are ever deleted.
    """

    def __init__(self, spark: SparkSession):
        self._spark, self._folders = spark, []

    def __enter__(self) -> "Intermediates":
        return self

    def __exit__(self, *_: object) -> None:
        self._release(keep=0)

    def add(self, rows: DataFrame, **options: Any) -> DataFrame:
        """Materialize `rows`, passing `options` to the Parquet writer."""
        path = new_working_path(self._spark, "intermediate")
        rows.write.options(**options).mode("errorifexists").parquet(path)
        self._folders.append(path)
        fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
        fs.deleteOnExit(hadoop_path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration's state and delete the previous tables."""
        state_df = self.add(rows)
        self._release(keep=1)
        return state_df

    def _release(self, keep: int) -> None:
        while len(self._folders) > keep:
            fs, hadoop_path = _resolve_hadoop_path(self._spark, self._folders.pop(0))
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def overwrite_output(
    rows: DataFrame, path: str, file_format: str = "parquet", **options: Any
) -> None:
    """Overwrite a job's previous output with `rows`. This is the only place where the library overwrites a table.

    Raises `FileExistsError` if the path contains anything other than Spark output, since it was most likely mistyped.

    Spark clears an unpartitioned directory before computing any rows, so in that case the new data is staged first.
    A failed computation then leaves the previous output intact, and `rows` can safely be derived from that output.
    """
    has_part_files = False
    for name in child_names(rows.sparkSession, path):
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"{path} is not an earlier output, as it holds {name}; choose another path"
            )
        has_part_files |= name.startswith("part-")
    with materialized(rows) if has_part_files else nullcontext(rows) as output_df:
        output_df.write.save(path, file_format, "overwrite", **options)


def store_table(
    rows: DataFrame, path: str, file_format: str = "parquet", **options: Any
) -> DataFrame:
    """Write `rows` with `overwrite_output` and read the table back."""
    overwrite_output(rows, path, file_format, **options)
    return rows.sparkSession.read.load(path, file_format, rows.schema)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory, in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def child_names(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the entry names directly under `path`. A missing path yields nothing, and a file yields its own name."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        statuses = fs.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            yield statuses.next().getPath().getName()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing content."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_json(
    spark: SparkSession, path: str, document: Any, indent: int | None = None
) -> None:
    """Write a small JSON document, serializing dates and times as ISO 8601."""
    text = json.dumps(
        document,
        ensure_ascii=False,
        indent=indent,
        default=lambda value: value.isoformat(),
    )
    write_text(spark, path, text + "\n")
