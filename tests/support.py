"""Helpers for building small inputs and comparing results."""

import io
import math
import zipfile
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import date
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from birthlake.schemas import BIRTHS
from birthlake.sources.downloads import from_file_table

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "VARCHAR[]": "array<string>",
    "DOUBLE[]": "array<double>",
}

REJECT_ANCIENT_DATES_CONF = {"spark.sql.parquet.datetimeRebaseModeInWrite": "EXCEPTION"}


class DataSet:
    """A folder of Parquet input tables, registered as DuckDB views."""

    def __init__(self, folder: Path):
        self.path = str(folder)
        self.database = duckdb.connect()
        for table_path in folder.glob("*.parquet"):
            self.database.sql(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )

    def rows(self, table_name: str) -> list[dict]:
        return pq.read_table(f"{self.path}/{table_name}.parquet").to_pylist()

    def sql(self, statement: str) -> list[tuple]:
        return self.database.sql(statement).fetchall()

    def assert_matches(
        self, actual_df: DataFrame, statement: str, ordered: bool = False
    ) -> None:
        """Assert that `actual_df` has the same columns, types and rows as the DuckDB result of `statement`."""
        expected = self.database.sql(statement)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual_df.dtypes == list(
            zip(expected.columns, expected_types, strict=True)
        )
        assert_same_rows(actual_df.collect(), expected.fetchall(), ordered)


def assert_same_rows(
    actual: Iterable, expected: Iterable, ordered: bool = False
) -> None:
    """Assert that both inputs have the same rows, including duplicates. Floats are compared with a tolerance."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> list[str]:
    return [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ] + [repr([value is None for value in row])]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return found == wanted


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After an action, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute `df` and count the rows output by its Parquet scans. Adaptive query execution must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "parquet" in scan.nodeName()
    )


def inject_write_failure(df: DataFrame, row_number: int) -> DataFrame:
    """Give one row a date that the Parquet writer rejects, so the task fails mid-write."""
    ancient_date = F.when(
        F.col("source_row_number") == row_number, F.lit(date(1500, 1, 1))
    )
    return df.withColumn("dtnasc_iso", ancient_date)


def make_zip(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(
                name, content.encode("latin-1") if isinstance(content, str) else content
            )
    return buffer.getvalue()


def make_corrupt_zip(members: dict[str, str], text_to_corrupt: str) -> bytes:
    """Build a ZIP archive in which the member containing `text_to_corrupt` fails its CRC check."""
    return make_zip(members, zipfile.ZIP_STORED).replace(
        text_to_corrupt.encode(), b"#" * len(text_to_corrupt)
    )


def archive_path(year: int, batch: str = "a") -> str:
    return f"data/raw/{year}/BIRTHS_{batch}_csv.zip"


def make_file_table(spark: SparkSession, files: dict[str, bytes]) -> DataFrame:
    return from_file_table(
        spark.createDataFrame(list(files.items()), "path string, content binary")
    )


def birth(source_row_number: int, **values) -> dict:
    """Build a fact table row from defaults that satisfy all constraints, with `values` as overrides."""
    defaults = {
        "ano": 2020,
        "run_id": "20250101T000000Z",
        "source_zip": "a.zip",
        "codestab_valid": 0,
        "missing_count": 0,
    }
    return {
        **dict.fromkeys(BIRTHS.names),
        **defaults,
        "source_row_number": source_row_number,
        **values,
    }


def births(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(list(rows), BIRTHS).coalesce(2)


def month_at(offset: int) -> date:
    """Return the first day of the month `offset` months after January 2013."""
    return date(2013 + offset // 12, offset % 12 + 1, 1)
