"""Parse saved API responses for the official municipality list and maintain the snapshot that jobs read."""

import gzip
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from birthlake.functions.documents import parse_document
from birthlake.schemas import MUNICIPALITY_LIST
from birthlake.sources.csv_files import read_csv_as_text
from birthlake.sources.revisions import RevisedTable

_PAYLOAD_SCHEMA = """array<struct<
    id: string,
    nome: string,
    microrregiao: struct<nome: string, mesorregiao: struct<nome: string, UF: struct<sigla: string>>>
>>"""

_GZIP_MAGIC = b"\x1f\x8b"


def _decode_payload(body: bytes | None) -> str | None:
    if body is None:
        return None
    try:
        return (
            gzip.decompress(body) if body.startswith(_GZIP_MAGIC) else body
        ).decode()
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        return None


def _decode_payloads(bodies: pa.Array) -> pa.Array:
    return pa.array([_decode_payload(body) for body in bodies.to_pylist()], pa.string())


def flatten_payloads(payloads: DataFrame) -> DataFrame:
    """Explode each `(fetch_id, body)` into one row per municipality, skipping bodies that are not valid JSON arrays."""
    text = F.arrow_udf(_decode_payloads, StringType())("body")
    exploded = payloads.select(
        "fetch_id",
        F.posexplode(parse_document(text, _PAYLOAD_SCHEMA)).alias("offset", "place"),
    )
    code = F.col("place.id")
    return exploded.select(
        "fetch_id",
        (F.col("offset") + 1).cast("bigint").alias("position"),
        code.alias("ibge7"),
        F.when(F.length(code) >= 6, F.substring(code, 1, 6)).alias("ibge6"),
        F.col("place.nome").alias("municipio"),
        F.col("place.microrregiao.mesorregiao.UF.sigla").alias("uf"),
        F.col("place.microrregiao.mesorregiao.nome").alias("mesorregiao"),
        F.col("place.microrregiao.nome").alias("microrregiao"),
    )


def read_payload_files(spark: SparkSession, path: str) -> DataFrame:
    """Read saved responses under `path` as `(fetch_id, body)` rows. IDs increase with file modification time."""
    files = spark.read.format("binaryFile").load(path)
    # The path hash in the low bits breaks ties between files saved in the same millisecond.
    fetch_id = F.shiftleft(
        F.unix_millis("modificationTime"), 20
    ) + F.shiftrightunsigned(F.xxhash64("path"), 44)
    return files.select(fetch_id.alias("fetch_id"), F.col("content").alias("body"))


def read_flat_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a single CSV file with the list's six string columns into the snapshot schema."""
    # The reader never splits a file, so the IDs preserve line order.
    return from_flat_file(
        read_csv_as_text(spark, path).withColumn(
            "line_no", F.monotonically_increasing_id() + 1
        )
    )


def from_flat_file(lines: DataFrame) -> DataFrame:
    """Convert flat file rows numbered by `line_no` to the snapshot schema."""
    snapshot = lines.withColumns(
        {"position": F.col("line_no"), "fetch_id": F.lit(None).cast("bigint")}
    )
    return snapshot.select(*MUNICIPALITY_LIST.names)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot at `path`. Raise FileNotFoundError if there is none."""
    table = RevisedTable(spark, path, MUNICIPALITY_LIST)
    if not table.revisions():
        raise FileNotFoundError(
            f"there is neither a good municipality fetch nor a stored list at {path}"
        )
    return table.newest()


def update_snapshot(
    spark: SparkSession,
    path: str,
    payloads: DataFrame | None = None,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Update the snapshot at `path` and return it.

    The latest non-empty fetch replaces the whole snapshot if it is newer than the stored one. Failed and empty
    fetches are ignored. `initial` seeds the table when there is neither a snapshot nor a valid fetch.
    """
    table = RevisedTable(spark, path, MUNICIPALITY_LIST)
    has_snapshot = bool(table.revisions())
    stored_fetch_id = _get_latest_fetch_id(table.newest()) if has_snapshot else None
    latest_fetch_id = (
        None if payloads is None else _get_latest_fetch_id(flatten_payloads(payloads))
    )
    if latest_fetch_id is not None and (
        stored_fetch_id is None or latest_fetch_id > stored_fetch_id
    ):
        table.add(
            flatten_payloads(payloads.filter(F.col("fetch_id") == latest_fetch_id))
        )
    elif not has_snapshot and initial is not None:
        table.add(initial)
    return read_snapshot(spark, path)


def _get_latest_fetch_id(municipalities: DataFrame) -> int | None:
    return municipalities.agg(F.max("fetch_id")).first()[0]
