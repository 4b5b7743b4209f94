"""Download manifests: one JSON document per download run, listing the files it fetched."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from birthlake.functions.documents import parse_document
from birthlake.storage import exists

_MANIFEST_SCHEMA = """struct<
    source: string,
    start_year: int,
    end_year: int,
    files: array<struct<year: int, url: string, saved_as: string, status: string>>
>"""


def _parse_manifest() -> Column:
    return parse_document(F.col("body"), _MANIFEST_SCHEMA)


def read_manifest_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest file, or all files in a folder, as `(manifest_path, body)` rows."""
    if not exists(spark, path):
        raise FileNotFoundError(f"no download manifests at {path}")
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.col("_metadata.file_path").alias("manifest_path"),
        F.col("value").alias("body"),
    )


def explode_manifest_entries(manifests: DataFrame) -> DataFrame:
    """Return one row per file entry, numbered within its manifest. Malformed manifests are skipped."""
    documents = manifests.select("manifest_path", F.inline(F.array(_parse_manifest())))
    entries = documents.select("*", F.posexplode("files").alias("offset", "entry"))
    entry_no = (F.col("offset") + 1).alias("entry_no")
    return entries.select(
        "manifest_path", entry_no, "source", "start_year", "end_year", "entry.*"
    )


def find_unreadable_manifests(manifests: DataFrame) -> DataFrame:
    """Return the path and size of each manifest that is not a single valid JSON object."""
    size = F.octet_length("body").cast("bigint").alias("size_bytes")
    return manifests.filter(_parse_manifest().isNull()).select("manifest_path", size)
