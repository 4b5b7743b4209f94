"""Read the download folder as a DataFrame of `path`, `size_bytes`, and either inline `content` or a `location`."""

import re
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from birthlake.operators.ranking import with_global_row_number
from birthlake.registry import YearRange
from birthlake.sources.tables import list_files
from birthlake.storage import exists, materialize, qualify_path

# Manifests and lineage use this prefix plus a file's relative path, regardless of the download folder's location.
RAW_PREFIX = "data/raw/"

# File name pattern for yearly archives, with `*` as a wildcard. Configurable per session.
ARCHIVE_NAME_SETTING = "spark.birthlake.archiveName"
DEFAULT_ARCHIVE_NAME = "BIRTHS_*_csv.zip"

# Rows are copied several times before reaching a Python worker, so larger files are read directly from storage.
INLINE_LIMIT_SETTING = "spark.birthlake.inlineFileLimitBytes"
DEFAULT_INLINE_LIMIT = 16 << 20

# Maximum input bytes per micro-batch, unless a single file is larger.
BATCH_BYTES = 16 << 30

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def from_file_table(df: DataFrame) -> DataFrame:
    """Convert a batch or streaming DataFrame of `path` and `content` to the download file schema."""
    size = F.octet_length("content").cast("bigint").alias("size_bytes")
    return df.select(
        "path", size, "content", F.lit(None).cast("string").alias("location")
    )


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files under a download folder. File contents are loaded only by steps that use `content`."""
    if not exists(spark, folder):
        raise FileNotFoundError(f"no download folder at {folder}")
    return _from_binary_files(list_files(spark, folder), folder).unionByName(
        list_empty_files(spark, folder)
    )


def list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """List zero-byte files. Spark returns no rows for them, but audits must distinguish empty from missing files."""
    non_empty_files = list_files(spark, folder)
    jvm = spark._jvm
    # Build the DataFrame in the JVM, which already holds the file listing.
    listing = jvm.scala.Predef.genericWrapArray(
        non_empty_files._jdf.inputFiles()
    ).toSeq()
    string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    uris = DataFrame(
        spark._jsparkSession.createDataset(listing, string_encoder).toDF(), spark
    )
    all_paths = uris.selectExpr(
        "url_decode(replace(value, '+', '%2B')) AS path"
    ).select(_logical_path(spark, folder))
    empty_paths = all_paths.join(
        non_empty_files.select(_logical_path(spark, folder)), "path", "left_anti"
    )
    return from_file_table(empty_paths.withColumn("content", F.lit(b"")))


def stream_folder(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream non-empty files from a download folder. A file must be fully written before it gets its final name."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    file_stream = reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    ).load(folder)
    return _from_binary_files(file_stream, folder)


def _from_binary_files(files: DataFrame, folder: str) -> DataFrame:
    spark = files.sparkSession
    is_small = F.col("length") <= int(
        spark.conf.get(INLINE_LIMIT_SETTING, str(DEFAULT_INLINE_LIMIT))
    )
    metadata_columns = [
        _logical_path(spark, folder),
        F.col("length").alias("size_bytes"),
    ]
    small_files = files.filter(is_small).select(*metadata_columns, "content")
    large_files = files.filter(~is_small).select(
        *metadata_columns, F.col("path").alias("location")
    )
    return small_files.unionByName(large_files, allowMissingColumns=True)


def _logical_path(spark: SparkSession, folder: str) -> Column:
    root = re.escape(urlsplit(qualify_path(spark, folder)).path.rstrip("/"))
    return F.regexp_replace("path", rf"\A[^/]*(?://[^/]*)?{root}/", RAW_PREFIX).alias(
        "path"
    )


def select_archives(files: DataFrame, years: YearRange | None = None) -> DataFrame:
    """Filter to archives directly inside a year folder and add that year as `ano`."""
    glob = files.sparkSession.conf.get(ARCHIVE_NAME_SETTING, DEFAULT_ARCHIVE_NAME)
    name_pattern = "[^/]*".join(map(re.escape, glob.split("*")))
    year = F.regexp_extract(
        "path", rf"\A{RAW_PREFIX}([0-9]{{4}})/{name_pattern}\z", 1
    ).try_cast("smallint")
    archives = files.withColumn("ano", year).filter(F.col("ano").isNotNull())
    if years is None:
        return archives
    # Filter on the path so the predicate is pushed down to the scan and other years' files are not read.
    return archives.filter(
        F.col("path").between(
            f"{RAW_PREFIX}{years.start}/", f"{RAW_PREFIX}{years.end or 9999}0"
        )
    )


def list_archives(files: DataFrame, years: YearRange) -> DataFrame:
    """List the archives for `years`, numbered in read order. Raise FileNotFoundError if there are none."""
    listing = materialize(
        select_archives(files, years).select("path", "ano", "size_bytes")
    )
    if listing.isEmpty():
        raise FileNotFoundError(f"no archives for {years}")
    return with_global_row_number(listing, ["ano", "path"], "file_order")
