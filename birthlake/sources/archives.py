"""Distributed scans of zipped CSV archives for layout inspection, integrity checks and record parsing.

Input DataFrames come from `downloads.select_archives`. Corrupt archives are reported in the output
instead of raising an error.
"""

import io
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, chain, islice
from tempfile import SpooledTemporaryFile
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from birthlake.operators.lookup import Lookup
from birthlake.operators.ranking import with_global_row_number
from birthlake.schemas import DERIVED, build_string_schema
from birthlake.session import limit_arrow_batch_size
from birthlake.sources.zipped_csv import (
    BLOCK_BYTES,
    CORRUPT_ARCHIVE_ERRORS,
    RECORD_BYTES,
    find_first_corrupt_member,
    open_member,
    parse_columns,
    parse_records,
)
from birthlake.storage import Intermediates, materialize

RECORD_LIMIT_SETTING = "spark.birthlake.recordLimitBytes"

# Spark reads thousands of rows of a row group at once, so stored blocks need small row groups.
_BLOCK_WRITE_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 4,
    "parquet.page.size.row.check.max": 16,
}

# Targets one to two minutes per task and a Parquet file of about 60 MB.
_RECORDS_PER_TASK = 1_000_000

# Blocks below this size are batched and parsed row by row.
_COLUMNAR_PARSE_BYTES = 16 << 10

# Archive content is sent to Python in chunks of this size. Multi-chunk archives are reassembled on local disk.
_CHUNK_BYTES = 1 << 20

# Small rows use far more memory as Python objects than in Arrow, so limit how many are converted at once.
_CONVERSION_BATCH_ROWS = 64

_LAYOUT_SCHEMA = (
    "path string, ano smallint, member_name string, delimiter string, header array<string>, "
    "record_count bigint, problem string"
)
_INTEGRITY_SCHEMA = "path string, ano smallint, status string, bad_member string"
_UNPACKED_SCHEMA = f"{_LAYOUT_SCHEMA}, size_bytes bigint, status string, bad_member string, first_row bigint, text binary"
_LINEAGE_SCHEMA = "source_zip string, source_row_number bigint, ano smallint"


def inspect_archives(archives: DataFrame) -> DataFrame:
    """Return each archive's CSV member, delimiter, header and record count, or its error in `problem`."""
    max_record_bytes = _get_record_limit(archives)

    def inspect(archive: BinaryIO) -> Iterator[dict]:
        return (
            row
            for row in _iter_blocks_and_layout(archive, BLOCK_BYTES, max_record_bytes)
            if "text" not in row
        )

    return _map_archives(archives, inspect, _LAYOUT_SCHEMA)


def check_integrity(archives: DataFrame) -> DataFrame:
    """Verify the checksums of all members, including non-CSV files, and return one row per archive."""
    return _map_archives(
        archives, lambda archive: [_check_integrity(archive)], _INTEGRITY_SCHEMA
    )


@dataclass(frozen=True)
class Unpacked:
    """Decompressed archives, stored as numbered blocks of complete records plus one summary row per archive.

    A few archives hold most records, and compressed members are not splittable. Decompression therefore runs as
    its own step, and downstream steps read layouts, integrity results and records from the stored rows in parallel.
    """

    rows: DataFrame

    @classmethod
    def of(
        cls,
        archives: DataFrame,
        store: Intermediates,
        check_all_members: bool = False,
        block_bytes: int = BLOCK_BYTES,
    ) -> "Unpacked":
        """Decompress the CSV members into a table in `store`, optionally verifying the other members too."""
        max_record_bytes = _get_record_limit(archives)

        def unpack(archive: BinaryIO) -> Iterator[dict]:
            for row in _iter_blocks_and_layout(archive, block_bytes, max_record_bytes):
                should_check = check_all_members and "text" not in row
                yield (
                    row | _check_integrity(archive, csv_is_sound="problem" not in row)
                    if should_check
                    else row
                )

        return cls(
            store.add(
                _map_archives(archives, unpack, _UNPACKED_SCHEMA),
                **_BLOCK_WRITE_OPTIONS,
            )
        )

    def layouts(self) -> DataFrame:
        """Return the `inspect_archives` columns plus `size_bytes` and, if requested, the integrity results."""
        return self.rows.where("first_row IS NULL").drop("first_row", "text")

    def unusable(self) -> DataFrame:
        """Return the unreadable archives, with the error in `problem`."""
        return (
            self.layouts().where("problem IS NOT NULL").select("path", "ano", "problem")
        )

    @cached_property
    def years(self) -> list[Row]:
        """Yearly `archives`, `unusable` and `records` counts and the `listing` digest, sorted by `ano`."""
        totals = (
            self.layouts()
            .groupBy("ano")
            .agg(
                F.count("*").alias("archives"),
                F.count("problem").alias("unusable"),
                F.expr("coalesce(sum(record_count), 0)").alias("records"),
                listing_digest(),
            )
        )
        return sorted(totals.collect())

    @cached_property
    def sound_blocks(self) -> DataFrame:
        """Blocks from valid archives, excluding partial output from archives that failed mid-read."""
        corrupt_paths = Lookup.measured(self.unusable().select("path"), "path")
        return self.rows.where("first_row IS NOT NULL").join(
            corrupt_paths.table, "path", "left_anti"
        )

    def records(self, header: Sequence[str]) -> DataFrame:
        """Return the raw records of all valid archives, aligned to `header` by column name.

        Rows start with `source_zip`, `source_row_number` and `ano`. Missing columns and short lines are filled with
        nulls, and extra values are dropped. For duplicate column names, the last occurrence is used.
        """
        target_columns = [name.upper() for name in header]
        schema = StructType(
            [
                *StructType.fromDDL(_LINEAGE_SCHEMA),
                *build_string_schema(to_column_names(header)),
            ]
        )
        arrow_schema = to_arrow_schema(schema)

        def with_column_positions(block: dict) -> dict:
            indices = {name: position for position, name in enumerate(block["header"])}
            return block | {
                "width": len(block["header"]),
                "positions": [indices.get(name, -1) for name in target_columns],
            }

        def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block_batch in _batch_rows_by_size(
                map(with_column_positions, _rows(batches))
            ):
                for columns in _parse_blocks(block_batch):
                    yield from pa.Table.from_arrays(
                        columns, schema=arrow_schema
                    ).to_batches()

        blocks = self.sound_blocks.select(
            "path", "ano", "delimiter", "header", "first_row", "record_count", "text"
        )
        return self._dealt_by_year(blocks).mapInArrow(parse, schema)

    def _dealt_by_year(self, blocks: DataFrame) -> DataFrame:
        """Assign each year a partition range sized by record count, to avoid skew and limit output files."""
        total = sum(year.records for year in self.years)
        cores = blocks.sparkSession.sparkContext.defaultParallelism
        num_partitions = cores * (1 + total // (cores * _RECORDS_PER_TASK))
        year_offsets = accumulate((year.records for year in self.years), initial=0)
        when_clauses = " ".join(
            f"WHEN {year.ano} THEN {offset} + pmod(xxhash64(path, first_row), {year.records})"
            for year, offset in zip(self.years, year_offsets, strict=False)
            if year.records
        )
        partition_id = (
            F.expr(f"int((CASE ano {when_clauses} END) * {num_partitions} DIV {total})")
            if total
            else F.lit(0)
        )
        return blocks.repartitionById(num_partitions, partition_id)


def listing_digest() -> Column:
    """Return an aggregate hash that changes whenever an archive is added, removed, renamed or resized."""
    return F.bit_xor(F.xxhash64("path", "size_bytes")).alias("listing")


def _get_record_limit(archives: DataFrame) -> int:
    return int(archives.sparkSession.conf.get(RECORD_LIMIT_SETTING, str(RECORD_BYTES)))


def _iter_blocks_and_layout(
    archive: BinaryIO, block_bytes: int, max_record_bytes: int
) -> Iterator[dict]:
    try:
        member, count = open_member(archive, block_bytes, max_record_bytes), 0
        for block in member.blocks:
            yield {
                "delimiter": member.delimiter,
                "header": member.header,
                "first_row": count + 1,
                **block._asdict(),
            }
            count += block.record_count
    except CORRUPT_ARCHIVE_ERRORS as error:
        yield {"problem": str(error) or type(error).__name__}
    else:
        names = [name for name in member.header if name]
        yield {
            "member_name": member.name,
            "delimiter": member.delimiter,
            "header": names,
            "record_count": count,
        }


def _check_integrity(archive: BinaryIO, csv_is_sound: bool = False) -> dict:
    try:
        bad_member = find_first_corrupt_member(archive, csv_is_sound)
    except CORRUPT_ARCHIVE_ERRORS:
        return {"status": "corrupted"}
    return {
        "status": "ok" if bad_member is None else "corrupted",
        "bad_member": bad_member,
    }


def _explode_header_names(layouts: DataFrame) -> DataFrame:
    """Return one row per header name, with its `first` occurrence as (year, path, header offset)."""
    occurrences = layouts.select(
        "ano",
        "path",
        F.posexplode(F.array_distinct("header")).alias("offset", "column_name"),
    )
    return occurrences.groupBy("column_name").agg(
        F.min(F.struct("ano", "path", "offset")).alias("first"),
        F.count("*").alias("file_count"),
        F.max("ano").alias("last_year"),
    )


def union_headers(layouts: DataFrame) -> DataFrame:
    """Return each header name in the valid `layouts`, numbered by first occurrence, with file and year coverage."""
    valid_layouts = materialize(layouts.where(F.col("problem").isNull()))
    return with_global_row_number(
        _explode_header_names(valid_layouts), ["first"], "position"
    ).select(
        "column_name",
        F.col("position").cast("int"),
        F.col("first.path").alias("first_path"),
        "file_count",
        F.col("first.ano").alias("first_year"),
        "last_year",
        (F.col("file_count") == valid_layouts.count()).alias("in_all_files"),
    )


def resolve_header(layouts: DataFrame) -> list[str]:
    """Return the union of all header names in order of first occurrence, for use as the scan header."""
    return [
        column.column_name
        for column in sorted(
            _explode_header_names(layouts).collect(), key=lambda column: column.first
        )
    ]


def to_column_names(header: Sequence[str]) -> list[str]:
    """Convert header names to lowercase column names, appending `_raw` to resolve collisions."""
    used_names, names = {"ano", *DERIVED.names}, []
    for name in map(str.lower, header):
        while name in used_names:
            name += "_raw"
        used_names.add(name)
        names.append(name)
    return names


def scan_records(
    archives: DataFrame, header: Sequence[str], block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Unpack the archives and return only their records."""
    return Unpacked.of(
        archives, Intermediates(archives.sparkSession), block_bytes=block_bytes
    ).records(header)


def _parse_blocks(blocks: list[dict]) -> Iterator[list[pa.Array]]:
    """Parse `blocks` into batches of Arrow arrays: lineage columns followed by the aligned fields."""
    fallback_blocks = []
    for block in blocks:
        row_numbers = block["first_row"] + np.arange(block["record_count"])
        if len(block["text"]) < _COLUMNAR_PARSE_BYTES or not block["width"]:
            fallback_blocks.append({**block, "numbers": row_numbers})
            continue
        table, ragged = parse_columns(block["text"], block["delimiter"], block["width"])
        null_column = pa.nulls(len(table), pa.string())
        fields = [
            table[position] if position >= 0 else null_column
            for position in block["positions"]
        ]
        yield _build_lineage_arrays(
            [{**block, "numbers": np.delete(row_numbers, list(ragged))}]
        ) + fields
        if ragged:
            fallback_blocks.append(
                {
                    **block,
                    "numbers": row_numbers[list(ragged)],
                    "text": b"\n".join(ragged.values()),
                }
            )
    if fallback_blocks:
        yield _build_lineage_arrays(fallback_blocks) + _align_records(fallback_blocks)


def _get_block_indices(blocks: list[dict]) -> np.ndarray:
    """Return the block index of each record in `blocks`."""
    return np.repeat(
        np.arange(len(blocks)), [len(block["numbers"]) for block in blocks]
    )


def _build_lineage_arrays(blocks: list[dict]) -> list[pa.Array]:
    paths, row_numbers, years = (
        [block[name] for block in blocks] for name in ("path", "numbers", "ano")
    )
    indices = _get_block_indices(blocks)
    return [
        pa.array(paths).take(indices),
        pa.array(np.concatenate(row_numbers)),
        pa.array(years, pa.int16()).take(indices),
    ]


def _align_records(blocks: list[dict]) -> list[pa.Array]:
    """Parse blocks row by row into aligned columns, allowing mixed layouts and field counts."""
    parsed = [
        record
        for block in blocks
        for record in parse_records(block["text"], block["delimiter"])
    ]
    records = pa.array(parsed, pa.list_(pa.string()))
    offsets = records.offsets.to_numpy()
    starts, widths = offsets[:-1], np.diff(offsets)
    return [
        records.values.take(
            pa.array(starts + position, mask=(position < 0) | (position >= widths))
        )
        for position in np.array([block["positions"] for block in blocks])[
            _get_block_indices(blocks)
        ].T
    ]


def _map_archives(
    archives: DataFrame, map_fn: Callable[[BinaryIO], Iterable[dict]], ddl: str
) -> DataFrame:
    """Apply `map_fn` to each opened archive, adding the archive's metadata to every output row."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def iter_output_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        chunks = _rows(batches)
        for archive in chunks:
            with (
                _RandomAccessFile(archive["location"])
                if archive["location"]
                else _reassemble_archive(archive, chunks)
            ) as file:
                for row in map_fn(file):
                    yield {
                        "path": archive["path"],
                        "ano": archive["ano"],
                        "size_bytes": archive["size_bytes"],
                        **row,
                    }

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row_batch in _batch_rows_by_size(iter_output_rows(batches)):
            yield pa.RecordBatch.from_pylist(row_batch, arrow_schema)

    limit_arrow_batch_size(archives.sparkSession)
    return _split_into_chunks(archives).mapInArrow(process_partition, schema)


def _split_into_chunks(archives: DataFrame) -> DataFrame:
    """Split each archive into consecutive rows, one per chunk. `more_pieces` counts the chunks after the first."""
    extra_chunks = F.expr(
        f"int(greatest(octet_length(content) - 1, 0) DIV {_CHUNK_BYTES})"
    )
    exploded = archives.withColumn(
        "number", F.explode(F.sequence(F.lit(0), extra_chunks))
    )
    chunk = F.substring(
        "content", F.col("number") * _CHUNK_BYTES + 1, _CHUNK_BYTES
    ).alias("piece")
    return exploded.select(
        "path",
        "ano",
        "size_bytes",
        "location",
        extra_chunks.alias("more_pieces"),
        chunk,
    )


def _reassemble_archive(first: dict, chunks: Iterator[dict]) -> BinaryIO:
    """Reassemble an archive into a temporary file from its `first` chunk and the next `more_pieces` chunks."""
    content = SpooledTemporaryFile(_CHUNK_BYTES)
    for row in chain([first], islice(chunks, first["more_pieces"])):
        content.write(row["piece"] or b"")
    content.seek(0)
    return content


class StorageError(Exception):
    """An I/O error while reading a file. Unlike corrupt content, this fails the task so that Spark retries it."""


class _RandomAccessFile(io.RawIOBase):
    """Random access to a file on shared storage."""

    def __init__(self, location: str):
        file_system, path = FileSystem.from_uri(
            quote(re.sub("^s3a:", "s3:", location), safe="/:@")
        )
        self._file = file_system.open_input_file(path)

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        try:
            return self._file.seek(offset, whence)
        except pa.ArrowInvalid as error:
            # `zipfile` seeks before the start of short files and expects the OSError that a local file raises.
            raise OSError(str(error)) from error

    def read(self, size: int = -1) -> bytes:
        try:
            return self._file.read(None if size < 0 else size)
        except OSError as error:
            raise StorageError(str(error)) from error


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _CONVERSION_BATCH_ROWS):
            yield from batch.slice(start, _CONVERSION_BATCH_ROWS).to_pylist()


def _batch_rows_by_size(rows: Iterable[dict]) -> Iterator[list[dict]]:
    """Batch rows by size so that Arrow batches are neither tiny nor much larger than one block."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row.get("text", b"")) + 1024
        if size >= BLOCK_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
