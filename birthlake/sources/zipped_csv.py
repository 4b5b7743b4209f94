"""Executor-side reader for the CSV inside a ZIP archive, using bounded memory.

A compressed member is not splittable, so a single task has to decompress it. That task only splits the text
into blocks at record boundaries; `birthlake.sources.archives` distributes the blocks across the cluster
for parsing.
"""

import codecs
import csv
import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv

ENCODING = "latin-1"
BLOCK_BYTES = 512 << 10

# Each record must fit in memory. A record this large indicates an unclosed quote consuming the rest of the file,
# so it is reported as corrupt instead of being truncated or buffered until the worker runs out of memory.
RECORD_BYTES = 32 << 20

# Exceptions that `zipfile` raises for corrupt, encrypted or unsupported content.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


class Block(NamedTuple):
    """A chunk of complete CSV records with their line terminators. `record_count` excludes any blank lines."""

    record_count: int
    text: bytes


class Member(NamedTuple):
    """An open CSV member. `blocks` is a single-pass iterator over the data after the header."""

    name: str
    delimiter: str
    header: list[str]
    blocks: Iterator[Block]


def open_member(
    archive: BinaryIO,
    block_bytes: int = BLOCK_BYTES,
    max_record_bytes: int = RECORD_BYTES,
) -> Member:
    """Open the archive's first `.csv` member. Header names are stripped and uppercased.

    A checksum mismatch raises when the last block is read. Reading a record over `max_record_bytes` also raises.
    """
    zip_file = zipfile.ZipFile(archive)
    entry = _find_csv_entry(zip_file)
    if entry is None:
        raise zipfile.BadZipFile("No CSV member")
    stream = zip_file.open(entry)
    buffer = stream.readline(block_bytes)
    while not re.search(rb"[\r\n]", buffer) and (
        chunk := _read_next_chunk(stream, buffer, block_bytes, max_record_bytes)
    ):
        buffer += chunk
    if not buffer:
        raise zipfile.BadZipFile("Empty CSV member")
    buffer = buffer.removeprefix(codecs.BOM_UTF8)
    first_line = re.match(rb"[^\r\n]*", buffer).group()
    delimiter = ";" if first_line.count(b";") >= first_line.count(b",") else ","

    blocks = _split_into_blocks(
        buffer, stream, delimiter, block_bytes, max_record_bytes
    )
    first_block = next(blocks, Block(0, b""))
    lines = _lines(first_block.text)
    header = [
        name.strip().upper()
        for name in next(csv.reader(lines, delimiter=delimiter), [])
    ]
    first_data_block = Block(
        first_block.record_count - bool(header), first_block.text[lines.tell() :]
    )
    non_empty_blocks = (
        block for block in chain([first_data_block], blocks) if block.record_count
    )
    return Member(entry.filename, delimiter, header, non_empty_blocks)


def parse_records(text: bytes, delimiter: str) -> list[list[str]]:
    """Parse `text` into a list of fields per record, skipping blank lines."""
    return list(filter(None, csv.reader(_lines(text), delimiter=delimiter)))


def parse_columns(
    text: bytes, delimiter: str, width: int
) -> tuple[pa.Table, dict[int, bytes]]:
    """Return an Arrow table of the records with exactly `width` fields, and the raw text of the rest by row index.

    Ten times faster than `parse_records` on a large block, but with higher fixed overhead.
    """
    ragged_rows = {}

    def handle_invalid_row(row: arrow_csv.InvalidRow) -> str:
        ragged_rows[row.number - 1] = row.text.encode(ENCODING)
        return "skip"

    column_names = list(map(str, range(width)))
    utf8 = text.decode(ENCODING).encode()
    table = arrow_csv.read_csv(
        pa.py_buffer(utf8),
        arrow_csv.ReadOptions(
            column_names=column_names, use_threads=False, block_size=len(utf8) + 1
        ),
        arrow_csv.ParseOptions(
            delimiter=delimiter,
            newlines_in_values=True,
            invalid_row_handler=handle_invalid_row,
        ),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(column_names, pa.string()), check_utf8=False
        ),
    )
    return table, ragged_rows


def find_first_corrupt_member(
    archive: BinaryIO, csv_is_sound: bool = False
) -> str | None:
    """Return the name of the first member that fails decompression or checksum validation, or None.

    Raises if the archive cannot be opened. Set `csv_is_sound` if the CSV member has already been read in full,
    to avoid decompressing it again.
    """
    zip_file = zipfile.ZipFile(archive)
    verified_entry = _find_csv_entry(zip_file) if csv_is_sound else None
    for entry in (
        entry for entry in zip_file.infolist() if entry is not verified_entry
    ):
        try:
            _drain_member(zip_file, entry)
        except CORRUPT_ARCHIVE_ERRORS:
            return entry.filename
    return None


def _find_csv_entry(zip_file: zipfile.ZipFile) -> zipfile.ZipInfo | None:
    return next(
        (
            entry
            for entry in zip_file.infolist()
            if entry.filename.lower().endswith(".csv")
        ),
        None,
    )


def _read_next_chunk(
    stream: BinaryIO, partial_record: bytes, block_bytes: int, max_record_bytes: int
) -> bytes:
    """Read more bytes for a partial record. The read size doubles, so rescanning a long record takes linear time."""
    if len(partial_record) > max_record_bytes:
        raise ValueError(
            f"A record is over {max_record_bytes} bytes long; is a quote left open?"
        )
    return stream.read(max(block_bytes, len(partial_record)))


def _lines(text: bytes) -> io.StringIO:
    """Decode `text` for `csv.reader` and raise the field size limit, whose default rejects very long values."""
    csv.field_size_limit(max(len(text), csv.field_size_limit()))
    return io.StringIO(text.decode(ENCODING), newline="")


def _drain_member(zip_file: zipfile.ZipFile, entry: zipfile.ZipInfo) -> None:
    with zip_file.open(entry) as stream:
        while stream.read(BLOCK_BYTES):
            pass


def _split_into_blocks(
    buffer: bytes,
    stream: BinaryIO,
    delimiter: str,
    block_bytes: int,
    max_record_bytes: int,
) -> Iterator[Block]:
    def make_block(text: bytes, record_ends: np.ndarray) -> Block:
        return Block(
            int(np.count_nonzero(np.diff(record_ends, prepend=-1) > 1)),
            text[: record_ends[-1] + 1],
        )

    while chunk := _read_next_chunk(stream, buffer, block_bytes, max_record_bytes):
        buffer += chunk
        if (record_ends := _find_record_ends(buffer, delimiter)).size:
            yield make_block(buffer, record_ends)
            buffer = buffer[record_ends[-1] + 1 :]
    if buffer:
        # The last record is missing its line terminator, and possibly its closing quote.
        quotes_closed = len(buffer) in _find_record_ends(buffer + b"\n", delimiter)
        buffer += b"\n" if quotes_closed else b'"\n'
        yield make_block(buffer, _find_record_ends(buffer, delimiter))


def _find_record_ends(text: bytes, delimiter: str) -> np.ndarray:
    """Return the offsets of line breaks outside quoted fields. `text` must start at a record boundary.

    An even-length run of quotes leaves the quoting state unchanged. An odd-length run after a delimiter or line break
    toggles it. An odd-length run after any other character is a closing or literal quote and resets it to unquoted.
    A line break is therefore inside a quoted field if the number of toggles since the last reset is odd.
    """
    data = np.frombuffer(text, np.uint8)
    is_line_break = (data == ord("\n")) | (data == ord("\r"))
    is_quote = data == ord('"')
    line_breaks = np.flatnonzero(is_line_break)
    run_bounds = np.flatnonzero(np.diff(is_quote, prepend=False, append=False))
    odd_run_starts = run_bounds[::2][(run_bounds[1::2] - run_bounds[::2]) & 1 == 1]
    is_toggle = np.concatenate(([True], is_line_break | (data == ord(delimiter))))[
        odd_run_starts
    ]
    resets = np.flatnonzero(np.concatenate(([True], ~is_toggle)))
    runs_before = np.searchsorted(odd_run_starts, line_breaks)
    toggles_since_reset = (
        runs_before - resets[np.searchsorted(resets, runs_before, side="right") - 1]
    )
    return line_breaks[toggles_since_reset % 2 == 0]
