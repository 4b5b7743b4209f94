"""The byte layout of WARC records (ISO 28500), and opening files from inside a task."""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs

BUFFER_BYTES = 1 << 20
RECORD_END = b"\r\n\r\n"

_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")


class MalformedRecordError(ValueError):
    """The stream does not continue with a whole record."""


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """A record of the fields that are not None."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + RECORD_END
    )


def parse_header_fields(head: bytes) -> dict[str, str]:
    """The fields after the first line of a WARC or HTTP head, by lower-case name. Folded lines are joined."""
    lines = re.sub(r"\r?\n[ \t]+", " ", head.decode(errors="replace")).split("\n")[1:]
    fields = (line.partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip(" \t\r")
        for name, colon, value in fields
        if colon
    }


def split_header_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    """The fields of a message, and what follows its first blank line."""
    head, *rest = _BLANK_LINE_PATTERN.split(message, maxsplit=1)
    return parse_header_fields(head), b"".join(rest)


def stream_records(
    stream: BinaryIO,
) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """Each record's fields, and its bytes in bounded parts, which must be read before the next record."""
    while head := _read_next_header(stream):
        fields = parse_header_fields(head)
        if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
            raise MalformedRecordError("a record has no valid Content-Length")
        yield fields, _iter_record_chunks(stream, head, int(fields["content-length"]))


def _read_next_header(stream: BinaryIO) -> bytes:
    while (first := stream.readline(BUFFER_BYTES)) in (b"\r\n", b"\n"):
        continue
    if first and not first.startswith(b"WARC/"):
        raise MalformedRecordError("a record does not start with WARC/")
    head = bytearray(first)
    while head and not head.endswith((b"\n\r\n", b"\n\n")):
        line = stream.readline(BUFFER_BYTES)
        if not line:
            raise MalformedRecordError("the stream ends inside a record's head")
        head += line
    return bytes(head)


def _iter_record_chunks(stream: BinaryIO, head: bytes, length: int) -> Iterator[bytes]:
    yield head
    while length:
        part = stream.read(min(length, BUFFER_BYTES))
        if not part:
            raise MalformedRecordError("the stream ends inside a record's block")
        length -= len(part)
        yield part
    yield RECORD_END


def open_file(uri: str) -> BinaryIO:
    """A seekable file on any file system that PyArrow reaches."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


@contextmanager
def publish_file(uri: str) -> Iterator[BinaryIO]:
    """Write under a hidden name and rename when done, so that a failed or doubled task leaves no partial file."""
    file_system, path = _resolve_filesystem(uri)
    folder = path.rpartition("/")[0]
    file_system.create_dir(folder)
    draft = f"{folder}/.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(
        draft, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    file_system.move(draft, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
