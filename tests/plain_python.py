"""Row-by-row reference implementation of archive and JSON parsing, used to verify the Spark jobs."""

import csv
import gzip
import io
import json
import re
import zipfile
from contextlib import suppress
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from birthlake.registry import RAW_FIELDS
from tests.support import DataSet

csv.field_size_limit(1 << 30)

MISSING_MARKERS = {
    "",
    "na",
    "n/a",
    "null",
    "none",
    "ign",
    "ignorado",
    "sem informacao",
    "sem informação",
    ".",
}


@dataclass
class Archive:
    path: str
    year: int
    size: int
    opens: bool = False
    bad_member: str | None = None
    member: str | None = None
    delimiter: str | None = None
    header: list[str] = field(default_factory=list)
    records: list[dict] = field(default_factory=list)


def archives(
    dataset: DataSet, start_year: int = 0, end_year: int = 9999
) -> list[Archive]:
    """Return the archives in an inclusive year range, sorted by path. Only usable archives have `member` set."""
    archive_list = []
    for file in sorted(dataset.rows("raw_files"), key=lambda file: file["path"]):
        match = re.fullmatch(r"data/raw/([0-9]{4})/BIRTHS_[^/]*_csv\.zip", file["path"])
        if match and start_year <= int(match[1]) <= end_year:
            archive_list.append(
                Archive(file["path"], int(match[1]), len(file["content"]))
            )
            with suppress(zipfile.BadZipFile, IndexError):
                _unpack(archive_list[-1], zipfile.ZipFile(io.BytesIO(file["content"])))
    return archive_list


def _unpack(archive: Archive, zip_file: zipfile.ZipFile) -> None:
    archive.opens, archive.bad_member = True, zip_file.testzip()
    csv_name = [name for name in zip_file.namelist() if name[-4:].upper() == ".CSV"][0]
    if content := zip_file.read(csv_name):
        text = content.removeprefix(b"\xef\xbb\xbf").decode("latin-1")
        archive.member, archive.delimiter = csv_name, max(
            ";,", key=text.partition("\n")[0].count
        )
        reader = csv.reader(io.StringIO(text, newline=""), delimiter=archive.delimiter)
        columns = [name.strip().upper() for name in next(reader, [])]
        archive.header = list(filter(None, columns))
        archive.records = [
            dict(zip(columns, row + [None] * len(columns), strict=False))
            for row in reader
            if row
        ]


def header_union(archive_list: list[Archive]) -> list[str]:
    return list(
        dict.fromkeys(name for archive in archive_list for name in archive.header)
    )


def numbered_records(archive_list: list[Archive], header: list[str]) -> list[tuple]:
    return [
        (
            archive.path,
            row_number,
            archive.year,
            *[record.get(name.upper()) for name in header],
        )
        for archive in archive_list
        for row_number, record in enumerate(archive.records, start=1)
    ]


def is_missing(value: str | None) -> bool:
    return (value or "").strip().lower() in MISSING_MARKERS


def flatten_municipality_payloads(dataset: DataSet) -> list[tuple]:
    """(fetch_id, position, ibge7, ibge6, municipio, uf, mesorregiao, microrregiao) of all readable fetches."""

    def get_field(value, *path: str):
        return get_field((value or {}).get(path[0]), *path[1:]) if path else value

    rows = []
    for payload in dataset.rows("municipality_payloads"):
        body, entries = payload["body"] or b"", None
        with suppress(ValueError, EOFError):
            entries = json.loads(
                (gzip.decompress(body) if body[:2] == b"\x1f\x8b" else body).decode()
            )
        for position, entry in enumerate(
            entries if isinstance(entries, list) else [], start=1
        ):
            code = None if get_field(entry, "id") is None else str(entry["id"])
            micro = get_field(entry, "microrregiao")
            meso = get_field(micro, "mesorregiao")
            names = (
                get_field(entry, "nome"),
                get_field(meso, "UF", "sigla"),
                get_field(meso, "nome"),
                get_field(micro, "nome"),
            )
            rows.append(
                (
                    payload["fetch_id"],
                    position,
                    code,
                    code[:6] if code and code[5:] else None,
                    *names,
                )
            )
    return rows


def get_latest_snapshot(dataset: DataSet) -> list[tuple]:
    municipalities = flatten_municipality_payloads(dataset)
    latest_fetch_id = max(row[0] for row in municipalities)
    return [row for row in municipalities if row[0] == latest_fetch_id]


def build_raw_dataset(
    archive_list: list[Archive], cache_rows: list[dict], folder: Path
) -> DataSet:
    """Write `raw_births` and `municipality_cache` tables so the cleaning SQL can run on the archive records."""
    column_types = {
        "source_zip": pa.string(),
        "source_row_number": pa.int64(),
        "ano": pa.int16(),
    }
    column_types.update(dict.fromkeys(RAW_FIELDS, pa.string()))
    records = [
        dict(zip(column_types, row, strict=True))
        for row in numbered_records(archive_list, list(RAW_FIELDS))
    ]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(column_types)),
        folder / "raw_births.parquet",
    )
    pq.write_table(
        pa.Table.from_pylist(cache_rows), folder / "municipality_cache.parquet"
    )
    return DataSet(folder)
