"""A full set of small input tables in which nearly every row is an edge case.

All data is synthetic, including the corrupt archives and the malformed text.
"""

import gzip
import json
import math
import random
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from birthlake.registry import RAW_FIELDS
from birthlake.schemas import BIRTHS
from tests.support import archive_path, birth, month_at, make_corrupt_zip, make_zip

NOON = datetime(2025, 1, 1, 12, tzinfo=UTC)

MISSING_VALUES = [
    None,
    "",
    " ",
    "\t\xa0",
    " na ",
    "N/A",
    "null",
    "Ignorado",
    "Sem Informação",
    "sem informacao",
    ".",
]
MALFORMED_VALUES = [
    "NaN",
    "-",
    "N.A.",
    "Sem InformaÃ§Ã£o",
    'a"b',
    "a,b",
    "a\\",
    "a\r\nb",
    "a\rb",
    " x\x1f",
    "²",
    "9" * 23,
]
MUNICIPALITY_CODES = [
    "350950",
    "3509502",
    "35.095-0",
    "330455",
    "310620",
    "290000",
    "410000",
    "000000",
    "35095",
    "999999",
]
VALUES_BY_FIELD = {
    "dtnasc": [
        "29022020",
        "29/02/2020",
        "29022021",
        "1012020",
        "2020-01-15",
        "01010000",
        "01010001",
        "10101582",
    ],
    "dtnascmae": ["01011990", " 01011990"],
    "codmunnasc": MUNICIPALITY_CODES,
    "codmunres": MUNICIPALITY_CODES[:2] * 9 + MUNICIPALITY_CODES,
    "codestab": [
        "123",
        "999999",
        "0",
        "9999999",
        "12345678",
        "00000123",
        "2077485",
        "207748-5",
    ],
    "idademae": ["-25", "10", "70", "9", "71", "0" * 30 + "33"],
    "peso": ["3.250", "3250.0", "9999", "2499", "2500", "99", "100", "3250g", "٣٢٥٠"],
    "horanasc": [f"{hour:02}00" for hour in range(24)],
    "apgar1": ["09", "99", "0", "10", "1²"],
    "apgar5": ["09", "11"],
    "consprenat": ["99", "100", "7", "70000"],
    "sexo": ["1", "2"] * 6 + ["0", "9", "M", "feminino", "01"],
    "racacor": list("1234579"),
    "parto": list("1239"),
    "semagestac": [
        "036",
        "+38",
        "-1",
        "99",
        "36.5",
        "38s",
        "70000",
        "32767",
        "32768",
        "1e1",
        "3 8",
        "+",
    ],
}


def raw_files() -> dict[str, bytes]:
    header = "DTNASC;PESO;SEMAGESTAC;CODMUNRES;CODESTAB;SEXO;CONSULTAS\n"
    valid_csv = (
        header
        + "01022020;2400;36;3509502;123;M;1\n15022020;3.250;40;330455;0;2;4\n;;;;;;\n"
    )
    invalid_csv = (
        header
        + "01032020;3000;99;350950;1;1;1\n01032020;3000;38s;350950;1;1;1\n01032020;3000;38;350950;1;1;123\n"
    )
    return {
        archive_path(2020, "plain"): make_zip({"a.csv": valid_csv}),
        archive_path(2020, "copy"): make_zip({"a.csv": valid_csv}),
        archive_path(2020, ""): make_zip({"a.csv": invalid_csv}),
        archive_path(2021, "Ünï"): make_zip(
            {"readme.txt": "x", "d/X.CSV": valid_csv, "second.csv": "OTHER\n1\n"}
        ),
        archive_path(2013, "bom"): make_zip(
            {"a.csv": b'\xef\xbb\xbf"dtnasc", Peso \r\n"05052013","2,400"\r\n\r\n1\r\n'}
        ),
        archive_path(2014, "ragged"): make_zip(
            {"a.csv": ';b;A;peso;PESO\n0;1\n\n0;1;2;3;400;5\n \n""\n0;"x\ny";"q""q"'}
        ),
        archive_path(2015, "names"): make_zip(
            {"a.csv": "Year;run_id;ano;a.b;c`d;Observação;e f\n1;2;3;4;5;IGN;7\n"}
        ),
        archive_path(2016, "quotes"): make_zip(
            {"a.csv": 'A;B\n5" tall;x\n"a"b"c;"d\n\ne"\n"never closed;1\n2;3\n'}
        ),
        archive_path(2017, "header_only"): make_zip({"a.csv": "ONLY,HEADER"}),
        archive_path(2017, "blank_header"): make_zip({"a.csv": "\n1;2\n"}),
        archive_path(2017, "bom_only"): make_zip({"a.csv": b"\xef\xbb\xbf"}),
        archive_path(2018, "long_value"): make_zip(
            {"a.csv": f'CODANOMAL;PESO\n"{"Q" * 200_000}";3000\n'}
        ),
        archive_path(2019, "empty_member"): make_zip({"a.csv": "", "b.csv": valid_csv}),
        archive_path(2019, "no_csv"): make_zip({"a.csv.bak": valid_csv}),
        archive_path(2019, "no_members"): make_zip({}),
        archive_path(2019, "zero_bytes"): b"",
        archive_path(2019, "not_zip"): b"<html>503</html>",
        archive_path(2019, "cut_off"): make_zip({"a.csv": valid_csv})[:-30],
        archive_path(2022, "bad_csv"): make_corrupt_zip(
            {"ok.txt": "x", "a.csv": "GHOST\nbroken\n"}, "broken"
        ),
        archive_path(2022, "bad_note"): make_corrupt_zip(
            {"a.csv": valid_csv, "note.txt": "broken"}, "broken"
        ),
        archive_path(2012): make_zip({"a.csv": valid_csv}),
        archive_path(2024): make_zip({"a.csv": "FUTURE;" + valid_csv}),
        "data/raw/2020/births_a_csv.zip": make_zip({"a.csv": valid_csv}),
        "data/raw/2020/BIRTHS_a_csv.zip\n": make_zip({"a.csv": valid_csv}),
        "data/raw/2020/BIRTHS_a/b_csv.zip": make_zip({"a.csv": valid_csv}),
        "data/raw/2020/BIRTHS_csv.zip": make_zip({"a.csv": valid_csv}),
        "data/raw/20201/BIRTHS_a_csv.zip": make_zip({"a.csv": valid_csv}),
        "old/data/raw/2020/BIRTHS_a_csv.zip": make_zip({"a.csv": valid_csv}),
    }


def raw_births(rng: random.Random) -> list[dict]:
    def sample_value(field: str) -> str | None:
        return rng.choice(
            rng.choices(
                [
                    VALUES_BY_FIELD.get(field, ["1", "02"]),
                    MISSING_VALUES,
                    MALFORMED_VALUES,
                ],
                [12, 1, 1],
            )[0]
        )

    records = [{field: sample_value(field) for field in RAW_FIELDS} for _ in range(500)]
    null_record = dict.fromkeys(RAW_FIELDS)
    records += [{**record, "contador": "other"} for record in records[:20]]
    records += [
        null_record,
        dict.fromkeys(RAW_FIELDS, " NA "),
        {**null_record, "origem": "x"},
        {**null_record, "codcart": "x"},
    ]
    records += [{**null_record, "origem": "X"}, {**null_record, "origem": 'x",null,"'}]
    base_birth = {
        **null_record,
        "dtnasc": "07072019",
        "dtnascmae": "07071990",
        "codmunres": "350950",
        "sexo": "1",
    }
    records += [
        {**base_birth, "horanasc": f"h{i // 2}", "peso": f"p{(i + 1) // 2}"}
        for i in range(12)
    ]
    rng.shuffle(records)
    archives = [
        ("b.zip", 2013),
        ("B.zip", 2020),
        ('é, "quoted".zip', 2020),
        ("z.zip", 2024),
    ]
    return [
        {"source_zip": archive, "source_row_number": row_number, "ano": year, **record}
        for row_number, record in enumerate(records, start=1)
        for archive, year in [rng.choice(archives)]
    ]


def manifests() -> list[str]:
    def make_entry(path: str | None, url: str | None, status: str = "ok") -> dict:
        return {"year": 2020, "url": url, "saved_as": path, "status": status}

    plain_path = archive_path(2020, "plain")
    files = [
        make_entry(plain_path, "u/right"),
        make_entry(plain_path.replace("/", "\\"), "u/tied", "skip"),
        make_entry(plain_path.upper(), "u/junk", "OK"),
        make_entry(archive_path(2019, "zero_bytes"), "u/zero"),
        make_entry("never/saved.zip", "u/zero", "error_404"),
        make_entry(None, None),
        {"other": [1, {"url": "nested"}]},
        None,
    ]
    valid_json = json.dumps(
        {"source": "é", "start_year": 2013, "end_year": 2023, "files": files}
    )
    valid_manifests = [
        valid_json,
        f"\n {json.dumps({'files': files[:1] * 2})}\n",
        "{}",
        '{"files": null}',
        '{"files": []}',
    ]
    malformed_manifests = [
        valid_json[:-1],
        valid_json[:200],
        valid_json + "x",
        valid_json + valid_json,
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
        "",
        "null",
    ]
    return valid_manifests + malformed_manifests


def remote_sizes() -> list[tuple]:
    size = len(raw_files()[archive_path(2020, "plain")])
    later_time = NOON.replace(hour=13)
    invalid_probes = [
        ("u/junk", NOON, content_length)
        for content_length in (None, "", " 1", "-1", "1.0", "1\n", "1" * 19)
    ]
    size_match_probes = [
        ("u/right", NOON.replace(hour=1), "1"),
        ("u/right", NOON, f"00{size}"),
        ("u/right", later_time, "unknown"),
    ]
    return [
        *invalid_probes,
        *size_match_probes,
        ("u/tied", NOON, "9"),
        ("u/tied", NOON, "10000000000"),
        ("u/zero", NOON, "0"),
    ]


def payloads() -> list[bytes | None]:
    def make_municipality(code: int | None, name: str, state: str | None) -> dict:
        return {
            "id": code,
            "nome": name,
            "microrregiao": {
                "nome": "m",
                "mesorregiao": {"nome": "M", "UF": {"sigla": state}},
            },
        }

    municipalities = [
        make_municipality(3509502, "Old name", "RJ"),
        make_municipality(3304557, 'São "Tomé"', ""),
        make_municipality(3509502, "New name", "SP"),
        make_municipality(12345, "Short", "SP"),
        make_municipality(None, "No code", None),
        {"id": 3106200, "microrregiao": None, "extra": {}},
        {},
    ]
    valid_payload = json.dumps(municipalities).encode()
    invalid_payloads = [
        None,
        b"",
        b"[]",
        valid_payload[:-1],
        valid_payload + b"]",
        gzip.compress(valid_payload)[:-4],
        b'[{"nome": "\xe9"}]',
    ]
    return [
        json.dumps(municipalities[:2], ensure_ascii=False).encode(),
        gzip.compress(valid_payload),
        *invalid_payloads,
        json.dumps(municipalities[0]).encode(),
    ]


def municipality_cache() -> list[tuple]:
    return [
        (
            9,
            "3509502",
            "350950",
            'Campinas, "SP"\nsecond line',
            "SP",
            "Leste",
            "Centro",
        ),
        (1, "3509502", "350950", "Earlier name", "RJ", "Leste", "Centro"),
        (2, "3304557", "330455", "Filled earlier", "RJ", "Leste", "Centro"),
        (3, None, "330455", None, None, None, "x" * 121),
        (4, "310620", "310620", "", "", "Leste", None),
        (5, "2900001", "290000", "é" * 121, "ba", "é" * 120, "Centro"),
        (6, "", "", "Empty code", "SP", None, None),
        (7, None, None, "Null code", "SP", None, None),
        (8, "35095x0", "35095x", "Malformed", "SP\n", "x" * 121, "Centro"),
    ]


def make_typed_births(rng: random.Random, keys: list[tuple]) -> list[dict]:
    municipality_codes = ["350950", "330455", "310620", "290000", "410000"]
    birth_dates = [
        date(2019, 12, 31),
        date(2020, 2, 29),
        date(2021, 1, 1),
        date(2023, 12, 31),
    ]
    typical_and_edge_values = {
        "codmunnasc_std": (municipality_codes, ["", "35095x", " 350950"]),
        "codmunres_std": (municipality_codes, ["", "35095x", "350950\n"]),
        "codmunnasc_uf": (["SP"], ["sp", "SP\n"]),
        "codmunres_uf": (["SP", "RJ", "MG", "BA"], ["", "SP "]),
        "codestab_std": (
            ["0000123", "2077485", "7777777"],
            ["123", "bad", "7777778\n"],
        ),
        "dtnasc_iso": (
            birth_dates,
            [
                date(1, 1, 1),
                date(1920, 2, 1),
                date(9999, 12, 31),
                month_at(rng.randrange(99)),
            ],
        ),
        "sexo": (["1", "2"], ["0", "9", "m", "Feminino", "01", " 1"]),
        "sexo_desc": (["Masculino", "Feminino"], ["é" * 20, "x" * 21]),
        "racacor": (list("123459"), ["0", "7"]),
        "parto": (list("129"), ["3", ""]),
        "gestacao": (list("1234569"), ["7", "10"]),
        "consultas": (["1", "10"], ["100"]),
        "idademae_int": (range(10, 71), [9, 71, -3]),
        "peso_int": ([100, 2499, 2500, 3250, 9999], [99, 2**31 - 1]),
        "apgar1_int": (range(11), [11, -1]),
        "consprenat_int": ([0, 6, 7, 99], [100]),
        "semagestac": ([0, 21, 22, 27, 28, 31, 32, 36, 37, 41, 42, 60], [61, -1]),
    }

    def make_row(year: int, run_id: str, row_number: int, archive: str) -> dict:
        values = {
            name: rng.choice(rng.choices([*pools, [None]], [24, 1, 2])[0])
            for name, pools in typical_and_edge_values.items()
        }
        flags = {
            "codestab_valid": rng.choices([0, 1, 2], [5, 20, 1])[0],
            "missing_count": rng.randrange(-1, 50),
        }
        return birth(
            row_number,
            ano=year,
            run_id=run_id,
            source_zip=f"{year}/{archive}",
            **values,
            **flags,
        )

    return [make_row(*key) for key in keys]


def indicator_series(rng: random.Random) -> list[tuple]:
    def make_seasonal_series(months: range) -> list[tuple]:
        return [
            (
                month_at(index),
                round(10 + 2 * math.sin(index * math.pi / 6) + rng.gauss(0, 0.3), 4),
            )
            for index in months
        ]

    full_series = make_seasonal_series(range(132))
    series = [
        full_series,
        make_seasonal_series(range(-5, 136)),
        [
            point
            for index, point in enumerate(full_series)
            if index % 7 and index != 107
        ],
        [point for index, point in enumerate(full_series) if index % 12 != 3],
        [(month_at(index), 7.5) for index in range(80, 132)],
        [(month_at(index), 0.0 if index != 100 else 100.0) for index in range(80, 132)],
        make_seasonal_series(range(85, 126)),
        make_seasonal_series(range(84, 121)),
        make_seasonal_series(range(123, 130)),
        make_seasonal_series(range(40)),
        [*full_series, full_series[5]],
        [
            *full_series[90:],
            (full_series[95][0], None),
            (full_series[96][0], math.nan),
            (month_at(140), -math.inf),
            (None, 1.0),
            (None, 1.0),
        ],
        [
            (date(2022, 9, 15), 1.0),
            *full_series[118:122],
            (date(2023, 1, 31), 2.0),
            (date(2023, 5, 2), 3.0),
        ],
        [(date(2020, 1, 2), 1.0), (date(2020, 1, 31), 1.0)],
        [(date(2022, 12, 2), 1.0), (date(2023, 1, 31), 1.0)],
        [(date(1920, 1, 1), 9.0), *full_series[60:]],
        [(None, 1.0)],
        [(month_at(0), None)],
    ]
    return [
        (
            series_index // 2,
            ("prematuridade", "baixo_peso")[series_index % 2],
            ref_date,
            100,
            value,
        )
        for series_index, points in enumerate(series)
        for ref_date, value in points
    ]


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(7)

    def write_table(name: str, rows: list, **column_types: pa.DataType) -> None:
        records = [
            row if isinstance(row, dict) else dict(zip(column_types, row, strict=True))
            for row in rows
        ]
        rng.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(column_types)),
            output_dir / f"{name}.parquet",
        )

    string = pa.string()
    long = pa.int64()
    timestamp = pa.timestamp("us", "UTC")
    files = [(path, NOON, content) for path, content in raw_files().items()]
    write_table(
        "raw_files", files, path=string, modified_at=timestamp, content=pa.binary()
    )
    raw_field_types = dict.fromkeys(RAW_FIELDS, string)
    write_table(
        "raw_births",
        raw_births(rng),
        source_zip=string,
        source_row_number=long,
        ano=pa.int16(),
        **raw_field_types,
    )
    write_table(
        "download_manifests",
        [(f"m{n}.json", body) for n, body in enumerate(manifests())],
        manifest_path=string,
        body=string,
    )
    write_table(
        "remote_sizes",
        remote_sizes(),
        url=string,
        probed_at=timestamp,
        content_length=string,
    )
    fetches = [
        (fetch_id, NOON, body) for fetch_id, body in enumerate(payloads(), start=1)
    ]
    write_table(
        "municipality_payloads",
        fetches,
        fetch_id=long,
        fetched_at=timestamp,
        body=pa.binary(),
    )
    municipality_types = dict.fromkeys(
        ["ibge7", "ibge6", "municipio", "uf", "mesorregiao", "microrregiao"], string
    )
    write_table(
        "municipality_cache", municipality_cache(), line_no=long, **municipality_types
    )
    facilities = [("0000123", 0), ("2077485", 1), ("5555555", 1), ("bad", 2)]
    write_table(
        "facilities",
        facilities,
        cod_estabelecimento=string,
        cod_estabelecimento_valid=pa.int16(),
    )

    run_ids = ["20250101T000000Z", "20250201T000000Z", "20250301T000000Z"]
    fact_keys = [
        (year, run_id, n, "a")
        for year in (2019, 2021, 2022, 2023, 2024)
        for run_id in run_ids[:2]
        for n in range(1, 60, 2)
    ]
    staged = [
        (year, run_id, n, archive)
        for year in (2012, 2020, 2023)
        for run_id in run_ids
        for n in range(25)
        for archive in "aBé"
    ]
    staged = make_typed_births(
        rng,
        [*rng.sample(staged, 500), (2021, "a run id that is too long", 1, "x" * 261)],
    )
    birth_types = {column.name: column.type for column in to_arrow_schema(BIRTHS)}
    write_table(
        "fact_births",
        make_typed_births(rng, [*fact_keys, (2013, run_ids[0], 1, "alone")]),
        **birth_types,
    )
    write_table("staged_births", staged + staged[:40] + staged[:5], **birth_types)
    indicator_types = {
        "area_id": long,
        "indicador": string,
        "mes_ref": pa.date32(),
        "total_nascimentos": long,
        "indice_pct": pa.float64(),
    }
    write_table("indicator_series", indicator_series(rng), **indicator_types)
