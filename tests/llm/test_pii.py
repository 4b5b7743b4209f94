"""Test PII detection against reference regular expressions. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections.abc import Iterator

from pyspark.sql import functions as F

from birthlake.llm import queries
from birthlake.llm.pii import find_spans, redact
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    uses_python_workers,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan


def extract_digits(text: str) -> list[int]:
    return list(map(int, re.findall("[0-9]", text)))


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda candidate: all(int(octet) <= 255 for octet in candidate.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda candidate: 12 <= len(extract_digits(candidate)) <= 19
        and passes_luhn(extract_digits(candidate)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
    ),
}

FRAGMENTS = [
    *"a@b.c @ . . - _ + +1 ( ) 0 00 1 25 255 256 0000007 é 🙂 x ٣ 10.0.0.1 4111111111111111 555-0100".split(),
    *[" ", " ", "\n", "+44 20 7946 0000", "4111 1111-1111 1111", "version "],
]


def find_embedded_card_numbers(text: str) -> Iterator[tuple]:
    """Yield the spans of card numbers that form a single group within a run of digit groups."""
    for run in re.finditer(r"[0-9]+([ -][0-9]+)+", text):
        for group in re.compile("[0-9]+").finditer(text, *run.span()):
            issuer_prefixes = {15: ("34", "37"), 16: tuple("23456")}.get(
                len(group[0]), ()
            )
            if group[0].startswith(issuer_prefixes) and passes_luhn(
                extract_digits(group[0])
            ):
                yield group.span()


def reference_summary(doc_id: int, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_DETECTORS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    counts = [sum(span[1] == rank for span in spans) for rank in range(4)]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def evaluate_on_texts(spark, column_fn, texts: list) -> list:
    return [
        row[0]
        for row in documents(spark, texts)
        .orderBy("doc_id")
        .select(column_fn(F.col("text")))
        .collect()
    ]


def test_core_spans_match_reference_patterns(spark, typical, tmp_path):
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS[:-1] + [row["text"] for row in typical.rows("documents")]
    texts += [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(5000)
    ]
    with_conflicting_columns(documents(spark, texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.document_pii(spark, str(tmp_path))
    rows = result_df.collect()
    assert_same_rows(
        [row[:6] for row in rows], [reference_summary(*row) for row in enumerate(texts)]
    )
    for row in rows:
        pan_spans = {
            f"pan:{start}:{end}"
            for start, end in find_embedded_card_numbers(texts[row.doc_id] or "")
        }
        core_spans = ",".join(
            span for span in row.spans.split(",") if span not in pan_spans
        )
        assert hashlib.sha256(core_spans.encode()).hexdigest() == row.base_sha256
    assert not uses_python_workers(
        get_physical_plan(result_df)
    ) and "Exchange" not in get_physical_plan(result_df)


def test_embedded_card_numbers_match_reference_search(spark):
    rng = random.Random(1)
    fragments = [
        "4111111111111111",
        "4111111111111112",
        "378282246310005",
        "12",
        "é",
        "/",
        "-",
        " ",
        " ",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 20))) for _ in range(2000)]
    actual = [
        [(s.start, s.end) for s in spans if s.kind == "pan"]
        for spans in evaluate_on_texts(spark, find_spans, texts)
    ]
    assert (
        actual == [list(find_embedded_card_numbers(text)) for text in texts]
        and sum(map(len, actual)) > 100
    )


def test_redacts_cards_and_ibans_with_trailing_text(spark):
    expected = {
        "4111111111111111 12/27 123": "<PAN> 12/27 123",
        "card 4111 1111 1111 1111 12/27": "card <PAN> 12/27",
        "amex 3782 822463 10005 1234": "amex <PAN> 1234",
        "rooms 4111 1111 1111 1111 12": "rooms 4111 1111 1111 1111 12",
        "BE68 5390 0754 7034 BIC ABCDBEBB": "<IBAN> BIC ABCDBEBB",
        "ES91 2100 0418 4502 0005 1332 EUR": "<IBAN> EUR",
        "AT611904300234573201 1500 EUR": "<IBAN> 1500 EUR",
    }
    assert evaluate_on_texts(spark, redact, list(expected)) == list(expected.values())


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    expected = {
        "GB82 WEST 1234 5698 7654 32 but not GB83WEST12345698765432": [("iban", 0.8)],
        "529.982.247-25, not 529.982.247-26 or 111.111.111-11": [("cpf", 0.5)],
        "part 123-45-6789": [],
        "My SSN is 123-45-6789, not 000-45-6789": [("ssn", 0.5)],
        "ssn" + " " * 50 + "123-45-6789": [],
        "4111111111111111": [("card", 0.7)],
        "4111111111111111 (Visa)": [("card", 1.0)],
        "version 1.2.3.4": [("ip", 0.5)],
    }
    actual = evaluate_on_texts(spark, find_spans, list(expected))
    assert [[(span.kind, span.score) for span in spans] for spans in actual] == list(
        expected.values()
    )


def test_redacts_overlapping_spans_and_preserves_other_text(spark):
    expected = {
        "🙂é a@b.cc, 10.0.0.1 and +1 (555) 555-0100é": "🙂é <EMAIL>, <IP> and <PHONE>é",
        "me@10.0.0.1.example and 1.2.3.4-4111111111111111": "<EMAIL> and <IP>-<PAN>",
        "a@b.c_d@e.f": "<EMAIL><EMAIL>",
        "4111111111111112 is no card": "4111111111111112 is no card",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    assert evaluate_on_texts(spark, redact, list(expected)) == list(expected.values())
    assert evaluate_on_texts(spark, redact, []) == []


def test_long_repetitive_input_does_not_overflow_stack_or_hang(spark):
    long_prefixes = [
        fragment * 300_000 for fragment in ("a", "1", "1 ", "1.", "+1", "@", "AB12")
    ]
    texts = [f"{prefix} x@y.zz" for prefix in long_prefixes] + [
        "a@" + "b." * 300_000 + "c",
        "é a@b.cc " * 30_000,
    ]
    counts = evaluate_on_texts(
        spark, lambda text: F.regexp_count(redact(text), F.lit("<EMAIL>")), texts
    )
    assert counts == [1] * 8 + [30_000]
