"""PII detection and redaction using only column expressions, so no shuffle is required.

Regular expressions find candidate spans, validators such as Luhn and mod-97 confirm them, and context words adjust
their scores. Patterns use possessive quantifiers and only start at possible match boundaries, which avoids recursion
and quadratic run time on long or repetitive input.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Context window on each side of a span, and the score boost and penalty applied for context words.
CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.3, 0.2
MIN_SCORE = 0.4

# Context words suggesting that a number is not PII.
_NEGATIVE_CONTEXT_WORDS = "build|invoice|isbn|order|serial|tracking|version"

# Countries whose IBAN ends in a full group of four, keyed by group count.
# Only the length distinguishes the last group from a following word.
_COUNTRIES_BY_IBAN_GROUPS = {
    4: "BE",
    5: "AT|BA|EE|KZ|LT|LU|MN|XK",
    6: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    7: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    8: "LC",
}
_IBAN_PATTERNS = (
    *(
        f"(?:{codes})..(?: [A-Z0-9]{{4}}){{{groups - 1}}}"
        for groups, codes in _COUNTRIES_BY_IBAN_GROUPS.items()
    ),
    "[A-Z0-9]{15,34}",
    "....(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
)

# Card numbers of the major networks, both without separators and grouped as printed on the card.
_UNGROUPED_CARD_PATTERN = "[2-6][0-9]{15}|3[47][0-9]{13}"
_GROUPED_CARD_PATTERN = (
    "[2-6][0-9]{3}(?:[ -][0-9]{4}){3}|3[47][0-9]{2}[ -][0-9]{6}[ -][0-9]{5}"
)
_CARD_CONTEXT_WORDS = "amex|card|credit|debit|mastercard|visa"

_OCTET_PATTERN = "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?"
_SPANS_SCHEMA = "array<struct<start:int, rank:int, end:int, kind:string, score:double, byte_start:int, byte_end:int>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark does not eliminate common subexpressions inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute prefix sums or maxima of a non-empty array. Doubling the stride avoids an array copy per element."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            acc, lambda x, i: F.coalesce(combine(x, F.get(acc, i - stride)), x)
        )

    return _let(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(arr)).cast("int")), arr, scan_step
        ),
    )


def _extract_digits(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("[0-9]"), 0).cast("array<int>")


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)


def _is_card(match: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        terms = F.transform(F.reverse(digits), lambda digit, i: digit * (1 + i % 2))
        return (
            _array_sum(
                F.transform(
                    terms, lambda term: F.when(term > 9, term - 9).otherwise(term)
                )
            )
            % 10
            == 0
        )

    return _let(
        _extract_digits(match),
        lambda digits: F.size(digits).between(12, 19) & passes_luhn(digits),
    )


def _is_iban(match: Column) -> Column:
    def mod97_step(remainder: Column, char: Column) -> Column:
        return (
            remainder * F.when(char > "9", 100).otherwise(10)
            + F.conv(char, 36, 10).cast("int")
        ) % 97

    chars = F.regexp_extract_all(
        F.regexp_replace(match, "^(....)(.*)", "$2$1"), F.lit("[A-Z0-9]"), 0
    )
    return F.size(chars).between(15, 34) & (
        F.aggregate(chars, F.lit(0), mod97_step) == 1
    )


def _is_cpf(match: Column) -> Column:
    def verify_digit(digits: Column, position: int) -> Column:
        weighted = F.transform(
            F.slice(digits, 1, position), lambda digit, i: digit * (position + 1 - i)
        )
        return _array_sum(weighted) * 10 % 11 % 10 == digits[position]

    return _let(
        _extract_digits(match),
        lambda d: (F.size(F.array_distinct(d)) > 1)
        & verify_digit(d, 9)
        & verify_digit(d, 10),
    )


def _adjacent_digits_pattern(pattern: str) -> str:
    """Build a regex that matches `pattern` when only a space or hyphen separates it from other digits."""
    return f"(?=[0-9])(?<![0-9])(?:(?<=[0-9][ -])(?:{pattern})(?![0-9])|(?:{pattern})(?=[ -][0-9]))"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII. Every match of `pattern` must contain a character in the class `needs`."""

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    supporting_words: str
    needs: str = "0-9"


# These four score above MIN_SCORE regardless of context.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
        0.9,
        "contact|e-?mail|mailto|write",
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda match: match.rlike(rf"\A{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}\z"),
        0.7,
        "address|client|host|ip|server",
    ),
    Recognizer("card", "[0-9](?:[ -]?[0-9])++", _is_card, 0.7, _CARD_CONTEXT_WORDS),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: F.size(_extract_digits(match)).between(9, 15),
        0.7,
        "call|fax|mobile|phone|tel|whatsapp",
    ),
)

# Adds bank accounts, Brazilian taxpayer numbers and US social security numbers. SSNs have no checksum and need context.
RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9]{{2}})\b(?:{'|'.join(_IBAN_PATTERNS)})\b",
        _is_iban,
        0.8,
        "account|bank|iban",
    ),
    Recognizer(
        "cpf",
        r"\b[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}\b",
        _is_cpf,
        0.5,
        "cpf|taxpayer",
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda match: ~match.rlike("^(000|666|9)|-00-|0000$"),
        0.2,
        "social security|ssn",
    ),
    # A primary account number (PAN) next to an expiry date or security code, where the combined digits fail `card`
    # validation. The grouped format requires context because one in ten lists of years also passes the checksum.
    Recognizer(
        "pan",
        _adjacent_digits_pattern(_UNGROUPED_CARD_PATTERN),
        _is_card,
        0.5,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "pan",
        _adjacent_digits_pattern(_GROUPED_CARD_PATTERN),
        _is_card,
        0.2,
        _CARD_CONTEXT_WORDS,
    ),
)


def find_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return all PII spans in `text` that score at least `min_score`, sorted by `start`, then recognizer `rank`.

    Each span has a `kind`, a `score` from 0 to 1, code point offsets `start` and `end` (zero-based, end exclusive),
    and UTF-8 offsets `byte_start` and `byte_end`. Matches of one kind are leftmost and non-overlapping, and a match
    that fails validation is not retried on a shorter substring. Spans of different kinds may overlap. Null or empty
    text yields an empty array.
    """
    candidates = F.transform(
        F.array(
            *[_find_candidate_matches(text, recognizer) for recognizer in recognizers]
        ),
        _matches_to_spans,
    )
    accepted = F.sort_array(
        F.filter(F.flatten(candidates), lambda span: span["score"] >= min_score)
    )
    prefilter_chars = "".join(sorted({recognizer.needs for recognizer in recognizers}))
    return F.when(text.rlike(f"[{prefilter_chars}]"), accepted).otherwise(
        F.array().cast(_SPANS_SCHEMA)
    )


def redact(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Replace each PII span with a mask such as `<EMAIL>`. Overlapping spans are merged under the first span's mask.

    Text without spans, including null, is returned unchanged.
    """

    def apply_masks(spans: Column, raw: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            prefix = F.substr(raw, prev_end + 1, span["byte_start"] - prev_end).cast(
                "string"
            )
            # Avoid `upper`: its first call stalls each executor for seconds while it loads the Unicode case tables.
            label = F.translate(
                span["kind"], string.ascii_lowercase, string.ascii_uppercase
            )
            return F.when(
                span["byte_start"] >= prev_end,
                F.concat(prefix, F.lit("<"), label, F.lit(">")),
            )

        return F.concat_ws(
            "",
            F.transform(spans, build_segment),
            F.substr(raw, F.array_max(max_ends) + 1).cast("string"),
        )

    def redact_spans(spans: Column) -> Column:
        max_ends = _prefix_scan(spans["byte_end"], F.greatest)
        redacted = _let(
            text.cast("binary"),
            lambda raw: _let(max_ends, lambda ends: apply_masks(spans, raw, ends)),
        )
        return F.when(F.size(spans) == 0, text).otherwise(redacted)

    return _let(find_spans(text, recognizers, min_score), redact_spans)


def _find_candidate_matches(text: Column, recognizer: Recognizer) -> Column:
    """Return a struct of a recognizer's `matches`, the `gaps` around them and their `scores`, or null if none match.

    Matches that fail validation have a null score.
    """

    def score_all(matches: Column, gaps: Column) -> Column:
        def score_if_valid(match: Column, i: Column) -> Column:
            context = F.right(gaps[i], F.lit(CONTEXT_CHARS)), F.left(
                gaps[i + 1], F.lit(CONTEXT_CHARS)
            )
            return F.when(
                recognizer.confirm(match),
                _score_match(recognizer, F.concat_ws(" ", *context)),
            )

        kind = F.lit(recognizer.kind)
        scores = F.transform(matches, score_if_valid)
        return F.struct(
            kind.alias("kind"),
            matches.alias("matches"),
            gaps.alias("gaps"),
            scores.alias("scores"),
        )

    def score_if_nonempty(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            _let(
                F.split(text, recognizer.pattern), lambda gaps: score_all(matches, gaps)
            ),
        )

    return _let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), score_if_nonempty
    )


def _matches_to_spans(proposed: Column, rank: Column) -> Column:
    """Convert one recognizer's candidate matches to spans. Offsets are cumulative sums of gap and match lengths."""
    kind, matches, gaps, scores = (
        proposed[name] for name in ("kind", "matches", "gaps", "scores")
    )

    def get_ends(length_fn: Callable[[Column], Column]) -> Column:
        return _prefix_scan(
            F.transform(
                matches, lambda match, i: length_fn(gaps[i]) + length_fn(match)
            ),
            add,
        )

    def build_span(end: Column, i: Column) -> Column:
        start = end[0] - F.length(matches[i])
        byte_start = end[1] - F.octet_length(matches[i])
        return F.struct(start, rank, end[0], kind, scores[i], byte_start, end[1])

    end_offsets = F.zip_with(
        get_ends(F.length),
        get_ends(F.octet_length),
        lambda chars, octets: F.array(chars, octets),
    )
    return F.when(
        proposed.isNotNull(), F.transform(end_offsets, build_span).cast(_SPANS_SCHEMA)
    ).otherwise(F.array().cast(_SPANS_SCHEMA))


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    def contains_any(words: str) -> Column:
        return context.rlike(rf"(?i)\b(?:{words})\b").cast("int")

    adjustment = SUPPORT * contains_any(
        recognizer.supporting_words
    ) - DOUBT * contains_any(_NEGATIVE_CONTEXT_WORDS)
    return F.round(F.least(recognizer.score + adjustment, F.lit(1.0)), 2)
