"""Helpers for cleaning raw text values."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from birthlake.registry import MISSING_MARKERS

# All whitespace characters, including tabs and non-breaking spaces. Spark's `trim` removes only ASCII spaces.
WHITESPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)


def quoted(name: str) -> str:
    """Quote `name` as an identifier so that Spark treats dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def strip(value: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(value, F.lit(WHITESPACE))


def _has_digits_at_both_ends(value: Column) -> Column:
    return (
        (value >= "0")
        & (value < ":")
        & F.lit("0123456789").contains(F.substring(value, -1, 1))
    )


def is_blank(value: Column) -> Column:
    """Check whether `value` is null, empty or only whitespace."""
    return value.isNull() | (~_has_digits_at_both_ends(value) & (strip(value) == ""))


def clean_text(value: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Trim `value` and convert empty strings and missing-value `markers` (case-insensitive) to null."""
    stripped = strip(value)
    cleaned = F.when(
        (value != "") & ~equals_ignoring_case(stripped, ["", *markers]), stripped
    )
    if any(marker[:1].isdigit() for marker in markers):
        return cleaned
    # Fast path: nearly all values are numeric and skip trimming and case folding, which cost twice as much as the rest.
    return F.when(_has_digits_at_both_ends(value), value).otherwise(cleaned)


def empty_to_null(value: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(value != "", value)


def digits_only(value: Column) -> Column:
    """Keep only ASCII digits. Signs, separators and superscripts are dropped."""
    return F.regexp_replace(value, "[^0-9]+", "")


def matches_format(value: Column, pattern: str) -> Column:
    """Check whether `value` fully matches `pattern`. Unlike a `$` anchor, this rejects a trailing newline."""
    return value.rlike(rf"\A(?:{pattern})\z")


def equals_ignoring_case(value: Column, candidates: Iterable[str]) -> Column:
    """Check `value` against `candidates`, ignoring case. Avoids `upper`, whose first use stalls an executor for seconds."""
    return matches_format(value, "(?iu)" + "|".join(map(re.escape, candidates)))
