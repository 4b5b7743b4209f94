"""Label mapping and domain validation for categorical variables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from birthlake.functions.text import equals_ignoring_case
from birthlake.registry import (
    CODEBOOK,
    GESTATION_BAND_STARTS,
    SEX_SPELLINGS,
    UNMAPPED_LABEL,
)


def category_label(code: Column, labels: Mapping[str, str]) -> Column:
    """Map a cleaned code to its label. Nulls are preserved, and unknown codes map to `UNMAPPED_LABEL`."""
    label_expr = F.when(code.isNull(), None)
    for known_code, label in labels.items():
        label_expr = label_expr.when(code == known_code, label)
    return label_expr.otherwise(UNMAPPED_LABEL)


def restrict_domain(code: Column, domain: Iterable[str]) -> Column:
    """Return `code` if it is in `domain`, otherwise null."""
    return F.when(code.isin(*domain), code)


def recode_sex(code: Column) -> Column:
    """Normalize a code, letter or word (case-insensitive) to a valid sex code, or null if unrecognized."""
    recoded = restrict_domain(code, CODEBOOK["sexo"])
    for sex, spellings in SEX_SPELLINGS.items():
        recoded = recoded.when(equals_ignoring_case(code, spellings), sex)
    return recoded


def gestation_band(weeks: Column) -> Column:
    """Map gestational age in weeks to its `gestacao` band code."""
    band = F.when(weeks.isNull(), None)
    for code, first_week in reversed(GESTATION_BAND_STARTS.items()):
        band = band.when(weeks >= first_week, code)
    return band.otherwise("1")
