"""The warehouse's constraints. Parquet enforces none, so they are checked as jobs before a write."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from birthlake.operators.lookup import Lookup
from birthlake.operators.tally import aggregate_to_rows
from birthlake.registry import (
    CODEBOOK,
    FIRST_YEAR,
    LABELLED_FIELDS,
    MEASURES,
    MUNICIPALITY_FIELDS,
)


class Rule(NamedTuple):
    """A SQL `predicate` that `column` must satisfy. As with a CHECK constraint, a null outcome passes."""

    column: str
    problem: str
    predicate: str

    def is_broken(self) -> Column:
        """True on the rows that break the rule, and never null."""
        return F.expr(f"({self.predicate}) IS FALSE")


def required(column: str) -> Rule:
    """The column is not null."""
    return Rule(column, "null", f"{column} IS NOT NULL")


def in_range(column: str, low: int, high: int | None = None) -> Rule:
    """The column lies within inclusive bounds."""
    return Rule(
        column,
        "range",
        f"{column} >= {low}" + ("" if high is None else f" AND {column} <= {high}"),
    )


def in_domain(column: str, values: Iterable[str | int]) -> Rule:
    """The column holds one of `values`."""
    return Rule(column, "domain", f"{column} IN ({', '.join(map(repr, values))})")


def has_format(column: str, pattern: str) -> Rule:
    """The column's whole, untrimmed value matches `pattern`."""
    return Rule(column, "format", rf"{column} RLIKE r'\A{pattern}\z'")


def max_length(column: str, characters: int) -> Rule:
    """The column has at most so many characters."""
    return Rule(column, "length", f"length({column}) <= {characters}")


FACT_CHECKS = (
    in_range("ano", FIRST_YEAR, 2100),
    max_length("run_id", 16),
    in_range("source_row_number", 1),
    max_length("source_zip", 260),
    *(has_format(f"{role}_std", "[0-9]{6}") for role in MUNICIPALITY_FIELDS),
    *(has_format(f"{role}_uf", "[A-Z]{2}") for role in MUNICIPALITY_FIELDS),
    has_format("codestab_std", "[0-9]{7}"),
    in_domain("codestab_valid", (0, 1)),
    *(in_domain(variable, codes) for variable, codes in CODEBOOK.items()),
    *(max_length(f"{variable}_desc", 20) for variable in LABELLED_FIELDS),
    max_length("consultas", 2),
    *(
        in_range(f"{name}_int", measure.low, measure.high)
        for name, measure in MEASURES.items()
    ),
    in_range("semagestac", 0, 60),
    in_range("missing_count", 0),
)

FACT_RULES = (
    *map(
        required,
        (
            "ano",
            "run_id",
            "source_row_number",
            "source_zip",
            "codestab_valid",
            "missing_count",
        ),
    ),
    *FACT_CHECKS,
)

MUNICIPALITY_RULES = (
    has_format("cod_municipio_ibge6", "[0-9]{6}"),
    has_format("cod_municipio_ibge7", "[0-9]{7}"),
    has_format("uf", "[A-Z]{2}"),
    *map(required, ("municipio_nome", "uf")),
    *(
        max_length(name, 120)
        for name in ("municipio_nome", "mesorregiao", "microrregiao")
    ),
)

FACILITY_RULES = (
    has_format("cod_estabelecimento", "[0-9]{7}"),
    required("cod_estabelecimento_valid"),
    in_domain("cod_estabelecimento_valid", (0, 1)),
)

CATEGORY_RULES = (
    max_length("variavel", 40),
    max_length("codigo", 10),
    max_length("rotulo", 120),
    *map(required, ("rotulo", "is_missing")),
    in_domain("is_missing", (0, 1)),
)


def violates_any(rules: Sequence[Rule]) -> Column:
    """Whether a row breaks at least one rule; never null."""
    return F.expr(" OR ".join(f"({rule.predicate}) IS FALSE" for rule in rules))


def failed_rules(rules: Sequence[Rule]) -> Column:
    """The sorted names of the columns whose rules a row breaks."""
    names = ", ".join(
        f"if(({rule.predicate}) IS FALSE, '{rule.column}', '')"
        for rule in sorted(rules)
    )
    return F.array_distinct(F.array_remove(F.expr(f"array({names})"), ""))


def count_violations(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule with the number of rows that break it."""
    total = F.count("*")
    lines = [
        {
            "rule_name": rule.column,
            "violations": F.count_if(rule.is_broken()),
            "rows_checked": total,
        }
        for rule in rules
    ]
    return aggregate_to_rows(rows, lines)


def list_violations(
    rows: DataFrame, rules: Sequence[Rule], *identity: Column
) -> DataFrame:
    """One row per row and rule that it breaks: the `identity` columns, `column_name` and `problem`."""

    def finding(rule: Rule) -> Column:
        described = F.struct(
            F.lit(rule.column).alias("column_name"),
            F.lit(rule.problem).alias("problem"),
        )
        return F.when(rule.is_broken(), described)

    return rows.filter(violates_any(rules)).select(
        *identity, F.inline(F.array_compact(F.array(*map(finding, rules))))
    )


def find_key_violations(
    rows: DataFrame, key: Sequence[str], *details: Column, copies: Column | int = 1
) -> DataFrame:
    """The keys that repeat or have a null part, with their `row_count` and the aggregates in `details`.

    For rows that were counted beforehand, `copies` says how many each stands for.
    """
    keys = rows.groupBy(*key).agg(F.sum(F.lit(copies)).alias("row_count"), *details)
    return keys.filter(
        " OR ".join(["row_count > 1", *(f"{name} IS NULL" for name in key)])
    )


def find_orphan_codes(rows: DataFrame, foreign_keys: Mapping[str, Lookup]) -> DataFrame:
    """The codes that their dimension lacks, per column, with how often and in which years they occur."""
    codes = rows.unpivot("ano", list(foreign_keys), "column_name", "code").filter(
        F.col("code").isNotNull()
    )
    usage = codes.groupBy("column_name", "code").agg(
        F.count("*").alias("row_count"),
        F.min("ano").alias("first_year"),
        F.max("ano").alias("last_year"),
    )

    def drop_known(remaining: DataFrame, column: str) -> DataFrame:
        dimension = foreign_keys[column]
        found = dimension.attach(remaining, "code", _known=dimension.key[0])
        return found.filter(
            (F.col("column_name") != column) | F.col("_known").isNull()
        ).drop("_known")

    return reduce(drop_known, foreign_keys, usage)
