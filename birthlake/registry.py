"""Data dictionary for the birth registry: fields, codes, plausible ranges and indicators."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Version of the cleaning rules, recorded on every harmonized row.
TRANSFORM_VERSION = "1.0.0"

# Schemas published before this year are not comparable with later ones.
FIRST_YEAR = 2013

# Union of the fields in all schemas published from 2013 to 2023, in order of first appearance.
RAW_FIELDS = tuple("""
    contador origem codcart codmuncart numregcart dtregcart codestab codmunnasc locnasc idademae
    estcivmae escmae codocupmae qtdfilvivo qtdfilmort codmunres codpaisres gravidez parto consultas
    dtnasc horanasc sexo apgar1 apgar5 racacorn racacormae racacor peso idanomal
    codanomal dtcadastro numerolote versaosist dtrecebim dtrecorig difdata naturalmae codmunnatu codufnatu
    dtnascmae qtdgestant qtdpartnor qtdpartces idadepai dtultmenst mesprenat tpapresent sttrabpart stcesparto
    tpnascassi stdnepidem stdnnova seriescmae escmaeagr1 semagestac gestacao tpmetestim escmae2010 dtrecoriga
    consprenat tpfuncresp tpdocresp dtdeclarac tprobson paridade kotelchuck oport_dn
    """.split())

# Sentinel strings for missing values in the source data, matched case-insensitively after trimming.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "NULL",
    "NONE",
    "IGN",
    "IGNORADO",
    "SEM INFORMACAO",
    "SEM INFORMAÇÃO",
    ".",
)

# The registry's official labels for its coded variables.
CODEBOOK = {
    "sexo": {"0": "Ignorado", "1": "Masculino", "2": "Feminino", "9": "Ignorado"},
    "racacor": {
        "1": "Branca",
        "2": "Preta",
        "3": "Amarela",
        "4": "Parda",
        "5": "Indígena",
        "9": "Ignorado",
    },
    "parto": {"1": "Vaginal", "2": "Cesáreo", "9": "Ignorado"},
    "gestacao": {
        "1": "Menos de 22 semanas",
        "2": "22 a 27 semanas",
        "3": "28 a 31 semanas",
        "4": "32 a 36 semanas",
        "5": "37 a 41 semanas",
        "6": "42 semanas e mais",
        "9": "Ignorado",
    },
}
UNKNOWN_CODES = ("0", "9")
UNMAPPED_LABEL = "Não mapeado"
LABELLED_FIELDS = ("sexo", "racacor", "parto")

# Text values that some data providers use instead of the numeric sex code.
SEX_SPELLINGS = {"1": ("M", "MASCULINO"), "2": ("F", "FEMININO")}

# Inclusive lower bound, in weeks, of each gestation band after the first.
GESTATION_BAND_STARTS = {"2": 22, "3": 28, "4": 32, "5": 37, "6": 42}

# Placeholder facility codes meaning "none" or "unknown".
PLACEHOLDER_FACILITIES = ("0000000", "9999999")

# Municipality code columns: place of birth and mother's residence.
MUNICIPALITY_FIELDS = ("codmunnasc", "codmunres")


class Measure(NamedTuple):
    """The plausible range (inclusive) and Spark SQL data type of a numeric field."""

    low: int
    high: int
    data_type: str


MEASURES = {
    "idademae": Measure(10, 70, "smallint"),
    "peso": Measure(100, 9999, "int"),
    "apgar1": Measure(0, 10, "smallint"),
    "apgar5": Measure(0, 10, "smallint"),
    "consprenat": Measure(0, 99, "smallint"),
}


@dataclass(frozen=True)
class Indicator:
    """The percentage of births that meet `condition`, a SQL predicate over the fact table."""

    name: str
    condition: str
    cases_column: str

    @property
    def rate_column(self) -> str:
        return f"indice_{self.name}_pct"

    @property
    def view_name(self) -> str:
        return f"vw_indice_{self.name}_mensal"


PRETERM = Indicator("prematuridade", "semagestac < 37", "total_prematuros")
LOW_WEIGHT = Indicator("baixo_peso", "peso_int < 2500", "total_baixo_peso")
INDICATORS = (PRETERM, LOW_WEIGHT)


@dataclass(frozen=True)
class YearRange:
    """An inclusive range of archive years, with no upper bound if `end` is None."""

    start: int = FIRST_YEAR
    end: int | None = None

    def __post_init__(self) -> None:
        if self.start < FIRST_YEAR:
            raise ValueError(
                f"years before {FIRST_YEAR} are not supported, got {self.start}"
            )
        if self.end is not None and self.end < self.start:
            raise ValueError(f"the year range {self} is reversed")

    def __str__(self) -> str:
        return (
            f"{self.start} onwards" if self.end is None else f"{self.start}-{self.end}"
        )

    def includes(self, year: int) -> bool:
        """Return whether `year` is within the range."""
        return self.start <= year and (self.end is None or year <= self.end)

    def covers(self, column: str = "ano") -> Column:
        """Return a range filter on `column` that supports predicate pushdown and partition pruning."""
        year = F.col(column)
        return (
            year >= self.start
            if self.end is None
            else year.between(self.start, self.end)
        )


STUDY_YEARS = YearRange(2013, 2023)
