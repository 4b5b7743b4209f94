"""The three dimensions of the star schema: municipality, facility and category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from birthlake.functions.text import matches_format
from birthlake.operators.ranking import get_first_per_key
from birthlake.registry import CODEBOOK, UNKNOWN_CODES
from birthlake.schemas import DIM_CATEGORY
from birthlake.sources.tables import literal_table


def build_municipality_dimension(municipalities: DataFrame) -> DataFrame:
    """Build one dimension row per six-digit municipality code, keeping the highest `position` among duplicates."""
    latest = get_first_per_key(
        municipalities.filter(F.col("ibge6") != ""), ["ibge6"], [F.desc("position")]
    )
    return latest.selectExpr(
        "ibge6 AS cod_municipio_ibge6",
        "ibge7 AS cod_municipio_ibge7",
        "municipio AS municipio_nome",
        "uf",
        "mesorregiao",
        "microrregiao",
    )


def find_new_facilities(staged: DataFrame, existing: DataFrame) -> DataFrame:
    """Return dimension rows for the well-formed facility codes in `staged` that are not in `existing`."""
    codes = staged.select(F.col("codestab_std").alias("cod_estabelecimento")).distinct()
    valid_codes = codes.filter(matches_format(F.col("cod_estabelecimento"), "[0-9]{7}"))
    # Avoid an anti join: Spark would push it below `distinct` and shuffle every birth by facility code.
    existing_codes = existing.select(
        "cod_estabelecimento", F.lit(True).alias("is_known")
    )
    new_codes = valid_codes.join(existing_codes, "cod_estabelecimento", "left").filter(
        F.col("is_known").isNull()
    )
    return new_codes.select(
        "cod_estabelecimento",
        F.lit(1).cast("smallint").alias("cod_estabelecimento_valid"),
    )


def build_category_dimension(spark: SparkSession) -> DataFrame:
    """Build the category dimension from the codebook, flagging the codes that mean "unknown"."""
    rows = [
        (variable.upper(), code, label, int(code in UNKNOWN_CODES))
        for variable, labels in CODEBOOK.items()
        for code, label in labels.items()
    ]
    return literal_table(spark, rows, DIM_CATEGORY).coalesce(1)


def count_category_usage(categories: DataFrame, births: DataFrame) -> DataFrame:
    """Add `nascidos`, the number of births with each code, to the category dimension."""
    codes = births.unpivot(
        [], [F.col(name).alias(name.upper()) for name in CODEBOOK], "variavel", "codigo"
    )
    code_counts = codes.groupBy("variavel", "codigo").agg(
        F.count("*").alias("nascidos")
    )
    return categories.join(code_counts, ["variavel", "codigo"], "left").fillna(
        {"nascidos": 0}
    )
