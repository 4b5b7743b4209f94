"""Convert harmonized rows to the 26 typed staging columns that the warehouse loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from birthlake.functions.parsing import strict_cast
from birthlake.functions.text import quoted
from birthlake.schemas import BIRTHS


def select_staging_columns(harmonized_df: DataFrame) -> DataFrame:
    """Select the staging columns from a harmonized table, ignoring case. Missing columns are filled with nulls."""
    source_cols = {name.lower(): quoted(name) for name in harmonized_df.columns}
    source_cols["ano"] = source_cols.get("year")
    return harmonized_df.selectExpr(
        *[
            f"{source_cols.get(name) or 'string(NULL)'} AS {name}"
            for name in BIRTHS.names
        ]
    )


def cast_to_staging_types(staging_df: DataFrame) -> DataFrame:
    """Cast string columns to their staging types. A failed cast yields null and sets `cast_failed`."""
    cast_exprs = _build_cast_exprs(staging_df)
    cast_failed = F.lit(False)
    for name, cast_expr in cast_exprs.items():
        cast_failed |= _is_cast_failure(name, cast_expr)
    return staging_df.withColumns({**cast_exprs, "cast_failed": cast_failed})


def find_cast_failures(staging_df: DataFrame) -> DataFrame:
    """Return one row per value that `cast_to_staging_types` cannot cast, with its column name and raw value."""
    failure_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(_is_cast_failure(name, cast_expr), F.col(name)).alias("raw_value"),
        )
        for name, cast_expr in _build_cast_exprs(staging_df).items()
    ]
    candidates = F.array(*failure_structs).cast(
        "array<struct<column_name: string, raw_value: string>>"
    )
    row_number = (
        F.col("source_row_number").try_cast("bigint").alias("source_row_number")
    )
    return staging_df.select("source_zip", row_number, F.inline(candidates)).filter(
        F.col("raw_value").isNotNull()
    )


def _build_cast_exprs(staging_df: DataFrame) -> dict[str, Column]:
    string_cols = {
        name for name, data_type in staging_df.dtypes if data_type == "string"
    }
    return {
        field.name: strict_cast(F.col(field.name), field.dataType)
        for field in BIRTHS
        if field.name in string_cols and not isinstance(field.dataType, StringType)
    }


def _is_cast_failure(name: str, cast_expr: Column) -> Column:
    return F.col(name).isNotNull() & (F.col(name) != "") & cast_expr.isNull()
