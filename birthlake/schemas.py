"""Schemas and keys of the tables shared between jobs."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

_TEXT = StringType()
_SMALLINT = ShortType()
_INT = IntegerType()
_BIGINT = LongType()
_DATE = DateType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def build_string_schema(column_names: Iterable[str]) -> StructType:
    """Build a schema with a string field for each column name."""
    return StructType([StructField(name, _TEXT) for name in column_names])


# Lineage key of a raw record. Unique within a harmonization run.
RECORD_KEY = ("source_zip", "source_row_number")

# Identifies a record from a specific run. Staged rows with the same key are duplicates.
STAGED_KEY = ("run_id", *RECORD_KEY)

# Primary key of the fact table when each year has a single archive.
FACT_KEY = ("ano", "run_id", "source_row_number")

# Primary key when a year has multiple archives, since row numbers restart at 1 in each archive.
ARCHIVE_AWARE_KEY = (*FACT_KEY, "source_zip")

# Columns appended to the cleaned fields during harmonization.
DERIVED = _table(
    transform_version=_TEXT,
    run_id=_TEXT,
    year=_SMALLINT,
    source_zip=_TEXT,
    source_row_number=_BIGINT,
    codmunnasc_std=_TEXT,
    codmunres_std=_TEXT,
    codmunnasc_uf=_TEXT,
    codmunres_uf=_TEXT,
    codmunnasc_nome=_TEXT,
    codmunres_nome=_TEXT,
    codestab_std=_TEXT,
    codestab_valid=_SMALLINT,
    dtnasc_iso=_DATE,
    idademae_int=_SMALLINT,
    peso_int=_INT,
    apgar1_int=_SMALLINT,
    apgar5_int=_SMALLINT,
    consprenat_int=_SMALLINT,
    sexo_desc=_TEXT,
    racacor_desc=_TEXT,
    parto_desc=_TEXT,
    missing_count=_SMALLINT,
)

# The staging table and the fact table share this schema.
BIRTHS = _table(
    ano=_SMALLINT,
    run_id=_TEXT,
    source_row_number=_BIGINT,
    source_zip=_TEXT,
    codmunnasc_std=_TEXT,
    codmunres_std=_TEXT,
    codmunnasc_uf=_TEXT,
    codmunres_uf=_TEXT,
    codestab_std=_TEXT,
    codestab_valid=_SMALLINT,
    dtnasc_iso=_DATE,
    sexo=_TEXT,
    sexo_desc=_TEXT,
    racacor=_TEXT,
    racacor_desc=_TEXT,
    parto=_TEXT,
    parto_desc=_TEXT,
    gestacao=_TEXT,
    consultas=_TEXT,
    idademae_int=_SMALLINT,
    peso_int=_INT,
    apgar1_int=_SMALLINT,
    apgar5_int=_SMALLINT,
    consprenat_int=_SMALLINT,
    semagestac=_SMALLINT,
    missing_count=_SMALLINT,
)

QUARANTINE = StructType([*BIRTHS, StructField("failed_rules", ArrayType(_TEXT))])

MUNICIPALITY_LIST = _table(
    position=_BIGINT,
    fetch_id=_BIGINT,
    ibge7=_TEXT,
    ibge6=_TEXT,
    municipio=_TEXT,
    uf=_TEXT,
    mesorregiao=_TEXT,
    microrregiao=_TEXT,
)

DIM_MUNICIPALITY = _table(
    cod_municipio_ibge6=_TEXT,
    cod_municipio_ibge7=_TEXT,
    municipio_nome=_TEXT,
    uf=_TEXT,
    mesorregiao=_TEXT,
    microrregiao=_TEXT,
)

DIM_FACILITY = _table(cod_estabelecimento=_TEXT, cod_estabelecimento_valid=_SMALLINT)

DIM_CATEGORY = _table(variavel=_TEXT, codigo=_TEXT, rotulo=_TEXT, is_missing=_SMALLINT)

# Default values for warehouse columns omitted from an insert. All other columns default to null.
DEFAULTS = {
    "cod_estabelecimento_valid": 1,
    "is_missing": 0,
    "codestab_valid": 0,
    "missing_count": 0,
}
