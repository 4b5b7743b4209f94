"""DuckDB reference SQL for the expected results of the cleaning queries. Time-dependent run IDs are excluded."""

from birthlake.queries.inputs_sql import (
    CLEANED_RECORDS,
    FIELDS,
    MUNICIPALITIES,
    extract_digits,
)


def _bounded_cast_sql(
    field: str, min_value: int, max_value: int, data_type: str = "SMALLINT"
) -> str:
    cast_expr = f"TRY_CAST({extract_digits(field)} AS BIGINT)"
    return f"CAST(CASE WHEN {cast_expr} BETWEEN {min_value} AND {max_value} THEN {cast_expr} END AS {data_type}) AS {field}_int"


NORMALIZE_NULLS = CLEANED_RECORDS

STANDARDIZE_CODES = f"""
SELECT source_zip, source_row_number,
       nullif(regexp_extract({extract_digits("codmunnasc")}, '^......'), '') AS codmunnasc_std,
       nullif(regexp_extract({extract_digits("codmunres")}, '^......'), '') AS codmunres_std,
       CASE WHEN length(facility) <= 7 AND TRY_CAST(facility AS INTEGER) BETWEEN 1 AND 9999998
            THEN lpad(facility, 7, '0') END AS codestab_std,
       CAST(codestab_std IS NOT NULL AS SMALLINT) AS codestab_valid
FROM (SELECT *, {extract_digits("codestab")} AS facility FROM raw_births)
"""

PARSE_MEASURES = f"""
SELECT source_zip, source_row_number,
       {_bounded_cast_sql("idademae", 10, 70)}, {_bounded_cast_sql("peso", 100, 9999, "INTEGER")},
       {_bounded_cast_sql("apgar1", 0, 10)}, {_bounded_cast_sql("apgar5", 0, 10)}, {_bounded_cast_sql("consprenat", 0, 99)}
FROM raw_births
"""

PARSE_BIRTH_DATE = f"""
SELECT source_zip, source_row_number,
       CASE WHEN length(spelled) = 8 AND NOT ends_with(spelled, '0000')
            THEN CAST(try_strptime(spelled, '%d%m%Y') AS DATE) END AS dtnasc_iso,
       CAST(date_trunc('month', dtnasc_iso) AS DATE) AS mes_ref,
       CAST(year(dtnasc_iso) AS INTEGER) AS birth_year,
       CAST(month(dtnasc_iso) AS INTEGER) AS birth_month
FROM (SELECT *, {extract_digits("dtnasc")} AS spelled FROM raw_births)
"""

CATEGORY_LABELS = f"""
SELECT source_zip, source_row_number,
       sexo,
       CASE WHEN sexo IN ('0', '9') THEN 'Ignorado' WHEN sexo = '1' THEN 'Masculino' WHEN sexo = '2' THEN 'Feminino'
            WHEN sexo IS NOT NULL THEN 'Não mapeado' END AS sexo_desc,
       racacor,
       CASE WHEN racacor = '1' THEN 'Branca' WHEN racacor = '2' THEN 'Preta' WHEN racacor = '3' THEN 'Amarela'
            WHEN racacor = '4' THEN 'Parda' WHEN racacor = '5' THEN 'Indígena' WHEN racacor = '9' THEN 'Ignorado'
            WHEN racacor IS NOT NULL THEN 'Não mapeado' END AS racacor_desc,
       parto,
       CASE WHEN parto = '1' THEN 'Vaginal' WHEN parto = '2' THEN 'Cesáreo' WHEN parto = '9' THEN 'Ignorado'
            WHEN parto IS NOT NULL THEN 'Não mapeado' END AS parto_desc
FROM ({CLEANED_RECORDS})
"""

ENRICH_GEOGRAPHY = f"""
WITH places AS ({MUNICIPALITIES})
SELECT source_zip, source_row_number,
       codmunnasc_std, nullif(born.uf, '') AS codmunnasc_uf, nullif(born.municipio_nome, '') AS codmunnasc_nome,
       codmunres_std, nullif(home.uf, '') AS codmunres_uf, nullif(home.municipio_nome, '') AS codmunres_nome
FROM ({STANDARDIZE_CODES})
LEFT JOIN places born ON born.cod_municipio_ibge6 = codmunnasc_std
LEFT JOIN places home ON home.cod_municipio_ibge6 = codmunres_std
"""

HARMONIZED_ROWS = f"""
WITH cleaned AS ({CLEANED_RECORDS})
SELECT cleaned.* EXCLUDE (source_zip, source_row_number, ano),
       '1.0.0' AS transform_version, ano AS "year", source_zip, source_row_number,
       codes.codmunnasc_std, codes.codmunres_std, codmunnasc_uf, codmunres_uf, codmunnasc_nome, codmunres_nome,
       codestab_std, codestab_valid, dtnasc_iso, idademae_int, peso_int, apgar1_int, apgar5_int, consprenat_int,
       sexo_desc, racacor_desc, parto_desc, CAST(68 - filled AS SMALLINT) AS missing_count
FROM cleaned
JOIN ({STANDARDIZE_CODES}) codes USING (source_zip, source_row_number)
JOIN ({ENRICH_GEOGRAPHY}) USING (source_zip, source_row_number)
JOIN ({PARSE_BIRTH_DATE}) USING (source_zip, source_row_number)
JOIN ({PARSE_MEASURES}) USING (source_zip, source_row_number)
JOIN ({CATEGORY_LABELS}) USING (source_zip, source_row_number)
JOIN (SELECT source_zip, source_row_number, list_count([*{FIELDS}]) AS filled FROM cleaned)
     USING (source_zip, source_row_number)
"""

_STAGING_ROWS = f"""
SELECT "year" AS ano, source_row_number, source_zip, codmunnasc_std, codmunres_std, codmunnasc_uf, codmunres_uf,
       codestab_std, codestab_valid, dtnasc_iso, sexo, sexo_desc, racacor, racacor_desc, parto, parto_desc,
       gestacao, consultas, idademae_int, peso_int, apgar1_int, apgar5_int, consprenat_int, semagestac, missing_count
FROM ({HARMONIZED_ROWS})
"""

STAGING_ROWS_AS_TEXT = f"SELECT CAST(COLUMNS(*) AS VARCHAR) FROM ({_STAGING_ROWS})"

TYPED_STAGING_ROWS = f"""
SELECT * EXCLUDE (weeks_read) REPLACE (weeks_read AS semagestac),
       semagestac IS NOT NULL AND weeks_read IS NULL AS cast_failed
FROM (
    SELECT *, TRY_CAST(regexp_extract(semagestac, '^[-+]?[0-9]+$') AS SMALLINT) AS weeks_read FROM ({_STAGING_ROWS})
)
"""
