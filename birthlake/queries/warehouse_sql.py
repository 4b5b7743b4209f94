"""DuckDB SQL reference queries for the warehouse jobs."""

from birthlake.queries.analytics_sql import EXPORT_INDICATOR_SERIES
from birthlake.queries.inputs_sql import (
    BIRTH_MONTH,
    COUNTS_AND_RATES,
    MUNICIPALITIES,
    VIOLATIONS,
    count_where,
)

_FOREIGN_KEY_REPAIRS = """
    CASE WHEN codmunnasc_std IN (SELECT ibge6 FROM municipality_cache WHERE ibge6 <> '')
         THEN codmunnasc_std END AS codmunnasc_std,
    CASE WHEN codmunres_std IN (SELECT ibge6 FROM municipality_cache WHERE ibge6 <> '')
         THEN codmunres_std END AS codmunres_std,
    CASE WHEN codestab_std IN (SELECT cod_estabelecimento FROM facilities) THEN codestab_std END AS codestab_std
"""

_RECODINGS = """
    CASE WHEN sexo IN ('0', '9') THEN sexo
         WHEN lower(sexo) IN ('1', 'm', 'masculino') THEN '1'
         WHEN lower(sexo) IN ('2', 'f', 'feminino') THEN '2' END AS sexo,
    CASE WHEN regexp_full_match(racacor, '[1-59]') THEN racacor END AS racacor,
    CASE WHEN regexp_full_match(parto, '[129]') THEN parto END AS parto,
    CASE WHEN regexp_full_match(gestacao, '[1-69]') THEN gestacao END AS gestacao
"""

_FAILED_RULE_EXPRS = ", ".join(
    f"CASE WHEN {invalid} THEN '{column}' END" for column, invalid in VIOLATIONS.items()
)

_CHECKED_ROWS = f"""
SELECT *, list_sort(list_distinct([{_FAILED_RULE_EXPRS}])) AS failed_rules
FROM (SELECT * REPLACE ({_FOREIGN_KEY_REPAIRS}, {_RECODINGS}) FROM staged_births)
"""

LOADABLE_ROWS = f"""
SELECT DISTINCT * EXCLUDE (failed_rules)
FROM ({_CHECKED_ROWS})
WHERE ano BETWEEN 2013 AND 2023 AND len(failed_rules) = 0
"""

LOADED_ROWS_BY_ORIGIN = f"""
SELECT *, false AS is_new FROM fact_births
UNION ALL BY NAME
SELECT *, true AS is_new
FROM ({LOADABLE_ROWS}) ANTI JOIN fact_births USING (ano, run_id, source_row_number)
QUALIFY source_zip = min(source_zip) OVER (PARTITION BY ano, run_id, source_row_number)
"""

BUILD_DIM_MUNICIPALITY = MUNICIPALITIES

BUILD_DIM_FACILITY = """
SELECT cod_estabelecimento, cod_estabelecimento_valid, false AS is_new FROM facilities
UNION ALL
SELECT DISTINCT codestab_std, CAST(1 AS SMALLINT), true
FROM staged_births
WHERE regexp_full_match(codestab_std, '[0-9]{7}') AND codestab_std NOT IN (SELECT cod_estabelecimento FROM facilities)
"""

BUILD_DIM_CATEGORY = """
WITH codebook (variavel, codigo, rotulo) AS (VALUES
    ('SEXO', '0', 'Ignorado'), ('SEXO', '1', 'Masculino'), ('SEXO', '2', 'Feminino'), ('SEXO', '9', 'Ignorado'),
    ('RACACOR', '1', 'Branca'), ('RACACOR', '2', 'Preta'), ('RACACOR', '3', 'Amarela'), ('RACACOR', '4', 'Parda'),
    ('RACACOR', '5', 'Indígena'), ('RACACOR', '9', 'Ignorado'),
    ('PARTO', '1', 'Vaginal'), ('PARTO', '2', 'Cesáreo'), ('PARTO', '9', 'Ignorado'),
    ('GESTACAO', '1', 'Menos de 22 semanas'), ('GESTACAO', '2', '22 a 27 semanas'),
    ('GESTACAO', '3', '28 a 31 semanas'), ('GESTACAO', '4', '32 a 36 semanas'), ('GESTACAO', '5', '37 a 41 semanas'),
    ('GESTACAO', '6', '42 semanas e mais'), ('GESTACAO', '9', 'Ignorado')
), used AS (
    UNPIVOT (SELECT sexo, racacor, parto, gestacao FROM fact_births) ON COLUMNS(*) INTO NAME field VALUE code
)
SELECT variavel, codigo, rotulo, CAST(codigo IN ('0', '9') AS SMALLINT) AS is_missing, count(code) AS nascidos
FROM codebook LEFT JOIN used ON upper(field) = variavel AND code = codigo
GROUP BY ALL
"""

CREATE_WAREHOUSE = f"""
SELECT 'dim_municipio_ibge' AS relation_name, 'table' AS kind, 6 AS column_count, count(*) AS row_count
FROM ({MUNICIPALITIES})
UNION ALL SELECT 'dim_estabelecimento', 'table', 2, count(*) FROM facilities
UNION ALL SELECT 'dim_categoria', 'table', 4, 20
UNION ALL SELECT 'stg_harmonized', 'table', 26, count(*) FROM staged_births
UNION ALL SELECT 'fato_nascimentos', 'table', 26, count(*) FROM fact_births
UNION ALL SELECT 'vw_indice_prematuridade_mensal', 'view', 6, count(DISTINCT {BIRTH_MONTH}) FROM fact_births
UNION ALL SELECT 'vw_indice_baixo_peso_mensal', 'view', 6, count(DISTINCT {BIRTH_MONTH}) FROM fact_births
"""

WRITE_PARTITIONED_FACT = """
SELECT ano, codmunres_uf, count(*) AS row_count, count(dtnasc_iso) AS dated_count,
       min(codmunres_std) AS first_municipality, max(codmunres_std) AS last_municipality,
       CAST(sum(peso_int) AS BIGINT) AS peso_sum
FROM fact_births
GROUP BY ALL
"""

REPAIR_FOREIGN_KEYS = f"""
SELECT ano, run_id, source_row_number, source_zip, codmunnasc_std, codmunres_std, codmunnasc_uf, codmunres_uf,
       codestab_std, codestab_valid
FROM (SELECT * REPLACE ({_FOREIGN_KEY_REPAIRS}) FROM staged_births)
"""

RECODE_CATEGORIES = f"""
SELECT ano, run_id, source_row_number, source_zip, sexo, sexo_desc, racacor, parto, gestacao
FROM (SELECT * REPLACE ({_RECODINGS}) FROM staged_births)
"""

LOAD_OUTCOMES = f"""
WITH records AS (
    SELECT run_id, source_zip, source_row_number, ano, count(*) AS copies, failed_rules
    FROM ({_CHECKED_ROWS})
    GROUP BY ALL
)
SELECT run_id, source_zip, source_row_number, ano, copies,
       CASE WHEN ano NOT BETWEEN 2013 AND 2023 THEN 'out_of_range'
            WHEN len(failed_rules) > 0 THEN 'quarantined'
            WHEN EXISTS (
                SELECT 1 FROM fact_births f
                WHERE f.ano = r.ano AND f.run_id = r.run_id AND f.source_row_number = r.source_row_number
            ) THEN 'already_loaded'
            WHEN EXISTS (
                SELECT 1 FROM records o
                WHERE o.ano = r.ano AND o.run_id = r.run_id AND o.source_row_number = r.source_row_number
                  AND len(o.failed_rules) = 0 AND o.source_zip < r.source_zip
            ) THEN 'key_taken'
            ELSE 'inserted' END AS outcome,
       failed_rules
FROM records r
"""

LOAD_FACT = f"SELECT * EXCLUDE (is_new) FROM ({LOADED_ROWS_BY_ORIGIN})"

LOAD_FACT_RESTART = f"""
SELECT ano, {count_where("NOT is_new")} AS rows_before, {count_where("is_new")} AS rows_inserted,
       count(*) AS rows_after, count(DISTINCT (run_id, source_row_number)) AS distinct_keys,
       CAST(sum(peso_int) AS BIGINT) AS peso_sum, CAST(0 AS BIGINT) AS inserted_by_rerun
FROM ({LOADED_ROWS_BY_ORIGIN})
GROUP BY ano
"""

RELOAD_YEAR = f"""
WITH replacement AS (
    SELECT * FROM ({LOADABLE_ROWS})
    WHERE ano = 2023 AND run_id = (SELECT max(run_id) FROM staged_births WHERE ano = 2023)
    QUALIFY source_zip = min(source_zip) OVER (PARTITION BY source_row_number)
)
SELECT * FROM fact_births WHERE ano <> 2023 OR NOT EXISTS (SELECT 1 FROM replacement)
UNION ALL BY NAME
SELECT * FROM replacement
"""

REFRESH_INDICATORS = f"""
SELECT {BIRTH_MONTH} AS mes_ref, {COUNTS_AND_RATES}, {count_where("is_new")} AS added_births,
       CASE WHEN bool_and(is_new) THEN 'new' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS change
FROM ({LOADED_ROWS_BY_ORIGIN})
WHERE dtnasc_iso IS NOT NULL
GROUP BY mes_ref
"""

EXTERNAL_WAREHOUSE_EXCHANGE = f"""
SELECT {BIRTH_MONTH} AS mes_ref, {COUNTS_AND_RATES} FROM fact_births WHERE dtnasc_iso IS NOT NULL GROUP BY mes_ref
"""

EXPORT_EXTERNAL_SERIES = f"""
SELECT 'vw_indice_' || indicador || '_mensal' AS view_name, * EXCLUDE (indicador) FROM (
    {EXPORT_INDICATOR_SERIES}
)
"""

LOAD_WAREHOUSE = f"""
WITH grown AS ({BUILD_DIM_FACILITY}), loaded AS (
    WITH facilities AS (SELECT * FROM grown) SELECT * FROM ({LOAD_FACT})
), either AS (
    SELECT ano, codmunres_uf AS uf, true AS is_staged, NULL AS flag, NULL AS visits FROM staged_births
    UNION ALL
    SELECT ano, codmunres_uf, false, cod_estabelecimento_valid, consprenat_int
    FROM loaded LEFT JOIN grown ON codestab_std = cod_estabelecimento
)
SELECT ano, uf, {count_where("is_staged")} AS staged_rows, {count_where("NOT is_staged")} AS nascidos,
       {count_where("flag = 1")} AS at_valid_facility, {count_where("visits > 6")} AS over_six_visits
FROM either
GROUP BY ALL
"""
