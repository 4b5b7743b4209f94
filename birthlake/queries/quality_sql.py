"""DuckDB SQL reference queries for the audits and data quality reports."""

from birthlake.queries.cleaning_sql import HARMONIZED_ROWS
from birthlake.queries.inputs_sql import (
    CLEANED_RECORDS,
    FIELDS,
    MISSING_MARKERS_SQL,
    MUNICIPALITIES,
    VIOLATIONS,
    WHITESPACE_PATTERN,
    count_where,
    percent,
)

_PARSED_COLUMNS = {
    "dtnasc": "dtnasc_iso",
    "idademae": "idademae_int",
    "peso": "peso_int",
    "apgar1": "apgar1_int",
    "apgar5": "apgar5_int",
    "consprenat": "consprenat_int",
}
_CODE_FIELDS = ("codmunnasc", "codmunres", "codestab")
_CATEGORY_FIELDS = ("sexo", "racacor", "parto")
_KEY_FIELDS = ", ".join([*_PARSED_COLUMNS, *_CODE_FIELDS, *_CATEGORY_FIELDS])

MANIFEST_SCAN = """
WITH documents AS (
    SELECT manifest_path, CAST(CASE WHEN json_valid(body) THEN body END AS JSON) AS manifest FROM download_manifests
), entries AS (
    SELECT manifest_path, manifest, unnest(listed) AS entry, generate_subscripts(listed, 1) AS entry_no
    FROM (SELECT *, json_extract(manifest, '$.files[*]') AS listed FROM documents)
)
SELECT manifest_path, CAST(entry_no AS INTEGER) AS entry_no, manifest ->> 'source' AS source,
       TRY_CAST(manifest ->> 'start_year' AS INTEGER) AS start_year,
       TRY_CAST(manifest ->> 'end_year' AS INTEGER) AS end_year,
       TRY_CAST(entry ->> 'year' AS INTEGER) AS "year",
       entry ->> 'url' AS url, entry ->> 'saved_as' AS saved_as, entry ->> 'status' AS status
FROM entries
"""

MANIFEST_AUDIT = rf"""
WITH answers AS (
    SELECT url, first(bytes ORDER BY probed_at DESC, bytes DESC) AS remote_content_length
    FROM (SELECT *, TRY_CAST(content_length AS BIGINT) AS bytes FROM remote_sizes)
    WHERE regexp_full_match(content_length, '[0-9]{{1,18}}')
    GROUP BY url
)
SELECT manifest_path, entry_no, "year", status AS status_manifest, url, saved_as, path IS NOT NULL AS exists_local,
       coalesce(octet_length(content), 0) AS size_bytes_local, remote_content_length,
       coalesce(octet_length(content), -1) = remote_content_length AS size_match_remote
FROM ({MANIFEST_SCAN})
LEFT JOIN raw_files ON path = replace(saved_as, '\', '/')
LEFT JOIN answers USING (url)
"""

_DOWNLOAD_COUNTS = f"""
    count(*) AS total_manifest_files,
    {count_where("status_manifest IN ('ok', 'skip')")} AS ok_or_skip_files,
    {count_where("NOT exists_local")} AS missing_local_files,
    {count_where("exists_local AND size_bytes_local = 0")} AS zero_size_local_files,
    count(remote_content_length) AS remote_size_checked_count,
    {count_where("NOT size_match_remote")} AS remote_size_mismatch_count
"""

MANIFEST_SUMMARY = f"SELECT manifest_path, {_DOWNLOAD_COUNTS} FROM ({MANIFEST_AUDIT}) GROUP BY manifest_path"

DOWNLOAD_TOTALS = f"SELECT {_DOWNLOAD_COUNTS} FROM ({MANIFEST_AUDIT})"

MISSING_PROFILE = f"""
WITH raw AS (
    SELECT coalesce(COLUMNS(*), '') FROM (SELECT {_KEY_FIELDS} FROM raw_births)
), harmonized AS (
    SELECT coalesce(CAST(COLUMNS(*) AS VARCHAR), '')
    FROM (SELECT {_KEY_FIELDS}, {", ".join(_PARSED_COLUMNS.values())} FROM ({HARMONIZED_ROWS}))
), cells AS (
    SELECT 'raw' AS layer, * FROM (UNPIVOT raw ON COLUMNS(*) INTO NAME field VALUE cell)
    UNION ALL SELECT 'harmonized', * FROM (UNPIVOT harmonized ON COLUMNS(*) INTO NAME field VALUE cell)
)
SELECT layer, field, count(*) AS rows_total, {count_where("stripped = ''")} AS empty_count,
       {count_where("upper(stripped) IN " + MISSING_MARKERS_SQL)} AS missing_marker
FROM (SELECT *, regexp_replace(cell, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g') AS stripped FROM cells)
GROUP BY ALL
"""

MISSING_BEFORE_AFTER = f"WITH harmonized AS ({HARMONIZED_ROWS})" + " UNION ALL ".join(
    f"""
    SELECT '{field}' AS field, '{treated}' AS treated_field, count(*) - count({field}) AS missing_before,
           count(*) - count({treated}) AS missing_after, count({field}) - count({treated}) AS delta_after_minus_before
    FROM harmonized
    """ for field, treated in _PARSED_COLUMNS.items()
)

_REJECTION_CONDITIONS = {
    **{field: f"{treated} IS NULL" for field, treated in _PARSED_COLUMNS.items()},
    **{field: f"{field}_std IS NULL" for field in _CODE_FIELDS},
    **{field: f"{field}_desc = 'Não mapeado'" for field in _CATEGORY_FIELDS},
}

REJECTED_VALUES = f"WITH harmonized AS ({HARMONIZED_ROWS})" + " UNION ALL ".join(f"""
    SELECT '{field}' AS field, {field} AS raw_value, count(*) AS row_count,
           min("year") AS first_year, max("year") AS last_year
    FROM harmonized WHERE {field} IS NOT NULL AND {is_rejected}
    GROUP BY {field}
    """ for field, is_rejected in _REJECTION_CONDITIONS.items())

_CLEANED_CELLS = (
    f"UNPIVOT ({CLEANED_RECORDS}) ON {FIELDS} INTO NAME field VALUE raw_value"
)

EXACT_DISTINCT_VALUES = f"""
SELECT ano, field, count(*) AS filled_count, count(DISTINCT raw_value) AS distinct_count
FROM ({_CLEANED_CELLS})
GROUP BY ALL
"""

EXACT_VALUE_COUNTS = f"SELECT field, raw_value, count(*) AS row_count FROM ({_CLEANED_CELLS}) GROUP BY ALL"

DUPLICATE_RECORDS = f"""
WITH records AS (
    SELECT source_zip, source_row_number, [*COLUMNS(* EXCLUDE (source_zip, source_row_number, ano, contador))] AS fields
    FROM ({CLEANED_RECORDS})
)
SELECT source_zip, source_row_number, count(*) OVER (PARTITION BY fields) AS group_size,
       first_value(source_zip) OVER copies AS first_zip, first_value(source_row_number) OVER copies AS first_row_number,
       row_number() OVER copies = 1 AS is_first
FROM records
WINDOW copies AS (PARTITION BY fields ORDER BY source_zip, source_row_number)
QUALIFY group_size > 1
"""

DUPLICATE_CLUSTERS = f"""
WITH RECURSIVE records AS (
    SELECT row_number() OVER (ORDER BY source_zip, source_row_number) AS id, source_zip, source_row_number,
           dtnasc, dtnascmae, codmunres, sexo, horanasc, peso
    FROM ({CLEANED_RECORDS})
), links AS (
    SELECT a.id AS one, b.id AS other
    FROM records a JOIN records b USING (dtnasc, dtnascmae, codmunres, sexo)
    WHERE a.horanasc = b.horanasc OR a.peso = b.peso
), reachable AS (
    SELECT id, id AS member FROM records
    UNION SELECT id, other FROM reachable JOIN links ON one = member
), clusters AS (
    SELECT id, min(member) AS first_id, count(*) AS cluster_size FROM reachable GROUP BY id
)
SELECT own.source_zip, own.source_row_number, head.source_zip AS first_zip,
       head.source_row_number AS first_row_number, cluster_size
FROM clusters JOIN records own ON own.id = clusters.id JOIN records head ON head.id = first_id
"""

CHECK_CONSTRAINTS = " UNION ALL ".join(
    f"SELECT '{column}' AS rule_name, {count_where(invalid)} AS violations, count(*) AS rows_checked FROM staged_births"
    for column, invalid in VIOLATIONS.items()
)

CHECK_DIMENSIONS = f"""
WITH municipality AS (SELECT *, cod_municipio_ibge6 AS code FROM ({MUNICIPALITIES})),
     facility AS (SELECT *, cod_estabelecimento AS code FROM facilities)
""" + " UNION ALL ".join(
    f"SELECT '{table}' AS dimension, code, '{column}' AS column_name, '{problem}' AS problem FROM {table} WHERE {cond}"
    for table, column, problem, cond in [
        (
            "municipality",
            "cod_municipio_ibge6",
            "format",
            "NOT regexp_full_match(code, '[0-9]{6}')",
        ),
        (
            "municipality",
            "cod_municipio_ibge7",
            "format",
            "NOT regexp_full_match(cod_municipio_ibge7, '[0-9]{7}')",
        ),
        ("municipality", "municipio_nome", "null", "municipio_nome IS NULL"),
        ("municipality", "municipio_nome", "length", "length(municipio_nome) > 120"),
        ("municipality", "uf", "null", "uf IS NULL"),
        ("municipality", "uf", "format", "NOT regexp_full_match(uf, '[A-Z]{2}')"),
        ("municipality", "mesorregiao", "length", "length(mesorregiao) > 120"),
        ("municipality", "microrregiao", "length", "length(microrregiao) > 120"),
        (
            "facility",
            "cod_estabelecimento",
            "format",
            "NOT regexp_full_match(code, '[0-9]{7}')",
        ),
        (
            "facility",
            "cod_estabelecimento_valid",
            "domain",
            "cod_estabelecimento_valid NOT IN (0, 1)",
        ),
    ]
)

CHECK_PRIMARY_KEY = """
SELECT ano, run_id, source_row_number, count(archive) AS staged_rows, count(DISTINCT archive) AS staged_archives,
       count(*) - count(archive) AS fact_rows
FROM (
    SELECT ano, run_id, source_row_number, source_zip AS archive FROM staged_births
    UNION ALL SELECT ano, run_id, source_row_number, NULL FROM fact_births
)
GROUP BY ALL
HAVING count(*) > 1
"""

_ORPHAN_CONDITIONS = {
    column: f"{column} IS NOT NULL AND {column} NOT IN ({dimension_keys_sql})"
    for column, dimension_keys_sql in [
        ("codmunnasc_std", "SELECT ibge6 FROM municipality_cache WHERE ibge6 <> ''"),
        ("codmunres_std", "SELECT ibge6 FROM municipality_cache WHERE ibge6 <> ''"),
        ("codestab_std", "SELECT cod_estabelecimento FROM facilities"),
    ]
}

CHECK_FOREIGN_KEYS = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, {column} AS code, count(*) AS row_count,
           min(ano) AS first_year, max(ano) AS last_year
    FROM staged_births WHERE {is_orphan}
    GROUP BY {column}
    """ for column, is_orphan in _ORPHAN_CONDITIONS.items())

_VIOLATION_TYPES = {
    **dict.fromkeys(VIOLATIONS, "range"),
    **dict.fromkeys(
        [
            "codmunnasc_std",
            "codmunres_std",
            "codmunnasc_uf",
            "codmunres_uf",
            "codestab_std",
        ],
        "format",
    ),
    **dict.fromkeys(
        ["codestab_valid", "sexo", "racacor", "parto", "gestacao"], "domain"
    ),
    **dict.fromkeys(
        [
            "run_id",
            "source_zip",
            "sexo_desc",
            "racacor_desc",
            "parto_desc",
            "consultas",
        ],
        "length",
    ),
}

_FACT_VIOLATIONS = " UNION ALL ".join(
    f"SELECT 'fato_nascimentos', '{column}', '{problem}' FROM fact_births WHERE {cond}"
    for column, problem, cond in [
        *(
            (column, _VIOLATION_TYPES[column], invalid)
            for column, invalid in VIOLATIONS.items()
        ),
        *(
            (column, "orphan", is_orphan)
            for column, is_orphan in _ORPHAN_CONDITIONS.items()
        ),
    ]
)

# The input tables have unique keys and no nulls in required columns, so uniqueness and NOT NULL checks are omitted.
CHECK_WAREHOUSE = f"""
SELECT table_name, column_name, problem, count(*) AS row_count
FROM (
    SELECT if(dimension = 'facility', 'dim_estabelecimento', 'dim_municipio_ibge') AS table_name, column_name, problem
    FROM ({CHECK_DIMENSIONS})
    UNION ALL {_FACT_VIOLATIONS}
)
GROUP BY ALL
"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN earlier.{column} IS DISTINCT FROM later.{column} THEN '{column}' END"
    for column in [*VIOLATIONS, "dtnasc_iso"]
    if column != "run_id"
)

COMPARE_RUNS = f"""
WITH records AS (
    SELECT DISTINCT *, dense_rank() OVER (PARTITION BY source_zip ORDER BY run_id DESC) AS recency FROM staged_births
), runs AS (
    SELECT source_zip, min(run_id) AS old_run_id, max(run_id) AS new_run_id
    FROM records WHERE recency <= 2
    GROUP BY source_zip HAVING max(recency) = 2
), matched AS (
    SELECT source_zip, source_row_number, list_sort(list_distinct([{_CHANGED_COLUMNS}])) AS differing,
           CASE WHEN earlier.run_id IS NULL THEN 'added' WHEN later.run_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change
    FROM (SELECT * FROM records WHERE recency = 2) earlier
    FULL JOIN (SELECT * FROM records WHERE recency = 1) later USING (source_zip, source_row_number)
)
SELECT source_zip, source_row_number, old_run_id, new_run_id, change,
       CASE WHEN change = 'changed' THEN differing ELSE [] END AS changed_columns
FROM matched JOIN runs USING (source_zip)
WHERE len(differing) > 0
"""

_UNKNOWN_CODE_CONDITIONS = {
    "codmunnasc_std": "false",
    "codestab_std": "false",
    "sexo": "sexo IN ('0', '9')",
    "racacor": "racacor = '9'",
    "parto": "parto = '9'",
    "gestacao": "gestacao = '9'",
    "semagestac": "false",
    **dict.fromkeys(_PARSED_COLUMNS.values(), "false"),
}

COMPLETENESS_BY_STATE = " UNION ALL ".join(f"""
    SELECT ano, codmunres_uf, '{field}' AS field, count(*) AS nascidos, count(*) - count({field}) AS null_count,
           {count_where(is_unknown)} AS ignored_count, {percent(f"count({field}) - ignored_count")} AS complete_pct
    FROM fact_births
    GROUP BY ano, codmunres_uf
    """ for field, is_unknown in _UNKNOWN_CODE_CONDITIONS.items())

CONSISTENCY_CHECKS = " UNION ALL ".join(
    f"""
    SELECT ano, '{rule}' AS rule_name, {count_where(precondition)} AS tested,
           {count_where(f"{precondition} AND ({invalid})")} AS failed
    FROM fact_births
    GROUP BY ano
    """
    for rule, precondition, invalid in [
        ("birth_year", "dtnasc_iso IS NOT NULL", "year(dtnasc_iso) <> ano"),
        (
            "gestation_band",
            "semagestac IS NOT NULL AND regexp_full_match(gestacao, '[1-6]')",
            """NOT CASE gestacao WHEN '1' THEN semagestac < 22 WHEN '2' THEN semagestac BETWEEN 22 AND 27
                WHEN '3' THEN semagestac BETWEEN 28 AND 31 WHEN '4' THEN semagestac BETWEEN 32 AND 36
                WHEN '5' THEN semagestac BETWEEN 37 AND 41 ELSE semagestac >= 42 END""",
        ),
        (
            "sex_label",
            "sexo IN ('1', '2')",
            "sexo_desc IS DISTINCT FROM if(sexo = '1', 'Masculino', 'Feminino')",
        ),
        (
            "facility_flag",
            "true",
            "if(codestab_std IS NULL, codestab_valid = 1, codestab_valid <> 1)",
        ),
    ]
)

FIELD_DRIFT_BY_YEAR = f"""
WITH shares AS (
    SELECT field, ano, value, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY field, ano) AS share
    FROM ({CLEANED_RECORDS}) UNPIVOT INCLUDE NULLS (value FOR field IN ({FIELDS}))
    GROUP BY field, ano, value
), steps AS (
    SELECT ano, lag(ano) OVER (ORDER BY ano) AS previous_ano FROM raw_births GROUP BY ano
), earlier AS (
    SELECT field, steps.ano, value, share FROM shares JOIN steps ON shares.ano = steps.previous_ano
), paired AS (
    SELECT coalesce(s.field, e.field) AS field, coalesce(s.ano, e.ano) AS ano, n,
           s.value IS NOT NULL AND e.share IS NULL AS is_new, e.value IS NOT NULL AND s.share IS NULL AS is_lost,
           abs(coalesce(s.share, 0) - coalesce(e.share, 0)) AS gap
    FROM shares s FULL JOIN earlier e ON s.field = e.field AND s.ano = e.ano AND s.value IS NOT DISTINCT FROM e.value
)
SELECT field, ano, previous_ano, {count_where("is_new")} AS new_values, {count_where("is_lost")} AS lost_values,
       CAST(coalesce(sum(n) FILTER (is_new), 0) AS BIGINT) AS new_value_rows, sum(gap) / 2 AS distance
FROM paired JOIN steps USING (ano)
WHERE previous_ano IS NOT NULL
GROUP BY ALL
"""
