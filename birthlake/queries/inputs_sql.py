"""Shared fragments for the DuckDB reference SQL. Rules are reimplemented here rather than imported from the jobs."""

FIELDS = "COLUMNS(* EXCLUDE (source_zip, source_row_number, ano))"

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]"

MISSING_MARKERS_SQL = "('', 'NA', 'N/A', 'NULL', 'NONE', 'IGN', 'IGNORADO', 'SEM INFORMACAO', 'SEM INFORMAÇÃO', '.')"

CLEANED_RECORDS = f"""
SELECT source_zip, source_row_number, ano, CASE WHEN upper({FIELDS}) NOT IN {MISSING_MARKERS_SQL} THEN {FIELDS} END
FROM (
    SELECT source_zip, source_row_number, ano, regexp_replace({FIELDS}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')
    FROM raw_births
)
"""

MUNICIPALITIES = """
SELECT ibge6 AS cod_municipio_ibge6, ibge7 AS cod_municipio_ibge7, municipio AS municipio_nome,
       uf, mesorregiao, microrregiao
FROM municipality_cache
WHERE line_no IN (SELECT max(line_no) FROM municipality_cache WHERE ibge6 <> '' GROUP BY ibge6)
"""

BIRTH_MONTH = "CAST(date_trunc('month', dtnasc_iso) AS DATE)"


def count_where(condition: str) -> str:
    """Return SQL that counts the rows matching `condition` as a non-null BIGINT."""
    return f"count(*) FILTER ({condition})"


def percent(numerator: str, denominator: str = "count(*)") -> str:
    """Return SQL for 100 * numerator / denominator, rounded half up to four decimals using integer arithmetic."""
    return f"((({numerator}) * 2000000 + {denominator}) // (2 * {denominator})) / 1e4"


def extract_digits(column: str) -> str:
    """Return SQL that removes all characters except ASCII digits from `column`."""
    return f"regexp_replace({column}, '[^0-9]', '', 'g')"


COUNTS_AND_RATES = f"""
    count(*) AS total_nascimentos,
    {count_where("semagestac < 37")} AS total_prematuros,
    {count_where("peso_int < 2500")} AS total_baixo_peso,
    {percent(count_where("semagestac < 37"))} AS indice_prematuridade_pct,
    {percent(count_where("peso_int < 2500"))} AS indice_baixo_peso_pct
"""

# Predicates that match constraint violations, keyed by fact table column.
VIOLATIONS = {
    "ano": "ano NOT BETWEEN 2013 AND 2100",
    "run_id": "length(run_id) > 16",
    "source_row_number": "source_row_number < 1",
    "source_zip": "length(source_zip) > 260",
    "codmunnasc_std": "NOT regexp_full_match(codmunnasc_std, '[0-9]{6}')",
    "codmunres_std": "NOT regexp_full_match(codmunres_std, '[0-9]{6}')",
    "codmunnasc_uf": "NOT regexp_full_match(codmunnasc_uf, '[A-Z]{2}')",
    "codmunres_uf": "NOT regexp_full_match(codmunres_uf, '[A-Z]{2}')",
    "codestab_std": "NOT regexp_full_match(codestab_std, '[0-9]{7}')",
    "codestab_valid": "codestab_valid NOT IN (0, 1)",
    "sexo": "sexo NOT IN ('0', '1', '2', '9')",
    "sexo_desc": "length(sexo_desc) > 20",
    "racacor": "racacor NOT IN ('1', '2', '3', '4', '5', '9')",
    "racacor_desc": "length(racacor_desc) > 20",
    "parto": "parto NOT IN ('1', '2', '9')",
    "parto_desc": "length(parto_desc) > 20",
    "gestacao": "gestacao NOT IN ('1', '2', '3', '4', '5', '6', '9')",
    "consultas": "length(consultas) > 2",
    "idademae_int": "idademae_int NOT BETWEEN 10 AND 70",
    "peso_int": "peso_int NOT BETWEEN 100 AND 9999",
    "apgar1_int": "apgar1_int NOT BETWEEN 0 AND 10",
    "apgar5_int": "apgar5_int NOT BETWEEN 0 AND 10",
    "consprenat_int": "consprenat_int NOT BETWEEN 0 AND 99",
    "semagestac": "semagestac NOT BETWEEN 0 AND 60",
    "missing_count": "missing_count < 0",
}
