"""DuckDB reference SQL for the expected results of the analytics queries."""

from birthlake.queries.inputs_sql import (
    BIRTH_MONTH,
    COUNTS_AND_RATES,
    MUNICIPALITIES,
    count_where,
    percent,
)


def _monthly_rate_sql(condition: str, count_alias: str, rate_alias: str) -> str:
    return f"""
    SELECT mes_ref, CAST(year(mes_ref) AS INTEGER) AS ano, CAST(month(mes_ref) AS INTEGER) AS mes,
           count(*) AS total_nascimentos, {count_where("hit")} AS {count_alias}, {percent(count_where("hit"))} AS {rate_alias}
    FROM (SELECT {BIRTH_MONTH} AS mes_ref, {condition} AS hit FROM fact_births)
    WHERE mes_ref IS NOT NULL
    GROUP BY mes_ref
    ORDER BY mes_ref
    """


PRETERM_RATE_MONTHLY = _monthly_rate_sql(
    "semagestac < 37", "total_prematuros", "indice_prematuridade_pct"
)

LOW_WEIGHT_RATE_MONTHLY = _monthly_rate_sql(
    "peso_int < 2500", "total_baixo_peso", "indice_baixo_peso_pct"
)

EXPORT_INDICATOR_SERIES = f"""
SELECT indicador, mes_ref, CAST(row_number() OVER (PARTITION BY indicador ORDER BY mes_ref) AS INTEGER) AS line_number,
       ano, mes, total_nascimentos, total_prematuros AS total_casos, indice_prematuridade_pct AS indice_pct
FROM (
    SELECT 'prematuridade' AS indicador, * FROM ({PRETERM_RATE_MONTHLY})
    UNION ALL SELECT 'baixo_peso', * FROM ({LOW_WEIGHT_RATE_MONTHLY})
)
"""

BIRTHS_BY_STATE_YEAR = """
SELECT ano, 'SP' AS uf, count(*) AS nascidos
FROM fact_births WHERE codmunres_uf = 'SP' AND ano >= 2018 AND ano <= 2023
GROUP BY ALL ORDER BY ALL
"""

BIRTHS_BY_MUNICIPALITY = """
SELECT ano, codmunres_std, count(*) AS nascidos
FROM fact_births WHERE codmunres_std = '350950' AND ano = 2021
GROUP BY ALL
"""

BIRTHS_BY_FACILITY_YEAR = """
SELECT codestab_std, ano, count(*) AS nascidos
FROM fact_births WHERE codestab_std IS NOT NULL AND ano >= 2019 AND ano <= 2023
GROUP BY ALL
"""

TOP_FACILITIES = f"""
SELECT *, CAST(row_number() OVER (ORDER BY ano, nascidos DESC, codestab_std) AS INTEGER) AS "position"
FROM ({BIRTHS_BY_FACILITY_YEAR})
QUALIFY "position" <= 50
ORDER BY "position"
"""

MEAN_WEIGHT_BY_STATE_YEAR = """
SELECT ano, codmunres_uf, avg(peso_int) AS peso_medio, count(peso_int) AS qtd
FROM fact_births WHERE codmunres_uf IN ('SP', 'RJ', 'MG') AND ano >= 2020 AND ano <= 2023
GROUP BY ALL HAVING qtd > 0 ORDER BY ALL
"""

RESEARCH_COHORT = """
SELECT *, codmunres_uf AS uf, consprenat_int AS consultas_pre_natal
FROM fact_births WHERE codmunres_uf = 'SP' AND ano >= 2018 AND ano <= 2022 AND consprenat_int > 6
"""

REGIONAL_SERIES = " UNION ALL ".join(
    f"""
    SELECT '{area_level}' AS area_level, {area_column} AS area, {BIRTH_MONTH} AS mes_ref, {COUNTS_AND_RATES}
    FROM fact_births WHERE dtnasc_iso IS NOT NULL AND {area_column} IS NOT NULL
    GROUP BY ALL
    """
    for area_level, area_column in [
        ("state", "codmunres_uf"),
        ("municipality", "codmunres_std"),
        ("facility", "codestab_std"),
    ]
)

REGION_ROLLUP = f"""
WITH located AS (SELECT * FROM fact_births LEFT JOIN ({MUNICIPALITIES}) ON cod_municipio_ibge6 = codmunres_std)
SELECT ano, 'micro' AS area_level, uf, mesorregiao, microrregiao, {COUNTS_AND_RATES} FROM located GROUP BY ALL
UNION ALL SELECT ano, 'meso', uf, mesorregiao, NULL, {COUNTS_AND_RATES} FROM located GROUP BY ALL
UNION ALL SELECT ano, 'state', uf, NULL, NULL, {COUNTS_AND_RATES} FROM located GROUP BY ALL
UNION ALL SELECT ano, 'country', NULL, NULL, NULL, {COUNTS_AND_RATES} FROM located GROUP BY ALL
"""

BIRTH_FLOWS = f"""
WITH places AS ({MUNICIPALITIES}), flows AS (
    SELECT ano, codmunres_std, codmunnasc_std, count(*) AS nascidos
    FROM fact_births WHERE codmunres_std IS NOT NULL AND codmunnasc_std IS NOT NULL
    GROUP BY ALL
)
SELECT ano, codmunres_std, codmunnasc_std, home.municipio_nome AS residence_name,
       born.municipio_nome AS birthplace_name, codmunres_std <> codmunnasc_std AS travelled, nascidos,
       1e2 * nascidos / sum(nascidos) OVER (PARTITION BY ano, codmunres_std) AS share_pct
FROM flows
LEFT JOIN places home ON home.cod_municipio_ibge6 = codmunres_std
LEFT JOIN places born ON born.cod_municipio_ibge6 = codmunnasc_std
"""

CARE_REGIONS = """
WITH RECURSIVE flows AS (
    SELECT codmunres_std AS home, codmunnasc_std AS born, count(*) AS births
    FROM fact_births WHERE codmunres_std IS NOT NULL AND codmunnasc_std IS NOT NULL
    GROUP BY ALL
), places AS (
    SELECT municipality, CAST(coalesce(sum(births), 0) AS BIGINT) AS resident_births,
           coalesce(first(born ORDER BY births DESC, born), municipality) AS main_destination
    FROM (SELECT home AS municipality FROM flows UNION SELECT born FROM flows)
    LEFT JOIN flows ON home = municipality
    GROUP BY municipality
), walks AS (
    SELECT municipality, [municipality] AS visited, main_destination AS next_stop FROM places
    UNION ALL
    SELECT walks.municipality, list_append(visited, next_stop), main_destination
    FROM walks JOIN places ON places.municipality = next_stop
    WHERE NOT list_contains(visited, next_stop)
), ends AS (
    SELECT municipality, list_min(visited[list_position(visited, next_stop):]) AS hub,
           list_position(visited, next_stop) - 1 AS hops
    FROM walks WHERE list_contains(visited, next_stop)
)
SELECT municipality, resident_births, main_destination, hub, hops, count(*) OVER region AS region_size,
       CAST(sum(resident_births) OVER region AS BIGINT) AS region_births
FROM places JOIN ends USING (municipality)
WINDOW region AS (PARTITION BY hub)
"""

MEASURE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT ano, '{field}' AS field, count(x) AS value_count, count(*) - count(x) AS null_count,
           min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_samp(x) AS stddev_value,
           median(CAST(x AS DOUBLE)) AS median_value
    FROM (SELECT ano, CAST({field} AS INTEGER) AS x FROM fact_births)
    GROUP BY ano
    """
    for field in [
        "idademae_int",
        "peso_int",
        "apgar1_int",
        "apgar5_int",
        "consprenat_int",
        "semagestac",
    ]
)

INDICATORS_BY_MATERNAL_GROUP = f"""
SELECT ano, CAST(floor(idademae_int / 5) * 5 AS INTEGER) AS age_band, consprenat_int > 6 AS over_six_visits,
       racacor, parto, {COUNTS_AND_RATES}
FROM fact_births
GROUP BY ano, age_band, over_six_visits, racacor, parto
"""
