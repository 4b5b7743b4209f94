"""DuckDB reference SQL for the expected results of the time series queries that do not fit a model."""

from birthlake.queries.inputs_sql import BIRTH_MONTH, COUNTS_AND_RATES

_STUDY_MONTHS = "CAST(unnest(generate_series(DATE '2013-01-01', DATE '2023-12-01', INTERVAL 1 MONTH)) AS DATE)"

SERIES_COVERAGE = f"""
SELECT area_id, indicador, count(*) AS row_count, min(mes_ref) AS first_date, max(mes_ref) AS last_date,
       132 AS expected_months, CAST(count(DISTINCT mes_ref) AS INTEGER) AS observed_dates,
       CAST(132 - count(DISTINCT mes_ref) FILTER (is_expected) AS INTEGER) AS missing_months,
       CAST(count(DISTINCT mes_ref) FILTER (NOT is_expected) AS INTEGER) AS extra_dates
FROM (SELECT *, mes_ref IN (SELECT {_STUDY_MONTHS}) AS is_expected FROM indicator_series)
GROUP BY area_id, indicador
"""

CALENDAR_DIFF = f"""
WITH expected AS (
    SELECT *, {_STUDY_MONTHS} AS mes_ref FROM (SELECT DISTINCT area_id, indicador FROM indicator_series)
), observed AS (
    SELECT area_id, indicador, mes_ref FROM indicator_series WHERE mes_ref IS NOT NULL
)
SELECT *, 'missing' AS kind FROM (SELECT * FROM expected EXCEPT SELECT * FROM observed)
UNION ALL
SELECT *, 'extra' FROM (SELECT * FROM observed EXCEPT SELECT * FROM expected)
"""

REJECTED_SERIES = """
SELECT area_id, indicador, mes_ref, count(*) AS copies
FROM indicator_series WHERE mes_ref IS NOT NULL AND isfinite(indice_pct)
GROUP BY ALL HAVING copies > 1
"""

REGULARIZE_SERIES = f"""
WITH accepted AS (
    SELECT * FROM indicator_series ANTI JOIN ({REJECTED_SERIES}) USING (area_id, indicador)
    WHERE mes_ref IS NOT NULL AND isfinite(indice_pct)
), spans AS (
    SELECT area_id, indicador, min(mes_ref) AS first_date, max(mes_ref) AS last_date FROM accepted GROUP BY ALL
), calendar AS (
    SELECT *, CAST(unnest(generate_series(date_trunc('month', first_date), last_date, INTERVAL 1 MONTH)) AS DATE)
              AS mes_ref
    FROM spans
)
SELECT area_id, indicador, mes_ref, indice_pct AS valor,
       CASE WHEN year(mes_ref) < 2023 THEN 'train' WHEN year(mes_ref) = 2023 THEN 'test' ELSE 'later' END AS split
FROM calendar LEFT JOIN accepted USING (area_id, indicador, mes_ref)
WHERE mes_ref >= first_date
"""

MINMAX_SCALE = f"""
WITH regular AS ({REGULARIZE_SERIES}), ranges AS (
    SELECT area_id, indicador,
           min(valor) FILTER (split = 'train') AS train_min, max(valor) FILTER (split = 'train') AS train_max,
           if(train_max = train_min, 1, train_max - train_min) AS train_width,
           min(valor) AS full_min, if(max(valor) = min(valor), 1, max(valor) - min(valor)) AS full_width
    FROM regular
    GROUP BY area_id, indicador
)
SELECT area_id, indicador, mes_ref, valor, train_min, train_max, (valor - train_min) / train_width AS scaled_train,
       (valor - full_min) / full_width AS scaled_full, round(scaled_train * train_width + train_min, 8) AS restored
FROM regular JOIN ranges USING (area_id, indicador)
"""

LOOKBACK_WINDOWS = f"""
WITH known AS (SELECT * FROM ({REGULARIZE_SERIES}) WHERE valor IS NOT NULL)
SELECT area_id, indicador, own.mes_ref, list(earlier.valor ORDER BY earlier.mes_ref) AS inputs,
       own.valor AS target, own.split
FROM known own JOIN known earlier USING (area_id, indicador)
WHERE date_diff('month', earlier.mes_ref, own.mes_ref) BETWEEN 1 AND 12
GROUP BY ALL HAVING count(*) = 12
"""

FORECAST_RESIDUALS = f"""
WITH regular AS ({REGULARIZE_SERIES}), drifts AS (
    SELECT area_id, indicador, max(valor) FILTER (mes_ref = '2022-12-01') AS origin,
           max(valor) FILTER (mes_ref = '2021-12-01') AS year_before_origin
    FROM regular
    GROUP BY ALL
), shifted AS (
    SELECT area_id, indicador, CAST(mes_ref + INTERVAL 1 YEAR AS DATE) AS mes_ref, valor AS year_before FROM regular
)
SELECT area_id, indicador, mes_ref, valor AS actual, round(year_before + origin - year_before_origin, 8) AS predicted,
       round(valor - (year_before + origin - year_before_origin), 8) AS erro
FROM regular JOIN drifts USING (area_id, indicador) LEFT JOIN shifted USING (area_id, indicador, mes_ref)
WHERE split = 'test'
"""

FORECAST_METRICS = f"""
SELECT area_id, indicador, CAST(count(erro) AS INTEGER) AS months_scored, avg(abs(erro)) AS mae,
       sqrt(avg(erro * erro)) AS rmse, 100 * avg(abs(erro / nullif(actual, 0))) AS mape
FROM ({FORECAST_RESIDUALS})
GROUP BY ALL
"""

AREA_SERIES_SUMMARIES = f"""
WITH births AS (
    SELECT *, {BIRTH_MONTH} AS mes_ref FROM fact_births WHERE year(dtnasc_iso) BETWEEN 2013 AND 2023
), rates AS (
    SELECT 'state' AS area_level, codmunres_uf AS area, mes_ref, {COUNTS_AND_RATES}
    FROM births WHERE codmunres_uf IS NOT NULL GROUP BY ALL
    UNION ALL SELECT 'country', NULL, mes_ref, {COUNTS_AND_RATES} FROM births GROUP BY ALL
)
SELECT area_level, area, 'prematuridade' AS indicador, CAST(count(*) AS INTEGER) AS months_observed,
       avg(indice_prematuridade_pct) AS mean_pct
FROM rates GROUP BY ALL
UNION ALL
SELECT area_level, area, 'baixo_peso', CAST(count(*) AS INTEGER), avg(indice_baixo_peso_pct) FROM rates GROUP BY ALL
"""
