"""DuckDB SQL reference queries for the final results of the streaming aggregations."""

from birthlake.queries.cleaning_sql import PARSE_BIRTH_DATE, STANDARDIZE_CODES
from birthlake.queries.inputs_sql import BIRTH_MONTH, COUNTS_AND_RATES

STREAM_MONTHLY_INDICATORS = f"""
SELECT {BIRTH_MONTH} AS mes_ref, codmunres_uf, {COUNTS_AND_RATES}
FROM (SELECT DISTINCT * FROM staged_births WHERE dtnasc_iso IS NOT NULL)
GROUP BY ALL
"""

STREAM_QUALITY_COUNTERS = f"""
SELECT source_zip, count(*) AS rows_read, count(*) - count(codestab_std) AS invalid_codestab,
       count(*) - count(dtnasc_iso) AS invalid_dates, count(*) - count(ibge6) AS unknown_residence
FROM ({STANDARDIZE_CODES})
JOIN ({PARSE_BIRTH_DATE}) USING (source_zip, source_row_number)
LEFT JOIN (SELECT DISTINCT ibge6 FROM municipality_cache) ON ibge6 = codmunres_std
GROUP BY source_zip
"""
