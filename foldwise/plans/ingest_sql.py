"""DuckDB SQL reference queries for the ingestion jobs."""

from __future__ import annotations

from foldwise.plans.shared_sql import DIGITS, cells, finite_or_null, is_number


def split_lines(data_set: str, separator: str) -> str:
    return f"""
        SELECT DISTINCT file_id, line_no, data_set, rtrim(line_text, ' ' || chr(13)) AS line,
               string_split(line, '{separator}') AS fields
        FROM file_lines WHERE data_set = '{data_set}'"""


def all_numbers(fields: str, n_fields: int) -> str:
    return f"(len({fields}) = {n_fields} AND len(list_filter({fields}, lambda f: {is_number('f')})) = {n_fields})"


def _numbers(query: str, n_fields: int, fields: str = "fields") -> str:
    return f"SELECT *, try_cast({fields} AS DOUBLE[]) AS numbers FROM ({query}) WHERE {all_numbers(fields, n_fields)}"


_FIRE_LINES = split_lines("fires", ",")
_AIRFOIL_LINES = split_lines("airfoil", "\t")

INGEST_DIGIT_FILES = f"""
    SELECT file_id, line_no, numbers[1]::INT AS digit, numbers[2:] AS pixels
    FROM ({_numbers(split_lines("digits", " "), 257)}) WHERE numbers[1] IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9)"""

INGEST_MAIL_FILES = f"""
    SELECT file_id, line_no, numbers[:57] AS features, numbers[58]::INT AS spam
    FROM ({_numbers(split_lines("mail", " "), 58)}) WHERE numbers[58] IN (0, 1)"""

INGEST_REGRESSION_FILES = f"""
    SELECT file_id, line_no, data_set, numbers[:-2] AS features, numbers[-1] AS target
    FROM ({_numbers(_FIRE_LINES, 11, "list_concat(fields[:2], fields[5:])")} UNION ALL {_numbers(_AIRFOIL_LINES, 6)})
    WHERE line_no > 0"""

INFER_FILE_SCHEMAS = f"""
    WITH lines AS (SELECT *, len(fields) AS n_fields FROM ({_FIRE_LINES} UNION ALL {_AIRFOIL_LINES})),
    entries AS ({cells("FROM lines", "fields")}),
    typed AS (
        SELECT h.data_set, h.file_id, h.place AS column_no, h.n_fields,
               if(h.place = 0, regexp_replace(h.value, '^' || chr(65279), ''), h.value) AS column_name,
               CASE WHEN count(d.value) = 0 THEN 'double'
                    WHEN bool_and(regexp_full_match(d.value, '[+-]?[0-9]{{1,18}}')) THEN 'bigint'
                    WHEN bool_and({is_number("d.value")}) THEN 'double' ELSE 'string' END AS column_type,
               count(d.value) AS n_values
        FROM entries h LEFT JOIN (FROM entries WHERE line_no > 0 AND value NOT IN ('', 'NA', 'NaN')) d
            USING (data_set, file_id, place, n_fields)
        WHERE h.line_no = 0 AND h.line NOT IN ('', chr(65279))
        GROUP BY h.data_set, h.file_id, h.place, h.n_fields, h.value)
    SELECT * EXCLUDE (n_fields), column_type <> 'string' AND column_no < n_fields - 1 AS is_feature FROM typed"""

_FIELD = '("(?:[^"]|"")*"|[^",]*)'

INGEST_PANEL_FILES = f"""
    WITH lines AS (
        SELECT DISTINCT file_id, line_no,
               rtrim(if(line_no = 0, regexp_replace(line_text, '^' || chr(65279), ''), line_text), chr(13)) AS line
        FROM file_lines WHERE data_set = 'countries'),
    parted AS (
        SELECT file_id, line_no,
               list_transform(
                   regexp_extract_all(line || ',', '{_FIELD},', 1),
                   lambda f: nullif(nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), ''), 'NA')) AS fields
        FROM lines WHERE regexp_full_match(line, '{_FIELD}(,{_FIELD})*')),
    headers AS (
        SELECT file_id, fields AS names FROM parted
        WHERE line_no = 0
          AND list_sort(list_filter(
                  fields, lambda f: f IN ('country', 'fertility.rate', 'life.expectancy', 'region', 'year')))
              = ['country', 'fertility.rate', 'life.expectancy', 'region', 'year']),
    picked AS (
        SELECT file_id, line_no, fields[list_position(names, 'country')] AS country,
               fields[list_position(names, 'region')] AS region_name, fields[list_position(names, 'year')] AS y,
               fields[list_position(names, 'life.expectancy')] AS life,
               fields[list_position(names, 'fertility.rate')] AS fertility
        FROM parted JOIN headers USING (file_id) WHERE line_no > 0 AND len(fields) = len(names))
    SELECT file_id, line_no, country, region_name, try_cast(y AS INT) AS obs_year,
           try_cast(life AS DOUBLE) AS life_expectancy, try_cast(fertility AS DOUBLE) AS fertility_rate
    FROM picked
    WHERE (y IS NULL OR regexp_full_match(y, '[0-9]{{1,4}}'))
      AND (life IS NULL OR {is_number("life")}) AND (fertility IS NULL OR {is_number("fertility")})"""

DIGIT_FILE_ROUND_TRIP = f"SELECT label AS digit, features AS pixels FROM ({DIGITS})"

PANEL_FILE_ROUND_TRIP = f"""
    SELECT unnest(['csv', 'tsv']) AS file_format, record_id, nullif(country, '') AS country,
           nullif(region_name, '') AS region_name, obs_year, {finite_or_null("life_expectancy")} AS life_expectancy,
           {finite_or_null("fertility_rate")} AS fertility_rate
    FROM country_years"""
