"""DuckDB reference queries for the preparation jobs."""

from __future__ import annotations

from foldwise.plans import shared_sql as sql


def _profile_sql(table: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, column_name, column_index::INT - 1 AS column_no,
               CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                    WHEN 'DOUBLE[]' THEN 'array<double>'
                    ELSE lower(split_part(data_type, ' ', 1)) END AS column_type,
               (SELECT count(*) FROM {table}) AS n_rows,
               if(data_type = 'DOUBLE', counts[2], counts[1]) AS n_present
        FROM (UNPIVOT (SELECT [count(COLUMNS(*)), count(nullif(ltrim(COLUMNS(*)::VARCHAR, '-'), 'nan'))] FROM {table})
              ON COLUMNS(*) INTO NAME column_name VALUE counts)
        JOIN (FROM duckdb_columns() WHERE table_name = '{table}') USING (column_name)"""


def _validation_errors_sql(
    table: str,
    label_column: str,
    label_predicate: str,
    features_expr: str,
    n_features: int,
) -> str:
    return f"""
        SELECT row_id,
               CASE WHEN {label_column} IS NULL OR isnan({label_column}) THEN 'missing_label' WHEN NOT ({label_predicate}) THEN 'bad_label'
                    WHEN len({features_expr}) IS DISTINCT FROM {n_features} THEN 'bad_length'
                    WHEN NOT {sql.is_vector(features_expr, n_features)} THEN 'bad_feature' END AS reason
        FROM {table} WHERE reason IS NOT NULL"""


PROFILE_TABLES = " UNION ALL ".join(
    map(
        _profile_sql,
        (
            "digit_scans",
            "mail_features",
            "fire_records",
            "airfoil_tests",
            "country_years",
        ),
    )
)

LABEL_COUNTS = f"""
    SELECT data_set, label, count(*) AS n_rows, n_rows / sum(n_rows) OVER (PARTITION BY data_set) AS share,
           row_number() OVER (PARTITION BY data_set ORDER BY n_rows DESC, label)::INT AS label_rank
    FROM ({sql.union_data_sets(digits="SELECT digit AS label FROM digit_scans", mail="SELECT spam FROM mail_features")})
    WHERE label IS NOT NULL GROUP BY data_set, label"""

VALIDATE_DATA_SETS = sql.union_data_sets(
    digits=_validation_errors_sql(
        "digit_scans", "digit", "digit BETWEEN 0 AND 9", "pixels", 256
    ),
    mail=_validation_errors_sql(
        "mail_features", "spam", "spam IN (0, 1)", sql.MAIL_VECTOR, 57
    ),
    fires=_validation_errors_sql(
        "fire_records", "area", "isfinite(area) AND area >= 0", sql.FIRE_VECTOR, 10
    ),
    airfoil=_validation_errors_sql(
        "airfoil_tests", "sound_level", "isfinite(sound_level)", sql.AIRFOIL_VECTOR, 5
    ),
)

PREPARE_CLASS_CATALOG = sql.union_data_sets(
    digits=sql.DIGITS, digits01=sql.DIGITS01, digits71=sql.DIGITS71, mail=sql.MAIL
)

PREPARE_REGRESSION_CATALOG = sql.union_data_sets(
    fires=sql.standardized(sql.FIRES, with_label=True),
    airfoil=sql.standardized(sql.AIRFOIL, with_label=True),
)

STANDARDIZE_FEATURES = sql.standardized(sql.ALL_MAIL)

STANDARDIZE_BY_FOLD = f"""
    WITH copies AS (
        SELECT row_id, place, value, fold AS own, unnest([0, 1, 2]) AS fold FROM ({sql.cells(sql.dealt(sql.MAIL))})),
    training AS (
        SELECT fold, place, avg(value) AS mean, stddev_pop(value) AS deviation, min(value) < max(value) AS varies
        FROM copies WHERE own <> fold GROUP BY ALL)
    SELECT fold, row_id, if(own = fold, 'test', 'train') AS set_name,
           list(if(varies, (value - mean) / deviation, 0) ORDER BY place) AS features
    FROM copies LEFT JOIN training USING (fold, place) GROUP BY fold, row_id, own"""

_SQUARE_SCANS = "SELECT *, sqrt(len(pixels))::INT AS side FROM digit_scans WHERE side * side = len(pixels)"

IMAGE_TO_PIXELS = f"""
    SELECT row_id, side - 1 - place // side AS pixel_row, place % side AS pixel_column, digit AS label,
           {sql.finite_or_null("value")} AS intensity
    FROM ({sql.cells(_SQUARE_SCANS, "pixels")})"""

DIGIT_GALLERY = f"""
    WITH chosen AS (
        SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS observation FROM ({sql.DIGITS})
        QUALIFY observation < 9 OR observation = 500)
    SELECT observation, 15 - place // 16 AS pixel_row, place % 16 AS pixel_column,
           if(observation = 500, 'single', 'gallery') AS view_name, row_id, label, value AS intensity
    FROM ({sql.cells("FROM chosen")})"""
