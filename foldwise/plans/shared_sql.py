"""DuckDB SQL fragments shared by the jobs' reference queries.

The reference queries define each job's expected output and favour clarity over performance. Tests compare
each job against its reference query.
"""

from __future__ import annotations

from foldwise.sources.tables import MAIL_FEATURES

MAIL_VECTOR = f"[{', '.join(MAIL_FEATURES)}]"
FIRE_VECTOR = (
    "[grid_x, grid_y, ffmc, dmc, dc, isi, temperature, humidity, wind, rain]::DOUBLE[]"
)
AIRFOIL_VECTOR = "[frequency, angle, chord, velocity, thickness]::DOUBLE[]"


def is_vector(array_expr: str, length: int) -> str:
    return f"coalesce(len({array_expr}) = {length} AND len(list_filter({array_expr}, lambda v: isfinite(v))) = {length}, false)"


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def is_number(expr: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"(regexp_full_match({expr}, '{pattern}') AND coalesce(isfinite(try_cast({expr} AS DOUBLE)), false))"


def hash_order(seed: int) -> str:
    return f"md5('{seed}:' || row_id), row_id"


def dealt(query: str, order_by: str = hash_order(1), k: int = 3) -> str:
    """Build a query that assigns ``fold`` round-robin: the zero-based row number modulo ``k``."""
    return f"SELECT *, ((row_number() OVER (ORDER BY {order_by}) - 1) % {k})::INT AS fold FROM ({query})"


def contiguous_folds(query: str, k: int) -> str:
    return (
        f"SELECT *, (ntile({k}) OVER (ORDER BY row_id) - 1)::INT AS fold FROM ({query})"
    )


def cells(query: str, array_column: str = "features") -> str:
    """Build a query that explodes an array column into ``place`` (zero-based index) and ``value``."""
    element_columns = f"generate_subscripts({array_column}, 1)::INT - 1 AS place, unnest({array_column}) AS value"
    return f"SELECT * EXCLUDE ({array_column}), {element_columns} FROM ({query})"


def z_score(expr: str, window_spec: str) -> str:
    return f"""
        CASE WHEN min({expr}) OVER ({window_spec}) < max({expr}) OVER ({window_spec})
             THEN ({expr} - avg({expr}) OVER ({window_spec})) / stddev_samp({expr}) OVER ({window_spec})
             WHEN {expr} IS NOT NULL THEN 0 END"""


def standardized(query: str, with_label: bool = False) -> str:
    scaled_query = f"SELECT *, {z_score(finite_or_null('value'), 'PARTITION BY place')} AS z FROM ({cells(query)})"
    aggregated_query = f"SELECT row_id, list(z ORDER BY place) AS features, label FROM ({scaled_query}) GROUP BY row_id, label"
    return f"SELECT row_id, features, {z_score('label', '') if with_label else 'label'} AS label FROM ({aggregated_query})"


def union_data_sets(**queries: str) -> str:
    """Combine the queries with UNION ALL, tagging each with a leading ``data_set`` column."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS data_set, * FROM ({query})"
        for name, query in queries.items()
    )


SCANS = f"SELECT row_id, pixels AS features, digit AS label FROM digit_scans WHERE {is_vector('pixels', 256)}"
DIGITS = f"{SCANS} AND digit BETWEEN 0 AND 9"
DIGITS01 = f"{SCANS} AND digit IN (0, 1)"
DIGITS71 = f"SELECT row_id, features, (label = 1)::INT AS label FROM ({SCANS} AND digit IN (7, 1))"
ALL_MAIL = f"SELECT row_id, {MAIL_VECTOR} AS features, spam AS label FROM mail_features"
MAIL = f"{ALL_MAIL} WHERE spam IN (0, 1) AND {is_vector(MAIL_VECTOR, 57)}"
FIRES = f"""
    SELECT row_id, {FIRE_VECTOR} AS features, ln(1 + abs(area)) AS label FROM fire_records
    WHERE isfinite(area) AND area >= 0 AND {is_vector(FIRE_VECTOR, 10)}"""
AIRFOIL = f"""
    SELECT row_id, {AIRFOIL_VECTOR} AS features, sound_level AS label FROM airfoil_tests
    WHERE isfinite(sound_level) AND {is_vector(AIRFOIL_VECTOR, 5)}"""
