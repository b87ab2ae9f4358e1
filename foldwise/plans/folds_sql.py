"""DuckDB reference queries for the fold assignment jobs."""

from __future__ import annotations

from foldwise.plans.shared_sql import (
    AIRFOIL,
    DIGITS,
    MAIL,
    hash_order,
    dealt,
    contiguous_folds,
)


def _nested_folds_sql(source_sql: str) -> str:
    return f"""
        SELECT fold, row_id, own = fold AS is_test,
               ((row_number() OVER (PARTITION BY fold, own = fold ORDER BY {hash_order(2)}) - 1) % 3)::INT AS own_inner
        FROM (SELECT row_id, fold AS own, unnest([0, 1, 2]) AS fold FROM ({dealt(source_sql)}))"""


FOLDS_SHUFFLED = f"SELECT row_id, fold FROM ({dealt(MAIL)})"

FOLDS_ROUND_ROBIN = f"""
    SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS row_no, (row_no % 5)::INT AS fold FROM ({MAIL})"""

FOLDS_STRATIFIED = (
    f"SELECT row_id, label, fold FROM ({dealt(DIGITS, 'label, row_id', 5)})"
)

FOLDS_CONTIGUOUS = f"SELECT row_id, fold FROM ({contiguous_folds(AIRFOIL, 5)})"

HOLDOUT_SPLIT = f"SELECT row_id, label, if(fold = 0, 'subtrain', 'validation') AS set_name FROM ({dealt(MAIL, k=2)})"

FOLDS_NESTED = f"SELECT fold, row_id, own_inner AS inner_fold FROM ({_nested_folds_sql(DIGITS)}) WHERE NOT is_test"

EXPAND_SPLITS = f"""
    SELECT fold, inner_fold, row_id,
           CASE WHEN is_test THEN 'test' WHEN own_inner = inner_fold THEN 'validation' ELSE 'subtrain' END AS set_name
    FROM (SELECT *, unnest([0, 1, 2]) AS inner_fold FROM ({_nested_folds_sql(AIRFOIL)}))"""
