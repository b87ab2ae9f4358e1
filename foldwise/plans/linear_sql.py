"""DuckDB SQL reference query for the gradient of the saved linear model."""

from __future__ import annotations

from foldwise.plans.shared_sql import MAIL, cells
from foldwise.plans.stored_models_sql import MAIL_LOGITS

LOGISTIC_GRADIENT = f"""
    SELECT place AS feature_no, sum((1 - 2 * label) * value / (1 + exp((2 * label - 1) * outputs[1]))) AS gradient,
           count(*) AS n_rows
    FROM ({cells(MAIL)}) JOIN ({MAIL_LOGITS}) USING (row_id) GROUP BY place"""
