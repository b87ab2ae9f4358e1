"""DuckDB reference queries for the jobs that score with saved models."""

from __future__ import annotations

from foldwise.plans.shared_sql import ALL_MAIL, MAIL_VECTOR, SCANS, is_vector


def _layer_sql(
    query: str, model_name: str, layer_no: int, input_side: int | None
) -> str:
    """Build a query that applies one layer to ``features``. Convolutions need ``input_side``, the input's side length."""
    if input_side is None:
        input_indices = "range(1, n_in + 1)"
        n_positions = 1
    else:
        output_side = (input_side - 3) // 4 + 1
        row_expr = f"4 * (position // {output_side}) + j % 9 // 3"
        column_expr = f"4 * (position % {output_side}) + j % 3"
        input_indices = f"list_transform(range(9 * n_in), lambda j: 1 + (j // 9 * {input_side} + {row_expr}) * {input_side} + {column_expr})"
        n_positions = output_side**2
    inputs = (
        "list_transform(features, lambda v: greatest(v, 0))" if layer_no else "features"
    )
    return f"""
        SELECT row_id,
               list(bias + list_inner_product(weights, list_select(inputs, sees)) ORDER BY o, position) AS features
        FROM (SELECT row_id, {inputs} AS inputs FROM ({query})),
             (SELECT o, position, bias[o + 1] AS bias, {input_indices} AS sees,
                     weights[o * len(sees) + 1 : (o + 1) * len(sees)] AS weights
              FROM model_layers, range(n_out) outputs(o), range({n_positions}) positions(position)
              WHERE model_name = '{model_name}' AND layer_no = {layer_no})
        GROUP BY row_id"""


def _outputs(query: str, model_name: str, input_sides: list[int | None]) -> str:
    for layer_no, input_side in enumerate(input_sides):
        query = _layer_sql(query, model_name, layer_no, input_side)
    return f"SELECT row_id, features AS outputs FROM ({query})"


MAIL_LOGITS = _outputs(
    f"{ALL_MAIL} WHERE {is_vector(MAIL_VECTOR, 57)}", "mail_linear", [None]
)
DIGIT_LOGITS = _outputs(SCANS, "digit_dense", [None, None, None])

SCORE_LINEAR_MODEL = f"""
    SELECT row_id, outputs[1] AS score, (score > 0)::INT AS prediction
    FROM mail_features LEFT JOIN ({MAIL_LOGITS}) USING (row_id)"""

SCORE_DENSE_NETWORK = f"""
    SELECT row_id, outputs AS logits, list_position(outputs, list_max(outputs))::INT - 1 AS prediction
    FROM digit_scans LEFT JOIN ({DIGIT_LOGITS}) USING (row_id)"""

SCORE_CONV_NETWORK = f"""
    SELECT row_id, outputs[1] AS score, (score > 0)::INT AS prediction
    FROM digit_scans LEFT JOIN ({_outputs(SCANS, "digit_conv", [16, 4, None, None])}) USING (row_id)"""
