"""Helpers for building small test inputs and comparing results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.dataset import DataSet
from foldwise.session import small_frame
from foldwise.sources.store import Outputs
from foldwise.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")


def add_rows(data_dir, table, rows):
    """Append tuples to an input table as a new Parquet part file."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )
    return str(data_dir)


def copy_tables_with_changes(data_dir, target_dir, **transforms):
    """Copy the input tables to a new directory, applying any per-table Arrow transforms. Pass None to skip a table."""
    Path(target_dir).mkdir(parents=True)
    for table in SCHEMAS:
        if transform := transforms.get(table, lambda rows: rows):
            pq.write_table(
                transform(pq.read_table(f"{data_dir}/{table}.parquet")),
                f"{target_dir}/{table}.parquet",
            )
    return str(target_dir)


def read_job_output(spark, output_dir, job, table):
    return Outputs.of_job(spark, job, str(output_dir)).table(table).read()


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def data_set(spark, features, labels, n_classes=None, ids=None):
    ids = range(len(labels)) if ids is None else ids
    label_type = "double" if n_classes is None else "int"
    rows = zip(
        ids,
        np.asarray(features, float),
        np.asarray(labels).astype(float if n_classes is None else int),
    )
    df = small_frame(
        spark, rows, f"row_id bigint, features array<double>, label {label_type}"
    )
    return DataSet("made_up", df, len(features[0]), n_classes)


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(statement))


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 2, [_sort_key(item) for item in value]
    if value is None or value != value:
        return int(value is None), 0
    return 2, round(value, 7) if isinstance(value, float) else value


def _values_match(left, right):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and (
            left == right or all(map(_values_match, left, right))
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_matches_sql(df, statement, data_dir):
    """Assert that a DataFrame matches a SQL query's columns, types and rows, within floating-point tolerance."""
    actual = df.toArrow()
    expected = run_sql(statement, data_dir)
    assert actual.column_names == expected.column_names
    for field, expected_field in zip(actual.schema, expected.schema):
        assert getattr(field.type, "value_type", field.type) == getattr(
            expected_field.type, "value_type", expected_field.type
        ), field.name
    assert actual.num_rows == expected.num_rows
    sorted_rows = [
        sorted(zip(*table.to_pydict().values()), key=_sort_key)
        for table in (actual, expected)
    ]
    for row, expected_row in zip(*sorted_rows):
        assert _values_match(row, expected_row), f"{row} != {expected_row}"


def get_executed_plan(df):
    """Return the executed physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
