"""Helpers for building inputs and comparing results."""

import json
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from foldwright.sources.schemas import SCHEMAS


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def create_arrow_table(table_name: str, rows: list) -> pa.Table:
    """Build an Arrow input table from tuples or dicts, filling missing columns with nulls."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(folder: Path, files: int = 1, **tables: list) -> str:
    """Write each table round-robin across ``files`` Parquet files and return the base path."""
    for table_name, rows in tables.items():
        for part in range(files):
            add_file(
                folder, table_name, create_arrow_table(table_name, rows[part::files])
            )
    return str(folder)


def write_files(folder: Path, files: dict[str, str]) -> str:
    """Write UTF-8 text files without newline translation and return the folder path."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode("utf-8"))
    return str(folder)


def add_file(folder: Path, table_name: str, rows: pa.Table) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_path = folder / f"{table_name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_path / f"part-{len(list(table_path.iterdir()))}.parquet")


def read_input(location: str, table_name: str) -> pa.Table:
    """Read an input table with PyArrow, bypassing Spark."""
    return pq.read_table(f"{location}/{table_name}.parquet")


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def run_sql(location: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables under ``location``."""
    with duckdb.connect() as connection:
        for path in Path(location).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def _sort_table(table: pa.Table) -> pa.Table:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def _assert_same_values(
    name: str, actual: pa.Array, expected: pa.Array, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"lengths differ in {name}"
        _assert_same_values(name, actual.flatten(), expected.flatten(), tolerance)
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual, expected, rtol=1e-9, atol=tolerance, err_msg=name
        )
    else:
        mismatches = [
            (a, b) for a, b in zip(actual.to_pylist(), expected.to_pylist()) if a != b
        ]
        assert (
            not mismatches
        ), f"{len(mismatches)} values differ in {name}, such as {mismatches[:3]}"


def assert_matches_sql(
    df: DataFrame, location: str, sql: str, tolerance: float = 1e-12
) -> None:
    """Assert that the DataFrame's schema and rows match the SQL result, ignoring row order."""
    actual = _sort_table(df.toArrow())
    expected = _sort_table(run_sql(location, sql))
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    schema_strings = df.schema.simpleString(), expected_schema.simpleString()
    assert schema_strings[0] == schema_strings[1], schema_strings
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for name in actual.column_names:
        columns = actual[name].combine_chunks(), expected[name].combine_chunks()
        _assert_same_values(name, *columns, tolerance)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC, the probability that a positive row scores higher than a negative one."""
    is_positive = labels.astype(bool)
    u_statistic = (
        scores.rank()[is_positive].sum()
        - is_positive.sum() * (is_positive.sum() + 1) / 2
    )
    return u_statistic / (is_positive.sum() * (~is_positive).sum())


def get_run_folder(output_path: Path) -> Path:
    """Return the folder of the only run under ``output_path``."""
    (folder,) = (output_path / "out").iterdir()
    return folder


def read_report(output_path: Path) -> dict:
    """Read the metrics report of the only run under ``output_path``."""
    return json.loads((get_run_folder(output_path) / "report.json").read_text())


def read_csv_folder(folder: Path, **options) -> pd.DataFrame:
    """Read the non-empty CSV part files written by Spark into one pandas DataFrame."""
    parts = [part for part in sorted(folder.glob("part-*")) if part.stat().st_size]
    return pd.concat(
        [pd.read_csv(part, **options) for part in parts], ignore_index=True
    )
