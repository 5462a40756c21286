"""Compare a Spark result with DuckDB SQL or with another result, ignoring row order."""

from __future__ import annotations

import gzip
import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickyield.schemas import TABLE_SCHEMAS


def connect(data_dir: str | Path, **results: DataFrame) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB with a view for each table in ``data_dir`` and ``results``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    for name, df in results.items():
        connection.register(name, df.toArrow())
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result."""
    assert_same_rows(df, connect(data_dir).sql(sql).to_arrow_table())


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, within floating-point tolerance."""
    tables = [
        side if isinstance(side, pa.Table) else side.toArrow()
        for side in (actual, expected)
    ]
    actual_schema, expected_schema = (
        [_column_signature(field) for field in table.schema] for table in tables
    )
    assert actual_schema == expected_schema, (actual_schema, expected_schema)
    actual_rows, expected_rows = (
        sorted(_rows(table), key=_sort_key) for table in tables
    )
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or _is_close(row, expected_row), (row, expected_row)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def read_score_lines(output_dir: Path) -> list[str]:
    """Return the score output's sorted data lines, asserting that each part file has the header."""
    lines = []
    for part_file in output_dir.glob("part-*"):
        content = part_file.read_bytes()
        content = gzip.decompress(content) if output_dir.suffix == ".gz" else content
        header, *data_lines = content.decode().splitlines()
        assert header == "click_id,is_attributed"
        lines += data_lines
    return sorted(lines)


def pairwise_auc(labels, scores) -> float:
    """Compute AUC by brute force over all positive-negative pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1, None]
    negatives = scores[labels == 0]
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


def _column_signature(field: pa.Field) -> tuple[str, str]:
    dtype = (
        f"list of {field.type.value_type}"
        if pa.types.is_list(field.type)
        else str(field.type)
    )
    return field.name, dtype


def _rows(table: pa.Table):
    return zip(*[column.to_pylist() for column in table.columns])


def _sort_key(row: tuple) -> tuple[str, str]:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), repr(
        [f"{value:.6e}" for value in row if isinstance(value, float)]
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
