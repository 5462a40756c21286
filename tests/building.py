"""Helpers for building test input."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from clickyield.schemas import TABLE_SCHEMAS


def write_rows(
    data_dir: Path, table_name: str, rows: Sequence[tuple], parts: int = 1
) -> None:
    """Append ``rows`` to a table in ``data_dir`` as new Parquet part files."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    for part in range(parts):
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows[part::parts]
        ]
        file_idx = len(list(table_dir.iterdir()))
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_dir / f"{file_idx:05d}.parquet"
        )


def to_csv_text(table_name: str, rows: Sequence[tuple]) -> str:
    """Serialize a table's rows as CSV, with ids formatted as floats."""
    fields = (
        [f"{row[0]}.0", *("" if v is None else str(v) for v in row[1:])] for row in rows
    )
    return "\n".join(map(",".join, [TABLE_SCHEMAS[table_name].names, *fields]))


def build_zip(members: Mapping[str, str | bytes]) -> bytes:
    """Build an in-memory zip archive from a mapping of file names to contents."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
