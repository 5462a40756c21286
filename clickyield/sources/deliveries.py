"""Parse, audit and infer types for log files that ``archives.unpack`` has split into blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.functions.fields import FieldParser, get_type_checks, parse_log_field
from clickyield.operators.skew import Lookup
from clickyield.reporting import report_row_counts
from clickyield.schemas import LABEL, RAW_LOG_SCHEMA
from clickyield.sources.archives import unpack
from clickyield.sources.csv_lines import field_text, parse_header_layout
from clickyield.sources.partitioned import write_table
from clickyield.workspace import materialize

LINE_KEY_COLUMNS = ("file_name", "member_name", "line_no")
STATUSES = ("readable", "unreadable", "loaded", "skipped")

_LOG_KEY_COLUMNS = LINE_KEY_COLUMNS[:2]
_SQL_TYPES = {
    "bigint": "long",
    "double": "double",
    "timestamp": "timestamp_ntz",
    "string": "string",
}


def parse_blocks(
    blocks: DataFrame, parse_field: FieldParser = parse_log_field
) -> DataFrame:
    """Parse blocks into one row per file and per non-empty data line, tagged with a ``status``.

    A file is ``readable`` or ``unreadable``. A line with as many fields as its header is
    ``loaded``, with null for missing columns and invalid fields; any other is ``skipped`` and keeps
    its raw text in ``line``. ``is_positive`` is null unless the label is exactly ``0`` or ``1``.
    """
    is_well_formed = F.size("fields") == F.col("width")
    label = field_text(LABEL)
    status = (
        F.when(F.col("is_readable"), "readable")
        .when(~F.col("is_readable"), "unreadable")
        .when(is_well_formed, "loaded")
        .otherwise("skipped")
    )
    value_columns = [
        F.when(is_well_formed, parse_field(name, field_text(name))).alias(name)
        for name in RAW_LOG_SCHEMA.names
    ]
    return (
        _explode_lines(
            blocks.withColumns(
                parse_header_layout(F.col("header"), RAW_LOG_SCHEMA.names)
            )
        )
        .filter(~F.col("line").eqNullSafe(""))
        .select(
            *LINE_KEY_COLUMNS,
            *value_columns,
            F.when(is_well_formed & label.isin("0", "1"), label == "1").alias(
                "is_positive"
            ),
            F.when(~is_well_formed, F.col("line")).alias("line"),
            status.alias("status"),
        )
    )


def land_files(files: DataFrame, folder: str) -> DataFrame:
    """Parse files, overwrite the landing table partitioned by status, and read it back."""
    landed = write_table(parse_blocks(unpack(files)), folder, "status")
    report_row_counts("delivered files and lines", landed, "status", STATUSES)
    return landed


def select_loaded_clicks(landed: DataFrame) -> DataFrame:
    """Return the loaded rows with their source file, archive member and line number."""
    return landed.filter(F.col("status") == "loaded").select(
        *LINE_KEY_COLUMNS, *RAW_LOG_SCHEMA.names
    )


def ledger(landed: DataFrame) -> DataFrame:
    """Return one audit row per file with its status (``loaded`` or ``unreadable``) and counts."""
    status = F.col("status")
    return landed.groupBy("file_name").agg(
        F.when(F.bool_or(status == "unreadable"), "unreadable")
        .otherwise("loaded")
        .alias("status"),
        F.count_if(status == "loaded").alias("rows_loaded"),
        F.count_if(status == "skipped").alias("lines_skipped"),
        F.count_if("is_positive").alias("positives"),
    )


def infer_column_types(blocks: DataFrame) -> DataFrame:
    """Infer the narrowest type of each log column and count its non-empty values in ``filled``.

    Only lines with as many fields as the header are considered. An unreadable file yields a single
    row with a null ``column_no``.
    """
    field = F.col("field")
    type_checks = get_type_checks(field)
    # Treat malformed lines as all empty, so a log with no well-formed line still lists its columns.
    fields = F.when(F.size("fields") == F.size("names"), F.col("fields")).otherwise(
        F.array_repeat(F.lit(""), F.size("names"))
    )
    inferred_type = F.when(F.col("filled") == 0, "string")
    for dtype in type_checks:
        inferred_type = inferred_type.when(
            F.col(f"fits_{dtype}") == F.col("filled"), dtype
        )
    logs = blocks.filter(~F.col("is_readable").eqNullSafe(True))
    return (
        _explode_lines(logs.withColumn("names", F.split("header", ",")))
        .select(
            *LINE_KEY_COLUMNS,
            "names",
            F.posexplode_outer(fields).alias("column_no", "field"),
        )
        .withColumn("column_name", F.get("names", F.col("column_no")))
        .groupBy("file_name", "member_name", "column_no", "column_name")
        .agg(
            F.count_if(field != "").alias("filled"),
            *[
                F.count_if(check).alias(f"fits_{dtype}")
                for dtype, check in type_checks.items()
            ],
        )
        .withColumn("inferred_type", inferred_type.otherwise("string"))
        .drop(*[f"fits_{dtype}" for dtype in type_checks])
    )


def to_typed_cells(blocks: DataFrame, column_types: DataFrame) -> DataFrame:
    """Return one row per well-formed line and column, with the value in ``<inferred_type>_value``.

    ``column_types`` is the output of ``infer_column_types`` for the same materialized ``blocks``.
    """
    sorted_types = F.sort_array(F.collect_list(F.struct("column_no", "inferred_type")))
    log_types = column_types.groupBy(*_LOG_KEY_COLUMNS).agg(
        F.array_join(sorted_types["inferred_type"], ",").alias("kinds")
    )
    logs = blocks.dropna(subset="header")
    logs = Lookup.of(materialize(log_types), _LOG_KEY_COLUMNS, logs).attach(logs)
    logs = logs.withColumns(
        {"names": F.split("header", ","), "kinds": F.split("kinds", ",")}
    )
    field = F.nullif(F.col("field"), F.lit(""))
    index = F.col("column_no")
    value_columns = [
        F.when(F.get("kinds", index) == dtype, field.cast(sql_type)).alias(
            f"{dtype}_value"
        )
        for dtype, sql_type in _SQL_TYPES.items()
    ]
    return (
        _well_formed_lines(logs)
        .select(
            *LINE_KEY_COLUMNS,
            "names",
            "kinds",
            F.posexplode("fields").alias("column_no", "field"),
        )
        .withColumns(
            {
                "column_name": F.get("names", index),
                "inferred_type": F.get("kinds", index),
            }
        )
        .select(
            *LINE_KEY_COLUMNS, index, "column_name", "inferred_type", *value_columns
        )
    )


def to_typed_table(blocks: DataFrame, column_types: DataFrame) -> DataFrame:
    """Return a single log's well-formed lines with its header names and inferred types."""
    column_specs = sorted(
        column_types.select("column_no", "column_name", "inferred_type")
        .dropna()
        .collect()
    )
    if [index for index, _, _ in column_specs] != list(
        range(max(len(column_specs), 1))
    ):
        raise ValueError("expected exactly one readable log")
    typed_columns = [
        F.nullif(F.col("fields")[index], F.lit("")).cast(_SQL_TYPES[dtype]).alias(name)
        for index, name, dtype in column_specs
    ]
    return _well_formed_lines(
        blocks.withColumn("names", F.split("header", ","))
    ).select(*typed_columns)


def _well_formed_lines(logs: DataFrame) -> DataFrame:
    return _explode_lines(logs).filter(
        (F.col("line") != "") & (F.size("fields") == F.size("names"))
    )


def _explode_lines(blocks: DataFrame) -> DataFrame:
    """Explode blocks into lines with ``line_no`` and ``fields``; other rows pass through."""
    return (
        blocks.select(
            "*", F.posexplode_outer(F.split("text", "\n")).alias("offset", "line")
        )
        .drop("text")
        .withColumn("line_no", F.col("first_line_no") + F.col("offset"))
        .withColumn("fields", F.split("line", ","))
    )
