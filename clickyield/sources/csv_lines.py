"""Read and validate CSV logs as rows of ``file_name``, ``line_no`` and ``line``.

Every file has its own header and column order, so lines are split on commas and fields are selected
by index. Spark's CSV reader would apply one column order to all files and lose the line numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickyield.functions.fields import parse_log_field
from clickyield.operators.ordering import number_rows, sum_preceding
from clickyield.operators.skew import Lookup
from clickyield.reporting import report_row_counts
from clickyield.schemas import CLICK_COLUMNS, LABEL
from clickyield.sources.partitioned import write_table
from clickyield.workspace import materialize

LABELLED_COLUMNS = (*CLICK_COLUMNS, LABEL)
SCAN_ORDER = ("_file", "_split_start", "_scan_id")


def store_with_scan_order(df: DataFrame) -> DataFrame:
    """Materialize a text file scan with the ``SCAN_ORDER`` columns, which sort it into file order.

    ``_scan_id`` increases within an input split. Materializing keeps it stable, since a second scan
    might split the files differently.
    """
    split_metadata = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    columns = dict(zip(SCAN_ORDER, [*split_metadata, F.monotonically_increasing_id()]))
    return materialize(df.withColumns(columns))


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read plain or gzip text files in parallel and number each file's lines from 1."""
    lines_df = store_with_scan_order(spark.read.text(paths, lineSep="\n"))
    file, split, scan_id = SCAN_ORDER
    preceding_lines = sum_preceding("lines", Window.partitionBy(file).orderBy(split))
    offsets_df = (
        lines_df.groupBy(file, split)
        .agg(F.count("*").alias("lines"), F.min(scan_id).alias("first_id"))
        .select(file, split, (preceding_lines + 1 - F.col("first_id")).alias("shift"))
    )
    with_offset_df = Lookup.of(materialize(offsets_df), [file, split], lines_df).attach(
        lines_df
    )
    line_no = F.col(scan_id) + F.col("shift")
    return with_offset_df.select(file, line_no, "value").toDF(
        "file_name", "line_no", "line"
    )


def parse_header_layout(header: Column, columns: Sequence[str]) -> dict[str, Column]:
    """Return the field count as ``width`` and each column's index (or -1) as ``<column>_at``."""
    names = F.split(header, ",")
    indices = {
        f"{name}_at": (F.array_position(names, name) - 1).cast("int")
        for name in columns
    }
    return {"width": F.size(names), **indices}


def field_text(name: str) -> Column:
    """Return a column's raw value from ``fields``, using its index from ``parse_header_layout``."""
    return F.get("fields", F.col(f"{name}_at"))


def extract_data_lines(lines_df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return the non-empty lines after each file's header, with ``parse_header_layout`` columns.

    Also adds ``text``, the line with one trailing carriage return stripped, and ``names_all``,
    which is true if the header contains each of ``columns`` exactly once.
    """
    line = F.col("line")
    text = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
    non_empty_df = lines_df.filter(~line.isin("", "\r")).withColumn("text", text)
    matched_columns = F.filter(
        F.split("header", ","), lambda name: name.isin(list(columns))
    )
    is_valid_header = F.sort_array(matched_columns) == F.lit(sorted(columns)).cast(
        "array<string>"
    )
    layouts_df = (
        non_empty_df.groupBy("file_name")
        .agg(
            F.min("line_no").alias("header_no"),
            F.min_by("text", "line_no").alias("header"),
        )
        .withColumns(
            {
                **parse_header_layout(F.col("header"), columns),
                "names_all": is_valid_header,
            }
        )
        .drop("header")
    )
    with_layout_df = Lookup.of(materialize(layouts_df), ["file_name"], lines_df).attach(
        non_empty_df
    )
    return with_layout_df.filter(F.col("line_no") > F.col("header_no"))


def validate_lines(
    lines_df: DataFrame, columns: Sequence[str] = LABELLED_COLUMNS
) -> DataFrame:
    """Parse data lines into typed ``columns``, with the raw ``line`` and a ``reason`` if invalid.

    The reason is the first failed check: ``header``, ``field_count`` or the name of a column with a
    non-empty, invalid value. Other columns in the files are not validated.
    """
    reason = F.when(~F.col("names_all"), "header")
    reason = reason.when(F.size("fields") != F.col("width"), "field_count")
    for name in columns:
        reason = reason.when(F.isnull(name) & (field_text(name) != ""), name)
    return (
        extract_data_lines(lines_df, columns)
        .withColumn("fields", F.split("text", ","))
        .withColumns(
            {name: parse_log_field(name, field_text(name)) for name in columns}
        )
        .select("file_name", "line_no", *columns, reason.alias("reason"), "line")
    )


def land_lines(
    lines_df: DataFrame, folder: str, columns: Sequence[str] = LABELLED_COLUMNS
) -> tuple[DataFrame, DataFrame]:
    """Write valid lines to a typed table and invalid lines to a quarantine table in one pass.

    Overwrites any previous load in the ``status=loaded`` and ``status=rejected`` partitions under
    ``folder``, then reads back and returns both.
    """
    is_invalid = F.col("reason").isNotNull()
    validated_df = validate_lines(lines_df, columns).withColumns(
        {
            "line": F.when(is_invalid, F.col("line")),
            "status": F.when(is_invalid, "rejected").otherwise("loaded"),
        }
    )
    stored_df = write_table(validated_df, folder, "status")
    report_row_counts("CSV lines", stored_df, "status", ["loaded", "rejected"])
    return (
        stored_df.filter(F.col("status") == "loaded").drop("reason", "line", "status"),
        stored_df.filter(F.col("status") == "rejected").drop(*columns, "status"),
    )


def select_line_range(
    df: DataFrame, start: int, stop: int, row_count: int | None = None
) -> DataFrame:
    """Return rows ``[start, stop)`` of ``extract_data_lines``, zero-indexed by file name and line."""
    lines_df = df.select("file_name", "line_no", F.col("text").alias("line"))
    return number_rows(
        lines_df, ["file_name", "line_no"], "row_no", start, stop, row_count
    )
