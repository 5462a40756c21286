"""Read a click log from plain, gzipped or zipped CSV with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickyield.functions.fields import parse_exported_field
from clickyield.operators.ordering import number_rows
from clickyield.reporting import report
from clickyield.schemas import RAW_LOG_SCHEMA
from clickyield.sources.archives import list_files, unpack
from clickyield.sources.csv_lines import extract_data_lines, field_text, read_lines
from clickyield.sources.deliveries import LINE_KEY_COLUMNS, parse_blocks
from clickyield.workspace import materialize, output_folder


def read_csv_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parse the file or folder at ``path`` once and return the materialized, typed rows.

    Columns are resolved from each file's header, and invalid fields become null. ``row_id`` is the
    row's zero-based position in the log.

    Lines with the wrong number of fields, or missing a ``click_id`` that ``schema`` requires, are
    rejected. They are written to a persistent quarantine table, whose path is reported.
    """
    parsed = (
        _parse_archives(spark, path)
        if path.endswith(".zip")
        else _parse_text(spark, path)
    )
    is_valid = F.col("status") == "loaded"
    if "click_id" in schema.names:
        is_valid &= F.isnotnull("click_id")
    bad_records = parsed.dropna(subset="line_no").filter(~is_valid)
    if bad_record_count := bad_records.count():
        quarantine_folder = f"{output_folder(spark, None)}/quarantine"
        bad_records.write.parquet(quarantine_folder)
        report("quarantine", log=path, lines=bad_record_count, folder=quarantine_folder)
    clicks = parsed.filter(is_valid)
    if "row_id" in schema.names:
        return materialize(
            number_rows(clicks, LINE_KEY_COLUMNS, "row_id").select(*schema.names)
        )
    return clicks.select(*schema.names)


def _parse_archives(spark: SparkSession, path: str) -> DataFrame:
    parsed = materialize(
        parse_blocks(unpack(list_files(spark, path)), parse_exported_field)
    )
    corrupt_file = parsed.filter(F.col("status") == "unreadable").first()
    if corrupt_file:
        raise ValueError(
            f"{corrupt_file.file_name} cannot be unpacked, so the log is incomplete"
        )
    return parsed


def _parse_text(spark: SparkSession, path: str) -> DataFrame:
    is_well_formed = F.size("fields") == F.col("width")
    return materialize(
        extract_data_lines(read_lines(spark, path), RAW_LOG_SCHEMA.names)
        .withColumns({"member_name": F.lit(""), "fields": F.split("text", ",")})
        .select(
            *LINE_KEY_COLUMNS,
            *[
                parse_exported_field(name, field_text(name)).alias(name)
                for name in RAW_LOG_SCHEMA.names
            ],
            F.when(~is_well_formed, F.col("text")).alias("line"),
            F.when(is_well_formed, "loaded").otherwise("skipped").alias("status"),
        )
    )
