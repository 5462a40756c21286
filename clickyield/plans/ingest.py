"""Jobs that ingest raw click logs into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield.reporting import report, report_row_counts
from clickyield.sources.archives import unpack
from clickyield.sources.csv_lines import (
    extract_data_lines,
    land_lines,
    select_line_range,
)
from clickyield.sources.deliveries import (
    infer_column_types,
    land_files,
    select_loaded_clicks,
    to_typed_cells,
    to_typed_table,
)
from clickyield.sources.partitioned import write_table
from clickyield.sources.tables import read_table
from clickyield.workspace import materialize, output_folder


def ingest_click_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the labelled CSV logs in ``click_lines`` as a typed table, quarantining bad lines."""
    loaded_df, _ = _land_click_lines(spark, data_dir, output_dir)
    return loaded_df


def rejected_click_lines(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the invalid lines in ``click_lines`` with their rejection reasons."""
    _, rejected_df = _land_click_lines(spark, data_dir, output_dir)
    return rejected_df


def ingest_zipped_logs(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Extract the zipped logs in ``click_files``, labelled or not, into one typed table.

    Unreadable archives and skipped lines are recorded alongside it and do not fail the job.
    """
    zips_df = read_table(spark, data_dir, "click_files").filter(
        F.col("file_name").endswith(".zip")
    )
    return select_loaded_clicks(
        land_files(zips_df, f"{output_folder(spark, output_dir)}/zipped_logs")
    )


def infer_csv_schemas(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Infer the column types of the plain and gzip CSV files in ``click_files``.

    The saved report also lists unreadable files.
    """
    schema_df = infer_column_types(unpack(_read_csv_files(spark, data_dir)))
    status = F.when(F.isnull("column_no"), "unreadable_file").otherwise("column")
    tagged_df = schema_df.drop("member_name").withColumn("status", status)
    report_df = write_table(
        tagged_df, f"{output_folder(spark, output_dir)}/schemas", "status"
    )
    report_row_counts(
        "inferred schemas", report_df, "status", ["column", "unreadable_file"]
    )
    return report_df.filter(F.col("status") == "column").drop("status")


def load_inferred_rows(
    spark: SparkSession, data_dir: str, *, file: str | None = None
) -> DataFrame:
    """Load the plain and gzip CSV files in ``click_files`` using schema inference.

    Schemas differ between files, so the result is in long format: one row per line and column.
    If ``file`` is given, return only that file as a table, with column names from its header.
    """
    files_df = _read_csv_files(spark, data_dir)
    if file is not None:
        files_df = files_df.filter(
            F.concat(F.lit("/"), "file_name").endswith(f"/{file}")
        )
    blocks_df = materialize(unpack(files_df))
    schema_df = materialize(infer_column_types(blocks_df))
    if file is not None:
        typed_df = to_typed_table(blocks_df, schema_df)
        report("inferred rows", loaded=typed_df.count())
        return typed_df
    cells_df = to_typed_cells(blocks_df, schema_df).drop("member_name")
    unreadable_count = schema_df.filter(F.isnull("column_no")).count()
    report(
        "inferred rows",
        loaded=cells_df.filter("column_no = 0").count(),
        unreadable_files=unreadable_count,
    )
    return cells_df


def read_row_range(
    spark: SparkSession,
    data_dir: str,
    *,
    start: int | None = None,
    stop: int | None = None,
) -> DataFrame:
    """Number the data lines of all files in ``click_lines`` and return ``[start, stop)``.

    ``start`` and ``stop`` default to 60% and 75% of the total line count.
    """
    lines_df = extract_data_lines(read_table(spark, data_dir, "click_lines"))
    total = lines_df.count()
    start = 3 * total // 5 if start is None else start
    return select_line_range(
        lines_df, start, 3 * total // 4 if stop is None else stop, total
    )


def _read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    files_df = read_table(spark, data_dir, "click_files")
    file_name = F.col("file_name")
    return files_df.filter(file_name.endswith(".csv") | file_name.endswith(".csv.gz"))


def _land_click_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    lines_df = read_table(spark, data_dir, "click_lines")
    return land_lines(lines_df, f"{output_folder(spark, output_dir)}/csv_logs")
