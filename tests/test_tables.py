import gzip
from datetime import datetime

import pytest

from clickyield.operators.ordering import number_rows
from clickyield.plans import ingest
from clickyield.schemas import (
    LABELLED_LOG_SCHEMA,
    LABELLED_PREPARED_SCHEMA,
    UNLABELLED_PREPARED_SCHEMA,
)
from clickyield.sources.csv_lines import read_lines
from clickyield.sources.csv_tables import read_csv_table
from clickyield.sources.tables import read_table
from tests import odd_tables
from tests.building import (
    to_csv_text,
    physical_plan,
    with_settings,
    write_rows,
    build_zip,
)
from tests.comparing import assert_same_rows, collect_sorted_rows

# Synthetic log with reordered columns, a truncated line and text in a numeric field.
CLICK_LOG_CSV = (
    "app,ip,device,os,channel,is_attributed,click_time\r\n"
    "2,1,3,4,5,1,2025-05-12 10:00:00\r\n"
    "2,1\r\n"
    "\r\n"
    "unknown,6,3,4,5,0,\r\n"
)
ENCODERS_BY_EXTENSION = {
    "csv": str.encode,
    "csv.gz": lambda text: gzip.compress(text.encode()),
    "csv.zip": lambda text: build_zip({"some/folder/log.csv": text}),
}


@pytest.mark.parametrize("extension", ENCODERS_BY_EXTENSION)
def test_reads_labelled_log_from_each_csv_format(spark, tmp_path, extension):
    data_dir = tmp_path / "with space"
    data_dir.mkdir()
    (data_dir / f"train_clicks.{extension}").write_bytes(
        ENCODERS_BY_EXTENSION[extension](CLICK_LOG_CSV)
    )
    log_df = read_table(spark, str(data_dir), "train_clicks")
    assert log_df.schema == LABELLED_LOG_SCHEMA
    assert collect_sorted_rows(log_df) == [
        (0, 1, 2, 3, 4, 5, datetime(2025, 5, 12, 10), None, 1),
        (1, 6, None, 3, 4, 5, None, None, 0),
    ]


@pytest.mark.parametrize("extension", ENCODERS_BY_EXTENSION)
def test_csv_and_parquet_logs_return_same_rows(spark, tmp_path, extension):
    rows = odd_tables.build_tables()["test_clicks"]
    rows.append(
        (2**60 + 1, 2**40, 70_000, -1, 0, 0, datetime(2025, 3, 9, 2, 30, 0, 250_000))
    )
    (tmp_path / f"test_clicks.{extension}").write_bytes(
        ENCODERS_BY_EXTENSION[extension](to_csv_text("test_clicks", rows))
    )
    write_rows(tmp_path / "typed", "test_clicks", rows)
    log_dfs = (
        read_table(spark, str(data_dir), "test_clicks")
        for data_dir in (tmp_path, tmp_path / "typed")
    )
    assert_same_rows(*log_dfs)


@pytest.mark.parametrize("extension", ["csv", "csv.zip"])
def test_invalid_click_lines_are_quarantined(spark, tmp_path, reports, extension):
    content = ENCODERS_BY_EXTENSION[extension]("ip,click_id\n1.0,1.8e7\n2,\ncut\n")
    (tmp_path / f"test_clicks.{extension}").write_bytes(content)
    log_df = read_table(spark, str(tmp_path), "test_clicks")
    assert collect_sorted_rows(log_df.select("click_id", "ip")) == [(18_000_000, 1)]
    quarantined_df = spark.read.parquet(reports("quarantine")[0]["folder"]).select(
        "line_no", "ip", "line"
    )
    assert collect_sorted_rows(quarantined_df) == [(3, 2, None), (4, None, "cut")]


def test_unlabelled_log_preserves_source_click_ids(spark, tmp_path):
    archive = build_zip({"a.csv": "ip,click_id\n1,70\n2,\n3,9\n"})
    (tmp_path / "test_clicks.csv.zip").write_bytes(archive)
    log_df = read_table(spark, str(tmp_path), "test_clicks")
    assert collect_sorted_rows(log_df.select("click_id", "ip")) == [(9, 3), (70, 1)]


def test_corrupt_archive_raises_value_error(spark, tmp_path):
    (tmp_path / "train_clicks.csv.zip").write_bytes(
        ENCODERS_BY_EXTENSION["csv.zip"](CLICK_LOG_CSV)[:-25]
    )
    with pytest.raises(ValueError, match="cannot be unpacked"):
        read_table(spark, str(tmp_path), "train_clicks")


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "".join(f"{number}\n" for number in range(1, 3001))
        )
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = read_lines(spark, str(tmp_path))
    assert lines_df.count() == lines_df.filter("line_no = bigint(line)").count() == 6000


def test_errors_name_missing_tables_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table prepared_test"):
        read_table(spark, str(tmp_path), "prepared_test")
    (tmp_path / "prepared_test.csv").write_text(
        ",".join(UNLABELLED_PREPARED_SCHEMA.names[1:-1]) + "\n"
    )
    with pytest.raises(ValueError, match="missing columns click_id, ip_os_prevclick"):
        read_table(spark, str(tmp_path), "prepared_test")


def test_prepared_columns_are_matched_by_name(spark, tmp_path):
    names = ["extra", *reversed(UNLABELLED_PREPARED_SCHEMA.names)]
    values = ["x", *map(str, reversed(range(24)))]
    (tmp_path / "prepared_test.csv").write_text(
        f"{','.join(names)}\n{','.join(values)}\n"
    )
    df = read_table(spark, str(tmp_path), "prepared_test")
    assert df.schema == UNLABELLED_PREPARED_SCHEMA and collect_sorted_rows(df) == [
        tuple(range(24))
    ]


def test_prepared_rows_without_ids_are_numbered_in_file_order(spark, tmp_path):
    header = ",".join(LABELLED_PREPARED_SCHEMA.names[1:]).replace("click", "Click")
    lines = [header, *[",".join([str(number)] * 24) for number in range(300)]]
    (tmp_path / "prepared_train.csv").write_text("\n".join(lines))
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        df = read_table(spark, str(tmp_path), "prepared_train")
    assert df.schema == LABELLED_PREPARED_SCHEMA
    assert collect_sorted_rows(df) == [(number,) * 25 for number in range(300)]


def test_ingests_lines_from_raw_log_directory(spark, tmp_path):
    (tmp_path / "click_lines").mkdir()
    (tmp_path / "click_lines/log.csv.gz").write_bytes(
        ENCODERS_BY_EXTENSION["csv.gz"](CLICK_LOG_CSV)
    )
    rejected_df = ingest.rejected_click_lines(spark, str(tmp_path)).drop("file_name")
    assert collect_sorted_rows(rejected_df) == [
        (3, "field_count", "2,1\r"),
        (5, "app", "unknown,6,3,4,5,0,\r"),
    ]


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"n,x,word\n1,0.5,a\n"))
    inferred_df = read_csv_table(spark, f"{tmp_path}/a.csv.gz")
    assert inferred_df.dtypes == [("n", "int"), ("x", "double"), ("word", "string")]


def test_every_data_line_is_loaded_or_quarantined(spark, odd_dir, tmp_path):
    loaded_df = ingest.ingest_click_csv(spark, odd_dir, output_dir=str(tmp_path))
    rejected_df = spark.read.parquet(f"{tmp_path}/csv_logs/status=rejected")
    all_lines_df = ingest.read_row_range(spark, odd_dir, start=0, stop=10**9)
    line_keys = [
        collect_sorted_rows(df["file_name", "line_no"])
        for df in (loaded_df, rejected_df, all_lines_df)
    ]
    assert sorted(line_keys[0] + line_keys[1]) == line_keys[2]


def test_row_range_pushes_down_id_filters(strained, odd_dir):
    ids_df = read_table(strained, odd_dir, "train_clicks").select("row_id")
    with with_settings(strained, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(number_rows(ids_df, ["row_id"], start=150, stop=250))
    pushed_filters = plan.partition("PushedFilters")[2]
    assert (
        "GreaterThanOrEqual(row_id" in pushed_filters
        and "LessThanOrEqual(row_id" in pushed_filters
    )
