import gzip

import pytest

from clickyield.plans import score_files
from clickyield.schemas import SCORE_FILE_SCHEMA
from clickyield.sources.score_files import write_scores
from tests.building import write_rows
from tests.comparing import collect_sorted_rows, read_score_lines


def write_score_file(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress("\n".join(["click_id,is_attributed", *lines]).encode())
    )


def test_files_are_blended_by_click_id_not_row_position(spark, tmp_path):
    write_score_file(tmp_path / "a.csv.gz", "1,0.25", "2,0.75", "3,")
    write_score_file(tmp_path / "b.csv.gz", "2,0.5", "2,0", "1,NaN", ",0.9")
    blended_df = score_files.blend_prediction_files(
        spark,
        str(tmp_path),
        files=["a.csv.gz", "b.csv.gz"],
        output_dir=str(tmp_path),
        run="final",
    )
    assert collect_sorted_rows(blended_df) == [(1, 0.25, 1), (2, 0.5, 2), (3, None, 0)]
    assert read_score_lines(tmp_path / "final.csv.gz") == [
        "1,0.250000000",
        "2,0.500000000",
        "3,",
    ]


def test_directory_blend_reads_only_committed_member_outputs(spark, tmp_path):
    write_score_file(tmp_path / "bag/member_0.csv.gz", "1,0.25")
    partitioned_df = spark.createDataFrame(
        [(1, 0.5), (1, 1.0)], SCORE_FILE_SCHEMA
    ).repartition(2)
    write_scores(partitioned_df, f"{tmp_path}/bag/member_1.csv.gz")
    write_score_file(tmp_path / "bag/member_2.csv.gz/part-00000.csv.gz", "1,1")
    write_score_file(tmp_path / "bag/member_3.csv.gz.tmp", "1,1")
    write_score_file(tmp_path / "bag/old/member_0.csv.gz", "1,1")
    assert collect_sorted_rows(score_files.blend_bag_folder(spark, str(tmp_path))) == [
        (1, 0.5, 2)
    ]


def test_blend_rejects_directory_without_score_files(spark, tmp_path):
    (tmp_path / "bag").mkdir()
    with pytest.raises(ValueError, match="no score files"):
        score_files.blend_bag_folder(spark, str(tmp_path))


def test_blending_identical_scores_preserves_exact_value(spark, tmp_path):
    write_rows(
        tmp_path, "predictions", [(f"run_{run}.csv.gz", 1, 0.1) for run in "abc"]
    )
    assert collect_sorted_rows(
        score_files.blend_prediction_files(spark, str(tmp_path))
    ) == [(1, 0.1, 3)]


def test_write_overwrites_only_partitions_present_in_input(spark, tmp_path):
    write_rows(tmp_path / "first", "predictions", [("a", 1, 0.5), ("b", 2, 0.5)])
    write_rows(
        tmp_path / "second", "predictions", [("a", -3, 1e-9), ("a", 4, None)], parts=2
    )
    options = {"output_dir": str(tmp_path), "compress": False, "single_file": True}
    for batch in ("first", "second"):
        lines_df = score_files.write_prediction_files(
            spark, f"{tmp_path}/{batch}", **options
        )
    assert collect_sorted_rows(lines_df) == [
        ("a", "-3,0.000000001"),
        ("a", "4,"),
        ("b", "2,0.500000000"),
    ]
    (part_file,) = (tmp_path / "score_files/file_name=a").glob("part-*")
    assert part_file.read_text().startswith("click_id,is_attributed\n")


def test_repair_quarantines_invalid_ids_and_is_idempotent(spark, tmp_path):
    legacy_rows = [(1, "12.0", 0.1234567890123), (2, "nan", 0.5), (3, "1.8e7", None)]
    write_rows(tmp_path, "legacy_predictions", legacy_rows)
    repaired_df = score_files.repair_prediction_ids(
        spark, str(tmp_path), output_dir=str(tmp_path)
    )
    assert read_score_lines(tmp_path / "repaired.csv.gz") == [
        "12,0.1234567890123",
        "18000000,",
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/unusable")) == [
        legacy_rows[1]
    ]
    repaired_rows = [
        (line_no, str(click_id), score)
        for line_no, click_id, score in collect_sorted_rows(repaired_df)
    ]
    write_rows(tmp_path / "again", "legacy_predictions", repaired_rows)
    repaired_twice_df = score_files.repair_prediction_ids(spark, f"{tmp_path}/again")
    assert collect_sorted_rows(repaired_twice_df) == collect_sorted_rows(repaired_df)
