"""Streaming jobs match batch results regardless of micro-batch boundaries or mid-batch failures."""

import gzip
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from clickyield.learning import presets
from clickyield.learning.boosting import fit_boosted_trees
from clickyield.learning.params import BoostingParams
from clickyield.operators.recipes import add_basic_predictors
from clickyield.plans import datasets_sql, score_files_sql, streams, streams_sql
from clickyield.sources.partitioned import read_label_sets
from clickyield.sources.score_files import read_scores
from clickyield.sources.tables import read_table, stream_table
from clickyield.streaming.runs import StreamRun
from clickyield.streaming.upserts import count_clicks_per_ip_hour
from tests import odd_tables
from tests.building import to_csv_text, write_rows, build_zip
from tests.comparing import assert_matches_sql, assert_same_rows

ROWS = odd_tables.build_tables()


@pytest.fixture
def deliver_in_pieces(spark, tmp_path, monkeypatch):
    """Run a job after each of three input chunks. The second run fails between write and commit."""
    original_process = StreamRun.process

    def process_with_failure(self, stream, handle, **options):
        def failing_handler(batch_df, batch_id):
            handle(batch_df, batch_id)
            raise RuntimeError("stopped")

        original_process(self, stream, failing_handler, **options)

    def run_incrementally(job, table, rows, **options):
        chunk_size = -(-len(rows) // 3)

        def write_chunk_and_run(index):
            write_rows(
                tmp_path, table, rows[index * chunk_size : (index + 1) * chunk_size]
            )
            return job(spark, str(tmp_path), output_dir=f"{tmp_path}/out", **options)

        write_chunk_and_run(0)
        expect_failure = pytest.raises(StreamingQueryException, match="stopped")
        with monkeypatch.context() as patch, expect_failure:
            patch.setattr(StreamRun, "process", process_with_failure)
            write_chunk_and_run(1)
        return write_chunk_and_run(2)

    return run_incrementally


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (streams.stream_split_by_label, "train_clicks", datasets_sql.LABEL_SETS),
        (
            streams.stream_basic_features,
            "supplement_clicks",
            streams_sql.SUPPLEMENT_BASIC_FEATURES,
        ),
        (streams.stream_ip_hour_counts, "train_clicks", streams_sql.IP_HOUR_COUNTS),
        (streams.stream_blend_scores, "predictions", score_files_sql.BLEND_OF_BAG),
    ],
    ids=["labels", "features", "counts", "blend"],
)
def test_output_is_exactly_once_across_restarts(
    deliver_in_pieces, odd_dir, job, table, statement
):
    assert_matches_sql(deliver_in_pieces(job, table, ROWS[table]), statement, odd_dir)


def test_clicks_are_paired_across_batches(strained, deliver_in_pieces, odd_dir):
    sorted_rows = sorted(ROWS["train_clicks"], key=lambda row: row[0])
    gaps_df = deliver_in_pieces(
        streams.stream_next_click_gaps, "train_clicks", sorted_rows
    )
    assert_matches_sql(gaps_df, streams_sql.PAIRED_CLICK_GAPS, odd_dir)


def test_every_file_is_loaded_once(spark, deliver_in_pieces, odd_dir, tmp_path):
    audit_df = deliver_in_pieces(
        streams.stream_ingest_log_files, "click_files", ROWS["click_files"]
    )
    assert_same_rows(audit_df, streams.stream_ingest_log_files(spark, odd_dir))
    loaded_df = spark.read.parquet(f"{tmp_path}/out/file_stream/lines/status=loaded")
    assert loaded_df.count() == sum(row.rows_loaded for row in audit_df.collect())


def test_streamed_logs_are_split_into_label_sets_with_unique_row_ids(
    spark, deliver_in_pieces, odd_dir, tmp_path
):
    routed_df = deliver_in_pieces(
        streams.stream_split_log_files, "click_files", ROWS["click_files"]
    )
    assert_same_rows(routed_df, streams.stream_split_log_files(spark, odd_dir))
    stored_df = read_label_sets(spark, f"{tmp_path}/out/file_label_stream/label_sets")
    assert (
        stored_df.select("row_id").dropna().distinct().count() == routed_df.count() > 0
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/file_label_stream/set_aside")
    assert {row.status for row in quarantined_df.collect()} == {"unreadable", "skipped"}


def test_streaming_scores_match_batch_scores(
    spark, deliver_in_pieces, odd_dir, tmp_path
):
    params = BoostingParams(min_leaf_rows=5, min_level_rows=2, max_rounds=5)
    train_df = add_basic_predictors(read_table(spark, odd_dir, "train_clicks"))
    model = fit_boosted_trees(train_df, presets.BASIC, params, identity="row_id")
    model.save(spark, f"{tmp_path}/model")
    non_negative_id_rows = [row for row in ROWS["test_clicks"] if row[0] >= 0]
    logs = [
        to_csv_text("test_clicks", non_negative_id_rows[start::3]) for start in range(3)
    ]
    files = [
        ("a.csv", f"{logs[0]}\n1,2".encode()),
        ("b.csv.gz", gzip.compress(logs[1].encode())),
        (
            "c.csv.zip",
            build_zip({"log.csv": logs[2], "labelled.csv": "ip,is_attributed\n1,1"}),
        ),
        ("cut.csv.gz", gzip.compress(logs[1].encode())[:-9]),
        ("header.csv", b"click_id"),
    ]
    job = streams.stream_boosted_file_scores
    streamed_df = deliver_in_pieces(
        job, "click_files", files, model=f"{tmp_path}/model"
    )
    clicks_df = add_basic_predictors(
        read_table(spark, odd_dir, "test_clicks").filter("click_id >= 0")
    )
    batch_scores = (
        model.score(clicks_df, "is_attributed")
        .select("click_id", "is_attributed")
        .toArrow()
    )
    written_df = read_scores(spark, [f"{tmp_path}/out/file_score_stream/scores.csv"])
    for scores_df in (streamed_df, written_df):
        assert_same_rows(scores_df.select("click_id", "is_attributed"), batch_scores)


def test_counts_stay_correct_across_snapshots(spark, odd_dir, tmp_path):
    write_rows(tmp_path, "train_clicks", ROWS["train_clicks"], parts=10)
    clicks_df = stream_table(spark, str(tmp_path), "train_clicks", files_per_batch=1)
    counts_df = count_clicks_per_ip_hour(clicks_df, StreamRun(f"{tmp_path}/out"))
    assert len(list(tmp_path.glob("out/ip_hour_counts/*.snapshot"))) == 2
    assert_matches_sql(counts_df, streams_sql.IP_HOUR_COUNTS, odd_dir)


def test_fresh_run_overwrites_existing_output(spark, small_dir, odd_dir, tmp_path):
    streams.stream_split_by_label(spark, small_dir, output_dir=str(tmp_path))
    streams.stream_split_by_label(spark, odd_dir, output_dir=str(tmp_path), fresh=True)
    stored_df = read_label_sets(spark, f"{tmp_path}/label_stream/label_sets")
    assert_matches_sql(stored_df, datasets_sql.LABEL_SETS, odd_dir)


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_split_by_label,
        streams.stream_split_log_files,
        streams.stream_ingest_log_files,
    ],
)
def test_fresh_run_clears_existing_output_when_input_is_empty(
    spark, odd_dir, tmp_path, job
):
    for name in ("train_clicks.parquet", "click_files"):
        (tmp_path / name).mkdir()
    assert not job(spark, odd_dir, output_dir=f"{tmp_path}/out").isEmpty()
    assert job(spark, str(tmp_path), output_dir=f"{tmp_path}/out", fresh=True).isEmpty()


def test_polling_stream_processes_new_files_while_running(spark, odd_dir, tmp_path):
    rows = ROWS["train_clicks"]
    options = {"output_dir": f"{tmp_path}/out", "interval": "0 seconds"}
    write_rows(tmp_path, "train_clicks", rows[:100])
    write_rows(tmp_path / "later", "train_clicks", rows[100:])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streams.stream_ip_hour_counts, spark, str(tmp_path), **options
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            (new_file,) = (tmp_path / "later/train_clicks.parquet").iterdir()
            (tmp_path / "train_clicks.parquet/later.parquet").hardlink_to(new_file)
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(future.result(), streams_sql.IP_HOUR_COUNTS, odd_dir)
