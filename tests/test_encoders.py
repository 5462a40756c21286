import numpy as np
import pytest
from pyspark.sql import functions as F

from clickyield.learning.matrix import Predictors, build_training_matrix
from clickyield.operators import encoding, profiling
from clickyield.operators.target_statistics import add_ordered_statistics
from clickyield.plans import encodings
from clickyield.schemas import PREPARED_NUMERIC_COLUMNS
from clickyield.sources.tables import read_prepared
from tests.building import physical_plan
from tests.comparing import connect, collect_sorted_rows


@pytest.fixture
def codes(spark):
    rows = [(0, None, 5), (1, None, 5), (2, 9, -1), (3, 10, -1), (4, 70, 6)]
    return spark.createDataFrame(rows, "id int, os int, app int")


def test_top_levels_break_ties_lexicographically(codes):
    expected = [("os", "10", 1, 2), ("os", "nan", 2, 1)]
    assert collect_sorted_rows(encoding.get_top_levels(codes, ["os"], 2)) == expected


def test_rare_levels_are_pooled(codes):
    pooled_df = encoding.pool_rare_levels(codes, ["os"], 2)
    assert [row[1] for row in collect_sorted_rows(pooled_df)] == [
        "nan",
        "nan",
        "-1",
        "10",
        "-1",
    ]


def test_one_hot_keeps_all_levels_and_merges_minus_one_with_rare_levels(codes):
    assert collect_sorted_rows(
        encoding.add_one_hot(codes, ["os", "app"], 2).drop("os", "app")
    ) == [
        (0, 5, [2, 4], ["os_nan", "app_5"]),
        (1, 5, [2, 4], ["os_nan", "app_5"]),
        (2, 5, [0, 3], ["os_-1", "app_-1"]),
        (3, 5, [1, 3], ["os_10", "app_-1"]),
        (4, 5, [0, 3], ["os_-1", "app_-1"]),
    ]


def test_hash_buckets_depend_only_on_key_and_rarely_collide(spark, medium_dir):
    conn = connect(medium_dir, hashed=encodings.hashed_key_buckets(spark, medium_dir))
    num_keys, num_pairs, num_buckets, min_bucket, max_bucket = conn.sql(
        "SELECT count(DISTINCT click_key), count(DISTINCT (click_key, bucket)),"
        " count(DISTINCT bucket), min(bucket), max(bucket) FROM hashed"
    ).fetchall()[0]
    assert (
        num_keys == num_pairs
        and num_buckets > 0.99 * num_keys
        and 0 <= min_bucket < max_bucket < 2**26
    )
    assert not conn.sql(
        "FROM hashed JOIN test_clicks ON split = 'test' AND id = click_id WHERE click_key <>"
        " array_to_string([coalesce(c::VARCHAR, 'nan') FOR c IN [ip, app, device, os]], '_')"
    ).fetchall()


def test_ordered_statistics_distribute_hot_key_without_join(strained):
    labels = [int(i % 7 == 0) for i in range(800)]
    rows = [(i - 400, None, label) for i, label in enumerate(labels)]
    train_df = strained.createDataFrame(rows, "row_id long, app int, is_attributed int")
    encoded_df = add_ordered_statistics(train_df, {"app": ["app"]})
    assert "Join" not in physical_plan(encoded_df)
    *_, statistics, partition_ids = zip(
        *collect_sorted_rows(encoded_df.withColumn("task", F.spark_partition_id()))
    )
    expected = [
        (sum(labels[:i]) + np.mean(labels)) / (i + 1) for i in range(len(labels))
    ]
    assert statistics == pytest.approx(expected)
    assert np.bincount(partition_ids).max() < len(labels) / 4


def test_reuses_stored_level_totals_without_training_table(spark, odd_dir, tmp_path):
    for name in ("prepared_valid.parquet", "prepared_test.parquet"):
        (tmp_path / name).symlink_to(f"{odd_dir}/{name}")
    job = encodings.scoring_target_statistics
    output_dir = f"{tmp_path}/out"
    first_run_df = job(spark, odd_dir, output_dir=output_dir)
    assert collect_sorted_rows(
        job(spark, str(tmp_path), output_dir=output_dir, reuse=True)
    ) == collect_sorted_rows(first_run_df)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_pca_features_match_numpy_svd(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    numeric_df = read_prepared(spark, data_dir).select(
        "split", "id", *PREPARED_NUMERIC_COLUMNS
    )
    matrix = np.nan_to_num(
        np.array([row[2:] for row in collect_sorted_rows(numeric_df)], float), posinf=0
    )
    matrix -= matrix.mean(axis=0)
    axes = np.linalg.svd(matrix, full_matrices=False).Vh[:10]
    expected = (
        matrix @ np.array([axis * np.sign(max(axis, key=abs)) for axis in axes]).T
    )
    actual = np.array(
        [
            row[7:]
            for row in collect_sorted_rows(encodings.pca_features(spark, data_dir))
        ]
    )
    assert (np.abs(actual - expected) <= 1e-4 * expected.std(axis=0)).all()


def test_pca_features_handle_empty_tables(spark, empty_dir):
    assert encodings.pca_features(spark, empty_dir).isEmpty()


def test_training_matrix_deduplicates_predictors_and_stores_names_in_metadata(
    spark, codes, tmp_path
):
    labelled_df = codes.withColumn("is_attributed", F.col("id"))
    matrix_df = build_training_matrix(
        labelled_df, Predictors(("app", "os", "app"), ("os",)), 99, "id"
    )
    matrix_df.write.parquet(f"{tmp_path}/matrix")
    stored_df = spark.read.parquet(f"{tmp_path}/matrix")
    assert stored_df.schema["features"].metadata == {
        "names": ["app", "os"],
        "categories": ["os"],
    }
    assert collect_sorted_rows(stored_df) == [
        (0, [5.0, None], 0, 1.0),
        (1, [5.0, None], 1, 99.0),
    ]


def test_downcast_raises_on_overflow(spark):
    counts_df = spark.createDataFrame([(7,), (None,), (70_000,)], "clicks long")
    downcast_df = profiling.downcast_columns(counts_df, {"clicks": "int"})
    assert downcast_df.dtypes == [("clicks", "int")] and collect_sorted_rows(
        downcast_df
    ) == collect_sorted_rows(counts_df)
    with pytest.raises(Exception, match="clicks = 70000 does not fit smallint"):
        profiling.downcast_columns(counts_df, {"clicks": "smallint"}).collect()
