from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from clickyield.operators.statistics import Feature
from clickyield.plans import stored_features, stored_features_sql
from clickyield.sources.feature_store import FeatureStore, fingerprint
from clickyield.sources.group_tables import IpAppTable
from clickyield.sources.keyed_table import KeyedTable
from clickyield.sources.tables import read_table
from tests.building import write_rows
from tests.comparing import assert_matches_sql, collect_sorted_rows

APPS = Feature("apps", "distinct", ("ip",), "app")
POSITION = Feature("position", "position", ("ip",))


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "key int, value int")


def clicks(spark):
    return spark.createDataFrame(
        [(0, 1, 7), (1, 1, 7), (2, None, 8)], "id long, ip long, app int"
    )


def with_failing_column(df, column):
    return df.withColumn(
        column, F.raise_error("stopped").cast(df.schema[column].dataType)
    )


def test_read_returns_latest_row_per_key_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key int, value int", ["key"], snapshot_every=2
    )
    assert table.read().isEmpty()
    for batch_id, rows in enumerate(
        [[(1, 1), (2, 2)], [(2, None), (3, 3)], [(1, 4)], [(3, 5)]]
    ):
        table.upsert(make_key_value_df(spark, *rows), batch_id)
    assert [version.is_snapshot for version in table.versions()] == [
        True,
        False,
        True,
        False,
    ]
    assert collect_sorted_rows(table.read()) == [(1, 4), (2, None), (3, 5)]
    assert collect_sorted_rows(table.read(before=2)) == [(1, 1), (2, None), (3, 3)]
    assert collect_sorted_rows(
        table.read(matching=make_key_value_df(spark, (3, 0), (9, 0)).select("key"))
    ) == [(3, 5)]


def test_large_table_is_compacted_only_after_deltas_accumulate(spark, tmp_path):
    table = KeyedTable(
        spark, f"{tmp_path}/a.b c", "key int, value int", ["key"], snapshot_every=2
    )
    large_df = spark.range(20_000).selectExpr("int(id) AS key", "hash(id) AS value")
    for batch_id, batch_df in enumerate(
        [large_df, make_key_value_df(spark, (1, 1)), make_key_value_df(spark, (1, 2))]
    ):
        table.upsert(batch_df, batch_id)
    assert collect_sorted_rows(table.read().filter("key = 1")) == [(1, 2)]
    table.upsert(large_df.filter("key > 1"), 3)
    table.upsert(make_key_value_df(spark, (0, 3)), 4)
    assert [version.number for version in table.versions() if version.is_snapshot] == [
        0,
        4,
    ]
    assert collect_sorted_rows(table.read()) == [
        (0, 3),
        (1, 2),
        *collect_sorted_rows(large_df.filter("key > 1")),
    ]


def test_key_lookup_prunes_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key int, value int", ["key"])
    table.upsert(make_key_value_df(spark, *[(key, 0) for key in range(200)]), 0)
    table.upsert(make_key_value_df(spark, (7, 1), (8, 1)), 1)
    matched_df = table.read(matching=make_key_value_df(spark, (7, 0)).select("key"))
    assert collect_sorted_rows(matched_df) == [(7, 1)]
    assert (
        len(matched_df.inputFiles()) == 2
        and len(table.read().inputFiles()) > table.buckets
    )


def test_new_batch_with_same_source_name_is_merged(spark, tmp_path):
    options = {"output_dir": f"{tmp_path}/out", "deliveries": ["supplement_clicks"]}
    for day, expected_count in ((2, 2), (3, 5)):
        rows = [(click_id, 1, 7, 0, 0, 0, None) for click_id in range(day)]
        write_rows(tmp_path / str(day), "supplement_clicks", rows)
        merged_df = stored_features.group_table_upsert(
            spark, f"{tmp_path}/{day}", **options
        )
        assert collect_sorted_rows(merged_df.select("click_count")) == [
            (expected_count,)
        ]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key int, value int", ["key"])
    table.upsert(make_key_value_df(spark, (1, 1)), 0)
    with pytest.raises(Exception, match="stopped"):
        table.upsert(with_failing_column(make_key_value_df(spark, (1, 2)), "value"), 1)
    assert collect_sorted_rows(table.read()) == [(1, 1)]
    table.upsert(make_key_value_df(spark, (1, 3)), 1)
    assert collect_sorted_rows(table.read()) == [(1, 3)]


def test_merge_handles_out_of_order_batches_and_uncommitted_writes(
    spark, odd_dir, tmp_path
):
    table = IpAppTable(spark, str(tmp_path))
    labelled_df = read_table(spark, odd_dir, "train_clicks")
    assert table.merge(read_table(spark, odd_dir, "supplement_clicks"), "day-4")
    initial_rows = collect_sorted_rows(table.read())
    table.merge(labelled_df, "days-1-3")
    next(tmp_path.glob("*days-1-3/_SUCCESS")).unlink()
    assert collect_sorted_rows(table.read()) == initial_rows
    assert [table.merge(labelled_df, "days-1-3") for _ in range(2)] == [True, False]
    assert_matches_sql(table.read(), stored_features_sql.IP_APP_STATISTICS, odd_dir)


def test_merge_rejects_path_traversal_in_batch_name(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="may hold only"):
        table = IpAppTable(spark, str(tmp_path))
        table.merge(read_table(spark, odd_dir, "test_clicks"), "/../x")


def test_fingerprint_depends_on_content_not_row_order(spark):
    datasets = [
        [(1, None), (2, 3)],
        [(None, 1), (2, 3)],
        [(1, None), (2, 3), (2, 3)],
        [],
    ]
    fingerprints = [fingerprint(make_key_value_df(spark, *rows)) for rows in datasets]
    assert len(set(fingerprints)) == len(datasets)
    assert (
        fingerprint(make_key_value_df(spark, (2, 3), (1, None)).repartition(3))
        == fingerprints[0]
    )


def test_features_are_reused_only_for_same_definition_and_dataset(spark, tmp_path):
    def attach_and_check_reuse(store, features=(APPS, POSITION), order_by=("id",)):
        return store.attach(clicks(spark), features, order_by)[1]

    store = FeatureStore(spark, str(tmp_path), "monday")
    assert [attach_and_check_reuse(store), attach_and_check_reuse(store)] == [
        False,
        True,
    ]
    assert not attach_and_check_reuse(replace(store, dataset="tuesday"))
    assert not attach_and_check_reuse(replace(store, recompute=True))
    assert not attach_and_check_reuse(store, [replace(APPS, statistic="count")])
    assert not attach_and_check_reuse(store, order_by=("app", "id"))


def test_partially_written_feature_is_recomputed(spark, tmp_path, reports):
    store = FeatureStore(spark, str(tmp_path), "monday")
    store.attach(clicks(spark), [APPS, POSITION], ["id"])
    for file in [
        *tmp_path.glob("*/apps-*/_SUCCESS"),
        *tmp_path.glob("*/apps-*/part-*"),
    ]:
        file.unlink()
    features_df, _ = store.attach(clicks(spark), [APPS, POSITION], ["id"])
    assert reports("stored features")[-1] == {"reused": 1, "computed": 1}
    assert collect_sorted_rows(features_df.drop("ip", "app")) == [
        (0, 1, 0),
        (1, 1, 1),
        (2, None, None),
    ]


def test_bagging_disables_feature_reuse(spark, odd_dir):
    runs_df = stored_features.stored_feature_reuse(spark, odd_dir, bagging=True)
    assert runs_df.filter("reused").isEmpty()
