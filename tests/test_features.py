import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from clickyield.operators import recipes
from clickyield.operators.features import add_context_features, add_features
from clickyield.operators.sampling import for_each_member
from clickyield.operators.skew import Lookup, find_hot_keys
from clickyield.operators.statistics import Feature
from clickyield.plans import features, features_sql
from clickyield.sources.tables import read_logs, read_prepared
from tests.building import physical_plan, with_settings
from tests.comparing import assert_same_rows, connect, collect_sorted_rows

IP = ("ip",)
CLICKS = [
    (0, 1, 7, 100),
    (1, 1, 7, 100),
    (2, 1, 8, 160),
    (3, 1, None, 130),
    (4, 2, 7, 200),
]
CLICKS += [(5, None, 7, 210)]
parametrize_execution_paths = pytest.mark.parametrize(
    ("session", "anchor"),
    [("spark", IP), ("spark", ()), ("strained", IP)],
    ids=["windows", "broadcast", "salted"],
)


def sample_clicks(spark):
    return spark.createDataFrame(CLICKS, "row_id long, ip long, app int, t long")


def make_skewed_df(spark, hot_key):
    ip_col = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id") % 3001)
    return spark.range(60_000).select(
        "id", ip_col.alias("ip"), (F.col("id") % 7).alias("app")
    )


def get_max_partition_fraction(df):
    checksum = F.sum(F.hash(*df.columns))
    partitions = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), checksum)
        .collect()
    )
    return max(partition.rows for partition in partitions) / sum(
        partition.rows for partition in partitions
    )


@parametrize_execution_paths
def test_features_match_hand_computed_values(request, session, anchor):
    specs = [
        Feature("rows", "count", IP),
        Feature("apps", "count", IP, "app"),
        Feature("distinct_apps", "distinct", IP, "app"),
        Feature("position", "position", IP),
        Feature("next", "next_gap", IP, "t"),
        Feature("next_or_horizon", "next_gap", IP, "t", horizon=3_000_000_000),
        Feature("previous", "previous_gap", IP, "t"),
    ]
    df = sample_clicks(request.getfixturevalue(session))
    assert collect_sorted_rows(
        add_features(df, specs, ["t", "row_id"], anchor).drop("ip", "app", "t")
    ) == [
        (0, 4, 3, 2, 0, 0, 0, None),
        (1, 4, 3, 2, 1, 30, 30, 0),
        (2, 4, 3, 2, 3, None, 2_999_999_840, 30),
        (3, 4, 3, 2, 2, 30, 30, 30),
        (4, 1, 1, 1, 0, None, 2_999_999_800, None),
        (5, *[None] * 7),
    ]


@parametrize_execution_paths
def test_moments_of_small_and_constant_groups(request, session, anchor):
    groups = {
        1: [1, 2, 4, 9, None],
        2: [2, 2, 2],
        3: [1, 2],
        4: [1],
        5: [None],
        6: [1, 2, 3],
    }
    rows = [(ip, value) for ip, group in groups.items() for value in group]
    df = request.getfixturevalue(session).createDataFrame(rows, "ip long, value int")
    specs = [
        Feature(name, name, IP, "value") for name in ("mean", "variance", "skewness")
    ]
    moments = {
        ip: rest for ip, _, *rest in add_features(df, specs, anchor=anchor).collect()
    }
    assert moments == {
        1: pytest.approx([4, 12.666667, 1.330938], abs=1e-6),
        2: [2, 0, 0],
        3: [1.5, 0.5, None],
        4: [1, None, None],
        5: [None, None, None],
        6: [2, 1, 0],
    }


def test_out_of_order_click_produces_negative_gap_in_file_order(spark):
    gaps_df = add_features(
        sample_clicks(spark), [Feature("gap", "next_gap", IP, "t")], ["row_id"], IP
    )
    assert [gap for _, gap in collect_sorted_rows(gaps_df.select("row_id", "gap"))][
        :4
    ] == [0, 60, -30, None]


@pytest.mark.parametrize(
    ("spec", "message"),
    [
        (("x", "median", IP, "app"), "unknown statistic"),
        (("x", "mean", IP, "price"), "missing columns price"),
        (("x", "count", ("country",)), "missing columns country"),
        (("x", "mean", IP), "needs a value column"),
        (("x", "count", ()), "at least one column"),
        (("x", "count", IP, None, 5), "only next_gap"),
        (("APP", "count", IP), "already taken"),
    ],
)
def test_rejects_invalid_specs(spark, small_dir, spec, message):
    with pytest.raises(ValueError, match=message):
        features.spec_driven_features(spark, small_dir, specs=[Feature(*spec)])


def test_sequence_features_require_row_order(spark):
    with pytest.raises(ValueError, match="needs a row order"):
        add_context_features(
            sample_clicks(spark), sample_clicks(spark), [Feature("x", "position", IP)]
        )


def test_features_are_computed_independently_per_member(spark, odd_dir):
    logs_df = read_logs(spark, odd_dir)
    samples_df = for_each_member(logs_df, [0, 1]).filter(
        F.pmod("id", F.lit(3)) != F.col("member")
    )
    result_df = recipes.add_extended_predictors(samples_df, per="member").filter(
        "member = 1"
    )
    assert_same_rows(
        result_df, recipes.add_extended_predictors(samples_df.filter("member = 1"))
    )


def test_standard_predictors_use_one_shuffle_and_no_python_udfs(spark, small_dir):
    plan = physical_plan(recipes.add_standard_predictors(read_logs(spark, small_dir)))
    assert re.findall(r"- Exchange (\w+\(\w+)", plan) == ["hashpartitioning(ip"]
    assert "Python" not in plan


def test_features_prune_unused_columns(spark, small_dir):
    plan = physical_plan(features.running_click_counts(spark, small_dir))
    assert "ReadSchema: struct<row_id:bigint,ip:bigint,device:int,os:int>" in plan


@pytest.mark.parametrize("hot_key", [-1, None])
def test_hot_key_does_not_cause_partition_skew(strained, hot_key):
    df = make_skewed_df(strained, hot_key)
    specs = [
        Feature("position", "position", IP),
        Feature("apps", "distinct", IP, "app"),
    ]
    assert len(find_hot_keys(df, IP)) == 1
    with with_settings(strained, {"spark.sql.adaptive.enabled": "false"}):
        for spec in specs:
            assert (
                get_max_partition_fraction(add_features(df, [spec], ["id"], IP)) < 0.25
            )


def test_large_groups_are_shuffled_once_regardless_of_lookup_size(strained, capsys):
    df = make_skewed_df(strained, 5).withColumn("payload", F.col("id") * 2)
    specs = [
        Feature("position", "position", IP),
        Feature("step", "next_gap", ("ip", "app"), "id"),
        Feature("apps", "distinct", IP, "app"),
        Feature("clicks", "count", ("ip", "app")),
    ]
    add_features(df, specs, ["id"]).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert sum("payload" in columns for columns in exchange_inputs) == 1


def test_lookup_broadcasts_only_tables_within_size_threshold(spark):
    df = make_skewed_df(spark, 5)
    lookup_df = spark.range(3000).selectExpr("int(id) AS ip", "-id AS value")
    broadcast_join_df = Lookup.of(lookup_df, IP, df).attach(df)
    settings = {
        "spark.clickyield.broadcastMaxBytes": "1000",
        "spark.clickyield.hotKeyMinRows": "1",
    }
    with with_settings(spark, settings):
        salted_lookup = Lookup.of(lookup_df, IP, df)
    assert "SortMergeJoin" not in physical_plan(broadcast_join_df)
    assert salted_lookup.salts and "SortMergeJoin" in physical_plan(
        salted_lookup.attach(df)
    )
    assert_same_rows(salted_lookup.attach(df), broadcast_join_df)


def test_approx_distinct_is_within_five_percent_at_high_cardinality(spark):
    df = spark.range(200_000).withColumn("app", F.floor(F.log2(F.col("id") + 1)))
    exact_spec = Feature("exact", "distinct", ("app",), "id")
    counts_df = add_features(
        df, [exact_spec, replace(exact_spec, name="near", statistic="approx_distinct")]
    )
    assert counts_df.filter("abs(near - exact) > 0.05 * exact").isEmpty()


def test_approx_distinct_matches_exact_counts_including_nulls_and_zeros(
    strained, odd_dir
):
    approx_df = features.approx_distinct_features(strained, odd_dir)
    exact_sql = (
        f"SELECT {', '.join(approx_df.columns)} FROM ({features_sql.STANDARD_FEATURES})"
    )
    assert_same_rows(approx_df, connect(odd_dir).sql(exact_sql).to_arrow_table())


def test_feature_table_is_partitioned_by_split(spark, odd_dir, tmp_path):
    features_df = features.standard_features(spark, odd_dir, output_dir=str(tmp_path))
    partition_df = spark.read.parquet(f"{tmp_path}/standard_features/split=test")
    assert_same_rows(partition_df, features_df.filter("split = 'test'").drop("split"))


def test_multi_gap_tables_load_as_prepared_tables(spark, odd_dir, tmp_path):
    features_df = features.multi_gap_features(
        spark, odd_dir, output_dir=str(tmp_path), holdout_rows=7
    )
    assert features_df.filter("split = 'valid'").count() == 7
    assert_same_rows(read_prepared(spark, f"{tmp_path}/prepared"), features_df)


def test_downcasting_preserves_feature_values(spark, odd_dir):
    downcast_df = features.narrowed_features(spark, odd_dir)
    expected = connect(odd_dir).sql(
        f"{features_sql.STANDARD_FEATURES} ORDER BY split, id"
    )
    assert {dtype for _, dtype in downcast_df.dtypes[2:]} == {"int", "float"}
    for actual_row, expected_row in zip(
        collect_sorted_rows(downcast_df), expected.fetchall(), strict=True
    ):
        assert actual_row[:2] == expected_row[:2] and actual_row[2:] == pytest.approx(
            expected_row[2:]
        )


@pytest.mark.parametrize("count", [20_000, 80_000])
@pytest.mark.parametrize("anchor", [IP, ()], ids=["windows", "slices"])
def test_sort_partition_size_stays_bounded_as_input_grows(spark, count, anchor):
    df = spark.range(count).withColumn("ip", F.expr("id DIV 5"))
    with with_settings(spark, {"spark.clickyield.sortTaskRows": "2000"}):
        numbered_df = add_features(
            df, [Feature("place", "position", IP)], ["id"], anchor
        )
        by_partition = numbered_df.withColumn("task", F.spark_partition_id()).groupBy(
            "task"
        )
        sizes = [
            size
            for _, size in by_partition.agg(
                F.expr("count_if(place = id % 5)")
            ).collect()
        ]
    assert sum(sizes) == count and max(sizes) < 6000


def test_large_approx_distinct_lookups_share_one_input_shuffle(spark):
    specs = [
        Feature("apps", "approx_distinct", IP, "app"),
        Feature("times", "approx_distinct", ("ip", "app"), "t"),
    ]
    with with_settings(spark, {"spark.clickyield.broadcastMaxBytes": "0"}):
        result_df = add_features(sample_clicks(spark), specs, anchor=IP)
    assert physical_plan(result_df).count("Exchange") == 1 + len(specs)
    expected = [
        (0, 2, 1),
        (1, 2, 1),
        (2, 2, 1),
        (3, 2, None),
        (4, 1, 1),
        (5, None, None),
    ]
    assert collect_sorted_rows(result_df.select("row_id", "apps", "times")) == expected


def test_sliced_sequence_feature_shares_one_sort_between_window_and_join(spark):
    df = spark.range(9000).withColumn("ip", F.col("id") % 3)
    numbered_df = add_features(df, [Feature("place", "position", IP)], ["id"])
    carryover_table_sorts = 2
    assert physical_plan(numbered_df).count("Sort [") == 1 + carryover_table_sorts
    assert numbered_df.filter("place = id DIV 3").count() == 9000
