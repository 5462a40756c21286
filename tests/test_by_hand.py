"""Test jobs on a small click dataset against hand-computed results."""

from datetime import datetime

import pytest
from clickyield.plans import features, profiles, score_files
from tests.building import physical_plan, write_rows
from tests.comparing import collect_sorted_rows

NINE = datetime(2025, 5, 12, 9, 30)
TEN = datetime(2025, 5, 12, 10)
NAN = float("nan")

TABLES = {
    "train_clicks": [
        (30, 1, 7, 1, 1, 100, NINE, None, 0),
        (10, 1, 7, 1, 1, 101, NINE, TEN, 1),
        (20, 1, 8, 1, 1, None, TEN, None, 0),
        (40, 2, 8, 1, 2, 102, TEN, None, 255),
        (50, None, 9, 1, 2, 102, None, None, None),
    ],
    "supplement_clicks": [(0, 1, 7, 1, 1, 103, NINE), (1, 3, 7, 1, 1, 104, TEN)],
    "test_clicks": [
        (6, 2, 8, 1, 2, 100, TEN),
        (5, 1, 7, 1, 1, 100, NINE),
        (7, None, 7, 1, 1, 100, NINE),
        (8, 3, 9, 1, 1, 100, NINE),
    ],
    "predictions": [
        *[
            ("run_a.csv.gz", *row)
            for row in [(5, 0.995), (5, NAN), (6, 1.0), (6, 0.5), (7, 0.99)]
        ],
        *[("run_a.csv.gz", *row) for row in [(8, 0.001), (9, 1.0), (None, 1.0)]],
        ("run_b.csv.gz", 5, 0.25),
        ("run_c.csv.gz", 4, None),
        ("bag/member_0.csv.gz", 3, 0.5),
    ],
    "prepared_train": [(row_id, *[None] * 24) for row_id in (9, 2, 4)],
    "prepared_valid": [(3, *[None] * 24)],
    "prepared_test": [(click_id, *[None] * 23) for click_id in (8, 1, 7)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    tmp_dir = tmp_path_factory.mktemp("by_hand")
    for name, rows in TABLES.items():
        write_rows(tmp_dir, name, rows)
    return str(tmp_dir)


def test_log_profile(spark, data_dir):
    actual = collect_sorted_rows(profiles.log_profile(spark, data_dir))
    assert len(actual) == 23
    assert ("train_clicks", "attributed_time", 7, "timestamp", 9, 5, 1) in actual
    assert ("test_clicks", "ip", 1, "integer", 7, 4, 3) in actual


def test_value_frequencies(spark, data_dir):
    assert collect_sorted_rows(profiles.value_frequencies(spark, data_dir)) == [
        *[
            ("app", 7, 2, 1),
            ("app", 8, 2, 2),
            ("app", 9, 1, 3),
            ("ip", 1, 3, 1),
            ("ip", 2, 1, 2),
        ],
        *[("is_attributed", *row) for row in [(0, 2, 1), (1, 1, 2), (255, 1, 3)]],
    ]
    assert collect_sorted_rows(
        profiles.approx_frequent_ips(spark, data_dir, share=0.6)
    ) == [(1, 3)]


def test_feature_ranges_are_computed_without_windows(spark, tmp_path):
    write_rows(
        tmp_path,
        "train_clicks",
        [(n, 1, 7, 1, 1, n, NINE, None, 0) for n in range(256)],
    )
    write_rows(
        tmp_path, "test_clicks", [(0, 1, 8, 1, 1, 0, TEN), (1, None, 7, 1, 1, 0, TEN)]
    )
    ranges_df = profiles.feature_range_check(spark, str(tmp_path))
    actual = {name: tuple(rest) for name, *rest in collect_sorted_rows(ranges_df)}
    assert actual["x0"] == actual["x6"] == (256, 255, 257, False)
    assert (actual["x2"], actual["ip_tcount"]) == (
        (2, 255, 0, True),
        (256, 65535, 0, True),
    )
    assert "Window" not in physical_plan(ranges_df)


def test_context_features(spark, data_dir):
    assert collect_sorted_rows(
        features.supplement_context_features(spark, data_dir)
    ) == [
        (5, 3, 3, 3, 3, 4, 2),
        (6, None, None, None, None, 0, None),
        (7, None, None, None, None, 4, None),
        (8, None, None, None, 1, None, 1),
    ]


def test_approx_distinct_features_do_not_use_windows(spark, data_dir):
    assert "Window" not in physical_plan(
        features.approx_distinct_features(spark, data_dir)
    )


def test_align_prediction_files(spark, data_dir):
    assert collect_sorted_rows(score_files.align_prediction_files(spark, data_dir)) == [
        *[(4, None, None, None), (5, 0.995, 0.25, None), (6, 0.75, None, None)],
        *[(7, 0.99, None, None), (8, 0.001, None, None), (9, 1.0, None, None)],
    ]
