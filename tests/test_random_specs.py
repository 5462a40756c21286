"""Check random feature specs against a row-by-row reference implementation on each code path."""

import random
import statistics

import pandas as pd
import pytest

from clickyield.operators.features import add_features
from clickyield.operators.statistics import (
    GROUP_STATISTICS,
    SEQUENCE_STATISTICS,
    Feature,
)

COLUMNS = ("ip", "app", "os", "time")


def make_random_rows(rng):
    choices = [None, 0, 0, 0, 1, 2, 7]
    return [
        {"id": i, **{name: rng.choice(choices) for name in COLUMNS}} for i in range(150)
    ]


def make_random_feature(rng, statistic):
    keys = rng.sample(COLUMNS, rng.randint(1, 3))
    horizon = rng.choice([None, 99]) if statistic == "next_gap" else None
    return Feature(statistic, statistic, keys, rng.choice(COLUMNS), horizon)


def compute_expected_value(feature, row, rows):
    if any(row[key] is None for key in feature.keys):
        return None
    group = [
        other for other in rows if all(other[key] == row[key] for key in feature.keys)
    ]
    if feature.is_sequence:
        return (
            None
            if row["time"] is None
            else compute_expected_sequence_value(feature, row, group)
        )
    values = [
        other[feature.column] for other in group if other[feature.column] is not None
    ]
    min_count, agg_func = {
        "count": (0, len),
        "mean": (1, statistics.mean),
        "variance": (2, statistics.variance),
        "skewness": (3, lambda numbers: pd.Series(numbers).skew()),
    }.get(feature.statistic, (0, lambda numbers: len(set(numbers))))
    return agg_func(values) if len(values) >= min_count else None


def compute_expected_sequence_value(feature, row, group):
    ordered_rows = [other for other in group if other["time"] is not None]
    ordered_rows.sort(key=lambda other: (other["time"], other["id"]))
    position = ordered_rows.index(row)
    if feature.statistic == "position":
        return position
    values = [None, *(other[feature.column] for other in ordered_rows), feature.horizon]
    earlier, later = values[position + (feature.statistic == "next_gap") :][:2]
    return None if None in (earlier, later) else later - earlier


@pytest.mark.parametrize("session", ["spark", "strained"])
@pytest.mark.parametrize("seed", range(3))
def test_all_statistics_match_reference_on_random_keys(request, session, seed):
    rng = random.Random(seed)
    rows = make_random_rows(rng)
    features = [
        make_random_feature(rng, name)
        for name in GROUP_STATISTICS + SEQUENCE_STATISTICS
    ]
    schema = "id long, ip long, app int, os int, time long"
    df = request.getfixturevalue(session).createDataFrame(rows, schema)
    actual_rows = add_features(df, features, ["time", "id"], ["ip"]).collect()
    for row, actual in zip(rows, sorted(actual_rows), strict=True):
        expected = {
            feature.name: compute_expected_value(feature, row, rows)
            for feature in features
        }
        assert actual.asDict() == pytest.approx(row | expected, abs=1e-9)
