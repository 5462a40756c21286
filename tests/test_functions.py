from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickyield.functions.fields import parse_time, parse_unsigned, whole_id
from clickyield.functions.keys import category_key
from clickyield.functions.scores import finite_or_null, hard_label, format_probability
from clickyield.functions.times import epoch_second, hour_start

NAN = float("nan")
hypothesis_settings = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def apply(spark, expression, dtype, values):
    df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
    return [row[0] for row in df.select(expression).collect()]


def test_epoch_second_floors_and_ignores_session_timezone(strained):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 500000),
        datetime(2025, 3, 9, 2, 30, 0, 999999),
    ]
    timestamps.append(None)
    assert apply(strained, epoch_second("value"), "timestamp_ntz", timestamps) == [
        -1,
        1741487400,
        None,
    ]


def test_hour_start_preserves_hour_in_session_timezone_dst_gap(strained):
    timestamps = [datetime(2025, 3, 9, 2, 30)]
    assert apply(strained, hour_start("value"), "timestamp_ntz", timestamps) == [
        datetime(2025, 3, 9, 2)
    ]


def test_category_key_encodes_null_as_nan(spark):
    assert apply(spark, category_key("value", "value"), "int", [7, None]) == [
        "7_7",
        "nan_nan",
    ]


def test_parse_unsigned_accepts_only_ascii_digits_within_limit(spark):
    texts = ["255", "0" * 30 + "7", "256", "-0", " 1", "1\n", "1.0", "١", ""]
    actual = apply(spark, parse_unsigned(F.col("value"), 255), "string", texts)
    assert actual == [255, 7, *[None] * 7]


def test_parse_time_requires_valid_date_and_exact_format(spark):
    texts = [
        "2024-02-29 23:59:59",
        "2023-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2024-02-29",
    ]
    expected = [datetime(2024, 2, 29, 23, 59, 59), None, None, None]
    assert apply(spark, parse_time(F.col("value")), "string", texts) == expected


def test_whole_id_handles_extreme_exponents_and_lengths(spark):
    cases = {
        "0e99999999999999999999": 0,
        "1e-99999999999999999999": 0,
        "1e99999999999999999999": None,
        "0." + "0" * 60 + "12e62": 12,
        "1" + "0" * 60 + "e-60": 1,
        "0." + "9" * 60: 0,
        "-9223372036854775809": None,
    }
    assert apply(spark, whole_id(F.col("value")), "string", cases) == list(
        cases.values()
    )


@hypothesis_settings
@given(
    st.lists(
        st.from_regex(
            r"[+-]?[0-9]{1,21}(\.[0-9]{0,21})?([eE][+-]?[0-9]{1,2})?", fullmatch=True
        ),
        min_size=20,
    )
)
def test_whole_id_matches_exact_decimal_arithmetic(spark, texts):
    exact_values = [int(Decimal(text)) for text in texts]
    expected = [value if -(2**63) <= value < 2**63 else None for value in exact_values]
    assert apply(spark, whole_id(F.col("value")), "string", texts) == expected


@hypothesis_settings
@given(st.lists(st.floats(0, 1), min_size=50))
def test_format_probability_rounds_half_up_without_scientific_notation(spark, scores):
    scores = [*scores, 1e-9, 5e-10, 0.9999999995]
    expected = [
        f"{Decimal(repr(s)).quantize(Decimal('1e-9'), ROUND_HALF_UP):f}" for s in scores
    ]
    assert apply(spark, format_probability("value"), "double", scores) == expected


def test_format_probability_returns_null_for_invalid_scores(spark):
    assert (
        apply(spark, format_probability("value"), "double", [None, NAN, -0.1, 1e300])
        == [None] * 4
    )


def test_hard_label_threshold_is_exclusive(spark):
    assert apply(spark, hard_label("value"), "double", [0.5, 0.51, NAN, None]) == [
        0,
        1,
        None,
        None,
    ]


def test_finite_or_null_returns_null_for_nan_and_infinity(spark):
    values = [-2.5, NAN, float("inf"), float("-inf")]
    assert apply(spark, finite_or_null("value"), "double", values) == [
        -2.5,
        None,
        None,
        None,
    ]
