"""Parsers for the string fields of CSV logs. Invalid values are parsed as null."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickyield.schemas import FIELD_LIMITS, RAW_LOG_SCHEMA

FieldParser = Callable[[str, Column], Column]

_UNSIGNED = r"^[0-9]+\z"
_SIGNED = r"^-?[0-9]+\z"
_FIXED_POINT = r"^-?[0-9]+(\.[0-9]+)?\z"
_FLOATING_POINT = r"^([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]+))?\z"
_INTEGER_ID = r"^([0-9]+)(?:\.0*)?\z"
_TIME = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-2][0-9]:[0-5][0-9]:[0-5][0-9]"
_LONG_DIGITS = 19


def parse_unsigned(text: Column, max_value: int) -> Column:
    """Parse ASCII digits as an integer up to ``max_value``. Leading zeros are allowed."""
    number = F.when(text.rlike(_UNSIGNED), text.try_cast("long"))
    return F.when(number <= max_value, number)


def parse_time(text: Column) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``."""
    return F.when(text.rlike(rf"{_TIME}\z"), text.try_cast("timestamp_ntz"))


def parse_log_field(name: str, text: Column) -> Column:
    """Parse the raw log column ``name`` into its schema type."""
    if name in FIELD_LIMITS:
        return parse_unsigned(text, FIELD_LIMITS[name]).cast(
            RAW_LOG_SCHEMA[name].dataType
        )
    return parse_time(text)


def parse_typed_field(name: str, text: Column) -> Column:
    """Parse like ``parse_log_field``, but accept the full range of the column's type.

    This includes negative values, large ids and fractional seconds. A ``click_id`` must be
    unsigned, but may end in a decimal point and zeros.
    """
    if name == "click_id":
        return F.regexp_extract(text, _INTEGER_ID, 1).try_cast("long")
    pattern = _SIGNED if name in FIELD_LIMITS else _TIME + r"(\.[0-9]{1,6})?\z"
    return F.when(text.rlike(pattern), text.try_cast(RAW_LOG_SCHEMA[name].dataType))


def parse_exported_field(name: str, text: Column) -> Column:
    """Parse like ``parse_typed_field``, plus export formats: ``12.0``, ``1.8e7``, ISO times."""
    if name not in FIELD_LIMITS:
        return parse_typed_field(
            name, F.left(F.replace(text, F.lit("T"), F.lit(" ")), F.lit(26))
        )
    is_integer = text.try_cast("double") % 1 == 0
    number = F.coalesce(text.try_cast("long"), F.when(is_integer, whole_id(text)))
    return number.try_cast(RAW_LOG_SCHEMA[name].dataType)


def get_type_checks(text: Column) -> dict[str, Column]:
    """Return a predicate for each candidate type in schema inference, narrowest first."""
    return {
        "bigint": text.rlike(_SIGNED) & text.try_cast("long").isNotNull(),
        "double": text.rlike(_FIXED_POINT),
        "timestamp": parse_time(text).isNotNull(),
    }


def whole_id(text: Column) -> Column:
    """Parse a floating-point string such as ``12.0`` or ``1.8e7`` as a long, truncated toward zero.

    The decimal point is shifted within the string, so ids stay exact beyond a double's 53 bits.
    """
    text = F.trim(text)
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(text, _FLOATING_POINT, group) for group in (1, 2, 3, 4)
    )
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    shift = F.coalesce(F.nullif(exponent, F.lit("")).cast("double"), F.lit(0.0))
    width = F.length(digits) - F.length(fraction) + shift
    # Cap the width at one digit more than a long can hold, so larger numbers still overflow.
    width = F.greatest(F.least(width, F.lit(_LONG_DIGITS + 1)), F.lit(0)).cast("int")
    integer_text = F.concat(sign, F.lit("0"), F.rpad(digits, width, "0"))
    return F.when(text.rlike(_FLOATING_POINT), integer_text.try_cast("long"))
