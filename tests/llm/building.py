"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = [
    "".join(letters) for letters in product("bdfgklmnprst", "aeiou", "lmnrs", "aeiou")
]

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "row id_hash text_hash size tokens words line lines count counts kept score n_words set_id "
    "component first item shift dropped slot start _slice _salt host path rule targets"
).split()


def prose(seed: int, n_words: int = 80) -> str:
    """Generate sentences of random words, unique to each seed."""
    rng = random.Random(seed)
    pool = VOCABULARY + ["of", "the", "and", "a"] * 120
    return " ".join(
        rng.choice(pool) + "." * (rng.random() < 0.1) for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str = "x") -> str:
    """Replace the words at ``positions`` with new words starting with ``prefix``."""
    words = text.split(" ")
    for i in positions:
        words[i] = f"{prefix}{VOCABULARY[i % len(VOCABULARY)]}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(
    spark: SparkSession, rows: Iterable[Sequence], **types: pa.DataType
) -> DataFrame:
    records = [dict(zip(types, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(types)))


def with_colliding_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: F.lit(f"own {name}") for name in [*COLLIDING_COLUMNS, "a.b"]}
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a ``doc_id, text`` DataFrame with extra columns to test name collisions."""
    return with_colliding_columns(
        table(spark, rows, doc_id=pa.int64(), text=pa.string())
    )


def pages(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a ``page_id, url, html`` DataFrame with extra columns to test name collisions."""
    columns = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    return with_colliding_columns(table(spark, rows, **columns))


def labels(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return with_colliding_columns(
        table(spark, rows, doc_id=pa.int64(), quality=pa.int32())
    )


def benchmark(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return with_colliding_columns(
        table(spark, rows, item_id=pa.int64(), text=pa.string())
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows in the same order as ``collect_sorted_rows``."""
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def assert_columns_untouched(df: DataFrame, input_df: DataFrame) -> None:
    assert df.dtypes == input_df.dtypes
    assert all(
        row[name] == f"own {name}" for row in df.take(1) for name in COLLIDING_COLUMNS
    )


# Null and duplicate ids, duplicate rows, and texts that are null, blank, unusual or very long.
EDGE_CASE_ROWS = [
    (None, None),
    (None, prose(9001)),
    (-5, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c \n"),
    (9004, prose(9004)),
    (9004, prose(9004)),
    (9005, prose(9005)),
    (9005, prose(9006)),
    (
        9007,
        "İSTANBUL\u00a0Straße 😀\x00 漢字\u2028x\x1cy <|endoftext|>  <|endoftext|> it's  \n ok ",
    ),
    (2**62, "\n".join(prose(seed, 400) for seed in range(9100, 9200))),
]
