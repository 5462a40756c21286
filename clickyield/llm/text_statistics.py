"""Compute exact full-text counts and the derived ratios used as quality features."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.llm.rows import ROW_KEY, row_key
from clickyield.llm.words import (
    TextSegments,
    iter_text_chunks,
    split_lines,
    split_words,
)
from clickyield.session import ensure_min_partitions
from clickyield.workspace import materialize, ship_package

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_short_words",
    "n_capital_words",
    "n_digit_words",
    "n_bare_words",
    "n_sentence_ends",
)

# Maps each ratio name to its (numerator, denominator) columns.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols": ("n_symbols", "word_chars"),
    "dup_lines": ("n_dup_lines", "n_lines"),
    "repeat_words": ("n_repeat_words", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "short_words": ("n_short_words", "n_words"),
    "capital_words": ("n_capital_words", "n_words"),
    "digit_words": ("n_digit_words", "n_words"),
    "bare_words": ("n_bare_words", "n_words"),
    "sentence_ends": ("n_sentence_ends", "n_words"),
}


def text_counts(text: str | Column) -> Column:
    """Return a text's ``COUNTS`` as a struct, all 0 for null. Words are split on ASCII whitespace.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts those in ``#*$%&|<>``.
    Blank lines are ignored, and ``n_dup_lines`` counts duplicates of an earlier line.
    ``n_repeat_words`` counts words in repeated trigrams. Short words consist of one to three
    letters, capital words are all uppercase, and bare words have no alphanumeric characters.
    """
    return F.arrow_udf(_count_batch, ", ".join(f"{name} long" for name in COUNTS))(text)


def document_counts(documents: DataFrame) -> DataFrame:
    """Return a materialized DataFrame with ``doc_id``, ``COUNTS`` and ``ROW_KEY`` for every row."""
    ship_package(documents.sparkSession)
    texts = ensure_min_partitions(documents.select("doc_id", "text"))
    counts_df = texts.select("doc_id", text_counts("text").alias("counts"), *row_key())
    return materialize(counts_df.select("doc_id", "counts.*", *ROW_KEY))


def statistics_vector(names: Sequence[str]) -> Column:
    """Return the named ``COUNTS`` or ``RATIOS`` as a double array. Division by zero gives 0."""

    def get_statistic(name: str) -> Column:
        if name not in RATIOS:
            return F.col(name).cast("double")
        return F.coalesce(F.try_divide(*RATIOS[name]), F.lit(0.0))

    return F.array(*map(get_statistic, names))


def join_quality_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join on ``doc_id``, returning each row once per distinct ``quality`` label (0 or 1)."""
    valid_df = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .distinct()
    )
    return df.join(valid_df, "doc_id")


def _count_batch(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays([_count_chunk(chunk) for chunk in iter_text_chunks(texts)])


def _count_chunk(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    lines = split_lines(texts)
    lengths = pc.utf8_length(words.vocabulary)
    is_uppercase = pc.and_(pc.utf8_is_upper(words.vocabulary), pc.greater(lengths, 1))

    def count_matching_words(pattern: str) -> np.ndarray:
        return words.total(pc.match_substring_regex(words.vocabulary, pattern))

    counts = {
        "n_words": words.count(),
        "word_chars": words.total(lengths),
        "n_symbols": words.total(
            pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]")
        ),
        "n_dup_lines": lines.count() - _count_distinct(lines),
        "n_repeat_words": words.count(_flag_repeated_ngrams(words, 3)),
        "n_lines": lines.count(),
        "n_distinct_words": _count_distinct(words),
        "n_short_words": count_matching_words(r"^\pL{1,3}$"),
        "n_capital_words": words.total(is_uppercase),
        "n_digit_words": count_matching_words("[0-9]"),
        "n_bare_words": words.count() - count_matching_words(r"[\pL\pN]"),
        "n_sentence_ends": count_matching_words("[.!?。]$"),
    }
    return pa.StructArray.from_arrays([counts[name] for name in COUNTS], COUNTS)


def _count_distinct(segments: TextSegments) -> np.ndarray:
    base = max(len(segments.vocabulary), 1)
    pairs = np.sort(segments.owners * base + segments.codes)
    return np.bincount(
        pairs[np.diff(pairs, prepend=-1) > 0] // base, minlength=segments.text_count
    )


def _flag_repeated_ngrams(words: TextSegments, n: int) -> np.ndarray:
    """Return a mask of the words in any n-gram that occurs more than once in the same text.

    N-grams are extended one word at a time and dictionary-encoded at each step, which avoids hash
    collisions. Those that have become unique are pruned after each step.
    """
    starts = np.flatnonzero(words.owners[: 1 - n] == words.owners[n - 1 :])
    ngram_ids = words.owners[starts]
    for offset in range(n):
        extended_keys = pa.array(
            ngram_ids * len(words.vocabulary) + words.codes[starts + offset]
        )
        ngram_ids = (
            extended_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    mask = np.zeros(len(words.codes), bool)
    mask[starts[:, None] + np.arange(n)] = True
    return mask
