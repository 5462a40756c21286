"""Identify a text's language from the rank order of its most frequent character n-grams.

The distance to a language is the sum of the n-gram rank differences between the text's profile and
the language's (the out-of-place measure). The nearest language is predicted (Cavnar and Trenkle,
"N-Gram-Based Text Categorization", 1994).
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickyield.llm.words import iter_text_chunks
from clickyield.session import ensure_min_partitions
from clickyield.workspace import ship_package

UNDETERMINED = "und"

_BITS_PER_CHARACTER = 21
_WORD_BOUNDARY = ord(" ")
_CHARACTERS_AT_ONCE = 2**20


@dataclass(frozen=True)
class LanguageProfiles:
    """Ranked n-gram profiles for a set of languages.

    ``ranks[i, j]`` is the rank of ``grams[i]`` in the profile of ``languages[j]``, or -1 if absent.
    ``grams`` is sorted and ends with a sentinel that never occurs in a text.
    """

    size: int
    languages: Sequence[str]
    grams: np.ndarray
    ranks: np.ndarray

    @classmethod
    def learn(
        cls, labelled: DataFrame, size: int = 500, max_languages: int = 300
    ) -> LanguageProfiles:
        """Fit a profile per ``lang`` from the ``size`` most frequent n-grams across its texts.

        Rows with no language or no letters are ignored. To bound the model size, more than
        ``max_languages`` languages raises ``ValueError``.
        """
        ship_package(labelled.sparkSession)
        texts = ensure_min_partitions(
            labelled.select(F.col("lang").cast("string"), "text").dropna()
        )
        rank_window = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
        top_ngrams = (
            texts.mapInArrow(_count_by_language, "lang string, gram long, count long")
            .groupBy("lang", "gram")
            .agg(F.sum("count").alias("count"))
            .select("lang", "gram", F.row_number().over(rank_window).alias("place"))
            .filter(F.col("place") <= size)
            .orderBy("lang", "place")
            .limit(size * max_languages + 1)
            .toArrow()
        )
        languages, col_indices = np.unique(
            top_ngrams["lang"].to_numpy(), return_inverse=True
        )
        if len(languages) > max_languages:
            raise ValueError(f"lang has more than {max_languages} values")
        ngrams, row_indices = np.unique(
            top_ngrams["gram"].to_numpy(), return_inverse=True
        )
        ranks = np.full(
            (len(ngrams) + 1, len(languages)), -1, np.min_scalar_type(-size)
        )
        ranks[row_indices, col_indices] = top_ngrams["place"].to_numpy() - 1
        return cls(
            size, languages.tolist(), np.append(ngrams, np.iinfo(np.int64).max), ranks
        )

    def nearest(self, text: str) -> tuple[str, float]:
        """Return the nearest language and its score, 1 - distance / maximum possible distance."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = count_grams(text)
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        indices = np.searchsorted(self.grams, profile)
        ranks = self.ranks[np.where(self.grams[indices] == profile, indices, -1)]
        rank_diffs = np.abs(ranks - np.arange(len(profile))[:, None])
        distances = np.where(ranks < 0, self.size, rank_diffs).sum(axis=0)
        best_idx = distances.argmin()
        return self.languages[best_idx], float(
            1 - distances[best_idx] / (self.size * len(profile))
        )


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (0 to 1) per input row, regardless of its id.

    Null texts and texts with no letters get ``und`` and 0, as do all texts if ``profiles`` is
    empty. Frequency ties are broken by n-gram length and code points, and distance ties by
    language name.
    """
    ship_package(documents.sparkSession)
    result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [
            profiles.nearest(text)
            for chunk in iter_text_chunks(texts)
            for text in chunk.to_pylist()
        ]
        return pa.array(predictions, result_type)

    texts = ensure_min_partitions(documents.select("doc_id", "text"))
    return texts.select("doc_id", predict("text").alias("found")).select(
        "doc_id", "found.*"
    )


def count_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of a text in ascending order, along with their counts.

    Each n-gram is one to three characters of a lowercased, space-padded word, packed into a single
    integer.
    """
    code_points = _get_case_folding_table()[
        np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    ]
    offsets = range(0, len(code_points) - 1, _CHARACTERS_AT_ONCE)
    return _merge_ngram_counts(
        _count_chunk_ngrams(code_points[i : i + _CHARACTERS_AT_ONCE + 2])
        for i in offsets
    )


@cache
def _get_case_folding_table() -> np.ndarray:
    """Map letters and combining marks to lowercase, and other code points to the word boundary."""
    table = np.full(sys.maxunicode + 1, _WORD_BOUNDARY, np.int32)
    for character in filter(str.isprintable, map(chr, range(len(table)))):
        if unicodedata.category(character)[0] in "LM":
            table[ord(character)] = ord(character.lower()[0])
    return table


def _count_chunk_ngrams(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that start within the first ``_CHARACTERS_AT_ONCE`` characters."""
    unigrams = code_points.astype(np.int64)
    in_word = code_points != _WORD_BOUNDARY
    bigrams = unigrams[:-1] << _BITS_PER_CHARACTER | unigrams[1:]
    trigrams = bigrams[:-1] << _BITS_PER_CHARACTER | unigrams[2:]
    chunk_slice = slice(_CHARACTERS_AT_ONCE)
    ngrams = (
        unigrams[chunk_slice][in_word[chunk_slice]],
        bigrams[chunk_slice][(in_word[:-1] | in_word[1:])[chunk_slice]],
        trigrams[in_word[1:-1]],
    )
    return np.unique(np.concatenate(ngrams), return_counts=True)


def _merge_ngram_counts(
    partial_counts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    partial_counts = list(partial_counts)
    if len(partial_counts) == 1:
        return partial_counts[0]
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
    return ngrams, np.bincount(inverse_indices, counts).astype(np.int64)


def _count_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            chunk_texts = (
                " ".join(chunk.to_pylist()) for chunk in iter_text_chunks(texts)
            )
            ngrams, counts = _merge_ngram_counts(map(count_grams, chunk_texts))
            languages = pa.repeat(language, len(ngrams))
            yield pa.record_batch({"lang": languages, "gram": ngrams, "count": counts})
