import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from clickyield.llm import language_id
from clickyield.llm.language_id import LanguageProfiles, count_grams, identify_languages
from tests.comparing import collect_sorted_rows
from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    table,
    with_colliding_columns,
)

# Syllables for synthetic languages, two of which are similar.
SYLLABLES = {
    "aa": "ka lo mi tu ne",
    "ab": "ka lo mi su re",
    "cy": "да ко ми ру",
    "zh": "山 水 火 木",
}


def generate_text(language, seed):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return ", ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(20)
    ).title()


def learn(spark, rows, **options):
    labelled_df = table(spark, rows, lang=pa.string(), text=pa.string())
    return LanguageProfiles.learn(with_colliding_columns(labelled_df), **options)


def top_ngrams(text, size):
    padded = [
        f" {word} " for word in re.findall(r"[^\W\d_]+", text.replace("İ", "i").lower())
    ]
    counts = Counter(
        w[i : i + n] for w in padded for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    return sorted(
        counts.keys() - {" "}, key=lambda gram: (-counts[gram], len(gram), gram)
    )[:size]


def test_predictions_match_reference_out_of_place_distance_and_true_labels(spark):
    train_rows = [
        (language, generate_text(language, seed))
        for language in SYLLABLES
        for seed in range(20)
    ]
    profiles = learn(
        spark, [*train_rows, (None, "ka"), ("aa", None), ("no letters", "12")], size=60
    )
    reference_profiles = {
        lang: top_ngrams(" ".join(t for label, t in train_rows if label == lang), 60)
        for lang in SYLLABLES
    }

    def reference_predict(text):
        ngrams = top_ngrams(text or "", 60)
        distance, language = min(
            (
                sum(
                    abs(rank - profile.index(g)) if g in profile else 60
                    for rank, g in enumerate(ngrams)
                ),
                language,
            )
            for language, profile in reference_profiles.items()
        )
        return (language, 1 - distance / (60 * len(ngrams))) if ngrams else ("und", 0.0)

    true_labels = [*SYLLABLES] * 10
    rows = [
        (i, generate_text(language, 100 + i)) for i, language in enumerate(true_labels)
    ] + EDGE_CASE_ROWS
    actual = collect_sorted_rows(
        identify_languages(documents(spark, [*rows, (99, "12 ?!")]), profiles)
    )
    assert actual == sort_rows(
        [
            (99, "und", 0.0),
            *[(doc_id, *reference_predict(text)) for doc_id, text in rows],
        ]
    )
    assert [
        language for doc_id, language, _ in actual if doc_id in range(40)
    ] == true_labels


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    text = generate_text("aa", 0)
    expected = [array.tolist() for array in count_grams(text)]
    for chunk_size in (1, 2, 7, len(text), len(text) + 1):
        monkeypatch.setattr(language_id, "_CHARACTERS_AT_ONCE", chunk_size)
        assert [array.tolist() for array in count_grams(text)] == expected


def test_handles_ties_empty_tables_and_too_many_languages(spark):
    tied_rows = [("b", "same"), ("a", "same")]
    assert learn(spark, tied_rows).nearest("same") == ("a", 1.0)
    with pytest.raises(ValueError, match="more than 1 values"):
        learn(spark, tied_rows, max_languages=1)
    empty_profiles = learn(spark, [])
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "ka")]), empty_profiles)
    ) == [(1, "und", 0.0)]
    assert (
        collect_sorted_rows(identify_languages(documents(spark, []), empty_profiles))
        == []
    )
