import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickyield.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from clickyield.llm.shingles import shingle_sets
from clickyield.llm.token_groups import TokenGroupMatrix
from tests.comparing import collect_sorted_rows
from tests.llm.building import (
    EDGE_CASE_ROWS,
    VOCABULARY,
    assert_columns_untouched,
    replace_words,
    documents,
    sort_rows,
    prose,
    split_words,
)


def shingles(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[i : i + width]) for i in starts}


def brute_force_near_duplicates(rows, similarity):
    sets = [shingles(text, similarity.width) for _, text in rows]
    groups = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if left and 100 * len(left & right) >= similarity.percent * len(left | right):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    doc_groups = [
        (doc_id, group)
        for (doc_id, _), group in zip(rows, groups)
        if doc_id is not None
    ]
    return sort_rows(
        (
            doc_id,
            len(shingle_set),
            min(
                (
                    other_id
                    for other_id, other_group in doc_groups
                    if other_group == group
                ),
                default=None,
            ),
        )
        for (doc_id, _), shingle_set, group in zip(rows, sets, groups)
    )


def corpus():
    rng = random.Random(1)
    base = prose(1, 200)
    boilerplate = prose(2, 60)
    texts = [
        replace_words(base, rng.sample(range(200), rng.randrange(9)), f"v{n % 7}")
        for n in range(90)
    ]
    texts += [" ".join(VOCABULARY[start : start + 100]) for start in range(0, 150, 6)]
    texts += [f"{boilerplate} {prose(100 + n, n)}" for n in range(25)]
    texts += [" ".join(rng.choices("abc", k=rng.randrange(30))) for _ in range(120)]
    texts += [prose(3).upper(), prose(3), "É b", "é b", "É  B\n"]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    "similarity",
    [SimilaritySettings(4, 85, group_tokens=700), SimilaritySettings(2, 60)],
    ids=str,
)
def test_groups_match_brute_force(strained, similarity):
    groups_df = find_near_duplicate_groups(documents(strained, corpus()), similarity)
    assert collect_sorted_rows(groups_df) == brute_force_near_duplicates(
        corpus(), similarity
    )


def test_exhaustive_search_alone_finds_all_near_duplicates(spark, monkeypatch):
    first_pass = TokenGroupMatrix._one_group_each
    monkeypatch.setattr(
        TokenGroupMatrix, "_one_group_each", lambda self: first_pass(self).limit(0)
    )
    # One pair is exactly at the threshold (17 of 20 shingles); the other is just below (16 of 19).
    spans = [(600, 623), (600, 620), (700, 722), (700, 719)]
    rows = corpus() + [
        (500 + i, " ".join(VOCABULARY[a:b])) for i, (a, b) in enumerate(spans)
    ]
    similarity = SimilaritySettings(4, 85, group_tokens=1500)
    actual = collect_sorted_rows(
        find_near_duplicate_groups(documents(spark, rows), similarity)
    )
    assert actual == brute_force_near_duplicates(rows, similarity)
    assert {(501, 17, 500), (503, 16, 503)} <= set(actual)


def test_keeps_one_row_per_group(spark):
    base = prose(1, 300)
    rows = [
        (3, base),
        (2, replace_words(base, [50])),
        (2, base),
        (None, base),
        (4, prose(4)),
        *EDGE_CASE_ROWS,
    ]
    input_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(input_df)
    assert collect_sorted_rows(deduped_df.select("doc_id")) == sort_rows(
        [(2,), (4,), *[row[:1] for row in {*EDGE_CASE_ROWS}]]
    )
    assert_columns_untouched(deduped_df, input_df)


def test_empty_input_returns_no_groups(spark):
    assert collect_sorted_rows(find_near_duplicate_groups(documents(spark, []))) == []


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("abAé \n\t\u00a0", max_size=30), max_size=5),
    st.integers(1, 5),
)
def test_hashing_preserves_shingle_overlap(texts, width):
    hashed = [
        set(hashes) for hashes in shingle_sets(pa.array(texts, pa.string()), width)
    ]
    unhashed = [shingles(text, width) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed, unhashed)
    )
    assert actual == expected


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_prefix_filter_keeps_similar_sets_when_unshared_hashes_sort_first(percent):
    similarity = SimilaritySettings(percent=percent)
    for size in range(1, 300):
        for other_size in range(1, 300):
            overlap = -(-(size + other_size) * percent // (100 + percent))
            if overlap <= min(size, other_size):
                (prefix_len, max_unmatched), (other_prefix_len, _) = map(
                    similarity.head_and_spare, (size, other_size)
                )
                prefix_overlap = min(
                    prefix_len - size + overlap, other_prefix_len - other_size + overlap
                )
                assert prefix_len - prefix_overlap <= max_unmatched
