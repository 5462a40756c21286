"""Detect benchmark contamination despite word substitutions, with DataFrame operations only.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions (Ma,
Tromp and Li, "PatternHunter", 2002). When a document and a benchmark item share a seed, the
surrounding text is compared word by word. Words are runs of letters and digits; case and
punctuation are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.llm.rows import ROW_KEY, join_by_row_key, row_key
from clickyield.operators.skew import apply_join_hint
from clickyield.workspace import materialize, materialize_steps, short_lived_shuffles


def _get_mask_positions(mask: str) -> list[int]:
    return [i for i, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    Items shorter than the window must match exactly and in full; items shorter than every mask
    never match. The masks must leave at least one seed intact for any placement of substitutions.
    """

    window: int = 13
    substitutions: int = 2
    masks: Sequence[str] = ("1101111", "1100010111")

    def __post_init__(self) -> None:
        seeds = [
            {start + offset for offset in _get_mask_positions(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(substituted) for seed in seeds):
                raise ValueError(
                    f"the masks miss a window whose words {substituted} were changed"
                )


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return a materialized DataFrame with one row per document-item alignment with an overlap.

    Columns are the ``ROW_KEY``, ``doc_id`` and ``item_id``, plus ``first_word`` (zero-based) and
    ``n_words`` of the longest span within the rule's substitution limit. Ties resolve to the
    earliest span. Items with identical words are deduplicated, keeping the smallest ID.
    """

    def build_overlaps() -> DataFrame:
        items = benchmark.groupBy(_hash_words("text").alias("words"))
        items = items.agg(F.min("item_id").alias("item_id"))
        items = materialize(items.withColumn("item", F.xxhash64("words")))
        hits = _find_seed_hits(documents, items, rule)
        return _verify_alignments(documents, hits, items, rule)

    with short_lived_shuffles(documents.sparkSession):
        return materialize_steps(documents.sparkSession, build_overlaps)


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``longest_overlap`` for each input row.

    ``benchmark`` has ``item_id`` and ``text``. Null or empty text on either side never matches.
    Rows with null or duplicate IDs are evaluated independently on their own text.
    """
    overlap_stats = find_overlaps(documents, benchmark, rule).groupBy(*ROW_KEY)
    overlap_stats = overlap_stats.agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.max("n_words").alias("longest"),
    )
    return join_by_row_key(
        documents.select("doc_id", "text"), materialize(overlap_stats), "left"
    ).select(
        "row.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("longest", F.lit(0)).cast("long").alias("longest_overlap"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag."""
    overlaps = find_overlaps(documents, benchmark, rule).select(*ROW_KEY)
    return join_by_row_key(documents, overlaps, "left_anti").select("row.*")


def _hash_words(text_col: str) -> Column:
    """Tokenize a text column into lowercase words and hash each one."""
    words = F.regexp_extract_all(F.lower(text_col), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.transform(words, lambda word: F.xxhash64(word))


def _generate_seeds(
    tokenized_df: DataFrame, keys: Sequence[str], rule: OverlapRule
) -> DataFrame:
    """Generate a ``seed`` for each mask at every position (``at``) in ``words`` where it fits."""
    position = F.col("at")
    word_count = F.size("words")
    last_start = word_count - min(map(len, rule.masks))
    seeds = [
        F.when(
            position + len(mask) <= word_count,
            F.xxhash64(
                F.lit(mask_id),
                *[
                    F.get("words", position + offset)
                    for offset in _get_mask_positions(mask)
                ],
            ),
        )
        for mask_id, mask in enumerate(rule.masks)
    ]
    positions = F.explode(
        F.when(last_start >= 0, F.sequence(F.lit(0), last_start))
    ).alias("at")
    return tokenized_df.select(*keys, "words", positions).select(
        *keys, "at", F.explode(F.array(*seeds)).alias("seed")
    )


def _find_seed_hits(
    documents: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return the distinct alignments of each document with a seed hit, as three parallel arrays.

    An alignment's ``shift`` is the offset of the item's first word in the document.
    """
    items_with_length = items.withColumn("length", F.size("words"))
    item_seeds = (
        _generate_seeds(items_with_length, ["item", "length"], rule)
        .withColumnRenamed("at", "item_at")
        .dropna()
    )
    tokenized_df = documents.select(*row_key(), _hash_words("text").alias("words"))
    alignment = F.struct(
        "item", "length", (F.col("at") - F.col("item_at")).alias("shift")
    )
    return materialize(
        _generate_seeds(tokenized_df, ROW_KEY, rule)
        .join(apply_join_hint(materialize(item_seeds)), "seed")
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(alignment).alias("found"))
        .select(*ROW_KEY, "found.item", "found.length", "found.shift")
    )


def _verify_alignments(
    documents: DataFrame, hits: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Extract each aligned passage from its document and compare it with the benchmark item."""
    doc_start = F.greatest("shift", F.lit(0))
    item_start = F.greatest(-F.col("shift"), F.lit(0))
    passage = F.slice("own", doc_start + 1, F.col("length") - item_start)
    passages = (
        join_by_row_key(documents.select("doc_id", "text"), hits, "inner")
        .select(*hits.columns, "row.doc_id", _hash_words("row.text").alias("own"))
        .select(
            *ROW_KEY, "doc_id", "own", F.inline(F.arrays_zip("item", "length", "shift"))
        )
        .withColumn("own", passage)
        .join(apply_join_hint(items), "item")
    )

    # Positions just outside the passage are sentinel mismatches that bound the first and last span.
    mismatches = F.filter(
        F.sequence(F.lit(-1), F.size("own")),
        lambda i: F.coalesce(
            F.get("own", i) != F.get("words", i + item_start), F.lit(True)
        ),
    )
    max_mismatches = F.when(
        F.col("length") >= rule.window, rule.substitutions
    ).otherwise(0)

    def get_span_after(position: Column, index: Column) -> Column:
        end = F.coalesce(F.get("breaks", index + max_mismatches + 1), F.size("own"))
        return F.struct(
            (end - position - 1).alias("n_words"), (-position - 1).alias("earliness")
        )

    return (
        passages.withColumn("breaks", mismatches)
        .select(
            "*", F.inline(F.array(F.array_max(F.transform("breaks", get_span_after))))
        )
        .filter(F.col("n_words") >= F.least("length", F.lit(rule.window)))
        .withColumn("first_word", doc_start - F.col("earliness"))
        .select(*ROW_KEY, "doc_id", "item_id", "first_word", "n_words")
    )
