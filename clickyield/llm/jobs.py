"""Jobs that apply each corpus operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield.llm.decontamination import flag_contamination
from clickyield.llm.language_id import LanguageProfiles, identify_languages
from clickyield.llm.line_templates import strip_template_lines
from clickyield.llm.main_text import (
    extract_main_text,
    fit_extractor,
    generate_synthetic_pages,
    self_labelled_pages,
)
from clickyield.llm.near_duplicates import (
    SimilaritySettings,
    find_near_duplicate_groups,
)
from clickyield.llm.packing import pack_documents
from clickyield.llm.quality_classifier import score_quality
from clickyield.llm.quality_rules import evaluate_documents
from clickyield.llm.sharding import SlotMapStore, assign_shards, number_within_shards
from clickyield.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    evaluate_urls,
    create_rule_table,
)
from clickyield.workspace import output_folder

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``labels`` or ``benchmark`` from a Parquet file or folder."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out() -> Column:
    """Flag documents in the 20% holdout split excluded from training; null for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def template_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    return strip_template_lines(read_corpus_table(spark, data_dir, "documents"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on self-labelled and synthetic pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extractor = fit_extractor(
        self_labelled_pages(pages).union(generate_synthetic_pages(spark))
    )
    return extract_main_text(pages, extractor).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, shards: int = 8, output_dir: str | None = None
) -> DataFrame:
    """Assign each document a shard, balanced by bytes, and a position (``slot``) within it.

    The slot map is persisted in ``<output_dir>/slot_map``. Later runs rebalance it with minimal
    changes.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    store = SlotMapStore(spark, f"{output_folder(spark, output_dir)}/slot_map")
    version = store.rebalance(documents, shards)
    assignments = assign_shards(documents, store.load(version)).select(
        "virtual_slot", "doc_id", "size", F.crc32("text").alias("text_crc32"), "shard"
    )
    return number_within_shards(assignments, assignments.columns[:-1], "slot").select(
        "doc_id",
        "size",
        F.coalesce("text_crc32", F.lit(0)).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(version).alias("map_version"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and checksum."""
    chunks = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_file
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule metrics and whether it passes the rules and isolation forest."""
    documents = read_corpus_table(spark, data_dir, "documents")
    evaluated = evaluate_documents(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *metric_columns, "base_failed", "kept", "anomaly_score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked, based on ``URL_RULES`` and any blocked aliases."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return evaluate_urls(pages, create_rule_table(spark, URL_RULES)).drop("url")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on the training split."""
    documents = read_corpus_table(spark, data_dir, "documents")
    predicted = identify_languages(
        documents, LanguageProfiles.learn(documents.filter(~held_out()))
    )
    return predicted.select("doc_id", held_out(), "lang_pred", "score")


def near_duplicate_components(
    spark: SparkSession, data_dir: str, width: int = 4, percent: int = 85
) -> DataFrame:
    """Assign each document to a near-duplicate group, identified by the group's smallest id."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(documents, SimilaritySettings(width, percent))


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Predict each document's probability of being high quality, using training-split labels."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    scored = score_quality(read_corpus_table(spark, data_dir, "documents"), labels)
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(), "score", predicted)


def contamination_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or near match of a benchmark passage."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return flag_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )
