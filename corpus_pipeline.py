"""Build packed training sequences from raw documents: ``python corpus_pipeline.py DATA OUT``.

Quality filtering runs first so low-quality documents don't affect line frequencies. Boilerplate is
removed before near-duplicate detection to avoid false negatives and false positives. Each stage
writes its output as Parquet to the shared checkpoint directory, where the next stage reads it.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield.llm.decontamination import drop_contaminated
from clickyield.llm.jobs import read_corpus_table
from clickyield.llm.line_templates import drop_repeated_passages, drop_template_lines
from clickyield.llm.near_duplicates import drop_near_duplicates
from clickyield.llm.packing import assemble_sequences, pack_documents
from clickyield.llm.quality_rules import drop_rejected
from clickyield.reporting import report
from clickyield.session import build_session
from clickyield.workspace import materialize_steps


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or anomalous, as calibrated on ``labels``."""
    return drop_rejected(docs, read_corpus_table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that match a recurring template, and documents containing only such lines."""
    stripped_df = drop_template_lines(docs, passages=False)
    if "n_chars" not in docs.columns:
        return stripped_df
    return stripped_df.withColumn("n_chars", F.length("text").cast("long"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (Jaccard similarity >= 80% on 5-word shingles).

    Then deduplicate long passages across the remaining documents. Doing this earlier would remove
    the overlap that identifies a near-duplicate and leave its edited paragraphs in the corpus.
    """
    return drop_repeated_passages(drop_near_duplicates(docs))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token ids into pieces packed into 1,024-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces.

    The first stage drops null and empty texts, and the third drops duplicate rows. Other nulls and
    extra columns pass through until packing. Empty input produces empty output.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_corpus_table(spark, sf_dir, "documents")
        name, stage = stages[-1]
        # Build the upstream table inside this stage's scratch scope so it is deleted after use.
        result = materialize_steps(
            spark, lambda: stage(spark, run_stages(stages[:-1]), sf_dir)
        )
        report("corpus stage", name=name, rows=result.count())
        return result

    return run_stages(STAGES)


def main() -> None:
    """Run the pipeline and write one padded row of token ids per sequence."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="folder with documents, labels and benchmark")
    parser.add_argument("output_dir", help="new Parquet folder for the sequences")
    args = parser.parse_args()
    pieces_df = run(build_session("corpus pipeline"), args.data_dir)
    assemble_sequences(pieces_df).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
