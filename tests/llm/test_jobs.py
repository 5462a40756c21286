"""Tests for the corpus jobs and pipeline, using the sample tables and small synthetic ones."""

import zlib

import pandas as pd
import pytest

import corpus_pipeline
from clickyield.llm import jobs
from tests.comparing import collect_sorted_rows
from tests.llm.building import (
    EDGE_CASE_ROWS,
    benchmark,
    replace_words,
    documents,
    labels,
    prose,
)


def joined(df, data_dir, table_name):
    return df.toPandas().merge(
        pd.read_parquet(f"{data_dir}/{table_name}.parquet"), on="doc_id"
    )


def test_language_id_is_accurate_on_held_out_documents(spark, medium_dir):
    result = joined(
        jobs.language_predictions(spark, medium_dir), medium_dir, "documents"
    )
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in result.doc_id
    ]
    assert (result.lang == result.lang_pred)[result.held_out].mean() > 0.98


def test_quality_classifier_is_accurate_on_held_out_documents(
    spark, medium_dir, reports
):
    result = joined(jobs.quality_scores(spark, medium_dir), medium_dir, "labels")
    assert reports("quality classifier") == [{"fitted_rows": (~result.held_out).sum()}]
    assert (result.quality == result.predicted)[result.held_out].mean() > 0.97


def test_quality_rules_agree_with_labels(spark, medium_dir):
    result = joined(jobs.quality_verdicts(spark, medium_dir), medium_dir, "labels")
    pass_rate = result[~result.base_failed].groupby("quality").kept.mean()
    assert pass_rate[0] < 0.1 and pass_rate[1] > 0.98


def test_extracted_page_text_matches_source_documents(spark, small_dir):
    texts = pd.read_parquet(f"{small_dir}/documents.parquet").text
    expected_suffixes = tuple(" ".join(text.split()) for text in texts)
    for page in jobs.page_main_texts(spark, small_dir).collect():
        assert page.text.endswith(expected_suffixes) and page.n_chars == len(page.text)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.template_free_texts, "documents"),
        (jobs.shard_manifest, "documents"),
        (jobs.packed_pieces, "documents"),
        (jobs.near_duplicate_components, "documents"),
        (jobs.contamination_flags, "documents"),
        (jobs.url_verdicts, "pages"),
    ],
)
def test_job_output_covers_all_input_ids(spark, small_dir, job, table):
    ids = pd.read_parquet(f"{small_dir}/{table}.parquet").iloc[:, 0]
    assert {row[0] for row in job(spark, small_dir).collect()} == set(ids)


def write_tables(spark, data_dir, document_rows, label_rows, benchmark_rows):
    documents(spark, document_rows).write.parquet(f"{data_dir}/documents.parquet")
    labels(spark, label_rows).write.parquet(f"{data_dir}/labels.parquet")
    benchmark(spark, benchmark_rows).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, reports):
    boilerplate = prose(700, 60)
    benchmark_text = prose(701, 20)
    clean = [(n, f"{prose(n, 200)}\n{boilerplate}") for n in range(60)]
    low_quality = [(100 + n, prose(100 + n).replace(" ", " ### ")) for n in range(3)]
    # Document 200 is a near-duplicate of document 5 only after boilerplate removal.
    near_duplicate = (200, replace_words(prose(5, 200), [90]))
    contaminated = (201, f"{prose(201, 200)} {benchmark_text}")
    rows = [*clean, *low_quality, near_duplicate, contaminated, *EDGE_CASE_ROWS]
    label_rows = [(doc_id, int(doc_id not in dict(low_quality))) for doc_id, _ in rows]
    pieces_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, rows, label_rows, [(1, benchmark_text)])
    )
    packed = collect_sorted_rows(pieces_df.where("start = 0").select("doc_id"))
    assert [doc_id for (doc_id,) in packed] == [
        None,
        *range(60),
        9004,
        9005,
        9005,
        2**62,
    ]
    assert [stage["rows"] for stage in reports("corpus stage")[:4]] == [68, 68, 66, 65]


def test_drops_near_duplicates_before_deduplicating_shared_passages(spark):
    passage, ending = prose(800, 200), prose(801)
    original = f"{passage}\n{ending}"
    near_duplicate = f"{passage}\n{replace_words(ending, [40])}"
    docs = documents(
        spark, [(1, original), (2, near_duplicate), (3, f"{prose(3, 200)}\n{passage}")]
    )
    deduped_df = corpus_pipeline.near_dedup(
        spark, corpus_pipeline.line_dedup(spark, docs, ""), ""
    )
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == [
        (1, original),
        (3, prose(3, 200)),
    ]


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], []))
        )
        == []
    )
