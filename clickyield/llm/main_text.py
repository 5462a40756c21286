"""Extract the main text of a web page with a conditional random field over its leaf blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import compress, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clickyield.llm.block_features import Page
from clickyield.llm.chain_crf import Chain, ChainCRF
from clickyield.llm.page_layouts import generate_synthetic_page
from clickyield.llm.rows import bounded_sample
from clickyield.llm.words import iter_text_chunks
from clickyield.session import ensure_min_partitions
from clickyield.workspace import materialize, scratch_scope, ship_package

_CHAIN_BLOCKS = 64
_OPEN_ALIGNMENTS = 32
_CHAIN_SCHEMA = pa.schema(
    {
        "features": pa.list_(pa.list_(pa.string())),
        "joints": pa.list_(pa.int32()),
        "labels": pa.list_(pa.int32()),
    }
)


def fit_extractor(labelled_pages: DataFrame, max_chains: int = 2000) -> ChainCRF:
    """Train on pages with ``html`` and ground-truth ``main_text``, ignoring rows missing either.

    Pages are split into chains of 64 blocks, and at most ``max_chains`` are sampled for training.
    """
    ship_package(labelled_pages.sparkSession)
    pages = labelled_pages.select("html", "main_text").dropna()
    with scratch_scope():
        chains = materialize(
            pages.mapInArrow(_build_chains, from_arrow_schema(_CHAIN_SCHEMA))
        )
        sample = bounded_sample(chains, max_chains).collect()
    if not sample:
        raise ValueError("no labelled page has any text")
    return ChainCRF.fit([Chain(*row) for row in sample])


def extract_main_text(pages: DataFrame, extractor: ChainCRF) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` per input row, even for null or duplicate ids.

    ``text`` holds the blocks classified as main content, joined by spaces. It is empty if there
    are none or ``html`` is null.
    """
    ship_package(pages.sparkSession)

    @F.arrow_udf("string")
    def extract_text(batch: pa.Array) -> pa.Array:
        texts = (
            [main_text(html, extractor) for html in chunk.to_pylist()]
            for chunk in iter_text_chunks(batch)
        )
        return pa.concat_arrays([pa.array(chunk, pa.string()) for chunk in texts])

    pages = ensure_min_partitions(pages.select("page_id", "url", "html"))
    return pages.select("page_id", "url", extract_text("html").alias("text"))


def main_text(html: str, extractor: ChainCRF) -> str:
    """Extract the main text of a single page."""
    page = Page(html)
    labels = extractor.decode(page.features(), page.joints())
    return " ".join(block.text for block in compress(page.blocks, labels))


def self_labelled_pages(pages: DataFrame, max_pages: int = 300) -> DataFrame:
    """Sample up to ``max_pages`` pages and keep those with ``<article>`` text to use as a label."""
    ship_package(pages.sparkSession)

    @F.arrow_udf("string")
    def extract_article(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_article_text(html or "") for html in batch.to_pylist()],
            pa.string(),
        )

    sample = bounded_sample(pages.select("page_id", "html"), max_pages)
    return sample.select("html", extract_article("html").alias("main_text")).dropna()


def generate_synthetic_pages(spark: SparkSession, n_pages: int = 900) -> DataFrame:
    """Generate ``n_pages`` labelled pages in common layouts, for use with an unlabelled corpus."""
    ship_package(spark)
    result_type = pa.struct({"html": pa.string(), "main_text": pa.string()})

    @F.arrow_udf("html string, main_text string")
    def generate_page(seeds: pa.Array) -> pa.Array:
        return pa.array(
            [generate_synthetic_page(seed) for seed in seeds.to_pylist()], result_type
        )

    return (
        spark.range(n_pages).select(generate_page("id").alias("page")).select("page.*")
    )


def label_blocks(blocks: Sequence[str], text: str) -> list[int]:
    """Label blocks 1 if, in page order, they form the longest matched prefix of ``text``, else 0."""
    target = " ".join(text.split()) + " "
    backpointers: dict[int, tuple[int, int]] = {}
    for block_idx, block in enumerate(blocks):
        for start in [0, *islice(reversed(backpointers), _OPEN_ALIGNMENTS)]:
            if target.startswith(f"{block} ", start):
                backpointers.setdefault(start + len(block) + 1, (block_idx, start))
    labels = [0] * len(blocks)
    end = max(backpointers, default=0)
    while end:
        block_idx, end = backpointers[end]
        labels[block_idx] = 1
    return labels


def _extract_article_text(html: str) -> str | None:
    page = Page(html)
    mask = [
        "article" in context.roles and not context.is_furniture
        for context in page.contexts
    ]
    return " ".join(block.text for block in compress(page.blocks, mask)) or None


def _build_chains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for html, text in zip(*batch.columns):
            page = Page(html.as_py())
            labels = label_blocks([block.text for block in page.blocks], text.as_py())
            offsets = range(0, len(labels), _CHAIN_BLOCKS)
            page_chain = Chain(page.features(), page.joints(), labels)
            columns = [
                [values[i : i + _CHAIN_BLOCKS] for i in offsets]
                for values in page_chain
            ]
            yield pa.record_batch(columns, _CHAIN_SCHEMA)
