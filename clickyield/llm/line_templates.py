"""Drop boilerplate lines whose template recurs across documents, using only DataFrame operations.

Lines are clustered like log messages, using a fixed-depth parse tree (He et al., "Drain", 2017):
first by token count, then by leading tokens. Tokens containing a digit are always variable fields.
Within a node, so is any token that is infrequent at its position. Using aggregate counts instead
of processing lines sequentially makes the templates independent of row order.

A passage is a line too long to repeat by chance. If only a few texts share one, it is kept in the
first and removed from the rest.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.llm.groups import salted_left_join
from clickyield.llm.rows import ROW_KEY, join_by_row_key, row_key
from clickyield.operators.skew import Lookup, apply_join_hint
from clickyield.workspace import materialize, materialize_steps, short_lived_shuffles

WILDCARD = "<*>"

_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s\d]*+\d\S*"
_OTHER_SPACES = "\t\v\f\r"
_LINE_KEY = [*ROW_KEY, "line_no"]
_TOKEN_KEY = ["node", "at", "token"]


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for mining templates and deciding which ones recur.

    A line's branch is keyed on its first ``leading_tokens[0]`` tokens, and its leaf on the first
    ``leading_share`` of its tokens, capped at ``leading_tokens[1]``. A token that occurs at its
    position in fewer than ``min_documents`` of the branch's lines is routed to a wildcard child.
    Templates are mined at both levels: the branch groups lines that differ in an early variable
    field, and the leaf separates a template from the many lines that only share its prefix.

    A template is recurring if it appears in at least ``min_documents`` distinct texts. One- and
    two-token templates are more likely to repeat by chance, so they use the thresholds in
    ``min_documents_if_short``.

    A token is fixed if it occurs in at least ``min_token_share`` of its node's lines, and in no
    fewer than ``min_documents``. A line left with fewer than ``min_fixed_tokens`` fixed tokens, or
    less than ``min_fixed_share`` of its tokens, is not generalised beyond masking its numbers.

    If masking numbers alone leaves less than that share, only fixed tokens count towards the masked
    line's length, and the line is also counted verbatim. If the fixed tokens contain no letters, it
    is only counted verbatim, so rows of different numbers are not treated as duplicates.

    A passage is a line with at least ``min_passage_tokens`` tokens.
    """

    leading_tokens: tuple[int, int] = (2, 6)
    leading_share: float = 0.2
    min_documents: int = 5
    min_documents_if_short: tuple[int, ...] = (50, 15)
    min_fixed_share: float = 0.5
    min_token_share: float = 0.25
    min_fixed_tokens: int = 4
    min_passage_tokens: int = 50


def recurring_lines(
    documents: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Find lines that match a recurring template.

    Returns ``ROW_KEY``, ``line_no``, ``template`` and ``n_texts`` for each matching line.
    """
    lines = _parse_lines(documents, settings)
    lines = _join_lookup(
        lines, _find_recurring_keys(lines, "branch", settings), ["branch"]
    ).drop("n_texts")
    lines = materialize(_mask_lines(lines, settings))
    occurrences = lines.select(*_LINE_KEY, "line_hash", "verbatim")
    occurrences = salted_left_join(
        occurrences, _mine_templates(lines, settings), ["line_hash"]
    )
    candidates = F.array_compact(
        F.array_append(F.coalesce("templates", F.array()), F.col("verbatim"))
    )
    occurrences = materialize(
        occurrences.select(*_LINE_KEY, F.explode(candidates).alias("template"))
    )
    templates = _find_recurring_keys(occurrences, "template", settings)
    templates = templates.filter(
        F.col("n_texts") >= _min_template_support("template", settings)
    )
    return (
        salted_left_join(occurrences, templates, ["template"])
        .dropna()
        .groupBy(*_LINE_KEY)
        .agg(F.max(F.struct("n_texts", "template")).alias("widest"))
        .select(*_LINE_KEY, "widest.template", "widest.n_texts")
    )


def repeated_passages(
    documents: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Return ``ROW_KEY`` and ``line_no`` of passages found verbatim in a different, earlier text.

    Texts are ordered by their smallest ``doc_id``, with nulls last and ties broken by hash.
    """
    long_lines = _parse_lines(documents, settings).filter(
        F.col("n_tokens") >= settings.min_passage_tokens
    )
    occurrences = materialize(
        long_lines.select(*_LINE_KEY, "doc_id", F.xxhash64("line").alias("passage"))
    )
    first_hash = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash"))["text_hash"]
    canonical_hash = F.when(F.min("text_hash") != F.max("text_hash"), first_hash).alias(
        "keeper"
    )
    canonical_texts = materialize(
        occurrences.groupBy("passage").agg(canonical_hash).dropna()
    )
    duplicates = _join_lookup(occurrences, canonical_texts, ["passage"])
    return duplicates.filter(F.col("text_hash") != F.col("keeper")).select(*_LINE_KEY)


def strip_template_lines(
    documents: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Remove both ``recurring_lines`` and ``repeated_passages`` from each document.

    Returns one row per input row: ``doc_id``, the remaining ``text`` and ``n_dropped_lines``.

    Text is split on line feeds, and retained lines are unchanged. A null text stays null, and a
    text that loses all its lines becomes empty. Duplicate texts count once, so they do not cause
    each other's lines to be dropped. Rows with null or duplicate ids are each processed using
    their own text.
    """
    stripped = _strip_lines(documents, settings, [recurring_lines, repeated_passages])
    return stripped.select("row.doc_id", "row.text", "n_dropped_lines")


def drop_template_lines(
    documents: DataFrame,
    settings: TemplateSettings = TemplateSettings(),
    *,
    passages: bool = True,
) -> DataFrame:
    """Strip boilerplate lines and drop any documents that become blank as a result.

    If ``passages`` is false, repeated passages are left for a later ``drop_repeated_passages``.
    """
    detectors = [recurring_lines, repeated_passages] if passages else [recurring_lines]
    return _drop_emptied_documents(_strip_lines(documents, settings, detectors))


def drop_repeated_passages(
    documents: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Strip ``repeated_passages`` and drop any documents that become blank as a result."""
    return _drop_emptied_documents(
        _strip_lines(documents, settings, [repeated_passages])
    )


def _drop_emptied_documents(stripped: DataFrame) -> DataFrame:
    should_keep = (F.col("n_dropped_lines") == 0) | F.col("row.text").rlike(r"\S")
    return stripped.filter(should_keep).select("row.*")


def _strip_lines(
    documents: DataFrame,
    settings: TemplateSettings,
    detectors: list[Callable[[DataFrame, TemplateSettings], DataFrame]],
) -> DataFrame:
    def find_lines_to_drop() -> DataFrame:
        matches = [
            detect(documents, settings).select(*_LINE_KEY) for detect in detectors
        ]
        matches_by_row = reduce(DataFrame.union, matches).groupBy(*ROW_KEY)
        return matches_by_row.agg(
            F.sort_array(F.collect_set("line_no")).alias("dropped")
        )

    with short_lived_shuffles(documents.sparkSession):
        lines_to_drop = materialize_steps(documents.sparkSession, find_lines_to_drop)
    drop_indices = F.col("dropped")
    lines = F.col("lines")
    retained_slices = F.zip_with(
        F.array_prepend(drop_indices, -1),
        F.array_append(drop_indices, F.size(lines)),
        lambda prev_idx, next_idx: F.slice(
            lines, prev_idx + 2, next_idx - prev_idx - 1
        ),
    )
    text = F.coalesce(F.array_join(F.flatten(retained_slices), "\n"), F.col("row.text"))
    return (
        join_by_row_key(documents, lines_to_drop, "left")
        .withColumn(
            "lines", F.when(drop_indices.isNotNull(), F.split("row.text", "\n"))
        )
        .select(
            F.col("row").withField("text", text).alias("row"),
            F.coalesce(F.array_size(drop_indices), F.lit(0))
            .cast("long")
            .alias("n_dropped_lines"),
        )
    )


def _masked(line: str | Column) -> Column:
    return F.regexp_replace(line, _TOKEN_WITH_DIGIT, WILDCARD)


def _count_fixed_tokens(tokens: Column) -> Column:
    return F.size(F.array_remove(tokens, WILDCARD))


def _is_mostly_fixed(tokens: Column, settings: TemplateSettings) -> Column:
    return _count_fixed_tokens(tokens) >= settings.min_fixed_share * F.size(tokens)


def _min_template_support(template_col: str, settings: TemplateSettings) -> Column:
    tokens = F.split(template_col, " ")
    length = F.when(_is_mostly_fixed(tokens, settings), F.size(tokens)).otherwise(
        _count_fixed_tokens(tokens)
    )
    short_threshold = F.get(
        F.lit(list(settings.min_documents_if_short)), F.greatest(length - 1, F.lit(0))
    )
    return F.coalesce(short_threshold, F.lit(settings.min_documents))


def _mask_lines(lines: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Mask each ``line``, add its ``line_hash`` and copy mostly numeric lines to ``verbatim``."""
    line, verbatim = F.col("line"), F.col("verbatim")
    is_numeric = line.contains(WILDCARD) & ~_is_mostly_fixed(
        F.split(line, " "), settings
    )
    return lines.withColumns({"verbatim": line, "line": _masked(line)}).withColumns(
        {"verbatim": F.when(is_numeric, verbatim), "line_hash": F.xxhash64(line)}
    )


def _parse_lines(documents: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Explode texts into non-blank, whitespace-normalised lines with ``n_tokens`` and ``branch``."""
    text, line = F.col("text"), F.trim("line")
    has_irregular_spaces = reduce(or_, map(text.contains, ["  ", *_OTHER_SPACES]))
    normalised = F.when(
        has_irregular_spaces, F.regexp_replace(text, f"[ {_OTHER_SPACES}]+", " ")
    ).otherwise(text)
    n_tokens = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1
    prefix = _masked(F.substring_index("line", " ", settings.leading_tokens[0]))
    return (
        documents.select(*row_key(), "doc_id", text)
        .select(
            *ROW_KEY,
            "doc_id",
            F.posexplode(F.split(normalised, "\n")).alias("line_no", "line"),
        )
        .withColumns({"line": line, "n_tokens": n_tokens})
        .filter(F.col("line") != "")
        .withColumn("branch", F.xxhash64("n_tokens", prefix))
    )


def _find_recurring_keys(
    lines: DataFrame, key: str, settings: TemplateSettings
) -> DataFrame:
    key_counts = lines.groupBy(key).agg(F.count_distinct("text_hash").alias("n_texts"))
    return materialize(key_counts.filter(F.col("n_texts") >= settings.min_documents))


def _join_lookup(df: DataFrame, lookup: DataFrame, join_keys: list[str]) -> DataFrame:
    """Inner-join a materialized lookup table that has one row per join key and no nulls."""
    return Lookup.of(lookup, join_keys, df).attach(df).dropna(subset=lookup.columns)


def _mine_templates(lines: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return ``line_hash, templates`` for each distinct line that has a candidate template."""
    distinct_lines = lines.groupBy("branch", "n_tokens", "line_hash", "line")
    distinct_lines = materialize(
        distinct_lines.agg(F.count_distinct("text_hash").alias("uses"))
    )
    line = F.col("line")
    is_eligible = line.rlike(r"\p{L}") | _is_mostly_fixed(F.split(line, " "), settings)
    frequent_lines = distinct_lines.filter(
        (F.col("uses") >= settings.min_documents) & is_eligible
    )
    generalised = _generalise_lines(_assign_leaves(distinct_lines, settings), settings)
    candidates = generalised.union(frequent_lines.select("line_hash", line)).groupBy(
        "line_hash"
    )
    return materialize(candidates.agg(F.collect_set("template").alias("templates")))


def _explode_tokens(lines: DataFrame) -> DataFrame:
    tokens = F.posexplode(F.split("line", " ")).alias("at", "token")
    return lines.select("node", "line_hash", "uses", tokens)


def _find_frequent_tokens(tokens: DataFrame, settings: TemplateSettings) -> DataFrame:
    token_counts = tokens.groupBy(*_TOKEN_KEY).agg(F.sum("uses").alias("support"))
    return materialize(token_counts.filter(F.col("support") >= settings.min_documents))


def _assign_leaves(lines: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Add each distinct line's ``leaf``, a hash of its branch and its frequent leading tokens."""
    min_depth, max_depth = settings.leading_tokens
    depth = F.least(
        (F.col("n_tokens") * settings.leading_share).cast("int"), F.lit(max_depth)
    )
    prefix = F.call_function("substring_index", F.col("line"), F.lit(" "), depth)
    prefixes = lines.filter(depth > min_depth).withColumns(
        {"node": F.col("branch"), "line": prefix}
    )
    tokens = _explode_tokens(prefixes).filter(
        (F.col("at") >= min_depth) & (F.col("token") != WILDCARD)
    )
    path = F.xxhash64(F.sort_array(F.collect_list(F.struct("at", "token")))).alias(
        "path"
    )
    paths = (
        _join_lookup(tokens, _find_frequent_tokens(tokens, settings), _TOKEN_KEY)
        .groupBy("line_hash")
        .agg(path)
    )
    lines = lines.join(apply_join_hint(materialize(paths)), "line_hash", "left")
    return lines.withColumn("leaf", F.xxhash64("branch", "path")).drop("path")


def _find_frequent_nodes(lines: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return each ``node`` meeting the minimum ``size``, except leaves spanning a whole branch."""

    def aggregate_nodes(level: str) -> DataFrame:
        nodes = lines.groupBy(F.col(level).alias("node"), "branch", "n_tokens")
        return nodes.agg(F.sum("uses").alias("size")).filter(
            F.col("size") >= settings.min_documents
        )

    leaves = aggregate_nodes("leaf").join(
        aggregate_nodes("branch"), ["branch", "size"], "left_anti"
    )
    return materialize(aggregate_nodes("branch").unionByName(leaves).drop("branch"))


def _generalise_lines(lines: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return ``line_hash, template`` for each node where a distinct line has enough fixed tokens."""
    nodes = _find_frequent_nodes(lines, settings)
    node = F.explode(F.array("branch", "leaf")).alias("node")
    node_lines = lines.select(node, "line_hash", "uses", "line")
    frequent_tokens = _find_frequent_tokens(
        _explode_tokens(_join_lookup(node_lines, nodes, ["node"])), settings
    )
    is_fixed = F.col("support") >= settings.min_token_share * F.col("size")
    fixed_tokens = materialize(
        _join_lookup(frequent_tokens, nodes, ["node"]).filter(is_fixed)
    )

    def get_min_fixed_tokens(n_tokens: Column) -> Column:
        return F.greatest(
            settings.min_fixed_share * n_tokens, F.lit(settings.min_fixed_tokens)
        )

    # Most nodes hold unrelated prose. Prune those with too few fixed positions to yield a template.
    candidate_nodes = fixed_tokens.groupBy("node", "n_tokens").agg(
        F.count_distinct("at").alias("n_places")
    )
    candidate_nodes = materialize(
        candidate_nodes.filter(
            F.col("n_places") >= get_min_fixed_tokens(F.col("n_tokens"))
        )
    )
    tokens = _explode_tokens(
        materialize(_join_lookup(node_lines, candidate_nodes, ["node"]))
    )
    token = (
        F.when(F.isnotnull("support"), F.col("token"))
        .otherwise(WILDCARD)
        .alias("token")
    )
    return (
        salted_left_join(
            tokens, fixed_tokens.select(*_TOKEN_KEY, "support"), _TOKEN_KEY
        )
        .groupBy("node", "line_hash")
        .agg(
            F.sort_array(F.collect_list(F.struct("at", token)))["token"].alias(
                "general"
            )
        )
        .filter(
            _count_fixed_tokens(F.col("general"))
            >= get_min_fixed_tokens(F.size("general"))
        )
        .select("line_hash", F.array_join("general", " ").alias("template"))
    )
