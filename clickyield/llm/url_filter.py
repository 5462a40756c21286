"""Allow or block pages by URL rules and propagate blocks to aliases, using only DataFrames.

Redirects and canonical links group URLs into connected components of aliases. Blocking any member
blocks the whole component, except for URLs that a rule explicitly allows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield.llm.components import connected_components
from clickyield.llm.groups import salted_left_join
from clickyield.llm.urls import extract_aliases, normalize_url, url_host, url_path
from clickyield.operators.skew import apply_join_hint
from clickyield.workspace import materialize, short_lived_shuffles

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """An allow or block rule for a path prefix on a lowercase host and its subdomains."""

    verdict: str
    host: str
    path: str


def create_rule_table(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Build a DataFrame from a few rules. Read long lists from a file with this schema instead."""
    rule_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    typed_array = rule_array.cast(
        "array<struct<verdict string, host string, path string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_array))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``url``, ``rule`` (host and path) and ``ruling`` per distinct URL matching a rule.

    The longest rule takes precedence. Ties prefer the longer host, then allow over block.
    """
    max_depth = rules.agg(F.max(F.array_size(F.split("host", r"\.")))).first()[0] or 1
    domains = [
        F.substring_index("url_host", ".", -depth) for depth in range(1, max_depth + 1)
    ]
    url = F.col("url")
    rule = F.concat("host", "path").alias("rule")
    priority = F.length(rule), F.length("host"), F.col("verdict") == ALLOW
    return (
        urls.select(
            url, url_host(url).alias("url_host"), url_path(url).alias("url_path")
        )
        .select(
            url,
            "url_path",
            F.explode(F.array_distinct(F.array(*domains))).alias("host"),
        )
        .join(apply_join_hint(rules.select(*Rule._fields)), "host")
        .filter(
            F.col("url_path").startswith(F.col("path"))
            & F.col("verdict").isin(ALLOW, BLOCK)
        )
        .groupBy(url)
        .agg(F.max(F.struct(*priority, rule, "verdict")).alias("best"))
        .select(url, "best.rule", F.col("best.verdict").alias("ruling"))
    )


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return one row per page: ``page_id, url, host, path, rule, verdict, blocked_alias``.

    ``redirects`` optionally adds crawled ``url, target`` pairs to the aliases declared in pages.
    Rules also apply to aliases that are not pages. A page matching no rule is allowed unless an
    alias is blocked, in which case ``blocked_alias`` holds the first such URL in sort order.

    A URL that is null or lacks ``://`` has an empty host and path and no aliases. Null HTML
    declares no aliases, cycles are safe, and duplicate pages are retained with the same verdict.
    """
    url = F.col("url")
    with short_lived_shuffles(pages.sparkSession):
        targets = extract_aliases(url, F.col("html")).alias("targets")
        pages = materialize(pages.select("page_id", url, targets))
        links = pages.select(url, F.explode("targets").alias("target"))
        urls = pages.select(url)
        if redirects is not None:
            links = links.union(redirects.select(url, "target"))
            urls = urls.union(redirects.select(url))
        matches = materialize(match_rules(urls.union(links.select("target")), rules))
        edges = links.select(
            *[normalize_url(F.col(name)).alias(name) for name in links.columns]
        )
        components = connected_components(edges)

        def with_component(df: DataFrame) -> DataFrame:
            nodes = salted_left_join(
                df.withColumn("node", normalize_url(url)), components, ["node"]
            )
            return nodes.withColumn("component", F.coalesce("component", "node")).drop(
                "node"
            )

        blocked = with_component(matches.filter(F.col("ruling") == BLOCK)).dropna()
        blocked = materialize(
            blocked.groupBy("component").agg(F.min(url).alias("alias"))
        )
        pages = materialize(
            with_component(salted_left_join(pages.drop("targets"), matches, ["url"]))
        )

    blocked_alias = F.when(F.col("rule").isNull(), F.col("alias"))
    fallback = F.when(blocked_alias.isNull(), ALLOW).otherwise(BLOCK)
    return salted_left_join(pages, blocked, ["component"]).select(
        "page_id",
        url,
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        "rule",
        F.coalesce("ruling", fallback).alias("verdict"),
        blocked_alias.alias("blocked_alias"),
    )
