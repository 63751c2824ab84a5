"""Classify URLs with allow/block rules and per-host path templates, using only built-in functions.

Each host's paths form a tree of segments, which is reduced to a few templates in three steps:

1. Replace digits and hexadecimal IDs with ``<n>`` and ``<id>``.
2. Replace segments that are rare for their host and depth with the wildcard ``*``.
3. Merge sibling branches with statistically similar bad-label rates into ``<like name>``.

A template is rejected if its bad-label rate, smoothed towards the host's rate, is high. All counts
use partial aggregation, so the URLs of a heavily skewed host are never shuffled to one partition.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    format_string,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    octet_length,
    posexplode_outer,
    regexp_replace,
    sort_array,
    split,
    sqrt,
    struct,
    when,
    xxhash64,
)

from riskflow.llm.columns import sha256_digest, url_host, url_path, cast_to_long
from riskflow.llm.joins import DIGEST_VALUES, materialize_lookup
from riskflow.workspace import stage

ALLOW, BLOCK = "allow", "block"

_HEX_ID = r"(?i)\b(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}+)\b"
_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching a host, its subdomains and the path prefix ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class PathTreeConfig:
    """Thresholds and priors for generalising, merging and rejecting path templates."""

    min_segment_urls: int = 3
    min_branch_labels: int = 5
    max_z_score: float = 1.96
    prior_labels: float = 2.0
    prior_bad_share: float = 0.1
    min_purity: float = 0.8


def match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none matches.

    Ties are broken by rule order.
    """
    matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*matches, lit(None).cast("STRUCT<name: STRING, verdict: STRING>"))


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    config: PathTreeConfig = PathTreeConfig(),
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``
    for each input row.

    ``is_bad`` labels the rows of ``pages`` and is null for unlabelled rows. The longest matching
    rule takes precedence; if none matches, a URL is blocked when its template is rejected.

    A URL that is null or lacks ``://`` has an empty host and path. Paths are never truncated.
    Duplicate rows and rows with a null ID are all counted and classified. Other columns are used
    only to evaluate ``is_bad``. Empty input returns an empty DataFrame.
    """
    urls = _parse_urls(pages, is_bad)
    templates = _assign_templates(urls, config).select(
        "shape_id", "template", "purity", "rejected"
    )
    templates = materialize_lookup(
        templates, DIGEST_VALUES + 3 + octet_length("template") / 8
    )
    rule = match_longest_rule(rules, col("host"), col("path"))
    template_verdict = when(col("rejected"), BLOCK).otherwise(ALLOW)
    return urls.join(templates, "shape_id").select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def build_path_templates(
    pages: DataFrame, is_bad: Column, config: PathTreeConfig = PathTreeConfig()
) -> DataFrame:
    """Return the templates used by ``classify_urls``, with counts, ``purity`` and ``rejected``.

    A template with no labelled URLs is never rejected.
    """
    return (
        _assign_templates(_parse_urls(pages, is_bad), config)
        .drop("shape_id")
        .distinct()
    )


def _parse_urls(pages: DataFrame, is_bad: Column) -> DataFrame:
    urls = pages.select(
        cast_to_long("page_id"),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        is_bad.cast("boolean").alias("is_bad"),
    )
    masked_path = regexp_replace(
        regexp_replace("path", _HEX_ID, "<id>"), "[0-9]+", "<n>"
    )
    return urls.withColumn("shape", masked_path).withColumn(
        "shape_id", sha256_digest(concat("host", "shape"))
    )


def _assign_templates(urls: DataFrame, config: PathTreeConfig) -> DataFrame:
    """Map each ``shape_id`` to its template, with the template's counts and verdict."""
    shape_counts = stage(
        urls.groupBy("shape_id", "host", "shape").agg(
            count("*").alias("n_urls"),
            count("is_bad").alias("n_labelled"),
            count_if("is_bad").alias("n_bad"),
        )
    )
    exploded_path = posexplode_outer(array_remove(split("shape", "/"), ""))
    segments = shape_counts.select(
        "shape_id", "host", *_COUNT_COLUMNS, exploded_path.alias("depth", "segment")
    )
    segments = _merge_similar_branches(
        stage(_generalise_rare_segments(segments, config)), config
    )

    ordered_segments = sort_array(collect_list(struct("depth", "segment")))["segment"]
    template = concat(lit("/"), array_join(ordered_segments, "/")).alias("template")
    shape_templates = stage(
        segments.groupBy("shape_id", "host", *_COUNT_COLUMNS).agg(template)
    )

    def smoothed_bad_rate(prior: Column) -> Column:
        prior_weight = config.prior_labels
        return (col("n_bad") + prior_weight * prior) / (
            col("n_labelled") + prior_weight
        )

    host_bad_rate = smoothed_bad_rate(lit(config.prior_bad_share)).alias("host_share")
    host_rates = _sum_counts(shape_templates, "host").select("host", host_bad_rate)
    template_stats = (
        _sum_counts(shape_templates, "host", "template")
        .join(materialize_lookup(host_rates, 2 + octet_length("host") / 8), "host")
        .withColumn("purity", smoothed_bad_rate(col("host_share")))
        .withColumn(
            "rejected", (col("n_bad") > 0) & (col("purity") >= config.min_purity)
        )
        .drop("host_share")
    )
    template_stats = materialize_lookup(
        template_stats, 7 + octet_length(concat("host", "template")) / 8
    )
    return shape_templates.drop(*_COUNT_COLUMNS).join(
        template_stats, ["host", "template"]
    )


def _generalise_rare_segments(segments: DataFrame, config: PathTreeConfig) -> DataFrame:
    """Replace rare segments with ``*``, then add each segment's ``node`` and ``parent`` IDs."""
    segment_id = xxhash64("host", "depth", "segment")
    segments = segments.withColumn("step_id", segment_id)
    frequent = _sum_counts(segments, "step_id").filter(
        col("n_urls") >= config.min_segment_urls
    )
    frequent = materialize_lookup(
        frequent.select("step_id", lit(True).alias("frequent")), 2
    )
    keep_segment = (
        col("frequent") | isnull("segment") | col("segment").isin("<n>", "<id>")
    )
    path_window = Window.partitionBy("shape_id").orderBy("depth")
    return (
        segments.join(frequent, "step_id", "left")
        .withColumn("segment", when(keep_segment, col("segment")).otherwise("*"))
        .withColumn("node", bit_xor(segment_id).over(path_window))
        .withColumn("parent", xxhash64("host", col("node").bitwiseXOR(segment_id)))
        .drop("step_id", "frequent")
    )


def _merge_similar_branches(segments: DataFrame, config: PathTreeConfig) -> DataFrame:
    """Pool sibling branches by majority label and merge those with similar bad-label rates."""
    branches = stage(
        _sum_counts(segments.filter(isnotnull("segment")), "parent", "node", "segment")
        .filter(col("n_labelled") >= config.min_branch_labels)
        .withColumn("mostly_bad", 2 * col("n_bad") > col("n_labelled"))
    )
    pools = branches.groupBy("parent", "mostly_bad").agg(
        F.sum("n_labelled").alias("pool_labelled"),
        F.sum("n_bad").alias("pool_bad"),
        format_string("<like %s>", F.min("segment")).alias("merged"),
    )
    values_per_row = 5 + octet_length("merged") / 8
    # Two-proportion z-test of each branch against the rest of its pool.
    n_branch = col("n_labelled")
    n_rest = nullifzero(col("pool_labelled") - col("n_labelled"))
    pooled_rate = col("pool_bad") / col("pool_labelled")
    rate_diff = col("n_bad") / n_branch - (col("pool_bad") - col("n_bad")) / n_rest
    standard_error = sqrt(pooled_rate * (1 - pooled_rate) * (1 / n_branch + 1 / n_rest))
    merged_nodes = (
        branches.join(
            materialize_lookup(pools, values_per_row), ["parent", "mostly_bad"]
        )
        .filter(F.abs(rate_diff) <= config.max_z_score * standard_error)
        .select("node", "merged")
    )
    joined = segments.join(
        materialize_lookup(merged_nodes, values_per_row), "node", "left"
    )
    return joined.withColumn("segment", coalesce("merged", "segment"))


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
