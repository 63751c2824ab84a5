"""Cluster near-duplicates with b-bit MinHash, verifying every edge on the full shingle sets.

Identical texts collapse into one node. Nodes with a matching LSH band share a bucket, and only
those nodes are compared. Buckets are resolved in four steps, without materializing all their pairs:

1. Boilerplate can fill a bucket with texts that are not duplicates. In large buckets, count
   shingles and prune nodes that have too many unique shingles to match any other member.
2. Compare each node with the most similar of its buckets' leaders. This single comparison per node
   connects most of a near-duplicate cluster, regardless of its size.
3. Large, similar clusters can share buckets without matching. Count shingles again by component,
   and mark a node as resolved if it shares too few with the other clusters.
4. Compare the unresolved nodes outside a bucket's largest component (flagged ``is_stray``) with all
   other bucket members. Comparisons run on pairs of bounded-size blocks, and each pair returns
   only the edges that merge components.

No bucket sizes or comparisons are capped. The first three steps are linear, and the last costs a
bucket's size times its number of unresolved nodes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    first,
    floor,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
)

from riskflow.llm import minhash
from riskflow.llm.batches import TARGET_BATCH_SIZE, offsets_to_parent_indices, portions
from riskflow.llm.columns import normalize_text, sha256_digest, cast_to_long
from riskflow.llm.components import build_component_lookup, merge_components, relabel
from riskflow.llm.joins import DIGEST_VALUES, materialize_lookup, deduplicate_by_digest
from riskflow.llm.minhash import (
    SimilarityConfig,
    meets_similarity_threshold,
    compute_shingle_sets,
    compute_sketch,
    find_spanning_edges,
)
from riskflow.operators.ordering import with_running_totals
from riskflow.workspace import stage

TEXTS_PER_BLOCK = 1024
# Blocks hold fewer texts when the texts exceed this shingle count.
_SHINGLES_PER_TEXT = 1024
_BLOCKS_PER_MASK = 63
_EDGES_SCHEMA = "a BIGINT, b BIGINT"


def find_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    texts_per_block: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest ID in the row's connected component, and ``kept`` is true if
    it equals the row's ID. Text is tokenized on ASCII whitespace, with A to Z lowercased.

    Null texts and texts with no words match nothing, and long texts are compared in full. Each row
    is evaluated on its own text, so duplicate rows get identical results. Null IDs sort last.
    Other columns are ignored, and empty input produces empty output.
    """
    is_representative = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    clustered = _assign_components(documents, config, texts_per_block)
    return clustered.select("doc_id", "n_shingles", "component_id", is_representative)


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` cluster, with all columns unchanged.

    Ties on the cluster's smallest ID are broken by text digest. Among rows with the same ID and
    text, an arbitrary one is kept.
    """

    def row_digest(text_digest: Column) -> Column:
        doc_id = col("doc_id").cast("long")
        return sha256_digest(concat_ws(" ", F.hex(text_digest), doc_id)).alias("digest")

    is_representative = col("doc_id").eqNullSafe(col("component_id")) & col(
        "is_first_text"
    )
    digest_stats = (
        _assign_components(documents, config, TEXTS_PER_BLOCK)
        .groupBy(row_digest(col("digest")))
        .agg(count("*").alias("copies"), bool_or(is_representative).alias("wanted"))
    )
    rows = documents.select(
        struct("*").alias("row"), row_digest(sha256_digest(normalize_text("text")))
    )
    return deduplicate_by_digest(rows, stage(digest_stats)).select("row.*")


def _assign_components(
    documents: DataFrame, config: SimilarityConfig, texts_per_block: int
) -> DataFrame:
    """Return each row's ID, digest, shingle count, ``component_id`` and ``is_first_text``."""
    texts = documents.select(
        cast_to_long("doc_id"), normalize_text("text").alias("text")
    )
    texts = texts.withColumn("digest", sha256_digest("text"))
    # Node IDs only need to be unique. Staging makes them stable.
    rows = stage(
        _compute_sketches(texts, config).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    nodes = stage(
        rows.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            count("*").alias("copies"),
            *[F.min(name).alias(name) for name in ("node", "doc_id")],
            *[first(name).alias(name) for name in ("n_shingles", "signature", "bands")],
        )
    )
    members = _find_bucket_members(nodes)
    candidate_nodes = members.select("node").distinct().withColumn("wanted", lit(True))
    digest_stats = nodes.join(
        materialize_lookup(candidate_nodes, 2), "node", "left"
    ).fillna({"wanted": False})
    candidate_texts = deduplicate_by_digest(
        texts.select("digest", "text"), digest_stats
    )
    candidates = stage(candidate_texts.join(digest_stats.filter("wanted"), "digest"))

    size_threshold = texts_per_block // 4
    is_large_bucket = col("bucket_size") > size_threshold
    if not members.filter(is_large_bucket).isEmpty():
        viable_members = _prune_bucket_members(
            members.filter(is_large_bucket), candidates, config
        )
        members = stage(members.filter(~is_large_bucket).unionByName(viable_members))
    components = merge_components(None, _find_leader_edges(members, candidates, config))
    unresolved = _find_unresolved_members(members, components)
    unresolved = _separate_dissimilar_components(
        unresolved, candidates, config, size_threshold
    )
    if not unresolved.filter("component != anchor").isEmpty():
        comparisons = _plan_block_comparisons(
            unresolved, _assign_blocks(unresolved, candidates, texts_per_block)
        )
        components = merge_components(
            components, _find_block_pair_edges(comparisons, candidates, config)
        )

    component_ids = _resolve_component_ids(
        digest_stats.filter("wanted OR copies > 1"), components
    )
    return rows.join(
        materialize_lookup(component_ids, DIGEST_VALUES + 2), "digest", "left"
    ).select(
        "doc_id",
        "digest",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("is_first_text", lit(True)).alias("is_first_text"),
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text", TARGET_BATCH_SIZE // 4):
            keys = {"doc_id": batch["doc_id"], "digest": batch["digest"]}
            yield pa.record_batch(keys | compute_sketch(batch["text"], config))

    return texts.mapInArrow(
        sketch_batches, f"doc_id BIGINT, digest BINARY, {minhash.SKETCH_SCHEMA}"
    )


def _find_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node``, ``bucket_size`` and ``leader`` (min node) for shared buckets."""
    entries = nodes.select("node", explode("bands").alias("bucket"))
    aggregations = (count("*").alias("bucket_size"), F.min("node").alias("leader"))
    shared_buckets = (
        entries.groupBy("bucket").agg(*aggregations).filter("bucket_size > 1")
    )
    return stage(entries.join(materialize_lookup(shared_buckets, 3), "bucket"))


def _prune_bucket_members(
    members: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop members that cannot match in their bucket, and pick leaders by fewest unique shingles."""
    member_texts = candidates.join(
        materialize_lookup(members.select("node").distinct(), 1), "node"
    )
    unique_counts = (
        _explode_shingles(member_texts, config, "node")
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("n_own"))
    )
    shingle_counts = (
        member_texts.select("node", "n_shingles")
        .join(unique_counts, "node", "left")
        .fillna(0)
    )
    member_stats = members.drop("leader").join(
        materialize_lookup(shingle_counts, 3), "node"
    )
    leader = F.min(struct("n_own", "node"))["node"].alias("leader")
    buckets = member_stats.groupBy("bucket").agg(
        F.min("n_shingles").alias("smallest"), leader
    )
    can_match = _can_meet_threshold(col("n_shingles") - col("n_own"), config)
    return (
        member_stats.join(materialize_lookup(buckets, 3), "bucket")
        .filter(can_match)
        .select(members.columns)
    )


def _explode_shingles(
    texts: DataFrame, config: SimilarityConfig, *id_columns: str
) -> DataFrame:
    """Return one row per distinct ``shingle`` of each text, along with ``id_columns``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            shingle_sets = compute_shingle_sets(batch["text"], config)
            repeated_ids = batch.drop_columns("text").take(
                offsets_to_parent_indices(shingle_sets.offsets)
            )
            yield repeated_ids.append_column(
                "shingle", pa.array(shingle_sets.hashes.view(np.int64))
            )

    schema = ", ".join(f"{name} BIGINT" for name in (*id_columns, "shingle"))
    return texts.select(*id_columns, "text").mapInArrow(shingle_batches, schema)


def _can_meet_threshold(n_shared: Column, config: SimilarityConfig) -> Column:
    """Check whether an upper bound on a node's Jaccard similarity meets the threshold.

    The bound assumes a match with all the node's shared shingles and the bucket's ``smallest`` size.
    """
    return config.is_met(n_shared, col("n_shingles") + greatest("smallest", n_shared))


def _find_leader_edges(
    members: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return verified edges (``a``, ``b``) between nodes and their most similar bucket leaders."""

    def join_pair_values(pairs: DataFrame, column: str) -> DataFrame:
        values = candidates.select("node", column)
        return pairs.join(values, "node").join(
            values.toDF("leader", f"leader_{column}"), "leader"
        )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            matches = batch.filter(
                meets_similarity_threshold(batch["text"], batch["leader_text"], config)
            )
            yield pa.record_batch({"a": matches["node"], "b": matches["leader"]})

    pairs = members.filter("node != leader").select("node", "leader").distinct()
    estimate = minhash.estimate_similarity("signature", "leader_signature", config)
    best_pairs = (
        join_pair_values(pairs, "signature")
        .select("node", "leader", estimate.alias("estimate"))
        .groupBy("node")
        .agg(
            max_by("leader", "estimate").alias("leader"),
            F.max("estimate").alias("estimate"),
        )
        .filter(col("estimate") >= config.min_estimate)
    )
    return join_pair_values(best_pairs, "text").mapInArrow(
        verify_batches, _EDGES_SCHEMA
    )


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of multi-component buckets, with the largest component as ``anchor``."""
    initial_labels = members.select("bucket", "node", col("node").alias("component"))
    labelled = relabel(initial_labels, "component", build_component_lookup(components))
    buckets = (
        labelled.groupBy("bucket", "component")
        .agg(count("*").alias("size"))
        .groupBy("bucket")
        .agg(
            max_by("component", "size").alias("anchor"),
            F.max("size").alias("anchor_size"),
            count("*").alias("n_components"),
        )
        .filter("n_components > 1")
        .drop("n_components")
    )
    return stage(labelled.join(materialize_lookup(buckets, 3), "bucket"))


def _separate_dissimilar_components(
    unresolved: DataFrame,
    candidates: DataFrame,
    config: SimilarityConfig,
    size_threshold: int,
) -> DataFrame:
    """Resolve members of large components that cannot match another one in their bucket.

    A member is resolved by setting its ``anchor`` to its own component. A component is large if it
    has more than ``size_threshold`` members in the bucket. The bucket's anchor is always among the
    components checked, so two resolved members still never need to be compared.
    """
    component_sizes = unresolved.groupBy("bucket", "component", "anchor").count()
    large_non_anchors = component_sizes.filter("component != anchor").filter(
        col("count") > size_threshold
    )
    if large_non_anchors.isEmpty():
        return unresolved
    component_and_anchor = explode(array("component", "anchor")).alias("component")
    large_components = materialize_lookup(
        large_non_anchors.select("bucket", component_and_anchor).distinct(), 2
    )
    members = unresolved.join(large_components, large_components.columns, "left_semi")

    member_texts = candidates.join(
        materialize_lookup(members.select("node", "component").distinct(), 2), "node"
    )
    shingles = _explode_shingles(member_texts, config, "node", "component")
    is_shared = (F.min("component") != F.max("component")).alias("is_shared")
    shared_shingles = (
        shingles.groupBy("shingle").agg(is_shared).filter("is_shared").select("shingle")
    )
    shared_counts = (
        shingles.join(materialize_lookup(shared_shingles, 1), "shingle")
        .groupBy("node")
        .count()
    )
    shingle_counts = (
        member_texts.select("node", "n_shingles")
        .join(shared_counts, "node", "left")
        .fillna(0)
    )

    member_stats = members.join(materialize_lookup(shingle_counts, 3), "node")
    buckets = member_stats.groupBy("bucket").agg(F.min("n_shingles").alias("smallest"))
    can_match = _can_meet_threshold(col("count"), config)
    updated_members = (
        member_stats.join(materialize_lookup(buckets, 2), "bucket")
        .withColumn(
            "anchor", when(can_match, col("anchor")).otherwise(col("component"))
        )
        .select(unresolved.columns)
    )
    return stage(
        unresolved.join(
            large_components, large_components.columns, "left_anti"
        ).unionByName(updated_members)
    )


def _assign_blocks(
    unresolved: DataFrame, candidates: DataFrame, texts_per_block: int
) -> DataFrame:
    """Assign each node a ``block``, co-locating nodes by anchor so that buckets span few blocks."""
    largest_anchor = max_by("anchor", "anchor_size").alias("around")
    nodes = stage(
        unresolved.groupBy("node", "component")
        .agg(largest_anchor)
        .withColumn("is_stray", col("component") != col("around"))
        .join(candidates.select("node", "n_shingles"), "node")
    )
    weight = greatest("n_shingles", lit(_SHINGLES_PER_TEXT))
    totals = with_running_totals(
        nodes, ["around", "is_stray", "node"], {"weight_so_far": weight}
    )
    block = floor(
        (col("weight_so_far") - weight) / (texts_per_block * _SHINGLES_PER_TEXT)
    )
    return materialize_lookup(totals.select("node", block.alias("block")), 2)


def _plan_block_comparisons(unresolved: DataFrame, blocks: DataFrame) -> DataFrame:
    """For each node, list every ``other_block`` containing a node it must be compared with.

    An ``is_stray`` node needs all blocks in its buckets; other nodes only need the blocks containing
    such a node. Block sets are encoded as bitmasks so that they can be merged across a node's
    buckets before being exploded.
    """
    member_blocks = unresolved.join(blocks, "node").withColumn(
        "is_stray", expr("component != anchor")
    )
    needed_by = when(col("is_stray"), lit([True, False])).otherwise(lit([True]))
    masks = stage(
        member_blocks.select("bucket", "block", explode(needed_by).alias("is_stray"))
        .groupBy(
            "bucket", "is_stray", expr(f"block - block % {_BLOCKS_PER_MASK} AS base")
        )
        .agg(expr(f"bit_or(shiftleft(1L, int(block % {_BLOCKS_PER_MASK}))) AS mask"))
    )
    set_bits_expr = (
        f"filter(sequence(0, {_BLOCKS_PER_MASK - 1}), bit -> bit_get(mask, bit) = 1)"
    )
    return (
        member_blocks.join(masks, ["bucket", "is_stray"])
        .groupBy("node", "component", "block", "base")
        .agg(bit_or("mask").alias("mask"))
        .withColumn("bit", explode(expr(set_bits_expr)))
        .select("node", "component", "block", expr("base + bit AS other_block"))
    )


def _find_block_pair_edges(
    comparisons: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def find_edges(block_pair: pa.Table) -> pa.Table:
        edges = [{"a": a, "b": b} for a, b in find_spanning_edges(block_pair, config)]
        return pa.Table.from_pylist(
            edges, pa.schema({"a": pa.int64(), "b": pa.int64()})
        )

    return (
        comparisons.join(
            candidates.select("node", "signature", "bands", "text"), "node"
        )
        .withColumn("low", least("block", "other_block"))
        .withColumn("high", greatest("block", "other_block"))
        .groupBy("low", "high")
        .applyInArrow(find_edges, _EDGES_SCHEMA)
    )


def _resolve_component_ids(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each digest to its component's smallest document ID and flag the representative text."""
    initial_labels = nodes.select("digest", "doc_id", col("node").alias("component"))
    labelled = stage(
        relabel(initial_labels, "component", build_component_lookup(components))
    )
    sort_key = struct(isnull("doc_id").alias("has_no_id"), "doc_id", "digest")
    representatives = labelled.groupBy("component").agg(F.min(sort_key).alias("first"))
    return labelled.join(
        materialize_lookup(representatives, DIGEST_VALUES + 3), "component"
    ).select(
        "digest",
        col("first.doc_id").alias("component_id"),
        (col("first.digest") == col("digest")).alias("is_first_text"),
    )
