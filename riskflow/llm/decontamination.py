"""Detect benchmark contamination in documents, including items with reordered passages.

Documents and benchmark items are joined on short term n-grams (seeds). For candidate pairs whose
shared seeds could cover enough of the item, greedy string tiling computes the actual coverage.

The corpus is never shuffled. The benchmark is split into size-bounded blocks, and each block's
seed index is broadcast for one scan of the documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnotnull,
    lit,
    octet_length,
    size,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskflow.llm.batches import offsets_to_parent_indices, portions, to_record_batches
from riskflow.llm.columns import normalize_text, sha256_digest, cast_to_long
from riskflow.llm.joins import DIGEST_VALUES, materialize_lookup
from riskflow.llm.tiling import find_greedy_tiles
from riskflow.llm.words import HashIndex, terms, hash_ngrams
from riskflow.operators.ordering import with_running_totals
from riskflow.workspace import stage

BLOCK_BYTES = 16 * 2**20
_BYTES_PER_ITEM = 32
_MATCHES_SCHEMA = (
    "digest BINARY, item_id BIGINT, coverage DOUBLE, "
    "tiles ARRAY<STRUCT<item_start: INT, text_start: INT, length: INT>>"
)


@dataclass(frozen=True)
class OverlapThresholds:
    """Thresholds for deciding whether a document contains a benchmark item.

    Tiles of at least ``min_tile`` terms must cover both a ``min_coverage`` fraction of the item
    and at least ``min_terms`` terms (all terms, for shorter items). A single tile of ``long_tile``
    terms is also a match, regardless of item length.
    """

    min_tile: int = 4
    min_coverage: float = 0.5
    min_terms: int = 8
    long_tile: int = 13


def find_matches(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the text ``digest``, ``item_id``, ``coverage`` and ``tiles`` per document-item match.

    The ``text`` columns are compared using ``words.terms``, which ignores case and punctuation.
    """
    texts_df = documents_df.select(normalize_text("text").alias("text")).withColumn(
        "digest", sha256_digest("text")
    )
    match_dfs = [
        _scan(texts_df, _SeedIndex(items, thresholds))
        for items in _iter_benchmark_blocks(benchmark_df, block_bytes)
    ]
    return reduce(DataFrame.unionByName, match_dfs)


def flag_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Flag documents that contain a benchmark item.

    Returns ``doc_id``, ``contaminated`` and the best match's ``coverage``, ``item_id`` and
    ``tiles``. Coverage ties go to the smallest item ID. Clean rows have coverage 0 and a null item.

    Null or empty text is clean, long text is not truncated, and items that are null or shorter
    than ``min_tile`` never match. Rows with a null or duplicate ID are flagged independently,
    other columns are ignored, and an empty benchmark leaves all rows clean.
    """
    ranked_match = struct(
        (-col("coverage")).alias("rank"), "item_id", "coverage", "tiles"
    )
    matches_df = find_matches(documents_df, benchmark_df, thresholds)
    best_match_df = matches_df.groupBy("digest").agg(F.min(ranked_match).alias("best"))
    best_match_df = materialize_lookup(
        best_match_df, DIGEST_VALUES + 3 + 3 * size("best.tiles")
    )
    keys_df = documents_df.select(
        cast_to_long("doc_id"), sha256_digest(normalize_text("text")).alias("digest")
    )
    return keys_df.join(best_match_df, "digest", "left").select(
        "doc_id",
        isnotnull("best").alias("contaminated"),
        coalesce("best.coverage", lit(0.0)).alias("coverage"),
        "best.item_id",
        "best.tiles",
    )


def filter_uncontaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Return the rows that ``flag_contaminated`` would not flag, with all columns unchanged."""
    digests_df = (
        find_matches(documents_df, benchmark_df, thresholds).select("digest").distinct()
    )
    keyed_df = documents_df.select(
        struct("*").alias("row"), sha256_digest(normalize_text("text")).alias("digest")
    )
    return keyed_df.join(
        materialize_lookup(digests_df, DIGEST_VALUES), "digest", "left_anti"
    ).select("row.*")


class _SeedIndex:
    """Seed n-gram index over one block of benchmark items."""

    def __init__(self, items: pa.Table, thresholds: OverlapThresholds):
        self._width = thresholds.min_tile
        self._long_tile = thresholds.long_tile
        self._item_ids = items["item_id"].to_pylist()
        self._terms = terms(items["text"].combine_chunks())
        seeds = hash_ngrams(self._terms, self._width)
        self._distinct_seeds = HashIndex(np.unique(seeds.hashes))
        self._seeds = HashIndex(seeds.hashes)
        self._item_of_seed = offsets_to_parent_indices(seeds.offsets)
        term_counts = self._terms.sizes
        min_covered_terms = np.ceil(np.round(term_counts * thresholds.min_coverage, 9))
        self._needed = np.maximum(
            min_covered_terms, np.minimum(term_counts, thresholds.min_terms)
        )

    def matches(self, batch: pa.RecordBatch) -> Iterator[dict[str, Any]]:
        doc_terms = terms(batch["text"])
        seeds = hash_ngrams(doc_terms, self._width)
        hits, _ = self._distinct_seeds.join(seeds.hashes)
        bounds = np.searchsorted(hits, seeds.offsets)
        for row in np.flatnonzero(np.diff(bounds)):
            for item in self._promising_items(
                seeds.hashes[hits[bounds[row] : bounds[row + 1]]]
            ):
                item_terms = self._terms.of(item)
                tiles = find_greedy_tiles(item_terms, doc_terms.of(row), self._width)
                covered_count = sum(tile.length for tile in tiles)
                max_tile_length = max((tile.length for tile in tiles), default=0)
                if (
                    covered_count >= self._needed[item]
                    or max_tile_length >= self._long_tile
                ):
                    yield {
                        "digest": batch["digest"][row].as_py(),
                        "item_id": self._item_ids[item],
                        "coverage": covered_count / len(item_terms),
                        "tiles": [tile._asdict() for tile in sorted(tiles)],
                    }

    def _promising_items(self, shared_seeds: np.ndarray) -> np.ndarray:
        """Return candidate items whose shared seeds span enough terms. No other item can match."""
        positions = np.sort(self._seeds.join(np.unique(shared_seeds))[1])
        items, first_indices = np.unique(
            self._item_of_seed[positions], return_index=True
        )
        new_term_counts = np.minimum(np.diff(positions, prepend=0), self._width)
        new_term_counts[first_indices] = self._width
        required_counts = np.minimum(self._needed[items], self._long_tile)
        return items[np.add.reduceat(new_term_counts, first_indices) >= required_counts]


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield deduplicated items in blocks that exceed ``block_bytes`` by at most one item."""
    items_df = benchmark_df.select(
        cast_to_long("item_id"), normalize_text("text").alias("text")
    ).distinct()
    item_bytes = octet_length("text") + _BYTES_PER_ITEM
    keyed_df = stage(items_df.withColumn("digest", sha256_digest("text")))
    totals_df = with_running_totals(
        keyed_df, ["item_id", "digest"], {"bytes_so_far": item_bytes}
    )
    block_id_expr = floor((col("bytes_so_far") - item_bytes) / block_bytes)
    blocks_df = stage(
        totals_df.select("item_id", "text", block_id_expr.alias("block_no"))
    )
    (max_block_id,) = blocks_df.agg(zeroifnull(F.max("block_no"))).first()
    for block_id in range(max_block_id + 1):
        yield blocks_df.where(col("block_no") == block_id).toArrow()


def _scan(texts_df: DataFrame, index: _SeedIndex) -> DataFrame:
    """Match texts against ``index``, which Spark broadcasts as part of the task closure."""
    schema = to_arrow_schema(StructType.fromDDL(_MATCHES_SCHEMA))

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            yield from to_record_batches(index.matches(batch), schema, "tiles")

    return stage(texts_df.mapInArrow(match_batches, _MATCHES_SCHEMA))
