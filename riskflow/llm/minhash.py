"""b-bit MinHash (Li and König, 2010): text sketches and similarity checks within a batch."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, bit_count, lit, shiftright, zip_with

from riskflow.llm.batches import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from riskflow.llm.words import (
    HashSequences,
    mix_bits,
    tokenize_on_whitespace,
    hash_ngrams,
)

SKETCH_SCHEMA = "n_shingles BIGINT, signature ARRAY<BIGINT>, bands ARRAY<BIGINT>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose word shingle sets reach a Jaccard ``threshold``.

    LSH bands use as many rows as possible while keeping the false negative probability at the
    threshold within ``max_miss_chance``. A pair's estimated similarity may be up to ``tolerance``
    standard deviations below the threshold.
    ``bits`` must divide 64, and the ``n_hashes`` bit fields must fill whole 64-bit words.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    n_hashes: int = 256
    bits: int = 2
    max_miss_chance: float = 1e-5
    tolerance: float = 5.0

    @property
    def band_rows(self) -> int:
        def false_negative_rate(n_rows: int) -> float:
            return (1 - self.threshold**n_rows) ** (self.n_hashes // n_rows)

        band_sizes = range(1, self.n_hashes + 1)
        return max(
            (
                size
                for size in band_sizes
                if false_negative_rate(size) <= self.max_miss_chance
            ),
            default=1,
        )

    @property
    def min_estimate(self) -> float:
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.threshold
        std_dev = math.sqrt(match_prob * (1 - match_prob) / self.n_hashes) / (
            1 - collision_prob
        )
        return self.threshold - self.tolerance * std_dev

    @property
    def field_mask(self) -> int:
        """Signed 64-bit mask selecting the lowest bit of each field in a signature word."""
        return int(
            np.uint64(sum(1 << bit for bit in range(0, 64, self.bits))).view(np.int64)
        )

    def estimate[Count: (Column, np.ndarray)](self, n_mismatches: Count) -> Count:
        """Estimate Jaccard similarity, correcting for random collisions between b-bit fields."""
        return 1 - n_mismatches / (self.n_hashes * (1 - 2.0**-self.bits))

    def is_met[Count: (Column, np.ndarray)](
        self, intersection_size: Count, total_size: Count
    ) -> Count:
        """Check the threshold exactly, given the intersection size and the sum of both set sizes."""
        ratio = Fraction(self.threshold).limit_denominator()
        return (
            intersection_size * ratio.denominator
            >= (total_size - intersection_size) * ratio.numerator
        )


def estimate_similarity(
    left_col: str, right_col: str, config: SimilarityConfig
) -> Column:
    """Estimate Jaccard similarity from two packed signature columns using bit counts."""

    def count_mismatches(left: Column, right: Column) -> Column:
        shifted = [
            shiftright(left.bitwiseXOR(right), bit) for bit in range(config.bits)
        ]
        return bit_count(
            reduce(Column.bitwiseOR, shifted).bitwiseAND(config.field_mask)
        )

    mismatch_counts = zip_with(left_col, right_col, count_mismatches)
    return config.estimate(aggregate(mismatch_counts, lit(0), lambda acc, x: acc + x))


def compute_shingle_sets(texts: pa.Array, config: SimilarityConfig) -> HashSequences:
    """Return each text's distinct 64-bit shingle hashes. A too-short text forms a single shingle."""
    shingles = hash_ngrams(
        tokenize_on_whitespace(texts), config.shingle_words, keep_short=True
    )
    for row in range(len(texts)):
        shingles.of(row).sort()
    is_new = np.diff(offsets_to_parent_indices(shingles.offsets), prepend=-1) != 0
    is_new[1:] |= shingles.hashes[1:] != shingles.hashes[:-1]
    return HashSequences(
        shingles.hashes[is_new], sizes_to_offsets(is_new)[shingles.offsets]
    )


def compute_sketch(texts: pa.Array, config: SimilarityConfig) -> dict[str, pa.Array]:
    """Compute the ``SKETCH_SCHEMA`` columns. Texts with no words get empty signatures and bands."""
    shingle_sets = compute_shingle_sets(texts, config)
    has_words = shingle_sets.sizes > 0
    hashes = (shingle_sets.hashes >> 32).astype(np.uint32)
    starts = shingle_sets.offsets[:-1][has_words]
    seeds = mix_bits(np.arange(1, config.n_hashes + 1, dtype=np.uint64))
    min_hashes = np.empty((len(starts), config.n_hashes), np.uint64)
    for index, (xor_mask, multiplier) in enumerate(
        seeds.view(np.uint32).reshape(-1, 2)
    ):
        min_hashes[:, index] = np.minimum.reduceat(
            (hashes ^ xor_mask) * (multiplier | 1), starts
        )
    # A product's low bits depend on few input bits. Mixing makes random collisions independent.
    min_hashes = mix_bits(min_hashes + seeds)

    shifts = np.arange(0, 64, config.bits, dtype=np.uint64)
    low_bits = _group_columns(min_hashes & (2**config.bits - 1), len(shifts))
    signatures = np.bitwise_or.reduce(low_bits << shifts, axis=2)
    bands = _group_columns(min_hashes, config.band_rows).sum(axis=2)

    def to_list_array(matrix: np.ndarray) -> pa.Array:
        offsets = sizes_to_offsets(has_words * matrix.shape[1])
        return pa.ListArray.from_arrays(offsets, matrix.view(np.int64).ravel())

    sizes = pa.array(shingle_sets.sizes)
    return {
        "n_shingles": sizes,
        "signature": to_list_array(signatures),
        "bands": to_list_array(bands),
    }


def meets_similarity_threshold(
    left_texts: pa.Array, right_texts: pa.Array, config: SimilarityConfig
) -> np.ndarray:
    """Check whether the exact Jaccard similarity of each pair of texts meets the threshold."""
    left_sets = compute_shingle_sets(left_texts, config)
    right_sets = compute_shingle_sets(right_texts, config)
    intersection_sizes = [
        len(np.intersect1d(left_sets.of(row), right_sets.of(row), True))
        for row in range(len(left_texts))
    ]
    return config.is_met(
        np.array(intersection_sizes), left_sets.sizes + right_sets.sizes
    )


def find_spanning_edges(
    block_pair: pa.Table, config: SimilarityConfig
) -> list[tuple[int, int]]:
    """Return a spanning forest of the matching components within one block or between two.

    ``block_pair`` contains ``block``, ``component``, ``text`` and the ``SKETCH_SCHEMA`` columns.
    A pair produces an edge if it is not yet connected, shares an LSH band, passes the estimated
    similarity filter and meets the threshold on the full shingle sets.
    """
    shingle_sets = compute_shingle_sets(block_pair["text"].combine_chunks(), config)
    sizes = shingle_sets.sizes
    unique_hashes, shingle_ids = np.unique(shingle_sets.hashes, return_inverse=True)
    in_current_row = np.zeros(len(unique_hashes), bool)
    signatures = _to_matrix(block_pair["signature"])
    bands = _to_matrix(block_pair["bands"])
    labels = block_pair["component"].to_numpy().copy()
    blocks = block_pair["block"].to_numpy()
    left_rows = np.flatnonzero(blocks == blocks.min())
    right_rows = np.flatnonzero(blocks > blocks.min())
    mask = np.int64(config.field_mask).view(np.uint64)
    min_estimate = config.min_estimate

    edges = []
    for position, row in enumerate(left_rows):
        candidates = right_rows if len(right_rows) else left_rows[position + 1 :]
        candidates = candidates[labels[candidates] != labels[row]]
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        diff_bits = signatures[candidates] ^ signatures[row]
        mismatches = (
            reduce(or_, [diff_bits >> bit for bit in range(config.bits)]) & mask
        )
        candidates = candidates[
            config.estimate(np.bitwise_count(mismatches).sum(axis=1)) >= min_estimate
        ]
        if not len(candidates):
            continue
        row_shingle_ids = shingle_ids[
            shingle_sets.offsets[row] : shingle_sets.offsets[row + 1]
        ]
        in_current_row[row_shingle_ids] = True
        is_shared = in_current_row[
            shingle_ids[
                concat_ranges(shingle_sets.offsets[candidates], sizes[candidates])
            ]
        ]
        in_current_row[row_shingle_ids] = False
        intersection_sizes = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matched_labels = np.unique(
            labels[
                candidates[
                    config.is_met(intersection_sizes, sizes[candidates] + sizes[row])
                ]
            ]
        )
        edges += [(int(labels[row]), int(label)) for label in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[row]
    return edges


def _group_columns(matrix: np.ndarray, group_size: int) -> np.ndarray:
    """Split each row into groups of ``group_size`` columns, dropping any remainder."""
    n_groups = matrix.shape[1] // group_size
    return matrix[:, : n_groups * group_size].reshape(len(matrix), n_groups, group_size)


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return (
        lists.combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(lists), -1)
    )
