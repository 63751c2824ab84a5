"""Vectorized tokenization of Arrow string arrays into sequences of 64-bit token hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskflow.llm.batches import sizes_to_offsets, concat_ranges

# An odd multiplier for polynomial hashes, and the multipliers of the SplitMix64 finaliser.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Patterns for term separators and for scripts that are written without spaces.
_TERM_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
_UNSPACED_SCRIPT_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"


class HashSequences(NamedTuple):
    """Variable-length hash sequences stored in one flat array, delimited by ``offsets``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def of(self, index: int) -> np.ndarray:
        return self.hashes[self.offsets[index] : self.offsets[index + 1]]


def tokenize_on_whitespace(texts: pa.Array) -> HashSequences:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each token."""
    codes, vocabulary, offsets = _split_and_dictionary_encode(pc.ascii_lower(texts))
    is_nonempty = pc.binary_length(vocabulary).to_numpy()[codes] > 0
    return HashSequences(
        hash_strings(vocabulary)[codes[is_nonempty]],
        sizes_to_offsets(is_nonempty)[offsets],
    )


def terms(texts: pa.Array) -> HashSequences:
    """Hash each text's alphanumeric terms, ignoring case, Unicode form and punctuation.

    In scripts that are written without spaces, each character is a term.
    """
    codes, vocabulary, offsets = _split_and_dictionary_encode(texts)
    normalized = pc.utf8_lower(pc.utf8_normalize(vocabulary, "NFKD"))
    segmented = pc.replace_substring_regex(
        normalized, _UNSPACED_SCRIPT_PATTERN, r" \1 "
    )
    token_terms = tokenize_on_whitespace(
        pc.replace_substring_regex(segmented, _TERM_SEPARATOR_PATTERN, " ")
    )
    sizes = token_terms.sizes[codes]
    hashes = token_terms.hashes[concat_ranges(token_terms.offsets[codes], sizes)]
    return HashSequences(hashes, sizes_to_offsets(sizes)[offsets])


def hash_ngrams(
    tokens: HashSequences, ngram_size: int, keep_short: bool = False
) -> HashSequences:
    """Hash the n-grams of each token sequence, in order.

    With ``keep_short``, a non-empty sequence shorter than ``ngram_size`` counts as one n-gram.
    """
    sizes = tokens.sizes
    ngram_counts = np.maximum(sizes - ngram_size + 1, (sizes > 0) & keep_short)
    starts = concat_ranges(tokens.offsets[:-1], ngram_counts)
    sequence_lengths = np.repeat(sizes, ngram_counts)
    hashes = np.zeros(len(starts), np.uint64)
    for position in range(ngram_size):
        updated_hashes = hashes * HASH_BASE + tokens.hashes.take(
            starts + position, mode="clip"
        )
        hashes = np.where(position < sequence_lengths, updated_hashes, hashes)
    return HashSequences(mix_bits(hashes), sizes_to_offsets(ngram_counts))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser, so each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


class HashIndex:
    """An index for batch lookups in a fixed array of hashes, which may contain duplicates."""

    _SIEVE_BITS = 24

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes, kind="stable")
        self._sorted = hashes[self._order]
        self._shift = 64 - min(len(hashes).bit_length() + 5, self._SIEVE_BITS)
        self._sieve = np.zeros(2 ** (64 - self._shift), bool)
        self._sieve[hashes >> self._shift] = True

    def join(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``hashes`` and in the indexed array of every matching pair."""
        candidates = np.flatnonzero(self._sieve[hashes >> self._shift])
        starts = np.searchsorted(self._sorted, hashes[candidates], "left")
        counts = np.searchsorted(self._sorted, hashes[candidates], "right") - starts
        return np.repeat(candidates, counts), self._order[concat_ranges(starts, counts)]


def _split_and_dictionary_encode(
    texts: pa.Array,
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the token codes, vocabulary and per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = tokens.flatten().dictionary_encode()
    offsets = sizes_to_offsets(pc.list_value_length(tokens).to_numpy())
    return encoded.indices.to_numpy(), encoded.dictionary, offsets
