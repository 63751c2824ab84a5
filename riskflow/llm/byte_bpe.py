"""Byte-level BPE tokenization using a SentencePiece model built from a rank file.

SentencePiece merges the adjacent pair whose merged piece has the highest score, leftmost first.
Mapping each byte to one character, scoring pieces by negative rank and disabling normalization
reproduces the rank file's merge order exactly. No training is involved.
"""

from __future__ import annotations

import base64
import struct
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, sha2, size

from riskflow.errors import InvalidInput
from riskflow.llm.batches import TARGET_BATCH_SIZE, sizes_to_offsets, portions
from riskflow.llm.columns import normalize_text, cast_to_long

# Pre-tokenization pattern used to build the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to the character U+0100 + b, which has no special meaning in SentencePiece.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
# SentencePiece rejects empty pieces, so this placeholder reserves the ID of an empty token.
_EMPTY_PLACEHOLDER = "∅"
_CHAR_TO_BYTE = {char: byte for byte, char in _BYTE_TO_CHAR.items()} | {
    ord(_EMPTY_PLACEHOLDER): None
}
_PRE_TOKEN_CACHE_SIZE = 2**18
_MAX_CACHED_PRE_TOKEN_LENGTH = 64


@dataclass(frozen=True)
class ByteBpeModel:
    """A serialized SentencePiece model (token ID = rank) and its pre-tokenization pattern."""

    serialized: bytes
    split_pattern: str = SPLIT_PATTERN

    def encoder(self) -> Callable[[str], bytes]:
        """Return a function that encodes text to token IDs packed as 32-bit integers."""
        processor = sentencepiece.SentencePieceProcessor(model_proto=self.serialized)
        pre_tokenize = _build_pre_tokenizer(self.split_pattern)
        ranks = {piece: rank for rank, piece in enumerate(self._pieces())}

        def encode_pre_token(pre_token: str) -> bytes:
            piece = _token_to_piece(pre_token.encode())
            # A pre-token in the vocabulary maps to a single ID, even if no merges produce it.
            ids = [ranks[piece]] if piece in ranks else processor.encode(piece)
            return array("i", ids).tobytes()

        encode_cached = lru_cache(_PRE_TOKEN_CACHE_SIZE)(encode_pre_token)

        def encode_text(text: str) -> bytes:
            packed = [
                (
                    encode_cached(match)
                    if len(match) <= _MAX_CACHED_PRE_TOKEN_LENGTH
                    else encode_pre_token(match)
                )
                for match in pre_tokenize(text)
            ]
            return b"".join(packed)

        return encode_text

    def token_bytes(self) -> list[bytes]:
        """Return the bytes of each token, indexed by ID, by reversing the byte-to-char mapping."""
        return [
            piece.translate(_CHAR_TO_BYTE).encode("latin-1") for piece in self._pieces()
        ]

    def _pieces(self) -> list[str]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=self.serialized)
        return processor.id_to_piece(list(range(processor.unk_id())))


def model_from_rank_file(
    path: str | Path, split_pattern: str = SPLIT_PATTERN
) -> ByteBpeModel:
    """Load a model from a file with one base64 token and its rank per line.

    Ranks must be contiguous from 0, and the vocabulary must include all 256 single bytes.
    """
    lines = [
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    ]
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in lines)
    tokens = [token for _, token in ranked]
    if [rank for rank, _ in ranked] != list(range(len(set(tokens)))):
        raise InvalidInput(
            f"the ranks in {path} must number distinct tokens from 0 without gaps"
        )
    if sum(len(token) == 1 for token in tokens) != 256:
        raise InvalidInput(f"{path} lacks some of the 256 single bytes")
    return ByteBpeModel(_serialize_model(tokens), split_pattern)


def encode(documents_df: DataFrame, model: ByteBpeModel) -> DataFrame:
    """Tokenize each row's ``text`` and return ``doc_id`` and ``token_ids``, without a shuffle.

    Null or empty text yields no tokens, long text is not truncated, and special-token strings are
    treated as plain text. Rows with a null or duplicate ``doc_id`` are encoded independently,
    other columns are ignored, and empty input produces empty output.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = model.encoder()
        for batch in portions(batches, "text"):
            packed = [encode_text(text) for text in batch["text"].to_pylist()]
            ids = np.frombuffer(b"".join(packed), np.int32)
            offsets = sizes_to_offsets([len(row) // ids.itemsize for row in packed])
            token_ids = pa.ListArray.from_arrays(offsets, ids)
            yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": token_ids})

    texts_df = documents_df.select(
        cast_to_long("doc_id"), normalize_text("text").alias("text")
    )
    return texts_df.mapInArrow(encode_batches, "doc_id BIGINT, token_ids ARRAY<INT>")


def decode(encoded_df: DataFrame, model: ByteBpeModel) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and the ``decoded`` bytes for each row, without a shuffle.

    ``decoded`` is binary because a token slice may end mid-character. It is null if the array is
    null or contains a null or out-of-vocabulary ID.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(model.token_bytes(), pa.binary())
        for batch in portions(batches, "token_ids", TARGET_BATCH_SIZE // 4):
            id_lists = batch["token_ids"]
            ids = id_lists.flatten().fill_null(-1).to_numpy()
            tokens = vocabulary.take(
                pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary)))
            )
            offsets = sizes_to_offsets(
                pc.list_value_length(id_lists).fill_null(0).to_numpy()
            )
            token_lists = pa.ListArray.from_arrays(
                offsets, tokens, mask=id_lists.is_null()
            )
            yield batch.append_column(
                "decoded", pc.binary_join(token_lists, pa.scalar(b""))
            )

    token_ids_df = encoded_df.select(
        cast_to_long("doc_id"), encoded_df["token_ids"].cast("ARRAY<INT>")
    )
    return token_ids_df.mapInArrow(
        decode_batches, "doc_id BIGINT, token_ids ARRAY<INT>, decoded BINARY"
    )


def round_trip(documents_df: DataFrame, model: ByteBpeModel) -> DataFrame:
    """Return the ``encode`` output plus ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    The checksums cover the space-separated decimal IDs and the bytes returned by ``decode``, so
    consumers can verify the IDs and the text without storing a second copy of either.
    """
    return decode(encode(documents_df, model), model).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("ARRAY<STRING>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _build_pre_tokenizer(split_pattern: str) -> Callable[[str], list[str]]:
    """Return a function that splits text into pre-tokens.

    The ``regex`` package is faster, but its Unicode tables are newer than those of common
    encoders, so it classifies more code points as letters or digits. Text that Python considers
    non-printable (ignoring whitespace) may contain those, so it falls back to ``tokenizers``.
    """
    fast_pattern = regex.compile(split_pattern)
    fallback_splitter = tokenizers.pre_tokenizers.Split(
        tokenizers.Regex(split_pattern), "removed", invert=True
    )

    def pre_tokenize(text: str) -> list[str]:
        if text.isascii() or "".join(text.split()).isprintable():
            return fast_pattern.findall(text, concurrent=False)
        return [match for match, _ in fallback_splitter.pre_tokenize_str(text)]

    return pre_tokenize


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _serialize_model(tokens: list[bytes]) -> bytes:
    """Serialize a model to protobuf, using the field numbers of SentencePiece's public schema."""
    normal, unknown, control, bpe = 1, 2, 3, 2

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return _encode_varint_field(
            1,
            _encode_varint_field(1, text.encode())
            + _encode_varint_field(2, score)
            + _encode_varint_field(3, piece_type),
        )

    pieces = [
        (
            encode_piece(_token_to_piece(token), -float(rank), normal)
            if token
            else encode_piece(_EMPTY_PLACEHOLDER, 0.0, control)
        )
        for rank, token in enumerate(tokens)
    ]
    pieces.append(encode_piece("<unk>", 0.0, unknown))
    model_type = _encode_varint_field(3, bpe)
    vocabulary_size = _encode_varint_field(4, len(pieces))
    no_dummy_prefix = _encode_varint_field(3, 0)
    no_trimming = _encode_varint_field(4, 0)
    no_escaping = _encode_varint_field(5, 0)
    normalizer = (
        _encode_varint_field(1, b"identity")
        + no_dummy_prefix
        + no_trimming
        + no_escaping
    )
    return (
        b"".join(pieces)
        + _encode_varint_field(2, model_type + vocabulary_size)
        + _encode_varint_field(3, normalizer)
    )


def _encode_varint_field(field_number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
