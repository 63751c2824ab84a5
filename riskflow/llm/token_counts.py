"""Token counting, cached by text digest so that the same tokenizer never encodes a text twice."""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from importlib import metadata
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit, octet_length

from riskflow.errors import InvalidInput
from riskflow.llm.columns import normalize_text, sha256_digest, cast_to_long
from riskflow.llm.joins import deduplicate_by_digest
from riskflow.sources import files
from riskflow.workspace import create_local_dataframe, stage

_LIBRARY_BY_EXTENSION = {".model": "sentencepiece", ".json": "tokenizers"}
_COUNTS_SCHEMA = "digest BINARY, n_tokens BIGINT"


@dataclass(frozen=True)
class Tokenizer:
    """The contents of a tokenizer file, serialized and sent to the executors with the job."""

    library: str
    definition: bytes

    @property
    def version(self) -> str:
        """A digest of the tokenizer file and the name and version of the library that reads it."""
        library_version = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.definition).hexdigest()

    def counter(self) -> Callable[[str], int]:
        """Return a token-counting function with no added special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self.definition
            )
            return lambda text: len(processor.encode(text))
        tokenizer = tokenizers.Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def load_tokenizer(path: str | Path) -> Tokenizer:
    """Load a SentencePiece ``.model`` file or a Hugging Face tokenizers ``.json`` file."""
    path = Path(path)
    if path.suffix not in _LIBRARY_BY_EXTENSION:
        raise InvalidInput(
            f"a tokenizer file ends in {' or '.join(_LIBRARY_BY_EXTENSION)}: {path}"
        )
    return Tokenizer(_LIBRARY_BY_EXTENSION[path.suffix], path.read_bytes())


@dataclass(frozen=True)
class TokenCountCache:
    """An append-only Parquet table of counts by text digest, partitioned by tokenizer version.

    Counts are deterministic, so duplicate rows written by a job rerun are harmless.
    """

    spark: SparkSession
    folder: str

    def read(self, version: str) -> DataFrame:
        if not files.exists(self.spark, self._partition(version)):
            return create_local_dataframe(self.spark, [], _COUNTS_SCHEMA)
        return self.spark.read.schema(_COUNTS_SCHEMA).parquet(self._partition(version))

    def append(self, version: str, counts: DataFrame) -> None:
        counts.write.mode("append").parquet(self._partition(version))

    def _partition(self, version: str) -> str:
        return f"{self.folder}/tokenizer={version}"


def count_tokens(
    documents: DataFrame, tokenizer: Tokenizer, cache: TokenCountCache
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``cached`` for each row's ``text``.

    Texts are joined to the cache on their digest. Each distinct cache miss is encoded once and its
    count appended to the cache; ``cached`` is true for cache hits. Text normalization never
    changes a count: see ``columns.normalize_text``.

    Null text is treated as empty, and long text is not truncated. Rows with a null or duplicate ID
    each get their own result. Other columns are ignored, and empty input produces empty output.
    """
    texts = documents.select(
        cast_to_long("doc_id"), normalize_text("text").alias("text")
    )
    texts = texts.withColumn("digest", sha256_digest("text"))
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    doc_digests = stage(texts.select("doc_id", "digest", n_bytes))

    version = tokenizer.version
    cached_counts = (
        cache.read(version).groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    )
    digest_frequencies = doc_digests.groupBy("digest").agg(count("*").alias("copies"))
    digest_stats = stage(
        digest_frequencies.join(cached_counts, "digest", "left").withColumn(
            "wanted", isnull("n_tokens")
        )
    )

    counts = digest_stats.filter("NOT wanted").select(
        "digest", "n_tokens", lit(True).alias("cached")
    )
    if not digest_stats.filter("wanted").isEmpty():
        cache_misses = deduplicate_by_digest(
            texts.select("digest", "text"), digest_stats
        )
        new_counts = stage(_compute_token_counts(cache_misses, tokenizer))
        cache.append(version, new_counts)
        counts = counts.unionByName(new_counts.withColumn("cached", lit(False)))
    return doc_digests.join(counts, "digest").select(
        "doc_id", "n_bytes", "n_tokens", "cached"
    )


def _compute_token_counts(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        token_counter = tokenizer.counter()
        for batch in batches:
            n_tokens = pa.array(
                (token_counter(text.as_py()) for text in batch["text"]), pa.int64()
            )
            yield pa.record_batch({"digest": batch["digest"], "n_tokens": n_tokens})

    return texts.mapInArrow(count_batch_tokens, _COUNTS_SCHEMA)
