from collections import Counter

import pytest
import sentencepiece
import tokenizers

from riskflow.errors import InvalidInput
from riskflow.llm import queries
from riskflow.llm.tables import resolve_tokenizer_path
from riskflow.llm.token_counts import TokenCountCache, count_tokens, load_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    count_rows_by,
    create_documents_df,
    generate_text,
    with_edge_case_ids,
)
from tests.support import read_table_records

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def load_reference_token_counter(name):
    path = str(resolve_tokenizer_path(name))
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.fixture
def cache(spark, tmp_path):
    return TokenCountCache(spark, str(tmp_path / "cache"))


@pytest.mark.parametrize("name", [SENTENCEPIECE_MODEL, "word_bpe_49k.json"])
def test_counts_match_reference_tokenizer_on_edge_cases(
    spark, cache, name, either_join
):
    rows = with_edge_case_ids(EDGE_CASE_TEXTS)
    reference_count = load_reference_token_counter(name)
    counts_df = count_tokens(
        create_documents_df(spark, rows),
        load_tokenizer(resolve_tokenizer_path(name)),
        cache,
    )
    expected = [
        (doc_id, len((text or "").encode()), reference_count(text))
        for doc_id, text in rows
    ]
    assert count_rows_by(counts_df, "doc_id", "n_bytes", "n_tokens") == Counter(
        expected
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, cache):
    tokenizer = load_tokenizer(resolve_tokenizer_path(SENTENCEPIECE_MODEL))
    initial_rows = [(doc_id, generate_text(doc_id % 4, 30)) for doc_id in range(40)]
    count_tokens(create_documents_df(spark, initial_rows), tokenizer, cache)
    assert cache.read(tokenizer.version).count() == 4

    counts_df = count_tokens(
        create_documents_df(spark, [*initial_rows, (40, "new"), (41, "new")]),
        tokenizer,
        cache,
    )
    assert count_rows_by(counts_df, "cached") == {(True,): 40, (False,): 2}
    assert cache.read(tokenizer.version).count() == 5


def test_cached_count_is_reused_only_for_same_tokenizer(spark, cache):
    tokenizer, other_tokenizer = (
        load_tokenizer(resolve_tokenizer_path(name))
        for name in (SENTENCEPIECE_MODEL, "byte_bpe_50k.json")
    )
    cache_entry_df = spark.sql(
        "SELECT unhex(sha2('a', 256)) AS digest, 99L AS n_tokens"
    )
    cache.append(tokenizer.version, cache_entry_df.union(cache_entry_df))
    documents_df = create_documents_df(spark, [(1, "a")])
    assert count_rows_by(count_tokens(documents_df, tokenizer, cache), "n_tokens") == {
        (99,): 1
    }
    assert count_rows_by(
        count_tokens(documents_df, other_tokenizer, cache), "n_tokens"
    ) == {(1,): 1}


def test_handles_empty_input_and_invalid_utf8(spark, cache):
    tokenizer = load_tokenizer(resolve_tokenizer_path(SENTENCEPIECE_MODEL))
    assert count_tokens(create_documents_df(spark, []), tokenizer, cache).isEmpty()
    # Deliberately malformed input: 0xFF never occurs in valid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS STRING) AS text")
    expected = {(4, load_reference_token_counter(SENTENCEPIECE_MODEL)("a\ufffd")): 1}
    assert (
        count_rows_by(
            count_tokens(invalid_utf8_df, tokenizer, cache), "n_bytes", "n_tokens"
        )
        == expected
    )


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(InvalidInput):
        load_tokenizer(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


def test_query_counts_tokens_for_every_document(spark, sample_dir):
    reference_count = load_reference_token_counter(SENTENCEPIECE_MODEL)
    expected_counts = [
        (row["doc_id"], reference_count(row["text"]))
        for row in read_table_records(sample_dir, "documents")
    ]
    actual = count_rows_by(
        queries.token_counts(spark, sample_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert actual == Counter((doc_id, n, n > 4096) for doc_id, n in expected_counts)
