import base64
import sys
import unicodedata
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import batched

import pytest
import tiktoken
from hypothesis import given, settings, strategies

from riskflow.errors import InvalidInput
from riskflow.llm import queries
from riskflow.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode,
    encode,
    model_from_rank_file,
    round_trip,
)
from riskflow.llm.tables import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    count_rows_by,
    create_documents_df,
    with_edge_case_ids,
)
from tests.support import (
    get_column_values,
    get_physical_plan,
    collect_records,
    read_table_records,
)

RANK_FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
DIGEST_COLUMNS = ("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


@cache
def model(name=RANK_FILES[0]):
    return model_from_rank_file(resolve_tokenizer_path(name))


@cache
def both_encoders(name):
    lines = [
        line.split() for line in resolve_tokenizer_path(name).read_bytes().splitlines()
    ]
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encode_packed = model(name).encoder()
    return (
        lambda text: memoryview(encode_packed(text)).cast("i").tolist(),
        reference.encode_ordinary,
    )


def expected_digests(rows):
    def compute_digests(doc_id, text):
        token_ids = both_encoders(RANK_FILES[0])[1](text)
        ids_text = " ".join(map(str, token_ids))
        return (
            doc_id,
            len(token_ids),
            *(sha256(value.encode()).hexdigest() for value in (ids_text, text)),
        )

    return Counter(compute_digests(doc_id, text or "") for doc_id, text in rows)


@pytest.mark.parametrize("name", RANK_FILES)
@settings(deadline=None, database=None, max_examples=300)
@given(strategies.text() | strategies.text("ab 's\n\t0.é-=\x1c\x85\u088f\U00011de0"))
def test_token_ids_match_tiktoken(name, text):
    bpe_encode, tiktoken_encode = both_encoders(name)
    assert bpe_encode(text) == tiktoken_encode(text)


@pytest.mark.parametrize("printable", [True, False])
def test_code_point_classification_matches_tiktoken(printable):
    bpe_encode, tiktoken_encode = both_encoders(RANK_FILES[0])
    characters = (
        char
        for char in map(chr, range(sys.maxunicode + 1))
        if char.isprintable() == printable
    )
    for batch in batched(
        (char for char in characters if unicodedata.category(char) != "Cs"), 2000
    ):
        text = "'s".join(batch)
        assert bpe_encode(text) == tiktoken_encode(text)


def test_round_trip_handles_edge_cases_without_shuffle(spark):
    rows = with_edge_case_ids(EDGE_CASE_TEXTS)
    result_df = round_trip(create_documents_df(spark, rows), model())
    assert count_rows_by(result_df, *DIGEST_COLUMNS) == expected_digests(rows)
    assert "Exchange" not in get_physical_plan(result_df)
    assert encode(create_documents_df(spark, []), model()).isEmpty()


def test_unknown_ids_decode_to_null(spark):
    token_id_lists = [[31373, 995], [], None, [1, None], [50256], [-1], [127]]
    df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "doc_id INT, token_ids ARRAY<BIGINT>"
    )
    decoded = get_column_values(
        collect_records(decode(df.coalesce(1), model())), "decoded"
    )
    assert decoded == [b"hello world", b"", None, None, None, None, b"\xc3"]


@pytest.mark.parametrize("lines", [b"YQ== 0\n", b"YQ== 0\nYg== 2\n"])
def test_rejects_incomplete_rank_file(tmp_path, lines):
    (tmp_path / "ranks").write_bytes(lines)
    with pytest.raises(InvalidInput):
        model_from_rank_file(tmp_path / "ranks")


def test_query_encodes_every_document(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_records(sample_dir, "documents")
    ]
    assert count_rows_by(
        queries.byte_bpe_round_trip(spark, sample_dir), *DIGEST_COLUMNS
    ) == expected_digests(rows)
