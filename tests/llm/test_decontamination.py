import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings, strategies

from riskflow.llm import queries
from riskflow.llm.decontamination import (
    find_matches,
    flag_contaminated,
    filter_uncontaminated,
)
from riskflow.llm.tiling import find_greedy_tiles
from riskflow.llm.words import mix_bits, terms
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    count_rows_by,
    create_documents_df,
    generate_text,
    table,
    with_edge_case_ids,
)
from tests.support import collect_records, read_table_records

BENCHMARK_WORDS = generate_text("item", 40).split()
TOKEN_LISTS = strategies.lists(strategies.integers(1, 3), max_size=25)


def reference_greedy_tiling(item_tokens, doc_tokens, min_length):
    item_tokens, doc_tokens, tiles = list(item_tokens), list(doc_tokens), []

    def get_match_length(i, j):
        is_match = (
            i < len(item_tokens)
            and j < len(doc_tokens)
            and item_tokens[i] == doc_tokens[j]
        )
        return 1 + get_match_length(i + 1, j + 1) if is_match else 0

    while True:
        candidates = [
            (-get_match_length(i, j), i, j)
            for i in range(len(item_tokens))
            for j in range(len(doc_tokens))
        ]
        negated_length, i, j = min(candidates, default=(0, 0, 0))
        if (length := -negated_length) < min_length:
            return tiles
        item_tokens[i : i + length], doc_tokens[j : j + length] = ["ours"] * length, [
            "theirs"
        ] * length
        tiles.append((i, j, length))


@settings(deadline=None, database=None, max_examples=400)
@given(TOKEN_LISTS, TOKEN_LISTS, strategies.integers(1, 4))
def test_tiling_matches_brute_force(item_tokens, doc_tokens, min_length):
    hashed = [
        mix_bits(np.array(tokens, np.uint64)) for tokens in (item_tokens, doc_tokens)
    ]
    assert find_greedy_tiles(*hashed, min_length) == reference_greedy_tiling(
        item_tokens, doc_tokens, min_length
    )


def test_terms_ignore_case_punctuation_and_unicode_form():
    result = terms(
        pa.array(
            ["Café—au LAIT, ﬁne! 日本", None, "cafe\u0301 au lait fine 日 本", "?!"]
        )
    )
    assert result.sizes.tolist() == [6, 0, 6, 0]
    assert result.of(0).tolist() == result.of(2).tolist()


def test_measures_coverage_of_reordered_and_partial_passages(spark, either_join):
    def embed_passages(*passages):
        return f" {generate_text('between', 30)} filler ".join(
            ["", *map(" ".join, passages), ""]
        )

    cases = [
        (embed_passages(BENCHMARK_WORDS), 1.0),
        (", ".join(BENCHMARK_WORDS).upper(), 1.0),
        (
            embed_passages(
                BENCHMARK_WORDS[30:], BENCHMARK_WORDS[10:30], BENCHMARK_WORDS[:10]
            ),
            1.0,
        ),
        (embed_passages(BENCHMARK_WORDS[:20]), 0.5),
        (embed_passages(BENCHMARK_WORDS[:10], BENCHMARK_WORDS[10:19]), 0.0),
        (embed_passages(*[BENCHMARK_WORDS[:10]] * 5), 0.0),
        (embed_passages(BENCHMARK_WORDS[::-1]), 0.0),
        (f"{generate_text('long', 60_000)} {' '.join(BENCHMARK_WORDS)}", 1.0),
        (embed_passages(BENCHMARK_WORDS[:10], BENCHMARK_WORDS[10:20]), 0.5),
        (embed_passages(BENCHMARK_WORDS[:19]), 19 / 40),
    ]
    benchmark_df = table(
        spark,
        "benchmark",
        [(7, " ".join(BENCHMARK_WORDS)), (3, " ".join(BENCHMARK_WORDS))],
    )
    docs_df = create_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    results = collect_records(
        flag_contaminated(docs_df, benchmark_df).orderBy("doc_id")
    )
    assert [(row["coverage"], row["item_id"]) for row in results] == [
        (coverage, 3 if coverage else None) for _, coverage in cases
    ]
    tiles = [(tile["item_start"], tile["length"]) for tile in results[2]["tiles"]]
    assert tiles == [(0, 10), (10, 20), (30, 10)]
    clean_df = filter_uncontaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and sorted(
        count_rows_by(clean_df, "doc_id")
    ) == [(4,), (5,), (6,)]


def test_flags_long_passage_regardless_of_item_length(spark):
    short_item = generate_text("short item", 59).split()
    long_item = generate_text("long item", 1000).split()
    benchmark_df = table(
        spark, "benchmark", [(1, " ".join(short_item)), (2, " ".join(long_item))]
    )
    passages = [
        short_item[15:44],
        long_item[-13:],
        long_item[:12],
        [*long_item[:12], "filler", *long_item[50:62]],
    ]
    docs_df = create_documents_df(
        spark,
        [(n, f"start {' '.join(passage)} end") for n, passage in enumerate(passages)],
    )
    result_df = flag_contaminated(docs_df, benchmark_df)
    assert count_rows_by(result_df, "doc_id", "item_id", "coverage") == Counter(
        [(0, 1, 29 / 59), (1, 2, 13 / 1000), (2, None, 0.0), (3, None, 0.0)]
    )
    assert sorted(
        count_rows_by(filter_uncontaminated(docs_df, benchmark_df), "doc_id")
    ) == [(2,), (3,)]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    rows = with_edge_case_ids(EDGE_CASE_TEXTS)
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (None, "again " * 50),
        (None, "again " * 50),
    ]
    result_df = flag_contaminated(
        create_documents_df(spark, rows), table(spark, "benchmark", items)
    )
    expected = [(doc_id, (text or "").startswith("again")) for doc_id, text in rows]
    assert count_rows_by(result_df, "doc_id", "contaminated") == Counter(expected)


def test_handles_empty_tables(spark):
    docs_df = create_documents_df(spark, [(1, " ".join(BENCHMARK_WORDS))])
    benchmark_df = table(spark, "benchmark", [(1, "a b c d")])
    assert count_rows_by(
        flag_contaminated(docs_df, benchmark_df.limit(0)), "contaminated"
    ) == {(False,): 1}
    assert flag_contaminated(docs_df.limit(0), benchmark_df).isEmpty()


def test_matches_all_items_when_benchmark_is_split_into_blocks(spark):
    items = [(item_id, generate_text(item_id, 20)) for item_id in range(9)]
    docs_df = create_documents_df(spark, [(1, " ".join(text for _, text in items))])
    matches_df = find_matches(
        docs_df, table(spark, "benchmark", items), block_bytes=500
    )
    assert sorted(count_rows_by(matches_df, "item_id").elements()) == [
        (item_id,) for item_id in range(9)
    ]


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = [normalize_text(row) for row in read_table_records(sample_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_table_records(sample_dir, "documents")
    }
    expected = Counter(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    )
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert count_rows_by(result_df, "doc_id", "contaminated") == expected
    assert any(is_contaminated for _, is_contaminated in expected)
