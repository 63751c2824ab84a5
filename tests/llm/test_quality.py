import random
import re
from collections import Counter

import pytest

from riskflow.errors import InvalidInput
from riskflow.llm import queries
from riskflow.llm.quality import QualityRule, assess_quality, filter_by_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_operators,
    count_rows_by,
    create_documents_df,
    generate_text,
    with_edge_case_ids,
    capture_physical_plans,
)
from tests.support import collect_records, read_table_records

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_quality_counts(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def test_counts_match_reference_on_edge_cases(spark):
    rng, fragments = random.Random(0), ["a ", "b ", "a\n", "#\r\n"]
    random_texts = [
        "".join(rng.choices(fragments, [9, 4, 1, 1], k=n)) for n in range(90)
    ]
    rows = with_edge_case_ids([*EDGE_CASE_TEXTS, *random_texts, "a " * 8, "a " * 9])
    expected = Counter(reference_quality_counts(*row) for row in rows)
    assert (
        count_rows_by(assess_quality(create_documents_df(spark, rows)), *COUNT_COLUMNS)
        == expected
    )
    assert assess_quality(create_documents_df(spark, [])).isEmpty()


def test_each_rule_flags_only_its_target_defect(spark):
    clean_text = generate_text(1, 120)
    words = clean_text.split()
    lines = clean_text.split("\n")
    cases = {
        "": clean_text,
        "length": " ".join(words[:19]),
        "repeated_passages": f"{clean_text} {' '.join(words[:40])}",
        "word_length": " ".join(word * 4 if len(word) > 5 else word for word in words),
        "symbols": " | ".join(words),
        "exclamations": clean_text.replace("a ", "a!!! "),
        "stop_words": " ".join(word for word in words if len(word) > 5),
        "repeated_lines": "\nHome\nMore\n".join(lines),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}..." for line in lines),
    }
    actual = collect_records(
        assess_quality(create_documents_df(spark, enumerate(cases.values()))).orderBy(
            "doc_id"
        )
    )
    assert [" ".join(row["failed_rules"]) for row in actual] == list(cases)
    assert [row["kept"] for row in actual] == [not name for name in cases]


def test_ratio_threshold_is_inclusive(spark):
    rule = QualityRule("symbols", "n_symbols", per="n_words", at_most=0.29)
    rows = [(n, "#" * n + "a " * 100) for n in (29, 30)]
    assert count_rows_by(
        filter_by_quality(create_documents_df(spark, rows), [rule]), "doc_id"
    ) == {(29,): 1}


def test_stop_word_rule_is_skipped_for_unsupported_languages(spark):
    rows = [
        (1, " ".join(word for word in generate_text(1, 90).split() if len(word) > 5))
    ]
    assert count_rows_by(
        assess_quality(create_documents_df(spark, rows, "fi")), "n_stop_words", "kept"
    ) == {(None, True): 1}
    assert count_rows_by(
        assess_quality(create_documents_df(spark, rows, None)), "n_stop_words", "kept"
    ) == {(0, False): 1}


def test_rejects_unknown_signal():
    with pytest.raises(InvalidInput):
        QualityRule("typo", "n_wrods", at_least=1)


def test_query_uses_single_native_scan_and_matches_labels(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    _, plans = capture_physical_plans(spark, verdicts_df.collect)
    assert_no_python_operators(plans)
    assert "Exchange" not in plans and plans.count("xxhash64") == 1

    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_records(sample_dir, "documents")
    }
    assert count_rows_by(verdicts_df, *COUNT_COLUMNS) == Counter(
        reference_quality_counts(*doc) for doc in texts.items()
    )
    verdicts_by_id = {row["doc_id"]: row for row in collect_records(verdicts_df)}
    for row in verdicts_by_id.values():
        failed = (
            row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"]
        )
        assert row["base_failed"] == failed and not (failed and row["kept"])
    labelled = [
        (verdicts_by_id[label["doc_id"]], label["quality"])
        for label in read_table_records(sample_dir, "labels")
    ]
    agreements = [
        row["kept"] == is_good for row, is_good in labelled if not row["base_failed"]
    ]
    assert sum(agreements) >= 0.98 * len(agreements)
