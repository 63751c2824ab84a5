import corpus_pipeline
from riskflow.llm import byte_bpe, queries
from riskflow.llm.tables import resolve_tokenizer_path
from riskflow.workspace import stage
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    count_rows_by,
    create_documents_df,
    generate_text,
    table,
)
from tests.support import collect_records, list_work_folders

BENCHMARK_TEXT = generate_text("item", 30)
# Synthetic email address for testing.
EMAIL_ADDRESS = "someone@example.org"
ROWS = [
    (1, generate_text(1, 200)),
    (1, generate_text(1, 200)),
    (2, f"{generate_text(1, 200)} and more"),
    (3, f"{generate_text(3, 200)} {BENCHMARK_TEXT}"),
    (4, f"{generate_text(4, 200)} {EMAIL_ADDRESS}"),
    (5, " | ".join(generate_text(5, 200).split())),
    (None, generate_text(6, 30_000)),
    *enumerate(EDGE_CASE_TEXTS, start=10),
]


def write_tables(spark, folder, rows):
    create_documents_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    table(spark, "benchmark", [(1, BENCHMARK_TEXT)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )


def test_stages_transform_documents_and_preserve_schema(spark, tmp_path):
    write_tables(spark, tmp_path, ROWS)
    input_df = docs_df = create_documents_df(spark, ROWS)
    doc_ids_by_stage = []
    for _, apply_stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = stage(apply_stage(spark, docs_df, str(tmp_path)))
        doc_ids_by_stage.append(
            sorted(
                doc_id or 0 for (doc_id,) in count_rows_by(docs_df, "doc_id").elements()
            )
        )
    assert doc_ids_by_stage == [
        [0, 1, 1, 2, 3, 4],
        [0, 1, 3, 4],
        [0, 1, 4],
        [0, 1, 4],
        [0, 1, 4],
    ]

    model = byte_bpe.model_from_rank_file(
        resolve_tokenizer_path(queries.BPE_RANKS_FILE)
    )
    decoded = collect_records(byte_bpe.decode(docs_df, model))
    texts = {row["doc_id"]: row["decoded"].decode() for row in decoded}
    assert texts[1] == generate_text(1, 200) and texts[None] == generate_text(6, 30_000)
    assert (
        texts[4].startswith(generate_text(4, 200))
        and EMAIL_ADDRESS not in texts[4]
        and "@" in texts[4]
    )
    folders_before = list_work_folders(spark)
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert len(list_work_folders(spark) - folders_before) == 1
    assert count_rows_by(result_df, "doc_id", "ids_sha256") == count_rows_by(
        docs_df, "doc_id", "ids_sha256"
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
