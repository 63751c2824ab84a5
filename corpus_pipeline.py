"""Corpus pipeline: filter, deduplicate, decontaminate, pseudonymize and tokenize raw documents.

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last preserve the input columns, regardless of their names. Text is never truncated, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from riskflow.llm import byte_bpe
from riskflow.llm.decontamination import filter_uncontaminated
from riskflow.llm.near_duplicates import drop_near_duplicates
from riskflow.llm.pii import pseudonymize
from riskflow.llm.quality import filter_by_quality
from riskflow.llm.queries import BPE_RANKS_FILE, SURROGATE_KEY_SETTING
from riskflow.llm.tables import read_corpus_table, resolve_tokenizer_path
from riskflow.workspace import stage_result


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Exact duplicates either all pass or all fail.
    """
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Null ids sort last. Texts with no words are not treated as duplicates of each other.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing half or a long passage of a ``benchmark`` item. Null texts are kept."""
    return filter_uncontaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII in ``text`` and update ``n_chars``, preserving all rows and nulls."""
    return pseudonymize(docs, spark.conf.get(SURROGATE_KEY_SETTING, None))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as ``token_ids``, with digests of the ids and the decoded text.

    Null text produces no tokens.
    """
    return byte_bpe.round_trip(
        docs, byte_bpe.model_from_rank_file(resolve_tokenizer_path(BPE_RANKS_FILE))
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory.

    Once a stage is written, its intermediate tables and the previous stage's output are deleted.
    The directory therefore holds at most two stage outputs, and only the token ids at the end.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_corpus_table(spark, sf_dir, "documents")
        _, apply_stage = STAGES[n_stages - 1]
        return stage_result(
            spark, lambda: apply_stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
