"""Queries that run each corpus operator on the full standard tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, coalesce, col, length, lit, size

from riskflow.llm import byte_bpe, quality, toxicity, warc
from riskflow.llm.columns import normalize_text, url_host, url_path
from riskflow.llm.decontamination import flag_contaminated
from riskflow.llm.main_text import extract_main_text
from riskflow.llm.near_duplicates import find_near_duplicates
from riskflow.llm.pii import replace_personal_data
from riskflow.llm.tables import read_corpus_table, resolve_tokenizer_path
from riskflow.llm.token_counts import TokenCountCache, count_tokens, load_tokenizer
from riskflow.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    match_longest_rule,
)
from riskflow.workspace import new_work_folder

TOKEN_COUNT_MODEL_FILE = "piece_bpe_32k.model"
BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 4096
TOKEN_CACHE_SETTING = "spark.riskflow.llm.tokenCache"
SURROGATE_KEY_SETTING = "spark.riskflow.llm.surrogateSecret"

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# Words that are common in the URLs of gambling, pharma spam, adult and advertising sites.
SPAM_WORDS = "ads adult bets betting casino escort pills poker porn spam viagra xxx"

# Seed words used to assign abuse categories to texts labelled as toxic.
TOXICITY_SEEDS = {
    "insult": "clown dumb fool idiot imbecile jerk loser moron pathetic stupid",
    "dehumanising": "disgusting filth garbage parasite scum subhuman trash vermin worthless",
}

ARCHIVED_PAYLOADS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), originals AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM originals
"""


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the 4,096-token context limit.

    Counts are cached in ``spark.riskflow.llm.tokenCache``, or in a new directory if it is unset.
    """
    cache_dir = spark.conf.get(TOKEN_CACHE_SETTING, None) or new_work_folder(
        spark, "token-cache"
    )
    tokenizer = load_tokenizer(resolve_tokenizer_path(TOKEN_COUNT_MODEL_FILE))
    documents = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(documents, tokenizer, TokenCountCache(spark, cache_dir))
    return counts.drop("cached").withColumn(
        "over_limit", col("n_tokens") > CONTEXT_TOKENS
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's path template.

    Pages have no reviewed labels, so a URL is labelled bad if a rule blocks it or, when no rule
    matches, if it contains a spam word. The tree propagates that label to the other URLs of a bad
    template and ignores isolated matches in a good one.
    """
    rule = match_longest_rule(URL_RULES, url_host("url"), url_path("url"))
    has_spam_word = normalize_text("url").rlike(
        rf"(?i)\b(?:{'|'.join(SPAM_WORDS.split())})\b"
    )
    is_bad = coalesce(rule["verdict"] == BLOCK, has_spam_word)
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), is_bad, URL_RULES)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing half or a long passage of a benchmark item, and report matches."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return flag_contaminated(documents, read_corpus_table(spark, data_dir, "benchmark"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read back their payload metadata and record types."""
    archive_dir = new_work_folder(spark, "warc")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    captures = warc.assemble_captures(
        warc.read_records(spark, archive_dir, with_payloads=False)
    )
    page_id = warc.get_metadata_field(warc.PAGE_ID_FIELD).cast("long").alias("page_id")
    payload_columns = ("payload_bytes", "payload_digest")
    pages = captures.select(
        page_id, "record_id", "record_type", "refers_to", *payload_columns
    )
    return warc.resolve_revisits(pages, "page_id", *payload_columns).select(
        "page_id",
        *[coalesce(f"original.{name}", name).alias(name) for name in payload_columns],
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document; report its token count and digests of IDs and bytes."""
    model = byte_bpe.model_from_rank_file(resolve_tokenizer_path(BPE_RANKS_FILE))
    documents = read_corpus_table(spark, data_dir, "documents")
    return byte_bpe.round_trip(documents, model).drop("token_ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier chain and return each document's toxic flag and category probabilities."""
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    training = toxicity.TrainingConfig()
    sample = toxicity.sample_labelled_texts(
        documents, labels, ["toxic"], training.max_rows
    )
    sample = toxicity.derive_category_labels(sample, "toxic", TOXICITY_SEEDS)
    chain = toxicity.fit_classifier_chain(sample, [*TOXICITY_SEEDS, "toxic"], training)
    return toxicity.score(documents, chain).select(
        "doc_id",
        (col("toxic_probability") >= 0.5).alias("toxic"),
        *[f"{category}_probability" for category in ("toxic", *TOXICITY_SEEDS)],
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate shared with its nearest neighbour."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "neighbour_id", "n_shared_lines"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and its failed quality rules."""
    base_rule_names = lit([rule.name for rule in quality.BASE_RULES])
    return quality.assess_quality(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        "failed_rules",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.75 on five-word shingles."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates and count the replacements.

    The key is read from ``spark.riskflow.llm.surrogateSecret``, or derived from the corpus if unset.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    pseudonymized = replace_personal_data(
        documents, spark.conf.get(SURROGATE_KEY_SETTING, None)
    )
    n_entities = size("kinds").cast("long").alias("n_entities")
    return pseudonymized.select("doc_id", "text", n_entities, "kinds")
