"""Small synthetic test corpora and helpers for checking physical plans."""

import random
from collections import Counter

from pyspark.sql.functions import lit

from riskflow.llm.quality import STOP_WORDS
from riskflow.llm.tables import CORPUS_TABLES
from riskflow.workspace import create_local_dataframe
from tests.support import collect_records

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "digest row row_no node component wanted copies kept kind value mention report host path "
    "rule n_tokens token_ids range_no original new_text a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Zwei  Wörter\x00 \u00a0 ÄÖÜ İß ﬁ ǅ",
    "日本語のテキスト、空白なし。🙂👩‍👩‍👧 \u2028 \x1c\x85",
    "<s> </s> <unk> <|endoftext|> ▁ it's we'LL   \n\n  end  ",
    "x" * 30_000,
    "again " * 20_000,
]


def generate_text(seed, n_words):
    """Generate random pseudowords mixed with English stop words, 12 words per line."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.25:
            return rng.choice(STOP_WORDS["en"].split())
        return "".join(
            rng.choice("bdfgklmnprstv") + rng.choice("aeiou") for _ in range(3)
        )

    return "".join(
        generate_word() + " \n"[i % 12 == 11] for i in range(n_words)
    ).strip()


def with_edge_case_ids(texts):
    """Enumerate texts, then add a duplicate row, a duplicate ID with new text and a null ID."""
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[-1],
        (0, generate_text("same id", 40)),
        (None, generate_text("no id", 40)),
    ]


def create_documents_df(spark, rows, lang="en"):
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang,
            "n_chars": len(text or "") or None,
        }
        for doc_id, text in rows
    ]
    return with_conflicting_columns(
        create_local_dataframe(spark, records, CORPUS_TABLES["documents"])
    )


def table(spark, name, rows):
    columns = [column.split()[0] for column in CORPUS_TABLES[name].split(",")]
    records = [dict(zip(columns, row)) for row in rows]
    return with_conflicting_columns(
        create_local_dataframe(spark, records, CORPUS_TABLES[name])
    )


def with_conflicting_columns(df):
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES])


def count_rows_by(df, *columns):
    """Count the rows for each distinct combination of values in ``columns``."""
    return Counter(tuple(row[name] for name in columns) for row in collect_records(df))


def capture_physical_plans(spark, action):
    """Run ``action`` and return its result and the physical plans of its SQL executions."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return [
            executions.apply(i)
            for i in range(max(0, executions.size() - 80), executions.size())
        ]

    last_execution_id = max(
        (e.executionId() for e in get_recent_executions()), default=-1
    )
    result = action()
    new_executions = [
        e for e in get_recent_executions() if e.executionId() > last_execution_id
    ]
    return result, "\n".join(e.physicalPlanDescription() for e in new_executions)


def assert_no_python_operators(plans):
    assert "Physical Plan" in plans
    assert not any(
        node in plans for node in ("EvalPython", "InArrow", "InPandas", "ExistingRDD")
    )
