"""Quality rules: a table of thresholds, compiled into one expression of built-in functions."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    ltrim,
    regexp_count,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from riskflow.errors import InvalidInput
from riskflow.llm.columns import normalize_text, let, cast_to_long

REPEAT_WINDOW = 8

# The commonest function words of each language that the stop-word rule knows.
STOP_WORDS = {
    "en": "a and are as at be by for from have in is it not of on that the this to was with",
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
}

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_stop_words",
    "n_exclamations",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on one of ``SIGNALS``, or on its ratio to another.

    A rule does not fail where its signal is null or its ratio is 0 / 0.
    """

    name: str
    signal: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def __post_init__(self) -> None:
        if self.signal not in SIGNALS or self.per not in (None, *SIGNALS):
            raise InvalidInput(
                f"rule {self.name} must use signals among {', '.join(SIGNALS)}"
            )

    def fails(self, signals: Column) -> Column:
        """Compared in decimals and without dividing, so a value on the bound passes."""
        value = signals[self.signal]
        unit = signals[self.per] if self.per else lit(1)
        failed = lit(False)
        if self.at_least is not None:
            failed |= value < unit * Decimal(str(self.at_least))
        if self.at_most is not None:
            failed |= value > unit * Decimal(str(self.at_most))
        return failed


BASE_RULES = (
    QualityRule("length", "n_words", at_least=20),
    QualityRule("repeated_passages", "n_repeat_words", per="n_words", at_most=0.3),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", at_least=2.5, at_most=12),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("exclamations", "n_exclamations", per="n_words", at_most=0.25),
    QualityRule("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.5),
)


def assess_quality(
    documents: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """``doc_id``, all ``SIGNALS``, ``failed_rules`` and ``kept`` for every row, without a shuffle.

    Words are runs of anything but ASCII white space, and lines count if they hold a word.
    ``n_stop_words`` is null where a ``lang`` column names a language without a list.

    A null text has no words, and a long one is measured whole. Rows with a null or repeated id
    each get their own result, other columns are ignored, and no rows give no rows.
    """
    report = _build_quality_report(documents, rules).alias("report")
    return documents.select(cast_to_long("doc_id"), report).select("doc_id", "report.*")


def filter_by_quality(
    documents: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """The rows that ``assess`` keeps, repeats included, with all their columns unchanged."""
    return documents.filter(_build_quality_report(documents, rules)["kept"])


def _build_quality_report(documents: DataFrame, rules: Sequence[QualityRule]) -> Column:
    lang = col("lang") if "lang" in documents.columns else lit(None)
    has_stop_words = coalesce(lang.cast("string").isin(*STOP_WORDS), lit(True))

    def judged(signals: Column) -> Column:
        names = array(*[when(rule.fails(signals), rule.name) for rule in rules])
        failed = array_compact(names.cast("ARRAY<STRING>"))
        return signals.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    return let(
        let(
            normalize_text("text"), lambda text: _compute_signals(text, has_stop_words)
        ),
        judged,
    )


def _compute_signals(text: Column, has_stop_words: Column) -> Column:
    lower = {word for words in STOP_WORDS.values() for word in words.split()}
    stop_words = sorted(lower | {word.capitalize() for word in lower})

    def measured(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        n_stop_words = size(F.filter(words, lambda word: word.isin(stop_words)))
        values = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_stop_words": when(has_stop_words, n_stop_words),
            "n_exclamations": regexp_count(text, lit("!")),
            "n_bullet_lines": size(F.filter(lines, _starts_with_bullet)),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(*[values[name].cast("long").alias(name) for name in SIGNALS])

    words = array_remove(split(text, f"[{_WHITESPACE_CHARS}]+"), "")
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    return let(struct(words.alias("words"), lines.alias("lines")), measured)


def _starts_with_bullet(line: Column) -> Column:
    return substring(ltrim(line), 1, 2).isin("- ", "* ", "• ")


def _ends_with_ellipsis(line: Column) -> Column:
    return let(
        rtrim(line), lambda trimmed: trimmed.endswith("...") | trimmed.endswith("…")
    )


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice or more, by the windows' 64-bit hashes."""
    positions = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            before = get(ordered, place - 1)
            after = get(ordered, place + 1)
            return (window["hash"] == before["hash"]) | (
                window["hash"] == after["hash"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        def reach(start: Column, place: Column) -> Column:
            return least(get(starts, place + 1) - start, lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, reach), lit(0), lambda total, more: total + more
        )

    def count(hashes: Column) -> Column:
        def window(hashed: Column, start: Column) -> Column:
            return struct(hashed.alias("hash"), start.alias("start"))

        ordered = sort_array(transform(hashes, window))
        # Most texts repeat nothing and are spared the sort.
        repeats = size(array_distinct(hashes)) < size(hashes)
        return when(repeats, let(let(ordered, repeated_starts), covered)).otherwise(0)

    hashes = transform(
        positions, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    return when(size(words) > REPEAT_WINDOW, let(hashes, count)).otherwise(0)
