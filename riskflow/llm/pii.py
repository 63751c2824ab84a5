"""Replacing personal data by consistent surrogates, all in built-in functions.

Documents without personal data pass through one filter and are never shuffled. The others are
split into mentions. Mentions of one entity get one surrogate throughout the corpus, each in its
own case and punctuation, and different entities get different ones.

The working tables hold the real values beside their surrogates. They lie in the shared folder only
during a call, and are removed also when it fails.
"""

import hashlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode_outer,
    isnotnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    upper,
    when,
    xxhash64,
    zip_with,
)

from riskflow.errors import InvalidInput
from riskflow.llm import entities
from riskflow.llm.columns import normalize_text, cast_to_long
from riskflow.llm.entities import FAMILY_NAME, GIVEN_NAME, GIVEN_NAMES, NUMBER_KINDS
from riskflow.llm.joins import materialize_lookup
from riskflow.llm.surrogates import assign_surrogates, build_given_name_mapping
from riskflow.workspace import create_local_dataframe, stage, stage_result

_SURROGATES_SCHEMA = "kind STRING, value STRING, surrogate STRING"


def replace_personal_data(
    documents: DataFrame, key: str | None, given_names: Mapping[str, str] = GIVEN_NAMES
) -> DataFrame:
    """``doc_id``, the new ``text`` and the ``kinds`` of its replaced mentions, for every row.

    Found are the ``entities.FORMS``, and names that follow a title or start with a known given
    name. A word of such a name is also replaced where it stands alone in that document. A given
    name becomes another from its list in ``given_names``, and so keeps its script and gender.

    With the same secret ``key``, an entity gets the same surrogate in other corpora too, unless it
    collides there. Without one, the key is derived from all the entities found.

    Null and empty texts stay as they are, and long ones are searched whole. Rows with a null or
    repeated id each get their own result, other columns are ignored, and no rows give no rows.
    """
    replaced = _pseudonymize_rows(
        documents.select(cast_to_long("doc_id"), "text"), key, given_names
    )
    return replaced.select("row.doc_id", "row.text", "kinds")


def pseudonymize(
    documents: DataFrame, key: str | None, given_names: Mapping[str, str] = GIVEN_NAMES
) -> DataFrame:
    """All rows and columns, with ``text`` as ``replace_personal_data`` gives it.

    Where the text changes and there is a column ``n_chars``, that is brought up to date.
    """
    return _pseudonymize_rows(documents, key, given_names).select("row.*")


def _pseudonymize_rows(
    documents: DataFrame, key: str | None, given_names: Mapping[str, str]
) -> DataFrame:
    """Each ``row`` as a struct, with surrogates in its text, and the ``kinds`` replaced."""
    if any(
        name == other
        for name, other in build_given_name_mapping(given_names, "").items()
    ):
        raise InvalidInput(
            "each list of given names needs at least two names of its own"
        )
    person = entities.build_person_pattern(given_names)
    suspect = normalize_text("row.text").rlike(
        entities.with_word_boundaries(f"{entities.STRUCTURED_PII_PATTERN}|{person}")
    )
    rows = documents.select(struct("*").alias("row"))

    changed = col("row").withField("text", col("new_text"))
    if "n_chars" in documents.columns:
        n_chars = length("new_text").cast(documents.schema["n_chars"].dataType)
        changed = changed.withField("n_chars", n_chars)
    row = when(size("kinds") > 0, changed).otherwise(col("row")).alias("row")
    rewritten = stage_result(
        documents.sparkSession,
        lambda: _replace_mentions(
            rows.filter(suspect), person, key, given_names
        ).select(row, "kinds"),
    )
    everything = rows.filter(~suspect).unionByName(rewritten, allowMissingColumns=True)
    return everything.withColumn("kinds", coalesce("kinds", array()))


def _replace_mentions(
    rows: DataFrame, person: str, key: str | None, given_names: Mapping[str, str]
) -> DataFrame:
    """Each ``row`` as it came, its ``new_text`` and the ``kinds`` replaced."""
    # The numbers only have to be distinct. They are fixed once written.
    suspects = stage(rows.withColumn("row_no", monotonically_increasing_id()))
    mentions = stage(_extract_mentions(suspects, person, given_names))
    surrogates = _build_surrogate_lookup(mentions, key, given_names)

    new_form = concat(
        "lead", _match_mention_format(col("written"), col("surrogate"), col("kind"))
    )
    piece = struct("position", coalesce(new_form, "mention").alias("text"), "kind")
    # A group is one document's mentions, and so no larger than the document.
    pieces = (
        mentions.join(surrogates, ["kind", "value"], "left")
        .groupBy("row_no")
        .agg(sort_array(collect_list(piece)).alias("pieces"))
    )
    gaps = split(normalize_text("row.text"), _build_mention_pattern(person))
    return suspects.join(pieces, "row_no", "left").select(
        "row",
        _interleave(gaps, col("pieces.text")).alias("new_text"),
        array_compact("pieces.kind").alias("kinds"),
    )


def _build_mention_pattern(person: str) -> Column:
    """In a document that names somebody, every capitalised word may refer to them."""
    any_name = entities.with_word_boundaries(
        f"{entities.STRUCTURED_PII_PATTERN}|{entities.NAME_WORD}"
    )
    names_somebody = normalize_text("row.text").rlike(
        entities.with_word_boundaries(person)
    )
    return when(names_somebody, any_name).otherwise(
        entities.with_word_boundaries(entities.STRUCTURED_PII_PATTERN)
    )


def _extract_mentions(
    suspects: DataFrame, person: str, given_names: Mapping[str, str]
) -> DataFrame:
    """Each match with its ``kind``, null if it stays, and the ``value`` that names its entity."""
    text = normalize_text("row.text")
    mention = col("mention")
    value = col("value")
    people = concat_ws(
        " ", regexp_extract_all(text, lit(entities.with_word_boundaries(person)), 0)
    )
    words = regexp_extract_all(people, lit(entities.NAME_WORD), 0)
    name_words = suspects.select(
        "row_no",
        explode_outer(array_except(words, lit(list(entities.TITLES)))).alias("mention"),
        lit(True).alias("is_name"),
    )
    matches = posexplode_outer(
        regexp_extract_all(text, _build_mention_pattern(person), 0)
    )

    is_given = mention.isin(
        [name for names in given_names.values() for name in names.split()]
    )
    name_kind = when(col("is_name"), when(is_given, GIVEN_NAME).otherwise(FAMILY_NAME))
    ungrouped = when(
        col("kind").isin(*NUMBER_KINDS), regexp_replace("written", r"\W", "")
    )
    return (
        suspects.select("row_no", matches.alias("position", "mention"))
        .join(name_words, ["row_no", "mention"], "left")
        .withColumn("form", entities.classify_mention(mention))
        .withColumn("kind", coalesce("form.kind", name_kind))
        .withColumn("lead", coalesce("form.lead", lit("")))
        .withColumn("written", substr(mention, length("lead") + 1))
        .withColumn("value", lower(coalesce(ungrouped, "written")))
        .withColumn("kind", entities.resolve_entity_type(col("kind"), mention, value))
        .drop("form", "is_name")
    )


def _build_surrogate_lookup(
    mentions: DataFrame, key: str | None, given_names: Mapping[str, str]
) -> DataFrame:
    found = stage(
        mentions.filter(col("kind") != GIVEN_NAME).select("kind", "value").distinct()
    )
    if not key:
        lanes = [bit_xor(xxhash64(lit(lane), "kind", "value")) for lane in range(4)]
        key = str(tuple(found.agg(*lanes).first()))
    # Plans are logged, so they get a key that is good for this purpose only.
    key = hashlib.sha256(f"surrogates {key}".encode()).hexdigest()
    swaps = [
        {"kind": GIVEN_NAME, "value": name, "surrogate": other}
        for name, other in build_given_name_mapping(given_names, key).items()
    ]
    names = create_local_dataframe(mentions.sparkSession, swaps, _SURROGATES_SCHEMA)
    surrogates = assign_surrogates(found, key).unionByName(names)
    return materialize_lookup(
        surrogates, 4 + octet_length(concat("value", "surrogate")) / 8
    )


def _match_mention_format(written: Column, surrogate: Column, kind: Column) -> Column:
    """The surrogate with the separators of this mention, or with its capitals."""

    def cased(model: Column, character: Column) -> Column:
        return when(model != lower(model), upper(character)).otherwise(character)

    characters = split(surrogate, "")
    grouped = _interleave(split(written, r"[A-Z\d]"), characters)
    capitalised = concat_ws("", zip_with(split(written, ""), characters, cased))
    is_number = kind.isin(*NUMBER_KINDS)
    return when(is_number, upper(grouped)).when(isnotnull(surrogate), capitalised)


def _interleave(gaps: Column, pieces: Column) -> Column:
    return concat_ws("", zip_with(gaps, pieces, lambda gap, it: concat_ws("", gap, it)))
