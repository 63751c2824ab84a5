"""Keyed, collision-free PII surrogates that preserve entity kind, script and format."""

import hmac
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    isnull,
    left,
    length,
    lit,
    overlay,
    pmod,
    regexp_extract,
    repeat,
    sha2,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from riskflow.errors import SizeLimitExceeded
from riskflow.llm.columns import let
from riskflow.llm.entities import (
    CARD,
    FAMILY_NAME,
    IBAN,
    IPV4,
    luhn_check_digit,
    with_iban_check_digits,
)
from riskflow.workspace import stage

# After this many collisions, treat a value's format as exhausted and allow a longer surrogate.
FORMAT_PRESERVING_ATTEMPTS = 8
MAX_ATTEMPTS = 64


def _char_range(first: str, count: int) -> str:
    return "".join(chr(ord(first) + offset) for offset in range(count))


# A character is replaced by one from the first alphabet whose pattern it matches.
_ALPHABETS = (
    (r"\p{N}", "0123456789"),
    ("[aeiou]", "aeiou"),
    ("[à-æè-ïò-öø-ü]", "áäèéíóöúü"),
    ("[аеёиоуыэюя]", "аеиоуя"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфхчш"),
    ("[αεηιουω]", "αεηιου"),
    ("[άέήίόύώ]", "άέήίόύ"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    (r"\p{IsArabic}", _char_range("ا", 20)),
    (r"\p{IsHebrew}", _char_range("א", 27)),
    (r"\p{IsDevanagari}", _char_range("क", 37)),
    (r"\p{IsHiragana}", _char_range("あ", 82)),
    (r"\p{IsKatakana}", _char_range("ア", 82)),
    (r"\p{IsHangul}", _char_range("가", 200)),
    (r"\p{IsHan}", _char_range("一", 200)),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
)
# Suffixes left unchanged: top-level domains, street types and gendered family name endings.
_PRESERVED_SUFFIXES = {
    "email": r"\.[^.]+\z",
    "street": r" \S+\z",
    FAMILY_NAME: r"(?<=..)(?:[oe]va?|ová|sk[ia]|dóttir|[ое]ва?|ина?|ский|ская|[αηο]ς|ου)\z",
}


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Add a ``surrogate`` column to distinct rows of ``kind`` and lowercase ``value``.

    Within a kind, surrogates are unique and never equal a real value. On a collision, the smallest
    value gets the surrogate and the others retry, so the result depends only on the key and values.
    """
    null_value = lit(None).cast("string").alias("value")
    reserved = entities.select("kind", col("value").alias("surrogate"), null_value)
    pending = entities
    n_pending = entities.count()
    assigned = None
    for attempt in range(MAX_ATTEMPTS):
        candidates = pending.withColumn(
            "surrogate", _generate_surrogate(col("kind"), col("value"), key, attempt)
        )
        accepted = stage(
            candidates.unionByName(reserved)
            .groupBy("kind", "surrogate")
            .agg(
                F.min("value").alias("value"),
                bool_or(isnull("value")).alias("is_taken"),
            )
            .filter("NOT is_taken")
            .drop("is_taken")
        )
        assigned = accepted if assigned is None else assigned.unionByName(accepted)
        n_pending -= accepted.count()
        if not n_pending:
            return assigned
        pending = stage(pending.join(accepted, ["kind", "value"], "left_anti"))
        reserved = reserved.unionByName(accepted.withColumn("value", null_value))
    raise SizeLimitExceeded(f"no free surrogate was found for {n_pending} entities")


def build_given_name_mapping(
    given_names: Mapping[str, str], key: str
) -> dict[str, str]:
    """Map lowercase names one-to-one using a keyed cyclic permutation of each name list."""
    mapping = {}
    for names in given_names.values():
        unmapped = set(names.lower().split()) - mapping.keys()
        cycle = sorted(
            unmapped,
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        mapping |= dict(zip(cycle, cycle[1:] + cycle[:1]))
    return mapping


def _generate_surrogate(kind: Column, value: Column, key: str, attempt: int) -> Column:
    pad_count = max(0, attempt + 1 - FORMAT_PRESERVING_ATTEMPTS)
    suffixes = [
        when(kind == name, regexp_extract(value, pattern, 0))
        for name, pattern in _PRESERVED_SUFFIXES.items()
    ]
    suffix = coalesce(*suffixes, lit(""))
    stem = left(value, length(value) - length(suffix))
    padded = concat(
        stem, repeat(when(kind == FAMILY_NAME, "na").otherwise("0"), pad_count)
    )

    def generate_from_seed(seed: Column) -> Column:
        is_hex = kind.isin("secret", "ipv6", "mac") & stem.rlike(r"\A[0-9a-f:-]+\z")
        randomized = let(
            is_hex, lambda hex_flag: _randomize_characters(padded, seed, hex_flag)
        )

        def apply_format(candidate: Column) -> Column:
            # Preserve a card's leading network digit and append a valid Luhn check digit.
            account = concat(
                left(value, lit(1)), substring(candidate, 2, length(candidate) - 2)
            )
            card = concat(account, luhn_check_digit(account))
            iban = with_iban_check_digits(overlay(candidate, substring(value, 1, 2), 1))
            checksummed = when(kind == CARD, card).when(kind == IBAN, iban)
            return checksummed.otherwise(concat(candidate, suffix))

        ip_address = _generate_ip_address(value, seed, same_digits=not pad_count)
        return when(kind == IPV4, ip_address).otherwise(let(randomized, apply_format))

    message_digest = sha2(concat_ws(" ", kind, lit(attempt), stem), 256)
    return let(sha2(concat(lit(key), message_digest), 256), generate_from_seed)


def _randomize_characters(value: Column, seed: Column, is_hex: Column) -> Column:
    """Randomize each letter and digit within its alphabet, leaving other characters unchanged."""

    def randomize_character(character: Column, index: Column) -> Column:
        def sample_from(alphabet: str) -> Column:
            return substring(
                lit(alphabet), _seeded_random_int(seed, index, 1, len(alphabet) + 1), 1
            )

        replacement = when(is_hex & character.between("a", "f"), sample_from("abcdef"))
        replacement = replacement.when(
            (index == 0) & character.between("1", "9"), sample_from("23456789")
        )
        for pattern, alphabet in _ALPHABETS:
            replacement = replacement.when(
                character.rlike(pattern), sample_from(alphabet)
            )
        return replacement.otherwise(character)

    return concat_ws("", transform(split(value, ""), randomize_character))


def _generate_ip_address(value: Column, seed: Column, same_digits: bool) -> Column:
    def randomize_octet(octet: Column, index: Column) -> Column:
        low, high = (
            get(lit([0, 10, 100, 256]), length(octet) - offset) for offset in (1, 0)
        )
        return _seeded_random_int(
            seed, index, *((low, high) if same_digits else (0, 256))
        ).cast("string")

    return concat_ws(".", transform(split(value, r"\."), randomize_octet))


def _seeded_random_int(
    seed: Column, index: Column, low: Column | int, high: Column | int
) -> Column:
    return (pmod(xxhash64(seed, index), lit(high - low)) + low).cast("int")
