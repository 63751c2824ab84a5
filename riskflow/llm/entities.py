"""PII detection rules: Java regular expressions and a list of given names."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    conv,
    format_string,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    reverse,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    when,
)

GIVEN_NAME = "given_name"
FAMILY_NAME = "family_name"
CARD = "card"
IPV4 = "ipv4"
ACCOUNT, IBAN = "account_number", "iban"
# For these entity types, mentions that differ only in separators refer to the same entity.
NUMBER_KINDS = (CARD, ACCOUNT, IBAN, "phone", "ssn")

# Common given names, grouped by script and typical gender.
GIVEN_NAMES: Mapping[str, str] = {
    "Latin female": (
        "Alice Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Fatima "
        "Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Maria Marie Mary "
        "Monika Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula"
    ),
    "Latin male": (
        "Ahmed Andreas Andrew Antonio Bob Carlos Charles Daniel David Diego François George Hans "
        "Henry Jacques James Javier John Joseph José Juan Jürgen Klaus Luis Lukas Matthew Michael "
        "Miguel Paul Peter Pierre Richard Robert Stefan Thomas William"
    ),
    "Cyrillic female": "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    "Cyrillic male": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    "Greek female": "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    "Greek male": "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}
TITLES = ("Dr", "Frau", "Herr", "Mme", "Mr", "Mrs", "Ms", "Prof", "Sr", "Sra")


class EntityPattern(NamedTuple):
    """Regexes for one entity format: a ``lead`` prefix to preserve and a ``value`` to replace."""

    kind: str
    lead: str
    value: str


_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# Issuer identification number (IIN) prefixes of the major card networks.
_CARD_NETWORK = "(?=2[2-7]|3[04-8]|4|5[1-5]|6011|6[245])"
_CARD = _CARD_NETWORK + r"\d{4}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5}|\d{9,15}+)"
_IBAN = r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}+| [A-Z\d]{4}(?: [A-Z]{0,3}\d[A-Z\d]{0,3}){2,7})"
# Labels that mark a number as a non-PII reference, such as an invoice or order number.
_REFERENCE_PREFIX = (
    r"(?i:(?:invoice|order|serial|timestamp|tracking)(?: id| no\.?| number)?):? #?"
)
_STREET_TYPES = "Ave|Avenue|Blvd|Boulevard|Lane|Rd|Road|St|Street"
_NUMBER_BOUNDARY = r"(?![.-]?\d)"
_ASSIGNMENT = (
    r"""["']?[ \t]{0,3}(?:=[ \t]{0,3}["']?|:[ \t]{0,3}(?:["']|(?=\S{0,64}\d)))"""
)

# Order matters: if several patterns match at the same position, the first takes precedence.
ENTITY_PATTERNS = (
    EntityPattern(
        "email",
        "",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+",
    ),
    EntityPattern(
        "secret",
        rf"(?i:password|passwd|pwd|secret|token|api[_-]?key){_ASSIGNMENT}",
        r"""(?=[^\s"']{0,64}[\p{L}\p{N}])[^\s"']{5,}[^\s"'.,;]""",
    ),
    EntityPattern("secret", "A[KS]IA", "[A-Z0-9]{16}"),
    EntityPattern(
        "secret", "(?:gh[opsu]_|sk[-_]|xox[abp]-)", r"(?=[\w-]{0,64}\d)[\w-]{20,}+"
    ),
    EntityPattern(IBAN, "", _IBAN),
    EntityPattern(CARD, f"(?:{_REFERENCE_PREFIX})?", rf"(?<!\d\.)(?:{_CARD}|\d{{16}})"),
    EntityPattern(IPV4, "", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityPattern("ipv6", "", r"\p{XDigit}{1,4}+(?::\p{XDigit}{1,4}+){7}"),
    EntityPattern("mac", "", r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}"),
    EntityPattern(
        "street", "", rf"\d{{1,5}}+(?: \p{{Lu}}\p{{Ll}}++){{1,2}} (?:{_STREET_TYPES})"
    ),
    EntityPattern("ssn", "", rf"\d{{3}}-\d\d-\d{{4}}{_NUMBER_BOUNDARY}"),
    EntityPattern(
        "phone",
        r"(?:\+1[ .-]?)?",
        r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}" + _NUMBER_BOUNDARY,
    ),
    EntityPattern(
        "phone",
        r"\+(?:\d{1,3}[ .-]|[17]|\d\d)",
        r"(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,12}" + _NUMBER_BOUNDARY,
    ),
    EntityPattern("phone", "0", r"[1-9](?:[ .]\d\d){4}" + _NUMBER_BOUNDARY),
)

NAME_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:\p{Lu}\p{Ll}++)?"
STRUCTURED_PII_PATTERN = "|".join(
    pattern.lead + pattern.value for pattern in ENTITY_PATTERNS
)


def with_word_boundaries(pattern: str) -> str:
    """Wrap a pattern so that it cannot match inside a longer word or number."""
    return rf"(?<![\p{{LC}}\p{{N}}])(?:{pattern})(?![\p{{LC}}\p{{N}}])"


def build_person_pattern(given_names: Mapping[str, str]) -> str:
    """Build a person-name regex: a title or known given name followed by capitalized words."""
    given_pattern = "|".join(
        rf"\Q{name}\E" for names in given_names.values() for name in names.split()
    )
    prefix = rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}})(?:(?:{'|'.join(TITLES)})\.?|{given_pattern})"
    return rf"{prefix} (?:(?:{given_pattern}) )?(?:\p{{Lu}}\. )?{NAME_WORD}(?:-{NAME_WORD})?"


def classify_mention(mention: Column) -> Column:
    """Return the ``kind`` and ``lead`` of a ``STRUCTURED_PII_PATTERN`` match, otherwise null."""

    def match_pattern(pattern: EntityPattern) -> Column:
        anchored_regex = rf"\A({pattern.lead})(?:{pattern.value})\z"
        lead = regexp_extract(mention, anchored_regex, 1).alias("lead")
        return when(
            mention.rlike(anchored_regex), struct(lit(pattern.kind).alias("kind"), lead)
        )

    return coalesce(*map(match_pattern, ENTITY_PATTERNS))


def resolve_entity_type(kind: Column, mention: Column, value: Column) -> Column:
    """Return the entity type after checksum validation, or null for a false positive.

    Sixteen consecutive digits that fail card validation may be a mistyped card or another account
    number, so they are treated as PII unless preceded by a reference label.
    """
    is_luhn_valid = value.endswith(luhn_check_digit(left(value, length(value) - 1)))
    card_kind = when(value.rlike(rf"\A{_CARD_NETWORK}") & is_luhn_valid, CARD)
    return (
        when(kind == CARD, card_kind.when(mention.rlike(r"\A\d{16}\z"), ACCOUNT))
        .when(kind == IBAN, when(value == with_iban_check_digits(value), IBAN))
        .otherwise(kind)
    )


def with_iban_check_digits(iban: Column) -> Column:
    """Recompute the ISO 13616 check digits (characters 3 and 4) of an IBAN that has no spaces."""

    def update_remainder(acc: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (acc * when(number < 10, 10).otherwise(100) + number) % 97

    country = substring(iban, 1, 2)
    account = substr(iban, lit(5))
    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_remainder
    )
    return concat(country, format_string("%02d", 98 - remainder), account)


def luhn_check_digit(digits: Column) -> Column:
    """Compute the Luhn check digit to append to ``digits``."""

    def apply_weight(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return F.ascii(when(index % 2 == 0, doubled).otherwise(digit)) - ord("0")

    weighted_digits = transform(split(reverse(digits), ""), apply_weight)
    return pmod(
        -aggregate(weighted_digits, lit(0), lambda acc, x: acc + x), lit(10)
    ).cast("string")
