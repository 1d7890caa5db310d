"""Detect personally identifiable information (PII) in text with Spark's built-in regex functions.

A *mention* is a span of text. It is *normalized* by removing case and separators where they are not significant for
its entity type, so "555-010-7788" and "(555) 010 7788" resolve to the same entity.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    when,
)

GIVEN_NAME = "given_name"
SURNAME = "surname"
SECRET = "secret"

# Common given names, by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Anna Barbara Camille Carmen Chloé Claire Claudia Elena Elizabeth Emily Emma Hannah Isabel Jane Jennifer "
        "Jessica Julia Karen Katharina Laura Linda Lisa Lucía Margaret Maria María Marie Marta Mary Monika Nathalie "
        "Olivia Patricia Petra Sabine Sarah Sofia Sophie Susan Ursula"
    ).split(),
    ("latin", "male"): (
        "Alejandro Andreas Andrew Antoine Antonio Carlos Charles Christopher Daniel David Diego François George Hans "
        "Jacques James Javier John José Joseph Juan Jürgen Klaus Louis Lukas Manuel Matthew Michael Miguel Nicolas "
        "Pablo Paul Peter Philippe Pierre Richard Robert Stefan Thomas William Wolfgang"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
# Honorifics in English, German, French and Spanish. Abbreviations may end in a full stop.
_TITLE = r"(?:(?:Mr|Mrs|Ms|Dr|Prof|Mme|Sr|Sra)\.?|Miss|Herr|Frau|Monsieur|Madame|Señor|Señora)"

_BEGIN = r"(?<![\p{L}\p{N}_])"
_END = r"(?![\p{L}\p{N}_])"
_GIVEN_NAME_PATTERN = (
    "(?:" + "|".join(name for names in GIVEN_NAMES.values() for name in names) + ")"
)
_SURNAME_PATTERN = r"(?:O')?(?:\p{Lu}\p{Ll}{1,30}){1,2}"
_NAME_WORD = rf"(?!{_TITLE}{_END}){_SURNAME_PATTERN}(?:-{_SURNAME_PATTERN})?{_END}"
# Text allowed between two words of a name: initials, and particles such as "van der".
_NAME_CONNECTOR = (
    r" (?:\p{Lu}\. ?){0,2}(?:(?:v[ao]n|del?|d[aiu]) (?:(?:de[nr]|la|los) )?)?"
)
# Up to four capitalised words that follow titles or begin with a given name. Group 2 captures the name.
_PERSON = (
    rf"(?=\p{{Lu}}\p{{Ll}}{{1,30}}+(?:-|\.?{_NAME_CONNECTOR})\p{{Lu}}[\p{{Ll}}']){_BEGIN}(?!(\p{{L}}+) \1{_END})"
    rf"(?:{_TITLE}(?: {_TITLE}){{0,2}}{_NAME_CONNECTOR}|(?={_GIVEN_NAME_PATTERN}(?:-{_SURNAME_PATTERN})?{_NAME_CONNECTOR}{_NAME_WORD}))"
    rf"({_NAME_WORD}(?:{_NAME_CONNECTOR}{_NAME_WORD}){{0,3}})"
)
# Street types follow the street name in English and German, and precede it in French and Spanish.
_STREET_TYPE_EN = " (?:Street|Road|Avenue|Lane|Drive|Boulevard)"
_STREET_TYPE_DE = "(?:straße|strasse|gasse|allee)"
_STREET_TYPE_FR = " (?:rue|avenue|boulevard) (?:de la |des? |du )?"
_STREET_TYPE_ES = "(?:[Cc]alle|[Aa]venida) (?:de la |del? )?"
STREET_TYPE_PATTERN = (
    f"{_STREET_TYPE_EN}$|{_STREET_TYPE_DE} |{_STREET_TYPE_FR}|^{_STREET_TYPE_ES}"
)
_STREET_NAME = rf"{_SURNAME_PATTERN}(?:[ -]{_SURNAME_PATTERN}){{0,2}}"
_STREET_ADDRESS = (
    rf"\d{{1,5}}(?: {_STREET_NAME}{_STREET_TYPE_EN}|,?{_STREET_TYPE_FR}{_STREET_NAME})"
    rf"|(?:\p{{Lu}}\p{{Ll}}{{2,30}}{_STREET_TYPE_DE}|{_STREET_TYPE_ES}{_STREET_NAME},?) \d{{1,5}}"
)
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_SHORTENED_IPV6 = f"[0-9A-Fa-f]{{4}}:(?:{_HEXTET}:){{0,5}}(?::{_HEXTET}){{1,6}}"
_NORTH_AMERICAN_PHONE = r"(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"


@dataclass(frozen=True)
class EntityType:
    """A PII entity type. ``spaced`` and ``caseless`` control whether normalization ignores separators and case."""

    name: str
    pattern: str
    spaced: bool = False
    caseless: bool = False


# Quantifiers are bounded by each format, so matching takes linear time. If two types match, the first takes precedence.
_STRUCTURED_ENTITY_TYPES = (
    EntityType(
        "email",
        r"[\p{L}\p{N}_][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
        caseless=True,
    ),
    EntityType(
        "iban", r"[A-Z]{2}\d{2} ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?", spaced=True
    ),
    EntityType(
        "card",
        r"(?<!\d\.)(?:\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
        spaced=True,
    ),
    EntityType("national_id", r"\d{3}-\d{2}-\d{4}", spaced=True),
    EntityType("ipv4", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    EntityType(
        "ipv6",
        rf"(?=[A-Fa-f:]{{0,9}}\d)(?:(?:{_HEXTET}:){{7}}{_HEXTET}|{_SHORTENED_IPV6})",
        caseless=True,
    ),
    EntityType("mac", "[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}", caseless=True),
    # Exclude a leading "+1 " from the mention so that a number resolves to the same entity with or without it.
    EntityType(
        "phone",
        rf"{_NORTH_AMERICAN_PHONE}|\+(?!1[ .-]{_NORTH_AMERICAN_PHONE})[1-9](?:\)?[ .-]?\(?\d){{7,14}}",
        spaced=True,
    ),
    EntityType("street", _STREET_ADDRESS),
)
# Access key prefixes used by common services.
KEY_PREFIXES = "AKIA|gh[pousr]_|sk_(?:live|test)_|xox[abp]-"
# A key with a known prefix, or a long value (other than a plain word) assigned to a name such as "token" or "password".
_SECRET_PATTERN = (
    rf"(?=[\w/+-]{{16}})(?:(?={KEY_PREFIXES})|(?![A-Z]?[a-z]++{_END})"
    r"""(?<=(?i:token|secret|password|key)["']? ?[:=] ?["']?))[\w/+-]++"""
)
ENTITY_TYPES = (
    *_STRUCTURED_ENTITY_TYPES,
    EntityType(GIVEN_NAME, _GIVEN_NAME_PATTERN, caseless=True),
    EntityType(SURNAME, _SURNAME_PATTERN, caseless=True),
)
SEPARATORS = "[ ().-]"
# Prefilter: every match except a name requires one of these characters, or the only key prefix that has none of them.
_CLUE_CHARACTERS = "0123456789@:=_-"
_CLUE_PREFIX = "AKIA"


def case_when(
    cases: Iterable[tuple[Column, Column | str]], otherwise: Column | str
) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs. The first true condition determines the value."""
    first, *rest = cases
    return reduce(lambda expr, case: expr.when(*case), rest, when(*first)).otherwise(
        otherwise
    )


def candidate_patterns(text: Column) -> Column:
    """Return the array of regex patterns that could match in a text. It is empty for most texts.

    A name is detected when it appears with a known given name or a title. Each of its words is then a mention anywhere
    in that text, so a standalone surname is also found. Initials and particles are not mentions, and an unlisted given
    name is treated as a surname. Other entity types require a digit, a symbol or a key prefix.
    """
    full_names = array_join(regexp_extract_all(text, lit(_PERSON), 2), " ")
    name_words = array_distinct(regexp_extract_all(full_names, lit(r"\p{Lu}\p{L}+"), 0))
    structured_patterns = array(
        lit(
            "|".join(
                [*(spec.pattern for spec in _STRUCTURED_ENTITY_TYPES), _SECRET_PATTERN]
            )
        )
    )
    passes_prefilter = text.rlike(f"[{_CLUE_CHARACTERS}]") | text.contains(_CLUE_PREFIX)
    return concat(
        when(passes_prefilter, structured_patterns).otherwise(array()), name_words
    )


def has_no_candidates(text: Column) -> Column:
    """Return whether a text is null or has no `candidate_patterns`.

    This is cheaper than computing the patterns because the expensive checks run only at uppercase letters.
    """
    non_candidate_pattern = (
        rf"[^\p{{Lu}}{_CLUE_CHARACTERS}]+|(?!{_CLUE_PREFIX}|{_PERSON})\p{{Lu}}"
    )
    return text.isNull() | text.rlike(rf"\A(?:{non_candidate_pattern})*+\z")


def build_mention_pattern(candidates: Column) -> Column:
    """Combine a text's `candidate_patterns` into a single regex that matches whole words."""
    return concat(lit(_BEGIN + "(?:"), array_join(candidates, "|"), lit(")" + _END))


def classify_mention(mention: Column) -> Column:
    """Return the name of a mention's entity type."""
    return case_when(
        ((mention.rlike(f"^(?:{spec.pattern})$"), spec.name) for spec in ENTITY_TYPES),
        SECRET,
    )


def ignores_separators(entity_type: Column) -> Column:
    """Return whether separators are ignored for this entity type."""
    return entity_type.isin([spec.name for spec in ENTITY_TYPES if spec.spaced])


def is_case_insensitive(entity_type: Column) -> Column:
    """Return whether case is ignored for this entity type."""
    return entity_type.isin([spec.name for spec in ENTITY_TYPES if spec.caseless])


def normalize_mention(mention: Column, entity_type: Column) -> Column:
    """Normalize a mention by removing separators or lower-casing it, depending on its entity type."""
    cases = [
        (ignores_separators(entity_type), regexp_replace(mention, SEPARATORS, "")),
        (is_case_insensitive(entity_type), lower(mention)),
    ]
    return case_when(cases, mention)
