"""Pseudonymize personal data with keyed, format-preserving surrogates, using only built-in Spark functions.

A surrogate is generated from an HMAC of the entity. Digits map to digits and letters to letters of the same script,
check digits stay valid, and gendered surname suffixes are preserved. Candidates are then checked for collisions across
the corpus. One that equals a real entity or another entity's surrogate is regenerated, so distinct entities stay
distinct. Every mention of an entity gets the same surrogate, formatted like that mention. Given names are permuted
among those of the same script and gender.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    element_at,
    left,
    length,
    lit,
    lower,
    lpad,
    overlay,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    regexp_substr,
    reverse,
    right,
    rpad,
    sha2,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    substr,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tickweave.llm import entities
from tickweave.llm.entities import GIVEN_NAME, SECRET, SURNAME, case_when
from tickweave.llm.rows import pack_row, unpack_row
from tickweave.operators.joins import salted_join
from tickweave.scratch import checkpoint_rows, materialize

# A format can run out of unused values, so it is widened after every _ATTEMPTS_PER_WIDTH failed attempts.
_ATTEMPTS_PER_WIDTH, _MOST_ATTEMPTS = 6, 60
_ENTITY_KEYS = ["kind", "identity"]

# Preserved prefixes: calling code, card network, country, key prefix. Suffixes: top-level domain, gendered ending.
_PRESERVED_PREFIXES = {
    "phone": r"^\+(?:[17]|\d\d)",
    "card": r"^\d",
    "iban": r"^....",
    SECRET: f"^(?:{entities.KEY_PREFIXES})",
}
_PRESERVED_SUFFIXES = {
    "email": r"\.\p{L}+$",
    SURNAME: r"(?<=..)(?:ov[aá]?|sk[ia]|son|dóttir|[ое]ва?|ина?|ский|ская|[οηα]ς|ου|η)$",
}
# Maps each regex character class to its replacement alphabet. The first matching class is used.
_ALPHABETS = {
    r"\d": "0123456789",
    "[aeiou]": "aeiou",
    "[à-åè-ïò-öù-ü]": "áäéèíóöúü",
    r"\p{IsLatin}": "bcdfghjklmnprstvwz",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхш",
    "[αεηιουωάέήίόύώ]": "αεηιου",
    r"\p{IsGreek}": "βγδζθκλμνπρστφχ",
}
_HEX_ALPHABETS = {r"\d": "0123456789", "[a-f]": "abcdef"}
# Inclusive code point ranges of replacement letters, for scripts that are not split into vowels and consonants.
_SCRIPT_CODEPOINT_RANGES = {
    "Hebrew": (0x05D0, 0x05EA),
    "Arabic": (0x0627, 0x063A),
    "Devanagari": (0x0915, 0x0939),
    "Hiragana": (0x3042, 0x3093),
    "Katakana": (0x30A2, 0x30F3),
    "Han": (0x4E00, 0x4E7F),
    "Hangul": (0xAC00, 0xAC7F),
}
# A consonant-vowel template per script, used to keep generated surnames pronounceable.
_SYLLABLES = {"Latin": "ba", "Cyrillic": "ба", "Greek": "βα"}


def _split_chars(text: Column) -> Column:
    return regexp_extract_all(text, lit("."), 0)


def _map_chars(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return array_join(transform(_split_chars(text), func), "")


def _hmac(key: bytes, message: Column) -> Column:
    key_block = hashlib.sha512(key).digest()
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in key_block)) for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, message.cast("binary")), 256))),
        256,
    )


def _build_alphabets() -> dict[str, str]:
    alphabets = dict(_ALPHABETS)
    for script, (first, last) in _SCRIPT_CODEPOINT_RANGES.items():
        alphabets[rf"\p{{Is{script}}}"] = "".join(map(chr, range(first, last + 1)))
    return {**alphabets, r"[\p{L}\p{N}]": alphabets[r"\p{IsLatin}"]}


def _randomize_chars(
    template: Column, seed: Column, alphabets: dict[str, str]
) -> Column:
    """Replace each letter and digit with a random one of the same character class and case."""

    def randomize_char(char: Column, index: Column) -> Column:
        lowercase = lower(char)
        alphabet = case_when(
            (
                (lowercase.rlike(pattern), letters)
                for pattern, letters in alphabets.items()
            ),
            char,
        )
        replacement = substr(
            alphabet, pmod(xxhash64(seed, index), length(alphabet)) + 1, lit(1)
        )
        return when(lowercase == char, replacement).otherwise(upper(replacement))

    return _map_chars(template, randomize_char)


def _randomize_ipv4(address: Column, seed: Column, widened: bool) -> Column:
    """Generate a random IPv4 address, preserving each octet's digit count unless the format is widened."""

    def randomize_octet(octet: Column, index: Column) -> Column:
        ranges = [(0, 256)] * 3 if widened else [(1, 10), (10, 100), (100, 255)]
        candidates = [
            pmod(xxhash64(seed, index), lit(stop - start)) + start
            for start, stop in ranges
        ]
        return element_at(array(*candidates), length(octet)).cast("string")

    return array_join(transform(split(address, r"\."), randomize_octet), ".")


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return aggregate(
        transform(_split_chars(reverse(digits)), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )


def _apply_luhn_check_digit(candidate: Column, original: Column) -> Column:
    """Set a card number's last digit so that it passes the Luhn check if and only if the original does."""
    payload = left(candidate, length(candidate) - 1)
    return concat(
        payload,
        pmod(_luhn_sum(original) - _luhn_sum(concat(payload, lit("0"))), lit(10)).cast(
            "string"
        ),
    )


def _apply_iban_check_digits(candidate: Column) -> Column:
    def update_mod97(acc: Column, char: Column) -> Column:
        return concat(acc.cast("string"), conv(char, 36, 10)).cast("int") % 97

    country = left(candidate, lit(2))
    account = substr(candidate, lit(5))
    remainder = aggregate(
        _split_chars(concat(account, country, lit("00"))), lit(0), update_mod97
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _restore_street_type(candidate: Column, original: Column) -> Column:
    """Restore the original street type and replace a leading zero in the house number with 1."""
    pattern = lit(entities.STREET_TYPE_PATTERN)
    restored = overlay(
        candidate, regexp_substr(original, pattern), regexp_instr(original, pattern)
    )
    return regexp_replace(restored, r"(?<!\d)0", "1")


def _generate_surrogates(pending_df: DataFrame, key: bytes, attempt: int) -> DataFrame:
    """Generate a candidate ``surrogate`` for each entity for the given attempt."""
    kind, identity, body, seed, candidate = map(
        col, ("kind", "identity", "body", "seed", "drawn")
    )
    extra_width = attempt // _ATTEMPTS_PER_WIDTH

    def extract_affix(patterns: dict[str, str]) -> Column:
        return case_when(
            (
                (kind == name, regexp_extract(identity, pattern, 0))
                for name, pattern in patterns.items()
            ),
            "",
        )

    stem = substr(
        identity, length("head") + 1, length(identity) - length("head") - length("tail")
    )
    syllable = case_when(
        (
            (body.rlike(rf"^\p{{Is{script}}}"), pair)
            for script, pair in _SYLLABLES.items()
        ),
        body,
    )
    width = length(body) + when(kind.isin("ipv6", "mac", "street"), 0).otherwise(
        extra_width
    )
    padded_body = rpad(body, width, right(body, lit(1)))
    template = when(kind == SURNAME, rpad(lit(""), width, syllable)).otherwise(
        padded_body
    )
    is_hex = kind.isin("ipv6", "mac", SECRET) & body.rlike("^[0-9A-Fa-f:-]*$")
    randomized_hex = when(is_hex, _randomize_chars(template, seed, _HEX_ALPHABETS))
    kind_overrides = [
        (kind == "ipv4", _randomize_ipv4(identity, seed, extra_width > 0)),
        (kind == "card", _apply_luhn_check_digit(candidate, identity)),
        (kind == "iban", _apply_iban_check_digits(candidate)),
        (kind == "street", _restore_street_type(candidate, identity)),
    ]
    return (
        pending_df.withColumns(
            {
                "head": extract_affix(_PRESERVED_PREFIXES),
                "tail": extract_affix(_PRESERVED_SUFFIXES),
            }
        )
        .withColumns(
            {
                "body": stem,
                "seed": _hmac(key, concat_ws(" ", lit(attempt), kind, identity)),
            }
        )
        .withColumn(
            "drawn",
            concat(
                "head",
                randomized_hex.otherwise(
                    _randomize_chars(template, seed, _build_alphabets())
                ),
                "tail",
            ),
        )
        .select(*_ENTITY_KEYS, case_when(kind_overrides, candidate).alias("surrogate"))
    )


def _build_given_name_map(key: bytes) -> Column:
    """Map each given name to the next one of the same script and gender, in a key-dependent cyclic order."""
    pairs = []
    for names in entities.GIVEN_NAMES.values():
        cycle = sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(key, name.encode(), "sha256"),
        )
        pairs += [
            f"{name}:{successor}"
            for name, successor in zip(cycle, cycle[1:] + cycle[:1])
        ]
    return str_to_map(lit(",".join(pairs)))


def assign(entities_df: DataFrame, key: bytes) -> DataFrame:
    """Assign a collision-free ``surrogate`` to each distinct entity (``kind``, ``identity``).

    Within a kind, surrogates are unique and never equal a real identity. Given names are only guaranteed to be unique,
    since they map to other given names. ``entities_df`` is read several times.
    """
    given_names_df = entities_df.where(col("kind") == GIVEN_NAME)
    pending_df = entities_df.where(col("kind") != GIVEN_NAME)
    assigned_dfs = [
        given_names_df.withColumn(
            "surrogate", _build_given_name_map(key)[col("identity")]
        )
    ]
    # Collisions resolve to the smallest identity. Values in use are reserved under the empty one, which sorts first.
    reserved_df = pending_df.select("kind", lit(""), "identity")
    for attempt in range(_MOST_ATTEMPTS):
        candidates_df = _generate_surrogates(pending_df, key, attempt).union(
            reserved_df
        )
        resolved_df = candidates_df.groupBy("kind", "surrogate").agg(
            F.min("identity").alias("identity")
        )
        assigned_dfs.append(
            materialize(resolved_df.where(col("identity") != ""), "surrogates")
        )
        pending_df = materialize(
            pending_df.join(assigned_dfs[-1], _ENTITY_KEYS, "anti"), "collided"
        )
        if pending_df.isEmpty():
            return reduce(DataFrame.unionByName, assigned_dfs)
        reserved_df = reserved_df.union(
            assigned_dfs[-1].select("kind", lit(""), "surrogate")
        )
    raise RuntimeError(
        f"no free surrogate is left for some entities of the kind {pending_df.first()['kind']}"
    )


def _apply_mention_format(surrogate: Column, mention: Column, kind: Column) -> Column:
    """Apply a mention's separators and case to a surrogate, appending any extra characters from widening."""
    ignore_separators = entities.ignores_separators(kind)
    ignore_case = entities.is_case_insensitive(kind)

    def count_significant_chars(text: Column) -> Column:
        return length(
            when(
                ignore_separators, regexp_replace(text, entities.SEPARATORS, "")
            ).otherwise(text)
        )

    def format_char(char: Column, index: Column) -> Column:
        replacement = substr(
            surrogate, count_significant_chars(left(mention, index + 1)), lit(1)
        )
        needs_upper = ignore_case & (char != lower(char))
        return case_when(
            [
                (ignore_separators & char.rlike(entities.SEPARATORS), char),
                (needs_upper, upper(replacement)),
            ],
            replacement,
        )

    formatted = concat(
        _map_chars(mention, format_char),
        substr(surrogate, count_significant_chars(mention) + 1),
    )
    return when(ignore_separators | ignore_case, formatted).otherwise(surrogate)


def _with_matches(packed_df: DataFrame) -> DataFrame:
    """Add a ``matches`` column with the mentions, in order, for rows that passed the candidate prefilter."""
    text = col("row.text")
    pattern = entities.build_mention_pattern(entities.candidate_patterns(text))
    return packed_df.withColumn("matches", regexp_extract_all(text, pattern, 0))


def _extract_mentions(matches_df: DataFrame) -> DataFrame:
    mentions_df = matches_df.select(
        "text_key", posexplode("matches").alias("place", "mention")
    )
    classified_df = mentions_df.withColumn(
        "kind", entities.classify_mention(col("mention"))
    )
    return classified_df.withColumn(
        "identity", entities.normalize_mention(col("mention"), col("kind"))
    )


def pseudonymize(docs_df: DataFrame, key: bytes) -> DataFrame:
    """Replace names, secrets, e-mail, street and network addresses, and phone, card, account and identity numbers.

    Rewrites ``text`` and adds ``replacements``: the ``kind`` and new ``text`` of each mention, in order. The result
    depends only on the key and the set of entities in the corpus. Values derived from the key appear in the query
    plan, so protect plans and event logs like the key itself. Rows that may contain mentions are checkpointed
    unredacted to shared scratch storage, so protect it like the corpus. Only rows with mentions are shuffled.

    Null texts and texts without mentions are returned unchanged with no replacements. All rows are preserved,
    including those with a null or duplicate ``doc_id``. Columns other than ``text`` and ``replacements`` pass through.
    """
    no_candidates = entities.has_no_candidates(col("text"))
    has_mentions = size("matches") > 0
    packed_df = pack_row(
        docs_df.where(~no_candidates),
        text_key=struct("doc_id", xxhash64("text").alias("digest")),
    )
    matches_df = checkpoint_rows(_with_matches(packed_df))
    mentions_df = materialize(_extract_mentions(matches_df), "mentions")
    surrogates_df = assign(
        materialize(mentions_df.select(*_ENTITY_KEYS).distinct(), "entities"), key
    )
    replacement = struct(
        "kind",
        _apply_mention_format(col("surrogate"), col("mention"), col("kind")).alias(
            "text"
        ),
    ).alias("new")
    replacements_df = (
        salted_join(mentions_df, surrogates_df, _ENTITY_KEYS, ["text_key"])
        .groupBy("text_key")
        .agg(
            sort_array(collect_set(struct("place", replacement)))["new"].alias(
                "replacements"
            )
        )
    )
    text = col("row.text")
    replacements = col("replacements")
    segments = split(
        text, entities.build_mention_pattern(entities.candidate_patterns(text))
    )
    rewritten = array_join(
        zip_with(
            segments,
            replacements["text"],
            lambda segment, surrogate: concat_ws("", segment, surrogate),
        ),
        "",
    )
    changed_df = (
        matches_df.where(has_mentions)
        .join(replacements_df, "text_key", "left")
        .select("row", "replacements")
    )
    unchanged_df = pack_row(docs_df.where(no_candidates)).union(
        matches_df.where(~has_mentions).select("row")
    )
    return unpack_row(
        changed_df.unionByName(unchanged_df, allowMissingColumns=True),
        text=when(replacements.isNull(), text).otherwise(rewritten),
        replacements=coalesce(replacements, array()),
    )
