"""PII entity types, with their detection patterns, normalization rules and surrogate generators.

Everything here is a column expression. A mention's `identity` is its normalized form, ignoring case and separators.
A surrogate is generated per identity and then formatted to match each mention.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillage.llm.expressions import let
from tillage.llm.names import GENDERED_ENDINGS, SCRIPTS, TITLES, GivenNames, Script

# Caseless scripts put no space before a number, so only cased letters and digits count as word characters.
WORD_START = r"(?<![\p{LC}\d])"
WORD_END = r"(?![\p{LC}\d])"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
_NAME = r"\p{Lu}(?:['’]\p{Lu})?[\p{LC}\p{M}]{1,40}+(?:-\p{Lu}[\p{LC}\p{M}]{1,40}+)?"
_GENDERED_ENDING = rf"(?<=\p{{L}}{{3}})(?:{'|'.join(GENDERED_ENDINGS)})$"


class EntityType(NamedTuple):
    """A PII entity type. `invent` generates a surrogate from an identity, a secret seed and a failed attempt count."""

    pattern: str
    identity: Callable[[Column], Column]
    invent: Callable[[Column, Column, int], Column]
    dress: Callable[[Column, Column], Column]


def extract_name_words(text: Column, given_names: GivenNames) -> Column:
    """Extract the distinct words of person names that follow a title or have a known given name and a surname."""
    variants = {
        variant
        for names in given_names.values()
        for name in names
        for variant in (name, name.upper())
    }
    given_name = f"(?:{'|'.join(map(re.escape, sorted(variants))) or '(?!)'})"
    title = rf"(?:{'|'.join(TITLES)})\.? "
    titled_name = rf"(?:{title}){{1,3}}+{_NAME}(?: {_NAME})?"
    middle_names = rf"(?: {given_name}| \p{{Lu}}\.){{0,2}}"
    full_name = rf"(?:{title}){{0,3}}+{given_name}{middle_names} {_NAME}"
    mentions = F.regexp_extract_all(
        text,
        F.lit(rf"(?=\p{{Lu}}){WORD_START}(?:{full_name}|{titled_name}){WORD_END}"),
        0,
    )
    return F.array_except(
        F.regexp_extract_all(F.array_join(mentions, " "), F.lit(_NAME), 0),
        F.lit(TITLES),
    )


def in_case_of(mention: Column, surrogate: Column) -> Column:
    """Match the surrogate's case to the mention: uppercase, capitalized or otherwise unchanged."""
    first_char = F.left(mention, F.lit(1))
    is_upper = (mention == F.upper(mention)) & (mention != F.lower(mention))
    is_capitalized = first_char != F.lower(first_char)
    return (
        F.when(is_upper, F.upper(surrogate))
        .when(is_capitalized, F.initcap(surrogate))
        .otherwise(surrogate)
    )


def _seeded_int(
    seed: Column, number: Column | int, upper_bound: Column | int
) -> Column:
    """Return a pseudorandom integer in [0, `upper_bound`), determined by `seed` and `number`."""
    return F.pmod(F.xxhash64(seed, F.lit(number)), F.lit(upper_bound)).cast("int")


def _seeded_choice(
    options: Sequence[str], seed: Column, number: Column | int
) -> Column:
    return F.split(F.lit(" ".join(options)), " ")[
        _seeded_int(seed, number, len(options))
    ]


def _map_characters(
    text: Column, replace: Callable[[Column, Column], Column]
) -> Column:
    return F.array_join(F.transform(F.split(text, ""), replace), "")


def _dispatch_by_script(text: Column, generate: Callable[[Script], Column]) -> Column:
    non_latin = (
        F.when(text.rlike(rf"\p{{Is{name}}}"), generate(SCRIPTS[name]))
        for name in SCRIPTS
        if name != "Latin"
    )
    return F.coalesce(*non_latin, generate(SCRIPTS["Latin"]))


def _extract_digits(mention: Column) -> Column:
    return F.regexp_replace(mention, r"\D", "")


def _generate_digits(digits: Column, seed: Column) -> Column:
    return _map_characters(digits, lambda _, i: _seeded_int(seed, i, 10).cast("string"))


def _apply_digit_format(mention: Column, digits: Column) -> Column:
    """Replace the mention's trailing digits with `digits`, preserving separators and any extra leading digits."""

    def replace(char: Column, i: Column) -> Column:
        remaining_digits = F.length(_extract_digits(F.substr(mention, i + 1)))
        should_replace = char.rlike(r"\d") & (remaining_digits <= F.length(digits))
        return F.when(
            should_replace, F.substr(digits, -remaining_digits, F.lit(1))
        ).otherwise(char)

    return _map_characters(mention, replace)


def _normalize_phone(mention: Column) -> Column:
    """Strip separators and the North American country code. Other international numbers keep their plus sign."""
    return F.regexp_replace(
        F.regexp_replace(mention, r"[^\d+]", ""), r"^\+?1(?=\d{10}$)", ""
    )


def _generate_phone(number: Column, seed: Column, _: int) -> Column:
    country_code = F.regexp_extract(
        number, r"^\+(?:[17]|(?:2[1-69]|3[578]|42|5[09]|6[789]|8[58]|9[679])\d|\d\d)", 0
    )
    return F.concat(
        country_code,
        _generate_digits(F.substr(number, F.length(country_code) + 1), seed),
    )


def _generate_card_number(number: Column, seed: Column, _: int) -> Column:
    """Generate a card number with the same network prefix and length, and a valid Luhn check digit."""

    def compute_luhn_term(digit: Column, i: Column) -> Column:
        value = digit.cast("int")
        return (
            F.when(i % 2 == 1, value)
            .when(value < 5, 2 * value)
            .otherwise(2 * value - 9)
        )

    def append_check_digit(payload: Column) -> Column:
        terms = F.transform(F.split(F.reverse(payload), ""), compute_luhn_term)
        return F.concat(
            payload,
            F.pmod(-F.aggregate(terms, F.lit(0), lambda a, b: a + b), F.lit(10)).cast(
                "string"
            ),
        )

    prefix = F.regexp_extract(number, r"^(?:4|\d\d)", 0)
    return let(
        F.concat(
            prefix, _generate_digits(F.substr(number, F.length(prefix) + 2), seed)
        ),
        append_check_digit,
    )


def _generate_ipv4(address: Column, seed: Column, _: int) -> Column:
    def generate_octet(octet: Column, i: Column) -> Column:
        min_value, num_values = (
            F.element_at(F.lit(values), F.length(octet))
            for values in ([1, 10, 100], [9, 90, 155])
        )
        return (min_value + _seeded_int(seed, i, num_values)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), generate_octet), ".")


def _generate_ipv6(address: Column, seed: Column, _: int) -> Column:
    def replace(char: Column, i: Column) -> Column:
        return F.when(char == ":", char).otherwise(
            _seeded_choice("0123456789abcdef", seed, i)
        )

    return _map_characters(address, replace)


def _generate_email(address: Column, seed: Column, failures: int) -> Column:
    """Generate an address with the same letter, digit and symbol pattern at a reserved, undeliverable domain."""

    def replace(char: Column, i: Column) -> Column:
        def generate_letter(script: Script) -> Column:
            return F.when(
                i % 2 == 0, _seeded_choice(script.consonants, seed, i)
            ).otherwise(_seeded_choice(script.vowels, seed, i))

        digit = _seeded_int(seed, i, 10).cast("string")
        return (
            F.when(char.rlike(r"\d"), digit)
            .when(char.rlike(r"\p{L}"), _dispatch_by_script(char, generate_letter))
            .otherwise(char)
        )

    template = F.concat(
        F.regexp_extract(address, r"^[^@]+@[^.]+", 0), F.lit("a" * (failures // 2))
    )
    return F.concat(
        _map_characters(template, replace),
        F.lit(".example."),
        _seeded_choice(("com", "net", "org"), seed, -1),
    )


def _normalize_surname(mention: Column) -> Column:
    """Lowercase a surname and replace any gendered suffix with a hyphen."""
    return F.regexp_replace(F.lower(mention), _GENDERED_ENDING, "-")


def _generate_surname(identity: Column, seed: Column, failures: int) -> Column:
    def generate(script: Script) -> Column:
        letter_sets = [script.consonants, script.vowels] * (2 + failures // 2)
        stem_suffix = F.concat(_seeded_choice(script.consonants, seed, -1), F.lit("-"))
        suffix = F.when(identity.endswith("-"), stem_suffix).otherwise(
            _seeded_choice(script.surname_endings, seed, -1)
        )
        return F.concat(
            *(
                _seeded_choice(letters, seed, i)
                for i, letters in enumerate(letter_sets)
            ),
            suffix,
        )

    return _dispatch_by_script(identity, generate)


def _format_surname(mention: Column, surrogate: Column) -> Column:
    suffix = F.regexp_extract(F.lower(mention), _GENDERED_ENDING, 0)
    return in_case_of(mention, F.replace(surrogate, F.lit("-"), suffix))


# Entity types detectable by pattern alone, in matching order.
STRUCTURED_ENTITY_TYPES = {
    "email": EntityType(
        r"[\p{LC}\d][\p{LC}\d._%+'-]{0,63}+@(?:[\p{LC}\d-]{1,63}+\.){1,8}\p{LC}{2,24}",
        F.lower,
        _generate_email,
        in_case_of,
    ),
    "ipv4": EntityType(
        rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
        F.lower,
        _generate_ipv4,
        in_case_of,
    ),
    "ipv6": EntityType(
        rf"(?=\p{{XDigit}}{{4}}:)(?=[a-fA-F:]{{0,12}}\d)(?:{_HEXTET}(?::{_HEXTET}){{7}}"
        rf"|(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}})",
        F.lower,
        _generate_ipv6,
        in_case_of,
    ),
    "card": EntityType(
        r"(?=\d)(?<!\d[.,])(?:\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})",
        _extract_digits,
        _generate_card_number,
        _apply_digit_format,
    ),
    "social_security": EntityType(
        r"\d{3}-\d\d-\d{4}",
        _extract_digits,
        lambda number, seed, _: _generate_digits(number, seed),
        _apply_digit_format,
    ),
    "phone": EntityType(
        r"(?=[\d(+])(?:(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ ()-]{0,2}\d){7,14})",
        _normalize_phone,
        _generate_phone,
        lambda mention, surrogate: _apply_digit_format(
            mention, _extract_digits(surrogate)
        ),
    ),
}
GENERATED_ENTITY_TYPES = STRUCTURED_ENTITY_TYPES | {
    "surname": EntityType(_NAME, _normalize_surname, _generate_surname, _format_surname)
}
