"""Format-preserving PII surrogates, generated with built-in Spark functions.

Each surrogate is seeded by a keyed hash of the entity's normalized value. Without the key, it
reveals nothing about the original beyond its kind, format, script and gender.
"""

import hmac
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickhouse.llm.pii_detection import GIVEN_NAME, GIVEN_NAMES, SURNAME
from wickhouse.llm.text import bind, index_range, find_matches

_NUMERIC_KINDS = ("card", "iban", "phone", "ssn")
_CASE_INSENSITIVE_KINDS = ("email", "ipv6")
_DIGITS = "0123456789"


def _char_range(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


# Lowercase replacement letters for each script. Other scripts fall back to Latin.
_ALPHABETS = {
    "Cyrillic": _char_range("а", "я"),
    "Greek": _char_range("α", "ω"),
    "Arabic": _char_range("ا", "غ"),
    "Hebrew": _char_range("א", "ת"),
    "Devanagari": _char_range("क", "ह"),
    "Thai": _char_range("ก", "ฮ"),
    "Hiragana": _char_range("あ", "ん"),
    "Katakana": _char_range("ア", "ン"),
    "Hangul": _char_range("가", "갛"),
    "Han": _char_range("一", "乿"),
}
_LATIN = _char_range("a", "z")

# Generated surnames alternate between these consonants and vowels.
_CONSONANTS_AND_VOWELS = {
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "Greek": ("βγδζθκλμνπρτφχ", "αειου"),
    "Latin": ("bdfghklmnprstvz", "aeiou"),
}
# Surname suffixes that are preserved because they indicate gender.
_GENDERED_ENDING = "(?<=..)(?:[оеё]ва?|[иы]на?|ский|ская|ος|ου|ης|ας|η|α|sk[ia]|ová)$"

# Variable-length surrogates gain one letter per this many attempts, to make collisions less likely.
_ATTEMPTS_PER_LETTER = 4


def normalize_entity(kind: Column, value: Column) -> Column:
    """Normalize a mention: strip separators from numbers and lowercase email and IPv6 addresses."""
    return (
        F.when(kind.isin(*_NUMERIC_KINDS), F.regexp_replace(value, r"[^A-Z\d]", ""))
        .when(kind.isin(*_CASE_INSENSITIVE_KINDS), F.lower(value))
        .otherwise(value)
    )


def _split_chars(value: Column) -> Column:
    return find_matches(value, "(?s).")


def _seeded_index(seed: Column, pos: Column, num_choices: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, pos), F.lit(num_choices)).cast("int")


def _seeded_char(alphabet: str, seed: Column, pos: Column) -> Column:
    return F.substring(
        F.lit(alphabet), _seeded_index(seed, pos, len(alphabet)) + 1, F.lit(1)
    )


def _match_case(model: Column, character: Column) -> Column:
    return F.when(model.rlike(r"\p{Lu}"), F.upper(character)).otherwise(character)


def _randomize_chars(value: Column, seed: Column) -> Column:
    """Replace digits with random digits and letters with random letters of the same script and case.

    Hexadecimal values stay hexadecimal, and punctuation is preserved.
    """

    def randomize(is_hexadecimal: Column) -> Column:
        def replace_char(character: Column, pos: Column) -> Column:
            letter = F.when(is_hexadecimal, _seeded_char("abcdef", seed, pos))
            for script, alphabet in _ALPHABETS.items():
                in_script = character.rlike(rf"\p{{Is{script}}}")
                letter = letter.when(in_script, _seeded_char(alphabet, seed, pos))
            letter = letter.otherwise(_seeded_char(_LATIN, seed, pos))
            cased_letter = bind(
                letter, lambda replacement: _match_case(character, replacement)
            )
            return (
                F.when(character.rlike(r"\p{N}"), _seeded_char(_DIGITS, seed, pos))
                .when(character.rlike(r"\p{L}"), cased_letter)
                .otherwise(character)
            )

        return F.array_join(F.transform(_split_chars(value), replace_char), "")

    return bind(value.rlike(r"^[\p{XDigit}:]+$"), randomize)


def _generate_digits(seed: Column, count: Column | int) -> Column:
    return F.array_join(
        F.transform(
            index_range(F.lit(count)), lambda pos: _seeded_char(_DIGITS, seed, pos)
        ),
        "",
    )


def _generate_card_number(number: Column, seed: Column) -> Column:
    """Generate a card number with the same network prefix and length and a valid Luhn check digit."""

    def append_check_digit(payload: Column) -> Column:
        def luhn_term(digit: Column, pos: Column) -> Column:
            doubled = F.translate(digit, _DIGITS, "0246813579")
            return F.when(pos % 2 == 0, doubled).otherwise(digit).cast("int")

        terms = F.transform(_split_chars(F.reverse(payload)), luhn_term)
        total = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
        return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))

    network_prefix = F.regexp_extract(number, "^4|^..", 0)
    account = _generate_digits(seed, F.length(number) - F.length(network_prefix) - 1)
    return bind(F.concat(network_prefix, account), append_check_digit)


def _generate_iban(number: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country and format and valid check digits (ISO 7064, mod 97)."""
    country = F.left(number, F.lit(2))

    def mod97_step(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    def build_iban(bban: Column) -> Column:
        rotated = _split_chars(F.concat(bban, country, F.lit("00")))
        check_digits = 98 - F.aggregate(rotated, F.lit(0), mod97_step)
        return F.format_string("%s%02d%s", country, check_digits, bban)

    return bind(F.upper(_randomize_chars(F.substr(number, F.lit(5)), seed)), build_iban)


def _generate_phone_number(number: Column, seed: Column) -> Column:
    """Generate a same-length phone number whose area code and exchange do not start with 0 or 1."""

    def generate_digit(pos: Column) -> Column:
        leading_digit = _seeded_char(_DIGITS[2:], seed, pos)
        return F.when(pos.isin(0, 3), leading_digit).otherwise(
            _seeded_char(_DIGITS, seed, pos)
        )

    return F.array_join(F.transform(index_range(F.length(number)), generate_digit), "")


def _generate_ssn(seed: Column) -> Column:
    """Generate an SSN with area, group and serial numbers in their valid ranges."""
    parts = [
        _seeded_index(seed, F.lit(pos), count) + 1
        for pos, count in enumerate((665, 99, 9999))
    ]
    return F.format_string("%03d%02d%04d", *parts)


def _generate_ipv4(seed: Column) -> Column:
    """Generate a unicast IPv4 address."""
    octets = [
        _seeded_index(seed, F.lit(pos), count) + 1
        for pos, count in enumerate((223, 255, 255, 254))
    ]
    return F.format_string("%d.%d.%d.%d", *octets)


def _generate_surname(name: Column, seed: Column, extra_length: Column) -> Column:
    """Generate a pronounceable surname of similar length with the same script and gendered suffix."""
    suffix = F.regexp_extract(name, _GENDERED_ENDING, 0)
    length = F.greatest(F.length(name) - F.length(suffix), F.lit(4)) + extra_length

    def generate_letter(pos: Column) -> Column:
        is_consonant = (length - pos) % 2 == 1
        by_script = [
            F.when(
                name.rlike(rf"\p{{Is{script}}}"),
                F.when(is_consonant, _seeded_char(consonants, seed, pos)).otherwise(
                    _seeded_char(vowels, seed, pos)
                ),
            )
            for script, (consonants, vowels) in _CONSONANTS_AND_VOWELS.items()
        ]
        return F.coalesce(*by_script)

    return F.concat(
        F.initcap(F.array_join(F.transform(index_range(length), generate_letter), "")),
        suffix,
    )


def _substitute_given_name(name: Column, key: bytes) -> Column:
    """Map a name to its successor in an HMAC-ordered cycle of names of the same script and gender."""
    pairs = []
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names,
            key=lambda given_name: hmac.digest(key, given_name.encode(), "sha256"),
        )
        pairs += [f"{cycle[i - 1]}:{successor}" for i, successor in enumerate(cycle)]
    return F.try_element_at(F.str_to_map(F.lit(",".join(pairs))), name)


def _hmac_sha256(key: bytes, message: Column) -> Column:
    """Compute the HMAC-SHA-256 of ``message`` using a key derived from ``key``."""
    derived_key = hmac.digest(key, b"surrogates", "sha512")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in derived_key)) for pad in (0x36, 0x5C)
    )
    inner_hash = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, inner_hash), 256)


def generate_surrogate(
    kind: Column, entity: Column, attempt: Column, key: bytes
) -> Column:
    """Generate a surrogate for a :func:`normalize_entity` value. Each ``attempt`` uses a new seed."""
    extra_length = F.floor(attempt / _ATTEMPTS_PER_LETTER).cast("int")

    def generate(seed: Column) -> Column:
        # Preserve the top-level domain of email addresses.
        suffix = F.when(
            kind == "email", F.regexp_extract(entity, r"\.[^.]+$", 0)
        ).otherwise("")
        padding = F.when(kind == "ipv6", "").otherwise(
            F.repeat(F.lit("a"), extra_length)
        )
        template = F.concat(
            padding, F.left(entity, F.length(entity) - F.length(suffix))
        )
        return (
            F.when(kind == GIVEN_NAME, _substitute_given_name(entity, key))
            .when(kind == SURNAME, _generate_surname(entity, seed, extra_length))
            .when(kind == "card", _generate_card_number(entity, seed))
            .when(kind == "iban", _generate_iban(entity, seed))
            .when(kind == "phone", _generate_phone_number(entity, seed))
            .when(kind == "ssn", _generate_ssn(seed))
            .when(kind == "ipv4", _generate_ipv4(seed))
            .otherwise(F.concat(_randomize_chars(template, seed), suffix))
        )

    message = F.concat_ws(":", kind, attempt.cast("string"), entity)
    return bind(_hmac_sha256(key, message), generate)


def format_surrogate(kind: Column, value: Column, surrogate: Column) -> Column:
    """Format a surrogate to match the separators or case of the original mention."""

    def apply_template(
        template: Column, combine: Callable[[Column, Column], Column]
    ) -> Column:
        return F.array_join(F.zip_with(template, _split_chars(surrogate), combine), "")

    with_separators = apply_template(
        F.split(value, r"[A-Z\d]"), lambda sep, digit: F.concat_ws("", sep, digit)
    )
    return (
        F.when(kind.isin(*_NUMERIC_KINDS), with_separators)
        .when(
            kind.isin(*_CASE_INSENSITIVE_KINDS),
            apply_template(_split_chars(value), _match_case),
        )
        .otherwise(surrogate)
    )
