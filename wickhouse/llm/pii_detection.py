"""Detect PII and credentials in text using Spark's built-in regular expression functions.

A text is parsed into a sequence of entities, each with its preceding plain text, plus any trailing
text. Person names are detected by a title, or by a known given name followed by a surname. Once
detected, those names are matched everywhere else in the same document.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickhouse.llm.text import bind, find_matches

# Common given names by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Amanda Anna Barbara Camille Carmen Catherine Claire Elena Elizabeth Emily Emma "
        "Fatima Hannah Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa "
        "Lucía Margaret Maria María Marie Mary Monika Nancy Olivia Patricia Priya Sabine Sarah "
        "Sofia Sophie Susan Ursula"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Andrew Anthony Antonio Brian Carlos Charles Christopher Daniel David Edward "
        "François George Hans Henry Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus "
        "Luis Matthew Michael Miguel Mohammed Nicolas Paul Peter Pierre Rahul Richard Robert "
        "Stefan Steven Thomas William Wolfgang"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("Greek", "female"): "Αγγελική Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}
TITLES = "Dr Frau Herr Miss Mlle Mme Mr Mrs Ms Prof Señor Señora Sr Sra".split()
# Codes of the countries that issue international bank account numbers.
IBAN_COUNTRIES = (
    "AD AE AL AT AZ BA BE BG BH BI BR BY CH CR CY CZ DE DJ DK DO EE EG ES FI FK FO FR GB GE GI GL "
    "GR GT HN HR HU IE IL IQ IS IT JO KW KZ LB LC LI LT LU LV LY MC MD ME MK MN MR MT MU NI NL NO "
    "OM PK PL PS PT QA RO RS RU SA SC SD SE SI SK SM SO ST SV TL TN TR UA VA VG XK YE"
).split()

GIVEN_NAME = "given_name"
SURNAME = "surname"


@dataclass(frozen=True)
class EntityPattern:
    """Regexes for one format of an entity kind: a preserved prefix (``lead``) and the ``value``."""

    kind: str
    value: str
    lead: str = ""


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTETS = r"\p{XDigit}{1,4}+(?::\p{XDigit}{1,4}+){0,5}+"
# Compressed addresses must have a global or local prefix, to avoid matching code like "abc::def".
_SHORT_IPV6 = r"(?=(?i:[23][\da-f]|f[cde])\p{XDigit}{2}:)" + f"{_HEXTETS}::{_HEXTETS}"
# Country code, two check digits and an account number, unspaced or in groups of four. Every group
# except the bank code must contain a digit, to avoid matching a following uppercase word.
_IBAN_GROUP = r" (?=[A-Z]{0,3}\d)[A-Z\d]"
_IBAN = (
    rf"(?=[A-Z][A-Z]\d)(?:{'|'.join(IBAN_COUNTRIES)})\d\d"
    r"(?:(?=[A-Z\d]{0,26}\d{4})[A-Z\d]{11,30}+"
    rf"| [A-Z\d]{{4}}(?:{_IBAN_GROUP}{{4}}){{2,6}}(?:{_IBAN_GROUP}{{1,3}})?)"
)
_SECRET_KEYWORD = r"(?i:password|passwd|pwd|secret|token|api[_-]?key)[\"']? {0,3}"
# Colons also appear in prose, so an unquoted value after a colon must contain a digit.
_ASSIGNMENT = r"(?:= {0,3}[\"']?|: {0,3}(?:[\"']|(?=[^\s\"',;]{0,40}\d)))"
_PASSWORD = r"[^\s\"',;]{5,}[^\s\"',;.]"

# Earlier patterns take precedence at the same position. Card and account numbers match even with
# invalid check digits, because a mistyped number still reveals most of the real one.
ENTITY_PATTERNS = (
    EntityPattern(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]++\.){1,8}\p{L}{2,24}",
    ),
    EntityPattern("secret", r"[A-Z0-9]{16}", lead="A[KS]IA"),
    EntityPattern(
        "secret",
        r"(?=[\w-]{0,40}\d)[\w-]{20,}+",
        lead="(?:gh[pousr]_|sk[_-]|xox[abp]-)",
    ),
    EntityPattern("secret", _PASSWORD, lead=_SECRET_KEYWORD + _ASSIGNMENT),
    EntityPattern("ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityPattern("ipv6", r"\p{XDigit}{1,4}+(?::\p{XDigit}{1,4}){7}"),
    EntityPattern("ipv6", _SHORT_IPV6),
    EntityPattern("iban", _IBAN),
    EntityPattern(
        "card", r"\d{16}|(?!19|20)\d{4}(?:[ -]\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{5}"
    ),
    EntityPattern("ssn", r"\d{3}-\d{2}-\d{4}"),
    EntityPattern(
        "phone",
        r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        lead=r"(?:\+\d{1,3}[ .-]?)?",
    ),
    EntityPattern(
        "phone",
        r"\(?\d(?:[ ()-]{0,2}\d){6,11}",
        lead=r"\+(?:[17]|\d{3}(?=[ -])|\d\d)[ -]?",
    ),
)

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
_GIVEN_NAME_PATTERN = f"(?:{'|'.join(_ALL_GIVEN_NAMES)})"
_TITLE = rf"(?:{'|'.join(TITLES)})\.? "
_CAPITAL = r"[\p{Lu}&&[\p{IsLatin}\p{IsCyrillic}\p{IsGreek}]]"
_NAME = rf"(?:O'|Ma?c)?{_CAPITAL}\p{{Ll}}++"
# The lookahead avoids testing most words against the list of names.
_PERSON = rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}})(?:{_TITLE}|{_GIVEN_NAME_PATTERN} ){{1,4}}{_NAME}(?:-{_NAME})?"
_ALTERNATIVES = "|".join(
    [*(f"{pattern.lead}(?:{pattern.value})" for pattern in ENTITY_PATTERNS), _PERSON]
)
MENTION_PATTERN = f"{_START}(?:{_ALTERNATIVES}){_END}"


def _entity_struct(prefix: Column, kind: str | Column, value: Column) -> Column:
    return F.struct(
        prefix.alias("lead"), F.lit(kind).alias("kind"), value.alias("value")
    )


def _parse_person_names(mention: Column) -> Column:
    """Split a person mention into one entity per name, since each can also appear on its own."""
    name_pattern = rf"([ -]?(?:{_TITLE})*)({_NAME})"

    def build_name_entity(prefix: Column, value: Column) -> Column:
        kind = F.when(value.rlike(f"^{_GIVEN_NAME_PATTERN}$"), GIVEN_NAME).otherwise(
            SURNAME
        )
        return _entity_struct(prefix, kind, value)

    return F.zip_with(
        find_matches(mention, name_pattern, 1),
        find_matches(mention, name_pattern, 2),
        build_name_entity,
    )


def _parse_mention(mention: Column) -> Column:
    cases = []
    for pattern in ENTITY_PATTERNS:
        anchored_pattern = rf"^({pattern.lead})({pattern.value})\z"
        prefix, value = (
            F.regexp_extract(mention, anchored_pattern, group) for group in (1, 2)
        )
        cases.append(
            F.when(
                mention.rlike(anchored_pattern),
                F.array(_entity_struct(prefix, pattern.kind, value)),
            )
        )
    return F.coalesce(*cases, _parse_person_names(mention))


def _build_mention_pattern(text: Column) -> Column:
    """Extend :data:`MENTION_PATTERN` with the individual names of people detected in the text."""
    person_mentions = find_matches(text, f"{_START}{_PERSON}{_END}")
    names = F.array_distinct(
        F.flatten(F.transform(person_mentions, _parse_person_names))["value"]
    )
    alternatives = F.concat_ws("|", F.lit(_ALTERNATIVES), names)
    return F.concat(F.lit(f"{_START}(?:"), alternatives, F.lit(f"){_END}"))


def has_entities(text: str | Column) -> Column:
    """Return whether the text contains any entity, or false if it is null."""
    return F.coalesce(F.rlike(text, F.lit(MENTION_PATTERN)), F.lit(False))


def parse_entities(text: Column) -> Column:
    """Parse a text into a struct of ``entities`` (``lead``, ``kind``, ``value``) and a ``tail``.

    Concatenating each ``lead`` and ``value`` in order, followed by ``tail``, restores the text.
    """

    def parse(pattern: Column) -> Column:
        def build_result(gaps: Column) -> Column:
            def parse_with_prefix(mention: Column, mention_index: Column) -> Column:
                def prepend_gap(entity: Column, entity_index: Column) -> Column:
                    gap = F.when(entity_index == 0, gaps[mention_index]).otherwise("")
                    return entity.withField("lead", F.concat(gap, entity["lead"]))

                return F.transform(_parse_mention(mention), prepend_gap)

            entities = F.flatten(
                F.transform(find_matches(text, pattern), parse_with_prefix)
            )
            return F.struct(
                entities.alias("entities"), F.element_at(gaps, -1).alias("tail")
            )

        return bind(F.split(text, pattern), build_result)

    return bind(_build_mention_pattern(text), parse)
