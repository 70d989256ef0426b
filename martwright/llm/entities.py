"""Detect personal data (PII) with regular expressions, and normalise mentions of the same entity to one form."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    concat,
    concat_ws,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    right,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

# Common given names, by gender and script.
GIVEN_NAMES = {
    (
        "female",
        "latin",
    ): """Alice Amanda Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Hannah
        Helen Isabel Jane Jennifer Jessica Julia Karen Katrin Laura Linda Lisa Lucía Margaret Maria Marie Mary
        Monika Nathalie Olivia Patricia Petra Rachel Sabine Sarah Sofía Sophie Susan""".split(),
    (
        "male",
        "latin",
    ): """Alejandro Andreas Andrew Anthony Antonio Carlos Charles Christopher Daniel David Diego Edward
        François George Hans Henry Jacques James Javier John José Joseph Juan Klaus Louis Matthew Michael Miguel
        Nicolas Oliver Paul Peter Pierre Richard Robert Stefan Steven Thomas William Wolfgang""".split(),
    (
        "female",
        "cyrillic",
    ): """Анастасия Анна Валентина Виктория Галина Дарья Екатерина Елена Ирина Ксения Людмила
        Марина Мария Наталья Ольга Светлана Татьяна Юлия""".split(),
    (
        "male",
        "cyrillic",
    ): """Александр Алексей Андрей Борис Виктор Владимир Дмитрий Евгений Иван Игорь Максим Михаил
        Николай Олег Павел Пётр Сергей Юрий""".split(),
}
_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
_GENDERED_TITLES = {
    "female_name": "Mrs|Ms|Miss|Frau|Mme|Mlle|Sra",
    "male_name": "Mr|Herr|Sr",
}
_TITLE_PATTERN = "|".join([*_GENDERED_TITLES.values(), "Dr", "Prof"])
GENDERED_KINDS = list(_GENDERED_TITLES)
_TITLES_BY_KIND = {**_GENDERED_TITLES, "first_name": _TITLE_PATTERN}

# Country codes grouped by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|KZ|LT|LU",
    21: "CH|HR|LV",
    22: "BG|DE|GB|IE|RS",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT",
    28: "BY|CY|HU|PL",
    29: "BR|UA",
    33: "RU",
}

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET_PATTERN = r"(?::\p{XDigit}{1,4})"
# An IPv6 hextet without its leading zeros. These digits appear in every representation of the address.
SIGNIFICANT_HEX_PATTERN = r"[1-9A-Fa-f]\p{XDigit}*"
_NUMBER_PATTERNS_BY_KIND = {
    "ip_address": rf"(?<!\d\.)(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}(?!\.\d)",
    "ipv6_address": rf"[23]\p{{XDigit}}{{3}}(?:{_HEXTET_PATTERN}{{7}}|{_HEXTET_PATTERN}{{0,5}}:{_HEXTET_PATTERN}{{1,6}})",
    "iban": "|".join(
        rf"(?:{codes})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
        for length, codes in _IBAN_COUNTRIES_BY_LENGTH.items()
    ),
    "card": r"\d{15,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "national_id": r"\d{3}-\d\d-\d{4}",
    "phone": (
        r"(?:\+\d{1,3}[\s.-]?)?(?:\(\d{3}\)[\s.-]?|\d{3}[ .-])\d{3}[ .-]\d\d[ -]?\d\d"
        r"|\+\d(?:[ .-]?\d){8,13}"
        r"|[2-9]\d\d-\d{4}"
    ),
}
_EMAIL_PATTERN = (
    r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,127}+@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++){1,8}"
)
_NUMBER_PATTERN = (
    rf"(?=[\d(+]|[A-Z][A-Z]\d)(?:{'|'.join(_NUMBER_PATTERNS_BY_KIND.values())})"
)
_NAME_PART_PATTERN = rf"\p{{Lu}}(?:\p{{Ll}}*+['-]?\p{{Lu}})?\p{{Ll}}++{_END}"
_FULL_NAME_PATTERN = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}}){_START}"
    rf"(?:(?:(?:{_TITLE_PATTERN})\.? ){{1,3}}+|(?=(?:{'|'.join(_ALL_GIVEN_NAMES)}) {_NAME_PART_PATTERN}))"
    rf"({_NAME_PART_PATTERN}(?: {_NAME_PART_PATTERN}){{0,2}})"
)
_FEMININE_ENDING_PATTERN = "([оеё]ва|[иы]на|[сц]кая|[ое]вна)$"


def has_entities(text: Column) -> Column:
    """Return whether the text contains any PII mention."""
    has_email = text.contains("@") & text.rlike(f"{_START}{_EMAIL_PATTERN}{_END}")
    has_number = text.rlike(r"\d") & text.rlike(f"{_START}{_NUMBER_PATTERN}{_END}")
    return has_email | has_number | text.rlike(_FULL_NAME_PATTERN)


def build_mention_pattern(text: Column) -> Column:
    """Build a per-row regular expression that matches every PII mention in the text.

    A name is up to three capitalised words that follow a title or start with a known given name. Each part
    of a name is then matched anywhere in the same text, so standalone surnames are detected too.
    """
    names = regexp_extract_all(text, lit(_FULL_NAME_PATTERN), 1)
    name_parts = array_distinct(
        flatten(transform(names, lambda name: split(name, " ")))
    )
    alternatives = concat_ws(
        "|",
        lit(_EMAIL_PATTERN),
        lit(_NUMBER_PATTERN),
        sort_array(name_parts, asc=False),
    )
    return concat(lit(f"{_START}(?:"), alternatives, lit(f"){_END}"))


def extract_titled_names(text: Column) -> Column:
    """Extract first names between a title and another name, as a struct of arrays for female, male and any titles."""
    name_pattern = rf"(?:(?:{_TITLE_PATTERN})\.? ){{0,2}}+({_NAME_PART_PATTERN}) {_NAME_PART_PATTERN}"
    fields = (
        regexp_extract_all(
            text, lit(rf"{_START}(?:{titles})\.? {name_pattern}"), 1
        ).alias(kind)
        for kind, titles in _TITLES_BY_KIND.items()
    )
    return struct(*fields)


def classify_mention(mention: Column, titled_names: Column) -> Column:
    """Return ``email``, ``ip_address``, ``ipv6_address``, ``iban``, ``card``, ``national_id``, ``phone`` or a name kind.

    Names in ``GIVEN_NAMES`` are a ``given_name``. Other names in ``titled_names`` (see ``extract_titled_names``) are
    a ``female_name`` or ``male_name``, or a ``first_name`` if no title indicates a gender. The default is ``surname``.
    """
    kind = when(mention.contains("@"), "email").when(
        mention.isin(_ALL_GIVEN_NAMES), "given_name"
    )
    for label, pattern in _NUMBER_PATTERNS_BY_KIND.items():
        kind = kind.when(mention.rlike(rf"\A(?:{pattern})\z"), label)
    for label in _TITLES_BY_KIND:
        kind = kind.when(array_contains(titled_names[label], mention), label)
    return kind.otherwise("surname")


def normalize_mention(kind: Column, mention: Column) -> Column:
    """Return a mention's canonical form, ignoring case, separators, zero padding, dialling code or feminine ending."""
    masculine_form = regexp_replace(
        regexp_replace(lower(mention), "(?<=[оеё]в|[иы]н)а$", ""), "(?<=[сц]к)ая$", "ий"
    )
    hextets = regexp_extract_all(lower(mention), lit(SIGNIFICANT_HEX_PATTERN), 0)
    return (
        when(kind == "email", lower(mention))
        .when(kind == "phone", right(extract_digits(mention), lit(10)))
        .when(kind.isin("card", "national_id"), extract_digits(mention))
        .when(kind == "iban", translate(mention, " ", ""))
        .when(kind == "ipv6_address", array_join(hextets, ":"))
        .when(kind == "surname", masculine_form)
        .when(kind.isin(GENDERED_KINDS), lower(mention))
        .otherwise(mention)
    )


def extract_digits(text: Column) -> Column:
    """Remove all non-digit characters from the text."""
    return regexp_replace(text, r"\D", "")


def is_feminine(surname: Column) -> Column:
    """Return whether a surname or patronymic has a Russian feminine ending."""
    return surname.rlike(_FEMININE_ENDING_PATTERN)
