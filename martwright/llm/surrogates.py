"""Pseudonymize PII with synthetic values of the same kind, using only DataFrame operations.

Each surrogate is derived from an HMAC of its entity under a secret key, so it is consistent across
documents and spellings and cannot be reversed without the key. The script, case and format of each
mention are preserved, as is the gender of names. Generated surrogates are checked for collisions with
each other and with all real entities in the corpus, and are regenerated until they are unique.
"""

import hashlib
import hmac
import string
from collections.abc import Iterable
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    create_map,
    element_at,
    greatest,
    initcap,
    left,
    length,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from martwright.llm import entities
from martwright.llm.corpus import pack_documents, unpack_documents, text_or_empty
from martwright.operators.frames import union_all
from martwright.operators.joins import skew_aware_join
from martwright.scratch import materialize

# Consonants, vowels and suffixes used to generate synthetic names.
_LATIN_NAME_PARTS = (
    "bdfghklmnprstv",
    "aeiou",
    {"surname": "son", "female_name": "na", "male_name": "ld"},
)
_CYRILLIC_NAME_PARTS = (
    "бвгдзклмнпрст",
    "аеиоу",
    {"surname": "нов", "female_name": "ла", "male_name": "мир"},
)
_SYNTHETIC_NAME_KINDS = list(_LATIN_NAME_PARTS[2])
_CYRILLIC_PATTERN = r"\p{IsCyrillic}"
# After this many collisions a format is treated as saturated, and its surrogates may be longer than the original.
_FORMAT_PRESERVING_ATTEMPTS = 6
_MAX_ATTEMPTS = 64


def replace_entities(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace the entities in ``text`` with surrogates and list their kinds, in order, in ``entity_kinds``.

    Detects email, IPv4 and public IPv6 addresses, bank account, card, phone and national id numbers, and
    names; see ``entities``. A known given name maps to another from the same list. Any other name part gets a
    synthetic name, with its gender inferred from a title in the same text or, failing that, in other texts.

    Texts without entities, including null and empty ones, are returned unchanged and are never shuffled. Long
    texts are not truncated. Ids are not used, so they may be null, and duplicate rows are preserved. Other
    columns pass through, but an existing ``entity_kinds`` is overwritten. Empty input returns an empty result.

    Query plans contain the padded key, so protect the job's event log like the key itself.
    """
    packed = pack_documents(docs, text_or_empty().alias("text"))
    has_pii = entities.has_entities(col("text"))
    unchanged = unpack_documents(
        packed.filter(~has_pii), entity_kinds=array().cast("array<string>")
    )

    with_pattern = packed.filter(has_pii).withColumn(
        "pattern", entities.build_mention_pattern(col("text"))
    )
    segmented = with_pattern.select(
        col("document").withField("text", lit("")).alias("document"),
        monotonically_increasing_id().alias("serial"),
        regexp_extract_all("text", col("pattern"), 0).alias("mentions"),
        split("text", col("pattern")).alias("gaps"),
        entities.extract_titled_names(col("text")).alias("titled"),
    )
    pii_docs = materialize(segmented, "personal-texts")

    mention, kind = col("mention"), col("kind")
    mentions = pii_docs.select(
        "serial", "titled", posexplode("mentions").alias("position", "mention")
    )
    mentions = mentions.withColumn(
        "kind", entities.classify_mention(mention, col("titled"))
    ).drop("titled")
    mentions = _infer_genders(materialize(mentions, "mentions")).withColumn(
        "entity", entities.normalize_mention(kind, mention)
    )
    surrogates = _assign_unique_surrogates(
        mentions.select("kind", "entity").distinct(), key
    )

    replacement = struct(
        "position",
        "kind",
        _format_like_mention(mention, kind, col("surrogate")).alias("text"),
    )
    by_document = skew_aware_join(mentions, surrogates, ["kind", "entity"]).groupBy(
        "serial"
    )
    with_replacements = pii_docs.join(
        by_document.agg(sort_array(collect_list(replacement)).alias("new")), "serial"
    )
    rewritten = unpack_documents(
        with_replacements,
        text=_interleave(col("gaps"), col("new.text")),
        entity_kinds=col("new.kind"),
    )
    return unchanged.union(rewritten)


def _infer_genders(mentions: DataFrame) -> DataFrame:
    """Assign each ``first_name`` the gender that all other texts agree on, falling back to treating it as a surname."""
    gendered = mentions.filter(col("kind").isin(entities.GENDERED_KINDS))
    genders = gendered.groupBy("mention").agg(
        F.min("kind").alias("gender"), F.max("kind").alias("other")
    )
    unambiguous = materialize(genders.filter("gender = other").drop("other"), "genders")
    kind = when(
        col("kind") == "first_name", coalesce("gender", lit("surname"))
    ).otherwise(col("kind"))
    return (
        skew_aware_join(mentions, unambiguous, ["mention"], "left")
        .withColumn("kind", kind)
        .drop("gender")
    )


def _assign_unique_surrogates(distinct_entities: DataFrame, key: bytes) -> DataFrame:
    """Return ``kind``, ``entity`` and a unique ``surrogate``. On collision, the smallest entity keeps it and the rest retry."""
    is_given_name = col("kind") == "given_name"
    assigned_dfs = [
        distinct_entities.filter(is_given_name).withColumn(
            "surrogate", _build_given_name_map(key)[col("entity")]
        )
    ]
    reserved = distinct_entities.withColumnRenamed("entity", "surrogate")
    pending = distinct_entities.filter(~is_given_name)
    for attempt in range(_MAX_ATTEMPTS):
        seed = _hmac(key, concat_ws(":", lit(str(attempt)), "kind", "entity"))
        seeded = pending.withColumns(
            {
                "seed": seed,
                "domain_seed": _hmac(key, substring_index("entity", "@", -1)),
            }
        )
        candidates = seeded.withColumn("surrogate", _generate_surrogate(attempt)).join(
            reserved, ["kind", "surrogate"], "left_anti"
        )
        accepted = materialize(
            candidates.groupBy("kind", "surrogate").agg(
                F.min("entity").alias("entity")
            ),
            "surrogates",
        )
        assigned_dfs.append(accepted)
        pending = pending.join(accepted, ["kind", "entity"], "left_anti")
        if pending.isEmpty():
            return union_all(assigned_dfs)
        pending = materialize(pending, "collided")
        reserved = reserved.unionByName(accepted.drop("entity"))
    raise RuntimeError(
        "The corpus holds so many entities of one kind that no surrogates are left"
    )


def _build_given_name_map(key: bytes) -> Column:
    """Shuffle each given-name list by the key and rotate it, so the mapping is one-to-one and no name maps to itself."""
    name_pairs = []
    for names in entities.GIVEN_NAMES.values():
        shuffled = sorted(
            names, key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        name_pairs += zip(shuffled, shuffled[1:] + shuffled[:1])
    return _literal_map(name_pairs)


def _literal_map(pairs: Iterable[tuple[str, str]]) -> Column:
    return create_map(*map(lit, chain.from_iterable(pairs)))


def _hmac(key: bytes, message: Column) -> Column:
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    digest = message.cast("binary")
    for pad in (0x36, 0x5C):
        digest = unhex(
            sha2(concat(lit(bytes(byte ^ pad for byte in padded_key)), digest), 256)
        )
    return digest


def _generate_surrogate(attempt: int) -> Column:
    kind, entity = col("kind"), col("entity")
    extra_length = max(0, attempt + 1 - _FORMAT_PRESERVING_ATTEMPTS)
    return (
        when(kind == "email", _generate_email(concat(lit("x" * extra_length), entity)))
        .when(
            kind == "ip_address",
            _generate_ipv4_address(entity, any_width=extra_length > 0),
        )
        .when(kind == "ipv6_address", _generate_ipv6_address(entity))
        .when(kind == "iban", _generate_iban(entity))
        .when(kind == "card", _generate_card_number(entity))
        .when(kind.isin(_SYNTHETIC_NAME_KINDS), _generate_name(kind, entity, attempt))
        .otherwise(_randomize_characters(concat(entity, lit("0" * extra_length))))
    )


def _random_int(position: Column, upper_bound: int, seed: str = "seed") -> Column:
    return pmod(xxhash64(seed, position), lit(upper_bound)).cast("int")


def _random_letter(alphabet: str, position: Column, seed: str = "seed") -> Column:
    return substr(lit(alphabet), _random_int(position, len(alphabet), seed) + 1, lit(1))


def _randomize_characters(text: Column, seed: str = "seed") -> Column:
    """Replace digits with random digits and letters with random letters of the same script, preserving other characters."""

    def randomize_character(character: Column, position: Column) -> Column:
        return (
            when(
                character.rlike(r"\p{N}"), _random_letter(string.digits, position, seed)
            )
            .when(
                character.rlike(_CYRILLIC_PATTERN),
                _random_letter(
                    _CYRILLIC_NAME_PARTS[0] + _CYRILLIC_NAME_PARTS[1], position, seed
                ),
            )
            .when(
                character.rlike(r"\p{L}"),
                _random_letter(string.ascii_lowercase, position, seed),
            )
            .otherwise(character)
        )

    return array_join(transform(split(text, ""), randomize_character), "")


def _generate_email(address: Column) -> Column:
    """Randomize an address, preserving punctuation and the top-level domain. Domains are mapped consistently."""
    local_part = _randomize_characters(substring_index(address, "@", 1))
    domain = _randomize_characters(regexp_extract(address, r"@.*\.", 0), "domain_seed")
    return concat(local_part, domain, substring_index(address, ".", -1))


def _generate_ipv4_address(address: Column, any_width: bool) -> Column:
    def randomize_octet(octet: Column, position: Column) -> Column:
        if any_width:
            return _random_int(position, 256)
        octets_by_width = array(
            1 + _random_int(position, 9),
            10 + _random_int(position, 90),
            100 + _random_int(position, 156),
        )
        return element_at(octets_by_width, length(octet))

    return array_join(
        transform(split(address, r"\."), randomize_octet).cast("array<string>"), "."
    )


def _generate_ipv6_address(address: Column) -> Column:
    """Randomize an address, preserving each hextet's width and the first digit, which marks it as public."""

    def randomize_hextet(hextet: Column, position: Column) -> Column:
        min_value = element_at(lit([0x1, 0x10, 0x100, 0x1000]), length(hextet))
        return lower(
            F.hex(min_value + _random_int(position, 0xF000) % (15 * min_value))
        )

    randomized = array_join(transform(split(address, ":"), randomize_hextet), ":")
    return concat(left(address, lit(1)), substr(randomized, lit(2)))


def _generate_iban(iban: Column) -> Column:
    """Generate an IBAN with the same country code and valid mod-97 check digits."""
    country = left(iban, lit(2))
    account = upper(_randomize_characters(substr(iban, lit(5))))

    def update_remainder(acc: Column, character: Column) -> Column:
        return concat(acc.cast("string"), conv(character, 36, 10)).cast("int") % 97

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_remainder
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_card_number(card_number: Column) -> Column:
    """Generate a card number with the same first digit, which identifies the network, and a valid Luhn check digit."""
    payload = concat(
        left(card_number, lit(1)), _randomize_characters(substr(card_number, lit(3)))
    )

    def luhn_value(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    luhn_sum = aggregate(
        transform(split(reverse(payload), ""), luhn_value),
        lit(0),
        lambda acc, x: acc + x,
    )
    return concat(payload, pmod(-luhn_sum, lit(10)).cast("string"))


def _generate_name(kind: Column, name: Column, attempt: int) -> Column:
    """Generate a pronounceable name of about the original length, adding a syllable after every second collision."""
    positions = sequence(
        lit(1), greatest(lit(2), (length(name) / 2).cast("int") - 1) + attempt // 2
    )

    def build_name(consonants: str, vowels: str, suffixes: dict[str, str]) -> Column:
        syllables = transform(
            positions,
            lambda position: concat(
                _random_letter(consonants, position), _random_letter(vowels, -position)
            ),
        )
        return concat(array_join(syllables, ""), _literal_map(suffixes.items())[kind])

    return when(
        name.rlike(_CYRILLIC_PATTERN), build_name(*_CYRILLIC_NAME_PARTS)
    ).otherwise(build_name(*_LATIN_NAME_PARTS))


def _format_like_mention(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format the surrogate to match the mention's separators, country code, case and gender."""
    digits = entities.extract_digits(mention)
    new_digits = concat(left(digits, length(digits) - length("entity")), surrogate)

    def match_case(original: Column, replacement: Column) -> Column:
        return when(original != lower(original), upper(replacement)).otherwise(
            replacement
        )

    hextets = split(match_case(mention, surrogate), ":")
    feminine_suffix = when(
        (kind == "surname") & entities.is_feminine(mention), "а"
    ).otherwise("")
    return (
        when(kind.isin("given_name", "ip_address"), surrogate)
        .when(
            kind.isin(_SYNTHETIC_NAME_KINDS),
            concat(initcap(surrogate), feminine_suffix),
        )
        .when(
            kind == "email",
            array_join(
                zip_with(split(mention, ""), split(surrogate, ""), match_case), ""
            ),
        )
        .when(
            kind == "ipv6_address",
            _interleave(split(mention, entities.SIGNIFICANT_HEX_PATTERN), hextets),
        )
        .when(kind == "iban", _interleave(split(mention, r"\S"), split(surrogate, "")))
        .otherwise(_interleave(split(mention, r"\d"), split(new_digits, "")))
    )


def _interleave(segments: Column, replacements: Column) -> Column:
    return array_join(
        zip_with(
            segments,
            replacements,
            lambda segment, replacement: concat_ws("", segment, replacement),
        ),
        "",
    )
