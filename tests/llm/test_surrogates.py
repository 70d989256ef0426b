"""Tests that PII surrogates preserve only entity type, format and coreference. All personal data is fictitious."""

import hmac
import re
from ipaddress import IPv6Address
from itertools import product

from pyspark.sql.functions import concat, lit

from martwright.llm import surrogates
from martwright.llm.entities import GIVEN_NAMES
from martwright.llm.surrogates import replace_entities
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, generate_prose
from tests.support import (
    fail_first_task_attempt,
    get_physical_plan,
    collect_sorted_rows,
)

KEY = b"made-up key"


def collect_replaced_texts(docs_df, key=KEY):
    return [
        text
        for _, text in collect_sorted_rows(
            replace_entities(docs_df, key).select("doc_id", "text")
        )
    ]


def shape(text):
    for pattern, placeholder in (
        ("[0-9]", "9"),
        ("[a-z]", "a"),
        ("[A-Z]", "A"),
        ("[а-я]", "я"),
    ):
        text = re.sub(pattern, placeholder, text)
    return text


def test_replacement_preserves_format_of_each_entity_type(numbered):
    mentions = {
        "Jo.Doe+1@mail.example.com": "email",
        "почта@пример.example": "email",
        "192.0.2.41": "ip_address",
        "4111 1111 1111 1111": "card",
        "5500000000000005": "card",
        "000-12-3456": "national_id",
        "+1 (202) 555-0143": "phone",
        "+49 30 5550 1234": "phone",
    }
    replaced_df = replace_entities(
        numbered(f"See {mention}." for mention in mentions), KEY
    )
    assert "Python" not in get_physical_plan(replaced_df)
    for (_, text, kinds), (mention, kind) in zip(
        collect_sorted_rows(replaced_df), mentions.items(), strict=True
    ):
        assert kinds == [kind] and mention not in text
        assert text.startswith("See ") and shape(text) == shape(f"See {mention}.")
        if kind == "card":
            digits = [int(digit) for digit in re.findall(r"\d", text)][::-1]
            assert (
                sum(digits[::2])
                + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
            ) % 10 == 0


def test_entity_variants_share_a_surrogate_that_is_deterministic_per_key(numbered):
    docs_df = numbered(
        ["+1 (202) 555-0143", "202.555.0143", "JO@EXAMPLE.COM", "jo@example.com"]
    )
    long_phone, short_phone, upper_email, lower_email = texts = collect_replaced_texts(
        docs_df
    )
    assert long_phone.startswith("+1 (") and re.sub(r"\D", "", long_phone)[
        1:
    ] == short_phone.replace(".", "")
    assert upper_email == lower_email.upper()
    assert (
        collect_replaced_texts(fail_first_task_attempt(docs_df.repartition(3))) == texts
    )
    assert not set(collect_replaced_texts(docs_df, b"another made-up key")) & set(texts)


def test_iban_surrogates_preserve_country_and_format_with_valid_check_digits(numbered):
    accounts = [
        "DE00 1234 5678 9012 3456 78",
        "DE00123456789012345678",
        "GB00 TEST 1234 5678 9012 34",
    ]
    replaced_rows = collect_sorted_rows(
        replace_entities(numbered(f"IBAN {account} EUR" for account in accounts), KEY)
    )
    spaced, compact, british = ibans = [
        text[5:-4].replace(" ", "") for _, text, _ in replaced_rows
    ]
    assert (
        spaced == compact and compact[4:] != accounts[1][4:] and "TEST" not in british
    )
    for (_, text, kinds), iban, account in zip(
        replaced_rows, ibans, accounts, strict=True
    ):
        assert (
            kinds == ["iban"]
            and shape(text) == shape(f"IBAN {account} EUR")
            and iban[:2] == account[:2]
        )
        assert (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
            == 1
        )


def test_equivalent_ipv6_notations_map_to_the_same_address(numbered):
    addresses = [
        "2001:db8::a0:1",
        "2001:0DB8:0000:0000:0000:0000:00A0:0001",
        "2001:db8:a0::1",
        "2001:db8::a0:2",
    ]
    texts = collect_replaced_texts(numbered(addresses))
    compressed, expanded, *others = map(IPv6Address, texts)
    assert (
        compressed == expanded
        and len({compressed, *others} - set(map(IPv6Address, addresses))) == 3
    )
    assert [len(text) for text in texts] == [
        len(address) for address in addresses
    ] and texts[1] == texts[1].upper()
    lookalikes = [
        "Face::add at 2024:10:30:15, ::1",
        "DE12 is no account, nor XX00123456789012345678",
    ]
    assert collect_replaced_texts(numbered(lookalikes)) == lookalikes


def test_name_surrogates_preserve_gender_script_and_coreference(numbered):
    texts = [
        "Anna Quibble met Mr. O'Dabble; Quibble and Peter Quibble left",
        "Иван Тестов и Ольга Тестова",
    ]
    latin_tokens, cyrillic_tokens = (
        re.findall(r"\w+", text) for text in collect_replaced_texts(numbered(texts))
    )
    (
        female_name,
        surname,
        _,
        title,
        other_surname,
        repeated_surname,
        _,
        male_name,
        male_surname,
        _,
    ) = latin_tokens
    assert (
        female_name in set(GIVEN_NAMES["female", "latin"]) - {"Anna"}
        and male_name in GIVEN_NAMES["male", "latin"]
    )
    assert (
        surname == repeated_surname == male_surname != "Quibble"
        and title == "Mr"
        and other_surname not in (surname, "Dabble")
    )
    male_name, surname, _, female_name, female_surname = cyrillic_tokens
    assert (
        male_name in GIVEN_NAMES["male", "cyrillic"]
        and female_name in GIVEN_NAMES["female", "cyrillic"]
    )
    assert (
        re.fullmatch("[А-Я][а-я]+ов", surname)
        and surname != "Тестов"
        and female_surname == surname + "а"
    )


def test_infers_unlisted_name_gender_from_title_and_maps_email_domains_consistently(
    numbered,
):
    texts = [
        "Mrs. Zelda Quibble, Herr Udo Quibble, Zelda",
        "a@example.com b@example.com",
    ]
    names, emails = collect_replaced_texts(numbered(texts))
    _, female_name, surname, _, male_name, male_surname, repeated_name = re.findall(
        r"\w+", names
    )
    assert (
        female_name == repeated_name != "Zelda"
        and female_name.endswith("na")
        and male_name.endswith("ld")
        and surname == male_surname
    )
    assert (
        len(set(emails.split())) == 2
        and len(set(re.findall(r"@\S+", emails)) - {"@example.com"}) == 1
    )


def test_surrogate_name_and_gender_are_consistent_across_titles(numbered):
    titles = ["Mrs.", "Dr.", "Frau Prof. Dr."]
    texts = [
        *(f"{title} Zelda Quibble" for title in titles),
        "Ms. Robin Dabble",
        "Herr Dr. Robin Dabble",
    ]
    *same_person_names, female_name, male_name = (
        text.split()[-2] for text in collect_replaced_texts(numbered(texts))
    )
    assert len(set(same_person_names)) == 1 and same_person_names[0].endswith("na")
    assert female_name.endswith("na") and male_name.endswith("ld")


def test_generated_first_name_does_not_collide_with_names_in_corpus(numbered):
    (replaced_text,) = collect_replaced_texts(numbered(["Mrs. Zelda Quibble"]))
    colliding_name = replaced_text.split()[1]
    texts = collect_replaced_texts(
        numbered(["Mrs. Zelda Quibble", f"Mrs. {colliding_name} Dabble"])
    )
    assert len({text.split()[1] for text in texts} - {"Zelda", colliding_name}) == 2


def test_surrogates_are_unique_in_a_dense_value_space(numbered):
    addresses = [".".join(octets) for octets in product("123", *["123456789"] * 3)]
    (text,) = collect_replaced_texts(numbered([" ".join(addresses)]))
    assert len(set(text.split()) - set(addresses)) == len(addresses)


def test_hmac_matches_standard_library(spark):
    for key in (KEY, KEY * 9):
        (digest,) = spark.range(1).select(surrogates._hmac(key, lit("é"))).first()
        assert digest == hmac.digest(key, "é".encode(), "sha256")


def test_text_without_entities_is_unchanged(numbered):
    texts = [
        generate_prose(1),
        "Public License, version 1.2.3.4.5 of 2024-01-05",
        "a1234567890123456 @home 999.1.1.1 Anna left",
    ]
    assert collect_replaced_texts(numbered(texts)) == texts


def test_handles_edge_case_rows_and_empty_input(awkward_docs, no_docs):
    assert collect_sorted_rows(
        replace_entities(awkward_docs, KEY).drop("entity_kinds")
    ) == collect_sorted_rows(awkward_docs)
    with_email_df = awkward_docs.withColumn(
        "text", concat("text", lit(" jo@example.com"))
    )
    for before, after in zip(
        collect_sorted_rows(with_email_df),
        collect_sorted_rows(replace_entities(with_email_df, KEY)),
        strict=True,
    ):
        assert after[0] == before[0] and list(after[5:-1]) == CONFLICTING_COLUMN_NAMES
        assert after[1] is None or (
            after[1][:-14] == before[1][:-14] and after[1] != before[1]
        )
    assert replace_entities(no_docs, KEY).count() == 0
