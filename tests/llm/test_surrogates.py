"""Test that PII surrogates preserve type, format, gender, script, uniqueness and coreference. All PII is fictitious."""

import ipaddress
import re

import pytest
import regex

from tests.llm.support import (
    assert_native_plan,
    collect_by_id,
    make_documents_df,
    collect_ids_and_texts,
    make_documents_from_texts,
    generate_text,
    read_texts,
)
from tillage.llm.names import GIVEN_NAMES
from tillage.llm.queries import surrogate_texts
from tillage.llm.surrogates import replace_personal_data

KEY = "made up for the test"
TEXTS = {
    "email": "Write to jo.ann42@mail.test.org, JO.ANN42@MAIL.TEST.ORG or иван@почта.рф.",
    "phone": "😀 Call +1 (415) 555-0199, that is 415.555.0199, or +44 20 7946 0958.",
    "card": "Paid by 4111 1111 1111 1111 (4111111111111111), id 078-05-1120.",
    "address": "From 10.200.3.44 and 2001:db8::ff00:42.",
    "people": "Mary Smith met Dr. John Smith-Jones. Later Ms. Smith, or MARY SMITH, left; John stayed.",
    "cyrillic": "Анна Иванова и Сергей Иванов.",
    "greek": "Ο Νίκος Παπαδόπουλος.",
    "again": "Mary Smith again: 415-555-0199",
    "clean": "Version 1.2.3.4.5 of 2024-01-15 at 10:30:45 cost 1,234.56; pi is 3.1415926535897932. Smith and Mary.",
}


@pytest.fixture(scope="module")
def replaced(spark):
    result_df = replace_personal_data(
        make_documents_from_texts(spark, TEXTS.values()), KEY
    )
    assert_native_plan(result_df)
    return {
        list(TEXTS)[doc_id]: row for doc_id, row in collect_by_id(result_df).items()
    }


def values(row):
    return [row.text[span.start : span.start + span.length] for span in row.surrogates]


def mask_surrogates(row):
    text = row.text
    for span in reversed(row.surrogates):
        text = f"{text[: span.start]}<{span.kind}>{text[span.start + span.length :]}"
    return text


def test_replaces_only_pii_entities(replaced):
    assert mask_surrogates(replaced["email"]) == "Write to <email>, <email> or <email>."
    assert (
        mask_surrogates(replaced["phone"])
        == "😀 Call <phone>, that is <phone>, or <phone>."
    )
    assert (
        mask_surrogates(replaced["card"])
        == "Paid by <card> (<card>), id <social_security>."
    )
    assert mask_surrogates(replaced["address"]) == "From <ipv4> and <ipv6>."
    assert tuple(replaced["clean"])[1:] == (TEXTS["clean"], [])
    assert not any(
        value in TEXTS[name] for name, row in replaced.items() for value in values(row)
    )


def test_email_and_ip_surrogates_preserve_format_case_and_script(replaced):
    lowercase_email, uppercase_email, cyrillic_email = values(replaced["email"])
    assert (
        re.fullmatch(
            r"[a-z]{2}\.[a-z]{3}\d\d@[a-z]{4}\.example\.(com|net|org)", lowercase_email
        )
        and uppercase_email == lowercase_email.upper()
    )
    assert regex.match(r"\p{Cyrillic}{4}@\p{Cyrillic}{5}\.example", cyrillic_email)
    ipv4, ipv6 = values(replaced["address"])
    assert re.fullmatch(r"\d\d\.\d{3}\.\d\.\d\d", ipv4)
    assert [ipaddress.ip_address(value).version for value in (ipv4, ipv6)] == [4, 6]


def test_phone_and_card_surrogates_are_consistent_across_formats(replaced):
    full_phone, dotted_phone, uk_phone = values(replaced["phone"])
    area, exchange, line = re.fullmatch(
        r"\+1 \((\d{3})\) (\d{3})-(\d{4})", full_phone
    ).groups()
    assert (
        dotted_phone == f"{area}.{exchange}.{line}"
        and values(replaced["again"])[2] == f"{area}-{exchange}-{line}"
    )
    assert re.fullmatch(r"\+44 \d\d \d{4} \d{4}", uk_phone)
    spaced_card, card_digits, _ = values(replaced["card"])
    assert (
        re.fullmatch(r"4\d{3}( \d{4}){3}", spaced_card)
        and spaced_card.replace(" ", "") == card_digits
    )
    assert (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(card_digits))
        )
        % 10
        == 0
    )


def test_name_surrogates_preserve_gender_script_and_coreference(replaced):
    (
        mary,
        smith,
        john,
        smith_jones,
        titled_smith,
        upper_mary,
        upper_smith,
        standalone_john,
    ) = values(replaced["people"])
    assert (
        mary in GIVEN_NAMES["Latin", "female"] and john in GIVEN_NAMES["Latin", "male"]
    )
    assert (titled_smith, upper_mary, upper_smith, standalone_john) == (
        smith,
        mary.upper(),
        smith.upper(),
        john,
    )
    assert smith_jones != smith and values(replaced["again"])[:2] == [mary, smith]
    anna, female_surname, sergei, male_surname = values(replaced["cyrillic"])
    assert (
        anna in GIVEN_NAMES["Cyrillic", "female"]
        and sergei in GIVEN_NAMES["Cyrillic", "male"]
    )
    assert (
        regex.fullmatch(r"\p{Cyrillic}+ов", male_surname)
        and female_surname == male_surname + "а"
    )
    given_name, surname = values(replaced["greek"])
    assert given_name in GIVEN_NAMES["Greek", "male"] and regex.fullmatch(
        r"\p{Greek}+ος", surname
    )


def test_surrogates_depend_on_key_but_not_partitioning(spark, replaced):
    docs_df = make_documents_from_texts(spark, [TEXTS["again"]]).repartition(3)
    same_key_text, other_key_text = (
        replace_personal_data(docs_df, key).first().text for key in (KEY, "another key")
    )
    assert same_key_text == replaced["again"].text != other_key_text


def test_resolves_collisions_in_small_value_space(spark):
    originals = [
        f"{a}.{b}.{c}.{d}"
        for a in (1, 2)
        for b in range(1, 10)
        for c in range(1, 10)
        for d in range(1, 10)
    ]
    surrogates = [
        row.text
        for row in replace_personal_data(
            make_documents_from_texts(spark, originals), KEY, max_attempts=3
        ).collect()
    ]
    assert len(set(surrogates)) == len(originals) and not set(surrogates) & set(
        originals
    )
    fallback_tags = [
        text for text in surrogates if re.fullmatch(r"\[ipv4:[0-9a-f]{24}\]", text)
    ]
    assert 0 < len(fallback_tags) < len(originals) / 10
    assert all(
        re.fullmatch(r"\d\.\d\.\d\.\d", text)
        for text in set(surrogates) - set(fallback_tags)
    )


def test_handles_nulls_duplicates_and_long_texts(spark):
    long_text = generate_text(1, 100_000)
    long_word = "a" * 200_000
    rows = [
        (1, None),
        (2, ""),
        (None, "8.8.8.8"),
        (4, "8.8.8.8"),
        (4, "8.8.8.8"),
        (4, long_word),
        (5, f"{long_text} 8.8.8.8"),
    ]
    result = collect_ids_and_texts(
        replace_personal_data(
            make_documents_df(spark, [*rows, (6, "8.8.8.8 " * 3000)]), KEY
        )
    )
    surrogate = dict(result)[None]
    assert surrogate != "8.8.8.8" and dict(result)[6] == f"{surrogate} " * 3000
    expected = [
        (doc_id, text and text.replace("8.8.8.8", surrogate)) for doc_id, text in rows
    ]
    assert [row for row in result if row[0] != 6] == sorted(expected, key=repr)
    assert replace_personal_data(make_documents_df(spark, []), KEY).collect() == []


def test_replaces_all_pii_in_corpus(spark, medium_dir):
    pii_pattern = re.compile(
        r"\w+\.\d+@mail\d\.example\.com|\d+(?:\.\d+){3}|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b"
    )
    rows = collect_by_id(surrogate_texts(spark, medium_dir))
    for doc_id, text in read_texts(medium_dir).items():
        matches = pii_pattern.findall(text.lower())
        assert rows[doc_id].n_entities == len(matches) and (
            matches or rows[doc_id].text == text
        )
        assert not any(value in rows[doc_id].text.lower() for value in matches)
