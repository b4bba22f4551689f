"""Test that pseudonymisation preserves format, validity and equality. All PII is synthetic."""

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import array, col, floor, lit

from ledeline.llm.feistel import permute, place
from ledeline.llm.pseudonyms import pseudonymise, depseudonymise
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_df,
    numbered,
    passes_luhn,
    with_duplicate_and_null_ids,
    with_conflicting_columns,
)

PII_TYPE_BY_VALUE = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "5500-0000-0000-0004": "card",
    "3782 822463 10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "GB82WEST12345698765432": "iban",
    "DE89370400440532013000": "iban",
    "078-05-1120": "social_security",
    "001-01-0001": "social_security",
    "+1 (274) 555-9629": "phone",
    "274-555-9629": "phone",
    "+12745559629": "phone",
    "+44 20 7946 0958": "phone",
    "+442079460958": "phone",
    "192.0.2.44": "ip_address",
    "1980-03-05": "date",
    "05.03.1980": "date",
    "03/05/1980": "date",
    "25/12/1999": "date",
    "jo.81@mail7.example.com": "email",
    "JO.81@Mail7.example.com": "email",
}
VARIABLE_WIDTH_DATES = ["5 March 1980", "March 5, 1980", "3/5/1980", "5.3.1980"]
NON_PII_TEXTS = [
    "4111111111111112",
    "GB83 WEST 1234 5698 7654 32",
    "000-12-3456 and 666-12-3456 and 123-00-4567 and 900-12-3456",
    "123-555-9629",
    "192.0.2.256 and 1.2.3.4.5 and 01.02.03.04 and version 2.0.1",
    "2023-02-29, 2024-13-01, 1899-12-31 and 31 June 2020",
    "pi is not 3.4111111111111111, nor +3.14159265",
    "token=ab4111111111111111cd",
    "@handle, a@b and ٤١١١١١١١١١١١١١١١",
]
ADJACENT_PII_VALUES = [
    "+1 (274) 555-9629",
    "4111111111111111",
    "+44 20 7946 0958",
    "192.0.2.44",
]


@pytest.fixture(scope="module")
def changed(spark) -> dict:
    sentence = "Ünï (192.0.2.44), at 1980-03-05T09:30.\njo.81@mail7.example.com."
    texts = [
        *PII_TYPE_BY_VALUE,
        *VARIABLE_WIDTH_DATES,
        *NON_PII_TEXTS,
        " ".join(ADJACENT_PII_VALUES),
        sentence,
    ]
    rows = pseudonymise(create_df(spark, list(enumerate(texts))), "test key").collect()
    return {texts[row.doc_id]: row for row in rows}


def shape(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def symbols(text: str) -> str:
    return re.sub("[^0-9a-z]", "", text.lower())


@pytest.mark.parametrize("value", PII_TYPE_BY_VALUE)
def test_pii_is_replaced_with_valid_value_in_same_format(changed, value):
    pseudonym = changed[value].text
    pii_type = PII_TYPE_BY_VALUE[value]
    assert pseudonym != value and shape(pseudonym) == shape(value)
    assert changed[value].pseudonyms == [(pii_type, pseudonym)]
    if pii_type == "card":
        assert passes_luhn(pseudonym)
    elif pii_type == "iban":
        assert (
            int(
                "".join(str(int(s, 36)) for s in symbols(pseudonym[4:] + pseudonym[:4]))
            )
            % 97
            == 1
        )
    elif pii_type == "ip_address":
        assert str(ipaddress.ip_address(pseudonym)) == pseudonym


@pytest.mark.parametrize("text", NON_PII_TEXTS)
def test_non_pii_is_unchanged(changed, text):
    assert (changed[text].text, changed[text].pseudonyms) == (text, [])


def test_pseudonyms_are_consistent_across_formats(changed):
    for variants in [
        ("4111111111111111", "4111 1111 1111 1111"),
        ("GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432"),
        ("+1 (274) 555-9629", "274-555-9629", "+12745559629"),
        ("+44 20 7946 0958", "+442079460958"),
        ("jo.81@mail7.example.com", "JO.81@Mail7.example.com"),
    ]:
        assert len({symbols(changed[text].text)[-10:] for text in variants}) == 1
    formats = [
        "%Y-%m-%d",
        "%d.%m.%Y",
        "%m/%d/%Y",
        "%d %B %Y",
        "%B %d, %Y",
        "%m/%d/%Y",
        "%d.%m.%Y",
    ]
    date_strings = ["1980-03-05", "05.03.1980", "03/05/1980", *VARIABLE_WIDTH_DATES]
    assert (
        len(
            {
                datetime.strptime(changed[t].text, f)
                for t, f in zip(date_strings, formats)
            }
        )
        == 1
    )


def test_detects_adjacent_and_embedded_pii(changed):
    pseudonyms = {value: changed[value].text for value in PII_TYPE_BY_VALUE}
    assert changed[" ".join(ADJACENT_PII_VALUES)].text == " ".join(
        pseudonyms[value] for value in ADJACENT_PII_VALUES
    )
    template = "Ünï ({}), at {}T09:30.\n{}."
    values = ["192.0.2.44", "1980-03-05", list(PII_TYPE_BY_VALUE)[-2]]
    assert changed[template.format(*values)].text == template.format(
        *map(pseudonyms.get, values)
    )


def test_feistel_network_is_a_keyed_permutation(spark):
    number = col("id")
    digits = [place(number % 7 + 3, (3, 9)), place(floor(number / 7) % 10, (0, 9))]
    digit_array = array(*digits, place(floor(number / 70), (0, 1), (2, 12)))
    rows = (
        spark.range(910)
        .select(*(permute(digit_array, lit(key)) for key in "ab"))
        .collect()
    )
    domain = [[a, b, c] for a in range(3, 10) for b in range(10) for c in range(13)]
    assert sorted(row[0] for row in rows) == sorted(row[1] for row in rows) == domain
    assert sum(output_a == output_b for output_a, output_b in rows) < 10


def test_distinct_dates_in_long_text_do_not_collide(spark):
    days = [
        str(date(1900, 1, 1) + timedelta(days=n)) for n in [*range(0, 73049, 23), 73047]
    ]
    [row] = pseudonymise(
        create_df(spark, [(1, " then ".join(days))]), "test key"
    ).collect()
    pseudonyms = [date.fromisoformat(day) for day in row.text.split(" then ")]
    assert len(set(pseudonyms)) == len(days)
    assert all(1900 <= day.year <= 2099 for day in pseudonyms)


def test_preserves_edge_case_rows_and_extra_columns(spark):
    rows = with_duplicate_and_null_ids(
        numbered(
            [*EDGE_CASE_TEXTS, "1 " * 100_000, "a." * 100_000 + "@", "9" * 100_000]
        )
    )
    docs = with_conflicting_columns(create_df(spark, rows))
    result = pseudonymise(docs, "test key")
    assert sorted(result.columns) == sorted(docs.columns)
    assert to_multiset(result.select("doc_id", "text", "record")) == to_multiset(
        (*row, "record") for row in rows
    )


def test_detects_pii_next_to_words_and_numbers(spark):
    cases = [
        ("", "AT61 1904 3002 3457 3201", " BIC"),
        ("IBAN ", "AT611904300234573201", " 1500 EUR"),
        ("", "BE68 5390 0754 7034", " 25"),
        ("", "ES91 2100 0418 4502 0005 1332", " ONLY"),
        ("since 2024 ", "4111 1111 1111 1111", ""),
        ("", "4111 1111 1111 1111", " 2030"),
    ]
    texts = [text for parts in cases for text in (parts[1], "".join(parts))]
    rows = pseudonymise(create_df(spark, list(enumerate(texts))), "test key").collect()
    pseudonymised = {texts[row.doc_id]: row.text for row in rows}
    for prefix, value, suffix in cases:
        assert pseudonymised[value] != value
        assert (
            pseudonymised[prefix + value + suffix]
            == prefix + pseudonymised[value] + suffix
        )


def test_abbreviated_month_and_dashed_dates_get_consistent_pseudonyms(spark):
    formats = ["%Y-%m-%d", "%d-%m-%Y", "%m-%d-%Y", "%d %b %Y", "%b %d, %Y"]
    day = datetime(1999, 12, 25)
    docs = create_df(spark, list(enumerate(map(day.strftime, formats))))
    rows = pseudonymise(docs, "test key").collect()
    pseudonyms = {datetime.strptime(row.text, formats[row.doc_id]) for row in rows}
    assert len(pseudonyms) == 1 and day not in pseudonyms


def test_depseudonymise_restores_values_only_with_correct_key(spark, changed):
    texts = [text for text in changed if text not in VARIABLE_WIDTH_DATES]
    pseudonymised = create_df(
        spark, [*enumerate(changed[text].text for text in texts), (None, None)]
    )
    restored = depseudonymise(pseudonymised, "test key")
    assert to_multiset(restored["doc_id", "text"]) == to_multiset(
        [*enumerate(texts), (None, None)]
    )
    assert not PII_TYPE_BY_VALUE.keys() & {
        row.text for row in depseudonymise(pseudonymised, "another key").collect()
    }


def test_date_round_trip_preserves_day_month_order(spark):
    days = [date(1900, 1, 1) + timedelta(days=n) for n in range(0, 73049, 97)]
    formats = ["%d/%m/%Y", "%m/%d/%Y", "%d-%m-%Y", "%m-%d-%Y"]
    rows = list(enumerate(day.strftime(fmt) for day in days for fmt in formats))
    pseudonymised = pseudonymise(create_df(spark, rows), "test key")
    assert to_multiset(
        depseudonymise(pseudonymised, "test key")["doc_id", "text"]
    ) == to_multiset(rows)
