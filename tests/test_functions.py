"""Test column expressions on edge-case text. All inputs, including malformed ones, are synthetic."""

import re
from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.sql.functions import col, lit, size

from ledeline.functions.digests import extract_reply_text
from ledeline.functions.english import LONG_STOP_WORDS, SHORT_STOP_WORDS
from ledeline.functions.feed_xml import extract_entry_elements, is_well_formed
from ledeline.functions.json_lines import LINE_SCHEMA, parse_single_object
from ledeline.functions.text import WHITE_SPACE, cap_words, ngrams, strip, tokens
from ledeline.functions.times import format_iso8601, parse_feed_time, parse_iso
from tests.compare import assert_rows_equal
from tests.tables import timestamp_at, create_df


@pytest.fixture
def check(spark):
    def check_cases(expression, cases: dict) -> None:
        input_df = create_df(spark, zip(cases), "text string")
        assert_rows_equal(
            input_df.select("text", expression(col("text"))), cases.items()
        )

    return check_cases


def generate_random_texts(alphabet: str, length_limit: int) -> list[str]:
    rng = Random(11)
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(length_limit)))
        for _ in range(500)
    ]


def test_tokens_are_runs_of_ascii_letters_after_lowercasing(check):
    texts = generate_random_texts("abcXYZabcİKßé_'1 \n😀", 30)
    cases = {text: re.findall("[a-z]{3,}", text.lower()) for text in texts}
    check(
        tokens,
        cases | {None: None, "Don't café U.S. iPhone15": ["don", "caf", "iphone"]},
    )


def test_strip_removes_all_unicode_whitespace(check):
    check(
        strip,
        {
            text: text.strip()
            for text in generate_random_texts(WHITE_SPACE + "a😀​" * 4, 8)
        },
    )


def test_ngrams_require_at_least_n_words(check):
    cases = {
        "": [],
        "aaa bbb": [],
        "aaa bbb ccc ddd": ["aaa bbb ccc", "bbb ccc ddd"],
        None: None,
    }
    check(lambda text: ngrams(tokens(text), 3), cases)


def test_cap_words_truncates_only_long_texts_and_is_idempotent(check):
    cases = {
        None: None,
        " 　": "",
        " a \n b  c, ": "a \n b  c,",
        "a\xa0b\tc;,. d": "a b c.",
        "a b c! d": "a b c!.",
        "a b ... d": "a b .",
    }
    check(lambda text: cap_words(text, 3), cases)
    check(lambda text: cap_words(cap_words(text, 3), 3), cases)


def test_parse_iso_preserves_microseconds_and_defaults_to_utc(check):
    invalid = [
        "",
        "1741132800",
        "2025",
        "2025-3-5",
        "2025-02-30",
        "2025-03-05T24:30:00Z",
        "now",
    ]
    cases = {
        "2025-03-05": timestamp_at(),
        "2025-03-05T09:30": timestamp_at(hours=9.5),
        "2025-03-05T09:30+05:30": timestamp_at(hours=4),
        "2025-03-09T02:30:00": timestamp_at(days=4, hours=2.5),
        "2025-03-05T00:00:00.1234567-0400": timestamp_at(hours=4, microseconds=123_456),
    }
    check(parse_iso, cases | dict.fromkeys(invalid))


def test_parse_feed_time_uses_fixed_offsets_and_truncates_to_seconds(check):
    invalid = [
        "31 Feb 2025 09:30 GMT",
        "5 Mar 2025 09:30 XYZ",
        "5 Mar 2025 09:30",
        "n/a",
        None,
    ]
    cases = {
        "Mon, 10 Mar 2025 09:30:00 EST": timestamp_at(days=5, hours=14.5),
        "　wed, 5 mar 25 00:00 PDT\n": timestamp_at(hours=7),
        "Fri, 05 Mar 99 09:30:00 GMT": datetime(1999, 3, 5, 9, 30, tzinfo=UTC),
        "1 Jan 50 00:55 GMT": datetime(1950, 1, 1, 0, 55, tzinfo=UTC),
        "1 Jan 49 00:00 GMT": datetime(2049, 1, 1, tzinfo=UTC),
        "05 Mar 2025 05:30:01 +0530": timestamp_at(seconds=1),
        " 2025-03-05T00:00:00.999Z": timestamp_at(),
        "1969-12-31T23:59:59.5Z": datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    }
    check(parse_feed_time, cases | dict.fromkeys(invalid))


def test_iso8601_timestamps_round_trip(check):
    timestamps = [
        timestamp_at(),
        timestamp_at(microseconds=1),
        timestamp_at(days=-30_000, microseconds=120_000),
        timestamp_at(days=2_000_000),
    ]
    check(
        lambda text: format_iso8601(parse_iso(text)),
        {t.isoformat(): t.isoformat() for t in timestamps},
    )


def test_parse_single_object_requires_exactly_one_complete_object(check):
    invalid = [
        "",
        "null",
        "5",
        "[{}]",
        "{},{}",
        "{} x",
        "{}]",
        "{},null]",
        "{'title': 'a'}",
        '{"a"',
    ]
    cases = {
        "{}": [None],
        '{"title": "a", "title": "\\u00e9"}': ["é"],
        '{"title": 5}': ["5"],
        '{"title": {"x":[1]}}': ['{"x":[1]}'],
        '{"title": "},null]"}': ["},null]"],
    }
    check(
        lambda text: parse_single_object(text, LINE_SCHEMA)["title"],
        cases | dict.fromkeys(invalid, []),
    )


def test_extract_reply_text_handles_both_response_formats(check):
    invalid = dict.fromkeys([None, "", "[]", '{"content": [{"te'])
    blocks = {
        '{"content": [{"text": "a"}, {}, {"text": "b c"}]}': "ab c",
        '{"error": 1}': "",
    }
    check(lambda text: extract_reply_text(text, lit("blocks")), blocks | invalid)
    choices = {
        '{"choices": [{"message": {"content": "a"}}, {"message": {"content": "b"}}]}': "a",
        '{"choices": [{"message": {"content": 5}}]}': None,
        '{"choices": []}': None,
    }
    check(lambda text: extract_reply_text(text, lit("choices")), choices | invalid)


def test_extracts_entries_from_large_and_malformed_documents(check):
    cases = {
        f"<rss><item>{'<p>x</p>' * 50_000}</item></rss>": 1,
        f"<feed>{'<entry><title>a</title></entry>' * 20_000}<entry>": 20_000,
        f"<rss>{'<item>' * 20_000}": 0,
        "﻿<?xml version='1.0'?><!-- c --><rdf:RDF><item a='1'/><items></items></rdf:RDF>": 1,
        "<html><item></item></html>": 0,
        None: 0,
    }
    check(lambda text: size(extract_entry_elements(text)), cases)


def test_is_well_formed_validates_entire_document(check):
    well_formed = ["<rss><a/></rss>", "﻿<feed></feed>\n<!-- end -->\n"]
    malformed = [
        "<rss><a></rss>",
        "<rss>&</rss>",
        "<rss></rss>x",
        "<rss></rs",
        "<rss>&nbsp;</rss>",
    ]
    check(
        is_well_formed,
        dict.fromkeys(well_formed, True) | dict.fromkeys(malformed, False),
    )


def test_long_stop_word_list_is_superset_of_short_list():
    assert SHORT_STOP_WORDS < LONG_STOP_WORDS
    assert (len(SHORT_STOP_WORDS), len(LONG_STOP_WORDS)) == (84, 94)
