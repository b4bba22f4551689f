"""Small edge-case input tables with nulls, duplicates, ties, hot keys and malformed text.

All headlines, feeds and API responses here are synthetic test data.
"""

import json
from datetime import UTC, datetime, timedelta
from itertools import product
from random import Random

from tests.tables import timestamp_at

SOURCES = [
    "alpha",
    "beta",
    "gamma",
    "delta",
    "Alpha",
    "alpha ",
    "épsilon",
    "￮",
    "😀",
    "",
]
STOP_WORDS = [
    ("the", True),
    ("and", True),
    ("of", True),
    ("while", False),
    ("It's", False),
]

_VOCABULARY = ["".join(parts) for parts in product("bdgkm", "aeiou", ["l", "rn", "st"])]
_EDGE_CASE_TITLES = [
    *[
        None,
        "",
        "   ",
        "\t",
        " ",
        "12 34",
        "the and of",
        "Bal bal BAL",
        "Isn't naïve ab_cde",
    ],
    *['say "bal" \\ dirn', "two\nlines", "bal gost", " padded bal ", "😀 kul", "￮ kul"],
    *(" ".join(_VOCABULARY[start:] + ["while"] * 200) for start in range(6)),
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1970, 1, 1, tzinfo=UTC),
    datetime(1969, 12, 31, 23, 59, 30, 5, UTC),
]
_DATE_STRINGS = [
    *[
        None,
        "",
        "n/a",
        "3 hours ago",
        "2025-13-01T00:00:00Z",
        "Wed, 37 Mar 2025 09:30:00 GMT",
    ],
    *[
        "2025-02-30",
        "2025-03-05",
        "2025-03-05T09:30:00",
        "  2025-03-05T09:30:00.987Z\n",
    ],
    *["2025-03-09T02:30:00", "2025-03-05T09:30:00-04:00", "5 Mar 2025 09:30 +0530"],
    *[
        "Mon, 10 Mar 2025 09:30:00 EST",
        "Wed, 05 Mar 2025 23:59:59 PDT",
        "1 Jan 1970 00:00 UT",
    ],
]

RSS = """<?xml version="1.0" encoding="UTF-8"?>
<rss version="2.0" xmlns:dc="urn:dc" xmlns:media="urn:media"><channel>
<title>The feed's own title</title><link>https://alpha.example/</link>
<!-- <item><title>Commented out</title></item> -->
<item><media:title>Caption</media:title><title> Bal &amp; dirn &#233;&#x1F600; </title>
<link>
 https://alpha.example/1?a=1&amp;b=2 </link><pubDate>Mon, 10 Mar 2025 09:30:00 EST</pubDate></item>
<item><title><![CDATA[Gost <b>kul</b> &amp; </item>]]></title>
<description><![CDATA[<item><title>Quoted</title></item>]]></description>
<pubDate>soon</pubDate><dc:date>2025-03-05T09:30:00.5+01:00</dc:date></item>
<item><title/><link></link></item><item/>
<item><media:title>Only a caption</media:title></item>
<item><title>007</title><link>null</link></item>
<item><title>&amp;lt;i&amp;gt; the <![CDATA[mel]]> &lt;b&gt;</title></item>
</channel></rss>
"""

ATOM = """<feed xmlns="urn:atom" xmlns:media="urn:media"><title>The feed's own title</title>
<link href="https://beta.example/"/>
<entry><title type="html">Kirn &lt;em&gt;most&lt;/em&gt;</title>
<link rel="self" href="https://beta.example/self"/><link rel="alternate" href=" https://b/1&amp; "/>
<link href="https://beta.example/second"/><published>2025-03-05</published></entry>
<entry xml:lang="en"><source><title>Origin</title></source><title>
Bal gost</title><link href="https://beta.example/2"/><updated>2025-03-05T09:30:00Z</updated></entry>
<entry><title>Dul</title><link rel="enclosure" href="https://beta.example/a.mp3"/></entry>
<entry><summary>No title</summary><published> </published></entry>
</feed>"""


def _make_headlines(rng: Random) -> list[tuple]:
    stories = [rng.sample(_VOCABULARY, 5) for _ in range(14)]
    rows = []
    # The third day has no rows, and many timestamps differ by exactly one of the jobs' thresholds.
    for day, hour, minute in product([0, 1, 3, 4, 5], [0, 1, 7, 14, 23], [0, 30, 59]):
        landed_at = timestamp_at(
            days=day, hours=hour, minutes=minute, microseconds=minute // 59
        )
        batch_id = 2**40 + (day * 24 + hour) * 60 + minute
        rows += [
            (
                batch_id,
                landed_at,
                "alpha",
                f"Hot {stories[hour % 2][0]}",
                "hot",
                timestamp_at(),
            )
        ] * 7
        for _ in range(12):
            story = rng.choice(stories[: 6 + 2 * day])
            title = " the ".join(story[rng.randrange(3) :] + rng.sample(_VOCABULARY, 1))
            title = rng.choice([title, title, title.upper(), " ".join(story)])
            ts = landed_at - timedelta(
                minutes=rng.choice([-3, -2, 0, 2, 3, 30, 61, 3000])
            )
            row = (
                batch_id,
                landed_at,
                rng.choice([*SOURCES[: 4 + 2 * day], None]),
                title if rng.random() < 0.8 else rng.choice(_EDGE_CASE_TITLES),
                rng.choice([None, "", " ", *(f"u{n}" for n in range(12))]),
                ts if rng.random() < 0.9 else rng.choice(_EDGE_CASE_TIMESTAMPS),
            )
            rows += [row] * rng.choice([1, 1, 1, 2])
        rows.append((batch_id, landed_at, None, None, None, None))
    rows.append((2**40, timestamp_at(), "gone", "Last words", "u0", timestamp_at()))
    rng.shuffle(rows)
    return rows


def _make_feed_entries(rng: Random) -> list[tuple]:
    links = [None, "", "　", "u1", " u1\t", "U1", "u2", "u3", "u4"]
    rows = [
        (
            fetch_id,
            entry_no,
            SOURCES[fetch_id % 5 % 3],
            timestamp_at(hours=fetch_id * 7 % 11, microseconds=fetch_id % 2 * 1_000),
            *map(rng.choice, [_EDGE_CASE_TITLES, links, _DATE_STRINGS, _DATE_STRINGS]),
        )
        for fetch_id in range(90)
        for entry_no in range(1, rng.randint(2, 7))
    ]
    return rows + rows[::5]


def _make_feed_polls(rng: Random) -> list[tuple]:
    payloads = [feed[:end] for feed in (RSS, ATOM) for end in range(len(feed) + 1)]
    payloads += [
        None,
        "<html><body>Gone<br></body>",
        "<rss><channel/></rss>",
        RSS,
        ATOM,
    ] * 40
    rng.shuffle(payloads)
    return [
        (
            poll_id,
            poll_id // 9,
            rng.choice(SOURCES[:6]),
            timestamp_at(minutes=poll_id // 9, microseconds=7),
            "timeout" if payload is None else None,
            payload,
        )
        for poll_id, payload in enumerate(payloads)
    ]


def _make_landing_files(rng: Random, headlines: list[tuple]) -> list[tuple]:
    def to_json_line(source, title, url, ts) -> str:
        record = {
            "source": source,
            "title": title,
            "url": url,
            "ts": ts and ts.isoformat(),
        }
        return json.dumps(record, ensure_ascii=rng.random() < 0.3)

    valid_lines = [to_json_line(*row[2:]) for row in headlines[:300]]
    malformed_lines = [
        "",
        "  ",
        "{}",
        "not json",
        '{"source": "alpha", "title": "cut',
        "17",
        "null",
    ]
    malformed_lines += [
        '{"title": 5, "extra": [1], "ts": "soon"}',
        ' {"ts": "2025-03-09T02:30:00"}\t',
    ]
    file_names = [
        "batch_0.json",
        "batch_1.json",
        "batch_.json",
        "batch_2.json.tmp",
        "BATCH_3.json",
    ]
    file_names += [
        ".batch_4.json",
        "_batch_5.json",
        "backfill_6.json",
        "batch_7.JSON",
        ".8.tmp",
    ]
    rows = []
    for file_id in range(150):
        lines = rng.choices(valid_lines, k=8) + rng.choices(malformed_lines, k=2)
        rng.shuffle(lines)
        text = rng.choice(["\n", "\n", "\r\n"]).join(lines) + rng.choice(["\n", ""])
        file_name = rng.choice(
            [*file_names, "batch_0.json", *[f"batch_{file_id}.json"] * 6]
        )
        written_at = timestamp_at(hours=rng.randrange(8) * 12)
        text = rng.choice([None, "", *[text] * 10])
        rows.append((file_id, rng.choice("aab"), file_name, written_at, text))
    return rows


def _make_texts() -> list[str | None]:
    long_texts = [
        " ".join(["bal"] * (size - 1) + ["end,;"]) + " tail" for size in (79, 80, 81)
    ]
    short_texts = [
        "bal barn bast",
        "- bal barn bast",
        "# Bal",
        "bal\nbarn bast",
        "bal barn bast 7",
    ]
    return [None, "", "  \n", "　a  b ", " ".join("é" * 90), *long_texts, *short_texts]


def _make_summary_calls(rng: Random) -> list[tuple]:
    valid_keywords = [
        {"word": word, "count": 99 - n} for n, word in enumerate(_VOCABULARY[:20])
    ]
    keywords_with_nulls = [None, {"word": None, "count": 1}, *valid_keywords[:2] * 5]
    responses = [
        None,
        "",
        "[]",
        "{}",
        '{"content": []}',
        '{"choices": []}',
        '{"content": [{"te',
    ]
    for text in _make_texts():
        blocks = [
            {"type": "image"},
            {"text": text and text[:2]},
            {"text": text and text[2:]},
        ]
        responses.append(
            json.dumps({"content": blocks, "choices": [{"message": {"content": text}}]})
        )
    cases = product(
        [None, [], valid_keywords, keywords_with_nulls, keywords_with_nulls[:2]],
        ["blocks", "choices", "x", None],
        responses,
    )
    return [
        (
            call_id,
            timestamp_at(),
            keywords,
            response_format,
            rng.choice([*[None] * 6, "http_429"]),
            response,
        )
        for call_id, (keywords, response_format, response) in enumerate(cases)
    ]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    headlines = _make_headlines(rng)
    return {
        "feeds": [
            (source, f"https://{source}.example") for source in [*SOURCES[1:], "silent"]
        ],
        "stop_words": STOP_WORDS,
        "headlines": headlines,
        "feed_entries": _make_feed_entries(rng),
        "feed_polls": _make_feed_polls(rng),
        "landing_files": _make_landing_files(rng, headlines),
        "summary_calls": _make_summary_calls(rng),
        "documents": list(enumerate(_make_texts())),
    }
