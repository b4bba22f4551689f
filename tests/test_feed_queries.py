"""The queries on feed documents agree with a plain, event-by-event reading of the XML."""

from collections import Counter, defaultdict
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from functools import cache
from itertools import groupby
from xml.parsers import expat

import pytest

from tests.compare import assert_rows_equal
from tests.tables import read_table, stop_words, tokenize_title

pytestmark = pytest.mark.parametrize("data", ["odd", "sample", "empty"])

FIELDS_BY_ENTRY_PATH = {
    ("rss", "channel", "item"): ["title", "link", "pubDate", "dc:date"],
    ("feed", "entry"): ["title", "link", "published", "updated"],
}


@cache
def read_document(payload: str | None) -> tuple[list[tuple], bool]:
    """The entries (format, title, link, published, updated), and whether the XML is whole."""
    path, entries, children = [], [], []

    def start(name, attributes):
        if tuple(path) in FIELDS_BY_ENTRY_PATH:
            children.append((name, attributes, []))
        path.append(name)

    def text(characters):
        if tuple(path[:-1]) in FIELDS_BY_ENTRY_PATH:
            children[-1][2].append(characters)

    def value(field):
        for name, attributes, parts in children:
            if name == field and (field, path[0]) != ("link", "feed"):
                return "".join(parts).strip() or None
            if name == field and attributes.get("rel", "alternate") == "alternate":
                return attributes.get("href", "").strip() or None

    def end(name):
        if tuple(path) in FIELDS_BY_ENTRY_PATH:
            entries.append(
                (
                    "rss" if name == "item" else "atom",
                    *map(value, FIELDS_BY_ENTRY_PATH[tuple(path)]),
                )
            )
            children.clear()
        path.pop()

    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = start, end
    parser.CharacterDataHandler = text
    try:
        parser.Parse(payload or "", True)
    except expat.ExpatError:
        return entries, False
    return entries, True


def parse_timestamp(text: str | None) -> datetime | None:
    for parse in (datetime.fromisoformat, parsedate_to_datetime):
        try:
            time = parse(text or "")
        except ValueError:
            continue
        return time.replace(microsecond=0, tzinfo=time.tzinfo or UTC).astimezone(UTC)
    return None


def get_expected_landing_records(polls: list) -> list[tuple]:
    return [
        (
            poll.source,
            title,
            link or "",
            parse_timestamp(first) or parse_timestamp(second) or poll.fetched_at,
        )
        for poll in polls
        for _, title, link, first, second in read_document(poll.payload)[0]
        if title
    ]


@pytest.fixture
def polls(folders, data) -> list:
    return read_table(folders[data], "feed_polls")


@pytest.fixture
def registered(folders, data) -> set[str]:
    return {feed.source for feed in read_table(folders[data], "feeds")}


@pytest.mark.parametrize("query", ["feed_document_scan"])
def test_scan_finds_every_complete_entry(result_of, polls, query, data):
    expected = [
        (poll.poll_id, number, poll.source, *entry)
        for poll in polls
        for number, entry in enumerate(read_document(poll.payload)[0], 1)
    ]
    assert_rows_equal(result_of(query, data), expected)


@pytest.mark.parametrize("query", ["ingest_feeds"])
def test_ingest_lands_every_titled_entry(result_of, polls, query, data):
    assert_rows_equal(result_of(query, data), get_expected_landing_records(polls))


@pytest.mark.parametrize("query", ["feeds_to_report"])
def test_report_counts_the_landed_entries(
    result_of, folders, polls, registered, query, data
):
    records = get_expected_landing_records(polls)
    stop = stop_words(folders[data])
    sources = Counter(record[0] for record in records)
    words = Counter(
        word for record in records for word in tokenize_title(record[1], stop)
    )
    top = sorted(words, key=lambda word: (-words[word], word))[:15]
    digest = f"Leading keywords: {', '.join(top[:8])}." if top else "No keywords yet."
    known = registered | {poll.source for poll in polls}
    expected = [("source", source, sources[source], None) for source in known]
    expected += [("word", word, words[word], rank) for rank, word in enumerate(top, 1)]
    assert_rows_equal(
        result_of(query, data), [*expected, ("digest", digest, None, None)]
    )


@pytest.mark.parametrize("query", ["feed_health"])
def test_health_classes_every_poll(result_of, polls, registered, query, data):
    tallies = defaultdict(Counter)
    good_times = defaultdict(list)
    for poll in polls:
        entries, whole = read_document(poll.payload)
        if entries:
            tallies[poll.source]["whole" if whole else "partial"] += 1
            tallies[poll.source]["entries"] += len(entries)
            good_times[poll.source].append(poll.fetched_at)
        else:
            tallies[poll.source]["failed" if poll.payload is None else "empty"] += 1
    columns = ["failed", "empty", "partial", "whole", "entries"]
    expected = [
        (
            source,
            source in registered,
            *[tallies[source][column] for column in columns],
            max(good_times[source], default=None),
        )
        for source in registered | set(tallies)
    ]
    assert_rows_equal(result_of(query, data), expected)


@pytest.mark.parametrize("query", ["feed_outages"])
def test_outages_are_the_runs_of_dead_polls(result_of, polls, query, data):
    expected = []
    in_order = sorted(
        polls, key=lambda poll: (poll.source, poll.fetched_at, poll.poll_id)
    )
    for source, own in groupby(in_order, lambda poll: poll.source):
        runs = groupby(own, lambda poll: bool(read_document(poll.payload)[0]))
        runs = [(alive, list(run)) for alive, run in runs]
        recoveries = [run[0].fetched_at for _, run in runs[1:]] + [None]
        expected += [
            (run[0].poll_id, source, run[0].fetched_at, len(run), recovered_at)
            for (alive, run), recovered_at in zip(runs, recoveries)
            if not alive
        ]
    assert_rows_equal(result_of(query, data), expected)
