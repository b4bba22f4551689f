"""Storylines keep their identity as they drift, split, merge and fade. The titles are made up."""

from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations, count, product
from random import Random

import pytest

from ledeline.functions.times import DAY, HOUR
from ledeline.jobs.storyline_tracking import StorylineTracker
from ledeline.operators.words import StopList
from tests.compare import assert_rows_equal, collect_rows
from tests.faults import crash_at_commit
from tests.tables import (
    timestamp_at,
    create_df,
    headline,
    read_table,
    stop_words,
    tokenize_title,
)

# Per day: each story's words, its number of titles, and the storyline that it should belong to.
DAILY_WORD_GROUPS = [
    [
        ("coast flood storm wind gusts", 5, "coast"),
        ("bank rates", 4, "bank"),
        ("loans homes", 3, "homes"),
    ],
    [
        ("coast flood storm rescue boats", 5, "coast"),
        ("wind gusts farms", 3, "farms"),
        ("bank rates loans homes", 4, "bank"),
    ],
    [
        ("rescue boats return", 3, "coast"),
        ("cup final wind", 3, "cup"),
        ("last on bank rates", 1, "bank"),
        ("stray loans", 1, None),
    ],
]
START_DAY_BY_STORYLINE = {"coast": 0, "bank": 0, "homes": 0, "farms": 1, "cup": 2}
EXPECTED_EVENTS = [
    (0, "coast", "born", None),
    (0, "bank", "born", None),
    (0, "homes", "born", None),
    (1, "coast", "continued", None),
    (1, "farms", "split", "coast"),
    (1, "bank", "continued", None),
    (1, "homes", "merged", "bank"),
    (2, "coast", "continued", None),
    (2, "cup", "born", None),
    (2, "farms", "faded", None),
    (2, "bank", "faded", None),
]


def storyline_id(name: str | None) -> str | None:
    return (
        name and f"{timestamp_at(days=START_DAY_BY_STORYLINE[name]).isoformat()}/{name}"
    )


@pytest.mark.parametrize("in_steps", [False, True])
def test_planted_storylines_are_followed_however_the_input_is_cut(
    spark, tmp_path, in_steps
):
    numbers = count()
    titles = [
        (f"{words} {next(numbers)}", timestamp_at(days=day), storyline_id(name))
        for day, stories in enumerate(DAILY_WORD_GROUPS)
        for words, size, name in stories
        for _ in range(size)
    ]
    rows = [headline(title, landed_at=time) for title, time, _ in titles]
    headlines = create_df(spark, [*rows, *rows, headline(None)])
    tracker = StorylineTracker(spark, str(tmp_path), DAY)
    if in_steps:
        with crash_at_commit(4):
            tracker.advance(headlines, StopList())
        assert tracker.advance(headlines, StopList())
        assert max(
            row[1] for row in collect_rows(tracker.assignments.read())
        ) == timestamp_at(days=1)
    assert tracker.advance(headlines, StopList(), close_last=True)
    assert not tracker.advance(headlines, StopList(), close_last=True)

    assert_rows_equal(
        tracker.report().select("title", "first_at", "storyline_id"), titles
    )
    expected = [
        (timestamp_at(days=day), storyline_id(name), event, storyline_id(related))
        for day, name, event, related in EXPECTED_EVENTS
    ]
    assert_rows_equal(tracker.events.read().drop("keywords"), expected)


def test_drifting_stories_in_noise_reach_a_pairwise_f1_of_90_percent(spark, tmp_path):
    draw = Random(0)
    vocabulary = ["".join(word) for word in product("abcdefghij", repeat=3)]
    story_of, rows = {}, []
    for day, story, _ in product(range(3), range(8), range(25)):
        own = vocabulary[20 * story + 2 * day :][:7]
        title = " ".join(draw.sample(own, 4) + draw.sample(vocabulary, 3))
        story_of[title] = story
        rows.append(headline(title, landed_at=timestamp_at(days=day)))
    tracker = StorylineTracker(spark, str(tmp_path), DAY)
    tracker.advance(create_df(spark, rows), StopList(), close_last=True)
    for column, since in ("storyline_id", timestamp_at()), (
        "on_arrival",
        timestamp_at(days=1),
    ):
        assigned = collect_rows(tracker.report().select("title", "first_at", column))
        labels = [
            (story_of[title], to or title)
            for title, time, to in assigned
            if time >= since
        ]
        both, planted, found = (
            sum(n * (n - 1) for n in Counter(keys).values())
            for keys in (labels, *zip(*labels))
        )
        assert 2 * both / (planted + found) >= 0.9


def test_a_title_is_assigned_on_arrival_by_what_had_landed_before(spark, tmp_path):
    rows = [
        headline(f"coast flood storm {n}", landed_at=timestamp_at()) for n in range(3)
    ]
    tracker = StorylineTracker(spark, str(tmp_path), DAY)
    coast = storyline_id("coast")

    def land(*titles: str, close_last: bool = False) -> dict:
        rows.extend(headline(title, landed_at=timestamp_at(days=1)) for title in titles)
        assert tracker.advance(create_df(spark, rows), StopList(), close_last)
        report = collect_rows(
            tracker.report().select("title", "on_arrival", "storyline_id")
        )
        return {title: tuple(storylines) for title, *storylines in report}

    assert land("storm hits coast")["storm hits coast"] == (coast, None)
    at_the_same_instant = land("flood after storm", "cup final 1")
    assert at_the_same_instant["flood after storm"] == (coast, None)
    assert not tracker.advance(create_df(spark, rows), StopList())
    closed = land("cup final 2", "cup final 3", close_last=True)
    assert closed["storm hits coast"] == (coast, coast)
    assert closed["cup final 1"] == (None, f"{timestamp_at(days=1).isoformat()}/cup")


def find_word_groups(word_sets: list[set[str]]) -> list[Counter]:
    """The connected groups of words that mostly occur together, with their counts."""
    counts = Counter(word for words in word_sets for word in words)
    pairs = Counter(
        pair for words in word_sets for pair in combinations(sorted(words), 2)
    )
    groups: list[set[str]] = []
    for (a, b), both in pairs.items():
        if both >= 3 and 4 * both >= counts[a] + counts[b] - both:
            joined = {a, b}.union(*[group for group in groups if group & {a, b}])
            groups = [group for group in groups if not group & joined] + [joined]
    return [Counter({word: counts[word] for word in group}) for group in groups]


def find_best_match(group: Counter, others: dict[str, Counter]) -> str | None:
    common = {
        name: group & other for name, other in others.items() if len(group & other) >= 2
    }
    return min(
        common,
        key=lambda name: (-common[name].total(), min(common[name])),
        default=None,
    )


def assign_storyline_ids(
    hour: datetime, groups: list[Counter], before: dict
) -> dict[str, Counter]:
    """The groups by storyline id, given those of the hour before."""
    new = {
        f"{hour.isoformat()}/{max(sorted(group), key=group.get)}": group
        for group in groups
    }
    heirs = {}
    for old, group in before.items():
        if (name := find_best_match(group, new)) and find_best_match(
            new[name], before
        ) == old:
            heirs[name] = old
    return {heirs.get(name, name): group for name, group in new.items()}


def find_best_storyline(words: set[str], now: dict, before: dict) -> str | None:
    bids = []
    for name in now.keys() | before.keys():
        current = now.get(name, Counter())
        shared = words & {*current, *before.get(name, ())}
        if len(shared) >= 2:
            bids.append((-len(shared), -sum(current[word] for word in shared), name))
    return min(bids)[-1] if bids else None


@pytest.mark.parametrize("query", ["storyline_tracking"])
@pytest.mark.parametrize("data", ["odd", "sample", "empty"])
def test_tracking_agrees_with_a_plain_hour_by_hour_version(
    result_of, folders, query, data
):
    stop = stop_words(folders[data])
    hours = defaultdict(dict)
    for row in sorted(
        read_table(folders[data], "headlines"), key=lambda row: row.landed_at
    ):
        if row.title is not None:
            hour = row.landed_at.replace(minute=0, second=0, microsecond=0)
            hours[hour].setdefault(
                row.title, (row.landed_at, set(tokenize_title(row.title, stop)))
            )
    storylines, expected = defaultdict(dict), {}
    for hour, titles in hours.items():
        before = storylines[hour - HOUR]
        groups = find_word_groups([words for _, words in titles.values()])
        now = storylines[hour] = assign_storyline_ids(hour, groups, before)
        for title, (first_at, words) in titles.items():
            joined = find_best_storyline(words, before, {}), find_best_storyline(
                words, now, before
            )
            expected.setdefault(title, (title, first_at, *joined))
    result = result_of(query, data).select(
        ["title", "first_at", "on_arrival", "storyline_id"]
    )
    assert_rows_equal(result, expected.values())
