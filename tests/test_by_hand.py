"""Test analytics queries on small boundary cases against hand-computed results."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from ledeline.plans.catalog import QUERIES
from tests.compare import assert_rows_equal
from tests.tables import timestamp_at, headline, write_tables

DAY_1, DAY_2 = date(2025, 3, 5), date(2025, 3, 6)
JUST_OVER_6_HOURS = timestamp_at(hours=12, microseconds=1)


def make_landed_headline(
    title: str, source: str = "alpha", url: str = "u", **offset: float
) -> tuple:
    return headline(title, source, url, landed_at=timestamp_at(**offset))


def make_headline_burst(word: str, size: int, hour: int) -> list[tuple]:
    return [make_landed_headline(f"{word} {hour} {n}", hours=hour) for n in range(size)]


# The third batch's watermark is minute 3: the window ending then is dropped and the next is kept.
LATE_ARRIVAL_ROWS = [
    headline(
        title, ts=timestamp_at(minutes=minute), landed_at=timestamp_at(hours=batch)
    )
    for title, minute, batch in [("a", 5, 1), ("b", 0, 2), ("c", 2.9, 3), ("d", 3, 3)]
]
TWO_SOURCE_ROWS = [
    make_landed_headline("storm flood"),
    make_landed_headline("storm"),
    make_landed_headline("storm", "beta"),
]

# Query name -> (input rows, result filter, expected rows).
CASES = {
    "trending_words": (
        [
            *make_headline_burst("storm", 1, 0),
            *make_headline_burst("storm", 2, 1),
            *make_headline_burst("storm", 3, 25),
        ],
        "true",
        [(timestamp_at(hours=25), "storm", 3, 2, 72 / 26, 1)],
    ),
    "keyword_movers": (
        [
            make_landed_headline("storm flood", hours=23.9),
            make_landed_headline("storm", hours=24),
        ],
        "day = DATE '2025-03-06'",
        [(DAY_2, "storm", 1, 2, 1), (DAY_2, "flood", None, 1, 0)],
    ),
    "word_lifecycle": (
        [
            make_landed_headline("storm", "beta"),
            make_landed_headline("storm storm"),
            *make_headline_burst("storm", 2, 3),
        ],
        "true",
        [
            (
                "storm",
                4,
                timestamp_at(),
                timestamp_at(hours=3),
                "alpha",
                2,
                timestamp_at(),
                2,
            )
        ],
    ),
    "top_phrases": (
        [make_landed_headline("red the sea red sea")],
        "phrase_length = 2",
        [(DAY_1, 2, "red sea", 1, 1), (DAY_1, 2, "sea red", 1, 2)],
    ),
    "distinct_top_words": (
        [make_landed_headline("zoo zoo")] * 2
        + [make_landed_headline("ant"), make_landed_headline("zoo", None)],
        "true",
        [("ant", 1, 1, 1), ("zoo", 1, 5, 2)],
    ),
    "stop_word_candidates": (
        [*TWO_SOURCE_ROWS, make_landed_headline("flood", hours=1)],
        "true",
        [("storm", 2, 1, 2, 2 / 3), ("flood", 2, 2, 1, 2 / 3)],
    ),
    "volume_spikes": (
        [
            *make_headline_burst("calm", 1, 0),
            *make_headline_burst("storm", 5, 24),
            *make_headline_burst("flood", 4, 49),
        ],
        "headline_count > 0",
        [
            ("alpha", timestamp_at(), 1, None, None, False),
            ("alpha", timestamp_at(hours=24), 5, 1 / 24, math.sqrt(23) / 24, True),
            ("alpha", timestamp_at(hours=49), 4, 0.0, 0.0, False),
        ],
    ),
    "source_keywords": (
        TWO_SOURCE_ROWS,
        "true",
        [("alpha", "flood", 1, math.log(2), 1)],
    ),
    "source_similarity": (
        TWO_SOURCE_ROWS,
        "true",
        [("alpha", "beta", 1, 2 / math.sqrt(5))],
    ),
    "keyword_coverage": (
        TWO_SOURCE_ROWS,
        "true",
        [(DAY_1, "storm", "beta", 1, 1, 1.0), (DAY_1, "flood", "beta", 0, 1, 0.0)],
    ),
    "shared_headlines": (
        [
            make_landed_headline("The STORM", "beta"),
            make_landed_headline("storm!"),
            make_landed_headline("storm", "gamma", hours=2),
        ],
        "true",
        [("storm", 3, "alpha", timestamp_at(), timestamp_at(hours=2))],
    ),
    "source_lead_lag": (
        [
            row
            for letter, lead_seconds in zip("abcdef", [-0.5, 0, 100, 101, 101, 900])
            for row in (
                make_landed_headline(letter * 3),
                make_landed_headline(letter * 3, "beta", seconds=lead_seconds),
            )
        ],
        "true",
        [("alpha", "beta", 6, 4, 1, 100.0)],
    ),
    "word_pairs": (
        [
            *make_headline_burst("red sea", 5, 0),
            *make_headline_burst("red sky", 4, 0),
            make_landed_headline("calm"),
        ],
        "true",
        [("red", "sea", 5, 5 * 10 / (9 * 5))],
    ),
    "keyword_rank": (
        [make_landed_headline("red sea red red"), make_landed_headline("alone")],
        "true",
        [("red", 2, 0.5), ("sea", 2, 0.5)],
    ),
    "storylines": (
        [
            make_landed_headline("red sea oil"),
            make_landed_headline("red sea oil 2", hours=6),
        ]
        + [headline("red sea oil 3", landed_at=JUST_OVER_6_HOURS)],
        "title != 'red sea oil'",
        [
            ("red sea oil 2", "red sea oil", timestamp_at(), 2),
            ("red sea oil 3", "red sea oil 3", JUST_OVER_6_HOURS, 1),
        ],
    ),
    "article_identity": (
        [
            make_landed_headline("t", url="z"),
            make_landed_headline("t", url="y", hours=23.9),
            make_landed_headline("t", url="x", hours=24),
        ],
        "true",
        [
            ("alpha", "z", "z", 2, 1),
            ("alpha", "y", "z", 2, 1),
            ("alpha", "x", "x", 1, 1),
        ],
    ),
    "late_row_audit": (LATE_ARRIVAL_ROWS, "true", [("alpha", 4, 1, 1)]),
    "lateness_tradeoff": (
        LATE_ARRIVAL_ROWS,
        "window_minutes = 1 AND delay_minutes <= 10",
        [(1, 2, 1, 1, 2, 1), (1, 10, 0, 0, 4, 0)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_query(query: str, data_dir: str):
        return (
            QUERIES[query](spark.newSession(), data_dir)
            .filter(CASES[query][1])
            .toArrow()
        )

    lookup_tables = {"feeds": [("beta", "b")], "stop_words": [("the", True)]}
    data_dirs = {
        query: write_tables(
            tmp_path_factory.mktemp(query), headlines=rows, **lookup_tables
        )
        for query, (rows, _, _) in CASES.items()
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(run_query, query, data_dir)
            for query, data_dir in data_dirs.items()
        }


@pytest.mark.parametrize("query", CASES)
def test_query_matches_hand_computed_result(results, query):
    assert_rows_equal(results[query].result(), CASES[query][2])
