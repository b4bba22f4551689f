"""Recognising licences by the Dice coefficient of word bigrams, with built-in functions only.

The coefficient of two sets is twice their overlap over the sum of their sizes. It can reach ``t``
only if the smaller set has ``t / (2 - t)`` of the size of the larger, which rules out most
templates before any bigram is compared.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_repeat,
    arrays_overlap,
    coalesce,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from ledeline.functions.english import LONG_STOP_WORDS
from ledeline.llm.expressions import large_literal, let, map_adjacent_pairs
from ledeline.llm.licence_texts import SUBSUMED_BY, TEMPLATES

MIN_DICE = 0.8

_WORD = r"[\p{L}\p{N}]+"

# Spellings that mean the same in a licence.
_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "sublicence": "sublicense",
    "https": "http",
    "owner": "holder",
}

# A line that gives the year and the holder differs from copy to copy, up to its first full stop.
_COPYRIGHT = (
    r"(?m)^[^\p{L}\p{N}\n]*+(?:copyright|c\)|(?<=©)|(?<=© ))[ (c)©]*+\d{4}[^.\n]*+"
)

_BLANK_LINE = r"\n[^\p{L}\p{N}\n]*+\n"
_ANY_BREAK = r"[.!?]\s|\n"

# What separates paragraphs, lines, sentences within a line, and sentences that run over lines.
_BREAKS = (_BLANK_LINE, r"\n", _ANY_BREAK, rf"[.!?]\s|{_BLANK_LINE}")

_TEMPLATE = "struct<licence: string, fewest: int, most: int, length: int, bigrams: array<string>>"


def find_licences(
    text: Column,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> Column:
    """An array of each ``licence`` that a text declares, with its best ``dice``, best first.

    ``templates`` are pairs of a licence's name and a text. The whole text is compared with them,
    and so is each of its paragraphs, lines and sentences, and each run of as many words as a
    template has that spans several lines or sentences. Case, punctuation, comment marks, variant
    spellings and copyright lines do not count. A passage stands for its closest template if that
    reaches ``min_dice``. A licence is left out beside a stricter one that it is ``PART_OF``.
    Ties go by name, and a null or empty text gives an empty array.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("the least Dice coefficient must be above 0 and at most 1")
    threshold = Fraction(min_dice).limit_denominator(10**6)
    described = [
        _compile_template(name, body, threshold / (2 - threshold))
        for name, body in templates
    ]
    known = large_literal(described, f"array<{_TEMPLATE}>")
    anchors = {
        word
        for one in described
        for word in _select_anchor_words(one["bigrams"], one["fewest"])
    }
    anchors |= {variant for variant, usual in _VARIANTS.items() if usual in anchors}
    in_use = sorted({bigram for one in described for bigram in one["bigrams"]})

    def has_anchor(passage: Column) -> Column:
        return arrays_overlap(
            _words(passage), large_literal(sorted(anchors), "array<string>")
        )

    def closest(bigrams: Column) -> Column:
        in_reach = F.filter(
            known, lambda one: size(bigrams).between(one["fewest"], one["most"])
        )
        return array_min(
            transform(in_reach, lambda template: _compare(bigrams, template))
        )

    def matches(body: Column) -> Column:
        suspects = F.filter(_split_passages(body), has_anchor)
        whole = transform(
            suspects, lambda one: let(array_distinct(_bigrams(one)), closest)
        )
        windows = _find_matching_windows(
            body, known, large_literal(in_use, "array<string>"), min_dice
        )
        return concat(
            whole, let(windows, lambda found: _matches_across_breaks(body, found))
        )

    def scan(lowered: Column) -> Column:
        body = regexp_replace(lowered, _COPYRIGHT, "")
        best = when(has_anchor(lowered), let(body, matches)).otherwise(array())
        return sort_array(F.filter(best, lambda match: -match["order"] >= min_dice))

    return let(let(lower(text), scan), _best_match_per_licence)


def _compile_template(licence: str, text: str, least_share: Fraction) -> dict:
    """A template's bigrams, and the fewest and the most that a passage like it can have."""
    as_written = regex.findall(_WORD, regex.sub(_COPYRIGHT, "", text.lower()))
    words = [_VARIANTS.get(word, word) for word in as_written]
    bigrams = sorted({" ".join(pair) for pair in pairwise(words)})
    if not bigrams:
        raise ValueError(f"a template of {licence} has fewer than two words")
    fewest = math.ceil(len(bigrams) * least_share)
    most = math.floor(len(bigrams) / least_share)
    sizes = {"fewest": fewest, "most": most, "length": len(words) - 1}
    return {"licence": licence, **sizes, "bigrams": bigrams}


def _select_anchor_words(bigrams: list[str], fewest_shared: int) -> list[str]:
    """Unusual words of a template, without all of which a passage cannot share enough bigrams."""
    left, anchors = [bigram.split() for bigram in bigrams], []
    while len(left) >= fewest_shared:
        words = (word for pair in left for word in pair)
        anchors.append(
            max(words, key=lambda word: (word not in LONG_STOP_WORDS, len(word)))
        )
        left = [pair for pair in left if anchors[-1] not in pair]
    return anchors


def _words(passage: Column) -> Column:
    return regexp_extract_all(passage, lit(_WORD), 0)


def _split_passages(text: Column) -> Column:
    return array_distinct(concat(array(text), *(split(text, mark) for mark in _BREAKS)))


def _bigrams(passage: Column) -> Column:
    usual = large_literal(_VARIANTS, "map<string, string>")
    words = transform(_words(passage), lambda word: coalesce(usual[word], word))
    return let(
        words,
        lambda words: map_adjacent_pairs(words, lambda a, b: concat_ws(" ", a, b)),
    )


def _compare(bigrams: Column, template: Column) -> Column:
    shared = size(array_intersect(bigrams, template["bigrams"]))
    dice = 2 * shared / (size(bigrams) + size(template["bigrams"]))
    return struct((-dice).alias("order"), template["licence"].alias("licence"))


def _find_matching_windows(
    text: Column, templates: Column, in_use: Column, min_dice: float
) -> Column:
    """The runs of a template's length that begin with one of its bigrams and reach ``min_dice``.

    They come in the order of the text, each with the ``first`` and the ``last`` word that it
    shares with the template, and its ``match``. ``in_use`` has the bigrams of all templates.
    """

    def slide(bigrams: Column, places: Column, template: Column) -> Column:
        def is_shared(place: Column) -> Column:
            return array_contains(template["bigrams"], get(bigrams, place))

        def match_at(first: Column) -> Column:
            run = array_distinct(F.slice(bigrams, first + 1, template["length"]))
            return let(run, lambda run: _compare(run, template))

        def window(first: Column) -> Column:
            shared = F.filter(
                sequence(first, first + template["length"] - 1), is_shared
            )
            last = (array_max(shared) + 1).alias("last")
            return struct(first.alias("first"), last, match_at(first).alias("match"))

        close = F.filter(
            places, lambda at: is_shared(at) & (-match_at(at)["order"] >= min_dice)
        )
        return transform(close, window)

    def search(bigrams: Column, present: Column) -> Column:
        def in_reach(template: Column) -> Column:
            shared = size(array_intersect(template["bigrams"], present))
            return (size(present) >= template["fewest"]) & (
                shared >= template["fewest"]
            )

        def of_all_templates(places: Column) -> Column:
            reachable = F.filter(templates, in_reach)
            return flatten(
                transform(reachable, lambda one: slide(bigrams, places, one))
            )

        marked = transform(
            bigrams, lambda one, at: when(array_contains(present, one), at)
        )
        return let(F.filter(marked, lambda place: place.isNotNull()), of_all_templates)

    def of_bigrams(bigrams: Column) -> Column:
        return let(
            array_intersect(bigrams, in_use), lambda present: search(bigrams, present)
        )

    return sort_array(let(_bigrams(text), of_bigrams))


def _matches_across_breaks(text: Column, windows: Column) -> Column:
    """The matches of the windows that span lines or sentences; the others are left to those.

    Of overlapping windows only the best counts: a shifted one may lack the very words that tell
    two licences apart.
    """

    def rank(window: Column) -> Column:
        match = window["match"]
        shortness = window["first"] - window["last"]
        keys = {
            "order": match["order"],
            "shortness": shortness,
            "licence": match["licence"],
        }
        return struct(*(key.alias(name) for name, key in keys.items()))

    def compete(kept: Column, window: Column) -> Column:
        rival = element_at(kept, -1)
        earlier = F.slice(kept, 1, size(kept) - 1)
        return (
            when(window["first"] > rival["last"], concat(kept, array(window)))
            .when(rank(window) < rank(rival), concat(earlier, array(window)))
            .otherwise(kept)
        )

    def spanning(piece_of: Column) -> Column:
        best = aggregate(windows, F.slice(windows, 1, 1), compete)
        return F.filter(
            best, lambda one: piece_of[one["first"]] != piece_of[one["last"]]
        )

    pieces = split(text, _ANY_BREAK)
    numbers = transform(pieces, lambda piece, n: array_repeat(n, size(_words(piece))))
    found = when(size(windows) > 0, let(flatten(numbers), spanning)).otherwise(windows)
    return found["match"]


def _best_match_per_licence(matches: Column) -> Column:
    def best(licence: Column) -> Column:
        first = F.filter(matches, lambda match: match["licence"] == licence)[0]
        return struct(licence.alias("licence"), (-first["order"]).alias("dice"))

    def stands_alone(licence: Column) -> Column:
        stricter = large_literal(SUBSUMED_BY, "map<string, string>")[licence]
        return stricter.isNull() | ~array_contains(matches["licence"], stricter)

    return transform(F.filter(array_distinct(matches["licence"]), stands_alone), best)
