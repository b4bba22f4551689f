"""Test that licences are detected anywhere in a document and pruning does not affect results."""

import random
import re
import textwrap
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from ledeline.llm.licence_texts import TEMPLATES
from ledeline.llm.licences import find_licences
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_df,
    generate_words,
)


def run_licence_scan(spark, texts: list, *scan_args) -> list[list[tuple]]:
    docs = create_df(spark, list(enumerate(texts)))
    rows = docs.select("doc_id", find_licences(col("text"), *scan_args)).collect()
    return [[tuple(match) for match in matches] for _, matches in sorted(rows)]


def test_each_template_matches_its_own_licence(spark):
    results = run_licence_scan(spark, [text for _, text in TEMPLATES])
    assert results == [[(licence, 1.0)] for licence, _ in TEMPLATES]


def test_detects_notices_embedded_in_text(spark):
    mit = TEMPLATES[0][1]
    filler = " ".join(generate_words(1, 400))
    commented_notice = re.sub(
        "(?m)^", " * ", f"Copyright (c) 2020 A Made-up Holder\n\n{mit}"
    )
    expected = {
        f"{filler}\nRELEASED under the MIT licence\n{filler}": ["MIT"],
        f"{filler}. Licensed under CC BY-NC 4.0. {filler}": ["CC-BY-NC-4.0"],
        f"{commented_notice}\n\n{filler}": ["MIT"],
        "© 2021 A Made-up Holder. All rights reserved.": ["All-Rights-Reserved"],
        f"Licensed under CC BY 4.0\n{filler * 500}\nReleased under the ISC License": [
            "CC-BY-4.0",
            "ISC",
        ],
        "The MIT campus has a driving license office, reserved for all staff.": [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    results = run_licence_scan(spark, list(expected))
    assert [[licence for licence, _ in matches] for matches in results] == list(
        expected.values()
    )


@pytest.mark.parametrize("width, joint", [(72, "\n"), (60, ". "), (40, " ")])
def test_detects_wrapped_notices_without_surrounding_blank_lines(spark, width, joint):
    filler = " ".join(generate_words(1, 400))
    notices = [(licence, text) for licence, text in TEMPLATES if len(text) > 120]
    wrapped_notices = [
        textwrap.fill(text, width, break_long_words=False) for _, text in notices
    ]
    results = run_licence_scan(
        spark, [joint.join([filler, notice, filler]) for notice in wrapped_notices]
    )
    assert results == [[(licence, 1.0)] for licence, _ in notices]


def test_identifies_adjacent_edited_and_unwrapped_notices(spark):
    filler = " ".join(generate_words(1, 400))
    full_texts = dict(reversed(TEMPLATES))
    gpl = full_texts["GPL-3.0"]
    mpl = full_texts["MPL-2.0"]
    expected = {
        f"{gpl} {mpl} {gpl}": ["GPL-3.0", "MPL-2.0"],
        gpl.replace("This program", "The library").replace("modify", "change"): [
            "GPL-3.0"
        ],
        mpl.replace("\n", " "): ["MPL-2.0"],
        gpl[:110]: [],
    }
    results = run_licence_scan(
        spark, [f"{filler} {notice} {filler}" for notice in expected]
    )
    assert [[licence for licence, _ in matches] for matches in results] == list(
        expected.values()
    )


def test_identifies_licences_in_source_file_headers(spark):
    code = " ".join(generate_words(2, 900))
    full_texts = dict(reversed(TEMPLATES))
    headers = {
        "SPDX-License-Identifier: MIT": ["MIT"],
        "SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0"],
        "SPDX-License-Identifier: LGPL-3.0-or-later": ["LGPL-3.0"],
        "SPDX-License-Identifier: EPL-2.0": [],
        full_texts["BSD-2-Clause"]: ["BSD-2-Clause"],
        full_texts["BSD-3-Clause"]: ["BSD-3-Clause"],
    }
    results = run_licence_scan(
        spark, [f"{re.sub('(?m)^', '// ', header)}\n{code}" for header in headers]
    )
    assert [[licence for licence, _ in matches] for matches in results] == list(
        headers.values()
    )


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_matches_brute_force_template_comparison(spark, min_dice):
    rng = random.Random(0)
    bodies = [
        generate_words(size, size, vocabulary=60)
        for size in (2, 3, 5, 9, 11, 20, 41, 90)
    ]
    templates = {
        f"L{n:02}": body for n, body in enumerate([*bodies, bodies[3], bodies[5][:16]])
    }
    texts = [
        apply_random_edits(rng.choice(bodies[2:]), seed, seed % 5)
        for seed in range(300)
    ]
    texts += [
        body[:n] + generate_words(n, n_extra)
        for body in bodies
        for n in (3, 7, 30)
        for n_extra in (0, 4)
    ]

    def find_best_match(words: list[str]) -> list[tuple]:
        text_bigrams = set(pairwise(words))
        template_bigrams = {
            name: set(pairwise(body)) for name, body in templates.items()
        }
        dice_scores = {
            name: 2 * len(text_bigrams & bigrams) / (len(text_bigrams) + len(bigrams))
            for name, bigrams in template_bigrams.items()
        }
        best_match = max(dice_scores, key=dice_scores.get)
        return (
            [(best_match, dice_scores[best_match])]
            if dice_scores[best_match] >= min_dice
            else []
        )

    template_texts = [(name, " ".join(body)) for name, body in templates.items()]
    results = run_licence_scan(
        spark, list(map(" ".join, texts)), template_texts, min_dice
    )
    assert results == list(map(find_best_match, texts))
