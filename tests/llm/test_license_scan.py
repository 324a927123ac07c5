"""Test license scanning against a brute-force search for every rule in every text."""

import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hirelake.llm.license_scan import (
    BASE_PHRASES,
    LicenseRule,
    load_default_rules,
    scan_licenses,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, documents
from tests.support import assert_same_rows, collect_by_key, collect_rows, create_df

LICENSE_STATEMENT_CASES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "GNU Lesser General Public License as published by the Free Software Foundation; version 2.1": [
        "lgpl-2.1"
    ],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "Licensed under CC BY-NC-SA 4.0, or CC BY on request": ["cc-by-nc-sa", "cc-by"],
    "a Creative Commons Attribution-NonCommercial 4.0 License": ["cc-by-nc"],
    "See https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "BSD 3-Clause License. All rights reserved.": [
        "bsd-3-clause",
        "all-rights-reserved",
    ],
    "This is not released under the MIT License.": [],
    "a GPL-compatible tool": [],
    "Tous droits réservés.": ["all-rights-reserved"],
    "Wir fahren mit dem Apache nach Hause.": [],
}


def _words(text: str) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


def _brute_force_matches(text: str, rules: list[LicenseRule]) -> list[tuple]:
    """Return every match as (first word index, last word index, rank, rule), without the keyword prefilter."""
    padded_text = f" {' '.join(_words(text))} "
    matches = []
    for rank, rule in enumerate(rules):
        for match in re.finditer(f" (?:{rule.pattern})(?= )", padded_text):
            first = padded_text.count(" ", 0, match.start())
            matches.append((first, first + match[0].count(" ") - 1, rank, rule))
    return matches


def _suppresses(match: tuple, other_match: tuple) -> bool:
    (first, last, rank, rule), (other_first, other_last, other_rank, other_rule) = (
        match,
        other_match,
    )
    if rule.priority != other_rule.priority:
        return (
            rule.priority > other_rule.priority
            and first <= other_last
            and other_first <= last
        )
    same_span = (first, last) == (other_first, other_last)
    return (
        rank < other_rank if same_span else first <= other_first and other_last <= last
    )


def test_common_license_statements_get_most_specific_label(spark):
    actual = collect_by_key(
        scan_licenses(documents(spark, enumerate(LICENSE_STATEMENT_CASES))),
        "detections",
        "score",
    )
    for doc_id, (text, labels) in enumerate(LICENSE_STATEMENT_CASES.items()):
        detections, score = actual[doc_id]
        assert [detection.label for detection in detections] == labels, text
        assert 0.5 <= score <= 1 if labels else score == 0


def test_prefiltering_and_overlap_resolution_match_brute_force(spark):
    rng = random.Random(5)
    words = (
        "cc by nc sa nd gnu GPL v3 version 2 0 bsd 3 clause license not under".split()
    )
    fragments = [*LICENSE_STATEMENT_CASES, *BASE_PHRASES, *words]
    texts = [
        "".join(
            fragment + rng.choice(" -\n")
            for fragment in rng.choices(fragments, k=rng.randint(0, 14))
        )
        for _ in range(400)
    ]
    base_rules = [
        LicenseRule(label, (), phrase, 1) for phrase, label in BASE_PHRASES.items()
    ]
    rules = [*base_rules, *load_default_rules()]
    expected = {}
    for doc_id, text in enumerate(texts):
        matches = _brute_force_matches(text, rules)
        base_starts = [first for first, _, rank, _ in matches if rank < len(base_rules)]
        base_labels = {
            rule.label for *_, rank, rule in matches if rank < len(base_rules)
        }
        detections = sorted(
            match
            for match in matches
            if match[3].label
            and not any(_suppresses(other, match) for other in matches)
        )
        expected[doc_id] = (
            len(_words(text)),
            len(base_starts),
            min(base_starts, default=None),
            max(base_starts, default=None),
            ",".join(sorted(base_labels)),
            ",".join(sorted(base_labels | {rule.label for *_, rule in detections})),
            [(rule.label, first, last) for first, last, _, rule in detections],
        )
    scanned_df = scan_licenses(documents(spark, enumerate(texts))).drop("score")
    assert collect_by_key(scanned_df, *scanned_df.columns[1:]) == expected


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(data=st.data())
def _assert_matches_contain_keyword(rule, data):
    assert set(data.draw(st.from_regex(rule.pattern, fullmatch=True)).split(" ")) & set(
        rule.keywords
    )


def test_keyword_prefilter_has_no_false_negatives():
    for rule in load_default_rules():
        _assert_matches_contain_keyword(rule)


def test_handles_edge_case_rows(spark):
    cases = [
        (1, None, 0, 0, None, None, ""),
        (2, "", 0, 0, None, None, ""),
        (3, "<$1> \\ ...", 1, 0, None, None, ""),
        (4, "...MIT_LICENSE", 2, 1, 0, 0, "mit"),
        (4, "...MIT_LICENSE", 2, 1, 0, 0, "mit"),
        (
            None,
            "admit license or mit licenses, mit\xa0license, MİT license",
            8,
            0,
            None,
            None,
            "",
        ),
        (
            5,
            "word " * 200_000 + "apache license",
            200_002,
            1,
            200_000,
            200_000,
            "apache",
        ),
        (6, "cc by " * 20_000, 40_000, 20_000, 0, 39_998, "cc-by"),
    ]
    scanned_df = scan_licenses(documents(spark, [case[:2] for case in cases]))
    actual = collect_rows(
        scanned_df, "doc_id", "n_words", "n_base", "first_word", "last_word", "labels"
    )
    assert_same_rows(actual, [(doc_id, *expected) for doc_id, _, *expected in cases])
    assert scan_licenses(documents(spark, [])).collect() == []


def test_plan_has_no_python_udf_or_shuffle(spark):
    plan = (
        scan_licenses(create_df(spark, DOCUMENT_SCHEMA, [(1, "text")]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert len(load_default_rules()) > 200
