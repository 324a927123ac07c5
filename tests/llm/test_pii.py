"""Tests for PII detection: strict detectors against reference regexes, and the model on held-out text.

All names, addresses and numbers in this file are synthetic.
"""

import random
import re

import numpy as np
import pyarrow.compute as pc
import pytest

from hirelake.llm.boosting import (
    BoostedTrees,
    find_min_cost_threshold,
    fit_platt_scaling,
    sigmoid,
)
from hirelake.llm.pii import PiiModel, detect_pii
from hirelake.llm.pii_candidates import (
    CANDIDATE_PATTERNS,
    generate_candidates,
    find_strict_spans,
)
from hirelake.llm.pii_examples import (
    ANNOTATED_TEXT_SCHEMA,
    generate_annotated_example,
    generate_annotated_examples,
)
from tests.llm.corpus import documents, generate_prose
from tests.support import assert_same_rows, collect_by_key, collect_rows, create_df


@pytest.fixture(scope="module")
def model(spark):
    return PiiModel.fit(generate_annotated_examples(spark))


def _find_strict_pii_by_regex(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value: str) -> bool:
        weighted = [
            digit * (1 + index % 2)
            for index, digit in enumerate(reversed(extract_digits(value)))
        ]
        return (
            14 <= len(weighted) <= 19
            and sum(n - 9 * (n > 9) for n in weighted) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_strict_spans_match_reference_regexes():
    rng, detected_kinds = random.Random(5), []
    fragments = [*"@@..+- (é٣a_", "b.c", "x@y", "1.", "2.3", "255.", "256", "0007"]
    fragments += ["4111", "1111 ", "+1 ", "42", "555-0100"]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 25)))
        assert find_strict_spans(text) == _find_strict_pii_by_regex(text)
        detected_kinds += (span.kind for span in find_strict_spans(text))
    assert min(map(detected_kinds.count, ("email", "ip", "card", "phone"))) > 100


def test_single_tree_split_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 32, (500, 4), np.uint8)
    labels = rng.random(500) < np.where(features[:, 2] > 11, 0.8, 0.3)

    def leaf_value(mask: np.ndarray) -> float:
        return (labels[mask] - 0.5).sum() / (mask.sum() / 4 + 2)

    splits = (
        features[:, column] > threshold
        for column in range(4)
        for threshold in range(32)
    )
    best_split = max(
        splits,
        key=lambda right: sum(
            leaf_value(mask) * (labels[mask] - 0.5).sum() for mask in (right, ~right)
        ),
    )
    tree = BoostedTrees.fit(features, labels, trees=1, depth=1, learning_rate=1)
    assert np.allclose(
        tree.margins(features),
        np.where(best_split, leaf_value(best_split), leaf_value(~best_split)),
    )


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(1).integers(0, 32, (4000, 6), np.uint8)
    labels = (features[:, 0] > 9) ^ (features[:, 3] > 20)
    trees = BoostedTrees.fit(features[:3000], labels[:3000], trees=20)
    assert np.mean((trees.margins(features[3000:]) > 0) == labels[3000:]) > 0.99


def test_platt_scaling_corrects_overconfidence_and_false_negative_cost_lowers_threshold():
    rng = np.random.default_rng(2)
    log_odds = rng.normal(0, 2, 40_000)
    labels = rng.random(len(log_odds)) < sigmoid(log_odds)
    assert fit_platt_scaling(3 * log_odds - 3, labels) == pytest.approx(
        (1 / 3, 1), abs=0.04
    )
    thresholds = [
        find_min_cost_threshold(sigmoid(log_odds), labels, cost) for cost in (1, 4)
    ]
    assert thresholds == pytest.approx([0.5, 0.2], abs=0.06)


def test_high_recall_and_specificity_on_held_out_examples(spark, model):
    examples = [
        generate_annotated_example(random.Random(f"unseen {doc_id}"))
        for doc_id in range(3000)
    ]
    spans_by_doc = collect_by_key(
        detect_pii(documents(spark, enumerate(row["text"] for row in examples)), model),
        "spans",
    )
    is_detected = [
        any(span.start <= start and span.end >= end for span in spans_by_doc[doc_id])
        for doc_id, row in enumerate(examples)
        for _, start, end in row["spans"]
    ]
    is_true_negative = [
        not spans_by_doc[doc_id]
        for doc_id, row in enumerate(examples)
        if not row["spans"]
    ]
    assert np.mean(is_detected) > 0.98 and np.mean(is_true_negative) > 0.97


def test_redaction_depends_on_context(spark, model):
    cases = {
        "Please call 2025550143 tonight.": "Please call [PHONE_LIKE] tonight.",
        "Your order 2025550143 has shipped.": None,
        "She was born on 14/03/1985 in town.": "She was born on [BIRTH_DATE] in town.",
        "It was published on 14/03/1985 in town.": None,
        "Pay with 4111111111111112 please": "Pay with [CARD_LIKE] please",
        "Your tracking number 4111111111111112 is here": None,
        "Пишите: jo.doe [at] example [dot] org, SSN 078-05-1120": "Пишите: [MASKED_EMAIL], SSN [NATIONAL_ID]",
        "Send it to DE89 3704 0044 0532 0130 00 from 12 Maple Street.": "Send it to [BANK_ACCOUNT] from [ADDRESS].",
        "From 1914-1918 about 1 250 000 left at 10:45:30; see pages 120-135.": None,
    }
    redacted = collect_by_key(
        detect_pii(documents(spark, enumerate(cases)), model, redact=True), "redacted"
    )
    assert redacted == {
        doc_id: expected or text
        for doc_id, (text, expected) in enumerate(cases.items())
    }


def _assert_redacts_marked_spans(spark, model, marked_texts: list[str]) -> None:
    texts = (re.sub("[«»]", "", text) for text in marked_texts)
    redacted = collect_by_key(
        detect_pii(documents(spark, enumerate(texts)), model, redact=True), "redacted"
    )
    actual = [
        re.sub(r"\[[A-Z_]+\]", "…", redacted[doc_id])
        for doc_id in range(len(marked_texts))
    ]
    assert actual == [re.sub("«.*?»", "…", text) for text in marked_texts]


def test_span_boundaries_exclude_adjacent_words_and_numbers(spark, model):
    marked_texts = [
        "You can reach me at «jo.doe at example dot com» any time.",
        "Write to us at «ann.lee [at] example [dot] org».",
        "Look at example.com for more.",
        "Phone: «202-555-0143» «202-555-0199»",
        "Since 2019 «202-555-0143» is my number.",
        "Call «(202) 555-0143» 24 hours a day.",
        "Room 12 «01 99 00 12 34» ask for the desk",
        "Scores were 12 45 78 33 21 90 66 54 12 19 in all.",
        "In 2018 2019 2020 2021 sales rose.",
    ]
    _assert_redacts_marked_spans(spark, model, marked_texts)


def test_redacts_multilingual_names_addresses_and_birth_dates(spark, model):
    marked_texts = [
        "DOB: «March 14, 1985».",
        "Er wurde geboren am «14. März 1985».",
        "Elle est née le «14 février 1985».",
        "Nacido el «14 de marzo de 1985».",
        "On March 14, 1985 the bridge opened.",
        "Sie wohnt in der «Musterstraße 12» in Berlin.",
        "Il habite «12 rue des Lilas» depuis un an.",
        "Vive en «Calle Mayor 5», Madrid.",
        "My name is «Jane Roe» and I teach.",
        "Ask «Dr. Jane Roe» about it.",
        "Sehr geehrte «Frau Müller», danke.",
        "Signed «John O'Brien-Smith»",
        "The United Nations met in New York.",
    ]
    _assert_redacts_marked_spans(spark, model, marked_texts)


def test_annotated_spans_pass_prefilter_and_match_a_candidate_exactly():
    examples = [
        generate_annotated_example(random.Random(f"unseen {index}"))
        for index in range(3000)
    ]
    for kind, (prefilter, _) in CANDIDATE_PATTERNS.items():
        prefilter_matches = pc.match_substring_regex(
            [row["text"] for row in examples], prefilter
        ).to_pylist()
        for row, passes_prefilter in zip(examples, prefilter_matches):
            candidates = (
                set(generate_candidates(row["text"], kind))
                if passes_prefilter
                else set()
            )
            assert {span for span in row["spans"] if span[0] == kind} <= candidates


def test_resolves_overlapping_candidates_and_keeps_all_strict_spans(spark, model):
    text = "ssn 078051120 or +4111 1111 1111 116"
    assert (
        len(
            [
                span
                for kind in CANDIDATE_PATTERNS
                for span in generate_candidates(text, kind)
                if span.start == 4
            ]
        )
        == 2
    )
    (result,) = detect_pii(documents(spark, [(1, text)]), model, redact=True).collect()
    assert [span[:3] for span in result.spans] == [
        ("national_id", 4, 13),
        ("phone", 17, 36),
        ("card", 18, 36),
    ]
    assert result.redacted == "ssn [NATIONAL_ID] or [PHONE]"


def test_handles_edge_case_rows(spark, model):
    clean_text = generate_prose(random.Random(6), 5000)
    long_runs = " ; ".join(
        unit * 200_000 for unit in ("a", "7", "0", "@", "a.", "+1 (")
    )
    cases = [
        (1, None, ""),
        (2, "", ""),
        *[(None, "🙂 jo@example.com", "🙂 [EMAIL]")] * 2,
        (3, clean_text, clean_text),
        (4, f"{long_runs} ; 10.0.0.1", f"{long_runs} ; [IP]"),
    ]
    result_df = detect_pii(
        documents(spark, [case[:2] for case in cases]), model, redact=True
    )
    assert_same_rows(
        collect_rows(result_df, "doc_id", "redacted"),
        [(doc_id, text) for doc_id, _, text in cases],
    )
    assert result_df.filter("doc_id IS NULL").first().spans == [("email", 2, 16, 1.0)]


def test_handles_empty_input_and_rejects_too_few_annotations(spark, model):
    assert detect_pii(documents(spark, []), model).collect() == []
    with pytest.raises(ValueError, match="too few annotated texts"):
        PiiModel.fit(
            create_df(
                spark,
                ANNOTATED_TEXT_SCHEMA,
                [("order 12345678", []), (None, []), ("unchecked", None)],
            )
        )
