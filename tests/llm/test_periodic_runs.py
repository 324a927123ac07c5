"""Tests for periodic run detection, checked against a brute-force reference."""

import hashlib
import random

import numpy as np
import pytest

from hirelake.llm import ntt
from hirelake.llm.periodic_runs import (
    PeriodicRunSettings,
    find_block_occurrences,
    collapse_periodic_runs,
    summarise_runs,
)
from tests.llm.corpus import (
    brute_force_periodic_runs,
    documents,
    apply_random_edits,
    without_repeats,
)
from tests.support import assert_same_rows, collect_by_key, collect_rows


def _generate_repetitive_words(rng: random.Random, depth: int = 3) -> list[str]:
    """Generate words from a tiny vocabulary, with nested repeats and a few random edits."""
    if not depth:
        return rng.choices("abcé"[: rng.randint(1, 4)], k=rng.randint(0, 6))
    unit = _generate_repetitive_words(rng, depth - 1)
    repeated = (unit * 6)[: int(len(unit) * rng.uniform(1, 5))]
    return apply_random_edits(
        rng,
        _generate_repetitive_words(rng, 0)
        + repeated
        + _generate_repetitive_words(rng, depth - 1),
        rng.randint(0, 1),
        "ab",
    )


@pytest.mark.parametrize("size", [2, 64, 128, 8192, ntt.MAX_SIZE])
def test_ntt_computes_exact_cyclic_convolution(size):
    rng = np.random.default_rng(size)
    transform = ntt.NumberTheoreticTransform()
    left, right = rng.integers(-(ntt.PRIME // 2), ntt.PRIME // 2, (2, size))
    spectra = transform.forward(np.array([left, right], float))
    convolved = transform.inverse(ntt.centered_mod(spectra[:1] * spectra[1:]))[0]
    for index in rng.integers(0, size, 5):
        expected = (
            left * np.roll(right[::-1], index + 1) % ntt.PRIME
        ).sum() % ntt.PRIME
        assert (int(convolved[index]) - size * int(expected)) % ntt.PRIME == 0


@pytest.mark.parametrize("block", [1, 4, 64])
def test_block_occurrences_match_brute_force(block):
    codes = np.array([ord(word) for word in "abaab" * 90 + "c" + "ab" * 99])
    for gap, (starts, distances) in zip(
        range(3),
        find_block_occurrences(codes, block, range(3), ntt.NumberTheoreticTransform()),
    ):
        expected = {
            (start, distance)
            for start in range(0, len(codes) - block + 1, block)
            for distance in range(gap * block, (gap + 1) * block)
            if np.array_equal(
                codes[start : start + block],
                codes[start + distance : start + distance + block],
            )
        }
        assert set(zip(starts.tolist(), distances.tolist())) == expected


@pytest.mark.parametrize(
    "settings",
    [
        PeriodicRunSettings(),
        PeriodicRunSettings(max_block=16),
        PeriodicRunSettings(3, 3),
        PeriodicRunSettings(10, 4, 2),
        PeriodicRunSettings(47),
    ],
)
def test_runs_match_brute_force(spark, settings):
    rng = random.Random(settings.min_words)
    previous = ["a"]
    fibonacci = ["a", "b"]
    while len(fibonacci) < 900:
        previous, fibonacci = fibonacci, fibonacci + previous
    texts = [
        fibonacci,
        *(_generate_repetitive_words(rng, rng.randint(1, 4)) for _ in range(300)),
    ]
    texts += [
        list(map(str, range(period))) * 3
        for period in (7, 8, 15, 16, 17, 31, 32, 63, 64, 128)
    ]
    texts += [words[:-1] for words in texts[-10:]]
    expected = [
        brute_force_periodic_runs(words, settings.min_words, settings.min_repeats)
        for words in texts
    ]
    result_df = collapse_periodic_runs(
        documents(spark, enumerate(map(" ".join, texts))), settings
    )
    assert collect_by_key(result_df, "runs", "collapsed") == dict(
        enumerate(zip(expected, map(without_repeats, texts, expected)))
    )
    assert sum(map(len, expected)) > 200


def test_handles_edge_case_rows(spark):
    long_period = " ".join(map(str, range(70_000)))
    cases = [
        (1, None, [], ""),
        (2, "", [], ""),
        (3, " \t\n\x0b\x0c\r", [], ""),
        *[(4, "go " * 23, [], " ".join(["go"] * 23))] * 2,
        (None, "so\n" + "go\t" * 24, [(1, 24, 1)], "so go"),
        (5, "a A " * 12 + "a\xa0A", [(0, 24, 2)], "a A a\xa0A"),
        (
            6,
            "la " * 200_000 + "di " + "la " * 200_000,
            [(0, 200_000, 1), (200_001, 200_000, 1)],
            "la di la",
        ),
        (
            7,
            f"{long_period} " * 3 + "0 end",
            [(0, 210_001, 70_000)],
            f"{long_period} end",
        ),
    ]
    actual = collect_rows(
        collapse_periodic_runs(documents(spark, [case[:2] for case in cases]))
    )
    actual = [(doc_id, list(map(tuple, runs)), text) for doc_id, runs, text in actual]
    assert_same_rows(actual, [(doc_id, runs, text) for doc_id, _, runs, text in cases])


def test_summary_reports_most_repetitive_run_and_breaks_ties_by_position(spark):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    docs_df = documents(
        spark,
        [(1, "p q r " * 8 + "a b c " * 12 + "a " + "x y z " * 12 + "x"), (2, None)],
    )
    assert sorted(collect_rows(summarise_runs(collapse_periodic_runs(docs_df)))) == [
        (
            1,
            3,
            24,
            37,
            3,
            12_333,
            sha256_hex("0,24,3\n24,37,3\n61,37,3\n"),
            sha256_hex("p q r a b c x y z"),
        ),
        (2, 0, None, None, None, None, sha256_hex(""), sha256_hex("")),
    ]


def test_handles_empty_input_and_null_text_and_rejects_invalid_settings(spark):
    assert collapse_periodic_runs(documents(spark, [])).collect() == []
    assert collect_rows(collapse_periodic_runs(documents(spark, [(1, None)]))) == [
        (1, [], "")
    ]
    with pytest.raises(ValueError, match="min_repeats"):
        PeriodicRunSettings(min_repeats=2)
    with pytest.raises(ValueError, match="power of two"):
        PeriodicRunSettings(max_block=12)
