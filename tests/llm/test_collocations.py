"""Test frequent phrase mining against a brute-force count of every n-gram in every text segment."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from hirelake.llm import collocations
from hirelake.llm.collocations import (
    PhraseSettings,
    find_frequent_phrases,
    score_collocations,
    top_collocations,
)
from tests.llm.corpus import documents, generate_prose
from tests.support import assert_same_rows, collect_rows, create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
FREQUENT_PHRASE_SCHEMA = "lang string, phrase string, words int, count long"


def _count_frequent_phrases(rows, min_count: int, max_words: int = 4) -> list[tuple]:
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for start in range(len(words)):
                for size in range(min(max_words, len(words) - start) + 1):
                    counts[
                        "und" if lang is None else lang,
                        " ".join(words[start : start + size]),
                        size,
                    ] += 1
    return [(*key, count) for key, count in counts.items() if count >= min_count]


def _rank_collocations(
    frequent_phrases: list[tuple], lang: str, limit: int
) -> list[tuple]:
    counts = {
        phrase: count
        for language, phrase, _, count in frequent_phrases
        if language == lang
    }
    scored = []
    for phrase, count in counts.items():
        words = phrase.split(" ")
        superphrase_counts = [
            counts[longer]
            for longer in counts
            if longer != phrase and f" {phrase} " in f" {longer} "
        ]
        if len(words) > 1 and 100 * max(superphrase_counts, default=0) < 80 * count:
            split_counts = [
                (counts[" ".join(words[:split])], counts[" ".join(words[split:])])
                for split in range(1, len(words))
            ]
            left, right = min(
                split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
            )
            scored.append(
                (
                    phrase,
                    count,
                    left,
                    right,
                    counts[""],
                    2_000_000 * count // (left + right),
                )
            )
    scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
    return [(lang, rank, *row) for rank, row in enumerate(scored[:limit], 1)]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    phrases = [
        "New York",
        "new york city",
        "as well as",
        "in spite of it all",
        "ÉTÉ été",
        "la la la la la",
        "a\xa0b c",
    ]
    separators = [" ", " ", " ", "\t", "  ", ", ", "?", "\n", "\x0b", ";"]
    texts = [
        "".join(
            rng.choice([*phrases, *(generate_prose(rng, 3) for _ in range(9))])
            + rng.choice(separators)
            for _ in range(20)
        )
        for _ in range(150)
    ]
    return [
        (doc_id, text, rng.choice(["en", "en", "fr", "und", None, ""]))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "settings",
    [
        PhraseSettings(4),
        PhraseSettings(3, 3, shards=1),
        PhraseSettings(5, shards=2, max_table_bytes=900),
    ],
)
def test_phrase_counts_match_brute_force(spark, corpus, settings):
    frequent_df = find_frequent_phrases(
        documents(spark, corpus, DOCUMENT_SCHEMA), settings
    )
    assert_same_rows(
        collect_rows(frequent_df),
        _count_frequent_phrases(corpus, settings.min_count, settings.max_words),
    )


def test_counters_start_mid_pass_and_only_when_subphrases_are_frequent(
    spark, monkeypatch
):
    counter_starts = set()
    original_save = collocations.IterationState.save

    def save_spy(state, counters_df):
        saved_df = original_save(state, counters_df)
        counter_starts.update(collect_rows(saved_df, "phrase", "opened"))
        return saved_df

    monkeypatch.setattr(collocations.IterationState, "save", save_spy)
    docs = spark.range(3, numPartitions=1).selectExpr(
        "concat(repeat('a b c.', 3), 'x y z. a r', id) text", "'en' lang"
    )
    counts = dict(
        collect_rows(
            find_frequent_phrases(docs, PhraseSettings(3, 3, shards=3)),
            "phrase",
            "count",
        )
    )
    multiword_starts = {
        phrase: step for phrase, step in counter_starts if " " in phrase
    }
    assert multiword_starts == {
        "a b": 1,
        "b c": 1,
        "a b c": 2,
        "x y": 3,
        "y z": 3,
        "x y z": 6,
    }
    assert (counts["a b c"], counts["x y z"], counts[""]) == (9, 3, 42)


def test_scores_and_ranks_match_reference_implementation(either_spark, corpus):
    frequent_phrases = _count_frequent_phrases(corpus, 3)
    ranked_df = top_collocations(
        score_collocations(
            create_df(either_spark, FREQUENT_PHRASE_SCHEMA, frequent_phrases)
        ),
        25,
    )
    actual = collect_rows(
        ranked_df,
        "lang",
        "rank",
        "phrase",
        "count",
        "left_count",
        "right_count",
        "total_words",
        "score",
    )
    assert_same_rows(
        actual,
        [
            row
            for lang in ("en", "fr", "und", "")
            for row in _rank_collocations(frequent_phrases, lang, 25)
        ],
    )
    assert len(_rank_collocations(frequent_phrases, "en", 1000)) > 50


def test_scores_avoid_int64_overflow_and_ties_use_first_split(spark):
    int64_max = np.iinfo(np.int64).max
    counts = {
        "": int64_max,
        "a": int64_max - 1,
        "b": int64_max,
        "c": int64_max,
        "a b": int64_max - 2,
        "b c": int64_max - 2,
        "a b c": int64_max // 3,
    }
    frequent_phrases = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    scored = collect_rows(
        score_collocations(create_df(spark, FREQUENT_PHRASE_SCHEMA, frequent_phrases)),
        "phrase",
        "cut",
        "score",
    )
    assert sorted(scored) == [
        ("a b", 1, 999_999),
        ("a b c", 1, 333_333),
        ("b c", 1, 999_999),
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "en"),
        (2, "", None),
        (3, ".,\n", "de"),
        *[(None, "Twice\tover", None)] * 2,
        (4, "once", "fr"),
    ]
    rows.append((5, "on and " * 300_000, "en"))
    frequent_df = find_frequent_phrases(
        documents(spark, rows, DOCUMENT_SCHEMA), PhraseSettings(2, 3, shards=2)
    )
    assert_same_rows(collect_rows(frequent_df), _count_frequent_phrases(rows, 2, 3))


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_input_without_words_returns_no_collocations(spark, rows):
    frequent_df = find_frequent_phrases(documents(spark, rows, DOCUMENT_SCHEMA))
    assert top_collocations(score_collocations(frequent_df), 10).collect() == []


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="max_words"):
        PhraseSettings(max_words=1)
    with pytest.raises(ValueError, match="shards times"):
        PhraseSettings(shards=100)
