"""Test line deduplication against brute-force Levenshtein distance over all pairs of lines."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col

from hirelake.llm import linking
from hirelake.llm.line_dedup import (
    EditSimilarity,
    deduplicate_lines,
    within_edit_distance,
)
from tests.llm.corpus import documents, apply_random_edits, brute_force_components
from tests.support import assert_same_rows, collect_by_key, collect_rows, create_df


def _edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def _are_near_duplicates(left: str, right: str, similarity: EditSimilarity) -> bool:
    max_distance = min(
        similarity.max_edits, min(len(left), len(right)) // similarity.chars_per_edit
    )
    return (
        abs(len(left) - len(right)) <= max_distance
        and _edit_distance(left, right) <= max_distance
    )


@settings(max_examples=2000, deadline=None, database=None)
@given(st.text("ab🙂", max_size=9), st.text("ab🙂", max_size=9), st.integers(0, 5))
def test_banded_edit_distance_matches_full_matrix(left, right, max_distance):
    assert within_edit_distance(left, right, max_distance) == (
        _edit_distance(left, right) <= max_distance
    )


@pytest.mark.parametrize(
    "similarity", [EditSimilarity(), EditSimilarity(3, 4), EditSimilarity(5, 6)]
)
def test_near_duplicate_lines_always_share_a_signature(spark, similarity):
    rng = random.Random(1)
    alphabet = "abcdefghijklmnopž🙂"
    lines = ["".join(rng.choices(alphabet, k=rng.randint(1, 65))) for _ in range(2500)]
    pairs = [
        (
            line,
            "".join(
                apply_random_edits(
                    rng, line, rng.randint(1, similarity.max_edits + 1), alphabet
                )
            ),
        )
        for line in lines
    ]
    pairs = [
        (left, right)
        for left, right in pairs
        if left != right and _are_near_duplicates(left, right, similarity)
    ]
    signatures = (
        similarity.signatures(col(col_name), F.length(col_name))
        for col_name in ("one", "other")
    )
    assert len(pairs) > 1000
    assert (
        collect_rows(
            create_df(spark, "one string, other string", pairs).filter(
                ~arrays_overlap(*signatures)
            )
        )
        == []
    )


def test_keeps_only_first_line_of_each_cluster(either_spark):
    rng = random.Random(2)
    similarity = EditSimilarity(2, 6)
    base_lines = [
        "".join(rng.choices("abcdž", k=length)) for length in (2, 6, 11, 12, 13, 18, 30)
    ]
    lines = {
        (doc_id, line_no): "".join(
            apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 5), "abcdž")
        )
        or "x"
        for doc_id in range(60)
        for line_no in range(4)
    }
    first_occurrence = brute_force_components(
        lines, lambda left, right: _are_near_duplicates(left, right, similarity)
    )
    docs = documents(
        either_spark,
        [
            (doc_id, "\n".join(lines[doc_id, line_no] for line_no in range(4)))
            for doc_id in range(60)
        ],
    )
    actual = collect_by_key(
        deduplicate_lines(docs, similarity, block_rows=6), "text", "removed_lines"
    )
    for doc_id, (text, removed_lines) in actual.items():
        line_keys = [(doc_id, line_no) for line_no in range(4)]
        assert text == "\n".join(
            lines[key] for key in line_keys if first_occurrence[key] == key
        )
        assert removed_lines == [
            (key[1], *first_occurrence[key])
            for key in line_keys
            if first_occurrence[key] != key
        ]
    assert len(actual) == 60 and 20 < len(set(first_occurrence.values())) < len(
        set(lines.values())
    )


def test_splits_shared_template_bucket_to_avoid_all_pairs_comparison(
    spark, tiled_members
):
    line_expr = "concat('This line follows a template, ', md5(string(id % 5000)), IF(id < 5000, '', '!'))"
    emptied_df = deduplicate_lines(
        spark.range(5050).selectExpr("id AS doc_id", f"{line_expr} AS text")
    ).filter("text = ''")
    assert collect_by_key(emptied_df, "removed_lines") == {
        doc_id + 5000: [(0, doc_id, 0)] for doc_id in range(50)
    }
    assert tiled_members == [0]


def _generate_survey_lines(count: int, answers: int) -> list[str]:
    rng = random.Random(count)
    return [
        "Survey answers were as follows: "
        + " ".join(rng.choices(["yes", "no"], k=answers))
        for _ in range(count)
    ]


def test_near_duplicate_lines_share_a_signature_after_any_bucket_split():
    rng = random.Random(3)
    similarity = EditSimilarity(3, 4)
    lines = ["".join(rng.choices("abcž🙂", k=rng.randint(1, 40))) for _ in range(3000)]
    for line in lines:
        variation = similarity.what_varies(rng.sample(lines, 4))
        edited_line = "".join(apply_random_edits(rng, line, 3, "abc"))
        assert set(similarity.signatures_within(line, variation, 1)) & set(
            similarity.signatures_within(edited_line, variation, 1)
        )


def test_splitting_small_vocabulary_templated_lines_misses_no_duplicates(spark):
    rng = random.Random(4)
    survey_lines = _generate_survey_lines(450, answers=16)
    lines = dict(
        enumerate(
            survey_lines
            + [
                "".join(apply_random_edits(rng, line, 3, "no "))
                for line in survey_lines[:150]
            ]
        )
    )
    first_occurrence = brute_force_components(lines, EditSimilarity().linked)
    deduplicated_df = deduplicate_lines(documents(spark, lines.items()), block_rows=16)
    assert collect_by_key(deduplicated_df, "removed_lines") == {
        doc_id: [(0, first_occurrence[doc_id], 0)]
        * (first_occurrence[doc_id] != doc_id)
        for doc_id in lines
    }
    assert 400 < len(set(first_occurrence.values())) < 500


def test_work_on_templated_lines_scales_subquadratically(
    spark, tiled_members, monkeypatch
):
    monkeypatch.setattr(linking, "_connect", lambda *args: ())
    for count in (8000, 32_000):
        deduplicate_lines(
            create_df(
                spark,
                "doc_id long, text string",
                enumerate(_generate_survey_lines(count, answers=24)),
            )
        )
    assert tiled_members[1] <= 6 * tiled_members[0] < 6 * 80_000


def test_handles_edge_case_rows(spark):
    long_line = " ".join(map(str, range(40_000)))
    cases = [
        (1, None, None),
        (2, "", ""),
        (3, "menu\n\n \nmenu\n", "menu\n\n \n"),
        (4, " menu\t\r", ""),
        (5, "menus\n\n", "menus\n\n"),
        (6, "twice\nmenu", "twice"),
        (6, "twice\nmenu", "twice"),
        (7, "menu\nown", "own"),
        (7, "another text\nwith that id", "another text\nwith that id"),
        (None, "last\nnameless", "nameless"),
        (8, "last", "last"),
        (9, long_line, long_line),
        (10, f"x{long_line}y\nkept", "kept"),
        (11, "again\n" * 20_000, "again\n"),
    ]
    docs = documents(spark, [case[:2] for case in cases])
    deduplicated_df = deduplicate_lines(docs)
    assert deduplicated_df.columns == [*docs.columns, "removed_lines"]
    assert_same_rows(
        collect_rows(deduplicated_df, "doc_id", "text", "row"),
        [(doc_id, text, "extra") for doc_id, _, text in cases],
    )


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="max_edits"):
        EditSimilarity(max_edits=4, chars_per_edit=4)
