"""Tests for speculative byte-pair encoding against the tokenizers library and a naive reference implementation."""

import json
import os
import random
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hirelake.llm.bpe import BpeTokenizer, decode_tokens, encode_texts
from hirelake.llm.merges import MergeTable
from tests.llm.corpus import documents, generate_prose
from tests.support import assert_same_rows, collect_by_key, collect_rows

TEXT_FRAGMENT_STRATEGY = st.sampled_from(
    [
        *"aeΣİß'’.7 \n\t\x1c\x85\xa0́ 　🙂中",
        "  ",
        "'s",
        "'LL",
        " the",
        "ing",
        "</w>",
        "<|endoftext|>",
    ]
)
TEXT_STRATEGY = st.lists(
    st.one_of(TEXT_FRAGMENT_STRATEGY, st.characters(exclude_categories=["Cs"])),
    max_size=25,
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request) -> tuple[BpeTokenizer, Tokenizer]:
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return BpeTokenizer(path), Tokenizer.from_file(str(path))


def _round_trip(reference: Tokenizer, text: str | None) -> tuple[list[int], str]:
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return ids, reference.decode(ids, skip_special_tokens=False)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
@example(["", ""])
@example(["é", "  a", "a \xa0 b", "<|startoftext|> <|ENDOFTEXT|>", "ΟΔΟΣ ΟΔΟΣ."])
def test_encode_and_decode_match_reference_tokenizer(both, texts):
    tokenizer, reference = both
    ids = tokenizer.encode(pa.array(["skipped", *texts])[1:])
    assert list(zip(ids.to_pylist(), tokenizer.decode(ids).to_pylist())) == [
        _round_trip(reference, text) for text in texts
    ]


def _apply_reference_merges(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    while candidates := [
        (merges.index(pair), index)
        for index, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        _, index = min(candidates)
        tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(25))
def test_falls_back_to_exact_merge_only_when_greedy_match_is_wrong(seed, monkeypatch):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) <= 5:
            tokens.append(left + right)
            merges.append((left, right))
    merge_table = MergeTable(
        [
            tuple(map(tokens.index, (left, right, left + right)))
            for left, right in merges
        ],
        len(tokens),
    )
    words = [
        "".join(chars)
        for length in range(1, 10)
        for chars in product("ab", repeat=length)
    ]
    words += ["".join(rng.choices("ab", k=length)) for length in (200, 201, 300)]
    char_ids = np.array(list(map(tokens.index, "".join(words))))
    lengths = np.array(list(map(len, words)))

    def split_by_word(encoding: np.ndarray, lengths: np.ndarray) -> list[list[str]]:
        return [
            [tokens[token_id] for token_id in token_ids if token_id >= 0]
            for token_ids in np.split(encoding, np.cumsum(lengths))[:-1]
        ]

    expected = [_apply_reference_merges(word, merges) for word in words]
    fallback_words = []
    original_merge = merge_table.merge_exactly
    monkeypatch.setattr(
        merge_table,
        "merge_exactly",
        lambda *args: fallback_words.extend(split_by_word(*args))
        or original_merge(*args),
    )
    assert split_by_word(merge_table.encode(char_ids, lengths), lengths) == expected
    proposed = split_by_word(merge_table.propose(char_ids, lengths), lengths)
    assert fallback_words == [
        list(word)
        for word, greedy_tokens, expected_tokens in zip(words, proposed, expected)
        if greedy_tokens != expected_tokens
    ]


def test_encode_handles_edge_case_rows(spark, both):
    (tokenizer, reference), rng = both, random.Random(7)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "It's 42"),
        (4, "It's 42"),
        (None, "nameless"),
    ]
    rows += [
        (5, generate_prose(rng, 3000) * 90),
        (6, "".join(rng.choices("aehnrst", k=100_000))),
    ]
    encoded = encode_texts(documents(spark, rows), tokenizer, round_trip=True)
    assert_same_rows(
        collect_rows(encoded),
        [(doc_id, *_round_trip(reference, text)) for doc_id, text in rows],
    )
    assert encode_texts(documents(spark, []), tokenizer).collect() == []


def test_decode_skips_invalid_token_ids(spark, both):
    tokenizer, reference = both
    rows = [(1, None), (2, []), (3, [3306, None, -1, 10**6, 995]), (4, [172, 253])]
    decoded = decode_tokens(
        documents(spark, rows, "doc_id long, token_ids array<int>"), tokenizer
    )
    assert collect_by_key(decoded, "decoded") == {
        1: "",
        2: "",
        3: reference.decode([3306, 995]),
        4: reference.decode([172, 253]),
    }


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"pre_tokenizer": None}, "byte-level"),
        ({"normalizer": {"type": "Strip"}}, "normalizers"),
    ],
)
def test_rejects_unsupported_tokenizer_config(tmp_path, change, complaint):
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
            encoding="utf-8"
        )
    )
    (tmp_path / "other.json").write_text(json.dumps(spec | change))
    with pytest.raises(ValueError, match=complaint):
        BpeTokenizer(tmp_path / "other.json")
