"""Test corpus builders and brute-force reference implementations of the corpus operators."""

import random
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import combinations
from string import ascii_lowercase

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    id name row key doc first line content words found base digest suspect label host path rule shape size group offset
    fingerprint score keep kept spans vector decoded times _values _word _bits _salt _rank _doc shard phrase count
    opened runs collapsed redacted slot position _top""".split()


def documents(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with a dummy column for each conflicting name not already in the schema."""
    df = create_df(spark, schema, rows).repartition(3)
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def generate_prose(rng: random.Random, words: int) -> str:
    """Generate synthetic sentences from a Zipf-like vocabulary in which short words are the most frequent."""

    def sample_word() -> str:
        rank = int(2 ** rng.uniform(0, 14))
        return "".join(
            random.Random(rank).choices(ascii_lowercase, k=2 + rank.bit_length() // 2)
        )

    return " ".join(
        f"{sample_word()}." if index % 11 == 10 else sample_word()
        for index in range(words)
    ).capitalize()


def apply_random_edits(
    rng: random.Random, tokens: Sequence[str], num_edits: int, vocabulary: Sequence[str]
) -> list[str]:
    """Return a copy of ``tokens`` with random insertions, deletions and substitutions."""
    tokens = list(tokens)
    for _ in range(num_edits):
        index = rng.randint(0, len(tokens))
        tokens[index : index + rng.randint(0, 1)] = rng.choices(
            vocabulary, k=rng.randint(0, 1)
        )
    return tokens


def brute_force_components(items: Mapping, is_linked: Callable[..., bool]) -> dict:
    """Map each key to the smallest key in its connected component by testing every pair."""
    component_ids = {key: key for key in items}
    for left, right in combinations(items, 2):
        if component_ids[left] != component_ids[right] and is_linked(
            items[left], items[right]
        ):
            min_id, max_id = sorted((component_ids[left], component_ids[right]))
            component_ids = {
                key: min_id if value == max_id else value
                for key, value in component_ids.items()
            }
    return component_ids


def brute_force_periodic_runs(
    words: Sequence[str], min_words: int = 24, min_repeats: int = 3
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each periodic run by trying every period, keeping the smallest per span."""
    period_by_span = {}
    word_ids = np.unique(words, return_inverse=True)[1]
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        for start, end in boundaries.reshape(-1, 2).tolist():
            if end + period - start >= max(min_words, min_repeats * period):
                period_by_span.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def without_repeats(words: Sequence[str], runs: Iterable[tuple[int, int, int]]) -> str:
    """Join the words into text, dropping everything after the first period of each run."""
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return " ".join(
        word for index, word in enumerate(words) if index not in dropped_indices
    )
