"""Detect and collapse periodic runs (consecutively repeated word sequences) using block convolution.

A run repeats its period at least three times, so over a span of two periods each word equals the word one period
later. That span contains a full block of any size up to the period. At each dyadic scale, the words are therefore
split into blocks, and each block is matched against the window at an offset of one to two blocks. A single exact
convolution gives the sum of squared differences at every shift, which is zero where the block matches. Each matching
offset is a seed that is extended word by word in both directions. Complexity is n log² n for a text of n words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    format_string,
    get,
    sha2,
    size,
    when,
)

from hirelake.functions.measures import integer_divide
from hirelake.llm import ntt
from hirelake.llm.batches import map_values, splitmix64, split_words
from hirelake.llm.columns import text_or_empty

_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)


@dataclass(frozen=True)
class PeriodicRunSettings:
    """Detection settings. A run must span at least ``min_words`` words and at least ``min_repeats`` periods.

    ``max_block`` is the largest block size and must be a power of two. Longer periods are found by searching
    additional windows at that size, so it does not affect the result.
    """

    min_words: int = 24
    min_repeats: int = 3
    max_block: int = ntt.MAX_SIZE // 2

    def __post_init__(self) -> None:
        if not 3 <= self.min_repeats <= self.min_words:
            raise ValueError(
                "min_repeats must be at least 3, and min_words at least min_repeats"
            )
        if (
            self.max_block.bit_count() != 1
            or not 0 < self.max_block <= ntt.MAX_SIZE // 2
        ):
            raise ValueError(
                f"max_block must be a power of two up to {ntt.MAX_SIZE // 2}"
            )

    def scales(self, num_words: int) -> Iterator[tuple[int, range]]:
        """Yield each block size needed for a text of ``num_words`` words, with its window offsets in blocks."""
        block_size = min(1 << (self.min_words // 3).bit_length() - 1, self.max_block)
        min_gap = 0
        while (
            block_size < self.max_block
            and block_size * self.min_repeats * min_gap <= num_words
        ):
            yield block_size, range(min_gap, 2)
            block_size, min_gap = 2 * block_size, 1
        if block_size == self.max_block:
            yield block_size, range(
                min_gap, num_words // (block_size * self.min_repeats) + 1
            )


def find_block_occurrences(
    word_ids: np.ndarray,
    block_size: int,
    gaps: range,
    transform: ntt.NumberTheoreticTransform,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each gap, yield the starts and match distances of blocks that recur ``gap`` to ``gap + 1`` blocks later.

    There are no false negatives. Sums are taken modulo the prime, so about one non-matching shift in seven million is
    a false positive.
    """
    num_blocks = len(word_ids) // block_size
    values = ntt.centered_mod(
        np.pad(word_ids, (0, (num_blocks + 2) * block_size - len(word_ids)))
    )
    spectra = transform.forward(
        np.pad(values.reshape(-1, block_size), ((0, 0), (0, block_size)))
    )
    # A window spans two blocks. Shifting a block into the second half only changes the signs of its spectrum.
    window_spectra = spectra[:-1] + spectra[1:] * transform.forward(
        np.eye(1, 2 * block_size, block_size)
    )
    reversed_spectra = transform.forward(
        np.pad(
            values.reshape(-1, block_size)[:num_blocks, ::-1],
            ((0, 0), (1, block_size - 1)),
        )
    )
    prefix_sums = np.append(
        0, np.cumsum(ntt.centered_mod(values * values).astype(np.int64))
    )
    square_sums = ntt.centered_mod(
        prefix_sums[block_size:-1] - prefix_sums[: -block_size - 1]
    ).reshape(-1, block_size)
    for gap in range(gaps.start, min(gaps.stop, num_blocks)):
        products = transform.inverse(
            ntt.centered_mod(
                reversed_spectra[: num_blocks - gap] * window_spectra[gap:num_blocks]
            )
        )[:, block_size:]
        # The inverse scales the products by 2 * block_size, so this is block_size times the sum of squared differences.
        mismatch = ntt.centered_mod(
            (square_sums[: num_blocks - gap, :1] + square_sums[gap:num_blocks])
            * block_size
            - products
        )
        block_indices, shifts = np.nonzero(mismatch == 0)
        yield block_indices * block_size, gap * block_size + shifts


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the longest common prefix, in time proportional to that length."""
    max_length, offset = min(len(left), len(right)), 0
    while offset < max_length:
        end = min(2 * offset + 256, max_length)
        mismatches = left[offset:end] != right[offset:end]
        if mismatches.any():
            return offset + int(mismatches.argmax())
        offset = end
    return max_length


class _RunFinder:
    """Find periodic runs in the concatenated words of a batch of texts, as (start, end, period) rows."""

    def __init__(
        self,
        word_ids: np.ndarray,
        text_indices: np.ndarray,
        text_offsets: np.ndarray,
        settings: PeriodicRunSettings,
    ) -> None:
        self._codes = word_ids
        self._owners = text_indices
        self._bounds = text_offsets
        self._settings = settings
        self._checksums = np.append(
            np.uint64(0), np.cumsum(splitmix64(word_ids.astype(np.uint64)))
        )
        self._runs = np.empty((0, 3), np.int64)

    def _squares(
        self, positions: np.ndarray, distances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and periods of candidate squares (two consecutive full periods).

        Within a run, a square starts either at the seed or one period before it.
        """
        text_indices, periods = np.tile(self._owners[positions], 2), np.tile(
            distances, 2
        )
        starts = np.append(positions, positions - distances)
        in_bounds = (
            (periods > 0)
            & (starts >= self._bounds[text_indices])
            & (starts + 2 * periods <= self._bounds[text_indices + 1])
        )
        starts, periods = starts[in_bounds], periods[in_bounds]
        first, middle, last = (
            self._checksums[starts + step * periods] for step in range(3)
        )
        checksums_match = middle - first == last - middle
        return starts[checksums_match], periods[checksums_match]

    def _extend(
        self, starts: np.ndarray, periods: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Extend candidate squares into new maximal runs.

        The periods must be longer than those of all known runs and within a factor of 2 of each other. A square
        inside a run with a shorter period belongs to no other run (Fine and Wilf, 1965), so it is skipped, and every
        remaining period is the smallest period of its run.
        """
        max_ends = np.maximum.accumulate(np.append(0, self._runs[:, 1]))
        is_new = (
            max_ends[np.searchsorted(self._runs[:, 0], starts, "right")]
            < starts + 2 * periods
        )
        word_ids = self._codes
        stride = len(self._codes) + 1
        seed_keys = np.unique(periods[is_new] * stride + starts[is_new])
        index = 0
        while index < len(seed_keys):
            period, seed = divmod(int(seed_keys[index]), stride)
            text_start, text_end = self._bounds[
                self._owners[seed] : self._owners[seed] + 2
            ]
            match_length = _common_prefix_length(
                word_ids[seed:text_end], word_ids[seed + period : text_end]
            )
            if match_length >= period:
                start = seed - _common_prefix_length(
                    word_ids[text_start:seed][::-1],
                    word_ids[text_start : seed + period][::-1],
                )
                end = seed + period + match_length
                if end - start >= max(
                    self._settings.min_words, self._settings.min_repeats * period
                ):
                    yield start, end, period
            index = np.searchsorted(seed_keys, seed_keys[index] + match_length, "right")

    def find(self, transform: ntt.NumberTheoreticTransform) -> np.ndarray:
        """Return all runs, sorted by start and then period."""
        word_counts = np.diff(self._bounds)
        settings = self._settings
        for block_size, gaps in settings.scales(int(word_counts.max())):
            is_long_enough = word_counts >= max(
                settings.min_words, settings.min_repeats * block_size * gaps.start
            )
            positions = np.flatnonzero(np.repeat(is_long_enough, word_counts))
            for block_starts, distances in find_block_occurrences(
                self._codes[positions], block_size, gaps, transform
            ):
                starts, periods = self._squares(positions[block_starts], distances)
                _, exponents = np.frexp(periods)
                for exponent in np.unique(exponents):
                    runs = np.vstack(
                        [
                            self._runs,
                            *self._extend(
                                starts[exponents == exponent],
                                periods[exponents == exponent],
                            ),
                        ]
                    )
                    self._runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
        return self._runs


def _find_and_collapse_runs(
    texts: pa.Array, settings: PeriodicRunSettings
) -> tuple[pa.Array, pa.Array]:
    text_indices, word_ids, vocabulary = split_words(texts)
    text_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    starts, ends, periods = (
        _RunFinder(word_ids, text_indices, text_offsets, settings)
        .find(ntt.NumberTheoreticTransform())
        .T
    )
    fields = {
        "start": starts - text_offsets[text_indices[starts]],
        "length": ends - starts,
        "period": periods,
    }
    runs = pa.ListArray.from_arrays(
        np.searchsorted(starts, text_offsets), pa.record_batch(fields).to_struct_array()
    )

    start_counts, end_counts = (
        np.bincount(positions, minlength=len(word_ids) + 1)
        for positions in (starts + periods, ends)
    )
    kept_positions = np.flatnonzero(np.cumsum(start_counts - end_counts)[:-1] == 0)
    words = pa.ListArray.from_arrays(
        np.searchsorted(kept_positions, text_offsets),
        vocabulary.take(word_ids[kept_positions]),
    )
    return runs, pc.binary_join(words, pa.scalar(" ", vocabulary.type))


def collapse_periodic_runs(
    docs: DataFrame,
    settings: PeriodicRunSettings = PeriodicRunSettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``runs`` (sorted by start, then period) and ``collapsed`` text, without a shuffle.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Each run has a ``start``, a ``length``
    and its smallest ``period``, and is maximal: no adjacent word extends it. Runs may overlap or be nested. The
    collapsed text drops every word after the first period of any run and joins the rest with single spaces.

    Null or blank text has no runs and collapses to an empty string. Texts and periods may be of any length. Ids are
    passed through even if null or duplicated, other columns are ignored, and empty input gives an empty result.
    """
    texts = text_or_empty(text_column)
    return map_values(
        docs,
        [id_column],
        texts,
        lambda batch: _find_and_collapse_runs(batch, settings),
        _RESULT_SCHEMA,
        1 << 18,
    )


def summarise_runs(runs_df: DataFrame) -> DataFrame:
    """Summarise ``collapse_periodic_runs`` output as each row's id, ``n_runs``, most repetitive run and digests.

    The most repetitive run has the highest length-to-period ratio, reported in thousandths as ``exponent_milli``.
    Ties go to the first run, and its columns are null if there are no runs. The digests are for comparing results.
    """

    def pick_more_repetitive(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    def format_run(run: Column) -> Column:
        return format_string("%d,%d,%d\n", run["start"], run["length"], run["period"])

    return runs_df.withColumn(
        "_top", aggregate("runs", get("runs", 0), pick_more_repetitive)
    ).select(
        runs_df.columns[0],
        size("runs").cast("long").alias("n_runs"),
        "_top.*",
        integer_divide(col("_top.length") * 1000, col("_top.period")).alias(
            "exponent_milli"
        ),
        sha2(array_join(F.transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )
