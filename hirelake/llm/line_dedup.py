"""Exact and near-duplicate line removal across a corpus, based on edit distance.

This is a partition-based string similarity join (Li et al., "Pass-Join", 2011). If two lines are at most ``k`` edits
apart and the shorter is split into ``k + 1`` segments, then some segment ``i`` appears unchanged in the longer, with at
most ``i`` edits before it and ``k - i`` after. Segments are indexed by length band, segment index and content. Each
line probes its own band and those of slightly shorter lines, using the substrings at each segment's few possible
offsets. Candidate pairs are verified with a banded bit-parallel edit distance.
"""

from dataclasses import dataclass
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from hirelake.llm.batches import splitmix64
from hirelake.llm.columns import evaluate_once, document_key, fingerprint
from hirelake.llm.linking import find_duplicate_members
from hirelake.llm.relational import matching
from hirelake.llm.steps import store, working_steps


def within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``.

    Each column of the distance matrix is stored as bit vectors of its positive and negative deltas, restricted to the
    ``2 * max_edits + 1`` diagonals that a qualifying alignment can reach (Myers, 1999; Hyyrö, 2003).
    """
    distance = abs(len(left) - len(right))
    if distance > max_edits:
        return False
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    band_mask = (1 << 2 * max_edits + 1) - 1
    target_bit = 1 << max_edits + len(left) - len(right)
    vert_neg = (1 << max_edits) - 1
    vert_pos = band_mask ^ vert_neg
    padded_left = [*[None] * max_edits, *left]
    for column, character in enumerate(right):
        match_mask = 0
        for candidate in reversed(padded_left[column : column + 2 * max_edits + 1]):
            match_mask = match_mask << 1 | (candidate == character)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        ) & band_mask
        distance += not diag_zero & target_bit
        if distance > max_edits:
            return False
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
    return True


def _substring_hashes(text: str, size: int) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    hashes = np.zeros(max(len(code_points) - size + 1, 0), np.uint64)
    for offset in range(size):
        hashes = (
            hashes * np.uint64(0x110001) + code_points[offset : offset + len(hashes)]
        )
    return splitmix64(hashes)


@dataclass(frozen=True)
class EditSimilarity:
    """Match lines within one edit per ``chars_per_edit`` characters of the shorter line, capped at ``max_edits``."""

    max_edits: int = 2
    chars_per_edit: int = 20

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < self.chars_per_edit:
            raise ValueError("max_edits must be at least 0 and below chars_per_edit")

    def _edits(self, length: int) -> int:
        return min(self.max_edits, length // self.chars_per_edit)

    def linked(self, left: str, right: str) -> bool:
        """Return whether two lines are within the allowed edit distance."""
        return within_edit_distance(
            left, right, self._edits(min(len(left), len(right)))
        )

    def features(self, content: str) -> np.ndarray:
        """Return the hashes of the line's character bigrams."""
        return _substring_hashes(content, 2)

    def tolerance(self, content: str) -> int:
        """Return the maximum bigram difference for a match. Each edit removes at most two and adds at most two."""
        return 4 * self._edits(len(content))

    def what_varies(self, sample: list[str]) -> bytes:
        """Return serialized segment boundaries that spread the sample's entropy evenly across segments."""
        length = sorted(map(len, sample))[len(sample) // 4]
        codes = np.array(
            [
                np.frombuffer(
                    line[:length].ljust(length).encode("utf-32-le"), np.uint32
                )
                for line in sample
            ]
        )
        match_rate = sum((codes == line).mean(axis=0) for line in codes) / len(codes)
        cum_entropy = np.cumsum(1e-6 - np.log(match_rate))
        split_points = (
            np.searchsorted(
                cum_entropy, np.linspace(0, cum_entropy[-1], self.max_edits + 2)[1:-1]
            )
            + 1
        )
        return np.array([0, *split_points, length], np.int64).tobytes()

    def signatures_within(
        self, content: str, boundaries: bytes, level: int
    ) -> np.ndarray:
        """Hash the segments between ``boundaries``, plus the shifted substrings that a similar line could match."""
        probes = {
            xxhash.xxh3_64_intdigest(
                content[start + shift : end + shift].encode(), segment
            )
            for segment, (start, end) in enumerate(
                pairwise(np.frombuffer(boundaries, np.int64).tolist())
            )
            for shift in range(max(-segment, -start), segment + 1)
        }
        return np.fromiter(probes, np.uint64).view(np.int64)

    def _probes(self, line: Column, length: Column, band: Column, edits: int) -> Column:
        """Build the index keys for a band that allows ``edits``. Unshifted keys in a line's own band are its segments.

        All lines in a band use the same segment size. The first half of the segments is anchored to the start of the
        line and the rest to its end, so their offsets do not depend on the exact line length.
        """
        segment_size = (band * self.chars_per_edit / (edits + 1)).cast("int")
        keys = []
        for segment in range(edits + 1):
            remaining = edits - segment
            start = (
                segment_size * segment
                if segment <= remaining
                else length - segment_size * (remaining + 1)
            )
            for shift in range(-min(segment, remaining), min(segment, remaining) + 1):
                keys.append(
                    xxhash64(
                        band,
                        lit(segment),
                        substring(line, start + shift + 1, segment_size),
                    )
                )
        return array(*keys)

    def signatures(self, line: Column, length: Column) -> Column:
        """Return the line's index keys for its own length band and, if it is near the boundary, the band below."""

        def build_band_keys(band: Column) -> Column:
            keys = empty_keys
            for edits in range(1, self.max_edits + 1):
                keys = when(
                    band >= edits, self._probes(line, length, band, edits)
                ).otherwise(keys)
            return keys

        empty_keys = array().cast("array<long>")
        own_band, min_band = (
            (chars / self.chars_per_edit).cast("int")
            for chars in (length, length - self.max_edits)
        )
        return array_union(
            build_band_keys(own_band),
            when(min_band < own_band, build_band_keys(min_band)).otherwise(empty_keys),
        )


def _explode_lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return one row per non-blank line, with its trimmed ``content`` and a ``name`` key that sorts in corpus order."""
    exploded = posexplode(split(text_column, "\n")).alias("line", "content")
    lines = docs.select(
        document_key(id_column, text_column).alias("_doc"), text_column
    ).select("_doc", exploded)
    line_key = struct(col("_doc").alias("doc"), "line").alias("name")
    return lines.filter(col("content").rlike("[^ \t\r]")).select(
        line_key, btrim(make_valid_utf8("content"), lit(" \t\r")).alias("content")
    )


def deduplicate_lines(
    docs: DataFrame,
    similarity: EditSimilarity = EditSimilarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_rows: int = 512,
) -> DataFrame:
    """Remove exact and near-duplicate lines from the documents, keeping the first line of each cluster.

    Texts are split on line feeds, and lines are compared after trimming spaces, tabs and carriage returns. A cluster
    is a connected component of matching lines. Its first line has the lowest id, then the lowest zero-based line
    number. All columns are preserved and ``removed_lines`` is added or replaced. It lists each removed ``line`` with
    the ``first_id`` and ``first_line`` of the retained line. ``block_rows`` limits how many lines are compared at once
    and does not affect the result.

    Every row is returned. Blank lines are preserved, null text stays null, and a text with all its lines removed
    becomes empty. Lines may be of any length. Null ids sort last, and rows with the same id and text get the same
    result. Empty input produces empty output.
    """
    lines = _explode_lines(docs, id_column, text_column)
    with working_steps(docs.sparkSession, "lines") as checkpoint:
        items = lines.withColumn("length", F.length("content")).select(
            monotonically_increasing_id().alias("id"),
            "name",
            fingerprint("content").alias("fingerprint"),
            similarity.signatures(col("content"), col("length")).alias("signatures"),
        )
        duplicates = find_duplicate_members(
            checkpoint(items),
            lambda keys: matching(lines, keys, "name").drop("name"),
            similarity,
            checkpoint,
            block_rows,
        )
        first = col("first")
        removal = struct(
            "name.line",
            first["doc"]["id"].alias("first_id"),
            first["line"].alias("first_line"),
        )
        removals = duplicates.groupBy(col("name.doc").alias("doc"))
        removals = store(
            removals.agg(sort_array(collect_list(removal)).alias("removed")),
            "removed-lines",
        )

    def rebuild_text(doc_lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), F.size(doc_lines) - 1), col("removed.line")
        )
        return array_join(
            transform(retained_indices, lambda index: doc_lines[index]), "\n"
        )

    keyed_docs = docs.select(
        document_key(id_column, text_column).alias("doc"), struct("*").alias("row")
    )
    row, removed = col("row"), col("removed")
    text = when(removed.isNull(), row[text_column]).otherwise(
        evaluate_once(split(row[text_column], "\n"), rebuild_text)
    )
    cleaned = row.withField(text_column, text).withField(
        "removed_lines", coalesce(removed, array())
    )
    return (
        keyed_docs.join(removals, "doc", "left")
        .select(cleaned.alias("row"))
        .select("row.*")
    )
