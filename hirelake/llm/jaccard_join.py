"""Exact Jaccard similarity self-join on word shingles, using PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

The Hamming distance between similar sets is small, with a bound that depends on their size. The shingle domain is
hashed into parts, and each part into three cells. A signature hashes a set's shingles in two of the three cells of a
part, so it takes two differences to change all signatures of a part. Sets in the same size band use the same number of
parts, large enough that at least one signature is unchanged. A set near the top of its band also emits signatures for
the next band.

Unrelated sets tend to collide on signatures that cover few shingles. To limit this, there are more parts than the bound
requires, and a set emits only the signatures that cover the most shingles, enough that the allowed differences cannot
change them all. As in prefix filtering, all sets rank signatures in the same order. Of two similar sets, the one whose
prefix ends earlier in that order therefore has an unchanged signature that both emit.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, monotonically_increasing_id

from hirelake.llm.batches import (
    hash_texts,
    to_list_array,
    map_values,
    splitmix64,
    split_words,
)
from hirelake.llm.columns import document_key, text_or_empty
from hirelake.llm.linking import find_duplicate_members
from hirelake.llm.relational import matching, exclude_by_key
from hirelake.llm.steps import store, working_steps

_CELLS = 3
_PART_COUNT_FACTOR = 1.1
_BAND_GROWTH = 1.5

# A set dominated by shared boilerplate has barely more distinctive shingles than its allowed Hamming distance. Its
# part count is multiplied by this factor so that those shingles rarely collide in a cell.
_SPARSE_PARTS = 64


@dataclass(frozen=True)
class ShingleSimilarity:
    """Match texts whose sets of ``words``-word shingles have a Jaccard similarity of at least ``percent`` percent.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``words`` words forms a single
    shingle, and a text with no words has no shingles and never matches. Shingles are compared by their 64-bit hashes.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be at least 1, and percent from 1 to 100")

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted hashes of each text's distinct shingles."""
        text_indices, word_ids, vocabulary = split_words(pc.ascii_lower(texts))
        word_hashes = np.append(
            hash_texts(vocabulary)[word_ids], np.zeros(self.words, np.uint64)
        )
        word_counts = np.bincount(text_indices, minlength=len(texts))
        ends = np.cumsum(word_counts)
        words_left = ends[text_indices] - np.arange(len(text_indices))
        shingles = np.zeros(len(text_indices), np.uint64)
        for offset in range(self.words):
            shingles = splitmix64(
                shingles
                + word_hashes[offset : offset + len(text_indices)]
                * (offset < words_left)
            )
        sets = []
        for start, count in zip((ends - word_counts).tolist(), word_counts.tolist()):
            text_shingles = np.sort(
                shingles[start : start + min(count, max(count - self.words + 1, 1))]
            )
            sets.append(
                np.concatenate(
                    [
                        text_shingles[:1],
                        text_shingles[1:][text_shingles[1:] != text_shingles[:-1]],
                    ]
                )
            )
        return sets

    def _differences(self, size: int) -> int:
        """Return the maximum Hamming distance between a set of this size and any set it matches."""
        return size * (100 - self.percent) // self.percent

    def _band(self, size: int) -> int:
        return math.ceil(
            math.log(
                _PART_COUNT_FACTOR * (self._differences(size) + 1) / 2, _BAND_GROWTH
            )
        )

    def _band_signatures(
        self, shingles: np.ndarray, num_parts: int, max_distance: int
    ) -> np.ndarray:
        cells = (shingles % np.uint64(num_parts * _CELLS)).astype(np.intp)
        cell_sizes = np.bincount(cells, minlength=num_parts * _CELLS).reshape(
            _CELLS, num_parts
        )
        cell_sums = np.zeros((_CELLS, num_parts), np.uint64)
        np.add.at(cell_sums.reshape(-1), cells, shingles)
        salts = np.arange(
            num_parts << 32, (num_parts << 32) + cell_sums.size, dtype=np.uint64
        ).reshape(cell_sums.shape)
        signatures = (cell_sums.sum(axis=0) - cell_sums + salts).view(np.int64)
        rank_keys = (
            cell_sizes.sum(axis=0) - cell_sizes
        ) << 32 | signatures & 0xFFFFFFFF
        # One difference can change a part's top-ranked signature. Changing all of the part's emitted signatures takes
        # a second difference once its lowest-ranked one is emitted too.
        cutoffs = np.sort(
            np.concatenate([rank_keys.max(axis=0), rank_keys.min(axis=0)])
        )
        is_emitted = rank_keys >= cutoffs[-max_distance - 1]
        is_empty = rank_keys[is_emitted] >> 32 == 0
        # Replace empty signatures with one sentinel, so all sets that need one share a bucket.
        return (
            np.append(signatures[is_emitted][~is_empty], num_parts)
            if is_empty.any()
            else signatures[is_emitted]
        )

    def _signatures(
        self, shingles: np.ndarray, set_size: int, part_multiplier: int
    ) -> np.ndarray:
        """Compute signatures for ``shingles``, a subset of a set with ``set_size`` shingles."""
        if not (max_distance := self._differences(set_size)):
            return np.empty(0, np.int64)
        bands = range(
            self._band(set_size), self._band(set_size * 100 // self.percent) + 1
        )
        part_counts = (
            math.ceil(_BAND_GROWTH**band) * part_multiplier for band in bands
        )
        return np.concatenate(
            [
                self._band_signatures(shingles, num_parts, max_distance)
                for num_parts in part_counts
            ]
        )

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """Return the set's signatures. Any two distinct matching sets share at least one."""
        return self._signatures(shingles, len(shingles), 1)

    def what_varies(self, sample: list[bytes]) -> bytes:
        """Profile a sample of serialized sets for ``signatures_within``.

        The result packs the part multiplier for the uncommon shingles, followed by the shingles found in most sets.
        """
        shingles, doc_freqs = np.unique(
            self.features(b"".join(sample)), return_counts=True
        )
        is_common = 2 * doc_freqs > len(sample)
        part_multiplier = (
            _SPARSE_PARTS
            if doc_freqs[is_common].sum() > doc_freqs[~is_common].sum()
            else 1
        )
        return np.append(np.uint64(part_multiplier), shingles[is_common]).tobytes()

    def signatures_within(
        self, content: bytes, packed_profile: bytes, level: int
    ) -> np.ndarray:
        """Compute signatures without the common shingles, rehashing the rest into new parts for this ``level``.

        Removing the common shingles never increases the Hamming distance between two sets.
        """
        shingles = self.features(content)
        profile = self.features(packed_profile)
        uncommon_shingles = splitmix64(
            np.setdiff1d(shingles, profile[1:], assume_unique=True) + np.uint64(level)
        )
        return np.unique(
            self._signatures(uncommon_shingles, len(shingles), int(profile[0]))
        )

    def features(self, content: bytes) -> np.ndarray:
        """Deserialize a set into its shingle hashes."""
        return np.frombuffer(content, np.uint64)

    def tolerance(self, content: bytes) -> int:
        """Return the maximum Hamming distance between the serialized set and any set it matches."""
        return self._differences(len(content) // 8)

    def linked(self, left: bytes, right: bytes) -> bool:
        """Return whether the exact Jaccard similarity of two serialized sets meets the threshold."""
        merged = np.sort(self.features(left + right), kind="stable")
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * intersection_size >= self.percent * (
            len(merged) - intersection_size
        )


def _cluster_texts(
    texts: DataFrame, similarity: ShingleSimilarity, block_rows: int
) -> DataFrame:
    """Cluster rows by ``text``, returning each row's ``name``, ``n_shingles`` and ``first``.

    ``first`` is the lowest ``name`` in the row's cluster, or null if that is the row's own name.
    """

    def compute_features(values: pa.Array) -> tuple:
        sets = similarity.shingle_sets(values)
        fingerprints = [
            xxhash.xxh3_128_hexdigest(shingles) if len(shingles) else None
            for shingles in sets
        ]
        return (
            list(map(len, sets)),
            fingerprints,
            to_list_array([similarity.signatures(shingles) for shingles in sets]),
        )

    def serialize_shingles(values: pa.Array) -> tuple:
        return ([shingles.tobytes() for shingles in similarity.shingle_sets(values)],)

    def load_contents(requested: DataFrame) -> DataFrame:
        return map_values(
            matching(texts, requested, "name"),
            ["id"],
            col("text"),
            serialize_shingles,
            "content binary",
        )

    with working_steps(texts.sparkSession, "shingles") as checkpoint:
        schema = "n_shingles long, fingerprint string, signatures array<long>"
        items = map_values(texts, ["name"], col("text"), compute_features, schema)
        items = checkpoint(items.withColumn("id", monotonically_increasing_id()))
        duplicates = find_duplicate_members(
            items, load_contents, similarity, checkpoint, block_rows
        )
        return store(
            items.select("name", "n_shingles").join(duplicates, "name", "left"),
            "near-copies",
        )


def _select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(
        document_key(id_column, text_column).alias("name"),
        text_or_empty(text_column).alias("text"),
    )


def cluster_by_jaccard(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_rows: int = 512,
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id``, the lowest id in its connected component.

    Null and blank texts never match, and texts may be of any length. Null ids sort last, so ``component_id`` is null
    only if all ids in the cluster are null. Duplicate rows each produce an output row. Other columns are ignored.
    Empty input returns an empty result. ``block_rows`` limits the sets compared at once and does not affect results.
    """
    clusters = _cluster_texts(
        _select_keyed_texts(docs, id_column, text_column), similarity, block_rows
    )
    component_id = coalesce("first", "name")["id"]
    return clusters.select(
        col("name.id").alias(id_column),
        "n_shingles",
        component_id.alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_rows: int = 512,
) -> DataFrame:
    """Keep the document with the lowest id in each ``cluster_by_jaccard`` cluster, preserving all columns.

    All null and blank texts are kept. Rows with the same id and text count as one document and are kept or dropped
    together. Empty input returns an empty result.
    """
    clusters = _cluster_texts(
        _select_keyed_texts(docs, id_column, text_column), similarity, block_rows
    )
    duplicate_keys = clusters.filter(col("first").isNotNull()).select("name")
    return exclude_by_key(docs, document_key(id_column, text_column), duplicate_keys)
