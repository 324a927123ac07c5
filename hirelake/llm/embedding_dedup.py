"""Near-duplicate vector detection using sorted random projections (Charikar, 2002).

Each pass hashes every vector to a 64-bit key of random projection signs and sorts the vectors of a label by that key,
which places similar vectors near each other. Each vector is compared with a window of preceding vectors, and the
verified edges from all passes are merged into connected components. Windows are defined over ranks, so the work stays
balanced however the vectors cluster.

Embeddings often share a common direction, which would give them all the same signs. Vectors are therefore centered on
their label's mean before projection, while cosine similarity is verified on the uncentered vectors. The number of
passes needed still depends on the data, so recall is estimated at runtime: sampled vectors get a *probe*, a synthetic
neighbor exactly at the threshold that is sorted with the real vectors. Passes are added until enough probes have
landed within one window of their source vector.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    forall,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    zeroifnull,
    zip_with,
)

from hirelake.llm.batches import to_list_array, map_batch_slices
from hirelake.llm.columns import fingerprint
from hirelake.llm.relational import bounded_sample, with_prefix_sums
from hirelake.llm.steps import CheckpointFn, store, working_steps
from hirelake.llm.tiles import map_tiles
from hirelake.llm.vector_links import count_links, compute_centroids, normalize_rows
from hirelake.operators.graph import connected_components
from hirelake.operators.relational import first_per_key, union_all
from hirelake.operators.skew import lookup_join

log = logging.getLogger(__name__)

_KEY_BITS = 64

# Each chunk of consecutive ranks is one tile, which also includes the last window of the previous chunk.
_WINDOWS_PER_CHUNK = 6

# Number of passes shuffled together. Each pass adds its own copy of the vectors to the shuffle.
_PASSES_PER_BATCH = 2


@dataclass(frozen=True)
class EmbeddingDedupSettings:
    """Cosine similarity threshold, neighbors compared per pass, and target recall for pairs at the threshold.

    Recall is estimated using at most ``probes`` probe vectors.
    """

    min_cosine: float = 0.93
    window: int = 512
    recall: float = 0.995
    probes: int = 2000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine < 1 and 0 < self.recall < 1 and self.window > 0):
            raise ValueError(
                "min_cosine and recall must lie between 0 and 1, and window above 0"
            )

    def passes(self, num_vectors: int) -> int:
        """Estimate the passes needed for a label with ``num_vectors`` uniformly distributed vectors.

        A single pass is exact if one window covers them all.
        """
        if num_vectors <= self.window + 1:
            return 1
        bit_match_prob = 1 - math.acos(self.min_cosine) / math.pi
        recall_per_pass = bit_match_prob ** (math.log2(num_vectors / self.window) + 1)
        return math.ceil(math.log(1 - self.recall) / math.log(1 - recall_per_pass))

    def further_passes(self, completed_passes: int, miss_rate: float) -> int:
        """Return how many passes to add given the probe miss rate so far. The total at most triples."""
        if miss_rate <= 1 - self.recall:
            return 0
        factor = (
            math.log(1 - self.recall) / math.log(miss_rate)
            if miss_rate < 1
            else math.inf
        )
        return max(math.ceil(completed_passes * min(factor - 1, 2)), _PASSES_PER_BATCH)


def _make_probe_vector(
    unit_vector: np.ndarray, vector_id: int, settings: EmbeddingDedupSettings
) -> np.ndarray:
    """Return a random unit vector whose cosine similarity to ``unit_vector`` equals the threshold."""
    orthogonal = np.random.default_rng([settings.seed, 1, vector_id]).standard_normal(
        len(unit_vector)
    )
    orthogonal -= orthogonal @ unit_vector * unit_vector
    return settings.min_cosine * unit_vector + math.sqrt(
        1 - settings.min_cosine**2
    ) * orthogonal / (np.linalg.norm(orthogonal) or 1)


def _compute_sort_keys(
    passes: range, settings: EmbeddingDedupSettings, points: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    dims = points["vector"].value_lengths().to_numpy()
    for dim in np.unique(dims):
        batch = points.filter(dims == dim)
        vectors = normalize_rows(batch["vector"])
        for row in np.flatnonzero(batch["is_probe"]):
            vectors[row] = _make_probe_vector(
                vectors[row], batch["id"][row].as_py(), settings
            )
        vectors -= batch["centre"].flatten().to_numpy().reshape(vectors.shape)
        rng = np.random.default_rng([settings.seed, 0, passes.start])
        signs = vectors @ rng.standard_normal((dim, len(passes) * _KEY_BITS)) > 0
        keys = np.packbits(signs, axis=1).view(">i8").astype(np.int64)
        yield batch.select(["id", "space", "is_probe"]).append_column(
            "keys", to_list_array(keys)
        )


def _label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the lowest index in its connected component, given edges from ``src`` to ``dst``."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != labels[labels]).any():
            labels = labels[labels]
        unmerged = labels[src] != labels[dst]
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
    return labels


def _link_window_neighbors(
    settings: EmbeddingDedupSettings, stretch: pa.RecordBatch, _: int
) -> Iterator[tuple[int, int]]:
    """Yield a reduced edge set with the same connectivity as all matching pairs at most one window apart."""
    stretch = stretch.sort_by("offset")
    space_codes = stretch["space"].dictionary_encode().indices.to_numpy()
    for rows in np.split(
        np.arange(len(stretch)), np.flatnonzero(np.diff(space_codes)) + 1
    ):
        unit_vectors = normalize_rows(stretch["vector"].take(rows))
        ids = stretch["id"].to_numpy()[rows]
        src_chunks, dst_chunks = [], []
        for start in range(0, len(rows), settings.window):
            lookback_start = max(start - settings.window, 0)
            end = start + settings.window
            src, dst = np.nonzero(
                unit_vectors[start:end] @ unit_vectors[lookback_start:end].T
                >= settings.min_cosine
            )
            src, dst = src + start, dst + lookback_start
            in_window = (dst < src) & (src - dst <= settings.window)
            src_chunks.append(src[in_window])
            dst_chunks.append(dst[in_window])
        root_ids = ids[
            _label_components(
                len(rows), np.concatenate(src_chunks), np.concatenate(dst_chunks)
            )
        ]
        yield from zip(
            ids[root_ids != ids].tolist(), root_ids[root_ids != ids].tolist()
        )


def _ranks(
    points: DataFrame,
    centroids: DataFrame,
    passes: range,
    settings: EmbeddingDedupSettings,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Return the rank of each vector and probe in every pass as ``offsets``. Probes do not shift other ranks."""
    centroid = coalesce("centre", array_repeat(lit(0.0), size("vector"))).alias(
        "centre"
    )
    with_centroids = lookup_join(points, centroids, "space").select(
        "id", "space", "is_probe", centroid, "vector"
    )
    schema = "id long, space string, is_probe boolean, keys array<long>"
    keys = checkpoint(
        map_batch_slices(
            with_centroids,
            partial(_compute_sort_keys, passes, settings),
            schema,
            slice_size=1 << 17,
        )
    )
    keys = keys.select(
        "id", "space", "is_probe", posexplode("keys").alias("pass", "key")
    )
    sort_columns = ["pass", "space", "key", "id", "is_probe"]
    ranks = with_prefix_sums(
        keys, sort_columns, checkpoint, offset=(~col("is_probe")).cast("long")
    )
    return checkpoint(
        ranks.groupBy("id", "is_probe").agg(
            sort_array(collect_list("offset")).alias("offsets")
        )
    )


def _build_window_edges(
    points: DataFrame,
    ranks: DataFrame,
    passes: int,
    settings: EmbeddingDedupSettings,
    checkpoint: CheckpointFn,
) -> DataFrame:
    ranked = checkpoint(
        points.select("id", "space", "vector").join(
            ranks.filter(~col("is_probe")), "id"
        )
    )
    offset = col("offset")
    chunk_size = settings.window * _WINDOWS_PER_CHUNK
    chunk_ids = sequence(
        floor(offset / chunk_size), floor((offset + settings.window) / chunk_size)
    )
    edge_dfs = []
    for pass_batch in batched(range(passes), _PASSES_PER_BATCH):
        exploded = ranked.withColumn(
            "offset", explode(F.slice("offsets", pass_batch[0] + 1, len(pass_batch)))
        )
        exploded = exploded.drop("offsets").withColumn("group", explode(chunk_ids))
        tiles = exploded.withColumns(dict.fromkeys(("low", "high", "block"), lit(0)))
        edge_dfs.append(
            checkpoint(
                map_tiles(
                    tiles, partial(_link_window_neighbors, settings), ("one", "other")
                )
            )
        )
    return union_all(edge_dfs)


def _find_recalled_probes(ranks: DataFrame, window: int) -> DataFrame:
    """Return the ids of vectors whose probe ranked within one window of them in at least one pass."""
    vector_ranks, probe_ranks = (
        ranks.filter(col("is_probe") == is_probe).drop("is_probe")
        for is_probe in (False, True)
    )
    rank_gaps = zip_with(
        "offsets",
        "probe",
        lambda vector_rank, probe_rank: F.abs(vector_rank - probe_rank),
    )
    return (
        vector_ranks.join(probe_ranks.toDF("id", "probe"), "id")
        .filter(array_min(rank_gaps) <= window)
        .select("id")
    )


def _find_components(
    points: DataFrame, settings: EmbeddingDedupSettings, checkpoint: CheckpointFn
) -> DataFrame:
    """Return each linked ``id``, roots included, with its component's lowest id (``group``) and first-pass ``rank``."""
    (max_space_size,) = (
        points.groupBy("space").count().agg(zeroifnull(F.max("count"))).first()
    )
    centroids = checkpoint(compute_centroids(points, "space", settings.window + 1))
    probes = checkpoint(
        bounded_sample(
            lookup_join(points, centroids, "space", "left_semi"), settings.probes, "id"
        )
    )
    edge_dfs = []
    passes = range(settings.passes(max_space_size))
    while passes:
        points_and_probes = union_all(
            df.withColumn("is_probe", lit(df is probes)) for df in (points, probes)
        )
        ranks = _ranks(points_and_probes, centroids, passes, settings, checkpoint)
        edge_dfs.append(
            _build_window_edges(points, ranks, len(passes), settings, checkpoint)
        )
        if not passes.start:
            first_ranks = ranks.filter(~col("is_probe")).select(
                "id", col("offsets")[0].alias("rank")
            )
            # Measure recall on isolated vectors only: a vector in a cluster can connect through any near duplicate.
            linked_ids = (
                edge_dfs[0]
                .select(explode(array("one", "other")).alias("id"))
                .distinct()
            )
            num_isolated = (
                probes := checkpoint(probes.join(linked_ids, "id", "left_anti"))
            ).count()
        probes = checkpoint(
            probes.join(
                _find_recalled_probes(ranks, settings.window), "id", "left_anti"
            )
        )
        miss_rate = probes.count() / max(num_isolated, 1)
        log.info(
            "%d passes found %.1f%% of %d probes",
            passes.stop,
            100 * (1 - miss_rate),
            num_isolated,
        )
        passes = range(
            passes.stop, passes.stop + settings.further_passes(passes.stop, miss_rate)
        )
    components = connected_components(union_all(edge_dfs).distinct()).toDF(
        "id", "group"
    )
    return components.union(
        components.select("group").distinct().select("group", "group")
    ).join(first_ranks, "id")


def _summarize_components(
    members: DataFrame, settings: EmbeddingDedupSettings, checkpoint: CheckpointFn
) -> DataFrame:
    """Return each member's ``fingerprint``, ``component_id`` and ``other_rows`` (links excluding exact duplicates)."""
    component_ids = checkpoint(
        members.groupBy("group").agg(F.min("first_id").alias("component_id"))
    )
    summary = lookup_join(members.drop("vector"), component_ids, "group")
    summary = summary.join(
        count_links(members, settings.min_cosine, settings.window, checkpoint),
        "id",
        "left",
    )
    return summary.select(
        "fingerprint", "component_id", col("rows").alias("other_rows")
    )


def cluster_embeddings(
    vectors: DataFrame,
    settings: EmbeddingDedupSettings = EmbeddingDedupSettings(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Cluster near-duplicate vectors, returning each row's integer id, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked when they have the same label and dimension and their cosine similarity is at least
    ``min_cosine``. Pairs below the threshold are never linked, and identical vectors always are. ``component_id`` is
    the lowest id in the row's connected component.

    A row is never linked if its id or label is null, or if its vector is null, empty, all zeros or has a null or
    non-finite element. Such rows are kept. Duplicate rows are linked to each other. Other columns are ignored, and
    empty input returns an empty result.
    """
    row_id = col("row_id")
    vector = col("vector")
    label = col("label")
    rows = vectors.select(id_column, vector_column, label_column).toDF(
        "row_id", "vector", "label"
    )
    is_valid_vector = forall(vector, lambda value: F.abs(value) < math.inf) & exists(
        vector, lambda value: value != 0
    )
    is_valid_row = row_id.isNotNull() & label.isNotNull() & is_valid_vector
    rows = rows.withColumn(
        "fingerprint", when(is_valid_row, fingerprint(label, vector))
    )
    with working_steps(vectors.sparkSession, "embeddings") as checkpoint:
        fingerprints = checkpoint(rows.select("row_id", "fingerprint"))
        distinct = fingerprints.dropna().groupBy("fingerprint")
        distinct = checkpoint(
            distinct.agg(F.min(row_id).alias("first_id"), count("*").alias("copies"))
        )
        indexed = with_prefix_sums(
            distinct, ["first_id", "fingerprint"], checkpoint, id=1
        )
        points = first_per_key(
            rows.dropna(subset="fingerprint"), "fingerprint", ["row_id"]
        )
        points = points.select(
            "fingerprint", "vector", fingerprint(label, size(vector)).alias("space")
        )
        points = checkpoint(indexed.join(points, "fingerprint"))
        summary = _summarize_components(
            checkpoint(
                points.join(_find_components(points, settings, checkpoint), "id")
            ),
            settings,
            checkpoint,
        )
        results = distinct.join(summary, "fingerprint", "left").select(
            "fingerprint",
            (col("copies") - 1 + zeroifnull("other_rows")).alias("n_links"),
            coalesce("component_id", "first_id").alias("component_id"),
        )
        component_id = coalesce("component_id", row_id)
        clusters = lookup_join(fingerprints, checkpoint(results), "fingerprint").select(
            row_id.alias(id_column),
            zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(row_id).alias("kept"),
        )
        return store(clusters, "embedding-classes")
