"""Score document quality by combining a text classifier with source priors from hierarchical empirical Bayes.

A logistic regression on language-agnostic text features scores each document on its own. Corpus-wide aggregates then
give each host, and each path within a host, a posterior share of good documents. Hosts are shrunk toward the corpus
and paths toward their host, with the amount of shrinkage estimated from the variance between sites. The final score
applies the text's likelihood ratio to the leave-one-out posterior of the document's path.
"""

import math
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    log,
    tanh,
    try_divide,
    when,
    zeroifnull,
)

from hirelake.llm.batches import (
    to_list_array,
    map_values,
    get_bytes_and_offsets,
    splitmix64,
    split_words,
)
from hirelake.llm.columns import document_key, fingerprint, text_or_empty
from hirelake.llm.relational import bounded_sample, exclude_by_key
from hirelake.llm.steps import CheckpointFn, store, working_steps
from hirelake.operators.skew import lookup_join

# ASCII character classes. Any other ASCII character counts as a symbol, and non-ASCII characters as the first class.
_CHARACTER_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " \t\r",
    "\n",
    ".?",
    ",;:'\"()-",
)

# Smoothing terms added to ratio denominators so that very short texts do not produce extreme values.
_EXTRA_CHARACTERS, _EXTRA_WORDS = 20, 10

_RIDGE, _NEWTON_STEPS = 1.0, 25

# Prior strength bounds, in documents. The lower applies when sites differ completely, the upper when they are identical.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 10_000.0


@dataclass(frozen=True)
class QualitySettings:
    """Host and path columns, the minimum score to keep a document, and the maximum number of labelled training rows."""

    host_column: str = "source"
    path_column: str = "lang"
    min_score: float = 0.5
    max_training_rows: int = 20_000


def _character_class_ratios(texts: pa.Array) -> np.ndarray:
    symbol_class = len(_CHARACTER_CLASSES)
    continuation_class = len(_CHARACTER_CLASSES) + 1
    class_by_byte = np.repeat(
        [symbol_class, continuation_class, 0], [128, 64, 64]
    ).astype(np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES):
        class_by_byte[list(characters.encode())] = class_id
    data, offsets = get_bytes_and_offsets(texts)
    counts = [
        np.bincount(class_ids, minlength=continuation_class)[:continuation_class]
        for class_ids in np.split(class_by_byte[data], offsets[1:-1])
    ]
    return np.array(counts)[:, 1:] / (
        np.sum(counts, axis=1, keepdims=True) + _EXTRA_CHARACTERS
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text: character class ratios, short, long and repeated word ratios, and log word count."""
    text_indices, word_ids, vocabulary = split_words(texts)

    def count_per_text(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(texts))

    def count_duplicates(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        keys = np.sort(indices << 40 | values)
        return count_per_text(keys[1:][keys[1:] == keys[:-1]] >> 40)

    word_lengths, word_ids, unsigned_ids = (
        pc.utf8_length(vocabulary).to_numpy()[word_ids],
        word_ids.astype(np.int64),
        word_ids.astype(np.uint64),
    )
    trigram_hashes = (
        splitmix64(
            splitmix64(unsigned_ids[:-2] << 32 | unsigned_ids[1:-1]) + unsigned_ids[2:]
        )
        >> 24
    ).astype(np.int64)
    in_same_text = text_indices[:-2] == text_indices[2:]
    counts = (
        count_per_text(text_indices[word_lengths == 1]),
        count_per_text(text_indices[(word_lengths > 1) & (word_lengths <= 4)]),
        count_per_text(text_indices[word_lengths > 15]),
        count_per_text(
            text_indices[1:][
                (text_indices[1:] == text_indices[:-1])
                & (word_ids[1:] == word_ids[:-1])
            ]
        ),
        count_duplicates(text_indices, word_ids),
        count_duplicates(text_indices[2:][in_same_text], trigram_hashes[in_same_text]),
    )
    word_counts = count_per_text(text_indices)
    ratios = (count / (word_counts + _EXTRA_WORDS) for count in counts)
    return np.column_stack(
        [_character_class_ratios(texts), *ratios, np.log1p(word_counts)]
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, list[float]]:
    """Fit a ridge logistic regression by Newton's method on standardised features. Return its intercept and weights."""
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    design_matrix = np.column_stack([np.ones(len(labels)), (features - mean) / scale])
    weights = np.zeros(design_matrix.shape[1])
    ridge = _RIDGE * np.eye(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities))
        ) @ design_matrix + ridge
        weights += np.linalg.solve(
            hessian, design_matrix.T @ (labels - probabilities) - ridge @ weights
        )
    return (
        float(weights[0] - weights[1:] @ (mean / scale)),
        (weights[1:] / scale).tolist(),
    )


def _fit_text_model(df: DataFrame, max_training_rows: int) -> tuple[Column, float]:
    """Fit the text model. Return the log odds that a row is good given its ``features``, and the prior log odds."""
    labelled_df = bounded_sample(
        df.filter(col("label").isNotNull() & col("has_words")),
        max_training_rows,
        "name",
    )
    sample = labelled_df.select("features", "label").toArrow()
    labels = sample["label"].to_numpy()
    prior_log_odds = math.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    if len(np.unique(labels)) < 2:
        return lit(prior_log_odds), prior_log_odds
    features = np.stack(sample["features"].to_numpy())
    intercept, weights = _fit_logistic(features, labels)
    # Clip each feature to its training range so that a single outlier cannot dominate the score.
    ranges = enumerate(
        zip(features.min(axis=0).tolist(), features.max(axis=0).tolist())
    )
    clipped = (
        least(greatest(col("features")[index], lit(low)), lit(high))
        for index, (low, high) in ranges
    )
    return (
        sum(
            (feature * weight for feature, weight in zip(clipped, weights)),
            lit(intercept),
        ),
        prior_log_odds,
    )


def _sigmoid(log_odds: Column) -> Column:
    return (1 + tanh(log_odds / 2)) / 2


def _estimate_prior_strength(sites_df: DataFrame) -> float:
    """Estimate the strength, in documents, of a beta prior centred on each site's ``parent`` share.

    Uses the method of moments. For a site with ``n`` documents, the number of good documents has variance
    ``n * v * (1 + (n - 1) / (strength + 1))``, where ``v`` is the variance of a single document.
    """
    size = col("size")
    parent_share = col("parent")
    binomial_variance = size * parent_share * (1 - parent_share)
    excess_variance = F.sum(
        ((col("good") - size * parent_share) ** 2 - binomial_variance) / size
    )
    (correlation,) = sites_df.agg(
        zeroifnull(
            try_divide(excess_variance, F.sum(binomial_variance * (size - 1) / size))
        )
    ).first()
    return max(_WEAKEST_PRIOR, 1 / max(correlation, 1 / (_STRONGEST_PRIOR + 1)) - 1)


def _with_site_shares(df: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Add ``host_share`` and ``path_share``, the leave-one-out posterior shares of good documents for each row."""
    size, good, host_size, host_good, soft_label = map(
        col, ("size", "good", "host_size", "host_good", "belief")
    )
    paths_df = checkpoint(
        df.groupBy("path", "host").agg(
            F.count("*").alias("size"), F.sum(soft_label).alias("good")
        )
    )
    hosts_df = paths_df.groupBy("host").agg(
        F.sum(size).alias("size"), F.sum(good).alias("good")
    )
    (corpus_share,) = paths_df.agg(
        (zeroifnull(F.sum(good)) + 1) / (zeroifnull(F.sum(size)) + 2)
    ).first()
    host_strength = _estimate_prior_strength(
        hosts_df.withColumn("parent", lit(corpus_share))
    )

    def compute_host_share(
        excluded_size: Column | int, excluded_good: Column
    ) -> Column:
        return (host_good - excluded_good + host_strength * corpus_share) / (
            host_size - excluded_size + host_strength
        )

    paths_df = checkpoint(
        lookup_join(
            paths_df, hosts_df.toDF("host", "host_size", "host_good"), "host"
        ).drop("host")
    )
    path_strength = _estimate_prior_strength(
        paths_df.filter(size < host_size).withColumn(
            "parent", compute_host_share(size, good)
        )
    )
    joined_df = lookup_join(df.drop("host"), paths_df, "path").withColumn(
        "host_share", compute_host_share(1, soft_label)
    )
    path_share = (good - soft_label + path_strength * col("host_share")) / (
        size - 1 + path_strength
    )
    return joined_df.withColumn("path_share", path_share)


def _compute_scores(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualitySettings,
    id_column: str,
    text_column: str,
) -> DataFrame:
    host = fingerprint(settings.host_column)
    text = text_or_empty(text_column)
    passthrough_columns = [
        document_key(id_column, text_column).alias("name"),
        host.alias("host"),
        fingerprint(host, settings.path_column).alias("path"),
        text.rlike(r"\S").alias("has_words"),
    ]
    df = map_values(
        docs,
        passthrough_columns,
        text,
        lambda texts: [to_list_array(extract_text_features(texts))],
        "features array<double>",
    )
    mean_labels_df = labels.groupBy(col(id_column).alias("id")).agg(
        avg((col("quality") > 0).cast("int")).alias("label")
    )
    with working_steps(docs.sparkSession, "quality") as checkpoint:
        df = checkpoint(
            df.join(mean_labels_df, col("name.id") == col("id"), "left").drop("id")
        )
        text_log_odds, prior_log_odds = _fit_text_model(df, settings.max_training_rows)
        soft_label = coalesce("label", _sigmoid(text_log_odds)).alias("belief")
        df = df.select(
            "name",
            "host",
            "path",
            "has_words",
            text_log_odds.alias("text_odds"),
            soft_label,
        )
        clipped_share = least(greatest("path_share", lit(1e-9)), lit(1 - 1e-9))
        score = _sigmoid(
            col("text_odds") - prior_log_odds + log(clipped_share / (1 - clipped_share))
        )
        scored_df = _with_site_shares(df, checkpoint).select(
            "name",
            _sigmoid(col("text_odds")).alias("text_score"),
            "host_share",
            "path_share",
            when(col("has_words"), score).otherwise(0.0).alias("score"),
        )
        return store(
            scored_df.withColumn("keep", col("score") >= settings.min_score),
            "quality-scores",
        )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``text_score``, ``host_share``, ``path_share``, combined ``score`` and ``keep`` flag.

    ``labels`` must have the id column and ``quality`` (1 for good, 0 for bad). Null labels and labels with no
    matching document are ignored, and multiple labels for one document are averaged. With no labels, every non-blank
    text scores 0.5.

    Null or blank text scores 0. Texts may be of any length. A null host or path is treated as a regular site. Rows
    with a null id are scored as unlabelled, duplicate rows are counted individually, and other columns are ignored.
    Empty input gives an empty result.
    """
    scores_df = _compute_scores(docs, labels, settings, id_column, text_column)
    return scores_df.select(col("name.id").alias(id_column), *scores_df.columns[1:])


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that ``score_quality`` flags as ``keep``, with all their columns.

    Null and blank texts are therefore dropped. Rows with the same id and text are kept or dropped together, and empty
    input gives an empty result.
    """
    rejected_df = (
        _compute_scores(docs, labels, settings, id_column, text_column)
        .filter(~col("keep"))
        .select("name")
    )
    return exclude_by_key(docs, document_key(id_column, text_column), rejected_df)
