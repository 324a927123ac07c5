"""Entry points that run each corpus operator on a full table in a data directory, using production settings.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url) and ``embeddings`` (vec_id, embedding, label), each stored as ``<name>.parquet``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    concat_ws,
    regexp_extract,
    sha2,
    size,
    transform,
)

from hirelake.llm.bpe import BpeTokenizer, encode_texts
from hirelake.llm.collocations import (
    PhraseSettings,
    find_frequent_phrases,
    score_collocations,
    top_collocations,
)
from hirelake.llm.embedding_dedup import EmbeddingDedupSettings, cluster_embeddings
from hirelake.llm.exact_dedup import exact_copy_groups
from hirelake.llm.jaccard_join import ShingleSimilarity, cluster_by_jaccard
from hirelake.llm.license_scan import scan_licenses
from hirelake.llm.line_dedup import deduplicate_lines
from hirelake.llm.mixing import MixConfig, mix_sources, cyclic_weights
from hirelake.llm.periodic_runs import collapse_periodic_runs, summarise_runs
from hirelake.llm.pii import PiiModel, detect_pii
from hirelake.llm.pii_candidates import STRICT_KINDS
from hirelake.llm.pii_examples import generate_annotated_examples
from hirelake.llm.quality import score_quality
from hirelake.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls, url_path
from hirelake.operators.skew import lookup_join
from hirelake.sources.files import join_path

URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

TRAINING_MIX = MixConfig(cyclic_weights(3, 1, 2), volume=1.5, max_repeats=2)

TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(join_path(data_dir, f"{table_name}.parquet"))


def load_training_tokenizer(tokenizer_dir: str | None = None) -> BpeTokenizer:
    """Load the tokenizer from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise ValueError(
            f"pass the folder that holds {TOKENIZER_FILE}, or name it in TOKENIZER_DIR"
        )
    return BpeTokenizer(Path(resolved_dir, TOKENIZER_FILE))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus from each document.

    Matching is fuzzy: it allows one edit per 20 characters, up to a maximum of two edits.
    """
    deduped = deduplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped.select(
        "doc_id",
        "text",
        size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their positions."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Templates are learned from document labels, joined on the document id at the end of the URL path. A page is bad if
    its document is low quality or toxic. Unlabelled pages are classified by the template they match.
    """
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id")
    labels = labels.agg(
        bool_or((col("quality") == 0) | (col("toxic") == 1)).alias("bad")
    )
    doc_id = regexp_extract(
        url_path(col("url")), r"/([0-9]+)(?:\.\w+|/)?\z", 1
    ).try_cast("long")
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    return classify_urls(lookup_join(pages, labels, "doc_id"), URL_RULES)


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity of three-word shingles."""
    return cluster_by_jaccard(
        read_table(spark, data_dir, "documents"), ShingleSimilarity(words=3, percent=90)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    encoded = encode_texts(
        read_table(spark, data_dir, "documents"),
        load_training_tokenizer(tokenizer_dir),
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and keep flag, using its source as the host and its language as the path."""
    return score_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def _count_spans(kind: str) -> Column:
    return (
        size(F.filter("spans", lambda span: span["kind"] == kind))
        .cast("long")
        .alias(f"n_{kind}")
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and cluster within its label, at a cosine similarity threshold of 0.93."""
    return cluster_embeddings(
        read_table(spark, data_dir, "embeddings"),
        EmbeddingDedupSettings(min_cosine=0.93),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return mix_sources(read_table(spark, data_dir, "documents"), TRAINING_MIX).usage()


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return exact_copy_groups(read_table(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, among two- to four-word phrases that occur at least 30 times.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts of its weakest split, and
    ``n`` is the language's total word count.
    """
    phrases = find_frequent_phrases(
        read_table(spark, data_dir, "documents"),
        PhraseSettings(min_count=30, max_words=4),
    )
    ranked = top_collocations(
        score_collocations(phrases, fragment_percent=80), per_language=2000
    )
    aliases = {"count": "a", "left_count": "l", "right_count": "r", "total_words": "n"}
    return ranked.withColumnsRenamed(aliases).select(
        "lang", "rank", "phrase", *aliases.values(), "score"
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, returning counts and a digest for ``STRICT_KINDS`` along with all spans."""
    detected = detect_pii(
        read_table(spark, data_dir, "documents"),
        PiiModel.fit(generate_annotated_examples(spark)),
    )
    strict_spans = F.filter("spans", lambda span: span["kind"].isin(*STRICT_KINDS))
    return detected.select(
        "doc_id",
        *map(_count_spans, STRICT_KINDS),
        sha2(_format_spans(strict_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
        size("spans").cast("long").alias("n_spans"),
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's run count, its most repetitive run, and digests of all runs and the collapsed text."""
    return summarise_runs(
        collapse_periodic_runs(read_table(spark, data_dir, "documents"))
    )
