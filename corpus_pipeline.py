"""Pipeline that turns raw documents into a tokenised training mix: filter, deduplicate, mix and encode.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve the document schema. See each underlying operator for how it handles null, empty, very long and duplicate
rows. All stages accept empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size, struct

from hirelake.llm.bpe import encode_texts
from hirelake.llm.exact_dedup import drop_exact_copies
from hirelake.llm.jaccard_join import ShingleSimilarity, drop_near_duplicates
from hirelake.llm.mixing import mix_sources
from hirelake.llm.quality import drop_low_quality
from hirelake.llm.queries import TRAINING_MIX, read_table, load_training_tokenizer
from hirelake.llm.relational import with_row_index
from hirelake.llm.steps import step_settings
from hirelake.sources.scratch import IterationState


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the ``labels`` table."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the highest id."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% Jaccard similarity on five-word shingles), keeping the lowest id per cluster."""
    return drop_near_duplicates(docs, ShingleSimilarity(words=5, percent=80))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match each source's target share of words, in schedule order."""
    return mix_sources(docs, TRAINING_MIX).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, SHA-256 of the decoded text and ``position`` in the mix."""
    indexed_docs = with_row_index(docs, "position").select(
        struct("doc_id", "position").alias("row"), "text"
    )
    return encode_texts(
        indexed_docs, load_training_tokenizer(), id_column="row", round_trip=True
    ).select(
        "row.doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        sha2("decoded", 256).alias("decoded_sha256"),
        "row.position",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mix", mix_to_weights),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialised in shared storage for the next stage, then its intermediate data is released.
    """
    docs = read_table(spark, sf_dir, "documents")
    state = IterationState("corpus")
    with step_settings(spark):
        for _, stage in STAGES:
            docs = state.advance(spark, partial(stage, spark, docs, sf_dir))
    return docs
