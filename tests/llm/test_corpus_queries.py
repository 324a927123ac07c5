"""Integration tests for the corpus queries and pipeline on the sample tables."""

import hashlib
import os
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Event

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hirelake.llm import definitions, mixing, queries
from hirelake.llm.quality import score_quality
from hirelake.sources.scratch import SHARED_FOLDER_SETTING, materialize
from tests.llm.corpus import documents, generate_prose
from tests.support import assert_same_rows

SAMPLE_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

QUERY_INPUT_TABLES = {
    queries.line_dedup: "documents",
    queries.license_scan: "documents",
    queries.url_filter: "pages",
    queries.ngram_jaccard_join: "documents",
    queries.bpe_round_trip: "documents",
    queries.quality_classifier: "documents",
    queries.embedding_dedup: "embeddings",
    queries.source_mix: "documents",
    queries.exact_dedup: "documents",
    queries.personal_data_scan: "documents",
    queries.phrase_collocations: "documents",
    queries.periodic_runs: "documents",
}


def _table(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    """Collect the rows of every query, running them concurrently since each is too small to use all cores."""

    def run_query(query):
        session = spark.newSession()
        conf_before = session.conf.getAll
        rows = query(session, sample_dir).collect()
        assert session.conf.getAll == conf_before
        return rows

    with ThreadPoolExecutor(max_workers=6) as pool:
        return dict(zip(QUERY_INPUT_TABLES, pool.map(run_query, QUERY_INPUT_TABLES)))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )


@pytest.fixture
def disturbed_jobs(spark):
    """Simulate losing the worker that holds all shuffle output, once per job. Yield the set of affected job IDs."""
    sc = spark.sparkContext
    job_ids = set()
    stop_event = Event()
    scheduler = sc._jsc.sc().dagScheduler()
    host = sc._jsc.env().blockManager().blockManagerId().host()

    def inject_worker_loss():
        while not stop_event.wait(0.05):
            if new_job_ids := set(sc.statusTracker().getActiveJobsIds()) - job_ids:
                job_ids.update(new_job_ids)
                scheduler.workerRemoved("worker", host, "lost on purpose")

    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inject_worker_loss)
        yield job_ids
        stop_event.set()
        future.result()


@pytest.mark.parametrize(
    "query",
    [query for query in QUERY_INPUT_TABLES if query is not queries.phrase_collocations],
)
def test_query_returns_one_row_per_input_row(results, sample_dir, query):
    ids = [
        next(iter(row.values()))
        for row in _table(sample_dir, QUERY_INPUT_TABLES[query])
    ]
    assert sorted(row[0] for row in results[query]) == sorted(ids)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_dedup, definitions.EXACT_DUPLICATE_GROUPS_SQL),
        (queries.ngram_jaccard_join, definitions.JACCARD_CLUSTERS_SQL),
        (queries.embedding_dedup, definitions.EMBEDDING_CLUSTERS_SQL),
        (queries.phrase_collocations, definitions.TOP_COLLOCATIONS_SQL),
    ],
    ids=["exact copies", "near copies", "near vectors", "collocations"],
)
def test_query_matches_reference_sql(results, sample_dir, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(
            f"{sample_dir}/{QUERY_INPUT_TABLES[query]}.parquet"
        ).create_view(QUERY_INPUT_TABLES[query])
        assert_same_rows(results[query], connection.execute(statement).fetchall())


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_dedup,
        queries.source_mix,
        queries.ngram_jaccard_join,
        queries.line_dedup,
        queries.embedding_dedup,
        queries.phrase_collocations,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, sample_dir, results, disturbed_jobs, query
):
    assert_same_rows(query(spark, sample_dir).collect(), results[query])
    assert len(disturbed_jobs) > 1


def test_token_digests_match_reference_tokenizer(results, sample_dir, library):
    expected = []
    for doc in _table(sample_dir, "documents"):
        token_ids = library.encode(doc["text"], add_special_tokens=False).ids
        decoded = library.decode(token_ids, skip_special_tokens=False)
        expected.append(
            (
                doc["doc_id"],
                len(token_ids),
                _sha256(" ".join(map(str, token_ids))),
                _sha256(decoded),
            )
        )
    assert_same_rows(results[queries.bpe_round_trip], expected)


def test_quality_predictions_match_held_out_labels(spark, data_root):
    docs, labels_df = (
        queries.read_table(spark, str(data_root / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    held_out_df = score_quality(docs, labels_df.filter("doc_id % 2 = 0")).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    is_correct = [row.keep == row.quality for row in held_out_df.collect()]
    assert len(is_correct) > 100 and sum(is_correct) >= 0.98 * len(is_correct)


def test_each_stage_processes_injected_documents(spark, sample_dir, library):
    docs_by_id = {doc["doc_id"]: doc for doc in _table(sample_dir, "documents")}
    high_quality_ids = [
        label["doc_id"] for label in _table(sample_dir, "labels") if label["quality"]
    ]
    words = max(
        (docs_by_id[doc_id]["text"] for doc_id in high_quality_ids), key=len
    ).split(" ")
    text = " ".join(reversed(words[:400]))
    injected_texts = {
        9001: text,
        9002: text,
        9003: f"{text} Added.",
        9004: "$$$ " * 99,
        9005: None,
        9006: "",
        None: text,
    }
    rows = [tuple(doc.values()) for doc in docs_by_id.values()]
    rows += [
        (doc_id, body, None, None, None)
        for doc_id, body in [*injected_texts.items(), (9002, text)]
    ]
    docs, retained_ids_per_stage = documents(spark, rows, SAMPLE_SCHEMA), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, materialize(
            stage(spark, docs, sample_dir), "stage"
        )
        assert docs.dtypes == input_dtypes
        retained_ids_per_stage.append(
            sorted(row.doc_id or 0 for row in docs.filter("source IS NULL").collect())
        )
    assert retained_ids_per_stage == [
        [0, 9001, 9002, 9002, 9003],
        [9002, 9003],
        [9002],
        [9002, 9002],
    ]

    encoded = (
        corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir)
        .select("doc_id", "token_ids")
        .collect()
    )
    expected = [
        (row.doc_id, library.encode(row.text, add_special_tokens=False).ids)
        for row in docs.collect()
    ]
    assert_same_rows(encoded, expected)


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality_classifier", [0, 3, 3, 4]),
        ("exact_dedup", [0, 2, 3, 4]),
        ("ngram_jaccard_join", [0, 1, 2, 3, 3, 4]),
        ("source_mix", [0, 0, 3, 3, 3, 3, 4]),
        ("bpe_round_trip", [0, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_null_empty_duplicate_and_very_long_texts(
    spark, sample_dir, tmp_path, stage, kept
):
    pq.write_table(
        pq.read_table(f"{sample_dir}/labels.parquet")[:0], tmp_path / "labels.parquet"
    )
    short_rows = [
        (1, None),
        (2, ""),
        (3, "said twice"),
        (3, "said twice"),
        (None, "without an id"),
    ]
    rows = [(*row, None, None, None) for row in short_rows] + [
        (4, " ".join(map(str, range(200_000))), "en", "long", 0)
    ]
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark, documents(spark, rows, SAMPLE_SCHEMA), str(tmp_path)
    )
    assert sorted(row.doc_id or 0 for row in result_df.collect()) == kept


def _max_prefix_share_deviation(sources: list[str]) -> float:
    """Return the largest deviation of any source from its overall share, over prefixes of at least 20% of the list."""
    ends = range(len(sources) // 5, len(sources))
    totals = Counter(sources).items()
    return max(
        abs(sources[:end].count(name) / end - total / len(sources))
        for name, total in totals
        for end in ends
    )


def test_pipeline_output_prefixes_match_source_weights(
    spark, sample_dir, tmp_path, monkeypatch, library
):
    rng = random.Random(21)
    docs = [
        {
            "doc_id": doc_id,
            "text": generate_prose(rng, 200),
            "lang": "en",
            "source": "abc"[doc_id % 3],
        }
        for doc_id in range(900)
    ]
    pq.write_table(pa.Table.from_pylist(docs), tmp_path / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/labels.parquet")[:0], tmp_path / "labels.parquet"
    )
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    dirs_before = set(shared_dir.iterdir())
    conf_before = spark.conf.getAll
    mixed_rows = corpus_pipeline.run(spark, str(tmp_path)).orderBy("position").collect()
    assert (
        len(set(shared_dir.iterdir()) - dirs_before) == 1
        and spark.conf.getAll == conf_before
    )
    assert [row.position for row in mixed_rows] == list(range(1350))
    assert (
        mixed_rows[0].token_ids
        == library.encode(
            docs[mixed_rows[0].doc_id]["text"], add_special_tokens=False
        ).ids
    )
    sources = [docs[row.doc_id]["source"] for row in mixed_rows]
    assert (
        Counter(sources) == {"a": 600, "b": 250, "c": 500}
        and _max_prefix_share_deviation(sources) < 0.06
    )

    monkeypatch.setattr(mixing, "golden_stride", lambda slots: 1)
    unmixed_df = corpus_pipeline.mix_to_weights(
        spark, queries.read_table(spark, str(tmp_path), "documents"), ""
    )
    assert (
        _max_prefix_share_deviation([row.source for row in unmixed_df.collect()]) > 0.5
    )


def test_pipeline_handles_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
