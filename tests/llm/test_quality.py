"""Tests for the quality classifier on held-out documents and for the effect of site priors on its scores."""

import math
import random

import pytest

from hirelake.llm.quality import QualitySettings, drop_low_quality, score_quality
from tests.llm.corpus import documents, generate_prose
from tests.support import assert_same_rows, collect_by_key, collect_rows, create_df

DOCUMENT_WITH_METADATA_SCHEMA = "doc_id long, text string, source string, lang string"
LABEL_SCHEMA = "doc_id long, quality int"


def _generate_corrupted_text(rng: random.Random) -> str:
    """Generate text that is deliberately corrupted in one of four ways."""
    words = generate_prose(rng, rng.randint(30, 200)).split()
    return rng.choice(
        [
            " | ".join(words),
            "$$$ ".join(words),
            " ".join(words).upper(),
            f"{words[0]} " * len(words),
        ]
    )


def test_drops_corrupted_and_keeps_clean_held_out_documents(spark):
    rng = random.Random(8)
    is_good = {doc_id: rng.random() < 0.8 for doc_id in range(900)}
    rows = [
        (
            doc_id,
            (
                generate_prose(rng, rng.randint(2, 300))
                if is_good[doc_id]
                else _generate_corrupted_text(rng)
            ),
            f"s{doc_id % 7}",
            "en",
        )
        for doc_id in is_good
    ]
    docs_df = documents(spark, rows, DOCUMENT_WITH_METADATA_SCHEMA)
    labels_df = create_df(
        spark, LABEL_SCHEMA, [(doc_id, int(is_good[doc_id])) for doc_id in range(500)]
    )
    filtered_df = drop_low_quality(
        docs_df, labels_df, QualitySettings(max_training_rows=400)
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_by_key(filtered_df, "score") == {
        doc_id: "extra" for doc_id in is_good if is_good[doc_id]
    }


@pytest.fixture(scope="module")
def by_site(salting_spark):
    """Score one unlabelled document per site, in a corpus whose text carries no quality signal."""
    labels_by_site = {
        ("good", "en"): [1] * 95 + [0] * 5,
        ("bad", "en"): [1] * 5 + [0] * 95,
        ("mixed", "news"): [1] * 90,
        ("mixed", "forum"): [0] * 30,
        ("sparse", "en"): [0],
        ("bad", "new"): [],
        (None, None): [],
    }
    labelled = [
        (site, label) for site, labels in labels_by_site.items() for label in labels
    ]
    rows = [
        (doc_id, "the same words", *site)
        for doc_id, site in enumerate(
            [*labels_by_site, *(site for site, _ in labelled)]
        )
    ]
    labels_df = create_df(
        salting_spark,
        LABEL_SCHEMA,
        [
            (doc_id, label)
            for doc_id, (_, label) in enumerate(labelled, len(labels_by_site))
        ],
    )
    scores = collect_by_key(
        score_quality(
            documents(salting_spark, rows, DOCUMENT_WITH_METADATA_SCHEMA), labels_df
        ),
        "score",
    )
    return {site: scores[doc_id] for doc_id, site in enumerate(labels_by_site)}


def test_host_and_path_determine_score_when_text_is_uninformative(by_site):
    assert by_site["good", "en"] > 0.9 and by_site["bad", "en"] < 0.1
    assert by_site["mixed", "news"] > 0.9 and by_site["mixed", "forum"] < 0.1


def test_sparse_sites_shrink_toward_parent_prior(by_site):
    assert by_site[None, None] == pytest.approx(190 / 321, abs=0.02)
    # Between-site variance is so high that each parent prior has a pseudo-count of just 2 against the one bad document.
    assert by_site["sparse", "en"] == pytest.approx(
        by_site[None, None] * 2 / 3 * 2 / 3, abs=0.005
    )
    assert by_site["bad", "new"] < 0.15


def _estimate_prior_strength(sites: list[tuple[list[float], float]]) -> float:
    """Estimate the prior strength by the method of moments, from each site's soft labels and prior mean."""
    excess_variance = sum(
        (sum(soft_labels) - len(soft_labels) * prior) ** 2 / len(soft_labels)
        - prior * (1 - prior)
        for soft_labels, prior in sites
    )
    correlation = excess_variance / sum(
        (len(soft_labels) - 1) * prior * (1 - prior) for soft_labels, prior in sites
    )
    return min(max(1 / correlation - 1, 2), 10_000) if correlation > 0 else 10_000


def _compute_smoothed_mean(
    soft_labels: list[float], prior: float, strength: float
) -> float:
    return (sum(soft_labels) + strength * prior) / (len(soft_labels) + strength)


def test_posteriors_match_reference_and_reduce_held_out_log_loss(spark):
    rng = random.Random(10)
    host_rates = {f"host{index}": rng.uniform(0.2, 0.8) for index in range(25)}
    site_rates = {
        (host, path): rate + rng.uniform(-0.2, 0.2)
        for host, rate in host_rates.items()
        for path in "abc"
    }
    sites = rng.choices(list(site_rates), k=1500)
    labels = [rng.random() < site_rates[site] for site in sites]
    texts = [
        (
            generate_prose(rng, 30)
            if is_good != (rng.random() < 0.3)
            else _generate_corrupted_text(rng)
        )
        for is_good in labels
    ]
    docs_df = documents(
        spark,
        ((doc_id, texts[doc_id], *site) for doc_id, site in enumerate(sites)),
        DOCUMENT_WITH_METADATA_SCHEMA,
    )
    scored_rows = sorted(
        score_quality(
            docs_df, create_df(spark, LABEL_SCHEMA, enumerate(map(int, labels[:1000])))
        ).collect()
    )
    soft_labels = [*labels[:1000], *(row.text_score for row in scored_rows[1000:])]

    def get_soft_labels(
        host: str, paths: str = "abc", exclude_id: int = -1
    ) -> list[float]:
        return [
            soft_labels[doc_id]
            for doc_id, site in enumerate(sites)
            if site[0] == host and site[1] in paths and doc_id != exclude_id
        ]

    global_mean = _compute_smoothed_mean(soft_labels, 0.5, 2)
    host_strength = _estimate_prior_strength(
        [(get_soft_labels(host), global_mean) for host in host_rates]
    )
    sibling_means = {
        (host, path): _compute_smoothed_mean(
            get_soft_labels(host, "abc".replace(path, "")), global_mean, host_strength
        )
        for host, path in site_rates
    }
    path_strength = _estimate_prior_strength(
        [(get_soft_labels(*site), prior) for site, prior in sibling_means.items()]
    )
    for row, (host, path) in zip(scored_rows, sites):
        host_share = _compute_smoothed_mean(
            get_soft_labels(host, exclude_id=row.doc_id), global_mean, host_strength
        )
        path_share = _compute_smoothed_mean(
            get_soft_labels(host, path, row.doc_id), host_share, path_strength
        )
        odds = [
            prob / (1 - prob)
            for prob in (
                row.score,
                row.text_score,
                path_share,
                _compute_smoothed_mean(labels[:1000], 0.5, 2),
            )
        ]
        assert (row.host_share, row.path_share) == pytest.approx(
            (host_share, path_share)
        )
        assert odds[0] == pytest.approx(odds[1] * odds[2] / odds[3])

    def log_loss(score_col: str) -> float:
        return (
            -sum(
                math.log(row[score_col] if labels[row.doc_id] else 1 - row[score_col])
                for row in scored_rows[1000:]
            )
            / 500
        )

    assert log_loss("score") < log_loss("text_score") - 0.02


def test_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(9)
    rows = [
        (doc_id, generate_prose(rng, 50) if doc_id % 4 else "$$$ " * 40, "site", "en")
        for doc_id in range(100, 180)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id, *_ in rows] + [
        (None, 0),
        (3, None),
        (4, 1),
        (4, 1),
        (999, 0),
    ]
    edge_cases = [
        (1, None, False),
        (2, " \n", False),
        (3, generate_prose(rng, 2000), True),
        (None, generate_prose(rng, 40), True),
    ]
    edge_cases += [(4, generate_prose(rng, 60), True)] * 2 + [
        (5, "$$$ " * 500_000, False)
    ]
    docs_df = documents(
        spark,
        rows + [(doc_id, text, None, None) for doc_id, text, _ in edge_cases],
        DOCUMENT_WITH_METADATA_SCHEMA,
    )
    scores_df = score_quality(docs_df, create_df(spark, LABEL_SCHEMA, labels)).filter(
        "doc_id < 100 OR doc_id IS NULL"
    )
    assert_same_rows(
        collect_rows(scores_df, "doc_id", "keep"),
        [(doc_id, keep) for doc_id, _, keep in edge_cases],
    )


def test_keeps_all_non_empty_documents_without_labels(spark):
    labels_df = create_df(spark, LABEL_SCHEMA, [])
    rows = [(1, "$$$", "a", "en"), (2, "text", "b", "en"), (3, "", "b", "en")]
    assert collect_by_key(
        score_quality(documents(spark, rows, DOCUMENT_WITH_METADATA_SCHEMA), labels_df),
        "keep",
    ) == {1: True, 2: True, 3: False}
    assert (
        score_quality(
            documents(spark, [], DOCUMENT_WITH_METADATA_SCHEMA), labels_df
        ).collect()
        == []
    )
