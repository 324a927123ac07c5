"""Tests for model accuracy on held-out data and for target leakage. All personal data is synthetic."""

import math
import random
import shutil
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import date_from_unix_date

from hirelake.models import employee_matching, queries
from hirelake.session import clone_session
from hirelake.tables import Tables
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_records,
    collect_rows,
    create_df,
)


def _compute_roc_auc(labelled_scores) -> float:
    positives, negatives = (
        np.array([score for label, score in labelled_scores if label is target])
        for target in (True, False)
    )
    return float(np.mean((np.sign(positives[:, None] - negatives[None, :]) + 1) / 2))


def _copy_with_updated_rows(source_dir, target_dir, table: str, ids, **updates) -> str:
    """Copy a data directory, apply `updates` to the rows of `table` with the given IDs, and return the new path."""
    for path in source_dir.glob("*.parquet"):
        shutil.copyfile(path, target_dir / path.name)
    original = pq.read_table(source_dir / f"{table}.parquet")
    rows = [
        row | updates if row[original.column_names[0]] in ids else row
        for row in original.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, original.schema), target_dir / f"{table}.parquet"
    )
    return str(target_dir)


def test_offer_acceptance_meets_min_auc_without_target_leakage(
    spark, data_root, tmp_path
):
    source_dir = data_root / "sf0.01"
    scored = collect_by_key(
        queries.offer_acceptance_model(spark, str(source_dir)),
        "accepted",
        "accept_probability",
    )
    assert _compute_roc_auc(scored.values()) >= 0.65
    relabelled_dir = _copy_with_updated_rows(
        source_dir,
        tmp_path,
        "offers",
        scored,
        offer_status="declined",
        accepted_date=None,
    )
    rescored = collect_by_key(
        queries.offer_acceptance_model(spark, relabelled_dir), "accept_probability"
    )
    assert rescored == pytest.approx(
        {offer_id: probability for offer_id, (_, probability) in scored.items()},
        abs=1e-9,
    )


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.55), ("sf0.1", 0.62)])
def test_attrition_risk_meets_min_auc_and_matches_observed_rate(
    spark, data_root, scale, least_area
):
    scored = collect_rows(
        queries.attrition_risk_model(spark, str(data_root / scale)),
        "has_left",
        "exit_probability",
    )
    attrition_rate, mean_probability = np.mean(scored, axis=0)
    assert _compute_roc_auc(scored) > least_area
    assert mean_probability == pytest.approx(attrition_rate, abs=0.03)


def test_attrition_risk_ignores_events_after_cohort_date(spark, exports):
    def predict_attrition(last_exit_date, post_cohort_rating):
        exit_dates = ["2024-03-01", "2024-09-01", None, None, last_exit_date]
        employees = [
            (
                "2023-01-01",
                "terminated" if exit_date else "active",
                exit_date,
                f"ic{n % 2}",
            )
            for n, exit_date in enumerate(exit_dates)
        ]
        data_dir = exports(
            employees=make_records(
                "start_date status termination_date job_level", *employees
            ),
            performance_reviews=make_records(
                "employee_id rating submitted_date",
                ("001", "1", "2023-12-01"),
                ("005", post_cohort_rating, "2025-01-01"),
            ),
        )
        return collect_by_key(
            queries.attrition_risk_model(spark, data_dir),
            "has_left",
            "exit_probability",
        )

    with_exit = predict_attrition("2025-06-30", "1")
    without_exit = predict_attrition("2025-07-01", "5")
    assert set(with_exit) == {"003", "004", "005"}
    assert (with_exit["005"], without_exit["005"][0]) == (
        (True, pytest.approx(without_exit["005"][1])),
        False,
    )


@pytest.mark.parametrize(
    "model", [queries.offer_acceptance_model, queries.attrition_risk_model]
)
def test_edge_case_rows_get_valid_probabilities(spark, odd_dir, model):
    probabilities = [row[-1] for row in collect_rows(model(spark, odd_dir))]
    assert probabilities and all(0 < probability < 1 for probability in probabilities)


def test_offer_acceptance_learns_synthetic_pay_effect(spark, exports):
    training_offers = [
        (str(pay), "accepted" if pay > 30_000 else "declined")
        for pay in range(24_000, 36_000, 100)
    ]
    offers = [("001", "2024-05-01", *offer) for offer in training_offers]
    offers += [
        ("001", "2025-05-01", pay, None)
        for pay in ("25k", "to be agreed", "EUR 35.000")
    ]
    data_dir = exports(
        offers=make_records(
            "application_id offer_date offer_amount offer_status", *offers
        ),
        applications=[{"job_id": "001"}],
        job_requisitions=make_records(
            "job_level location", ("IC1", "Vilnius, Lithuania")
        ),
    )
    probabilities = collect_by_key(
        queries.offer_acceptance_model(spark, data_dir), "accept_probability"
    )
    assert (
        probabilities["121"] < 0.3 < probabilities["122"] < 0.7 < probabilities["123"]
    )


def test_single_class_training_data_falls_back_to_smoothed_base_rate(spark, exports):
    offers = make_records(
        "offer_date offer_status",
        ("2024-05-01", "accepted"),
        ("2024-06-01", "accepted"),
        ("1/1/2025", None),
    )
    assert collect_rows(
        queries.offer_acceptance_model(spark, exports(offers=offers))
    ) == [("003", None, 0.75)]


def _compute_least_squares_ratios(spark, data_dir):
    employees = [
        row
        for row in Tables.from_exports(spark, data_dir).silver_employees.collect()
        if [
            (code or "").strip(" ").lower()
            for code in (row.status, row.employment_type)
        ]
        == ["active", "full_time"]
        and (row.salary_amount or 0) > 0
    ]
    factors = ("job_level", "location_country", "department_canonical")
    factor_levels = list(
        {(factor, row[factor]) for row in employees for factor in factors}
    )
    design_matrix = np.array(
        [
            [row[factor] == value for factor, value in factor_levels]
            for row in employees
        ],
        dtype=float,
    )
    log_pay = np.array([math.log(row.salary_amount) for row in employees])
    groups = defaultdict(list)
    for row, *log_values in zip(
        employees, log_pay, design_matrix @ np.linalg.lstsq(design_matrix, log_pay)[0]
    ):
        groups[row.department_canonical, row.gender].append(log_values)
    geometric_means = {
        key: np.exp(np.mean(log_values, axis=0)).tolist()
        for key, log_values in groups.items()
    }
    return [
        (*key, len(groups[key]), actual, expected, actual / expected)
        for key, (actual, expected) in geometric_means.items()
    ]


def test_pay_equity_matches_employee_level_least_squares(
    spark, data_root, odd_dir, exports
):
    columns = "status employment_type job_level location_country department gender salary_amount"
    confounded_rows = [
        ("a", "X", "HR", "f", "30000"),
        ("a", "X", "HR", "m", "40000"),
        (None, "Y", None, None, "90000"),
    ]
    small_data_dirs = [
        exports(
            employees=make_records(
                columns, *(("active", "full_time", *row) for row in rows)
            )
        )
        for rows in (confounded_rows, confounded_rows[:1], confounded_rows[:2])
    ]
    for data_dir in (str(data_root / "sf0.01"), odd_dir, *small_data_dirs):
        assert_same_rows(
            collect_rows(queries.pay_equity_model(spark, data_dir)),
            _compute_least_squares_ratios(spark, data_dir),
        )


def test_learned_linkage_recovers_held_out_links_without_target_leakage(
    spark, data_root, tmp_path
):
    source_dir = data_root / "sf0.01"
    links = collect_by_key(
        queries.learned_employee_linkage(spark, str(source_dir)),
        "known_candidate_id",
        "candidate_id",
        "match_score",
    )
    labelled_links = [
        (known_id, predicted_id)
        for known_id, predicted_id, _ in links.values()
        if known_id
    ]
    assert (
        np.mean([predicted_id == known_id for known_id, predicted_id in labelled_links])
        >= 0.9
    )
    assert (
        np.mean(
            [
                predicted_id not in (known_id, None)
                for known_id, predicted_id in labelled_links
            ]
        )
        <= 0.03
    )
    pre_ats_employees = collect_by_key(
        Tables.from_exports(spark, str(source_dir)).employees().filter("pre_ats"),
        "pre_ats",
    )
    assert (
        np.mean(
            [links[employee_id][1] is not None for employee_id in pre_ats_employees]
        )
        <= 0.02
    )
    assert all(
        (predicted_id is None) == (score is None)
        for _, predicted_id, score in links.values()
    )

    masked_dir = _copy_with_updated_rows(
        source_dir, tmp_path, "employees", links, ats_candidate_id=None
    )
    predictions = collect_by_key(
        queries.learned_employee_linkage(spark, masked_dir), "candidate_id"
    )
    assert predictions == {
        employee_id: predicted_id for employee_id, (_, predicted_id, _) in links.items()
    }


def test_learned_linkage_matches_name_variants_and_disambiguates_identical_names(
    either_spark, exports
):
    rng = random.Random(9)
    name_transforms = [
        lambda first, last: (first, last),
        lambda first, last: (f" {first.upper()} ", last),
        lambda first, last: (first[:3], last),
        lambda first, last: (f"{first[0]}.", last),
        lambda first, last: (first.replace("É", "E"), f"{last}-Mock"),
        lambda first, last: (first, None),
        lambda first, last: (None, last),
    ]
    candidates = []
    applications = []
    offers = []
    employees = []
    for n in range(240):
        name = (
            ("Émmon", "Namesake")
            if n % 3 == 0
            else ["É" + "".join(rng.sample("abcdefghik", 6)) for _ in "fl"]
        )
        accepted_date, start_date = (
            str(date(2024, 1, 1) + timedelta(days=2 * n + notice_days))
            for notice_days in (0, 30)
        )
        candidates.append((f"C{n}", *name))
        applications.append((f"A{n}", f"C{n}", f"J{n % 5}", "true", start_date))
        offers.append((f"A{n}", "accepted", accepted_date))
        employees.append(
            (
                f"C{n}",
                *rng.choice(name_transforms)(*name),
                f"Role {n % 5}",
                accepted_date if n % 20 else "TBD",
                start_date,
            )
        )
    employees.append((None, "Émmon", "Namesake", "Founder", "2017-01-01", "2017-02-01"))
    data_dir = exports(
        job_requisitions=make_records(
            "job_id job_title", *((f"J{n}", f"Role {n}") for n in range(5))
        ),
        candidates=make_records("candidate_id first_name last_name", *candidates),
        applications=make_records(
            "application_id candidate_id job_id hired current_stage_date", *applications
        ),
        offers=make_records("application_id offer_status accepted_date", *offers),
        employees=make_records(
            "ats_candidate_id first_name last_name job_title hire_date start_date",
            *employees,
        ),
    )
    links = collect_rows(
        queries.learned_employee_linkage(either_spark, data_dir),
        "known_candidate_id",
        "candidate_id",
    )
    assert len(links) == 73 and [link for link in links if link[0] != link[1]] == []


def test_candidate_pairs_are_identical_with_and_without_salting(spark, salting_spark):
    rng, days = random.Random(12), [None, *range(9)]
    column_choices = (
        ["ann", "al", None],
        ["lee", "lee-ray", "roe"],
        "xy",
        ["ic1", None],
        "pq",
        days,
        days,
        [1, 900],
    )
    fields = "first string, last string, title string, level string, department string, signed int, start int, pay int"
    people = [(person_id, *map(rng.choice, column_choices)) for person_id in range(160)]

    def collect_candidate_pairs(session) -> list[tuple]:
        people_df = create_df(session, f"id int, {fields}", people)
        people_df = people_df.withColumns(
            {
                date_col: date_from_unix_date(date_col)
                for date_col in ("signed", "start")
            }
        )
        employees_df = people_df.filter("id % 2 = 0").selectExpr(
            "id AS employee_id", "struct(*) AS person"
        )
        hires_df = people_df.filter("id % 2 = 1").selectExpr(
            "id AS application_id", "struct(*) AS hire"
        )
        return sorted(
            collect_rows(
                employee_matching._generate_candidate_pairs(employees_df, hires_df),
                "employee_id",
                "application_id",
            )
        )

    assert len(collect_candidate_pairs(spark)) > 300 and collect_candidate_pairs(
        spark
    ) == collect_candidate_pairs(salting_spark)


def test_learned_linkage_disambiguates_same_name_and_date_by_role_and_pay(
    spark, exports
):
    roles = [
        ("Finance", "ic1", "30000"),
        ("Product", "ic1", "30000"),
        ("Product", "ic3", "30000"),
        ("Product", "ic3", "60000"),
    ]
    hires = [
        (
            f"{group}-{role_index}",
            f"First{group}",
            f"Last{group}",
            f"{2024 + group // 30}-03-01",
            role_index,
            *role,
        )
        for group in range(33)
        for role_index, role in enumerate(roles)
    ]
    data_dir = exports(
        job_requisitions=make_records(
            "job_id department job_level",
            *((f"J{n}", *role[:2]) for n, role in enumerate(roles)),
        ),
        candidates=make_records(
            "candidate_id first_name last_name", *(hire[:3] for hire in hires)
        ),
        applications=make_records(
            "application_id candidate_id job_id",
            *((hire[0], hire[0], f"J{hire[4]}") for hire in hires),
        ),
        offers=make_records(
            "application_id offer_status accepted_date offer_amount",
            *((hire[0], "accepted", hire[3], hire[-1]) for hire in hires),
        ),
        employees=make_records(
            "ats_candidate_id first_name last_name hire_date start_date department job_level salary_amount",
            *((*hire[:4], hire[3], *hire[5:]) for hire in hires),
        ),
    )
    links = collect_rows(
        queries.learned_employee_linkage(spark, data_dir),
        "known_candidate_id",
        "candidate_id",
    )
    assert len(links) == 12 and [link for link in links if link[0] != link[1]] == []


def test_linkage_scales_partitions_with_input_size_without_changing_predictions(
    spark, sample_dir, monkeypatch
):
    partition_counts = []
    original_nearest = employee_matching._nearest_within_views

    def record_partition_count(df):
        partition_counts.append(original_nearest(df).rdd.getNumPartitions())
        return original_nearest(df)

    def predict_links(conf_overrides):
        session = clone_session(
            spark, {"spark.sql.shuffle.partitions": "1", **conf_overrides}
        )
        links_df = queries.learned_employee_linkage(session, sample_dir)
        assert (
            links_df.sparkSession is session
            and session.conf.get("spark.sql.shuffle.partitions") == "1"
        )
        return collect_by_key(links_df, "candidate_id")

    monkeypatch.setattr(
        employee_matching, "_nearest_within_views", record_partition_count
    )
    assert predict_links({}) == predict_links(
        {
            employee_matching.TASK_BYTES.name: "8192",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    assert partition_counts[0] == 1 and partition_counts[1] > 8
