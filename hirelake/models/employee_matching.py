"""Record linkage between employees and candidates, tolerant of name changes and trained on the known links.

Blocking avoids comparing an employee with every hire of the same name. Each blocking key tolerates a different kind
of name change and selects the hires nearest in time that share the key. Every key is also refined by each
combination of department, level and pay, so a same-name hire can displace the true match only if it is at least as
near in time and agrees with the employee on everything the true match does. A model then scores the candidate pairs.
"""

from datetime import date
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_format,
    datediff,
    desc,
    explode,
    inline,
    levenshtein,
    lit,
    struct,
    substring_index,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from hirelake.functions.text import folded, normalize_or_null, without_accents
from hirelake.gold.facts import deduplicate_offers
from hirelake.models.logistic import predict_probability
from hirelake.operators.nearest import with_nearest_anchors
from hirelake.operators.relational import first_per_key, union_all
from hirelake.operators.skew import (
    HotKeys,
    SessionSetting,
    known_input_bytes,
    lookup_join,
)
from hirelake.session import rebind_to_session, clone_session_with_task_size
from hirelake.sources.scratch import materialize

# Keep tasks small: each shuffled blocking key expands to up to eight refined keys, which are sorted three times.
TASK_BYTES = SessionSetting("spark.hirelake.matching.taskBytes", 4 << 20)


def _build_profile(department: str, signed: Column, start: str, pay: str) -> Column:
    """Build a normalized struct of the hire attributes that both source systems record."""
    return struct(
        without_accents(normalize_or_null("first_name")).alias("first"),
        without_accents(normalize_or_null("last_name")).alias("last"),
        folded("job_title").alias("title"),
        folded("job_level").alias("level"),
        folded(department).alias("department"),
        signed.alias("signed"),
        col(start).alias("start"),
        col(pay).cast("double").alias("pay"),
    )


def _hires(
    candidates: DataFrame, applications: DataFrame, offers: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Return one ``hire`` profile per application that is marked hired or has an accepted offer."""
    outcomes = applications.join(deduplicate_offers(offers), "application_id", "left")
    hires = outcomes.filter(col("hired") | (col("offer_status") == "accepted"))
    hires = lookup_join(hires, jobs, "job_id", keys_like=applications)
    candidate_names = candidates.select("candidate_id", "first_name", "last_name")
    hires = lookup_join(
        hires, candidate_names, "candidate_id", "inner", keys_like=applications
    )
    profile = _build_profile(
        "department",
        coalesce("accepted_date", "offer_date"),
        "current_stage_date",
        "offer_amount",
    )
    return hires.select("application_id", "candidate_id", profile.alias("hire"))


def _key(kind: int, *parts: Column) -> Column:
    """Hash ``kind`` and ``parts`` into a key, or return null if any part is null."""
    return when(
        reduce(and_, (part.isNotNull() for part in parts)), xxhash64(lit(kind), *parts)
    )


def _explode_blocking_keys(profile_col: str) -> Column:
    """Return a generator expression that emits a blocking key (``view``) and a ``day`` for each blocking rule."""
    first, last, title, signed, start = (
        col(profile_col)[n] for n in ("first", "last", "title", "signed", "start")
    )
    birth_name = substring_index(last, "-", 1)
    rules = [
        ([first, last], coalesce(signed, start)),
        # Distinguishes people with the same name who were hired around the same day.
        ([first, last, title], coalesce(start, signed)),
        # Tolerates a shortened or respelled first name, or a hyphenated last name.
        ([F.left(first, lit(1)), birth_name], coalesce(signed, start)),
        # Tolerates a missing or very different first or last name.
        ([birth_name, title], coalesce(start, signed)),
        ([first, title], coalesce(start, signed)),
    ]
    structs = (
        struct(_key(i, *parts).alias("view"), day.alias("day"))
        for i, (parts, day) in enumerate(rules)
    )
    return inline(array(*structs))


def _build_blocking_keys(df: DataFrame, id_col: str, profile_col: str) -> DataFrame:
    """Return one row per person and non-null blocking key, with the person's employment ``terms``."""
    profile = col(profile_col)
    terms = struct(
        profile["department"],
        profile["level"],
        F.round(profile["pay"], -2).alias("pay"),
    )
    return df.select(
        id_col, terms.alias("terms"), _explode_blocking_keys(profile_col)
    ).dropna(subset="view")


def _refine_blocking_keys(blocking_keys: DataFrame, is_shared: Column) -> DataFrame:
    """Emit one refined key (``identity``) per blocking key, plus one per combination of terms if hires share it."""
    terms = [col("terms")[name] for name in ("department", "level", "pay")]
    subsets = (
        subset for size in range(len(terms) + 1) for subset in combinations(terms, size)
    )
    keys = [_key(i, col("view"), *subset) for i, subset in enumerate(subsets)]
    refined_key = explode(when(is_shared, array(*keys)).otherwise(array(keys[0])))
    return (
        blocking_keys.withColumn("identity", refined_key)
        .drop("terms")
        .dropna(subset="identity")
    )


def _nearest_within_views(everyone: DataFrame) -> DataFrame:
    """Find the nearest hires per refined key, like ``with_nearest_anchors``, for blocks that fit in one task.

    Rows are shuffled once, by blocking key, and the keys are refined only after the shuffle.
    """
    hire_id = col("application_id")
    day = unix_date("day")
    blocks = everyone.withColumn(
        "hires", count(hire_id).over(Window.partitionBy("view"))
    ).filter(col("hires") > 0)
    key_window = Window.partitionBy("view", "identity")
    anchor_cols = {"lowest_anchor": F.min(hire_id).over(key_window)}
    for side, time in (("before", day), ("after", -day)):
        dated_hire = when(
            time.isNotNull() & hire_id.isNotNull(),
            struct((-time).alias("ago"), hire_id.alias("anchor")),
        )
        anchor_cols[side] = F.min(dated_hire).over(key_window.orderBy(time))
    return (
        _refine_blocking_keys(blocks, col("hires") > 1)
        .withColumns(anchor_cols)
        .filter(hire_id.isNull())
    )


def _generate_candidate_pairs(staff: DataFrame, hires: DataFrame) -> DataFrame:
    """Pair each employee with the nearest earlier and later hire under each blocking key."""
    sides = _build_blocking_keys(staff, "employee_id", "person"), _build_blocking_keys(
        hires, "application_id", "hire"
    )
    hot_keys = HotKeys.find(union_all(sides), "view")
    nearest_dfs = [_nearest_within_views(union_all(sides).filter(~hot_keys.is_hot()))]
    if hot_keys:
        hot_staff, hot_hires = (
            _refine_blocking_keys(side.filter(hot_keys.is_hot()), lit(True))
            for side in sides
        )
        nearest_dfs.append(
            with_nearest_anchors(
                hot_staff, hot_hires, "identity", "day", "application_id"
            )
        )
    hire_id = explode(
        array(
            coalesce("before.anchor", "after.anchor", "lowest_anchor"), "after.anchor"
        )
    )
    pairs = (
        union_all(
            df.select("employee_id", hire_id.alias("application_id"))
            for df in nearest_dfs
        )
        .dropna()
        .distinct()
    )
    return lookup_join(materialize(pairs, "nominees"), hires, "application_id").join(
        staff, "employee_id"
    )


def _name_agreement(left: Column, right: Column) -> Column:
    edit_distance = levenshtein(left, right)
    is_variant = left.startswith(right) | right.startswith(left) | (edit_distance == 1)
    return (
        when(edit_distance == 0, 1.0)
        .when(is_variant, 0.5)
        .when(edit_distance > 1, -1.0)
    )


def _date_agreement(left: Column, right: Column) -> Column:
    gap = F.abs(datediff(left, right))
    # The mixed-format parser reads ambiguous month-first dates as day-first, so day and month may be swapped.
    is_swapped = date_format(left, "yyyy-dd-MM") == date_format(right, "yyyy-MM-dd")
    return (
        when((gap == 0) | is_swapped, 1.0)
        .when(gap <= 7, 0.5)
        .when(gap <= 30, 0.0)
        .when(gap > 30, -1.0)
    )


def _agreement_features() -> dict[str, Column]:
    """Return an agreement score per attribute, from 1 (same) to -1 (different), or null if either side is null."""
    person, hire = col("person"), col("hire")
    pay_gap = F.abs(try_divide(person["pay"], hire["pay"]) - 1)
    role_scores = [
        (person[name] == hire[name]).cast("int") * 2.0 - 1
        for name in ("title", "level", "department")
    ]
    return {
        "first_name": _name_agreement(person["first"], hire["first"]),
        "last_name": _name_agreement(person["last"], hire["last"]),
        "signed": _date_agreement(person["signed"], hire["signed"]),
        "start": _date_agreement(person["start"], hire["start"]),
        "pay": when(pay_gap <= 0.001, 1.0)
        .when(pay_gap <= 0.1, 0.0)
        .when(pay_gap > 0.1, -1.0),
        **dict(zip(("title", "level", "department"), role_scores, strict=True)),
    }


def match_employees(
    employees: DataFrame,
    candidates: DataFrame,
    applications: DataFrame,
    offers: DataFrame,
    jobs: DataFrame,
    cutoff: date,
    min_score: float = 0.5,
) -> DataFrame:
    """Train on linked employees who started before ``cutoff`` and predict the candidate for all other employees.

    A scored employee's existing link is returned as ``known_candidate_id`` for evaluation and does not affect the
    prediction.
    """
    known_id = col("ats_candidate_id")
    staff = employees.select(
        "employee_id",
        known_id.alias("known_candidate_id"),
        (known_id.isNotNull() & (col("start_date") < cutoff))
        .eqNullSafe(True)
        .alias("is_example"),
        _build_profile(
            "department_canonical", col("hire_date"), "start_date", "salary_amount"
        ).alias("person"),
    )
    # With five blocking keys per employee and hire, the data is several times the size of the stored employee rows.
    size_bytes = max(
        8 * known_input_bytes(employees),
        sum(map(known_input_bytes, (candidates, applications, offers))),
    )
    session = clone_session_with_task_size(
        employees.sparkSession, size_bytes, TASK_BYTES.of(employees)
    )
    staff = materialize(rebind_to_session(staff, session), "staff-profiles")
    hires = materialize(
        rebind_to_session(_hires(candidates, applications, offers, jobs), session),
        "hire-profiles",
    )
    features = _agreement_features()
    pairs = (
        _generate_candidate_pairs(staff, hires)
        .withColumns(features)
        .drop("person", "hire")
    )

    train_df = pairs.filter("is_example").withColumn(
        "is_match", col("candidate_id") == col("known_candidate_id")
    )
    scoring_df = pairs.filter(~col("is_example"))
    scored = predict_probability(
        train_df,
        scoring_df,
        "is_match",
        list(features),
        "match_score",
        prior_strength=0.1,
    )
    matches = scored.filter(col("match_score") >= min_score).select(
        "employee_id", "candidate_id", "match_score"
    )
    best_matches = first_per_key(
        matches, "employee_id", [desc("match_score"), "candidate_id"]
    )
    scored_staff = staff.filter(~col("is_example")).select(
        "employee_id", "known_candidate_id"
    )
    return rebind_to_session(
        materialize(scored_staff.join(best_matches, "employee_id", "left"), "matches"),
        employees.sparkSession,
    )
