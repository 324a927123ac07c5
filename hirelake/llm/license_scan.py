"""Detect license statements with ordered pattern rules, using only Spark SQL functions and no shuffle.

Rules are prefiltered by keyword: a rule runs only if the text contains one of its keywords, so most texts skip rule
matching entirely. Overlaps are then resolved by dropping any detection that overlaps a higher-priority detection or is
contained in another detection of the same priority.
"""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_remove,
    array_repeat,
    arrays_overlap,
    coalesce,
    col,
    concat,
    flatten,
    from_json,
    greatest,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from hirelake.llm.columns import evaluate_once, text_or_empty

# Every occurrence of these phrases is counted and labeled, regardless of overlapping detections.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Confidence that a detection indicates license terms, indexed by priority.
_CONFIDENCE = (0.5, 0.75, 0.9, 0.98, 0.0)
_BASE_PRIORITY = 1

# All ASCII characters except digits and lowercase letters. They never occur in words, so two can delimit matches.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_OPEN, _CLOSE = "<", ">"

_RULE_TYPE = "struct<label: string, keywords: array<string>, pattern: string, priority: int, rank: int, base: boolean>"


@dataclass(frozen=True)
class LicenseRule:
    """A regex matched against lowercased, space-joined words. Every match must contain one of the keywords.

    A rule without a label only suppresses overlapping detections.
    """

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: int

    def __post_init__(self) -> None:
        if not 0 <= self.priority < len(_CONFIDENCE):
            raise ValueError(f"priority must be from 0 to {len(_CONFIDENCE) - 1}")


def load_default_rules() -> list[LicenseRule]:
    """Load the rules from ``license_rules.txt`` in file order."""
    rules, priority = [], 0
    for line in (
        resources.files(__package__)
        .joinpath("license_rules.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    ):
        if section_header := re.fullmatch(r"\[(\d)]", line):
            priority = int(section_header[1])
        elif line and not line.startswith("#"):
            label, keywords, pattern = line.split("; ")
            rules.append(
                LicenseRule(
                    None if label == "-" else label,
                    tuple(keywords.split()),
                    pattern,
                    priority,
                )
            )
    return rules


def _rules_literal(
    rules: Sequence[LicenseRule], base_phrases: Mapping[str, str]
) -> Column:
    """Build a constant array of all rules. Each pattern consumes a leading space and looks ahead for a trailing one."""
    base_rules = [
        LicenseRule(
            label, (max(phrase.split(), key=len),), re.escape(phrase), _BASE_PRIORITY
        )
        for phrase, label in base_phrases.items()
    ]
    records = [
        asdict(rule)
        | {
            "pattern": f" ({rule.pattern})(?= )",
            "rank": rank,
            "base": rank < len(base_rules),
        }
        for rank, rule in enumerate([*base_rules, *rules])
    ]
    return from_json(lit(json.dumps(records)), f"array<{_RULE_TYPE}>")


def _words(text: Column) -> Column:
    # Lowercasing maps the dotted capital I and the Kelvin sign to ASCII letters, so replace them first.
    text = replace(replace(text, lit("İ"), lit("ı")), lit("K"), lit("ĸ"))
    return array_remove(split(lower(text), _SEPARATORS), "")


def _match_rule(padded_text: Column, rule: Column) -> Column:
    """Return a rule's detections as word intervals that sort by start, then longest first, then rule rank."""

    def find_marker_positions(words: Column, marker: str) -> Column:
        return array_compact(
            transform(words, lambda word, index: when(word.contains(marker), index - 1))
        )

    def build_detection(first: Column, last: Column) -> Column:
        rule_fields = (
            rule[name].alias(name) for name in ("rank", "priority", "label", "base")
        )
        return struct(
            first.alias("first"),
            (-last).alias("longest_first"),
            last.alias("last"),
            *rule_fields,
        )

    marked_words = split(
        regexp_replace(padded_text, rule["pattern"], lit(f" {_OPEN}$1{_CLOSE}")), " "
    )
    return evaluate_once(
        marked_words,
        lambda words: zip_with(
            find_marker_positions(words, _OPEN),
            find_marker_positions(words, _CLOSE),
            build_detection,
        ),
    )


def _detect_licenses(words: Column, matched_keywords: Column, rules: Column) -> Column:
    def apply_rules(padded_text: Column) -> Column:
        candidate_rules = F.filter(
            rules, lambda rule: arrays_overlap(rule["keywords"], matched_keywords)
        )
        matching_rules = F.filter(
            candidate_rules, lambda rule: regexp_like(padded_text, rule["pattern"])
        )
        return sort_array(
            flatten(
                transform(matching_rules, lambda rule: _match_rule(padded_text, rule))
            )
        )

    return evaluate_once(
        concat(lit(" "), array_join(words, " "), lit(" ")), apply_rules
    )


def _suppression_mask(detections: Column, backward: bool) -> Column:
    """Return a flag per sorted detection: ``"0"`` if an earlier detection in the sweep suppresses it, else ``"1"``.

    For each priority, the sweep tracks the maximum end position seen among detections of at least that priority, so it
    takes only one step per detection.
    """

    def update_state(state: Column, detection: Column) -> Column:
        max_ends = state["reach"]
        priority = detection["priority"]
        start, end = (
            (-detection["last"], -detection["first"])
            if backward
            else (detection["first"], detection["last"])
        )
        is_suppressed = max_ends[priority + 1] >= start
        if not backward:
            is_suppressed |= max_ends[priority] >= end
        max_ends = transform(
            max_ends,
            lambda max_end, level: when(
                level <= priority, greatest(max_end, end)
            ).otherwise(max_end),
        )
        flags = concat(state["flags"], when(is_suppressed, "0").otherwise("1"))
        return struct(max_ends.alias("reach"), flags.alias("flags"))

    initial_max_ends = array_repeat(lit(-(2**31) + 1), len(_CONFIDENCE) + 1)
    initial_state = struct(initial_max_ends.alias("reach"), lit("").alias("flags"))
    flags = aggregate(
        reverse(detections) if backward else detections, initial_state, update_state
    )["flags"]
    return split(reverse(flags) if backward else flags, "")


def _filter_unsuppressed(detections: Column) -> Column:
    """Return the labeled detections that are not suppressed by another detection."""
    masks = _suppression_mask(detections, backward=False), _suppression_mask(
        detections, backward=True
    )
    flags = zip_with(*masks, lambda forward, backward: concat(forward, backward))
    unsuppressed = zip_with(
        detections,
        flags,
        lambda detection, flag_pair: when(flag_pair == "11", detection),
    )
    return F.filter(unsuppressed, lambda detection: detection["label"].isNotNull())


def _concat_labels(*detections: Column) -> Column:
    return array_join(sort_array(array_distinct(concat(*detections)["label"])), ",")


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] | None = None,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Scan ``docs`` for license statements, returning one row per input row with its id and scan results.

    A word is a run of ASCII letters, digits and non-ASCII characters, and word positions are zero-based. The output
    columns are:

    - ``n_words``: the number of words.
    - ``n_base``: the number of base phrase matches.
    - ``first_word``, ``last_word``: the lowest and highest start positions of those matches.
    - ``base_labels``: the labels of those matches.
    - ``labels``: the base labels plus the labels of ``detections``.
    - ``score``: the confidence, from 0 to 1, that the text states any license terms.
    - ``detections``: the labeled detections that remain after overlap resolution.

    Label lists are deduplicated, sorted and comma-separated.

    Null or empty text yields zero words, empty label lists, null positions and a score of 0. Texts may be of any
    length. Ids are passed through even if null or duplicated, and other columns are ignored.
    Empty input returns an empty result.
    """
    rule_array = _rules_literal(
        load_default_rules() if rules is None else rules, base_phrases
    )
    words, all_matches, base_matches, kept_matches = map(
        col, ("words", "found", "base", "kept")
    )
    keywords = array_intersect(words, array_distinct(flatten(rule_array["keywords"])))
    detections = evaluate_once(
        keywords,
        lambda matched: when(
            size(matched) > 0, _detect_licenses(words, matched, rule_array)
        ),
    )
    no_license_prob = aggregate(
        kept_matches,
        lit(1.0),
        lambda acc, detection: acc
        * (1 - lit(list(_CONFIDENCE))[detection["priority"]]),
    )

    def to_interval(detection: Column) -> Column:
        bounds = (
            detection[bound].alias(f"{bound}_word") for bound in ("first", "last")
        )
        return struct(detection["label"].alias("label"), *bounds)

    return (
        docs.select(
            col(id_column).alias("id"),
            _words(text_or_empty(text_column)).alias("words"),
        )
        .select(
            "id",
            size(words).alias("n_words"),
            coalesce(detections, array()).alias("found"),
        )
        .withColumn("base", F.filter(all_matches, lambda detection: detection["base"]))
        .withColumn(
            "kept",
            when(size(all_matches) > 0, _filter_unsuppressed(all_matches)).otherwise(
                all_matches
            ),
        )
        .select(
            col("id").alias(id_column),
            col("n_words").cast("long"),
            size(base_matches).cast("long").alias("n_base"),
            array_min(base_matches["first"]).cast("long").alias("first_word"),
            array_max(base_matches["first"]).cast("long").alias("last_word"),
            _concat_labels(base_matches).alias("base_labels"),
            _concat_labels(base_matches, kept_matches).alias("labels"),
            (1 - no_license_prob).alias("score"),
            transform(kept_matches, to_interval).alias("detections"),
        )
    )
