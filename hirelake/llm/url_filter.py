"""Classify URLs with explicit rules, falling back to a tree of path templates learned from labelled URLs.

Each host has its own tree. Paths are first normalized by replacing numbers and hashes with placeholders. The tree then
grows one segment at a time: a branch whose bad-URL rate differs significantly from the majority of its siblings keeps
its segment, and the rest merge into ``*``, which pools their labels for deeper levels. Each template's bad-URL rate is
smoothed toward its host's rate, and the host's toward the global rate. URLs are blocked if their template's rate
exceeds the threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    get,
    lit,
    log,
    regexp_count,
    regexp_extract,
    regexp_replace,
    signum,
    split,
    struct,
    substring_index,
    translate,
    when,
    zeroifnull,
)

from hirelake.llm.columns import text_or_empty
from hirelake.llm.steps import CheckpointFn, store, working_steps
from hirelake.operators.skew import lookup_join

ALLOW, BLOCK = "allow", "block"

_HASH_PATTERN = r"(?<![0-9A-Za-z])(?:[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9a-fA-F]{16,})(?![0-9A-Za-z])"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The host and path, such as ``example.org/es/``."""
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for learning URL templates.

    ``depth`` is the number of leading path segments that can form branches; deeper segments collapse into ``**``.
    A branch is kept separate when its likelihood-ratio statistic against its siblings exceeds ``split_evidence``,
    whose default corresponds to p = 0.001. ``smoothing`` is the weight of the prior, as a pseudo-count of labelled
    URLs. A template is blocked when its smoothed bad-URL rate exceeds ``max_bad_share``.
    """

    depth: int = 6
    split_evidence: float = 10.83
    smoothing: float = 2.0
    max_bad_share: float = 0.7


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase its ASCII letters.

    Returns an empty string if the URL has no ``://``.
    """
    return translate(
        regexp_extract(url, "://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def _normalize_url(url: Column, depth: int) -> Column:
    """Concatenate the host and path, replacing variable parts of the path with placeholders.

    Hosts contain no slash, so the result can be split back into host and path.
    """
    path = regexp_replace(url_path(url), f"(?s)^((?:/[^/]*){{{depth}}})/.*", "$1/**")
    return concat(
        url_host(url),
        regexp_replace(regexp_replace(path, _HASH_PATTERN, "{hash}"), "[0-9]+", "{n}"),
    )


def _log_likelihood(bad: Column, labelled: Column) -> Column:
    """Compute the Bernoulli log-likelihood of the labels at their observed bad-URL rate."""
    terms = (
        when(count > 0, count * log(count / labelled)).otherwise(0.0)
        for count in (bad, labelled - bad)
    )
    return sum(terms, lit(0.0))


def _likelihood_ratio_statistic(
    bad: Column, labelled: Column, other_bad: Column, other_labelled: Column
) -> Column:
    """Compute the likelihood-ratio (G-test) statistic for a difference in bad-URL rate between two samples."""
    unpooled = _log_likelihood(bad, labelled) + _log_likelihood(
        other_bad, other_labelled
    )
    return 2 * (unpooled - _log_likelihood(bad + other_bad, labelled + other_labelled))


def _aggregate_labels(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")
    )


def _with_template_totals(shapes: DataFrame, save: CheckpointFn) -> DataFrame:
    """Add ``all_labelled`` and ``all_bad``, the label totals per ``template``."""
    shapes = save(shapes)
    totals = _aggregate_labels(shapes, "template").toDF(
        "template", "all_labelled", "all_bad"
    )
    return lookup_join(shapes, totals, "template", "inner")


def _find_significant_branches(
    shapes: DataFrame, split_evidence: float, save: CheckpointFn
) -> DataFrame:
    """Return the branches whose bad-URL rate differs significantly from the majority of their siblings.

    A single very bad branch makes every other branch look better than its siblings. To avoid this, branches are first
    bucketed as worse, better or neutral (``side``), and the bucket with the most labels is the baseline (``bulk``).
    """
    bad, labelled, side, baseline = map(col, ("bad", "labelled", "side", "bulk"))
    all_bad = col("all_bad")
    all_labelled = col("all_labelled")
    is_significant = (
        _likelihood_ratio_statistic(
            bad, labelled, all_bad - bad, all_labelled - labelled
        )
        > split_evidence
    )
    branches = _aggregate_labels(
        shapes.filter(labelled > 0), "branch", "template", "all_labelled", "all_bad"
    )
    direction = when(
        is_significant, signum(bad / labelled - all_bad / all_labelled)
    ).otherwise(0)
    branches = save(branches.withColumn("side", direction))
    side_totals = _aggregate_labels(branches, "template", "side").groupBy("template")
    joined = lookup_join(
        branches,
        side_totals.agg(F.max(struct(labelled, bad, side)).alias("bulk")),
        "template",
    )
    other_counts = (
        baseline[name] - when(side == baseline["side"], col(name)).otherwise(0)
        for name in ("bad", "labelled")
    )
    return joined.filter(
        _likelihood_ratio_statistic(bad, labelled, *other_counts) > split_evidence
    ).select("branch")


def _extend_templates(
    shapes: DataFrame, level: int, split_evidence: float, save: CheckpointFn
) -> DataFrame:
    """Append the segment at ``level`` to each template, or ``*`` if the branch does not differ from its siblings."""
    segment = get(split("shape", "/"), level)
    shapes = shapes.withColumn("branch", concat_ws("/", "template", segment))
    significant = _find_significant_branches(shapes, split_evidence, save).withColumn(
        "is_distinct", lit(True)
    )
    keep_segment = col("is_distinct") | segment.isNull() | (segment == "**")
    template = (
        when(keep_segment, col("branch"))
        .otherwise(concat("template", lit("/*")))
        .alias("template")
    )
    return lookup_join(shapes, significant, "branch").select(
        "shape", "labelled", "bad", "host_share", template
    )


def learn_templates(
    urls: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Learn a ``template`` and ``bad_share`` for each normalized URL (``shape``).

    The input needs a ``url`` and a nullable ``bad`` label. URLs are pre-aggregated by shape, so a host with a third of
    all URLs does not cause task skew.
    """

    def smooth_toward(prior: Column | float) -> Column:
        return (col("all_bad") + settings.smoothing * prior) / (
            col("all_labelled") + settings.smoothing
        )

    by_shape = urls.groupBy(
        _normalize_url(text_or_empty("url"), settings.depth).alias("shape")
    )
    with working_steps(urls.sparkSession, "url-tree") as save:
        shapes = save(
            by_shape.agg(F.count("bad").alias("labelled"), count_if("bad").alias("bad"))
        )
        aggregates = (
            F.sum("bad"),
            F.sum("labelled"),
            F.max(regexp_count("shape", lit("/"))),
        )
        total_bad, total_labelled, num_levels = shapes.agg(
            *map(zeroifnull, aggregates)
        ).first()
        shapes = _with_template_totals(
            shapes.withColumn("template", substring_index("shape", "/", 1)), save
        )
        shapes = shapes.withColumn(
            "host_share", smooth_toward(total_bad / (total_labelled + 1))
        )
        for level in range(1, num_levels + 1):
            shapes = _with_template_totals(
                _extend_templates(shapes, level, settings.split_evidence, save), save
            )
        bad_share = smooth_toward(col("host_share")).alias("bad_share")
        return store(shapes.select("shape", "template", bad_share), "url-templates")


def _match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule. Ties go to the rule listed first."""
    best_match = lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(reversed(rules), key=lambda rule: len(rule.name)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_struct = struct(
            lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        )
        best_match = when(is_match, rule_struct).otherwise(best_match)
    return best_match


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    label_column: str = "bad",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, matching ``rule``, ``verdict``, ``template`` and ``bad_share``.

    The boolean label is true for unwanted pages and null if unknown. A matching rule's verdict takes precedence over
    the template's. If there are no labels, templates allow every URL.

    URLs that are null or have no ``://`` get an empty host and path and share one template. There is no limit on URL
    length. Ids are passed through, including nulls and duplicates, and every row's label is counted. Other columns are
    ignored. Empty input produces an empty result.
    """
    url, host, path, rule = map(col, ("url", "host", "path", "rule"))
    urls = pages.select(
        col(id_column).alias("id"), text_or_empty(url_column).alias("url"), label_column
    )
    urls = urls.toDF("id", "url", "bad")
    parsed = urls.select(
        "id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        _normalize_url(url, settings.depth).alias("shape"),
    )
    scored = lookup_join(parsed, learn_templates(urls, settings), "shape")
    template_verdict = when(col("bad_share") > settings.max_bad_share, BLOCK).otherwise(
        ALLOW
    )
    return scored.withColumn("rule", _match_longest_rule(rules, host, path)).select(
        col("id").alias(id_column),
        host,
        path,
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], template_verdict).alias("verdict"),
        "template",
        "bad_share",
    )
