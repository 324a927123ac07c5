"""Detect and redact PII using strict patterns and a boosted-tree classifier over candidate spans.

Well-formed emails, IP addresses, card numbers and international phone numbers are always reported. In addition,
high-recall patterns generate candidates for anything resembling a phone number, id, name, date of birth and so on,
often covering the same characters with several kinds and boundaries. Boosted trees score each candidate on its format
and context words. Scores are calibrated on a holdout set, each kind uses the threshold that minimises cost on that
set, and overlaps between accepted candidates are resolved in favour of the highest probability.
"""

import zlib
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hirelake.llm.batches import map_batch_slices, map_values
from hirelake.llm.boosting import (
    BoostedTrees,
    find_min_cost_threshold,
    fit_platt_scaling,
    sigmoid,
)
from hirelake.llm.columns import text_or_empty
from hirelake.llm.pii_candidates import (
    CANDIDATE_PATTERNS,
    STRICT_KINDS,
    Span,
    generate_candidates,
    extract_span_features,
    find_strict_spans,
)

PII_KINDS = (*STRICT_KINDS, *CANDIDATE_PATTERNS)

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, probability: double>>"
)
_LABELLED_SCHEMA = (
    "draw long, start long, kind string, features binary, is_personal boolean"
)

# One in every N texts is held out from training and used for calibration.
_HOLDOUT_INTERVAL = 4

_CANDIDATE_BATCH_SIZE = 10_000


def _label_candidates(annotated: pa.RecordBatch) -> Iterable[pa.RecordBatch]:
    """Label a candidate positive if its intersection over union with an annotation of the same kind is at least 0.9."""

    def matches_annotation(span: Span, annotation: dict) -> bool:
        starts = (span.start, annotation["start"])
        ends = (span.end, annotation["end"])
        return span.kind == annotation["kind"] and 10 * (
            min(ends) - max(starts)
        ) >= 9 * (max(ends) - min(starts))

    rows = []
    for annotations, text in zip(*(column.to_pylist() for column in annotated.columns)):
        text_hash = zlib.crc32(text.encode())
        for span in (
            span
            for kind in CANDIDATE_PATTERNS
            for span in generate_candidates(text, kind)
        ):
            is_personal = any(
                matches_annotation(span, annotation) for annotation in annotations
            )
            rows.append(
                (
                    text_hash,
                    span.start,
                    span.kind,
                    bytes(extract_span_features(text, span)),
                    is_personal,
                )
            )
    if rows:
        yield pa.record_batch(
            list(map(pa.array, zip(*rows))),
            ["draw", "start", "kind", "features", "is_personal"],
        )


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees, Platt scaling parameters that map margins to calibrated log odds, and per-kind thresholds."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls, annotated: DataFrame, miss_cost: float = 3.0, max_candidates: int = 50_000
    ) -> "PiiModel":
        """Train on rows with a ``text`` and all of its PII ``spans``, each with a ``kind``, ``start`` and ``end``.

        Candidates are labelled in Spark, then at most ``max_candidates`` are sampled by text hash and collected to
        the driver. A false negative costs as much as ``miss_cost`` false positives. Rows with null spans are ignored.
        Raises ``ValueError`` if the training or holdout set lacks either positive or negative candidates.
        """
        texts_df = annotated.filter(col("spans").isNotNull()).select(
            "spans", text_or_empty("text")
        )
        labelled_df = map_batch_slices(texts_df, _label_candidates, _LABELLED_SCHEMA)
        sample = (
            labelled_df.orderBy(labelled_df.columns).limit(max_candidates).toArrow()
        )
        labels, kinds = sample["is_personal"].to_numpy(), sample["kind"].to_numpy()
        is_holdout = sample["draw"].to_numpy() % _HOLDOUT_INTERVAL == 0
        if len(set(zip(is_holdout, labels))) < 4:
            raise ValueError(
                "too few annotated texts: training needs proposals that are right and ones that are wrong"
            )
        features = np.frombuffer(
            b"".join(sample["features"].to_pylist()), np.uint8
        ).reshape(len(sample), -1)
        trees = BoostedTrees.fit(features[~is_holdout], labels[~is_holdout])
        margins, labels, kinds = (
            trees.margins(features[is_holdout]),
            labels[is_holdout],
            kinds[is_holdout],
        )
        slope, intercept = fit_platt_scaling(margins, labels)
        probabilities = sigmoid(slope * margins + intercept)
        holdout_by_kind = {
            kind: (probabilities[kinds == kind], labels[kinds == kind])
            for kind in CANDIDATE_PATTERNS
        }
        return cls(
            trees,
            slope,
            intercept,
            {
                kind: find_min_cost_threshold(*holdout_by_kind[kind], miss_cost)
                for kind in holdout_by_kind
            },
        )

    def probabilities(self, features: Sequence[Sequence[int]]) -> np.ndarray:
        """Return the calibrated probability that each candidate is PII of its kind."""
        return sigmoid(
            self.slope * self.trees.margins(np.array(features, np.uint8))
            + self.intercept
        )


def _select_spans(text: str, accepted: list[tuple[Span, float]]) -> list[tuple]:
    """Return the strict spans plus accepted candidates they don't fully cover, resolving overlaps by probability."""
    strict_mask = bytearray(len(text))
    candidate_mask = bytearray(len(text))
    spans = [(*span, 1.0) for span in find_strict_spans(text)]
    for _, start, end, _ in spans:
        strict_mask[start:end] = b"\1" * (end - start)
    for (kind, start, end), probability in sorted(
        accepted, key=lambda candidate: (-candidate[1], candidate[0])
    ):
        if 0 in strict_mask[start:end] and 1 not in candidate_mask[start:end]:
            candidate_mask[start:end] = b"\1" * (end - start)
            spans.append((kind, start, end, probability))
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))


def _scan(texts: pa.Array, model: PiiModel) -> list[list[tuple]]:
    def find_matching_rows(prefilter: str) -> list[int]:
        """Return the indices of matching texts. Arrow's regex engine rules out most texts far faster than Python's."""
        return np.flatnonzero(pc.match_substring_regex(texts, prefilter)).tolist()

    rows_by_kind = {
        kind: find_matching_rows(prefilter)
        for kind, (prefilter, _) in CANDIDATE_PATTERNS.items()
    }
    text_by_row = {
        row: texts[row].as_py()
        for row in set(find_matching_rows("[0-9@]")).union(*rows_by_kind.values())
    }
    candidates = (
        (row, span)
        for kind, rows in rows_by_kind.items()
        for row in rows
        for span in generate_candidates(text_by_row[row], kind)
    )
    accepted = defaultdict(list)
    for batch in batched(candidates, _CANDIDATE_BATCH_SIZE):
        probabilities = model.probabilities(
            [extract_span_features(text_by_row[row], span) for row, span in batch]
        )
        for (row, span), probability in zip(batch, probabilities.tolist()):
            if probability >= model.thresholds[span.kind]:
                accepted[row].append((span, probability))
    return [
        _select_spans(text_by_row[row], accepted[row]) if row in text_by_row else []
        for row in range(len(texts))
    ]


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, offset = [], 0
    for kind, start, end, _ in spans:
        if start >= offset:
            parts += [text[offset:start], f"[{kind.upper()}]"]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])


def detect_pii(
    docs: DataFrame,
    model: PiiModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    redact: bool = False,
) -> DataFrame:
    """Return each row's id and detected PII ``spans`` (sorted by start, then kind), without a shuffle.

    Each span has a ``kind`` from ``PII_KINDS``, a ``start`` and exclusive ``end`` in code points, and a
    ``probability``, which is 1 for strict kinds. If ``redact`` is set, the result also has a ``redacted`` column in
    which each group of overlapping spans is replaced by a placeholder for its first kind, such as ``[EMAIL]``.

    Null or empty text has no spans and is redacted to an empty string. Texts may be of any length. Ids are passed
    through even if null or duplicated, other columns are ignored, and empty input gives an empty result.
    """

    def scan_batch(texts: pa.Array) -> list[list]:
        spans = _scan(texts, model)
        return (
            [spans, list(map(_redact_spans, texts.to_pylist(), spans))]
            if redact
            else [spans]
        )

    result_schema = f"{_SPANS_SCHEMA}, redacted string" if redact else _SPANS_SCHEMA
    return map_values(
        docs, [id_column], text_or_empty(text_column), scan_batch, result_schema
    )
