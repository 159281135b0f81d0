"""Secret detection and redaction: regex rules find candidates, and a character CNN scores each one in context.

The network is trained on labelled findings. Its logits are calibrated to probabilities on a holdout set, and each
candidate kind gets a threshold that keeps holdout recall above a target.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    isnotnull,
    left,
    lit,
    right,
    when,
    xxhash64,
)

from trackloom.llm.batches import chunked_udf, share, sanitize_text
from trackloom.llm.char_cnn import CharCnn, sigmoid
from trackloom.llm.secret_rules import (
    ALL_RULES,
    BASE_KINDS,
    CHARS_AFTER,
    CHARS_BEFORE,
    EXTENDED_RULES,
    Candidate,
    find_candidates,
)
from trackloom.session import materialize_as_parquet

REDACTED = "[REDACTED]"

_SPANS_SCHEMA = "array<struct<kind:string,start:long,end:long,probability:double>>"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
    }
)
_RULE_ORDER = {rule.kind: index for index, rule in enumerate(ALL_RULES)}

_HOLDOUT_MODULUS = 4
_MAX_LOGIT, _STEPS_PER_LOGIT = 40, 8
# The recall target must hold with 95% confidence (one-sided), not just on the holdout set itself.
_Z_SCORE = 1.645


@dataclass(frozen=True)
class SecretScanner:
    """A trained network with its calibration ``slope`` and ``intercept`` and a probability threshold per kind."""

    network: CharCnn
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def scan(self, texts: pa.Array) -> list[list[tuple[str, int, int, float]]]:
        """Return each text's secrets as (kind, start, end, probability), sorted by start offset and rule order.

        An ``assign`` span covers the whole assignment, from the name to the end of the value.
        """
        spans = [
            [
                (candidate.kind, candidate.reported_start, candidate.end, probability)
                for candidate, probability in secrets
            ]
            for secrets in self._accepted(texts)
        ]
        return [
            sorted(row_spans, key=lambda span: (span[1], _RULE_ORDER[span[0]]))
            for row_spans in spans
        ]

    def redact(self, texts: pa.Array, marker: str) -> pa.Array:
        """Replace each secret value with ``marker``. Overlapping values are merged into a single marker."""
        redacted = texts.to_pylist()
        for row, secrets in enumerate(self._accepted(texts)):
            text, segments, max_end = redacted[row], [], 0
            for candidate, _ in secrets:
                if candidate.start >= max_end:
                    segments.append(text[max_end : candidate.start])
                max_end = max(max_end, candidate.end)
            redacted[row] = marker.join([*segments, text[max_end:]])
        return pa.array(redacted, pa.string())

    def _accepted(self, texts: pa.Array) -> list[list[tuple[Candidate, float]]]:
        """Return each text's accepted candidates with their probabilities, sorted by the value's start offset.

        Base rule candidates are always accepted. Others are accepted if they meet the threshold for their kind and are
        not contained in an earlier accepted value.
        """
        candidates = find_candidates(texts)
        logits = self.network.logits(
            [candidate.in_context for candidate in candidates]
        ).astype(float)
        scored = zip(candidates, sigmoid(self.slope * logits + self.intercept).tolist())
        accepted = [[] for _ in range(len(texts))]
        for row, group in groupby(scored, key=lambda pair: pair[0].row):
            max_end = 0
            for candidate, probability in group:
                if candidate.kind in BASE_KINDS or (
                    probability >= self.thresholds[candidate.kind]
                    and candidate.end > max_end
                ):
                    accepted[row].append((candidate, probability))
                    max_end = max(max_end, candidate.end)
        return accepted


def train_secret_scanner(
    findings: DataFrame,
    min_recall: float = 0.99,
    max_examples: int = 6_000,
    n_steps: int = 2_400,
    seed: int = 0,
) -> SecretScanner:
    """Split the findings 75/25 by value, train the network on the larger split and calibrate it on the full holdout.

    Findings with a null value or label are dropped, null context is treated as empty, and findings are deduplicated.
    If there are no findings, the scanner reports every candidate.

    Args:
        findings: ``kind``, ``before``, ``value``, ``after`` and ``is_secret``, either manually reviewed or generated by
            :func:`trackloom.llm.secret_labels.bootstrap_findings`.
        min_recall: Minimum fraction of each kind's secrets that must meet its threshold. Thresholds are capped at 0.5.
        max_examples: Maximum number of training examples sampled per kind and label, regardless of their length.
            All base kinds are treated as one kind.
        n_steps: Number of training batches.
    """
    extended_kinds = [rule.kind for rule in EXTENDED_RULES]
    labelled, _ = materialize_as_parquet(
        findings.dropna(subset=["value", "is_secret"])
        .select(
            when(col("kind").isin(extended_kinds), col("kind"))
            .otherwise("base")
            .alias("kind"),
            right(sanitize_text("before"), lit(CHARS_BEFORE)).alias("before"),
            sanitize_text("value"),
            left(sanitize_text("after"), lit(CHARS_AFTER)).alias("after"),
            col("is_secret").cast("boolean"),
        )
        .distinct()
    )
    is_held_out = xxhash64(lit(seed), "value") % _HOLDOUT_MODULUS == 0
    network = _fit_network(
        labelled.filter(~is_held_out),
        [*extended_kinds, "base"],
        max_examples,
        n_steps,
        seed,
    )

    kinds, is_secret, logits, counts = _compute_logit_histogram(
        labelled.filter(is_held_out), network
    )
    slope, intercept = fit_platt_scaling(logits, is_secret, counts)
    probabilities = sigmoid(slope * logits + intercept)
    secret_masks = {kind: is_secret & (kinds == kind) for kind in extended_kinds}
    thresholds = {
        kind: find_recall_threshold(probabilities[mask], counts[mask], min_recall)
        for kind, mask in secret_masks.items()
    }
    return SecretScanner(network, slope, intercept, thresholds)


def with_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Add a ``secrets`` column of (kind, start, end, probability) spans found in the full ``text``.

    Offsets are in code points. Null or empty texts get an empty array. Rows are scanned independently, and an existing
    ``secrets`` column is overwritten.
    """
    shared_scanner = share(docs.sparkSession, scanner)
    scan_udf = chunked_udf(
        lambda texts: pa.array(
            shared_scanner.value.scan(texts), pa.list_(_SPAN_ARROW_TYPE)
        ),
        _SPANS_SCHEMA,
    )
    return docs.withColumn("secrets", scan_udf(sanitize_text()))


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner, marker: str = REDACTED
) -> DataFrame:
    """Replace every secret in ``text`` with ``marker``, preserving all rows, columns and null texts."""
    shared_scanner = share(docs.sparkSession, scanner)
    redact_udf = chunked_udf(
        lambda texts: shared_scanner.value.redact(texts, marker), "string"
    )
    return docs.withColumn("text", when(isnotnull("text"), redact_udf(sanitize_text())))


def fit_platt_scaling(
    logits: np.ndarray, is_secret: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate logits, using Newton's method on Platt's smoothed labels."""
    n_positive = counts[is_secret].sum()
    n_negative = counts[~is_secret].sum()
    targets = np.where(
        is_secret, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    features = np.column_stack([logits, np.ones(len(logits))])
    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = sigmoid(features @ coefficients)
        hessian = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, features.T @ (counts * (predicted - targets))
        )
    return float(coefficients[0]), float(coefficients[1])


def find_recall_threshold(
    probabilities: np.ndarray, counts: np.ndarray, min_recall: float
) -> float:
    """Return the highest threshold, capped at 0.5, that achieves ``min_recall`` on positives weighted by ``counts``."""
    if not len(counts):
        return 0.5
    expected_misses = counts.sum() * (1 - min_recall)
    allowed_misses = max(
        expected_misses - _Z_SCORE * math.sqrt(expected_misses * min_recall), 0
    )
    sort_order = np.argsort(probabilities)
    cutoff_index = min(
        np.searchsorted(np.cumsum(counts[sort_order]), allowed_misses, "right"),
        len(counts) - 1,
    )
    return min(float(probabilities[sort_order[cutoff_index]]), 0.5)


def _fit_network(
    findings: DataFrame, kinds: list[str], max_examples: int, n_steps: int, seed: int
) -> CharCnn:
    row_hash = xxhash64(lit(seed), "before", "value", "after")
    strata = [
        (col("kind") == kind) & (col("is_secret") == label)
        for kind in kinds
        for label in (False, True)
    ]
    sample = [
        row
        for stratum in strata
        for row in findings.filter(stratum).orderBy(row_hash).take(max_examples)
    ]
    network = CharCnn(seed)
    labels = np.array([row.is_secret for row in sample])
    network.fit([(row.before, row.value, row.after) for row in sample], labels, n_steps)
    return network


def _compute_logit_histogram(findings: DataFrame, network: CharCnn) -> list[np.ndarray]:
    """Count findings by kind, label and logit bin (clipped and rounded down), and return the four columns as arrays."""
    shared_network = share(findings.sparkSession, network)

    @arrow_udf("double")
    def logit_udf(before: pa.Array, value: pa.Array, after: pa.Array) -> pa.Array:
        logits = shared_network.value.logits(
            list(zip(before.to_pylist(), value.to_pylist(), after.to_pylist()))
        )
        return pa.array(
            np.floor(logits.clip(-_MAX_LOGIT, _MAX_LOGIT) * _STEPS_PER_LOGIT)
            / _STEPS_PER_LOGIT,
            "double",
        )

    scored = findings.select(
        "kind", "is_secret", logit_udf("before", "value", "after").alias("logit")
    )
    return [
        column.to_numpy()
        for column in scored.groupBy(*scored.columns).count().toArrow().columns
    ]
