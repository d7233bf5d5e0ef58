"""Train a classifier on candidate PII spans and use it to detect and redact PII in a corpus."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from heatwise.llm.batches import with_text_annotations, valid_utf8_text
from heatwise.llm.frames import hash_sample
from heatwise.llm.pii.boosting import TreeEnsemble, fit_boosted_trees, sigmoid
from heatwise.llm.pii.features import describe
from heatwise.llm.pii.spans import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_base_spans,
    find_candidate_spans,
)

SPANS_SCHEMA = "spans array<struct<kind string, start int, end int, is_base boolean, score double>>"
_CANDIDATE_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class BoostingConfig:
    """Training parameters for the PII model.

    Attributes:
        max_examples: Maximum number of labelled passages to sample by hash and collect to the driver. Every
            fourth one is held out for calibration.
        n_trees: Number of boosting rounds.
        depth: Depth of each tree.
        rate: Learning rate applied to each tree's Newton step.
        min_precision: Target precision. Each kind uses the lowest threshold that meets it on the calibration set.
    """

    max_examples: int = 5000
    n_trees: int = 50
    depth: int = 5
    rate: float = 0.4
    min_precision: float = 0.97


@dataclass(frozen=True)
class PiiModel:
    """A tree ensemble with Platt scaling parameters and a probability threshold for each PII kind."""

    trees: TreeEnsemble
    slope: float
    shift: float
    thresholds: dict[str, float]

    def find(self, text: str) -> list[tuple]:
        """Return ``(kind, start, end, is_base, score)`` for each detected span, sorted by kind and then start.

        Rule-based (base) spans are always included. Among overlapping candidates, the highest-scoring one is
        selected and added unless base spans already cover it completely.
        """
        base_spans = find_base_spans(text)
        selected_mask = np.zeros(len(text), bool)
        base_mask = np.zeros(len(text), bool)
        for span in base_spans:
            base_mask[span.start : span.end] = True
        detections = [(*span, True, 1.0) for span in base_spans]
        for score, span in sorted(self._accepted(text), reverse=True):
            if not selected_mask[span.start : span.end].any():
                selected_mask[span.start : span.end] = True
                if not base_mask[span.start : span.end].all():
                    detections.append((*span, False, score))
        return sorted(detections, key=lambda span: (KINDS.index(span[0]), span[1:3]))

    def _accepted(self, text: str) -> Iterator[tuple[float, Span]]:
        for spans in batched(find_candidate_spans(text), _CANDIDATE_BATCH_SIZE):
            scores = sigmoid(
                self.slope * self.trees.log_odds(describe(text, spans)) + self.shift
            )
            yield from (
                pair
                for pair in zip(scores.tolist(), spans)
                if pair[0] >= self.thresholds[pair[1].kind]
            )


def fit_pii_model(
    examples: DataFrame, config: BoostingConfig = BoostingConfig()
) -> PiiModel:
    """Fit a model on short ``text`` passages, fully labelled with ``spans`` of ``kind``, ``start`` and ``end``.

    A candidate is positive if it exactly matches a labelled span; null ``spans`` are treated as empty. A kind
    that never reaches the target precision is detected through base spans only. Raises ``ValueError`` if the
    training or calibration set has no candidates.
    """
    passages = examples.select(valid_utf8_text().alias("text"), "spans")
    sample = hash_sample(passages, config.max_examples).collect()
    features, labels, _ = _labelled_candidates(
        row for i, row in enumerate(sample) if i % 4
    )
    trees = fit_boosted_trees(
        features, labels, config.n_trees, config.depth, config.rate
    )

    features, labels, kinds = _labelled_candidates(sample[::4])
    log_odds = trees.log_odds(features)
    slope, intercept = _calibrate(log_odds, labels)
    scores = sigmoid(slope * log_odds + intercept)
    thresholds = {
        kind: _select_threshold(scores[kinds == kind], labels[kinds == kind], config)
        for kind in KINDS
    }
    return PiiModel(trees, slope, intercept, thresholds)


def detect_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add or replace ``spans`` with the result of :meth:`PiiModel.find` on the full text, without a shuffle.

    Null and empty texts have no spans. Rows are processed independently, other columns pass through, and empty
    input returns an empty DataFrame.
    """

    def detect_batch(texts: pa.Array) -> list[list]:
        spans_per_row = [[] for _ in range(len(texts))]
        for row_idx in _prefilter_indices(texts):
            spans_per_row[row_idx] = model.find(texts[row_idx].as_py())
        return [spans_per_row]

    return with_text_annotations(docs, detect_batch, SPANS_SCHEMA)


def redact(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null text becomes an empty string, and
    other columns pass through.
    """

    def redact_batch(texts: pa.Array) -> list[list]:
        redacted = texts.to_pylist()
        for row_idx in _prefilter_indices(texts):
            text, parts, cursor = redacted[row_idx], [], 0
            for kind, start, end, *_ in sorted(
                model.find(text), key=lambda span: span[1]
            ):
                if start >= cursor:
                    parts += [text[cursor:start], f"[{kind.upper()}]"]
                cursor = max(cursor, end)
            redacted[row_idx] = "".join([*parts, text[cursor:]])
        return [redacted]

    return with_text_annotations(docs, redact_batch, "text string")


def _prefilter_indices(texts: pa.Array) -> list[int]:
    return pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ).to_pylist()


def _labelled_candidates(
    examples: Iterable,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features, labels and kinds of all candidate spans in the examples."""
    features, labels, kinds = [], [], []
    for text, spans in examples:
        true_spans = {Span(span.kind, span.start, span.end) for span in spans or []}
        if candidates := list(find_candidate_spans(text)):
            features.append(describe(text, candidates))
            labels += [candidate in true_spans for candidate in candidates]
            kinds += [candidate.kind for candidate in candidates]
    if not features:
        raise ValueError("The examples hold too few candidates to learn from.")
    return np.concatenate(features), np.array(labels), np.array(kinds)


def _calibrate(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling by grid search, returning the slope and intercept with the lowest log loss."""
    signs = np.where(labels, 1, -1)
    grid = [
        (slope / 10, intercept / 4)
        for slope in range(3, 21)
        for intercept in range(-8, 9)
    ]
    return min(
        grid,
        key=lambda params: np.logaddexp(
            0, -signs * (params[0] * log_odds + params[1])
        ).sum(),
    )


def _select_threshold(
    scores: np.ndarray, labels: np.ndarray, config: BoostingConfig
) -> float:
    for threshold in np.arange(0.3, 1, 0.01):
        accepted_labels = labels[scores >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= config.min_precision:
            return float(threshold)
    return np.inf
