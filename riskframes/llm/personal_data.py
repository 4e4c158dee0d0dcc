"""Detect and mask personal data (PII) using weak supervision (Ratner et al., "Data Programming").

Patterns extract candidate spans, and regex, gazetteer and context labelers vote on them. Expectation-maximisation
estimates each labeler's accuracy from their agreement over the whole corpus. The resulting soft labels
train a logistic span classifier. All text processing uses built-in Spark functions; only the counts of
distinct (entity type, votes, features) combinations, at most 116,640 rows, are collected to the driver.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    exp,
    explode_outer,
    floor,
    format_string,
    get,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from riskframes.llm.expressions import let
from riskframes.llm.frames import stage, replace_text
from riskframes.llm.labelers import (
    ENTITY_TYPES,
    LABELERS,
    SPAN_FEATURES,
    extract_candidate_spans,
    is_base_span,
)

# Weight of each labeler's prior accuracy, in votes. Accuracies are clipped so no labeler is perfect or uninformative.
_PRIOR_VOTES, _ACCURACY_RANGE = 50, (0.55, 0.99)
_EM_STEPS, _NEWTON_STEPS = 50, 30
_BLOCK_CHARS = 256


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler accuracies, and classifier weights for each entity type, labeler vote and span feature."""

    accuracies: dict[str, float]
    kind_weights: list[float]
    weights: list[float]


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit a classifier on the unlabelled candidate spans in `docs`, falling back to the priors if there are none."""
    return _fit_classifier(
        docs.select(extract_candidate_spans(col("text")).alias("spans"))
    )


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Return each document's `doc_id` and `spans` (`kind`, `start`, `end`, `base`, `probability`).

    Spans are ordered by kind and start. Offsets are in code points, and the end is exclusive. Well-formed
    e-mail and IP addresses, card and phone numbers are `base` spans and always reported; the classifier adds
    others. If no classifier is given, one is fitted on these documents, which are still scanned only once.

    Null and empty texts have no spans, ids may be null or duplicated, and other columns are ignored.
    """
    candidates = docs.select(
        "doc_id", extract_candidate_spans(col("text")).alias("spans")
    )
    if classifier is None:
        candidates = stage(candidates)
        classifier = _fit_classifier(candidates)
    return candidates.withColumn(
        "spans", _filter_accepted_spans(col("spans"), classifier)
    )


def mask_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Replace each span that `find_personal_data` reports with an entity type placeholder, such as `[EMAIL]`.

    Overlapping spans are merged and take the first span's type. Null texts stay null, `n_chars` is
    recomputed, and all other columns pass through.
    """
    spans = _filter_accepted_spans(
        extract_candidate_spans(col("text")), classifier or fit_span_classifier(docs)
    )
    return replace_text(
        docs,
        let(
            spans,
            lambda accepted: when(size(accepted) > 0, _mask_spans(accepted)).otherwise(
                col("text")
            ),
        ),
    )


def estimate_accuracies(
    votes: np.ndarray, is_known_pii: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate labeler accuracies and the PII probability of each row of `votes` by expectation-maximisation.

    Row `i` occurs `counts[i]` times. Rows flagged in `is_known_pii` get probability 1, and any other row
    without a positive vote gets 0.
    """
    priors = accuracies = np.array([prior for _, prior in LABELERS.values()])
    for _ in range(_EM_STEPS):
        pii_probs = np.where(
            is_known_pii,
            1.0,
            _sigmoid(votes @ _logit(accuracies)) * (votes > 0).any(axis=1),
        )
        expected_correct = (counts * pii_probs) @ (votes > 0) + (
            counts * (1 - pii_probs)
        ) @ (votes < 0)
        accuracies = (
            (expected_correct + _PRIOR_VOTES * priors)
            / (counts @ (votes != 0) + _PRIOR_VOTES)
        ).clip(*_ACCURACY_RANGE)
    return accuracies, pii_probs


def _fit_classifier(candidates: DataFrame) -> SpanClassifier:
    span = col("span")
    group_key = concat(
        array(span["kind"], is_base_span(span).cast("int")),
        span["votes"],
        span["traits"],
    )
    # With a plain explode, Spark would add a filter on the spans and evaluate the extraction twice.
    spans = candidates.select(explode_outer("spans").alias("span"))
    group_counts = sorted(
        (row[0], row[1]) for row in spans.groupBy(group_key).count().collect() if row[0]
    )
    groups = np.array([row for row, _ in group_counts], int).reshape(
        -1, 2 + len(LABELERS) + len(SPAN_FEATURES)
    )
    counts = np.array([count for _, count in group_counts], float)
    accuracies, soft_labels = estimate_accuracies(
        groups[:, 2 : 2 + len(LABELERS)], groups[:, 1] == 1, counts
    )

    # Base spans bypass the classifier, so they get zero sample weight in training.
    features = np.hstack((np.eye(len(ENTITY_TYPES))[groups[:, 0]], groups[:, 2:]))
    prior_weights = np.concatenate(
        (
            np.full(len(ENTITY_TYPES), -0.5),
            _logit(accuracies),
            np.zeros(len(SPAN_FEATURES)),
        )
    )
    weights = _fit_logistic_regression(
        features, soft_labels, counts * (groups[:, 1] == 0), prior_weights
    ).tolist()
    return SpanClassifier(
        dict(zip(LABELERS, accuracies.tolist())),
        weights[: len(ENTITY_TYPES)],
        weights[len(ENTITY_TYPES) :],
    )


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit weights to soft labels using damped Newton steps, with a unit Gaussian prior centred on `prior_weights`."""
    weights = prior_weights
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(features @ weights)
        gradient = (
            features.T @ (counts * (predicted - labels)) + weights - prior_weights
        )
        hessian = features.T * (
            counts * predicted * (1 - predicted)
        ) @ features + np.eye(len(prior_weights))
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1, np.abs(step).max())
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _filter_accepted_spans(spans: Column, classifier: SpanClassifier) -> Column:
    def classify(span: Column) -> Column:
        terms = zip_with(
            concat(span["votes"], span["traits"]),
            lit(classifier.weights),
            lambda x, w: x * w,
        )
        logit = aggregate(
            terms,
            lit(classifier.kind_weights)[span["kind"]],
            lambda total, term: total + term,
        )
        return struct(
            lit([entity_type.name for entity_type in ENTITY_TYPES])[span["kind"]].alias(
                "kind"
            ),
            span["start"].alias("start"),
            span["end"].alias("end"),
            is_base_span(span).alias("base"),
            when(is_base_span(span), 1.0)
            .otherwise(1 / (1 + exp(-logit)))
            .alias("probability"),
        )

    return F.filter(transform(spans, classify), lambda span: span["probability"] > 0.5)


def _mask_spans(spans: Column) -> Column:
    """Replace `spans` with placeholders. The text is split into blocks because `substring` scans from the start."""

    def build_masked_text(inputs: Column) -> Column:
        blocks = inputs["blocks"]
        starts = inputs["starts"]
        ends = inputs["ends"]

        def slice_text(start: Column, end: Column) -> Column:
            first_block, last_block = (
                floor(offset / _BLOCK_CHARS).cast("int") for offset in (start, end)
            )
            block_text = array_join(
                F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
            )
            return substring(block_text, start % _BLOCK_CHARS + 1, end - start)

        # Starts and ends are sorted independently, so a merged span begins at each start >= the previous end.
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(ends, index - 1), lit(0))
            prefix = slice_text(prev_end, span["start"])
            return when(
                span["start"] >= prev_end,
                format_string("%s[%s]", prefix, upper(span["kind"])),
            )

        suffix = array(slice_text(array_max(ends), size(blocks) * _BLOCK_CHARS))
        return array_join(concat(transform(starts, build_segment), suffix), "")

    def to_sort_key(span: Column) -> Column:
        return struct(
            span["start"].alias("start"),
            (-span["end"]).alias("longest"),
            span["kind"].alias("kind"),
        )

    inputs = struct(
        regexp_extract_all("text", lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0).alias(
            "blocks"
        ),
        sort_array(transform(spans, to_sort_key)).alias("starts"),
        sort_array(spans["end"]).alias("ends"),
    )
    return let(inputs, build_masked_text)
