"""PII detection with weak supervision (Ratner et al., 2017).

Regex patterns extract candidate spans, and regex, gazetteer and context labelers vote on each one.
Expectation-maximisation estimates labeler reliability from their agreement, giving every span a soft label.
A logistic span classifier trained on those labels makes the final prediction. Each PII kind has its own
models, since a gazetteer of key prefixes may be reliable where one of card issuers is not.

The corpus is scanned once, using only built-in Spark functions. Votes and features are discrete, so both
models are fitted to the counts of their combinations over all spans. The size of that table is bounded by
the number of kinds and labelers, regardless of corpus size. The classifier is applied as a column expression.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from arenalake.functions.numbers import zero_if_null
from arenalake.llm.learning import fit_logistic, logit, sigmoid
from arenalake.llm.pii_labelers import (
    PII_KINDS,
    PiiKind,
    dispatch_by_kind,
    extract_digits,
    votes,
)
from arenalake.scratch import materialize

CONTEXT_CHARS = 40

# Prior reliability of a labeler, and the strength of that prior as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 20.0
_RELIABILITY_RANGE = (0.5, 0.99)
# Fraction of the training weight given to spans with one vote masked, so that the classifier learns
# to rely on shape features when labelers abstain.
_FEATURE_MASK_RATE = 0.1
_DOCUMENT_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class SpanModel:
    """Labeler reliabilities and the weights of the vote and shape features for one PII kind."""

    reliabilities: dict[str, float]
    weights: dict[str, float]

    def probability(self) -> Column:
        """Return the probability that a row from `extract_candidate_spans` is PII."""
        margin = F.expr(
            " + ".join(f"{name} * {weight!r}D" for name, weight in self.weights.items())
        )
        return 1 / (1 + F.exp(-margin))


def detect_pii(docs: DataFrame, min_probability: float = 0.6) -> DataFrame:
    """Return one row per PII span: `doc_id`, `text_hash`, `kind`, `start`, `end`, `is_base`, `probability`.

    Offsets are zero-based code point positions, and `end` is exclusive. Within a kind, matches are leftmost
    and non-overlapping. A span of a base kind is reported if and only if it passes that kind's rule. Any
    other span is reported if it reaches `min_probability` and is not contained in a base span.

    Null and empty texts have no spans. Rows are deduplicated by id and text, and a null id is treated as a
    regular id. `text_hash`, the `xxhash64` of the text, distinguishes different texts with the same id.
    """
    candidates = materialize(extract_candidate_spans(docs))
    models = fit_span_models(candidates)
    scored = candidates.withColumn(
        "probability", dispatch_by_kind(lambda kind: models[kind.name].probability())
    )
    accepted = scored.filter(
        F.coalesce("passes_rule", F.col("probability") >= min_probability)
    )
    is_base = F.col("passes_rule").isNotNull()
    max_base_end = F.max(F.when(is_base, F.col("end"))).over(
        Window.partitionBy(*_DOCUMENT_KEY).orderBy("start")
    )
    kind_name = F.get(F.lit([kind.name for kind in PII_KINDS]), "kind")
    return (
        accepted.withColumn(
            "stands", is_base | (F.col("end") > zero_if_null(max_base_end))
        )
        .filter("stands")
        .select(
            *_DOCUMENT_KEY,
            kind_name.alias("kind"),
            "start",
            "end",
            is_base.alias("is_base"),
            "probability",
        )
    )


def extract_candidate_spans(docs: DataFrame) -> DataFrame:
    """Extract candidate spans with `votes`, `shape` and, for base kinds, `passes_rule`. The text is dropped."""

    def evaluate_match(match: Column, index: Column) -> Column:
        value = match["value"]
        left_context = match["before"]
        return F.struct(
            index.alias("index"),
            F.length(value).alias("length"),
            (match["gap"] + F.length(value)).alias("advance"),
            dispatch_by_kind(
                lambda kind: kind.rule(value) if kind.rule else None
            ).alias("passes_rule"),
            _named_struct(votes(value, left_context)).alias("votes"),
            _named_struct(_shape_features(value, left_context)).alias("shape"),
        )

    evaluated = _extract_regex_matches(docs).select(
        *_DOCUMENT_KEY, "kind", F.transform("matches", evaluate_match).alias("spans")
    )
    doc_kind_window = Window.partitionBy(*_DOCUMENT_KEY, "kind")
    # Deduplicate. Spark also applies this limit per task before the shuffle, so duplicates cause no hot key.
    return (
        evaluated.withColumn(
            "copy", F.row_number().over(doc_kind_window.orderBy("kind"))
        )
        .filter(F.col("copy") == 1)
        .select(*_DOCUMENT_KEY, "kind", F.inline("spans"))
        .withColumn("end", F.sum("advance").over(doc_kind_window.orderBy("index")))
        .select(
            *_DOCUMENT_KEY,
            "kind",
            (F.col("end") - F.col("length")).alias("start"),
            "end",
            "passes_rule",
            "votes",
            "shape",
        )
    )


def fit_span_models(candidates: DataFrame) -> dict[str, SpanModel]:
    """Fit one model per PII kind on all its candidates. A kind with no candidates falls back to the priors."""
    labeler_names, shape_names = (
        candidates.schema[name].dataType.names for name in ("votes", "shape")
    )
    # Collects at most 3 ** len(labeler_names) * 2 ** len(shape_names) rows per kind.
    combinations = sorted(
        candidates.groupBy("kind", "votes", "shape").count().collect()
    )
    return {
        kind.name: _fit_span_model(
            [row for row in combinations if row.kind == kind_index],
            labeler_names,
            shape_names,
        )
        for kind_index, kind in enumerate(PII_KINDS)
    }


def _fit_span_model(
    combinations: list[Row], labeler_names: list[str], shape_names: list[str]
) -> SpanModel:
    table = np.array(
        [[*row.votes, *row.shape, row["count"]] for row in combinations], float
    )
    vote_matrix, shape_matrix, counts = np.split(
        table.reshape(-1, len(labeler_names) + len(shape_names) + 1),
        [len(labeler_names), -1],
        axis=1,
    )
    reliabilities = estimate_reliabilities(vote_matrix, counts[:, 0])
    soft_labels = sigmoid(vote_matrix @ logit(reliabilities))

    vote_masks = np.vstack(
        [np.ones(len(labeler_names)), 1 - np.eye(len(labeler_names))]
    )
    mask_weights = np.array(
        [
            1 - _FEATURE_MASK_RATE,
            *[_FEATURE_MASK_RATE / len(labeler_names)] * len(labeler_names),
        ]
    )
    weights = fit_logistic(
        features=np.vstack(
            [np.hstack([vote_matrix * mask, shape_matrix]) for mask in vote_masks]
        ),
        targets=np.tile(soft_labels, len(vote_masks)),
        counts=np.outer(mask_weights, counts).ravel(),
        prior=np.concatenate([logit(reliabilities), np.zeros(len(shape_names))]),
        ridge=1.0,
    )
    feature_names = [
        *(f"votes.{name}" for name in labeler_names),
        *(f"shape.{name}" for name in shape_names),
    ]
    return SpanModel(
        dict(zip(labeler_names, reliabilities.tolist(), strict=True)),
        dict(zip(feature_names, weights.tolist(), strict=True)),
    )


def estimate_reliabilities(vote_matrix: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximisation over vote rows weighted by `counts`.

    Assumes independent labeler errors and a uniform class prior. A single vote carries no information
    about its labeler, so only spans with multiple votes are used.
    """
    counts = counts * (np.count_nonzero(vote_matrix, axis=1) > 1)
    reliabilities = np.full(vote_matrix.shape[1], _PRIOR_RELIABILITY)
    while True:
        p_pii = sigmoid(vote_matrix @ logit(reliabilities))[:, None]
        expected_correct = counts @ (
            (vote_matrix > 0) * p_pii + (vote_matrix < 0) * (1 - p_pii)
        )
        updated = (expected_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            counts @ (vote_matrix != 0) + _PRIOR_VOTES
        )
        updated = updated.clip(*_RELIABILITY_RANGE)
        if np.abs(updated - reliabilities).max() < 1e-7:
            return updated
        reliabilities = updated


def _extract_regex_matches(docs: DataFrame) -> DataFrame:
    """Extract `matches` per text and kind: the `value`, the text `before` it and the `gap` since the last match.

    The gaps between a pattern's matches are obtained by splitting the text on that pattern.
    """
    prefilters = sorted({kind.needs for kind in PII_KINDS})
    prefilter_matches = F.array(
        *(F.col("text").rlike(prefilter) for prefilter in prefilters)
    )

    def extract_values(kind: PiiKind) -> Column:
        return F.when(
            F.col("present")[prefilters.index(kind.needs)],
            F.regexp_extract_all("text", F.lit(kind.pattern), 0),
        )

    def build_match_struct(value: Column, index: Column) -> Column:
        gap = F.get("gaps", index)
        return F.struct(
            value.alias("value"),
            F.length(gap).alias("gap"),
            F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"),
        )

    def build_kind_struct(kind_index: int, kind: PiiKind) -> Column:
        values = F.col("values")[kind_index]
        kind_struct = F.struct(
            F.lit(kind_index).alias("kind"),
            values.alias("values"),
            F.split("text", kind.pattern).alias("gaps"),
        )
        return F.when(F.size(values) > 0, kind_struct)

    return (
        docs.select("doc_id", "text", prefilter_matches.alias("present"))
        .select(
            "doc_id", "text", F.array(*map(extract_values, PII_KINDS)).alias("values")
        )
        .withColumn("text_hash", F.xxhash64("text"))
        .select(
            *_DOCUMENT_KEY,
            F.inline(
                F.array_compact(
                    F.array(
                        *(
                            build_kind_struct(*indexed_kind)
                            for indexed_kind in enumerate(PII_KINDS)
                        )
                    )
                )
            ),
        )
        .select(
            *_DOCUMENT_KEY,
            "kind",
            F.transform("values", build_match_struct).alias("matches"),
        )
    )


def _shape_features(value: Column, left_context: Column) -> dict[str, Column]:
    """Return binary span features that no labeler votes on."""
    length = F.length(value)
    digit_count = F.length(extract_digits(value))
    features = {
        "short": length < 8,
        "long": length >= 24,
        "mostly_digits": 2 * digit_count > length,
        "letters_and_digits": (digit_count > 0) & value.rlike("[A-Za-z]"),
        "assigned": left_context.rlike("[:=][ \"']*$"),
    }
    return {name: feature.cast("int") for name, feature in features.items()}


def _named_struct(columns: dict[str, Column]) -> Column:
    return F.struct(*(column.alias(name) for name, column in columns.items()))
