"""PII detection without labelled examples, using weak supervision (Ratner et al., 2016).

1. Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each.
2. Spark counts the vote patterns over the whole corpus. Expectation-maximisation uses the counts to estimate each
   labeler's accuracy, and from that each span's probability of being PII (Dawid and Skene, 1979).
3. A logistic regression model is trained on these probabilistic labels and classifies every span.

Spans that are certain from their format alone are always reported. Together with the spans that have no positive
vote they anchor the estimate, which prevents false positives for a kind of PII that is absent from the corpus.
"""

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, inline, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from classreel.llm.corpus import keyed_rows, text_or_empty, with_text
from classreel.llm.logistic import fit_logistic, logit, sigmoid
from classreel.llm.pii_labelers import LABELERS, Mention, span_features
from classreel.llm.pii_patterns import KINDS, find_candidate_spans, find_certain_spans
from classreel.operators.skew import top_k
from classreel.sources.workspace import materialize

MAX_EXAMPLES = 10_000
MAX_FEATURES = 512
# Prior accuracy of each labeler, and the weight of that prior as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.8, 10
_MAX_RELIABILITY = 0.99
_L2_PENALTY = 1e-4

_SPAN_FIELDS = [
    ("kind", pa.string()),
    ("start", pa.int64()),
    ("end", pa.int64()),
    ("certain", pa.bool_()),
]
_VOTED_SPANS_TYPE = pa.list_(
    pa.struct(
        [
            *_SPAN_FIELDS,
            ("votes", pa.list_(pa.int32())),
            ("features", pa.list_(pa.string())),
        ]
    )
)
_DETECTED_SPANS_TYPE = pa.list_(pa.struct([*_SPAN_FIELDS, ("chance", pa.float64())]))


@dataclass(frozen=True)
class LabelModel:
    """Each labeler's accuracy when it does not abstain, and the ``prior`` probability that a disputed span is PII."""

    reliabilities: np.ndarray
    prior: float

    def chances(self, votes: np.ndarray, is_certain: np.ndarray) -> np.ndarray:
        """Return the probability that each span is PII, given its row of votes."""
        posteriors = sigmoid(logit(self.prior) + votes @ logit(self.reliabilities))
        return np.where(_is_disputed(votes, is_certain), posteriors, is_certain)


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic span classifier: its feature weights and the label model it was trained from."""

    weights: dict[str, float]
    labels: LabelModel

    def accepted(self, voted_spans: Iterable[dict[str, Any]]) -> list[dict[str, Any]]:
        """Return spans that are certain or more likely PII than not, with ``chance``, sorted by start, kind and end."""
        accepted_spans = []
        for span in voted_spans:
            margin = sum(self.weights.get(feature, 0.0) for feature in span["features"])
            if span["certain"] or margin > 0:
                accepted_spans.append(
                    span
                    | {"chance": 1.0 if span["certain"] else float(sigmoid(margin))}
                )
        return sorted(
            accepted_spans,
            key=lambda span: (span["start"], KINDS.index(span["kind"]), span["end"]),
        )


def find_personal_data(docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``certain`` and ``chance``).

    Offsets are in code points, with exclusive ends. Spans of different kinds may overlap. A null or empty text has
    no spans, and identical texts have identical spans. The texts are read once and never shuffled.
    """
    voted_df = materialize(extract_voted_spans(docs), "voted-spans")
    classifier = fit_span_classifier(voted_df, max_examples)

    @arrow_udf(from_arrow_type(_DETECTED_SPANS_TYPE))
    def classify_spans(candidates: pa.Array) -> pa.Array:
        return pa.array(
            [classifier.accepted(spans.as_py()) for spans in candidates],
            _DETECTED_SPANS_TYPE,
        )

    return voted_df.select("doc_id", classify_spans("spans").alias("spans"))


def redact_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Replace every PII span in ``docs`` with a tag such as ``<EMAIL>``; overlapping spans share the first one's tag.

    If no ``classifier`` is given, one is trained on ``docs``. Nulls stay null; ``n_chars`` is updated for changed texts.
    """
    classifier = classifier or fit_span_classifier(
        materialize(extract_voted_spans(docs), "voted-spans")
    )

    def redact_text(raw: bytes | None) -> bytes | None:
        text = (raw or b"").decode(errors="replace")
        parts = []
        cursor = 0
        for span in classifier.accepted(_apply_labelers(text)):
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]]).encode() if parts else raw

    @arrow_udf("binary")
    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array((redact_text(text.as_py()) for text in texts), pa.binary())

    redacted_df = keyed_rows(docs).withColumn(
        "text", redact_batch(col("row.text").cast("binary")).cast("string")
    )
    return redacted_df.select(with_text(docs, col("text")).alias("row")).select("row.*")


def extract_voted_spans(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and all its certain and candidate ``spans``, with labeler votes and features."""

    @arrow_udf(from_arrow_type(_VOTED_SPANS_TYPE))
    def label_spans(texts: pa.Array) -> pa.Array:
        spans = [
            pa.array(
                [_apply_labelers(text.as_py().decode(errors="replace"))],
                _VOTED_SPANS_TYPE,
            )
            for text in texts
        ]
        return pa.concat_arrays(spans)

    return docs.select(
        "doc_id", label_spans(text_or_empty().cast("binary")).alias("spans")
    )


def fit_span_classifier(
    voted_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> SpanClassifier:
    """Fit the label model on the full output of ``extract_voted_spans``, then train the classifier on a sample.

    The sample is stratified by the bounded set of kind and vote patterns. Each pattern gets an equal share of
    ``max_examples``, and at least one example.
    """
    spans_df = voted_df.select(inline("spans"))
    pattern_cols = ["kind", "certain", "votes"]
    pattern_counts = sorted(spans_df.groupBy(pattern_cols).count().collect())
    label_model = fit_label_model(
        *_build_vote_matrix(pattern_counts),
        np.array([row["count"] for row in pattern_counts]),
    )

    max_per_pattern = max(max_examples // max(len(pattern_counts), 1), 1)
    distinct_df = spans_df.select(*pattern_cols, "features").distinct()
    examples = sorted(
        top_k(
            distinct_df, pattern_cols, [xxhash64("features")], max_per_pattern
        ).collect()
    )
    feature_counts = Counter(
        feature for example in examples for feature in example.features
    )
    # Sort the kind-independent features (the votes) first so that the feature limit never drops them.
    vocabulary = sorted(
        feature_counts, key=lambda name: (":" in name, -feature_counts[name], name)
    )[:MAX_FEATURES]
    feature_index = {name: i for i, name in enumerate(vocabulary)}
    feature_matrix = np.zeros((len(examples), len(vocabulary)))
    for row, example in zip(feature_matrix, examples):
        row[
            [feature_index[name] for name in example.features if name in feature_index]
        ] = 1
    weights = fit_logistic(
        feature_matrix, label_model.chances(*_build_vote_matrix(examples)), _L2_PENALTY
    )
    return SpanClassifier(dict(zip(vocabulary, weights.tolist())), label_model)


def fit_label_model(
    votes: np.ndarray, is_certain: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Run expectation-maximisation to convergence on the patterns in ``votes``, weighted by ``counts``."""
    model = LabelModel(np.full(votes.shape[1], _PRIOR_RELIABILITY), 0.5)
    disputed_counts = counts * _is_disputed(votes, is_certain)
    while True:
        posteriors = model.chances(votes, is_certain)
        expected_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        reliabilities = (expected_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        # Cap the prior at 0.5, or labelers that only cast positive votes would create a feedback loop.
        prior = min(
            (disputed_counts @ posteriors + 1) / (disputed_counts.sum() + 2), 0.5
        )
        previous = model
        model = LabelModel(reliabilities.clip(0.5, _MAX_RELIABILITY), prior)
        if (
            max(
                *np.abs(model.reliabilities - previous.reliabilities),
                abs(model.prior - previous.prior),
            )
            < 1e-7
        ):
            return model


def _is_disputed(votes: np.ndarray, is_certain: np.ndarray) -> np.ndarray:
    return ~is_certain & (votes > 0).any(axis=1)


def _build_vote_matrix(spans: list) -> tuple[np.ndarray, np.ndarray]:
    votes = np.array([span.votes for span in spans], float).reshape(-1, len(LABELERS))
    return votes, np.array([span.certain for span in spans], bool)


def _apply_labelers(text: str) -> list[dict[str, Any]]:
    certain_spans = find_certain_spans(text)
    voted_spans = []
    for i, span in enumerate(
        [*certain_spans, *find_candidate_spans(text, certain_spans)]
    ):
        mention = Mention.of(text, span)
        votes = [labeler(mention) for labeler in LABELERS]
        annotations = {
            "certain": i < len(certain_spans),
            "votes": votes,
            "features": span_features(mention, votes),
        }
        voted_spans.append(span._asdict() | annotations)
    return voted_spans
