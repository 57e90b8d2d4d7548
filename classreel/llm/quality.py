"""A quality filter that learns to rank documents from pairwise preferences (Bradley and Terry, 1952).

A document's strength is a weighted sum of features of its whole text, and the probability that one document is
preferred to another is the sigmoid of their strength difference. The weights minimise the logistic loss on pairs,
either given as preferences or sampled from good and bad documents. This determines only a ranking, so the threshold
is a quantile of the strengths of the whole corpus.
"""

import math
import operator
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    avg,
    col,
    exp,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
    zip_with,
)

from classreel.llm.corpus import (
    broadcast_if_small,
    document_key,
    keyed_rows,
    text_or_empty,
)
from classreel.llm.logistic import fit_logistic, logit, sigmoid
from classreel.operators.skew import lookup, top_k
from classreel.sources.workspace import materialize, materialize_and_measure, release

# Scores are scaled so that the strength threshold maps to this value.
QUALITY_THRESHOLD = 0.3

_BYTE_CLASSES = [
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+=@^_`~",
    b"/<>[\\]{|}",
    bytes(byte for byte in range(0x20) if byte not in b"\t\r\n"),
]
_CLASS_MEMBERS = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES], float
)
_WORD_LENGTH_BIN_EDGES = np.array([2, 3, 4, 7, 11, 21])
_NOT_LETTERS = (string.punctuation + string.digits).encode()
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')

# Bin width of the strength histogram. The outermost bins are open-ended, so there are at most 131,073 bins.
_BIN_WIDTH = 1 / 512
_MAX_STRENGTH = 128.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters of the quality model.

    At most ``max_labelled`` labelled rows or preference pairs are sampled by hash. Each labelled row is paired with
    ``opponents`` rows of the opposite label. The lowest-ranked ``reject_share`` of the corpus falls below the threshold.
    If that is None, the expected fraction of bad documents is used, estimated from the rate of bad labels at each
    document's strength.
    """

    max_labelled: int = 20_000
    opponents: int = 8
    penalty: float = 1e-5
    reject_share: float | None = None
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.max_labelled, self.opponents, self.penalty) <= 0
            or not 0 <= (self.reject_share or 0) <= 1
        ):
            raise ValueError(
                "max_labelled, opponents and penalty must be positive, and reject_share from 0 to 1"
            )


@dataclass(frozen=True)
class QualityModel:
    """A linear ranking model: its feature ``weights`` and the strength ``threshold`` needed to pass."""

    weights: tuple[float, ...]
    threshold: float = 0.0

    def strength(self, features: Column) -> Column:
        products = zip_with(
            features, lit(list(self.weights)), lambda feature, weight: feature * weight
        )
        return aggregate(products, lit(0.0), lambda acc, product: acc + product)

    def score(self, features: Column) -> Column:
        """Return a score from 0 to 1 that increases with strength and equals ``QUALITY_THRESHOLD`` at the threshold."""
        return 1 / (
            1
            + exp(
                self.threshold
                - float(logit(QUALITY_THRESHOLD))
                - self.strength(features)
            )
        )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``quality_scores``, with all their columns.

    Features are extracted once per text. Texts are shuffled only if there are too many rejected keys to broadcast.
    """
    features_df = _extract_features(docs, document_key().alias("doc"))
    model = fit_quality_model(features_df, labels, config)
    rejected_df = features_df.filter(
        model.score(col("features")) < QUALITY_THRESHOLD
    ).select("doc")
    rejected_df, metrics = materialize_and_measure(
        rejected_df, "rejected-documents", rows=F.count("*")
    )
    release(features_df)
    return (
        keyed_rows(docs)
        .join(broadcast_if_small(rejected_df, metrics["rows"]), "doc", "anti")
        .select("row.*")
    )


def quality_scores(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 at or above ``QUALITY_THRESHOLD``).

    ``labels`` has ``doc_id`` and ``quality`` (1 or 0). Null labels and ids are ignored. An id with several labels gets
    the majority label, or none on a tie. Unless both classes are present, every document passes. A score depends only
    on the text, so identical texts get the same score and prediction; a null text is treated as empty.

    Without ``quality``, ``labels`` holds ``winner_id`` and ``loser_id`` preference pairs; see ``fit_to_preferences``.
    """
    features_df = _extract_features(docs)
    scored_df = features_df.withColumn(
        "score", fit_quality_model(features_df, labels, config).score(col("features"))
    )
    return scored_df.select(
        "doc_id",
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def fit_quality_model(
    features_df: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit the weights on a sample of the labelled rows of ``features_df``, and the threshold on all its rows."""
    if "quality" not in labels.columns:
        return fit_to_preferences(features_df, labels, config)
    features, is_good = _labelled_sample(features_df, labels, config)
    if is_good.all() or not is_good.any():
        return _build_accept_all_model(features)
    winners, losers = preference_pairs(is_good, config)
    weights = fit_logistic(
        features[winners] - features[losers], np.ones(len(winners)), config.penalty
    )
    ranker = QualityModel(tuple(weights.tolist()))

    strengths, counts = _histogram(features_df, ranker.strength(col("features")))
    reject_share = config.reject_share
    if reject_share is None:
        mean_strength = np.mean(features @ weights)
        design_matrix = np.column_stack(
            [features @ weights - mean_strength, np.ones(len(features))]
        )
        slope, intercept = fit_logistic(design_matrix, ~is_good, config.penalty)
        reject_share = np.average(
            sigmoid(slope * (strengths - mean_strength) + intercept), weights=counts
        )
    return QualityModel(
        ranker.weights, quantile_threshold(strengths, counts, reject_share)
    )


def fit_to_preferences(
    features_df: DataFrame, preferences: DataFrame, config: TrainingConfig
) -> QualityModel:
    """Fit the model on pairwise preferences of a ``winner_id`` over a ``loser_id``, such as those of human raters.

    Preferences do not show how much of the corpus is bad, so ``reject_share`` must be set. Repeated comparisons of a
    pair are aggregated into one example with the win rate as its target. Pairs with null, unknown or identical ids
    are ignored, and documents are deduplicated by id for training. If all weights are zero, every document passes.
    """
    if config.reject_share is None:
        raise ValueError("judged pairs fix only an order, so reject_share must be set")
    pair_key = [
        least("winner_id", "loser_id").alias("one"),
        greatest("winner_id", "loser_id").alias("other"),
    ]
    win_rate = avg(expr("double(winner_id < loser_id)")).alias("target")
    pairs_df = (
        preferences.filter("winner_id != loser_id").groupBy(pair_key).agg(win_rate)
    )
    deduped_df = top_k(features_df, "doc_id", ["features"], 1).select(
        "doc_id", "features"
    )
    pairs_df = lookup(
        lookup(pairs_df, deduped_df.toDF("one", "own"), "one"),
        deduped_df.toDF("other", "opposed"),
        "other",
    )
    feature_diff = zip_with("own", "opposed", lambda left, right: left - right).alias(
        "features"
    )
    sample_hash = xxhash64(lit(config.seed), "one", "other").alias("draw")
    feature_diffs, win_rates = _sample_examples(
        pairs_df.select(sample_hash, feature_diff, "target"), config.max_labelled
    )

    ranker = QualityModel(
        tuple(fit_logistic(feature_diffs, win_rates, config.penalty).tolist())
    )
    if not any(ranker.weights):
        return _build_accept_all_model(feature_diffs)
    strengths, counts = _histogram(features_df, ranker.strength(col("features")))
    return QualityModel(
        ranker.weights, quantile_threshold(strengths, counts, config.reject_share)
    )


def preference_pairs(
    is_good: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Pair every row with random rows of the opposite label, and return the winner and loser indices."""
    rng = np.random.default_rng(config.seed)
    good, bad = (
        np.repeat(np.flatnonzero(mask), config.opponents)
        for mask in (is_good, ~is_good)
    )
    return np.concatenate([good, rng.choice(good, len(bad))]), np.concatenate(
        [rng.choice(bad, len(good)), bad]
    )


def quantile_threshold(
    strengths: np.ndarray, counts: np.ndarray, share: float
) -> float:
    """Return the cut point in the ascending ``strengths`` whose cumulative fraction of counts is closest to ``share``."""
    cumulative_counts = np.concatenate([[0], np.cumsum(counts)])
    cut_points = np.concatenate(
        [strengths[:1] - 1, (strengths[1:] + strengths[:-1]) / 2, strengths[-1:] + 1]
    )
    return float(
        cut_points[np.argmin(np.abs(cumulative_counts - share * cumulative_counts[-1]))]
    )


def text_features(text: Column) -> Column:
    """Compute the statistics of ``text``, which must not be null, as an array of floats."""

    @arrow_udf("array<float>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_text_statistics(value.as_py()) for value in texts],
            pa.list_(pa.float32()),
        )

    return compute_statistics(text.cast("binary"))


def _compute_text_statistics(text: bytes) -> np.ndarray:
    """Compute character, word and line ratios, including repetition ratios, and length features.

    Ratios are square-root transformed, which gives a few symbols in a long text more weight than their count would.
    """
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    trigrams = set(zip(words, words[1:], words[2:]))
    length_bins = np.searchsorted(
        _WORD_LENGTH_BIN_EDGES, np.fromiter(map(len, words), np.int64), side="right"
    )
    byte_stats = _CLASS_MEMBERS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    word_stats = [
        *np.bincount(length_bins, minlength=len(_WORD_LENGTH_BIN_EDGES) + 1),
        len(words) - len(word_counts),
        max(word_counts.values(), default=1) - 1,
        sum(map(operator.eq, words, words[1:])),
        max(len(words) - 2, 0) - len(trigrams),
        sum(
            count for word, count in word_counts.items() if not word.strip(_NOT_LETTERS)
        ),
    ]
    line_stats = [
        len(lines) - len(set(lines)),
        sum(not line.endswith(_SENTENCE_ENDS) for line in lines),
    ]
    stat_groups = ((byte_stats, text), (word_stats, words), (line_stats, lines))
    ratios = np.concatenate(
        [np.divide(counts, max(len(items), 1)) for counts, items in stat_groups]
    )
    return np.append(
        np.sqrt(ratios), [math.log1p(len(words)) / 10, 1 / (len(words) + 1)]
    ).astype(np.float32)


def _extract_features(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return materialize(
        docs.select(
            "doc_id", *extra_cols, text_features(text_or_empty()).alias("features")
        ),
        "text-features",
    )


def _build_accept_all_model(features: np.ndarray) -> QualityModel:
    return QualityModel((0.0,) * features.shape[1], threshold=-1.0)


def _labelled_sample(
    features_df: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features and boolean labels of at most ``max_labelled`` labelled rows, in deterministic order."""
    mean_labels_df = (
        labels.groupBy("doc_id")
        .agg(avg(col("quality").cast("double")).alias("grade"))
        .filter("grade != 0.5")
    )
    sample_hash = xxhash64(lit(config.seed), "doc_id", "features").alias("draw")
    labelled_df = lookup(features_df, mean_labels_df, "doc_id").select(
        sample_hash, "features", expr("grade > 0.5 AS target")
    )
    features, is_good = _sample_examples(labelled_df, config.max_labelled)
    return features, is_good.astype(bool)


def _sample_examples(
    examples_df: DataFrame, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect ``features`` and ``target`` for at most ``max_rows`` examples, sampled and ordered by the ``draw`` hash."""
    examples_df, metrics = materialize_and_measure(
        examples_df, "examples", rows=F.count("*")
    )
    sampled_df = examples_df.filter(
        pmod("draw", lit(max(metrics["rows"], 1))) < max_rows
    )
    sample = sampled_df.orderBy("draw").limit(max_rows).toArrow()
    release(examples_df)
    features = sample["features"].combine_chunks().flatten().to_numpy().astype(float)
    return (
        features.reshape(-1, len(_compute_text_statistics(b""))),
        sample["target"].to_numpy(),
    )


def _histogram(
    features_df: DataFrame, strength: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return the midpoints of the non-empty strength bins, in ascending order, and their counts."""
    clipped = greatest(least(strength, lit(_MAX_STRENGTH)), lit(-_MAX_STRENGTH))
    bins = (
        features_df.groupBy(floor(clipped / _BIN_WIDTH).alias("bin"))
        .count()
        .toArrow()
        .sort_by("bin")
    )
    return (bins["bin"].to_numpy() + 0.5) * _BIN_WIDTH, bins["count"].to_numpy()
