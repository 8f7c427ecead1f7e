"""Grade documents by cumulative-link regression on hashed words and stems (McCullagh, 1980).

All grades share one weight vector, and ordered thresholds map the resulting score to grades:
``P(grade >= g) = sigmoid(weights @ features - threshold[g])``. Unlike a regression on the grade,
this assumes nothing about the distance between grades. Unlike one classifier per grade, it
guarantees monotonic tail probabilities.
"""

import math
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, exp, lit

from tabgauge.llm.batches import apply_text_udf
from tabgauge.llm.documents import text
from tabgauge.llm.hashed_text import hashed_features
from tabgauge.llm.sampling import sample_at_most
from tabgauge.llm.scratch import checkpoint_table

N_FEATURES = 2**20
MAX_RATED_DOCS = 20_000
PENALTY = 0.1
PSEUDO_COUNT = 2
NOISE_STDDEVS = 2

MAX_ITERATIONS = 100
TOLERANCE = 1e-4
LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class OrdinalModel:
    """Ordinal regression model. ``thresholds[i]`` separates ``grades[i]`` and ``grades[i + 1]``."""

    weights: np.ndarray
    thresholds: tuple[float, ...]
    grades: tuple[float, ...]

    def grade(
        self, docs: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Add the ``expected_grade``, ``tail_probability`` and ``kept`` columns.

        A document is kept when its tail probability, ``P(grade >= min_grade)``, is at least
        ``min_probability``. Null and blank texts are graded by the thresholds alone and are never
        kept. A model fitted without ratings predicts nulls and keeps every non-blank text.
        """
        if self.grades:
            expected_grade, tail_prob = self._expectations(
                col("expected_grade"), min_grade
            )
            score = apply_text_udf(
                partial(_score_text, weights=self.weights), "double", text()
            )
            docs = docs.withColumn("expected_grade", score)
        else:
            expected_grade = tail_prob = lit(None).cast("double")
        is_kept = coalesce(tail_prob >= min_probability, lit(True)) & text().rlike(
            r"\S"
        )
        output_columns = {
            "expected_grade": expected_grade,
            "tail_probability": tail_prob,
            "kept": is_kept,
        }
        return docs.withColumns(output_columns)

    def _expectations(self, score: Column, min_grade: float) -> tuple[Column, Column]:
        tail_probs = [
            lit(1.0),
            *(1 / (1 + exp(threshold - score)) for threshold in self.thresholds),
        ]
        increments = np.diff(self.grades, prepend=0.0).tolist()
        expected_grade = sum(
            increment * prob for increment, prob in zip(increments, tail_probs)
        )
        passing_probs = (
            prob for grade, prob in zip(self.grades, tail_probs) if grade >= min_grade
        )
        return expected_grade, next(passing_probs, lit(0.0))


def fit_ordinal_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_rated: int = MAX_RATED_DOCS,
    n_features: int = N_FEATURES,
    penalty: float = PENALTY,
    seed: int = 42,
) -> OrdinalModel:
    """Fit weights and thresholds jointly by penalised maximum likelihood.

    Args:
        docs: Input documents. If an id has several texts, the first in sort order is used.
        ratings: ``doc_id`` and a numeric ``grade``; higher is better. Null grades and unknown ids
            are ignored, and a document that is rated more than once takes its lowest grade.
        max_rated: Maximum number of rated documents to train on, sampled uniformly by a hash of
            their ids. Their hashed features are collected to the driver, but not their text.
        n_features: Number of feature hashing buckets.
        penalty: L2 regularisation strength for the weights.
        seed: Random seed for sampling the rated documents.
    """
    grades = (
        ratings.groupBy("doc_id")
        .agg(F.min("grade").cast("double").alias("grade"))
        .dropna()
    )
    matched_grades = checkpoint_table(
        grades.join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_grades = checkpoint_table(
        sample_at_most(matched_grades, ["doc_id"], max_rated, seed)
    )
    rated_docs = docs.select("doc_id", text().alias("text")).join(
        broadcast(sampled_grades), "doc_id"
    )
    rated_docs = rated_docs.groupBy("doc_id", "grade").agg(F.min("text").alias("text"))
    features_col = apply_text_udf(
        partial(hashed_features, n_features=n_features), "array<int>", col("text")
    )
    sample = rated_docs.select(
        "doc_id", "grade", features_col.alias("features")
    ).toArrow()
    order = np.argsort(sample["doc_id"].to_numpy())

    grades, classes = np.unique(sample["grade"].to_numpy()[order], return_inverse=True)
    weights = np.zeros(n_features, np.float32)
    thresholds = np.empty(0)
    if len(grades) > 1:
        features = [sample["features"][row].values.to_numpy() for row in order]
        weights, thresholds = _maximise_likelihood(
            features, classes, n_features, penalty
        )
    return OrdinalModel(weights, tuple(thresholds.tolist()), tuple(grades.tolist()))


def _feature_value(n_active: int) -> float:
    """Return ``1 / sqrt(L2 norm)``, so that one informative word still matters in a long text."""
    return max(n_active, 1) ** -0.25


def _score_text(content: str, weights: np.ndarray) -> float:
    indices = hashed_features(content, len(weights))
    return float(weights[indices].sum() * _feature_value(len(indices)))


def _maximise_likelihood(
    features: list[np.ndarray], classes: np.ndarray, n_features: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximise the penalised likelihood.

    To keep the thresholds ordered, they are parameterised as the first threshold and the log gaps.
    """
    values = np.array([_feature_value(len(indices)) for indices in features])
    scales = _prior_scales(features, classes, n_features)
    is_trainable = scales > 0
    trainable, feature_to_column, scales = (
        np.flatnonzero(is_trainable),
        np.cumsum(is_trainable) - 1,
        scales[is_trainable],
    )
    selected_features = [indices[is_trainable[indices]] for indices in features]
    rows = np.repeat(
        np.arange(len(selected_features)),
        [len(indices) for indices in selected_features],
    )
    columns = feature_to_column[np.concatenate(selected_features)]

    def decode_thresholds(parameters: np.ndarray) -> np.ndarray:
        return np.cumsum(
            [parameters[len(trainable)], *np.exp(parameters[len(trainable) + 1 :])]
        )

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        raw_weights = parameters[: len(trainable)]
        thresholds = decode_thresholds(parameters)
        scores = (
            np.bincount(rows, (raw_weights * scales)[columns], len(values)) * values
        )
        edges = np.r_[-np.inf, thresholds, np.inf]
        lower = edges[classes] - scores
        upper = edges[classes + 1] - scores
        width = np.diff(edges)[classes]
        losses = (
            np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(-np.expm1(-width))
        )
        width_term = np.exp(-width) / -np.expm1(-width)
        grad_lower = _sigmoid(lower) + width_term
        grad_upper = -_sigmoid(-upper) - width_term
        grad_weights = np.bincount(
            columns, (-(grad_lower + grad_upper) * values)[rows], len(trainable)
        )
        grad_thresholds = (
            np.bincount(classes, grad_lower)[1:] + np.bincount(classes, grad_upper)[:-1]
        )
        grad_gaps = grad_thresholds[::-1].cumsum()[::-1] * np.r_[1, np.diff(thresholds)]
        loss = losses.sum() + penalty / 2 * raw_weights @ raw_weights
        return loss, np.r_[grad_weights * scales + penalty * raw_weights, grad_gaps]

    solution = _minimise_lbfgs(
        loss_and_gradient, np.zeros(len(trainable) + classes.max())
    )
    weights = np.zeros(n_features, np.float32)
    weights[trainable] = solution[: len(trainable)] * scales
    return weights, decode_thresholds(solution)


def _prior_scales(
    features: list[np.ndarray], classes: np.ndarray, n_features: int
) -> np.ndarray:
    """Compute each weight's prior scale from how well its token separates low and high grades.

    With a uniform penalty, thousands of rare words would overfit the ratings before the few
    informative ones were learned. The scale is a token's absolute log odds ratio (Wang and
    Manning, 2012) minus a margin for sampling noise, maximised over thresholds.
    """

    def count_doc_frequencies(rows: np.ndarray) -> np.ndarray:
        counts = np.zeros(n_features, np.int32)
        for row in rows:
            counts[features[row]] += 1
        return counts

    total_counts = count_doc_frequencies(np.arange(len(features)))
    scales = np.zeros(n_features)
    counts_below = np.zeros_like(total_counts)
    for threshold in range(classes.max(initial=0)):
        counts_below += count_doc_frequencies(np.flatnonzero(classes == threshold))
        base_rate = (counts_below.sum() + 1) / (total_counts.sum() + 2)
        low = counts_below + PSEUDO_COUNT * base_rate
        high = total_counts - counts_below + PSEUDO_COUNT * (1 - base_rate)
        abs_log_odds_ratio = np.abs(np.log(low / high * (1 - base_rate) / base_rate))
        noise_margin = NOISE_STDDEVS / np.sqrt(
            (low + high) * base_rate * (1 - base_rate)
        )
        scales = np.maximum(scales, abs_log_odds_ratio - noise_margin)
    return scales


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple], x: np.ndarray
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search (Nocedal, 1980)."""
    loss, gradient = objective(x)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_ITERATIONS):
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        if history:
            step *= history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
        else:
            step /= max(math.sqrt(gradient @ gradient), 1.0)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            step += (alpha - delta_grad @ step / (delta_x @ delta_grad)) * delta_x

        while not (trial := objective(x + step))[0] <= loss + 1e-4 * (gradient @ step):
            step /= 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        improvement, x, (loss, gradient) = loss - trial[0], x + step, trial
        if improvement <= TOLERANCE * loss:
            break
    return x
