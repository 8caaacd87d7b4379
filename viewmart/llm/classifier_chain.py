"""A chain of logistic regression models on binary bag-of-words features (Read et al., "Classifier Chains", 2011).

Each model also takes the predicted probabilities of the preceding categories as features. Training uses out-of-fold
predictions, because in-sample predictions are more accurate than those on unseen texts and would be overweighted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Minimum ratio of a term's document frequency in positive texts to that in negative texts. This excludes terms
# that merely reflect the language or text length in which a category is common.
MIN_LIFT = 8

_MIN_EVIDENCE = 15.0
_PENALTY = 1.0
_NEWTON_STEPS = 25
_CONJUGATE_STEPS = 30
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Examples:
    """A binary document-term matrix in COO format (``rows``, ``terms``), with the word count of each text."""

    rows: np.ndarray
    terms: np.ndarray
    n_terms: int
    n_words: np.ndarray

    def __len__(self) -> int:
        return len(self.n_words)

    def sum_by_text(self, term_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, term_values[self.terms], len(self))

    def sum_by_term(self, text_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.terms, text_values[self.rows], self.n_terms)

    def only(self, term_mask: np.ndarray) -> Examples:
        entry_mask = term_mask[self.terms]
        return Examples(
            self.rows[entry_mask], self.terms[entry_mask], self.n_terms, self.n_words
        )

    def dense_inputs(self, earlier: np.ndarray) -> np.ndarray:
        """Build the dense features: an intercept, the log word count and the preceding categories' probabilities.

        The intercept is scaled up because features with larger values are regularized less.
        """
        return np.column_stack(
            [np.full(len(self), 10.0), np.log1p(self.n_words), earlier]
        )


@dataclass(frozen=True)
class CategoryModel:
    """A logistic regression model for one category."""

    term_weights: np.ndarray
    dense_weights: np.ndarray

    def predict(self, examples: Examples, earlier: np.ndarray) -> np.ndarray:
        return _sigmoid(
            examples.sum_by_text(self.term_weights)
            + examples.dense_inputs(earlier) @ self.dense_weights
        )


def fit_chain(
    examples: Examples, labels: np.ndarray, folds: np.ndarray
) -> list[CategoryModel]:
    """Fit one model per column of ``labels``. Values are 0, 1, or NaN where a text is unlabelled for the category."""
    models = []
    out_of_fold = np.empty((len(examples), 0))
    for targets in labels.T:
        is_labelled = ~np.isnan(targets)
        held_out_probs = np.zeros(len(examples))
        for fold in np.unique(folds):
            model = _fit_link(
                examples, out_of_fold, targets == 1, is_labelled & (folds != fold)
            )
            held_out_probs[folds == fold] = model.predict(examples, out_of_fold)[
                folds == fold
            ]
        models.append(_fit_link(examples, out_of_fold, targets == 1, is_labelled))
        out_of_fold = np.column_stack([out_of_fold, held_out_probs])
    return models


def predict_chain(models: list[CategoryModel], examples: Examples) -> np.ndarray:
    """Return predicted probabilities with one row per text and one column per category."""
    probabilities = np.empty((len(examples), 0))
    for model in models:
        probabilities = np.column_stack(
            [probabilities, model.predict(examples, probabilities)]
        )
    return probabilities


def _fit_link(
    examples: Examples,
    earlier: np.ndarray,
    is_positive: np.ndarray,
    is_used: np.ndarray,
) -> CategoryModel:
    """Fit ridge logistic regression on the ``is_used`` texts using Newton's method with backtracking line search."""
    scales = _term_scales(examples, is_positive & is_used, ~is_positive & is_used)
    examples, dense_features = examples.only(scales > 0), examples.dense_inputs(earlier)

    def forward(weights: np.ndarray) -> np.ndarray:
        return (
            examples.sum_by_text(scales * weights[: len(scales)])
            + dense_features @ weights[len(scales) :]
        )

    def backward(values: np.ndarray) -> np.ndarray:
        return np.append(
            scales * examples.sum_by_term(values * is_used),
            (values * is_used) @ dense_features,
        )

    def loss(weights: np.ndarray) -> float:
        margins = np.where(is_positive, -1, 1) * forward(weights)
        return np.logaddexp(0, margins) @ is_used + _PENALTY * weights @ weights / 2

    weights = np.zeros(len(scales) + dense_features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(forward(weights))
        gradient = backward(probs - is_positive) + _PENALTY * weights
        step = _solve_conjugate_gradient(
            lambda v: backward(probs * (1 - probs) * forward(v)) + _PENALTY * v,
            gradient,
        )
        if gradient @ step < _TOLERANCE:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return CategoryModel(scales * weights[: len(scales)], weights[len(scales) :])


def _term_scales(
    examples: Examples, is_positive: np.ndarray, is_negative: np.ndarray
) -> np.ndarray:
    """Return each term's log-count ratio (Wang and Manning, 2012), or 0 if it fails the G-test or lift threshold.

    Benign terms get zero weight, so padding a toxic passage with them cannot mask it.
    """
    doc_counts = np.array(
        [examples.sum_by_term(is_positive), examples.sum_by_term(is_negative)], float
    )
    class_counts = np.array([[is_positive.sum()], [is_negative.sum()]], float)
    observed = np.stack([doc_counts, class_counts - doc_counts])
    expected = (
        observed.sum(axis=1, keepdims=True) * class_counts / max(class_counts.sum(), 1)
    )
    log_ratio = np.log(
        np.divide(observed, expected, out=np.ones_like(observed), where=observed > 0)
    )
    positive_rate, negative_rate = (doc_counts + 1) / (class_counts + 2)
    g_statistic = 2 * (observed * log_ratio).sum(axis=(0, 1))
    lift = positive_rate / negative_rate
    return np.where(
        (g_statistic >= _MIN_EVIDENCE) & (lift >= MIN_LIFT), np.log(lift), 0
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], target: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by conjugate gradients, stopping once the relative residual is small."""
    solution = np.zeros_like(target)
    residual = target
    direction = target
    for _ in range(_CONJUGATE_STEPS):
        if (residual_norm_sq := residual @ residual) <= _TOLERANCE**2 * (
            target @ target
        ):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
