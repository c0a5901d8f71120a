"""Boosting objectives, which define the loss, the tree targets and the prediction scale.

An objective reads each row's ``label`` and keeps its raw score in the ``_margin`` column.
Within a task it operates on batches: an array of labels and a matrix with a row of margins each.
Margins and leaf values are stored column-major (by class), as NumPy is slow along very short rows.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array, col, expr, get, lit, log

from foldwright.functions.metrics import MIN_PROBABILITY, binary_log_loss, log_loss


def _log_losses(true_class_probs: np.ndarray) -> np.ndarray:
    return -np.log(np.maximum(true_class_probs, MIN_PROBABILITY))


class Objective(ABC):
    """Base class for gradient boosting loss functions."""

    # Whether the first term is a sample weight.
    WEIGHTED = False

    # The first tree's weight, if it differs from the learning rate.
    FIRST_STEP = None

    @abstractmethod
    def start(self) -> Column:
        """Return an aggregate for the optimal constant margin, defined even for empty input."""

    @abstractmethod
    def terms(self, labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
        """Return the next tree's training terms: the weights, if any, then the weighted targets."""

    @abstractmethod
    def prediction(self) -> Column:
        """Convert the margin to a prediction on the label's scale."""

    @abstractmethod
    def loss(self) -> Column:
        """Return the per-row loss, whose mean is the validation metric."""

    @abstractmethod
    def losses(self, labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
        """Compute :meth:`loss` for a NumPy batch."""

    def leaf_values(self, means: np.ndarray) -> np.ndarray:
        """Convert per-leaf mean targets to the values stored in the tree."""
        return means

    def moved(
        self, margins: np.ndarray, updates: np.ndarray, step_size: float
    ) -> np.ndarray:
        """Return the margins updated by ``step_size`` times their leaf values."""
        return margins + step_size * updates


@dataclass(frozen=True)
class SquaredError(Objective):
    """Squared-error regression, initialized to the mean and validated by mean absolute error."""

    def start(self) -> Column:
        return expr("coalesce(avg(label), 0)")

    def terms(self, labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
        return labels - margins.T

    def prediction(self) -> Column:
        return col("_margin")

    def loss(self) -> Column:
        return expr("abs(label - _margin)")

    def losses(self, labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
        return np.abs(labels - margins[:, 0])


@dataclass(frozen=True)
class Logistic(Objective):
    """Binary classification of 0/1 labels, validated by log loss; the margin is the log odds of 1.

    Rows are weighted by the Hessian of the loss, which makes each leaf's mean a Newton step.
    """

    WEIGHTED = True
    LEAST_CURVATURE = 0.01
    LOG_ODDS_PER_MARGIN = 1

    def _chances(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.LOG_ODDS_PER_MARGIN * margins[:, 0]))

    def start(self) -> Column:
        return expr("ln((count_if(label = 1) + 0.5D) / (count_if(label = 0) + 0.5D))")

    def terms(self, labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
        probs = self._chances(margins)
        hessian = np.maximum(probs * (1 - probs), self.LEAST_CURVATURE)
        return np.array([hessian, labels - probs])

    def prediction(self) -> Column:
        return expr(f"1 / (1 + exp(-{self.LOG_ODDS_PER_MARGIN} * _margin))")

    def loss(self) -> Column:
        return binary_log_loss(col("label") == 1, self.prediction())

    def losses(self, labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
        probs = self._chances(margins)
        return _log_losses(np.where(labels == 1, probs, 1 - probs))


@dataclass(frozen=True)
class LogisticGradient(Logistic):
    """Log loss as optimized by Spark ML's ``GBTClassifier``; the margin is half the log odds.

    The first tree predicts the label as -1 or 1, at full weight. Later trees fit the raw gradient.
    """

    WEIGHTED = False
    FIRST_STEP = 0.5
    LOG_ODDS_PER_MARGIN = 2

    def start(self) -> Column:
        return lit(0.0)

    def terms(self, labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
        return 4 * (labels - self._chances(margins))[None]


@dataclass(frozen=True)
class Softmax(Objective):
    """Multiclass objective for labels 0 to ``classes - 1``, with per-class margins and predictions.

    Each round fits one multi-output tree, splitting on the residual variance summed over classes.
    A leaf stores its mean residuals as class proportions: ``(1 + residual) / classes``.
    """

    classes: int

    LEAST_CURVATURE = 0.125

    @property
    def _labels(self) -> range:
        return range(self.classes)

    def _chances(self, margins: np.ndarray) -> np.ndarray:
        exp_margins = np.exp(margins)
        return exp_margins / sum(exp_margins.T)[:, None]

    def _probabilities(self) -> list[str]:
        exp_margins = [f"exp(_margin[{label}])" for label in self._labels]
        return [
            f"({numerator} / ({' + '.join(exp_margins)}))" for numerator in exp_margins
        ]

    def start(self) -> Column:
        priors = [
            f"(count_if(label = {label}) + 0.5D) / (count(*) + 1)"
            for label in self._labels
        ]
        return array(*[log(expr(prior)) for prior in priors])

    def terms(self, labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
        return (labels == np.arange(self.classes)[:, None]) - self._chances(margins).T

    def leaf_values(self, means: np.ndarray) -> np.ndarray:
        return (1 + means) / self.classes

    def moved(
        self, margins: np.ndarray, updates: np.ndarray, step_size: float
    ) -> np.ndarray:
        probs = self._chances(margins)
        hessian = np.maximum(2 * probs * (1 - probs), self.LEAST_CURVATURE)
        return margins + step_size * (self.classes * updates - 1) / hessian

    def prediction(self) -> Column:
        return expr(f"array({', '.join(self._probabilities())})")

    def loss(self) -> Column:
        return log_loss(get(self.prediction(), expr("int(label)")))

    def losses(self, labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
        return _log_losses(
            self._chances(margins)[np.arange(len(labels)), labels.astype(int)]
        )


OBJECTIVES = {
    cls.__name__: cls for cls in (SquaredError, Logistic, LogisticGradient, Softmax)
}
