"""The linear baseline: logistic regression on standardised features and one-hot encoded regions.

Models are fitted with Newton's method, and all candidates share each pass over the data. With so
few inputs this takes about a dozen passes in total, versus over 100 per model for Spark ML's L-BFGS.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any, NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, zeroifnull

from cartscore.functions.columns import double_array_literal
from cartscore.functions.numbers import sigmoid
from cartscore.models.blocks import in_blocks
from cartscore.models.feature_space import FeatureSpace
from cartscore.schemas import LABEL_COL

# L2 regularisation strength: multiplies the sum of squared coefficients in the objective.
DEFAULT_PENALTY = 0.0005

# A fit has converged when another step would reduce the objective by less than this fraction.
_TOLERANCE = 1e-8
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class LinearModel:
    """A fitted model. If trained on a single class, it predicts that class with no `objective`."""

    space: FeatureSpace
    intercept: float
    feature_coefficients: list[float]
    region_coefficients: list[float]
    objective: float | None

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> Self:
        """Deserialise a model from a saved row."""
        return cls(**{**record, "space": FeatureSpace.from_record(record["space"])})

    def to_record(self) -> dict[str, Any]:
        """Serialise the model to a row."""
        return asdict(self)

    def terms(self) -> dict[str, float]:
        """Return all coefficients, keyed by a readable term name."""
        region_terms = (f"region={name}" for name in self.space.region_names)
        return {
            "intercept": self.intercept,
            **dict(zip(self.space.feature_names, self.feature_coefficients)),
            **dict(zip(region_terms, self.region_coefficients)),
        }

    def logit(self) -> Column:
        """Return the logit column. Requires the unscaled features and a `region` column."""
        coefs = np.divide(self.feature_coefficients, self.space.scaler_scale).tolist()
        terms = zip(self.space.feature_names, self.space.scaler_mean, coefs)
        feature_sum = F.expr(
            " + ".join(f"({x} - {mean!r}D) * {coef!r}D" for x, mean, coef in terms)
        )
        region_coefs = double_array_literal(self.region_coefficients)
        return (
            feature_sum
            + zeroifnull(get(region_coefs, self.space.region_code()))
            + self.intercept
        )

    def probability(self) -> Column:
        """Return the probability column. Requires the unscaled features and a `region` column."""
        return sigmoid(self.logit())


class Objective(NamedTuple):
    """Mean log loss weighted by the SQL expression `weight`, plus an L2 term scaled by `penalty`."""

    weight: str
    penalty: float = DEFAULT_PENALTY


def fit_linear_models(
    df: DataFrame, space: FeatureSpace, objectives: Sequence[Objective]
) -> list[LinearModel]:
    """Fit one model per objective. `df` must have the unscaled features, a region and a label."""
    if any(objective.penalty <= 0 for objective in objectives):
        raise ValueError(
            "The penalty must be positive, as the inputs are linearly dependent."
        )
    inputs = ["1D", *space.standardised().values()]
    weights = (f"double({objective.weight})" for objective in objectives)
    columns = (
        f"{expr} AS c{i}"
        for i, expr in enumerate([*inputs, "code", LABEL_COL, *weights])
    )
    solvers = [_NewtonSolver(space, objective.penalty) for objective in objectives]
    with in_blocks(space.with_region_code(df).selectExpr(*columns)) as blocks:
        for _ in range(_MAX_ITERATIONS):
            trials = {
                i: solver.trial for i, solver in enumerate(solvers) if not solver.model
            }
            if not trials:
                return [solver.model for solver in solvers]
            sums = blocks.add_up(
                partial(_compute_loss_derivatives, trials, len(inputs))
            )
            if sums is None:
                return [_constant_model(space, label=0) for _ in solvers]
            for solver_idx, solver_sums in zip(trials, sums.reshape(len(trials), -1)):
                solvers[solver_idx].advance(solver_sums)
    raise ArithmeticError(
        f"The linear model did not converge in {_MAX_ITERATIONS} passes."
    )


def _compute_loss_derivatives(
    trials: Mapping[int, np.ndarray],
    width: int,
    _partition: int,
    blocks: Iterable[np.ndarray],
) -> Iterator[np.ndarray]:
    """Yield one vector per block with each trial's total weight per class, loss and derivatives.

    The derivatives have one row per coefficient: its Hessian entries for the `width` numeric
    inputs, followed by its gradient.
    """
    for block in blocks:
        inputs, regions, labels = (
            block[:, :width],
            block[:, width].astype(int),
            block[:, width + 1],
        )
        inputs_t = np.ascontiguousarray(inputs.T)
        sums = []
        for solver_idx, coefs in trials.items():
            weights, region_coefs = block[:, width + 2 + solver_idx], coefs[width:]
            logits = coefs[:width] @ inputs_t + region_coefs[regions]
            probs = (1 + np.tanh(logits / 2)) / 2
            loss = weights @ np.logaddexp(0, np.where(labels == 1, -logits, logits))
            terms = weights * np.vstack(
                [inputs_t * (probs * (1 - probs)), probs - labels]
            )
            by_region = np.array(
                [np.bincount(regions, term, len(region_coefs)) for term in terms]
            )
            derivatives = np.vstack([inputs_t @ terms.T, by_region.T])
            sums += [
                [weights @ (1 - labels), weights @ labels, loss],
                derivatives.ravel(),
            ]
        yield np.concatenate(sums)


class _NewtonSolver:
    """Newton's method for one objective, with step halving if the objective increases."""

    def __init__(self, space: FeatureSpace, penalty: float) -> None:
        self._space = space
        self._width = 1 + len(space.feature_names)
        self.trial = self._best = np.zeros(self._width + len(space.region_names))
        self._penalties = np.where(np.arange(len(self.trial)) == 0, 0, penalty)
        self._lowest = math.inf
        self.model: LinearModel | None = None

    def advance(self, sums: np.ndarray) -> None:
        """Update `trial` from its `_compute_loss_derivatives` sums, or set `model` if converged."""
        neg_total, pos_total, loss = sums[:3]
        if not (neg_total and pos_total):
            self.model = _constant_model(self._space, label=int(pos_total > 0))
            return
        objective = float(
            loss / (neg_total + pos_total) + self._penalties @ self.trial**2
        )
        if not objective <= self._lowest:
            self.trial = (self.trial + self._best) / 2
            return
        self._best, self._lowest = self.trial, objective
        derivatives = sums[3:].reshape(len(self.trial), -1) / (neg_total + pos_total)
        grad = derivatives[:, -1] + 2 * self._penalties * self.trial
        step = self._newton_step(derivatives[:, :-1], grad)
        if grad @ step / 2 > _TOLERANCE * objective:
            self.trial = self.trial - step
            return
        intercept, *feature_coefs = self.trial[: self._width].tolist()
        region_coefs = self.trial[self._width :].tolist()
        self.model = LinearModel(
            self._space, intercept, feature_coefs, region_coefs, objective
        )

    def _newton_step(self, hessian: np.ndarray, grad: np.ndarray) -> np.ndarray:
        """Solve for the Newton step using the Schur complement.

        Regions are mutually exclusive, so their Hessian block is diagonal and is eliminated first.
        """
        width, ridge = self._width, 2 * self._penalties
        cross = hessian[width:]
        diagonal = cross[:, 0] + ridge[width:]
        schur = hessian[:width] + np.diag(ridge[:width]) - (cross.T / diagonal) @ cross
        numeric_step = np.linalg.solve(
            schur, grad[:width] - (cross.T / diagonal) @ grad[width:]
        )
        return np.concatenate(
            [numeric_step, (grad[width:] - cross @ numeric_step) / diagonal]
        )


def _constant_model(space: FeatureSpace, label: int) -> LinearModel:
    feature_coefs = [0.0] * len(space.feature_names)
    region_coefs = [0.0] * len(space.region_names)
    return LinearModel(
        space, math.inf if label else -math.inf, feature_coefs, region_coefs, None
    )
