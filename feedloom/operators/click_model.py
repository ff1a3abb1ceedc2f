"""Logistic regression click models with L1 and L2 regularisation.

A model has at most 122 parameters, so the full Hessian can be aggregated in one pass over the samples.
Newton's method then converges in about six passes, whereas gradient descent needs
hundreds on these correlated features.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.vectors import dot, is_vector, to_matrix, vector_literal
from feedloom.operators.features import NUM_CHANNELS, FEATURE_GROUPS, NUM_FEATURES
from feedloom.operators.totals import sum_over_partitions
from feedloom.sources.scratch import materialize, scratch_scope

ALL_FEATURES = "features"

MAX_ITERATIONS = 40
# Training stops when a step's predicted relative decrease in the objective falls below this threshold.
TOLERANCE = 1e-6
_SAMPLES_PER_BLOCK = 256
_CODEC = "zstd"


@dataclass(frozen=True)
class LinearModel:
    """Model weights, stored with their input SQL expression to keep training and scoring consistent."""

    inputs: str
    intercept: float
    weights: Sequence[float]

    @staticmethod
    def on_all_features() -> "LinearModel":
        """Create an untrained model on the raw feature vector."""
        return LinearModel(ALL_FEATURES, 0.0, [0.0] * NUM_FEATURES)

    @staticmethod
    def on_feature_groups(
        aggregation: Literal["mean", "sum"] = "mean",
    ) -> "LinearModel":
        """Create an untrained model on the one-hot encoded channel and the mean or sum of each feature group."""
        inputs = [
            f"if(article_channel = {channel}, 1D, 0D)"
            for channel in range(1, NUM_CHANNELS + 1)
        ]
        inputs += [f"{group}_{aggregation}" for group in FEATURE_GROUPS]
        return LinearModel(f"array({', '.join(inputs)})", 0.0, [0.0] * len(inputs))

    def checked_inputs(self) -> Column:
        """Return the input vector, failing the job unless it has exactly one finite value per weight."""
        inputs = F.expr(self.inputs)
        return (
            F.when(is_vector(inputs, len(self.weights)), inputs)
            .otherwise(self._complaint())
            .alias("inputs")
        )

    def margin(self) -> Column:
        """Return the log-odds of a click, failing the job if a row's weighted sum is null or NaN."""
        weighted_sum = dot(F.expr(self.inputs), vector_literal(self.weights))
        return self.intercept + F.coalesce(
            F.nanvl(weighted_sum, F.lit(None)), self._complaint()
        )

    def _complaint(self) -> Column:
        return F.raise_error(f"a sample needs {len(self.weights)} finite features")


def probability(margin: Column) -> Column:
    """Convert log-odds to a click probability."""
    return 1 / (1 + F.exp(-margin))


def validated_label() -> Column:
    """Return the `label` column, failing the job on any value other than 0 or 1."""
    label = F.col("label")
    return (
        F.when(label.isin(0, 1), label)
        .otherwise(F.raise_error("a sample needs a label of 0 or 1"))
        .alias("label")
    )


def base_margin(num_samples: int, num_clicks: int) -> float:
    """Return the log-odds of the click rate, smoothed so that the result is always finite."""
    return math.log((num_clicks + 0.5) / (num_samples - num_clicks + 0.5))


def compute_loss_derivatives(
    inputs: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    use_upper_bound: bool = False,
) -> np.ndarray:
    """Return the summed log loss, its gradient and its Hessian as one flat array. `weights[0]` is the intercept.

    With `use_upper_bound`, the Hessian is that of a quadratic upper bound on the loss (Jaakkola and
    Jordan, 2000), which guarantees that a step never overshoots.
    """
    inputs = np.insert(inputs, 0, 1.0, axis=1)
    margin = inputs @ weights
    click_prob = (1 + np.tanh(margin / 2)) / 2
    abs_margin = np.maximum(np.abs(margin), 1e-6)
    curvature = (
        np.tanh(abs_margin / 2) / (2 * abs_margin)
        if use_upper_bound
        else click_prob * (1 - click_prob)
    )
    scaled = inputs * np.sqrt(curvature)[:, None]
    loss = np.logaddexp(0, margin).sum() - labels @ margin
    return np.concatenate(
        ([loss], (click_prob - labels) @ inputs, (scaled.T @ scaled).ravel())
    )


def split_derivatives(
    derivatives: np.ndarray, num_params: int
) -> tuple[float, np.ndarray, np.ndarray]:
    """Split the output of `compute_loss_derivatives` into loss, gradient and Hessian."""
    return (
        derivatives[0],
        derivatives[1 : num_params + 1],
        derivatives[num_params + 1 :].reshape(num_params, num_params),
    )


def fit_linear(
    initial_model: LinearModel, samples: DataFrame, l1: float, l2: float
) -> LinearModel:
    """Minimise summed log loss + l1 * sum(|w|) + l2 * sum(w^2) / 2, for l2 > 0. The intercept is not penalised.

    The samples are read once. Every pass streams a packed copy from shared scratch storage, so executor
    memory doesn't grow with the sample count. Raises `ArithmeticError` if the fit doesn't converge.
    """
    with scratch_scope():
        blocks = materialize(
            _pack_sample_blocks(
                samples.select(validated_label(), initial_model.checked_inputs())
            )
        )
        num_samples, num_clicks = (
            count or 0
            for count in blocks.agg(F.sum("samples"), F.sum("clicks")).first()
        )
        weights = np.array(
            [base_margin(num_samples, num_clicks), *initial_model.weights]
        )
        # With only one class there is no optimum, so the model stays at the base click rate.
        if 0 < num_clicks < num_samples:
            weights = _fit_newton(blocks, weights, l1, l2)
    return LinearModel(initial_model.inputs, float(weights[0]), weights[1:].tolist())


def _pack_sample_blocks(samples: DataFrame) -> DataFrame:
    """Pack labels and inputs into compressed matrices that each pass can read without decoding rows."""

    def compress_block(block: np.ndarray) -> dict:
        compressed = pa.compress(block.tobytes(), _CODEC, asbytes=True)
        return {
            "samples": len(block),
            "clicks": int(block[:, 0].sum()),
            "matrix": compressed,
        }

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.insert(
                to_matrix(batch["inputs"]), 0, batch["label"].to_numpy(), axis=1
            )
            blocks = np.array_split(matrix, math.ceil(len(matrix) / _SAMPLES_PER_BLOCK))
            yield pa.RecordBatch.from_pylist(list(map(compress_block, blocks)))

    return samples.mapInArrow(
        pack_batches, "samples bigint, clicks bigint, matrix binary"
    )


def _unpack_sample_blocks(
    batches: Iterator[pa.RecordBatch], num_columns: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        for num_samples, compressed in zip(
            batch["samples"].to_pylist(), batch["matrix"], strict=True
        ):
            yield np.frombuffer(
                pa.decompress(
                    compressed.as_buffer(), 8 * num_samples * num_columns, _CODEC
                )
            ).reshape(-1, num_columns)


def _fit_newton(
    blocks: DataFrame, weights: np.ndarray, l1: float, l2: float
) -> np.ndarray:
    num_params = len(weights)

    def compute_penalty(params: np.ndarray) -> float:
        return l1 * np.abs(params[1:]).sum() + l2 * params[1:] @ params[1:] / 2

    def aggregate_derivatives(
        params: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            matrices = _unpack_sample_blocks(batches, num_params)
            return sum(
                (compute_loss_derivatives(m[:, 1:], m[:, 0], params) for m in matrices),
                np.zeros(1 + num_params + num_params**2),
            )

        return split_derivatives(sum_over_partitions(blocks, sum_partition), num_params)

    best_objective, trial_weights = math.inf, weights
    for _ in range(MAX_ITERATIONS):
        loss, gradient, hessian = aggregate_derivatives(trial_weights)
        if not loss + compute_penalty(trial_weights) <= best_objective:
            trial_weights = (weights + trial_weights) / 2
            continue
        best_objective = loss + compute_penalty(trial_weights)
        weights = trial_weights
        trial_weights = _solve_penalised_quadratic(
            hessian, hessian @ weights - gradient, l1, l2
        )
        if (
            compute_penalty(weights)
            - compute_penalty(trial_weights)
            - gradient @ (trial_weights - weights)
            < TOLERANCE * best_objective
        ):
            return trial_weights
    raise ArithmeticError(
        f"the click model has not converged in {MAX_ITERATIONS} passes"
    )


def _solve_penalised_quadratic(
    hessian: np.ndarray, rhs: np.ndarray, l1: float, l2: float
) -> np.ndarray:
    """Minimise the local quadratic approximation plus penalties, treating L1 as iteratively reweighted L2."""
    is_penalised = np.arange(len(rhs)) > 0
    weights = np.full(len(rhs), np.inf)
    for _ in range(200):
        effective_l2 = is_penalised * (l2 + l1 / np.maximum(np.abs(weights), 1e-12))
        weights = np.linalg.solve(hessian + np.diag(effective_l2), rhs)
    return np.where(is_penalised & (np.abs(weights) < 1e-9), 0.0, weights)
