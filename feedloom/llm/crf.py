"""Linear-chain conditional random field (CRF) for BIO tagging.

Features are an array of shape (n_templates, n_tokens) holding indices into the weight matrix.
The OUTSIDE emission score is fixed at zero, and the BEGIN and INSIDE scores are relative to it.
"""

from dataclasses import dataclass

import numpy as np

from feedloom.llm import arrays

OUTSIDE, BEGIN, INSIDE = range(3)
EPOCHS = 12
_SEQUENCES_PER_STEP = 128
_LEARNING_RATE = 0.3
_PENALTY = 0.02


@dataclass(frozen=True)
class Crf:
    """CRF model. `weights` holds each feature's BEGIN and INSIDE scores; `transitions[a, b]` scores tag b after a."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute the emission score of each tag for each token."""
        scores = np.zeros((features.shape[1], 2), np.float32)
        for template in features:
            scores += self.weights.take(template, axis=0)
        return np.column_stack([np.zeros(len(scores), np.float32), scores])


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring tags for each sequence, assuming OUTSIDE before its start and after its end.

    Tokens whose BEGIN and INSIDE emissions are too low for any transitions to compensate are fixed to
    OUTSIDE. They split the sequences into independent segments, which are decoded as one vectorised batch.
    """
    two_step_scores = transitions[:, :, None] + transitions[None, :, :]
    max_gain = (two_step_scores - two_step_scores[:, :1]).max(axis=(0, 2))
    active = np.flatnonzero(
        (emissions[:, BEGIN] + max_gain[BEGIN] > 0)
        | (emissions[:, INSIDE] + max_gain[INSIDE] > 0)
    )
    segment_offsets = arrays.run_offsets(
        active - np.arange(len(active)), np.searchsorted(offsets, active, "right")
    )
    emissions = emissions[active]
    timesteps = _indices_by_timestep(segment_offsets)

    backpointers = np.zeros((len(active), 3), np.int8)
    best_scores = np.tile([0, -np.inf, -np.inf], (len(segment_offsets) - 1, 1))
    for idx in timesteps:
        path_scores = best_scores[: len(idx), :, None] + transitions
        backpointers[idx] = path_scores.argmax(axis=1)
        best_scores[: len(idx)] = path_scores.max(axis=1) + emissions[idx]
    tags = np.zeros(offsets[-1], np.int8)
    current_tags = (best_scores + transitions[:, OUTSIDE]).argmax(axis=1)
    for idx in reversed(timesteps):
        tags[active[idx]] = current_tags[: len(idx)]
        current_tags[: len(idx)] = backpointers[idx, current_tags[: len(idx)]]
    return tags


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag marginals and expected transition counts with the forward-backward algorithm."""
    exp_emit = np.exp(emissions - emissions.max(axis=1, keepdims=True), dtype=float)
    exp_trans = np.exp(transitions)
    timesteps = _indices_by_timestep(offsets)
    forward = np.zeros_like(exp_emit)
    backward = np.zeros_like(exp_emit)
    state = np.tile([1.0, 0, 0], (len(offsets) - 1, 1))
    for idx in timesteps:
        forward[idx] = state[: len(idx)]
        state = _normalise_rows(forward[idx] @ exp_trans * exp_emit[idx])
    state = np.tile(exp_trans[:, OUTSIDE], (len(offsets) - 1, 1))
    for idx in reversed(timesteps):
        backward[idx] = _normalise_rows(state[: len(idx)] * exp_emit[idx])
        state[: len(idx)] = backward[idx] @ exp_trans.T
    joint = forward @ exp_trans * backward
    totals = joint.sum(axis=1, keepdims=True)
    marginals = joint / totals
    transition_counts = exp_trans * (forward.T @ (backward / totals))
    transition_counts[:, OUTSIDE] += marginals[offsets[1:] - 1].sum(axis=0)
    return marginals, transition_counts


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    n_features: int,
    epochs: int = EPOCHS,
) -> Crf:
    """Fit a CRF by maximising the L2-regularised log-likelihood with Adagrad. Training is deterministic."""
    feature_ids, local_ids = np.unique(features, return_inverse=True)
    model = Crf(np.zeros((len(feature_ids), 2), np.float32), np.zeros((3, 3)))
    accumulators = [np.ones_like(model.weights), np.ones_like(model.transitions)]
    lengths = np.diff(offsets)
    rng = np.random.default_rng(0)
    sequence_ids = np.flatnonzero(lengths)
    for _ in range(epochs if len(sequence_ids) else 0):
        for batch in np.array_split(
            rng.permutation(sequence_ids), -(-len(sequence_ids) // _SEQUENCES_PER_STEP)
        ):
            idx = arrays.expand_ranges(offsets[batch], lengths[batch])
            grads = _compute_gradients(
                model,
                local_ids[:, idx],
                tags[idx],
                arrays.lengths_to_offsets(lengths[batch]),
            )
            for param, grad, accumulator in zip(
                (model.weights, model.transitions), grads, accumulators
            ):
                grad += _PENALTY * param
                accumulator += grad**2
                param -= _LEARNING_RATE * grad / np.sqrt(accumulator)
    weights = np.zeros((n_features, 2), np.float32)
    weights[feature_ids] = model.weights
    return Crf(weights, model.transitions)


def _compute_gradients(
    model: Crf, features: np.ndarray, tags: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    """Compute the feature weight and transition gradients as expected minus observed counts."""
    emission_grad, transition_grad = forward_backward(
        model.emissions(features), model.transitions, offsets
    )
    emission_grad[np.arange(len(tags)), tags] -= 1
    padded_tags = np.insert(tags, offsets, OUTSIDE)
    transition_grad -= np.bincount(
        3 * padded_tags[:-1] + padded_tags[1:], minlength=9
    ).reshape(3, 3)
    ids = features.ravel()
    n_features = len(model.weights)
    per_tag = [
        np.bincount(ids, np.tile(emission_grad[:, tag], len(features)), n_features)
        for tag in (BEGIN, INSIDE)
    ]
    return [np.column_stack(per_tag), transition_grad]


def _indices_by_timestep(offsets: np.ndarray) -> list[np.ndarray]:
    """Return the token indices at each timestep across all sequences, ordered by descending sequence length."""
    lengths = np.diff(offsets)
    starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    return [starts[:batch_size] + step for step, batch_size in enumerate(batch_sizes)]


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
