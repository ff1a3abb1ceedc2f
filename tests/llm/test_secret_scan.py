"""Test the CRF against brute-force path enumeration, and the secret scanner on unseen texts.

Every credential in this file is fake test data.
"""

import hashlib
from itertools import pairwise, product

import numpy as np
import pytest

from feedloom.llm import arrays, crf, queries
from tests.llm.support import table


def score_all_paths(emissions, transitions):
    return {
        path: sum(map(emissions.item, enumerate(path)))
        + sum(map(transitions.item, pairwise((0, *path, 0))))
        for path in product(range(3), repeat=len(emissions))
    }


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_forward_backward_agree_with_enumeration(seed):
    rng = np.random.default_rng(seed)
    offsets = arrays.lengths_to_offsets(np.array([3, 7, 1, 6]))
    emissions = rng.normal(-3, 5, (17, 3)) * [0, 1, 1]
    transitions = rng.normal(0, 2, (3, 3))
    best_labels = []
    marginals = np.zeros((17, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        scores = score_all_paths(emissions[start:end], transitions)
        best_labels += max(scores, key=scores.get)
        for path, probability in zip(
            scores, np.exp(list(scores.values())) / np.exp(list(scores.values())).sum()
        ):
            marginals[np.arange(start, end), path] += probability
            np.add.at(transition_counts, ((0, *path), (*path, 0)), probability)
    assert crf.viterbi(emissions, transitions, offsets).tolist() == best_labels
    for actual, expected in zip(
        crf.forward_backward(emissions, transitions, offsets),
        (marginals, transition_counts),
    ):
        np.testing.assert_allclose(actual, expected, atol=1e-9)
