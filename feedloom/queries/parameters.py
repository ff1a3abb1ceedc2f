"""Timestamps, models and experiment arms that the named queries pass to the jobs as arguments."""

import math
from dataclasses import replace
from datetime import date, datetime
from itertools import pairwise

import numpy as np

from feedloom.operators.click_model import ALL_FEATURES, LinearModel
from feedloom.operators.experiments import ARMS
from feedloom.operators.features import NUM_CHANNELS, FEATURE_GROUPS, NUM_FEATURES
from feedloom.operators.wide_deep import EMBEDDING_SIZE, HIDDEN_UNITS, WideDeepModel

RUN_TIME = datetime(2024, 2, 1, 0, 20)
AS_OF = datetime(2024, 2, 1)
MERGE_DAY = date(2024, 1, 30)
PROFILE_DAY = date(2024, 1, 31)
HELD_OUT_FROM = datetime(2024, 1, 30)
OUTAGE_START = datetime(2024, 1, 31)
OUTAGE_END = datetime(2024, 2, 2, 0, 20)
VERSION_CUTOFF = 1_706_400_000_000

# A click model with fixed weights, so that rankings don't depend on a training run.
FIXED_MODEL = LinearModel(
    ALL_FEATURES,
    -4.0,
    [math.cos(i) / 20 if i <= 100 else 0.05 for i in range(NUM_FEATURES)],
)

# The default arms, with the Wide & Deep ranker as the treatment in the smaller arm.
RANKING_EXPERIMENT = (ARMS[0], replace(ARMS[1], ranker="wide_deep"))


def fixed_wide_deep_model() -> WideDeepModel:
    """Build a full-size Wide & Deep model with deterministic weights from sines and cosines of their indices."""
    channels, dense_params = np.arange(NUM_CHANNELS + 1), []
    for fan_in, fan_out in pairwise(
        [EMBEDDING_SIZE + len(FEATURE_GROUPS), *HIDDEN_UNITS, 1]
    ):
        dense_params += [
            np.cos(np.outer(np.arange(fan_in) + 1, np.arange(fan_out) + 1))
            / math.sqrt(fan_in),
            np.zeros(fan_out),
        ]
    embedding = np.sin(np.outer(channels, np.arange(EMBEDDING_SIZE) + 1))
    parameters = np.concatenate(
        [part.ravel() for part in (np.cos(channels) / 10, embedding, *dense_params)]
    )
    return WideDeepModel(
        HIDDEN_UNITS,
        [0.0] * len(FEATURE_GROUPS),
        [1.0] * len(FEATURE_GROUPS),
        parameters,
    )
