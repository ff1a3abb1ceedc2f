"""One shard of a trigram model, stored as a three-level Elias-Fano encoded trie.

Each level lists the children of all nodes in the previous level, in order. Its `pointers` hold the start
offset of each node's children. Its `words` hold each child's id plus the last value before that offset,
which makes the level one monotonic sequence, so a child is found by a successor query on that sum.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np

from feedloom.llm import elias_fano
from feedloom.llm.arrays import (
    lengths_to_offsets,
    row_sums,
    run_offsets,
    run_start_mask,
)
from feedloom.llm.elias_fano import EliasFano

# Ids at or above this value are hashes of rare words; each shard remaps them to local ids after the common words.
RARE = 1 << 62
# Probabilities are quantised to one byte. Resolution is finest near 1, and the last code represents zero.
CERTAIN, NEVER = 0, 255
_SMALLEST_BITS = 48
PROBABILITIES = np.append(2 ** (-_SMALLEST_BITS * np.linspace(0, 1, NEVER) ** 2), 0)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Map each probability to the code of the nearest entry in `PROBABILITIES`."""
    bits = -np.log2(np.clip(probabilities, 2.0**-_SMALLEST_BITS, 1))
    return np.rint((NEVER - 1) * np.sqrt(bits / _SMALLEST_BITS)).astype(np.uint8)


@dataclass(frozen=True)
class AbsoluteDiscounting:
    """Interpolated absolute discounting: P(word | context) = own + backoff * P(word | shorter context).

    `discount` is subtracted from each count and reassigned to the lower-order model, along with
    `strength` pseudocounts.
    """

    discount: float = 0.75
    strength: float = 1.0

    def own(self, counts: np.ndarray, context_counts: np.ndarray) -> np.ndarray:
        return np.maximum(counts - self.discount, 0) / (context_counts + self.strength)

    def backoff(
        self, context_counts: np.ndarray, n_continuations: np.ndarray
    ) -> np.ndarray:
        return (self.discount * n_continuations + self.strength) / (
            context_counts + self.strength
        )


class PrefixTree:
    """A sorted prefix tree over the distinct rows of an (n, 3) array of word ids.

    `words[k]` holds the word ids at level k, and `parents[k]` their parent indices. Rare ids are remapped
    to `common` plus their index in `rare`. `leaves` maps each input row to its leaf node.
    """

    def __init__(self, trigrams: np.ndarray, n_common: int):
        columns = np.array(trigrams.T, order="C")
        flat_ids = columns.reshape(-1)
        rare_idx = np.flatnonzero(flat_ids >= RARE)
        self.rare, rare_ranks = np.unique(flat_ids[rare_idx], return_inverse=True)
        flat_ids[rare_idx] = n_common + rare_ranks
        self.common = n_common

        bigram_keys, bigram_idx = np.unique(
            columns[0] << 32 | columns[1], return_inverse=True
        )
        trigram_keys, self.leaves = np.unique(
            bigram_idx << 32 | columns[2], return_inverse=True
        )
        is_new_unigram = run_start_mask(bigram_keys >> 32)
        unigrams = bigram_keys[is_new_unigram] >> 32
        self.words = [unigrams, bigram_keys & 0xFFFFFFFF, trigram_keys & 0xFFFFFFFF]
        self.parents = [
            np.zeros(len(unigrams), np.int64),
            np.cumsum(is_new_unigram) - 1,
            trigram_keys >> 32,
        ]

    def renamed(self, rare_ids: np.ndarray) -> list[np.ndarray]:
        """Return each level's word ids, with rare words remapped to `rare_ids`."""
        levels = [words.copy() for words in self.words]
        for words in levels:
            rare_idx = np.flatnonzero(words >= self.common)
            words[rare_idx] = rare_ids[words[rare_idx] - self.common]
        return levels

    def columns(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first, second and third word ids of the distinct trigrams."""
        first, second, third = self.renamed(self.rare)
        return first[self.parents[1]][self.parents[2]], second[self.parents[2]], third


def build_trie(
    tree: PrefixTree,
    counts: np.ndarray,
    smoothing: AbsoluteDiscounting,
    get_global_counts: Callable[..., np.ndarray],
) -> dict[str, np.ndarray]:
    """Encode a shard as byte arrays, given the count of each leaf.

    `get_global_counts(local_counts, *words)` maps this shard's context counts to totals across all shards.
    """
    pointers = [np.array([0, len(tree.words[0])]), *map(run_offsets, tree.parents[1:])]
    arrays = {"rare": elias_fano.encode(tree.rare - RARE)}
    for level, (words, parents, starts) in enumerate(
        zip(tree.words, tree.parents, pointers)
    ):
        bases = lengths_to_offsets(words[starts[1:] - 1] + 1)
        arrays[f"pointers{level}"] = elias_fano.encode(starts)
        arrays[f"words{level}"] = elias_fano.encode(
            np.append(0, bases[parents] + words + 1)
        )

    local_bigram_counts = row_sums(counts, pointers[2])
    unigram_counts = get_global_counts(
        row_sums(local_bigram_counts, pointers[1]), tree.words[0]
    )
    bigram_counts = get_global_counts(
        local_bigram_counts, tree.words[0][tree.parents[1]], tree.words[1]
    )
    return arrays | {
        "rare_counts": elias_fano.encode(
            lengths_to_offsets(unigram_counts * (tree.words[0] >= tree.common))
        ),
        "backoff0": quantise(smoothing.backoff(unigram_counts, np.diff(pointers[1]))),
        "own1": quantise(smoothing.own(bigram_counts, unigram_counts[tree.parents[1]])),
        "backoff1": quantise(smoothing.backoff(bigram_counts, np.diff(pointers[2]))),
        "own2": quantise(smoothing.own(counts, bigram_counts[tree.parents[2]])),
    }


def search_trie(
    arrays: Mapping[str, np.ndarray], queries: PrefixTree
) -> tuple[np.ndarray, np.ndarray]:
    """Look up each query trigram (u, v, w), returning the count of u if it is rare and four probability codes.

    The codes are the backoff weight of u, the discounted P(v | u), the backoff weight of (u, v) and the
    discounted P(w | u, v). Unseen contexts have backoff weight 1; unseen words have discounted probability 0.
    """
    rare_ranks, is_known = EliasFano(arrays["rare"]).successor(queries.rare - RARE)
    nodes = [np.zeros(1, np.int64)]
    for level, words in enumerate(
        queries.renamed(np.where(is_known, queries.common + rare_ranks, -1))
    ):
        nodes.append(
            _find_children(arrays, level, nodes[-1], queries.parents[level], words)
        )
    _, unigram_nodes, bigram_nodes, trigram_nodes = nodes

    def lookup_codes(name: str, node_idx: np.ndarray, default: int) -> np.ndarray:
        return np.where(node_idx >= 0, arrays[name][node_idx], default)

    rare_idx = np.flatnonzero(
        (unigram_nodes >= 0) & (queries.words[0] >= queries.common)
    )
    prefix_sums = EliasFano(arrays["rare_counts"])
    counts = np.zeros(len(unigram_nodes), np.int64)
    counts[rare_idx] = (
        prefix_sums[unigram_nodes[rare_idx] + 1] - prefix_sums[unigram_nodes[rare_idx]]
    )
    bigram_idx = queries.parents[2][queries.leaves]
    unigram_idx = queries.parents[1][bigram_idx]
    codes = [
        lookup_codes("backoff0", unigram_nodes, CERTAIN)[unigram_idx],
        lookup_codes("own1", bigram_nodes, NEVER)[bigram_idx],
        lookup_codes("backoff1", bigram_nodes, CERTAIN)[bigram_idx],
        lookup_codes("own2", trigram_nodes, NEVER)[queries.leaves],
    ]
    return counts[unigram_idx], np.column_stack(codes)


def _find_children(
    arrays: Mapping[str, np.ndarray],
    level: int,
    contexts: np.ndarray,
    parents: np.ndarray,
    words: np.ndarray,
) -> np.ndarray:
    """Find each word's child node under `contexts[parent]`. -1 means missing in both inputs and output."""
    pointers = EliasFano(arrays[f"pointers{level}"])
    values = EliasFano(arrays[f"words{level}"])
    starts = pointers[np.maximum(contexts, 0)]
    ends = pointers[contexts + 1]
    valid_idx = np.flatnonzero((contexts >= 0)[parents] & (words >= 0))
    positions, is_match = values.successor(
        values[starts][parents[valid_idx]] + words[valid_idx] + 1
    )
    nodes = np.full(len(words), -1)
    nodes[valid_idx] = np.where(
        is_match & (positions <= ends[parents[valid_idx]]), positions - 1, -1
    )
    return nodes
