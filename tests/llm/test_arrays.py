"""Test the array helpers and Elias-Fano encoding against plain Python equivalents."""

from bisect import bisect_left
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm import arrays, elias_fano
from feedloom.llm.tasks import iter_chunks
from feedloom.llm.words import Words
from tests.llm import by_hand

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
non_negative_ints = st.one_of(
    st.integers(0, 40), st.integers(0, 2**20), st.integers(0, 2**62)
)


@hypothesis_settings
@given(st.lists(st.lists(non_negative_ints)))
def test_varints_round_trip(lists):
    values = np.array(sum(lists, []), np.int64)
    offsets = arrays.lengths_to_offsets(np.array(list(map(len, lists)), int))
    unpacked_values, unpacked_offsets = arrays.unpack_varints(
        arrays.pack_varints(values, offsets)
    )
    assert (unpacked_values.tolist(), unpacked_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )


@hypothesis_settings
@given(st.lists(non_negative_ints).map(sorted), st.lists(non_negative_ints))
def test_elias_fano_round_trip_and_successor_lookup(values, extra_targets):
    sequence = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.int64)))
    targets = values + extra_targets
    assert sequence[np.arange(len(values))].tolist() == values
    indices, is_exact_match = sequence.successor(np.array(targets, np.int64))
    assert indices.tolist() == [bisect_left(values, target) for target in targets]
    assert is_exact_match.tolist() == [target in values for target in targets]


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.sort(np.random.default_rng(1).integers(0, 100_000 << 10, 100_000))
    assert 8 * len(elias_fano.encode(values)) / len(values) < 10 + 2.1


@hypothesis_settings
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 7), st.booleans())
def test_find_duplicate_windows_handles_hash_collisions(ids, width, force_collisions):
    windows = by_hand.windows(ids, width)
    with mock.patch.object(
        arrays,
        "mix",
        (
            (lambda values: 0 * values.astype(np.uint64))
            if force_collisions
            else arrays.mix
        ),
    ):
        indices, group_sizes = arrays.find_duplicate_windows(
            np.array(ids, int), np.arange(len(windows)), width
        )
    counts = Counter(windows)
    assert sorted(indices) == [
        i for i, window in enumerate(windows) if counts[window] > 1
    ]
    assert np.repeat(group_sizes, group_sizes).tolist() == [
        counts[windows[i]] for i in indices
    ]


@hypothesis_settings
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\xa0aé😀"), min_size=1))
def test_words_split_on_ascii_whitespace_only(texts):
    words = Words(pa.array(["cut off", *texts])[1:])
    actual = [
        words.dictionary.take(ids).to_pylist()
        for ids in np.split(words.ids, words.offsets[1:-1])
    ]
    assert actual == list(map(by_hand.words, texts))


def test_iter_chunks_preserves_rows_and_order():
    texts = ["a" * length for length in (10, 5000, 0, 0, 900, 900, 10)]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], "text", 1000)
    ]
    assert sum(chunks, []) == texts
    assert len(chunks) > 2
