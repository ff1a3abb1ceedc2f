"""Test that packing preserves all tokens, respects capacity and uses a near-optimal number of sequences."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedloom.llm import packing, packing_plan, queries, subwords
from feedloom.llm.words import Words
from tests.llm import by_hand
from tests.llm.support import make_documents_df, make_edge_case_documents, table
from tests.support import collect_sorted_rows


def count_sequences(placements, capacity: int) -> int:
    """Count the sequences in (sequence_id, offset, length) placements, asserting no gaps, overlaps or overflow."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def count_planned_sequences(lengths, capacity: int, **options) -> int:
    placements, ranks = [], Counter()
    plan = packing_plan.plan_packing(Counter(lengths), capacity, **options)
    for length, rank, count, first_sequence, per_sequence, offset in plan:
        assert rank == ranks[length]
        ranks[length] += count
        placements += [
            (
                first_sequence + n // per_sequence,
                offset + n % per_sequence * length,
                length,
            )
            for n in range(count)
        ]
    assert ranks == Counter(lengths)
    return count_sequences(placements, capacity)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(1, 60), max_size=200),
    st.integers(1, 12),
    st.sampled_from([0.1, 1 / 3]),
)
def test_every_plan_places_each_piece_once(lengths, groups, small_share):
    assert count_planned_sequences(
        lengths, 60, groups=groups, small_share=small_share
    ) <= len(lengths)


def test_linear_groups_are_equal_sized_and_keyed_by_max_length():
    groups = packing_plan.build_linear_groups({90: 1, 80: 4, 70: 2, 60: 2}, 3)
    assert {max_length: list(members) for max_length, members in groups.items()} == {
        90: [(90, 1), (80, 2)],
        80: [(80, 2), (70, 1)],
        70: [(70, 1), (60, 2)],
    }


def test_bin_configurations_find_optimum_missed_by_best_fit():
    lengths = [510, 270, 260, 230, 230] * 600
    assert (
        count_planned_sequences(lengths, 1000, small_share=0.2),
        by_hand.best_fit_decreasing(lengths, 1000),
    ) == (900, 1100)


def test_large_corpus_wastes_under_a_thousandth_of_capacity():
    lengths = np.random.default_rng(1).lognormal(6.3, 1, 100_000).astype(int) % 2048 + 1
    assert (
        count_planned_sequences(lengths.tolist(), 2048) < 1.001 * lengths.sum() / 2048
    )


def test_plan_stays_small_for_a_trillion_pieces():
    histogram = {length: 10**12 // (length + 500) for length in range(1, 2049)}
    assert len(packing_plan.plan_packing(histogram, 2048)) < 10_000


def test_rejects_piece_longer_than_capacity():
    with pytest.raises(ValueError, match="1 to 8"):
        packing_plan.plan_packing({9: 1}, 8)


def test_full_word_cache_matches_uncached_encoding():
    vocabulary = subwords.PieceVocabulary(
        subwords.read_vocabulary("piece_bpe_32k.model")
    )
    small_cache = subwords.WordCache([vocabulary.encode], capacity=50)
    for _, text in make_edge_case_documents() * 2:
        words = Words(pa.array([text or ""]))
        assert (
            small_cache.encode(words)[0][0].tolist()
            == vocabulary.encode(by_hand.words(text))[0].tolist()
        )


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(1)
    characters = [*map(chr, range(0x600)), *"abe'sS.,!  \n" * 150]
    docs = [(n, "".join(rng.choices(characters, k=200))) for n in range(1000)]
    tokenizer = subwords.TextTokenizer(subwords.read_vocabulary(packing.TOKENIZER))
    token_ids, offsets = tokenizer.encode(pa.array(dict(docs).values()))
    checksums = [
        zlib.crc32(np.append(doc_tokens, 0).astype("<u4"))
        for doc_tokens in np.split(token_ids, offsets[1:-1])
    ]
    assert checksums == [piece[-1] for piece in by_hand.chunk_documents(docs)]


@pytest.mark.parametrize("tokenizer", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_preserve_token_ids(spark, tokenizer):
    docs = make_edge_case_documents()
    packed_df = packing.pack_pieces(
        packing.tokenise_into_pieces(make_documents_df(spark, docs), 301, tokenizer),
        301,
    )
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", F.crc32("ids")
    ) == by_hand.chunk_documents(docs, 301, tokenizer)
    sequences = dict(
        collect_sorted_rows(packing.build_sequences(packed_df), "sequence_id", "ids")
    )
    assert count_sequences(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"), 301
    ) == len(sequences)
    for sequence_id, offset, token_ids in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(token_ids)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            packing.pack_pieces(
                packing.tokenise_into_pieces(make_documents_df(spark, []))
            )
        )
        == []
    )


def test_corpus_packing_uses_at_most_one_more_sequence_than_best_fit(spark, small):
    actual = collect_sorted_rows(queries.packed_pieces(spark, small))
    assert [row[:5] for row in actual] == by_hand.chunk_documents(
        table(small, "documents", "doc_id", "text")
    )
    num_sequences = count_sequences([(row[5], row[6], row[3]) for row in actual], 2048)
    assert (
        num_sequences
        <= by_hand.best_fit_decreasing([row[3] for row in actual], 2048) + 1
    )


@pytest.mark.parametrize("end_id", [0, 2**32 - 1])
def test_token_ids_round_trip_through_varint_encoding(spark, end_id):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    expected_df = packing.pack_pieces(
        packing.tokenise_into_pieces(docs_df, end_id=end_id)
    )
    assert collect_sorted_rows(
        packing.pack_documents(docs_df, end_id=end_id)
    ) == collect_sorted_rows(expected_df)
