"""Tests for word vectors learned from packed co-occurrence counts, checked against a dense matrix reference."""

from collections import Counter
from unittest import mock

import numpy as np

from feedloom.operators import word_vectors
from tests.support import make_df, collect_sorted_rows


def test_counts_are_packed_into_one_row_per_part_and_block_and_match_dense_reference(
    spark, monkeypatch
):
    monkeypatch.setattr(word_vectors, "WORDS_PER_PART", 500)
    texts = [
        [f"w{word}" for word in text]
        for text in np.random.default_rng(1).zipf(1.4, (50, 30))
    ]
    words_df = make_df(
        spark, [(1, text) for text in texts], "channel_id bigint, words array<string>"
    )
    with mock.patch.object(
        word_vectors, "_project", wraps=word_vectors._project
    ) as project_spy:
        vectors_df = word_vectors.learn_word_vectors(
            words_df, size=4, block_entries=1000
        )
    matrix_df = project_spy.call_args.args[0]
    assert 3 < matrix_df.count() <= 3 * matrix_df.select("block").distinct().count()

    initial_vector_expr = (
        "transform(sequence(1, 4), position -> xxhash64(word, position) / pow(2, 63))"
    )
    with_initial_vectors_df = vectors_df.selectExpr(
        "word", "occurrences", "word_vector", initial_vector_expr
    )
    vocabulary, occurrences, actual_vectors, reference_vectors = zip(
        *collect_sorted_rows(with_initial_vectors_df)
    )
    word_counts = Counter(word for text in texts for word in text)
    assert dict(zip(vocabulary, occurrences)) == {
        word: count for word, count in word_counts.items() if count >= 5
    }
    pair_counts = Counter(
        pair
        for text in texts
        for offset in range(1, 6)
        for pair in zip(text, text[offset:])
    )
    cooccurrences = np.array(
        [
            [
                pair_counts[word, context] + pair_counts[context, word]
                for context in vocabulary
            ]
            for word in vocabulary
        ]
    )
    ppmi = np.log(
        np.maximum(
            cooccurrences
            * sum(occurrences)
            / (10 * np.outer(occurrences, occurrences)),
            1,
        )
    )
    np.fill_diagonal(ppmi, 1)
    for _ in range(2):
        reference_vectors = ppmi @ reference_vectors
        reference_vectors /= np.linalg.norm(reference_vectors, axis=1, keepdims=True)
    np.testing.assert_allclose(actual_vectors, reference_vectors, atol=1e-12)
