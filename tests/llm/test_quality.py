"""Test the quality rules against reference counts and held-out labels."""

import math
import random
from collections import Counter

import pytest
import sentencepiece

from feedloom.llm import quality, queries, subwords
from tests.llm import by_hand
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.support import make_df, collect_sorted_rows


def test_edge_case_counts_match_reference(spark):
    eight_gram = "a b c d e f g h"
    texts = [
        f"{eight_gram} x {eight_gram}",
        f"{eight_gram} {generate_text(1, 19)}",
        eight_gram,
        "a " * 9,
    ]
    texts += ["a\n \na\n \na \nb\r\nb\n\na", "<#> *$%&|"]
    docs = make_edge_case_documents() + list(enumerate(texts, start=100))
    actual = collect_sorted_rows(
        quality.apply_quality_rules(make_documents_df(spark, docs)),
        "doc_id",
        *quality.COUNT_COLUMNS,
        "base_failed",
        "kept",
    )
    expected = sorted(
        (doc_id, *by_hand.compute_quality_counts(text)) for doc_id, text in docs
    )
    assert actual == [(*counts, not counts[-1]) for counts in expected]


def test_fertility_metrics_match_sentencepiece(spark):
    text = "Überraschung, the cat and the dog and the 𠀀 yak"
    vocabulary_name = "piece_bpe_32k.model"
    model = sentencepiece.SentencePieceProcessor(
        model_proto=subwords.read_vocabulary(vocabulary_name)
    )
    ids = model.encode(text)
    entropy = -sum(
        n / len(ids) * math.log2(n / len(ids)) for n in Counter(ids).values()
    )
    num_chars = len(text.replace(" ", ""))
    num_byte_tokens = sum(map(model.is_byte, ids))
    expected = (
        num_chars / len(ids),
        num_byte_tokens / len(ids),
        entropy / math.log2(len(ids)),
    )
    metrics_df = quality.compute_quality_metrics(
        make_documents_df(spark, [(1, text)]), [vocabulary_name]
    )
    assert collect_sorted_rows(metrics_df, *quality.TOLERANCES) == [
        pytest.approx(expected)
    ]


def test_tolerance_bands_are_computed_per_language_or_script(spark):
    rng = random.Random(1)

    def random_words(alphabet: str) -> str:
        return " ".join("".join(rng.choices(alphabet, k=6)) for _ in range(200))

    rare_han = "".join(map(chr, range(0x3400, 0x3500)))
    clean_docs = [(generate_text(n, 100 + 5 * n), "la") for n in range(60)] + [
        (random_words(rare_han), "zh") for _ in range(25)
    ]
    clean_docs += [
        (generate_text(70, 200), None),
        (generate_text(71, 200), "rare"),
        (random_words("αβγδε"), "el"),
    ]
    # Deliberately corrupted texts.
    corrupted_docs = [
        (random_words("qxzjkvwQXZ"), "la"),
        (generate_text(80, 200).replace(" ", " | "), None),
        (generate_text(81, 200).replace(",", " \U0001f9ff\ue123\ue456"), "la"),
    ]
    docs_df = make_df(
        spark,
        [(n, *doc) for n, doc in enumerate(corrupted_docs + clean_docs)],
        "doc_id long, text string, lang string",
    )
    actual = collect_sorted_rows(
        quality.apply_quality_rules(docs_df), "doc_id", "kept", "outside", "script"
    )
    assert [is_kept for _, is_kept, _, _ in actual] == [False] * len(corrupted_docs) + [
        True
    ] * len(clean_docs)
    assert all(
        metric in row[2]
        for metric, row in zip(
            ("chars_per_token", "token_entropy", "fallback_share"), actual
        )
    )
    assert Counter(row[3] for row in actual) == {"Latin": 65, "Han": 25, "Greek": 1}


def test_many_near_duplicates_do_not_narrow_tolerance_bands(spark):
    texts = [generate_text(n, 25 + 3 * n) for n in range(80)] + [
        f"{generate_text(99, 900)} copy{n}" for n in range(300)
    ]
    assert (
        collect_sorted_rows(
            quality.apply_quality_rules(
                make_documents_df(spark, enumerate(texts))
            ).filter("NOT kept")
        )
        == []
    )


def test_handles_empty_input_and_null_text(spark):
    assert (
        collect_sorted_rows(quality.apply_quality_rules(make_documents_df(spark, [])))
        == []
    )
    assert collect_sorted_rows(
        quality.apply_quality_rules(make_documents_df(spark, [(1, None)])),
        "script",
        "kept",
    ) == [("Other", False)]


def test_quality_verdicts_agree_with_corpus_labels(spark, small):
    actual = collect_sorted_rows(queries.quality_verdicts(spark, small))
    docs = table(small, "documents", "doc_id", "text")
    assert [row[:7] for row in actual] == [
        (doc_id, *by_hand.compute_quality_counts(text)) for doc_id, text in docs
    ]
    labels = dict(table(small, "labels", "doc_id", "quality"))
    confusion_matrix = Counter(
        (labels[row[0]], row[7]) for row in actual if row[0] in labels and not row[6]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
