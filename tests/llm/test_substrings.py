"""Test substring deduplication against a reference that stores every window in a dictionary."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from feedloom.llm import queries, substrings
from feedloom.llm.tasks import select_texts
from tests.compare import connect
from tests.llm import by_hand
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.support import configured, collect_sorted_rows


def test_removes_20_word_duplicate_from_later_document_but_keeps_19_word_span(spark):
    words = [f"w{n}" for n in range(20)]
    docs = [
        (3, " ".join(["a", *words, "b"])),
        (1, "\n".join(words)),
        (5, " ".join(words[1:] + ["c"])),
    ]
    assert collect_sorted_rows(
        substrings.remove_duplicate_spans(make_documents_df(spark, docs))
    ) == [
        (1, 20, 0, " ".join(words)),
        (3, 22, 20, "a b"),
        (5, 20, 0, docs[2][1]),
    ]


@pytest.mark.parametrize(
    ("window", "common_words"), [(20, 100_000), (20, 0), (6, 30), (1, 30)]
)
def test_matches_reference_regardless_of_data_layout(spark, window, common_words):
    rng = random.Random(1)
    passage = generate_text(1, 70)
    docs = make_edge_case_documents() + [
        (100 + n, f"{generate_text(n, n)} {passage} {generate_text(-n, 30)}")
        for n in range(60)
    ]
    docs += [(200 + n, " ".join(rng.choices("ab", [9, 1], k=200))) for n in range(10)]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        result_df = substrings.remove_duplicate_spans(
            make_documents_df(spark, docs),
            window,
            common_words=common_words,
            bucket_windows=150,
        )
    assert collect_sorted_rows(result_df) == by_hand.remove_repeated_spans(docs, window)


def test_frequent_phrase_is_not_selected_as_minimiser(spark):
    texts = [
        f"{generate_text(n, 25)} {generate_text(0, 12)} {generate_text(1000 + n, 25)}"
        for n in range(1, 200)
    ]
    phrase_filter = substrings._build_frequent_phrase_filter(
        select_texts(make_documents_df(spark, enumerate(texts))), 4
    )
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    minimisers, _ = substrings._build_super_kmers(
        batch, 20, 4, pa.array([], pa.string()), phrase_filter
    )
    assert np.unique(minimisers, return_counts=True)[1].max() < len(texts) / 8


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            substrings.remove_duplicate_spans(make_documents_df(spark, []))
        )
        == []
    )


def test_repeated_passages_query_matches_python_and_sql_references(spark, small):
    expected = by_hand.remove_repeated_spans(
        table(small, "documents", "doc_id", "text")
    )
    hashed_rows = [
        (*counts, hashlib.sha256(text.encode()).hexdigest())
        for *counts, text in expected
    ]
    sql_rows = (
        connect(small)
        .sql(queries.read_reference_sql("repeated_passages"))
        .order("doc_id")
        .fetchall()
    )
    assert (
        collect_sorted_rows(queries.repeated_passages(spark, small))
        == hashed_rows
        == sql_rows
    )
