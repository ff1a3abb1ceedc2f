"""Test the sharded trie against a dictionary-based reference trigram model."""

import zlib
from pathlib import Path

import numpy as np
import pytest
from pyarrow import fs

from feedloom.llm import language_model, mapped_files, queries
from feedloom.llm.trigram_trie import PROBABILITIES, AbsoluteDiscounting, quantise
from tests.llm import by_hand
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.support import collect_sorted_rows


def assert_close(actual, docs, reference_model: by_hand.ReferenceTrigramModel):
    """Assert that scores match the reference model.

    Counts and the unigram score are exact. 8-bit quantisation adds a small error to each token's log10 probability.
    """
    assert [row[0] for row in actual] == sorted(doc_id for doc_id, _ in docs)
    for doc_id, *scores in actual:
        n_tokens, n_known, unigram_score, trigram_score = reference_model.scores(
            dict(docs)[doc_id]
        )
        assert scores == [
            n_tokens,
            n_known,
            pytest.approx(unigram_score),
            pytest.approx(trigram_score, abs=0.03 + 0.015 * n_tokens),
        ]


@pytest.mark.parametrize("common_words", [0, 40, 100_000])
def test_scores_match_reference_regardless_of_sharding(spark, tmp_path, common_words):
    train_docs = make_edge_case_documents() + [
        (100 + n, f"of the {generate_text(n, 3)} " * 5 + generate_text(n, 200))
        for n in range(30)
    ]
    unseen_docs = [
        (200, generate_text(200, 500)),
        (201, "never seen before"),
        (202, "SAME same one"),
    ]
    language_model.fit(
        make_documents_df(spark, train_docs),
        str(tmp_path),
        common_words=common_words,
        shard_tokens=3000,
    )
    model = language_model.TrigramModel.load(str(tmp_path))
    assert len(list(Path(tmp_path).rglob("shard-*"))) == model.shards > 10
    actual = collect_sorted_rows(
        language_model.score(make_documents_df(spark, train_docs + unseen_docs), model)
    )
    assert_close(
        actual,
        train_docs + unseen_docs,
        by_hand.ReferenceTrigramModel(
            [text for _, text in train_docs], **vars(AbsoluteDiscounting())
        ),
    )


def test_empty_model_scores_zero_and_handles_empty_input(spark):
    model = language_model.fit(make_documents_df(spark, []))
    assert collect_sorted_rows(
        language_model.score(make_documents_df(spark, [(1, "a b")]), model, waves=1)
    ) == [(1, 3, 0, 0.0, 0.0)]
    assert (
        collect_sorted_rows(
            language_model.score(make_documents_df(spark, []), model, waves=1)
        )
        == []
    )


def test_fit_rejects_non_empty_output_directory(spark, tmp_path):
    (tmp_path / "precious").touch()
    with pytest.raises(FileExistsError):
        language_model.fit(make_documents_df(spark, []), str(tmp_path))


def test_quantisation_error_is_within_ten_percent():
    probabilities = np.geomspace(1e-7, 1, 5000)
    assert PROBABILITIES[quantise(probabilities)] == pytest.approx(
        probabilities, rel=0.1
    )


def test_remote_file_is_memory_mapped_via_local_copy(tmp_path, monkeypatch):
    filesystem = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(mapped_files, "_locate", lambda path: (filesystem, path))
    mapped_files.write_arrays("bucket/file", {"bits": np.arange(9, dtype=np.uint8)})
    assert mapped_files.memory_map_arrays("bucket/file")["bits"].tolist() == list(
        range(9)
    )


def test_corpus_model_outperforms_unigrams_on_held_out_documents(spark, small):
    docs = table(small, "documents", "doc_id", "text")
    scored_df = queries.language_model_scores(spark, small)
    held_out_ids = {
        doc_id for doc_id, _ in docs if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference_model = by_hand.ReferenceTrigramModel(
        [text for doc_id, text in docs if doc_id not in held_out_ids],
        **vars(AbsoluteDiscounting()),
    )
    assert_close(
        collect_sorted_rows(
            scored_df, "doc_id", "n_tokens", "n_known", "base_score", "score"
        ),
        docs,
        reference_model,
    )
    doc_ids, train_tokens, unigram_scores, trigram_scores = zip(
        *collect_sorted_rows(
            scored_df.filter("held_out"),
            "doc_id",
            "train_tokens",
            "base_score",
            "score",
        )
    )
    assert (set(doc_ids), set(train_tokens)) == (
        held_out_ids,
        {reference_model.totals[()]},
    )
    assert sum(trigram_scores) > 0.9 * sum(unigram_scores)
