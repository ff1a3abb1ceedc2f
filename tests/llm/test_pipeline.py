"""Test that each corpus pipeline stage correctly processes the output of the previous stage."""

import pytest

import corpus_pipeline
from feedloom.llm.__main__ import main
from feedloom.llm.tasks import materialise
from tests.llm import by_hand
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.support import make_df, collect_sorted_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    benchmark_item = generate_text(500, 40)
    clean_docs = {n: generate_text(n, 150 + 40 * n) for n in range(40)}
    # The credential and the corrupted text are synthetic.
    secret_text = f'{generate_text(501, 100)} token = "0123456789abcdef0123456789abcdef" {generate_text(502, 100)}'
    invalid_docs = {
        50: None,
        51: "",
        52: generate_text(52, 300).replace(" ", "!!! "),
        53: "again and " * 100,
        None: generate_text(53, 200),
    }
    duplicate_docs = {60: clean_docs[39], 61: f"{clean_docs[39]} more"}
    records = [
        *(
            clean_docs
            | invalid_docs
            | duplicate_docs
            | {70: f"{generate_text(70, 200)} {benchmark_item}", 80: secret_text}
        ).items(),
        (1, clean_docs[1]),
    ]
    docs_df = make_df(
        spark,
        [(n, text, None, None, len(text or "")) for n, text in records],
        DOCUMENTS_SCHEMA,
    )
    docs_df = docs_df.selectExpr(
        "*", *(f"'other' AS {name}" for name in CONFLICTING_COLUMNS)
    )
    make_df(spark, [(1, benchmark_item)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    expected_ids_by_stage = [
        sorted([*clean_docs, 1, 60, 61, 70, 80]),
        [*clean_docs, 70, 80],
        [*clean_docs, 80],
        [*clean_docs, 80],
    ]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        input_dtypes = docs_df.dtypes
        docs_df = materialise(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_dtypes
        assert collect_sorted_rows(docs_df, "doc_id", *CONFLICTING_COLUMNS) == [
            (doc_id, *["other"] * len(CONFLICTING_COLUMNS)) for doc_id in expected_ids
        ]

    expected_docs = list(
        (
            clean_docs | {80: secret_text.replace("0123456789abcdef" * 2, "[SECRET]")}
        ).items()
    )
    assert collect_sorted_rows(docs_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected_docs
    ]
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == by_hand.chunk_documents(expected_docs)


def test_quality_stage_evaluates_rows_with_duplicate_ids_independently(spark):
    docs_df = make_documents_df(
        spark, [(1, generate_text(1, 200)), (1, "again and " * 100), (1, None)]
    )
    assert collect_sorted_rows(
        corpus_pipeline.keep_good_quality(spark, docs_df, ""), "doc_id", "text"
    ) == [(1, generate_text(1, 200))]


def test_quality_stage_scans_input_once_and_joins_only_tolerance_bands(spark, capsys):
    docs_df = materialise(
        make_documents_df(
            spark,
            [(n, generate_text(n, 200)) for n in range(30)]
            + [(30, "again and " * 100)],
        )
    )
    filtered_df = corpus_pipeline.keep_good_quality(spark, docs_df, "")
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert (
        "hashpartitioning" not in plan
        and plan.count("Join") == plan.count("Join [peers") == 2
    )
    assert not set(filtered_df.inputFiles()) & set(docs_df.inputFiles())
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs_df.filter("doc_id < 30")
    )


def test_redacts_rows_with_duplicate_ids_in_one_scan_without_shuffle(spark, capsys):
    # The credential is fake.
    secret = "0123456789abcdef" * 2
    texts = [
        f'token = "{secret}" {generate_text(1, 50)}',
        f'{generate_text(2, 50)} token = "{secret}"',
        generate_text(3, 60),
    ]
    redacted_df = corpus_pipeline.redact_secrets(
        spark, materialise(make_documents_df(spark, [(1, text) for text in texts])), ""
    )
    redacted_df.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("masked_or_null(") == 1
    assert collect_sorted_rows(redacted_df, "text") == sorted(
        (text.replace(secret, "[SECRET]"),) for text in texts
    )


def test_deduplication_by_id_is_independent_of_row_order(spark):
    records = [(1, generate_text(n, 100)) for n in range(6)]
    input_dfs = (
        make_df(spark, rows, "doc_id bigint, text string").coalesce(1)
        for rows in (records, records[::-1])
    )
    forward_rows, reversed_rows = (
        collect_sorted_rows(corpus_pipeline.drop_near_duplicates(spark, docs_df, ""))
        for docs_df in input_dfs
    )
    assert (
        forward_rows == reversed_rows
        and len(forward_rows) == 1
        and forward_rows[0] in records
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_contaminated, corpus_pipeline.redact_secrets]
)
def test_edge_case_rows_with_non_null_ids_pass_through_unchanged(spark, tiny, stage):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    assert collect_sorted_rows(stage(spark, docs_df, tiny)) == collect_sorted_rows(
        docs_df.filter("doc_id IS NOT NULL")
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, [], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_cli_runs_single_query(spark, tiny, tmp_path):
    main(["page_texts", tiny, f"{tmp_path}/texts.parquet"])
    assert table(str(tmp_path), "texts", "page_id", "url") == table(
        tiny, "pages", "page_id", "url"
    )
