"""Test the q-gram filter against brute-force alignment of every passage with every document."""

import random
import re

import pyarrow as pa
import pytest

from feedloom.llm import decontamination, queries
from feedloom.llm.decontamination import (
    MatchConfig,
    detect_contamination,
    find_passage_matches,
)
from tests.llm import by_hand
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.support import make_df, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    """Return a copy of the text corrupted by random deletions, substitutions and insertions."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(("", "c", "c" + text[pos])) + text[pos + 1 :]
    return text


def expected_matches(
    items: list[str], texts: list[str]
) -> list[tuple[int, int, int, int]]:
    pairs = ((d, i) for d in range(len(texts)) for i in range(len(items)))
    return [
        (d, i, *match)
        for d, i in pairs
        for match in by_hand.find_leaked_passages(items[i], texts[d])
    ]


@pytest.fixture(scope="module")
def planted():
    """Return benchmark items, texts containing copies with up to twice the edit budget, and the expected matches."""
    rng = random.Random(3)

    def random_letters(count: int) -> str:
        return "".join(rng.choices("abc", [5, 4, 1], k=count))

    items = [random_letters(length) for length in (32, 39, 40, 57, 80, 100)] + [
        "ab" * 30
    ]
    texts = [
        random_letters(rng.choice((0, 1, 90)))
        + apply_random_edits(item, num_edits, rng)
        + random_letters(rng.choice((0, 1, 90)))
        for item in items
        for num_edits in [*range(len(item) // 5)] * 2
    ]
    return items, texts, expected_matches(items, texts)


@pytest.mark.parametrize("block_chars", [decontamination.BLOCK_CHARS, 150])
def test_finds_exactly_the_matches_within_edit_budget(spark, planted, block_chars):
    items, texts, expected = planted
    docs_df = make_documents_df(spark, enumerate(texts))
    benchmark_df = make_df(spark, enumerate(items), ITEMS_SCHEMA)
    matches_df = find_passage_matches(docs_df, benchmark_df, block_chars=block_chars)
    assert (
        collect_sorted_rows(matches_df, "doc_id", "item_id", "passage", "edits")
        == expected
    )


def test_detects_every_full_item_within_edit_budget(spark, planted):
    items, texts, _ = planted
    pairs = ((d, i) for d in range(len(texts)) for i in range(len(items)))
    full_matches = {
        (d, i)
        for d, i in pairs
        if by_hand.min_substring_edit_distance(items[i], texts[d])
        <= len(items[i]) // 10
    }
    result_df = detect_contamination(
        make_documents_df(spark, enumerate(texts)),
        make_df(spark, enumerate(items), ITEMS_SCHEMA),
    )
    assert full_matches and full_matches <= set(
        collect_sorted_rows(result_df, "doc_id", "item_id")
    )


@pytest.mark.parametrize("length", [50, 64, 100])
def test_detects_verbatim_excerpt_at_every_offset(spark, length):
    item = " ".join(re.findall(r"\w+", generate_text(7, 45)))
    prefix = generate_text(1, 20)
    suffix = generate_text(2, 20)
    texts = [
        f"{prefix} {item[start : start + length]} {suffix}"
        for start in range(len(item) - length + 1)
    ]
    result_df = detect_contamination(
        make_documents_df(spark, enumerate([*texts, f"{prefix} {suffix}"])),
        make_df(spark, [(1, item)], ITEMS_SCHEMA),
    )
    assert collect_sorted_rows(result_df, "doc_id", "min_edits") == [
        (n, 0) for n in range(len(texts))
    ]


def test_matches_excerpts_with_middle_insertions_or_random_edits(spark):
    # The item and its corrupted excerpts are synthetic.
    rng = random.Random(5)
    item = "".join(rng.choices("abdefghiklmnoprstu", k=220))
    excerpts = [
        item[start : start + length]
        for length in (50, 60, 75, 80, 99, 130)
        for start in range(0, 221 - length, 9)
    ]
    texts = [
        text[: len(text) // 2] + "x" * (len(text) // 10) + text[len(text) // 2 :]
        for text in excerpts
    ]
    texts += [
        apply_random_edits(text, len(text) // 10 + rng.randrange(4), rng)
        for text in excerpts
    ]
    matches = find_passage_matches(
        make_documents_df(spark, enumerate(texts)),
        make_df(spark, [(0, item)], ITEMS_SCHEMA),
    )
    matches = collect_sorted_rows(matches, "doc_id", "item_id", "passage", "edits")
    assert {row[0] for row in matches} >= set(range(len(excerpts)))
    assert matches == expected_matches([item], texts)


def test_batching_hits_loses_no_matches(planted, monkeypatch):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 50)
    items, texts, expected = planted
    index = decontamination._QGramIndex(
        list(range(len(items))), items, vars(MatchConfig())
    )
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    doc_ids, item_ids, passages, _, edits, _, _ = index.search(batch)
    assert (
        list(zip(doc_ids.to_pylist(), item_ids.to_pylist(), passages, edits))
        == expected
    )


def test_detects_reformatted_and_partial_copies_but_not_short_or_split_items(spark):
    item = generate_text(7, 70).rstrip(".,")
    short_item = generate_text(8, 9)
    reformatted = re.sub(r"\W+", " --\n", item.upper())
    texts = [
        f"😀… {reformatted} end",
        f"{generate_text(1, 50)} {item[:200]} {generate_text(2, 50)}",
        short_item[:30],
        short_item[30:],
        "Yes, it is.",
    ]
    benchmark_df = make_df(
        spark,
        [(1, item), (1, item), (2, short_item), (3, "Yes"), (4, None), (5, "")],
        ITEMS_SCHEMA,
    )
    docs_df = (
        make_documents_df(
            spark, make_edge_case_documents() + list(enumerate(texts, start=100))
        )
        .orderBy("doc_id")
        .coalesce(1)
    )
    full_match, partial_match = collect_sorted_rows(
        detect_contamination(docs_df, benchmark_df)
    )
    assert full_match == (100, 1, 1.0, 0, 3, 3 + len(reformatted))
    assert partial_match[:2] == (101, 1) and 0 < partial_match[2] < 0.6


def test_empty_documents_or_benchmark_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            detect_contamination(
                make_documents_df(spark, []),
                make_df(spark, [(1, generate_text(1, 30))], ITEMS_SCHEMA),
            )
        )
        == []
    )
    assert (
        collect_sorted_rows(
            detect_contamination(
                make_documents_df(spark, make_edge_case_documents()),
                make_df(spark, [], ITEMS_SCHEMA),
            )
        )
        == []
    )


def test_rejects_config_that_allows_false_negatives():
    with pytest.raises(ValueError, match="q is too large"):
        MatchConfig(error_rate=0.2)


def test_benchmark_leaks_query_matches_substring_search(spark, small):
    def read_normalised(table_name, id_column):
        return [
            (n, " ".join(re.findall(r"\w+", text.lower())))
            for n, text in table(small, table_name, id_column, "text")
        ]

    items = read_normalised("benchmark", "item_id")
    expected = [
        (d, i)
        for d, text in read_normalised("documents", "doc_id")
        for i, item in items
        if item in text
    ]
    assert (
        collect_sorted_rows(queries.benchmark_leaks(spark, small), "doc_id", "item_id")
        == expected
    )
