"""Test that licence detection ignores formatting and spelling variants but requires the complete wording."""

import textwrap
from importlib import resources

from feedloom.llm import licences, queries
from feedloom.llm.known_licences import iter_licence_texts
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.support import make_df, collect_sorted_rows

LICENCE_TEXTS = dict(reversed(list(iter_licence_texts())))


def scan(spark, texts, known_licences=None):
    return [
        row[1:]
        for row in collect_sorted_rows(
            licences.scan_licences(
                make_documents_df(spark, enumerate(texts)), known_licences
            )
        )
    ]


def test_ignores_case_punctuation_copyright_lines_and_spelling(spark):
    british_text = (
        LICENCE_TEXTS["MIT"]
        .replace("sublicense", "sub-licence")
        .replace('"', "“")
        .replace("NONINF", "NON-INF")
    )
    commented_text = textwrap.indent(textwrap.fill(british_text.upper(), 60), " * ")
    bulleted_text = (
        LICENCE_TEXTS["BSD-3-Clause"]
        .replace("1.", "*")
        .replace("2.", "(b)")
        .replace("HOLDER OR", "OWNER OR")
    )
    assert scan(
        spark,
        [
            f"MIT License\n\nCopyright (c) 2031 Made-up Author\n\n{LICENCE_TEXTS['MIT']}",
            f"/*\n * © Somebody Else\n{commented_text}\n */".replace("\n", "\r\n"),
            f"Copyright 1999-2004, A Made-up University.\nAll rights reserved.\n\n{bulleted_text}",
        ],
    ) == [(["MIT"], "permissive", True)] * 2 + [(["BSD-3-Clause"], "permissive", True)]


def test_modified_licence_is_not_a_full_match_and_mention_is_ignored(spark):
    assert scan(
        spark,
        [
            f"{LICENCE_TEXTS['ISC']} It must not be used on Sundays.",
            LICENCE_TEXTS["ISC"].replace("any purpose", "some purposes"),
            "This is not released under the MIT License.",
        ],
    ) == [(["ISC"], "permissive", False), ([], None, False), ([], None, False)]


def test_embedded_notices_resolve_to_strictest_family(spark):
    text = f"// SPDX-License-Identifier: GPL-3.0-or-later\n{generate_text(1, 5000)}\nLicenced under CC BY-NC 4.0"
    assert scan(spark, [text]) == [(["CC-BY-NC-4.0", "GPL-3.0"], "restricted", False)]


def test_query_matches_long_licences_by_full_text(spark, tmp_path):
    families = dict.fromkeys(("CC0-1.0", "Unlicense"), "public-domain")
    families |= dict.fromkeys(("Apache-2.0", "CC-BY-3.0"), "permissive")
    families |= dict.fromkeys(
        "CC-BY-SA-3.0 CC-BY-SA-4.0 GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 MPL-2.0".split(),
        "copyleft",
    )
    licence_dir = resources.files("feedloom.llm") / "licence_files"
    full_texts = {
        name: (licence_dir / f"{name}.txt").read_text(encoding="utf-8")
        for name in families
    }
    cases = [
        (name, textwrap.indent(text.upper().replace("LICENSE", "LICENCE"), "# "))
        for name, text in full_texts.items()
    ]
    cases.append(("Apache-2.0", full_texts["Apache-2.0"].partition("APPENDIX")[0]))
    # The added clause is fictitious.
    texts = [
        *(text for _, text in cases),
        f"{full_texts['LGPL-3.0']} Not to be used on Sundays.",
    ]
    make_df(spark, enumerate(texts), "doc_id bigint, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    *actual, modified_row = collect_sorted_rows(
        queries.licence_findings(spark, str(tmp_path))
    )
    assert actual == [
        (n, name, families[name], True) for n, (name, _) in enumerate(cases)
    ]
    assert not modified_row[-1]


def test_spelling_variants_preserve_invariant_letter_count():
    for variant, canonical in licences.SPELLING_VARIANTS.items():
        assert variant.count(licences.SPELLING_INVARIANT_LETTER) == canonical.count(
            licences.SPELLING_INVARIANT_LETTER
        )


def test_loads_additional_licences_from_files(spark, tmp_path):
    (tmp_path / "Made-Up-1.0.txt").write_text(textwrap.fill(generate_text(2, 6000), 70))
    (tmp_path / "Blank").write_text("---")
    known_licences = licences.read_licence_files(spark, str(tmp_path))
    assert scan(spark, [generate_text(2, 6000).title(), "..."], known_licences) == [
        (["Made-Up-1.0"], None, True),
        ([], None, False),
    ]


def test_handles_edge_case_documents_and_empty_input(spark):
    actual = collect_sorted_rows(
        licences.scan_licences(make_documents_df(spark, make_edge_case_documents()))
    )
    assert actual == [
        (doc_id, [], None, False) for doc_id, _ in make_edge_case_documents()
    ]
    assert scan(spark, []) == []


def test_detects_every_licence_notice_in_corpus(spark, small):
    detected_ids = {
        doc_id
        for doc_id, names in collect_sorted_rows(
            queries.licence_findings(spark, small), "doc_id", "licences"
        )
        if names
    }
    docs = table(small, "documents", "doc_id", "text")
    assert detected_ids == {
        doc_id
        for doc_id, text in docs
        if "d under " in text or "All rights reserved" in text
    }
