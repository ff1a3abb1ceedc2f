"""Test URL rules and path templates. All URLs are synthetic."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedloom.llm import queries, urls
from tests.compare import connect
from tests.llm.support import CONFLICTING_COLUMNS
from tests.support import make_df, collect_sorted_rows


def evaluate_urls(spark, records, *columns, rules=()):
    pages_df = make_df(
        spark,
        [(n, *record) for n, record in enumerate(records)],
        "page_id long, url string, spam boolean",
    )
    result_df = urls.filter_urls(
        pages_df.selectExpr("*", *(f"1 AS {name}" for name in CONFLICTING_COLUMNS)),
        rules,
        F.col("spam"),
    )
    return [row[1:] for row in collect_sorted_rows(result_df, "page_id", *columns)]


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.com/en/A?x=/y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/#x": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?u=http://a.net/es/": ("example.com", "", None, "allow"),
        "://net/fr/\n": ("net", "/fr/\n", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "x://deep.org" + "/a1" * 5000: ("deep.org", "/a1" * 5000, None, "allow"),
    }
    actual = evaluate_urls(
        spark,
        [(url, None) for url in cases],
        "host",
        "path",
        "rule",
        "verdict",
        rules=queries.URL_RULES,
    )
    assert actual == list(cases.values())


def test_merges_similar_branches_and_blocks_unlabelled_urls_matching_spam_templates(
    spark,
):
    usernames = [a + b for a in "bcdfg" for b in ("an", "el", "is", "or")]
    paths = [
        f"users/{username}/{leaf}/{n}"
        for n, username in enumerate(usernames)
        for leaf in ("ads", "posts")
    ]
    labelled = [(f"http://a.org/{path}", "/ads/" in path) for path in paths]
    labelled += [
        ("http://a.org/once/7", True),
        *((f"http://a.org/forum/{n}", n % 2 == 0) for n in range(40)),
    ]
    cases = {
        "http://a.org/users/zoe/ads/991": ("/*/*/ads/{n}", "block"),
        "http://a.org/users/zoe/posts/5/": ("/*/*/posts/{n}", "allow"),
        "http://a.org/once/8": ("/*/*", "allow"),
        "http://b.org/users/zoe/ads/991": ("/users/zoe/ads/{n}", "allow"),
        "http://c.org/2031/how-to-boil-an-egg.html": ("/{n}/{slug}.html", "allow"),
    }
    actual = evaluate_urls(
        spark,
        [(url, None) for url in cases] + labelled,
        "template",
        "verdict",
        "purity",
    )
    assert [row[:2] for row in actual[: len(cases)]] == list(cases.values())
    assert [row[2] for row in actual[:4]] == pytest.approx(
        [21 / 22, 1 / 22, 22 / 43, 1 / 2]
    )


def reference_merge_paths(paths: list[list[str]], labels: list[bool]) -> list[str]:
    paths = [path.copy() for path in paths]
    for depth in range(max(map(len, paths))):
        branches_by_prefix = defaultdict(lambda: defaultdict(list))
        for n, path in enumerate(paths):
            if depth < len(path):
                branches_by_prefix[tuple(path[:depth])][path[depth]].append(n)
        for branches in (
            siblings for siblings in branches_by_prefix.values() if len(siblings) > 1
        ):
            pooled_labels = [
                labels[n] for indices in branches.values() for n in indices
            ]
            spam_rate = sum(pooled_labels) / len(pooled_labels)
            for indices in branches.values():
                variance = (
                    spam_rate
                    * (1 - spam_rate)
                    * len(indices)
                    * (1 - len(indices) / len(pooled_labels))
                )
                if (
                    sum(labels[n] for n in indices) - spam_rate * len(indices)
                ) ** 2 <= urls.MERGE_Z_THRESHOLD**2 * variance + 1e-9:
                    for n in indices:
                        paths[n][depth] = urls.MERGED_WILDCARD
    return ["/" + "/".join(path) for path in paths]


def test_templates_match_level_by_level_reference_merge(spark):
    rng = random.Random(5)
    paths = [
        ["top", *rng.choices("abc", k=14)][: rng.randrange(16)] for _ in range(1500)
    ]
    labels = [
        (path[2:3] == ["a"] or path[8:10] == ["b", "c"]) != (rng.random() < 0.03)
        for path in paths
    ]
    records = [
        (f"http://a.org/{'/'.join(path)}", label) for path, label in zip(paths, labels)
    ]
    expected = reference_merge_paths(paths, labels)
    assert [
        template for (template,) in evaluate_urls(spark, records, "template")
    ] == expected
    assert any(template.split("/")[9:11] == ["b", "c"] for template in expected)


def test_verdict_applies_to_unseen_urls_with_deeply_nested_variable_segment(spark):
    base_url = "http://a.org" + "/again" * 400
    labelled = [(f"{base_url}/{a}{b}", True) for a in "bcdfg" for b in "aeio"]
    actual = evaluate_urls(
        spark, [(f"{base_url}/unseen", None), *labelled], "template", "verdict"
    )
    assert actual[0] == ("/again" * 400 + "/*", "block")


def test_empty_input_returns_no_rows(spark):
    assert evaluate_urls(spark, [], "verdict") == []


def test_url_verdicts_query_matches_reference_sql(spark, small):
    result_df = queries.url_verdicts(spark, small)
    sql_rows = (
        connect(small)
        .sql(queries.read_reference_sql("url_rule_verdicts"))
        .order("page_id")
        .fetchall()
    )
    assert (
        collect_sorted_rows(
            result_df,
            "page_id",
            "host",
            "path",
            "rule",
            F.when(F.isnotnull("rule"), F.col("verdict")),
        )
        == sql_rows
    )
    assert set(collect_sorted_rows(result_df, "verdict")) == {("allow",), ("block",)}


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.licence_findings])
def test_native_query_plans_have_no_python_operators(
    spark, tiny, query, monkeypatch, capsys
):
    original_write = type(spark.range(0).write).parquet

    def explain_and_write(writer, *args):
        writer._df.explain()
        original_write(writer, *args)

    monkeypatch.setattr(type(spark.range(0).write), "parquet", explain_and_write)
    query(spark, tiny).explain()
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
