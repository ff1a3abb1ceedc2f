"""Test HTML parsing and the separation of site boilerplate from article text. All pages are synthetic."""

import pytest

from feedloom.llm import queries, site_templates
from feedloom.llm.html_tree import Page
from tests.llm import by_hand
from tests.llm.support import CONFLICTING_COLUMNS, generate_text, table
from tests.support import make_df, collect_sorted_rows


def extract(spark, pages):
    records = [(n, *page) for n, page in enumerate(pages)] + [
        (None, "http://a.example/", "<p>no id")
    ]
    pages_df = make_df(spark, records, "page_id long, url string, html string")
    result_df = site_templates.extract_main_text(
        pages_df.selectExpr("*", *(f"1 AS {name}" for name in CONFLICTING_COLUMNS))
    )
    return [text for _, text in collect_sorted_rows(result_df, "page_id", "text")]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp;amp; b&nbsp;&#x1F600;\n c<P>d<b>e</b>f<br>g",
            "a &amp; b 😀 c\ndef g",
        ),
        (
            '<title>t</title><script>x="</p><p>"</SCRIPT ><style>p{}</style><!-- <p>c -->1 < 2',
            "1 < 2",
        ),
        (
            '<p title="a > b" x=\'>\'>a</span></div>b<img alt="c"><p>cut off <a href="',
            "a\nb\ncut off",
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>",
            "a\nb\nc\nd\ne\nf",
        ),
        (
            "<header>h</header><nav>n</nav><p>a<button>b</button></p><aside>s</aside><form>f</form>",
            "a",
        ),
        (
            '<div class="has-sidebar"><p>a<div id=cookieNotice>n</div><div class="x ad-slot">n</div><p hidden>n',
            "a",
        ),
        (
            'x<article><header><h1>a</h1></header><p>b<div class="comments"><article>n</article></div></article>',
            "a\nb",
        ),
        (
            "<div><a>home</a> | <a>about us</a></div><p>see <a>this</a> too",
            "see this too",
        ),
        ("<form><nav>n</nav><main><p>a</p></main></form>", "a"),
        ("<div>" * 20_000 + "a&#" + "9" * 5000 + ";" + "<b " * 20_000, "a\ufffd"),
    ],
    ids=range(10),
)
def test_extracts_single_page_text_from_markup(html, text):
    assert (
        "\n".join(
            block.text
            for block in site_templates._select_article_blocks(Page(html).blocks)
        )
        == text
    )


@pytest.mark.parametrize("broadcast_bytes", [site_templates.BROADCAST_BYTES, 0])
def test_removes_host_boilerplate_without_markup_hints(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(site_templates, "BROADCAST_BYTES", broadcast_bytes)
    tagline = "The finest news in town"
    stock_phrase = "More on this next week."
    articles = [
        [generate_text(n, 30), *[stock_phrase] * (n % 3 == 0)] for n in range(12)
    ]
    pages = [
        (
            f"https://{'NEWS' if n % 2 else 'news'}.example/{n}",
            f'<div id="k{n}"><div>{tagline}</div></div><div>Buy brand {n % 3}</div>'
            f"<div><p>{'<p>'.join(blocks)}<p>Tell your friends!</div>",
        )
        for n, blocks in enumerate(articles)
    ]
    unrelated_pages = [("https://other.example/", f"<div>{tagline}</div>")]
    unrelated_pages += [(None, f"<div>{tagline}</div><p>{n}") for n in range(4)]
    assert extract(spark, pages + unrelated_pages) == [
        *map("\n".join, articles),
        tagline,
        *(f"{tagline}\n{n}" for n in range(4)),
    ]


@pytest.mark.parametrize("broadcast_bytes", [site_templates.BROADCAST_BYTES, 0])
def test_removes_boilerplate_repeated_on_subset_of_large_host(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(site_templates, "BROADCAST_BYTES", broadcast_bytes)
    notice = "Translated by a machine."
    articles = [f"This is all there is to story number {n}." for n in range(12_000)]
    layouts = [("en/", f"<p>{notice}")] * 7200 + [("chess/", "<div>Puzzles</div>")] * 5
    layouts += (
        [("", "<div>Latest scores</div>")] * 108
        + [("", "")] * 4686
        + [("de/", f"<p>{notice}")]
    )
    pages = [
        (f"https://big.example/{section}{n}", f"<p>{article}</p>{extra_html}")
        for n, (article, (section, extra_html)) in enumerate(
            zip(articles, layouts, strict=True)
        )
    ]
    assert extract(spark, pages) == [*articles[:-1], f"{articles[-1]}\n{notice}"]


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    pages = [
        (f"http://a.example/{n}", f"<div><div>{generate_text(1, 50)}</div></div><p>{n}")
        for n in range(30)
    ]
    assert extract(spark, pages) == [f"{generate_text(1, 50)}\n{n}" for n in range(30)]


def test_handles_null_blank_and_long_pages_and_empty_input(spark):
    paragraphs = [generate_text(n % 50, 40) for n in range(3000)]
    pages = [
        (None, None),
        ("", ""),
        ("http://a.example", "<html></html>"),
        ("http://a.example", "<p>".join(paragraphs)),
    ]
    assert extract(spark, pages) == ["", "", "", "\n".join(paragraphs)]
    assert extract(spark, []) == []


def test_page_texts_query_matches_reference(spark, small):
    pages = [
        (*page[:2], by_hand.extract_article_text(page[2]))
        for page in table(small, "pages", "page_id", "url", "html")
    ]
    assert [
        row[:4] for row in collect_sorted_rows(queries.page_texts(spark, small))
    ] == [(*page, len(page[2])) for page in pages]


def test_pages_are_not_shuffled_regardless_of_template_count(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(site_templates, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(site_templates, "TEMPLATES_PER_FILE", 2, raising=False)
    records = [
        (
            n,
            f"http://{n % 6}.example/a/{n}",
            f"<div>Motto {n % 6}</div><p>{generate_text(n, 30)}",
        )
        for n in range(24)
    ]
    result_df = site_templates.extract_main_text(
        make_df(spark, records, "page_id long, url string, html string")
    )
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert collect_sorted_rows(result_df, "page_id", "text", "n_template_blocks") == [
        (n, generate_text(n, 30), 1) for n in range(24)
    ]
