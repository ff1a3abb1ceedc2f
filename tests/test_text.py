"""Tests for tokenization, keyword extraction and article profiles, using synthetic text."""

import math
import random
from collections import Counter

import pytest

from feedloom.operators import profiles, segmentation, textrank, tfidf
from feedloom.operators.articles import merge_articles, tokenize, collect_article_words
from feedloom.queries.articles import article_words_segmented, segmented_profile_build
from feedloom.sources import tables
from tests.compare import connect, stated
from tests.support import make_df, make_inputs, collect_sorted_rows

DICTIONARY_SCHEMA = "word string, frequency bigint, tag string"


def articles(spark, *sentences):
    records = [(n, 1, text) for n, text in enumerate(sentences)]
    return make_df(spark, records, "article_id long, channel_id long, sentence string")


def words(tokens_df):
    return [
        article_words
        for _, article_words in collect_sorted_rows(
            collect_article_words(tokens_df), "article_id", "words"
        )
    ]


def test_merge_articles_skips_nulls_and_keeps_empty_strings(spark):
    basic_rows = [
        (1, 1, "", None, 2),
        (2, 9, None, None, 2),
        (3, 1, "draft", None, 1),
        (4, 1, "no body", None, 2),
    ]
    merged_df = merge_articles(
        make_df(spark, basic_rows, "news_article_basic"),
        make_df(
            spark,
            [(1, "body"), (2, None), (3, "x"), (5, "orphan")],
            "news_article_content",
        ),
        make_df(spark, [(1, "news")], "news_channel"),
    )
    assert collect_sorted_rows(merged_df, "article_id", "channel_name", "sentence") == [
        (1, "news", "news,,body"),
        (2, None, ""),
    ]


def test_tokenize_strips_html_tags_and_splits_on_non_letters(spark):
    cases = {
        "<p>Abc abc</p><br>def": ["Abc", "abcdef"],
        "one < two\nthree > four <a\rb>": ["one", "two", "three", "four"],
        "<<tag> left": ["left"],
        "THE ab é éa a1b_c 我们 中文 字": ["éa", "中文"],
        "cafés 𠀀 𠀀𠀁 &amp;": ["cafe", "𠀀𠀁", "amp"],
        "": [],
        "<" * 200_000 + "end": ["end"],
    }
    assert words(tokenize(articles(spark, *cases))) == list(cases.values())


def test_idf_counts_articles_without_words(spark):
    tokens_df = tokenize(articles(spark, "all rare rare", "all", "12"))
    vocabulary_df = tfidf.with_word_index(tfidf.fit_vocabulary(tokens_df))
    assert collect_sorted_rows(
        vocabulary_df, "word_index", "keyword", "occurrences", "doc_freq"
    ) == [(0, "all", 2, 2), (1, "rare", 2, 1)]
    assert collect_sorted_rows(tfidf.tfidf_vectors(tokens_df, vocabulary_df)) == [
        (0, [0, 1], [1, 2], pytest.approx([math.log(4 / 3), 2 * math.log(2)])),
        (1, [0], [1], pytest.approx([math.log(4 / 3)])),
        (2, [], [], []),
    ]


def test_term_counts_are_complete_for_large_article(spark):
    counts_df = tfidf.term_counts(
        tokenize(articles(spark, "first second " * 100_000 + "last"))
    )
    assert collect_sorted_rows(counts_df, "keyword", "term_count") == [
        ("first", 100_000),
        ("last", 1),
        ("second", 100_000),
    ]


def test_vocabulary_size_limit_keeps_most_frequent_words(spark):
    tokens_df = tokenize(articles(spark, "ddd ddd ccc bbb aaa", "ddd"))
    vocabulary_df = tfidf.fit_vocabulary(tokens_df, size=2)
    assert collect_sorted_rows(
        tfidf.tfidf_keywords(tokens_df, vocabulary_df),
        "article_id",
        "rank",
        "keyword",
        "tfidf",
    ) == [
        (0, 1, "aaa", 0.4055),
        (0, 2, "ddd", 0.0),
        (1, 1, "ddd", 0.0),
    ]


def test_edges_are_symmetric_and_filtered_tokens_keep_positions(spark):
    edges_df = textrank.textrank_edges(
        tokenize(articles(spark, "ppp qqq ppp", "far a b c d away", "alone"))
    )
    assert collect_sorted_rows(edges_df) == [
        (0, "ppp", "ppp", 2),
        (0, "ppp", "qqq", 2),
        (0, "qqq", "ppp", 2),
    ]


def test_edges_are_aggregated_per_article_id_without_shuffling_word_pairs(
    spark, capsys
):
    texts = [
        (1, ["ppp", "qqq"]),
        (1, ["qqq", "ppp"]),
        (1, None),
        (None, ["rrr", "rrr"]),
        (2, None),
        (3, []),
    ]
    edges_df = textrank.textrank_edges(
        make_df(spark, texts, "article_id bigint, tokens array<string>")
    )
    edges_df.explain()
    assert not [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Exchange" in line and "from_word" in line
    ]
    assert collect_sorted_rows(edges_df) == [
        (None, "rrr", "rrr", 2),
        (1, "ppp", "qqq", 2),
        (1, "qqq", "ppp", 2),
    ]


def reference_textrank(tokens):
    edges = Counter()
    for position, word in enumerate(tokens):
        for neighbour in tokens[position + 1 : position + 5]:
            if len(word) > 1 and len(neighbour) > 1:
                edges.update([(word, neighbour), (neighbour, word)])
    out_weights = Counter()
    for (word, _), weight in edges.items():
        out_weights[word] += weight
    scores = {word: 1 / len(out_weights) for word in out_weights}
    for _ in range(10):
        previous_scores, scores = scores, dict.fromkeys(scores, 0.15)
        for (source, target), weight in edges.items():
            scores[target] += (
                0.85 * previous_scores[source] * weight / out_weights[source]
            )
    low = min(scores.values(), default=0) / 10
    high = max(scores.values(), default=0)
    scaled = [(word, (score - low) / (high - low)) for word, score in scores.items()]
    return sorted(scaled, key=lambda entry: (-round(entry[1], 6), entry[0]))[:20]


def test_textrank_matches_reference_for_empty_short_and_large_articles(spark):
    choices = random.Random(1).choices
    vocabulary = [
        "x",
        "𠀀𠀁",
        "ｚｚ",
        *(a + b + "z" for a in "aBcdéf" for b in "ghijklmn"),
    ]
    texts = [
        choices(vocabulary, k=length) for length in (0, 1, 2, 30, 120_000, 0, 300)
    ] + [["x"] * 9, ["𠀀𠀁", "ｚｚ"]]
    ranked_df = textrank.textrank_keywords(
        tokenize(articles(spark, *map(" ".join, texts))).coalesce(1)
    )
    assert collect_sorted_rows(
        ranked_df, "article_id", "rank", "keyword", "textrank"
    ) == [
        (article, rank, word, pytest.approx(score))
        for article, tokens in enumerate(texts)
        for rank, (word, score) in enumerate(reference_textrank(tokens), start=1)
    ]


def test_topics_intersect_keywords_per_article_and_across_corpus(spark):
    schema = "article_id bigint, keyword string, channel_id bigint, weight double"
    tfidf_df = make_df(
        spark, [(1, "x", None, 1.0), (1, "y", None, 1.0), (2, "x", None, 1.0)], schema
    )
    textrank_df = make_df(
        spark, [(2, "x", None, 0.0), (2, "w", None, 2.0), (3, "y", None, 1.0)], schema
    )
    assert collect_sorted_rows(profiles.corpus_topics(tfidf_df, textrank_df)) == [
        (1, ["x", "y"]),
        (2, ["x"]),
    ]
    assert collect_sorted_rows(profiles.build_profiles(textrank_df, tfidf_df)) == [
        (2, None, {"w": 2.0, "x": 0.0}, ["x"])
    ]


def test_article_vector_uses_only_valid_word_vectors_from_same_channel(spark):
    weights = [
        ("one", 2.0),
        ("same", 2.0),
        ("short", 1.0),
        ("broken", 1.0),
        ("foreign", 1.0),
        ("light", 0.0),
    ]
    profiles_df = make_df(
        spark,
        [(1, 1, weights, []), (2, None, weights, [])],
        tables.ARTICLE_PROFILE.schema,
    )
    vectors = [(1, word, [1.5, 3.0]) for word in ("one", "same", "light")]
    vectors += [
        (1, "short", [1.0]),
        (1, "broken", [1.0, math.nan]),
        (2, "foreign", [9.0, 9.0]),
    ]
    result_df = profiles.article_vectors(
        profiles_df, make_df(spark, vectors, "word_vectors"), size=2
    )
    assert collect_sorted_rows(result_df) == [(1, 1, 3, [2.0, 4.0])]


def test_segment_picks_most_likely_split_and_keeps_nouns_terms_and_unknown_words(spark):
    entries = [
        ("研究", 50, "v"),
        ("研究生", 5, "n"),
        ("生命", 40, "n"),
        ("命", 1, "n"),
        ("起源", 20, "nz"),
        ("我们", 99, "n"),
    ]
    articles_df = articles(
        spark, "我们研究生命起源Spark<b>is</b>", "研究生 鑫淼起源", "鑫淼", "42"
    )
    assert words(
        segmentation.segment(articles_df, make_df(spark, entries, DICTIONARY_SCHEMA))
    ) == [
        ["生命", "起源", "Sparkis"],
        ["研究生", "鑫淼", "起源"],
        ["鑫淼"],
        [],
    ]


def test_user_dictionary_term_is_not_split(spark):
    dictionary_df = make_df(
        spark, [("机器", 50, "n"), ("学习", 50, "v")], DICTIONARY_SCHEMA
    )
    extended_df = segmentation.with_user_terms(
        dictionary_df, make_df(spark, [("机器学习", None, None)], DICTIONARY_SCHEMA)
    )
    articles_df = articles(spark, "机器学习机器")
    assert words(segmentation.segment(articles_df, dictionary_df)) == [["机器", "机器"]]
    assert words(segmentation.segment(articles_df, extended_df)) == [
        ["机器学习", "机器"]
    ]
    assert words(segmentation.segment(articles_df, dictionary_df.limit(0))) == [
        ["机器学习机器"]
    ]


def test_mined_dictionary_recovers_words_from_unspaced_text(spark):
    choices = random.Random(2).choices
    letters = [chr(0x4E00 + offset) for offset in range(60)]
    lexicon = ["".join(choices(letters, k=length)) for length in choices([2, 3], k=80)]
    training_df = articles(
        spark, *(" ".join(choices(lexicon, k=100)) for _ in range(20))
    )
    held_out = choices(lexicon, k=5000)
    (actual,) = words(
        segmentation.segment(
            articles(spark, "".join(held_out)),
            segmentation.mine_dictionary(training_df, 3),
        )
    )
    assert (Counter(actual) & Counter(held_out)).total() > 0.99 * len(held_out)


def test_segmentation_maximizes_likelihood(spark):
    rng, letters = random.Random(3), "甲乙丙𠀀"
    frequencies = {
        "".join(rng.choices(letters, k=n % 4 + 2)): rng.randint(1, 99)
        for n in range(60)
    }
    frequencies |= dict.fromkeys(letters, 5)
    cost = {
        word: math.log(sum(frequencies.values()) / frequency)
        for word, frequency in frequencies.items()
    }
    texts = ["".join(rng.choices(letters, k=length)) for length in (1, 2, 9, 60, 3000)]
    dictionary_df = make_df(
        spark, [(*entry, None) for entry in frequencies.items()], DICTIONARY_SCHEMA
    )
    for text, (_, _, segments) in zip(
        texts,
        collect_sorted_rows(
            segmentation.tag_segments(articles(spark, *texts), dictionary_df)
        ),
    ):
        min_costs = [0.0]
        for end in range(1, len(text) + 1):
            min_costs.append(
                min(
                    min_costs[start] + cost.get(text[start:end], math.inf)
                    for start in range(max(end - 5, 0), end)
                )
            )
        assert "".join(word for word, _ in segments) == text
        assert sum(cost[word] for word, _ in segments) == pytest.approx(min_costs[-1])


def test_segmented_profile_drops_verbs_and_stop_words_and_includes_user_terms_as_topics(
    spark, tmp_path
):
    base_entries = [
        ("机器", 50, "N"),
        ("学习", 50, "n"),
        (" 学习 ", 50, "v"),
        ("我们", 9, "n"),
        ("而且", 9, "c"),
        ("程序", 9, "ng"),
    ]
    inputs = make_inputs(
        spark,
        tmp_path,
        news_article_basic=[(1, 1, None, None, 2)],
        news_article_content=[(1, "Spark is THE")],
        news_article_passage=[(1, "我们学习机器<b>学习</b>而且学习机器程序")],
        segment_dictionary=[
            (n, *entry)
            for n, entry in enumerate(
                [*base_entries, ("习机", -1, "n"), (None, 5, "n")]
            )
        ],
        user_dictionary=[(1, "机器学习", None, None), (2, "", 3, None)],
        stop_words=[(1, " 我们"), (2, "The"), (3, None)],
    )
    assert collect_sorted_rows(
        article_words_segmented(spark, inputs.location), "words"
    ) == [(["Spark", "机器学习", "机器", "程序"],)]
    profile = collect_sorted_rows(
        segmented_profile_build(spark, inputs.location), "keywords", "topics"
    )
    # Filtered tokens keep their positions, so the first word has no neighbour in its co-occurrence window.
    assert profile == [(["机器", "机器学习"],) * 2]


def test_segment_can_drop_unknown_words(spark):
    dictionary_df = make_df(
        spark, [("起源", 20, "n"), ("而且", 9, "c")], DICTIONARY_SCHEMA
    )
    result_df = segmentation.segment(
        articles(spark, "鑫淼而且起源"),
        dictionary_df,
        stop_words=(),
        keep_unknown=False,
    )
    assert collect_sorted_rows(result_df, "tokens", "graph_tokens") == [
        ([None, None, "起源"], [None, "而且", "起源"])
    ]


def test_segmented_corpus_includes_user_terms_and_excludes_verbs(spark, small):
    def fetch_words(query):
        return {word for (word,) in connect(small).sql(query).fetchall()}

    words_by_article = dict(
        article_words_segmented(spark, small).select("article_id", "words").collect()
    )
    assert words_by_article.keys() == set(
        stated("article_words", small)["article_id"].to_pylist()
    )
    corpus_words = set().union(*words_by_article.values())
    user_terms = fetch_words("SELECT trim(word) FROM user_dictionary")
    verbs = fetch_words(
        "SELECT trim(word) FROM segment_dictionary GROUP BY 1 HAVING count_if(tag = 'v' AND frequency > 0) = count()"
    )
    assert len(corpus_words & user_terms) > 100
    assert len(verbs) > 100 and not corpus_words & verbs - user_terms
    topics = collect_sorted_rows(
        segmented_profile_build(spark, small), "article_id", "topics"
    )
    assert len(topics) > 0.9 * len(words_by_article)
    assert all(
        set(article_topics) <= set(words_by_article[article])
        for article, article_topics in topics
    )
