"""Tests for alternative input sources: catalog tables, JSON Lines, Kafka records and saved Spark ML models."""

from datetime import date, datetime

import pytest
from pyspark.ml.feature import IDF, CountVectorizer, Word2Vec

from feedloom.cli import main
from feedloom.operators.articles import collect_article_words
from feedloom.operators.tfidf import fit_vocabulary, tfidf_keywords
from feedloom.sources import tables
from feedloom.sources.log import ActionLog
from feedloom.sources.topics import parse_kafka_records
from tests.support import make_click_message, make_df, make_inputs, collect_sorted_rows


def test_jobs_and_streams_read_catalog_tables(spark, warehouse, tmp_path):
    rows_by_table = {
        "news_channel": [(1, "news")],
        "news_article_basic": [(5, 1, "title", None, 2)],
        "news_article_content": [(5, "body")],
        "topic_messages": [make_click_message(1, "7", "click", "5")],
    }
    make_inputs(spark, tmp_path, **rows_by_table)
    spark.sql(f"CREATE DATABASE newsroom LOCATION '{tmp_path}/database'")
    for name in rows_by_table:
        spark.catalog.createTable(f"newsroom.{name}", f"{tmp_path}/{name}.parquet")

    common_args = ["--inputs", "catalog:newsroom", "--warehouse", warehouse.root]
    main(["build-articles", *common_args])
    main(["stream-topics", *common_args, "--into", "hot", "--interval", "0"])
    assert collect_sorted_rows(warehouse[tables.ARTICLE_PROFILE].read(), "topics") == [
        (["body", "news", "title"],)
    ]
    assert collect_sorted_rows(warehouse[tables.HOT_SCORES].read()) == [(1, 5, 1)]


def test_json_log_import_is_idempotent_and_skips_empty_days(warehouse, tmp_path):
    *_, payload = make_click_message(1, "7", "click", "5")
    # The malformed lines are synthetic.
    logs_by_day = {
        "2024-02-03": f"{payload}\n{payload[:9]}\n \n[1]\n{payload}",
        "dt=2024-02-04": payload,
        "2024-02-05": "\n",
    }
    for day, text in logs_by_day.items():
        (tmp_path / "raw" / day).mkdir(parents=True)
        (tmp_path / "raw" / day / "clicks.log").write_text(text)
    import_command = [
        "import-json-log",
        "--raw-log",
        f"{tmp_path}/raw",
        "--days",
        *(f"2024-02-0{day}" for day in range(3, 7)),
    ]
    for command in (import_command, ["compact-log", "--day", "2024-02-03"]) * 2:
        main([*command, "--warehouse", warehouse.root])
    assert collect_sorted_rows(ActionLog(warehouse).read(), "dt", "param.user_id") == [
        (date(2024, 2, day), "7") for day in (3, 3, 4)
    ]
    unparsed_rows = collect_sorted_rows(
        warehouse[tables.UNPARSED_MESSAGES].read(), "dt", "payload"
    )
    assert unparsed_rows == [(date(2024, 2, 3), "[1]"), (date(2024, 2, 3), payload[:9])]
    assert not [
        path for day in "56" for path in tmp_path.glob(f"warehouse/**/*2024-02-0{day}")
    ]


def test_parses_kafka_records_into_messages(spark):
    kafka_df = spark.sql(
        "SELECT 'new-article' AS topic, 2 AS partition, 5L AS offset, binary('3,4') AS value, "
        "timestamp_micros(1706745600000123) AS timestamp"
    )
    arrived_at = datetime(2024, 2, 1, microsecond=123)
    assert collect_sorted_rows(parse_kafka_records(kafka_df)) == [
        ((2 << 48) + 5, "new-article", arrived_at, "3,4")
    ]


def test_imported_spark_ml_models_match_native_tfidf_and_preserve_vectors(
    spark, warehouse, tmp_path
):
    texts = [(1, 1, ["one", "two"] * 5 + ["rare"]), (2, 1, ["one"]), (3, 1, [])]
    tokens_df = make_df(
        spark, texts, "article_id bigint, channel_id bigint, tokens array<string>"
    )
    cv_model = CountVectorizer(inputCol="words", outputCol="counts").fit(
        collect_article_words(tokens_df)
    )
    word2vec_model = Word2Vec(vectorSize=4, inputCol="words").fit(
        collect_article_words(tokens_df)
    )
    models = (
        cv_model,
        IDF(inputCol="counts").fit(
            cv_model.transform(collect_article_words(tokens_df))
        ),
        word2vec_model,
    )
    paths = [f"{tmp_path}/{name}" for name in ("counts", "idf", "vectors")]
    for model, path in zip(models, paths, strict=True):
        model.save(path)

    main(
        [
            "import-models",
            "--warehouse",
            warehouse.root,
            "--tfidf",
            *paths[:2],
            "--word2vec",
            "18",
            paths[2],
        ]
    )
    imported_vocabulary_df = warehouse[tables.VOCABULARY].read()
    assert collect_sorted_rows(
        tfidf_keywords(tokens_df, imported_vocabulary_df)
    ) == collect_sorted_rows(tfidf_keywords(tokens_df, fit_vocabulary(tokens_df)))
    assert collect_sorted_rows(
        warehouse[tables.WORD_VECTORS].read(), "channel_id", "word", "word_vector"
    ) == [
        (18, word, pytest.approx(list(vector)))
        for word, vector in sorted(word2vec_model.getVectors().collect())
    ]
