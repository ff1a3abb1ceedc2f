"""Tests for the CLI commands, invoked as they would be in a deployment."""

import pytest

from feedloom.cli import build_parser, main
from feedloom.sources import tables
from tests.compare import assert_same_rows, stated


def test_timezone_aware_run_time_is_converted_to_utc():
    args = build_parser().parse_args(
        ["update-similar", "--warehouse", "w", "--run-time", "2024-02-01T08:20+08:00"]
    )
    assert str(args.run_time) == "2024-02-01 00:20:00"


def test_missing_required_option_exits_before_spark_starts():
    with pytest.raises(SystemExit):
        main(["merge-day", "--warehouse", "w"])


def test_query_command_writes_result(spark, tiny, tmp_path):
    main(
        [
            "query",
            "--inputs",
            tiny,
            "--name",
            "new_by_recency",
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result").toArrow(),
        stated("new_by_recency", tiny),
    )
