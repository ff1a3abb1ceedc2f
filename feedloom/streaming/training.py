"""Streaming job that incrementally trains a click model on each day's samples."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.functions.times import date_literal
from feedloom.operators.click_model import probability
from feedloom.operators.online_model import OnlineModel, daily_blocks, daily_margins
from feedloom.session import create_local_df
from feedloom.sources import tables
from feedloom.sources.warehouse import COMMITS_BEFORE_COMPACTING, Table, Warehouse
from feedloom.streaming.runner import BATCH_SECONDS, start_stream


def train_online(
    samples_df: DataFrame, warehouse: Warehouse, interval: int | None = BATCH_SECONDS
) -> StreamingQuery:
    """Save one model per sample day and score each sample with the latest model from before that day.

    Each sample is used for training exactly once. A day's model is the same whether its samples arrive
    in one batch or several. A late sample updates the models for its own day and all later days.
    """
    model_table = warehouse[tables.ONLINE_MODELS]

    def train_and_predict(batch_df: DataFrame, label: str) -> None:
        batch_days = _collect_distinct_days(batch_df, "sample_day")
        model_days = _collect_distinct_days(model_table.read(), "learned_day")
        if batch_days and not model_table.has(label):
            model_table.append(
                _update_daily_models(batch_df, batch_days, model_days, model_table),
                label,
            )
        warehouse[tables.ONLINE_PREDICTIONS].append(
            _predict(batch_df, batch_days, model_days | batch_days, model_table), label
        )
        model_table.compact(COMMITS_BEFORE_COMPACTING)

    blocks_df = daily_blocks(samples_df)
    return start_stream(
        "online_training",
        blocks_df,
        train_and_predict,
        warehouse,
        interval,
        by=["sample_day"],
    )


def _collect_distinct_days(df: DataFrame, column: str) -> set[date]:
    """Collect the distinct dates to the driver. The result is small regardless of row count."""
    return {day for (day,) in df.select(column).distinct().collect()}


def _latest_day_before(day: date, days: Iterable[date]) -> date | None:
    return max((candidate for candidate in days if candidate < day), default=None)


def _update_daily_models(
    batch_df: DataFrame,
    batch_days: set[date],
    model_days: set[date],
    model_table: Table,
) -> DataFrame:
    """Return updated models from the batch's first day onwards. Each day reads only its own batch partition.

    Each day's samples are evaluated against the preceding day's model rather than the last saved one,
    so a sample dated in the future by clock skew can't leak into earlier days.
    """
    previous_day = _latest_day_before(min(batch_days), model_days)
    saved_models = _load_models_since(model_table, previous_day or min(batch_days))
    base_model = current_model = saved_models.pop(previous_day, OnlineModel.untrained())
    evidence, model_rows = 0, []
    for day in sorted(batch_days | saved_models.keys()):
        if day in batch_days:
            evidence = evidence + current_model.evidence(
                batch_df.filter(F.col("sample_day") == date_literal(day))
            )
        base_model = saved_models.get(day, base_model)
        current_model = base_model.learn(evidence)
        model_rows.append({**vars(current_model), "learned_day": day})
    return create_local_df(model_table.spark, model_rows, model_table.spec.schema)


def _load_models_since(model_table: Table, start_day: date) -> dict[date, OnlineModel]:
    rows = (
        model_table.read()
        .filter(F.col("learned_day") >= date_literal(start_day))
        .toArrow()
        .to_pylist()
    )
    return {row.pop("learned_day"): OnlineModel(**row) for row in rows}


def _predict(
    batch_df: DataFrame,
    batch_days: set[date],
    model_days: set[date],
    model_table: Table,
) -> DataFrame:
    previous_days = {day: _latest_day_before(day, model_days) for day in batch_days}
    saved_models = _load_models_since(
        model_table, min(filter(None, previous_days.values()), default=date.max)
    )
    models_by_day = {
        day: saved_models.get(previous, OnlineModel.untrained())
        for day, previous in previous_days.items()
    }
    return daily_margins(batch_df, models_by_day).withColumn(
        "probability", probability(F.col("margin"))
    )
