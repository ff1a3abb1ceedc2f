"""Parse the raw action log and aggregate it into one behaviour row per user and article."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.parsing import parse_id, parse_id_list, parse_time

# Maps each behaviour flag to the logged actions that set it. A read implies a click.
FLAG_ACTIONS = {
    "shared": ("share",),
    "clicked": ("click", "read"),
    "collected": ("collect",),
}

OK = "ok"


def _parse_article_ids() -> Column:
    raw_value = F.col("param.article_id")
    article_id = parse_id(raw_value)
    return F.when(F.col("param.action") == "exposure", parse_id_list(raw_value)).when(
        article_id.isNotNull(), F.array(article_id)
    )


def get_rejected_rows(action_log: DataFrame) -> DataFrame:
    """Return the raw rows that `parse_behaviour_events` drops, with the first validation failure as `verdict`."""
    rejection_reason = (
        F.when(parse_id(F.col("param.user_id")).isNull(), "bad_user")
        .when(parse_time(F.col("action_time")).isNull(), "bad_time")
        .when(_parse_article_ids().isNull(), "bad_article")
    )
    return action_log.withColumn("verdict", rejection_reason).filter(
        F.col("verdict").isNotNull()
    )


def audit(action_log: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count log rows per `dt` and verdict, including how many have an event date before or after `dt`.

    Valid counts are computed as total minus rejected, so only the log's timestamps need to be read again.
    """
    event_date = parse_time(F.col("action_time")).cast("date")
    metrics = {
        "log_rows": F.lit(True),
        "late_rows": event_date < F.col("dt"),
        "early_rows": event_date > F.col("dt"),
    }

    def count_rows(df: DataFrame, verdict: Column, sign: int) -> DataFrame:
        counts = (
            (sign * F.count_if(condition)).alias(name)
            for name, condition in metrics.items()
        )
        return df.groupBy("dt", verdict.alias("verdict")).agg(*counts)

    valid_counts = count_rows(action_log, F.lit(OK), 1).union(
        count_rows(rejected, F.lit(OK), -1)
    )
    grouped = valid_counts.union(count_rows(rejected, F.col("verdict"), 1)).groupBy(
        "dt", "verdict"
    )
    return grouped.agg(*(F.sum(name).alias(name) for name in metrics)).filter(
        F.col("log_rows") > 0
    )


def parse_behaviour_events(
    action_log: DataFrame, read_time_as_text: bool = False
) -> DataFrame:
    """Return one typed row per valid event and article, exploding exposures into a row per article shown."""
    action = F.coalesce("param.action", F.lit(""))
    events = action_log.select(
        "dt",
        parse_id(F.col("param.user_id")).alias("user_id"),
        parse_time(F.col("action_time")).alias("action_time"),
        _parse_article_ids().alias("article_ids"),
        "channel_id",
        *(action.isin(*actions).alias(flag) for flag, actions in FLAG_ACTIONS.items()),
        (
            "read_time"
            if read_time_as_text
            else parse_id(F.col("read_time")).alias("read_time")
        ),
        "param.algorithm_combine",
    )
    # Drop invalid rows by exploding null. With a filter, predicate pushdown would run the parsing twice.
    is_valid = F.col("user_id").isNotNull() & F.col("action_time").isNotNull()
    return events.select(
        "dt",
        "user_id",
        F.explode(F.when(is_valid, F.col("article_ids"))).alias("article_id"),
        "action_time",
        "channel_id",
        *FLAG_ACTIONS,
        F.lit(True).alias("exposure"),
        "read_time",
        "algorithm_combine",
    )


def aggregate_user_article_behaviour(
    action_log: DataFrame, read_time_as_text: bool = False
) -> DataFrame:
    """Aggregate events into one row per user and article, taking the maximum of each column.

    The aggregation is order-independent and idempotent, so stored and new behaviour can be merged
    repeatedly by the same rule. With `read_time_as_text`, read times stay as logged and are compared
    lexicographically ("80" > "0900"), to reconcile with tables that store them as strings.
    """
    value_columns = (
        "action_time",
        "channel_id",
        *FLAG_ACTIONS,
        "exposure",
        "read_time",
    )
    max_exprs = (F.max(name).alias(name) for name in value_columns)
    return (
        parse_behaviour_events(action_log, read_time_as_text)
        .groupBy("user_id", "article_id")
        .agg(*max_exprs)
    )
