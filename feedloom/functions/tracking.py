"""Tracking parameters that clients send back with each action, linking logged events to recommendations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.parsing import format_id_list

# Per-article actions reported by clients, and the exact payload format they send.
TRACKED_ACTIONS = ("click", "collect", "share", "read")
TRACKING_FORMAT = (
    '{"action": "%s", "userId": "%s", "articleId": "%s", "algorithmCombine": "%s"}'
)


def tracking_param(
    action: str, user_id: Column, article: Column, algo: Column
) -> Column:
    """Build the tracking parameter for an action; `article` is an id or a formatted id list."""
    prefix, *suffixes = TRACKING_FORMAT.split("%s")
    parts = [F.lit(prefix)]
    for value, suffix in zip(
        (F.lit(action), user_id, article, algo), suffixes, strict=True
    ):
        parts += [value.cast("string"), F.lit(suffix)]
    return F.concat(*parts)


def exposure_param(user_id: Column, article_ids: Column, algo: Column) -> Column:
    """Build the exposure tracking parameter for a page of articles."""
    return tracking_param("exposure", user_id, format_id_list(article_ids), algo)


def article_params(user_id: Column, article_id: Column, algo: Column) -> list[Column]:
    """Return one `<action>_param` column per tracked action."""
    return [
        tracking_param(action, user_id, article_id, algo).alias(f"{action}_param")
        for action in TRACKED_ACTIONS
    ]
